import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlens.llm.arrays import hash_columns, to_bits
from fleetlens.llm.decontamination import (
    MatchRule,
    drop_contaminated,
    with_benchmark_matches,
    find_pairs_within_radius,
)
from fleetlens.llm.words import hash_strings
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    split_words,
)


def make_shingles(text: str | None) -> list[tuple]:
    words = [
        normalized
        for word in split_words(text)
        if (normalized := "".join(filter(str.isalnum, word.casefold())))
    ]
    return list(zip(words, words[1:]))


def weight(shingles: Counter) -> int:
    return sum(count * len("".join(shingle)) for shingle, count in shingles.items())


def compute_simhash_votes(shingles: list[tuple]) -> np.ndarray:
    hashes = hash_columns(hash_strings(pa.array(words)) for words in zip(*shingles))
    return (2.0 * to_bits(hashes) - 1) * np.array(
        [[len("".join(shingle))] for shingle in shingles]
    )


def brute_force_best_window(
    text: str | None, item: str | None, rule: MatchRule
) -> list[tuple]:
    """Return the best match as (similarity, first word offset), if any, by scanning every window without an index."""
    doc_shingles = make_shingles(text)
    item_shingles = make_shingles(item)
    candidates = []
    if doc_shingles and item_shingles:
        doc_votes = compute_simhash_votes(doc_shingles)
        fingerprint = compute_simhash_votes(item_shingles).sum(axis=0) > 0
        for start in range(len(doc_shingles)):
            if (
                (doc_votes[start : start + len(item_shingles)].sum(axis=0) > 0)
                != fingerprint
            ).sum() <= rule.radius:
                window = Counter(doc_shingles[start : start + len(item_shingles)])
                candidates.append(
                    (
                        weight(window & Counter(item_shingles))
                        / weight(window | Counter(item_shingles)),
                        -start,
                    )
                )
    return [
        (similarity, -start)
        for similarity, start in sorted(candidates)[-1:]
        if similarity >= rule.min_similarity
    ]


@pytest.mark.parametrize(
    ("rule", "shard_bytes"),
    [(MatchRule(), 1 << 20), (MatchRule(radius=9, blocks=4), 700)],
)
def test_benchmark_matches_agree_with_brute_force(spark, rule, shard_bytes):
    rng = random.Random(6)
    items = [generate_prose(rng, n) for n in (14, 20, 20, 33, 59, 40)] + [
        None,
        "",
        "single",
        "echo echo echo echo echo",
    ]

    def apply_random_edits(item: str, n_edits: int) -> str:
        words = item.split()
        for _ in range(n_edits):
            index = rng.randrange(len(words))
            words[index : index + rng.randrange(2)] = ["other"] * rng.randrange(2)
        return " ".join(words)

    texts = [
        f"{generate_prose(rng, 30)} {apply_random_edits(item, n)} {generate_prose(rng, 9)}"
        for item in items[:6]
        for n in (0, 2, 5, 12)
    ]
    texts += [
        items[0].upper(),
        items[4][:-30],
        f"{items[1]}\n{items[2]} {items[1]}",
        "echo " * 40,
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = spark.createDataFrame(
        [*enumerate(items), (0, items[0])], "item_id long, text string"
    )
    result_df = with_benchmark_matches(
        make_documents_df(spark, texts), benchmark_df, rule, shard_bytes=shard_bytes
    )
    expected = [
        (doc_id, item_id, *best_match)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for best_match in brute_force_best_window(text, item, rule)
    ]
    assert len(expected) > 14
    assert (
        collect_sorted(
            result_df.select("*", F.inline("matches")),
            "doc_id",
            "item_id",
            "similarity",
            "first_word",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("min_similarity", "replaced"), [(0.5, (4, 10)), (0.3, (3, 7, 11))]
)
def test_default_radius_finds_same_edited_items_as_unbounded_search(
    spark, min_similarity, replaced
):
    rng = random.Random(9)
    items = [generate_prose(rng, 15) for _ in range(100)]
    # The edits are synthetic.
    edited_items = [
        " ".join(
            "other" if n in replaced else word for n, word in enumerate(item.split())
        )
        for item in items
    ]
    texts = [
        f"{generate_prose(rng, 10)} {passage} {generate_prose(rng, 10)}"
        for passage in edited_items
    ]
    unbounded_rule = MatchRule(radius=64, min_similarity=min_similarity)
    expected = [
        (n, *best_match)
        for n, item in enumerate(items)
        for best_match in brute_force_best_window(texts[n], item, unbounded_rule)
    ]
    assert len(expected) > 70

    benchmark_df = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    result_df = with_benchmark_matches(
        make_documents_df(spark, texts),
        benchmark_df,
        MatchRule(min_similarity=min_similarity),
    )
    assert (
        collect_sorted(
            result_df.select("doc_id", F.inline("matches")),
            "doc_id",
            "similarity",
            "first_word",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("radius", "blocks"), [(0, 1), (7, 8), (19, 5), (22, 7), (29, 5)]
)
def test_block_index_finds_all_fingerprints_within_hamming_radius(radius, blocks):
    rng = np.random.default_rng(radius)
    queries = rng.integers(2**64, size=40, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[:radius]) for _ in range(90)
    ]
    indexed = np.tile(queries[:30], 3) ^ np.array(flip_masks, np.uint64)
    for left, right in ((queries, indexed), (indexed, queries)):
        pairs = [
            pair
            for chunk in find_pairs_within_radius(left, right, radius, blocks)
            for pair in zip(*chunk)
        ]
        assert sorted(pairs) == [
            *zip(*np.nonzero(np.bitwise_count(left[:, None] ^ right) <= radius))
        ]
        assert len(pairs) >= 90


def test_detects_passage_at_end_of_long_document(spark):
    rng = random.Random(7)
    item = generate_prose(rng, 25)
    long_text = generate_prose(rng, 200_000)
    documents_df = make_documents_df(
        spark, [f"{long_text} {item}", long_text, None, f"{item} " * 3000]
    ).withColumn("matches", F.lit("mine"))
    benchmark_df = spark.createDataFrame([(None, item)], "item_id long, text string")
    assert collect_sorted(
        drop_contaminated(documents_df, benchmark_df), "doc_id", "matches"
    ) == [(1, "mine"), (2, "mine")]
    assert drop_contaminated(documents_df, benchmark_df.limit(0)).count() == 4


def test_multi_shard_benchmark_scans_documents_once(spark):
    rng = random.Random(8)
    items = [generate_prose(rng, 30) for _ in range(12)]
    benchmark_df = spark.createDataFrame(
        [(f"q{n}", item) for n, item in enumerate(items)], "item_id string, text string"
    )
    documents_df = spark.range(len(items)).select(
        "id", F.lit(items)[F.col("id")].alias("text")
    )
    result_df = with_benchmark_matches(documents_df, benchmark_df, shard_bytes=250)
    assert collect_sorted(result_df.select("id", F.explode("matches.item_id"))) == [
        (n, f"q{n}") for n in range(len(items))
    ]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and not result_df.inputFiles()
    )
