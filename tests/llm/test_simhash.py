import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fleetlens.llm.arrays import to_bits
from fleetlens.llm.pigeonhole import (
    choose_partition_count,
    find_hamming_edges,
    plan_probes,
)
from fleetlens.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests import brute_force
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    split_words,
)


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def make_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    ).coalesce(2)


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = [generate_prose(rng, 300) for _ in range(25)]
    texts += [
        f"{text} {generate_prose(rng, n)}" for text in texts[:10] for n in (1, 4, 8, 16)
    ]
    texts += [texts[0].upper(), texts[1], generate_prose(rng, 20_000), *EDGE_CASE_TEXTS]
    fingerprints = [reference_fingerprint(text) for text in texts]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    group_ids = brute_force.components(pairs)
    assert {distance(fingerprints[a], fingerprints[b]) for a, b in pairs} == {
        0,
        1,
        2,
        3,
        4,
    }
    assert collect_sorted(
        find_near_duplicate_groups(make_documents_df(spark, texts))
    ) == [
        (doc_id, fingerprint, group_ids.get(doc_id, doc_id))
        for doc_id, fingerprint in enumerate(fingerprints)
    ]


@pytest.mark.parametrize(
    ("radius", "partitions"), [(4, 3), (3, 2), (2, 5), (4, 2), (4, 4), (4, None)]
)
def test_hamming_edges_connect_dense_cluster_chain_and_isolated_pairs(
    spark, radius, partitions
):
    rng = random.Random(radius)

    def flip_bits(value: int, n_bits: int, width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(width), n_bits))

    center = rng.getrandbits(64)
    chain = [0]
    isolated = [rng.getrandbits(64) for _ in range(150)]
    for _ in range(40):
        chain.append(flip_bits(chain[-1], radius))
    cluster = [flip_bits(center, rng.randrange(7), width=30) for _ in range(400)]
    fingerprints = {
        *map(
            signed,
            [
                *chain,
                *cluster,
                *isolated,
                *(flip_bits(v, radius + v % 2) for v in isolated),
            ],
        )
    }

    edges = collect_sorted(
        find_hamming_edges(
            make_fingerprints_df(spark, fingerprints),
            radius,
            partitions=partitions,
            tile_rows=40,
        )
    )
    pairs = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius
    ]
    assert brute_force.components(edges) == brute_force.components(pairs)
    assert len(edges) < len(pairs) / 2


def test_probe_plan_groups_correlated_bits_and_selects_min_cost_thresholds(spark):
    rng = random.Random(4)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 3))
    fingerprints = [
        signed(
            rng.getrandbits(64) & ~correlated_mask
            | correlated_mask * rng.getrandbits(1)
        )
        for _ in range(40_000)
    ]
    plan = plan_probes(
        make_fingerprints_df(spark, fingerprints), radius=4, partitions=3
    )
    bits = to_bits(np.array(fingerprints[:20]))
    assert sorted(plan.partitions[0]) == list(range(0, 64, 3))

    thresholds = plan.thresholds(bits)
    costs = np.array([plan.costs(bits, partition) for partition in range(3)])
    assert (thresholds[0] == -1).all() and ((thresholds + 1).sum(axis=0) == 5).all()
    for row, row_thresholds in enumerate(thresholds.T):
        candidate_costs = [
            costs[range(3), row, allocation].sum()
            for allocation in product(range(6), repeat=3)
            if sum(allocation) == 5
        ]
        assert costs[range(3), row, row_thresholds + 1].sum() == pytest.approx(
            min(candidate_costs)
        )


def test_partition_count_decreases_as_fingerprint_count_grows():
    assert [
        choose_partition_count(10**power, radius=4) for power in (0, 6, 8, 10)
    ] == [5, 4, 3, 2]


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (
        generate_prose(random.Random(seed), 60) for seed in range(3)
    )
    rows = [
        (5, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (3, text_b),
        (None, text_c),
        (8, None),
        (9, ""),
    ]
    documents_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        {"identity": F.lit(1), "fingerprint": F.lit(2)}
    )
    deduplicated_df = drop_near_duplicates(documents_df.coalesce(2))
    assert deduplicated_df.columns == documents_df.columns
    assert set(collect_sorted(deduplicated_df)) == {
        (3, text_a, 1, 2),
        (3, text_b, 1, 2),
        (None, text_c, 1, 2),
        (8, None, 1, 2),
    }
    assert deduplicated_df.count() == 4
