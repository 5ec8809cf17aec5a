import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import hash_arrays
from fleetlens.llm.kneser_ney import (
    load_language_model,
    train_language_model,
    with_perplexity,
)
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    split_words,
)

START, END = ("start",), ("end",)


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts: list, order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = {}
        raw_counts = Counter(
            gram[start:]
            for text in texts
            for gram in self.grams(text)
            for start in range(len(gram))
        )
        continuation_counts = Counter(gram[1:] for gram in raw_counts)
        adjusted_counts = {
            gram: (
                raw_counts[gram]
                if len(gram) == order or gram[0] == START
                else continuation_counts[gram]
            )
            for gram in raw_counts
        }
        for gram, count in adjusted_counts.items():
            self.followers[gram[:-1]][gram[-1]] = count
        for n in range(1, order + 1):
            t = Counter(
                count for gram, count in adjusted_counts.items() if len(gram) == n
            )
            can_estimate = all(t[k] for k in (1, 2, 3, 4))
            estimates = (
                [
                    k - (k + 1) * t[1] / (t[1] + 2 * t[2]) * t[k + 1] / t[k]
                    for k in (1, 2, 3)
                ]
                if can_estimate
                else [0]
            )
            self.discounts[n] = (
                [0, *estimates] if min(estimates) > 0 else [0, 0.5, 1, 1.5]
            )
        self.masses = {
            context: (
                counts.total(),
                sum(
                    self.discounts[len(context) + 1][min(c, 3)] for c in counts.values()
                ),
            )
            for context, counts in self.followers.items()
        }

    def grams(self, text: str | None) -> list[tuple]:
        tokens = (START, *split_words(text, lower=True), END)
        return [
            tokens[max(0, stop - self.order) : stop]
            for stop in range(2, len(tokens) + 1)
        ]

    def probability(self, gram: tuple) -> float:
        lower_order_prob = (
            self.probability(gram[1:])
            if len(gram) > 1
            else 1 / (len(self.followers[()]) + 1)
        )
        if gram[:-1] not in self.masses:
            return lower_order_prob
        (total, discount_mass), count = (
            self.masses[gram[:-1]],
            self.followers[gram[:-1]][gram[-1]],
        )
        return (
            count
            - self.discounts[len(gram)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(gram)) for gram in self.grams(text))


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    texts = [generate_prose(rng, rng.randrange(200)) for _ in range(150)]
    return texts + texts[:12] + texts[:3] + texts[:1] + EDGE_CASE_TEXTS


def test_reference_probabilities_sum_to_one(training):
    model = ReferenceKneserNey(training, 3)
    for context in [(START,), (START, "ba"), ("ba", "do"), ("never", "seen")]:
        outcomes = [*model.followers[()], "unknown"]
        assert sum(
            model.probability((*context, word)) for word in outcomes
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, training, order, tmp_path):
    rng = random.Random(2)
    texts = [
        *training[:5],
        *EDGE_CASE_TEXTS,
        "ba NEW do",
        generate_prose(rng, 80),
        generate_prose(rng, 30_000),
    ]
    train_language_model(
        make_documents_df(spark, training),
        str(tmp_path / "a model"),
        order=order,
        shard_bytes=30_000,
    )
    model = load_language_model(spark, str(tmp_path / "a model"))
    reference = ReferenceKneserNey(training, order)
    documents_df = make_documents_df(spark, texts).withColumns(
        {"score": F.lit("old"), "fields": F.lit(7)}
    )
    rows = with_perplexity(documents_df, model).orderBy("doc_id").collect()

    assert model.shards > 1
    assert [row.score for row in rows] == pytest.approx(
        [reference.score(text) for text in texts], rel=1e-9
    )
    counts = Counter(
        token for text in training for token in [*split_words(text, lower=True), END]
    )
    assert (model.train_tokens, model.vocabulary_size) == (counts.total(), len(counts))
    for row, text in zip(rows, texts):
        token_counts = [
            counts[token] for token in [*split_words(text, lower=True), END]
        ]
        laplace_score = sum(
            math.log10((count + 1) / (model.train_tokens + len(counts) + 1))
            for count in token_counts
        )
        assert (row.n_tokens, row.n_known, row.fields) == (
            len(token_counts),
            sum(map(bool, token_counts)),
            7,
        )
        assert (row.base_score, row.perplexity) == pytest.approx(
            (laplace_score, 10 ** (-row.score / len(token_counts)))
        )


def test_scores_match_reference_when_model_exceeds_block_and_memory_limits(
    spark, training, monkeypatch
):
    monkeypatch.setattr(hash_arrays, "_MOST_BLOCKS", 3)
    model = train_language_model(make_documents_df(spark, training), shard_bytes=12_000)
    reference = ReferenceKneserNey(training, 3)
    texts = [
        *training[:3],
        *EDGE_CASE_TEXTS * 2,
        "ba NEW do",
        generate_prose(random.Random(3), 5000),
    ]
    documents_df = make_documents_df(spark, texts).withColumn("number", F.lit(7))
    rows = collect_sorted(
        with_perplexity(documents_df, model, max_mapped_bytes=1000),
        "doc_id",
        "number",
        "score",
    )
    assert model.shards > 3
    assert rows == [
        (doc_id, 7, pytest.approx(reference.score(text), rel=1e-9))
        for doc_id, text in enumerate(texts)
    ]


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    scored_df = with_perplexity(
        make_documents_df(spark, ["a b", None]),
        train_language_model(make_documents_df(spark, [])),
    )
    assert collect_sorted(scored_df, "n_tokens", "n_known", "score") == [
        (1, 0, 0.0),
        (3, 0, 0.0),
    ]


def test_training_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "precious").touch()
    with pytest.raises(FileExistsError):
        train_language_model(make_documents_df(spark, ["a"]), str(tmp_path))
