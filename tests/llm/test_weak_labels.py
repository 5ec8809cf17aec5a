import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm.weak_labels import (
    LabelModel,
    drop_low_quality,
    fit_quality_model,
    with_quality,
)
from tests.helpers import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose

# Synthetic corruptions used to generate low-quality text.
CORRUPTIONS = [
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:8] for _ in range(15)),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(words[:12] * 20),
]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = np.where(rng.random(30_000) < 0.7, 1, -1)
    votes = np.where(rng.random((30_000, 5)) < accuracies, 1, -1) * true_labels[:, None]
    model = LabelModel.fit(
        *np.unique(votes * (rng.random(votes.shape) < 0.6), axis=0, return_counts=True)
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_drops_only_low_quality_documents_on_unseen_data(spark):
    rng = random.Random(2)

    def generate_corrupted_texts(n_per_corruption: int) -> list[str]:
        return [
            corrupt(generate_prose(rng, rng.randint(40, 300)).split())
            for corrupt in CORRUPTIONS * n_per_corruption
        ]

    def generate_clean_texts(count: int) -> list[str]:
        return [generate_prose(rng, rng.randint(5, 300)) for _ in range(count)]

    model = fit_quality_model(
        make_documents_df(
            spark,
            [
                *generate_clean_texts(400),
                *generate_corrupted_texts(15),
                *EDGE_CASE_TEXTS * 2,
            ],
        ),
        sample_rows=350,
    )
    clean_texts = [*generate_clean_texts(100), generate_prose(rng, 20_000)]
    low_quality_texts = [*generate_corrupted_texts(6), None, "", " \n"]
    documents_df = make_documents_df(
        spark, clean_texts + low_quality_texts
    ).withColumns({"score": F.lit("mine"), "kept": F.lit("old")})
    assert collect_sorted(drop_low_quality(documents_df, model), "doc_id", "score") == [
        (doc_id, "mine") for doc_id in range(len(clean_texts))
    ]
    scored_rows = collect_sorted(
        with_quality(documents_df, model), "doc_id", "kept", "quality_score"
    )
    assert [kept for _, kept, _ in scored_rows] == [True] * len(clean_texts) + [
        False
    ] * len(low_quality_texts)
    assert [score for *_, score in scored_rows[-3:]] == [0, 0, 0]


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(3)
    documents_df = make_documents_df(
        spark, [generate_prose(rng, rng.randint(1, 200)) for _ in range(150)]
    )
    assert (
        drop_low_quality(documents_df, fit_quality_model(documents_df)).count() == 150
    )
