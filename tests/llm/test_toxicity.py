import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import queries, text_cnn
from fleetlens.llm.text_cnn import NetworkConfig, TextNetwork
from fleetlens.llm.toxicity import (
    calibrate_thresholds,
    cross_fit_toxicity_model,
    fit_toxicity_model,
    text_sampling_hash,
    with_toxicity,
    with_verdict,
)
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    write_corpus,
)

# Synthetic placeholders for insults.
INSULTS = ["grumblewit", "grumblesop", "grumbleton", "snarf"]


def generate_text_with_phrases(
    rng: random.Random, phrases: list[str], max_words: int = 60
) -> str:
    words = generate_prose(rng, rng.randint(5, max_words)).split()
    for phrase in phrases:
        words.insert(rng.randint(0, len(words)), phrase)
    return " ".join(words)


def test_classifies_unseen_documents_using_full_text(spark):
    rng = random.Random(1)

    def generate_examples(count: int) -> list[str]:
        return [
            generate_text_with_phrases(rng, rng.sample(INSULTS, 2 * (index % 5 == 0)))
            for index in range(count)
        ]

    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    labels += [*labels[:9], (None, 1), (9999, 1), (1, None), (2, 7), (400, 0), (401, 0)]
    training_dfs = make_documents_df(
        spark, generate_examples(400) + EDGE_CASE_TEXTS
    ), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit_toxicity_model(*training_dfs, NetworkConfig(steps=150), sample_rows=300)

    long_text = generate_prose(rng, 60_000)
    cases = {
        long_text: False,
        f"{long_text} SNARF, grumblewit!": True,
        "you grumblefrog, grumbletoad": True,
    }
    cases |= {
        text: index % 5 == 0 for index, text in enumerate(generate_examples(100))
    } | dict.fromkeys(EDGE_CASE_TEXTS, False)
    documents_df = make_documents_df(spark, list(cases)).withColumn(
        "score", F.lit("old")
    )
    scores = [
        score
        for _, score in collect_sorted(
            with_toxicity(documents_df, model), "doc_id", "score"
        )
    ]
    assert [score >= 0.5 for score in scores] == list(cases.values())
    assert 0 <= min(scores) and max(scores) <= 1


def test_wide_filters_learn_toxic_phrase_of_individually_benign_words():
    rng = random.Random(2)
    labels = np.arange(900) % 2
    texts = pa.array(
        [
            generate_text_with_phrases(
                rng, ["get lost"] if label else ["lost", "get"], 15
            )
            for label in labels
        ]
    )
    network = TextNetwork.fit(texts[:700], labels[:700], np.ones(700), NetworkConfig())
    assert ((network.score(texts[700:]).to_numpy() >= 0.5) == labels[700:]).mean() > 0.9


def test_distinguishes_clustered_from_dispersed_insults():
    rng = random.Random(3)
    labels = np.arange(300) % 3 == 0
    texts = [
        generate_text_with_phrases(rng, rng.choices(INSULTS, k=6 if label else 1), 250)
        for label in labels
    ]
    network = TextNetwork.fit(
        pa.array(texts), labels.astype(int), np.ones(300), NetworkConfig(steps=150)
    )

    insults = rng.choices(INSULTS, k=8)
    clustered_text = f"{generate_prose(rng, 20_000)} {generate_text_with_phrases(rng, insults, 100)} {generate_prose(rng, 4000)}"
    dispersed_text = " ".join(
        f"{generate_prose(rng, 3000)} {insult}" for insult in insults
    )
    assert list(
        network.score(pa.array([clustered_text, dispersed_text])).to_numpy() >= 0.5
    ) == [True, False]


def test_scores_are_independent_of_batching_and_chunk_size(monkeypatch):
    rng = random.Random(4)
    labels = np.arange(40) % 2
    texts = pa.array(
        [
            generate_text_with_phrases(rng, rng.choices(INSULTS, k=9 * label), 900)
            for label in labels
        ]
    )
    network = TextNetwork.fit(texts, labels, np.ones(40), NetworkConfig(steps=5))
    scores = network.score(texts).to_pylist()
    assert [
        network.score(texts[index : index + 1])[0].as_py() for index in range(40)
    ] == scores
    monkeypatch.setattr(text_cnn, "_WORDS_AT_ONCE", 37)
    assert network.score(texts).to_pylist() == pytest.approx(scores, rel=1e-5)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(5)
    config = NetworkConfig(dimensions=3, filters_per_width=2, passages=(16, 40))
    network = TextNetwork(
        config, np.arange(9, dtype=np.uint64), rng.uniform(-0.5, 0.5, 9)
    )
    for name in ("embeddings", "filters", "filter_bias"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    texts = [rng.integers(10, size=(4, length)) for length in (90, 0, 14, 30)]
    ones = np.ones(4)

    def estimate_derivative(parameter: np.ndarray, direction: np.ndarray) -> float:
        losses = []
        for step in (1e-6, -1e-6):
            parameter += step * direction
            errors = [
                network.gradients([text], ones[:1], ones[:1])[0][-1] for text in texts
            ]
            losses.append(-np.log1p(errors).sum())
            parameter -= step * direction
        return (losses[0] - losses[1]) / 2e-6

    dense_grads, embedding_rows, sparse_grads = network.gradients(texts, ones, ones)
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, embedding_rows, sparse_grads)
    parameters = [
        network.filters,
        network.filter_bias,
        network.output,
        network.output_bias,
        network.embeddings[1:],
    ]
    for parameter, gradient, trainable_mask in zip(
        parameters, [*dense_grads, embedding_grads[1:]], [network.reach, 1, 1, 1, 1]
    ):
        direction = rng.standard_normal(parameter.shape) * trainable_mask
        assert gradient.any() and (gradient * direction).sum() == pytest.approx(
            estimate_derivative(parameter, direction), rel=1e-4
        )


def test_calibrates_thresholds_per_language(spark):
    examples_by_language = {
        "shy": [(0.305, 1), (0.105, 0)],
        "loud": [(0.95, 1), (0.705, 0)],
        "plain": [(1.0, 1), (0.0, 0)],
        None: [(0.205, 1), (0.195, 0), (0.9, None), (None, 1)],
    }
    rows = [
        (language, *example)
        for language, examples in examples_by_language.items()
        for example in examples * 10
    ]
    scored_df = spark.createDataFrame(
        [*rows, ("rare", 0.3, 1), ("rare", 0.1, 0)],
        "lang string, score double, toxic int",
    )
    thresholds_df = calibrate_thresholds(scored_df)
    assert collect_sorted(thresholds_df) == [
        (None, 0.2),
        ("loud", 0.71),
        ("plain", 0.5),
        ("shy", 0.3),
    ]
    misclassified_df = with_verdict(scored_df, thresholds_df).filter(
        F.col("flagged").cast("int") != F.col("toxic")
    )
    assert collect_sorted(misclassified_df, "lang", "threshold") == [("rare", 0.5)]


def test_calibration_uses_out_of_fold_scores_for_all_training_labels(
    spark, tmp_path, monkeypatch
):
    rng, captured_dfs = random.Random(6), []
    labels = [(doc_id, 1, int(doc_id % 3 == 0)) for doc_id in range(60)]
    documents = [
        (doc_id, generate_text_with_phrases(rng, INSULTS * toxic), "de")
        for doc_id, _, toxic in labels
    ]

    def calibrate_spy(scored_df):
        captured_dfs.append(scored_df)
        return calibrate_thresholds(scored_df)

    monkeypatch.setattr(queries, "calibrate_thresholds", calibrate_spy)
    result_df = queries.toxicity_scores(
        spark, write_corpus(tmp_path, documents=documents, labels=labels)
    )
    in_sample = collect_sorted(result_df.filter("not held_out"), "doc_id", "score")
    out_of_fold = collect_sorted(captured_dfs[0], "doc_id", "score")
    assert [doc_id for doc_id, _ in out_of_fold] == [doc_id for doc_id, _ in in_sample]
    assert set(out_of_fold).isdisjoint(in_sample)
    assert collect_sorted(calibrate_thresholds(captured_dfs[0]), "language") == [
        ("de",)
    ]


def test_out_of_fold_scores_have_no_label_leakage(spark):
    rng = random.Random(7)
    texts = [generate_prose(rng, 12) for _ in range(150)] * 2
    labels = [rng.randrange(2) for _ in range(150)] * 2
    documents_df = make_documents_df(spark, texts)
    labels_df = spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")
    model, out_of_fold_df = cross_fit_toxicity_model(documents_df, labels_df)
    scored_df = (
        with_toxicity(documents_df, model)
        .withColumn("lot", text_sampling_hash())
        .join(out_of_fold_df, "lot")
    )
    _, in_sample_scores, out_of_fold_scores = np.array(
        collect_sorted(scored_df, "doc_id", "score", "unseen_score")
    ).T
    assert (
        ((out_of_fold_scores >= 0.5) == labels).mean()
        < 0.65
        < ((in_sample_scores >= 0.5) == labels).mean()
    )
