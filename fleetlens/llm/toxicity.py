"""Toxicity scores from a convolutional network, with a decision threshold for each language."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.folders import materialize
from fleetlens.llm.columns import look_up, map_texts, iter_text_batches, text_or_empty
from fleetlens.llm.text_cnn import NetworkConfig, TextNetwork

DEFAULT_THRESHOLD = 0.5
# Thresholds are multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 100


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: NetworkConfig = NetworkConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample_rows: int = 8000,
    sample_bytes: int = 24 << 20,
) -> TextNetwork:
    """Train on distinct, untruncated labelled texts, capped at ``sample_rows`` rows and ``sample_bytes`` in total.

    Each class gets half of both limits and is reweighted to its true proportion. Texts are sampled by hash, so
    the fit is deterministic, and only sampled texts are shuffled. Labels other than 0 and 1 or without a matching
    document are ignored. A text with conflicting labels counts as toxic, and a null text is treated as empty.
    """
    return _fit_network(
        _draw_sample(documents, labels, doc_id, text, label, sample_rows, sample_bytes),
        config,
    )


def cross_fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: NetworkConfig = NetworkConfig(),
    *,
    folds: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample_rows: int = 8000,
    sample_bytes: int = 24 << 20,
) -> tuple[TextNetwork, DataFrame]:
    """Return the :func:`fit_toxicity_model` model and an out-of-fold ``unseen_score`` for each training text.

    Scores are keyed by ``lot`` and come from a network trained on the other ``folds``. Duplicate texts share a
    :func:`text_sampling_hash`, so no text is scored by a network that was trained on it.
    """
    sample = _draw_sample(
        documents, labels, doc_id, text, label, sample_rows, sample_bytes
    )
    label_order = np.argsort(sample["label"].to_numpy(), kind="stable")
    scores = []
    for fold in range(min(folds, len(sample))):
        is_holdout = np.isin(np.arange(len(sample)), label_order[fold::folds])
        network = _fit_network(sample.filter(~is_holdout), config)
        holdout = sample.filter(is_holdout)
        batches = iter_text_batches(holdout["text"].combine_chunks(), 1 << 20)
        scores += zip(
            holdout["lot"].to_pylist(),
            pa.chunked_array(map(network.score, batches)).to_pylist(),
        )
    return _fit_network(sample, config), documents.sparkSession.createDataFrame(
        scores, "lot long, unseen_score double"
    )


def text_sampling_hash(text: str = "text") -> Column:
    """Return the hash used to sample texts for training."""
    return F.xxhash64(text_or_empty(text))


def _draw_sample(
    documents: DataFrame,
    labels: DataFrame,
    doc_id: str,
    text: str,
    label: str,
    sample_rows: int,
    sample_bytes: int,
) -> pa.Table:
    texts = documents.select(
        F.col(doc_id).alias("id"), text_or_empty(text).alias("text")
    )
    texts = texts.withColumns(
        {"lot": text_sampling_hash(), "size": F.octet_length("text")}
    )
    doc_labels = labels.select(
        F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")
    )
    candidates = texts.join(
        doc_labels.filter(F.col("label").isin(0, 1)).distinct(), "id"
    ).filter(F.col("size") <= sample_bytes // 2)
    candidates = materialize(
        candidates.groupBy("lot", "size").agg(F.max("label").alias("label"))
    )

    def sample_class(label_value: int) -> pa.Table:
        rows = (
            candidates.filter(F.col("label") == label_value)
            .orderBy("lot")
            .limit(sample_rows // 2)
            .toArrow()
        )
        return rows.filter(np.cumsum(rows["size"].to_numpy()) <= sample_bytes // 2)

    sampled_keys = documents.sparkSession.createDataFrame(
        pa.concat_tables([sample_class(0), sample_class(1)]).to_pylist(),
        candidates.schema,
    )
    sample = (
        texts.join(F.broadcast(sampled_keys), ["lot", "size"])
        .select("lot", "text", "label")
        .distinct()
    )
    sample = sample.toArrow().sort_by("lot")

    class_counts = dict(candidates.groupBy("label").count().collect())
    targets = sample["label"].to_numpy()
    class_weights = np.array(
        [class_counts.get(0, 0), class_counts.get(1, 0)]
    ) / np.maximum(np.bincount(targets, minlength=2), 1)
    return sample.append_column("weight", pa.array(class_weights[targets]))


def _fit_network(sample: pa.Table, config: NetworkConfig) -> TextNetwork:
    targets = sample["label"].to_numpy()
    weights = sample["weight"].to_numpy()
    return TextNetwork.fit(sample["text"].combine_chunks(), targets, weights, config)


def with_toxicity(
    documents: DataFrame, model: TextNetwork, *, text: str = "text", name: str = "score"
) -> DataFrame:
    """Add or replace the column ``name`` with a toxicity score from 0 to 1 that depends only on the full text.

    A null text is scored as empty. The model's size is bounded by its training sample.
    """
    return documents.withColumn(name, map_texts(text, model.score, "double"))


def calibrate_thresholds(
    scored: DataFrame,
    *,
    language: str = "lang",
    label: str = "toxic",
    score: str = "score",
    min_examples: int = 10,
) -> DataFrame:
    """Return the ``threshold`` that maximises F1 per ``language``. All ``scored`` rows must be held out from training.

    Ties go to the threshold nearest the default, then to the lower one. Null counts as its own language. Languages
    with fewer than ``min_examples`` of either class are omitted. Windows run over a score histogram, not raw rows.
    """
    score_bin = F.least(
        F.floor(F.col(score) * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    )
    label_value = F.col(label).cast("int")
    histogram = (
        scored.filter(F.col(score).isNotNull())
        .groupBy(F.col(language).alias("language"), score_bin.alias("step"))
        .agg(
            F.count_if(label_value == 1).alias("toxic"),
            F.count_if(label_value == 0).alias("clean"),
        )
    )
    language_window = Window.partitionBy("language")
    descending_window = language_window.orderBy(F.desc("step"))
    min_equivalent_bin = F.lead("step", default=-1).over(descending_window) + 1
    nearest_default = F.greatest(
        min_equivalent_bin, F.least(F.lit(DEFAULT_THRESHOLD * _THRESHOLD_STEPS), "step")
    )
    candidates = histogram.select(
        "language",
        (nearest_default / _THRESHOLD_STEPS).alias("at"),
        F.sum("toxic").over(descending_window).alias("caught"),
        F.sum("clean").over(descending_window).alias("wronged"),
        F.sum("toxic").over(language_window).alias("toxic"),
        F.sum("clean").over(language_window).alias("clean"),
    ).filter(F.least("toxic", "clean") >= max(min_examples, 1))
    f1 = 2 * F.col("caught") / (F.col("caught") + F.col("wronged") + F.col("toxic"))
    sort_key = F.struct(-f1, F.abs(F.col("at") - DEFAULT_THRESHOLD), "at")
    return candidates.groupBy("language").agg(
        F.min_by("at", sort_key).alias("threshold")
    )


def with_verdict(
    scored: DataFrame,
    thresholds: DataFrame,
    *,
    language: str = "lang",
    score: str = "score",
) -> DataFrame:
    """Add the ``threshold`` for each row's language, or the default, and ``flagged`` for scores at or above it."""
    joined = look_up(scored, F.col(language), thresholds, "threshold").fillna(
        DEFAULT_THRESHOLD, ["threshold"]
    )
    return joined.withColumn("flagged", F.col(score) >= F.col("threshold"))
