"""A weakly supervised quality classifier that needs no labelled data.

Several overlapping labelling functions vote on each text or abstain. Expectation-maximisation estimates their
accuracies from their agreement over the whole corpus (Dawid and Skene, 1979). The posterior given the votes is
then the soft label for a logistic regression on hashed features, which also scores texts that get no vote.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.folders import materialize
from fleetlens.llm.arrays import hash_columns, find_run_starts, sigmoid
from fleetlens.llm.columns import map_texts, unique_column_name
from fleetlens.llm.words import Words, hash_strings

# Feature hashing buckets: one range for word shapes, and one for the words themselves.
_SHAPE_FEATURES = _WORD_FEATURES = 256
# Added to a text's word count in every ratio, so that very short texts provide only weak evidence.
_SMOOTHING_WORDS = 2
# Prior for each labelling function: a pseudo-count of votes and their accuracy.
_PRIOR_VOTES, _PRIOR_ACCURACY = 10, 0.8
# Processing a batch takes about 30 times its size in memory.
_BATCH_BYTES = 2 << 20


class _TextBatch:
    """Shared inputs for labelling functions and features. A word shape collapses each character-class run to a symbol."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words.split(texts)
        shapes = words.vocabulary
        for pattern, symbol in ((r"[\p{Ll}\p{Lo}\p{Lm}\pM]+", "a"), (r"\pN+", "0")):
            shapes = pc.replace_substring_regex(shapes, pattern, symbol)
        encoded = shapes.dictionary_encode()
        cased_shapes = pc.replace_substring_regex(
            encoded.dictionary, r"[\p{Lu}\p{Lt}]", "A"
        )
        self.shapes = pc.replace_substring_regex(cased_shapes, "AA+", "AA")
        self.shape_codes = encoded.indices.to_numpy()[words.codes]
        self.owners = words.owners
        self.opens_text = np.diff(self.owners, prepend=-1) != 0
        self.echoes = (np.diff(words.codes, prepend=-1) == 0) & ~self.opens_text
        self.repeated = words.in_repeated_window(3)

    def shaped(self, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(self.shapes, pattern).to_numpy(
            zero_copy_only=False
        )[self.shape_codes]

    def share(self, mask: np.ndarray) -> np.ndarray:
        return self.words.total(mask) / (self.words.lengths + _SMOOTHING_WORDS)

    @cached_property
    def irregular(self) -> np.ndarray:
        """The fraction of words that are not plain words with ordinary punctuation, or that repeat the previous word."""
        return self.share(
            ~self.shaped(r"^[\"'(¿¡\p{Pi}]?(A?a|A)(['’-]A?a)*[\"')\p{Pf}]?[.,;:!?]?$")
            | self.echoes
        )

    @cached_property
    def sentence_rate(self) -> np.ndarray:
        """Sentence boundaries per word, excluding repeated passages."""
        after_sentence_end = np.roll(self.shaped("a[.!?]$"), 1) & ~self.opens_text
        return self.share(
            after_sentence_end & self.shaped("^Aa[.,]?$") & ~self.repeated
        )

    @cached_property
    def variety(self) -> np.ndarray:
        """Lexical diversity: distinct words relative to the Heaps' law estimate for prose of the same length."""
        vocab_size = len(self.words.vocabulary)
        text_word_keys = np.sort(self.owners * vocab_size + self.words.codes)
        distinct_counts = np.bincount(
            text_word_keys[find_run_starts(text_word_keys)] // max(vocab_size, 1),
            minlength=len(self.words.lengths),
        )
        return (distinct_counts + _SMOOTHING_WORDS) / (
            self.words.lengths + _SMOOTHING_WORDS
        ) ** 0.75


def _vote(
    good: np.ndarray | bool = False, bad: np.ndarray | bool = False
) -> np.ndarray:
    return np.where(bad, -1, good).astype(np.int8)


LABELLING_FUNCTIONS = {
    "symbols": lambda t: _vote(bad=t.share(t.shaped(r"[#*$%&|<>{}^~=\\]")) > 0.25),
    "punctuation_runs": lambda t: _vote(bad=t.share(t.shaped("[^aA0]{2}")) > 0.4),
    "shouting": lambda t: _vote(bad=t.share(t.shaped("^[^a]*AA[^a]*$")) > 0.5),
    "letterless_words": lambda t: _vote(bad=t.share(~t.shaped("[aA]")) > 0.3),
    "stutter": lambda t: _vote(bad=t.share(t.echoes) > 0.3),
    "repeated_phrases": lambda t: _vote(bad=t.share(t.repeated) > 0.7),
    "small_vocabulary": lambda t: _vote(bad=t.variety < 0.6),
    "plain_words": lambda t: _vote(
        good=(t.irregular < 0.2) & (t.share(t.repeated) < 0.7), bad=t.irregular > 0.4
    ),
    "sentences": lambda t: _vote(
        good=t.sentence_rate > 0.02,
        bad=(t.sentence_rate < 0.002) & (t.words.lengths > 200),
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts, and the accuracy of each labelling function when it does not abstain."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Run expectation-maximisation on the distinct rows of ``votes`` (1 good, -1 bad, 0 abstain) and their counts."""
        model = cls(0.5, np.full(votes.shape[1], _PRIOR_ACCURACY))
        for _ in range(200):
            p_good = model.posterior(votes)
            expected_correct = counts @ np.where(
                votes > 0, p_good[:, None], (votes < 0) * (1 - p_good[:, None])
            )
            accuracies = (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
                counts @ (votes != 0) + _PRIOR_VOTES
            )
            model = cls((counts @ p_good + 1) / (counts.sum() + 2), accuracies)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        return sigmoid(_logit(self.good_share) + votes @ _logit(self.accuracies))


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        batch = _TextBatch(texts)
        return pa.array(
            sigmoid(_extract_features(batch) @ self.weights) * (batch.words.lengths > 0)
        )


def fit_quality_model(
    documents: DataFrame, *, text: str = "text", sample_rows: int = 8000
) -> QualityModel:
    """Fit the label model on all non-blank texts, and the classifier on at most ``sample_rows`` distinct ones.

    The driver collects only the counts of at most 3 ** len(LABELLING_FUNCTIONS) vote patterns, and 2 kB of features
    per sampled text regardless of its length. Texts are sampled by hash, so the fit is deterministic.
    """
    texts = documents.select(F.col(text).alias("text")).filter(
        F.col("text").rlike(r"\S")
    )
    votes = map_texts(
        "text",
        lambda batch: _serialize_matrix(_build_label_matrix(_TextBatch(batch))),
        "binary",
        _BATCH_BYTES,
    )
    features = map_texts(
        "text",
        lambda batch: _serialize_matrix(_extract_features(_TextBatch(batch))),
        "binary",
        _BATCH_BYTES,
    )
    text_votes = materialize(
        texts.select(F.xxhash64("text").alias("lot"), votes.alias("votes"))
    )

    pattern_counts = text_votes.groupBy("votes").count().toArrow().sort_by("votes")
    label_model = LabelModel.fit(
        _deserialize_matrix(pattern_counts["votes"], np.int8, len(LABELLING_FUNCTIONS)),
        pattern_counts["count"].to_numpy(),
    )

    hash_cutoff = (
        text_votes.select("lot")
        .distinct()
        .orderBy("lot")
        .limit(sample_rows)
        .agg(F.max("lot"))
        .first()[0]
    )
    sampled_texts = texts.filter(F.xxhash64("text") <= hash_cutoff).distinct()
    sample = (
        sampled_texts.select(votes.alias("votes"), features.alias("features"))
        .toArrow()
        .sort_by("features")
    )
    soft_labels = label_model.posterior(
        _deserialize_matrix(sample["votes"], np.int8, len(LABELLING_FUNCTIONS))
    )
    feature_matrix = _deserialize_matrix(
        sample["features"], np.float32, _SHAPE_FEATURES + _WORD_FEATURES + 1
    )
    return QualityModel(label_model, _fit_logistic(feature_matrix, soft_labels))


def with_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    text: str = "text",
    threshold: float = 0.5
) -> DataFrame:
    """Add or replace the ``quality_score`` (0 to 1) and ``kept`` columns.

    Null and blank texts score 0. The threshold is inclusive, and identical texts get identical scores.
    """
    scored = documents.withColumn(
        "quality_score", map_texts(text, model.score, "double", _BATCH_BYTES)
    )
    return scored.withColumn("kept", F.col("quality_score") >= threshold)


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    *,
    text: str = "text",
    threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`with_quality` marks as ``kept``, preserving the input schema."""
    score_col = unique_column_name(documents, "score")
    scored = documents.withColumn(
        score_col, map_texts(text, model.score, "double", _BATCH_BYTES)
    )
    return scored.filter(F.col(score_col) >= threshold).drop(score_col)


def _build_label_matrix(batch: _TextBatch) -> np.ndarray:
    return np.column_stack(
        [labelling_fn(batch) for labelling_fn in LABELLING_FUNCTIONS.values()]
    )


def _extract_features(batch: _TextBatch) -> np.ndarray:
    """Return relative frequencies of hashed word shapes, shape bigrams, repetition types and words, plus a bias term."""
    shape_hashes = hash_strings(batch.shapes)[batch.shape_codes]
    repetition = (batch.echoes + 2 * batch.repeated).astype(np.uint64)
    shape_features = [
        shape_hashes,
        hash_columns([np.roll(shape_hashes, 1) * ~batch.opens_text, shape_hashes]),
        hash_columns([repetition]),
    ]
    word_buckets = (
        hash_strings(batch.words.vocabulary) % _WORD_FEATURES + _SHAPE_FEATURES
    )[batch.words.codes]
    lengths = batch.words.lengths
    num_features = _SHAPE_FEATURES + _WORD_FEATURES + 1
    counts = np.zeros((len(lengths), num_features), np.float32)
    for buckets in (
        *(hashes % _SHAPE_FEATURES for hashes in shape_features),
        word_buckets,
    ):
        counts += np.bincount(
            batch.owners * num_features + buckets.view(np.int64), minlength=counts.size
        ).reshape(-1, num_features)
    counts /= np.maximum(lengths, 1)[:, None]
    counts[:, -1] = 1
    return counts


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    """Minimise cross-entropy on soft ``targets`` with Newton's method, halving any step that increases the loss."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (np.logaddexp(0, logits) - targets * logits).sum() + l2_penalty * (
            weights @ weights
        ) / 2

    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probabilities = sigmoid(features @ weights)
        scaled = (
            features
            * np.sqrt(probabilities * (1 - probabilities)).astype(np.float32)[:, None]
        )
        hessian = scaled.T @ scaled + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, (probabilities - targets) @ features + l2_penalty * weights
        )
        while np.abs(step).max() > 1e-4 and loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() <= 1e-4:
            break
    return weights


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _serialize_matrix(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _deserialize_matrix(
    rows: pa.ChunkedArray, dtype: type, num_columns: int
) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(-1, num_columns)
