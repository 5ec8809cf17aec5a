"""A NumPy implementation of a convolutional text classifier (Kim, 2014) with hashed word embeddings.

A word vector is the sum of the hashed embeddings of the word and its prefixes, so unseen forms of a known
stem are recognised. Filters of several widths are convolved over the full text. Their activations are
max-pooled both directly and after sum pooling over sliding windows (passages), which distinguishes an isolated
word from a dense cluster regardless of text length. The pooled features feed a logistic output layer.
Embeddings are stored only for hashes seen in training.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlens.llm.arrays import (
    iter_bounded_slices,
    find_in_sorted,
    prefix_sums,
    sigmoid,
    concat_ranges,
)
from fleetlens.llm.columns import iter_text_batches
from fleetlens.llm.words import Words, hash_strings

# Lengths of the prefixes embedded in addition to the full word.
_PREFIX_LENGTHS = (4, 5, 6)
# Words per convolution chunk, which bounds memory usage for very long texts.
_WORDS_AT_ONCE = 1 << 12
# Maximum words per gradient micro-batch. A longer text gets its own micro-batch and is not split.
_TRAIN_BATCH_SIZE = 1 << 16
# Sliding window stride in words. Passage lengths are rounded up to a multiple of it.
_STRIDE = 16
# Added to both lengths when scaling a short text's activation sum up to a full passage.
_SMOOTHING_WORDS = 64
# Cap on the occurrences of a word counted per text, so no single text dominates its confidence score.
_USES_PER_TEXT = 3


@dataclass(frozen=True)
class NetworkConfig:
    hash_bits: int = 32
    dimensions: int = 12
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    passages: tuple[int, ...] = (64, 256)
    steps: int = 400
    batch_texts: int = 32
    seed: int = 0


class _Stream(NamedTuple):
    """Texts padded to whole strides and concatenated as ``vectors[codes]``; ``firsts`` holds their starting strides."""

    vectors: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(
        cls, vectors: np.ndarray, codes: np.ndarray, lengths: np.ndarray, max_width: int
    ) -> "_Stream":
        """Build a stream with padding code -1, left-padding each text so that no filter spans two texts."""
        strides = (lengths + max_width - 1) // _STRIDE + 1
        starts = prefix_sums(strides)[:-1]
        padded = np.full(strides.sum() * _STRIDE + max_width, -1)
        padded[concat_ranges(starts * _STRIDE + max_width - 1, lengths)] = codes
        return cls(
            np.pad(vectors, ((0, 1), (0, 0))),
            padded,
            lengths,
            starts,
            np.arange(len(lengths)).repeat(strides),
        )


class TextNetwork:
    """Binary text CNN. Row 0 of ``embeddings`` is the zero vector used for padding and unknown hashes."""

    def __init__(
        self, config: NetworkConfig, hashes: np.ndarray, confidence: np.ndarray
    ):
        """Initialise embedding dimension 0 to ``confidence``, as max pooling only passes gradients to argmax words."""
        rng = np.random.default_rng(config.seed)
        self.shape = config
        self.hashes = hashes
        self.span = max(config.widths)
        self.embeddings = np.zeros((len(hashes) + 1, config.dimensions), np.float32)
        self.embeddings[1:] = 0.01 * rng.standard_normal(
            (len(hashes), config.dimensions), np.float32
        )
        self.embeddings[1:, 0] = confidence
        widths = np.repeat(config.widths, config.filters_per_width)
        # All filters are stored at the maximum width; narrower ones are zero-masked beyond their own width.
        self.reach = np.repeat(
            np.arange(self.span) < widths[:, None], config.dimensions, axis=1
        )
        filters = 0.1 * rng.standard_normal(self.reach.shape)
        filters[:, :: config.dimensions] = (
            rng.uniform(0.5, 1.5, (len(widths), self.span)) / widths[:, None]
        )
        self.filters = (filters * self.reach).astype(np.float32)
        self.filter_bias = -rng.uniform(0, 0.5, len(widths)).astype(np.float32)
        self.passage_strides = [-(-n_words // _STRIDE) for n_words in config.passages]
        n_features = (1 + len(config.passages)) * len(widths)
        self.output = np.full(n_features, 4 / n_features)
        self.output_bias = np.array([-2.0])

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        weights: np.ndarray,
        config: NetworkConfig,
    ) -> "TextNetwork":
        """Train on ``texts`` with frequency ``weights``. With no training data, all texts score below 0.5."""
        batches = [
            Words.split(batch).folded() for batch in iter_text_batches(texts, 1 << 20)
        ]
        batch_hashes = [_hash_words(words, config.hash_bits) for words in batches]
        network = cls(
            config, *_compute_feature_confidence(batches, batch_hashes, labels)
        )
        encoded = [
            rows
            for words, hashes in zip(batches, batch_hashes)
            for rows in network._encode(words, hashes)
        ]
        if encoded:
            network._descend(encoded, labels, weights)
        return network

    def score(self, texts: pa.Array) -> pa.Array:
        words = Words.split(texts).folded()
        vectors = self._vectors(self._rows(_hash_words(words, self.shape.hash_bits)))
        stream = _Stream.of(vectors, words.codes, words.lengths, self.span)
        pooled = np.maximum.reduceat(self._levels(stream), stream.firsts)
        return pa.array(self._read_out(pooled * self._stretch(stream))[1])

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        return (
            (find_in_sorted(self.hashes, unique_hashes) + 1)
            .astype(np.int32)[inverse]
            .reshape(hashes.shape)
        )

    def _encode(self, words: Words, hashes: np.ndarray) -> list[np.ndarray]:
        return np.split(self._rows(hashes)[:, words.codes], words.bounds[1:-1], axis=1)

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(indices, axis=0) for indices in rows)

    def _convolve(
        self, stream: _Stream, strides: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the window codes, window vectors and ReLU activations, ordered by offset in stride, then stride."""
        codes = stream.codes[
            (np.arange(_STRIDE)[:, None] + strides * _STRIDE)[:, :, None]
            + np.arange(self.span)
        ]
        windows = stream.vectors.take(codes, axis=0).reshape(
            _STRIDE, len(strides), self.filters.shape[1]
        )
        activations = np.empty(
            (_STRIDE, len(strides), len(self.filters)), self.filters.dtype
        )
        # Use one matrix product per stride: a single large one would round differently from batch to batch.
        np.matmul(
            windows.swapaxes(0, 1),
            np.ascontiguousarray(self.filters.T),
            out=activations.swapaxes(0, 1),
        )
        activations += self.filter_bias
        return (
            codes,
            windows.reshape(-1, self.filters.shape[1]),
            np.maximum(activations, 0, out=activations),
        )

    def _levels(self, stream: _Stream) -> np.ndarray:
        """Return pooled activations indexed by (stride, level, filter).

        Level 0 is the maximum within the stride; the other levels are sums over the passages starting at it.
        """
        strides = np.arange(len(stream.owners))
        levels = np.zeros(
            (len(strides), 1 + len(self.passage_strides), len(self.filters)),
            self.filters.dtype,
        )
        sums = np.zeros((len(strides) + 1, len(self.filters)), self.filters.dtype)
        for chunk in iter_bounded_slices(
            np.full(len(strides), _STRIDE), _WORDS_AT_ONCE
        ):
            activations = self._convolve(stream, strides[chunk])[2]
            levels[chunk, 0], sums[chunk] = activations.max(axis=0), activations.sum(
                axis=0
            )
        ends = np.append(stream.firsts[1:], len(strides))[stream.owners]
        for level, length in enumerate(self.passage_strides, start=1):
            shifted_strides = (
                np.where(strides + offset < ends, strides + offset, -1)
                for offset in range(length)
            )
            levels[:, level] = sum(
                sums.take(indices, axis=0) for indices in shifted_strides
            )
        return levels

    def _stretch(self, stream: _Stream) -> np.ndarray:
        n_words = np.array([0, *self.passage_strides])[:, None] * _STRIDE
        return (n_words + _SMOOTHING_WORDS) / (
            np.minimum(n_words, stream.lengths[:, None, None]) + _SMOOTHING_WORDS
        )

    def _read_out(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.log1p(pooled).reshape(-1, len(self.output))
        return hidden, sigmoid((hidden * self.output).sum(axis=1) + self.output_bias)

    def gradients(
        self, texts: list[np.ndarray], labels: np.ndarray, weights: np.ndarray
    ) -> tuple:
        """Return weighted cross-entropy gradients as (dense gradients, embedding row indices, per-row gradients)."""
        rows = np.hstack(texts)
        lengths = np.array([text.shape[1] for text in texts])
        stream = _Stream.of(
            self._vectors(rows), np.arange(rows.shape[1]), lengths, self.span
        )
        levels = self._levels(stream)
        scale = self._stretch(stream)
        pooled = np.maximum.reduceat(levels, stream.firsts)
        hidden, scores = self._read_out(pooled * scale)
        grad_logits = (scores - labels) * weights
        grad_pooled = (
            np.outer(grad_logits, self.output).reshape(pooled.shape)
            * scale
            / (1 + pooled * scale)
            * (pooled > 0)
        )

        strides = np.arange(len(levels))[:, None, None]
        argmax_strides = np.minimum.reduceat(
            np.where(levels == pooled[stream.owners], strides, len(levels)),
            stream.firsts,
        )
        stride_offsets = strides - argmax_strides[stream.owners]
        in_window = (stride_offsets >= 0) & (
            stride_offsets < np.array([1, *self.passage_strides])[:, None]
        )
        grad_levels = in_window * grad_pooled.astype(levels.dtype)[stream.owners]
        active_strides = np.flatnonzero(grad_levels.any(axis=(1, 2)))

        codes, windows, activations = self._convolve(stream, active_strides)
        is_max = np.arange(_STRIDE)[:, None, None] == activations.argmax(axis=0)
        grad_conv = (activations > 0) * (
            is_max * grad_levels[active_strides, 0]
            + grad_levels[active_strides, 1:].sum(axis=1)
        )
        grad_conv = grad_conv.reshape(-1, len(self.filters))
        dense_grads = [
            grad_conv.T @ windows * self.reach,
            grad_conv.sum(axis=0),
            grad_logits @ hidden,
        ]

        grad_words = np.zeros_like(stream.vectors)
        for offset, filters in enumerate(np.split(self.filters, self.span, axis=1)):
            grad_words[codes[:, :, offset].ravel()] += grad_conv @ filters
        feature_types, positions = np.nonzero(rows * grad_words[:-1].any(axis=1))
        return (
            [*dense_grads, grad_logits.sum(keepdims=True)],
            rows[feature_types, positions],
            grad_words.take(positions, axis=0),
        )

    def _descend(
        self, texts: list[np.ndarray], labels: np.ndarray, weights: np.ndarray
    ) -> None:
        """Optimise dense parameters with Adam and embeddings with plain SGD, which keeps rare-word updates small."""
        rng = np.random.default_rng(self.shape.seed)
        parameters = [self.filters, self.filter_bias, self.output, self.output_bias]
        moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
        weights = weights / weights.mean() / self.shape.batch_texts
        lengths = np.array([text.shape[1] for text in texts])
        for step in range(1, self.shape.steps + 1):
            indices = rng.integers(len(texts), size=self.shape.batch_texts)
            micro_batches = (
                indices[chunk]
                for chunk in iter_bounded_slices(lengths[indices], _TRAIN_BATCH_SIZE)
            )
            batch_grads = (
                self.gradients([texts[i] for i in batch], labels[batch], weights[batch])
                for batch in micro_batches
            )
            dense_grads, rows, sparse_grads = zip(*batch_grads)
            lr_decay = 1 - (step - 1) / self.shape.steps
            for parameter, gradient, (mean, mean_sq) in zip(
                parameters, map(sum, zip(*dense_grads)), moments
            ):
                mean += 0.1 * (gradient - mean)
                mean_sq += 0.01 * (gradient**2 - mean_sq)
                parameter -= (
                    0.05
                    * lr_decay
                    * mean
                    / (1 - 0.9**step)
                    / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
                )
            rows = np.concatenate(rows)
            updates = 0.05 * lr_decay * np.vstack(sparse_grads)
            for dimension, update in zip(self.embeddings.T, updates.T):
                np.subtract.at(dimension, rows, update)


def _hash_words(words: Words, bits: int) -> np.ndarray:
    """Hash the vocabulary, returning one row for the full words and one per prefix length."""
    rows = [hash_strings(words.vocabulary)]
    for prefix_length in _PREFIX_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(
            words.vocabulary, 0, prefix_length
        ).dictionary_encode()
        rows.append(
            hash_strings(prefixes.dictionary, seed=prefix_length)[
                prefixes.indices.to_numpy()
            ]
        )
    return np.array(rows) >> 64 - bits


def _compute_feature_confidence(
    batches: list[Words], batch_hashes: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes found in at least two texts and the confidence, from 0 to 1, that each indicates label 1.

    Confidence is the normalised amount by which the Wilson lower bound of a hash's positive rate exceeds the base rate.
    """
    hashes, counts, text_offset = np.empty(0, np.uint64), np.empty((3, 0)), 0
    for words, rows in zip(batches, batch_hashes):
        unique_hashes, codes = np.unique(rows, return_inverse=True)
        pair_keys = (
            codes.reshape(rows.shape)[:, words.codes] * len(words.lengths)
            + words.owners
        )
        pair_keys, freqs = np.unique(pair_keys, return_counts=True)
        (codes, text_indices), freqs = np.divmod(
            pair_keys, len(words.lengths)
        ), np.minimum(freqs, _USES_PER_TEXT)
        batch_counts = [
            np.bincount(codes, weights, len(unique_hashes))
            for weights in (None, freqs, freqs * labels[text_offset + text_indices])
        ]
        hashes, inverse = np.unique(
            np.concatenate([hashes, unique_hashes]), return_inverse=True
        )
        counts = np.array(
            [
                np.bincount(inverse, row, len(hashes))
                for row in np.hstack([counts, batch_counts])
            ]
        )
        text_offset += len(words.lengths)
    base_rate = (counts[2].sum() + 1) / (counts[1].sum() + 2)
    hashes, (freqs, positives) = hashes[counts[0] > 1], counts[1:, counts[0] > 1]
    z_score = 3
    margin = z_score * np.sqrt(positives * (freqs - positives) / freqs + z_score**2 / 4)
    lower_bound = (positives + z_score**2 / 2 - margin) / (freqs + z_score**2)
    return hashes, np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)
