"""Detect benchmark items in training documents, including copies with case changes or light edits.

Texts are compared as word shingles, ignoring case and punctuation. Each shingle is weighted by its character
count, because longer words are rarer and more discriminative. For each distinct item length, a sliding window
of that length moves over the document one word at a time and is fingerprinted with SimHash. Multi-index
hashing (Norouzi, Punjani and Fleet, 2012) then finds every window within a Hamming radius of an item, and
these candidates are verified with the exact weighted Jaccard similarity.

A window cannot pass verification if most of its shingles appear in no item of that length. Such windows are
pruned before fingerprinting, which saves most of the work without affecting the results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.folders import create_temp_folder
from fleetlens.llm import arrays
from fleetlens.llm.columns import (
    as_struct,
    map_texts,
    unique_column_name,
    text_or_empty,
)
from fleetlens.llm.files import memory_map_arrays, write_arrays
from fleetlens.llm.words import Words, hash_strings

# Maximum weight that a single word contributes to a shingle.
_MAX_WORD_WEIGHT = 12
# Number of shingles per batch when unpacking hashes to bits or comparing against items.
_SHINGLE_BATCH_SIZE = 1 << 15
_PREFILTER_BITS = 23
# Estimated probability that a window exactly at the similarity threshold falls outside the radius.
_FALSE_NEGATIVE_RATE = 1e-3
# Use a plain dict because functools.cache cannot be pickled by value for Spark tasks.
_FLIP_MASK_CACHE: dict[tuple[int, int], np.ndarray] = {}


def _similarity_to_radius(similarity: float) -> int:
    """Return the smallest Hamming radius that misses at most ``_FALSE_NEGATIVE_RATE`` of windows at this similarity.

    Two texts with equal weight and Jaccard similarity J have a cosine similarity of about 2J / (1 + J), and each
    bit of their fingerprints differs with probability angle / pi (Charikar, 2002).
    """
    p_flip = math.acos(2 * similarity / (1 + similarity)) / math.pi
    cdf = accumulate(
        math.comb(64, bits) * p_flip**bits * (1 - p_flip) ** (64 - bits)
        for bits in range(64)
    )
    return sum(recall < 1 - _FALSE_NEGATIVE_RATE for recall in cdf)


@dataclass(frozen=True)
class MatchRule:
    """Matching parameters. The default radius is derived from ``min_similarity``: 29 bits at 0.5, fewer above it."""

    shingle_words: int = 2
    radius: int | None = None
    blocks: int = 5
    min_similarity: float = 0.5

    def __post_init__(self) -> None:
        if self.radius is None:
            object.__setattr__(
                self, "radius", _similarity_to_radius(self.min_similarity)
            )


def with_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    *,
    text: str = "text",
    name: str = "matches",
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Add column ``name`` with the ``benchmark`` items (``item_id``, ``text``) found in each document, best first.

    Each match describes the window most similar to the item, with ties broken by earliest position:
    ``similarity``, ``item_id``, ``first_word`` and ``n_words``. A document shorter than an item is treated as a
    single window. Null texts and texts shorter than one shingle never match. Benchmark items are deduplicated;
    duplicate documents are preserved.

    The benchmark is indexed in the shared folder, with about ``shard_bytes`` of items per shard, and search tasks
    memory-map the shards. The documents are read once and never shuffled, regardless of benchmark size.
    """
    index = _index_benchmark(benchmark, rule, shard_bytes)
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    return_type = f"array<struct<similarity:double,item_id:{id_type},first_word:long,n_words:long>>"
    matches = map_texts(text, index.search, return_type, batch_bytes=2 << 20)
    return documents.withColumn(name, F.sort_array(matches, asc=False))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    *,
    text: str = "text",
) -> DataFrame:
    """Return the rows for which :func:`with_benchmark_matches` finds no match, preserving the input schema."""
    name = unique_column_name(documents, "matches")
    return (
        with_benchmark_matches(documents, benchmark, rule, text=text, name=name)
        .filter(F.size(name) == 0)
        .drop(name)
    )


def find_pairs_within_radius(
    queries: np.ndarray, indexed: np.ndarray, radius: int, n_blocks: int
) -> Iterator[tuple]:
    """Yield batches of unique (``queries`` index, ``indexed`` index) pairs within Hamming distance ``radius``.

    Each such pair differs by at most ``radius // n_blocks`` bits in at least one block. Only the first such block
    emits the pair, which avoids duplicates.
    """
    if len(queries) > len(indexed):
        yield from (
            pair[::-1]
            for pair in find_pairs_within_radius(indexed, queries, radius, n_blocks)
        )
        return
    block_radius = radius // n_blocks
    previous_masks = []
    for low, high in pairwise(64 * block // n_blocks for block in range(n_blocks + 1)):
        mask = np.uint64((1 << high) - (1 << low))
        flips = _get_flip_masks(high - low, block_radius) << low
        for probe_idx, match_idx in arrays.iter_matching_index_pairs(
            ((queries & mask)[:, None] ^ flips).ravel(), indexed & mask
        ):
            query_idx = probe_idx // len(flips)
            diff_bits = queries[query_idx] ^ indexed[match_idx]
            is_new_match = np.bitwise_count(diff_bits) <= radius
            for previous_mask in previous_masks:
                is_new_match &= (
                    np.bitwise_count(diff_bits & previous_mask) > block_radius
                )
            yield query_idx[is_new_match], match_idx[is_new_match]
        previous_masks.append(mask)


def _get_flip_masks(width: int, radius: int) -> np.ndarray:
    if (width, radius) not in _FLIP_MASK_CACHE:
        _FLIP_MASK_CACHE[width, radius] = arrays.generate_flip_masks(width, radius)
    return _FLIP_MASK_CACHE[width, radius]


def _index_benchmark(
    benchmark: DataFrame, rule: MatchRule, shard_bytes: int
) -> "_BenchmarkIndex":
    spark = benchmark.sparkSession
    items = benchmark.select("item_id", text_or_empty("text").alias("text")).distinct()
    n_shards = (
        items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    ) // shard_bytes + 1
    index = _BenchmarkIndex(
        create_temp_folder(spark, "benchmark-index").uri, n_shards, rule
    )

    def write_shard(group: pa.Table) -> pa.Table:
        shard = _ItemShard.of(
            group["item_id"].combine_chunks(), group["text"].combine_chunks(), rule
        )
        shard.write(index.shard_uri(group["shard"][0].as_py()))
        return group.select(["shard"]).slice(0, 0)

    # Add an empty placeholder item per shard so that every shard is written. Empty items never match.
    placeholders = spark.range(n_shards).select(F.lit(None), F.lit(""), "id")
    sharded = items.withColumn(
        "shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    ).union(placeholders)
    shard_writes = (
        sharded.repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(write_shard, "shard long")
    )
    shard_writes.write.format("noop").mode("append").save()
    return index


@dataclass
class _BenchmarkIndex:
    """Handle to a sharded benchmark index. Each task lazily memory-maps the shards on its first search."""

    uri: str
    shards: int
    rule: MatchRule

    def shard_uri(self, shard: int) -> str:
        return f"{self.uri}/items-{shard:06d}.arrow"

    @cached_property
    def _mapped(self) -> list["_ItemShard"]:
        return [
            _ItemShard.mapped(self.shard_uri(shard), self.rule)
            for shard in range(self.shards)
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        shingles = _Shingles.of(texts, self.rule.shingle_words)
        doc_idx, matches = zip(*(shard.search(shingles) for shard in self._mapped))
        doc_idx = np.concatenate(doc_idx)
        offsets = arrays.prefix_sums(np.bincount(doc_idx, minlength=len(texts))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.concat_arrays(matches).take(np.argsort(doc_idx))
        )


class _Shingles(NamedTuple):
    """Flattened shingles for a batch of texts. ``weight_before`` holds the prefix sums of their weights."""

    hashes: np.ndarray
    weights: np.ndarray
    weight_before: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "_Shingles":
        words = Words.split(texts).folded()
        counts = np.maximum(words.lengths - shingle_words + 1, 0)
        starts = arrays.concat_ranges(words.bounds[:-1], counts)
        word_codes = [words.codes[starts + offset] for offset in range(shingle_words)]
        word_hashes = hash_strings(words.vocabulary)
        word_weights = np.minimum(
            pc.utf8_length(words.vocabulary).to_numpy(), _MAX_WORD_WEIGHT
        ).astype(np.int32)
        weights = sum(word_weights[codes] for codes in word_codes)
        hashes = arrays.hash_columns(word_hashes[codes] for codes in word_codes)
        return cls(
            hashes, weights, arrays.prefix_sums(weights), arrays.prefix_sums(counts)
        )

    def votes_before(self, positions: np.ndarray) -> np.ndarray:
        """Return prefix sums of the weighted SimHash bit votes at ``positions``, for constant-time window totals."""
        votes = np.zeros((len(positions) + 1, 64), np.int32)
        votes[1:] = (
            2 * arrays.to_bits(self.hashes[positions]).view(np.int8) - 1
        ) * self.weights[positions, None]
        return np.cumsum(votes, axis=0, out=votes)


class _ItemShard(NamedTuple):
    """One shard of the benchmark index.

    ``shingles`` holds the distinct shingle hashes, ``sieve`` is a prefilter on their high bits, and ``held`` holds
    a sorted composite (item, shingle) key for each occurrence. For each shingle, ``length_bits`` is a bitmask of
    the lengths, modulo 64, of the items that contain it.
    """

    rule: MatchRule
    ids: pa.Array
    lengths: np.ndarray
    weights: np.ndarray
    fingerprints: np.ndarray
    shingles: np.ndarray
    sieve: np.ndarray
    held: np.ndarray
    length_bits: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array, rule: MatchRule) -> "_ItemShard":
        items = _Shingles.of(texts, rule.shingle_words)
        lengths = np.diff(items.bounds)
        weights = np.diff(items.weight_before[items.bounds])
        fingerprints = np.zeros(len(ids), np.uint64)
        for batch in arrays.iter_bounded_slices(lengths, _SHINGLE_BATCH_SIZE):
            offsets = items.bounds[batch.start : batch.stop + 1]
            votes = items.votes_before(np.arange(offsets[0], offsets[-1]))
            fingerprints[batch] = arrays.from_bits(
                np.diff(votes[offsets - offsets[0]], axis=0) > 0
            )
        shingles, codes = np.unique(items.hashes, return_inverse=True)
        prefilter = np.zeros(1 << _PREFILTER_BITS, np.uint8)
        prefilter[shingles >> 64 - _PREFILTER_BITS] = 1
        item_shingle_keys = np.sort(
            np.repeat(np.arange(len(ids)), lengths) * len(shingles) + codes
        )
        length_bits = np.zeros(len(shingles), np.uint64)
        np.bitwise_or.at(length_bits, codes, np.repeat(_length_bit(lengths), lengths))
        return cls(
            rule,
            ids,
            lengths,
            weights,
            fingerprints,
            shingles,
            prefilter,
            item_shingle_keys,
            length_bits,
        )

    @classmethod
    def mapped(cls, uri: str, rule: MatchRule) -> "_ItemShard":
        ids, *numeric_arrays = memory_map_arrays(uri)
        return cls(rule, ids, *(array.to_numpy() for array in numeric_arrays))

    def write(self, uri: str) -> None:
        write_arrays(
            uri,
            {name: array for name, array in self._asdict().items() if name != "rule"},
        )

    def search(self, shingles: _Shingles) -> tuple[np.ndarray, pa.Array]:
        """Return (document indices, matches), with the best match for each matching (document, item) pair."""
        best = np.empty((5, 0))
        for verified in self._verified(shingles):
            best = _select_best_match_per_item(np.hstack([best, verified]))
        doc_idx, item_idx, starts, stops = best[:4].astype(np.int64)
        matches = as_struct(
            similarity=best[4].copy(),
            item_id=self.ids.take(item_idx),
            first_word=starts - shingles.bounds[doc_idx],
            n_words=stops - starts + self.rule.shingle_words - 1,
        )
        return doc_idx, matches

    def _verified(self, shingles: _Shingles) -> Iterator[np.ndarray]:
        """Yield verified matches as matrices whose rows are document index, item index, start, stop and similarity."""
        codes = np.full(len(shingles.hashes), -1)
        prefilter_hits = np.flatnonzero(
            self.sieve[(shingles.hashes >> 64 - _PREFILTER_BITS).view(np.int64)]
        )
        codes[prefilter_hits] = arrays.find_in_sorted(
            self.shingles, shingles.hashes[prefilter_hits]
        )
        for length, doc_idx, starts, stops, fingerprints in self._windows(
            shingles, codes
        ):
            same_length = np.flatnonzero(self.lengths == length)
            for pairs in find_pairs_within_radius(
                self.fingerprints[same_length],
                fingerprints,
                self.rule.radius,
                self.rule.blocks,
            ):
                for batch in arrays.iter_bounded_slices(
                    np.full(len(pairs[0]), length), _SHINGLE_BATCH_SIZE
                ):
                    item_idx = same_length[pairs[0][batch]]
                    windows = pairs[1][batch]
                    similarity = self._similarity(
                        shingles, codes, item_idx, starts[windows], stops[windows]
                    )
                    candidates = np.array(
                        [
                            doc_idx[windows],
                            item_idx,
                            starts[windows],
                            stops[windows],
                            similarity,
                        ]
                    )
                    if (is_match := similarity >= self.rule.min_similarity).any():
                        yield candidates[:, is_match]

    def _windows(self, shingles: _Shingles, codes: np.ndarray) -> Iterator[tuple]:
        """For each item length, yield fingerprinted windows that share enough weight with items of that length."""
        lengths = np.unique(self.lengths[self.lengths > 0])
        if not len(lengths):
            return
        # Subtract a small tolerance so that rounding errors keep a borderline window rather than prune it.
        in_index = codes >= 0
        threshold = self.rule.min_similarity - 1e-6
        excess = arrays.prefix_sums(shingles.weights * (in_index - threshold))
        doc_ends = np.repeat(shingles.bounds[1:], np.diff(shingles.bounds))
        min_stops = np.minimum(np.arange(len(in_index)) + lengths[0], doc_ends)
        candidate_starts = np.flatnonzero(
            np.maximum.accumulate(excess[::-1])[::-1][min_stops] >= excess[:-1]
        )

        span_sizes = np.minimum(
            np.diff(candidate_starts, append=len(in_index)), lengths[-1]
        )
        for batch in arrays.iter_bounded_slices(span_sizes, _SHINGLE_BATCH_SIZE):
            starts = candidate_starts[batch]
            positions = arrays.concat_ranges(
                starts, np.minimum(np.diff(starts, append=len(in_index)), lengths[-1])
            )
            votes = shingles.votes_before(positions)
            rows = np.searchsorted(positions, starts)
            doc_idx = np.searchsorted(shingles.bounds, starts, "right") - 1
            weights = shingles.weights[positions]
            length_bits = self.length_bits[codes[positions]] * in_index[positions]
            max_sizes = doc_ends[starts] - starts
            for length in lengths:
                sizes = np.minimum(length, max_sizes)
                excess_for_length = arrays.prefix_sums(
                    weights * ((length_bits & _length_bit(length) > 0) - threshold)
                )
                if (
                    eligible := excess_for_length[rows + sizes]
                    >= excess_for_length[rows]
                ).any():
                    fingerprints = arrays.from_bits(
                        votes[rows[eligible] + sizes[eligible]] > votes[rows[eligible]]
                    )
                    yield length, doc_idx[eligible], starts[eligible], starts[
                        eligible
                    ] + sizes[eligible], fingerprints

    def _similarity(
        self,
        shingles: _Shingles,
        codes: np.ndarray,
        item_idx: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Compute weighted multiset Jaccard similarity, using each shingle's minimum count as the intersection."""
        pairs = np.repeat(np.arange(len(item_idx)), stops - starts)
        positions = arrays.concat_ranges(starts, stops - starts)
        pairs = pairs[codes[positions] >= 0]
        positions = positions[codes[positions] >= 0]
        pair_shingle_keys = pairs * len(self.shingles) + codes[positions]
        _, first_idx, window_counts = np.unique(
            pair_shingle_keys, return_index=True, return_counts=True
        )
        pairs = pairs[first_idx]
        positions = positions[first_idx]
        lookup_keys = item_idx[pairs] * len(self.shingles) + codes[positions]
        item_counts = np.searchsorted(
            self.held, lookup_keys, "right"
        ) - np.searchsorted(self.held, lookup_keys, "left")
        overlap = np.bincount(
            pairs,
            np.minimum(window_counts, item_counts) * shingles.weights[positions],
            len(item_idx),
        )
        return overlap / (
            shingles.weight_before[stops]
            - shingles.weight_before[starts]
            + self.weights[item_idx]
            - overlap
        )


def _length_bit(lengths: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (lengths % 64).astype(np.uint64)


def _select_best_match_per_item(matches: np.ndarray) -> np.ndarray:
    doc_idx, item_idx, starts, _, similarity = matches
    matches = matches[:, np.lexsort((starts, -similarity, item_idx, doc_idx))]
    return matches[:, np.diff(matches[:2], prepend=-1).any(axis=0)]
