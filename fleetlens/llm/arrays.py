"""Shared NumPy helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from itertools import combinations, pairwise

import numpy as np


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``values`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(values)])


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])[
            : len(sorted_values)
        ]
    )


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size exceeds ``limit`` by at most their last item's size."""
    starts = find_run_starts(prefix_sums(sizes)[:-1] // limit).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers, packing the index into each key for a much faster sort."""
    index_bits = len(keys).bit_length()
    keys = keys.astype(np.uint64, copy=False)
    overflow_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed = np.sort(
        keys >> overflow_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    order = (packed & (1 << index_bits) - 1).view(np.int64)
    return order[np.argsort(keys[order], kind="stable")] if overflow_bits else order


def find_in_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(targets.shape, -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def iter_matching_index_pairs(
    probes: np.ndarray, keys: np.ndarray, limit: int = 1 << 19
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield all (index in ``probes``, index in ``keys``) pairs with equal values, in batches of about ``limit``."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    starts = np.searchsorted(sorted_keys, probes, "left")
    lengths = np.searchsorted(sorted_keys, probes, "right") - starts
    for batch in iter_bounded_slices(lengths, limit):
        yield np.repeat(np.arange(batch.start, batch.stop), lengths[batch]), order[
            concat_ranges(starts[batch], lengths[batch])
        ]


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash of each row of unsigned 64-bit ``columns``. The hash depends on column order."""
    state = np.uint64(0)
    for column in columns:
        # The increment, shifts and multipliers of the SplitMix64 generator.
        state = (state ^ column) + np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> 30
        state *= np.uint64(0xBF58476D1CE4E5B9)
        state ^= state >> 27
        state *= np.uint64(0x94D049BB133111EB)
        state ^= state >> 31
    return state


def to_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of 64 bits, least significant first."""
    return np.unpackbits(
        np.ascontiguousarray(values).view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def from_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits.ravel(), bitorder="little").view(np.uint64)


def generate_flip_masks(width: int, radius: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``radius`` bits set, or an empty array for a negative radius."""
    flips = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
