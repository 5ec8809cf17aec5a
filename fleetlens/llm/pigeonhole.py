"""Exact similarity search over 64-bit fingerprints within a Hamming radius, using the generalised pigeonhole principle.

Split the bits into partitions and give each a threshold of at least -1. If the sum of (threshold + 1) exceeds
the radius, any fingerprint within the radius is within the threshold in at least one partition
(Qin et al., "GPH: similarity search in Hamming space", 2018). Any such allocation finds every match, so each
fingerprint uses the one with the lowest estimated cost, and may skip a partition with many candidates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.folders import materialize
from fleetlens.llm.arrays import iter_matching_index_pairs, generate_flip_masks, to_bits
from fleetlens.llm.columns import look_up
from fleetlens.operators.kernels import union_sets

# Candidate counts are estimated from exact histograms over partition slices of at most this many bits.
_SLICE_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 20
# Average number of fingerprints whose rows are processed per applyInArrow call.
_FINGERPRINTS_PER_CELL = 2000


@dataclass(frozen=True)
class ProbePlan:
    """``nearby[p][s][v, d]`` is the fraction of fingerprints ``d`` bits from ``v`` in partition ``p``, slice ``s``."""

    radius: int
    total: int
    partitions: list[np.ndarray]
    nearby: list[list[np.ndarray]]

    def costs(self, bits: np.ndarray, partition: int) -> np.ndarray:
        """Estimate each fingerprint's probe and verification cost at thresholds -1 to ``radius``."""
        n_distances = self.radius + 1
        counts = np.zeros((len(bits), n_distances))
        counts[:, 0] = self.total
        for bit_indices, nearby in zip(
            _split_bit_slices(self.partitions[partition]), self.nearby[partition]
        ):
            fractions = nearby[_project_bits(bits, bit_indices)]
            counts = np.stack(
                [
                    (counts[:, : d + 1] * fractions[:, d::-1]).sum(axis=1)
                    for d in range(n_distances)
                ],
                axis=1,
            )
        probe_counts = np.array(
            [
                comb(len(self.partitions[partition]), distance)
                for distance in range(n_distances)
            ]
        )
        return np.pad(
            np.cumsum(counts + _PROBE_COST * probe_counts, axis=1), ((0, 0), (1, 0))
        )

    def thresholds(self, bits: np.ndarray) -> np.ndarray:
        """Return the lowest-cost valid thresholds, one row per partition, using dynamic programming on their sum."""
        budget, choices = self.radius + 1, []
        min_costs = self.costs(bits, 0)
        for partition in range(1, len(self.partitions)):
            costs = self.costs(bits, partition)
            options = [
                costs[:, : allocated + 1] + min_costs[:, allocated::-1]
                for allocated in range(budget + 1)
            ]
            choices.append(
                np.stack([option.argmin(axis=1) for option in options], axis=1)
            )
            min_costs = np.stack([option.min(axis=1) for option in options], axis=1)
        remaining = np.full(len(bits), budget)
        allocations = []
        for choice in reversed(choices):
            allocations.append(choice[np.arange(len(bits)), remaining])
            remaining = remaining - allocations[-1]
        return np.array([remaining, *reversed(allocations)]) - 1

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each fingerprint and partition, yield a bucket member row and a probe per bucket within the threshold."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            bits = to_bits(fingerprints)
            for partition, (bit_indices, thresholds) in enumerate(
                zip(self.partitions, self.thresholds(bits))
            ):
                values = _project_bits(bits, bit_indices)
                yield self._rows(partition, values, fingerprints, probing=False)
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    selected = thresholds == threshold
                    masks = generate_flip_masks(len(bit_indices), threshold)
                    probe_values = (values[selected, None] ^ masks).ravel()
                    yield self._rows(
                        partition,
                        probe_values,
                        np.repeat(fingerprints[selected], len(masks)),
                        probing=True,
                    )

    def _rows(
        self,
        partition: int,
        values: np.ndarray,
        fingerprints: np.ndarray,
        probing: bool,
    ) -> pa.RecordBatch:
        buckets = (values * len(self.partitions) + partition).view(np.int64)
        return pa.record_batch(
            {
                "bucket": buckets,
                "fingerprint": fingerprints,
                "probing": np.full(len(buckets), probing),
            }
        )


def choose_partition_count(n_fingerprints: int, radius: int) -> int:
    """Return the lowest-cost number of bit partitions, assuming uniformly distributed fingerprints.

    Narrow partitions need fewer probes, while wide partitions produce fewer candidates.
    """

    def estimate_cost(n_partitions: int) -> float:
        widths, budgets = (
            map(len, np.array_split(range(total), n_partitions))
            for total in (64, radius + 1)
        )
        probes = (
            (width, comb(width, flips))
            for width, budget in zip(widths, budgets)
            for flips in range(budget)
        )
        return _PROBE_COST * n_partitions + sum(
            n_probes * (_PROBE_COST + n_fingerprints / 2**width)
            for width, n_probes in probes
        )

    return min(range(2, 65), key=estimate_cost)


def plan_probes(
    fingerprints: DataFrame, radius: int, partitions: int | None = None
) -> ProbePlan:
    """Group correlated bits and build a value histogram for each slice, in two passes over all ``fingerprints``."""

    def count_co_occurrences(bits: np.ndarray) -> np.ndarray:
        with_ones = np.pad(bits, ((0, 0), (0, 1)), constant_values=1).astype(np.float64)
        return with_ones.T @ with_ones

    co_occurrences = _sum_batch_counts(fingerprints, count_co_occurrences, (65, 65))
    total = int(co_occurrences[64, 64])
    partitions = partitions or choose_partition_count(total, radius)
    groups = _group_correlated_bits(
        co_occurrences[:64, :64] / max(total, 1), partitions
    )
    slices = [
        bit_indices for group in groups for bit_indices in _split_bit_slices(group)
    ]

    def compute_histograms(bits: np.ndarray) -> np.ndarray:
        values = (
            _project_bits(bits, bit_indices).astype(np.int64) for bit_indices in slices
        )
        return np.array(
            [np.bincount(value, minlength=1 << _SLICE_BITS) for value in values]
        )

    fractions = iter(
        _sum_batch_counts(
            fingerprints, compute_histograms, (len(slices), 1 << _SLICE_BITS)
        )
        / max(total, 1)
    )
    nearby = [
        [
            _sum_shares_by_distance(next(fractions), len(bit_indices), radius)
            for bit_indices in _split_bit_slices(group)
        ]
        for group in groups
    ]
    return ProbePlan(radius, total, groups, nearby)


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    *,
    partitions: int | None = None,
    tile_rows: int = 1024
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the graph of all pairs within ``radius`` bits.

    ``fingerprints`` must have one column of distinct longs. Each task verifies its candidates and returns a
    spanning forest rather than all pairs. Buckets with more than ``tile_rows`` members or probes are split into
    tiles such that every probe is still compared with every member. The number of bit ``partitions`` affects
    performance but not the components, and defaults to :func:`choose_partition_count`.
    """
    fingerprints = fingerprints.toDF("fingerprint")
    plan = plan_probes(fingerprints, radius, partitions)
    entries = fingerprints.mapInArrow(
        plan.entries, "bucket long, fingerprint long, probing boolean"
    )

    side_filters = {"members": ~F.col("probing"), "probes": F.col("probing")}
    split_counts = F.struct(
        *(
            F.ceil(F.count_if(condition) / tile_rows).alias(side)
            for side, condition in side_filters.items()
        )
    )
    skewed_buckets = (
        entries.groupBy("bucket")
        .agg(split_counts.alias("cuts"))
        .filter(F.greatest("cuts.members", "cuts.probes") > 1)
    )

    def explode_salts(side: str) -> Column:
        n_splits = F.greatest(F.col("cuts")[side], F.lit(1))
        salt = F.array(F.pmod(F.xxhash64("fingerprint"), n_splits))
        return F.explode(
            F.when(side_filters[side], salt).otherwise(
                F.sequence(F.lit(0), n_splits - 1)
            )
        )

    tile_key = F.when(F.col("cuts").isNull(), F.col("bucket")).otherwise(
        F.xxhash64("bucket", "row", "column")
    )
    tiles = (
        look_up(entries, F.col("bucket"), materialize(skewed_buckets), "cuts")
        .withColumn("row", explode_salts("members"))
        .withColumn("column", explode_salts("probes"))
        .select(tile_key.alias("tile"), "fingerprint", "probing")
    )

    def verify_candidates(group: pa.Table) -> pa.Table:
        return _find_spanning_edges(
            *(group[name].to_numpy() for name in ("tile", "fingerprint", "probing")),
            radius
        )

    group_key = F.pmod(
        F.xxhash64("tile"), F.lit(plan.total // _FINGERPRINTS_PER_CELL + 1)
    )
    return (
        tiles.withColumn("cell", group_key)
        .groupBy("cell")
        .applyInArrow(verify_candidates, "a long, b long")
    )


def _find_spanning_edges(
    tiles: np.ndarray, fingerprints: np.ndarray, probing: np.ndarray, radius: int
) -> pa.Table:
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    probes = node_indices[probing]
    members = node_indices[~probing]
    roots = np.arange(len(nodes))
    for probe_indices, member_indices in iter_matching_index_pairs(
        tiles[probing], tiles[~probing]
    ):
        src = probes[probe_indices]
        dst = members[member_indices]
        within_radius = (
            np.bitwise_count((nodes[src] ^ nodes[dst]).view(np.uint64)) <= radius
        )
        union_sets(roots, src[within_radius], dst[within_radius])
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _sum_batch_counts(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``count_fn`` to each batch and sum the resulting count arrays, which have a fixed ``shape``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(to_bits(batch["fingerprint"].to_numpy())) for batch in batches),
            np.zeros(shape),
        ).ravel()
        yield pa.record_batch(
            {
                "place": np.flatnonzero(counts),
                "count": counts[counts > 0].astype(np.int64),
            }
        )

    sums = (
        fingerprints.mapInArrow(count_partition, "place long, count long")
        .groupBy("place")
        .sum("count")
        .toArrow()
    )
    totals = np.zeros(shape)
    totals.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return totals


def _group_correlated_bits(joint_probs: np.ndarray, n_groups: int) -> list[np.ndarray]:
    """Greedily cluster the bits into groups of near-equal size.

    Each group is seeded with the most correlated unassigned bit and grows by the bit most correlated with the group.
    """
    means = np.diag(joint_probs)
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    abs_correlation = np.abs(joint_probs - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    np.fill_diagonal(abs_correlation, 0)
    unassigned, groups = list(range(64)), []
    for size in map(len, np.array_split(unassigned, n_groups)):
        group = [
            unassigned.pop(
                int(
                    abs_correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
                )
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(
                    int(abs_correlation[np.ix_(unassigned, group)].sum(axis=1).argmax())
                )
            )
        groups.append(np.array(group))
    return groups


def _split_bit_slices(bit_indices: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bit_indices, -(-len(bit_indices) // _SLICE_BITS))


def _project_bits(bits: np.ndarray, bit_indices: np.ndarray) -> np.ndarray:
    return bits[:, bit_indices] @ (1 << np.arange(len(bit_indices), dtype=np.uint64))


def _sum_shares_by_distance(
    fractions: np.ndarray, width: int, radius: int
) -> np.ndarray:
    masks = generate_flip_masks(width, radius)
    values = np.arange(1 << width, dtype=np.uint64)
    return fractions[values[:, None] ^ masks] @ (
        np.bitwise_count(masks)[:, None] == np.arange(radius + 1)
    )
