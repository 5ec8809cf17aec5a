"""Best-fit-decreasing packing of token pieces into sequences, planned from a histogram of piece lengths.

Pieces of equal length are interchangeable, as are sequences with equal remaining capacity, so the plan assigns
whole runs of both (Krell et al., 2021). It is equivalent to placing pieces one by one across the corpus,
but its size depends only on the capacity. Each piece is then mapped to a slot by its rank within its length.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.folders import materialize
from fleetlens.llm.columns import unique_column_name
from fleetlens.operators.ranking import with_prefix_sums

# Broadcast plans with up to this many runs (about 50 bytes each); larger plans use a shuffle join.
_MAX_BROADCAST_RUNS = 200_000


class PackingRun(NamedTuple):
    """Assigns ``pieces`` of one ``length``, from ``first_rank``, to consecutive sequences, ``per_sequence`` to each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[PackingRun]:
    """Assign pieces, longest first, to the fullest sequence they fit in, opening a new sequence if there is none."""
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    runs = []
    free_sizes = []
    open_ranges = defaultdict(list)
    n_sequences = 0

    def add_open_range(free_size: int, first_sequence: int, count: int) -> None:
        if free_size and count:
            if not open_ranges[free_size]:
                insort(free_sizes, free_size)
            open_ranges[free_size].append((first_sequence, count))

    for length, n_pieces in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_remaining := n_pieces - n_placed:
            if (best_fit_idx := bisect_left(free_sizes, length)) < len(free_sizes):
                free_size = free_sizes[best_fit_idx]
                first_sequence, count = open_ranges[free_size].pop()
                if not open_ranges[free_size]:
                    del free_sizes[best_fit_idx]
            else:
                free_size, first_sequence, count = (
                    capacity,
                    n_sequences,
                    max(n_remaining // (capacity // length), 1),
                )
                n_sequences += count
            per_sequence = min(free_size // length, n_remaining)
            n_filled = min(count, n_remaining // per_sequence)
            runs.append(
                PackingRun(
                    length,
                    n_placed,
                    n_filled * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_size,
                )
            )
            n_placed += n_filled * per_sequence
            add_open_range(free_size, first_sequence + n_filled, count - n_filled)
            add_open_range(free_size - per_sequence * length, first_sequence, n_filled)
    return runs


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or replace the ``sequence_id`` and ``offset`` columns of ``pieces`` (``doc_id``, ``piece``, ``length``).

    Sequences are numbered from 0 and filled without gaps. Equal-length pieces are ranked by document and piece, and
    duplicate rows each get a slot. Ranks are computed over ordered slices to avoid skew from frequent lengths.
    """
    pieces = pieces.drop("sequence_id", "offset")
    sort_key = F.struct("doc_id", "piece", F.monotonically_increasing_id())
    materialized = materialize(
        pieces.select("length", sort_key.alias("order"), F.struct("*").alias("row"))
    )
    runs = plan_best_fit(
        dict(materialized.groupBy("length").count().limit(capacity + 1).collect()),
        capacity,
    )

    schema = pa.schema(dict.fromkeys(PackingRun._fields, pa.int64()))
    plan = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist([run._asdict() for run in runs], schema)
    )
    ranked = with_prefix_sums(
        materialized.withColumn("count", F.lit(1)), ["length"], ["order"], ["count"]
    )
    rank_in_run = F.col("count_before") - F.col("first_rank")
    return (
        ranked.join(
            F.broadcast(plan) if len(runs) <= _MAX_BROADCAST_RUNS else plan, "length"
        )
        .filter((rank_in_run >= 0) & (rank_in_run < F.col("pieces")))
        .select(
            "row.*",
            (
                F.col("first_sequence") + F.floor(rank_in_run / F.col("per_sequence"))
            ).alias("sequence_id"),
            (
                F.col("first_offset")
                + rank_in_run % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )


def pack_token_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Run :func:`pack_pieces` without the token ``ids``, then join them back so they are shuffled only once."""
    row_id_col = unique_column_name(pieces, "number")
    materialized = materialize(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    return (
        pack_pieces(materialized.drop("ids"), capacity)
        .join(materialized.select(row_id_col, "ids"), row_id_col)
        .drop(row_id_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus the piece ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
