"""Ranks and running sums over groups of any size, up to a whole table.

A window function sorts each group in one task. To avoid that, rows are range-partitioned into slices of
similar size. Each slice is summed independently and only the slice totals are accumulated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.folders import materialize
from fleetlens.operators.joins import join_lookup


def with_prefix_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add ``<column>_before`` for each of ``value_cols``: its sum over the group's preceding rows."""
    return _compute_prefix_sums(
        _partition_by_range(df, keys, order), order, value_cols
    ).drop("_group", "_slice")


def with_rank(
    df: DataFrame,
    name: str,
    by: str,
    *,
    keys: Sequence[str] = (),
    descending: bool = False,
    weight: Column | None = None,
) -> DataFrame:
    """Add the rank column ``name``: 1 plus the count (or total ``weight``) of strictly preceding rows in the group.

    Nulls sort first when ascending and last when descending.
    """
    order = F.desc(by) if descending else F.asc(by)
    # Salt with a row hash so that a skewed value can spread over several partitions.
    partitioned = _partition_by_range(df, keys, [order, F.xxhash64(*df.columns)])
    weights = partitioned.groupBy("_group", by).agg(
        F.min("_slice").alias("_slice"),
        (F.count("*") if weight is None else F.sum(weight)).alias("_weight"),
    )
    ranks = _compute_prefix_sums(weights, [order], ["_weight"]).select(
        "_group", by, (F.col("_weight_before") + 1).alias(name)
    )
    return join_lookup(partitioned, ranks, ["_group", by]).drop("_group", "_slice")


def _partition_by_range(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    # Range boundaries are sampled. Materialize so that all downstream reads see the same boundaries.
    group_key = F.struct(*keys) if keys else F.lit(0)
    return materialize(
        df.repartitionByRange(*keys, *order).withColumns(
            {"_group": group_key, "_slice": F.spark_partition_id()}
        )
    )


def _compute_prefix_sums(
    partitioned: DataFrame, order: Sequence[Column | str], value_cols: Sequence[str]
) -> DataFrame:
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_slices = preceding.partitionBy("_group").orderBy("_slice")
    preceding_rows = preceding.partitionBy("_group", "_slice").orderBy(*order)
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(*(F.sum(column).alias(column) for column in value_cols))
        .select(
            "_group",
            "_slice",
            F.struct(
                *(
                    F.sum(column).over(preceding_slices).alias(column)
                    for column in value_cols
                )
            ).alias("_offset"),
        )
    )
    prefix_sums = {
        f"{column}_before": F.zeroifnull(f"_offset.{column}")
        + F.zeroifnull(F.sum(column).over(preceding_rows))
        for column in value_cols
    }
    return (
        partitioned.join(offsets, ["_group", "_slice"])
        .withColumns(prefix_sums)
        .drop("_offset")
    )
