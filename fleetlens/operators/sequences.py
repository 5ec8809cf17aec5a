"""Skew-resistant, order-dependent operations that never process all of a device's events in one task.

A single flapping tracker can account for a third of the log, so each operation first works within
short time buckets. At most two rows per bucket are processed across buckets, so that step scales
with the time range rather than the number of events.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.clock import (
    DAY,
    MINUTE,
    to_clock_seconds,
    to_day,
    interval_literal,
    time_bucket,
    from_clock_seconds,
)
from fleetlens.operators.events import filter_device_events, event_sort_key

SLICE_SECONDS = 10 * MINUTE


def with_next_event(
    events: DataFrame, keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Add the struct ``next``: the time, id and ``extra_cols`` of the next event with the same ``keys``."""
    next_event = F.lead(event_sort_key(*extra_cols))
    bucket = time_bucket("servertime", SLICE_SECONDS)
    bucket_window = Window.partitionBy(*keys, bucket).orderBy("servertime", "id")
    numbered = events.withColumns(
        {
            "next": next_event.over(bucket_window),
            "_place": F.row_number().over(bucket_window),
        }
    )
    # The first and last events of all buckets share a null partition key; the rest stay partitioned by bucket.
    partition_key = F.when((F.col("_place") > 1) & F.col("next").isNotNull(), bucket)
    boundary_window = Window.partitionBy(*keys, partition_key).orderBy(
        "servertime", "id"
    )
    return numbered.withColumn(
        "next", F.coalesce("next", next_event.over(boundary_window))
    ).drop("_place")


def build_event_intervals(
    log: DataFrame, start_type: str, end_type: str, *extra_keys: str
) -> DataFrame:
    """Return each ``start_type`` event with ``closed_at`` and its interval bounds in whole seconds.

    The end is null unless the next start or end event for the same device and keys is of ``end_type``.
    """
    events = filter_device_events(log, (start_type, end_type), *extra_keys).distinct()
    return (
        with_next_event(events, ["deviceid", *extra_keys], "type")
        .filter(F.col("type") == start_type)
        .withColumn(
            "closed_at",
            F.when(F.col("next.type") == end_type, F.col("next.servertime")),
        )
        .withColumns(
            {
                "start_second": to_clock_seconds("servertime"),
                "end_second": to_clock_seconds("closed_at"),
            }
        )
        .drop("type", "next")
    )


def sessionize(events: DataFrame, gap: timedelta, *count_exprs: Column) -> DataFrame:
    """Group each device's events into sessions whose consecutive events are at most ``gap`` (whole seconds) apart.

    Returns ``deviceid``, ``first_id``, ``started_at``, ``ended_at`` and the aliased count aggregates
    ``count_exprs``. Events in the same time bucket of width ``gap`` always share a session, so events
    are pre-aggregated by bucket and the buckets are then merged into sessions.
    """
    buckets = events.groupBy(
        "deviceid", time_bucket("servertime", gap // timedelta(seconds=1)).alias("slot")
    ).agg(
        F.min(event_sort_key()).alias("opening"),
        F.max("servertime").alias("ended_at"),
        *count_exprs,
    )
    count_cols = buckets.drop("deviceid", "slot", "opening", "ended_at").columns
    device_window = Window.partitionBy("deviceid").orderBy("slot")
    is_new_session = F.col("opening.servertime") > F.lag("ended_at").over(
        device_window
    ) + interval_literal(gap)
    return (
        buckets.withColumn("after_pause", is_new_session)
        .withColumn("run", F.count_if("after_pause").over(device_window))
        .groupBy("deviceid", "run")
        .agg(
            F.min_by("opening.id", "slot").alias("first_id"),
            F.min("opening.servertime").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .drop("run")
    )


def with_nearest_event(
    df: DataFrame,
    time_col: str,
    events: DataFrame,
    output_col: str,
    tolerance: timedelta,
    forward: bool = False,
) -> DataFrame:
    """As-of join: add the device's latest event at or before ``time_col`` as the struct ``output_col``.

    With ``forward``, use the earliest event at or after ``time_col``. Both bounds are inclusive, ids break
    ties, and the struct is null if no event is within ``tolerance`` (whole seconds). Each event is replicated
    to its own time bucket and the adjacent one, which avoids a pairwise join of rows and events.
    """
    bucket_seconds = tolerance // timedelta(seconds=1)
    step = -1 if forward else 1
    agg, agg_by = (F.min, F.min_by) if forward else (F.max, F.max_by)
    payload = [
        agg_by(column, "id").alias(column)
        for column in events.drop("deviceid", "servertime", "id").columns
    ]
    bucket = time_bucket("_at", bucket_seconds)
    candidates = (
        events.groupBy("deviceid", "servertime")
        .agg(F.struct("servertime", agg("id").alias("id"), *payload).alias(output_col))
        .withColumnRenamed("servertime", "_at")
        .withColumn("_slice", F.explode(F.array(bucket, bucket + step)))
    )
    probe_rows = df.withColumn("_at", F.col(time_col)).withColumns(
        {"_slice": bucket, "_asks": F.lit(True)}
    )
    asof_window = (
        Window.partitionBy("deviceid", "_slice")
        .orderBy(F.desc("_at") if forward else F.asc("_at"), F.asc_nulls_first("_asks"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within_tolerance = F.abs(
        F.col(output_col)["servertime"] - F.col("_at")
    ) <= interval_literal(tolerance)
    return (
        probe_rows.unionByName(candidates, allowMissingColumns=True)
        .withColumn(output_col, F.last(output_col, ignorenulls=True).over(asof_window))
        .filter("_asks")
        .select(
            *df.columns, F.when(within_tolerance, F.col(output_col)).alias(output_col)
        )
    )


def split_by_day(intervals: DataFrame) -> DataFrame:
    """Split intervals [``start_second``, ``end_second``) at midnight into one segment per day.

    Adds ``report_date``, the segment's ``from_second`` and ``to_second``, and ``opens_span``, which flags
    the first segment. A zero-length interval produces one zero-length segment.
    """
    start = F.col("start_second")
    end = F.col("end_second")
    day_starts = F.sequence(start - start % DAY, F.greatest(start, end - 1), F.lit(DAY))
    day_start = F.col("_midnight")
    return (
        intervals.withColumn("_midnight", F.explode(day_starts))
        .withColumns(
            {
                "report_date": to_day(from_clock_seconds(day_start)),
                "from_second": F.greatest(start, day_start),
                "to_second": F.least(end, day_start + DAY),
                "opens_span": day_start <= start,
            }
        )
        .drop("_midnight")
    )
