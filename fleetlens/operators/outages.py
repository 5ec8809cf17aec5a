"""Sessionize status events into outages, from first signal loss to next recovery, across any number of days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.clock import to_clock_seconds, day_start, time_bucket
from fleetlens.operators.events import SIGNAL_LOST, DayRange, filter_status_events
from fleetlens.operators.ranking import with_prefix_sums
from fleetlens.operators.sequences import SLICE_SECONDS


def get_range_end(days: DayRange) -> Column:
    """Return midnight at the end of the range, the cutoff for measuring open outages."""
    return day_start(F.date_add(days.literals()[1], 1))


def find_outages(log: DataFrame, horizon: Column | None = None) -> DataFrame:
    """Return one row per outage.

    Columns: ``start_id``, ``deviceid``, ``started_at``, ``ended_at`` (null while open), ``seconds``,
    ``unknown_events``, and the span [``start_second``, ``end_second``) in whole seconds. Open outages
    are measured up to ``horizon``, which defaults to the end of the log's last day.
    """
    if horizon is None:
        horizon = get_range_end(DayRange.covering(log))
    is_signal_lost = F.col("type") == SIGNAL_LOST
    event_segments = (
        filter_status_events(log)
        .distinct()
        .select(
            "deviceid",
            time_bucket("servertime", SLICE_SECONDS).alias("lane"),
            F.col("servertime").alias("at"),
            F.col("id").alias("tie"),
            F.when(is_signal_lost, F.col("id")).alias("start_id"),
            F.when(is_signal_lost, F.col("servertime")).alias("started_at"),
            F.when(~is_signal_lost, F.col("servertime")).alias("ended_at"),
            is_signal_lost.cast("long").alias("unknown_events"),
        )
    )
    # A segment is complete if it follows one signal-restored event and ends with another in the same time bucket.
    # The rest, at most two per bucket, get a null ``lane`` so that the second pass merges them per device.
    is_complete = (F.col("tie") > 0) & F.col("ended_at").isNotNull()
    bucket_segments = _merge_outage_segments(event_segments).withColumn(
        "lane", F.when(is_complete, F.col("lane"))
    )
    start = to_clock_seconds("started_at")
    end = to_clock_seconds(F.coalesce("ended_at", horizon))
    return (
        _merge_outage_segments(bucket_segments)
        .filter(F.col("unknown_events") > 0)
        .select(
            "start_id",
            "deviceid",
            "started_at",
            "ended_at",
            (end - start).alias("seconds"),
            "unknown_events",
            start.alias("start_second"),
            end.alias("end_second"),
        )
    )


def _merge_outage_segments(segments: DataFrame) -> DataFrame:
    """Merge consecutive segments per device and ``lane``, up to and including one that restores the signal.

    Segments are ordered by (``at``, ``tie``); a merged segment's ``tie`` is its index within the ``lane``.
    """
    bucket_window = Window.partitionBy("deviceid", "lane").orderBy("at", "tie")
    prior_recovery_count = F.count("ended_at").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.withColumns(
            {"tie": prior_recovery_count, "place": F.row_number().over(bucket_window)}
        )
        .groupBy("deviceid", "lane", "tie")
        .agg(
            F.min("at").alias("at"),
            F.min_by("start_id", "place").alias("start_id"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("unknown_events").alias("unknown_events"),
        )
    )


def with_offline_seconds(spans: DataFrame, outages: DataFrame) -> DataFrame:
    """Add ``offline_seconds``: each span's overlap with its device's outages, or null if the span has no end.

    Spans are distinct rows with ``deviceid``, ``start_second`` and ``end_second``, and may overlap.
    To avoid a range join, the result is the difference in cumulative offline time between the span's endpoints.
    """
    endpoints = F.inline(
        F.array(
            F.struct(F.col("start_second").alias("second"), F.lit(-1).alias("sign")),
            F.struct(
                F.coalesce("end_second", "start_second").alias("second"),
                F.lit(1).alias("sign"),
            ),
        )
    )
    second, sign = F.col("second"), F.col("sign")
    outage_deltas = outages.select("deviceid", endpoints).withColumns(
        {"open": -sign, "elapsed": sign * second}
    )
    span_endpoints = spans.select("deviceid", F.struct("*").alias("span"), endpoints)
    timeline = with_prefix_sums(
        span_endpoints.unionByName(outage_deltas, allowMissingColumns=True),
        ["deviceid"],
        ["second"],
        ["open", "elapsed"],
    )
    cumulative_offline = F.col("elapsed_before") + F.col("open_before") * second
    return (
        timeline.filter(F.col("span").isNotNull())
        .groupBy("span")
        .agg(
            F.when(
                F.col("span.end_second").isNotNull(), F.sum(sign * cumulative_offline)
            ).alias("offline_seconds")
        )
        .select("span.*", "offline_seconds")
    )
