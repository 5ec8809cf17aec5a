"""The daily offline rule: compute each tracker's offline seconds and power-cut flag per day.

A day's offline time has four components:

* head: from midnight to the day's first status event, if that restores the signal and the day began offline;
* mid: from each signal-lost event to a signal-restored event that directly follows it;
* tail: from the day's last status event, if that is a signal loss, to the end of the window;
* full day: 86400, if the day began offline and has no status event.

The rule is deliberately applied literally. Of two consecutive signal losses only the second opens an
interval, and a tracker that has never reported counts as online.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.clock import (
    DAY,
    to_clock_seconds,
    to_day,
    interval_literal,
    day_start,
)
from fleetlens.operators.events import (
    SIGNAL_RESTORED,
    SIGNAL_LOST,
    DayRange,
    event_sort_key,
    event_date_column,
    filter_power_cuts,
    filter_status_events,
)

# Length of the default reporting window, 00:00:00 to 23:59:59.
WHOLE_DAY = timedelta(seconds=DAY - 1)


def device_days(
    log: DataFrame,
    devices: DataFrame,
    days: DayRange,
    fields: Sequence[str] = ("servertime", "id", "type"),
) -> DataFrame:
    """Return one row per distinct ``deviceid`` in ``devices`` and day (``report_date``).

    ``prior`` is the device's last status event before the day and ``activity`` summarises the day's
    own status events; each is null if there is none. ``status_events`` counts the day's events, at the
    cost of a shuffle that Spark skips unless the column is used. ``prior`` is limited to the given
    ``fields``, which must include ``type``, because Spark would carry unused fields through every shuffle.
    """
    first_day, last_day = days.literals()
    device_window = Window.partitionBy("deviceid").orderBy("day")
    # Each active day's row also covers the inactive days after it, so inactive days are never shuffled.
    date_ranges = devices.join(
        _aggregate_daily_status(log, days, fields), "deviceid", "left"
    ).withColumns(
        {
            "previous": F.lag("closing").over(device_window),
            "from_day": F.when(
                F.row_number().over(device_window) == 1, first_day
            ).otherwise(F.col("day")),
            "to_day": F.coalesce(
                F.date_sub(F.lead("day").over(device_window), 1), last_day
            ),
        }
    )
    report_date = F.col("report_date")
    day = F.col("day")
    return (
        date_ranges.filter(F.col("from_day") <= F.col("to_day"))
        .withColumn("report_date", F.explode(F.sequence("from_day", "to_day")))
        .select(
            "deviceid",
            "report_date",
            F.when(report_date > day, F.col("closing"))
            .otherwise(F.col("previous"))
            .alias("prior"),
            F.when(report_date == day, F.col("activity")).alias("activity"),
            _seconds_or_zero(report_date == day, F.col("status_events")).alias(
                "status_events"
            ),
        )
    )


def _aggregate_daily_status(
    log: DataFrame, days: DayRange, fields: Sequence[str]
) -> DataFrame:
    """Aggregate status events per device and day into ``closing`` (the last event's ``fields``) and ``activity``.

    Only the first and last event of each second can affect the rule, so events are pre-aggregated to
    those on the map side. This limits each window partition to 86400 rows, regardless of flapping
    trackers or duplicate rows. All earlier history collapses into one row on the day before the range.
    """
    first_day, last_day = days.literals()
    clamped_time = F.greatest(
        "servertime", day_start(first_day) - interval_literal(timedelta(seconds=1))
    )
    per_second = (
        filter_status_events(log.filter(event_date_column(log) <= last_day))
        .groupBy(
            "deviceid",
            to_day(clamped_time).alias("day"),
            (to_clock_seconds(clamped_time) % DAY).alias("second"),
        )
        .agg(
            (F.min(event_sort_key("type"))["type"] == SIGNAL_RESTORED).alias(
                "opens_with_return"
            ),
            F.max(event_sort_key("type")).alias("closing"),
            F.count_distinct("id").alias("status_events"),
        )
        .withColumn(
            "closing",
            F.struct(*(F.col("closing")[name].alias(name) for name in fields)),
        )
    )
    day_window = Window.partitionBy("deviceid", "day").orderBy("second")
    was_offline = F.lag("closing.type").over(day_window) == SIGNAL_LOST
    return (
        per_second.withColumn(
            "lost_for",
            _seconds_or_zero(
                was_offline, F.col("second") - F.lag("second").over(day_window)
            ),
        )
        .groupBy("deviceid", "day")
        .agg(
            F.max_by("closing", F.pmod("second", F.lit(DAY))).alias("closing"),
            F.sum("status_events").alias("status_events"),
            F.struct(
                F.min("second").alias("first_second"),
                F.max("second").alias("last_second"),
                F.min_by("opens_with_return", "second").alias("opens_with_return"),
                F.max_by(F.col("closing.type") == SIGNAL_LOST, "second").alias(
                    "ends_lost"
                ),
                F.sum(
                    _seconds_or_zero(F.col("opens_with_return"), F.col("lost_for"))
                ).alias("until_returns"),
                F.sum("lost_for").alias("between_events"),
            ).alias("activity"),
        )
    )


def _seconds_or_zero(condition: Column, seconds: Column | int) -> Column:
    return F.when(condition, seconds).otherwise(0).cast("long")


def compute_offline_days(
    log: DataFrame, devices: DataFrame, days: DayRange, window: timedelta = WHOLE_DAY
) -> DataFrame:
    """Compute the rule's four components and their sum, ``offline_duration``, per device and day.

    ``actual_seconds`` is the total time without signal from midnight to midnight, including
    intervals that the rule excludes.
    """
    activity = F.col("activity")
    started_offline = F.col("prior.type") == SIGNAL_LOST
    window_end = window // timedelta(seconds=1)
    components = {
        "head_seconds": _seconds_or_zero(
            started_offline & activity["opens_with_return"], activity["first_second"]
        ),
        "mid_seconds": F.zeroifnull(activity["until_returns"]),
        "tail_seconds": _seconds_or_zero(
            activity["ends_lost"], window_end - activity["last_second"]
        ),
        "full_day_seconds": _seconds_or_zero(started_offline & activity.isNull(), DAY),
    }
    actual_seconds = (
        _seconds_or_zero(
            started_offline, F.coalesce(activity["first_second"], F.lit(DAY))
        )
        + F.zeroifnull(activity["between_events"])
        + _seconds_or_zero(activity["ends_lost"], DAY - activity["last_second"])
    )
    return (
        device_days(log, devices, days, ["type"])
        .withColumns(
            {
                **components,
                "offline_duration": sum(components.values()),
                "actual_seconds": actual_seconds,
            }
        )
        .drop("prior", "activity")
    )


def filter_power_cuts_in_windows(
    log: DataFrame, days: DayRange | None = None, window: timedelta = WHOLE_DAY
) -> DataFrame:
    """Return power cuts within each day's reporting window (bounds inclusive), with that day as ``report_date``."""
    report_date = to_day("servertime")
    if days:
        first_day, last_day = days.literals()
        log = log.filter(
            event_date_column(log).between(first_day, F.date_add(last_day, window.days))
        )
        report_date = F.least(report_date, last_day)
    power_cuts = filter_power_cuts(log).withColumn("report_date", report_date)
    return power_cuts.filter(
        F.col("servertime") <= day_start("report_date") + interval_literal(window)
    )


def analyse_devices(
    log: DataFrame, devices: DataFrame, days: DayRange, window: timedelta = WHOLE_DAY
) -> DataFrame:
    """Compute ``offline_duration`` and the 0/1 ``power_cut`` flag per device and day."""
    # Joining on the device alone reuses the partitioning that the device-days already have.
    power_cut_days = (
        filter_power_cuts_in_windows(log, days, window)
        .groupBy("deviceid")
        .agg(F.collect_set("report_date").alias("cut_days"))
    )
    had_power_cut = F.zeroifnull(
        F.array_contains("cut_days", F.col("report_date")).cast("int")
    )
    return (
        compute_offline_days(log, devices, days, window)
        .join(power_cut_days, "deviceid", "left")
        .select(
            "deviceid",
            "report_date",
            "offline_duration",
            had_power_cut.alias("power_cut"),
        )
    )


def build_analysis_rows(
    log: DataFrame, members: DataFrame, days: DayRange, window: timedelta = WHOLE_DAY
) -> DataFrame:
    """Build analysis table rows for distinct (``company_id``, ``zone``, ``deviceid``) members.

    Durations are computed once per device before the join to companies and zones, so
    duplicate mappings cannot inflate them.
    """
    per_device = analyse_devices(
        log, members.select("deviceid").distinct(), days, window
    )
    return per_device.join(members, "deviceid").select(
        "company_id", "report_date", "deviceid", "zone", "offline_duration", "power_cut"
    )
