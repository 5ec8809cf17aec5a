"""Rows of the two reports: daily visibility per vehicle, and harsh driving.

The visibility report has one row per combination of an analysis row with the current fleet tables,
so a repeated row in any of them repeats report rows. Its two whole-history columns count those
combinations as well. They are worked out from per-device totals, so the analysis table itself is
never sorted and only its new days are joined.
"""

import math
from collections.abc import Collection
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.folders import materialize
from fleetlens.functions.calendar import calendar_columns
from fleetlens.functions.clock import DAY, to_day
from fleetlens.functions.visibility import truncated_percent_of_day
from fleetlens.operators.events import (
    ALARM,
    HARSH_ALARMS,
    filter_alarms,
    get_distinct_harsh_alarms,
    event_date_column,
)
from fleetlens.operators.fleet import Fleet
from fleetlens.operators.joins import (
    join_lookup,
    split_by_id_filter,
    find_duplicate_ids,
)
from fleetlens.operators.ranking import with_rank
from fleetlens.sources import schemas

# The report's zone columns hold this many characters.
ZONE_WIDTH = 100
# Full-day losses from which a device counts as repeatedly lost.
MIN_CHRONIC_LOSSES = 2

DEVICE_KEY = ["company_id", "deviceid"]

# Days are joined in spans of a week, or in longer ones where the plan would else have more joins than this.
_DAYS_PER_SPAN, _MOST_SPANS = 7, 16


def build_device_listings(fleet: Fleet) -> DataFrame:
    """Each way in which the report shows a device, with the number of ``copies`` it shows of it."""

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*rows.columns).agg(F.count("*").alias(name))

    links = counted(
        fleet.device_map.join(fleet.registry, "deviceid", "left_semi"), "links"
    )
    listed = join_lookup(links, counted(fleet.vehicles, "entries"), ["vehicle_id"])
    return join_lookup(
        listed, counted(fleet.vehicle_types, "types"), ["vehicle_id"], "left"
    ).select(
        *DEVICE_KEY,
        "registration_num",
        F.substring("zone", 1, ZONE_WIDTH).alias("zone"),
        F.substring("sub_zone", 1, ZONE_WIDTH).alias("sub_zone"),
        "vehicle_type",
        (F.col("links") * F.col("entries") * F.coalesce("types", F.lit(1))).alias(
            "copies"
        ),
    )


def find_chronic_devices(analysis: DataFrame, shown: DataFrame) -> DataFrame:
    """Devices with at least two full-day losses among their report rows.

    ``instances`` is that number of rows and ``lost_days`` the distinct days behind it.
    """
    losses = (
        analysis.filter(F.col("offline_duration") == DAY)
        .groupBy(*DEVICE_KEY, "report_date")
        .count()
    )
    copies = shown.groupBy(DEVICE_KEY).agg(F.sum("copies").alias("copies"))
    return (
        join_lookup(losses, copies, DEVICE_KEY)
        .groupBy("deviceid")
        .agg(
            F.sum(F.col("count") * F.col("copies")).alias("instances"),
            F.count_distinct("report_date").alias("lost_days"),
            F.min("report_date").alias("first_day"),
            F.max("report_date").alias("last_day"),
        )
        .filter(F.col("instances") >= MIN_CHRONIC_LOSSES)
    )


def compute_device_totals(
    analysis: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Each device's number of stored ``days`` and of ``full_losses`` among them, on top of ``earlier`` totals."""
    counted = analysis.select(
        *DEVICE_KEY,
        F.lit(1).alias("days"),
        F.col("offline_duration").eqNullSafe(DAY).cast("int").alias("full_losses"),
    )
    sums = (F.sum(name).alias(name) for name in ("days", "full_losses"))
    return (
        (counted if earlier is None else counted.union(earlier))
        .groupBy(DEVICE_KEY)
        .agg(*sums)
    )


def build_listings_with_totals(analysis: DataFrame, fleet: Fleet) -> DataFrame:
    """The listings of analysed devices, with their :func:`device_totals`."""
    return join_lookup(
        build_device_listings(fleet), compute_device_totals(analysis), DEVICE_KEY
    )


def with_loss_count(shown: DataFrame) -> DataFrame:
    """Add ``count`` to listings with totals: the device's full-loss report rows, or 0 if it is not chronic."""
    chronic = (
        shown.groupBy("deviceid")
        .agg(F.sum(F.col("copies") * F.col("full_losses")).alias("count"))
        .filter(F.col("count") >= MIN_CHRONIC_LOSSES)
    )
    return join_lookup(shown, chronic, ["deviceid"], "left").fillna({"count": 0})


def build_visibility_report(
    analysis: DataFrame,
    fleet: Fleet,
    after: date | None = None,
    written_days: Collection[date] = (),
) -> DataFrame:
    """Visibility report rows for the days strictly ``after`` a date, or for all days.

    ``cnt`` (the plate's rank) and ``count`` (repeated full losses) always cover all of ``analysis``.
    For ``written_days`` see :func:`rows_of_days`.
    """
    new_days = (
        analysis if after is None else analysis.filter(F.col("report_date") > after)
    )
    return build_visibility_rows_for_days(
        new_days, build_listings_with_totals(analysis, fleet), written_days
    )


def build_visibility_rows_for_days(
    new_days: DataFrame, shown: DataFrame, written_days: Collection[date] = ()
) -> DataFrame:
    """Visibility report rows for some analysis rows, given the listings with their totals over all days.

    ``written_days`` are the days under which the rows will be stored, and change only how they lie. One join by
    device would leave every day in every task, and the wide rows would be shuffled again to be written. So each
    span of those days has a join of its own, and all of them read the same shuffle of the listings.
    """
    ranked = with_rank(
        shown, "cnt", "registration_num", weight=F.col("copies") * F.col("days")
    )
    # Written out, the listings have a known size, and the analysis rows are not shuffled if it is small.
    each_copy = materialize(
        with_loss_count(ranked).withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "copies"))
        )
    )
    offline = F.col("offline_duration")
    labels = {
        "visibility": truncated_percent_of_day(DAY - offline),
        "visibility_loss": truncated_percent_of_day(offline),
        **calendar_columns("report_date"),
    }
    measured = new_days.select(*DEVICE_KEY, "report_date", offline)
    joined = (
        join_lookup(measured.filter(span), each_copy, DEVICE_KEY)
        for span in _build_date_range_filters(written_days)
    )
    return (
        reduce(DataFrame.union, joined)
        .withColumns(labels)
        .select(schemas.VISIBILITY_REPORT.names)
    )


def _build_date_range_filters(days: Collection[date]) -> list[Column]:
    """Conditions on ``report_date`` that each cover a few of ``days``. Any row meets exactly one of them."""
    length = max(_DAYS_PER_SPAN, math.ceil(len(days) / _MOST_SPANS))
    if not (starts := sorted(days)[length::length]):
        return [F.lit(True)]
    day = F.col("report_date")
    inner = ((day >= start) & (day < end) for start, end in pairwise(starts))
    return [day.isNull() | (day < starts[0]), *inner, day >= starts[-1]]


def build_safety_report(log: DataFrame, after: date | None = None) -> DataFrame:
    """Safety report rows: each harsh alarm of the days strictly ``after`` a date, or of all days.

    Only alarms whose id repeats are shuffled to drop their copies. The others stay by day, if the log lies so.
    """
    events = (
        log if after is None else log.filter(event_date_column(log) > after)
    ).filter(F.col("type") == ALARM)
    repeated, single = split_by_id_filter(
        materialize(find_duplicate_ids(events)), events
    )
    columns = (
        "type",
        "servertime",
        "deviceid",
        "positionid",
        "geofenceid",
        F.col("event_latitude").alias("latitude"),
        F.col("event_longitude").alias("longitude"),
        "address",
        to_day("servertime").alias("report_date"),
    )
    in_place = filter_alarms(single, HARSH_ALARMS).select("id", "alarm_type", *columns)
    gathered = get_distinct_harsh_alarms(repeated, *columns).hint(
        "rebalance", "report_date"
    )
    return in_place.union(gathered).select(schemas.SAFETY_REPORT.names)
