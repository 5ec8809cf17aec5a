"""Event type constants and the event log filters shared by the analyses."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.attributes import extract_alarm_type
from fleetlens.functions.clock import to_day, timestamp_ntz_literal
from fleetlens.functions.geo import is_valid_location
from fleetlens.operators.joins import join_on_foreign_key

# Event types and alarm names exactly as the tracking server spells them.
SIGNAL_LOST = "deviceUnknown"
SIGNAL_RESTORED = "deviceOnline"
ALARM = "alarm"
IGNITION_ON = "ignitionOn"
IGNITION_OFF = "ignitionOff"
GEOFENCE_ENTER = "geofenceEnter"
GEOFENCE_EXIT = "geofenceExit"
POWER_CUT = "powerCut"
POWER_RESTORED = "powerRestored"
HARSH_ALARMS = ("hardAcceleration", "hardBraking", "hardCornering")

# Names of the columns that count each harsh alarm, in the order above.
HARSH_COUNT_COLUMNS = ("accelerations", "brakings", "cornerings")

# Partition column of the stored event log.
DAY_COLUMN = "event_date"


class DayRange(NamedTuple):
    """An inclusive range of calendar days. Both bounds are ``None`` for an empty table."""

    first: date | None
    last: date | None

    @classmethod
    def covering(cls, df: DataFrame, column: str = "servertime") -> "DayRange":
        """Return the range from the earliest to the latest value of a timestamp or date column."""
        return cls(*df.agg(to_day(F.min(column)), to_day(F.max(column))).first())

    def dates(self) -> list[date]:
        return (
            [
                self.first + timedelta(offset)
                for offset in range((self.last - self.first).days + 1)
            ]
            if self.first
            else []
        )

    def literals(self) -> tuple[Column, Column]:
        return F.lit(self.first).cast("date"), F.lit(self.last).cast("date")

    def each_day(self) -> Column:
        """Return a generator column that explodes the range into one row per day."""
        return F.explode(F.sequence(*self.literals()))


class ValidTimeRange(NamedTuple):
    """The range of plausible tracker timestamps. ``latest`` defaults to one day from now."""

    earliest: datetime
    latest: datetime | None = None

    def fault(self) -> Column:
        """Return the validation error for a source event's timestamp, or null if it is valid."""
        bounds = timestamp_ntz_literal(self.earliest), timestamp_ntz_literal(
            self.latest or datetime.now() + timedelta(days=1)
        )
        event_time = F.col("eventtime")
        return F.when(event_time.isNull(), "missing_time").when(
            ~event_time.between(*bounds), "implausible_time"
        )


def event_date_column(log: DataFrame) -> Column:
    """Return the event date, using the partition column if present to enable partition pruning."""
    return F.col(DAY_COLUMN) if DAY_COLUMN in log.columns else to_day("servertime")


def is_status_event() -> Column:
    return F.col("type").isin(SIGNAL_LOST, SIGNAL_RESTORED)


def is_power_cut() -> Column:
    return (F.col("type") == ALARM) & extract_alarm_type(
        "attributes", [POWER_CUT]
    ).isNotNull()


def has_fix() -> Column:
    return is_valid_location("event_latitude", "event_longitude")


def event_sort_key(*payload: Column | str) -> Column:
    """Build a struct that orders events by time and then id, so ``max`` picks the latest."""
    return F.struct("servertime", "id", *payload)


def get_latest_per_device(events: DataFrame) -> DataFrame:
    """Return the latest full row for each device, breaking ties by highest id."""
    latest = F.max_by(F.struct(*events.columns), event_sort_key()).alias("event")
    return (
        events.filter(F.col("deviceid").isNotNull())
        .groupBy("deviceid")
        .agg(latest)
        .select("event.*")
    )


def to_log_rows(events: DataFrame, positions: DataFrame) -> DataFrame:
    """Convert source events to the log schema, adding their position where available."""
    with_positions = join_on_foreign_key(
        events, "positionid", positions.select("id", "latitude", "longitude", "address")
    )
    return with_positions.withColumnsRenamed(
        {
            "eventtime": "servertime",
            "latitude": "event_latitude",
            "longitude": "event_longitude",
        }
    )


def filter_device_events(
    log: DataFrame, event_types: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Return events of the given types with a non-null ``deviceid``. Does not deduplicate."""
    device_events = log.filter(
        F.col("type").isin(*event_types) & F.col("deviceid").isNotNull()
    )
    return device_events.select("deviceid", "servertime", "id", "type", *extra_columns)


def filter_status_events(log: DataFrame) -> DataFrame:
    """Return signal-lost and signal-restored events. Does not deduplicate."""
    return filter_device_events(log, (SIGNAL_LOST, SIGNAL_RESTORED))


def position_fixes(log: DataFrame) -> DataFrame:
    """Return device events with valid coordinates. Does not deduplicate."""
    return log.filter(has_fix() & F.col("deviceid").isNotNull()).select(
        "deviceid",
        "servertime",
        "id",
        F.col("event_latitude").alias("latitude"),
        F.col("event_longitude").alias("longitude"),
    )


def filter_alarms(log: DataFrame, alarm_types: Sequence[str]) -> DataFrame:
    """Return alarms of the given types, adding an ``alarm_type`` column. Does not deduplicate."""
    # A generator parses the type once per alarm; a filter on a plain column would parse it twice.
    alarm_type = F.explode(
        F.array(extract_alarm_type("attributes", alarm_types))
    ).alias("alarm_type")
    return (
        log.filter(F.col("type") == ALARM)
        .select("*", alarm_type)
        .filter(F.col("alarm_type").isNotNull())
    )


def filter_power_cuts(log: DataFrame) -> DataFrame:
    """Return power-cut alarms with a non-null ``deviceid``. Does not deduplicate."""
    return log.filter(F.col("deviceid").isNotNull() & is_power_cut()).select(
        "deviceid", "servertime", "id"
    )


def get_distinct_harsh_alarms(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the deduplicated ``id``, ``alarm_type`` and ``columns`` of harsh-driving alarms."""
    return (
        filter_alarms(log, HARSH_ALARMS).select("id", "alarm_type", *columns).distinct()
    )


def harsh_count_aggregates() -> list[Column]:
    """Build one count aggregate per harsh alarm type."""
    return [
        F.count_if(F.col("alarm_type") == alarm_type).alias(column)
        for alarm_type, column in zip(HARSH_ALARMS, HARSH_COUNT_COLUMNS, strict=True)
    ]
