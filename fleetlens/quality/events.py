"""Data quality checks for source events and the event log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.folders import resolve_output_folder
from fleetlens.functions.attributes import is_json_object, infer_json_field_types
from fleetlens.functions.clock import (
    HOUR,
    to_clock_seconds,
    to_day,
    interval_literal,
    day_start,
)
from fleetlens.functions.geo import distance_km, is_valid_location
from fleetlens.operators.events import (
    SIGNAL_LOST,
    ValidTimeRange,
    event_sort_key,
    is_status_event,
    position_fixes,
)
from fleetlens.operators.joins import join_lookup, join_on_foreign_key
from fleetlens.operators.sequences import with_next_event
from fleetlens.plans.ledger import get_window_length
from fleetlens.session import run_concurrently
from fleetlens.sources import schemas
from fleetlens.sources.inputs import Inputs, Source
from fleetlens.sources.tables import replace_folder

ACCEPTED = "ok"


def with_verdict(
    events: DataFrame,
    positions: DataFrame,
    devices: DataFrame,
    earliest: datetime,
    run_time: datetime,
) -> DataFrame:
    """Add a ``verdict`` column with each source event's first validation failure, or 'ok' if it is valid."""
    position_validity = positions.select(
        "id", is_valid_location("latitude", "longitude").alias("is_real_place")
    )
    registry = devices.select("id", F.lit(True).alias("is_registered"))
    verdict = (
        ValidTimeRange(earliest, run_time)
        .fault()
        .when(F.col("deviceid").isNull(), "missing_device")
        .when(F.col("is_registered").isNull(), "unregistered_device")
        .when(
            F.col("attributes").isNotNull() & ~is_json_object("attributes"),
            "bad_attributes",
        )
        .when(
            F.col("positionid").isNotNull() & F.col("is_real_place").isNull(),
            "missing_position",
        )
        .when(~F.col("is_real_place"), "bad_coordinates")
        .otherwise(ACCEPTED)
    )
    enriched = join_on_foreign_key(
        join_on_foreign_key(events, "deviceid", registry),
        "positionid",
        position_validity,
    )
    return enriched.select(*schemas.SOURCE_EVENTS.names, verdict.alias("verdict"))


def source_event_validation(
    spark: SparkSession,
    source: Source,
    earliest: datetime = datetime(2026, 1, 1),
    run_time: datetime = datetime(2026, 2, 16, 1, 30),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Split all source events into accepted and quarantined tables, and return each event's verdict.

    The two tables are the ``outcome=accepted`` and ``outcome=quarantined`` partitions of
    ``checked_events``. A single write produces both, so every event lands in exactly one.
    """
    inputs = Inputs.of(spark, source)
    events, positions, devices = run_concurrently(
        spark,
        lambda: inputs.checked_table("tc_events"),
        lambda: inputs.checked_table("tc_positions"),
        lambda: inputs.checked_table("devices"),
    )
    outcome = F.when(F.col("verdict") == ACCEPTED, "accepted").otherwise("quarantined")
    validated = with_verdict(events, positions, devices, earliest, run_time).withColumn(
        "outcome", outcome
    )
    output_folder = replace_folder(
        resolve_output_folder(spark, warehouse_dir, "warehouse"),
        "checked_events",
        lambda folder: validated.write.partitionBy("outcome").parquet(folder.path),
    )
    stored_events = spark.read.schema(validated.schema).parquet(output_folder.path)
    return stored_events.select("id", "type", "eventtime", "deviceid", "verdict")


def source_log_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the source with the log: count matched, source-only, log-only and duplicate log events per day."""
    inputs = Inputs.of(spark, source)
    source_events = inputs.events.select(
        "id", to_day("eventtime").alias("event_date"), F.lit(True).alias("at_source")
    )
    logged_events = inputs.log.select("id", to_day("servertime"), F.lit(False))
    source_count = F.col("held")
    log_count = F.col("copies")
    return (
        source_events.union(logged_events)
        .groupBy("event_date", "id")
        .agg(
            F.count_if("at_source").alias("held"),
            F.count_if(~F.col("at_source")).alias("copies"),
        )
        .groupBy("event_date")
        .agg(
            F.sum(source_count).alias("source_events"),
            F.sum(log_count).alias("log_rows"),
            F.count_if((source_count > 0) & (log_count > 0)).alias("in_both"),
            F.count_if(log_count == 0).alias("source_only"),
            F.count_if(source_count == 0).alias("log_only"),
            (F.sum(log_count) - F.count_if(log_count > 0)).alias("log_copies"),
        )
    )


def events_outside_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Count source events that fall after the daily window's end, per day and type. Nightly runs never load them.

    A missed status event leaves its device in the wrong state until the next status event. The log merge and
    the late-event job pick these events up.
    """
    inputs = Inputs.of(spark, source)
    day = to_day("eventtime")
    return (
        inputs.events.filter(
            F.col("eventtime")
            > day_start(day) + interval_literal(get_window_length(inputs.settings))
        )
        .groupBy(day.alias("event_date"), "type", is_status_event().alias("is_status"))
        .agg(
            F.count("*").alias("events"), F.count_distinct("deviceid").alias("devices")
        )
    )


def resent_events(spark: SparkSession, source: Source) -> DataFrame:
    """Find logged events that duplicate another event under a new id, with the original's id as ``first_id``.

    All payload columns must match, using null-safe equality. Loads and compaction deduplicate by id, so they
    keep these events and every report double-counts them.
    """
    payload_columns = [
        "deviceid",
        "servertime",
        "type",
        "positionid",
        "geofenceid",
        "attributes",
        "maintenanceid",
    ]
    events = Inputs.of(spark, source).log.select("id", *payload_columns).distinct()
    duplicate_payloads = (
        events.groupBy(payload_columns)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("sendings"))
        .filter(F.col("sendings") > 1)
    )
    return (
        join_lookup(events, duplicate_payloads, payload_columns)
        .filter(F.col("id") != F.col("first_id"))
        .select("id", "first_id", "deviceid", "servertime", "type", "sendings")
    )


def position_jumps(
    spark: SparkSession, source: Source, top_speed_kmh: float = 200, least_km: float = 1
) -> DataFrame:
    """For each tracker with position fixes, count the movements that imply a speed above ``top_speed_kmh``.

    These ``jumps`` indicate a faulty receiver or two trackers sharing an id, and they misplace alarms and
    outages on the maps. Movements shorter than ``least_km`` are treated as normal GPS jitter.
    """
    fixes = position_fixes(Inputs.of(spark, source).log).distinct()
    elapsed_hours = (
        to_clock_seconds("next.servertime") - to_clock_seconds("servertime")
    ) / HOUR
    is_jump = (F.col("km") >= least_km) & (F.col("km") > top_speed_kmh * elapsed_hours)
    return (
        with_next_event(fixes, ["deviceid"], "latitude", "longitude")
        .withColumn("km", distance_km(F.struct("latitude", "longitude"), F.col("next")))
        .groupBy("deviceid")
        .agg(
            F.count("*").alias("fixes"),
            F.count_if(is_jump).alias("jumps"),
            F.max(F.when(is_jump, F.col("km"))).alias("longest_jump_km"),
            F.max(F.when(is_jump, F.col("next.servertime"))).alias("last_jump_at"),
        )
    )


def silent_devices(spark: SparkSession, source: Source, days: int = 3) -> DataFrame:
    """Find fleet trackers with no events in the last ``days`` days of the log.

    Trackers that stopped reporting while online, or never reported, are still ``shown_as_visible`` by the
    daily rule.
    """
    inputs = Inputs.of(spark, source)
    _, last_logged_day = inputs.logged_days.literals()
    latest_activity = inputs.log.groupBy("deviceid").agg(
        F.max("servertime").alias("last_seen_at"),
        F.max(F.when(is_status_event(), event_sort_key("type")))["type"].alias(
            "last_status"
        ),
    )
    inactive_days = F.date_diff(last_logged_day, to_day("last_seen_at"))
    return (
        inputs.fleet.members("company_id", "deviceid")
        .join(latest_activity, "deviceid", "left")
        .filter(inactive_days.isNull() | (inactive_days >= days))
        .select(
            "company_id",
            "deviceid",
            "last_seen_at",
            inactive_days.alias("silent_days"),
            "last_status",
            (~F.col("last_status").eqNullSafe(SIGNAL_LOST)).alias("shown_as_visible"),
        )
    )


def event_attribute_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the top-level JSON attribute keys and their value types for each event type.

    Trackers repeatedly send the same few payloads, so identical payloads are grouped first and parsed once.
    """
    json_fields = F.col("members")
    fallback_kind = (
        F.when(F.col("attributes").isNull(), "absent")
        .when(json_fields.isNull(), "unreadable")
        .otherwise("no_keys")
    )
    return (
        Inputs.of(spark, source)
        .log.select("id", "type", "deviceid", "servertime", "attributes")
        .distinct()
        .groupBy("type", "deviceid", "attributes")
        .agg(
            F.count("*").alias("events"),
            F.min("servertime").alias("first"),
            F.max("servertime").alias("last"),
        )
        .withColumn("members", infer_json_field_types("attributes"))
        .select("*", F.inline_outer(json_fields).alias("attribute_key", "kind"))
        .groupBy(
            "type",
            "attribute_key",
            F.coalesce("kind", fallback_kind).alias("value_kind"),
        )
        .agg(
            F.sum("events").alias("event_count"),
            F.count_distinct("deviceid").alias("devices"),
            F.min("first").alias("first_seen_at"),
            F.max("last").alias("last_seen_at"),
        )
    )
