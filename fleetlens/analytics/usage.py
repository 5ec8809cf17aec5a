"""Vehicle usage reports: engine time, geofence visits and reporting activity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.folders import materialize
from fleetlens.functions.calendar import is_sunday, month_start, week_start
from fleetlens.functions.clock import DAY, to_day
from fleetlens.operators.events import (
    GEOFENCE_ENTER,
    GEOFENCE_EXIT,
    IGNITION_OFF,
    IGNITION_ON,
)
from fleetlens.operators.joins import join_lookup
from fleetlens.operators.outages import with_offline_seconds
from fleetlens.operators.sequences import split_by_day, build_event_intervals
from fleetlens.operators.vehicles import find_retired_vehicles
from fleetlens.sources.inputs import Inputs, Source
from fleetlens.sources.tables import SnapshotTable
from fleetlens.sources.warehouse import Warehouse

# A HyperLogLog sketch with 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def vehicle_utilization_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Compute trips started and engine-on time per tracker and day. A trip runs from ignition on to ignition off."""
    inputs = Inputs.of(spark, source)
    trips = build_event_intervals(inputs.log, IGNITION_ON, IGNITION_OFF).dropna(
        subset="closed_at"
    )
    daily_usage = (
        split_by_day(trips)
        .groupBy("deviceid", "report_date")
        .agg(
            F.count_if("opens_span").alias("trips_started"),
            F.sum(F.col("to_second") - F.col("from_second")).alias("engine_seconds"),
        )
    )
    return inputs.fleet.per_company(daily_usage).select(
        "company_id",
        *daily_usage.columns,
        (100 * F.col("engine_seconds") / DAY).alias("utilization"),
        is_sunday("report_date").cast("int").alias("is_sunday"),
    )


def geofence_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Return each geofence entry with its exit time, dwell time and offline time during the visit."""
    inputs = Inputs.of(spark, source)
    visits = build_event_intervals(
        inputs.log.filter(F.col("geofenceid").isNotNull()),
        GEOFENCE_ENTER,
        GEOFENCE_EXIT,
        "geofenceid",
    )
    return with_offline_seconds(visits, inputs.outages).select(
        F.col("id").alias("enter_id"),
        "deviceid",
        "geofenceid",
        F.col("servertime").alias("entered_at"),
        F.col("closed_at").alias("exited_at"),
        (F.col("end_second") - F.col("start_second")).alias("dwell_seconds"),
        "offline_seconds",
    )


def retired_vehicle_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Count the events and engine starts logged by each retired vehicle's trackers after its retirement."""
    inputs = Inputs.of(spark, source)
    vehicle_keys = ["vehicle_id", "company_id", "retired_at"]
    trackers = materialize(
        join_lookup(
            find_retired_vehicles(inputs.vehicle_updates),
            inputs.fleet.device_map.distinct(),
            ["vehicle_id"],
            "left",
        )
    )
    activity = _get_activity_after_retirement(
        inputs.log, trackers.select("deviceid", "retired_at").dropna().distinct()
    )
    return (
        join_lookup(trackers, activity, ["deviceid", "retired_at"], "left")
        .groupBy(vehicle_keys)
        .agg(
            F.zeroifnull(F.sum("events")).alias("events_since"),
            F.zeroifnull(F.sum("ignitions")).alias("ignitions_since"),
            F.max("servertime").alias("last_event_at"),
        )
    )


def _get_activity_after_retirement(log: DataFrame, retirements: DataFrame) -> DataFrame:
    """Return post-retirement ``events``, ``ignitions`` and latest ``servertime`` per (``deviceid``, ``retired_at``).

    Days after retirement use daily aggregates; individual events are compared only on the retirement day.
    """

    def aggregate_activity(df: DataFrame, *keys: Column | str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("events").alias("events"),
            F.sum("ignitions").alias("ignitions"),
            F.max("servertime").alias("servertime"),
        )

    events = (
        join_lookup(
            log, retirements.select("deviceid").distinct(), ["deviceid"], "left_semi"
        )
        .select(
            "id",
            "deviceid",
            "servertime",
            (F.col("type") == IGNITION_ON).cast("long").alias("ignitions"),
        )
        .distinct()
        .select(
            "deviceid",
            to_day("servertime").alias("day"),
            F.lit(1).alias("events"),
            "ignitions",
            "servertime",
        )
    )
    later_day_totals = join_lookup(
        aggregate_activity(events, "deviceid", "day"), retirements, ["deviceid"]
    ).filter(F.col("day") > to_day("retired_at"))
    same_day_events = join_lookup(
        events, retirements.withColumn("day", to_day("retired_at")), ["deviceid", "day"]
    ).filter(F.col("servertime") > F.col("retired_at"))
    return aggregate_activity(
        later_day_totals.unionByName(same_day_events), "deviceid", "retired_at"
    )


def distinct_reporting_devices(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct reporting trackers per company by day, week and month.

    Publishes one HyperLogLog sketch per company and day. Weekly and monthly estimates merge those
    sketches without rescanning the log.
    """
    inputs = Inputs.of(spark, source)
    active_device_days = inputs.log.select(
        "deviceid", to_day("servertime").alias("day")
    ).distinct()
    sketches = (
        inputs.fleet.per_company(active_device_days)
        .groupBy("company_id", "day")
        .agg(F.hll_sketch_agg("deviceid", _SKETCH_BITS).alias("sketch"))
    )
    table = SnapshotTable(
        Warehouse(spark, warehouse_dir).folder / "reporting_device_sketches",
        sketches.schema,
    )
    return (
        table.replace(sketches)
        .withColumns({"week": week_start("day"), "month": month_start("day")})
        .unpivot(
            ["company_id", "sketch"], ["day", "week", "month"], "period", "period_start"
        )
        .groupBy("company_id", "period", "period_start")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reporting_devices")
        )
        .join(inputs.fleet.sizes(), "company_id")
        .select(
            "company_id", "period", "period_start", "fleet_devices", "reporting_devices"
        )
    )
