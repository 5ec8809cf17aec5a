"""Breakdown of the daily offline rule: fleet membership, start-of-day status and offline time components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.offline import (
    filter_power_cuts_in_windows,
    device_days,
    compute_offline_days,
)
from fleetlens.sources.inputs import Inputs, Source


def compute_fleet_offline_days(inputs: Inputs) -> DataFrame:
    """Run :func:`~fleetlens.operators.offline.compute_offline_days` for all fleet devices and logged days."""
    return compute_offline_days(
        inputs.log, inputs.fleet.members("deviceid"), inputs.logged_days
    )


def fleet_members(spark: SparkSession, source: Source) -> DataFrame:
    """Return registered devices with their vehicles, owners and zones, for all companies."""
    return Inputs.of(spark, source).fleet.members()


def last_status_before(spark: SparkSession, source: Source) -> DataFrame:
    """Return each fleet device's latest status event strictly before the start of each logged day."""
    inputs = Inputs.of(spark, source)
    return device_days(
        inputs.log, inputs.fleet.members("deviceid"), inputs.logged_days
    ).select(
        "deviceid",
        "report_date",
        F.col("prior.type").alias("last_status"),
        F.col("prior.servertime").alias("last_status_time"),
        F.col("prior.id").alias("last_event_id"),
    )


def offline_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return offline seconds per fleet device-day, split into the four components of the daily rule."""
    return compute_fleet_offline_days(Inputs.of(spark, source)).drop("actual_seconds")


def offline_rule_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Return the seconds missed by the daily rule for each device-day with any offline time."""
    return (
        compute_fleet_offline_days(Inputs.of(spark, source))
        .filter(F.col("actual_seconds") > 0)
        .select(
            "deviceid",
            "report_date",
            F.col("offline_duration").alias("reported_seconds"),
            "actual_seconds",
            (F.col("actual_seconds") - F.col("offline_duration")).alias(
                "missed_seconds"
            ),
        )
    )


def power_cut_days(spark: SparkSession, source: Source) -> DataFrame:
    """Count power-cut alarms per company, device and daily window, to identify trackers that get unplugged."""
    inputs = Inputs.of(spark, source)
    daily_power_cuts = (
        filter_power_cuts_in_windows(inputs.log)
        .distinct()
        .groupBy("deviceid", "report_date")
        .agg(
            F.count("*").alias("power_cuts"),
            F.min("servertime").alias("first_cut_at"),
            F.max("servertime").alias("last_cut_at"),
        )
    )
    return inputs.fleet.per_company(daily_power_cuts).select(
        "company_id", *daily_power_cuts.columns
    )
