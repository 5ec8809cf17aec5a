"""Cleaned views of the stored analysis table, where older loads left duplicates and out-of-range durations."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlens.functions.clock import DAY


def clamp_to_day(seconds: Column) -> Column:
    return F.greatest(F.lit(0), F.least(seconds, F.lit(DAY)))


def clean_device_days(history: DataFrame) -> DataFrame:
    """Deduplicate to one row per company, device and day.

    ``seconds`` is the maximum stored duration clamped to one day, ``zone`` is the minimum stored zone,
    and ``had_power_cut`` is true if any of the rows records a power cut.
    """
    return history.groupBy("company_id", "deviceid", "report_date").agg(
        clamp_to_day(F.max("offline_duration")).alias("seconds"),
        F.min("zone").alias("zone"),
        F.bool_or(F.col("power_cut") == 1).alias("had_power_cut"),
    )


def aggregate_company_days(history: DataFrame) -> DataFrame:
    """Compute the ``device_days`` count and ``mean_offline`` seconds per company and day."""
    return (
        clean_device_days(history)
        .groupBy("company_id", "report_date")
        .agg(
            F.count("*").alias("device_days"),
            (F.sum("seconds") / F.count("*")).alias("mean_offline"),
        )
    )


def lookback_window(max_days_back: int, min_days_back: int) -> WindowSpec:
    """Build a per-device window from ``max_days_back`` to ``min_days_back`` calendar days before the current row.

    Use it on deduplicated device-days, so that it holds one row per day regardless of stored duplicates.
    """
    device_window = Window.partitionBy("company_id", "deviceid").orderBy(
        F.unix_date("report_date")
    )
    return device_window.rangeBetween(-max_days_back, -min_days_back)
