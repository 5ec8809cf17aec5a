"""Forecast daily visibility for each company."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.folders import materialize
from fleetlens.functions.calendar import week_start
from fleetlens.functions.visibility import visibility_percent
from fleetlens.operators.history import aggregate_company_days
from fleetlens.sources.inputs import Inputs, Source

# Drift estimated over a few weeks is noisy, especially in small fleets, so only this fraction is extrapolated.
_DRIFT_DAMPING = 0.5


def company_visibility_forecast(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2025, 12, 28),
    half_life_days: float = 30,
) -> DataFrame:
    """Return forecast and actual visibility for the stored company-days on or after ``first_day``.

    A forecast is the company's recency-weighted level plus the global drift and weekday effect, all
    estimated from the days before ``first_day``. Drift and weekday effect use medians to be robust to
    network outages. A company with no history falls back to the global level.
    """
    company_days = materialize(
        aggregate_company_days(Inputs.of(spark, source).history).withColumns(
            {
                "actual_visibility": visibility_percent("mean_offline", F.lit(1)),
                "ahead": F.date_diff("report_date", F.lit(first_day)),
                "weekday": F.dayofweek("report_date"),
            }
        )
    )
    is_training = F.col("ahead") < 0
    drift = (
        _DRIFT_DAMPING
        * _estimate_daily_drift(company_days.filter(is_training))
        * F.col("ahead")
    )
    company_days = company_days.join(
        _estimate_weekday_effects(company_days.filter(is_training), drift),
        "weekday",
        "left",
    ).withColumn("shape", drift + F.zeroifnull("effect"))

    training_df = company_days.filter(is_training)
    recency_weight = F.col("device_days") * F.pow(
        F.lit(2.0), F.col("ahead") / half_life_days
    )
    level = _weighted_mean(F.col("actual_visibility") - F.col("shape"), recency_weight)
    forecast = F.coalesce(
        "level", training_df.agg(level).scalar(), F.lit(100.0)
    ) + F.col("shape")
    return (
        company_days.filter(~is_training)
        .join(
            training_df.groupBy("company_id").agg(level.alias("level")),
            "company_id",
            "left",
        )
        .select(
            "company_id",
            "report_date",
            "device_days",
            "actual_visibility",
            F.greatest(F.lit(0.0), F.least(F.lit(100.0), forecast)).alias(
                "forecast_visibility"
            ),
        )
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def _estimate_daily_drift(training_df: DataFrame, lag_days: int = 21) -> float:
    """Estimate the median change per day by comparing each company-day with the same weekday ``lag_days`` earlier."""
    lag_window = (
        Window.partitionBy("company_id")
        .orderBy("ahead")
        .rangeBetween(-lag_days, -lag_days)
    )
    changes = (
        training_df.withColumn(
            "change",
            F.col("actual_visibility") - F.avg("actual_visibility").over(lag_window),
        )
        .groupBy("report_date")
        .agg(_weighted_mean(F.col("change"), F.col("device_days")).alias("change"))
    )
    return changes.agg(F.zeroifnull(F.median("change")) / lag_days).first()[0]


def _estimate_weekday_effects(training_df: DataFrame, drift: Column) -> DataFrame:
    """Estimate the ``effect`` per ``weekday``: the median detrended deviation from each company's weekly mean."""
    detrended = F.col("actual_visibility") - drift
    company_week_window = Window.partitionBy("company_id", week_start("report_date"))
    return (
        training_df.withColumn(
            "offset", detrended - F.avg(detrended).over(company_week_window)
        )
        .groupBy("weekday", "report_date")
        .agg(_weighted_mean(F.col("offset"), F.col("device_days")).alias("offset"))
        .groupBy("weekday")
        .agg(F.median("offset").alias("effect"))
    )
