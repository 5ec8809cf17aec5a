"""Summaries, rankings and trends of the stored daily offline seconds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.calendar import calendar_columns, is_sunday, month_start
from fleetlens.functions.clock import DAY, as_column, to_day
from fleetlens.functions.visibility import truncated_percent_of_day, visibility_percent
from fleetlens.operators.events import DayRange
from fleetlens.operators.history import (
    clean_device_days,
    aggregate_company_days,
    lookback_window,
)
from fleetlens.operators.joins import join_lookup
from fleetlens.operators.report import (
    DEVICE_KEY,
    find_chronic_devices,
    build_device_listings,
    build_listings_with_totals,
    with_loss_count,
)
from fleetlens.operators.vehicles import get_latest_records
from fleetlens.sources.inputs import Inputs, Source

# Scale factor from median absolute deviation (MAD) to standard deviation, assuming a normal distribution.
_MAD_TO_SIGMA = 1.4826


def calendar_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Build the reports' date dimension for every day in the history table or event log."""
    inputs = Inputs.of(spark, source)
    days = inputs.history.select("report_date").union(
        inputs.log.select(to_day("servertime"))
    )
    return days.distinct().withColumns(calendar_columns("report_date"))


def chronic_full_loss(spark: SparkSession, source: Source) -> DataFrame:
    """Return devices the report flags as repeatedly offline all day, with their actual full-loss days."""
    inputs = Inputs.of(spark, source)
    return find_chronic_devices(inputs.history, build_device_listings(inputs.fleet))


def _aggregate_device_months(history: DataFrame, *extra_keys: str) -> DataFrame:
    return (
        clean_device_days(history)
        .groupBy(
            "company_id",
            month_start("report_date").alias("month_start"),
            "deviceid",
            *extra_keys,
        )
        .agg(
            F.count("*").alias("device_days"),
            F.sum("seconds").alias("offline_seconds"),
            F.count_if(F.col("seconds") == DAY).alias("full_loss_days"),
            F.count_if("had_power_cut").alias("power_cut_days"),
        )
    )


def visibility_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up monthly visibility at three levels: per company and zone, per company, and overall."""
    keys = ["month_start", "company_id", "zone"]
    metric_cols = ["device_days", "offline_seconds", "full_loss_days", "power_cut_days"]
    level = (
        F.when(F.grouping("zone") == 0, "zone")
        .when(F.grouping("company_id") == 0, "company")
        .otherwise("all")
    )
    return (
        _aggregate_device_months(Inputs.of(spark, source).history, "zone")
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            level.alias("level"),
            F.count_distinct("deviceid").alias("devices"),
            *(F.sum(name).alias(name) for name in metric_cols),
        )
        .select("level", *keys, "devices", *metric_cols)
        .withColumn("visibility", visibility_percent("offline_seconds", "device_days"))
    )


def weekly_visibility_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the report by week of the month, comparing mean visibility on Sundays and other days.

    Rows with out-of-range durations are excluded. To avoid building the full report, each device-week
    is pre-aggregated and then weighted by the number of times the device appears in the report.
    """
    inputs = Inputs.of(spark, source)
    week_keys = ["year", "month", "week_num", "week_desc"]
    day_filters = {
        "sunday": is_sunday("report_date"),
        "other": ~is_sunday("report_date"),
    }
    visibility_pct = truncated_percent_of_day(DAY - F.col("offline_duration"))
    device_weeks = (
        inputs.history.filter(F.col("offline_duration").between(0, DAY))
        .withColumns(calendar_columns("report_date"))
        .groupBy(*DEVICE_KEY, *week_keys)
        .agg(
            *(
                F.count_if(condition).alias(f"{day_type}_days")
                for day_type, condition in day_filters.items()
            ),
            *(
                F.sum(F.when(condition, visibility_pct)).alias(f"{day_type}_sum")
                for day_type, condition in day_filters.items()
            ),
        )
    )

    def weighted_sum(value: Column | str) -> Column:
        return F.sum(F.col("copies") * as_column(value))

    chronic_days = F.when(
        F.col("count") > 0, F.col("sunday_days") + F.col("other_days")
    ).otherwise(0)
    return (
        join_lookup(
            device_weeks,
            with_loss_count(build_listings_with_totals(inputs.history, inputs.fleet)),
            DEVICE_KEY,
        )
        .groupBy("company_id", "zone", "vehicle_type", *week_keys)
        .agg(
            *(
                weighted_sum(f"{day_type}_days").alias(f"{day_type}_rows")
                for day_type in day_filters
            ),
            *(
                F.try_divide(
                    weighted_sum(f"{day_type}_sum"), weighted_sum(f"{day_type}_days")
                ).alias(f"{day_type}_visibility")
                for day_type in day_filters
            ),
            weighted_sum(chronic_days).alias("chronic_rows"),
        )
    )


def worst_vehicles(spark: SparkSession, source: Source, places: int = 10) -> DataFrame:
    """Return the top ``places`` trackers by offline time per company and month, to prioritize repairs."""
    inputs = Inputs.of(spark, source)
    registrations = (
        inputs.fleet.members()
        .groupBy(DEVICE_KEY)
        .agg(F.min("registration_num").alias("registration_num"))
    )
    # Spark applies this window's rank limit before the shuffle, so large companies do not cause skew.
    rank_window = Window.partitionBy("company_id", "month_start").orderBy(
        F.desc("offline_seconds"), "deviceid"
    )
    return (
        _aggregate_device_months(inputs.history)
        .filter(F.col("offline_seconds") > 0)
        .join(registrations, DEVICE_KEY)
        .select(
            "company_id",
            "month_start",
            F.row_number().over(rank_window).alias("place"),
            "deviceid",
            "registration_num",
            "offline_seconds",
            "device_days",
            "full_loss_days",
        )
        .filter(F.col("place") <= places)
    )


def full_loss_streaks(
    spark: SparkSession, source: Source, least_days: int = 2
) -> DataFrame:
    """Find each tracker's streaks of consecutive fully offline days and flag those that began with a power cut."""
    history = Inputs.of(spark, source).history
    _, latest_day = DayRange.covering(history, "report_date").literals()
    is_full_loss = F.col("offline_duration") == DAY
    has_power_cut = F.col("power_cut") == 1
    device_window = Window.partitionBy("deviceid").orderBy(F.unix_date("report_date"))
    return (
        history.filter(is_full_loss | has_power_cut)
        .groupBy("deviceid", "report_date")
        .agg(
            F.bool_or(is_full_loss).alias("lost"), F.bool_or(has_power_cut).alias("cut")
        )
        .withColumn(
            "recent_cut", F.bool_or("cut").over(device_window.rangeBetween(-1, 0))
        )
        .filter("lost")
        .withColumn(
            "streak", F.date_sub("report_date", F.row_number().over(device_window))
        )
        .groupBy("deviceid", "streak")
        .agg(
            F.min("report_date").alias("first_day"),
            F.max("report_date").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.min_by("recent_cut", "report_date").alias("after_power_cut"),
            (F.max("report_date") == latest_day).alias("ongoing"),
        )
        .filter(F.col("days") >= least_days)
        .drop("streak")
    )


def rolling_visibility(spark: SparkSession, source: Source) -> DataFrame:
    """Compute trailing seven-day visibility per device-day and its change from the previous seven days."""
    current_window = lookback_window(6, 0)
    previous_window = lookback_window(13, 7)
    current_visibility, previous_visibility = (
        visibility_percent(F.sum("seconds").over(window), F.count("*").over(window))
        for window in (current_window, previous_window)
    )
    return (
        clean_device_days(Inputs.of(spark, source).history)
        .select(
            "company_id",
            "deviceid",
            "report_date",
            F.count("*").over(current_window).cast("int").alias("days_in_window"),
            current_visibility.alias("visibility_7d"),
            previous_visibility.alias("previous_visibility_7d"),
        )
        .withColumn(
            "change_points", F.col("visibility_7d") - F.col("previous_visibility_7d")
        )
    )


def company_visibility_anomalies(
    spark: SparkSession, source: Source, threshold: float = 3.5
) -> DataFrame:
    """Compute a robust z-score per company-day against the company's days of the same type (Sunday or other).

    Uses the median and MAD so that a few outliers cannot mask themselves by shifting the baseline.
    Medians are exact and computed over one row per day.
    """
    baseline_window = Window.partitionBy("company_id", is_sunday("report_date"))
    deviation = F.col("mean_offline") - F.col("usual_offline")
    return (
        aggregate_company_days(Inputs.of(spark, source).history)
        .drop("device_days")
        .withColumn("usual_offline", F.median("mean_offline").over(baseline_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(baseline_window))
        .withColumn("score", F.try_divide(deviation, _MAD_TO_SIGMA * F.col("spread")))
        .withColumn("is_anomaly", F.coalesce(F.col("score") > threshold, F.lit(False)))
    )


def device_visibility_trend(
    spark: SparkSession, source: Source, least_days: int = 14
) -> DataFrame:
    """The least-squares line through each tracker's daily offline seconds, to find those wearing out."""
    day = F.unix_date("report_date").cast("long")
    seconds = F.col("seconds")

    def scaled_covariance(x: Column, y: Column) -> Column:
        # Use exact integer arithmetic so that a constant series has a slope of exactly 0.
        decimal_type = "decimal(19,0)"
        return (
            F.count("*").cast(decimal_type) * F.sum(x * y)
            - F.sum(x).cast(decimal_type) * F.sum(y)
        ).cast("double")

    cov_xy = scaled_covariance(day, seconds)
    var_x = scaled_covariance(day, day)
    var_y = scaled_covariance(seconds, seconds)
    return (
        clean_device_days(Inputs.of(spark, source).history)
        .groupBy("company_id", "deviceid")
        .agg(
            F.count("*").cast("int").alias("days"),
            F.avg(seconds).alias("mean_offline"),
            F.try_divide(cov_xy, var_x).alias("slope_per_day"),
            F.try_divide(cov_xy * cov_xy, var_x * var_y).alias("r_squared"),
        )
        .filter(F.col("days") >= least_days)
    )


def visibility_by_historic_zone(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly offline time by each vehicle's zone and depot as of the report date."""
    inputs = Inputs.of(spark, source)
    vehicles = inputs.fleet.device_map.groupBy("deviceid").agg(
        F.min("vehicle_id").alias("vehicle_id")
    )
    device_days = (
        clean_device_days(inputs.history)
        .join(vehicles, "deviceid", "left")
        .withColumn("month_start", month_start("report_date"))
    )
    monthly_records = _get_effective_records_by_month(
        inputs.vehicle_updates, DayRange.covering(inputs.history, "report_date")
    )
    effective_record = F.array_max(
        F.filter("records", lambda record: record["from_day"] <= F.col("report_date"))
    )
    return (
        join_lookup(device_days, monthly_records, ["vehicle_id", "month_start"], "left")
        .withColumn("record", effective_record)
        .groupBy(
            "company_id",
            "month_start",
            F.col("record").isNotNull().alias("matched"),
            F.col("record.zone").alias("zone"),
            F.col("record.sub_zone").alias("sub_zone"),
        )
        .agg(
            F.count("*").alias("device_days"), F.sum("seconds").alias("offline_seconds")
        )
        .withColumn("visibility", visibility_percent("offline_seconds", "device_days"))
    )


def _get_effective_records_by_month(
    updates: DataFrame, day_range: DayRange
) -> DataFrame:
    """Collect the effective records (at most 31) per vehicle and month in ``day_range``.

    Each record takes effect the day after its ``pulled_at`` timestamp.
    """
    first_day, last_day = day_range.literals()
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("from_day")
    return (
        get_latest_records(
            updates,
            F.greatest(F.date_add(to_day("pulled_at"), 1), first_day).alias("from_day"),
        )
        .filter(F.col("from_day") <= last_day)
        .withColumn(
            "to_day",
            F.coalesce(
                F.date_sub(F.lead("from_day").over(vehicle_window), 1), last_day
            ),
        )
        .withColumn(
            "months",
            F.months_between(month_start("to_day"), month_start("from_day")).cast(
                "int"
            ),
        )
        .withColumn("month", F.explode(F.sequence(F.lit(0), "months")))
        .groupBy(
            "vehicle_id",
            F.add_months(month_start("from_day"), "month").alias("month_start"),
        )
        .agg(F.collect_list(F.struct("from_day", "zone", "sub_zone")).alias("records"))
    )
