"""Outage reports: duration, timing, concurrency and cause attribution."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.calendar import week_start
from fleetlens.functions.clock import (
    HOUR,
    MINUTE,
    to_clock_seconds,
    to_day,
    day_start,
    time_bucket,
    from_clock_seconds,
)
from fleetlens.operators.events import (
    POWER_CUT,
    POWER_RESTORED,
    filter_alarms,
    filter_power_cuts,
    filter_status_events,
)
from fleetlens.operators.joins import join_lookup
from fleetlens.operators.outages import get_range_end, with_offline_seconds
from fleetlens.operators.overlap import find_overlap_components
from fleetlens.operators.sequences import (
    split_by_day,
    build_event_intervals,
    with_nearest_event,
)
from fleetlens.sources.inputs import Inputs, Source
from fleetlens.sources.warehouse import Warehouse

_HOURS_PER_WEEK = 168


def outage_intervals(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the outages table, with one row per interval from signal loss to recovery.

    Reports using the same warehouse read this table instead of the log until the log changes.
    """
    inputs = Inputs.of(spark, source)
    return Warehouse(spark, warehouse_dir).outages.replace(
        inputs.outages, label=inputs.log_version
    )


def device_reliability(spark: SparkSession, source: Source) -> DataFrame:
    """Compute availability, mean time between outages and mean time to recovery per device.

    The observation period starts at the device's first status event.
    """
    inputs = Inputs.of(spark, source)
    observation_end = get_range_end(inputs.logged_days)
    observed_durations = (
        filter_status_events(inputs.log)
        .groupBy("deviceid")
        .agg(
            (
                to_clock_seconds(observation_end)
                - to_clock_seconds(F.min("servertime"))
            ).alias("observed_seconds")
        )
    )
    outage_stats = inputs.outages.groupBy("deviceid").agg(
        F.count("*").alias("outages"),
        F.sum("seconds").alias("offline_seconds"),
        F.max("seconds").alias("longest_seconds"),
        F.avg(F.when(F.col("ended_at").isNotNull(), F.col("seconds"))).alias(
            "mean_seconds_to_recover"
        ),
    )
    metric_cols = ["outages", "offline_seconds", "longest_seconds"]
    return (
        observed_durations.join(outage_stats, "deviceid", "left")
        .fillna(0, metric_cols)
        .select(
            "deviceid",
            "observed_seconds",
            *metric_cols,
            (1 - F.col("offline_seconds") / F.col("observed_seconds")).alias(
                "availability"
            ),
            F.try_divide(
                F.col("observed_seconds") - F.col("offline_seconds"), "outages"
            ).alias("mean_seconds_between"),
            "mean_seconds_to_recover",
        )
    )


def concurrent_offline_peak(spark: SparkSession, source: Source) -> DataFrame:
    """Return the peak number of concurrently offline trackers per company-day, and when it was first reached.

    Start and end deltas are pre-aggregated per second, so the sweep covers at most 86401 rows per company-day.
    """
    inputs = Inputs.of(spark, source)
    days = inputs.logged_days
    company_day_keys = ["company_id", "report_date"]
    boundary_deltas = F.array(
        F.struct(F.col("from_second").alias("second"), F.lit(1).alias("change")),
        F.struct(F.col("to_second").alias("second"), F.lit(-1).alias("change")),
    )
    daily_intervals = split_by_day(inputs.fleet.per_company(inputs.outages))
    day_start_rows = (
        inputs.fleet.sizes()
        .withColumn("report_date", days.each_day())
        .withColumns(
            {"second": to_clock_seconds(day_start("report_date")), "change": F.lit(0)}
        )
    )
    return (
        daily_intervals.select(*company_day_keys, F.inline(boundary_deltas))
        .unionByName(day_start_rows, allowMissingColumns=True)
        .groupBy(*company_day_keys, "second")
        .agg(
            F.sum("change").alias("change"),
            F.max("fleet_devices").alias("fleet_devices"),
        )
        .withColumn(
            "offline",
            F.sum("change").over(
                Window.partitionBy(company_day_keys).orderBy("second")
            ),
        )
        .groupBy(company_day_keys)
        .agg(
            F.max("fleet_devices").alias("fleet_devices"),
            F.max("offline").alias("peak_offline"),
            from_clock_seconds(
                F.max_by("second", F.struct("offline", -F.col("second")))
            ).alias("peak_at"),
        )
    )


def hourly_offline_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate offline seconds and outage starts per company and hour of the week (weekday 1 is Sunday)."""
    inputs = Inputs.of(spark, source)
    start = F.col("start_second")
    end = F.col("end_second")
    slot = F.col("slot")

    def count_slot_seconds_before(second: Column) -> Column:
        elapsed = second - slot * HOUR
        week_seconds = _HOURS_PER_WEEK * HOUR
        return F.floor(elapsed / week_seconds) * HOUR + F.least(
            elapsed % week_seconds, F.lit(HOUR)
        )

    # Each outage explodes to at most one row per hour of the week, regardless of its duration.
    first_hour = F.floor(start / HOUR)
    hours = F.sequence(
        first_hour, F.least(F.floor(end / HOUR), first_hour + _HOURS_PER_WEEK - 1)
    )
    slot_totals = (
        inputs.fleet.per_company(inputs.outages)
        .select("company_id", start, end, F.posexplode(hours).alias("position", "hour"))
        .withColumn("slot", (F.col("hour") % _HOURS_PER_WEEK).cast("int"))
        .groupBy("company_id", "slot")
        .agg(
            F.sum(
                count_slot_seconds_before(end) - count_slot_seconds_before(start)
            ).alias("offline_seconds"),
            F.count_if(F.col("position") == 0).alias("outages_started"),
        )
    )
    return (
        inputs.fleet.members("company_id")
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1))))
        .join(slot_totals, ["company_id", "slot"], "left")
        .select(
            "company_id",
            ((slot / 24).cast("int") + 1).alias("weekday"),
            (slot % 24).alias("hour"),
            F.zeroifnull("offline_seconds").alias("offline_seconds"),
            F.zeroifnull("outages_started").alias("outages_started"),
        )
    )


def mass_outage_incidents(
    spark: SparkSession,
    source: Source,
    slot_minutes: int = 10,
    least_devices: int = 3,
    least_share: float = 0.25,
) -> DataFrame:
    """Find time slots in which a large share of a depot's trackers lost signal.

    These suggest a network failure rather than faulty trackers.
    """
    inputs = Inputs.of(spark, source)
    depot_keys = ["company_id", "sub_zone"]
    slot_seconds = slot_minutes * MINUTE
    depots = inputs.fleet.depots()
    device_slots = inputs.outages.groupBy(
        "deviceid", time_bucket("started_at", slot_seconds).alias("slot")
    ).agg(F.min("started_at").alias("first_loss_at"))
    depot_slots = (
        join_lookup(device_slots, depots, ["deviceid"])
        .groupBy(*depot_keys, "slot")
        .agg(
            F.count("*").alias("devices_lost"),
            F.min("first_loss_at").alias("first_loss_at"),
        )
        .filter(F.col("devices_lost") >= least_devices)
    )
    return (
        depot_slots.join(
            depots.groupBy(depot_keys).agg(F.count("*").alias("depot_devices")),
            depot_keys,
        )
        .filter(F.col("devices_lost") >= least_share * F.col("depot_devices"))
        .select(
            *depot_keys,
            from_clock_seconds(F.col("slot") * slot_seconds).alias("slot_start"),
            "depot_devices",
            "devices_lost",
            "first_loss_at",
        )
    )


def co_outage_groups(
    spark: SparkSession, source: Source, least_minutes: int = 3
) -> DataFrame:
    """Find groups of trackers that share a depot and repeatedly lose signal in the same minute."""
    inputs = Inputs.of(spark, source)
    member = F.col("deviceid").alias("member")
    depots = inputs.fleet.depots().select(
        member, F.concat_ws(":", "company_id", "sub_zone").alias("group")
    )
    start_minutes = inputs.outages.select(
        member, time_bucket("started_at", MINUTE).alias("item")
    )
    components = find_overlap_components(depots, start_minutes, least_minutes)
    component_sizes = components.groupBy("component").count()
    return join_lookup(components, component_sizes, ["component"]).toDF(
        "deviceid", "partners", "group_id", "group_size"
    )


def power_cut_outage_attribution(
    spark: SparkSession, source: Source, within: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Match each outage to the power cut shortly before it, if any. A match may indicate tampering."""
    inputs = Inputs.of(spark, source)
    return with_nearest_event(
        inputs.outages, "started_at", filter_power_cuts(inputs.log), "cut", within
    ).select(
        "start_id",
        "deviceid",
        "started_at",
        "seconds",
        F.when(F.col("cut").isNull(), "signal_loss")
        .otherwise("power_cut")
        .alias("cause"),
        F.col("cut.id").alias("cut_id"),
        F.col("cut.servertime").alias("cut_at"),
    )


def power_cut_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each power cut with its restoration time, time on battery and offline time during the cut.

    These three columns are null if the tracker's next power alarm is not a restoration.
    """
    inputs = Inputs.of(spark, source)
    power_events = filter_alarms(inputs.log, [POWER_CUT, POWER_RESTORED]).withColumn(
        "type", F.col("alarm_type")
    )
    return with_offline_seconds(
        build_event_intervals(power_events, POWER_CUT, POWER_RESTORED), inputs.outages
    ).select(
        F.col("id").alias("cut_id"),
        "deviceid",
        F.col("servertime").alias("cut_at"),
        F.col("closed_at").alias("restored_at"),
        (F.col("end_second") - F.col("start_second")).alias("unpowered_seconds"),
        "offline_seconds",
    )


def outage_recovery_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each company's Kaplan-Meier survival curve for outage duration in minutes.

    Open outages are right-censored at their observed duration. Outages are pre-aggregated by duration,
    so even the largest company's window partition has at most one row per minute of the log.
    """
    inputs = Inputs.of(spark, source)
    company_window = Window.partitionBy("company_id")
    return (
        inputs.fleet.per_company(inputs.outages)
        .groupBy("company_id", F.floor(F.col("seconds") / MINUTE).alias("minutes"))
        .agg(F.count("*").alias("outages"), F.count("ended_at").alias("recovered"))
        .withColumn(
            "at_risk", F.sum("outages").over(company_window.orderBy(F.desc("minutes")))
        )
        .select("company_id", "minutes", "at_risk", "recovered")
        .filter(F.col("recovered") > 0)
        .withColumn(
            "still_offline",
            F.product(1 - F.col("recovered") / F.col("at_risk")).over(
                company_window.orderBy("minutes")
            ),
        )
    )


def outage_duration_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate duration percentiles of closed outages per company, weekly and overall (null week).

    Percentiles come from mergeable sketches, with a relative rank error of at most ``1 / accuracy``.
    """
    inputs = Inputs.of(spark, source)
    percentiles = (50, 90, 99)
    keys = ["company_id", "week_start"]
    quantiles = F.percentile_approx(
        "seconds", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        inputs.fleet.per_company(inputs.outages.filter(F.col("ended_at").isNotNull()))
        .withColumn("week_start", week_start(to_day("started_at")))
        .groupingSets([keys, keys[:1]], *keys)
        .agg(
            F.count("*").alias("outages"),
            F.max("seconds").alias("max_seconds"),
            *(
                quantiles[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
