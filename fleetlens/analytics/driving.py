"""Harsh-driving reports: device rankings, alarm bursts and geographic hotspots."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.analytics.daily_status import compute_fleet_offline_days
from fleetlens.functions.calendar import week_start
from fleetlens.functions.clock import DAY, HOUR, to_day
from fleetlens.functions.geo import grid_cell
from fleetlens.operators.density import cluster_by_density
from fleetlens.operators.events import (
    HARSH_COUNT_COLUMNS,
    get_distinct_harsh_alarms,
    harsh_count_aggregates,
    has_fix,
)
from fleetlens.operators.joins import join_lookup
from fleetlens.operators.ranking import with_rank
from fleetlens.operators.sequences import sessionize
from fleetlens.sources.inputs import Inputs, Source


def harsh_driving_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Rank trackers within each company and week by harsh-driving alarms per 100 visible hours."""
    inputs = Inputs.of(spark, source)
    device_week_keys = ["deviceid", "week_start"]
    alarm_counts = (
        get_distinct_harsh_alarms(
            inputs.log, "deviceid", week_start(to_day("servertime")).alias("week_start")
        )
        .groupBy(device_week_keys)
        .agg(*harsh_count_aggregates())
    )
    total_alarms = sum(F.col(name) for name in HARSH_COUNT_COLUMNS)
    rates = (
        compute_fleet_offline_days(inputs)
        .groupBy("deviceid", week_start("report_date").alias("week_start"))
        .agg(F.sum(DAY - F.col("offline_duration")).alias("visible_seconds"))
        .join(alarm_counts, device_week_keys, "left")
        .fillna(0, HARSH_COUNT_COLUMNS)
        .select(*device_week_keys, *HARSH_COUNT_COLUMNS, "visible_seconds")
        .withColumn(
            "alarms_per_100_hours",
            F.try_divide(100 * HOUR * total_alarms, "visible_seconds"),
        )
    )
    company_rates = inputs.fleet.per_company(rates).select("company_id", *rates.columns)
    ranked = with_rank(
        company_rates,
        "place",
        "alarms_per_100_hours",
        keys=["company_id", "week_start"],
        descending=True,
    )
    return ranked.withColumn(
        "place", F.when(F.col("alarms_per_100_hours").isNotNull(), F.col("place"))
    )


def harsh_driving_bursts(
    spark: SparkSession,
    source: Source,
    gap: timedelta = timedelta(minutes=5),
    least_alarms: int = 3,
) -> DataFrame:
    """Sessionize each device's harsh-driving alarms into bursts, with consecutive alarms at most ``gap`` apart."""
    alarms = get_distinct_harsh_alarms(
        Inputs.of(spark, source).log.filter(F.col("deviceid").isNotNull()),
        "deviceid",
        "servertime",
    )
    return (
        sessionize(alarms, gap, F.count("*").alias("alarms"), *harsh_count_aggregates())
        .filter(F.col("alarms") >= least_alarms)
        .select(
            "first_id",
            "deviceid",
            "started_at",
            "ended_at",
            "alarms",
            *HARSH_COUNT_COLUMNS
        )
    )


def harsh_driving_heat_map(
    spark: SparkSession,
    source: Source,
    cells_per_degree: tuple[int, ...] = (2, 16, 128),
) -> DataFrame:
    """Count harsh-driving alarms per grid cell at several resolutions, with each cell's most frequent address."""
    cell_keys = ["cells_per_degree", "cell_y", "cell_x"]
    resolution = F.col("cells_per_degree")
    events_with_fix = Inputs.of(spark, source).log.filter(has_fix())
    alarms = (
        get_distinct_harsh_alarms(
            events_with_fix, "deviceid", "address", "event_latitude", "event_longitude"
        )
        .withColumn("cells_per_degree", F.explode(F.lit(list(cells_per_degree))))
        .withColumns(
            {
                "cell_y": grid_cell("event_latitude", resolution),
                "cell_x": grid_cell("event_longitude", resolution),
            }
        )
    )
    cell_counts = alarms.groupBy(cell_keys).agg(
        F.count("*").alias("alarms"),
        *harsh_count_aggregates(),
        F.count_distinct("deviceid").alias("devices")
    )
    sort_key = F.when(F.col("address") != "", F.struct(-F.col("count"), "address"))
    address_counts = alarms.groupBy(*cell_keys, "address").count()
    return cell_counts.join(
        address_counts.groupBy(cell_keys).agg(
            F.min(sort_key)["address"].alias("top_address")
        ),
        cell_keys,
    )


def frequent_alarm_addresses(
    spark: SparkSession, source: Source, least_share: float = 0.002
) -> DataFrame:
    """Return trimmed, lowercased addresses that account for at least ``least_share`` of harsh-driving alarms.

    Counts are exact: deduplication already requires a shuffle, and counting adds only partial aggregates.
    """
    address_counts = (
        get_distinct_harsh_alarms(
            Inputs.of(spark, source).log,
            F.lower(F.trim("address")).alias("address_key"),
        )
        .filter(F.col("address_key") != "")
        .groupBy("address_key")
        .agg(F.count("*").alias("estimated_alarms"))
    )
    return address_counts.withColumn(
        "total_alarms", address_counts.agg(F.sum("estimated_alarms")).scalar()
    ).filter(F.col("estimated_alarms") / F.col("total_alarms") >= least_share)


def harsh_driving_black_spots(
    spark: SparkSession, source: Source, metres: float = 100, least_alarms: int = 5
) -> DataFrame:
    """Cluster harsh-driving alarms by density to find hotspots of any shape, such as dangerous bends and junctions."""
    alarm_locations = get_distinct_harsh_alarms(
        Inputs.of(spark, source).log.filter(has_fix()),
        F.col("event_latitude").alias("latitude"),
        F.col("event_longitude").alias("longitude"),
    )
    clustered_alarms = cluster_by_density(
        alarm_locations, metres, least_alarms
    ).withColumnRenamed("cluster", "spot_id")
    cluster_sizes = (
        clustered_alarms.dropna()
        .groupBy("spot_id")
        .agg(F.count("*").alias("spot_alarms"))
    )
    return join_lookup(clustered_alarms, cluster_sizes, ["spot_id"], "left")
