"""Checks for duplicate keys, orphaned references and ambiguous device mappings in the fleet tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.graph import with_component
from fleetlens.operators.joins import join_lookup
from fleetlens.sources.inputs import Inputs, Source


def _count_rows_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.filter(F.col(key).isNotNull()).groupBy(key).count()


def _union_issues(issues: dict[str, DataFrame], count_column: str) -> DataFrame:
    """Union the per-issue (key, count) DataFrames, labelling each row with its issue."""
    labelled_dfs = (
        counts.toDF("key_id", count_column).select(F.lit(issue).alias("issue"), "*")
        for issue, counts in issues.items()
    )
    return reduce(DataFrame.union, labelled_dfs)


def fanout_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicates in join keys that should be unique, which would cause join fan-out."""
    inputs = Inputs.of(spark, source)
    fleet = inputs.fleet
    mappings = (
        fleet.device_map.dropna()
        .groupBy("deviceid", "vehicle_id")
        .agg(F.count("*").alias("copies"))
    )
    listing_counts = _count_rows_by_key(fleet.vehicles, "vehicle_id")
    fleet_row_counts = (
        join_lookup(
            mappings.join(fleet.registry, "deviceid", "left_semi"),
            listing_counts,
            ["vehicle_id"],
        )
        .groupBy("deviceid")
        .agg(F.sum(F.col("copies") * F.col("count")))
    )
    issues = {
        "event_id": _count_rows_by_key(inputs.log, "id"),
        "device_mappings": _count_rows_by_key(fleet.device_map, "deviceid"),
        "device_vehicles": _count_rows_by_key(mappings, "deviceid"),
        "vehicle_devices": _count_rows_by_key(mappings, "vehicle_id"),
        "vehicle_listings": listing_counts,
        "vehicle_types": _count_rows_by_key(fleet.vehicle_types, "vehicle_id"),
        "fleet_rows": fleet_row_counts,
    }
    return _union_issues(issues, "occurrences").filter(F.col("occurrences") > 1)


def fleet_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """Find ids with no match in a related table, which cause joins to silently drop rows from the reports."""
    inputs = Inputs.of(spark, source)
    fleet = inputs.fleet

    def find_orphans(df: DataFrame, key: str, reference: DataFrame) -> DataFrame:
        return join_lookup(
            _count_rows_by_key(df, key),
            reference.select(key).distinct(),
            [key],
            "left_anti",
        )

    issues = {
        "logged_device_unregistered": find_orphans(
            inputs.log, "deviceid", fleet.registry
        ),
        "mapped_device_unregistered": find_orphans(
            fleet.device_map, "deviceid", fleet.registry
        ),
        "device_without_vehicle": find_orphans(
            fleet.registry, "deviceid", fleet.device_map.dropna()
        ),
        "mapped_vehicle_unknown": find_orphans(
            fleet.device_map, "vehicle_id", fleet.vehicles
        ),
        "vehicle_without_device": find_orphans(
            fleet.vehicles, "vehicle_id", fleet.device_map
        ),
        "vehicle_without_type": find_orphans(
            fleet.vehicles, "vehicle_id", fleet.vehicle_types.dropna()
        ),
        "company_unlisted": find_orphans(
            fleet.vehicles, "company_id", inputs.companies
        ),
    }
    return _union_issues(issues, "affected_rows")


def registration_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Find vehicles that share a registration number, ignoring case, whitespace and punctuation."""
    plate_key = F.upper(F.regexp_replace("registration_num", "[^A-Za-z0-9]", ""))
    plates = (
        Inputs.of(spark, source)
        .fleet.vehicles.select(
            plate_key.alias("plate_key"), "vehicle_id", "company_id", "registration_num"
        )
        .filter(F.col("plate_key") != "")
    )
    duplicate_plates = (
        plates.groupBy("plate_key")
        .agg(
            F.count_distinct("vehicle_id").alias("vehicles"),
            F.count_distinct("company_id").alias("companies"),
            F.count_distinct("registration_num").alias("spellings"),
            F.min("vehicle_id").alias("first_vehicle_id"),
        )
        .filter(F.col("vehicles") > 1)
    )
    return join_lookup(
        plates.select("plate_key", "vehicle_id").distinct(),
        duplicate_plates,
        ["plate_key"],
    )


def device_vehicle_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group trackers into connected components, where historical mappings link them through shared vehicles."""
    mappings = Inputs.of(spark, source).fleet.device_map.distinct()
    # Represent each vehicle by its lowest device id, so devices that share a vehicle form a star graph.
    hubs = mappings.dropna().groupBy("vehicle_id").agg(F.min("deviceid").alias("hub"))
    edges = join_lookup(mappings, hubs, ["vehicle_id"], "left")
    device_stats = edges.groupBy("deviceid").agg(
        F.count("hub").alias("links"),
        F.count_if(F.col("hub") == F.col("deviceid")).alias("vehicles"),
    )
    components = with_component(
        device_stats, "deviceid", edges.select("deviceid", "hub")
    )
    component_stats = components.groupBy("component").agg(
        F.count("*").alias("devices"),
        F.sum("vehicles").alias("vehicles"),
        F.sum("links").alias("links"),
        (F.sum("links") > 1).alias("is_tangled"),
    )
    return join_lookup(
        components.select("deviceid", "component"), component_stats, ["component"]
    ).withColumnRenamed("component", "group_id")
