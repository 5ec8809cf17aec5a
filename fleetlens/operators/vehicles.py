"""Latest state and version history of the vehicle records pulled by the refresh."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = ("company_id", "registration_num", "zone", "sub_zone")
_TRACKED_COLUMNS = (*ATTRIBUTES, "active")


def get_latest_records(updates: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Return the latest record per vehicle and ``extra_keys`` by ``pulled_at``, then highest ``update_id``."""
    latest = F.max(F.struct("pulled_at", "update_id", *_TRACKED_COLUMNS)).alias(
        "newest"
    )
    records = updates.groupBy("vehicle_id", *extra_keys).agg(latest)
    return records.select("*", *(f"newest.{name}" for name in _TRACKED_COLUMNS)).drop(
        "newest"
    )


def vehicle_versions(updates: DataFrame) -> DataFrame:
    """Build each vehicle's SCD Type 2 history, with versions valid over [``valid_from``, ``valid_to``).

    Records are first deduplicated to one per vehicle and pull, so the number of pulls bounds each window partition.
    """
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("pulled_at")
    tracked_values = F.struct(*_TRACKED_COLUMNS)
    return (
        get_latest_records(updates, "pulled_at")
        .withColumn(
            "unchanged",
            tracked_values.eqNullSafe(F.lag(tracked_values).over(vehicle_window)),
        )
        .filter(~F.col("unchanged"))
        .select(
            "vehicle_id",
            F.row_number().over(vehicle_window).alias("version"),
            *_TRACKED_COLUMNS,
            F.col("pulled_at").alias("valid_from"),
            F.lead("pulled_at").over(vehicle_window).alias("valid_to"),
        )
    )


def find_retired_vehicles(updates: DataFrame) -> DataFrame:
    """Return ``vehicle_id``, the latest ``company_id`` and ``retired_at`` for currently inactive vehicles."""
    last_active_at = F.max(F.when(F.col("active") == 1, F.col("pulled_at"))).over(
        Window.partitionBy("vehicle_id")
    )
    return (
        get_latest_records(updates, "pulled_at")
        .withColumn(
            "since_retirement",
            F.coalesce(F.col("pulled_at") > last_active_at, F.lit(True)),
        )
        .filter("since_retirement")
        .groupBy("vehicle_id")
        .agg(
            F.max_by("company_id", "pulled_at").alias("company_id"),
            F.min("pulled_at").alias("retired_at"),
        )
    )


def apply_updates(
    vehicles: DataFrame, inactive: DataFrame, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge ``updates`` and return the vehicle list, with the ``action`` taken per row, and the inactive table."""
    columns = ["vehicle_id", *ATTRIBUTES]
    latest = get_latest_records(updates)
    is_active = F.col("active") == 1
    updated_ids = updates.select("vehicle_id").distinct()
    existing = vehicles.select(
        "vehicle_id", F.lit("replaced").alias("action")
    ).distinct()
    upserted = (
        latest.filter(is_active)
        .join(existing, "vehicle_id", "left")
        .fillna({"action": "inserted"})
    )
    unchanged = (
        vehicles.select(columns).distinct().join(updated_ids, "vehicle_id", "left_anti")
    )
    still_inactive = inactive.join(
        updated_ids.union(existing.select("vehicle_id")), "vehicle_id", "left_anti"
    )
    return (
        upserted.select(*columns, "action").union(
            unchanged.withColumn("action", F.lit("kept"))
        ),
        latest.filter(~is_active).select(columns).unionByName(still_inactive),
    )
