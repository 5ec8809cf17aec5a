"""Expire superseded data to reclaim storage, and erase the data of offboarded companies.

This package deletes only files that it wrote during the current run, identified by a marker in their names.
Expired data from earlier runs is listed by folder for the storage administrator to remove.
"""

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.folders import Folder, materialize
from fleetlens.operators.fleet import Fleet
from fleetlens.operators.joins import join_lookup
from fleetlens.plans.reports import stacked
from fleetlens.session import run_concurrently
from fleetlens.sources.tables import (
    DailyTable,
    distinct_days,
    iter_superseded_folders,
    create_local_df,
)
from fleetlens.sources.warehouse import Warehouse

_EXPIRED_SCHEMA = "table_name string, path string, bytes_freed long, bytes_left long"


class IncompleteErasureError(RuntimeError):
    """Rows were erased from the current tables, but superseded files from earlier runs may still contain them."""


def expire_superseded_data(warehouse: Warehouse, grace_period: timedelta) -> DataFrame:
    """Expire all data that was superseded at least ``grace_period`` ago. Current data is never modified.

    Returns one row per non-empty expired folder. A folder with nonzero ``bytes_left`` contains files from an
    earlier run; it is no longer read and can be deleted entirely.
    """
    if grace_period < timedelta(0):
        raise ValueError("the grace period cannot be negative")
    cutoff = datetime.now(UTC) - grace_period
    rows = []
    for name, (folder, superseded_at) in _iter_superseded_folders(warehouse):
        if superseded_at <= cutoff and any(byte_counts := folder.remove_own_files()):
            rows.append((name, folder.path, *byte_counts))
    return create_local_df(warehouse.spark, rows, StructType.fromDDL(_EXPIRED_SCHEMA))


def _iter_superseded_folders(
    warehouse: Warehouse,
) -> Iterator[tuple[str, tuple[Folder, datetime]]]:
    for name, table in warehouse.tables().items():
        yield from ((name, entry) for entry in table.superseded())
    for name in (warehouse.folder / "streams").names():
        yield from (
            (f"streams/{name}", entry)
            for entry in iter_superseded_folders(warehouse.folder / "streams" / name)
        )


def erase_companies(
    companies: DataFrame, fleet: Fleet, warehouse: Warehouse
) -> DataFrame:
    """Rewrite the log, its archive, the analysis table and both reports without the rows of ``companies``.

    Events and alarms are deleted only if every owner of their device is in ``companies``. Returns each table's daily
    row counts before and after. The superseded files still contain the rows until they are expired; see
    :func:`expire_superseded_data`.
    """
    company_ids = materialize(companies.select("company_id").dropna().distinct())
    vehicles = fleet.vehicles.select("vehicle_id", "company_id").distinct()
    device_owners = join_lookup(fleet.device_map.distinct(), vehicles, ["vehicle_id"])
    orphaned_devices = materialize(
        join_lookup(
            device_owners,
            company_ids.withColumn("departed", F.lit(True)),
            ["company_id"],
            "left",
        )
        .groupBy("deviceid")
        .agg(F.every(F.col("departed").isNotNull()).alias("orphaned"))
        .filter(F.col("orphaned") & F.col("deviceid").isNotNull())
        .select("deviceid")
    )
    targets = {
        "log": warehouse.log,
        "archive": warehouse.log_archive,
        **warehouse.results(),
    }
    counts = {
        name: _erase_rows(
            table,
            company_ids if "company_id" in table.schema.names else orphaned_devices,
        )
        for name, table in targets.items()
    }
    return stacked(counts, "target").withColumn(
        "rows_erased", F.col("rows_before") - F.col("rows_after")
    )


def _erase_rows(table: DailyTable, keys: DataFrame) -> DataFrame:
    def count_rows_by_day(count_col: str) -> DataFrame:
        return (
            table.read()
            .groupBy(F.col(table.day_column).alias("record_date"))
            .agg(F.count("*").alias(count_col))
        )

    counts_before, affected_days = run_concurrently(
        table.spark,
        partial(materialize, count_rows_by_day("rows_before")),
        partial(
            distinct_days,
            join_lookup(table.read(), keys, keys.columns, "left_semi"),
            F.col(table.day_column),
        ),
    )
    if affected_days:
        table.replace(
            join_lookup(table.read(affected_days), keys, keys.columns, "left_anti"),
            days=affected_days,
        )
    return counts_before.join(
        count_rows_by_day("rows_after"), "record_date", "left"
    ).fillna({"rows_after": 0})


def require_expiry_complete(expired: DataFrame) -> None:
    """Raise an error unless the result of :func:`expire_superseded_data` shows that all expired data was deleted."""
    if folder_count := expired.filter(F.col("bytes_left") > 0).count():
        raise IncompleteErasureError(
            f"{folder_count} superseded folders of earlier runs remain; remove those that expiry lists"
        )
