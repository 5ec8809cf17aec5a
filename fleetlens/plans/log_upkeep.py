"""Event log maintenance: upserts, deduplication and retention."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.folders import materialize
from fleetlens.functions.clock import to_day, timestamp_ntz_literal
from fleetlens.operators.events import (
    DAY_COLUMN,
    to_log_rows,
    is_status_event,
    get_latest_per_device,
    event_date_column,
)
from fleetlens.operators.joins import (
    prefilter_by_ids,
    left_join_sparse,
    split_by_id_filter,
    find_duplicate_ids,
    exclude_known_ids,
)
from fleetlens.sources import schemas
from fleetlens.sources.event_log import EventLog
from fleetlens.sources.inputs import Inputs, Source
from fleetlens.sources.tables import DailyTable, SnapshotTable, distinct_days
from fleetlens.sources.warehouse import Warehouse

DEFAULT_CUTOFF = datetime(2026, 1, 25)

_COLUMNS = schemas.LOG.names


class DataLossError(RuntimeError):
    """Raised when a rewritten log is missing events from the original."""


def without_copies(log: DataFrame, excluded: DataFrame | None = None) -> DataFrame:
    """Return the distinct rows of ``log``, dropping those whose ``id`` is in ``excluded``.

    Rows whose id is neither duplicated nor excluded skip the shuffle. The remaining rows are materialized, so they
    are deduplicated only once regardless of how often the result is read.
    """
    duplicate_ids = find_duplicate_ids(log)
    affected_ids = (
        duplicate_ids
        if excluded is None
        else duplicate_ids.union(excluded.select("id"))
    )
    candidates, unaffected = split_by_id_filter(
        materialize(affected_ids), log.select(_COLUMNS)
    )
    deduplicated = (
        candidates.distinct()
        if excluded is None
        else exclude_known_ids(candidates.distinct(), excluded)
    )
    return unaffected.union(materialize(_repartition_by_day(deduplicated)))


def _repartition_by_day(events: DataFrame) -> DataFrame:
    """Rebalance shuffled events by day to avoid writing many small files to each partition."""
    return (
        events.withColumn(DAY_COLUMN, to_day("servertime"))
        .hint("rebalance", DAY_COLUMN)
        .select(_COLUMNS)
    )


def merge_events(
    log: EventLog,
    events: DataFrame,
    positions: DataFrame,
    stale_devices: SnapshotTable | None = None,
) -> DataFrame:
    """Upsert source events that have a timestamp; return ``id`` and ``action`` for each inserted or updated event.

    Each update is applied to the table that holds the event, either the live log or the archive. Only an updated
    event's old and new day partitions are rewritten; new events are appended. Affected devices are recorded in
    ``stale_devices`` first, so an interrupted run cannot lose track of them. Events whose id is definitely new are
    appended without being compared or materialized, and only events with a ``positionid`` are shuffled for the
    positions join.
    """

    def enrich_with_positions(df: DataFrame) -> DataFrame:
        has_position_id = F.col("positionid").isNotNull()
        enriched = to_log_rows(
            df.filter(has_position_id), prefilter_by_ids(df, positions, "positionid")
        )
        return enriched.union(
            to_log_rows(df.filter(~has_position_id), positions.limit(0))
        ).select(_COLUMNS)

    timestamped_events = events.filter(F.col("eventtime").isNotNull())
    full_log = (
        log.read()
        .withColumn("archived", F.lit(False))
        .union(log.archive.read().withColumn("archived", F.lit(True)))
    )
    prefiltered = prefilter_by_ids(timestamped_events, full_log).select(
        "id", "archived", F.struct(*_COLUMNS).alias("stored")
    )
    existing = materialize(prefiltered.distinct())
    possible_matches, new_events = split_by_id_filter(existing, timestamped_events)
    incoming = enrich_with_positions(possible_matches).join(existing, "id", "left")
    changes = materialize(
        incoming.filter(~F.struct(*_COLUMNS).eqNullSafe(F.col("stored")))
    )
    is_new = F.col("stored").isNull()
    change_actions = changes.select(
        "id", F.when(is_new, "inserted").otherwise("updated").alias("action")
    )
    actions = materialize(
        change_actions.union(new_events.select("id", F.lit("inserted"))).distinct()
    )
    if stale_devices:
        stale_device_days = stale_devices.read().union(
            new_events.select("deviceid", to_day("eventtime"))
        )
        for version in (changes, changes.select("stored.*").dropna(subset="id")):
            stale_device_days = stale_device_days.union(
                version.select("deviceid", to_day("servertime"))
            )
        stale_devices.replace(
            stale_device_days.groupBy("deviceid").agg(F.min("since").alias("since"))
        )

    for table, updates in (
        (log.archive, changes.filter("archived")),
        (log, changes.filter("NOT archived")),
    ):
        if affected_days := distinct_days(
            updates, to_day("servertime"), to_day("stored.servertime")
        ):
            candidates, unaffected = split_by_id_filter(
                updates, table.read(affected_days).select(_COLUMNS)
            )
            merged = candidates.join(updates, "id", "left_anti").union(
                updates.select(_COLUMNS)
            )
            table.replace(
                unaffected.union(_repartition_by_day(merged)),
                days=affected_days,
                as_read=True,
            )
    if not actions.filter(F.col("action") == "inserted").isEmpty():
        log.append(
            enrich_with_positions(new_events).union(
                changes.filter(is_new).select(_COLUMNS)
            )
        )
    return actions


def compact(log: DataFrame, target: DailyTable) -> DataFrame:
    """Deduplicate ``log`` and overwrite the matching day partitions of ``target``, which may be its source table.

    Nothing is overwritten unless every id is present in the rewritten files. Returns a summary per day.
    """

    def validate_no_missing_ids(rewritten: DataFrame) -> None:
        if not exclude_known_ids(log.select("id").distinct(), rewritten).isEmpty():
            raise DataLossError(
                f"the compacted log lacks events; {target.folder.path} is unchanged"
            )

    before = materialize(
        log.groupBy(event_date_column(log).alias(DAY_COLUMN)).agg(
            F.count("*").alias("rows_before")
        )
    )
    after = (
        target.replace(
            without_copies(log), verify=validate_no_missing_ids, as_read=True
        )
        .groupBy(DAY_COLUMN)
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("deviceid").alias("devices"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )
    removed_count = (F.col("rows_before") - F.col("rows_after")).alias("copies_removed")
    return before.join(after, DAY_COLUMN).select(
        DAY_COLUMN,
        "rows_before",
        "rows_after",
        removed_count,
        "devices",
        "min_id",
        "max_id",
    )


def retain(log: DataFrame, cutoff: datetime, warehouse: Warehouse) -> DataFrame:
    """Archive events in ``log`` before ``cutoff``, write the rest to the live log and return the retained events.

    Each device's last status before the cutoff stays in the live log, because offline time on all later days
    depends on it. ``log`` must include every live partition up to the cutoff. Later partitions may be
    omitted, in which case they are left unchanged.
    """
    is_expired = F.col("servertime") < timestamp_ntz_literal(cutoff)
    last_statuses = materialize(
        get_latest_per_device(
            log.filter(is_expired & is_status_event()).select(_COLUMNS)
        )
    )
    excluded_ids = last_statuses.select("id")
    if warehouse.log_archive.exists():
        archived = prefilter_by_ids(
            log.filter(is_expired), warehouse.log_archive.read()
        )
        excluded_ids = excluded_ids.union(materialize(archived.select("id")))
    warehouse.log_archive.append(
        without_copies(log.filter(is_expired), excluded_ids), as_read=True
    )
    expired_days = [
        day
        for day in warehouse.log.days()
        if datetime.combine(day, datetime.min.time()) < cutoff
    ]
    retained = without_copies(log.filter(~is_expired)).union(
        _repartition_by_day(last_statuses)
    )
    live_events = warehouse.log.replace(retained, days=expired_days, as_read=True)
    reason = F.when(is_expired, "last_status").otherwise("recent")
    return live_events.select(
        "id", "type", "servertime", "deviceid", reason.alias("reason")
    )


def archive_before(warehouse: Warehouse, cutoff: datetime) -> None:
    """Apply :func:`retain` to the warehouse's log without reading partitions after the cutoff."""
    retain(
        warehouse.log.read(day for day in warehouse.log.days() if day <= cutoff.date()),
        cutoff,
        warehouse,
    )


def event_log_merge(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge all timestamped source events into a copy of the input log; return it with each row's ``action``."""
    inputs = Inputs.of(spark, source)
    log = Warehouse(spark, warehouse_dir).start_from(log=without_copies(inputs.log)).log
    actions = merge_events(log, inputs.events, inputs.positions)
    return left_join_sparse(
        log.read().select(_COLUMNS), actions, as_labels=True
    ).fillna({"action": "kept"})


def log_compaction(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the input log, write it partitioned by day and return a daily summary of removed duplicates."""
    return compact(Inputs.of(spark, source).log, Warehouse(spark, warehouse_dir).log)


def log_retention(
    spark: SparkSession,
    source: Source,
    cutoff: datetime = DEFAULT_CUTOFF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Split the input log into an archive and a live log; return the live events with their retention reason."""
    return retain(Inputs.of(spark, source).log, cutoff, Warehouse(spark, warehouse_dir))
