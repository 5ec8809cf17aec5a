"""Maintenance steps that keep the log, analysis table and reports consistent, regardless of execution order."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.events import DAY_COLUMN, DayRange, ValidTimeRange
from fleetlens.operators.joins import left_join_sparse, count_distinct_ids
from fleetlens.plans.backfill import backfill, restate_devices
from fleetlens.plans.ledger import get_window_length
from fleetlens.plans.log_upkeep import archive_before, merge_events
from fleetlens.plans.reports import reload_reports, top_up_safety_report
from fleetlens.sources.inputs import Inputs
from fleetlens.sources.warehouse import Warehouse


def ingest_source_events(
    events: DataFrame,
    positions: DataFrame,
    warehouse: Warehouse,
    valid_range: ValidTimeRange,
) -> DataFrame:
    """Merge source events with valid timestamps into the log; return ``id`` and ``action`` for each changed event.

    Rejected events are stored in full in ``quarantined_events`` with their ``verdict``. A single logged event
    dated years in the future would extend every daily report to that date.
    """
    validated = events.withColumn("verdict", valid_range.fault())
    missing_from_source = warehouse.quarantined_events.read().join(
        events, "id", "left_anti"
    )
    warehouse.quarantined_events.replace(
        validated.dropna(subset="verdict").unionByName(missing_from_source)
    )
    return merge_events(
        warehouse.log,
        events.filter(valid_range.fault().isNull()),
        positions,
        warehouse.stale_devices,
    )


def correct_stale_devices(inputs: Inputs, warehouse: Warehouse) -> None:
    """Recompute the analysis for devices whose events changed in a merge, and report their newly logged alarms."""
    stale_devices = warehouse.stale_devices.read()
    current_inputs = warehouse.over(inputs)
    if stale_since := DayRange.covering(stale_devices, "since").first:
        first_day = max(
            stale_since, _get_complete_days(inputs, warehouse).first or stale_since
        )
        days = DayRange(
            first_day, max(first_day, warehouse.analysis.newest_day() or first_day)
        )
        devices = stale_devices.select("deviceid").dropna()
        restate_devices(
            current_inputs.log,
            devices,
            days,
            get_window_length(current_inputs.settings),
            warehouse.analysis,
        )
        changed_days = (day for day in warehouse.log.all_days() if day >= stale_since)
        top_up_safety_report(warehouse.log, warehouse.safety_report, changed_days)
        warehouse.stale_devices.replace(stale_devices.limit(0))


def _get_complete_days(inputs: Inputs, warehouse: Warehouse) -> DayRange:
    """Return the log's date range, excluding days before logging began, which hold only late-arriving events."""
    stored = warehouse.log.day_range()
    first_day = inputs.logged_days.first or stored.first
    return (
        DayRange(first_day, stored.last)
        if stored.last and first_day <= stored.last
        else DayRange(None, None)
    )


def run_maintenance(
    inputs: Inputs,
    warehouse: Warehouse,
    cutoff: datetime,
    valid_range: ValidTimeRange,
    events: DataFrame | None = None,
) -> DataFrame:
    """Archive old events, ingest the source ``events``, backfill the logged days and reload them in both reports.

    Returns a daily summary of each table for those days. Every step is idempotent, so an interrupted run
    can be restarted from the beginning.
    """
    archive_before(warehouse, cutoff)
    actions = ingest_source_events(
        inputs.events if events is None else events,
        inputs.positions,
        warehouse,
        valid_range,
    )
    days = _get_complete_days(inputs, warehouse)
    backfill(warehouse.over(inputs), warehouse.analysis, days)
    reload_reports(warehouse.over(inputs), warehouse, days)
    warehouse.stale_devices.replace(warehouse.stale_devices.read().limit(0))

    def aggregate_by_day(df: DataFrame, **measures: Column) -> DataFrame:
        return df.groupBy("report_date").agg(
            *(measure.alias(name) for name, measure in measures.items())
        )

    logged_events = warehouse.log.with_archive().select(
        "id", F.col(DAY_COLUMN).alias("report_date")
    )
    id_counts = count_distinct_ids(
        left_join_sparse(logged_events, actions, as_labels=True),
        "report_date",
        "action",
    )
    merge_aggs = {
        action: F.sum(F.when(F.col("action") == action, F.col("ids")))
        for action in ("inserted", "updated")
    }
    analysis_aggs = {
        "offline_seconds": F.sum("offline_duration"),
        "power_cuts": F.sum("power_cut"),
    }
    summary = inputs.spark.range(1).select(days.each_day().alias("report_date"))
    for daily_counts in (
        aggregate_by_day(id_counts, log_rows=F.sum("ids"), **merge_aggs),
        aggregate_by_day(
            warehouse.analysis.read(), analysis_rows=F.count("*"), **analysis_aggs
        ),
        aggregate_by_day(warehouse.visibility_report.read(), report_rows=F.count("*")),
        aggregate_by_day(warehouse.safety_report.read(), alarm_rows=F.count("*")),
    ):
        summary = summary.join(daily_counts, "report_date", "left")
    return summary.fillna(0)
