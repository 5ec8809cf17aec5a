"""Multi-day backfills and restatements of the analysis table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.folders import materialize
from fleetlens.functions.clock import to_day
from fleetlens.operators.events import DayRange, to_log_rows
from fleetlens.operators.joins import prefilter_by_ids, join_lookup, exclude_known_ids
from fleetlens.operators.offline import analyse_devices, build_analysis_rows
from fleetlens.plans.analysis import is_active, is_pending, get_company_devices
from fleetlens.plans.ledger import get_window_length
from fleetlens.sources.inputs import Inputs, Source
from fleetlens.sources.tables import DailyTable, distinct_days
from fleetlens.sources.warehouse import Warehouse

_KEY = ["company_id", "report_date", "deviceid", "zone"]
_MEASURES = ("offline_duration", "power_cut")


def backfill(
    inputs: Inputs, analysis: DailyTable, days: DayRange | None = None
) -> DataFrame:
    """Analyse ``days`` (default: all logged days) for all active companies in one pass over the log.

    Overwrites those days in the analysis table and returns the written rows. Other days are unchanged.
    """
    days = days or inputs.logged_days
    devices = materialize(
        get_company_devices(inputs.fleet, inputs.companies.filter(is_active()))
    )
    return analysis.replace(
        build_analysis_rows(
            inputs.log, devices, days, get_window_length(inputs.settings)
        ),
        days.dates(),
    )


def find_late_events(events: DataFrame, log: DataFrame, days: DayRange) -> DataFrame:
    """Return source events that fall on already loaded ``days`` but are missing from the log."""
    events_in_range = events.filter(to_day("eventtime").between(*days.literals()))
    return exclude_known_ids(events_in_range, prefilter_by_ids(events_in_range, log))


def restate(
    log: DataFrame,
    late_df: DataFrame,
    last_day: date,
    window: timedelta,
    analysis: DailyTable,
) -> DataFrame:
    """Correct the analysis rows affected by late-arriving source events, and return their old and new values.

    Only devices with a late event are reprocessed, from the earliest such event through ``last_day``,
    because a late status event also affects subsequent days that have no events.
    """
    days = DayRange(DayRange.covering(late_df, "eventtime").first or last_day, last_day)
    devices = (
        late_df.filter(F.col("deviceid").isNotNull()).select("deviceid").distinct()
    )
    columns = ["id", "type", "servertime", "deviceid", "attributes"]
    combined_log = log.select(columns).union(
        late_df.withColumnRenamed("eventtime", "servertime").select(columns)
    )
    return restate_devices(combined_log, devices, days, window, analysis)


def restate_devices(
    log: DataFrame,
    devices: DataFrame,
    days: DayRange,
    window: timedelta,
    analysis: DailyTable,
) -> DataFrame:
    """Recompute the stored rows of the distinct ``devices`` on ``days`` from ``log``; apply and return the changes."""
    events = join_lookup(log, devices, ["deviceid"], "left_semi")
    old = analysis.read(days.dates()).withColumnsRenamed(
        {name: f"old_{name}" for name in _MEASURES}
    )
    new = analyse_devices(events, devices, days, window).withColumnsRenamed(
        {name: f"new_{name}" for name in _MEASURES}
    )
    corrections = materialize(
        old.join(new, ["deviceid", "report_date"])
        .filter(
            "old_offline_duration != new_offline_duration OR old_power_cut != new_power_cut"
        )
        .select(
            *_KEY,
            *(f"{prefix}_{name}" for name in _MEASURES for prefix in ("old", "new")),
        )
    )
    apply_corrections(analysis, corrections)
    return corrections


def apply_corrections(analysis: DailyTable, corrections: DataFrame) -> None:
    """Write the new values into the analysis table, rewriting only the date partitions that have a correction."""
    existing = analysis.read(distinct_days(corrections, F.col("report_date")))
    corrected_cols = {name: F.coalesce(f"new_{name}", name) for name in _MEASURES}
    new_values = corrections.select(
        *_KEY, *(f"new_{name}" for name in _MEASURES)
    ).distinct()
    analysis.replace(
        join_lookup(existing, new_values, _KEY, "left").withColumns(corrected_cols)
    )


def ingest_late_events(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Restate the analysis table for late events, then append them to the log; return the corrections.

    This order is safe to retry: after a failure between the two steps, the events are still detected as late.
    """
    log = warehouse.log.with_archive()
    days = warehouse.log.day_range()
    late_df = materialize(find_late_events(inputs.events, log, days))
    corrections = restate(
        log,
        late_df,
        days.last,
        get_window_length(warehouse.over(inputs).settings),
        warehouse.analysis,
    )
    warehouse.log.append(to_log_rows(late_df, inputs.positions))
    return corrections


def visibility_loss_backfill(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the analysis table for every day of the given log, and return the written rows."""
    return backfill(Inputs.of(spark, source), Warehouse(spark, warehouse_dir).analysis)


def late_event_restatement(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Analyse the given log, correct the result for the source's late events and return the corrections."""
    inputs = Inputs.of(spark, source)
    warehouse = Warehouse(spark, warehouse_dir)
    days = inputs.logged_days
    backfill(inputs, warehouse.analysis, days)
    late_df = materialize(find_late_events(inputs.events, inputs.log, days))
    return restate(
        inputs.log,
        late_df,
        days.last,
        get_window_length(inputs.settings),
        warehouse.analysis,
    )


def pending_company_days(
    spark: SparkSession,
    source: Source,
    first: date = date(2025, 11, 9),
    last: date = date(2026, 2, 7),
) -> DataFrame:
    """Return the backfill work list: each pending company's days without analysis rows, with its fleet size."""
    inputs = Inputs.of(spark, source)
    days = DayRange(first, last)
    analysed = inputs.history.filter(F.col("report_date").between(first, last)).select(
        "company_id", "report_date"
    )
    return (
        inputs.companies.filter(is_pending())
        .join(inputs.fleet.sizes(), "company_id", "left")
        .select("company_id", days.each_day().alias("report_date"), "fleet_devices")
        .fillna({"fleet_devices": 0})
        .join(analysed.distinct(), ["company_id", "report_date"], "left_anti")
    )
