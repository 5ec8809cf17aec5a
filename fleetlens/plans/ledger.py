"""First stage: the daily window and the ledger that tracks each window's processing status."""

import re
from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.calendar import is_sunday
from fleetlens.functions.clock import interval_literal, day_start
from fleetlens.operators.events import DayRange
from fleetlens.sources.inputs import Inputs, Source
from fleetlens.sources.tables import SnapshotTable
from fleetlens.sources.warehouse import Warehouse

# Report types in the ledger. The stages in this package process the general summary.
VEHICLE_UTILIZATION = "vehicle_utilization"
GENERAL_SUMMARY = "general_summary"

_TIME_OF_DAY_PATTERN = re.compile(r"([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])")


class InvalidWindowError(ValueError):
    """Raised when the settings or a ledger row do not define a valid window starting at midnight."""


class NoPendingRunError(LookupError):
    """Raised when a stage starts but the ledger has no row for it to process."""


class Stage(NamedTuple):
    """A pipeline stage, the ledger flag it sets, and how it selects its ledger row."""

    name: str
    flag: str
    newest_first: bool = False
    ignores_flag: bool = False

    def is_candidate(self) -> Column:
        return F.lit(True) if self.ignores_flag else F.col(self.flag) == 0


EXTRACT = Stage("extract", "visibility", newest_first=True)
ANALYSIS = Stage("analysis", "visibility_check")
REPORT = Stage("report", "eco_driving_etl", ignores_flag=True)
STAGES = (EXTRACT, ANALYSIS, REPORT)


class Run(NamedTuple):
    """A general-summary ledger row: an inclusive time window and its pending stages."""

    id: int
    start: datetime
    end: datetime
    waiting: tuple[Stage, ...]

    @property
    def day(self) -> date:
        return self.start.date()

    def daily_window(self) -> timedelta:
        """Return the window length. The daily rule requires the window to start at midnight."""
        if self.start.time() != time.min:
            raise InvalidWindowError(
                f"ledger row {self.id} starts at {self.start}, not at midnight"
            )
        return self.end - self.start


def get_window_length(settings: DataFrame) -> timedelta:
    """Validate the settings and return the time from midnight to the window's end, in whole seconds."""
    rows = settings.take(2)
    if len(rows) != 1:
        raise InvalidWindowError("the report settings must hold exactly one row")
    start, end = (
        _parse_time_of_day(rows[0][column]) for column in ("start_time", "end_time")
    )
    if start:
        raise InvalidWindowError(
            f"the daily window must start at midnight, not at {rows[0].start_time}"
        )
    return end


def _parse_time_of_day(text: str | None) -> timedelta:
    match = _TIME_OF_DAY_PATTERN.match(text or "")
    if not match:
        raise InvalidWindowError(f"unreadable time in the report settings: {text!r}")
    hours, minutes, seconds = map(int, match.groups())
    return timedelta(hours=hours, minutes=minutes, seconds=seconds)


def build_control_rows(settings: DataFrame, run_dates: DayRange) -> DataFrame:
    """Build one control row per run date and report type, with the window set to the previous day."""
    window_date = F.date_sub("run_date", 1)
    initial_status = (F.col("report_type") == GENERAL_SUMMARY).cast("int")
    return (
        settings.select(run_dates.each_day().alias("run_date"))
        .withColumn(
            "report_type", F.explode(F.lit([VEHICLE_UTILIZATION, GENERAL_SUMMARY]))
        )
        .withColumns(
            {
                "start_date": day_start(window_date),
                "end_date": day_start(window_date)
                + interval_literal(get_window_length(settings)),
                "is_sunday": is_sunday(window_date).cast("int"),
                "modelled_status": initial_status,
                "ingested_status": initial_status,
            }
        )
    )


def open_window(
    ledger: SnapshotTable, settings: DataFrame, run_date: date
) -> DataFrame:
    """Overwrite the ledger with the control rows for ``run_date``, with all stages pending."""
    row_id = (
        F.when(F.col("report_type") == GENERAL_SUMMARY, 2).otherwise(1).cast("long")
    )
    control_rows = build_control_rows(settings, DayRange(run_date, run_date))
    return ledger.replace(
        control_rows.withColumns(
            {"id": row_id, **{stage.flag: F.lit(0) for stage in STAGES}}
        )
    )


def read_runs(ledger: SnapshotTable) -> list[Run]:
    """Collect the general-summary runs, ordered by id. The ledger grows by at most two rows per night."""
    rows = ledger.read().filter(F.col("report_type") == GENERAL_SUMMARY).collect()
    return sorted(
        Run(
            row.id,
            row.start_date,
            row.end_date,
            tuple(stage for stage in STAGES if row[stage.flag] == 0),
        )
        for row in rows
    )


def get_next_run(ledger: SnapshotTable, stage: Stage) -> Run:
    """Return the next run for ``stage`` to process."""
    candidates = [
        run for run in read_runs(ledger) if stage.ignores_flag or stage in run.waiting
    ]
    if not candidates:
        raise NoPendingRunError(
            f"the ledger has no {GENERAL_SUMMARY} row for the {stage.name} stage"
        )
    return candidates[-1 if stage.newest_first else 0]


def mark_done(ledger: SnapshotTable, run: Run, stage: Stage) -> None:
    updated_flag = F.when(F.col("id") == run.id, 1).otherwise(F.col(stage.flag))
    ledger.replace(ledger.read().withColumn(stage.flag, updated_flag))


def run_ledger_open(
    spark: SparkSession,
    source: Source,
    run_date: date = date(2026, 2, 9),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Open the window for the day before ``run_date`` and return the reset ledger."""
    inputs = Inputs.of(spark, source)
    warehouse = Warehouse(spark, warehouse_dir).start_from(ledger=inputs.ledger)
    return open_window(warehouse.ledger, inputs.settings, run_date)


def run_windows(
    spark: SparkSession,
    source: Source,
    first: date = date(2025, 11, 10),
    last: date = date(2026, 2, 16),
) -> DataFrame:
    """Return a backfill plan: the windows and control rows for run dates ``first`` through ``last``."""
    return build_control_rows(Inputs.of(spark, source).settings, DayRange(first, last))


def pending_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the next ledger row to process and the number of ``candidates`` per report type and stage."""
    stage_structs = [
        F.struct(
            F.lit(stage.name).alias("stage"),
            stage.is_candidate().alias("is_candidate"),
            (F.bitwise_not("id") if stage.newest_first else F.col("id")).alias("turn"),
        )
        for stage in STAGES
    ]
    return (
        Inputs.of(spark, source)
        .ledger.select(
            "report_type",
            F.struct("id", "start_date", "end_date").alias("run"),
            F.inline(F.array(*stage_structs)),
        )
        .filter("is_candidate")
        .groupBy("report_type", "stage")
        .agg(F.min_by("run", "turn").alias("run"), F.count("*").alias("candidates"))
        .select("report_type", "stage", "run.*", "candidates")
    )
