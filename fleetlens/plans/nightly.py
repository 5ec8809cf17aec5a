"""The nightly job: open yesterday's window, extract its events, analyse them and load the reports."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from typing import TypeVar

from pyspark.sql import SparkSession

from fleetlens.plans.analysis import run_analysis_stage, reset_work_list
from fleetlens.plans.extract import extract_stage
from fleetlens.plans.ledger import (
    ANALYSIS,
    EXTRACT,
    REPORT,
    InvalidWindowError,
    NoPendingRunError,
    Stage,
    open_window,
    read_runs,
)
from fleetlens.plans.progress import OnStep, Step, log_step
from fleetlens.plans.reports import (
    ReportLoads,
    report_stage,
    top_up_safety_report,
    unreported_events,
)
from fleetlens.sources.database import Database
from fleetlens.sources.inputs import Inputs, Source
from fleetlens.sources.warehouse import Warehouse

_logger = logging.getLogger(__name__)
Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """Retry count and delay for a failed stage. Control table errors are not retried."""

    times: int = 3
    delay: timedelta = timedelta(minutes=5)

    def run(self, name: str, stage_fn: Callable[[], Result]) -> Result:
        for attempt in range(1, self.times + 1):
            try:
                return stage_fn()
            except (InvalidWindowError, NoPendingRunError):
                raise
            except Exception:
                _logger.exception(
                    "attempt %d of the %s stage failed; trying again in %s",
                    attempt,
                    name,
                    self.delay,
                )
                time.sleep(self.delay.total_seconds())
        return stage_fn()


def init_warehouse(inputs: Inputs, warehouse_dir: str) -> Warehouse:
    """Open a warehouse, seeding its log, analysis table and control tables from ``inputs`` on first use."""
    return Warehouse(inputs.spark, warehouse_dir).start_from(
        log=inputs.log,
        analysis=inputs.history,
        ledger=inputs.ledger,
        companies=inputs.companies,
    )


def run_nightly(
    spark: SparkSession,
    run_date: date,
    source: Source,
    warehouse_dir: str,
    *,
    database: Database | None = None,
    retries: RetryPolicy = RetryPolicy(),
    companies_per_write: int | None = None,
    on_step: OnStep = log_step,
) -> ReportLoads:
    """Process the day before ``run_date`` and return the rows added to the two reports.

    Progress is tracked only in the persisted ledger and work list. Rerunning after an interruption resumes
    at the unfinished stage, and rerunning after success adds no rows. Events are extracted from
    ``database`` if provided, otherwise from ``source`` like the other tables.
    """
    inputs = Inputs.of(spark, source)
    warehouse = init_warehouse(inputs, warehouse_dir)
    fleet = warehouse.over(inputs).fleet
    report_date = run_date - timedelta(days=1)

    def run_analysis() -> None:
        run_analysis_stage(
            warehouse.log.from_day(report_date),
            fleet,
            warehouse,
            companies_per_write,
            on_step,
        )

    def load_reports() -> ReportLoads:
        # If a stream logged this day's first alarms before last night's load, that load moved past this day.
        missed_alarms = top_up_safety_report(
            warehouse.log, warehouse.safety_report, [report_date]
        )
        pending_events = unreported_events(warehouse.log, warehouse.safety_report)
        loads = report_stage(
            warehouse.analysis, pending_events, fleet, warehouse, on_step
        )
        return loads._replace(safety=loads.safety.union(missed_alarms))

    pending_stages = retries.run(
        "opening", lambda: _open_or_resume(inputs, warehouse, run_date, on_step)
    )
    if EXTRACT in pending_stages:
        retries.run(
            EXTRACT.name, lambda: extract_stage(inputs, warehouse, database, on_step)
        )
    if ANALYSIS in pending_stages:
        retries.run(ANALYSIS.name, run_analysis)
    return retries.run(REPORT.name, load_reports)


def _open_or_resume(
    inputs: Inputs, warehouse: Warehouse, run_date: date, on_step: OnStep
) -> tuple[Stage, ...]:
    """Resume the unfinished run for ``run_date`` or open a new one, and return its pending stages."""
    runs = read_runs(warehouse.ledger)
    if [run.day for run in runs] == [run_date - timedelta(days=1)] and runs[0].waiting:
        return runs[0].waiting
    if unfinished_days := sorted({run.day.isoformat() for run in runs if run.waiting}):
        _logger.warning(
            "restarting the ledger although these days are unfinished: %s",
            ", ".join(unfinished_days),
        )
    # Pick up new customers and clear any progress flags left by an interrupted run for another day.
    reset_work_list(warehouse.companies, inputs.companies)
    open_window(warehouse.ledger, warehouse.over(inputs).settings, run_date)
    on_step(Step.WINDOW_OPENED)
    return (EXTRACT, ANALYSIS, REPORT)
