"""Process the backlog of ledger windows that accumulated during downtime."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from fleetlens.folders import materialize
from fleetlens.operators.report import build_device_listings
from fleetlens.plans.analysis import (
    analyse_run,
    is_active,
    get_company_devices,
    reset_work_list,
)
from fleetlens.plans.extract import extract_window
from fleetlens.plans.ledger import ANALYSIS, EXTRACT, REPORT, mark_done, read_runs
from fleetlens.plans.nightly import init_warehouse
from fleetlens.plans.reports import (
    continue_visibility_report,
    load_safety_report,
    unreported_events,
)
from fleetlens.session import run_concurrently
from fleetlens.sources.database import Database
from fleetlens.sources.inputs import Inputs, Source
from fleetlens.sources.tables import create_local_df

_COUNT_COLUMNS = (
    "events_appended",
    "analysis_rows",
    "offline_seconds",
    "report_rows_appended",
    "alarms_appended",
)
_SUMMARY_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("report_date", DateType()),
        *(StructField(name, LongType()) for name in _COUNT_COLUMNS),
    ]
)


def catch_up(
    spark: SparkSession,
    source: Source,
    warehouse_dir: str,
    database: Database | None = None,
) -> DataFrame:
    """Run the pending stages of every unfinished window in id order, and return one summary row per window.

    The work list's ``processed`` flags are not tied to a window, so each analysis covers all active
    companies and overwrites its date partition.
    """
    inputs = Inputs.of(spark, source)
    warehouse = init_warehouse(inputs, warehouse_dir)
    fleet = warehouse.over(inputs).fleet
    company_devices, listings = run_concurrently(
        spark,
        lambda: materialize(
            get_company_devices(fleet, inputs.companies.filter(is_active()))
        ),
        lambda: materialize(build_device_listings(fleet)),
    )
    reset_work_list(warehouse.companies, inputs.companies)

    def load_visibility() -> int:
        return continue_visibility_report(
            warehouse.analysis, listings, warehouse.visibility_report
        ).count()

    def load_alarms() -> int:
        report = warehouse.safety_report
        return load_safety_report(
            unreported_events(warehouse.log, report), report
        ).count()

    summary = []
    for run in filter(lambda run: run.waiting, read_runs(warehouse.ledger)):
        event_count = analysis_count = offline_seconds = report_count = alarm_count = 0
        if EXTRACT in run.waiting:
            event_count = extract_window(inputs, warehouse.log, run, database).count()
            mark_done(warehouse.ledger, run, EXTRACT)
        if ANALYSIS in run.waiting:
            log = warehouse.log.from_day(run.day)
            written = warehouse.analysis.replace(
                analyse_run(log, company_devices, run), days=[run.day]
            )
            analysis_count, offline_seconds = written.agg(
                F.count("*"), F.zeroifnull(F.sum("offline_duration"))
            ).first()
            mark_done(warehouse.ledger, run, ANALYSIS)
        if REPORT in run.waiting:
            report_count, alarm_count = run_concurrently(
                spark, load_visibility, load_alarms
            )
            mark_done(warehouse.ledger, run, REPORT)
        summary.append(
            (
                run.id,
                run.day,
                event_count,
                analysis_count,
                offline_seconds,
                report_count,
                alarm_count,
            )
        )
    return create_local_df(spark, summary, _SUMMARY_SCHEMA)
