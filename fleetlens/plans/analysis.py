"""Third stage: compute offline seconds and a power-cut flag for every tracked device on the run date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.folders import materialize
from fleetlens.operators.events import DayRange
from fleetlens.operators.fleet import Fleet
from fleetlens.operators.offline import build_analysis_rows
from fleetlens.plans.ledger import ANALYSIS, Run, mark_done, get_next_run
from fleetlens.plans.progress import OnStep, Step, log_step
from fleetlens.sources.inputs import Inputs, Source
from fleetlens.sources.tables import SnapshotTable
from fleetlens.sources.warehouse import Warehouse


def is_active() -> Column:
    return F.col("company_status") == 1


def is_pending() -> Column:
    return is_active() & (F.col("processed") == 0)


def get_company_devices(fleet: Fleet, companies: DataFrame) -> DataFrame:
    """Return the distinct (``company_id``, ``zone``, ``deviceid``) rows for the given companies."""
    return fleet.members("company_id", "zone", "deviceid").join(
        companies, "company_id", "left_semi"
    )


def analyse_run(log: DataFrame, company_devices: DataFrame, run: Run) -> DataFrame:
    return build_analysis_rows(
        log, company_devices, DayRange(run.day, run.day), run.daily_window()
    )


def mark_processed(work_list: SnapshotTable, company_ids: Sequence[int]) -> None:
    processed = F.when(F.col("company_id").isin(*company_ids), 1).otherwise(
        F.col("processed")
    )
    work_list.replace(work_list.read().withColumn("processed", processed))


def reset_work_list(work_list: SnapshotTable, companies: DataFrame) -> None:
    """Overwrite the work list with ``companies``, all marked as unprocessed."""
    work_list.replace(companies.withColumn("processed", F.lit(0)))


def run_analysis_stage(
    log: DataFrame,
    fleet: Fleet,
    warehouse: Warehouse,
    companies_per_write: int | None = None,
    on_step: OnStep = log_step,
) -> DataFrame:
    """Analyse the oldest pending window for unprocessed companies, and return their rows.

    All companies are analysed in one pass over the log. They are written in a single batch unless
    ``companies_per_write`` sets a smaller batch size. Each batch overwrites its companies' rows for
    the day, so rerunning an interrupted stage creates no duplicates.
    """
    run = get_next_run(warehouse.ledger, ANALYSIS)
    pending_companies = warehouse.companies.read().filter(is_pending())
    results = analyse_run(
        log, materialize(get_company_devices(fleet, pending_companies)), run
    )

    company_ids = sorted(row.company_id for row in pending_companies.collect())
    batch_size = companies_per_write or max(len(company_ids), 1)
    if batch_size < len(company_ids):
        results = materialize(results)
    for offset in range(0, len(company_ids), batch_size):
        batch_ids = company_ids[offset : offset + batch_size]
        in_batch = F.col("company_id").isin(batch_ids)
        warehouse.analysis.replace(
            results.filter(in_batch).unionByName(
                warehouse.analysis.read([run.day]).filter(~in_batch)
            ),
            days=[run.day],
        )
        on_step(Step.COMPANIES_WRITTEN)
        mark_processed(warehouse.companies, batch_ids)
        on_step(Step.COMPANIES_MARKED)

    reset_work_list(warehouse.companies, warehouse.companies.read())
    on_step(Step.WORK_LIST_RESET)
    mark_done(warehouse.ledger, run, ANALYSIS)
    return warehouse.analysis.read([run.day]).filter(
        F.col("company_id").isin(company_ids)
    )


def visibility_loss_analysis(
    spark: SparkSession, source: Source, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the analysis stage on a copy of the given ledger and work list, and return the written rows."""
    inputs = Inputs.of(spark, source)
    warehouse = Warehouse(spark, warehouse_dir).start_from(
        ledger=inputs.ledger, companies=inputs.companies
    )
    return run_analysis_stage(inputs.log, inputs.fleet, warehouse)
