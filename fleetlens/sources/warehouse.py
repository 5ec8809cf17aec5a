"""Warehouse tables maintained by the jobs."""

import hashlib
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.folders import resolve_output_folder
from fleetlens.functions.clock import to_clock_seconds
from fleetlens.operators.events import DayRange, event_date_column
from fleetlens.session import run_concurrently
from fleetlens.sources import schemas
from fleetlens.sources.event_log import EventLog
from fleetlens.sources.inputs import Inputs
from fleetlens.sources.tables import DailyTable, SnapshotTable


class Warehouse:
    """Log, analysis, report and control tables under ``path``, or in a scratch directory if it is ``None``.

    Set ``as_reader`` to query the warehouse while jobs may be writing to it.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, as_reader: bool = False
    ):
        self.spark = spark
        self.folder = folder = resolve_output_folder(spark, path, "warehouse")
        create_daily_table = partial(
            DailyTable, day_column="report_date", as_reader=as_reader
        )
        self.log = EventLog(
            folder / "lost_visibility_log",
            folder / "lost_visibility_log_archive",
            as_reader,
        )
        self.log_archive = self.log.archive
        self.analysis = create_daily_table(
            folder / "visibility_loss_analysis", schemas.ANALYSIS
        )
        self.visibility_report = create_daily_table(
            folder / "tbl_visibility", schemas.VISIBILITY_REPORT, days_together=7
        )
        self.safety_report = create_daily_table(
            folder / "eco_driving", schemas.SAFETY_REPORT
        )
        self.vehicle_list = SnapshotTable(
            folder / "vehicles_in_service", schemas.VEHICLES
        )
        self.inactive_vehicles = SnapshotTable(
            folder / "inactive_vehicles", schemas.VEHICLES
        )
        self.vehicle_versions = SnapshotTable(
            folder / "vehicle_versions", schemas.VEHICLE_VERSIONS
        )
        self.outages = SnapshotTable(folder / "outages", schemas.OUTAGES)
        self.rejected_records = SnapshotTable(
            folder / "rejected_records", schemas.REJECTED_RECORDS
        )
        self.quarantined_events = SnapshotTable(
            folder / "quarantined_events", schemas.QUARANTINED_EVENTS
        )
        self.stale_devices = SnapshotTable(
            folder / "stale_devices", schemas.STALE_DEVICES
        )
        self.ledger = self.published("run_ledger")
        self.companies = self.published("active_companies")

    def published(self, name: str) -> SnapshotTable:
        """Return the warehouse snapshot table corresponding to an input table."""
        return SnapshotTable(self.folder / name, schemas.BY_TABLE[name])

    def tables(self) -> dict[str, DailyTable | SnapshotTable]:
        """Return all tables that jobs may have written, keyed by directory name."""
        managed_tables = [
            table
            for table in vars(self).values()
            if isinstance(table, DailyTable | SnapshotTable)
        ]
        return {
            table.folder.name: table
            for table in (*map(self.published, schemas.BY_TABLE), *managed_tables)
        }

    def results(self) -> dict[str, DailyTable]:
        """Return the analysis table and both report tables, keyed by the names used downstream."""
        return {
            table.folder.name: table
            for table in (self.visibility_report, self.safety_report, self.analysis)
        }

    def start_from(self, **seed_dfs: DataFrame) -> "Warehouse":
        """Seed the named tables (``log=...``, ``ledger=...``), skipping any that have already been written."""

        def seed_table(table: DailyTable | SnapshotTable, df: DataFrame) -> DataFrame:
            return (
                table.replace(df, as_read=True)
                if isinstance(table, DailyTable)
                else table.replace(df)
            )

        seeds = [(getattr(self, name), df) for name, df in seed_dfs.items()]
        run_concurrently(
            self.spark,
            *(
                partial(seed_table, table, df)
                for table, df in seeds
                if not table.was_written()
            ),
        )
        return self

    def over(self, inputs: Inputs, days: DayRange | None = None) -> Inputs:
        """Return a view of ``inputs`` in which tables written to this warehouse take precedence.

        If ``days`` is given, reports built from the log cover exactly that range and later events are filtered out.
        """
        return _CurrentInputs(self, inputs.path, days)


class _CurrentInputs(Inputs):
    def __init__(self, warehouse: Warehouse, path: str, days: DayRange | None):
        super().__init__(warehouse.spark, path)
        self._warehouse, self._days = warehouse, days

    def table(self, name: str) -> DataFrame:
        warehouse = self._warehouse
        if name == "lost_visibility_log":
            log_df = (
                warehouse.log.with_archive()
                if warehouse.log.was_written()
                else super().table(name)
            )
            return (
                log_df.filter(event_date_column(log_df) <= self._days.last)
                if self._days
                else log_df
            )
        derived_tables = {
            "visibility_loss_history": warehouse.analysis,
            "company_vehicles_new": warehouse.vehicle_list,
        }
        for table in filter(
            None, (derived_tables.get(name), warehouse.published(name))
        ):
            if table.was_written():
                return table.read()
        return super().table(name)

    @cached_property
    def logged_days(self) -> DayRange:
        log = self._warehouse.log
        return self._days or (
            log.day_range() if log.was_written() else super().logged_days
        )

    @cached_property
    def log_version(self) -> str | None:
        """A hash of the log's date range and file paths. This detects changes because file names are never reused."""
        if not self._warehouse.log.was_written():
            return None
        return hashlib.sha256(
            f"{self.logged_days}{sorted(self.log.inputFiles())}".encode()
        ).hexdigest()

    @cached_property
    def outages(self) -> DataFrame:
        if not (
            self.log_version and self._warehouse.outages.has_label(self.log_version)
        ):
            return super().outages
        outages_df = self._warehouse.outages.read()
        start_second = to_clock_seconds("started_at")
        return outages_df.withColumns(
            {
                "start_second": start_second,
                "end_second": start_second + F.col("seconds"),
            }
        )
