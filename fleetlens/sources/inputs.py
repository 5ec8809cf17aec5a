"""Read-only input tables, stored as one ``<table>.parquet`` file or directory per table."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.events import DayRange
from fleetlens.operators.fleet import Fleet
from fleetlens.operators.outages import find_outages, get_range_end
from fleetlens.sources import schemas


class Inputs:
    """Reads the tables in an input directory using their declared schemas."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        newer: Callable[[str], DataFrame | None] | None = None,
    ):
        """``newer`` maps a table name to a DataFrame that overrides it, or to ``None`` to use the input directory."""
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._newer = newer

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> "Inputs":
        return source if isinstance(source, cls) else cls(spark, source)

    def table(self, name: str) -> DataFrame:
        if self._newer and (override_df := self._newer(name)) is not None:
            return override_df
        return self.spark.read.schema(schemas.BY_TABLE[name]).parquet(
            self._location(name)
        )

    def checked_table(self, name: str) -> DataFrame:
        """Read a table and validate its schema, raising if a column is missing or has the wrong type."""
        return schemas.require_schema(
            self.as_stored(name), schemas.BY_TABLE[name], name
        )

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self.spark.read.parquet(self._location(name))

    def _location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    @cached_property
    def events(self) -> DataFrame:
        """Events still retained by the tracking server."""
        return self.table("tc_events")

    @cached_property
    def positions(self) -> DataFrame:
        """Position fixes from the tracking server."""
        return self.table("tc_positions")

    @cached_property
    def log(self) -> DataFrame:
        """The event history. Rows with the same id are duplicates from retried loads."""
        return self.table("lost_visibility_log")

    @cached_property
    def logged_days(self) -> DayRange:
        """The date range covered by reports built from the log."""
        return DayRange.covering(self.log)

    @cached_property
    def log_version(self) -> str | None:
        """A fingerprint of the log and its date range, or ``None`` if changes cannot be detected."""
        return None

    @cached_property
    def outages(self) -> DataFrame:
        """Outages derived from the log. Open outages extend to the end of its date range."""
        return find_outages(self.log, get_range_end(self.logged_days))

    @cached_property
    def history(self) -> DataFrame:
        """Historical analysis rows that predate the log."""
        return self.table("visibility_loss_history")

    @cached_property
    def vehicle_updates(self) -> DataFrame:
        return self.table("vehicle_updates")

    @cached_property
    def companies(self) -> DataFrame:
        return self.table("active_companies")

    @cached_property
    def settings(self) -> DataFrame:
        return self.table("report_settings")

    @cached_property
    def ledger(self) -> DataFrame:
        return self.table("run_ledger")

    @cached_property
    def fleet(self) -> Fleet:
        return Fleet(self.table)


# A job's data source: an input directory path or an existing Inputs instance.
Source = str | Inputs
