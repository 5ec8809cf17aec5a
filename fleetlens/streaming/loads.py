"""Streaming loads that accept out-of-order and arbitrarily late rows.

No watermark could bound their state, so they keep no streaming state and check each batch
against the target table instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.folders import Folder, create_run_tagged_writer
from fleetlens.functions.clock import to_day
from fleetlens.operators.events import (
    ValidTimeRange,
    has_fix,
    event_sort_key,
    is_status_event,
)
from fleetlens.operators.joins import exclude_known_ids
from fleetlens.operators.report import build_safety_report
from fleetlens.plans.extract import append_new_events
from fleetlens.session import run_concurrently
from fleetlens.sources import schemas
from fleetlens.sources.event_log import EventLog
from fleetlens.sources.inputs import Inputs
from fleetlens.sources.tables import (
    DailyTable,
    distinct_days,
    replace_folder,
    create_local_df,
)
from fleetlens.streaming.job import StreamJob
from fleetlens.streaming.state import LayeredState


class LogIngest(StreamJob):
    """Deduplicates incoming source events, enriches them with positions and appends them to ``log``.

    The position table is reloaded for every batch. Events with a null event time have no day partition and
    are written to ``folder/rejected``, as are events outside ``time_range`` if it is set.
    """

    feed_schema = schemas.SOURCE_EVENTS

    def __init__(
        self,
        folder: Folder,
        inputs: Inputs,
        log: EventLog,
        time_range: ValidTimeRange | None = None,
    ):
        super().__init__(folder)
        self.times = time_range
        self.inputs = inputs
        self.log = log

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        has_valid_time = (
            self.times.fault().isNull()
            if self.times
            else F.col("eventtime").isNotNull()
        )

        def write_rejected(folder: Folder) -> None:
            batch_df.filter(~has_valid_time).write.parquet(folder.path)

        run_concurrently(
            self.spark,
            lambda: append_new_events(
                self.log,
                batch_df.filter(has_valid_time).distinct(),
                self.inputs.table("tc_positions"),
            ),
            lambda: replace_folder(
                self.folder / "rejected", f"batch={batch_id}", write_rejected
            ),
        )

    def read(self) -> DataFrame:
        return self.log.read().select(schemas.LOG.names)

    def read_rejected(self) -> DataFrame:
        rejected_df = self.spark.read.schema(self.feed_schema).parquet(
            (self.folder / "rejected").make().path
        )
        return rejected_df.select(self.feed_schema.names)


class SafetyReportFeed(StreamJob):
    """Appends incoming harsh-driving alarms to ``report`` without duplicates, regardless of their date."""

    def __init__(self, folder: Folder, report: DailyTable):
        super().__init__(folder)
        self.report = report

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.report.read(distinct_days(batch_df, to_day("servertime")))
        self.report.append(
            exclude_known_ids(build_safety_report(batch_df), existing_df)
        )

    def read(self) -> DataFrame:
        return self.report.read()


class DeviceStatus(StreamJob):
    """Maintains one row per device with its last-seen time, connection status and last known position.

    Every column is a maximum in event order, so late events, duplicates and replayed batches are safe.
    Each batch upserts by writing its devices' rows as a delta layer. Layers are compacted into the base table once
    they reach its size, so amortized write amplification is constant.
    """

    _MOST_LAYERS = 256

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._state = LayeredState(folder)
        self._schema = self._sightings(
            create_local_df(self.spark, [], schemas.LOG)
        ).schema

    @staticmethod
    def _sightings(log: DataFrame) -> DataFrame:
        return log.filter(F.col("deviceid").isNotNull()).select(
            "deviceid",
            F.col("servertime").alias("last_seen_at"),
            F.when(is_status_event(), event_sort_key("type")).alias("status"),
            F.when(
                has_fix(), event_sort_key("event_latitude", "event_longitude")
            ).alias("fix"),
        )

    @staticmethod
    def _latest(updates_df: DataFrame) -> DataFrame:
        return updates_df.groupBy("deviceid").agg(
            *(F.max(name).alias(name) for name in updates_df.columns[1:])
        )

    def _stored(self, layers: list[Folder]) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(
            *((layer / "devices").path for layer in layers)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        layers, layer_name, updates_df = (
            self._state.layers(),
            f"batch-{batch_id:012d}",
            self._sightings(batch_df),
        )
        if layers and layers[-1].name >= layer_name:
            return
        if (
            0 < len(layers) < self._MOST_LAYERS
            and layers[0].size() < 2 * (layers[0] / "devices").size()
        ):
            write_state = self._state.add
        else:
            write_state, updates_df = self._state.start_anew, updates_df.union(
                self._stored(layers)
            )
        write_state(
            layer_name,
            lambda layer: create_run_tagged_writer(self._latest(updates_df)).parquet(
                (layer / "devices").path
            ),
        )

    def read(self) -> DataFrame:
        return self._latest(self._stored(self._state.layers())).select(
            "deviceid",
            "last_seen_at",
            F.col("status.type").alias("status"),
            F.col("status.servertime").alias("status_at"),
            F.col("status.id").alias("status_event_id"),
            F.col("fix.event_latitude").alias("latitude"),
            F.col("fix.event_longitude").alias("longitude"),
            F.col("fix.servertime").alias("located_at"),
        )
