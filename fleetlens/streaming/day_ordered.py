"""Base class for order-dependent jobs on streams that are ordered by day but unordered within each day.

Spark's per-key state would send all events from a flapping tracker to one task, and its watermarks silently
drop late rows. These jobs instead store the events they still need in files and process them with the same
skew-safe operators as the batch jobs.

The latest day seen is *open*: it may receive more rows, so any results it can still affect are provisional.
A batch within the open day recomputes only the affected devices, and writes only its own events and the
changed results. A batch that opens a later day writes the finalized results and starts a new base state layer.
"""

import logging
from abc import abstractmethod
from datetime import datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.folders import Folder, create_run_tagged_writer
from fleetlens.functions.clock import timestamp_ntz_literal
from fleetlens.operators.events import DayRange
from fleetlens.operators.joins import join_lookup
from fleetlens.session import run_concurrently
from fleetlens.sources.tables import replace_folder
from fleetlens.streaming.job import StreamJob
from fleetlens.streaming.state import LayeredState

_CLOCK_FORMAT = "%Y%m%dT%H%M%S"
_EVENTS = "events"
_PROVISIONAL = "rows/final=false"
_FINAL = "rows/final=true"


class FeedOutOfOrderError(ValueError):
    """Raised when a batch contains rows for a finalized day, or rows with future or null timestamps."""


class FeedOrderPolicy(NamedTuple):
    """Policy for late rows from closed days and rows more than ``max_lead`` ahead of processing time.

    By default they fail the job before it writes anything. With ``set_aside`` they are quarantined in ``out_of_order``.
    """

    max_lead: timedelta | None = timedelta(days=1)
    set_aside: bool = False


class EventTimeProgress(NamedTuple):
    """A batch's progress: the ``days`` not finalized before it, and the max event time seen (``clock``), to the second."""

    days: DayRange
    clock: datetime

    def open_midnight(self) -> Column:
        """Return the start of the open day. No earlier events are expected."""
        return timestamp_ntz_literal(datetime.combine(self.days.last, time.min))


class BatchResult(NamedTuple):
    """A batch's distinct result ``rows``, their ``is_final`` predicate, and the events to retain in state (``carry``)."""

    rows: DataFrame
    is_final: Column
    carry: DataFrame


class _Commit(NamedTuple):
    batch_id: int
    clock: datetime

    @classmethod
    def last_of(cls, layers: list[Folder]) -> "_Commit | None":
        if not layers:
            return None
        _, batch_id, timestamp = layers[-1].name.split("-")
        return cls(int(batch_id), datetime.strptime(timestamp, _CLOCK_FORMAT))

    @property
    def name(self) -> str:
        return f"batch-{self.batch_id:012d}-{self.clock:{_CLOCK_FORMAT}}"


class DayOrderedJob(StreamJob):
    """A stateful job on a day-ordered stream. Each device's results must depend only on its own events."""

    result_schema: str

    def __init__(self, folder: Folder, order: FeedOrderPolicy = FeedOrderPolicy()):
        super().__init__(folder)
        self.order = order
        self._state = LayeredState(folder)

    @abstractmethod
    def relevant_events(self, log_df: DataFrame) -> DataFrame:
        """Select the input rows and columns that the job needs."""

    @abstractmethod
    def advance(self, events_df: DataFrame, progress: EventTimeProgress) -> BatchResult:
        """Compute a batch's results from the retained and new events, which may contain duplicates."""

    def is_due(self, event_time: datetime) -> Column:
        """Return a predicate selecting the stored rows to include in the results as of ``event_time``."""
        return F.lit(True)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        layers = self._state.layers()
        last_commit = _Commit.last_of(layers)
        if last_commit and last_commit.batch_id >= batch_id:
            return
        is_in_order = self._in_order(last_commit)
        valid_event_time = F.when(is_in_order, F.col("servertime"))
        min_time, max_time, out_of_order_count = batch_df.agg(
            F.min(valid_event_time), F.max(valid_event_time), F.count_if(~is_in_order)
        ).first()
        if out_of_order_count:
            self._refuse_or_set_aside(
                batch_df.filter(~is_in_order), out_of_order_count, batch_id
            )
        if max_time is None:
            return
        resume_at = last_commit.clock if last_commit else min_time
        commit = _Commit(batch_id, max(max_time, resume_at).replace(microsecond=0))
        progress = EventTimeProgress(
            DayRange(resume_at.date(), commit.clock.date()), commit.clock
        )
        new_events_df = self.relevant_events(batch_df.filter(is_in_order))
        retained_events_df = self.spark.read.schema(new_events_df.schema).parquet(
            *((layer / _EVENTS).path for layer in layers)
        )
        if last_commit and progress.days.first == progress.days.last:
            self._continue_day(
                new_events_df,
                retained_events_df,
                self._provisional(layers),
                progress,
                commit,
            )
        else:
            self._open_day(new_events_df.union(retained_events_df), progress, commit)

    def close_day(self) -> None:
        """Advance event time to the last second of the open day. Call this once the stream has ended."""
        if last_commit := _Commit.last_of(self._state.layers()):
            end_of_day_commit = last_commit._replace(
                clock=last_commit.clock.replace(hour=23, minute=59, second=59)
            )
            if end_of_day_commit != last_commit:
                self._state.add(
                    end_of_day_commit.name,
                    lambda layer: [
                        (layer / subdir).make() for subdir in (_EVENTS, _PROVISIONAL)
                    ],
                )

    def read(self) -> DataFrame:
        """Return the finalized results for all days together with the current provisional results."""
        layers = self._state.layers()
        provisional_df = self._net(self._provisional(layers)).drop("weight")
        if not (last_commit := _Commit.last_of(layers)):
            return provisional_df
        finalized_df = self.spark.read.schema(
            f"{self.result_schema}, batch long"
        ).parquet((self.folder / "final").path)
        return (
            finalized_df.filter(F.col("batch") <= last_commit.batch_id)
            .drop("batch")
            .union(provisional_df)
            .filter(self.is_due(last_commit.clock))
        )

    def _in_order(self, last_commit: _Commit | None) -> Column:
        lower_bound = (
            datetime.combine(last_commit.clock.date(), time.min)
            if last_commit
            else datetime.min
        )
        upper_bound = (
            datetime.max
            if self.order.max_lead is None
            else datetime.now() + self.order.max_lead
        )
        return F.coalesce(
            F.col("servertime").between(
                timestamp_ntz_literal(lower_bound), timestamp_ntz_literal(upper_bound)
            ),
            F.lit(False),
        )

    def _refuse_or_set_aside(
        self, out_of_order_df: DataFrame, row_count: int, batch_id: int
    ) -> None:
        message = f"batch {batch_id} has {row_count} rows of closed days, of the future or without a time"
        if not self.order.set_aside:
            raise FeedOutOfOrderError(
                f"{message}; restart with set_aside to keep them apart and go on"
            )
        quarantine_dir = self.folder / "out_of_order"
        batch_dir = replace_folder(
            quarantine_dir,
            f"batch={batch_id}",
            lambda staging_dir: out_of_order_df.write.parquet(staging_dir.path),
        )
        logging.getLogger(__name__).warning(
            "%s; they were set aside in %s", message, batch_dir.path
        )

    def _open_day(
        self, events_df: DataFrame, progress: EventTimeProgress, commit: _Commit
    ) -> None:
        batch_result = self.advance(events_df, progress)
        results_df = batch_result.rows.withColumns(
            {
                "weight": F.lit(1),
                "final": F.coalesce(batch_result.is_final, F.lit(False)),
            }
        )

        def write_base_layer(layer: Folder) -> None:
            run_concurrently(
                self.spark,
                lambda: create_run_tagged_writer(results_df)
                .partitionBy("final")
                .parquet((layer / "rows").path),
                lambda: create_run_tagged_writer(
                    batch_result.carry.select(events_df.columns)
                ).parquet((layer / _EVENTS).path),
            )
            (layer / _PROVISIONAL).make()
            replace_folder(
                self.folder / "final",
                f"batch={commit.batch_id}",
                (layer / _FINAL).make().move_to,
            )

        self._state.start_anew(commit.name, write_base_layer)

    def _continue_day(
        self,
        new_events_df: DataFrame,
        retained_events_df: DataFrame,
        provisional_df: DataFrame,
        progress: EventTimeProgress,
        commit: _Commit,
    ) -> None:
        def filter_to_affected_devices(df: DataFrame) -> DataFrame:
            return join_lookup(
                df,
                new_events_df.select("deviceid").distinct(),
                ["deviceid"],
                "left_semi",
            )

        recomputed_df = self.advance(
            new_events_df.union(filter_to_affected_devices(retained_events_df)),
            progress,
        ).rows.withColumn("weight", F.lit(1))
        changes_df = self._net(
            recomputed_df.union(
                filter_to_affected_devices(provisional_df).withColumn(
                    "weight", -F.col("weight")
                )
            )
        )

        def write_delta_layer(layer: Folder) -> None:
            run_concurrently(
                self.spark,
                lambda: create_run_tagged_writer(changes_df).parquet(
                    (layer / _PROVISIONAL).path
                ),
                lambda: create_run_tagged_writer(new_events_df).parquet(
                    (layer / _EVENTS).path
                ),
            )

        self._state.add(commit.name, write_delta_layer)

    def _provisional(self, layers: list[Folder]) -> DataFrame:
        """Read the changelog of provisional results, where ``weight`` is 1 for an insert and -1 for a retraction."""
        reader = self.spark.read.schema(f"{self.result_schema}, weight int")
        return reader.parquet(*((layer / _PROVISIONAL).path for layer in layers))

    @staticmethod
    def _net(changelog_df: DataFrame) -> DataFrame:
        net_weights_df = changelog_df.groupBy(changelog_df.drop("weight").columns).agg(
            F.sum("weight").cast("int").alias("weight")
        )
        return net_weights_df.filter(F.col("weight") != 0)
