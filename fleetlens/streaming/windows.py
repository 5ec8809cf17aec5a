"""Sliding and session windows over the event log stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.folders import Folder, materialize
from fleetlens.functions.clock import (
    HOUR,
    to_day,
    interval_literal,
    time_bucket,
    from_clock_seconds,
)
from fleetlens.operators.events import (
    HARSH_ALARMS,
    POWER_CUT,
    SIGNAL_LOST,
    filter_alarms,
    filter_device_events,
)
from fleetlens.operators.fleet import Fleet
from fleetlens.operators.joins import join_lookup
from fleetlens.session import run_concurrently
from fleetlens.sources.tables import DailyTable, distinct_days, replace_folder
from fleetlens.streaming.day_ordered import (
    DayOrderedJob,
    FeedOrderPolicy,
    BatchResult,
    EventTimeProgress,
)
from fleetlens.streaming.job import StreamJob

_SLIDE_SECONDS = 900


class AlarmWindows(StreamJob):
    """Counts power-cut and harsh-driving alarms and exact distinct devices per company in one-hour sliding windows.

    The state is one row per alarm, partitioned by day. Each batch writes per-window deltas for its new alarms, and a
    device is counted only in windows where it has no prior alarm, so rows can be out of order or arbitrarily late.
    """

    _KEY = ["company_id", "alarm_type", "window_start"]
    _ADDITIONS = "company_id long, alarm_type string, window_start timestamp_ntz, alarms long, devices long"
    _COUNTED = "id long, deviceid long, alarm_type string, servertime timestamp_ntz, batch long"

    def __init__(self, folder: Folder, fleet: Fleet):
        super().__init__(folder)
        self.owners = materialize(fleet.members("company_id", "deviceid"))
        self.counted = DailyTable(
            folder / "counted", StructType.fromDDL(self._COUNTED), "day", "servertime"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = filter_alarms(batch_df, [POWER_CUT, *HARSH_ALARMS]).select(
            "id", "deviceid", "alarm_type", "servertime"
        )
        incoming_df = materialize(
            incoming_df.dropna(subset=["deviceid", "servertime"]).distinct()
        )
        server_time = F.col("servertime")
        one_hour = interval_literal(timedelta(hours=1))
        history_df = self.counted.read(
            distinct_days(
                incoming_df,
                to_day(server_time - one_hour),
                to_day(server_time + one_hour),
            )
        )
        stored_df = join_lookup(
            history_df,
            incoming_df.select("deviceid").distinct(),
            ["deviceid"],
            "left_semi",
        )
        # A replayed batch finds its own alarms already stored, but must still count them as new.
        prior_df = stored_df.filter(F.col("batch") < batch_id).select(
            incoming_df.columns
        )

        new_df = incoming_df.join(prior_df, "id", "left_anti")
        slide_offset = F.explode(
            F.sequence(F.lit(0), F.lit(HOUR // _SLIDE_SECONDS - 1))
        )
        window_start = from_clock_seconds(
            (time_bucket(server_time, _SLIDE_SECONDS) - F.col("slide")) * _SLIDE_SECONDS
        )
        device_counts_df = (
            new_df.withColumn("new", F.lit(True))
            .union(prior_df.withColumn("new", F.lit(False)))
            .withColumn("slide", slide_offset)
            .groupBy("deviceid", "alarm_type", window_start.alias("window_start"))
            .agg(F.count_if("new").alias("alarms"), F.every("new").alias("is_first"))
            .filter(F.col("alarms") > 0)
        )
        deltas_df = (
            join_lookup(device_counts_df, self.owners, ["deviceid"])
            .groupBy(self._KEY)
            .agg(
                F.sum("alarms").alias("alarms"), F.count_if("is_first").alias("devices")
            )
        )
        inserts_df = incoming_df.join(stored_df, "id", "left_anti").withColumn(
            "batch", F.lit(batch_id).cast("long")
        )
        run_concurrently(
            self.spark,
            lambda: replace_folder(
                self._additions(),
                f"batch={batch_id}",
                lambda target: deltas_df.write.parquet(target.path),
            ),
            lambda: self.counted.append(inserts_df),
        )

    def read(self) -> DataFrame:
        window_end = (
            F.col("window_start") + interval_literal(timedelta(hours=1))
        ).alias("window_end")
        deltas_df = self.spark.read.schema(self._ADDITIONS).parquet(
            self._additions().path
        )
        agg_exprs = (F.sum(name).alias(name) for name in ("alarms", "devices"))
        return deltas_df.groupBy(*self._KEY, window_end).agg(*agg_exprs)

    def _additions(self) -> Folder:
        return (self.folder / "windows").make()


class FlappingSessions(DayOrderedJob):
    """Finds sessions of at least ``least_losses`` signal losses, each at most ``gap`` after the previous one.

    Keeps the open day's losses in state, plus one row for each earlier session that the open day could still extend.
    """

    result_schema = "deviceid long, started_at timestamp_ntz, last_loss_at timestamp_ntz, losses long"

    def __init__(
        self,
        folder: Folder,
        gap: timedelta = timedelta(minutes=10),
        least_losses: int = 5,
        order: FeedOrderPolicy = FeedOrderPolicy(),
    ):
        if gap < timedelta(seconds=1):
            raise ValueError("the gap must be a second or more")
        super().__init__(folder, order)
        self.gap = gap
        self.least_losses = least_losses

    def relevant_events(self, log_df: DataFrame) -> DataFrame:
        return filter_device_events(log_df, [SIGNAL_LOST]).selectExpr(
            "deviceid",
            "servertime AS started_at",
            "servertime AS last_loss_at",
            "1L AS losses",
            "id",
        )

    def advance(self, events_df: DataFrame, progress: EventTimeProgress) -> BatchResult:
        is_closed = F.col("last_loss_at") < progress.open_midnight()
        is_expired = (
            F.col("last_loss_at") + interval_literal(self.gap)
            < progress.open_midnight()
        )
        open_sessions_df = self._sessions(events_df.filter(is_closed)).filter(
            ~is_expired
        )
        return BatchResult(
            rows=self._sessions(events_df).filter(F.col("losses") >= self.least_losses),
            is_final=is_expired,
            carry=events_df.filter(~is_closed).unionByName(
                open_sessions_df, allowMissingColumns=True
            ),
        )

    def _sessions(self, events_df: DataFrame) -> DataFrame:
        """Sessionize signal losses per device.

        Losses in the same gap-sized time bucket always share a session, so the window runs over
        pre-aggregated buckets rather than individual events.
        """
        session_aggs = (
            F.min("started_at").alias("started_at"),
            F.max("last_loss_at").alias("last_loss_at"),
            F.sum("losses").alias("losses"),
        )
        bucket = time_bucket("last_loss_at", self.gap // timedelta(seconds=1)).alias(
            "slot"
        )
        device_window = Window.partitionBy("deviceid").orderBy("slot")
        is_new_session = F.col("started_at") > F.lag("last_loss_at").over(
            device_window
        ) + interval_literal(self.gap)
        return (
            events_df.distinct()
            .groupBy("deviceid", bucket)
            .agg(*session_aggs)
            .withColumn("session", F.count_if(is_new_session).over(device_window))
            .groupBy("deviceid", "session")
            .agg(*session_aggs)
            .drop("session")
        )
