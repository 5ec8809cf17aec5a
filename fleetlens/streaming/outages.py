"""Streaming jobs that compute offline time, outage alerts and power-cut follow-ups from the event log."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.folders import Folder, materialize
from fleetlens.functions.clock import (
    to_clock_seconds,
    interval_literal,
    from_clock_seconds,
    timestamp_ntz_literal,
)
from fleetlens.operators.events import (
    SIGNAL_LOST,
    is_power_cut,
    is_status_event,
    get_latest_per_device,
    filter_status_events,
)
from fleetlens.operators.fleet import Fleet
from fleetlens.operators.offline import analyse_devices
from fleetlens.operators.outages import find_outages
from fleetlens.operators.sequences import with_nearest_event
from fleetlens.streaming.day_ordered import (
    DayOrderedJob,
    FeedOrderPolicy,
    BatchResult,
    EventTimeProgress,
)


class DailyOffline(DayOrderedJob):
    """Streaming version of the daily analysis: emits fleet device-days with offline time or a power cut.

    Keeps each device's last status before the open day in state, so an offline device accrues full days
    even though it sends no events. The open day is computed assuming no further events arrive.
    """

    result_schema = (
        "deviceid long, report_date date, offline_duration long, power_cut int"
    )

    def __init__(
        self, folder: Folder, fleet: Fleet, order: FeedOrderPolicy = FeedOrderPolicy()
    ):
        super().__init__(folder, order)
        self.devices = materialize(fleet.members("deviceid"))

    def relevant_events(self, log_df: DataFrame) -> DataFrame:
        is_relevant = F.col("deviceid").isNotNull() & (
            is_status_event() | is_power_cut()
        )
        return log_df.filter(is_relevant).select(
            "deviceid", "servertime", "id", "type", "attributes"
        )

    def advance(self, events_df: DataFrame, progress: EventTimeProgress) -> BatchResult:
        is_closed = F.col("servertime") < progress.open_midnight()
        devices_df = self.devices.join(
            events_df.select("deviceid").distinct(), "deviceid", "left_semi"
        )
        return BatchResult(
            rows=analyse_devices(events_df, devices_df, progress.days).filter(
                "offline_duration > 0 OR power_cut = 1"
            ),
            is_final=F.col("report_date") < progress.days.last,
            carry=get_latest_per_device(
                events_df.filter(is_closed & is_status_event())
            ).union(events_df.filter(~is_closed)),
        )


class LongOutageAlerts(DayOrderedJob):
    """Emits an alert for each outage lasting at least ``after``, and sets ``resolved_at`` when the device reconnects.

    The clock is the feed's latest event time, so an alert fires without further events from its device: it is
    written when the outage starts and becomes visible at ``alert_at``. Keeps in state the initial signal-loss event
    of every outage that extends into the open day.
    """

    result_schema = "start_id long, deviceid long, started_at timestamp_ntz, alert_at timestamp_ntz, resolved_at timestamp_ntz"

    def __init__(
        self,
        folder: Folder,
        after: timedelta = timedelta(hours=1),
        order: FeedOrderPolicy = FeedOrderPolicy(),
    ):
        super().__init__(folder, order)
        self.after = after

    def relevant_events(self, log_df: DataFrame) -> DataFrame:
        return filter_status_events(log_df)

    def is_due(self, clock: datetime) -> Column:
        return F.col("alert_at") <= timestamp_ntz_literal(clock + timedelta(seconds=1))

    def advance(self, events_df: DataFrame, progress: EventTimeProgress) -> BatchResult:
        midnight = progress.open_midnight()
        outages_df = materialize(
            find_outages(
                events_df,
                horizon=timestamp_ntz_literal(progress.clock + timedelta(seconds=1)),
            )
        )
        alerts_df = outages_df.filter(
            F.col("ended_at").isNull()
            | (F.col("seconds") >= self.after.total_seconds())
        ).select(
            "start_id",
            "deviceid",
            "started_at",
            (from_clock_seconds("start_second") + interval_literal(self.after)).alias(
                "alert_at"
            ),
            F.col("ended_at").alias("resolved_at"),
        )
        overnight_df = outages_df.filter(
            (F.col("started_at") < midnight)
            & (F.coalesce("ended_at", midnight) >= midnight)
        )
        outage_starts_df = overnight_df.select(
            "deviceid", "started_at", "start_id", F.lit(SIGNAL_LOST)
        )
        return BatchResult(
            rows=alerts_df,
            is_final=F.col("resolved_at") < midnight,
            carry=events_df.filter(F.col("servertime") >= midnight).union(
                outage_starts_df
            ),
        )


class PowerCutFollowUps(DayOrderedJob):
    """Matches each power cut to the device's next signal loss, if one occurs at most ``within`` later."""

    result_schema = "cut_id long, deviceid long, cut_at timestamp_ntz, loss_id long, loss_at timestamp_ntz, delay_seconds long"

    def __init__(
        self,
        folder: Folder,
        within: timedelta = timedelta(minutes=15),
        order: FeedOrderPolicy = FeedOrderPolicy(),
    ):
        super().__init__(folder, order)
        self.within = within

    def relevant_events(self, log_df: DataFrame) -> DataFrame:
        is_relevant = F.col("deviceid").isNotNull() & (
            (F.col("type") == SIGNAL_LOST) | is_power_cut()
        )
        return log_df.filter(is_relevant).select("deviceid", "servertime", "id", "type")

    def advance(self, events_df: DataFrame, progress: EventTimeProgress) -> BatchResult:
        finalization_cutoff = progress.open_midnight() - interval_literal(self.within)
        is_loss = F.col("type") == SIGNAL_LOST
        cuts_df = (
            events_df.filter(~is_loss)
            .select("id", "deviceid", "servertime")
            .toDF("cut_id", "deviceid", "cut_at")
        )
        losses_df = events_df.filter(is_loss).drop("type")
        matched_df = with_nearest_event(
            cuts_df.distinct(), "cut_at", losses_df, "loss", self.within, forward=True
        ).select(
            *cuts_df.columns,
            F.col("loss.id").alias("loss_id"),
            F.col("loss.servertime").alias("loss_at"),
            (to_clock_seconds("loss.servertime") - to_clock_seconds("cut_at")).alias(
                "delay_seconds"
            ),
        )
        return BatchResult(
            rows=matched_df,
            is_final=F.col("cut_at") < finalization_cutoff,
            carry=events_df.filter(F.col("servertime") >= finalization_cutoff),
        )
