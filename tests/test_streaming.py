"""Each streaming job must match the equivalent batch computation, even after crashes and restarts."""

import random
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException

from fleetlens.crosscheck import load_sql
from fleetlens.folders import Folder
from fleetlens.operators.events import HARSH_ALARMS, ValidTimeRange
from fleetlens.sources.inputs import Inputs
from fleetlens.sources.warehouse import Warehouse
from fleetlens.streaming.day_ordered import FeedOrderPolicy, FeedOutOfOrderError
from fleetlens.streaming.job import StreamJob
from fleetlens.streaming.loads import DeviceStatus, LogIngest, SafetyReportFeed
from fleetlens.streaming.outages import (
    DailyOffline,
    LongOutageAlerts,
    PowerCutFollowUps,
)
from fleetlens.streaming.windows import AlarmWindows, FlappingSessions
from tests.helpers import (
    BACK,
    LOST,
    make_alarm,
    make_arrow_table,
    assert_same_rows,
    parse_ts,
    make_event,
    make_df,
    collect_sorted,
    make_simple_fleet,
    sql_relation,
    write_tables,
)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, tmp_path / "job")


@pytest.fixture
def stated(awkward_dir):
    """Return a function that runs reference SQL on the edge-case tables and returns dicts, sorted by event order if any."""

    def run_reference_query(name: str) -> list[dict]:
        relation = sql_relation(awkward_dir, load_sql(name))
        records = [dict(zip(relation.columns, row)) for row in relation.fetchall()]
        return sorted(
            records, key=lambda row: (str(row.get("servertime")), row.get("id", 0))
        )

    return run_reference_query


def read_shuffled_rows(data_dir: str, table: str) -> list[dict]:
    rows = pyarrow.parquet.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    random.Random(2).shuffle(rows)
    return rows


def read_log_in_day_order(data_dir: str) -> list[dict]:
    return sorted(
        read_shuffled_rows(data_dir, "lost_visibility_log"),
        key=lambda row: row["servertime"].date(),
    )


def deliver_batch(job: StreamJob, rows: list[dict]) -> None:
    input_dir = Path(job.folder.path).with_name("inbox")
    input_dir.mkdir(exist_ok=True)
    pyarrow.parquet.write_table(
        make_arrow_table(rows, job.feed_schema),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
    job.work_off(str(input_dir))


def deliver_with_crash(job: StreamJob, rows: list[dict]) -> list[tuple]:
    """Deliver ``rows`` in three batches plus an empty one, crashing between the second batch's write and commit."""
    batch_size = len(rows) // 3 - 40
    original_write_batch = job.write_batch

    def write_then_crash(batch, batch_id):
        original_write_batch(batch, batch_id)
        raise OSError("crashed before the commit")

    deliver_batch(job, rows[:batch_size])
    assert job.read().count() > 0
    job.write_batch = write_then_crash
    with pytest.raises(StreamingQueryException, match="crashed before the commit"):
        deliver_batch(job, rows[batch_size : 2 * batch_size])
    job.write_batch = original_write_batch
    deliver_batch(job, [])
    deliver_batch(job, rows[2 * batch_size :])
    return collect_sorted(job.read())


def test_log_ingest(spark, awkward_dir, folder, stated, tmp_path):
    job = LogIngest(
        folder,
        Inputs(spark, awkward_dir),
        Warehouse(spark, str(tmp_path / "warehouse")).log,
    )
    events = stated("source_log_rows")
    loaded = deliver_with_crash(job, read_shuffled_rows(awkward_dir, "tc_events"))
    assert_same_rows(
        loaded, [tuple(row.values()) for row in events if row["servertime"]]
    )
    assert collect_sorted(job.read_rejected(), "id") == [
        (row["id"],) for row in events if not row["servertime"]
    ]


def test_device_status(awkward_dir, folder, stated):
    def get_latest_by_device(query_name: str, *columns: str) -> dict:
        return {
            row["deviceid"]: tuple(row[column] for column in columns)
            for row in stated(query_name)
        }

    statuses = get_latest_by_device("numbered_statuses", "type", "servertime", "id")
    positions = get_latest_by_device(
        "position_fixes", "latitude", "longitude", "servertime"
    )
    expected = [
        (
            device,
            *last_seen,
            *statuses.get(device, [None] * 3),
            *positions.get(device, [None] * 3),
        )
        for device, last_seen in get_latest_by_device(
            "logged_events", "servertime"
        ).items()
        if device is not None
    ]
    assert_same_rows(
        deliver_with_crash(
            DeviceStatus(folder), read_shuffled_rows(awkward_dir, "lost_visibility_log")
        ),
        expected,
    )


def test_daily_offline(spark, awkward_dir, folder, stated):
    expected = [
        (row["deviceid"], row["report_date"], row["offline_duration"], row["power_cut"])
        for row in stated("device_whole_days")
        if row["offline_duration"] or row["power_cut"]
    ]
    job = DailyOffline(folder, Inputs(spark, awkward_dir).fleet)
    assert_same_rows(
        deliver_with_crash(job, read_log_in_day_order(awkward_dir)), expected
    )


def test_long_outage_alerts(awkward_dir, folder, stated):
    job = LongOutageAlerts(folder)
    deliver_with_crash(job, read_log_in_day_order(awkward_dir))
    job.close_day()
    expected = [
        (
            row["start_id"],
            row["deviceid"],
            row["started_at"],
            row["span_start"] + timedelta(hours=1),
            row["ended_at"],
        )
        for row in stated("outage_spans")
        if row["seconds"] >= 3600
    ]
    assert_same_rows(collect_sorted(job.read()), expected)


def test_alert_fires_as_event_time_advances_and_resolves_later(spark, folder):
    job = LongOutageAlerts(folder, order=FeedOrderPolicy(set_aside=True))

    def deliver_and_read_alerts(*events: dict) -> list[tuple]:
        deliver_batch(job, list(events))
        return collect_sorted(job.read(), "deviceid", "resolved_at")

    assert job.read().count() == 0
    assert (
        deliver_and_read_alerts(
            make_event(1, "2026-02-01 10:00", LOST),
            make_event(1, "2026-02-01 10:50", LOST),
        )
        == []
    )
    assert deliver_and_read_alerts(
        make_event(None, "2026-02-01 11:00", "maintenance")
    ) == [(1, None)]
    late_event = make_event(3, "2026-01-30 08:00", LOST)
    resolved = (1, parse_ts("2026-02-03 09:00"))
    assert deliver_and_read_alerts(
        make_event(1, "2026-02-03 09:00", BACK),
        make_event(2, "2026-02-03 23:00", LOST),
        late_event,
    ) == [resolved]
    assert collect_sorted(spark.read.parquet((folder / "out_of_order").path), "id") == [
        (late_event["id"],)
    ]
    job.close_day()
    assert collect_sorted(job.read(), "deviceid", "resolved_at") == [
        resolved,
        (2, None),
    ]


def test_power_cut_follow_ups(awkward_dir, folder, stated):
    losses = [row for row in stated("numbered_statuses") if row["lost"]]
    expected = []
    for alarm in stated("named_alarms"):
        device, time = alarm["deviceid"], alarm["servertime"]
        if alarm["alarm_type"] == "powerCut" and device is not None:
            matches = (
                (
                    loss["id"],
                    loss["servertime"],
                    (loss["whole_second"] - time.replace(microsecond=0)).seconds,
                )
                for loss in losses
                if loss["deviceid"] == device
                and time <= loss["servertime"] <= time + timedelta(minutes=15)
            )
            expected.append((alarm["id"], device, time, *next(matches, [None] * 3)))
    assert_same_rows(
        deliver_with_crash(
            PowerCutFollowUps(folder), read_log_in_day_order(awkward_dir)
        ),
        expected,
    )


def test_alarm_windows(spark, awkward_dir, folder, stated):
    owners = stated("company_devices")
    devices_by_window = defaultdict(list)
    slide = timedelta(minutes=15)
    for row in stated("named_alarms"):
        latest_start = (
            row["servertime"] - (row["servertime"] - parse_ts("2026-01-01")) % slide
        )
        for owner in owners:
            if owner["deviceid"] == row["deviceid"] and row["alarm_type"] in (
                "powerCut",
                *HARSH_ALARMS,
            ):
                for start in (latest_start - offset * slide for offset in range(4)):
                    devices_by_window[
                        owner["company_id"], row["alarm_type"], start, start + 4 * slide
                    ].append(row["deviceid"])
    expected = [
        (*window, len(devices), len(set(devices)))
        for window, devices in devices_by_window.items()
    ]
    job = AlarmWindows(folder, Inputs(spark, awkward_dir).fleet)
    assert_same_rows(
        deliver_with_crash(job, read_log_in_day_order(awkward_dir)), expected
    )


def test_flapping_sessions(awkward_dir, folder, stated):
    sessions = defaultdict(list)
    for loss in (row for row in stated("numbered_statuses") if row["lost"]):
        device_sessions = sessions[loss["deviceid"]]
        if not device_sessions or loss["servertime"] - device_sessions[-1][
            -1
        ] > timedelta(minutes=10):
            device_sessions.append([])
        device_sessions[-1].append(loss["servertime"])
    expected = [
        (device, times[0], times[-1], len(times))
        for device in sessions
        for times in sessions[device]
        if len(times) >= 2
    ]
    assert_same_rows(
        deliver_with_crash(
            FlappingSessions(folder, least_losses=2), read_log_in_day_order(awkward_dir)
        ),
        expected,
    )


JOBS = {
    "daily offline": DailyOffline,
    "long outages": lambda folder, fleet: LongOutageAlerts(folder),
    "power cuts": lambda folder, fleet: PowerCutFollowUps(folder),
    "flapping": lambda folder, fleet: FlappingSessions(folder, least_losses=1),
    "alarm windows": AlarmWindows,
    "device status": lambda folder, fleet: DeviceStatus(folder),
}
ORDER_INDEPENDENT_JOBS = ["alarm windows", "device status"]


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    return Inputs(
        spark,
        write_tables(
            tmp_path_factory.mktemp("fleet"), **make_simple_fleet(c1=[1, 2, 3])
        ),
    ).fleet


def make_power_cut_and_loss_events(device: int, time: str) -> list[dict]:
    return [make_alarm(device, time, "powerCut"), make_event(device, time, LOST)]


@pytest.mark.parametrize("name", JOBS)
def test_late_and_future_rows_match_batch_result_or_raise(spark, fleet, tmp_path, name):
    job, single_batch_job = (
        JOBS[name](Folder(spark, tmp_path / subdir), fleet)
        for subdir in ("job", "at once")
    )
    first_batch = [
        *make_power_cut_and_loss_events(1, "2026-02-02 10:00"),
        *make_power_cut_and_loss_events(2, "2026-02-02 10:00"),
    ]
    first_batch.append(make_event(3, "2026-02-02 12:00", BACK))
    batches = [
        first_batch,
        [
            make_event(1, "2026-02-02 10:30", BACK),
            *make_power_cut_and_loss_events(1, "2026-02-02 09:50"),
            first_batch[0],
        ],
    ]
    out_of_order_batches = [
        make_power_cut_and_loss_events(1, "2245-01-01 10:00"),
        make_power_cut_and_loss_events(2, "2026-02-01 23:59"),
    ]
    if name in ORDER_INDEPENDENT_JOBS:
        batches += out_of_order_batches
    for batch_id, rows in enumerate(batches):
        job.write_batch(make_df(spark, rows), batch_id)
    for rows in [] if name in ORDER_INDEPENDENT_JOBS else out_of_order_batches:
        with pytest.raises(FeedOutOfOrderError, match="batch 2 has 2 rows"):
            job.write_batch(make_df(spark, rows), 2)
    single_batch_job.write_batch(make_df(spark, sum(batches, [])), 0)
    assert collect_sorted(job.read()) == collect_sorted(single_batch_job.read()) != []


def test_bytes_written_per_batch_stay_constant_within_a_day(spark, folder):
    job, sizes = PowerCutFollowUps(folder), [0]
    for hour in range(20):
        rows = [
            row
            for device in range(150)
            for row in make_power_cut_and_loss_events(
                device, f"2026-02-02 {hour:02d}:00"
            )
        ]
        job.write_batch(make_df(spark, rows).coalesce(1), hour)
        sizes.append(folder.size())
    bytes_written = [after - before for before, after in zip(sizes, sizes[1:])]
    assert max(bytes_written) < 1.2 * min(bytes_written)
    assert job.read().filter("delay_seconds = 0").count() == 3000


def test_small_batch_does_not_rewrite_status_table(spark, folder):
    job = DeviceStatus(folder)
    job.write_batch(
        make_df(
            spark, [make_event(device, "2026-02-01", LOST) for device in range(20_000)]
        ),
        0,
    )
    size_before = folder.size()
    job.write_batch(
        make_df(
            spark,
            [make_event(7, "2026-02-02", BACK), make_event(8, "2026-01-01", BACK)],
        ),
        1,
    )
    assert folder.size() < 1.05 * size_before
    assert collect_sorted(job.read().filter(f"status = '{BACK}'"), "deviceid") == [(7,)]


def test_log_ingest_rejects_timestamps_outside_valid_range(
    spark, empty_dir, folder, tmp_path
):
    log = Warehouse(spark, str(tmp_path / "warehouse")).log
    job = LogIngest(
        folder, Inputs(spark, empty_dir), log, ValidTimeRange(parse_ts("2020-01-01"))
    )
    events = [make_event(1, f"{year}-02-01", LOST) for year in (2024, 2006, 2245)]
    deliver_batch(job, events)
    assert collect_sorted(job.read(), "id") + collect_sorted(
        job.read_rejected(), "id"
    ) == [(row["id"],) for row in events]
    assert len(log.days()) == 1
