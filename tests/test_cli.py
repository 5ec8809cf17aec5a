"""End-to-end tests of the warehouse lifecycle through the CLI."""

from datetime import date

import pyarrow.parquet
import pytest

from fleetlens.cli import main
from fleetlens.sources import schemas
from fleetlens.sources.warehouse import Warehouse
from tests.helpers import (
    BACK,
    LOST,
    make_alarm,
    make_arrow_table,
    make_event,
    make_ledger_row,
    collect_sorted,
    make_simple_fleet,
    write_tables,
)


def test_commands_run_in_sequence_on_shared_warehouse(spark, tmp_path, capsys):
    log_events = [
        make_event(1, "2026-02-05 09:00", BACK),
        *(make_event(device, "2026-02-06 12:00", LOST) for device in (1, 2)),
    ]
    source_events = [
        make_event(1, "2026-02-08 06:00", BACK),
        make_event(2, "2026-02-07 01:00", BACK),
    ]
    fleet = make_simple_fleet(c1=[1, 2])
    inputs = write_tables(
        tmp_path / "inputs",
        **fleet,
        lost_visibility_log=log_events * 2,
        tc_events=source_events,
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def run_cli(*args: str) -> str:
        main([*args, "--inputs", inputs, "--warehouse", warehouse.folder.path])
        return capsys.readouterr().out

    def get_offline_seconds(day: int) -> list[tuple]:
        return collect_sorted(
            warehouse.analysis.read([date(2026, 2, day)]),
            "deviceid",
            "offline_duration",
        )

    assert "company_drivers" in run_cli("refresh", "--auxiliary")
    assert "kept" in run_cli("vehicles")
    assert "added 2 visibility rows" in run_cli(
        "nightly", "--run-date", "2026-02-09", "--retries", "0"
    )
    assert get_offline_seconds(8) == [(1, 21600), (2, 86400)]
    run_cli("late-events")
    assert get_offline_seconds(8) == [(1, 21600), (2, 0)]
    run_cli("reload-reports", "--since", "2026-02-08")
    assert collect_sorted(
        warehouse.visibility_report.read(), "registration_num", "visibility"
    ) == [("P1", 75), ("P2", 100)]
    run_cli("backfill", "--days", "2026-02-07", "2026-02-07")
    assert (get_offline_seconds(6), get_offline_seconds(7)) == (
        [],
        [(1, 86400), (2, 3600)],
    )

    run_cli("merge")
    run_cli("compact")
    run_cli("retain", "--cutoff", "2026-02-07")
    assert (warehouse.log.read().count(), warehouse.log_archive.read().count()) == (
        4,
        1,
    )

    assert "report_rows" in run_cli("export", "--to", str(tmp_path / "export"))
    assert "shadow_only" in run_cli(
        "compare", "--legacy", f"{inputs}/visibility_loss_history.parquet"
    )
    run_cli(
        "report",
        "worst_vehicles",
        "--set",
        "places=1",
        "--output",
        str(tmp_path / "worst"),
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "worst")), "deviceid", "offline_seconds"
    ) == [(1, 108000)]

    (tmp_path / "feed").mkdir()
    pyarrow.parquet.write_table(
        make_arrow_table(log_events, schemas.LOG), tmp_path / "feed" / "1.parquet"
    )
    assert LOST in run_cli("stream", "device-status", "--feed", str(tmp_path / "feed"))
    assert "13:00:00" not in run_cli(
        "stream", "long-outages", "--feed", str(tmp_path / "feed")
    )
    assert "13:00:00" in run_cli(
        "stream", "long-outages", "--feed", str(tmp_path / "feed"), "--end-of-feed"
    )


def test_far_future_alarm_does_not_affect_downstream_jobs(spark, tmp_path, capsys):
    first_alarm = make_alarm(1, "2026-02-08 09:00", "hardBraking")
    future_alarm = make_alarm(1, "2045-10-01 09:00", "hardBraking")
    next_day_alarm = make_alarm(1, "2026-02-09 09:00", "hardCornering")
    tables = make_simple_fleet(c1=[1]) | {
        "lost_visibility_log": [make_event(1, "2026-02-07 12:00", LOST)],
        "run_ledger": [make_ledger_row(1, "2026-02-08")],
    }
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def run_cli(source_events: list[dict], *args: str) -> str:
        inputs = write_tables(tmp_path / args[0], **tables, tc_events=source_events)
        main([*args, "--inputs", inputs, "--warehouse", warehouse.folder.path])
        return capsys.readouterr().out

    assert "implausible_time" in run_cli(
        [first_alarm, future_alarm], "merge", "--latest", "2026-02-09T01:30"
    )
    run_cli([first_alarm, future_alarm], "catch-up")
    run_cli(
        [first_alarm, future_alarm, next_day_alarm],
        "nightly",
        "--run-date",
        "2026-02-10",
        "--retries",
        "0",
    )
    run_cli([], "backfill")
    assert collect_sorted(warehouse.safety_report.read(), "id") == [
        (first_alarm["id"],),
        (next_day_alarm["id"],),
    ]
    assert (
        warehouse.analysis.days()
        == warehouse.log.days()
        == [date(2026, 2, day) for day in (7, 8, 9)]
    )
    assert collect_sorted(warehouse.quarantined_events.read(), "id", "verdict") == [
        (future_alarm["id"], "implausible_time")
    ]


def test_maintain_erase_expire_and_publish_commands(spark, tmp_path, capsys):
    log_events = [
        make_alarm(device, "2026-02-07 09:00", "hardBraking") for device in (1, 2)
    ]
    inputs = write_tables(
        tmp_path / "inputs",
        **make_simple_fleet(c1=[1], c2=[2]),
        lost_visibility_log=log_events,
    )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"

    def run_cli(*args: str) -> str:
        main([*args, "--inputs", inputs, "--warehouse", str(tmp_path / "warehouse")])
        return capsys.readouterr().out

    assert "2026-02-07" in run_cli("maintain", "--cutoff", "2026-02-08")
    assert "rows_erased" in run_cli("erase", "--companies", "1")
    assert "eco_driving" not in run_cli("expire")
    assert "eco_driving" in run_cli("expire", "--grace-hours", "0")
    run_cli("publish", "--url", url, "--readers", "1", "--table", "eco_driving=alarms")
    assert collect_sorted(spark.read.jdbc(url, "alarms"), "deviceid") == [(2,)]


def test_error_names_unknown_report_parameter(spark, empty_dir):
    with pytest.raises(SystemExit, match="no parameter top; it has: places"):
        main(["report", "worst_vehicles", "--set", "top=3", "--inputs", empty_dir])
