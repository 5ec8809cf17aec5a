"""Test maintenance jobs run in sequence, in any order and after interruptions."""

from datetime import date, timedelta

import pytest

from fleetlens import folders
from fleetlens.analytics.outages import outage_intervals
from fleetlens.operators.events import DayRange, ValidTimeRange
from fleetlens.plans.backfill import backfill
from fleetlens.plans.expiry import (
    IncompleteErasureError,
    erase_companies,
    expire_superseded_data,
    require_expiry_complete,
)
from fleetlens.plans.log_upkeep import archive_before
from fleetlens.plans.maintenance import (
    correct_stale_devices,
    run_maintenance,
    ingest_source_events,
)
from fleetlens.sources.inputs import Inputs
from fleetlens.sources.warehouse import Warehouse
from tests.helpers import (
    BACK,
    LOST,
    make_alarm,
    parse_ts,
    make_event,
    make_df,
    collect_sorted,
    make_simple_fleet,
    write_tables,
)

PLAUSIBLE_TIMES = ValidTimeRange(parse_ts("2026-01-01"), parse_ts("2026-02-16"))


def test_published_outages_are_reused_until_log_changes(spark, empty_dir, tmp_path):
    inputs = Inputs(spark, empty_dir)
    warehouse = Warehouse(spark, str(tmp_path)).start_from(
        log=make_df(spark, [make_event(1, "2026-02-01 23:00", LOST)])
    )
    computed_rows = collect_sorted(warehouse.over(inputs).outages)
    outage_intervals(spark, warehouse.over(inputs), warehouse.folder.path)
    reused_df = warehouse.over(inputs).outages
    assert collect_sorted(reused_df) == computed_rows and all(
        "/outages/" in file for file in reused_df.inputFiles()
    )
    warehouse.log.append(make_df(spark, [make_event(1, "2045-02-01 23:00", BACK)]))
    assert collect_sorted(warehouse.over(inputs).outages, "ended_at") == [
        (parse_ts("2045-02-01 23:00"),)
    ]
    assert (
        collect_sorted(
            warehouse.over(inputs, DayRange(date(2026, 2, 1), date(2026, 2, 1))).outages
        )
        == computed_rows
    )


def test_maintenance_run_end_to_end(spark, tmp_path):
    lost_event = make_event(1, "2026-02-01 12:00", LOST)
    braking_alarm = make_alarm(1, "2026-02-01 13:00", "hardBraking", positionid=1)
    source_events = [
        braking_alarm,
        make_event(1, "2026-02-03 06:00", BACK),
        make_event(1, "2046-02-03", LOST),
    ]
    tables = {
        "lost_visibility_log": [lost_event, braking_alarm] * 2,
        "tc_events": source_events,
        "tc_positions": [(1, 6.5, 3.3, "Quay")],
    }
    inputs = Inputs(
        spark, write_tables(tmp_path / "inputs", **make_simple_fleet(c1=[1]), **tables)
    )
    warehouse = Warehouse(spark, str(tmp_path)).start_from(log=inputs.log)
    assert collect_sorted(
        run_maintenance(inputs, warehouse, parse_ts("2026-02-02"), PLAUSIBLE_TIMES)
    ) == [
        (date(2026, 2, 1), 2, 0, 1, 1, 43199, 0, 1, 1),
        (date(2026, 2, 2), 0, 0, 0, 1, 86400, 0, 1, 0),
        (date(2026, 2, 3), 1, 1, 0, 1, 21600, 0, 1, 0),
    ]
    assert collect_sorted(warehouse.safety_report.read(), "address") == [("Quay",)]
    assert collect_sorted(warehouse.quarantined_events.read(), "verdict") == [
        ("implausible_time",)
    ]


def test_expiry_deletes_only_superseded_files_past_grace_period(spark, tmp_path):
    events = [make_event(1, f"2026-02-0{day}", LOST) for day in (1, 2)]
    warehouse = Warehouse(spark, str(tmp_path)).start_from(
        log=make_df(spark, events * 2)
    )
    warehouse.log.replace(make_df(spark, events[:1]))
    assert expire_superseded_data(warehouse, timedelta(hours=1)).count() == 0
    assert collect_sorted(
        expire_superseded_data(warehouse, timedelta(0)), "table_name", "bytes_left"
    ) == [("lost_visibility_log", 0)]
    stored_df = spark.read.parquet(
        *(file.path for file in warehouse.folder.data_files())
    )
    assert stored_df.count() == warehouse.log.read().count() == 3
    assert expire_superseded_data(warehouse, timedelta(0)).count() == 0


def test_expiry_lists_but_never_deletes_files_from_other_runs(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    devices_table = warehouse.published("devices")
    first_version_df = devices_table.replace(spark.range(3))
    monkeypatch.setattr(folders, "_OWN_FILES", "part-of-a-later-run")
    for row_count in (4, 5):
        devices_table.replace(spark.range(row_count))
    expiry_df = expire_superseded_data(warehouse, timedelta(0))
    actual = [
        (path[-7:], bool(bytes_freed), bool(bytes_left))
        for _, path, bytes_freed, bytes_left in collect_sorted(expiry_df)
    ]
    assert actual == [("v000001", False, True), ("v000002", True, False)]
    assert (first_version_df.count(), devices_table.read().count()) == (3, 5)
    with pytest.raises(IncompleteErasureError):
        require_expiry_complete(expiry_df)
