"""Test the nightly job, its four stages, and recovery from interruptions and downtime."""

from datetime import date, timedelta

import pytest

from fleetlens.folders import Folder
from fleetlens.plans.analysis import visibility_loss_analysis
from fleetlens.plans.catch_up import catch_up
from fleetlens.plans.ledger import (
    InvalidWindowError,
    run_ledger_open,
    get_window_length,
)
from fleetlens.plans.nightly import RetryPolicy, run_nightly
from fleetlens.sources import schemas
from fleetlens.sources.warehouse import Warehouse
from tests.helpers import (
    BACK,
    LOST,
    make_alarm,
    make_event,
    make_df,
    make_ledger_row,
    collect_sorted,
    make_simple_fleet,
    write_tables,
)

RUN_DATE, DAY = date(2026, 2, 9), date(2026, 2, 8)
IMMEDIATE_RETRIES = RetryPolicy(delay=timedelta(0))
STAGE_FLAGS = ("visibility", "visibility_check", "eco_driving_etl")
TABLES = make_simple_fleet(c1=[1, 2], c2=[3]) | {
    "active_companies": [(1, 1, 0), (2, 1, 1)],
    "lost_visibility_log": [
        make_event(1, "2026-02-01 10:00", LOST),
        make_event(2, "2026-02-07 23:00", LOST),
    ],
    "tc_events": [
        make_event(2, "2026-02-08 06:00", BACK),
        make_event(2, "2026-02-08 20:00", LOST),
        make_alarm(3, "2026-02-08 09:00", "powerCut"),
        make_alarm(3, "2026-02-08 23:59:59", "hardBraking", positionid=1),
        make_alarm(3, "2026-02-08 23:59:59.6", "hardBraking"),
        make_event(1, "2026-02-09 01:00", BACK),
    ],
    "tc_positions": [(1, 6.5, 3.3, "Ring Road")],
    "visibility_loss_history": [(1, date(2026, 2, 6), 1, "North", 86400, 0)],
    "run_ledger": [
        make_ledger_row(1, "2026-02-05", (None, None, None)),
        make_ledger_row(2, "2026-02-07", (1, 0, 1)),
        make_ledger_row(3, "2026-02-08", report_type="vehicle_utilization"),
        make_ledger_row(4, "2026-02-08"),
        make_ledger_row(6, "2026-02-08"),
    ],
}


@pytest.fixture(scope="module")
def inputs_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("inputs"), **TABLES)


@pytest.fixture(scope="module")
def finished(spark, inputs_dir, tmp_path_factory) -> Warehouse:
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    run_nightly(spark, RUN_DATE, inputs_dir, warehouse_dir, retries=IMMEDIATE_RETRIES)
    return Warehouse(spark, warehouse_dir)


def test_nightly_run_end_to_end(finished):
    report_df = finished.visibility_report.read([DAY])
    columns = (
        "registration_num",
        "cnt",
        "visibility",
        "visibility_loss",
        "count",
        "is_sunday",
        "week_desc",
    )
    assert collect_sorted(report_df, *columns) == [
        ("P1", 1, 0.0, 100.0, 2, "SUNDAYS", "Feb- wk:2"),
        ("P2", 3, 58.334, 41.665, 0, "SUNDAYS", "Feb- wk:2"),
        ("P3", 4, 100.0, 0.0, 0, "SUNDAYS", "Feb- wk:2"),
    ]
    analysis_rows = collect_sorted(
        finished.analysis.read([DAY]), "deviceid", "offline_duration", "power_cut"
    )
    assert analysis_rows == [(1, 86400, 0), (2, 35999, 0), (3, 0, 1)]
    assert collect_sorted(finished.safety_report.read(), "alarm_type", "address") == [
        ("hardBraking", "Ring Road")
    ]
    assert finished.log.read().count() == 6
    ledger_rows = collect_sorted(finished.ledger.read(), "report_type", *STAGE_FLAGS)
    assert ledger_rows == [
        ("general_summary", 1, 1, 1),
        ("vehicle_utilization", 0, 0, 0),
    ]
    assert collect_sorted(finished.companies.read(), "processed") == [(0,), (0,)]


def test_partially_loaded_alarm_day_is_completed_by_next_run(spark, tmp_path):
    early_alarm = make_alarm(1, "2026-02-09 00:30", "hardBraking")
    later_alarm = make_alarm(1, "2026-02-09 15:00", "hardCornering")
    tables = TABLES | {
        "lost_visibility_log": [early_alarm],
        "tc_events": [early_alarm, later_alarm],
    }
    inputs_dir = write_tables(tmp_path / "inputs", **tables)
    warehouse_dir = str(tmp_path / "warehouse")
    for run_date, expected in (
        (RUN_DATE, early_alarm),
        (RUN_DATE + timedelta(days=1), later_alarm),
    ):
        added = run_nightly(
            spark, run_date, inputs_dir, warehouse_dir, retries=IMMEDIATE_RETRIES
        )
        assert collect_sorted(added.safety, "id") == [(expected["id"],)]


def test_invalid_window_error_is_not_retried():
    attempts = []

    def open_window():
        attempts.append(1)
        raise InvalidWindowError

    with pytest.raises(InvalidWindowError):
        IMMEDIATE_RETRIES.run("opening", open_window)
    assert len(attempts) == 1


def test_catch_up_runs_only_pending_stages(spark, inputs_dir, tmp_path):
    assert collect_sorted(catch_up(spark, inputs_dir, str(tmp_path))) == [
        (2, date(2026, 2, 7), 0, 3, 86400 + 3599, 0, 0),
        (4, DAY, 4, 3, 86400 + 35999, 7, 1),
        (6, DAY, 0, 3, 86400 + 35999, 0, 0),
    ]
    ledger_rows = collect_sorted(
        Warehouse(spark, str(tmp_path)).ledger.read(), "id", *STAGE_FLAGS
    )
    assert ledger_rows == [
        (1, None, None, None),
        (2, 1, 1, 1),
        (3, 0, 0, 0),
        (4, 1, 1, 1),
        (6, 1, 1, 1),
    ]
    assert catch_up(spark, inputs_dir, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    "settings",
    [
        [],
        [("00:00:00", "23:59:59"), ("00:00:00.0", "23:59:59")],
        [("06:00:00", "23:59:59")],
        [("00:00:00", "24:00:00")],
        [("0:00:00", "23:59:59")],
        [("00:00:00", None)],
    ],
)
def test_invalid_window_settings_are_rejected(spark, settings):
    with pytest.raises(InvalidWindowError):
        get_window_length(make_df(spark, settings, schemas.SETTINGS))


def test_run_ledger_open_is_idempotent(spark, inputs_dir, tmp_path):
    first, second = (
        collect_sorted(run_ledger_open(spark, inputs_dir, RUN_DATE, str(tmp_path)))
        for _ in range(2)
    )
    assert first == second
    assert len(second) == 2


def test_analysis_skips_processed_companies_and_resets_flags(
    spark, inputs_dir, tmp_path
):
    assert collect_sorted(
        visibility_loss_analysis(spark, inputs_dir, str(tmp_path)), "deviceid"
    ) == [(1,), (2,)]
    warehouse = Warehouse(spark, str(tmp_path))
    assert collect_sorted(warehouse.companies.read(), "processed") == [(0,), (0,)]
    assert collect_sorted(
        warehouse.ledger.read().filter("visibility_check = 1"), "id"
    ) == [(2,)]


def test_analysis_rejects_window_starting_after_midnight(spark, tmp_path):
    tables = TABLES | {
        "run_ledger": [make_ledger_row(1, "2026-02-08", start="00:00:00.5")]
    }
    with pytest.raises(InvalidWindowError):
        visibility_loss_analysis(spark, write_tables(tmp_path, **tables))


def test_status_snapshots_skip_old_partitions_and_refresh_on_change(
    spark, tmp_path, monkeypatch
):
    log = Warehouse(spark, str(tmp_path)).log
    log.append(
        make_df(
            spark,
            [
                make_event(1, "2026-02-01 10:00", LOST),
                make_event(2, "2026-02-08 10:00", LOST),
            ],
        )
    )
    events_df = log.from_day(DAY)
    assert collect_sorted(events_df, "deviceid", "type") == [(1, LOST), (2, LOST)]
    assert not any("event_date=2026-02-01" in file for file in events_df.inputFiles())
    assert collect_sorted(log.from_day(RUN_DATE), "deviceid", "type") == [
        (1, LOST),
        (2, LOST),
    ]
    log.append(make_df(spark, [make_event(1, "2026-02-01 11:00", BACK)]))
    assert collect_sorted(log.from_day(RUN_DATE), "deviceid", "type") == [
        (1, BACK),
        (2, LOST),
    ]
    log.archive.append(make_df(spark, [make_event(3, "2026-01-01 11:00", LOST)]))
    assert collect_sorted(log.from_day(DAY), "deviceid") == [(1,), (2,), (3,)]

    listed_paths, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder, prefix="": listed_paths.append(folder.path)
        or original_names(folder, prefix),
    )
    assert log.from_day(RUN_DATE).count() == 3
    assert not any("event_date=" in path for path in listed_paths)
