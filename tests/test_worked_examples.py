"""Small boundary cases for the business rules, with hand-computed expected rows."""

from datetime import date

import pytest

from fleetlens.analytics.outages import (
    co_outage_groups,
    outage_intervals,
    power_cut_durations,
)
from fleetlens.analytics.visibility import chronic_full_loss
from fleetlens.quality.analysis_table import report_coverage
from fleetlens.quality.events import (
    events_outside_windows,
    position_jumps,
    resent_events,
    silent_devices,
)
from tests.helpers import (
    BACK,
    LOST,
    make_alarm,
    parse_ts,
    make_event,
    collect_sorted,
    make_simple_fleet,
    write_tables,
)


@pytest.fixture
def result(spark, tmp_path):
    return lambda job, **tables: collect_sorted(
        job(spark, write_tables(tmp_path, **tables))
    )


def on_first_day(time: str) -> str:
    return f"2026-02-01 {time}"


def test_outage_intervals(result):
    log = [
        make_event(1, on_first_day("08:00"), BACK, id=1),
        *[make_event(1, on_first_day("23:59:58.9"), LOST, id=2)] * 2,
        make_event(1, "2026-02-02 00:00:00", LOST, id=3),
        make_event(1, "2026-02-02 00:00:00.5", "deviceOffline", id=4),
        make_event(1, "2026-02-02 00:00:01.1", BACK, id=5),
        make_event(2, "2026-02-02 10:00", LOST, id=8),
        make_event(2, "2026-02-02 10:00", BACK, id=7),
        make_event(2, "2026-02-02 10:00", LOST, id=6),
        make_event(3, "2026-02-02 11:00", "deviceunknown", id=9),
        make_event(None, "2026-02-03 00:00", LOST, id=10),
    ]
    assert result(outage_intervals, lost_visibility_log=log) == [
        (
            2,
            1,
            parse_ts(on_first_day("23:59:58.9")),
            parse_ts("2026-02-02 00:00:01.1"),
            3,
            2,
        ),
        (6, 2, parse_ts("2026-02-02 10:00"), parse_ts("2026-02-02 10:00"), 0, 1),
        (8, 2, parse_ts("2026-02-02 10:00"), None, 38 * 3600, 1),
    ]


def test_chronic_full_loss(result):
    fleet = make_simple_fleet(c1=[1, 2, 3, 4]) | {
        "vehicle_zones": [(502, "Van"), (502, "Truck")]
    }
    fleet["devices"].remove((4,))
    offline_seconds = {
        1: [86400, 86399, 86400],
        2: [0, 86400, 0],
        3: [86400, 172800, 86399],
        4: [86400] * 3,
    }
    history = [
        (1, date(2026, 1, day), device, None, seconds, 0)
        for device in offline_seconds
        for day, seconds in enumerate(offline_seconds[device], start=1)
    ]
    history.append((2, date(2026, 1, 4), 3, None, 86400, 0))
    assert result(chronic_full_loss, **fleet, visibility_loss_history=history) == [
        (1, 2, 2, date(2026, 1, 1), date(2026, 1, 3)),
        (2, 2, 1, date(2026, 1, 2), date(2026, 1, 2)),
    ]


def test_co_outage_groups(result):
    outage_minutes = {
        1: [0, 1, 2],
        2: [0, 1, 2, 3, 4, 5],
        3: [3, 4, 5],
        4: [0, 0, 0, 1],
        5: [0, 1, 2],
    }
    log = [
        make_event(device, on_first_day(f"10:0{minute}:{device}{index}"), event_type)
        for device in outage_minutes
        for index, minute in enumerate(outage_minutes[device])
        for event_type in (LOST, BACK)
    ]
    fleet = make_simple_fleet(c1=[1, 2, 3, 4], c2=[5])
    assert result(co_outage_groups, **fleet, lost_visibility_log=log) == [
        (1, 1, 1, 3),
        (2, 2, 1, 3),
        (3, 1, 1, 3),
    ]


def test_resent_events(result):
    time = on_first_day("10:00")
    log = [
        make_event(1, time, "maintenance", id=1, maintenanceid=1),
        make_event(1, time, "maintenance", id=2, maintenanceid=2),
        *[
            make_alarm(None, time, "hardBraking", id=event_id, positionid=7)
            for event_id in (5, 3, 3, 4)
        ],
        make_alarm(None, time, "hardBraking", id=6, positionid=8),
    ]
    expected = [(event_id, 3, None, parse_ts(time), "alarm", 3) for event_id in (4, 5)]
    assert result(resent_events, lost_visibility_log=log) == expected


def test_power_cut_durations(result):
    log = [
        make_event(1, on_first_day("09:59"), LOST, id=1),
        make_alarm(1, on_first_day("09:59:30"), "powerCut", id=2),
        make_alarm(1, on_first_day("10:00"), "powerCut", id=3),
        make_event(1, on_first_day("10:02"), BACK, id=4),
        make_event(1, on_first_day("10:09"), LOST, id=5),
        make_alarm(1, on_first_day("10:10"), "powerRestored", id=6),
    ]
    assert result(power_cut_durations, lost_visibility_log=log * 2) == [
        (2, 1, parse_ts(on_first_day("09:59:30")), None, None, None),
        (
            3,
            1,
            parse_ts(on_first_day("10:00")),
            parse_ts(on_first_day("10:10")),
            600,
            180,
        ),
    ]


def test_events_outside_windows(result):
    events = [
        make_event(1, on_first_day("23:59:59"), LOST),
        make_event(1, on_first_day("23:59:59.000001"), LOST),
        make_event(1, on_first_day("23:59:59.999999"), LOST),
        make_alarm(None, on_first_day("23:59:59.5"), "sos"),
        make_event(2, "2026-02-02 00:00", LOST),
    ]
    day = date(2026, 2, 1)
    assert result(events_outside_windows, tc_events=events) == [
        (day, "alarm", False, 1, 0),
        (day, LOST, True, 2, 1),
    ]


def test_position_jumps(result):
    def make_gps_fix(device: int, time: str, latitude: float) -> dict:
        return make_event(
            device,
            on_first_day(time),
            "ignitionOn",
            event_latitude=latitude,
            event_longitude=0.0,
        )

    # A degree of latitude is 111.2 km, which takes 33.4 minutes at 200 km/h.
    log = [
        make_gps_fix(1, "10:00", 1),
        make_gps_fix(1, "10:34", 2),
        make_gps_fix(1, "10:40", 0),
        make_gps_fix(1, "11:07", 3),
    ]
    log += [make_gps_fix(2, "10:00", 1), make_gps_fix(2, "10:00", 1.008)]
    assert result(position_jumps, lost_visibility_log=log) == [
        (1, 3, 1, pytest.approx(111.2, abs=0.01), parse_ts(on_first_day("11:07"))),
        (2, 2, 0, None, None),
    ]


def test_report_coverage(result):
    fleet = make_simple_fleet(c1=[1, 2]) | {
        "vehicle_zones": [(502, "Van"), (502, "Van")]
    }
    device_days = [(1, 30), (1, 31), (1, 31), (2, 31), (9, 31)]
    history = [
        (1, date(2026, 1, day), device, None, 0, 0) for device, day in device_days
    ]
    assert result(report_coverage, **fleet, visibility_loss_history=history) == [
        (1, date(2026, 1, 1), 4, 1, 2, 5)
    ]


def test_silent_devices(result):
    log = [
        make_event(1, on_first_day("23:59"), LOST),
        make_event(2, "2026-02-02", BACK),
        make_event(None, "2026-02-04", "other"),
    ]
    assert result(
        silent_devices, **make_simple_fleet(c1=[1, 2, 3]), lost_visibility_log=log
    ) == [
        (1, 1, parse_ts(on_first_day("23:59")), 3, LOST, False),
        (1, 3, None, None, None, True),
    ]
