"""Test the daily offline duration calculation against hand-computed cases."""

from datetime import date, timedelta

import pytest

from fleetlens.operators.events import DayRange
from fleetlens.operators.offline import analyse_devices, compute_offline_days
from fleetlens.sources.inputs import Inputs
from tests.helpers import (
    BACK,
    LOST,
    make_alarm,
    make_event,
    make_df,
    sort_rows,
    collect_sorted,
)

DAY = date(2024, 1, 7)
# The status before the day, the day's events, and the expected head, mid, tail and full-day seconds.
CASES = {
    "carried over and lost again": (
        LOST,
        [("06:00", BACK), ("20:00", LOST)],
        (21600, 0, 14399, 0),
    ),
    "one gap": (BACK, [("08:00", LOST), ("09:30", BACK)], (0, 5400, 0, 0)),
    "lost all day": (LOST, [], (0, 0, 0, 86400)),
    "never reported": (None, [], (0, 0, 0, 0)),
    "a second loss hides the morning": (
        LOST,
        [("10:00", LOST), ("11:00", BACK)],
        (0, 3600, 0, 0),
    ),
    "a return without a loss": (None, [("05:00", BACK)], (0, 0, 0, 0)),
    "only the later of two losses counts": (
        BACK,
        [("08:00", LOST), ("09:00", LOST), ("10:00", BACK)],
        (0, 3600, 0, 0),
    ),
    "lost late": (BACK, [("23:00", LOST)], (0, 0, 3599, 0)),
    "lost at midnight is not a full day": (BACK, [("00:00", LOST)], (0, 0, 86399, 0)),
    "second boundaries count": (
        BACK,
        [("12:00:00.9", LOST), ("12:00:01.1", BACK)],
        (0, 1, 0, 0),
    ),
    "ids order one instant": (
        BACK,
        [("12:00", BACK), ("12:00", LOST), ("13:00", BACK)],
        (0, 3600, 0, 0),
    ),
    "lost in the last second": (BACK, [("23:59:59.6", LOST)], (0, 0, 0, 0)),
    "other types are no status": (
        LOST,
        [("01:00", "deviceOnline "), ("02:00", "deviceOffline")],
        (0, 0, 0, 86400),
    ),
}


def devices(spark, count: int):
    return spark.range(count).toDF("deviceid")


@pytest.fixture(scope="module")
def parts(spark) -> dict[str, tuple]:
    log = []
    for device, (prior_status, events, _) in enumerate(CASES.values()):
        log += (
            [
                make_event(device, "2023-06-01 12:00", prior_status),
                make_alarm(device, "2023-06-01 12:00", "sos"),
            ]
            if prior_status
            else []
        )
        log += [
            make_event(device, f"{DAY} {time}", event_type)
            for time, event_type in events
        ]
        log.append(make_event(device, "2024-01-08 00:00", BACK))
    offline_days_df = compute_offline_days(
        make_df(spark, log[::-1] + log), devices(spark, len(CASES)), DayRange(DAY, DAY)
    )
    columns = (
        "head_seconds",
        "mid_seconds",
        "tail_seconds",
        "full_day_seconds",
        "offline_duration",
    )
    rows = collect_sorted(offline_days_df, "deviceid", *columns)
    return {name: row[1:] for name, row in zip(CASES, rows, strict=True)}


@pytest.mark.parametrize("case", CASES)
def test_offline_duration_components(parts, case):
    expected = CASES[case][2]
    assert parts[case] == (*expected, sum(expected))


def test_power_cut_is_flagged_only_within_window(spark):
    times = [
        f"{DAY} 00:00",
        f"{DAY} 23:59:59",
        f"{DAY} 23:59:59.000001",
        "2024-01-06 23:59:59.9",
        "2024-01-08 00:00",
    ]
    log_df = make_df(
        spark,
        [make_alarm(device, time, "powerCut") for device, time in enumerate(times)],
    )

    def get_power_cut_flags(window: timedelta) -> list[int]:
        analysis_df = analyse_devices(
            log_df, devices(spark, len(times)), DayRange(DAY, DAY), window
        )
        return [
            flag for _, flag in collect_sorted(analysis_df, "deviceid", "power_cut")
        ]

    assert get_power_cut_flags(timedelta(seconds=86399)) == [1, 1, 0, 0, 0]
    assert get_power_cut_flags(timedelta(days=1)) == [1, 1, 1, 0, 1]


def test_multi_day_run_matches_daily_runs_with_bounded_durations(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    fleet_df = inputs.fleet.members("deviceid")
    days = DayRange(date(2026, 1, 23), date(2026, 1, 26))
    multi_day_rows = collect_sorted(analyse_devices(inputs.log, fleet_df, days))
    single_day_rows = [
        row
        for day in days.dates()
        for row in collect_sorted(
            analyse_devices(inputs.log, fleet_df, DayRange(day, day))
        )
    ]
    assert multi_day_rows == sort_rows(single_day_rows)
    assert all(0 <= seconds <= 86400 for _, _, seconds, _ in multi_day_rows)
