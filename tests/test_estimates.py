"""Test that approximate aggregates stay within their stated error bounds."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest

from fleetlens.analytics.outages import outage_duration_quantiles
from fleetlens.analytics.usage import distinct_reporting_devices
from fleetlens.crosscheck import load_sql
from tests.helpers import sql_relation

pytestmark = pytest.mark.parametrize(
    "tables", ["large_dir", "awkward_dir", "empty_dir"]
)


def get_week_start(day):
    return day - timedelta(day.isoweekday() % 7)


def test_quantiles_are_observed_durations_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    durations = defaultdict(list)
    closed_outages_sql = f"""
        SELECT company_id, started_at::DATE, seconds
        FROM ({load_sql("outage_spans")}) JOIN ({load_sql("company_devices")}) USING (deviceid)
        WHERE ended_at IS NOT NULL ORDER BY seconds
    """
    for company, day, seconds in sql_relation(data_dir, closed_outages_sql).fetchall():
        durations[company, None].append(seconds)
        durations[company, get_week_start(day)].append(seconds)
    rows = outage_duration_quantiles(spark, data_dir).collect()
    assert len(rows) == len(durations)
    for row in rows:
        exact = durations[row.company_id, row.week_start]
        assert (row.outages, row.max_seconds) == (len(exact), exact[-1])
        for quantile, estimate in (
            (0.5, row.p50_seconds),
            (0.9, row.p90_seconds),
            (0.99, row.p99_seconds),
        ):
            min_rank = math.floor((quantile - 0.002) * len(exact))
            max_rank = math.ceil((quantile + 0.002) * len(exact))
            assert estimate in exact[max(min_rank - 1, 0) : max_rank]


def test_distinct_device_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    devices = defaultdict(set)
    fleet_sizes = {}
    reporting_devices_sql = f"""
        SELECT DISTINCT company_id, fleet_devices, deviceid, servertime::DATE
        FROM lost_visibility_log JOIN ({load_sql("company_devices")}) USING (deviceid)
    """
    for company, fleet_size, device, day in sql_relation(
        data_dir, reporting_devices_sql
    ).fetchall():
        fleet_sizes[company] = fleet_size
        for period in (
            ("day", day),
            ("week", get_week_start(day)),
            ("month", day.replace(day=1)),
        ):
            devices[company, *period].add(device)
    rows = distinct_reporting_devices(spark, data_dir).collect()
    assert len(rows) == len(devices)
    for row in rows:
        exact = len(devices[row.company_id, row.period, row.period_start])
        assert row.fleet_devices == fleet_sizes[row.company_id]
        assert abs(row.reporting_devices - exact) <= 0.05 * exact
