"""Test helpers for building small input datasets and comparing results."""

import math
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from fleetlens.sources import schemas

LOST, BACK = "deviceUnknown", "deviceOnline"

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}
_event_ids = count(1_000_000)


class SimulatedCrash(BaseException):
    """Simulates a process crash. Retry and cleanup handlers must not catch it."""


def parse_ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_event(
    device_id: int | None, timestamp: str, kind: str, **extra_fields
) -> dict:
    """Build a row usable as either a log row or a source event. IDs increase with each call."""
    time_fields = {"servertime": parse_ts(timestamp), "eventtime": parse_ts(timestamp)}
    return {
        "id": next(_event_ids),
        "deviceid": device_id,
        "type": kind,
        **time_fields,
        **extra_fields,
    }


def make_alarm(
    device_id: int | None, timestamp: str, alarm_name: str, **extra_fields
) -> dict:
    return make_event(
        device_id,
        timestamp,
        "alarm",
        attributes=f'{{"alarm":"{alarm_name}"}}',
        **extra_fields,
    )


def make_ledger_row(
    row_id: int,
    day: str,
    flags=(0, 0, 0),
    report_type="general_summary",
    start="00:00:00",
) -> tuple:
    return (
        row_id,
        report_type,
        parse_ts(f"{day} {start}"),
        parse_ts(f"{day} 23:59:59"),
        0,
        1,
        1,
        *flags,
    )


def make_simple_fleet(**devices_by_company: list[int]) -> dict[str, list]:
    """Build fleet tables with one vehicle per device, from arguments such as ``c1=[10, 11]`` for company 1."""
    company_devices = [
        (int(company[1:]), device)
        for company, devices in devices_by_company.items()
        for device in devices
    ]
    return {
        "devices": [(device,) for _, device in company_devices],
        "device_vehicle_map": [(device, 500 + device) for _, device in company_devices],
        "company_vehicles_new": [
            (500 + device, company, f"P{device}", "North", "Yard")
            for company, device in company_devices
        ],
        "active_companies": [
            (int(company[1:]), 1, 0) for company in devices_by_company
        ],
    }


def make_arrow_table(rows: list, schema) -> pyarrow.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pyarrow.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows: list, schema=schemas.LOG) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: list) -> str:
    """Write the input tables to ``folder``. Omitted tables are empty, except ``report_settings``, which has defaults."""
    folder.mkdir(exist_ok=True)
    tables.setdefault("report_settings", [("00:00:00.0000000", "23:59:59.9970000")])
    for name, schema in schemas.BY_TABLE.items():
        pyarrow.parquet.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def sql_relation(data_dir: str, query: str):
    connection = duckdb.connect()
    for name in schemas.BY_TABLE:
        if (path := Path(data_dir, f"{name}.parquet")).exists():
            connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
    return connection.sql(query)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return non_float_key, [
            f"{value:.6f}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> int:
    """Assert that column names, types and rows match a DuckDB query, and return the row count."""
    expected = sql_relation(data_dir, query)
    spark_types = [
        _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type).lower())
        for duckdb_type in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, spark_types))
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    rows = collect_sorted(result_df)
    assert_same_rows(rows, expected.fetchall())
    return len(rows)
