"""Test that rows round-trip unchanged through databases, dumps and CSV exports."""

import csv
import json
import uuid
from dataclasses import replace
from datetime import date

import pytest
from fleetlens.plans.export import export_report
from fleetlens.plans.ingest import load_from_dumps
from fleetlens.plans.nightly import RetryPolicy, run_nightly
from fleetlens.sources import schemas
from fleetlens.sources.warehouse import Warehouse
from tests.helpers import parse_ts, collect_sorted

START = parse_ts("2026-02-08")
END = parse_ts("2026-02-08 00:00:08")


def test_dump_ingestion_loads_valid_rows_and_stores_raw_rejects(spark, tmp_path):
    valid_records = [
        '1,alarm ,2026-02-08 10:00:00.25,7,1,,"{""cut"":\r\n \\",',
        '2,x,2046-01-01 00:00:00,,2,,"",',
    ]
    # Deliberately malformed records.
    malformed_records = [
        '3,alarm,0000-00-00 00:00:00,7,,,"two\nlines",',
        "four,alarm,2026-02-08 10:00:00,7,,,,",
        "5,alarm,2026-02-08 10:00:00",
        "6,alarm,,7,,,,",
    ]
    truncated_position = '{"id": 2, "latitude": 6'
    events_path = tmp_path / "events.csv"
    positions_path = tmp_path / "positions.json"
    events_path.write_bytes(
        "\n".join(
            [
                ",".join(schemas.SOURCE_EVENTS.names),
                *valid_records,
                *malformed_records,
                "",
            ]
        ).encode()
    )
    position = json.dumps(
        {"id": 1, "latitude": 6.5, "longitude": 3, "address": ' "é"\n'}
    )
    positions_path.write_text(f"{position}\n{truncated_position}")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    assert collect_sorted(
        load_from_dumps(str(events_path), str(positions_path), warehouse)
    ) == [
        (
            1,
            "alarm ",
            parse_ts("2026-02-08 10:00:00.25"),
            7,
            1,
            None,
            '{"cut":\r\n \\',
            None,
            6.5,
            3.0,
            ' "é"\n',
        ),
        (2, "x", parse_ts("2046-01-01"), None, 2, None, "", None, None, None, None),
    ]
    assert (
        load_from_dumps(str(events_path), str(positions_path), warehouse).count() == 0
    )
    rejected_records = [
        text
        for (text,) in collect_sorted(warehouse.rejected_records.read(), "raw_record")
    ]
    assert rejected_records == sorted([*malformed_records, truncated_position])
