import json
import math
import random
from datetime import date, timedelta

import pyarrow
import pytest
from pyspark.sql import functions as F

from fleetlens.functions.attributes import (
    extract_alarm_type,
    is_json_object,
    infer_json_field_types,
)
from fleetlens.functions.calendar import calendar_columns, week_start
from fleetlens.functions.clock import (
    to_clock_seconds,
    to_day,
    interval_literal,
    day_start,
    from_clock_seconds,
    timestamp_ntz_literal,
)
from fleetlens.functions.geo import distance_km, grid_cell, is_valid_location
from fleetlens.functions.visibility import truncated_percent_of_day
from tests.helpers import parse_ts

# Synthetic attribute payloads, most of them deliberately malformed or irregular.
ATTRIBUTE_TEXTS = [
    '{"alarm":"sos"}',
    '{"alarm":"\\u0073os"}',
    '{"\\u0061larm" :\r\n "sos", "n": -1.5e3, "t": "12", "q": "a\\"b\\\\", "o": {"k": [1, {}], "k": null}}',
    '{"alarm":"other","alarm":"sos","":false}',
    '{"alarm":null,"alarm":"sos"}',
    '{"alarm":"sos","alarm":1,"big":1e999}',
    '{"alarm":["sos"]}',
    '{"alarm":"sos "}',
    '{"Alarm":"sos"}',
    '{"io":{"alarm":"sos"}}',
    '{"alarm":"sos","x":NaN}',
    '{"alarm":"sos","x":"\t"}',
    '{"alarm":"sos",}',
    '{"alarm":"sos"}]',
    '{"alarm":"sos"},{"alarm":"sos"}',
    '{"alarm":"sos"} x',
    '{"alarm":"powerCut"},null] junk',
    '{"alarm":"powerCut"},{"seal":""}] junk',
    '{"alarm":"powerCut"},{"seal":[0',
    "{'alarm':'sos'}",
    '[{"alarm":"sos"}]',
    '{"alarm":"sos","long":"' + "x\\n" * 1300 + '"}',
    "{}",
    "null",
    "",
]
JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    tuple: "object",
    type(None): "null",
}


def parse_json_keep_first(text: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(
            text, object_pairs_hook=tuple, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return dict(reversed(value)) if isinstance(value, tuple) else None


def corrupt_text(rng: random.Random, text: str) -> str:
    position = rng.randrange(len(text) + 1)
    return (
        text[:position]
        + rng.choice(["", *'{}[]",:\\ 0e-'])
        + text[position + rng.randrange(3) :]
    )


def test_attribute_parsing_matches_strict_json(spark):
    rng = random.Random(1)
    texts = ATTRIBUTE_TEXTS + [
        corrupt_text(rng, rng.choice(ATTRIBUTE_TEXTS)) for _ in range(3000)
    ]
    parsed_df = spark.createDataFrame(pyarrow.table({"text": texts})).select(
        "text",
        is_json_object("text"),
        extract_alarm_type("text", ["sos", "powerCut"]),
        infer_json_field_types("text"),
    )
    for text, is_object, alarm_type, field_types in parsed_df.collect():
        fields = parse_json_keep_first(text)
        assert is_object == (fields is not None), text
        assert alarm_type == (
            "sos" if fields and fields.get("alarm") == "sos" else None
        ), text
        expected_types = (
            None
            if fields is None
            else {key: JSON_TYPE_NAMES[type(value)] for key, value in fields.items()}
        )
        assert (
            None if field_types is None else dict(field_types)
        ) == expected_types, text


def test_calendar_labels_over_thirty_years(spark):
    dates_df = spark.range(365 * 30).select(
        F.date_add(F.lit(date(2015, 1, 1)), F.col("id").cast("int")).alias("on")
    )
    week = None
    for row in (
        dates_df.withColumns({**calendar_columns("on"), "start": week_start("on")})
        .orderBy("on")
        .collect()
    ):
        is_sunday = row.on.isoweekday() == 7
        week = 1 if row.on.day == 1 else week + is_sunday
        assert (row.year, row.month, row.day, row.week_num) == (
            row.on.year,
            row.on.month,
            row.on.day,
            week,
        )
        assert (row.is_sunday, row.week_desc) == (
            "SUNDAYS" if is_sunday else "OTHER DAYS",
            f"{row.on:%b}- wk:{week}",
        )
        assert row.start == row.on - timedelta(row.on.isoweekday() % 7)


def test_percent_of_day_truncates_toward_zero(spark):
    for seconds, percent in (
        spark.range(-1000, 90_000)
        .select("id", truncated_percent_of_day("id"))
        .collect()
    ):
        assert percent == math.copysign(abs(seconds) * 100_000 // 86400, seconds) / 1000


@pytest.mark.parametrize(
    "text",
    ["2026-03-08 02:30:00.9", "2026-11-01 01:59:59.999999", "1969-12-31 23:59:58.5"],
)
def test_clock_functions_handle_dst_and_pre_epoch_timestamps(spark, text):
    timestamp = parse_ts(text)
    timestamp_col = timestamp_ntz_literal(parse_ts(text))
    earlier_col = timestamp_col + interval_literal(-timedelta(0, 1, 5))
    result_df = spark.range(1).select(
        from_clock_seconds(to_clock_seconds(timestamp_col)),
        day_start(to_day(timestamp_col)),
        earlier_col,
    )
    assert tuple(result_df.first()) == (
        timestamp.replace(microsecond=0),
        parse_ts(text[:10]),
        timestamp - timedelta(0, 1, 5),
    )


def test_location_validation_distance_and_grid_cell(spark):
    def make_point(latitude: float, longitude: float):
        return F.struct(
            F.lit(latitude).alias("latitude"), F.lit(longitude).alias("longitude")
        )

    points = [(0.0, 0.0), (0.0, 3.0), (90.0, -180.0), (90.1, 3.0), (math.nan, 3.0)]
    result_df = spark.range(1).select(
        F.array(*(is_valid_location(F.lit(lat), F.lit(lon)) for lat, lon in points)),
        distance_km(make_point(6.5, 3.3), make_point(6.5, 3.3)),
        distance_km(make_point(0.0, 179.5), make_point(0.0, -179.5)),
        distance_km(make_point(10.0, 0.0), make_point(-10.0, 180.0)),
        grid_cell(F.lit(-0.001), 128),
    )
    half_circumference_km = math.pi * 6371
    assert tuple(result_df.first()) == (
        [False, True, True, False, False],
        0,
        pytest.approx(half_circumference_km / 180),
        pytest.approx(half_circumference_km),
        -1,
    )
