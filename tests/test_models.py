"""Evaluate models on held-out days and check for leakage of future data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlens.crosscheck import load_sql
from fleetlens.functions.clock import timestamp_ntz_literal
from fleetlens.models.driving_styles import driving_style_segments
from fleetlens.models.forecast import company_visibility_forecast
from fleetlens.models.full_loss import full_loss_prediction
from fleetlens.models.long_outage import long_outage_prediction
from fleetlens.operators.events import HARSH_ALARMS
from fleetlens.sources.inputs import Inputs
from tests.helpers import (
    BACK,
    LOST,
    make_alarm,
    assert_same_rows,
    parse_ts,
    make_event,
    collect_sorted,
    sql_relation,
    write_tables,
)

FIRST_DAY = date(2025, 12, 28)
SHARE_COLUMNS = ["acceleration_share", "braking_share", "cornering_share"]


def sql_to_pandas(data_dir: str, query: str) -> pd.DataFrame:
    relation = sql_relation(data_dir, query)
    return pd.DataFrame(relation.fetchall(), columns=relation.columns)


def load_full_loss_cases(data_dir: str) -> pd.DataFrame:
    return sql_to_pandas(
        data_dir,
        f"""
        SELECT company_id, deviceid, report_date, (seconds = 86400)::INT AS full_loss
        FROM ({load_sql("clean_device_days")})
        QUALIFY lag(report_date) OVER (PARTITION BY company_id, deviceid ORDER BY report_date) = report_date - 1
        """,
    )


def override_input_table(spark, data_dir: str, table_name: str, transform) -> Inputs:
    return Inputs(
        spark,
        data_dir,
        newer={table_name: transform(Inputs(spark, data_dir).table(table_name))}.get,
    )


def override_offline_seconds_from(
    spark, data_dir: str, day: date, seconds: int
) -> Inputs:
    overrides = {
        "offline_duration": F.when(F.col("report_date") >= day, seconds).otherwise(
            F.col("offline_duration")
        )
    }
    return override_input_table(
        spark,
        data_dir,
        "visibility_loss_history",
        lambda history_df: history_df.withColumns(overrides),
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_full_loss_prediction_beats_base_rate(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cases_pdf = load_full_loss_cases(data_dir)
    predictions_pdf = full_loss_prediction(spark, data_dir).toPandas()
    base_rate = cases_pdf[cases_pdf.report_date < FIRST_DAY].full_loss.mean()
    brier_score, baseline_brier_score = (
        ((probability - predictions_pdf.full_loss) ** 2).mean()
        for probability in (predictions_pdf.probability, base_rate)
    )
    assert brier_score <= 0.7 * baseline_brier_score


def test_full_loss_prediction_covers_holdout_without_target_leakage(spark, awkward_dir):
    cases_pdf = load_full_loss_cases(awkward_dir)
    predictions_df = full_loss_prediction(spark, awkward_dir)
    holdout_rows = list(
        cases_pdf[cases_pdf.report_date >= FIRST_DAY].itertuples(index=False)
    )
    assert_same_rows(collect_sorted(predictions_df.drop("probability")), holdout_rows)
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted(predictions_df, "probability")
    )

    day = date(2026, 1, 2)
    modified_inputs = override_offline_seconds_from(spark, awkward_dir, day, 86400)
    before, after = (
        collect_sorted(result_df.where(F.col("report_date") <= day).drop("full_loss"))
        for result_df in (predictions_df, full_loss_prediction(spark, modified_inputs))
    )
    assert_same_rows(after, before)


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_long_outage_prediction_meets_minimum_auc(spark, request, tables):
    labelled_pdf = (
        long_outage_prediction(spark, request.getfixturevalue(tables))
        .dropna(subset="is_long")
        .toPandas()
    )
    is_long = labelled_pdf.is_long == 1
    ranks = labelled_pdf.probability.rank()
    roc_auc = (ranks[is_long].mean() - (is_long.sum() + 1) / 2) / (~is_long).sum()
    assert roc_auc >= 0.6


def test_long_outage_prediction_covers_holdout_without_future_leakage(
    spark, awkward_dir
):
    predictions_df = long_outage_prediction(spark, awkward_dir)
    labels_sql = f"""
        SELECT start_id, deviceid, started_at, CASE WHEN seconds >= 3600 THEN 1 WHEN ended_at IS NOT NULL THEN 0 END
        FROM ({load_sql("outage_spans")}) WHERE started_at >= TIMESTAMP '2026-02-01'
    """
    assert_same_rows(
        collect_sorted(predictions_df.drop("probability")),
        sql_relation(awkward_dir, labels_sql).fetchall(),
    )
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted(predictions_df, "probability")
    )

    cutoff = timestamp_ntz_literal(parse_ts("2026-02-02 00:10"))
    truncated_inputs = override_input_table(
        spark,
        awkward_dir,
        "lost_visibility_log",
        lambda log_df: log_df.where(F.col("servertime") <= cutoff),
    )
    assert_same_rows(
        collect_sorted(
            long_outage_prediction(spark, truncated_inputs), "start_id", "probability"
        ),
        collect_sorted(
            predictions_df.where(F.col("started_at") <= cutoff),
            "start_id",
            "probability",
        ),
    )


@pytest.mark.parametrize("first_day", [date(2025, 12, 14), FIRST_DAY])
@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_forecast_beats_company_mean_baseline(spark, request, tables, first_day):
    data_dir = request.getfixturevalue(tables)
    company_means_sql = f"""
        SELECT company_id, avg(visibility) AS mean FROM (
            SELECT company_id, report_date, 100 * (1 - avg(seconds) / 86400) AS visibility
            FROM ({load_sql("clean_device_days")}) WHERE report_date < DATE '{first_day}' GROUP BY ALL
        ) GROUP BY ALL
    """
    forecast_pdf = (
        company_visibility_forecast(spark, data_dir, first_day)
        .toPandas()
        .merge(sql_to_pandas(data_dir, company_means_sql))
    )
    mae, baseline_mae = (
        np.average(
            abs(prediction - forecast_pdf.actual_visibility),
            weights=forecast_pdf.device_days,
        )
        for prediction in (forecast_pdf.forecast_visibility, forecast_pdf["mean"])
    )
    assert mae < baseline_mae


def test_forecast_has_no_target_leakage(spark, awkward_dir):
    before, after = (
        collect_sorted(
            company_visibility_forecast(spark, source).drop("actual_visibility")
        )
        for source in (
            awkward_dir,
            override_offline_seconds_from(spark, awkward_dir, FIRST_DAY, 0),
        )
    )
    assert_same_rows(after, before)
    assert all(0 <= row[-1] <= 100 for row in before)


@pytest.fixture(scope="module")
def plain_patterns(tmp_path_factory) -> str:
    """Write inputs with device 1 always offline, device 2 offline half of each Sunday, and four driving styles for devices 10-17."""
    days = [FIRST_DAY + timedelta(offset) for offset in range(-35, 14) if offset != -9]
    history = [(1, day, 1, None, 172800, 0) for day in days]
    history += [(1, day, 2, "", 43200 * (day.isoweekday() == 7), 0) for day in days]
    log = [
        make_event(
            device, f"{date(2026, 1, 22) + timedelta(offset)} {time}", event_type
        )
        for offset in range(15)
        for device, reconnect_time in ((1, "12:00"), (2, "10:05"), (None, "12:00"))
        for time, event_type in (("10:00", LOST), (reconnect_time, BACK))
    ]
    styles = [[alarm_type] * 12 for alarm_type in HARSH_ALARMS] + [
        list(HARSH_ALARMS) * 4
    ]
    log += [
        make_alarm(10 + 2 * style + variant, "2026-02-01", alarm_type)
        for style, alarm_types in enumerate(styles)
        for variant in (0, 1)
        for alarm_type in [*alarm_types, HARSH_ALARMS[variant]]
    ]
    data_dir = tmp_path_factory.mktemp("patterns")
    return write_tables(
        data_dir, visibility_loss_history=history * 2, lost_visibility_log=log * 2
    )


def test_classifiers_learn_simple_patterns(spark, plain_patterns):
    for model, label_col in (
        (full_loss_prediction, "full_loss"),
        (long_outage_prediction, "is_long"),
    ):
        predictions = collect_sorted(
            model(spark, plain_patterns), label_col, "probability"
        )
        assert {label for label, _ in predictions} == {0, 1}
        assert all(abs(label - probability) < 0.1 for label, probability in predictions)


def test_forecast_learns_weekly_seasonality(spark, plain_patterns):
    forecasts = company_visibility_forecast(spark, plain_patterns).collect()
    assert (
        sorted((row.device_days, row.actual_visibility) for row in forecasts)
        == [(2, 25)] * 2 + [(2, 50)] * 12
    )
    assert all(
        abs(row.forecast_visibility - row.actual_visibility) < 1 for row in forecasts
    )


def test_segmentation_separates_distinct_driving_styles(spark, plain_patterns):
    segments = [
        segment
        for _, segment in collect_sorted(
            driving_style_segments(spark, plain_patterns), "deviceid", "segment"
        )
    ]
    assert segments[::2] == segments[1::2]
    assert sorted(segments[::2]) == [0, 1, 2, 3]


def test_segmentation_separates_styles_differing_by_under_one_percent(spark, tmp_path):
    alarm_counts = [(100, 100, 100), (101, 100, 99), (100, 101, 99), (101, 101, 98)]
    log = [
        make_alarm(device, "2026-02-01", alarm_type)
        for device in range(52)
        for alarm_type, count in zip(
            ("hardAcceleration", "hardBraking", "hardCornering"),
            alarm_counts[device % 4],
        )
        for _ in range(count)
    ]
    segments_pdf = driving_style_segments(
        spark, write_tables(tmp_path, lost_visibility_log=log)
    ).toPandas()
    assert segments_pdf.segment.value_counts().tolist() == [13] * 4
    assert segments_pdf.distance.max() < 1e-12


def test_models_handle_minimal_training_data(spark, tmp_path):
    history = [(1, date(2025, 12, day), 1, None, 0, 0) for day in (26, 27, 28)] + [
        (2, FIRST_DAY, 2, None, 86400, 0)
    ]
    log = [make_event(device, "2026-01-30 10:00", LOST) for device in (1, 2)] + [
        make_event(2, "2026-01-30 10:01", BACK)
    ]
    log += [make_event(3, "2026-02-01 23:30", LOST)] + [
        make_alarm(device, "2026-02-01", "hardBraking") for device in [1, 2] * 10
    ]
    data_dir = write_tables(
        tmp_path, visibility_loss_history=history, lost_visibility_log=log
    )
    assert collect_sorted(
        full_loss_prediction(spark, data_dir), "full_loss", "probability"
    ) == [(0, pytest.approx(1 / 3))]
    assert collect_sorted(
        long_outage_prediction(spark, data_dir), "is_long", "probability"
    ) == [(None, pytest.approx(0.5))]
    forecasts = collect_sorted(
        company_visibility_forecast(spark, data_dir),
        "company_id",
        "forecast_visibility",
    )
    assert_same_rows(forecasts, [(1, 100.0), (2, 100.0)])
    assert collect_sorted(
        driving_style_segments(spark, data_dir), "segment", "distance"
    ) == [(0, 0), (0, 0)]


@pytest.mark.parametrize(
    "model",
    [
        full_loss_prediction,
        long_outage_prediction,
        company_visibility_forecast,
        driving_style_segments,
    ],
)
def test_models_return_no_rows_for_empty_tables(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []
