"""Tests for physical plan properties that are critical on large, skewed data but invisible at small scale."""

import re
from contextlib import ExitStack
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from fleetlens.analytics.daily_status import offline_rule_gap
from fleetlens.analytics.visibility import worst_vehicles
from fleetlens.catalog import REPORTS
from fleetlens.operators import joins
from fleetlens.operators.events import DayRange, ValidTimeRange
from fleetlens.operators.joins import (
    prefilter_by_ids,
    left_join_sparse,
    join_lookup,
    split_by_id_filter,
    join_on_foreign_key,
    find_duplicate_ids,
)
from fleetlens.operators.offline import device_days
from fleetlens.operators.outages import find_outages
from fleetlens.operators.report import build_safety_report, build_visibility_report
from fleetlens.operators.sequences import with_nearest_event, with_next_event
from fleetlens.plans.log_upkeep import (
    archive_before,
    event_log_merge,
    merge_events,
    without_copies,
)
from fleetlens.plans.maintenance import run_maintenance
from fleetlens.session import SharedSettings, session_settings
from fleetlens.sources import schemas
from fleetlens.sources.inputs import Inputs
from fleetlens.sources.warehouse import Warehouse
from tests.helpers import (
    BACK,
    LOST,
    parse_ts,
    make_event,
    make_df,
    collect_sorted,
    make_simple_fleet,
    write_tables,
)


def get_physical_plan(df: DataFrame) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def make_log_with_eight_partitions(spark, day_expr: str) -> DataFrame:
    """Build 4000 events with day offsets from ``day_expr``. ``deviceid`` equals each row's partition index."""
    events = spark.range(0, 4000, 1, 8).select(
        "id",
        F.lit(LOST).alias("type"),
        F.expr(f"TIMESTAMP_NTZ '2026-01-01' + ({day_expr}) * INTERVAL 1 DAY").alias(
            "servertime"
        ),
        F.expr("id DIV 500").alias("deviceid"),
    )
    return events.unionByName(make_df(spark, []), allowMissingColumns=True)


@pytest.fixture
def nothing_is_small(spark):
    """Disable auto-broadcast and lower the AQE thresholds so a few megabytes behave like a large table."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of every subsequent Parquet write, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans[path] = get_physical_plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(spark, nothing_is_small):
    df = spark.range(0, 300_000, 1, 16).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    max_ids = df.groupBy("key").agg(F.max("id").alias("greatest"))
    both_sides_filter = F.col("id") <= F.col("greatest")
    assert largest_task_share(df.join(max_ids, "key").filter(both_sides_filter)) > 1 / 3
    assert (
        largest_task_share(join_lookup(df, max_ids, ["key"]).filter(both_sides_filter))
        < 0.05
    )


def test_null_foreign_keys_do_not_cause_skew(spark, nothing_is_small):
    events = spark.range(100_000).withColumn(
        "positionid", F.when(F.col("id") % 2 == 0, F.col("id") + 1)
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = join_on_foreign_key(
            events, "positionid", spark.range(100_000).withColumn("found", F.lit(True))
        )
        assert joined.filter("found").count() == 50_000
        assert largest_task_share(joined) < 0.05


def test_single_device_events_are_distributed_across_tasks(spark, nothing_is_small):
    log = spark.range(200_000).select(
        F.lit(1).alias("deviceid"),
        F.expr("TIMESTAMP_NTZ '2026-01-01' + id * INTERVAL 1 SECOND").alias(
            "servertime"
        ),
        "id",
        F.when(F.col("id") % 2 == 0, LOST).otherwise(BACK).alias("type"),
    )
    nearest = with_nearest_event(
        log, "servertime", log.drop("type"), "nearest", timedelta(minutes=15)
    )
    assert largest_task_share(find_outages(log)) < 0.1
    assert (
        largest_task_share(
            with_next_event(log, ["deviceid"]).filter("next.id = id + 1")
        )
        < 0.1
    )
    assert largest_task_share(nearest.filter("nearest.id = id")) < 0.1


def test_prefiltered_id_count_does_not_grow_with_history(spark, nothing_is_small):
    def make_hashed_ids(start: int, stop: int) -> DataFrame:
        return spark.range(start, stop).select(F.xxhash64("id").alias("id"))

    batch = make_hashed_ids(-1000, 1000)
    for history_size in (10_000, 3_000_000):
        candidates = prefilter_by_ids(batch, make_hashed_ids(0, history_size))
        assert candidates.intersect(batch).count() == 1000 <= candidates.count() < 1050
        assert "Exchange hashpartitioning(id" not in get_physical_plan(candidates)


def test_deduplication_does_not_shuffle_unique_events(spark, nothing_is_small):
    log = make_log_with_eight_partitions(spark, "id DIV 500")
    duplicates = log.filter("id < 40")
    id_collision = log.filter("id = 40").withColumn("type", F.lit(BACK))
    deduped = without_copies(log.union(duplicates).union(id_collision))
    assert collect_sorted(deduped) == collect_sorted(log.union(id_collision))
    assert (
        sum(
            row.deviceid != index
            for index, partition in enumerate(deduped.rdd.glom().collect())
            for row in partition
        )
        <= 42
    )


def test_sparse_join_does_not_shuffle_unmatched_rows(spark, nothing_is_small):
    log = make_log_with_eight_partitions(spark, "0")
    lookup = spark.range(-5, 40).withColumn("note", F.col("id") * 2)
    joined = left_join_sparse(log, lookup)
    assert collect_sorted(joined) == collect_sorted(log.join(lookup, "id", "left"))
    assert joined.rdd.glom().map(len).collect()[-8:] == [460] + [500] * 7


def test_bitmaps_distinguish_null_and_boundary_ids(spark):
    ids = [None, -(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 2**32, 2**62, 2**63 - 1]
    df = spark.createDataFrame([(row_id,) for row_id in ids], "id long")
    for selected_ids in (ids[::2], ids[1::2]):
        lookup = spark.createDataFrame(
            list(zip(selected_ids, "abababa", strict=True)), "id long, note string"
        )
        batch = lookup.select("id")
        matched, unmatched = split_by_id_filter(batch, df)
        assert (
            collect_sorted(matched)
            == collect_sorted(find_duplicate_ids(df.union(batch)))
            == collect_sorted(batch)
        )
        assert collect_sorted(matched.union(unmatched)) == collect_sorted(df)
        assert collect_sorted(
            left_join_sparse(df, lookup, as_labels=True)
        ) == collect_sorted(df.join(lookup, "id", "left"))


def write_merge_inputs(folder) -> tuple[str, list[tuple]]:
    """Write 100 logged and 100 new events. Return the input path and expected merged ``(id, address, action)`` rows."""
    events = [
        make_event(1, "2026-02-01", LOST, positionid=i % 2 or None) for i in range(200)
    ]
    tables = {
        "lost_visibility_log": events[:100] + events[:10],
        "tc_events": events[50:],
    }
    outcomes = [(None, "kept")] * 50 + [(None, "kept"), ("Quay", "updated")] * 25
    outcomes += [(None, "inserted"), ("Quay", "inserted")] * 50
    expected = [
        (row["id"], *outcome) for row, outcome in zip(events, outcomes, strict=True)
    ]
    return (
        write_tables(folder, **tables, tc_positions=[(1, 6.5, 3.3, "Quay")]),
        expected,
    )


def test_merge_writes_new_events_once_and_labels_them_without_shuffle(
    spark, tmp_path, written_plans
):
    input_dir, expected = write_merge_inputs(tmp_path / "inputs")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merged = event_log_merge(spark, input_dir, str(tmp_path / "warehouse"))
        assert "Exchange hashpartitioning(id" not in get_physical_plan(merged)
    assert collect_sorted(merged, "id", "address", "action") == expected
    intermediates = [
        spark.read.parquet(path) for path in written_plans if "/step-" in path
    ]
    assert all(
        df.filter(F.col("id") >= expected[100][0]).isEmpty()
        for df in intermediates
        if "address" in df.columns
    )


def test_merge_joins_only_events_with_position_id(spark, tmp_path, written_plans):
    input_dir, expected = write_merge_inputs(tmp_path / "inputs")
    inputs = Inputs(spark, input_dir)
    log = Warehouse(spark, str(tmp_path / "warehouse")).log
    merge_events(log, inputs.events, inputs.positions)
    [plan] = [
        plan for path, plan in written_plans.items() if "/lost_visibility_log/" in path
    ]
    scans = [
        line
        for line in plan.splitlines()
        if "tc_events" in line and "attributes" in line
    ]
    assert [re.findall(r"Is(?:Not)?Null(?=\(positionid)", scan) for scan in scans] == [
        ["IsNotNull"],
        ["IsNull"],
    ]
    assert plan.count("LeftOuter") == 1
    assert collect_sorted(log.read(), "id", "address") == [
        row[:2] for row in expected[50:]
    ]


def test_merge_is_exact_when_ids_exceed_bitmap_capacity(spark, tmp_path, monkeypatch):
    input_dir, expected = write_merge_inputs(tmp_path / "inputs")
    monkeypatch.setattr(joins, "_FILTER_WORDS", 1)
    monkeypatch.setattr(joins, "_fits_a_bitmap", lambda *columns: F.lit(False))
    assert (
        collect_sorted(event_log_merge(spark, input_dir), "id", "address", "action")
        == expected
    )


def test_unshuffled_write_preserves_row_order(spark, tmp_path):
    events = make_log_with_eight_partitions(spark, "id % 2").withColumn(
        "type", F.when(F.col("id") % 3 == 0, LOST).otherwise(BACK)
    )
    log = Warehouse(spark, str(tmp_path)).start_from(log=events.coalesce(1)).log
    for first_id, day in enumerate(log.days()):
        assert [row.id for row in log.read([day]).collect()] == list(
            range(first_id, 4000, 2)
        )
        assert [name.endswith(".zstd.parquet") for name in log.files_of(day)] == [True]


def test_shared_settings_are_restored_only_after_last_context_exits(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    shared_settings = SharedSettings({key: "5"})
    with ExitStack() as first_context:
        first_context.enter_context(shared_settings.held_in(spark))
        with shared_settings.held_in(spark):
            first_context.close()
            assert spark.conf.get(key) == "5"
    assert spark.conf.get(key) == "0"


@pytest.mark.parametrize(("day", "files"), [("id DIV 1000", 2), ("id % 4", 1)])
def test_initial_load_repartitions_by_day_only_if_not_clustered(
    spark, tmp_path, day, files
):
    log = (
        Warehouse(spark, str(tmp_path))
        .start_from(log=make_log_with_eight_partitions(spark, day))
        .log
    )
    assert [len(log.files_of(partition_date)) for partition_date in log.days()] == [
        files
    ] * 4
    assert log.read().count() == 4000


def test_archiving_does_not_shuffle_events(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for parity in (0, 1):
        warehouse.log.append(
            make_log_with_eight_partitions(spark, "0").filter(F.col("id") % 2 == parity)
        )
    archive_before(warehouse, parse_ts("2026-01-02"))
    parities_per_file = (
        warehouse.log_archive.read()
        .groupBy(F.input_file_name())
        .agg(F.count_distinct(F.col("id") % 2))
    )
    assert [count for _, count in parities_per_file.collect()] == [1, 1]
    assert (warehouse.log.read().count(), warehouse.log_archive.read().count()) == (
        8,
        3992,
    )


def test_joining_by_date_range_preserves_results_and_bounds_plan_size(spark, tmp_path):
    days = DayRange(date(2024, 1, 1), date(2026, 1, 1)).dates()
    history = [(1, day, 1, "North", 60, 0) for day in days]
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path, **make_simple_fleet(c1=[1]), visibility_loss_history=history
        ),
    )
    analysis = inputs.history.withColumn(
        "report_date", F.nullif("report_date", F.lit(days[0]))
    )
    report = build_visibility_report(
        analysis, inputs.fleet, written_days=days[50:-50:2]
    )
    assert get_physical_plan(report).count("visibility_loss_history") == 16
    assert collect_sorted(report) == collect_sorted(
        build_visibility_report(analysis, inputs.fleet)
    )


def test_unclustered_report_is_repartitioned_by_week_into_one_file_per_day(
    spark, tmp_path, nothing_is_small
):
    days = DayRange(date(2026, 1, 1), date(2026, 1, 7)).dates()
    records = [{"cnt": count, "report_date": day} for count in range(5) for day in days]
    df = make_df(spark, records, schemas.VISIBILITY_REPORT)
    report = Warehouse(spark, str(tmp_path)).visibility_report
    assert collect_sorted(report.append(df)) == collect_sorted(df)
    files = [name for day in days for name in report.files_of(day)]
    # A file is named after the task that wrote it.
    assert (len(files), len(set(files))) == (7, 1)


def test_counts_distinct_ids_per_group(spark):
    ids = [None, -(2**63), -64, -1, 0, 31, 32, 63, 64, 2**63 - 1]
    df = spark.createDataFrame(
        [("a", row_id) for row_id in ids * 2] + [(None, 63)], "kind string, id long"
    )
    assert collect_sorted(joins.count_distinct_ids(df, "kind")) == [
        (None, 1),
        ("a", 10),
    ]


def test_maintenance_counts_events_without_shuffling_them(spark, tmp_path):
    inputs = Inputs(spark, write_merge_inputs(tmp_path / "inputs")[0])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).start_from(log=inputs.log)
    summary = run_maintenance(
        inputs,
        warehouse,
        parse_ts("2026-01-01"),
        ValidTimeRange(parse_ts("2026-01-01")),
    )
    assert "Exchange hashpartitioning(id" not in get_physical_plan(summary)
    assert collect_sorted(summary, "log_rows", "inserted", "updated") == [
        (200, 100, 25)
    ]


def test_device_days_keeps_only_requested_status_fields(spark):
    log = make_log_with_eight_partitions(spark, "0")
    day = date(2026, 1, 2)
    daily_status = device_days(
        log, log.select("deviceid").distinct(), DayRange(day, day), ["type"]
    )
    assert [row.prior.asDict() for row in daily_status.collect()] == [
        {"type": LOST}
    ] * 8


def test_skewed_day_partition_is_written_by_multiple_tasks(
    spark, awkward_dir, nothing_is_small, tmp_path
):
    log = (
        Inputs(spark, awkward_dir)
        .log.repartition(8)
        .withColumn("servertime", F.expr("TIMESTAMP_NTZ '2026-01-01'"))
    )
    table = Warehouse(spark, str(tmp_path)).log
    table.append(log)
    assert len(table.files_of(table.newest_day())) > 1


def test_offline_rule_gap_scans_log_once_with_pushdown_and_column_pruning(
    spark, awkward_dir
):
    plan = get_physical_plan(offline_rule_gap(spark, awkward_dir))
    [scan] = [line for line in plan.splitlines() if "lost_visibility_log" in line]
    assert "In(type, [deviceOnline,deviceUnknown])" in scan
    assert (
        "ReadSchema: struct<id:bigint,type:string,servertime:timestamp_ntz,deviceid:bigint>"
        in scan
    )


def test_safety_report_prunes_already_loaded_partitions(spark, awkward_dir, tmp_path):
    log = (
        Warehouse(spark, str(tmp_path))
        .start_from(log=Inputs(spark, awkward_dir).log)
        .log
    )
    plan = get_physical_plan(build_safety_report(log.read(), after=log.days()[-2]))
    assert re.search(r"PartitionFilters: \[[^]]*event_date#\d+ > 2026-02-06", plan)


def test_worst_vehicles_applies_group_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_physical_plan(worst_vehicles(spark, awkward_dir)),
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cartesian_joins_and_row_wise_python_udfs(
    spark, awkward_dir, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_physical_plan(REPORTS[name](spark, awkward_dir)))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", "".join(plans)
    )
