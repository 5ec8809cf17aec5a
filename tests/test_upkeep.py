"""Tests for backfills, late-arriving events and log maintenance (merge, compaction and retention)."""

from datetime import date

import pytest

from fleetlens.crosscheck import load_sql
from fleetlens.operators.events import DayRange
from fleetlens.operators.offline import compute_offline_days
from fleetlens.plans import log_upkeep
from fleetlens.plans.backfill import apply_corrections, backfill, ingest_late_events
from fleetlens.sources import schemas
from fleetlens.sources.inputs import Inputs
from fleetlens.sources.warehouse import Warehouse
from tests.helpers import (
    LOST,
    SimulatedCrash,
    assert_matches_sql,
    parse_ts,
    make_event,
    make_df,
    collect_sorted,
)


@pytest.fixture
def inputs(spark, awkward_dir) -> Inputs:
    return Inputs(spark, awkward_dir)


@pytest.fixture
def warehouse(spark, inputs, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse")).start_from(log=inputs.log)


def test_repeated_backfill_overwrites_only_its_partitions(inputs, warehouse):
    warehouse.start_from(analysis=inputs.history)
    backfilled_count = backfill(inputs, warehouse.analysis).count()
    backfill(inputs, warehouse.analysis, DayRange(date(2026, 1, 24), date(2026, 1, 26)))
    assert (
        warehouse.analysis.read().count() == inputs.history.count() + backfilled_count
    )


@pytest.mark.parametrize("archived_before", [None, "2026-02-02"])
def test_late_event_ingestion_matches_full_rebuild(
    spark, inputs, warehouse, tmp_path, archived_before
):
    backfill(inputs, warehouse.analysis)
    if archived_before:
        log_upkeep.retain(warehouse.log.read(), parse_ts(archived_before), warehouse)
    corrections = ingest_late_events(inputs, warehouse)
    rebuilt = collect_sorted(
        backfill(
            warehouse.over(inputs), Warehouse(spark, str(tmp_path / "rebuilt")).analysis
        )
    )
    assert (
        assert_matches_sql(corrections, inputs.path, load_sql("late_event_restatement"))
        > 0
    )
    assert collect_sorted(warehouse.analysis.read()) == rebuilt

    apply_corrections(warehouse.analysis, corrections)
    assert ingest_late_events(inputs, warehouse).count() == 0
    assert collect_sorted(warehouse.analysis.read()) == rebuilt


def test_merge_moves_events_between_partitions_without_rewriting_others(
    spark, tmp_path
):
    unchanged, moved, enriched = (
        make_event(1, f"2026-02-0{day} 10:00", LOST, attributes="") for day in (1, 2, 3)
    )
    new = make_event(2, "2026-02-03 11:00", LOST)
    null_time = make_event(2, "2026-02-03", LOST, eventtime=None)
    log = Warehouse(spark, str(tmp_path)).log
    log.append(make_df(spark, [unchanged, moved, moved, enriched | {"positionid": 1}]))
    files_before = log.files_of(date(2026, 2, 1))
    source_events = [
        unchanged,
        moved | {"eventtime": parse_ts("2026-02-04")},
        enriched | {"positionid": 1},
        new,
        null_time,
    ]
    source_dfs = make_df(spark, source_events, schemas.SOURCE_EVENTS), make_df(
        spark, [(1, 6.5, 3.3, "Quay")], schemas.POSITIONS
    )

    actions = collect_sorted(log_upkeep.merge_events(log, *source_dfs))
    assert actions == [
        (moved["id"], "updated"),
        (enriched["id"], "updated"),
        (new["id"], "inserted"),
    ]
    assert [
        (day.day, address)
        for _, day, address in collect_sorted(log.read(), "id", "event_date", "address")
    ] == [
        (1, None),
        (4, None),
        (3, "Quay"),
        (3, None),
    ]
    assert log.files_of(date(2026, 2, 1)) == files_before
    assert log_upkeep.merge_events(log, *source_dfs).count() == 0


def test_late_event_is_merged_without_rewriting_its_partition(spark, tmp_path):
    existing = make_event(1, "2026-02-01 10:00", LOST)
    late = make_event(2, "2026-02-01 09:00", LOST)
    log = Warehouse(spark, str(tmp_path)).start_from(log=make_df(spark, [existing])).log
    files_before = set(log.files_of(date(2026, 2, 1)))
    log_upkeep.merge_events(
        log,
        make_df(spark, [late], schemas.SOURCE_EVENTS),
        make_df(spark, [], schemas.POSITIONS),
    )
    assert collect_sorted(log.read(), "id") == [(existing["id"],), (late["id"],)]
    assert files_before < set(log.files_of(date(2026, 2, 1)))


def test_merge_can_be_rerun_after_crash_between_updates_and_inserts(
    spark, tmp_path, monkeypatch
):
    existing = make_event(1, "2026-02-01 10:00", LOST)
    new = make_event(2, "2026-02-02 09:00", LOST)
    log = Warehouse(spark, str(tmp_path)).start_from(log=make_df(spark, [existing])).log
    source_events = [existing | {"eventtime": parse_ts("2026-02-02")}, new]
    source_dfs = make_df(spark, source_events, schemas.SOURCE_EVENTS), make_df(
        spark, [], schemas.POSITIONS
    )

    def crash_on_append(rows):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(log, "append", crash_on_append)
        log_upkeep.merge_events(log, *source_dfs)
    assert collect_sorted(log.read(), "id", "servertime") == [
        (existing["id"], parse_ts("2026-02-02"))
    ]
    assert collect_sorted(log_upkeep.merge_events(log, *source_dfs)) == [
        (new["id"], "inserted")
    ]
    assert collect_sorted(log.read(), "id") == [(existing["id"],), (new["id"],)]


def test_in_place_compaction_deduplicates_and_is_idempotent(inputs, warehouse):
    first_run, second_run = (
        log_upkeep.compact(warehouse.log.read(), warehouse.log).collect()
        for _ in range(2)
    )
    assert (
        sum(day.copies_removed for day in first_run)
        == inputs.log.count() - warehouse.log.read().count()
        > 0
    )
    assert [day.copies_removed for day in second_run] == [0] * len(first_run)
    assert inputs.log.subtract(warehouse.log.read().drop("event_date")).isEmpty()


def test_compaction_aborts_without_overwriting_on_data_loss(
    inputs, warehouse, monkeypatch
):
    monkeypatch.setattr(
        log_upkeep, "without_copies", lambda log: log.filter("deviceid IS NOT NULL")
    )
    with pytest.raises(log_upkeep.DataLossError):
        log_upkeep.compact(warehouse.log.read(), warehouse.log)
    assert warehouse.log.read().count() == inputs.log.count()


def test_retention_keeps_each_event_once_and_preserves_results_after_cutoff(
    inputs, warehouse
):
    for cutoff in ("2026-01-24 12:00", "2026-02-02", "2026-02-02"):
        log_upkeep.retain(warehouse.log.read(), parse_ts(cutoff), warehouse)
    live = warehouse.log.read()
    archive = warehouse.log_archive.read()
    assert collect_sorted(live.union(archive), "id") == collect_sorted(
        inputs.log.select("id").distinct()
    )
    assert (
        live.filter("event_date < '2026-02-02'")
        .groupBy("deviceid")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    devices = inputs.fleet.members("deviceid")
    retained_days = DayRange(date(2026, 2, 2), date(2026, 2, 7))
    assert collect_sorted(
        compute_offline_days(live, devices, retained_days)
    ) == collect_sorted(compute_offline_days(inputs.log, devices, retained_days))
