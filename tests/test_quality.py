from datetime import date

import pyarrow
import pyarrow.parquet
import pytest

from fleetlens.quality.analysis_table import compare_analyses
from fleetlens.quality.events import source_event_validation
from fleetlens.sources import schemas
from fleetlens.sources.inputs import Inputs
from tests.helpers import make_df, collect_sorted, write_tables


def test_each_event_is_either_accepted_or_quarantined_unchanged(
    spark, awkward_dir, tmp_path
):
    source_event_validation(spark, awkward_dir, warehouse_dir=str(tmp_path))
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/checked_events/outcome={outcome}")
        for outcome in ("accepted", "quarantined")
    )
    assert collect_sorted(
        accepted_df.union(quarantined_df).drop("verdict")
    ) == collect_sorted(Inputs(spark, awkward_dir).events)
    assert accepted_df.filter("verdict != 'ok'").isEmpty()
    assert quarantined_df.filter("verdict = 'ok'").isEmpty()


def test_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    positions = pyarrow.table({"id": [1], "latitude": ["6.5"], "longitude": [3.3]})
    pyarrow.parquet.write_table(positions, tmp_path / "tc_positions.parquet")
    with pytest.raises(
        schemas.SchemaMismatchError,
        match="latitude is string, expected double; address is missing",
    ):
        source_event_validation(spark, data_dir)


def test_comparison_returns_only_mismatches(spark, awkward_dir):
    def make_analysis_df(*rows):
        return make_df(
            spark, [(1, date(2026, 1, 1), *row) for row in rows], schemas.ANALYSIS
        )

    legacy_df = make_analysis_df(
        (1, None, 60, 0),
        (2, "", 60, 0),
        (3, "North", 30, 0),
        (3, "North", 30, 0),
        (4, None, 5, 1),
    )
    shadow_df = make_analysis_df(
        (1, None, 60, 0), (2, None, 60, 0), (3, "North", 60, 0), (4, None, 5, 0)
    )
    assert [
        row[2:] for row in collect_sorted(compare_analyses(legacy_df, shadow_df))
    ] == [
        (2, None, "shadow_only", 0, 1, None, 60, None, 0),
        (2, "", "legacy_only", 1, 0, 60, None, 0, None),
        (3, "North", "differs", 2, 1, 60, 60, 0, 0),
        (4, None, "differs", 1, 1, 5, 5, 1, 0),
    ]
    history_df = Inputs(spark, awkward_dir).history
    assert compare_analyses(history_df, history_df).isEmpty()
