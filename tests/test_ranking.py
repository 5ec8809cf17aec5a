import random

import pyarrow
import pytest
from pyspark.sql import functions as F

from fleetlens.operators.ranking import with_rank, with_prefix_sums
from fleetlens.session import session_settings


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame (half the rows share one value) with AQE partition coalescing disabled."""
    rng = random.Random(3)
    records = [
        {
            "number": number,
            "group": rng.choice([None, 1, 1, 1, 2]),
            "value": rng.choice([None, 7, 7, 7, rng.randrange(40), rng.randrange(40)]),
            "weight": rng.randrange(4),
        }
        for number in range(600)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield spark.createDataFrame(pyarrow.Table.from_pylist(records))


def nulls_first_key(row) -> int:
    return -1 if row.value is None else row.value


def test_global_weighted_rank(rows):
    ranked = with_rank(rows, "rank", "value", weight=F.col("weight")).collect()
    assert len(ranked) == 600
    for row in ranked:
        assert row.rank == 1 + sum(
            other.weight
            for other in ranked
            if nulls_first_key(other) < nulls_first_key(row)
        )


def test_descending_rank_per_group(rows):
    ranked = with_rank(rows, "rank", "value", keys=["group"], descending=True).collect()
    assert len(ranked) == 600
    for row in ranked:
        group_rows = [other for other in ranked if other.group == row.group]
        assert row.rank == 1 + sum(
            nulls_first_key(other) > nulls_first_key(row) for other in group_rows
        )


def test_prefix_sums_accumulate_across_partitions(rows):
    summed = with_prefix_sums(
        rows, ["group"], ["number"], ["weight", "value"]
    ).collect()
    assert len(summed) == 600
    for row in summed:
        preceding = [
            other
            for other in summed
            if other.group == row.group and other.number < row.number
        ]
        assert row.weight_before == sum(other.weight for other in preceding)
        assert row.value_before == sum(other.value or 0 for other in preceding)
