"""Joins that stay parallel when the join keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.folders import materialize

# Approximate maximum size of a broadcast id filter, in 64-bit words. An exact bitmap of this size holds 4 to 268
# million ids, depending on their density. If the ids do not fit, a Bloom filter is used, which suits up to 20 million.
_FILTER_WORDS = 1 << 22
_NULL_ID_BLOCK = 1 << 62


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` onto ``rows``, whose ``keys`` may be heavily skewed. Null keys match each other.

    Adaptive query execution broadcasts ``lookup`` if it is small at runtime, and otherwise splits a hot
    key across tasks, but only if the join shares no shuffle with an upstream or downstream aggregation.
    The null-safe condition guarantees this because it hashes differently from the plain columns.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_on_foreign_key(
    events: DataFrame, foreign_key: str, targets: DataFrame
) -> DataFrame:
    """Left-join ``targets`` onto ``events``, matching the nullable ``foreign_key`` column to the target's ``id``.

    Events with a null foreign key are shuffled by their own id to avoid null-key skew.
    """
    condition = (F.coalesce(foreign_key, "id") == F.col("_target")) & F.col(
        foreign_key
    ).isNotNull()
    return events.join(
        targets.withColumnRenamed("id", "_target"), condition, "left"
    ).drop("_target")


def exclude_known_ids(rows: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return rows whose ``id`` is not in ``known_ids``, which is deduplicated before the shuffle."""
    return rows.join(known_ids.select("id").distinct(), "id", "left_anti")


def prefilter_by_ids(
    batch: DataFrame, table: DataFrame, id_column: str = "id"
) -> DataFrame:
    """Return the rows of ``table`` whose ``id`` occurs in ``batch[id_column]``, possibly with a few false positives.

    A broadcast filter of the batch's ids avoids shuffling ``table``. Filtering on the batch's id range also
    enables Parquet file skipping when ids increase over time.
    """
    min_id, max_id, exact = batch.agg(
        F.min(id_column), F.max(id_column), _fits_a_bitmap(id_column)
    ).first()
    return table.filter(F.col("id").between(min_id, max_id)).join(
        *_build_id_filter(batch, id_column, exact), "left_semi"
    )


def split_by_id_filter(
    batch: DataFrame, table: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``table``, without shuffling it, into rows whose ``id`` may be in ``batch`` and rows whose id is not."""
    id_filter, condition = _build_id_filter(
        batch, "id", exact=batch.agg(_fits_a_bitmap("id")).first()[0]
    )
    return table.join(id_filter, condition, "left_semi"), table.join(
        id_filter, condition, "left_anti"
    )


def left_join_sparse(
    table: DataFrame, lookup: DataFrame, as_labels: bool = False
) -> DataFrame:
    """Left-join ``lookup`` on ``id`` when most rows of ``table`` have no match and so can skip the shuffle.

    Use ``as_labels`` when the lookup rows are distinct and have short, low-cardinality values. If the per-value
    id bitmaps are small enough to broadcast, the matching rows are not shuffled either.
    """
    labels = [name for name in lookup.columns if name != "id"]
    if as_labels and lookup.agg(_fits_a_bitmap("id", *labels)).first()[0]:
        return table.join(
            *_build_bitmap_filter(lookup.dropna(subset="id"), "id", *labels), "left"
        ).drop("_word", "_bits")
    candidates, unmatched = split_by_id_filter(lookup, table)
    return candidates.join(lookup, "id", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def find_duplicate_ids(rows: DataFrame) -> DataFrame:
    """Return each duplicated ``id``. Individual ids are shuffled only for blocks with more rows than distinct ids."""
    blocks = rows.select(F.col("id").alias("member"), _id_block("id").alias("id"))
    duplicate_count = (
        F.count("*") - F.bit_count(F.bit_or(_id_bit_mask("member")))
    ).alias("surplus")
    blocks_with_duplicates = materialize(
        blocks.groupBy("id")
        .agg(duplicate_count)
        .filter(F.col("surplus") > 0)
        .select("id")
    )
    counts = prefilter_by_ids(blocks_with_duplicates, blocks).groupBy("member").count()
    return counts.filter(F.col("count") > 1).select(F.col("member").alias("id"))


def count_distinct_ids(rows: DataFrame, *keys: str) -> DataFrame:
    """Count distinct ``ids`` per group exactly, with null as one value. Adjacent ids are shuffled as one bitmap word."""
    blocks = rows.groupBy(*keys, _id_block("id")).agg(
        F.bit_count(F.bit_or(_id_bit_mask("id"))).alias("ids")
    )
    return blocks.groupBy(*keys).agg(F.sum("ids").alias("ids"))


# Word indexes and bit masks are non-nullable, so that all join types can reuse one broadcast of the filter.
def _id_block(column: str) -> Column:
    """Return an id's block index. A block is the 64 consecutive ids that share one bitmap word."""
    return F.coalesce(F.shiftright(column, 6), F.lit(_NULL_ID_BLOCK))


def _id_bit_mask(column: str) -> Column:
    return F.expr(f"shiftleft(1L, coalesce(CAST({column} & 63 AS INT), 0))")


def _fits_a_bitmap(id_column: str, *labels: str) -> Column:
    return (
        F.approx_count_distinct(F.xxhash64(_id_block(id_column), *labels))
        <= _FILTER_WORDS
    )


def _build_id_filter(
    batch: DataFrame, id_column: str, exact: bool
) -> tuple[DataFrame, Column]:
    """Return a broadcast filter built from ``id_column`` and the join condition that tests an ``id`` against it."""
    return (
        _build_bitmap_filter(batch, id_column)
        if exact
        else _build_bloom_filter(batch, id_column)
    )


def _build_bitmap_filter(
    batch: DataFrame, id_column: str, *labels: str
) -> tuple[DataFrame, Column]:
    """Build an exact filter with one bit per id and a separate bitmap for each combination of ``labels``."""
    bitmap = batch.groupBy(_id_block(id_column).alias("_word"), *labels).agg(
        F.zeroifnull(F.bit_or(_id_bit_mask(id_column))).alias("_bits")
    )
    return F.broadcast(bitmap), (_id_block("id") == F.col("_word")) & (
        _id_bit_mask("id").bitwiseAND(F.col("_bits")) != 0
    )


def _build_bloom_filter(batch: DataFrame, id_column: str) -> tuple[DataFrame, Column]:
    """Build a blocked Bloom filter in which each id sets three bits of one word."""

    def word_index(column: str) -> Column:
        return F.xxhash64(column).bitwiseAND(_FILTER_WORDS - 1)

    def bit_mask(column: str) -> Column:
        return F.expr(
            " | ".join(f"shiftleft(1L, hash({seed}, {column}))" for seed in range(3))
        )

    bloom = batch.groupBy(word_index(id_column).alias("_word")).agg(
        F.zeroifnull(F.bit_or(bit_mask(id_column))).alias("_bits")
    )
    might_contain = (word_index("id") == F.col("_word")) & (
        bit_mask("id").bitwiseAND(F.col("_bits")) == bit_mask("id")
    )
    return F.broadcast(bloom), might_contain
