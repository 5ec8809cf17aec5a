"""Helpers for running batched text functions as Arrow UDFs and adding columns without name collisions."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import iter_bounded_slices

# Target bytes of text per batch within a task. A longer text is processed whole and never split.
BATCH_BYTES = 4 << 20


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive batches of about ``batch_bytes``, replacing nulls with empty strings."""
    texts = texts.fill_null("")
    return (
        texts[batch]
        for batch in iter_bounded_slices(
            pc.binary_length(texts).to_numpy(), batch_bytes
        )
    )


def map_texts(
    text: Column | str,
    batch_fn: Callable[..., pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
    beside: Sequence[str] = (),
) -> Column:
    """Apply ``batch_fn`` to batches of ``text`` and the extra columns in ``beside``, producing one value per row."""

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        batches = iter_bounded_slices(
            pc.binary_length(columns[0]).to_numpy(), batch_bytes
        )
        results = pa.concat_arrays(
            [batch_fn(*(column[batch] for column in columns)) for batch in batches]
        )
        pa.default_memory_pool().release_unused()
        return results

    return F.arrow_udf(apply_in_batches, return_type)(text_or_empty(text), *beside)


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of that name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def look_up(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``key`` to the first column of ``lookup_df`` and add its second as ``output_col`` (null if unmatched).

    The join is null-safe. It shares its shuffle with no other operator, so adaptive query execution
    can split skewed partitions.
    """
    left_key, right_key, value_col = (
        unique_column_name(df, f"{output_col}_{suffix}")
        for suffix in ("wanted", "key", "value")
    )
    joined_df = df.withColumn(left_key, key).join(
        lookup_df.toDF(right_key, value_col), F.equal_null(left_key, right_key), "left"
    )
    return joined_df.withColumn(output_col, F.col(value_col)).drop(
        left_key, right_key, value_col
    )
