"""Lossless I/O for CSV and JSON Lines files.

CSV follows RFC 4180, as database dumps do: null is an empty field and an empty string is ``""``.
"""

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Corrupt record column: holds the text of an invalid record, or null for a valid one.
RAW_RECORD = "raw_record"

# Multiline CSV files are not splittable, so limit their size.
ROWS_PER_CSV_FILE = 1_000_000

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(
        **_CSV_OPTIONS,
        **_TIMESTAMP_OPTIONS,
        header=True,
        maxRecordsPerFile=ROWS_PER_CSV_FILE,
    )


def csv_reader(spark: SparkSession, schema: StructType | str) -> DataFrameReader:
    """Return a CSV reader that fails if a header or record does not match ``schema``."""
    return spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        header=True,
        enforceSchema=False,
        multiLine=True,
        lineSep="\n",
        mode="FAILFAST",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]",
        # Empty fields are always read as null. A sentinel that matches no value preserves "" as an empty string.
        nullValue=uuid.uuid4().hex,
    )


def read_csv_dump(
    spark: SparkSession, path: str, schema: StructType, required_columns: Sequence[str]
) -> DataFrame:
    """Read a CSV dump, populating ``raw_record`` for records that are malformed or have a null in ``required_columns``."""
    df = csv_reader(spark, _with_raw_record_field(schema)).csv(
        path, mode="PERMISSIVE", columnNameOfCorruptRecord=RAW_RECORD
    )
    return _flag_incomplete(
        df,
        required_columns,
        F.to_csv(F.struct(*schema.names), _CSV_OPTIONS | _TIMESTAMP_OPTIONS),
    )


def read_json_dump(
    spark: SparkSession, path: str, schema: StructType, required_columns: Sequence[str]
) -> DataFrame:
    """Read a JSON dump, populating ``raw_record`` for records that are malformed or have a null in ``required_columns``."""
    df = spark.read.json(
        path,
        _with_raw_record_field(schema),
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=RAW_RECORD,
    )
    return _flag_incomplete(df, required_columns, F.to_json(F.struct(*schema.names)))


def _with_raw_record_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(RAW_RECORD, StringType())])


def _flag_incomplete(
    df: DataFrame, required_columns: Sequence[str], serialized_record: Column
) -> DataFrame:
    is_incomplete = reduce(or_, (F.col(name).isNull() for name in required_columns))
    return df.withColumn(
        RAW_RECORD, F.coalesce(RAW_RECORD, F.when(is_incomplete, serialized_record))
    )
