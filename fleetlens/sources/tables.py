"""Parquet tables with crash-safe writes.

Both table types write data first and commit it afterwards. Neither deletes files: superseded data
is retained, hidden from readers, until it is expired. Each table assumes a single writer at a time.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, date, datetime

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from fleetlens.folders import Folder, create_run_tagged_writer
from fleetlens.functions.clock import to_day
from fleetlens.session import SharedSettings

# Small-file threshold: rebalance by day if a write would exceed _FILES_PER_DAY files per day plus one per _ROWS_PER_FILE rows.
_FILES_PER_DAY, _ROWS_PER_FILE = 3, 50_000
# Each task keeps one file open per date partition. Above this limit it falls back to sorting, which may spill.
_CONCURRENT_WRITER_SETTINGS = SharedSettings(
    {"spark.sql.maxConcurrentOutputFileWriters": "32"}
)


class WriteInProgressError(RuntimeError):
    """Raised when a reader accesses a table with an in-progress or interrupted commit."""


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small control or summary DataFrame via Arrow, so reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def distinct_days(rows: DataFrame, *dates: Column) -> list[date]:
    """Return the distinct non-null values of the ``dates`` columns. Low cardinality makes them safe to collect."""
    return [
        row.day
        for row in rows.select(F.explode(F.array(*dates)).alias("day"))
        .dropna()
        .distinct()
        .collect()
    ]


def replace_folder(
    parent: Folder, name: str, write_fn: Callable[[Folder], None]
) -> Folder:
    """Call ``write_fn`` on a staging directory, then replace ``parent/name`` with that directory."""
    staging_dir = _new_staging_folder(parent)
    target_dir = parent / name
    write_fn(staging_dir)
    if target_dir.exists():
        set_aside(target_dir, parent)
    staging_dir.move_to(target_dir)
    return target_dir


def _new_staging_folder(parent: Folder) -> Folder:
    return (parent / "_staging").make() / uuid.uuid4().hex


def set_aside(folder: Folder, parent: Folder) -> None:
    folder.move_to(
        (parent / "_superseded").make()
        / f"{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}-{uuid.uuid4().hex}"
    )


def iter_superseded_folders(parent: Folder) -> Iterator[tuple[Folder, datetime]]:
    """Yield each superseded directory under ``parent`` with the time it was superseded."""
    for name in (parent / "_superseded").names():
        folder, (timestamp, separator, _) = (
            parent / "_superseded" / name,
            name.partition("-"),
        )
        yield folder, (
            datetime.fromisoformat(timestamp) if separator else folder.modified_at()
        )


class SnapshotTable:
    """A versioned table that is fully replaced on each write, without affecting readers of earlier versions.

    Versions are stored in the directories ``v000001``, ``v000002``, ... The latest one with a
    ``_PUBLISHED`` marker is the current version.
    """

    _PUBLISHED = "_PUBLISHED"

    def __init__(self, folder: Folder, schema: StructType):
        self.spark = folder.spark
        self.folder = folder
        self.schema = schema

    def exists(self) -> bool:
        return self._current() is not None

    def was_written(self) -> bool:
        return self.exists()

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if none has been published."""
        version_dir = self._current()
        return (
            self._read(version_dir)
            if version_dir
            else create_local_df(self.spark, [], self.schema)
        )

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Publish ``rows`` as the next version and return a DataFrame backed by the written files."""
        version_dir = self._version(max(self._numbers(), default=0) + 1)
        create_run_tagged_writer(rows.select(self.schema.names)).parquet(
            version_dir.path
        )
        if label:
            (version_dir / f"_{label}").touch()
        (version_dir / self._PUBLISHED).touch()
        return self._read(version_dir)

    def has_label(self, label: str) -> bool:
        """Return whether the current version was published with ``label``."""
        version_dir = self._current()
        return bool(version_dir) and (version_dir / f"_{label}").exists()

    def superseded(self) -> Iterator[tuple[Folder, datetime]]:
        """Yield each version older than the current one with the publish time of the version that superseded it."""
        superseded_at = None
        for version_dir in map(self._version, sorted(self._numbers(), reverse=True)):
            marker = version_dir / self._PUBLISHED
            published_at = marker.modified_at() if marker.exists() else superseded_at
            if superseded_at:
                yield version_dir, superseded_at
            superseded_at = published_at

    def _current(self) -> Folder | None:
        newest_first = (
            self._version(number) for number in sorted(self._numbers(), reverse=True)
        )
        return next(
            (
                version_dir
                for version_dir in newest_first
                if (version_dir / self._PUBLISHED).exists()
            ),
            None,
        )

    def _numbers(self) -> list[int]:
        return [int(name[1:]) for name in self.folder.names("v") if name[1:].isdigit()]

    def _version(self, number: int) -> Folder:
        return self.folder / f"v{number:06d}"

    def _read(self, version_dir: Folder) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(version_dir.path)


class DailyTable:
    """A table with Hive-style ``<day_column>=<date>`` partitions, compatible with any Parquet reader.

    Spark's partition overwrite deletes a partition before its replacement is in place, and a failed
    append can leave partial data visible. This table fully stages each write before modifying any
    partition, and an interrupted commit is rolled forward on the next access.
    """

    _APPENDING = "_appending"
    _REPLACING = "_replacing"

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        day_column: str,
        time_column: str | None = None,
        sort_by: Sequence[str] = (),
        as_reader: bool = False,
        days_together: int = 1,
    ):
        """The partition column ``day_column`` is either part of ``schema`` or derived from ``time_column``.

        With ``as_reader``, pending commits are not recovered, because their writer may still be running.
        When a shuffle is needed, rows are rebalanced into buckets of ``days_together`` days. This improves
        compression for data that changes little from day to day by keeping similar rows adjacent.
        """
        self.days_together = days_together
        self.as_reader = as_reader
        self.spark = folder.spark
        self.folder = folder
        self.day_column = day_column
        self.time_column = time_column
        self.sort_by = sort_by
        self._summaries = folder / "_summaries"
        derived_fields = [StructField(day_column, DateType())] if time_column else []
        self.schema = StructType([*schema, *derived_fields])

    def exists(self) -> bool:
        return bool(self.days())

    def was_written(self) -> bool:
        """Return whether a write has ever been committed, even if the table is now empty."""
        return self.exists() or (self.folder / "_superseded").exists()

    def days(self) -> list[date]:
        """Return the sorted partition dates, using only directory names."""
        self._finish_change()
        return [
            date.fromisoformat(name.partition("=")[2])
            for name in self._day_folders(self.folder)
        ]

    def newest_day(self) -> date | None:
        return max(self.days(), default=None)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for ``days`` without listing files in the others."""
        existing_days = self.days()
        selected_days = (
            existing_days
            if days is None
            else sorted(set(days).intersection(existing_days))
        )
        if existing_days and selected_days == existing_days:
            return (
                self.spark.read.schema(self.schema)
                .parquet(self.folder.path)
                .select(self.schema.names)
            )
        return self._read(self.folder, [self._name(day) for day in selected_days])

    def files_of(self, day: date) -> list[str]:
        """List a partition's data file names. Names are never reused, so the list changes whenever the data does."""
        return (self.folder / self._name(day)).names("part-")

    def summary(
        self,
        days: Sequence[date],
        aggregate_fn: Callable[[DataFrame, DataFrame | None], DataFrame],
        read_fn: Callable[[list[date]], DataFrame] | None = None,
    ) -> DataFrame:
        """Incrementally aggregate ``days`` with ``aggregate_fn(df, previous_summary_df)``.

        ``days`` must be a prefix of the table's partition dates, and a table must always use the same ``aggregate_fn``.
        The result is cached on disk, so later calls process only newer partitions. Writing to a covered partition
        invalidates the cache, so it is never stale and old files need not be listed to check it.
        """
        read_fn = read_fn or self.read
        empty_summary_df = aggregate_fn(read_fn([]), None)
        if not days:
            return empty_summary_df
        reader = self.spark.read.schema(empty_summary_df.schema)
        target_day = days[-1].isoformat()
        cached_day = max(
            (name for name in self._summarised_days() if name <= target_day), default=""
        )
        if cached_day != target_day:
            previous_summary_df = (
                reader.parquet((self._summaries / cached_day).path)
                if cached_day
                else None
            )
            writer = create_run_tagged_writer(
                aggregate_fn(
                    read_fn([day for day in days if day.isoformat() > cached_day]),
                    previous_summary_df,
                )
            )
            replace_folder(
                self._summaries,
                target_day,
                lambda staging_dir: writer.parquet(staging_dir.path),
            )
            if cached_day:
                set_aside(self._summaries / cached_day, self.folder)
        return reader.parquet((self._summaries / target_day).path)

    def superseded(self) -> Iterator[tuple[Folder, datetime]]:
        """Yield the directories of replaced partitions and outdated summaries with the time each was superseded."""
        self._finish_change()
        yield from iter_superseded_folders(self.folder)

    def append(self, rows: DataFrame, as_read: bool = False) -> DataFrame:
        """Append ``rows`` in an all-or-nothing commit and return a DataFrame backed by the written files.

        Set ``as_read`` if the input is cheap to scan twice. An extra pass estimates the output file count,
        and the shuffle by day is skipped unless the existing partitioning would produce too many small files.
        """
        staging_dir = self._stage(rows, as_read)
        existing_partitions = {self._name(day) for day in self.days()}
        added_paths = []
        for name in self._day_folders(staging_dir):
            added_paths += (
                [f"{name}/{file}" for file in (staging_dir / name).names("part-")]
                if name in existing_partitions
                else [name]
            )
        self._commit(staging_dir, self._APPENDING)
        return self._read(self.folder, added_paths)

    def replace(
        self,
        rows: DataFrame,
        days: Iterable[date] = (),
        verify: Callable[[DataFrame], None] | None = None,
        as_read: bool = False,
    ) -> DataFrame:
        """Overwrite the partitions present in ``rows`` and return a DataFrame backed by the written files.

        Partitions in ``days`` are cleared if ``rows`` has no data for them; all others are unchanged. ``verify``
        receives the staged data before the commit and can raise to abort it. See :meth:`append` for ``as_read``.
        """
        staging_dir = self._stage(rows, as_read)
        staged_partitions = self._day_folders(staging_dir)
        if verify:
            verify(self._read(staging_dir, staged_partitions))
        for empty_partition in {self._name(day) for day in days}.difference(
            staged_partitions
        ):
            (staging_dir / empty_partition).make()
        self._commit(staging_dir, self._REPLACING)
        return self._read(self.folder, staged_partitions)

    def _stage(self, rows: DataFrame, as_read: bool) -> Folder:
        staging_dir = _new_staging_folder(self.folder)
        if self.time_column:
            rows = rows.withColumn(self.day_column, to_day(self.time_column))
        rows = rows.select(self.schema.names)
        if not as_read or self._is_scattered(rows):
            rows = self._gathered(rows)
        with _CONCURRENT_WRITER_SETTINGS.held_in(rows.sparkSession):
            create_run_tagged_writer(rows).option("compression", "zstd").partitionBy(
                self.day_column
            ).parquet(staging_dir.path)
        return staging_dir

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` by date. ``sort_by`` applies only here, because the shuffle bounds each task's sort size."""
        if self.days_together == 1:
            rows = rows.hint("rebalance", self.day_column)
        else:
            date_bucket = F.floor(F.unix_date(self.day_column) / self.days_together)
            rows = (
                rows.withColumn("_span", date_bucket)
                .hint("rebalance", "_span")
                .drop("_span")
            )
        return (
            rows.sortWithinPartitions(self.day_column, *self.sort_by)
            if self.sort_by
            else rows
        )

    def _is_scattered(self, rows: DataFrame) -> bool:
        rows_per_file_df = (
            rows.select(self.day_column)
            .groupBy(self.day_column, F.spark_partition_id())
            .count()
        )
        file_count, day_count, row_count = rows_per_file_df.agg(
            F.count("*"), F.count_distinct(self.day_column), F.sum("count")
        ).first()
        return (
            file_count > _FILES_PER_DAY * day_count + (row_count or 0) // _ROWS_PER_FILE
        )

    def _commit(self, staging_dir: Folder, operation: str) -> None:
        self._finish_change()
        staging_dir.move_to(self.folder / operation)
        self._finish_change()

    def _finish_change(self) -> None:
        for operation, commit_partition in (
            (self._APPENDING, self._add_day),
            (self._REPLACING, self._swap_day),
        ):
            pending_dir = self.folder / operation
            if pending_dir.exists():
                if self.as_reader:
                    raise WriteInProgressError(
                        f"{self.folder.path} is being changed; try again, or rerun the stopped job"
                    )
                partition_names = self._day_folders(pending_dir)
                if partition_names:
                    self._withdraw_summaries(since=partition_names[0].partition("=")[2])
                for name in partition_names:
                    commit_partition(pending_dir, name)
                set_aside(pending_dir, self.folder)

    def _summarised_days(self) -> list[str]:
        return [name for name in self._summaries.names() if not name.startswith("_")]

    def _withdraw_summaries(self, since: str) -> None:
        """Invalidate cached summaries ending on or after ``since``. Each is named after the last date it covers."""
        for name in self._summarised_days():
            if name >= since:
                set_aside(self._summaries / name, self.folder)

    def _add_day(self, pending_dir: Folder, partition_name: str) -> None:
        source_dir = pending_dir / partition_name
        target_dir = self.folder / partition_name
        if target_dir.exists():
            for file in source_dir.names("part-"):
                (source_dir / file).move_to(target_dir / file)
        else:
            source_dir.move_to(target_dir)

    def _swap_day(self, pending_dir: Folder, partition_name: str) -> None:
        source_dir = pending_dir / partition_name
        target_dir = self.folder / partition_name
        if target_dir.exists():
            target_dir.move_to((pending_dir / "previous").make() / partition_name)
        if source_dir.names("part-"):
            source_dir.move_to(target_dir)

    def _name(self, day: date) -> str:
        return f"{self.day_column}={day.isoformat()}"

    def _day_folders(self, root: Folder) -> list[str]:
        return root.names(f"{self.day_column}=")

    def _read(self, root: Folder, relative_paths: list[str]) -> DataFrame:
        if not relative_paths:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", root.path)
        return reader.parquet(
            *((root / relative_path).path for relative_path in relative_paths)
        ).select(self.schema.names)
