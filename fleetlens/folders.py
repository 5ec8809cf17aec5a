"""Folder operations on any file system Spark supports, and scratch space shared by all executors."""

import tempfile
import uuid
from datetime import UTC, datetime
from functools import cache, cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_OWN_FILES = f"part-{uuid.uuid4().hex[:16]}"


class Folder:
    """A path on HDFS, an object store or a mounted disk. ``folder / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI, as required by code outside the JVM."""
        return self._file_system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with ``prefix``, or an empty list if the folder does not exist."""
        entries = self._file_system.listStatus(self._handle) if self.exists() else []
        return sorted(
            name
            for entry in entries
            if (name := entry.getPath().getName()).startswith(prefix)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._handle).getLength()

    def modified_at(self) -> datetime:
        return datetime.fromtimestamp(
            self._file_system.getFileStatus(self._handle).getModificationTime() / 1000,
            UTC,
        )

    def data_files(self) -> list["Folder"]:
        """Recursively list the files under this folder, excluding markers such as ``_SUCCESS``."""
        files = []
        for entry in (
            self._file_system.listStatus(self._handle) if self.exists() else []
        ):
            child = self / entry.getPath().getName()
            if entry.isDirectory():
                files += child.data_files()
            elif not child.name.startswith("_"):
                files.append(child)
        return files

    def remove_own_files(self) -> tuple[int, int]:
        """Delete the data files under this folder written by :func:`create_run_tagged_writer` in the current run.

        Also deletes the folder if those were its only data files. Returns the bytes of data freed and remaining.
        """
        sizes = {file: file.size() for file in self.data_files()}
        run_files = [file for file in sizes if file.name.startswith(_OWN_FILES)]
        for target in (
            [self] if run_files and len(run_files) == len(sizes) else run_files
        ):
            self._file_system.delete(target._handle, True)
        freed_bytes = sum(sizes[file] for file in run_files)
        return freed_bytes, sum(sizes.values()) - freed_bytes

    def make(self) -> "Folder":
        self._file_system.mkdirs(self._handle)
        return self

    def touch(self) -> None:
        """Create an empty marker file at this path."""
        self._file_system.createNewFile(self._handle)

    def move_to(self, target: "Folder") -> None:
        if target.exists() or not self._file_system.rename(
            self._handle, target._handle
        ):
            raise OSError(f"could not move {self.path} to {target.path}")


def create_run_tagged_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that tags output file names with the current run's random ID."""
    return rows.write.option("mapreduce.output.basename", _OWN_FILES)


def new_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique path under the cluster's shared folder, which must be configured except in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors can reach"
            )
        shared_dir = _get_local_temp_folder()
    return Folder(spark, shared_dir) / "fleetlens" / f"{purpose}-{uuid.uuid4().hex}"


@cache
def _get_local_temp_folder() -> str:
    return "file:" + tempfile.mkdtemp(prefix="fleetlens-")


def create_temp_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create a shared scratch folder that is deleted when the application exits."""
    folder = new_scratch_folder(spark, purpose).make()
    folder._file_system.deleteOnExit(folder._handle)
    return folder


def resolve_output_folder(
    spark: SparkSession, path: str | None, purpose: str
) -> Folder:
    """Return the folder at ``path``, or a scratch folder for a trial run if no path is given."""
    return Folder(spark, path) if path else new_scratch_folder(spark, purpose)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new shared scratch folder as Parquet and read them back.

    This truncates the lineage, tolerates executor loss and gives the optimizer accurate size statistics.
    The folder is deleted when the application exits.
    """
    spark = rows.sparkSession
    scratch_folder = new_scratch_folder(spark, "step")
    rows.write.mode("errorifexists").parquet(scratch_folder.path)
    scratch_folder._file_system.deleteOnExit(scratch_folder._handle)
    return spark.read.schema(rows.schema).parquet(scratch_folder.path)
