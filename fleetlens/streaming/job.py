"""Shared file source, checkpointing and query startup for streaming jobs."""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from fleetlens.folders import Folder
from fleetlens.session import session_settings
from fleetlens.sources import schemas


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    ).parquet(path)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in ``folder``.

    On restart, Spark replays any uncommitted micro-batch, so :meth:`write_batch`
    must be idempotent.
    """

    feed_schema = schemas.LOG

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.folder = folder
        self.checkpoint = folder / "checkpoint"

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's results as of the last completed micro-batch."""

    def start(
        self,
        stream_df: DataFrame,
        trigger_interval: timedelta | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. Without ``trigger_interval``, it processes all available data and stops.

        ``partitions`` overrides the session's shuffle partition count, which is sized for full tables.
        """
        trigger_options = (
            {"processingTime": f"{trigger_interval.total_seconds()} seconds"}
            if trigger_interval
            else {"availableNow": True}
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        with session_settings(self.spark, shuffle_conf):
            return (
                stream_df.writeStream.option("checkpointLocation", self.checkpoint.path)
                .foreachBatch(self.write_batch)
                .trigger(**trigger_options)
                .start()
            )

    def work_off(
        self,
        path: str,
        max_files_per_trigger: int | None = None,
        partitions: int | None = None,
    ) -> None:
        """Process all files under ``path`` not yet recorded in the checkpoint, blocking until done."""
        stream_df = read_file_stream(
            self.spark, path, self.feed_schema, max_files_per_trigger
        )
        self.start(stream_df, partitions=partitions).awaitTermination()
