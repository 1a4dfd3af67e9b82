"""Shared streaming components: file sources and a base class for jobs that process one micro-batch at a time."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from cardlake.lake import Lake
from cardlake.plans import CARDS, TRANSACTIONS
from cardlake.session import setting
from cardlake.sinks.dated import read_partitioned, replace_folder

# Source schema of each stream.
RAW_TRANSACTIONS_SCHEMA = f"src_row long, {TRANSACTIONS.raw_schema}, ingest_date date"
CARD_UPDATES_SCHEMA = f"src_row long, {CARDS.raw_schema}, ingest_date date"
DELIVERED_FILES_SCHEMA = "file_id long, path string, ingest_date date, content string"
# Captures the ingest date from the path of a delivered file.
INGEST_DATE_PATTERN = r".*/ingest_date=([0-9-]+)/"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_AQE_CONFIG_KEY = "spark.sql.adaptive.enabled"


def _create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_increment: int | None
) -> DataStreamReader:
    """Create a stream reader that picks up files regardless of their modification time."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_increment)
        if files_per_increment
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    directory: str,
    schema: str,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Stream the rows of the Parquet files in ``directory`` as they arrive."""
    return _create_file_stream_reader(spark, schema, files_per_increment).parquet(
        directory
    )


def read_file_paths_stream(
    spark: SparkSession,
    directory: str,
    files_per_increment: int | None = None,
    replaceable: bool = False,
) -> DataFrame:
    """Stream the ``path`` of each new file under ``directory``, recursively, without opening the files.

    If ``replaceable`` is set, files deleted before their micro-batch runs are skipped.
    """
    reader = _create_file_stream_reader(
        spark, _BINARY_FILE_SCHEMA, files_per_increment
    ).format("binaryFile")
    return (
        reader.options(recursiveFileLookup=True, ignoreMissingFiles=replaceable)
        .load(directory)
        .select("path")
    )


def extract_ingest_date(path: Column) -> Column:
    """The D of the ``ingest_date=D`` folder that a file lies in; null if there is none."""
    return F.regexp_extract(path, INGEST_DATE_PATTERN, 1).try_cast("date")


def read_delivered_files_stream(
    spark: SparkSession, directory: str, files_per_increment: int | None = None
) -> DataFrame:
    """The non-empty files below ``<folder>/ingest_date=D`` as they are dropped, each as one row.

    ``file_id`` is a hash of the path, so a file keeps its id when an increment is replayed.
    """
    reader = _create_file_stream_reader(
        spark, _BINARY_FILE_SCHEMA, files_per_increment
    ).format("binaryFile")
    files_df = reader.load(f"{directory}/ingest_date=*/*")
    ingest_date = F.regexp_extract("path", INGEST_DATE_PATTERN, 1).cast("date")
    return files_df.select(
        F.xxhash64("path").alias("file_id"),
        "path",
        ingest_date.alias("ingest_date"),
        "content",
    )


def write_micro_batch(df: DataFrame, directory: str, batch_id: int) -> DataFrame:
    """Write a micro-batch to its own partition and read it back. A replay overwrites the partition."""
    replace_folder(df, f"{directory}/increment={batch_id}")
    return df.sparkSession.read.schema(df.schema).parquet(
        f"{directory}/increment={batch_id}"
    )


def read_micro_batches(
    spark: SparkSession, directory: str, schema: str | StructType
) -> DataFrame:
    return read_partitioned(
        spark,
        directory,
        StructType.fromDDL(schema) if isinstance(schema, str) else schema,
    )


class StreamJob(ABC):
    """A streaming job whose outputs and checkpoint are stored in ``lake`` under the job's ``name``."""

    name: str
    source_schema: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark = spark
        self.lake = lake

    @abstractmethod
    def transform(self, source_df: DataFrame) -> DataFrame:
        """Transform the source stream into the rows passed to :meth:`store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the outputs. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current state of the job's main output."""

    def start(
        self, source_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query from its checkpoint. Without ``trigger_interval``, it stops once caught up."""
        return self._run(self.transform(source_df), self.store, trigger_interval)

    def catch_up(self, directory: str, files_per_increment: int | None = None) -> None:
        """Process all unprocessed Parquet files in ``directory``, then stop."""
        self.start(
            read_parquet_stream(
                self.spark, directory, self.source_schema, files_per_increment
            )
        ).awaitTermination()

    def _run(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        trigger_interval: str | None,
    ) -> StreamingQuery:
        def write_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
            """Apply the job's AQE setting. Spark disables AQE in a stream's session, but this write is a batch job."""
            with setting(
                batch_df.sparkSession,
                _AQE_CONFIG_KEY,
                self.spark.conf.get(_AQE_CONFIG_KEY),
            ):
                write_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(self.output_mode).foreachBatch(
            write_batch_with_aqe
        )
        return (
            writer.option("checkpointLocation", self.lake.state(self.name))
            .trigger(**trigger)
            .start()
        )
