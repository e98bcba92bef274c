"""File stream readers and the base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from doortime.schema import HEADER_NAMES, build_string_schema
from doortime.sources.csv_files import READ_OPTIONS
from doortime.sources.files import Location, join
from doortime.sources.stored import Release, StoredTable

_POLL_SECONDS = 1


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream."""
    return _read_file_stream(spark, path, "parquet", schema, files_per_batch)


def read_csv_stream(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read source or landing CSV files as a stream, with all columns as strings.

    Each file must contain ``columns`` in order, under their source header names. A header mismatch
    fails the stream instead of loading values into the wrong columns.
    """
    schema = build_string_schema([f"`{HEADER_NAMES[name]}`" for name in columns])
    options = {**READ_OPTIONS, "enforceSchema": False}
    return _read_file_stream(
        spark, path, "csv", schema, files_per_batch, **options
    ).toDF(*columns)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoints under one directory.

    A job restarted with the same directory resumes from its checkpoints.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's configured stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed micro-batch."""

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries, triggering every ``interval`` or with ``availableNow`` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.trigger(**trigger)
            .option("checkpointLocation", join(self.folder, "checkpoints", name))
            .start()
            for name, writer in self.writers(stream).items()
        ]

    def run(self, stream: DataFrame, interval: str | None = None) -> None:
        """:meth:`start` the job and await termination. If any query fails, stop them all."""
        queries = self.start(stream, interval)
        try:
            running = queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the :meth:`result`."""
        self.run(stream)
        return self.result()

    def table(
        self, name: str, release: Release | None = None, partition: str | None = None
    ) -> StoredTable:
        return StoredTable(self.spark, join(self.folder, name), partition, release)


def _read_file_stream(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    files_per_batch: int | None,
    **options: object,
) -> DataFrame:
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    location = Location(spark, path)
    if location.is_file():
        # File sources require a directory or glob, so use a brace glob that matches only this file.
        parent_dir, _, file_name = location.uri.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return spark.readStream.load(path, file_format, schema, **options)
