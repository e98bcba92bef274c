"""Streaming ingest and standardization, using the same transformations as the batch jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from doortime.jobs.ingest import MEASURE_EXTRACT
from doortime.operators.dedup import deduplicate_by_order
from doortime.operators.frames import create_empty_df
from doortime.plans import curated, landing
from doortime.schema import (
    LANDING_MEASURE_COLUMNS,
    MEASURE_KEY,
    MEASURE_TABLE,
    build_string_schema,
)
from doortime.sources.csv_files import READ_OPTIONS, WRITE_OPTIONS, with_source_headers
from doortime.sources.files import join
from doortime.streaming.base import StreamJob

REJECTED_ROWS = "rejected_rows"

# Sort columns for deduplicating rows by key. condition_name is stored only for this purpose.
_PRECEDENCE_COLUMNS = (
    "condition_name",
    "measure_name",
    "score_raw",
    "sample_size",
    "footnote",
)


class IngestStream(StreamJob):
    """Appends the emergency care rows of incoming source files to the landing measure extract.

    Spark's file sink logs the files of each committed micro-batch, giving exactly-once output.
    Rows missing a facility or measure ID are written to the ``rejected_rows`` directory.
    """

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        filtered_df = landing.filter_by_conditions(stream)
        extract = with_source_headers(
            landing.measure_extract(landing.select_rows_with_ids(filtered_df))
        )
        return {
            MEASURE_EXTRACT: extract.writeStream.format("csv").options(
                path=join(self.folder, MEASURE_EXTRACT), **WRITE_OPTIONS
            ),
            REJECTED_ROWS: _quarantine_writer(
                landing.select_rows_missing_ids(filtered_df), self.folder
            ),
        }

    def result(self) -> DataFrame:
        reader = self.spark.read.schema(build_string_schema(LANDING_MEASURE_COLUMNS))
        return reader.options(**READ_OPTIONS).csv(join(self.folder, MEASURE_EXTRACT))


class StandardizeStream(StreamJob):
    """Upserts incoming landing rows into the curated measure table.

    Deduplication depends only on row values, so the final table matches a batch run over all
    files. Rows with an invalid key are written to the ``rejected_rows`` directory.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._measures = self.table(
            MEASURE_TABLE.name, partition=MEASURE_TABLE.partition
        )
        empty_df = create_empty_df(
            spark, f"{MEASURE_TABLE.schema}, condition_name string"
        )
        if self._measures.seed(empty_df).columns != empty_df.columns:
            raise ValueError(
                f"{folder} holds a measure table that another job has written"
            )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        valid_df = curated.clean_measures(stream).dropna(subset=list(MEASURE_KEY))
        return {
            MEASURE_TABLE.name: valid_df.writeStream.foreachBatch(self.apply_batch),
            REJECTED_ROWS: _quarantine_writer(
                curated.find_invalid_key_measures(stream), self.folder
            ),
        }

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        typed_df = curated.cast_measures(batch_df, "condition_name")
        deduped_df = deduplicate_by_order(
            typed_df,
            MEASURE_KEY,
            [F.asc_nulls_last(name) for name in _PRECEDENCE_COLUMNS],
        )
        self._measures.upsert(
            deduped_df, MEASURE_KEY, [f"{name} ASC" for name in _PRECEDENCE_COLUMNS]
        )

    def result(self) -> DataFrame:
        return self._measures.read().drop("condition_name")


def _quarantine_writer(rejected_df: DataFrame, folder: str) -> DataStreamWriter:
    return rejected_df.writeStream.format("parquet").option(
        "path", join(folder, REJECTED_ROWS)
    )
