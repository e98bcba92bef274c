"""Queries that read a table as a stream, run a streaming job to completion and return its output."""

from pyspark.sql import DataFrame, SparkSession

from doortime.jobs.quarantine import InvalidRowPolicy
from doortime.queries.inputs import read_warehouse_measures, read_warehouse_tables
from doortime.sources.tables import SCHEMAS, table_path
from doortime.sources.workspace import scratch_dir
from doortime.streaming.base import read_parquet_stream
from doortime.streaming.deliveries import DeliveryStream
from doortime.streaming.extracts import IngestStream, StandardizeStream
from doortime.streaming.updates import (
    BottleneckAlerts,
    FeedMonitor,
    MeasureMergeStream,
    StateComparisonStream,
)


def stream_ingest_ed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the landing measure extract as source files arrive."""
    job = IngestStream(spark, scratch_dir(spark, "landing"))
    return job.catch_up(_read_stream(spark, data_dir, "care_extract"))


def stream_standardize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and deduplicate rows into the curated measure table as landing files arrive."""
    job = StandardizeStream(spark, scratch_dir(spark, "curated"))
    return job.catch_up(_read_stream(spark, data_dir, "landing_measures"))


def stream_deliveries_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered files and return both warehouse tables along with the rejected rows."""
    job = DeliveryStream(
        spark, scratch_dir(spark, "warehouse"), *read_warehouse_tables(spark, data_dir)
    )
    return job.catch_up(_read_stream(spark, data_dir, "source_files"))


def stream_merge_measure_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each update into the measure table unless a newer version was already applied."""
    measures = read_warehouse_measures(spark, data_dir)
    job = MeasureMergeStream(
        spark, scratch_dir(spark, "merge"), measures, InvalidRowPolicy.APPLY
    )
    return job.catch_up(_read_stream(spark, data_dir, "measure_updates"))


def stream_state_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update ED times by state as scores are published and restated."""
    hospitals, measures = read_warehouse_tables(spark, data_dir)
    job = StateComparisonStream(
        spark, scratch_dir(spark, "states"), hospitals, measures
    )
    return job.catch_up(_read_stream(spark, data_dir, "measure_updates"))


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count updates, missing scores and late arrivals by day and measure, after deduplication."""
    job = FeedMonitor(spark, scratch_dir(spark, "monitor"))
    return job.catch_up(_read_stream(spark, data_dir, "measure_updates"))


def stream_bottleneck_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per published ED time at least 25% above the hospital's warehouse baseline."""
    job = BottleneckAlerts(
        spark, scratch_dir(spark, "alerts"), *read_warehouse_tables(spark, data_dir)
    )
    return job.catch_up(_read_stream(spark, data_dir, "measure_updates"))


def _read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, name), SCHEMAS[name])
