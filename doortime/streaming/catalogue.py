"""Registry of streaming jobs and their inputs."""

from typing import NamedTuple

from pyspark.sql import SparkSession

from doortime.jobs.load import warehouse_table
from doortime.jobs.quarantine import InvalidRowPolicy
from doortime.schema import (
    LANDING_MEASURE_COLUMNS,
    MEASURE_TABLE,
    SOURCE_COLUMNS,
    WAREHOUSE_TABLES,
    TableSpec,
)
from doortime.sources.tables import SCHEMAS
from doortime.streaming import deliveries, extracts, updates
from doortime.streaming.base import StreamJob, read_parquet_stream, read_csv_stream


class StreamSpec(NamedTuple):
    """A job's class, input table, CSV columns (if supported) and required warehouse tables."""

    job: type[StreamJob]
    arriving: str
    csv_columns: tuple[str, ...] = ()
    loaded: tuple[TableSpec, ...] = ()
    checks_rules: bool = False


STREAMS = {
    "ingest": StreamSpec(extracts.IngestStream, "care_extract", SOURCE_COLUMNS),
    "standardize": StreamSpec(
        extracts.StandardizeStream, "landing_measures", LANDING_MEASURE_COLUMNS
    ),
    "deliveries": StreamSpec(
        deliveries.DeliveryStream,
        "source_files",
        loaded=WAREHOUSE_TABLES,
        checks_rules=True,
    ),
    "merge": StreamSpec(
        updates.MeasureMergeStream,
        "measure_updates",
        loaded=(MEASURE_TABLE,),
        checks_rules=True,
    ),
    "states": StreamSpec(
        updates.StateComparisonStream, "measure_updates", loaded=WAREHOUSE_TABLES
    ),
    "monitor": StreamSpec(updates.FeedMonitor, "measure_updates"),
    "alerts": StreamSpec(
        updates.BottleneckAlerts, "measure_updates", loaded=WAREHOUSE_TABLES
    ),
}


def run_stream(
    spark: SparkSession,
    name: str,
    arrivals: str,
    folder: str,
    *,
    warehouse_dir: str | None = None,
    csv: bool = False,
    strict: bool = False,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Run the named job from :data:`STREAMS` on the files at ``arrivals`` and return the job."""
    spec = STREAMS[name]
    if spec.loaded and not warehouse_dir:
        raise ValueError(f"The {name} stream needs the folder of the warehouse tables")
    if csv and not spec.csv_columns:
        raise ValueError(f"The {name} stream reads only Parquet files")
    if strict and not spec.checks_rules:
        raise ValueError(f"The {name} stream has no strict mode")
    if csv:
        stream = read_csv_stream(
            spark, arrivals, spec.csv_columns, files_per_batch=files_per_batch
        )
    else:
        stream = read_parquet_stream(
            spark, arrivals, SCHEMAS[spec.arriving], files_per_batch=files_per_batch
        )
    warehouse_dfs = [
        warehouse_table(spark, warehouse_dir, table).read() for table in spec.loaded
    ]
    job = spec.job(
        spark,
        folder,
        *warehouse_dfs,
        **({"on_fault": InvalidRowPolicy.STOP} if strict else {}),
    )
    job.run(stream, interval)
    return job
