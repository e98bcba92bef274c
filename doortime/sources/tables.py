"""Read Parquet tables from a data directory with explicit schemas, avoiding schema inference."""

from pyspark.sql import DataFrame, SparkSession

from doortime.schema import (
    HOSPITAL_TABLE,
    LANDING_MEASURE_COLUMNS,
    MEASURE_TABLE,
    SOURCE_COLUMNS,
    build_string_schema,
)
from doortime.sources.files import join

_UPDATE_METADATA_SCHEMA = (
    "update_id bigint, published_at timestamp_ntz, received_at timestamp_ntz"
)

SCHEMAS = {
    "source_files": "file_id bigint, file_name string, content string",
    "source_blocks": "block_id bigint, file_name string, content string",
    "care_extract": build_string_schema(SOURCE_COLUMNS),
    "landing_hospitals": HOSPITAL_TABLE.schema,
    "landing_measures": build_string_schema(LANDING_MEASURE_COLUMNS),
    "staged_records": "file_id bigint, record_no bigint, target_table string, record_text string",
    "warehouse_hospitals": HOSPITAL_TABLE.schema,
    "hospital_listings": HOSPITAL_TABLE.schema,
    "warehouse_measures": MEASURE_TABLE.schema,
    "hospital_updates": f"{_UPDATE_METADATA_SCHEMA}, {HOSPITAL_TABLE.schema}",
    "measure_updates": f"{_UPDATE_METADATA_SCHEMA}, {MEASURE_TABLE.schema}",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``: either a single Parquet file or a directory."""
    return join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
