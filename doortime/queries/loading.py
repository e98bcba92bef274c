"""Queries that validate staged records and load them into the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from doortime.jobs.load import load_files
from doortime.plans.warehouse import find_load_errors
from doortime.schema import HOSPITAL_TABLE, MEASURE_TABLE, WAREHOUSE_TABLES, TableSpec
from doortime.sources.catalog import table_name
from doortime.sources.records import repartition_for_parsing
from doortime.sources.tables import read_table
from doortime.sources.workspace import scratch_dir

# Each scratch load repoints the same two tables at its own files to avoid growing the catalog.
_NAMESPACE = "doortime_scratch"


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both tables and return their row counts with the files loaded and aborted."""
    return _load(spark, data_dir, WAREHOUSE_TABLES)


def load_staged_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the typed hospital table, rejecting any file with an invalid record."""
    return _load_staged_table(spark, data_dir, HOSPITAL_TABLE)


def load_staged_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the typed measure table, rejecting any file with an invalid record."""
    return _load_staged_table(spark, data_dir, MEASURE_TABLE)


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each staged record and field that fails validation and aborts its file's load."""
    return find_load_errors(_read_staged_records(spark, data_dir))


def _read_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(read_table(spark, data_dir, "staged_records"))


def _load_staged_table(
    spark: SparkSession, data_dir: str, table: TableSpec
) -> DataFrame:
    _load(spark, data_dir, [table])
    return spark.table(table_name(_NAMESPACE, table))


def _load(spark: SparkSession, data_dir: str, tables: Sequence[TableSpec]) -> DataFrame:
    records = _read_staged_records(spark, data_dir)
    return load_files(
        records, _NAMESPACE, location=scratch_dir(spark, "warehouse"), tables=tables
    )
