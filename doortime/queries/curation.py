"""Queries that inspect the landing extracts and run the standardization job."""

from pyspark.sql import DataFrame, SparkSession

from doortime.jobs.quarantine import quarantine_table
from doortime.jobs.standardize import read_curated, standardize
from doortime.operators.frames import create_report_df
from doortime.plans import curated, profiling
from doortime.queries.inputs import read_landing_tables
from doortime.schema import HOSPITAL_TABLE, MEASURE_TABLE, WAREHOUSE_TABLES, TableSpec
from doortime.sources.tables import read_table
from doortime.sources.workspace import scratch_dir


def standardize_landing_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standardization job and return a row count reconciliation for both extracts."""
    extracts = dict(zip(WAREHOUSE_TABLES, read_landing_tables(spark, data_dir)))
    return create_report_df(
        spark, standardize(spark, extracts, scratch_dir(spark, "curated"))
    )


def standardize_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the curated hospital table: one cleaned row per facility."""
    return _curate(
        spark, HOSPITAL_TABLE, read_table(spark, data_dir, "landing_hospitals")
    )


def standardize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the curated measure table: one typed row per facility, measure and period."""
    return _curate(
        spark, MEASURE_TABLE, read_table(spark, data_dir, "landing_measures")
    )


def landing_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the landing extracts for empty tables, null keys and duplicate keys."""
    return curated.build_landing_report(*read_landing_tables(spark, data_dir))


def rejected_measure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the landing rows that a strict run rejects, each with its reason."""
    rejected_df = curated.faulty_measures(
        read_table(spark, data_dir, "landing_measures")
    )
    return quarantine_table(
        spark, scratch_dir(spark, "curated"), MEASURE_TABLE.name
    ).replace(rejected_df)


def duplicate_measure_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate measure keys in the landing extract and whether their scores differ."""
    return profiling.find_duplicate_measure_keys(
        read_table(spark, data_dir, "landing_measures")
    )


def _curate(spark: SparkSession, table: TableSpec, extract: DataFrame) -> DataFrame:
    curated_dir = scratch_dir(spark, "curated")
    standardize(spark, {table: extract}, curated_dir)
    return read_curated(spark, curated_dir, table)
