"""Helpers that read tables from a data directory and prepare them as plan inputs."""

from pyspark.sql import DataFrame, SparkSession

from doortime.jobs.load import warehouse_table
from doortime.measures import Measure
from doortime.plans.mart import build_unranked_mart
from doortime.plans.star import hospital_dimension
from doortime.schema import HOSPITAL_TABLE, MEASURE_TABLE, TableSpec
from doortime.sources.tables import read_table


def read_landing_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the hospital and measure landing extracts."""
    return (
        read_table(spark, data_dir, "landing_hospitals"),
        read_table(spark, data_dir, "landing_measures"),
    )


def read_warehouse_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_warehouse_table(spark, data_dir, "warehouse_hospitals", HOSPITAL_TABLE)


def read_warehouse_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_warehouse_table(spark, data_dir, "warehouse_measures", MEASURE_TABLE)


def read_warehouse_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the hospital and measure warehouse tables."""
    return read_warehouse_hospitals(spark, data_dir), read_warehouse_measures(
        spark, data_dir
    )


def build_mart_for_measures(
    spark: SparkSession, data_dir: str, *measures: Measure, cases: bool = False
) -> DataFrame:
    """Build the unranked mart for only the given measures, to avoid reading rows for the others.

    ``cases`` adds the case count for each hospital's ED time.
    """
    hospitals, fact = read_warehouse_tables(spark, data_dir)
    return build_unranked_mart(
        hospital_dimension(hospitals), fact, measures, cases=cases
    )


def _read_warehouse_table(
    spark: SparkSession, data_dir: str, name: str, table: TableSpec
) -> DataFrame:
    """Read the load job's output if ``data_dir`` contains it, otherwise the named input table."""
    stored_table = warehouse_table(spark, data_dir, table)
    if stored_table.exists():
        return stored_table.read().select(*table.columns)
    return read_table(spark, data_dir, name)
