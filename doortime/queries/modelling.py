"""Queries that build the star schema and the marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doortime.jobs import conditions
from doortime.jobs.health import DataQualityError
from doortime.jobs.model import TEST_REPORT, StarSchema
from doortime.jobs.refresh import full_refresh
from doortime.operators.frames import create_literal_df, union_by_name
from doortime.plans import plausibility, star
from doortime.queries.inputs import (
    read_warehouse_hospitals,
    read_warehouse_measures,
    read_warehouse_tables,
)
from doortime.session import map_concurrently
from doortime.sources.tables import read_table, table_path
from doortime.sources.workspace import scratch_dir


def full_refresh_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all four layers from the source and return the ranked hospital mart."""
    source_path = table_path(data_dir, "care_extract")
    return full_refresh(
        spark, source_path, scratch_dir(spark, "refresh"), source_format="parquet"
    )


def refresh_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dimensions, fact table and mart, and return their data quality results."""
    report_rows = [
        (
            name,
            row_count,
            violations.get("date_key_shared", violations["key_unique"]),
            orphan_count,
        )
        for name, row_count, orphan_count, violations in _create_scratch_star_schema(
            spark
        ).refresh(*read_warehouse_tables(spark, data_dir))
    ]
    report_schema = (
        "table_name string, row_count bigint, duplicate_keys bigint, orphan_rows bigint"
    )
    return create_literal_df(spark, report_rows, report_schema)


def publish_tested_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to publish the star schema in strict and lenient modes, and return all test results."""
    tables = read_warehouse_tables(spark, data_dir)

    def try_publish(mode: str) -> DataFrame:
        star_schema = _create_scratch_star_schema(spark)
        published = True
        try:
            star_schema.publish_if_sound(*tables, strict=mode == "strict")
        except DataQualityError:
            published = False
        report = star_schema.read(TEST_REPORT)
        return report.select(
            F.lit(mode).alias("run_mode"), "*", F.lit(published).alias("published")
        )

    return union_by_name(
        map_concurrently(spark, ["strict", "lenient"], try_publish).values()
    )


def hospital_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each hospital's latest measures into columns and add national and in-state ranks."""
    hospitals, measures = read_warehouse_tables(spark, data_dir)
    dimension = star.hospital_dimension(hospitals)
    fact = star.build_measure_fact(measures)
    return _create_scratch_star_schema(spark).build_mart(dimension, fact)


def fact_ed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: one row per facility, measure and period, with its date key."""
    measures = read_warehouse_measures(spark, data_dir)
    return _create_scratch_star_schema(spark).build_fact(
        measures, star.date_dimension(measures)
    )


def dim_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hospital dimension."""
    return _create_scratch_star_schema(spark).build_hospital_dimension(
        read_warehouse_hospitals(spark, data_dir)
    )


def dim_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the measure dimension, including each measure's category."""
    return _create_scratch_star_schema(spark).build_measure_dimension(
        read_warehouse_measures(spark, data_dir)
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension with one row per reporting period."""
    return _create_scratch_star_schema(spark).build_date_dimension(
        read_warehouse_measures(spark, data_dir)
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loaded and incoming measure rows with an unknown facility, measure or period."""
    updates = read_table(spark, data_dir, "measure_updates")
    return star.build_relationship_report(
        *read_warehouse_tables(spark, data_dir), updates
    )


def orphan_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities that have measures but no hospital record, so are excluded from the marts."""
    return plausibility.find_orphan_facilities(*read_warehouse_tables(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded states, ZIP codes, periods and scores outside their accepted values."""
    return plausibility.build_accepted_values_report(
        *read_warehouse_tables(spark, data_dir)
    )


def multi_condition_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fact table for emergency care, sepsis care and electronic quality measures."""
    source_df = read_table(spark, data_dir, "care_extract")
    return conditions.build_condition_fact(
        _create_scratch_star_schema(spark), source_df
    )


def multi_condition_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's latest ED time with its mean sepsis and electronic quality scores."""
    source_df = read_table(spark, data_dir, "care_extract")
    return conditions.build_condition_mart(
        _create_scratch_star_schema(spark), source_df
    )


def multi_condition_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three-condition star schema and return its dimensions with fact row counts."""
    star_schema = _create_scratch_star_schema(spark)
    conditions.refresh_condition_star(
        star_schema, read_table(spark, data_dir, "care_extract")
    )
    fact = star_schema.read(conditions.FACT)
    dimensions = union_by_name(
        star_schema.read(name)
        .join(fact.groupBy(*join_keys).count(), list(join_keys))
        .select(
            F.lit(name.removeprefix("condition_")).alias("table_name"),
            "count",
            *star_schema.read(name).columns,
        )
        for name, join_keys in conditions.DIMENSION_KEYS.items()
    )
    return dimensions.withColumn("fact_rows", F.col("count")).drop("count")


def _create_scratch_star_schema(spark: SparkSession) -> StarSchema:
    return StarSchema(spark, scratch_dir(spark, "star"))
