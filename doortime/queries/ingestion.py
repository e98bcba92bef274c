"""Queries that inspect the raw source data and run the ingest job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doortime.jobs.ingest import accept_deliveries, ingest, read_landing
from doortime.operators.frames import union_by_name
from doortime.plans import landing, profiling
from doortime.schema import SOURCE_COLUMNS
from doortime.sources import deliveries
from doortime.sources.tables import read_table
from doortime.sources.workspace import scratch_dir


def ingest_ed_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job and return both landing extracts as read back from their files."""
    landing_dir = scratch_dir(spark, "landing")
    ingest(read_table(spark, data_dir, "care_extract"), landing_dir)
    extracts = zip(("hospital", "measure"), read_landing(spark, landing_dir))
    combined_df = union_by_name(
        df.withColumn("extract_name", F.lit(name)) for name, df in extracts
    )
    return combined_df.select("extract_name", *SOURCE_COLUMNS)


def read_source_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered CSV files, parsing each with its own header."""
    source_files = deliveries.from_contents(read_table(spark, data_dir, "source_files"))
    return accept_deliveries(source_files, scratch_dir(spark, "landing"))


def read_source_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV files delivered in blocks, using all cores regardless of file size."""
    source_files = deliveries.from_blocks(read_table(spark, data_dir, "source_blocks"))
    df = accept_deliveries(source_files, scratch_dir(spark, "landing"))
    return df.withColumnRenamed("file_id", "file_name")


def source_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate and unexpected header names in each delivered file."""
    source_files = deliveries.from_contents(read_table(spark, data_dir, "source_files"))
    return deliveries.detect_header_drift(source_files.headers)


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier delivery and do not need to be ingested."""
    return profiling.find_duplicate_deliveries(
        read_table(spark, data_dir, "source_files")
    )


def ingest_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five ingest checks on the raw source and report which would abort a strict run."""
    return landing.build_ingest_report(read_table(spark, data_dir, "care_extract"))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each stage from the source to the curated tables."""
    return profiling.stage_row_counts(read_table(spark, data_dir, "care_extract"))


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, padding, cardinality and length for each source column."""
    return profiling.profile_columns(read_table(spark, data_dir, "care_extract"))


def score_kind_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count numeric, label, placeholder and missing scores by condition and measure."""
    return profiling.profile_score_kinds(read_table(spark, data_dir, "care_extract"))


def facility_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities whose source rows have conflicting names, locations or phone numbers."""
    return profiling.find_attribute_conflicts(
        read_table(spark, data_dir, "care_extract")
    )


def approx_reporting_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct facilities in a delivery, by state and condition."""
    return profiling.estimate_distinct_facilities(
        read_table(spark, data_dir, "care_extract")
    )


def approx_heavy_submitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities that account for at least 1.5% of all source rows."""
    return profiling.find_heavy_submitters(read_table(spark, data_dir, "care_extract"))
