"""Queries that track ED times across reporting periods."""

from pyspark.sql import DataFrame, SparkSession

from doortime.plans import plausibility, trends
from doortime.queries.inputs import read_warehouse_measures, read_warehouse_tables


def rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national and in-state ranks for each time measure and period."""
    return trends.rank_history(*read_warehouse_tables(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each time score with the same period in the previous year."""
    return trends.year_over_year_change(read_warehouse_measures(spark, data_dir))


def state_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's ED time with the national median, by period."""
    return trends.state_trend(*read_warehouse_tables(spark, data_dir))


def persistent_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hospitals in the slowest decile for three or more consecutive reports."""
    return trends.persistent_bottlenecks(read_warehouse_measures(spark, data_dir))


def facility_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend in minutes per year for each hospital and time measure."""
    return trends.facility_trend(read_warehouse_measures(spark, data_dir))


def freak_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers: time scores over three times or under a third of the hospital's typical score."""
    return plausibility.find_outlier_scores(read_warehouse_measures(spark, data_dir))


def approx_minute_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate quartiles and 95th percentile for each time measure and period."""
    return trends.approximate_quantiles(read_warehouse_measures(spark, data_dir))
