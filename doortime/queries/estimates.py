"""Model-based queries: adjusted times, forecasts, peer groups and record linkage."""

from pyspark.sql import DataFrame, SparkSession

from doortime.measures import (
    ED_TIME,
    LEFT_WITHOUT_BEING_SEEN,
    PROFILE_MEASURES,
    TIME_MEASURES,
    VOLUME,
)
from doortime.models import adjustment, forecast, imputation, linkage, profiles
from doortime.queries.inputs import (
    read_warehouse_hospitals,
    read_warehouse_measures,
    build_mart_for_measures,
)
from doortime.sources.tables import read_table


def period_adjusted_ed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each hospital's ED time for the national effects of its reporting periods."""
    return adjustment.period_adjusted_ed_time(read_warehouse_measures(spark, data_dir))


def reliability_adjusted_ed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each hospital's ED time toward the national level when it has few reports."""
    return adjustment.reliability_adjusted_ed_time(
        read_warehouse_measures(spark, data_dir)
    )


def expected_ed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's expected ED time given its state and volume, with the residual."""
    return adjustment.expected_ed_time(
        build_mart_for_measures(spark, data_dir, VOLUME, ED_TIME)
    )


def forecast_ed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each hospital's latest ED time, holding out the actual value."""
    return forecast.forecast_ed_time(read_warehouse_measures(spark, data_dir))


def predict_bottleneck_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk that each hospital's latest ED time (held out) exceeds four hours."""
    return forecast.predict_bottleneck_risk(read_warehouse_measures(spark, data_dir))


def impute_missing_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every time measure for each hospital from its other measures."""
    mart = build_mart_for_measures(
        spark, data_dir, VOLUME, *TIME_MEASURES, LEFT_WITHOUT_BEING_SEEN
    )
    return imputation.impute_missing_minutes(mart)


def similar_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hospital's five nearest neighbors by ED, psychiatric and transfer minutes."""
    return profiles.find_similar_facilities(
        build_mart_for_measures(spark, data_dir, *PROFILE_MEASURES)
    )


def cluster_facility_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hospitals into four clusters by ED, psychiatric and transfer minutes."""
    return profiles.cluster_profiles(
        build_mart_for_measures(spark, data_dir, *PROFILE_MEASURES)
    )


def link_renumbered_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group facility IDs linked, directly or transitively, by telephone number or address."""
    return linkage.link_renumbered_facilities(read_warehouse_hospitals(spark, data_dir))


def match_misspelled_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hospitals listed under multiple IDs by fuzzy matching names and addresses."""
    return linkage.match_misspelled_facilities(
        read_warehouse_hospitals(spark, data_dir)
    )


def match_hospital_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group manually entered listings with the loaded hospitals or listings they duplicate."""
    listings = read_table(spark, data_dir, "hospital_listings")
    return linkage.match_misspelled_facilities(
        read_warehouse_hospitals(spark, data_dir).unionByName(listings)
    )
