"""Dashboard KPIs, rankings and benchmarks based on each hospital's latest values."""

from pyspark.sql import DataFrame, SparkSession

from doortime.jobs.dashboard import CUBE, refresh_panel
from doortime.jobs.model import StarSchema
from doortime.measures import (
    DELAY_MEASURES,
    ED_TIME,
    LEFT_WITHOUT_BEING_SEEN,
    NUMERIC_MEASURES,
    PSYCH_TIME,
    TRANSFER_TIME,
    VOLUME,
)
from doortime.plans import benchmarks, coverage, kpis
from doortime.queries.inputs import (
    read_warehouse_measures,
    read_warehouse_tables,
    build_mart_for_measures,
)
from doortime.sources.workspace import scratch_dir


def refresh_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all KPIs by state and volume label, with subtotals and a grand total."""
    star = StarSchema(spark, scratch_dir(spark, "star"))
    return refresh_panel(
        star, CUBE, build_mart_for_measures(spark, data_dir, VOLUME, *DELAY_MEASURES)
    )


def kpi_national_ed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national mean and median of hospital ED times."""
    return kpis.national_ed_time(build_mart_for_measures(spark, data_dir, ED_TIME))


def kpi_facility_ed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hospital's ED time with the national mean."""
    return kpis.facility_ed_time(build_mart_for_measures(spark, data_dir, ED_TIME))


def kpi_transfer_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national mean ED wait for a transfer, in minutes."""
    mart = build_mart_for_measures(spark, data_dir, TRANSFER_TIME)
    return kpis.national_average(mart, TRANSFER_TIME, "avg_minutes")


def kpi_psych_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national mean ED time for psychiatric patients, in minutes."""
    return kpis.national_average(
        build_mart_for_measures(spark, data_dir, PSYCH_TIME), PSYCH_TIME, "avg_minutes"
    )


def kpi_left_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national mean percentage of patients who left without being seen."""
    return kpis.national_average(
        build_mart_for_measures(spark, data_dir, LEFT_WITHOUT_BEING_SEEN),
        LEFT_WITHOUT_BEING_SEEN,
        "avg_pct",
    )


def kpi_state_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and maximum ED time for each state."""
    return kpis.state_comparison(build_mart_for_measures(spark, data_dir, ED_TIME))


def kpi_volume_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of reporting hospitals by volume label."""
    return kpis.volume_mix(build_mart_for_measures(spark, data_dir, VOLUME))


def top_bottlenecks_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nation's ten slowest emergency departments, and any that tie with them."""
    return kpis.slowest_in_nation(build_mart_for_measures(spark, data_dir, ED_TIME))


def top_bottlenecks_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's ten slowest emergency departments, and any that tie with them."""
    return kpis.slowest_in_states(build_mart_for_measures(spark, data_dir, ED_TIME))


def bottleneck_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution by state of hospitals in the slowest national decile."""
    return kpis.bottleneck_concentration(
        build_mart_for_measures(spark, data_dir, ED_TIME)
    )


def volume_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each hospital against peers with the same volume label and flag outliers."""
    return benchmarks.volume_peer_benchmark(
        build_mart_for_measures(spark, data_dir, VOLUME, ED_TIME)
    )


def patient_weighted_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ED time from county to national level, weighted by each score's case count."""
    return benchmarks.patient_weighted_rollup(
        build_mart_for_measures(spark, data_dir, ED_TIME, cases=True)
    )


def composite_bottleneck_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's composite score over four delay KPIs, along with its worst KPI."""
    return benchmarks.composite_bottleneck_index(
        build_mart_for_measures(spark, data_dir, *DELAY_MEASURES)
    )


def intervention_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hospitals by the patient minutes they would save by reaching the national median."""
    return benchmarks.intervention_targets(
        build_mart_for_measures(spark, data_dir, ED_TIME, cases=True)
    )


def psych_gap_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the within-hospital ED time gap between psychiatric and other patients, by state."""
    return benchmarks.psych_gap_by_state(
        build_mart_for_measures(spark, data_dir, ED_TIME, PSYCH_TIME)
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of the numeric measures across hospitals."""
    return benchmarks.measure_correlations(
        build_mart_for_measures(spark, data_dir, *NUMERIC_MEASURES)
    )


def diversion_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest ED in each slower hospital's county as an ambulance diversion option."""
    return benchmarks.diversion_alternatives(
        build_mart_for_measures(spark, data_dir, ED_TIME)
    )


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hospitals with a usable, current score by state and measure."""
    return coverage.reporting_completeness(*read_warehouse_tables(spark, data_dir))


def missing_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the footnote codes that explain missing scores, by measure and year."""
    return coverage.missing_score_reasons(read_warehouse_measures(spark, data_dir))
