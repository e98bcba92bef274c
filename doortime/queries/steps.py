"""Individual batch job steps, for previewing a rule's effect without writing any data.

Cleaning rule queries list each distinct input with its output and row count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doortime.functions import dates, scores, text
from doortime.functions.text import trimmed
from doortime.measures import ED_MEASURES, ED_TIME
from doortime.operators.checks import (
    NOT_EMPTY,
    NOT_NULL,
    UNIQUE_KEY,
    build_check_report,
)
from doortime.operators.frames import union_by_name
from doortime.operators.ranking import with_ranks
from doortime.plans import curated, landing, mart, star, warehouse
from doortime.plans.profiling import summarize_rule_effect
from doortime.queries.inputs import (
    read_landing_tables,
    read_warehouse_hospitals,
    read_warehouse_measures,
    read_warehouse_tables,
    build_mart_for_measures,
)
from doortime.schema import LANDING_MEASURE_COLUMNS, PERIOD_COLUMNS, WAREHOUSE_TABLES
from doortime.sources.tables import read_table


def filter_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows that match the ingest job's emergency department filter."""
    return landing.filter_by_conditions(read_table(spark, data_dir, "care_extract"))


def project_measure_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ingest job's measure extract."""
    return landing.measure_extract(
        landing.select_rows_with_ids(filter_condition(spark, data_dir))
    )


def dedup_hospital_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ingest job's hospital extract, deduplicated by facility ID."""
    return landing.build_hospital_extract(
        landing.select_rows_with_ids(filter_condition(spark, data_dir))
    )


def normalize_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the landing measure columns and convert blank values to null."""
    df = read_table(spark, data_dir, "landing_measures")
    return df.select(text.trimmed_columns(*LANDING_MEASURE_COLUMNS))


def dedup_measure_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate landing rows by facility, measure and period."""
    return curated.deduplicate_measures(read_table(spark, data_dir, "landing_measures"))


def trim_facility_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw and curated facility names."""
    df = read_table(spark, data_dir, "landing_hospitals")
    return summarize_rule_effect(
        df, ["facility_name"], curated_name=trimmed("facility_name")
    )


def normalize_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw and curated state codes."""
    df = read_table(spark, data_dir, "landing_hospitals")
    return summarize_rule_effect(
        df, ["state"], curated_state=text.state_code(trimmed("state"))
    )


def pad_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ZIP codes before and after padding or truncating to five characters."""
    df = read_table(spark, data_dir, "landing_hospitals")
    return summarize_rule_effect(
        df, ["zip_code"], curated_zip=text.five_digit_zip(trimmed("zip_code"))
    )


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counties and telephone numbers before and after filling missing values."""
    return summarize_rule_effect(
        read_table(spark, data_dir, "landing_hospitals"),
        ["county", "telephone_number"],
        curated_county=text.or_unknown(trimmed("county")),
        curated_telephone=text.or_unknown(trimmed("telephone_number")),
    )


def flag_score_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw scores with their availability flags."""
    df = read_table(spark, data_dir, "landing_measures")
    return summarize_rule_effect(
        df, ["score"], score_available=scores.is_available(trimmed("score"))
    )


def parse_score_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each measure's trimmed scores with their parsed values in minutes."""
    df = normalize_blanks(spark, data_dir)
    return summarize_rule_effect(
        df, ["measure_id", "score"], score_numeric=scores.minutes(F.col("score"))
    )


def parse_period_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw reporting periods with their parsed start and end dates."""
    return summarize_rule_effect(
        read_table(spark, data_dir, "landing_measures"),
        PERIOD_COLUMNS,
        first_day=dates.parse_source_date(trimmed("start_date")),
        last_day=dates.parse_source_date(trimmed("end_date")),
    )


def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each landing extract is non-empty."""
    return _run_landing_checks(spark, data_dir, NOT_EMPTY)


def check_keys_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landing rows with a missing or unparseable value, per key column."""
    return _run_landing_checks(spark, data_dir, NOT_NULL)


def check_keys_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys in each landing extract."""
    return _run_landing_checks(spark, data_dir, UNIQUE_KEY)


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count audit for the current warehouse tables."""
    return union_by_name(
        map(
            warehouse.row_count,
            read_warehouse_tables(spark, data_dir),
            WAREHOUSE_TABLES,
        )
    )


def stg_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of the warehouse hospital table."""
    return star.stage_hospitals(read_warehouse_hospitals(spark, data_dir))


def stg_ed_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of the warehouse measure table."""
    return star.stage_measures(read_warehouse_measures(spark, data_dir))


def classify_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List loaded measure IDs with their categories to identify rows with unrecognized IDs."""
    category = scores.measure_category(F.col("measure_id"))
    return summarize_rule_effect(
        read_warehouse_measures(spark, data_dir),
        ["measure_id"],
        measure_category=category,
    )


def derive_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List loaded start dates with their date keys to show the size of each fact partition."""
    return summarize_rule_effect(
        read_warehouse_measures(spark, data_dir),
        ["start_date"],
        date_key=dates.date_key(),
    )


def pivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest measures per facility, including facilities not in the hospital table."""
    pivoted_df = mart.pivot_measures(read_warehouse_measures(spark, data_dir))
    return pivoted_df.select(
        "facility_id", *[measure.column for measure in ED_MEASURES]
    )


def rank_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's national ED time rank and the number of hospitals ranked."""
    hospitals = build_mart_for_measures(spark, data_dir, ED_TIME).select(
        "facility_id", "ed_minutes"
    )
    return with_ranks(hospitals, "ed_minutes", {"national": []})


def rank_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's in-state ED time rank and the number ranked in that state."""
    hospitals = build_mart_for_measures(spark, data_dir, ED_TIME).select(
        "facility_id", "state", "ed_minutes"
    )
    return with_ranks(hospitals, "ed_minutes", {"state": ["state"]})


def _run_landing_checks(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    hospitals, measures = read_landing_tables(spark, data_dir)
    rules = curated.landing_rules(hospitals, measures, allow_repeats=rule != UNIQUE_KEY)
    return (
        build_check_report(*rules).filter(F.col("rule_name") == rule).drop("check_no")
    )
