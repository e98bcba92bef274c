"""Plausibility checks for loaded rows that have already passed type and key validation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doortime.functions.scores import is_measure, parse_decimal
from doortime.measures import (
    ED_MEASURES,
    HEAD_CT,
    LEFT_WITHOUT_BEING_SEEN,
    TIME_MEASURES,
    VOLUME,
    VOLUME_LABELS,
)
from doortime.operators.frames import (
    explode_variants,
    null_safe_join,
    union_by_name,
    anti_join_aggregate,
)
from doortime.plans.trends import observations
from doortime.schema import MEASURE_ID_COLUMNS

MINUTES_PER_DAY = 24 * 60

# A score is an outlier if it is above or below the hospital's trimmed mean by more than this factor.
OUTLIER_FACTOR = 3
MIN_REPORTS = 5


def build_accepted_values_report(hospitals: DataFrame, fact: DataFrame) -> DataFrame:
    """Count the rows checked and the violations for each accepted-value and range rule.

    A rule evaluates to null on rows that it does not apply to.
    """
    score = F.col("score_raw")
    minutes = F.col("score_numeric")

    def build_score_rule(measure_filter: Column, is_valid: Column) -> Column:
        return F.when(
            measure_filter & F.col("score_available"), is_valid.eqNullSafe(True)
        )

    hospital_rules = {
        "state_is_two_capitals": F.col("state").rlike(r"\A[A-Z]{2}\z"),
        "zip_is_five_digits": F.col("zip_code").rlike(r"\A\d{5}\z"),
    }
    measure_rules = {
        "measure_is_listed": is_measure(ED_MEASURES),
        "period_runs_forward": F.col("start_date") <= F.col("end_date"),
        "volume_is_a_label": build_score_rule(
            is_measure([VOLUME]), score.isin(*VOLUME_LABELS)
        ),
        "percent_is_in_range": build_score_rule(
            is_measure([LEFT_WITHOUT_BEING_SEEN, HEAD_CT]),
            parse_decimal(score).between(0, 100),
        ),
        "time_is_within_a_day": build_score_rule(
            is_measure(TIME_MEASURES), (minutes > 0) & (minutes <= MINUTES_PER_DAY)
        ),
    }
    return union_by_name(
        [
            _apply_rules("warehouse_hospitals", hospitals, hospital_rules),
            _apply_rules("warehouse_measures", fact, measure_rules),
        ]
    )


def find_outlier_scores(fact: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Return the time scores that are outliers for their hospital and measure.

    ``usual_minutes`` is a trimmed mean that excludes the highest and lowest score, so an outlier does
    not skew its own baseline. ``is_latest`` flags the outliers that may affect a current rank.
    """
    scores = observations(fact)
    minutes = F.col("score_minutes")
    trimmed_sum = F.sum(minutes) - F.min(minutes) - F.max(minutes)
    series_stats = scores.groupBy(*MEASURE_ID_COLUMNS).agg(
        F.count("*").alias("reports"),
        F.try_divide(trimmed_sum, F.count("*") - 2).alias("usual_minutes"),
        F.min(minutes).alias("lowest"),
        F.max(minutes).alias("highest"),
        F.max("end_date").alias("last_end"),
    )

    def is_outlier(name: str) -> Column:
        baseline = F.col("usual_minutes")
        return ~F.col(name).between(baseline / factor, baseline * factor)

    # Few series contain an outlier, so filter to those before the join.
    has_outlier = (F.col("reports") >= MIN_REPORTS) & (
        is_outlier("lowest") | is_outlier("highest")
    )
    return (
        null_safe_join(
            scores, series_stats.filter(has_outlier), MEASURE_ID_COLUMNS, "inner"
        )
        .filter(is_outlier("score_minutes"))
        .withColumn("is_latest", F.col("end_date") == F.col("last_end"))
        .select(*scores.columns, "usual_minutes", "is_latest")
    )


def find_orphan_facilities(hospitals: DataFrame, fact: DataFrame) -> DataFrame:
    """Return reporting facilities that are missing from the hospital table, and so from every mart."""
    reporting_facilities = fact.groupBy("facility_id").agg(
        F.count("*").alias("row_count"),
        F.count_if("score_available").alias("available_rows"),
        F.min("end_date").alias("first_end_date"),
        F.max("end_date").alias("last_end_date"),
    )
    return anti_join_aggregate(reporting_facilities, hospitals.select("facility_id"))


def _apply_rules(
    table_name: str, df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    return df.withColumns(rules).agg(
        explode_variants(
            {
                "table_name": table_name,
                "rule_name": name,
                "rows_checked": F.count(name),
                "violations": F.count_if(~F.col(name)),
            }
            for name in rules
        )
    )
