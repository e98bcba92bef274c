"""Extend the emergency care model to other conditions in the same source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doortime.functions.dates import date_key, period_order
from doortime.functions.scores import is_available, is_measure, parse_decimal
from doortime.functions.text import trimmed
from doortime.measures import (
    ED_TIME,
    ELECTRONIC,
    EMERGENCY,
    MODELLED_CONDITIONS,
    SEPSIS,
)
from doortime.plans.curated import (
    deduplicate_measures,
    standardize_hospitals,
    clean_measures,
)
from doortime.plans.star import hospital_dimension, measure_dimension
from doortime.schema import (
    HOSPITAL_ATTRIBUTES,
    HOSPITAL_COLUMNS,
    MEASURE_KEY,
    PERIOD_COLUMNS,
)

CONDITION_MEASURE_KEY = ("condition_name", "measure_id")
CONDITION_FACT_KEY = ("condition_name", *MEASURE_KEY)

# Sorting by measure first keeps the long measure names adjacent, improving shuffle compression.
_MEASURE_FIRST_KEY = ("measure_id", "facility_id", "condition_name", *PERIOD_COLUMNS)

# Placeholder ID shared by all emergency measures that the mart does not use.
_UNUSED_PLACEHOLDER = "*"


def condition_fact(
    source: DataFrame,
    conditions: Sequence[str] = MODELLED_CONDITIONS,
    *,
    latest_only: bool = False
) -> DataFrame:
    """Build a fact table with one typed row per condition, facility, measure and period.

    Non-emergency conditions have no measure catalogue, so ``score_value`` is set for every numeric
    score. ``latest_only`` keeps only the latest period of each facility's measures.
    """
    score = F.col("score")
    filtered = source.filter(F.col("condition_name").isin(*conditions))
    key = _MEASURE_FIRST_KEY if latest_only else (*MEASURE_KEY, "condition_name")
    return deduplicate_measures(filtered, key, latest_only=latest_only).select(
        *CONDITION_FACT_KEY,
        date_key().alias("date_key"),
        score.alias("score_raw"),
        is_available(score).alias("score_available"),
        parse_decimal(score).alias("score_value"),
        "sample_size",
        "footnote",
    )


def build_condition_hospital_dimension(
    source: DataFrame, conditions: Sequence[str]
) -> DataFrame:
    """Build the condition fact's hospital dimension, including facilities with no emergency rows."""
    # Facility attributes repeat on every row, so drop exact duplicates before sorting.
    hospitals = (
        _select_candidate_rows(source, conditions).select(*HOSPITAL_COLUMNS).distinct()
    )
    return hospital_dimension(standardize_hospitals(hospitals))


def build_condition_measure_dimension(
    source: DataFrame, conditions: Sequence[str]
) -> DataFrame:
    """Build one dimension row per condition and measure, using the name that sorts first."""
    return measure_dimension(
        _select_candidate_rows(source, conditions), CONDITION_MEASURE_KEY
    )


def mask_unused_values(source: DataFrame) -> DataFrame:
    """Null out source values that do not affect :func:`condition_mart`.

    Sample sizes and footnotes only break ties between equal scores. Emergency measures other than
    ED time only ensure their facility appears in the mart. One row is enough, so they share an ID.
    """
    is_unused = (F.col("condition_name") == EMERGENCY) & (
        trimmed("measure_id") != ED_TIME.id
    )
    null_string = F.lit(None).cast("string")
    return source.withColumns(
        {
            "measure_id": F.when(is_unused, _UNUSED_PLACEHOLDER).otherwise(
                F.col("measure_id")
            ),
            "measure_name": F.when(is_unused, null_string).otherwise(
                F.col("measure_name")
            ),
            "score": F.when(is_unused, null_string).otherwise(F.col("score")),
            "sample_size": null_string,
            "footnote": null_string,
        }
    )


def condition_mart(fact: DataFrame, *, latest_only: bool = False) -> DataFrame:
    """Return each facility's latest ED time and its mean latest sepsis and electronic scores.

    Set ``latest_only`` if :func:`condition_fact` has already dropped the earlier periods.
    """

    def value_for_condition(condition: str) -> Column:
        return F.when(F.col("condition_name") == condition, F.col("value"))

    if latest_only:
        latest = fact.withColumnRenamed("score_value", "value")
    else:
        grouped = fact.groupBy("facility_id", *CONDITION_MEASURE_KEY)
        latest = grouped.agg(F.max_by("score_value", period_order()).alias("value"))
    return latest.groupBy("facility_id").agg(
        F.max(F.when(is_measure([ED_TIME]), value_for_condition(EMERGENCY))).alias(
            "ed_minutes"
        ),
        F.count(value_for_condition(SEPSIS)).alias("sepsis_measures"),
        F.avg(value_for_condition(SEPSIS)).alias("sepsis_avg_score"),
        F.count(value_for_condition(ELECTRONIC)).alias("electronic_measures"),
        F.avg(value_for_condition(ELECTRONIC)).alias("electronic_avg_score"),
    )


def _select_candidate_rows(source: DataFrame, conditions: Sequence[str]) -> DataFrame:
    """Return the fact's cleaned input rows before deduplication, with their facility attributes."""
    filtered = source.filter(F.col("condition_name").isin(*conditions))
    return clean_measures(filtered, *HOSPITAL_ATTRIBUTES).dropna(
        subset=list(MEASURE_KEY)
    )
