"""Data coverage for the KPIs: reporting completeness and reasons for missing scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.functions.dates import period_end
from doortime.measures import ED_MEASURES
from doortime.operators.frames import explode_variants, null_safe_join
from doortime.plans.mart import aggregate_by_facility, latest_value

STALE_AFTER_DAYS = 365


def reporting_completeness(hospitals: DataFrame, fact: DataFrame) -> DataFrame:
    """Count hospitals per state and measure by the status of their latest score.

    A score is available, unavailable or never reported. An available score is also ``stale`` if
    its period ended more than a year before the latest period in the table.
    """
    flags = [
        latest_value(measure, "score_available").alias(measure.column)
        for measure in ED_MEASURES
    ]
    statuses = explode_variants(
        {
            "measure_id": measure.id,
            "flag": F.col(measure.column),
            "period": F.col(measure.period_column),
        }
        for measure in ED_MEASURES
    )
    available = F.col("flag")
    age_days = F.datediff(fact.agg(F.max("end_date")).scalar(), period_end("period"))
    return (
        hospitals.join(
            aggregate_by_facility(fact, ED_MEASURES, *flags), "facility_id", "left"
        )
        .select("state", statuses)
        .withColumn("age", age_days)
        .groupBy("state", "measure_id")
        .agg(
            F.count("*").alias("facilities"),
            F.count_if(available).alias("available"),
            F.count_if(~available).alias("unavailable"),
            F.count_if(available.isNull()).alias("never_reported"),
            F.count_if(available & (F.col("age") > STALE_AFTER_DAYS)).alias("stale"),
        )
        .withColumn("available_share", F.col("available") / F.col("facilities"))
    )


def missing_score_reasons(fact: DataFrame) -> DataFrame:
    """Count the footnote codes on unavailable scores per measure and year.

    Rows without a code are grouped under null. A row may have several codes, so the shares for a
    measure and year can sum to more than 1.
    """
    group_key = ["measure_id", "end_year"]
    codes = F.array_distinct(F.array_remove(F.split(F.trim("footnote"), " *, *"), ""))
    unavailable = fact.filter(~F.col("score_available")).select(
        "facility_id",
        "measure_id",
        F.year("end_date").alias("end_year"),
        codes.alias("codes"),
    )
    totals = unavailable.groupBy(*group_key).agg(F.count("*").alias("missing_rows"))
    reasons = (
        unavailable.withColumn("footnote_code", F.explode_outer("codes"))
        .groupBy(*group_key, "footnote_code")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("facility_id").alias("facilities"),
        )
    )
    return null_safe_join(reasons, totals, group_key).select(
        *reasons.columns, (F.col("row_count") / F.col("missing_rows")).alias("share")
    )
