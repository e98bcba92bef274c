"""Dashboard KPIs. Each takes the hospital mart, or just the columns it needs.

Hospitals are weighted equally regardless of size, nulls are ignored and results are not rounded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doortime.measures import (
    LEFT_WITHOUT_BEING_SEEN,
    PSYCH_TIME,
    TRANSFER_TIME,
    Measure,
)
from doortime.operators.frames import expand_to_grains, null_safe_join
from doortime.operators.ranking import (
    descending_rank,
    mean,
    quantile,
    filter_top_ranked,
    value_count,
    build_frequency_table,
)
from doortime.sources.workspace import materialize

TOP_COUNT = 10

DASHBOARD_GRAINS = {
    "state_volume": ("state", "ed_volume"),
    "state": ("state",),
    "volume": ("ed_volume",),
    "national": (),
}


def ed_time_summary(
    hospitals: DataFrame, by: Sequence[str] = (), weight: Column | int = 1
) -> DataFrame:
    """Compute the count, mean, exact median and max of ``ed_minutes``, keeping all-null groups."""
    return (
        build_frequency_table(hospitals, "ed_minutes", by=by, weight=weight)
        .groupBy(*by)
        .agg(
            value_count().alias("facilities"),
            mean("ed_minutes").alias("avg_minutes"),
            quantile("ed_minutes", 0.5).alias("median_minutes"),
            F.max("ed_minutes").alias("max_minutes"),
        )
    )


def national_ed_time(mart: DataFrame) -> DataFrame:
    """Return the headline KPI: one row with the national mean and median of hospital ED times."""
    return ed_time_summary(mart).drop("max_minutes")


def state_comparison(mart: DataFrame) -> DataFrame:
    """Summarize ED times by state. Hospitals with a null state form their own group."""
    return ed_time_summary(mart, ["state"])


def facility_ed_time(mart: DataFrame) -> DataFrame:
    """Return each hospital's ED time with the national mean."""
    national_avg = mart.agg(F.avg("ed_minutes")).scalar()
    return mart.select(
        "facility_id",
        "name",
        "state",
        "ed_minutes",
        national_avg.alias("national_avg_minutes"),
    )


def national_average(mart: DataFrame, measure: Measure, name: str) -> DataFrame:
    """Return one row with a measure's reporting hospital count and its mean, aliased as ``name``."""
    return mart.agg(
        F.count(measure.column).alias("facilities"), F.avg(measure.column).alias(name)
    )


def volume_mix(mart: DataFrame) -> DataFrame:
    """Compute the count and share of hospitals per volume label, without normalizing labels."""
    label_counts = (
        mart.filter(F.isnotnull("ed_volume"))
        .groupBy("ed_volume")
        .agg(F.count("*").alias("facilities"))
    )
    total_labelled = label_counts.agg(F.sum("facilities")).scalar()
    return label_counts.withColumn("share", F.col("facilities") / total_labelled)


def slowest_in_nation(mart: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return the ``count`` slowest hospitals nationally. Ties are kept, so there may be more."""
    hospitals = mart.select("facility_id", "name", "state", "ed_minutes")
    slowest = filter_top_ranked(hospitals, "ed_minutes", count, "national_rank")
    return slowest.select("national_rank", *hospitals.columns).sort(
        "national_rank", "facility_id"
    )


def slowest_in_states(mart: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return the ``count`` slowest hospitals per state, ties included, with their national rank."""
    hospitals = mart.select("facility_id", "name", "state", "ed_minutes")
    slowest = filter_top_ranked(
        hospitals, "ed_minutes", count, "state_rank", by=["state"]
    )
    frequencies = build_frequency_table(
        hospitals.filter(F.isnotnull("ed_minutes")), "ed_minutes"
    )
    sort_columns = ["state", "state_rank", "facility_id"]
    return (
        null_safe_join(slowest, frequencies, ["ed_minutes"])
        .select(
            *sort_columns,
            "name",
            "ed_minutes",
            descending_rank().alias("national_rank"),
        )
        .sort(sort_columns)
    )


def in_slowest_decile(rank: Column, total_count: Column) -> Column:
    """Check if ``rank`` is in the slowest decile of ``total_count`` rows. Ties share a result."""
    return rank * 10 <= total_count


def bottleneck_concentration(mart: DataFrame) -> DataFrame:
    """Compute each state's count and share of hospitals in the slowest national decile."""
    count, is_slow = F.col("count"), F.col("is_slow")
    state_counts = (
        mart.filter(F.isnotnull("ed_minutes")).groupBy("state", "ed_minutes").count()
    )
    frequencies = build_frequency_table(
        state_counts, "ed_minutes", weight=count
    ).withColumn("is_slow", in_slowest_decile(descending_rank(), F.col("n_total")))
    states = (
        null_safe_join(state_counts, frequencies, ["ed_minutes"])
        .groupBy("state")
        .agg(
            F.sum(count).alias("facilities"),
            F.sum(F.when(is_slow, count).otherwise(0)).alias("slow_facilities"),
        )
    )
    states = materialize(states, "states")
    slow_count = F.col("slow_facilities")
    return states.withColumns(
        {
            "slow_rate": slow_count / F.col("facilities"),
            "share_of_slow": F.try_divide(
                slow_count, states.agg(F.sum(slow_count)).scalar()
            ),
        }
    )


def dashboard_cube(mart: DataFrame) -> DataFrame:
    """Compute all KPIs by state and volume label, with subtotals and a grand total.

    Hospitals are pre-aggregated by state, volume and ED time. Only these partial aggregates are
    materialized and expanded to the four grains.
    """
    avg_columns = [
        measure.column
        for measure in (PSYCH_TIME, TRANSFER_TIME, LEFT_WITHOUT_BEING_SEEN)
    ]
    aggregations = {
        "facilities": F.count("*"),
        **{f"{name}_sum": F.sum(name) for name in avg_columns},
        **{f"{name}_count": F.count(name) for name in avg_columns},
    }
    pre_aggregated = mart.groupBy("state", "ed_volume", "ed_minutes").agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    group_key = ["grain", "state", "ed_volume"]
    frequencies = build_frequency_table(
        expand_to_grains(materialize(pre_aggregated, "cells"), DASHBOARD_GRAINS),
        "ed_minutes",
        by=group_key,
        weight=F.col("facilities"),
        carry=[F.sum(name).alias(name) for name in aggregations],
    )
    return frequencies.groupBy(*group_key).agg(
        F.zeroifnull(F.sum("facilities")).alias("facilities"),
        value_count().alias("reporting_facilities"),
        mean("ed_minutes").alias("avg_ed_minutes"),
        quantile("ed_minutes", 0.5).alias("median_ed_minutes"),
        *[
            F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
                f"avg_{name}"
            )
            for name in avg_columns
        ],
    )
