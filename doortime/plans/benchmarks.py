"""Hospital benchmarks that identify where to intervene. Each reads columns of the hospital mart."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doortime.measures import DELAY_MEASURES, NUMERIC_MEASURES, UNKNOWN
from doortime.operators.frames import (
    expand_to_grains,
    explode_variants,
    create_literal_df,
    null_safe_join,
    union_by_name,
)
from doortime.operators.ranking import (
    descending_rank,
    mean,
    quantile,
    value_count,
    build_frequency_table,
)
from doortime.sources.workspace import materialize

# Tukey's fences: an outlier lies this many interquartile ranges beyond a quartile.
OUTLIER_IQR_MULTIPLIER = 1.5

GEOGRAPHY_GRAINS = {"county": ("state", "county"), "state": ("state",), "national": ()}


def volume_peer_benchmark(mart: DataFrame) -> DataFrame:
    """Rank each hospital within its ED volume group, with peer quartiles and an outlier flag."""
    minutes = F.col("ed_minutes")
    hospitals = mart.select("facility_id", "ed_volume", "ed_minutes").dropna()
    frequencies = build_frequency_table(hospitals, "ed_minutes", by=["ed_volume"])
    quartiles = frequencies.groupBy("ed_volume").agg(
        quantile("ed_minutes", 0.25).alias("peer_q1"),
        quantile("ed_minutes", 0.5).alias("peer_median"),
        quantile("ed_minutes", 0.75).alias("peer_q3"),
    )
    ranks = frequencies.select(
        "ed_volume",
        minutes,
        F.col("n_total").alias("peers"),
        descending_rank().alias("peer_rank"),
    )
    margin = (F.col("peer_q3") - F.col("peer_q1")) * OUTLIER_IQR_MULTIPLIER
    peer_stats = null_safe_join(ranks, quartiles, ["ed_volume"]).withColumn(
        "is_outlier",
        ~minutes.between(F.col("peer_q1") - margin, F.col("peer_q3") + margin),
    )
    return null_safe_join(hospitals, peer_stats, ["ed_volume", "ed_minutes"])


def patient_weighted_rollup(mart: DataFrame) -> DataFrame:
    """Roll up mean ED time by county, state and nation, unweighted and weighted by ``cases``."""
    county_totals = (
        mart.filter(F.isnotnull("ed_minutes"))
        .groupBy("state", "county")
        .agg(
            F.count("*").alias("facilities"),
            F.sum("cases").alias("cases"),
            F.sum("ed_minutes").alias("minutes"),
            F.sum(F.col("ed_minutes") * F.col("cases")).alias("case_minutes"),
        )
    )
    return (
        expand_to_grains(county_totals, GEOGRAPHY_GRAINS)
        .groupBy("grain", "state", "county")
        .agg(
            F.zeroifnull(F.sum("facilities")).alias("facilities"),
            F.zeroifnull(F.sum("cases")).alias("cases"),
            F.try_divide(F.sum("minutes"), F.sum("facilities")).alias("avg_minutes"),
            F.try_divide(F.sum("case_minutes"), F.sum("cases")).alias(
                "weighted_minutes"
            ),
        )
    )


def composite_bottleneck_index(mart: DataFrame) -> DataFrame:
    """Combine each hospital's four delay measures into one index and identify its worst measure.

    Minutes and percentages are normalized to percentile ranks (``standing``): the share of
    reporting hospitals that perform better. The index is their mean, so higher is worse.
    """
    indicators = explode_variants(
        {"indicator": index, "value": F.col(measure.column)}
        for index, measure in enumerate(DELAY_MEASURES)
    )
    values = mart.select("facility_id", indicators).filter(F.isnotnull("value"))
    percentile_ranks = build_frequency_table(values, "value", by=["indicator"]).select(
        "indicator", "value", (F.col("n_before") / F.col("n_total")).alias("standing")
    )
    measure_ranks = [
        F.max(F.when(F.col("indicator") == index, F.col("standing")))
        for index in range(len(DELAY_MEASURES))
    ]
    worst = F.greatest(*measure_ranks)
    worst_measure = F.coalesce(
        *[
            F.when(rank == worst, measure.id)
            for rank, measure in zip(measure_ranks, DELAY_MEASURES)
        ]
    )
    return (
        null_safe_join(values, percentile_ranks, ["indicator", "value"])
        .groupBy("facility_id")
        .agg(
            F.count("*").cast("int").alias("measures_used"),
            F.avg("standing").alias("bottleneck_index"),
            worst_measure.alias("worst_measure"),
            worst.alias("worst_standing"),
        )
    )


def intervention_targets(mart: DataFrame) -> DataFrame:
    """Rank hospitals by excess patient minutes: ED time above the national median times ``cases``.

    ``cumulative_share`` is the share of all excess time from hospitals at or above each rank.
    """
    ed_times = mart.select("facility_id", "state", "ed_minutes", "cases").dropna(
        subset="ed_minutes"
    )
    ed_times = materialize(ed_times, "timed")
    median = (
        build_frequency_table(ed_times, "ed_minutes")
        .agg(quantile("ed_minutes", 0.5))
        .first()[0]
    )
    excess = (F.col("ed_minutes") - F.lit(median)) * F.col("cases")
    targets = ed_times.withColumn("excess_minutes", excess).filter(
        F.col("excess_minutes") > 0
    )
    ranks = build_frequency_table(
        targets,
        "excess_minutes",
        carry=[F.sum("excess_minutes").alias("excess")],
        accumulate=["excess"],
    ).select(
        "excess_minutes",
        descending_rank().alias("target_rank"),
        (1 - F.col("excess_before") / F.col("excess_total")).alias("cumulative_share"),
    )
    return null_safe_join(targets, ranks, ["excess_minutes"])


def psych_gap_by_state(mart: DataFrame) -> DataFrame:
    """Summarize by state the within-hospital ED time gap between psychiatric and other patients."""
    gap = F.col("psych_minutes") - F.col("ed_minutes")
    gaps = mart.select("state", gap.alias("gap")).filter(F.isnotnull("gap"))
    return (
        build_frequency_table(gaps, "gap", by=["state"])
        .groupBy("state")
        .agg(
            value_count().alias("facilities"),
            F.sum(F.when(F.col("gap") > 0, F.col("n")).otherwise(0)).alias(
                "longer_facilities"
            ),
            mean("gap").alias("avg_gap_minutes"),
            quantile("gap", 0.5).alias("median_gap_minutes"),
            F.max("gap").alias("max_gap_minutes"),
        )
    )


def measure_correlations(mart: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of numeric measures over hospitals reporting both."""
    pairs = list(combinations(NUMERIC_MEASURES, 2))
    values = mart.select(
        explode_variants(
            {"pair": index, "a": F.col(first.column), "b": F.col(second.column)}
            for index, (first, second) in enumerate(pairs)
        )
    ).dropna()
    pair_ids = create_literal_df(mart.sparkSession, zip(range(len(pairs))), "pair int")

    def lookup_measure_id(position: int) -> Column:
        return F.lit([pair[position].id for pair in pairs])[F.col("pair")]

    # Floating-point error can give a constant column nonzero variance, so check its range instead.
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    return (
        union_by_name([values, pair_ids])
        .groupBy("pair")
        .agg(
            F.count("a").alias("facilities"),
            F.when(both_vary, correlation).alias("correlation"),
        )
        .select(
            lookup_measure_id(0).alias("measure_a"),
            lookup_measure_id(1).alias("measure_b"),
            "facilities",
            "correlation",
        )
    )


def diversion_alternatives(mart: DataFrame) -> DataFrame:
    """Return the county's fastest hospital and the minutes saved for each slower hospital.

    Faster hospitals are counted from the county's ED time frequency table to avoid a self-join.
    """
    county_key = ["state", "county"]
    hospitals = (
        mart.select("facility_id", *county_key, "ed_minutes")
        .dropna()
        .filter(F.col("county") != UNKNOWN)
    )
    faster_counts = (
        build_frequency_table(hospitals, "ed_minutes", by=county_key)
        .filter(F.col("n_before") > 0)
        .select(*county_key, "ed_minutes", F.col("n_before").alias("faster_neighbours"))
    )
    fastest = hospitals.groupBy(*county_key).agg(
        F.min(F.struct("ed_minutes", "facility_id")).alias("fastest")
    )
    alternatives = null_safe_join(faster_counts, fastest, county_key)
    return null_safe_join(
        hospitals, alternatives, [*county_key, "ed_minutes"], "inner"
    ).select(
        *hospitals.columns,
        "faster_neighbours",
        F.col("fastest.facility_id").alias("alternative_id"),
        (F.col("ed_minutes") - F.col("fastest.ed_minutes")).alias("minutes_saved"),
    )
