"""ED times adjusted for reporting period, number of reports, state and volume."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.functions.dates import period_order
from doortime.measures import ED_TIME
from doortime.operators.effects import fit_effects, compute_unit_levels
from doortime.operators.frames import null_safe_join
from doortime.plans.trends import observations
from doortime.sources.workspace import materialize


def period_adjusted_ed_time(fact: DataFrame) -> DataFrame:
    """Return each facility's ED time adjusted for nationwide period effects.

    An unadjusted mean is biased low for a hospital that reported only in quiet years. Facility
    levels and period effects are fitted jointly by least squares, with effects that average zero.
    """
    cells = observations(fact, [ED_TIME]).select(
        F.col("facility_id").alias("unit"),
        period_order().alias("category"),
        F.lit(1).alias("n"),
        F.col("score_minutes").alias("total"),
    )
    return compute_unit_levels(cells, fit_effects(cells)).toDF(
        "facility_id", "observations", "avg_minutes", "adjusted_minutes"
    )


def expected_ed_time(mart: DataFrame) -> DataFrame:
    """Return each hospital's expected ED time given its state and volume, and its excess time."""
    hospitals = mart.select("facility_id", "state", "ed_volume", "ed_minutes")
    hospitals = materialize(hospitals.dropna(subset="ed_minutes"), "timed")
    cells = (
        hospitals.groupBy("state", "ed_volume")
        .agg(F.count("*"), F.sum("ed_minutes"))
        .toDF("unit", "category", "n", "total")
    )
    effects = fit_effects(cells)
    fitted = null_safe_join(
        null_safe_join(cells, effects, ["category"]),
        compute_unit_levels(cells, effects),
        ["unit"],
    )
    expected = fitted.select(
        F.col("unit").alias("state"),
        F.col("category").alias("ed_volume"),
        (F.col("level") + F.col("effect")).alias("expected_minutes"),
    )
    return null_safe_join(hospitals, expected, ["state", "ed_volume"]).withColumn(
        "excess_minutes", F.col("ed_minutes") - F.col("expected_minutes")
    )


def reliability_adjusted_ed_time(fact: DataFrame) -> DataFrame:
    """Shrink each facility's mean ED time toward the national mean, more so with fewer reports.

    Scores are modelled as a national mean plus a normal facility effect plus normal noise. The
    likelihood depends only on a few sufficient statistics per distinct report count. N reports give
    fewer than sqrt(2N) distinct counts, so the statistics are collected to the driver and no
    further pass is needed.
    """
    count = F.col("observations")
    average = F.col("avg_minutes")
    facility_stats = (
        observations(fact, [ED_TIME])
        .groupBy("facility_id")
        .agg(
            F.count("*").alias("observations"),
            F.avg("score_minutes").alias("avg_minutes"),
            F.var_pop("score_minutes").alias("variance"),
            (F.min("score_minutes") < F.max("score_minutes")).alias("varies"),
        )
    )
    stats = facility_stats.groupBy(count).agg(
        F.count("*"),
        F.avg(average),
        F.var_pop(average),
        F.sum(F.when(F.col("varies"), count * F.col("variance")).otherwise(0)),
    )
    grand_mean, noise_ratio = _fit_max_likelihood(
        np.array(sorted(stats.collect())).reshape(-1, 5)
    )
    reliability = count / (count + noise_ratio)
    return facility_stats.select(
        "facility_id",
        count,
        average,
        reliability.alias("reliability"),
        (reliability * average + (1 - reliability) * grand_mean).alias(
            "adjusted_minutes"
        ),
    )


def _fit_max_likelihood(stats: np.ndarray) -> tuple[float, float]:
    """Estimate the national mean and noise-to-facility variance ratio by maximum likelihood.

    For a given ratio, the optimal mean and noise variance have closed forms. The profile likelihood
    is one-dimensional but may be multimodal, so it is maximized by coarse-to-fine grid search.
    """
    n_reports, n_facilities, means, variances, within_ss = stats.T
    if not within_ss.any():
        return 0.0, 0.0

    def profile_loss(log_ratio: float) -> tuple[float, float]:
        signal = n_reports * np.exp(-log_ratio)
        weights = n_facilities * n_reports / (1 + signal)
        grand_mean = weights @ means / weights.sum()
        unexplained = (
            weights @ (variances + (means - grand_mean) ** 2) / within_ss.sum()
        )
        return (
            n_facilities @ (n_reports * np.log1p(unexplained) + np.log1p(signal)),
            grand_mean,
        )

    best, width = 0.0, 60.0
    while width > 1e-9:
        best = min(
            np.linspace(best - width, best + width, 401),
            key=lambda x: profile_loss(x)[0],
        )
        width /= 100
    return float(profile_loss(best)[1]), float(np.exp(best))
