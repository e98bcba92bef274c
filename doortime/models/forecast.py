"""Forecasts of each hospital's next ED time, evaluated on its most recent report.

The most recent report is held out. Models are trained on the earlier reports, each with features
from its own history only, so held-out scores cannot leak into any forecast.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doortime.functions.dates import period_order
from doortime.measures import ED_TIME
from doortime.operators.frames import null_safe_join
from doortime.operators.regression import (
    compute_cross_products,
    fit_logistic_regression,
    linear_prediction,
)
from doortime.operators.running import with_previous, with_running_totals
from doortime.plans.trends import observations
from doortime.sources.workspace import materialize

SLOW_THRESHOLD_MINUTES = 240
MIN_HISTORY = 3

_HALF_LIFE_DAYS = 180

# Clip ratios to a factor of two in either direction so that outliers cannot dominate a fit.
_LOG_RATIO_LIMIT = math.log(2)


def forecast_ed_time(fact: DataFrame) -> DataFrame:
    """Forecast the held-out ED time of each facility with at least three earlier reports."""
    holdout = _compute_forecasts(fact).filter(
        F.col("held_out") & (F.col("history") >= MIN_HISTORY)
    )
    return holdout.select(
        "facility_id",
        "end_date",
        "previous_minutes",
        "actual_minutes",
        "predicted_minutes",
    )


def predict_bottleneck_risk(
    fact: DataFrame, slow_minutes: float = SLOW_THRESHOLD_MINUTES
) -> DataFrame:
    """Predict the probability that each held-out ED time exceeds ``slow_minutes``.

    Fits a logistic regression on the forecast's margin over the threshold. A second feature, the
    margin divided by history length, lets the model discount forecasts from short histories.
    """
    margin = _clipped_log_ratio(F.col("predicted_minutes"), F.lit(slow_minutes))
    features = {"margin": margin, "unsure_margin": margin / F.col("history")}
    samples = _compute_forecasts(fact).withColumns(
        {
            **features,
            "previously_slow": F.col("previous_minutes") > slow_minutes,
            "was_slow": F.col("actual_minutes") > slow_minutes,
        }
    )
    log_odds = linear_prediction(
        fit_logistic_regression(
            samples.filter(~F.col("held_out")), "was_slow", list(features)
        )
    )
    return samples.filter("held_out").select(
        "facility_id",
        "end_date",
        "previously_slow",
        "was_slow",
        (1 / (1 + F.exp(-log_odds))).alias("risk"),
    )


def build_forecast_features(fact: DataFrame) -> DataFrame:
    """Build features from a facility's earlier reports, for every report except its first.

    Features are derived from running totals, which are computed in parallel by year.
    """
    reports = observations(fact, [ED_TIME]).select(
        "facility_id", "end_date", period_order().alias("period"), "score_minutes"
    )
    latest = reports.groupBy("facility_id").agg(
        F.max("period").alias("last_period"), F.max("end_date").alias("last_end")
    )
    # Only relative weights matter. The epsilon keeps centuries-old weights from underflowing to 0.
    weight = F.pow(0.5, F.datediff("last_end", "end_date") / _HALF_LIFE_DAYS) + 1e-200
    terms = {
        "reports": F.lit(1),
        "weight": weight,
        "weighted": weight * F.col("score_minutes"),
    }
    window_args = {
        "by": ["facility_id"],
        "order": ["period"],
        "segment": F.year("end_date"),
    }
    running_totals = with_running_totals(
        materialize(
            null_safe_join(reports, latest, ["facility_id"]).withColumns(terms),
            "reports",
        ),
        [*terms, "score_minutes"],
        **window_args,
    )
    return (
        with_previous(
            materialize(running_totals, "reports"), "score_minutes", **window_args
        )
        .filter(F.col("reports_before") > 0)
        .select(
            "facility_id",
            "end_date",
            F.col("score_minutes").alias("actual_minutes"),
            (F.col("period") == F.col("last_period")).alias("held_out"),
            F.col("reports_before").alias("history"),
            F.col("score_minutes_previous").alias("previous_minutes"),
            (F.col("score_minutes_before") / F.col("reports_before")).alias(
                "mean_minutes"
            ),
            (F.col("weighted_before") / F.col("weight_before")).alias("recent_minutes"),
        )
    )


def _compute_forecasts(fact: DataFrame) -> DataFrame:
    """Compute ``predicted_minutes`` as the recency-weighted mean times a fitted correction."""
    baseline = F.col("recent_minutes")
    features = {
        "last_step": _clipped_log_ratio(F.col("previous_minutes"), baseline),
        "long_run": _clipped_log_ratio(F.col("mean_minutes"), baseline),
    }
    samples = materialize(build_forecast_features(fact), "cases").withColumns(
        {**features, "change": _clipped_log_ratio(F.col("actual_minutes"), baseline)}
    )
    training_stats = compute_cross_products(
        samples.filter(~F.col("held_out")), [*features, "change"]
    )
    correction = F.exp(linear_prediction(training_stats.fit("change", list(features))))
    return samples.withColumn("predicted_minutes", baseline * correction)


def _clipped_log_ratio(minutes: Column, baseline: Column) -> Column:
    log_ratio = F.log(F.greatest(minutes, F.lit(1)) / F.greatest(baseline, F.lit(1)))
    return F.greatest(
        F.lit(-_LOG_RATIO_LIMIT), F.least(log_ratio, F.lit(_LOG_RATIO_LIMIT))
    )
