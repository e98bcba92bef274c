"""Monitor the health of the measure update feed and alert on sudden increases in ED time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.functions.dates import epoch_seconds, period_end
from doortime.functions.scores import is_measure
from doortime.measures import ED_TIME
from doortime.plans.mart import build_unranked_mart

DAILY_KEY = ("published_day", "measure_id")
LATE_AFTER_SECONDS = 24 * 60 * 60
ALERT_RATIO = 1.25


def arrivals(updates: DataFrame) -> DataFrame:
    """Select the monitoring columns for each update. Clock skew can make the lag negative."""
    lag = epoch_seconds("received_at") - epoch_seconds("published_at")
    return updates.select(
        "update_id",
        F.col("published_at").cast("date").alias("published_day"),
        "measure_id",
        "score_available",
        lag.cast("double").alias("lag_seconds"),
    )


def daily_counts(distinct_arrivals: DataFrame) -> DataFrame:
    """Aggregate update volume, missing scores and lateness per measure and publication day."""
    return distinct_arrivals.groupBy(*DAILY_KEY).agg(
        F.count("*").alias("updates"),
        F.count_if(~F.col("score_available")).alias("unavailable_updates"),
        F.count_if(F.col("lag_seconds") > LATE_AFTER_SECONDS).alias("late_updates"),
        F.max("lag_seconds").alias("max_lag_seconds"),
    )


def merge_daily_counts(counts: DataFrame) -> DataFrame:
    """Merge partial :func:`daily_counts` results from disjoint sets of updates."""
    sums = [
        F.sum(name).alias(name)
        for name in ("updates", "unavailable_updates", "late_updates")
    ]
    return counts.groupBy(*DAILY_KEY).agg(
        *sums, F.max("max_lag_seconds").alias("max_lag_seconds")
    )


def compute_baselines(hospitals: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return each hospital's latest loaded ED time and period end, where that time is positive."""
    return (
        build_unranked_mart(hospitals, loaded, [ED_TIME])
        .filter(F.col("ed_minutes") > 0)
        .select(
            "facility_id",
            "state",
            period_end(ED_TIME.period_column).alias("baseline_end"),
            F.col("ed_minutes").alias("baseline_minutes"),
        )
    )


def published_ed_times(updates: DataFrame) -> DataFrame:
    """Return the updates that report an ED time."""
    return updates.filter(is_measure([ED_TIME]) & F.col("score_available")).select(
        "update_id",
        "published_at",
        "facility_id",
        "end_date",
        F.col("score_numeric").alias("ed_minutes"),
    )


def detect_alerts(
    ed_times: DataFrame, baselines: DataFrame, ratio: float = ALERT_RATIO
) -> DataFrame:
    """Return ED times of at least ``ratio`` times the baseline, ignoring pre-baseline periods."""
    return (
        ed_times.join(baselines, "facility_id")
        .filter(F.col("end_date") >= F.col("baseline_end"))
        .filter(F.col("ed_minutes") >= F.col("baseline_minutes") * ratio)
        .select(
            "update_id",
            "published_at",
            "facility_id",
            "state",
            "end_date",
            "ed_minutes",
            "baseline_minutes",
        )
    )
