"""ED time trends across reporting periods. The mart covers only the latest period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doortime.functions.scores import is_measure
from doortime.measures import ED_TIME, TIME_MEASURES, Measure
from doortime.operators.frames import null_safe_join
from doortime.operators.ranking import with_ranks
from doortime.operators.running import with_running_totals
from doortime.plans.kpis import ed_time_summary, in_slowest_decile
from doortime.schema import MEASURE_ID_COLUMNS, MEASURE_KEY, PERIOD_COLUMNS

DAYS_PER_YEAR = 365.25
MIN_STREAK_LENGTH = 3

# The sketch's rank error is at most 1/1000 of a group's rows.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# 29 February, encoded as an MMdd integer.
_LEAP_DAY = 229


def observations(
    fact: DataFrame, measures: Sequence[Measure] = TIME_MEASURES
) -> DataFrame:
    """Return the key and ``score_minutes`` of rows that have a score for the given time measures."""
    has_score = (
        is_measure(measures) & F.col("score_available") & F.isnotnull("score_numeric")
    )
    return fact.filter(has_score).select(
        *MEASURE_KEY, F.col("score_numeric").alias("score_minutes")
    )


def rank_history(hospitals: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute national and state ranks for every time measure and period."""
    group_keys = ["measure_id", *PERIOD_COLUMNS]
    scores = observations(fact).join(
        hospitals.select("facility_id", "state"), "facility_id"
    )
    ranked = with_ranks(
        scores,
        "score_minutes",
        {"national": group_keys, "state": [*group_keys, "state"]},
    )
    return ranked.select(
        *MEASURE_KEY,
        "state",
        "score_minutes",
        F.col("national_size").alias("ranked_facilities"),
        "national_rank",
        "state_rank",
    )


def year_over_year_change(fact: DataFrame) -> DataFrame:
    """Compare each time score with that of the period exactly one calendar year earlier, if any.

    Periods that differ only by whole years share a window partition of about one row per year.
    A period that starts or ends on 29 February is matched to the 28th, and is never a prior period.
    """
    month_days = [F.month(name) * 100 + F.dayofmonth(name) for name in PERIOD_COLUMNS]
    same_period_window = Window.partitionBy(
        *MEASURE_ID_COLUMNS,
        *[F.when(day == _LEAP_DAY, _LEAP_DAY - 1).otherwise(day) for day in month_days],
        F.year("end_date") - F.year("start_date"),
    )
    prior_year_window = same_period_window.orderBy(F.year("end_date")).rangeBetween(
        -1, -1
    )
    current = F.col("score_minutes")
    prior = F.col("prior_minutes")
    comparable_score = F.when(~F.lit(_LEAP_DAY).isin(month_days), current)
    return (
        observations(fact)
        .withColumn("prior_minutes", F.max(comparable_score).over(prior_year_window))
        .filter(prior.isNotNull())
        .withColumn("change_minutes", current - prior)
        .withColumn("change_pct", F.try_divide(100 * (current - prior), prior))
    )


def state_trend(hospitals: DataFrame, fact: DataFrame) -> DataFrame:
    """Summarize ED time by state and period, with the national median for each period."""
    counts = (
        observations(fact, [ED_TIME])
        .join(hospitals.select("facility_id", "state"), "facility_id")
        .groupBy("state", *PERIOD_COLUMNS, F.col("score_minutes").alias("ed_minutes"))
        .count()
    )
    state_summary = ed_time_summary(
        counts, ["state", *PERIOD_COLUMNS], F.col("count")
    ).drop("max_minutes")
    national_medians = ed_time_summary(counts, PERIOD_COLUMNS, F.col("count")).select(
        *PERIOD_COLUMNS, F.col("median_minutes").alias("national_median_minutes")
    )
    return null_safe_join(state_summary, national_medians, PERIOD_COLUMNS)


def persistent_bottlenecks(
    fact: DataFrame, min_streak: int = MIN_STREAK_LENGTH
) -> DataFrame:
    """Return facilities in a period's slowest decile for at least ``min_streak`` consecutive reports.

    A period without a score does not end a streak; only a report outside the slowest decile does.
    """
    ranked = with_ranks(
        observations(fact, [ED_TIME]), "score_minutes", {"period": PERIOD_COLUMNS}
    )
    is_slow = in_slowest_decile(F.col("period_rank"), F.col("period_size"))
    reports = ranked.select(
        "facility_id", *PERIOD_COLUMNS, (~is_slow).cast("bigint").alias("breaks")
    )
    # Gaps and islands: reports in the same streak have the same number of preceding breaks.
    streaks = (
        with_running_totals(
            reports,
            ["breaks"],
            by=["facility_id"],
            order=["end_date", "start_date"],
            segment=F.year("end_date"),
        )
        .groupBy("facility_id", "breaks_before", "breaks_total")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(F.col("breaks") == 0).alias("slow"),
        )
    )
    is_current = F.col("breaks_before") == F.col("breaks_total")
    return (
        streaks.groupBy("facility_id")
        .agg(
            F.sum("reports").alias("observations"),
            F.sum("slow").alias("slow_periods"),
            F.max("slow").alias("longest_streak"),
            F.max(F.when(is_current, F.col("slow")).otherwise(0)).alias(
                "current_streak"
            ),
        )
        .filter(F.col("longest_streak") >= min_streak)
    )


def facility_trend(fact: DataFrame) -> DataFrame:
    """Fit a least-squares line of score against end date for each facility and time measure.

    A line is fitted only where there are at least three distinct end dates.
    """
    day = F.unix_date("end_date").cast("bigint")
    first = F.min(day)
    last = F.max(day)
    count = F.count("*")
    # Expanded form of sum((day - first) * (last - day)). It is positive exactly when some day lies
    # strictly between the endpoints, which avoids the extra shuffle of a distinct count.
    interior_weight = (
        (first + last) * F.sum(day) - F.sum(day * day) - count * first * last
    )
    slope = F.regr_slope("score_minutes", day)
    average = F.avg("score_minutes")
    return (
        observations(fact)
        .groupBy(*MEASURE_ID_COLUMNS)
        .agg(
            count.alias("observations"),
            average.alias("avg_minutes"),
            (slope * DAYS_PER_YEAR).alias("minutes_per_year"),
            (average + slope * (last - F.avg(day))).alias("fitted_last_minutes"),
            interior_weight.alias("inner_days"),
        )
        .filter(F.col("inner_days") > 0)
        .drop("inner_days")
    )


def approximate_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate quartiles and the 95th percentile per time measure and period from one mergeable sketch."""
    percentiles = F.percentile_approx(
        "score_minutes", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        observations(fact)
        .groupBy("measure_id", *PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("facilities"),
            *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
