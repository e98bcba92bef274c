"""The hospital mart: each facility's latest measures pivoted to columns, with its bottleneck ranks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doortime.functions.dates import period_order
from doortime.functions.scores import case_count, is_measure, reported_value
from doortime.measures import ED_MEASURES, ED_TIME, Measure, ScoreKind
from doortime.operators.ranking import with_ranks
from doortime.plans.star import DIMENSION_COLUMNS

RANK_COLUMNS = ("national_rank", "state_rank")


def latest_value(measure: Measure, value: Column | str) -> Column:
    """Return ``value`` from the measure's latest row, as an aggregate for :func:`aggregate_by_facility`.

    A null stays null. Falling back to an older score would make it look current.
    """
    return F.max_by(value, measure.period_column)


def aggregate_by_facility(
    fact: DataFrame, measures: Sequence[Measure], *aggregates: Column
) -> DataFrame:
    """Return one row per facility with the given aggregates and each measure's latest period.

    The measure filter is pushed down to the scan, and partial aggregation limits each map task's
    output to one row per facility.
    """
    period = period_order()
    periods = {
        measure.period_column: F.when(is_measure([measure]), period)
        for measure in measures
    }
    return (
        fact.filter(is_measure(measures))
        .withColumns(periods)
        .groupBy("facility_id")
        .agg(*aggregates, *[F.max(name).alias(name) for name in periods])
    )


def pivot_measures(
    fact: DataFrame, measures: Sequence[Measure] = ED_MEASURES, *, cases: bool = False
) -> DataFrame:
    """Pivot the fact table to one row per facility, with each measure's latest value and period.

    ``cases`` adds the case count for the ED time.
    """
    values_df = fact.withColumns(
        {
            measure.column: F.when(is_measure([measure]), reported_value(measure))
            for measure in measures
        }
    )
    aggregates = {m.column: latest_value(m, m.column).alias(m.column) for m in measures}
    if cases:
        aggregates["cases"] = latest_value(
            ED_TIME, case_count(F.col("sample_size"))
        ).alias("cases")
    labels = [measure for measure in measures if measure.kind is ScoreKind.LABEL]
    if len(labels) in (0, len(measures)):
        return aggregate_by_facility(values_df, measures, *aggregates.values())

    # Spark uses sort-based aggregation for strings. Split out the few label rows so only they are sorted.
    labels_df = aggregate_by_facility(
        values_df, labels, *[aggregates.pop(m.column) for m in labels]
    )
    return aggregate_by_facility(values_df, measures, *aggregates.values()).join(
        labels_df.select("facility_id", *[measure.column for measure in labels]),
        "facility_id",
        "left",
    )


def build_unranked_mart(
    hospitals: DataFrame,
    fact: DataFrame,
    measures: Sequence[Measure],
    *,
    cases: bool = False
) -> DataFrame:
    """Build an unranked mart with every hospital and its latest values for the given measures."""
    return hospitals.join(
        pivot_measures(fact, measures, cases=cases), "facility_id", "left"
    )


def build_mart_inputs(hospitals: DataFrame, fact: DataFrame) -> DataFrame:
    """Join the hospital dimension and the pivoted fact table into one mart input row per facility.

    Later updates can be merged into these rows without rescanning the fact table. Facilities not
    yet ``listed`` in the dimension are kept in case their dimension row arrives late.
    """
    listed_hospitals = hospitals.withColumn("listed", F.lit(True))
    return listed_hospitals.join(pivot_measures(fact), "facility_id", "full")


def build_ranked_mart(inputs: DataFrame, rank_by: Measure = ED_TIME) -> DataFrame:
    """Build the mart from stored :func:`build_mart_inputs`. The slowest ranks first; nulls are unranked."""
    columns = [*DIMENSION_COLUMNS, *[measure.column for measure in ED_MEASURES]]
    hospitals = inputs.filter("listed").select(columns)
    ranked = with_ranks(hospitals, rank_by.column, {"national": [], "state": ["state"]})
    return ranked.select(*columns, *RANK_COLUMNS)
