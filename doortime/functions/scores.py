"""Parsers for the score column, which mixes minutes, percentages, labels and null markers."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from doortime.measures import (
    ED_MEASURES,
    MISSING_SCORE_MARKERS,
    TIME_MEASURES,
    Measure,
    ScoreKind,
)

_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_CASE_COUNT = r"\A\d{1,9}\z"


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with optional sign and exponent. Return null otherwise.

    A plain cast would also accept ``NaN``, ``Infinity``, ``12d`` and hexadecimal.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(number) < math.inf), number)


def is_available(score: Column) -> Column:
    """Check whether a trimmed score is present. Never null; malformed text counts as available."""
    return score.isNotNull() & ~score.isin(*MISSING_SCORE_MARKERS)


def is_measure(measures: Iterable[Measure]) -> Column:
    """Check whether the row's ``measure_id`` exactly matches one of the given measures."""
    return F.col("measure_id").isin([measure.id for measure in measures])


def minutes(score: Column) -> Column:
    """Parse the score as a number for time measures. Return null for all other rows."""
    return F.when(is_measure(TIME_MEASURES), parse_decimal(score))


def reported_value(measure: Measure) -> Column:
    """Return a typed row's score for this measure as a number or label, or null if unavailable."""
    if measure.kind is ScoreKind.MINUTES:
        value = F.col("score_numeric")
    elif measure.kind is ScoreKind.NUMBER:
        value = parse_decimal(F.col("score_raw"))
    else:
        value = F.col("score_raw")
    return F.when(F.col("score_available"), value)


def case_count(sample_size: Column) -> Column:
    """Parse a score's sample size. Values like ``<11`` or ``1,204`` become 0 and get no weight."""
    return F.when(
        sample_size.rlike(_CASE_COUNT), sample_size.try_cast("bigint")
    ).otherwise(0)


def measure_category(measure_id: Column) -> Column:
    """Look up a measure id's category in the measure catalogue. Return null for unknown ids."""
    return F.coalesce(
        *[F.when(measure_id == item.id, item.category) for item in ED_MEASURES]
    )
