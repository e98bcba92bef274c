"""Strict date parsing, plus surrogate keys and sort keys for reporting periods.

Spark's parsers accept more formats than the files allow, so each format is enforced with a regex.
Year 0000 does not exist in the calendar and is rejected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SOURCE_DATE = r"\A\d\d/\d\d/(?!0000)\d{4}\z"
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"

# Spark stores a date as a 32-bit day count.
_DAY_RANGE = 2**32


def parse_source_date(text: Column) -> Column:
    """Parse a strict MM/dd/yyyy date. Return null for other formats and invalid dates."""
    iso_text = F.concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    return F.when(text.rlike(_SOURCE_DATE), iso_text.try_cast("date"))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date. Return null for other formats and invalid dates."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def date_key(date: Column | str = "start_date") -> Column:
    """Return a reporting period's surrogate key: its start date as a yyyyMMdd integer."""
    return (
        F.year(date).cast("bigint") * 10000 + F.month(date) * 100 + F.dayofmonth(date)
    )


def period_order() -> Column:
    """Return a numeric sort key that orders periods by ``end_date``, then ``start_date``.

    Unlike a struct of the two dates it has a fixed width, so "latest period" aggregates run as
    hash aggregates and need no sort.
    """
    return F.unix_date("end_date") * _DAY_RANGE + F.unix_date("start_date")


def period_end(period_col: str) -> Column:
    """Extract the ``end_date`` from a :func:`period_order` sort key column."""
    return F.date_from_unix_date(F.rint(F.col(period_col) / _DAY_RANGE).cast("int"))


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ to exact decimal epoch seconds, regardless of session time zone."""
    return (F.col(timestamp_col) - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
        "decimal(18, 6)"
    )
