"""Data-quality checks. The same rules can produce a report or fail a job."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from doortime.operators.frames import (
    explode_variants,
    union_by_name,
    anti_join_aggregate,
)
from doortime.session import run_concurrently

NOT_EMPTY = "not_empty"
NOT_NULL = "not_null"
UNIQUE_KEY = "unique_key"


class ValidationError(ValueError):
    """Raised when data fails a check, stopping the job before the data is published."""


@dataclass(frozen=True)
class KeyRules:
    """Constraints on a table: it is non-empty, and its key is non-null and unique.

    ``counted`` means that ``rows`` is already aggregated by key, with a ``count`` column.
    """

    table_name: str
    rows: DataFrame
    key: Sequence[str]
    allow_empty: bool = False
    allow_repeats: bool = False
    counted: bool = False

    def checks(self) -> list[tuple[str, str | None, str]]:
        """Return each check's rule, column and the profile metric that counts its violations."""
        checks = [(NOT_NULL, name, f"null_{name}") for name in self.key]
        if not self.allow_empty:
            checks.insert(0, (NOT_EMPTY, None, "empty"))
        if not self.allow_repeats:
            checks.append((UNIQUE_KEY, None, "duplicate_keys"))
        return checks

    def profile(self) -> DataFrame:
        """Return the table's data-quality metrics as a single row.

        The columns are ``row_count``, ``empty``, ``null_<column>`` per key column and
        ``duplicate_keys``, which counts duplicated key values rather than surplus rows. All metrics
        come from one scan of the key columns, which is shuffled only to check for duplicates.
        """
        if self.counted:
            return self.rows.agg(*self.figures())
        keys = self.rows.select(*self.key)
        key_counts = keys.selectExpr("*", "1 AS count")
        if not self.allow_repeats:
            key_counts = keys.groupBy(*self.key).count()
        return key_counts.agg(*self.figures())

    def figures(self) -> list[Column]:
        """Return the aggregate expressions for :meth:`profile`, over keys with a row ``count``."""
        row_count = F.zeroifnull(F.sum("count"))
        null_counts = [
            F.sum(F.when(F.isnull(name), F.col("count"))) for name in self.key
        ]
        return [
            row_count.alias("row_count"),
            (row_count == 0).cast("bigint").alias("empty"),
            *[
                F.zeroifnull(n).alias(f"null_{name}")
                for name, n in zip(self.key, null_counts)
            ],
            F.count_if(F.col("count") > 1).alias("duplicate_keys"),
        ]

    def enforce(self, profile: Row) -> None:
        """Raise :class:`ValidationError` at the first check that the profile fails."""
        for rule, column, metric in self.checks():
            if profile[metric]:
                raise ValidationError(
                    self.describe_failure(rule, column, profile[metric])
                )

    def describe_failure(self, rule: str, column: str | None, violations: int) -> str:
        messages = {
            NOT_EMPTY: "is empty",
            NOT_NULL: f"has {violations} row(s) with a null {column}",
            UNIQUE_KEY: f"has {violations} repeated value(s) of the key ({', '.join(self.key)})",
        }
        return f"{self.table_name} {messages[rule]}"


def build_check_report(*tables: KeyRules) -> DataFrame:
    """Return one row per check, numbered in the order that :func:`validate_tables` applies them."""
    check_numbers = count(1)

    def explode_checks(table: KeyRules) -> Column:
        return explode_variants(
            {
                "check_no": next(check_numbers),
                "table_name": table.table_name,
                "rule_name": rule,
                "column_name": F.lit(column).cast("string"),
                "rows_checked": F.col("row_count"),
                "violations": F.col(metric),
            }
            for rule, column, metric in table.checks()
        )

    return union_by_name(
        table.profile().select(explode_checks(table)) for table in tables
    )


def with_first_failure(report: DataFrame, name: str) -> DataFrame:
    """Add a flag that is true only for the first failing check, where validation would stop."""
    return (
        report.agg(
            F.collect_list(F.struct(*report.columns)).alias("checks"),
            F.min(F.when(F.col("violations") > 0, F.col("check_no"))).alias(name),
        )
        .select(F.inline("checks"), name)
        .withColumn(name, F.col(name).eqNullSafe(F.col("check_no")))
    )


def validate_tables(*tables: KeyRules) -> list[int]:
    """Validate the tables, raising :class:`ValidationError` at the first failing check.

    Returns the tables' row counts if all checks pass. The tables are profiled concurrently.
    """
    spark = tables[0].rows.sparkSession
    profiles = run_concurrently(spark, *[table.profile().first for table in tables])
    for table, profile in zip(tables, profiles):
        table.enforce(profile)
    return [profile.row_count for profile in profiles]


def make_key_validator(
    name: str, key: Sequence[str], **options: bool
) -> Callable[[DataFrame], object]:
    """Return a callback that enforces :class:`KeyRules` on a table that is yet to be written."""
    return lambda df: validate_tables(KeyRules(name, df, key, **options))


def summarize_orphans(
    child: DataFrame, parent: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row counting the child rows with no parent, and their distinct keys.

    Child rows are pre-aggregated by key, so a hot key reaches the join as a single row. Keys that
    contain a null reference no parent and are not counted as orphans.
    """
    key_counts = child.dropna(subset=list(key)).groupBy(*key).count()
    return anti_join_aggregate(key_counts, parent.select(*key).distinct()).agg(
        F.zeroifnull(F.sum("count")).alias("violations"),
        F.count("*").alias("missing_keys"),
    )
