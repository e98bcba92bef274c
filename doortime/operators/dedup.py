"""Deterministic deduplication: one whole row per key, regardless of input order or partitioning."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Audit columns that :func:`deduplicate_with_audit` returns alongside the data columns.
DEDUP_AUDIT_COLUMNS = ("rejected", "rejection_no", "copies")


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    row_number_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``row_number_col``.

    Spark also applies this limit on the map side (``WindowGroupLimit``), so each task shuffles at
    most ``n`` rows per key, however skewed the key is.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(row_number_col, row_number).filter(F.col(row_number_col) <= n)


def deduplicate_by_order(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order``."""
    return top_n_per_key(df, key, order, 1, "_position").drop("_position")


def deduplicate(
    df: DataFrame,
    key: Sequence[str],
    *,
    within: Sequence[str] = (),
    order: Sequence[Column] = (),
) -> DataFrame:
    """Return the first row per key, sorting by the non-key columns in schema order, nulls last.

    ``within`` may name a subset of the key columns. Among keys that match on that subset, only the
    first according to ``order`` is kept.
    """
    non_key_cols = [name for name in df.columns if name not in key]
    return deduplicate_by_order(
        df, within or key, [*order, *map(F.asc_nulls_last, non_key_cols)]
    )


def keep_latest(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version per key. Null versions sort last."""
    return deduplicate_by_order(
        df, key, [F.desc_nulls_last(name) for name in version_cols]
    )


def deduplicate_with_audit(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like :func:`deduplicate`, but account for every input row, in one pass and one shuffle.

    Rows with a non-null ``rejected`` column are not deduplicated, and each gets a unique
    ``rejection_no``. For other output rows, ``copies`` counts the non-rejected rows with that key.
    """
    non_key_cols = [name for name in df.columns if name not in key]
    nulls_last = F.struct(*chain(*[(F.isnull(name), name) for name in non_key_cols]))
    rejection_no = F.when(F.isnotnull("rejected"), F.monotonically_increasing_id())
    return (
        df.withColumn("rejection_no", rejection_no)
        .groupBy(*key, "rejection_no")
        .agg(F.min(nulls_last).alias("first"), F.count("*").alias("copies"))
        .select(
            *key, *[f"first.{name}" for name in non_key_cols], "rejection_no", "copies"
        )
    )
