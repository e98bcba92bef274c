"""Exact ranks and quantiles that never move a whole group, or the whole dataset, into one task.

Both use a cumulative *frequency table*: one row per group and distinct value, with

* ``n``, the number of rows with that value (0 for null),
* ``n_before``, the number of rows in the group with a smaller value, and
* ``n_total``, the number of rows in the group with a non-null value.

Ties are aggregated on the map side, and the running count is computed in narrow value buckets, so
partitions stay balanced both when a third of the rows tie and when all values are distinct.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doortime.operators.dedup import top_n_per_key
from doortime.operators.frames import explode_variants, null_safe_join
from doortime.operators.running import with_running_totals
from doortime.sources.workspace import materialize

# Each bucket spans about 0.1% of its value. The full range of doubles needs under 1.5 million
# buckets, and minutes up to a day need 7,500. This bounds the only step that sees a whole group.
_BUCKETS_PER_LOG_UNIT = 1024


def build_frequency_table(
    df: DataFrame,
    value_col: str,
    *,
    by: Sequence[str] = (),
    weight: Column | int = 1,
    carry: Sequence[Column] = (),
    accumulate: Sequence[str] = (),
) -> DataFrame:
    """Build the cumulative frequency table of a numeric column.

    ``weight`` is the number of rows that a pre-aggregated row represents. ``carry`` lists extra
    named aggregates to compute per distinct value; those listed in ``accumulate`` get
    ``_before`` and ``_total`` columns just as ``n`` does.
    """
    count = F.sum(F.when(F.isnotnull(value_col), weight).otherwise(0))
    value_counts = df.groupBy(*by, value_col).agg(count.alias("n"), *carry)
    value = F.nanvl(F.col(value_col).cast("double"), F.lit(math.inf))
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    return with_running_totals(
        value_counts, ["n", *accumulate], by=by, order=[value_col], segment=bucket
    )


def descending_rank() -> Column:
    """Compute the descending rank from a frequency table. Ties share a rank and leave a gap."""
    return F.col("n_total") - F.col("n_before") - F.col("n") + 1


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate a frequency table to an exact quantile, interpolating linearly between rows."""
    position = (F.col("n_total") - 1) * probability

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("n_before") <= index, F.col(value_col)))

    low = value_at(F.floor(position))
    high = value_at(F.ceil(position))
    return low + (high - low) * F.max(position - F.floor(position))


def mean(value_col: str) -> Column:
    """Aggregate a frequency table to the mean of its source rows, or null if none has a value."""
    return F.try_divide(F.sum(F.col(value_col) * F.col("n")), F.sum("n"))


def value_count() -> Column:
    """Aggregate a frequency table to the number of source rows with a non-null value."""
    return F.zeroifnull(F.sum("n"))


def with_ranks(
    df: DataFrame, value_col: str, scopes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a descending ``<scope>_rank`` and a ``<scope>_size`` column for each scope.

    A scope lists the grouping columns to rank within, and must include the columns of all coarser
    scopes. Null keys form their own group. Rows with a null value get a null rank and size.

    All scopes share one frequency table. It is materialized so that Spark knows its size before the
    join and avoids shuffling ``df`` unless nearly all values are distinct.
    """
    sorted_scopes = sorted(scopes, key=lambda scope: len(scopes[scope]))
    coarsest = scopes[sorted_scopes[0]]
    finest = scopes[sorted_scopes[-1]]
    scope_variants = explode_variants(
        {
            "scope": scope,
            **{name: F.col(name) if name in scope_cols else None for name in finest},
        }
        for scope, scope_cols in scopes.items()
    )
    exploded = df.filter(F.isnotnull(value_col)).select(value_col, scope_variants)
    frequency_table = build_frequency_table(exploded, value_col, by=["scope", *finest])

    def get_scope_metric(scope: str, metric: Column) -> Column:
        """Propagate the metric of ``scope`` to the finest-scope rows with the same value."""
        if scope == sorted_scopes[-1]:
            return metric
        value_window = Window.partitionBy(*coarsest, value_col)
        return F.max(F.when(F.col("scope") == scope, metric)).over(value_window)

    metrics = {
        f"{scope}_{name}": get_scope_metric(scope, metric)
        for scope in scopes
        for name, metric in (("rank", descending_rank()), ("size", F.col("n_total")))
    }
    ranks = frequency_table.withColumns(metrics).filter(
        F.col("scope") == sorted_scopes[-1]
    )
    join_key = [*finest, value_col]
    return null_safe_join(
        df, materialize(ranks.select(*join_key, *metrics), "ranks"), join_key
    )


def filter_top_ranked(
    df: DataFrame,
    value_col: str,
    max_rank: int,
    rank_col: str,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Keep each group's rows with a descending rank up to ``max_rank``, adding it as ``rank_col``.

    A group's first ``max_rank`` rows contain all qualifying values, and a value's rank is its lowest
    row number among them. Joining those few values back to the input retains all ties.
    """
    df = df.filter(F.isnotnull(value_col))
    top_rows = top_n_per_key(
        df.select(*by, value_col), by, [F.desc(value_col)], max_rank, rank_col
    )
    ranks = top_rows.groupBy(*by, value_col).agg(
        F.min(rank_col).cast("bigint").alias(rank_col)
    )
    return null_safe_join(df, ranks, [*by, value_col], "inner")
