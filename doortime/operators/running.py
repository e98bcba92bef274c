"""Running totals and lagged values over groups that are too large for one window partition.

A regular window sorts each group in a single task. Here each group is split into *segments*:
contiguous ranges of its sort order, such as years. Segments are processed in parallel, and a second
window over one or two rows per segment carries values forward from the preceding segments.

In both operators ``order`` must be unique within a group. For any group, a task processes at most
one segment, or two rows per segment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from doortime.operators.frames import union_by_name
from doortime.sources.workspace import materialize

_SEGMENT = "_segment"
_SEGMENT_START = "_opening"
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_range_segments(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Add a ``stretch`` column to use as the segment when no existing column bounds segment size.

    Rows are range-partitioned about evenly by group and sort order, so even a burst of rows with the
    same group and timestamp is split. The result is materialized because range bounds are sampled.
    """
    partitioned = df.repartitionByRange(*sort_cols)
    return materialize(
        partitioned.withColumn("stretch", F.spark_partition_id()), "stretches"
    )


def with_running_totals(
    df: DataFrame,
    columns: Sequence[str],
    *,
    by: Sequence[str],
    order: Sequence[Column | str],
    segment: Column,
) -> DataFrame:
    """Add ``<column>_before``, the sum over the group's preceding rows, and ``<column>_total``.

    ``segment`` must be non-decreasing along ``order``. The sum of the preceding segments is
    prepended to each segment as an *offset row*, which avoids a join.
    """
    df = df.withColumn(_SEGMENT, segment)
    segment_sums = df.groupBy(*by, _SEGMENT).agg(
        *[F.sum(name).alias(name) for name in columns]
    )

    group_window = Window.partitionBy(*by).orderBy(_SEGMENT)
    preceding, unbounded = group_window.rowsBetween(
        *_PRECEDING_ROWS
    ), group_window.rowsBetween(*_ALL_ROWS)
    offset_rows = segment_sums.select(
        *by,
        _SEGMENT,
        F.lit(True).alias(_SEGMENT_START),
        *[F.zeroifnull(F.sum(name).over(preceding)).alias(name) for name in columns],
        *[F.sum(name).over(unbounded).alias(f"{name}_total") for name in columns],
    )

    segment_window = Window.partitionBy(*by, _SEGMENT).orderBy(
        F.asc_nulls_last(_SEGMENT_START), *order
    )
    preceding = segment_window.rowsBetween(*_PRECEDING_ROWS)
    totals = {
        **{f"{name}_before": F.sum(name).over(preceding) for name in columns},
        **{
            f"{name}_total": F.first(f"{name}_total").over(preceding)
            for name in columns
        },
    }
    with_totals = union_by_name([df, offset_rows]).withColumns(totals)
    return with_totals.filter(F.isnull(_SEGMENT_START)).drop(_SEGMENT_START, _SEGMENT)


def with_previous(
    df: DataFrame,
    column: str,
    *,
    by: Sequence[str],
    order: Sequence[Column | str],
    segment: Column,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Add ``<column>_previous``, the value from the preceding row in the group.

    A group's first row gets the group's value from ``initial``, or null if there is none. Only the
    first and last rows of each segment are included in the cross-segment window.
    """
    previous_col = f"{column}_previous"

    def with_lag(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        return input_df.withColumn(previous_col, F.lag(column).over(window))

    segment_window = Window.partitionBy(*by, _SEGMENT).orderBy(*order)
    lagged = with_lag(df.withColumn(_SEGMENT, segment), segment_window).withColumns(
        {
            "_first": F.lag(F.lit(False), default=True).over(segment_window),
            "_last": F.lead(F.lit(False), default=True).over(segment_window),
        }
    )
    boundary_rows = lagged.filter("_first OR _last").drop(previous_col, _SEGMENT)
    if initial is not None:
        boundary_rows = union_by_name([boundary_rows, initial.select(*by, column)])
    group_window = Window.partitionBy(*by).orderBy(F.isnotnull("_first"), *order)
    return union_by_name(
        [
            lagged.filter("NOT _first"),
            with_lag(boundary_rows, group_window).filter("_first"),
        ]
    ).select(*df.columns, previous_col)
