"""Tiling of all-pairs comparisons into bounded tasks, without materializing the pairs.

Each group is hash-partitioned into *parts*, and a pair of parts to compare is a *tile*. Members of
the same *clique* need not be compared with each other, so a group dominated by one clique has only
as many tiles as parts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doortime.operators.frames import null_safe_join

# When few rows lie outside the clique, they are cheap to replicate. To increase parallelism, the
# clique's parts are then limited to this multiple of their size, down to this fraction of a part.
_CLIQUE_SIZE_RATIO = 4
_MIN_PART_FRACTION = 1 / 8


def assign_parts(
    members: DataFrame,
    *,
    crowd: str,
    clique: str,
    member: str,
    work: Column,
    part_work: int
) -> DataFrame:
    """Partition each ``crowd`` group, adding the ``part`` and ``meets`` columns.

    A member is compared with the first ``meets`` parts of its group. Each part holds about
    ``part_work`` units of work. If the largest clique exceeds that, the last parts are reserved for
    it and are not compared with each other. A null ``clique`` means the member is in no clique.
    """
    is_oversized = F.isnotnull(clique) & (F.col("work") > part_work)
    main_clique = F.max(F.when(is_oversized, F.struct("work", clique)))
    main_work = F.zeroifnull(main_clique["work"])
    other_work = F.sum("work") - main_work
    target_work = F.greatest(
        other_work * _CLIQUE_SIZE_RATIO, F.lit(part_work * _MIN_PART_FRACTION)
    )
    layouts = (
        members.groupBy(crowd, clique)
        .agg(F.sum(work).alias("work"))
        .groupBy(crowd)
        .agg(
            main_clique[clique].alias("main"),
            F.ceil(other_work / part_work).alias("outer"),
            F.ceil(main_work / F.least(target_work, F.lit(part_work))).alias("inner"),
        )
    )
    salt = F.xxhash64(member)
    n_other = F.col("outer")
    n_main = F.col("inner")
    is_main = F.col(clique) == F.col("main")
    assigned = null_safe_join(members, layouts, [crowd], "inner").select(
        *members.columns,
        F.when(is_main, n_other + F.pmod(salt, n_main))
        .otherwise(F.pmod(salt, n_other))
        .alias("part"),
        F.when(is_main, n_other).otherwise(n_other + n_main).alias("meets"),
    )
    return assigned.filter("meets > 0")


def replicate_to_tiles(assigned: DataFrame) -> DataFrame:
    """Replicate each row to all of its tiles, keyed by the ``low`` and ``high`` part numbers."""
    exploded = assigned.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1))
    )
    tile_keys = {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
    return exploded.withColumns(tile_keys).drop("meets", "other")
