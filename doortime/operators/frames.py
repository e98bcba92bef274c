"""Small helpers for combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bloom filter size in 64-bit words. :func:`prefilter_by_keys` broadcasts at most this many
#: (index, bits) rows, regardless of the number of keys.
SIEVE_WORDS = 2**20


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``key`` using null-safe equality.

    Also use this for join keys that may be skewed. A null-safe join shares no partitioning with an
    adjacent aggregate or window, and only then can adaptive query execution split a hot key across
    tasks. No join hint is set: Spark broadcasts ``lookup`` if its measured size is small enough.
    """
    aliases = {name: f"_lookup_{name}" for name in key}
    conditions = [F.equal_null(name, alias) for name, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def anti_join_aggregate(aggregated: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``aggregated`` with no match in ``keys``, which must be distinct.

    Spark would push a regular anti join below the aggregation and shuffle every row of a hot key.
    """
    joined = null_safe_join(
        aggregated, keys.withColumn("_matched", F.lit(True)), keys.columns
    )
    return joined.filter(F.isnull("_matched")).drop("_matched")


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with a match in ``keys`` and those without."""
    key = keys.columns
    return null_safe_join(rows, keys, key, "left_semi"), null_safe_join(
        rows, keys, key, "left_anti"
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches.

    Use this before a join when ``keys`` is too large to broadcast. The keys are hashed into a
    fixed-size Bloom filter, which yields more false positives as it fills, but no false negatives.
    """
    flagged = with_prefilter_flag(rows, keys, "_passes")
    may_match = F.col("_passes")
    return flagged.filter(may_match).select(rows.columns), flagged.filter(
        ~may_match
    ).select(rows.columns)


def with_prefilter_flag(rows: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    """Add a ``flag`` column marking possible matches: a single-scan :func:`prefilter_by_keys`."""
    key_hash = F.xxhash64(
        *[F.col(name).cast(rows.schema[name].dataType) for name in keys.columns]
    )
    word_index = F.pmod(key_hash, F.lit(SIEVE_WORDS))
    one = F.lit(1).cast("bigint")
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 48)
    ]
    first_bit, second_bit = (
        F.call_function("shiftleft", one, pos) for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.select(*rows.columns, may_match.alias(flag))


def explode_variants(variants: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator column that explodes each input row into one row per variant.

    Every variant maps the same output names to columns or to literal values.
    """
    structs = [
        F.named_struct(*map(F.lit, chain(*variant.items()))) for variant in variants
    ]
    return F.inline(F.array(*structs))


def with_columns_no_pushdown(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown through expensive expressions.

    Spark pushes a filter below a projection by inlining the projected expressions, so they are
    re-evaluated for every reference. It does not do this for the output of a generator.
    """
    other_cols = [name for name in rows.columns if name not in columns]
    column_order = dict.fromkeys([*rows.columns, *columns])
    return rows.select(*other_cols, explode_variants([columns])).select(*column_order)


def ensure_min_partitions(scan: DataFrame, *key: Column | str) -> DataFrame:
    """Repartition a plain scan by ``key`` if it has fewer partitions than there are cores.

    Use this before compute-intensive work. Large inputs are returned unchanged, with no shuffle.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism, *key)
        if scan.rdd.getNumPartitions() < parallelism
        else scan
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small literal DataFrame. Unlike ``createDataFrame``, this starts no Python workers."""
    values = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(values.cast(f"array<struct<{schema}>>"))
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
    )


def create_report_df(spark: SparkSession, lines: Sequence[NamedTuple]) -> DataFrame:
    """Create a job report DataFrame from one or more named tuples of strings and counts."""
    dtypes = ["string" if isinstance(value, str) else "bigint" for value in lines[0]]
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in zip(lines[0]._fields, dtypes)
    )
    return create_literal_df(spark, lines, schema)


def expand_to_grains(rows: DataFrame, grains: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replicate pre-aggregated rows once per named grain, with the other dimensions set to null.

    Use this instead of ``cube`` for metrics that need more than one aggregation, such as exact
    medians. A grain without dimensions also gets one all-null row, so that the grand total exists
    even when the input is empty.
    """
    dimensions = list(
        dict.fromkeys(name for names in grains.values() for name in names)
    )
    grain_variants = explode_variants(
        {
            "grain": grain,
            **{
                name: F.col(name) if name in grain_cols else None for name in dimensions
            },
        }
        for grain, grain_cols in grains.items()
    )
    other_cols = [name for name in rows.columns if name not in dimensions]
    total_rows = [(grain,) for grain, grain_cols in grains.items() if not grain_cols]
    return union_by_name(
        [
            rows.select(grain_variants, *other_cols),
            create_literal_df(rows.sparkSession, total_rows, "grain string"),
        ]
    )
