"""N-gram candidate generation for fuzzy prefix matching within large blocks.

A typo affects only one of a text's non-overlapping n-grams, so at least one of any ``typos + 1`` of
them also occurs in the matching text. Each text probes an inverted index with its rarest n-grams. A
text with too few probes with the empty n-gram, under which every text is indexed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doortime.operators.frames import null_safe_join
from doortime.sources.workspace import materialize

#: The join on a frequent n-gram is split into tiles of about this many items per side.
TILE_ITEMS = 512

_NGRAM_LENGTH = 3
_JOIN_KEY = ("block", "search", "piece")


def sharing_a_piece(texts: DataFrame) -> DataFrame:
    """Generate candidate pairs from rows of ``block``, ``search``, ``item``, ``text`` and ``typos``.

    Item ``one`` is paired with every ``other`` in its block that has a text starting with ``one``'s
    text, within that text's allowed ``typos``. Each ``search`` is an alternative strategy that must
    find all true matches, and each block uses the one that yields the fewest pairs. The result may
    contain false positives and duplicates.
    """
    texts = materialize(
        texts.dropna(subset=["text", "typos"]).distinct(), "piece-texts"
    )
    ngram_index = texts.withColumn("piece", F.explode(F.array_append(_ngrams(1), "")))
    ngram_index = materialize(
        ngram_index.select(*_JOIN_KEY, "item").distinct(), "held-pieces"
    )
    ngram_counts = ngram_index.groupBy(*_JOIN_KEY).count()

    has_enough_ngrams = F.length("text") >= (F.col("typos") + 1) * _NGRAM_LENGTH
    disjoint_ngrams = F.when(has_enough_ngrams, _ngrams(_NGRAM_LENGTH)).otherwise(
        F.lit([""])
    )
    rarest_first = Window.partitionBy(*texts.columns).orderBy("count", "piece")
    probes = (
        null_safe_join(
            texts.withColumn("piece", F.explode(disjoint_ngrams)),
            ngram_counts,
            _JOIN_KEY,
            "inner",
        )
        .withColumn("place", F.row_number().over(rarest_first))
        .filter("place <= typos + 1")
    )
    probes = materialize(
        probes.select(*_JOIN_KEY, "item", "count").distinct(), "asked-pieces"
    )
    costs = probes.groupBy("block", "search").agg(F.sum("count").alias("pairs"))
    cheapest = costs.groupBy("block").agg(
        F.min_by("search", F.struct("pairs", "search"))
    )
    probes = null_safe_join(
        probes, cheapest.toDF("block", "search"), ["block", "search"], "left_semi"
    )
    ngram_index = null_safe_join(
        ngram_index, probes.drop("item").distinct(), _JOIN_KEY, "inner"
    )

    left = _replicate_to_tiles(probes, "row", "column").withColumnRenamed("item", "one")
    right = _replicate_to_tiles(ngram_index, "column", "row").withColumnRenamed(
        "item", "other"
    )
    return left.join(right, [*_JOIN_KEY, "row", "column"]).select("one", "other")


def _ngrams(step: int) -> Column:
    last_start = F.greatest(F.length("text") - _NGRAM_LENGTH + 1, F.lit(1))
    starts = F.sequence(F.lit(1), last_start, F.lit(step))
    return F.transform(
        starts, lambda start: F.substr("text", start, F.lit(_NGRAM_LENGTH))
    )


def _replicate_to_tiles(items: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
    """Salt each item along one axis of its n-gram's tile grid and replicate it along the other."""
    num_salts = F.ceil(F.col("count") / TILE_ITEMS)
    tiled = items.select(
        *_JOIN_KEY,
        "item",
        F.pmod(F.xxhash64("item"), num_salts).alias(salt_col),
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias(replica_col),
    )
    # Tiles are small but compute-intensive, so Spark must not coalesce the partitions by size.
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return tiled.repartition(num_partitions, *_JOIN_KEY, "row", "column")
