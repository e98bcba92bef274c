"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame APIs.

Based on Fagin et al., "Extendible Hashing" (TODS, 1979). A text's *key* is a hash of its bytes with
whitespace removed. The key's leading bits select a directory *slot*, which points to a *bucket*: a
key range processed by one task. An oversized bucket is split on its next bit, and the directory
doubles whenever a bucket's local depth would exceed the global depth. Different texts with the same
key get different positions in the key's collision *chain*, so a hash collision never merges them.

Duplicates share a key, so splitting cannot spread them out. Their bucket overflows into additional
*pages* instead, which are processed independently. Only one representative (``witness``) per page
and text is compared across pages.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doortime.llm.runtime import join_ids
from doortime.operators.frames import null_safe_join, union_by_name
from doortime.sources.files import join
from doortime.sources.workspace import materialize, release, scratch_dir

BUCKET_BYTES = 128 << 10
#: The directory is capped at 2 ** MAX_DEPTH slots so that it can be broadcast.
MAX_DEPTH = 20

_WHITE_SPACE = " \t\n\v\f\r"
_KEY_BITS = 63
_ENTRY_BYTES = 64
_CHAIN_COLUMNS = ["key", "page", "chain"]


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``. Null is treated as empty."""
    non_null_text = F.coalesce(text, F.lit(""))
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), _WHITE_SPACE, non_null_text
    )


def exact_duplicates(docs: DataFrame, *, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Index ``docs`` in a scratch directory and return :meth:`HashIndex.groups`."""
    folder = scratch_dir(docs.sparkSession, "hash-index")
    return HashIndex.build(docs, folder, bucket_bytes=bucket_bytes).groups()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, preserving all columns.

    Rows are dropped by id, so each id must map to a single text. If a retained id appears in
    several rows, one of them is kept.
    """
    duplicates = materialize(exact_duplicates(docs).filter("NOT kept"), "exact-copies")
    repeated_ids = duplicates.filter("doc_id = keep_id")
    unique_docs = join_ids(docs, duplicates, "left_anti")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_ids(docs, repeated_ids, "left_semi").dropDuplicates(["doc_id"])
    )


@dataclass(frozen=True)
class HashIndex:
    """An index stored as ``directory`` and ``entries`` Parquet tables shared by all executors."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str, bucket_bytes: int = BUCKET_BYTES
    ) -> "HashIndex":
        """Index every row of ``docs`` in a new folder, with two scans and one shuffle of the texts.

        Bucket capacity is ``bucket_bytes`` of text, or more if the directory would exceed its limit.
        """
        index = cls(docs.sparkSession, folder)
        entries = _build_index_entries(docs)
        cell_sizes = entries.groupBy(_hash_prefix(MAX_DEPTH).alias("cell")).agg(
            F.sum(F.octet_length("content").cast("long") + _ENTRY_BYTES).alias("load")
        )
        cell_sizes = materialize(cell_sizes, "key-loads")
        _build_directory(cell_sizes, bucket_bytes).write.parquet(
            join(folder, "directory")
        )
        release(cell_sizes)
        _build_collision_chains(index._with_buckets(entries)).write.parquet(
            join(folder, "entries")
        )
        return index

    @property
    def directory(self) -> DataFrame:
        """The ``slot`` to ``bucket`` mapping, with each bucket's ``local_depth`` and ``pages``."""
        return self.spark.read.parquet(join(self.folder, "directory"))

    @property
    def entries(self) -> DataFrame:
        """One row per document, clustered by bucket and sorted by key."""
        return self.spark.read.parquet(join(self.folder, "entries"))

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

        Texts of any length are duplicates if all their bytes match after removing whitespace. The
        digest covers the same bytes. Null, empty and blank texts therefore form one group. Each
        group keeps its longest text, with ties broken by the smallest id. Repeated rows count as
        separate group members, and only one is marked ``kept``. A row with a null id cannot be
        referenced, so it is kept as its own group. Empty input returns an empty result, and other
        columns are ignored.
        """
        entries = self.entries
        representatives = entries.filter(F.isnotnull("witness"))
        group_stats = representatives.groupBy("key", "witness").agg(
            F.min("best").alias("best"), F.sum("copies").alias("copies")
        )
        resolved = null_safe_join(
            representatives.select(*_CHAIN_COLUMNS, "witness"),
            group_stats,
            ["key", "witness"],
        )
        overflow_rows = entries.filter("overflows").drop("best", "copies")
        rows = union_by_name(
            [
                entries.filter("NOT overflows"),
                null_safe_join(overflow_rows, resolved.drop("witness"), _CHAIN_COLUMNS),
            ]
        )
        return rows.select(
            "doc_id",
            F.col("best.doc_id").alias("keep_id"),
            F.col("copies").alias("group_size"),
            (F.col("heads_page") & (F.col("page") == F.col("best.page"))).alias("kept"),
            "text_sha256",
        )

    def find(self, new_docs: DataFrame, indexed_docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and matching ``keep_id`` of each new document whose text is indexed.

        The index supplies the candidates in each key's collision chain. Their content is read from
        ``indexed_docs`` for comparison.
        """
        chain_heads = self.entries.filter("heads_page").select(
            "bucket", "key", "doc_id", "best"
        )
        indexed_texts = (
            chain_heads.join(
                _build_index_entries(indexed_docs).select("doc_id", "content"), "doc_id"
            )
            .groupBy("bucket", "key", "content")
            .agg(F.min("best")["doc_id"].alias("keep_id"))
        )
        probes = self._with_buckets(_build_index_entries(new_docs))
        matches = null_safe_join(
            probes, indexed_texts, ["bucket", "key", "content"], "inner"
        )
        return matches.select("doc_id", "keep_id")

    def _with_buckets(self, entries: DataFrame) -> DataFrame:
        directory = self.directory
        global_depth = directory.agg(F.max("local_depth")).first()[0] or 0
        slots = F.broadcast(directory.drop("local_depth"))
        return entries.withColumn("slot", _hash_prefix(global_depth)).join(
            slots, "slot", "left"
        )


def _key(content: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(content), 64 - _KEY_BITS)


def _hash_prefix(depth: int) -> Column:
    return F.shiftright("key", _KEY_BITS - depth)


def _build_index_entries(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        F.zeroifnull(F.length("text")).alias("chars"),
        remove_whitespace(F.col("text")).cast("binary").alias("content"),
    ).withColumn("key", _key(F.col("content")))


def _build_directory(cell_sizes: DataFrame, bucket_bytes: int) -> DataFrame:
    """Split all oversized buckets and expand the directory to the maximum local depth.

    Extendible hashing is independent of insertion order, so all levels are computed at once: a key
    range is a bucket if it fits within capacity and its parent does not. The size check excludes a
    range's largest cell (a ``MAX_DEPTH``-bit prefix), since splitting cannot make it any smaller.
    """
    total_bytes = cell_sizes.agg(F.sum("load")).first()[0] or 0
    capacity = max(bucket_bytes, math.ceil(total_bytes / 2 ** (MAX_DEPTH - 1)))
    key_ranges = (
        cell_sizes.withColumn(
            "local_depth", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH)))
        )
        .withColumn("prefix", F.expr(f"shiftright(cell, {MAX_DEPTH} - local_depth)"))
        .groupBy("local_depth", "prefix")
        .agg(F.sum("load").alias("load"), F.max("load").alias("heaviest"))
    )
    sibling_window = Window.partitionBy("local_depth", F.shiftright("prefix", 1))
    is_parent_split = (
        F.sum("load").over(sibling_window) - F.max("heaviest").over(sibling_window)
        > capacity
    )
    buckets = key_ranges.withColumn(
        "reached", is_parent_split | (F.col("local_depth") == 0)
    ).filter(F.col("reached") & (F.col("load") - F.col("heaviest") <= capacity))
    buckets = materialize(buckets, "buckets")

    # Each directory doubling since a bucket's last split doubles the slots that point to it.
    global_depth = buckets.agg(F.max("local_depth")).first()[0] or 0
    num_slots = F.expr(f"shiftleft(1L, {global_depth} - local_depth)")
    first_slot = F.col("prefix") * num_slots
    return buckets.select(
        F.explode(F.sequence(first_slot, first_slot + num_slots - 1)).alias("slot"),
        first_slot.alias("bucket"),
        "local_depth",
        F.greatest(F.floor(F.col("load") / capacity), F.lit(1)).alias("pages"),
    )


def _build_collision_chains(entries: DataFrame) -> DataFrame:
    """Repartition by bucket and page, resolve hash collisions by content, and rank duplicates."""
    has_id = F.isnotnull("doc_id")
    paged = entries.withColumn("page", F.pmod(F.xxhash64("doc_id"), "pages"))
    partitioned = paged.repartition("bucket", "page").withColumn(
        "loner", F.when(~has_id, F.monotonically_increasing_id())
    )
    content_window = Window.partitionBy("bucket", "page", "key").orderBy(
        "content", "loner"
    )
    is_overflow = has_id & (F.col("pages") > 1)
    is_first_occurrence = F.rank().over(content_window) == F.row_number().over(
        content_window
    )
    chained = partitioned.select(
        "bucket",
        "page",
        "key",
        "doc_id",
        F.dense_rank().over(content_window).alias("chain"),
        F.struct((-F.col("chars")).alias("shortness"), "doc_id", "page").alias("claim"),
        F.sha2("content", 256).alias("text_sha256"),
        is_overflow.alias("overflows"),
        F.when(is_overflow & is_first_occurrence, F.col("content")).alias("witness"),
    )
    priority_window = Window.partitionBy("bucket", "page", "key", "chain").orderBy(
        "claim"
    )
    unbounded_window = priority_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranking_columns = {
        "heads_page": F.row_number().over(priority_window) == 1,
        "best": F.first("claim").over(unbounded_window),
        "copies": F.count("*").over(unbounded_window),
    }
    return chained.withColumns(ranking_columns).drop("claim")
