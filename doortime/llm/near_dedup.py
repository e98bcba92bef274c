"""Near-duplicate detection: SuperMinHash, LSH banding, exact Jaccard verification and union-find.

Documents with the same shingle set become one *node*. Nodes that agree on a band of their
signatures share a *bucket*. A bucket may hold a third of the corpus, so its pairs are never
enumerated:

1. Each member is verified against the bucket's *hub*, its most central member. That resolves pairs
   and clusters of duplicates at a cost linear in their size.
2. Where members of a bucket are still in different components, an exact prefix filter selects the
   candidate pairs (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
   WWW 2008). Documents that only share a passage are pruned without being paired.
3. Where the filter still leaves a large group, ``crowded_sets`` compares it exactly, in tiles.

The components therefore connect at least the documents that verifying every pair in every bucket
would connect.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doortime.llm.arrays import rebatch_by_bytes
from doortime.llm.crowded_sets import find_similarity_edges
from doortime.llm.grouping import connected_components, with_roots
from doortime.llm.runtime import join_ids, prepare_workers, short_lived_shuffles
from doortime.llm.superminhash import band_keys, shingle_sets, signatures
from doortime.operators.frames import null_safe_join
from doortime.sources.workspace import materialize, release, replace_materialized

#: Approximate maximum number of shingles loaded per tile when verifying pairs.
TILE_SHINGLES = 500_000
#: If more sets than this share a prefix shingle, they are compared in tiles instead of in pairs.
LARGE_GROUP_THRESHOLD = 64

_BATCH_BYTES = 1 << 20
_SIGNATURE_SCHEMA = "doc_id long, size long, digest binary, buckets array<long>"
_SHINGLE_SET_SCHEMA = "node long, shingles array<long>"


def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 75,
    bands: int = 32,
    band_slots: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    ``min_percent`` percent. A component's id is its smallest ``doc_id``, which is the one kept.
    With the default bands, a pair at exactly 75 percent shares no bucket about five times in a
    million.

    Texts are never truncated. Null, empty and blank texts match nothing. Rows with a null id also
    match nothing; they are kept and have no component. Rows that share an id are treated as the
    same document, and each gets a result. Empty input gives an empty result, and other columns are
    ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    to_signatures = partial(
        _compute_signatures,
        width=shingle_words,
        bands=bands,
        band_slots=band_slots,
        seed=seed,
    )
    with short_lived_shuffles(spark):
        doc_signatures = materialize(
            texts.mapInArrow(to_signatures, _SIGNATURE_SCHEMA), "signatures"
        )
        nodes = materialize(_distinct_sets(doc_signatures), "distinct-sets")
        members = _bucket_members(nodes)
        member_ids = members.select(F.col("node").alias("doc_id")).distinct()
        to_sets = partial(_compute_shingle_sets, width=shingle_words)
        sets = materialize(
            join_ids(texts, member_ids, "left_semi").mapInArrow(
                to_sets, _SHINGLE_SET_SCHEMA
            ),
            "sets",
        )

        hub_components = connected_components(
            _verified(_hub_pairs(members, min_percent), sets, min_percent)
        )
        prefixes = _candidate_prefixes(
            _unresolved_members(members, hub_components), sets, min_percent
        )
        prefix_edges = _verified(
            _prefix_pairs(prefixes.filter("NOT crowded")), sets, min_percent
        )
        large_group_edges = find_similarity_edges(
            prefixes.filter("crowded"), sets, min_percent
        )
        components = connected_components(
            hub_components.union(prefix_edges).union(large_group_edges)
        )
        release(members, sets, hub_components, prefixes)

    doc_nodes = null_safe_join(
        doc_signatures, nodes.select("digest", "node"), ["digest"]
    ).withColumn("node", F.when(F.isnotnull("doc_id"), F.coalesce("node", "doc_id")))
    return with_roots(doc_nodes, components).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("root").alias("component_id"),
        F.equal_null("doc_id", "root").alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **settings: int) -> DataFrame:
    """Return the rows of ``docs`` that :func:`near_duplicates` keeps, with all their columns."""
    return join_ids(
        docs, near_duplicates(docs, **settings).filter("NOT kept"), "left_anti"
    )


def _distinct_sets(doc_signatures: DataFrame) -> DataFrame:
    shared_columns = [F.any_value(name).alias(name) for name in ("size", "buckets")]
    eligible = doc_signatures.filter("size > 0 AND doc_id IS NOT NULL")
    return eligible.groupBy("digest").agg(
        F.min("doc_id").alias("node"), *shared_columns
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``size``, ``hub`` and ``hub_size`` for multi-node buckets.

    The hub is the member whose shared buckets have the largest total size. In a cluster of edited
    copies that is the original, to which the others are most similar.
    """
    entries = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").count().filter("count > 1")
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = null_safe_join(entries, bucket_sizes, ["bucket"], "inner").withColumn(
        "company", centrality
    )
    members = materialize(members, "bucket-members")
    hubs = (
        members.groupBy("bucket")
        .agg(F.min(F.struct(-F.col("company"), "size", "node")).alias("best"))
        .select(
            "bucket",
            F.col("best.node").alias("hub"),
            F.col("best.size").alias("hub_size"),
        )
    )
    joined = null_safe_join(
        members.select("bucket", "node", "size"), hubs, ["bucket"], "inner"
    )
    return replace_materialized(members, joined, "bucket-members")


def _hub_pairs(members: DataFrame, min_percent: int) -> DataFrame:
    size_filter = (
        F.least("size", "hub_size") * 100
        >= F.greatest("size", "hub_size") * min_percent
    )
    return members.filter((F.col("node") != F.col("hub")) & size_filter).select(
        "node",
        F.col("hub").alias("other"),
        (F.col("size") + F.col("hub_size")).alias("work"),
    )


def _unresolved_members(members: DataFrame, hub_components: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` of non-hub members in buckets where they span components."""
    labelled = with_roots(members.filter("node != hub"), hub_components)
    bucket_flags = labelled.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("mixed")
    )
    unresolved = null_safe_join(
        labelled, bucket_flags.filter("mixed"), ["bucket"], "inner"
    )
    return unresolved.select("node", "root").distinct()


def _candidate_prefixes(
    unresolved: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return each prefix ``shingle`` on which an unresolved ``node`` may match another component.

    Every set is ordered from its rarest shingle to its most common. The number of shingles
    remaining from the first one that two sets share (``left``) bounds their overlap, which in turn
    bounds the size of a matching set (``reach``). Sets with many unique shingles are pruned.
    """
    shingles = sets.join(materialize(unresolved, "unsettled"), "node").selectExpr(
        "node", "root", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    prefixes = (
        null_safe_join(shingles, shared_shingles, ["shingle"], "inner")
        .withColumn("left", F.dense_rank().over(frequency_window).cast("long"))
        .filter(F.col("left") * 100 >= F.col("size") * min_percent)
        .withColumn(
            "reach", F.expr(f"left * {100 + min_percent} div {min_percent} - size")
        )
    )
    prefixes = materialize(
        prefixes.select("shingle", "node", "root", "size", "reach"), "prefixes"
    )

    multi_root_shingles = (
        prefixes.groupBy("shingle", "root")
        .agg(
            F.count("*").alias("holders"),
            *[F.min(name).alias(name) for name in ("size", "node")],
        )
        .groupBy("shingle")
        .agg(
            F.max(F.struct("holders", "root"))["root"].alias("main_root"),
            F.min("size").alias("smallest"),
            F.count("*").alias("roots"),
            F.min("node").alias("anchor"),
            (F.sum("holders") > LARGE_GROUP_THRESHOLD).alias("crowded"),
        )
        .filter("roots > 1")
    )
    entries = null_safe_join(
        prefixes, multi_root_shingles, ["shingle"], "inner"
    ).filter("reach >= smallest")
    return replace_materialized(prefixes, entries, "prefixes")


def _prefix_pairs(entries: DataFrame) -> DataFrame:
    """Return cross-component pairs that share a prefix shingle and could meet the threshold."""
    # Every pair has a node outside the shingle's largest component, so probing with only those
    # nodes avoids joining that component to itself.
    probes = entries.filter("root != main_root").select(
        "shingle", F.struct("node", "root", "size", "reach").alias("outsider")
    )
    return (
        null_safe_join(entries, probes, ["shingle"], "inner")
        .filter("root = main_root OR root < outsider.root")
        .filter("size <= outsider.reach AND outsider.size <= reach")
        .selectExpr("node", "outsider.node AS other", "size + outsider.size AS work")
    )


def _verified(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose exact Jaccard similarity meets the threshold.

    Each set is shuffled once per tile that needs it, rather than once per pair.
    """
    pairs = materialize(pairs.distinct(), "candidates")
    total_shingles = pairs.agg(F.sum("work")).first()[0]
    if not total_shingles:
        return pairs.select("node", "other")
    tile = F.pmod(F.xxhash64("node"), math.ceil(total_shingles / TILE_SHINGLES))
    tiled_pairs = pairs.select(tile.alias("tile"), "node", "other")
    tiled_nodes = pairs.select(
        tile.alias("tile"), F.explode(F.array("node", "other")).alias("node")
    )
    tiled_sets = tiled_nodes.distinct().join(sets, "node")

    def verify_tile(pair_table: pa.Table, set_table: pa.Table) -> pa.Table:
        return _similar_pairs(pair_table, set_table, min_percent)

    tiles = tiled_pairs.groupBy("tile").cogroup(tiled_sets.groupBy("tile"))
    return replace_materialized(
        pairs, tiles.applyInArrow(verify_tile, "node long, other long"), "links"
    )


def _similar_pairs(pairs: pa.Table, sets: pa.Table, min_percent: int) -> pa.Table:
    shingles_by_node = dict(
        zip(
            sets["node"].to_pylist(),
            (row.values.to_numpy() for row in sets["shingles"]),
        )
    )

    def is_similar(node: int, other: int) -> bool:
        left = shingles_by_node[node]
        right = shingles_by_node[other]
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * overlap >= min_percent * (len(left) + len(right) - overlap)

    mask = map(is_similar, pairs["node"].to_pylist(), pairs["other"].to_pylist())
    return pairs.select(["node", "other"]).filter(np.fromiter(mask, bool))


def _compute_signatures(
    batches: Iterator[pa.RecordBatch],
    width: int,
    bands: int,
    band_slots: int,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        shingles, offsets = shingle_sets(batch["text"], width)
        keys = band_keys(signatures(shingles, offsets, bands * band_slots, seed), bands)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(offsets)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": np.diff(offsets),
                "digest": digests,
                "buckets": pa.ListArray.from_arrays(
                    np.arange(len(offsets)) * bands, keys.ravel()
                ),
            }
        )


def _compute_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        shingles, offsets = shingle_sets(batch["text"], width)
        sets = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
        yield pa.record_batch({"node": batch["doc_id"], "shingles": sets})
