import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from doortime.llm import queries, vector_dedup
from doortime.llm.forest import grow_forest
from doortime.llm.tables import read_embeddings
from doortime.llm.vector_dedup import near_duplicate_vectors
from tests.llm.corpora import CONFLICTING_COLUMNS, sort_rows, collect_sorted
from tests.llm.test_near_dedup import smallest_reachable


def create_embeddings_df(spark, ids, vectors):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    df = spark.createDataFrame(pa.table([list(ids), list(vectors)], schema=schema))
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    ).repartition(3)


def brute_force_groups(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = smallest_reachable(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return adjacency.sum(axis=1), np.array(list(roots.values()))


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(0)
    originals = rng.normal(size=(1500, 32))
    vectors = np.float32(
        [*originals, *(originals + rng.normal(0, 0.45, originals.shape))]
    )
    result_df = near_duplicate_vectors(
        create_embeddings_df(spark, range(3000), vectors), leaf_size=40
    )
    link_counts = result_df.orderBy("vec_id").toPandas().n_links
    expected = brute_force_groups(vectors)[0]
    assert (link_counts <= expected).all()
    assert link_counts.sum() >= 0.98 * expected.sum() > 1000


def test_dense_clusters_and_duplicates_are_counted_once_per_pair(spark):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=32) + rng.normal(0, 0.02, (400, 32))
    vectors = np.float32([*rng.normal(size=(400, 32)), *cluster, *[cluster[0]] * 400])
    result = near_duplicate_vectors(
        create_embeddings_df(spark, range(1200), vectors), leaf_size=64
    )
    result, (link_counts, roots) = result.orderBy(
        "vec_id"
    ).toPandas(), brute_force_groups(vectors)
    assert result.n_links.tolist() == link_counts.tolist()
    assert result.component_id.tolist() == roots.tolist()


def test_recall_for_adjacent_dense_clusters_and_border_points(spark):
    rng = np.random.default_rng(3)
    first_center = rng.normal(size=32)
    second_center = first_center + rng.normal(0, 0.45, 32)
    clusters = [
        (first_center, 0.05, 500),
        (second_center, 0.05, 300),
        (first_center, 0.4, 200),
        (0, 1, 300),
    ]
    vectors = np.float32(
        np.vstack([center + rng.normal(0, std, (n, 32)) for center, std, n in clusters])
    )
    result = near_duplicate_vectors(
        create_embeddings_df(spark, range(1300), vectors), leaf_size=64
    )
    result, (link_counts, roots) = result.orderBy(
        "vec_id"
    ).toPandas(), brute_force_groups(vectors)
    assert (result.n_links <= link_counts).all()
    assert result.n_links[800:].sum() >= 0.98 * link_counts[800:].sum() > 10_000
    assert result.n_links.sum() >= 0.99 * link_counts.sum()
    assert result.component_id[:800].tolist() == roots[:800].tolist()


def test_sparse_cluster_matches_brute_force_across_strips_and_tiles(spark):
    rng = np.random.default_rng(5)
    vectors = np.float32(rng.normal(size=32) + rng.normal(0, 0.4, (1200, 32)))
    embeddings_df = create_embeddings_df(spark, range(1200), vectors)
    result = near_duplicate_vectors(embeddings_df, leaf_size=500, recall=1 - 1e-9)
    result, (link_counts, roots) = result.orderBy(
        "vec_id"
    ).toPandas(), brute_force_groups(vectors)
    assert result.n_links.tolist() == link_counts.tolist() and link_counts.sum() > 1000
    assert result.component_id.tolist() == roots.tolist()


def test_tile_count_stays_linear_with_one_large_cluster(spark, monkeypatch):
    rng = np.random.default_rng(4)
    cluster = rng.normal(size=32) + rng.normal(0, 0.05, (2000, 32))
    vectors = np.float32([*cluster, *rng.normal(size=(4000, 32))])
    original_tiles = vector_dedup._tiles
    tiles_per_leaf = []

    def tiles_spy(points_df, leaves_df, *args):
        tiles_df = original_tiles(points_df, leaves_df, *args)
        tiles_per_leaf.append(tiles_df.count() / leaves_df.count())
        return tiles_df

    monkeypatch.setattr(vector_dedup, "_tiles", tiles_spy)
    embeddings_df = create_embeddings_df(spark, range(6000), vectors)
    result_pdf = (
        near_duplicate_vectors(embeddings_df, leaf_size=100, recall=0.9)
        .orderBy("vec_id")
        .toPandas()
    )
    assert result_pdf.n_links.tolist() == [1999] * 2000 + [0] * 4000
    assert result_pdf.kept.sum() == 4001
    assert tiles_per_leaf[0] < 1.5


def test_leaves_respect_size_limit_and_overlap(spark):
    vectors = np.random.default_rng(2).normal(size=(2000, 32)).astype(np.float32)
    embeddings_df = create_embeddings_df(spark, range(2000), vectors)
    points_df = embeddings_df.selectExpr(
        "vec_id point", "1d weight", "embedding vector"
    )
    leaves_pdf = grow_forest(
        points_df, min_cosine=0.9, leaf_size=50, recall=0.1, seed=0
    ).toPandas()
    assert leaves_pdf.leaf.value_counts().max() <= 50
    assert leaves_pdf.point.nunique() == 2000 < len(leaves_pdf) < 6000


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    embeddings_pdf = read_embeddings(spark, sample_dir).orderBy("vec_id").toPandas()
    result_pdf = (
        queries.near_duplicate_embeddings(spark, sample_dir)
        .orderBy("vec_id")
        .toPandas()
    )
    link_counts, roots = brute_force_groups(np.stack(embeddings_pdf.embedding))
    assert result_pdf.n_links.tolist() == link_counts.tolist()
    assert result_pdf.component_id.tolist() == embeddings_pdf.vec_id[roots].tolist()


def test_handles_edge_cases_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, -0.0],
        [1, None],
        [1, np.nan],
        [1, np.inf],
        [1, np.inf],
    ]
    valid_rows = [
        (10, [1, 0]),
        (10, [1, 0]),
        (11, [3e38, 1]),
        (12, [1, 0, 0]),
        (13, [-1, 0]),
    ]
    rows = [*enumerate(invalid_vectors), *valid_rows, (None, [1, 0])]
    expected = [
        (vec_id, 0, vec_id, True)
        for vec_id in [*range(len(invalid_vectors)), 12, 13, None]
    ]
    expected += [(10, 2, 10, True), (10, 2, 10, True), (11, 2, 10, False)]
    assert collect_sorted(
        near_duplicate_vectors(create_embeddings_df(spark, *zip(*rows)))
    ) == sort_rows(expected)
    assert near_duplicate_vectors(create_embeddings_df(spark, [], [])).collect() == []
