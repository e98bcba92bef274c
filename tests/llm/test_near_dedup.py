import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from doortime.llm import crowded_sets, near_dedup, queries
from doortime.llm.arrays import offsets_of
from doortime.llm.grouping import connected_components
from doortime.llm.near_dedup import drop_near_duplicates, near_duplicates
from doortime.llm.superminhash import shingle_sets, signatures
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    load_sample_texts,
    collect_sorted,
    split_words,
)


def get_shingles(text: str | None) -> set[tuple]:
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def smallest_reachable(ids, edges) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(members) for node, members in components.items()}


def brute_force_groups(texts: dict[int, str]) -> list[tuple]:
    shingles = {
        doc_id: set(map(hash, get_shingles(text))) for doc_id, text in texts.items()
    }
    edges = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 7 * len(shingles[a] & shingles[b])
        >= 3 * (len(shingles[a]) + len(shingles[b]))
    )
    roots = smallest_reachable(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id in shingles
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@given(
    st.lists(st.none() | st.text("aAbé\x1c\x85 \t\n\v\f\r", max_size=60), min_size=1)
)
def test_shingle_set_sizes_match_reference(texts):
    _, offsets = shingle_sets(pa.array(texts, pa.string()), 5)
    assert np.diff(offsets).tolist() == [len(get_shingles(text)) for text in texts]


def test_early_termination_does_not_change_signatures():
    elements = np.random.default_rng(0).integers(0, 2**64, 3000, np.uint64)
    singleton_signatures = signatures(elements, np.arange(3001), 32)
    assert (np.sort(singleton_signatures >> 40, axis=1) == np.arange(32)).all()
    offsets = offsets_of([1, 2, 30, 200, 2767])
    assert (
        signatures(elements, offsets, 32)
        == np.minimum.reduceat(singleton_signatures, offsets[:-1])
    ).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(1).integers(0, 2**64, (2000, 60), np.uint64)
    left, right = (
        signatures(subset.ravel(), np.arange(2001) * 45, 128)
        for subset in (elements[:, :45], elements[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.003
    assert estimates.var() < 0.6 * 0.5 * 0.5 / 128


def test_union_find_merges_long_chains_across_partitions(spark):
    ids = random.Random(2).sample(range(10_000), 600)
    edges = [*zip(ids[:299], ids[1:300]), *((ids[300], dst) for dst in ids[301:])]
    components_df = connected_components(
        spark.createDataFrame(edges).repartition(6), share_edges=100
    )
    roots = smallest_reachable(ids, edges)
    assert sorted(map(tuple, components_df.collect())) == sorted(
        p for p in roots.items() if p[0] != p[1]
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    groups_df = queries.near_duplicate_groups(spark, sample_dir)
    assert sorted(collect_sorted(groups_df)) == brute_force_groups(
        load_sample_texts(sample_dir)
    )


def test_skewed_buckets_match_brute_force(spark):
    shared_passage = random_text(1, 100)
    words = random_text(2, 400).split()
    texts = [
        f"{shared_passage} {random_text(1000 + i, 12 + i % 40)}" for i in range(200)
    ]
    texts += [apply_random_edits(random_text(3, 200), 2 + i % 5, i) for i in range(200)]
    texts += [" ".join(words[i : i + 100]) for i in range(0, 300, 12)]
    groups_df = near_duplicates(create_documents_df(spark, list(enumerate(texts))))
    assert sorted(collect_sorted(groups_df)) == brute_force_groups(
        dict(enumerate(texts))
    )


@pytest.fixture
def pair_counts(monkeypatch) -> list[int]:
    """Record the number of distinct candidate pairs passed to each verification step."""
    original_verified = near_dedup._verified
    counts = []

    def verified_spy(pairs_df, *args):
        counts.append(pairs_df.distinct().count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_verified", verified_spy)
    return counts


def test_large_clusters_near_threshold_are_exact_without_enumerating_all_pairs(
    spark, monkeypatch, pair_counts
):
    monkeypatch.setattr(crowded_sets, "PART_SHINGLES", 20_000)
    texts = [apply_random_edits(random_text(4, 100), 2 + i % 2, i) for i in range(900)]
    texts += [apply_random_edits(random_text(5, 1500), 23, i) for i in range(150)]
    groups_df = near_duplicates(create_documents_df(spark, list(enumerate(texts))))
    expected = brute_force_groups(dict(enumerate(texts)))
    assert sorted(collect_sorted(groups_df)) == expected
    assert 50 < sum(is_kept for *_, is_kept in expected) < 900
    assert pair_counts[1] < len(texts) ** 2 / 50


def test_candidate_pair_count_is_linear_for_near_duplicates_and_shared_passages(
    spark, pair_counts
):
    texts = [
        random_text(3, 200),
        *(apply_random_edits(random_text(3, 200), 3, i) for i in range(999)),
    ]
    texts += [f"{random_text(1, 100)} {random_text(1000 + i, 40)}" for i in range(1000)]
    assert (
        near_duplicates(create_documents_df(spark, list(enumerate(texts))))
        .filter("kept")
        .count()
        == 1001
    )
    assert sum(pair_counts) < 5 * len(texts)


def test_handles_edge_cases_threshold_ties_and_empty_input(spark):
    letters = "a b c d e f g h".split()
    rows = [
        *EDGE_CASE_ROWS,
        (8, "ONE"),
        (9, "new start " + LONG_TEXT),
        (10, LONG_TEXT[:9000]),
    ]
    rows += [
        (11, " ".join(letters)),
        (12, " ".join(letters[:7])),
        (13, " ".join(letters[2:])),
    ]
    docs_df = create_documents_df(spark, rows)
    groups_df = near_duplicates(docs_df)
    expected = brute_force_groups(
        {row[0]: row[1] for row in rows if row[0] is not None}
    )
    assert set(collect_sorted(groups_df)) == {*expected, (None, 116, None, True)}
    assert groups_df.count() == len(rows)
    expected_df = docs_df.filter("doc_id IS NULL OR doc_id NOT IN (8, 9, 12)")
    assert collect_sorted(drop_near_duplicates(docs_df)) == collect_sorted(expected_df)
    assert near_duplicates(create_documents_df(spark, [])).collect() == []
