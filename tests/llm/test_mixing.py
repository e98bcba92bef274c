import numpy as np
import pytest

from doortime.llm import queries
from doortime.llm.mixing import sampled_documents, mix_sources, solve_exponent
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    load_sample_texts,
    collect_sorted,
    split_words,
)

SIZES = np.array([9000.0, 900.0, 100.0])
ONE_EACH = np.ones(3)
SOURCES = ["web"] * 900 + ["books"] * 90 + [None] * 10
ROWS = [(i, random_text(i, 5 + i % 11), source) for i, source in enumerate(SOURCES)]


def expected_weights(sizes: np.ndarray, exponent: float) -> np.ndarray:
    return sizes**exponent / (sizes**exponent).sum()


def test_solve_exponent_reaches_target_entropy():
    weights = expected_weights(SIZES, solve_exponent(SIZES, ONE_EACH, 1, 0.8, None))
    assert -(weights * np.log(weights)).sum() / np.log(3) == pytest.approx(0.8)
    assert solve_exponent(SIZES, ONE_EACH, 1, 0.1, None) == 1


@pytest.mark.parametrize("entropy", [None, 0.99])
def test_solve_exponent_respects_max_repeats(entropy):
    weights = expected_weights(SIZES, solve_exponent(SIZES, ONE_EACH, 0.5, entropy, 3))
    assert (weights * 0.5 * SIZES.sum() / SIZES).max() == pytest.approx(3)


@pytest.mark.parametrize("limits", [(1, None, None), (1, 1.5, None), (3, None, 2)])
def test_solve_exponent_rejects_invalid_constraints(limits):
    with pytest.raises(ValueError):
        solve_exponent(SIZES, ONE_EACH, *limits)


def test_sampled_tokens_match_source_weights(spark):
    settings = {"budget_share": 0.9, "target_entropy": 0.8, "block_docs": 8}
    mixed_df = mix_sources(create_documents_df(spark, ROWS), **settings)
    samples = mixed_df.toPandas().fillna({"source": "none"})
    tokens_by_source = {name: 0 for name in ("web", "books", "none")}
    for _, text, source in ROWS:
        tokens_by_source[source or "none"] += len(split_words(text))
    token_counts = np.array(list(tokens_by_source.values()), float)

    for source, weight in zip(
        tokens_by_source, expected_weights(token_counts, samples.exponent[0])
    ):
        source_samples = samples[samples.source == source]
        quota = round(weight * 0.9 * token_counts.sum())
        assert source_samples.weight.tolist() == pytest.approx(
            [weight] * len(source_samples)
        )
        assert 0 <= source_samples.n_tokens.sum() - quota < 15
        assert (
            0
            <= source_samples[source_samples.position < 0.25].n_tokens.sum() - quota / 4
            < 15
        )
        assert not source_samples.duplicated(["doc_id", "epoch"]).any()
        assert set(source_samples.groupby("epoch").n_tokens.sum()[:-1]) <= {
            tokens_by_source[source]
        }
    assert samples.epoch.max() > 3
    assert collect_sorted(mixed_df) == collect_sorted(
        mix_sources(create_documents_df(spark, ROWS[::-1], 5), **settings)
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    sampled_docs = sampled_documents(
        docs, mix_sources(docs, budget_share=2, max_repeats=2)
    )
    non_empty_docs = docs.where("doc_id NOT IN (1, 2, 3)")
    assert sampled_docs.columns == docs.columns
    assert collect_sorted(sampled_docs) == collect_sorted(
        non_empty_docs.union(non_empty_docs)
    )
    assert (
        mix_sources(create_documents_df(spark, []), target_entropy=0.9).collect() == []
    )


def test_temperature_mix_fills_token_budget_on_sample_corpus(spark, sample_dir):
    tokens_by_doc = {
        doc_id: len(split_words(text))
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
    samples = queries.temperature_mix(spark, sample_dir).collect()
    assert all(
        row.n_tokens == tokens_by_doc[row.doc_id] and row.epoch < 4 for row in samples
    )
    assert sum(row.n_tokens for row in samples) == pytest.approx(
        sum(tokens_by_doc.values()), rel=0.05
    )
