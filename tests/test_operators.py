"""Tests for the generic operators against brute force, with skewed keys, null keys and ties."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from doortime.operators import ranking
from doortime.operators.checks import (
    KeyRules,
    ValidationError,
    summarize_orphans,
    validate_tables,
)
from doortime.operators.components import group_by_shared_tokens
from doortime.operators.dedup import deduplicate
from doortime.operators.running import with_previous, with_running_totals
from tests.tables import create_df, values

SCORES_SCHEMA = "id bigint, state string, score double"


@pytest.fixture(params=["tied", "distinct"])
def scored(request) -> list[tuple]:
    rng = Random(3)

    def generate_score() -> float | None:
        if request.param == "tied":
            return rng.choice(
                [None, -5.0, -0.0, 0.0, 100.0, 100.0, 100.0, 100.01, 1e300]
            )
        return rng.gauss(100, 0.3)

    return [
        (row_id, rng.choice(["QA", "QA", "qa", None]), generate_score())
        for row_id in range(400)
    ]


def scores_by_state(rows: list[tuple]) -> dict[str | None, list[float]]:
    groups = defaultdict(list)
    for _, state, score in rows:
        if score is not None:
            groups[state].append(score)
    return groups


def expected_rank(scores: list[float], score: float | None) -> int | None:
    return None if score is None else 1 + sum(other > score for other in scores)


def test_ranks_in_nested_scopes(spark, scored):
    state_scores = scores_by_state(scored)
    national_scores = sum(state_scores.values(), [])
    scopes = {"national": [], "state": ["state"]}
    ranked_df = ranking.with_ranks(
        create_df(spark, SCORES_SCHEMA, scored), "score", scopes
    )
    assert values(ranked_df, "id", "national_rank", "state_rank") == [
        (
            row_id,
            expected_rank(national_scores, score),
            expected_rank(state_scores[state], score),
        )
        for row_id, state, score in scored
    ]


@pytest.mark.parametrize("count", [1, 30])
def test_top_ranks_keep_all_ties(spark, scored, count):
    state_scores = scores_by_state(scored)
    ranks = [
        (row_id, expected_rank(state_scores[state], score))
        for row_id, state, score in scored
    ]
    top_df = ranking.filter_top_ranked(
        create_df(spark, SCORES_SCHEMA, scored), "score", count, "rank", by=["state"]
    )
    assert values(top_df, "id", "rank") == [
        pair for pair in ranks if pair[1] and pair[1] <= count
    ]


def test_quantiles_are_exact(spark, scored):
    probabilities = [0.0, 0.25, 0.5, 0.8, 1.0]
    frequency_df = ranking.build_frequency_table(
        create_df(spark, SCORES_SCHEMA, scored), "score", by=["state"]
    )
    result = frequency_df.groupBy("state").agg(
        F.array(*[ranking.quantile("score", p) for p in probabilities])
    )
    assert dict(result.collect()) == {
        state: pytest.approx(np.quantile(scores, probabilities).tolist(), rel=1e-12)
        for state, scores in scores_by_state(scored).items()
    }


@pytest.mark.parametrize("segment_length", [1, 7, 1000])
def test_running_totals_and_lag_are_independent_of_segment_length(
    spark, segment_length
):
    rng = Random(5)
    rows = [
        (rng.choice(["a", "a", "b", None]), i, rng.randrange(9)) for i in range(200)
    ]
    window_kwargs = {
        "by": ["key"],
        "order": ["at"],
        "segment": F.floor(F.col("at") / segment_length),
    }
    df = create_df(spark, "key string, at bigint, amount bigint", rows)
    initial_df = create_df(
        spark, "key string, amount bigint", [("a", -1), (None, -2), ("unused", -3)]
    )

    expected_totals, expected_previous = [], []
    for key, i, _ in rows:
        preceding = [amount for other_key, _, amount in rows[:i] if other_key == key]
        expected_totals.append(
            (i, sum(preceding), sum(row[2] for row in rows if row[0] == key))
        )
        expected_previous.append(
            (i, preceding[-1] if preceding else {"a": -1, None: -2}.get(key))
        )
    totals_df = with_running_totals(df, ["amount"], **window_kwargs)
    assert values(totals_df, "at", "amount_before", "amount_total") == expected_totals
    lagged_df = with_previous(df, "amount", initial=initial_df, **window_kwargs)
    assert values(lagged_df, "at", "amount_previous") == expected_previous


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_keeps_one_intact_row_per_key_regardless_of_partitioning(
    spark, partitions
):
    rows = [
        ("k", "200", "a"),
        ("k", None, "a"),
        ("k", "150", None),
        ("k", "150", "z"),
    ] * 3
    df = create_df(
        spark, "key string, score string, note string", [*rows, (None, None, None)]
    )
    deduplicated_df = deduplicate(df.repartition(partitions), ["key"])
    assert values(deduplicated_df) == [(None, None, None), ("k", "150", "z")]


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([], "sample is empty"),
        (
            [("1", None), ("1", None), (None, "x")],
            r"sample has 1 row\(s\) with a null a",
        ),
        ([("1", None), ("1", None)], r"sample has 2 row\(s\) with a null b"),
        ([("1", "x")] * 3, r"sample has 1 repeated value\(s\) of the key \(a, b\)"),
    ],
)
def test_validation_reports_first_failed_check(spark, rows, message):
    passing_rules = KeyRules("sound", create_df(spark, "a string", [("1",)]), ["a"])
    with pytest.raises(ValidationError, match=message):
        validate_tables(
            passing_rules,
            KeyRules(
                "sample", create_df(spark, "a string, b string", rows), ["a", "b"]
            ),
        )


def test_null_keys_are_not_counted_as_orphans(spark):
    child_df = create_df(spark, "key string", zip(["a", "b", "b", "c", None]))
    parent_df = create_df(spark, "key string", zip(["a", "a"]))
    assert values(summarize_orphans(child_df, parent_df, ["key"])) == [(3, 2)]


@pytest.mark.parametrize("coalesce", [True, False])
def test_connected_components_handle_long_chains_and_skewed_tokens(
    spark, configure, coalesce
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": coalesce})
    nodes = [f"n{i:04d}" for i in range(898)] + ["￮", "\U0001f3e5"]
    Random(7).shuffle(nodes)
    chain = nodes[:400]
    clique = nodes[400:897]
    pair = nodes[897:899]
    singleton = nodes[899]
    tokens = [
        (node, f"link {i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    tokens += [(node, "switchboard") for node in clique] + [
        (node, "pair") for node in pair
    ] * 2
    tokens += [(singleton, "own")] * 2

    result = group_by_shared_tokens(
        create_df(spark, "node string, token string", tokens)
    )
    expected = [
        (node, min(group))
        for group in (chain, clique, pair)
        for node in sorted(group)[1:]
    ]
    assert values(result, "node", "root") == sorted(expected)
