"""Temperature mixing: sampling a token budget from sources in flattened proportions.

A source's weight is its share of the tokens raised to an exponent, and normalised. Exponent 1 keeps
the natural proportions and 0 makes all sources equal. A lower exponent raises both the entropy of
the mix and how often the smallest source is repeated. The exponent is found by bisection from a
constraint on either.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doortime.llm.arrays import WORD_PATTERN
from doortime.llm.runtime import join_ids
from doortime.operators.frames import null_safe_join
from doortime.operators.running import with_running_totals
from doortime.sources.workspace import materialize

_BISECTION_STEPS = 60
# Running totals over a source's shuffled blocks are computed in parallel in 2 ** 12 hash ranges.
_RANGE_BITS = 12


def mix_sources(
    docs: DataFrame,
    *,
    budget_share: float = 1.0,
    target_entropy: float | None = None,
    max_repeats: float | None = None,
    tokens: Column | None = None,
    block_docs: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Sample ``budget_share`` times the corpus's token count, stratified by ``source``.

    See :func:`solve_exponent` for the constraints. ``tokens`` gives a document's size; it defaults
    to the word count, and ``token_counts.token_count`` also works. Each source is hashed into
    blocks of about ``block_docs`` documents, which are reshuffled every ``epoch`` and consumed
    until its quota is reached. A source therefore exceeds its quota by less than one document, and
    no document repeats until every document in its source has been sampled.

    Returns one row per sample: ``doc_id``, ``source``, ``n_tokens``, ``epoch``, ``block``, the
    source's ``weight``, the ``exponent`` and a ``position`` from 0 to 1. When sorted by position,
    every contiguous range of the mix has the target weights. Sampling is deterministic per seed.

    A null source is treated as its own source. Rows with a null id or no tokens, such as null or
    empty text, are never sampled, and long texts are not truncated. Rows that share an id are
    sampled together. Empty input gives an empty result, and other columns are ignored.
    """
    tokens = F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
    doc_sizes = (
        docs.filter(F.isnotnull("doc_id"))
        .select("doc_id", "source", tokens.alias("n_tokens"))
        .groupBy("doc_id")
        .agg(F.min("source").alias("source"), F.sum("n_tokens").alias("n_tokens"))
    )
    doc_sizes = materialize(doc_sizes.filter("n_tokens > 0"), "document-sizes")
    sources = doc_sizes.groupBy("source").agg(
        F.sum("n_tokens").alias("source_tokens"),
        F.ceil(F.count("*") / block_docs).alias("blocks"),
    )
    sources = materialize(sources, "source-sizes")
    quotas = _with_quotas(sources, budget_share, target_entropy, max_repeats)
    return _sample_to_quota(
        null_safe_join(doc_sizes, quotas, ["source"], "inner"), seed
    )


def sampled_documents(docs: DataFrame, samples: DataFrame) -> DataFrame:
    """Return each row of ``docs`` once for every time it was sampled."""
    return join_ids(docs, samples, "inner")


def solve_exponent(
    sizes: np.ndarray,
    source_counts: np.ndarray,
    budget_share: float,
    target_entropy: float | None,
    max_repeats: float | None,
) -> float:
    """Find the exponent for a corpus with ``source_counts[i]`` sources of ``sizes[i]`` tokens.

    ``target_entropy`` is a fraction of the entropy of uniform weights: the mix is flattened just
    enough to reach it. ``max_repeats`` bounds the passes over any source: the mix is flattened as
    far as that allows. If both are given and conflict, ``max_repeats`` takes precedence.
    """
    if target_entropy is None and max_repeats is None:
        raise ValueError("Give a target_entropy, max_repeats or both")
    if target_entropy is not None and not 0 <= target_entropy <= 1:
        raise ValueError("target_entropy must lie between 0 and 1")
    if max_repeats is not None and budget_share > max_repeats:
        raise ValueError("The budget exceeds max_repeats passes over the whole corpus")
    if source_counts.sum() < 2:
        return 1.0
    shares = sizes / (sizes @ source_counts)

    def compute_weights(exponent: float) -> np.ndarray:
        return shares**exponent / (shares**exponent @ source_counts)

    def meets_entropy_target(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return -(weights * np.log(weights)) @ source_counts >= target_entropy * np.log(
            source_counts.sum()
        )

    def within_repeat_limit(exponent: float) -> bool:
        return (compute_weights(exponent) / shares).max() * budget_share <= max_repeats

    entropy_bound = (
        0.0
        if target_entropy is None
        else _bisect_boundary(meets_entropy_target, 0.0, 1.0)
    )
    repeat_bound = (
        0.0 if max_repeats is None else _bisect_boundary(within_repeat_limit, 1.0, 0.0)
    )
    return max(entropy_bound, repeat_bound)


def _bisect_boundary(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Bisect from ``feasible`` to the value nearest ``target`` where a monotone predicate holds."""
    if predicate(target):
        return target
    for _ in range(_BISECTION_STEPS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def _with_quotas(
    sources: DataFrame,
    budget_share: float,
    target_entropy: float | None,
    max_repeats: float | None,
) -> DataFrame:
    # Safe to collect for any number of sources: T tokens allow at most sqrt(2 T) distinct sizes.
    size_histogram = sources.groupBy("source_tokens").count().collect()
    sizes, counts = np.array(sorted(size_histogram), float).reshape(-1, 2).T
    exponent = solve_exponent(sizes, counts, budget_share, target_entropy, max_repeats)
    weight = F.pow("source_tokens", exponent) / float(sizes**exponent @ counts)
    quota = F.round(weight * float(budget_share * sizes @ counts)).cast("long")
    if max_repeats is not None:
        quota = F.least(quota, F.floor(F.col("source_tokens") * max_repeats))
    quota_columns = {"weight": weight, "exponent": F.lit(exponent), "quota": quota}
    return sources.withColumns(quota_columns).filter("quota > 0")


def _sample_to_quota(docs: DataFrame, seed: int) -> DataFrame:
    """Shuffle each source per epoch and keep documents whose start offset is within its quota."""
    docs = docs.withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "blocks"))
    last_epoch = (F.ceil(F.col("quota") / F.col("source_tokens")) - 1).cast("int")
    blocks = (
        docs.groupBy("source", "block", "quota", "source_tokens")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("turn", F.xxhash64(F.lit(seed), "source", "epoch", "block"))
    )
    blocks = with_running_totals(
        materialize(blocks, "block-visits"),
        ["size"],
        by=["source", "epoch"],
        order=["turn", "block"],
        segment=F.shiftright("turn", 64 - _RANGE_BITS),
    ).withColumn(
        "block_start", F.col("epoch") * F.col("source_tokens") + F.col("size_before")
    )
    blocks = blocks.filter("block_start < quota").select(
        "source", "block", "epoch", "block_start"
    )

    block_window = Window.partitionBy("source", "block", "epoch").orderBy(
        F.xxhash64(F.lit(seed), "epoch", "doc_id"), "doc_id"
    )
    start_offset = (
        F.col("block_start") + F.sum("n_tokens").over(block_window) - F.col("n_tokens")
    )
    return (
        null_safe_join(docs, blocks, ["source", "block"], "inner")
        .withColumn("position", start_offset / F.col("quota"))
        .filter("position < 1")
        .select(
            "doc_id",
            "source",
            "n_tokens",
            "epoch",
            "block",
            "weight",
            "exponent",
            "position",
        )
    )
