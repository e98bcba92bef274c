"""Document scoring with a Katz backoff n-gram model trained on the whole corpus.

See Katz, "Estimation of Probabilities from Sparse Data for the Language Model Component of a Speech
Recognizer" (IEEE ASSP, 1987). For a word ``w`` following the context ``h``, with backoff context
``h'``::

    P(w | h) = discount(c) * c / total(h)                            if c = count(h w) > 0
    P(w | h) = freed(h) / total(h) / (1 - covered(h)) * P(w | h')    otherwise

``freed`` is the count mass that Good-Turing discounting removes from the context, and ``covered`` is
the sum of ``P(w | h')`` over the words observed after it. Each context's probabilities therefore sum
to exactly one over the vocabulary plus one unknown word, which gets the discounted unigram mass.

Nothing is pruned or broadcast. The corpus is split into *blocks* of documents. Each block sends its
n-gram counts, keyed by 64-bit hash, to hash-partitioned tables and receives the global totals. A
context's words are never collected in one place: each block contributes to the three sums separately.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doortime.llm import keyed_sums
from doortime.llm.arrays import (
    rebatch_by_bytes,
    hash_strings,
    offsets_of,
    release_unused_memory,
    mix64,
    split_words,
)
from doortime.llm.keyed_sums import (
    Routes,
    SumTable,
    pack,
    read_response,
    sum_by_key,
    unpack,
)
from doortime.llm.runtime import prepare_workers, short_lived_shuffles
from doortime.sources.files import Location, join
from doortime.sources.workspace import materialize, release

BLOCK_BYTES = 12 << 20
#: Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED = 5

# Whitespace is never a word, so its hash is safe to use as the end-of-text token.
_END_TOKEN_HASH = hash_strings(pa.array([" "]))
_START_TOKEN_HASH = np.array([np.iinfo(np.uint64).max], np.uint64)

_TOKEN_BATCH_SIZE = 1 << 16
_BLOCK_SCHEMA = "doc_ids array<long>, arrays array<binary>"
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class SmoothingParams:
    """The small set of smoothing parameters needed by every task.

    ``discounts[n - 1][c]`` is the fraction of its count that an n-gram seen ``c`` times retains.
    """

    discounts: list[list[float]]
    train_tokens: int
    distinct_tokens: int
    freed_for_unknown: float

    @property
    def order(self) -> int:
        return len(self.discounts)


@dataclass(frozen=True)
class KatzModel:
    """The ``counts<n>`` and ``contexts<n>`` tables for each order, with smoothing parameters."""

    tables: SumTable
    smoothing: SmoothingParams

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Score new documents the same way :func:`fit_and_score` scores held-out ones."""
        with short_lived_shuffles(docs.sparkSession):
            blocks = _build_token_blocks(docs, F.lit(True), block_bytes)
            routes = Routes.plan(blocks.count(), self.tables)
            emit_lookups = partial(
                _emit_lookup_requests, order=self.smoothing.order, routes=routes
            )
            requests = blocks.mapInArrow(emit_lookups, keyed_sums.SCHEMA)
            _, responses = sum_by_key(requests, routes, _finalize_sums, self.tables)
        return _score_blocks(blocks, responses, self.smoothing)

    def save(self, folder: str) -> None:
        """Save the model to a new folder so that it outlives the Spark application."""
        self.tables.rows.write.partitionBy("name").parquet(join(folder, "tables"))
        metadata = json.dumps({"bits": self.tables.bits, **asdict(self.smoothing)})
        Location(self.tables.rows.sparkSession, join(folder, "model.json")).write_text(
            metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        metadata = json.loads(Location(spark, join(folder, "model.json")).read_text())
        rows = spark.read.schema(keyed_sums.SCHEMA).parquet(join(folder, "tables"))
        return cls(SumTable(rows, metadata.pop("bits")), SmoothingParams(**metadata))


def fit_and_score(
    docs: DataFrame, held_out: Column, *, order: int = 2, block_bytes: int = BLOCK_BYTES
) -> tuple[KatzModel, DataFrame]:
    """Train on the rows that are not ``held_out``, and score all rows in the same shuffles.

    Tokens are the ASCII-lowercased words plus one end-of-text token. Each output row has
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), and the text's
    log10 probability under an add-one unigram model (``base_score``) and under the Katz model
    (``score``).

    A null or empty text has only the end token, and long texts are not truncated. Duplicate rows
    and rows with a null id are all counted and scored. A null ``held_out`` is treated as false.
    Without training data, every token is unknown and every score is 0. Empty input returns no
    scores, and other columns are ignored.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    with short_lived_shuffles(docs.sparkSession):
        blocks = _build_token_blocks(docs, held_out, block_bytes)
        routes = Routes.plan(blocks.count())
        emit_counts = partial(_emit_count_requests, order=order, routes=routes)
        counts, responses = sum_by_key(
            blocks.mapInArrow(emit_counts, keyed_sums.SCHEMA), routes, _finalize_sums
        )
        smoothing, tables = _estimate_smoothing(counts, order), counts.rows
        for n in range(2, order + 1):
            requests = materialize(
                _context_sums(blocks, responses, smoothing, n, routes), "contexts"
            )
            contexts, context_responses = sum_by_key(requests, routes, _finalize_sums)
            release(requests)
            tables, responses = tables.unionByName(
                contexts.rows
            ), responses.unionByName(context_responses)
    return KatzModel(SumTable(tables, counts.bits), smoothing), _score_blocks(
        blocks, responses, smoothing
    )


def good_turing_discounts(count_freqs: Sequence[int]) -> list[float]:
    """Compute the Katz discount for each count up to ``MAX_DISCOUNTED + 1``.

    ``count_freqs[c]`` is the number of n-grams seen ``c`` times. Sparse or heavily duplicated data
    can push an estimate outside (0, 1), in which case that count uses Ney's absolute discounting.
    """
    abs_discount = (
        count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
        if count_freqs[1] and count_freqs[2]
        else 0.5
    )
    cutoff_ratio = (
        (MAX_DISCOUNTED + 1) * count_freqs[MAX_DISCOUNTED + 1] / count_freqs[1]
        if count_freqs[1]
        else 1
    )

    def compute_discount(count: int) -> float:
        if count_freqs[count] and cutoff_ratio < 1:
            turing_ratio = (
                (count + 1) * count_freqs[count + 1] / (count * count_freqs[count])
            )
            if cutoff_ratio < turing_ratio < 1:
                return (turing_ratio - cutoff_ratio) / (1 - cutoff_ratio)
        return 1 - abs_discount / count

    return [1.0, *map(compute_discount, range(1, MAX_DISCOUNTED + 1)), 1.0]


class _Keys(NamedTuple):
    """A block's sorted, distinct n-gram or context keys, and each token's index into them."""

    distinct: np.ndarray
    of_token: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "_Keys":
        """Dictionary-encode like ``numpy.unique``, using half the memory. Sorts ``keys`` in place."""
        sort_indices = np.argsort(keys).astype(np.int32)
        keys.sort()
        is_new = np.append(True, keys[1:] != keys[:-1])
        inverse = np.empty_like(sort_indices)
        inverse[sort_indices] = np.cumsum(is_new, dtype=np.int32) - 1
        return cls(keys[is_new], inverse)


class _TokenBlock:
    """A block of tokenized documents, with any lookup responses from the model tables."""

    def __init__(
        self, row: pa.Table | pa.RecordBatch, responses: pa.Table | None = None
    ):
        self.id = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        words, codes, self.lengths, self.held_out = unpack(row["arrays"][0])
        self.starts = offsets_of(self.lengths)[:-1]
        self.learns = np.repeat(~self.held_out, self.lengths)
        self._grams = {1: _Keys(words, codes)}
        names = [] if responses is None else responses["name"].unique().to_pylist()
        self._answers = {
            name: read_response(responses.filter(pc.equal(responses["name"], name)))
            for name in names
        }

    def grams(self, n: int) -> _Keys:
        if n not in self._grams:
            words, contexts = self._grams[1], self.contexts(n)
            keys = mix64(contexts.distinct)[contexts.of_token]
            keys += words.distinct[words.of_token]
            self._grams[n] = _Keys.of(keys)
        return self._grams[n]

    def contexts(self, n: int) -> _Keys:
        """Return each token's context: the preceding (n-1)-gram, or the start-of-text token."""
        lower_order = self.grams(n - 1)
        context_indices = np.roll(lower_order.of_token, 1)
        context_indices[self.starts] = len(lower_order.distinct)
        return _Keys(
            np.append(lower_order.distinct, _START_TOKEN_HASH), context_indices
        )

    def learned(self, keys: _Keys, values: np.ndarray | None = None) -> np.ndarray:
        """Count the training tokens for each key, or sum their ``values`` if given."""
        weights = None if values is None else values[self.learns]
        sums = np.bincount(keys.of_token[self.learns], weights, len(keys.distinct))
        return sums.astype(np.int64 if values is None else float, copy=False)

    def counts(self, n: int, tokens: slice = slice(None)) -> np.ndarray:
        """Return the count of each token's n-gram across the training corpus."""
        return self._answers[f"counts{n}"][0][self.grams(n).of_token[tokens]]

    def probabilities(self, order: int, smoothing: SmoothingParams) -> np.ndarray:
        """Return each token's probability under the model of the given order."""
        contexts = {n: self.contexts(n).of_token for n in range(2, order + 1)}

        def compute_backoff_probs(n: int, tokens: slice) -> np.ndarray:
            counts = self.counts(n, tokens)
            discounted = counts * np.take(
                smoothing.discounts[n - 1], counts, mode="clip"
            )
            if n == 1:
                total, unseen_mass = _reserve_unseen_mass(
                    smoothing.train_tokens, smoothing.freed_for_unknown
                )
                return np.where(counts > 0, discounted, unseen_mass) / total
            lower_order_probs = compute_backoff_probs(n - 1, tokens)
            context_indices = contexts[n][tokens]
            total, backoff_weight = (
                values[context_indices] for values in self._answers[f"contexts{n}"]
            )
            return (
                np.where(counts > 0, discounted, backoff_weight * lower_order_probs)
                / total
            )

        result = np.empty(len(self.learns))
        for start in range(0, len(result), _TOKEN_BATCH_SIZE):
            tokens = slice(start, start + _TOKEN_BATCH_SIZE)
            result[tokens] = compute_backoff_probs(order, tokens)
        return result


def _finalize_sums(name: str, sums: list[np.ndarray]) -> list[np.ndarray]:
    """Return n-gram counts unchanged, and convert context sums to totals and backoff weights."""
    if name.startswith("counts"):
        return sums
    total, unseen_mass = _reserve_unseen_mass(*sums[:2])
    # The unknown word always has some probability, so clamp the denominator against rounding error.
    return [total, unseen_mass / np.maximum(1 - sums[2], np.finfo(float).eps)]


def _reserve_unseen_mass(
    total: np.ndarray | int, unseen_mass: np.ndarray | float
) -> tuple:
    """Add a pseudocount of one for unseen words to contexts with no discounted mass."""
    return total + (unseen_mass == 0), unseen_mass + (unseen_mass == 0)


def _build_token_blocks(
    docs: DataFrame, held_out: Column, block_bytes: int
) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, block_bytes):
            vocabulary, codes, offsets = split_words(batch["text"])
            release_unused_memory()
            words, word_indices = _Keys.of(
                np.append(hash_strings(vocabulary), _END_TOKEN_HASH)
            )
            tokens = np.insert(word_indices[codes], offsets[1:], word_indices[-1])
            is_held_out = batch["held_out"].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "arrays": [
                        pack([words, tokens, np.diff(offsets) + 1, is_held_out])
                    ],
                }
            )

    prepare_workers(docs.sparkSession)
    rows = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        F.equal_null(held_out, F.lit(True)).alias("held_out"),
    )
    blocks = rows.mapInArrow(tokenize, _BLOCK_SCHEMA)
    return materialize(
        blocks.withColumn("block", F.monotonically_increasing_id()), "token-blocks"
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_TokenBlock]:
    return (
        _TokenBlock(batch.slice(row, 1))
        for batch in batches
        for row in range(len(batch))
    )


def _count_requests(
    block: _TokenBlock, order: int, routes: Routes
) -> Iterator[pa.RecordBatch]:
    for n in range(1, order + 1):
        ngrams = block.grams(n)
        yield routes.request(
            f"counts{n}", block.id, ngrams.distinct, block.learned(ngrams)
        )


def _emit_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, routes: Routes
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        yield from _count_requests(block, order, routes)


def _emit_lookup_requests(
    batches: Iterator[pa.RecordBatch], order: int, routes: Routes
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        yield from _count_requests(block, order, routes)
        for n in range(2, order + 1):
            keys = block.contexts(n).distinct
            zeros = [np.zeros(len(keys), dtype) for dtype in (np.int64, float, float)]
            yield routes.request(f"contexts{n}", block.id, keys, *zeros)


def _estimate_smoothing(counts: SumTable, order: int) -> SmoothingParams:
    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, arrays in zip(batch["name"].to_pylist(), batch["arrays"]):
                _, values = unpack(arrays)
                bins = np.minimum(values, MAX_DISCOUNTED + 2)
                num_ngrams = np.bincount(bins, minlength=1)
                num_tokens = np.bincount(bins, values, minlength=1).astype(np.int64)
                columns = [
                    [name] * len(num_ngrams),
                    np.arange(len(num_ngrams)),
                    num_ngrams,
                    num_tokens,
                ]
                yield pa.record_batch(
                    columns, names=["name", "count", "grams", "tokens"]
                )

    histograms = counts.rows.mapInArrow(
        build_histograms, "name string, count long, grams long, tokens long"
    )
    totals = histograms.groupBy("name", "count").sum("grams", "tokens").collect()
    count_freqs = {
        f"counts{n}": [0] * (MAX_DISCOUNTED + 3) for n in range(1, order + 1)
    }
    train_tokens = 0
    for name, count, num_ngrams, num_tokens in totals:
        count_freqs[name][count] = num_ngrams
        train_tokens += num_tokens if name == "counts1" else 0
    discounts = [good_turing_discounts(row) for row in count_freqs.values()]
    unigram_count_freqs = count_freqs["counts1"]
    unseen_mass = sum(
        unigram_count_freqs[count] * count * (1 - discount)
        for count, discount in enumerate(discounts[0])
    )
    return SmoothingParams(
        discounts, train_tokens, sum(unigram_count_freqs), unseen_mass
    )


def _context_sums(
    blocks: DataFrame,
    responses: DataFrame,
    smoothing: SmoothingParams,
    n: int,
    routes: Routes,
) -> DataFrame:
    """Compute each block's partial ``total``, ``freed`` and ``covered`` for order-``n`` contexts."""

    def compute_partial_sums(row: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = _TokenBlock(row, block_responses)
        counts = block.counts(n)
        contexts = block.contexts(n)
        freed_fractions = 1 - np.array(smoothing.discounts[n - 1])
        sums = [
            block.learned(contexts),
            block.learned(contexts, freed_fractions.take(counts, mode="clip")),
        ]
        # Divide by the global count so that each n-gram contributes once across all blocks.
        covered = block.probabilities(n - 1, smoothing)
        covered /= counts.clip(1, out=counts)
        sums.append(block.learned(contexts, covered))
        return pa.table(
            routes.request(f"contexts{n}", block.id, contexts.distinct, *sums)
        )

    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("sender"))
    return cogrouped.applyInArrow(compute_partial_sums, keyed_sums.SCHEMA)


def _score_blocks(
    blocks: DataFrame, responses: DataFrame, smoothing: SmoothingParams
) -> DataFrame:
    def score_block(row: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = _TokenBlock(row, block_responses)
        sum_per_doc = partial(np.add.reduceat, indices=block.starts)
        score = sum_per_doc(np.log10(block.probabilities(smoothing.order, smoothing)))
        counts = block.counts(1)
        smoothed_total = smoothing.train_tokens + smoothing.distinct_tokens + 1
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "held_out": block.held_out,
                "n_tokens": block.lengths,
                "n_known": sum_per_doc(counts > 0, dtype=np.int64),
                "base_score": sum_per_doc(np.log10((counts + 1) / smoothed_total)),
                "score": score,
            }
        )

    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("sender"))
    return cogrouped.applyInArrow(score_block, _SCORE_SCHEMA)
