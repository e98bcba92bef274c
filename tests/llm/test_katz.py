import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from doortime.llm import keyed_sums, queries
from doortime.llm.katz import KatzModel, fit_and_score, good_turing_discounts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    load_sample_texts,
    vocabulary,
    split_words,
)

START, END, UNKNOWN = "\t", " ", "\n"
WORDS = vocabulary(400)
ROWS = [
    (
        i,
        " ".join(
            random.Random(i).choices(WORDS, [1 / n for n in range(1, 401)], k=i % 40)
        ),
    )
    for i in range(100, 300)
]


class ReferenceKatz:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts, order: int):
        self.order = order
        self.after = defaultdict(Counter)
        for context, word in (ngram for text in texts for ngram in self.events(text)):
            for start in range(order):
                self.after[context[start:]][word] += 1
        count_of_counts = [Counter() for _ in range(order)]
        for context, word_counts in self.after.items():
            count_of_counts[len(context)].update(word_counts.values())
        self.discounts = [
            good_turing_discounts([freqs[c] for c in range(8)])
            for freqs in count_of_counts
        ]
        self.of_seen, self.weight = cache(self.of_seen), cache(self.weight)

    def events(self, text):
        tokens = [START] * (self.order - 1) + split_words(text) + [END]
        for i in range(self.order - 1, len(tokens)):
            yield tuple(tokens[i - self.order + 1 : i]), tokens[i]

    def of_seen(self, context) -> dict:
        counts = self.after[context]
        discounts = self.discounts[len(context)]
        total = counts.total() + all(count > 5 for count in counts.values())
        return {
            word: discounts[min(count, 6)] * count / total
            for word, count in counts.items()
        }

    def weight(self, context) -> float:
        lower_order_mass = math.fsum(
            self.probability(context[1:], word) for word in self.after[context]
        )
        return (1 - math.fsum(self.of_seen(context).values())) / (1 - lower_order_mass)

    def probability(self, context, word) -> float:
        if word in self.of_seen(context):
            return self.of_seen(context)[word]
        if context:
            return self.weight(context) * self.probability(context[1:], word)
        return self.unknown()

    @cache
    def unknown(self) -> float:
        return 1 - math.fsum(self.of_seen(()).values())

    def check(self, scores, texts: dict) -> None:
        unigram_counts = self.after[()]
        smoothed_total = unigram_counts.total() + len(unigram_counts) + 1
        for row in scores:
            ngrams = list(self.events(texts[row.doc_id]))
            expected_base_score = sum(
                math.log10((unigram_counts[word] + 1) / smoothed_total)
                for _, word in ngrams
            )
            assert (row.n_tokens, row.n_known) == (
                len(ngrams),
                sum(word in unigram_counts for _, word in ngrams),
            )
            assert row.base_score == pytest.approx(expected_base_score, rel=1e-9)
            expected_score = sum(
                math.log10(self.probability(*ngram)) for ngram in ngrams
            )
            assert row.score == pytest.approx(expected_score, rel=1e-9)


def test_discounted_mass_equals_singleton_count():
    count_of_counts = [0, 100_000, 30_000, 14_000, 8200, 5400, 3800]
    discounts = good_turing_discounts(count_of_counts)
    assert sum(
        count_of_counts[c] * c * (1 - discounts[c]) for c in range(7)
    ) == pytest.approx(count_of_counts[1])
    assert all(
        0 < discount < 1
        for discount in good_turing_discounts([0, 5, 90, 0, 0, 3, 70])[1:6]
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_implementation(spark, order):
    rows = [*ROWS, *EDGE_CASE_ROWS]
    reference = ReferenceKatz(
        [row[1] for row in rows if row[0] is None or row[0] < 250], order
    )
    _, scores = fit_and_score(
        create_documents_df(spark, rows),
        F.col("doc_id") >= 250,
        order=order,
        block_bytes=6000,
    )
    scores = scores.collect()
    assert len(scores) == len(rows)
    reference.check(scores, {row[0]: row[1] for row in rows})
    for context in list(reference.after)[:20]:
        total = sum(
            reference.probability(context, word)
            for word in [*reference.after[()], UNKNOWN]
        )
        assert total == pytest.approx(1, abs=1e-9)


def test_saved_model_scores_new_documents_with_small_fanout(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_sums, "FAN_BITS", 2)
    reference = ReferenceKatz([text for _, text in ROWS[:100]], 2)
    model, scores = fit_and_score(
        create_documents_df(spark, ROWS[:100]), F.lit(False), block_bytes=3000
    )
    reference.check(scores.collect(), dict(ROWS))
    model.save(str(tmp_path))
    for rows in (ROWS, ROWS[-1:]):
        scores = (
            KatzModel.load(spark, str(tmp_path))
            .score(create_documents_df(spark, rows), 1500)
            .collect()
        )
        assert len(scores) == len(rows)
        reference.check(scores, dict(rows))


def test_handles_empty_training_set_and_empty_input(spark):
    _, scores = fit_and_score(
        create_documents_df(spark, [(1, "two words")]), F.lit(True)
    )
    assert list(map(tuple, scores.collect())) == [(1, True, 3, 0, 0.0, 0.0)]
    assert (
        fit_and_score(create_documents_df(spark, []), F.lit(False))[1].collect() == []
    )


def test_model_beats_baseline_on_held_out_sample_documents(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    scores = queries.language_model_scores(spark, sample_dir).collect()
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    reference = ReferenceKatz(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], 2
    )
    reference.check(scores, texts)
    assert {row.doc_id for row in scores if row.held_out} == held_out_ids
    assert {row.train_tokens for row in scores} == {reference.after[()].total()}
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
