"""Toxicity classification based on compression distance.

Two Zstandard dictionaries are trained, one on toxic and one on ordinary (non-toxic) text. Every
one-word *window* of a document is compressed with both. A window is a *hit* if the toxic dictionary
compresses it to at most a maximum length and saves a minimum number of bytes over the ordinary one.
The score is based on the passage with the most hits, so a long benign text does not dilute an
abusive paragraph.

Most of a toxic document is ordinary language. The toxic dictionary is therefore trained only on the
windows that are distinctive of toxic documents; otherwise the two dictionaries would differ mainly
by chance.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doortime.llm.arrays import (
    Words,
    offsets_of,
    row_indices,
    release_unused_memory,
    split_words,
    strings_from_utf8,
    rebatch_texts_by_bytes,
    utf8_bytes,
)
from doortime.llm.runtime import prepare_workers
from doortime.operators.frames import union_by_name
from doortime.sources.workspace import materialize, release

THRESHOLD = 0.7
PASSAGE_WORDS = 256
DICTIONARY_BYTES = 110_000

_BATCH_BYTES = 4 << 20
_FOLDS = 4
_L2_PENALTY = 0.1
_NEWTON_STEPS = 100
# Minimum ratio of toxic to ordinary relative document frequency for a stem to be distinctive.
_ENRICHMENT = 20
# Stems are whole windows or their prefixes of these byte lengths, which inflected forms share.
_STEM_BYTES = range(5, 10)
# A toxic text's weight is multiplied by this factor for each selected stem it contains.
_DECAY = 0.5
# Pseudocount of ordinary texts added when computing a stem's purity, to penalize rare stems.
_UNCERTAINTY_FACTOR = 4
# Search grid for threshold calibration, in bytes.
_TOXIC_LENGTHS = (2, 3, 4, 5, 6, 8, 1 << 30)
_SAVINGS = (1, 2, 3, 4, 5)

# Zstandard does not look for matches in very short input, so this is appended to every window.
_PADDING = b"\xfe" * 24
# Only a binary tree search finds the full window when many dictionary entries share a prefix.
_ZSTD_PARAMS = {"strategy": zstandard.STRATEGY_BTLAZY2, "min_match": 4, "search_log": 7}
_TABLE_BITS = {"hash_log": 17, "chain_log": 17, "window_log": 18}
_PUNCTUATION_TO_SPACE = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], "u1"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: two dictionaries, two hit thresholds and logistic regression coefficients."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    max_toxic_length: int
    min_saving: int
    coefficients: tuple[float, ...]

    def score(self, text: Column | str) -> Column:
        """Return the probability that ``text`` is toxic."""

        @F.arrow_udf("double")
        def toxicity(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in rebatch_texts_by_bytes(texts, _BATCH_BYTES):
                yield pa.array(self._probabilities(batch))

        return toxicity(text)

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        words, windows = _windows(texts)
        toxic_sizes = _compressed_lengths(self.toxic_dictionary, windows)[words.codes]
        ordinary_sizes = _compressed_lengths(self.ordinary_dictionary, windows)[
            words.codes
        ]
        extractor = _CompressionFeatures(toxic_sizes, ordinary_sizes, words.offsets)
        features = extractor.features(self.max_toxic_length, self.min_saving)
        return _logistic(features @ self.coefficients)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_docs: int = 4000,
    sample_bytes: int = 8 << 20,
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` marks as ``toxic`` (1) or not (0).

    Whole texts are randomly sampled, up to ``sample_docs`` and ``sample_bytes`` per class.
    Thresholds are calibrated on out-of-fold compressed lengths. Null labels, ids and texts are
    dropped, and a document with conflicting labels counts as toxic. If either class is missing,
    all texts get the same score, which is 0.5 if there are no examples at all.
    """
    model = _fit(*_labelled_sample(docs, labels, sample_docs, sample_bytes))
    release_unused_memory()
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= ``threshold``).

    No shuffle is needed, and a score depends only on the row's full text. Null or empty texts are
    scored as having zero hits. Duplicate rows and rows with a null id are scored like any other.
    Empty input gives an empty result, and other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    prepare_workers(docs.sparkSession)
    return docs.filter(model.score("text") < threshold)


def _fit(sample: pa.Table, class_sizes: np.ndarray) -> ToxicityModel:
    is_toxic = sample["toxic"].to_numpy()
    words, windows = _windows(sample["text"].combine_chunks())
    windows, rank = np.unique(windows, return_inverse=True)
    words = words._replace(codes=rank.astype(np.int32)[words.codes])
    trainer = _DictionaryTrainer(words, windows, is_toxic)

    fold = np.arange(len(sample)) % _FOLDS
    lengths = np.zeros((2, len(words.codes)), np.int32)
    for held_out_fold in range(_FOLDS):
        is_held_out = np.repeat(fold == held_out_fold, np.diff(words.offsets))
        unique_codes, inverse = np.unique(words.codes[is_held_out], return_inverse=True)
        for row, dictionary in zip(
            lengths, trainer.dictionaries(fold != held_out_fold)
        ):
            row[is_held_out] = _compressed_lengths(dictionary, windows[unique_codes])[
                inverse
            ]

    # Reweight the sample to match the class distribution of all labelled documents.
    label = is_toxic.astype(int)
    weights = (
        class_sizes[label] / np.bincount(label)[label] * len(label) / class_sizes.sum()
    )
    extractor = _CompressionFeatures(*lengths, words.offsets)
    _, coefficients, thresholds = min(
        (*_fit_logistic(extractor.features(*thresholds), is_toxic, weights), thresholds)
        for thresholds in product(_TOXIC_LENGTHS, _SAVINGS)
    )
    return ToxicityModel(*trainer.dictionaries(fold >= 0), *thresholds, coefficients)


class _CompressionFeatures:
    """Extracts features for a batch of texts from the compressed lengths of their windows."""

    def __init__(
        self, toxic_sizes: np.ndarray, ordinary_sizes: np.ndarray, offsets: np.ndarray
    ):
        self._texts = len(offsets) - 1
        idx = np.flatnonzero(toxic_sizes < ordinary_sizes)
        self._length = toxic_sizes[idx]
        self._saving = ordinary_sizes[idx] - toxic_sizes[idx]
        self._text = np.searchsorted(offsets, idx, side="right") - 1
        # Separate texts by one passage length so that no passage spans two texts.
        self._place = idx + self._text * PASSAGE_WORDS
        self._best_ratio = self._largest(
            self._text, self._saving / np.maximum(ordinary_sizes[idx], 1)
        )

    def features(self, max_toxic_length: int, min_saving: int) -> np.ndarray:
        """Return per-text features: intercept, log1p of max passage hits, max relative saving."""
        is_hit = (self._length <= max_toxic_length) & (self._saving >= min_saving)
        positions = self._place[is_hit]
        hits = np.searchsorted(positions, positions + PASSAGE_WORDS) - np.arange(
            len(positions)
        )
        max_hits = self._largest(self._text[is_hit], hits)
        return np.column_stack(
            [np.ones(self._texts), np.log1p(max_hits), self._best_ratio]
        )

    def _largest(self, text_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(self._texts)
        np.maximum.at(maxima, text_indices, values.astype(float))
        return maxima


class _DictionaryTrainer:
    """Trains both dictionaries on any subset of a labelled sample. Windows must be sorted."""

    def __init__(self, words: Words, windows: np.ndarray, is_toxic: np.ndarray):
        self._windows, self._is_toxic = windows, is_toxic
        self._texts = [
            words.codes[start:stop] for start, stop in pairwise(words.offsets)
        ]
        pairs = np.sort(words.codes.astype(np.int64) << 32 | row_indices(words.offsets))
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        self._window = (pairs >> 32).astype(np.int32)
        self._holder = pairs.astype(np.int32)

        # Each stem maps to a contiguous range of windows, ending where the next stem starts.
        starts = [
            np.unique(windows.astype(f"S{n}"), return_index=True)[1]
            for n in _STEM_BYTES
        ]
        starts.append(np.arange(len(windows)))
        self._from = np.concatenate(starts)
        self._to = np.concatenate(
            [np.append(indices, len(windows))[1:] for indices in starts]
        )

    def dictionaries(self, train_mask: np.ndarray) -> tuple[bytes, bytes]:
        toxic = train_mask & self._is_toxic
        ordinary = train_mask & ~self._is_toxic
        if not toxic.any() or not ordinary.any():
            return b"", b""
        # Labels are noisy, so drop texts with several distinctive windows from the ordinary class.
        is_distinctive = self._distinctive(toxic, ordinary)[self._window]
        ordinary &= (
            np.bincount(self._holder[is_distinctive], minlength=len(train_mask)) < 2
        )
        distinctive = self._distinctive(toxic, ordinary)
        ordinary_freq = self._holders(ordinary)
        toxic_dict = self._train(toxic, distinctive)
        missing = (
            window for window in self._windows[distinctive] if window not in toxic_dict
        )
        toxic_dict += b"".join(missing)

        # Add hard negatives (benign windows that most resemble toxic ones) to the ordinary one.
        benign = (ordinary_freq > 1) & ~distinctive
        ordinary_dict = self._train(ordinary, benign)
        windows = self._windows[benign]
        saving = _compressed_lengths(ordinary_dict, windows) - _compressed_lengths(
            toxic_dict, windows
        )
        hard_negatives = windows[saving > 0][
            np.argsort((saving * ordinary_freq[benign])[saving > 0])
        ]
        return toxic_dict, ordinary_dict + b"".join(hard_negatives)[-DICTIONARY_BYTES:]

    def _holders(self, text_mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._window[text_mask[self._holder]], minlength=len(self._windows)
        )

    def _distinctive(self, toxic: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
        """Greedily select enriched stems that cover the toxic texts, and return their window mask.

        A text's weight decays each time it is covered, so a heavily duplicated toxic text
        contributes only a few of its words.
        """
        doc_freqs = [self._holders(text_mask) for text_mask in (toxic, ordinary)]
        prefix_sums = map(offsets_of, doc_freqs)
        toxic_freq, ordinary_freq = (
            sums[self._to] - sums[self._from] for sums in prefix_sums
        )
        purity = toxic_freq / (toxic_freq + ordinary_freq + _UNCERTAINTY_FACTOR)
        enriched = (
            toxic_freq * ordinary.sum() >= _ENRICHMENT * ordinary_freq * toxic.sum()
        )
        bounds = toxic_freq * purity
        queue = sorted(
            (-bounds[stem], stem) for stem in np.flatnonzero(enriched & (bounds >= 1))
        )

        starts = np.searchsorted(self._window, np.arange(len(self._windows) + 1))
        weights = toxic.astype(float)
        selected = np.zeros(len(self._windows), bool)
        while queue:
            _, stem = heapq.heappop(queue)
            start, stop = self._from[stem], self._to[stem]
            text_indices = np.unique(self._holder[starts[start] : starts[stop]])
            gain = weights[text_indices].sum() * purity[stem]
            if queue and gain < -queue[0][0]:
                heapq.heappush(queue, (-gain, stem))
            elif gain >= 1 and not selected[start:stop].all():
                selected[start:stop] = True
                weights[text_indices] *= _DECAY
        return selected & (doc_freqs[0] > doc_freqs[1])

    def _train(self, text_mask: np.ndarray, window_mask: np.ndarray) -> bytes:
        selected_texts = (self._texts[i] for i in np.flatnonzero(text_mask))
        samples = [
            b"".join(self._windows[codes[window_mask[codes]]])
            for codes in selected_texts
        ]
        samples = [sample.replace(b"  ", b" ") for sample in samples if sample]
        try:
            return zstandard.train_dictionary(
                DICTIONARY_BYTES, samples, k=64, d=6
            ).as_bytes()
        except zstandard.ZstdError:
            # Training fails with too few samples, so fall back to a raw-content dictionary.
            return b"".join(samples)[-DICTIONARY_BYTES:]


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, sample_docs: int, sample_bytes: int
) -> tuple[pa.Table, np.ndarray]:
    """Return a stratified sample of ``toxic`` and ``text``, and the class sizes before sampling."""
    labelled = (
        labels.filter(F.isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("lot", F.xxhash64("doc_id"))
    )
    class_filters = [~F.col("toxic"), F.col("toxic")]
    class_sizes = np.array(labelled.agg(*map(F.count_if, class_filters)).first())
    sampled = union_by_name(
        labelled.filter(is_class).orderBy("lot").limit(sample_docs)
        for is_class in class_filters
    )
    texts = (
        docs.select("doc_id", "text")
        .filter(F.isnotnull("text"))
        .join(F.broadcast(sampled), "doc_id")
        .groupBy("toxic", "lot")
        .agg(F.min("text").alias("text"))
    )
    texts = materialize(texts, "labelled-texts")

    remaining_bytes = [sample_bytes, sample_bytes]
    selected = []
    for key, toxic, size in sorted(
        texts.select("lot", "toxic", F.octet_length("text")).collect()
    ):
        if size <= remaining_bytes[toxic]:
            remaining_bytes[toxic] -= size
            selected.append(key)
    keys = docs.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(selected, pa.int64())})
    )
    sample = texts.join(F.broadcast(keys), "lot").toArrow()
    release(texts)
    return sample.sort_by([("toxic", "ascending"), ("lot", "ascending")]), class_sizes


def _windows(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the tokenized texts and each distinct word as lowercase, space-padded bytes."""
    content, offsets = utf8_bytes(texts)
    words = split_words(strings_from_utf8(_PUNCTUATION_TO_SPACE[content], offsets))
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[\pP\pZ]+", " "
    )
    padded = pc.binary_join_element_wise(
        "", pc.utf8_trim(cleaned, " ").cast(pa.string()), "", " "
    )
    return words, padded.cast(pa.binary()).to_numpy(zero_copy_only=False)


def _compressed_lengths(dictionary: bytes, windows: np.ndarray) -> np.ndarray:
    """Return the number of bytes that each window adds to a compressed frame."""
    parameters = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS, **_TABLE_BITS)
    # The last bytes of a dictionary are never matched, so pad it with bytes that no text contains.
    content = dictionary + b"\xff" * 8
    zstd_dict = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    zstd_dict.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    ).compress
    frame_sizes = (len(compress(window + _PADDING)) for window in windows)
    return np.fromiter(frame_sizes, np.int32, len(windows)) - len(compress(_PADDING))


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a ridge logistic regression by damped Newton steps; return the loss and coefficients."""

    def loss(beta: np.ndarray) -> float:
        margins = features @ beta
        log_loss = np.logaddexp(0, margins) - labels * margins
        return weights @ log_loss + _L2_PENALTY / 2 * beta @ beta

    coefficients = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        fitted = _logistic(features @ coefficients)
        gradient = (
            features.T @ (weights * (fitted - labels)) + _L2_PENALTY * coefficients
        )
        hessian = features.T * (weights * fitted * (1 - fitted)) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(gradient)), gradient)
        if gradient @ step < 1e-8:
            return loss(coefficients), tuple(coefficients.tolist())
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients -= step
    raise RuntimeError(f"The calibration did not converge in {_NEWTON_STEPS} steps")
