"""Secret detection using patterns for known formats and randomness tests for unknown ones.

Every long run of key characters is a *candidate* and is scored by the tests in ``randomness``.
Passing is weak evidence for a short string, so a threshold is calibrated for each length band over
the whole corpus. Each candidate has a *decoy* of the same length, taken from the surrounding prose.
The decoy pass rate estimates the number of false positives, and the threshold is the most lenient
one that meets the target false discovery rate (FDR). See Elias and Gygi,
"Target-Decoy Search Strategy" (Nature Methods, 2007).
"""

import math
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doortime.llm.randomness import infer_encoding
from doortime.llm.runtime import prepare_workers
from doortime.llm.spans import SPAN_TYPE, text_key
from doortime.operators.frames import explode_variants
from doortime.sources.workspace import materialize

# Maps each known kind to its regex and the minimum length of the "value" capture group.
_SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
            r"(?P<value>[a-z0-9+/_.=-]+)",
            re.IGNORECASE | re.ASCII,
        ),
        8,
    ),
    "access": (re.compile(r"(?P<value>AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"(?P<value>[0-9a-f]{32,})"), 32),
}
KNOWN_KINDS = tuple(_SECRET_PATTERNS)
KINDS = (*KNOWN_KINDS, "random")

#: Regularity is -10 log10 of the combined p-value. Strings above this never count as random.
MAX_REGULARITY = 40

_REPLACEMENT = "[SECRET]"
_BANDS_PER_DOUBLING = 4
_BANDS = 31 * _BANDS_PER_DOUBLING
_NOT_ALPHANUMERIC = re.compile(r"[^A-Za-z0-9]+")
_SCAN_SCHEMA = (
    f"doc_id long, text_key binary, known array<{SPAN_TYPE}>, "
    f"candidates array<struct<span: {SPAN_TYPE}, fingerprint: binary, "
    "band: int, regularity: int, decoy: int>>"
)


def find_secrets(
    docs: DataFrame, *, false_discovery_rate: float = 0.01, min_length: int = 16
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key`` and secret ``spans``, for ``spans.redact``.

    Known formats are always reported, even when they overlap. A ``random`` span of at least
    ``min_length`` is added unless a known span contains it. Texts of any length are scanned in
    full, and null or empty texts have no spans. Candidates in a band that tie on regularity are
    accepted or rejected together. Duplicate rows and rows with a null id each get a result, but
    each distinct string counts only once toward the thresholds. Empty input gives an empty result,
    and other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    schema = StructType.fromDDL(_SCAN_SCHEMA)
    scan = partial(_scan, min_length=min_length, schema=to_arrow_schema(schema))
    texts = docs.select("doc_id", text_key("text").alias("text_key"), "text")
    scanned = materialize(texts.mapInArrow(scan, schema), "secret-candidates")

    thresholds = F.lit(_compute_band_thresholds(scanned, false_discovery_rate)).cast(
        "array<int>"
    )
    accepted = F.filter(
        "candidates", lambda c: c.regularity <= F.get(thresholds, c.band)
    )
    spans = F.array_sort(F.concat("known", accepted["span"]))
    return scanned.select("doc_id", "text_key", spans.alias("spans"))


def _compute_band_thresholds(
    scanned: DataFrame, false_discovery_rate: float
) -> list[int]:
    """Return the maximum accepted regularity for each length band, or -1 if none is accepted."""
    target_and_decoy = explode_variants(
        {"regularity": F.col(name), "is_decoy": name == "decoy"}
        for name in ("regularity", "decoy")
    )
    sample_key = F.when(F.isnotnull("decoy"), F.xxhash64("text_key", "decoy"))
    counts = (
        scanned.select("text_key", F.inline("candidates"))
        .groupBy("fingerprint", "band", "regularity")
        .agg(F.min_by("decoy", sample_key).alias("decoy"))
        .select("band", target_and_decoy)
        .where(F.isnotnull("regularity"))
        .groupBy("band", "regularity")
        .agg(
            F.count_if(~F.col("is_decoy")).alias("real"),
            F.count_if("is_decoy").alias("decoys"),
        )
    )
    histograms = np.zeros((_BANDS, MAX_REGULARITY + 2, 2))
    for band, regularity, *bin_counts in counts.collect():
        histograms[band, regularity] = bin_counts
    return [
        _compute_fdr_threshold(*band.cumsum(axis=0).T, false_discovery_rate)
        for band in histograms
    ]


def _compute_fdr_threshold(
    targets: np.ndarray, decoys: np.ndarray, false_discovery_rate: float
) -> int:
    """Compute a band's threshold from its cumulative candidate and decoy counts by regularity.

    Zero passing decoys is weak evidence in a small sample, so a pseudocount of one decoy is added.
    Its pass probability falls tenfold for every ten points that the threshold is lowered.
    """
    thresholds = np.arange(MAX_REGULARITY + 1)
    fp_rate = (decoys[thresholds] + 10 ** ((thresholds - MAX_REGULARITY) / 10)) / (
        decoys[-1] + 1
    )
    meets_fdr = fp_rate * targets[-1] <= false_discovery_rate * targets[thresholds]
    return int(thresholds[meets_fdr].max(initial=-1))


def _scan(
    batches: Iterator[pa.RecordBatch], min_length: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    candidate_pattern = re.compile(rf"([A-Za-z0-9+/_-]{{{min_length},}})={{0,2}}")
    for batch in batches:
        known_spans, candidates = [], []
        for text in (value.as_py() or "" for value in batch["text"]):
            known_spans.append(_known_spans(text))
            candidates.append(
                list(_find_candidates(text, candidate_pattern, known_spans[-1]))
            )
        columns = [
            batch["doc_id"].cast(pa.int64()),
            batch["text_key"],
            known_spans,
            candidates,
        ]
        yield pa.record_batch(columns, schema)


def _known_spans(text: str) -> list[tuple]:
    return [
        (*match.span(), kind, _REPLACEMENT)
        for kind, (pattern, min_length) in _SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match["value"]) >= min_length
    ]


def _find_candidates(
    text: str, pattern: re.Pattern, known_spans: list[tuple]
) -> Iterator[tuple]:
    """Yield each match not fully covered by a known span, with its own and its decoy's scores."""
    is_known = bytearray(len(text))
    for start, end, *_ in known_spans:
        is_known[start:end] = b"\1" * (end - start)
    matches = list(pattern.finditer(text))
    prose = pattern.sub("", text) if matches else text
    removed_chars = 0
    for match in matches:
        string, (start, end) = match[1], match.span()
        offset = max(start - removed_chars - 2 * len(string), 0)
        removed_chars += end - start
        if 0 not in is_known[start:end]:
            continue
        decoy = _NOT_ALPHANUMERIC.sub("", prose[offset : offset + 2 * len(string)])[
            : len(string)
        ]
        yield (
            (start, end, "random", _REPLACEMENT),
            xxhash.xxh3_64_digest(string.encode()),
            int(_BANDS_PER_DOUBLING * math.log2(len(string))),
            _regularity(string),
            _regularity(decoy) if len(decoy) == len(string) else None,
        )


def _regularity(string: str) -> int:
    p_value = infer_encoding(string).p_value(string)
    return min(int(-10 * math.log10(max(p_value, 1e-300))), MAX_REGULARITY + 1)
