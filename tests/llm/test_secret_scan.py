"""Tests for secret detection and redaction. All passwords and keys are synthetic."""

import hashlib
import random
import re

import pytest

from doortime.llm import queries
from doortime.llm.randomness import ENCODINGS, chi_squared_tail, infer_encoding
from doortime.llm.secret_scan import find_secrets
from doortime.llm.spans import redact
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    load_sample_texts,
    collect_sorted,
)

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
EDGE_CASES = [
    "😀 PassWord\" : 'made-up-1' token=short, ſecret=made-up-2 secret=token=made-up-3",
    "AKIA"
    + "X" * 11
    + " AKIA"
    + "X" * 12
    + " "
    + "a" * 31
    + " api_key="
    + "0" * 32
    + "Z",
]


def random_key(encoding, length: int, seed: int) -> str:
    return "".join(random.Random(seed).choices(sorted(encoding.symbols), k=length))


def test_chi_squared_tail_matches_known_critical_values():
    for statistic, degrees_of_freedom in [
        (3.841, 1),
        (5.991, 2),
        (15.507, 8),
        (24.996, 15),
        (82.529, 63),
    ]:
        assert chi_squared_tail(statistic, degrees_of_freedom) == pytest.approx(
            0.05, abs=1e-4
        )


@pytest.mark.parametrize("encoding", ENCODINGS, ids=lambda encoding: encoding.name)
def test_random_strings_pass_randomness_tests(encoding):
    keys = [random_key(encoding, 40, seed) for seed in range(1000)]
    assert sum(infer_encoding(key).p_value(key) < 1e-4 for key in keys) < 10
    for randomness_test in (
        encoding.symbol_test,
        encoding.class_test,
        encoding.runs_test,
        encoding.serial_test,
    ):
        assert 20 < sum(randomness_test(key) < 0.05 for key in keys) < 90


@pytest.mark.parametrize(
    "string",
    [
        "AbstractSingletonProxyFactoryBean",
        "usr/share/doc/examples/readme",
        "0123456789abcdef" * 3,
    ],
)
def test_structured_strings_fail_randomness_tests(string):
    assert infer_encoding(string).p_value(string) < 1e-4


def test_known_secret_formats_match_reference_patterns(spark, sample_dir, tmp_path):
    texts = {
        **load_sample_texts(sample_dir),
        **dict(enumerate([None, *EDGE_CASES], 10**6)),
    }
    create_documents_df(spark, list(texts.items())).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings = queries.secret_findings(spark, str(tmp_path)).collect()
    assert len(findings) == len(texts)
    for row in findings:
        spans = sorted(
            (match.start(), rank, kind, match.end())
            for rank, (kind, (pattern, group, min_length)) in enumerate(
                SECRET_PATTERNS.items()
            )
            for match in re.finditer(pattern, texts[row.doc_id] or "")
            if len(match[group]) >= min_length
        )
        expected_spans = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        assert row[1:4] == tuple(
            sum(span[2] == kind for span in spans) for kind in SECRET_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == expected_spans


def test_detects_random_keys_with_high_recall_and_precision(spark):
    keys = [random_key(ENCODINGS[2 + i % 6], 24 + i % 30, i) for i in range(200)]
    long_words = [
        random_text(i, 12).replace(" ", "")[: 16 + i % 20] for i in range(3000)
    ]
    rows = [
        (i, f"{random_text(i, 40)} {candidate} .")
        for i, candidate in enumerate(keys + long_words)
    ]
    flagged_ids = [
        row.doc_id
        for row in find_secrets(create_documents_df(spark, rows)).collect()
        if row.spans
    ]
    true_positives = sum(doc_id < len(keys) for doc_id in flagged_ids)
    assert true_positives >= 0.97 * len(keys) and true_positives >= 0.98 * len(
        flagged_ids
    )


def test_long_words_are_not_flagged_when_known_secrets_are_common(spark):
    keys = [random_key(ENCODINGS[5], 20, i) for i in range(2000)]
    long_words = [random_text(i, 12).replace(" ", "")[:20] for i in range(2000)]
    rows = [
        (i, f"{random_text(i, 40)} {long_words[i]} token={keys[i]}")
        for i in range(2000)
    ]
    kinds_df = (
        find_secrets(create_documents_df(spark, rows))
        .selectExpr("explode(spans.kind)")
        .distinct()
    )
    assert collect_sorted(kinds_df) == [("assign",)]


def test_redaction_handles_edge_cases_and_empty_input(spark):
    key = random_key(ENCODINGS[5], 40, 1)
    input_rows = [
        (None, f"é {key} é"),
        (20, f"{LONG_TEXT} token={'0f' * 20}!"),
        (21, "a" * 20 + "z" * 10**5),
    ]
    expected_rows = [
        (None, "é [SECRET] é"),
        (20, f"{LONG_TEXT} [SECRET]!"),
        input_rows[2],
    ]
    docs_df = create_documents_df(spark, [*EDGE_CASE_ROWS, *input_rows, input_rows[1]])
    expected_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, *expected_rows, expected_rows[1]]
    )
    assert collect_sorted(redact(docs_df, find_secrets(docs_df))) == collect_sorted(
        expected_df
    )
    assert find_secrets(create_documents_df(spark, [])).collect() == []
