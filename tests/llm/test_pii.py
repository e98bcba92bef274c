"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

from doortime.llm import queries
from doortime.llm.pii import find_personal_data
from doortime.llm.spans import redact
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    load_sample_texts,
    collect_sorted,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"@..--+ ()_a😀\n",
    "1",
    "25",
    "256",
    "0" * 12,
    "x@y.z",
    "1.2.3",
    "4111 1111 1111 1111",
]


def test_identifiers_match_reference_patterns(spark, sample_dir, tmp_path):
    fuzz_texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=40)) for seed in range(2000)
    ]
    texts = {
        **load_sample_texts(sample_dir),
        **dict(enumerate([None, *fuzz_texts], 10**6)),
    }
    create_documents_df(spark, list(texts.items())).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings = queries.personal_data_findings(spark, str(tmp_path)).collect()
    assert len(findings) == len(texts)
    for row in findings:
        expected_spans = [
            f"{kind}:{match.start()}:{match.end()}"
            for kind, (pattern, is_valid) in PII_PATTERNS.items()
            for match in re.finditer(pattern, texts[row.doc_id] or "")
            if is_valid(match[0])
        ]
        assert (
            re.findall(r"(?:email|ip|card|phone):\d+:\d+", row.spans) == expected_spans
        )
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected_spans)
            for kind in PII_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )


def test_quasi_identifiers_match_reference_implementation(spark, executed_plans):
    rng, texts = random.Random(0), []
    for i in range(600):
        person_id = rng.randrange(40)
        correlated_terms = [
            f"hint{person_id}x{k}" for k in range(4) if rng.random() < 0.6
        ]
        emails = [f"p{person_id}@example.org"] if rng.random() < 0.7 else []
        texts += [
            " ".join([random_text(i, 15), *correlated_terms, *emails])
        ] * rng.choice([1, 1, 3])
    terms_by_text = {text: set(re.findall("[a-z0-9]+", text)) for text in texts}
    doc_frequency = Counter(term for text in texts for term in terms_by_text[text])

    def is_quasi_identifier(term: str, email: str) -> bool:
        texts_with_email = [text for text in texts if text.endswith(" " + email)]
        texts_with_both = [
            text for text in texts_with_email if term in terms_by_text[text]
        ]
        inverse_frequency = len(texts) / len(texts_with_email)
        pmi = math.log2(len(texts_with_both) / doc_frequency[term] * inverse_frequency)
        return pmi >= 0.9 * math.log2(inverse_frequency)

    with executed_plans() as plans:
        findings = find_personal_data(
            create_documents_df(spark, list(enumerate(texts)))
        ).collect()
    assert plans and not re.search("Python|Pandas|Arrow|Cartesian", "".join(plans))
    assert sum(len(row.spans) > 1 for row in findings) > 100
    for row in findings:
        *words, last_word = texts[row.doc_id].split()
        flagged_terms = [
            texts[row.doc_id][s.start : s.end] for s in row.spans if s.kind == "term"
        ]
        assert flagged_terms == [
            word
            for word in words
            if "@" in last_word and is_quasi_identifier(word, last_word)
        ]


def test_terms_are_generalised_or_redacted(spark):
    rows = [(i, f"the market {i} of a town") for i in range(100)]
    rows += [(100 + i, f"Marzipanova of Zyxwick, {i}: Spotted Fever") for i in range(3)]
    docs_df = create_documents_df(spark, rows)
    redacted_df = redact(
        docs_df, find_personal_data(docs_df, protected=["spotted fever"])
    )
    expected = [
        *rows[:100],
        *((100 + i, f"mar* of [TERM], {i}: [PROTECTED]") for i in range(3)),
    ]
    assert sorted(collect_sorted(redacted_df.select("doc_id", "text"))) == expected


def test_redacts_rare_and_duplicated_identifiers_with_correlated_terms(spark):
    cases = [(f"write to the town or pay {i}",) * 2 for i in range(100)]
    cases += [("write to Zyxwick or z@example.org", "write to [TERM] or [EMAIL]")] * 50
    cases.append(("pay Quolling 4111 1111 1111 1111", "pay [TERM] [CARD]"))
    cases += [
        (f"{verb} Vexmoor 192.0.2.1", f"{verb} [TERM] [IP]")
        for verb in ("pay", "write")
    ]
    docs_df = create_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    redacted_df = redact(docs_df, find_personal_data(docs_df))
    expected = [
        (doc_id, redacted_text) for doc_id, (_, redacted_text) in enumerate(cases)
    ]
    assert sorted(collect_sorted(redacted_df.select("doc_id", "text"))) == expected


def test_redaction_handles_edge_cases_and_empty_input(spark):
    repetitive_row = (
        21,
        " x ".join(["1" * 10**5, "a" * 10**5, "1 " * 10**5, "+1" + "(" * 10**5]),
    )
    pii_rows = [(None, "é a@10.0.0.1 é"), (20, f"{LONG_TEXT} +1 (555) 010-0100.")]
    pii_rows.append((22, "a@b" + ".c" * 10**5))
    redacted_rows = [
        (None, "[TERM] [EMAIL] [TERM]"),
        (20, f"{LONG_TEXT} [PHONE]."),
        (22, "[EMAIL]"),
    ]
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, repetitive_row, *pii_rows, pii_rows[1]]
    )
    expected_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, repetitive_row, *redacted_rows, redacted_rows[1]]
    )
    assert collect_sorted(
        redact(docs_df, find_personal_data(docs_df))
    ) == collect_sorted(expected_df)
    assert find_personal_data(create_documents_df(spark, [])).collect() == []
