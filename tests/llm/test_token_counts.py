from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from doortime.llm import encoders, queries
from doortime.llm.arrays import rebatch_texts_by_bytes
from doortime.llm.encoders import load_encoder, resolve_tokenizer_path
from doortime.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    load_sample_texts,
    collect_sorted,
)

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\u00a0\u2003\u3000▁.,'-1éİΣ東😀\u0301",
    *[
        "  ",
        "the",
        " a",
        "It's",
        "'ll",
        "...",
        "<s>",
        "</s>",
        "<|endoftext|>",
        "\ufeff",
    ],
]


@cache
def library_encoder(path: str):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_segmented_encoding_matches_full_text_encoding(tokenizer_dir, name, texts):
    path = resolve_tokenizer_path(name, tokenizer_dir)
    encoder = load_encoder(path)
    expected = [library_encoder(path)(text or "") for text in texts]
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert encoder.cuts_texts
    assert [
        token_ids[start:stop].tolist() for start, stop in pairwise(offsets)
    ] == expected
    assert encoder.count(pa.array(texts, pa.string())).tolist() == list(
        map(len, expected)
    )


def test_counts_are_correct_after_full_cache_resets(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(encoders, "MEMO_BYTES", 100)
    path = resolve_tokenizer_path(TOKENIZER_FILES[0], tokenizer_dir)
    for text in ["one two three", "three four five", "five one"]:
        assert load_encoder(path).count(pa.array([text])) == len(
            library_encoder(path)(text)
        )


def test_batches_are_balanced_by_bytes():
    arrays = [
        pa.array(["x" * 936] * 3),
        pa.array(["x" * 936] * 9 + ["x" * 50_000, None]),
    ]
    assert [len(batch) for batch in rebatch_texts_by_bytes(arrays, 4000)] == [
        4,
        4,
        4,
        1,
        1,
    ]


def test_handles_edge_cases_and_empty_input(spark, tokenizer_dir):
    path = resolve_tokenizer_path(TOKENIZER_FILES[0], tokenizer_dir)
    reference_counts = [
        (row[0], row[1] or "", len(library_encoder(path)(row[1] or "")))
        for row in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, len(text.encode()), n, n > 4096)
        for doc_id, text, n in reference_counts
    ]
    counts_df = count_tokens(
        create_documents_df(spark, EDGE_CASE_ROWS), path, batch_bytes=500
    )
    assert collect_sorted(counts_df) == sort_rows(expected)
    assert count_tokens(create_documents_df(spark, []), path).collect() == []


def test_sample_corpus_counts_match_reference_tokenizer(
    spark, sample_dir, tokenizer_dir
):
    encode = library_encoder(
        resolve_tokenizer_path(queries.COUNTING_TOKENIZER, tokenizer_dir)
    )
    counts_df = queries.document_token_counts(spark, sample_dir).select(
        "doc_id", "n_tokens"
    )
    assert dict(counts_df.collect()) == {
        doc_id: len(encode(text))
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
