import math
import struct
import zlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from doortime.llm import queries
from doortime.llm.encoders import resolve_tokenizer_path
from doortime.llm.packing import (
    OpenBins,
    assemble_sequences,
    pack_documents,
    bin_pack_pieces,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    load_sample_texts,
    collect_sorted,
)
from tests.llm.test_token_counts import library_encoder


def reference_chunks(rows, path: str, capacity: int):
    for doc_id, text, *_ in rows:
        token_ids = [*library_encoder(path)(text or ""), 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), struct.pack(
                f"<{len(piece)}I", *piece
            )


def assert_contiguous_sequences(pieces, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_bitset_packing_matches_list_based_best_fit(lengths, max_open_bins):
    bins, free_spaces = OpenBins(20, max_open_bins), []
    for length in lengths:
        space = min((space for space in free_spaces if space >= length), default=20)
        assert bins.place(length)[1] == 20 - space
        if space < 20:
            free_spaces.remove(space)
        if space > length:
            free_spaces = [
                *sorted(free_spaces)[len(free_spaces) == max_open_bins :],
                space - length,
            ]


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="exceeds"):
        OpenBins(20, 2).place(21)


def test_packing_round_trips_edge_case_rows(spark, tokenizer_dir):
    path = resolve_tokenizer_path(queries.PACKING_TOKENIZER, tokenizer_dir)
    rows = [*EDGE_CASE_ROWS, (20, "a " * 255), (21, "a " * 256)]
    packed_df = pack_documents(
        create_documents_df(spark, rows), path, 1, capacity=256, open_bins=4
    )
    pieces = packed_df.collect()
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(
        reference_chunks(rows, path, 256)
    )

    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == assert_contiguous_sequences(pieces, 256)
    for piece in pieces:
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(
            piece.token_ids
        )
    assert pack_documents(create_documents_df(spark, []), path, 1).collect() == []


def test_packing_is_independent_of_input_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "id * 37 % 90 + 1 AS length"
    )
    first_df, second_df = (
        bin_pack_pieces(
            pieces_df.repartition(n),
            3000,
            capacity=128,
            open_bins=64,
            stream_pieces=700,
        )
        for n in (1, 7)
    )
    assert collect_sorted(first_df) == collect_sorted(second_df)
    assert (
        assert_contiguous_sequences(first_df.collect(), 128) < 1.04 * 3000 * 45.5 / 128
    )


def test_sample_corpus_packing_is_near_optimal(spark, sample_dir, tokenizer_dir):
    path = resolve_tokenizer_path(queries.PACKING_TOKENIZER, tokenizer_dir)
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    expected = reference_chunks(load_sample_texts(sample_dir).items(), path, 4096)
    assert sorted(p[:5] for p in pieces) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    assert (
        assert_contiguous_sequences(pieces, 4096)
        <= math.ceil(sum(p.length for p in pieces) / 4096) + 1
    )
