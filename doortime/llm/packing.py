"""Packing documents into training sequences with bounded-space online best-fit bin packing.

Follows Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First"
(Algorithmica, 2001): a piece goes to the open sequence with the tightest fit, and when too many
are open the fullest is closed. Pieces are hash-partitioned into independent *streams*, so no task's
work grows with the corpus.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doortime.llm.arrays import rebatch_by_bytes, offsets_of, row_indices
from doortime.llm.encoders import load_encoder
from doortime.llm.runtime import prepare_workers
from doortime.llm.token_counts import BATCH_BYTES

CAPACITY = 4096
MAX_OPEN_BINS = 1024
PIECES_PER_STREAM = 16_384

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_ID_TYPE = np.dtype("<u4")


class OpenBins:
    """Tracks up to ``limit`` open bins. Bit ``f`` of a bitset marks a bin with ``f`` free slots."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._spaces = 0
        self._bins_with: defaultdict[int, list[int]] = defaultdict(list)
        self._open = 0
        self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fit bin, and return the bin id and the piece's offset."""
        if length > self._capacity:
            raise ValueError(
                f"A piece of {length} tokens exceeds the capacity of {self._capacity}"
            )
        if fit_mask := self._spaces >> length:
            free_space = length + _lowest_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            bin_id, free_space = self._started, self._capacity
            self._started += 1
        if free_space > length:
            self._keep_open(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _keep_open(self, bin_id: int, free_space: int) -> None:
        if self._open == self._limit:
            self._take(_lowest_bit(self._spaces))
        self._bins_with[free_space].append(bin_id)
        self._spaces |= 1 << free_space
        self._open += 1

    def _take(self, free_space: int) -> int:
        if len(self._bins_with[free_space]) == 1:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return self._bins_with[free_space].pop()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    *,
    capacity: int = CAPACITY,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Tokenize and pack documents using :func:`split_into_pieces` and :func:`bin_pack_pieces`.

    A null or empty text yields a piece containing only ``end_id``. Only documents longer than
    ``capacity`` are split. Duplicate rows and rows with a null id are each packed. Ties on piece
    length are broken by smallest id. Empty input gives an empty result, and other columns are
    ignored.
    """
    pieces = split_into_pieces(docs, tokenizer_path, end_id, capacity=capacity)
    return bin_pack_pieces(pieces, docs.count(), capacity=capacity, open_bins=open_bins)


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, *, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces of ``capacity`` tokens.

    The last piece may be shorter. Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token
    offset in the document), ``length`` and ``token_ids`` (little-endian unsigned 32-bit integers).
    """
    prepare_workers(docs.sparkSession)
    to_pieces = partial(
        _tokenize_and_split, path=tokenizer_path, end_id=end_id, capacity=capacity
    )
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        to_pieces, _PIECE_SCHEMA
    )


def bin_pack_pieces(
    pieces: DataFrame,
    estimated_count: int,
    *,
    capacity: int = CAPACITY,
    open_bins: int = MAX_OPEN_BINS,
    stream_pieces: int = PIECES_PER_STREAM,
) -> DataFrame:
    """Add a ``sequence_id`` and a gapless ``offset`` to rows of ``doc_id``, ``piece``, ``length``.

    ``estimated_count`` is the approximate row count; it sets the number of streams, each of about
    ``stream_pieces`` pieces. A stream is processed in waves of about ``open_bins`` pieces, each
    sorted longest first so that short pieces can fill the remaining gaps. The result does not
    depend on the input's partitioning or order.
    """
    pieces = pieces.drop("sequence_id", "offset")
    num_streams = max(math.ceil(estimated_count / stream_pieces), 1)
    num_waves = max(math.ceil(estimated_count / num_streams / open_bins), 1)
    bucketed = pieces.select(
        F.struct("*").alias("row"),
        F.pmod(F.xxhash64("doc_id", "piece"), num_streams).alias("stream"),
        F.pmod(F.hash("doc_id", "piece"), num_waves).alias("wave"),
    )
    ordered = bucketed.repartition("stream").sortWithinPartitions(
        "stream", "wave", F.desc("row.length"), "row.doc_id", "row.piece"
    )
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    prepare_workers(pieces.sparkSession)
    return ordered.mapInArrow(
        partial(_place, capacity=capacity, open_bins=open_bins), schema
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], path: str, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, BATCH_BYTES):
        ids, offsets = load_encoder(path).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype(_ID_TYPE, copy=False)
        offsets = offsets + np.arange(len(offsets))

        first_piece_idx = offsets_of(-(-np.diff(offsets) // capacity))
        row_idx = row_indices(first_piece_idx)
        piece_idx = np.arange(len(row_idx)) - first_piece_idx[row_idx]
        bounds = np.append(offsets[row_idx] + piece_idx * capacity, len(ids))
        buffers = [None, pa.py_buffer(bounds * _ID_TYPE.itemsize), pa.py_buffer(ids)]
        token_ids = pa.Array.from_buffers(pa.large_binary(), len(row_idx), buffers)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": np.diff(bounds),
                "token_ids": token_ids.cast(pa.binary()),
            }
        )


def _place(
    batches: Iterator[pa.RecordBatch], capacity: int, open_bins: int
) -> Iterator[pa.RecordBatch]:
    current_stream, bins = None, None
    for batch in batches:
        rows = pa.RecordBatch.from_struct_array(batch["row"])
        sequence_ids, offsets = [], []
        for stream, length in zip(
            batch["stream"].to_pylist(), rows["length"].to_pylist()
        ):
            if stream != current_stream:
                current_stream = stream
                bins = OpenBins(capacity, open_bins)
            bin_id, offset = bins.place(length)
            sequence_ids.append(stream << 32 | bin_id)
            offsets.append(offset)
        rows = rows.append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
        yield rows.append_column("offset", pa.array(offsets, pa.int64()))
