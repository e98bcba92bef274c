"""NumPy and Arrow helpers that run inside Spark tasks.

A *ragged* array is a flat array of values with ``offsets``: row ``i`` holds the values from
``offsets[i]`` up to, but not including, ``offsets[i + 1]``.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Spark regex for a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
ODD_CONSTANT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Fixed per-row overhead, so that empty texts also count toward the batch size.
_ROW_BYTES = 64


class Words(NamedTuple):
    """Tokenized texts, dictionary-encoded as a ragged array of indices into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace. Null texts produce no words."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    words = tokens.filter(is_word).dictionary_encode()
    offsets = offsets_of(is_word)[token_lists.offsets.to_numpy()]
    return Words(words.dictionary, words.indices.to_numpy(), offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Compute ragged array offsets from row lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of the texts as a ragged array, treating nulls as empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def strings_from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert :func:`utf8_bytes`. Offsets must fall on character boundaries."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order to ``batch_bytes`` of ``text`` per batch, plus at most one row.

    Spark sizes batches by row count, which is a poor estimate of memory usage for text.
    """
    pending, remaining_bytes = [], batch_bytes
    for batch in batches:
        offsets = offsets_of(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                np.searchsorted(offsets, offsets[start] + remaining_bytes), len(batch)
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], batch_bytes
    if pending:
        yield pa.concat_batches(pending)
    release_unused_memory()


def rebatch_texts_by_bytes(
    arrays: Iterable[pa.Array], batch_bytes: int
) -> Iterator[pa.Array]:
    """Apply :func:`rebatch_by_bytes` to text arrays instead of record batches."""
    batches = (pa.record_batch({"text": texts}) for texts in arrays)
    return (batch["text"] for batch in rebatch_by_bytes(batches, batch_bytes))


def release_unused_memory() -> None:
    """Release unused memory held by the Arrow and NumPy allocators, which cannot share it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
