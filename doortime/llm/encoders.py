"""Batch encoding with public tokenizer files, producing the same token ids as their libraries.

Texts are split into *segments* at boundaries that no token can cross. This avoids passing a very
long text to the library in one piece. Since segments are mostly words, it also allows caching, so
each distinct segment only needs to be encoded once.
"""

import os
from abc import ABC, abstractmethod
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from doortime.llm.arrays import (
    hash_strings,
    offsets_of,
    strings_from_utf8,
    rebatch_texts_by_bytes,
    utf8_bytes,
)

#: A worker evicts half of its segment cache when the segments and their ids exceed this size.
MEMO_BYTES = 16 << 20

_CALL_BYTES = 64 << 10
_IDS = pa.list_(pa.uint32())
_SPACE = ord(" ")

# UTF-8 lead bytes of all non-ASCII whitespace and of the SentencePiece space marker,
# and the last byte of that marker.
_WIDE_SPACE_STARTS = (0xC2, 0xE1, 0xE2, 0xE3)
_SPACE_MARK_END = 0x81

# Segmentation is disabled for a tokenizer if it changes the encoding of this text.
_PROBE_TEXT = (
    " It's one of the  best,\tisn't it?\n\n New York, 12 345 e.g. naïve 東京 (a - b). "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a file in ``folder``, which defaults to the ``TOKENIZER_DIR`` env var."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def load_encoder(path: str) -> "Encoder":
    """Load the encoder for a SentencePiece ``.model`` or a Tokenizers ``.json`` file.

    Spark reuses its Python workers, so later tasks reuse the encoder and its segment cache.
    """
    if path.endswith(".model"):
        return _SentencePieceEncoder(SentencePieceProcessor(model_file=path))
    if not path.endswith(".json"):
        raise ValueError(f"Expected a .model or a .json tokenizer file, not {path}")
    # Disable parallelism because Spark allocates one core to the task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    end_of_word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    return (
        _EndOfWordEncoder(tokenizer)
        if end_of_word_suffix
        else _HuggingFaceEncoder(tokenizer)
    )


class Encoder(ABC):
    """Encodes arrays of texts without adding special tokens. Null texts are treated as empty."""

    def __init__(self) -> None:
        self._known = pa.array([""])
        self._ids = pa.array([[]], _IDS)
        self._hashes = _short_hashes(self._known)
        self._by_hash = np.zeros(1, np.int32)
        self.cuts_texts = True
        self.cuts_texts = (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist()
            == self._call([_PROBE_TEXT])[0]
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        codes, offsets = self._look_up(texts)
        return np.diff(self._token_offsets(codes)[offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the texts as a ragged array of values and offsets."""
        codes, offsets = self._look_up(texts)
        return (
            self._ids.take(codes).flatten().to_numpy(),
            self._token_offsets(codes)[offsets],
        )

    @abstractmethod
    def _call(self, texts: list[str]) -> list[list[int]]:
        """Encode texts with the underlying tokenizer library."""

    def _cuts(self, content: np.ndarray) -> np.ndarray:
        """Return the byte offsets where a segment may start: spaces with no adjacent whitespace."""
        spaces = np.flatnonzero(content[1:-1] == _SPACE) + 1
        prev_bytes = content[spaces - 1]
        next_bytes = content[spaces + 1]
        is_isolated = (
            (prev_bytes > _SPACE)
            & (prev_bytes != _SPACE_MARK_END)
            & (next_bytes > _SPACE)
        )
        return spaces[is_isolated & ~np.isin(next_bytes, _WIDE_SPACE_STARTS)]

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        content, offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[offsets] = True
        if self.cuts_texts:
            split_points = self._cuts(content)
            # Skip splits at a text's last byte, since the lookahead byte belongs to the next text.
            is_boundary[split_points[~is_boundary[split_points + 1]]] = True
        boundaries = np.flatnonzero(is_boundary)
        return strings_from_utf8(content, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        return pa.array(self._call(segments.to_pylist()), _IDS)

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the segments' cache indices as a ragged array, encoding and caching any misses."""
        while self._known.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget_later_half()
        segments, offsets = self._segments(texts)
        dict_encoded = segments.dictionary_encode()
        distinct = dict_encoded.dictionary.cast(pa.string())
        hashes = _short_hashes(distinct)
        # Hashes can collide, so confirm each candidate by comparing its bytes.
        cache_indices = self._by_hash.take(
            np.searchsorted(self._hashes, hashes), mode="clip"
        )
        misses = np.flatnonzero(pc.not_equal(self._known.take(cache_indices), distinct))
        misses = misses[np.argsort(hashes[misses])]
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._learn(distinct.take(misses), hashes[misses], cache_indices[misses])
        return cache_indices[dict_encoded.indices.to_numpy()], offsets

    def _learn(
        self, segments: pa.Array, sorted_hashes: np.ndarray, cache_indices: np.ndarray
    ) -> None:
        batches = rebatch_texts_by_bytes([segments], _CALL_BYTES)
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_segments, batches)])
        self._known = pa.concat_arrays([self._known, segments])
        insert_positions = np.searchsorted(self._hashes, sorted_hashes)
        self._hashes = np.insert(self._hashes, insert_positions, sorted_hashes)
        self._by_hash = np.insert(self._by_hash, insert_positions, cache_indices)

    def _token_offsets(self, codes: np.ndarray) -> np.ndarray:
        return offsets_of(self._ids.value_lengths().to_numpy()[codes])

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache, since common segments tend to be cached first."""
        retained = np.arange(max(len(self._known) // 2, 1))
        self._known, self._ids = self._known.take(retained), self._ids.take(retained)
        is_retained = self._by_hash < len(retained)
        self._hashes, self._by_hash = (
            self._hashes[is_retained],
            self._by_hash[is_retained],
        )


class _SentencePieceEncoder(Encoder):
    """Strips each segment's leading space before encoding, since SentencePiece prepends its own."""

    def __init__(self, processor: SentencePieceProcessor):
        self._processor = processor
        super().__init__()

    def _call(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        prefixed = pc.utf8_replace_slice(texts, 0, 0, " ")
        return super()._segments(pc.if_else(pc.equal(texts, ""), texts, prefixed))

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        return super()._encode_segments(pc.utf8_replace_slice(segments, 0, 1, ""))


class _HuggingFaceEncoder(Encoder):
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        super().__init__()

    def _call(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class _EndOfWordEncoder(_HuggingFaceEncoder):
    """Encoder for vocabularies that drop whitespace and use an end-of-word suffix instead."""

    def __init__(self, tokenizer: Tokenizer):
        suffix = tokenizer.model.end_of_word_suffix
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        super().__init__(tokenizer)

    def _cuts(self, content: np.ndarray) -> np.ndarray:
        """Return the offsets of spaces, newlines, and periods or commas that follow a letter."""
        punctuation = (
            np.flatnonzero((content[1:] == ord(".")) | (content[1:] == ord(","))) + 1
        )
        prev_lower = content[punctuation - 1] | 0x20
        whitespace = np.flatnonzero((content == _SPACE) | (content == ord("\n")))
        return np.concatenate(
            [
                whitespace,
                punctuation[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))],
            ]
        )

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        """Encode alphabetic words as one text to halve the cost, then split at end-of-word tokens."""
        is_alpha = pc.utf8_is_alpha(pc.ascii_ltrim_whitespace(segments)).to_numpy(
            zero_copy_only=False
        )
        ids = np.array(
            self._call([" ".join(segments.filter(is_alpha).to_pylist())])[0], np.uint32
        )
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if not self.cuts_texts or len(word_ends) != is_alpha.sum():
            return super()._encode_segments(segments)
        alpha_ids = pa.ListArray.from_arrays(np.append(0, word_ends), ids)
        other_ids = super()._encode_segments(segments.filter(~is_alpha))
        return pa.concat_arrays([other_ids, alpha_ids]).take(
            is_alpha.argsort(kind="stable").argsort()
        )


def _short_hashes(segments: pa.Array) -> np.ndarray:
    return hash_strings(segments).astype(np.uint32)
