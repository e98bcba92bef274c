"""Batch computation of shingle sets and their SuperMinHash signatures.

See Ertl, "SuperMinHash: A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
Each element generates a permutation of the signature's slots and a hash value ``rank + u`` for the
slot at each rank, with ``u`` uniform in [0, 1). Each slot keeps its minimum. An element thus has a
value below 1 in only one slot, which gives lower variance than independent MinHash values.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from doortime.llm.arrays import (
    ODD_CONSTANT,
    hash_strings,
    offsets_of,
    row_indices,
    mix64,
    split_words,
)

# One 64-bit hash supplies both the Fisher-Yates swap offset and the fractional part of the value.
_STEP_BITS = 24
_EMPTY_SLOT = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit ``width``-word shingle hashes as a ragged array.

    A text with fewer words yields one shingle, and a text without words yields none.
    """
    vocabulary, codes, word_offsets = split_words(texts)
    word_hashes = hash_strings(vocabulary)[codes]
    lengths = np.diff(word_offsets)
    offsets = offsets_of(np.maximum(lengths - width + 1, lengths > 0))
    row = row_indices(offsets)
    shingle_starts = np.arange(len(row)) + (word_offsets - offsets)[row]
    word_counts = lengths[row]

    shingles = np.zeros(len(row), np.uint64)
    for step in range(width):
        extended = mix64(
            shingles + word_hashes.take(shingle_starts + step, mode="clip")
        )
        shingles = np.where(step < word_counts, extended, shingles)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_new = np.ones(len(row), bool)
    is_new[1:] = (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])
    return shingles[is_new], offsets_of(is_new)[offsets]


def signatures(
    elements: np.ndarray, offsets: np.ndarray, slots: int, seed: int = 0
) -> np.ndarray:
    """Compute a signature of ``slots`` minimum hash values for each set in a ragged array.

    All elements are processed one rank at a time. A set stops early once all its slots are filled,
    because later ranks cannot produce a lower value.
    """
    min_hashes = np.full((len(offsets) - 1, slots), _EMPTY_SLOT)
    salts = mix64(
        (np.arange(slots, dtype=np.uint64) + (seed * slots + 1)) * ODD_CONSTANT
    )
    row = row_indices(offsets)
    is_incomplete = np.diff(offsets) > 0

    def hash_at_rank(values: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
        bits = mix64(values + salts[rank])
        step = (bits & ((1 << _STEP_BITS) - 1)) * (slots - rank) >> _STEP_BITS
        return rank + step.astype(np.intp), (bits >> _STEP_BITS) | (
            rank << (64 - _STEP_BITS)
        )

    def update_slots(
        rows: np.ndarray, slot: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        np.minimum.at(min_hashes.reshape(-1), rows * slots + slot, hashes)
        is_incomplete[is_incomplete] = (
            min_hashes[is_incomplete].max(axis=1) == _EMPTY_SLOT
        )
        return is_incomplete[rows]

    # Large sets finish at rank 0, which does not require storing a permutation.
    is_active = update_slots(row, *hash_at_rank(elements, 0))
    elements = elements[is_active]
    row = row[is_active]
    permutations = np.tile(
        np.arange(slots, dtype=np.min_scalar_type(slots - 1)), len(row)
    )
    base = np.arange(len(row)) * slots
    for rank in range(slots):
        if not len(row):
            break
        swap_index, hashes = hash_at_rank(elements, rank)
        slot = permutations[base + swap_index]
        permutations[base + swap_index] = permutations[base + rank]
        is_active = update_slots(row, slot, hashes)
        elements = elements[is_active]
        row = row[is_active]
        base = base[is_active]
    return min_hashes


def band_keys(signature_rows: np.ndarray, bands: int) -> np.ndarray:
    """Split each signature into ``bands`` equal LSH bands and return one hash per band."""
    banded = signature_rows.reshape(len(signature_rows), bands, -1)
    keys = mix64(np.arange(1, bands + 1, dtype=np.uint64))
    for values in np.moveaxis(banded, 2, 0):
        keys = mix64(keys + values)
    return keys.view(np.int64)
