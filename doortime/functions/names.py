"""Normalization and fuzzy matching of hospital names, addresses and phone numbers."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common abbreviations in hospital names and street addresses, mapped to their expansions.
NAME_ABBREVIATIONS = {
    "cntr": "center",
    "comm": "community",
    "ctr": "center",
    "dist": "district",
    "gen": "general",
    "hlth": "health",
    "hosp": "hospital",
    "med": "medical",
    "mem": "memorial",
    "mt": "mount",
    "reg": "regional",
    "st": "saint",
    "univ": "university",
}
STREET_ABBREVIATIONS = {
    "ave": "avenue",
    "blvd": "boulevard",
    "dr": "drive",
    "e": "east",
    "hwy": "highway",
    "ln": "lane",
    "n": "north",
    "pkwy": "parkway",
    "pky": "parkway",
    "rd": "road",
    "s": "south",
    "st": "street",
    "w": "west",
}

# Cost of each character missing from the end of a truncated string, as a fraction of one edit.
_TRUNCATION_PENALTY = 0.25

_ACCENTED = "áàâäãåçéèêëíìîïñóòôöõúùûü"
_PLAIN = "aaaaaaceeeeiiiinooooouuuu"


def phone_digits(phone: Column) -> Column:
    """Extract the digits of a phone number. Return null unless there are exactly ten."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) == 10, digits)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def normalized_words(text: Column | str) -> Column:
    """Tokenize text into lowercase words and numbers, stripping accents and punctuation."""
    normalized = F.translate(F.lower(text), _ACCENTED + "'’", _PLAIN)
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def spelling_variants(tokens: Column | str, abbreviations: Mapping[str, str]) -> Column:
    """Concatenate :func:`normalized_words` tokens into two variants, or null if there are none.

    ``as_written`` keeps abbreviations and ``in_full`` expands them. Both are needed because a
    truncated word can look like the abbreviation of another.
    """
    expansions = F.map_from_arrays(
        F.lit(list(abbreviations)), F.lit(list(abbreviations.values()))
    )
    expanded_tokens = F.transform(
        tokens, lambda token: F.coalesce(F.try_element_at(expansions, token), token)
    )
    variants = {"as_written": tokens, "in_full": expanded_tokens}
    variant_cols = [
        F.array_join(words, "").alias(variant) for variant, words in variants.items()
    ]
    return F.when(F.size(tokens) > 0, F.struct(*variant_cols))


def fuzzy_similarity(left: Column, right: Column) -> Column:
    """Compare two untruncated :func:`spelling_variants` structs by Levenshtein distance.

    Return a struct of ``similarity`` (0 to 1) and ``typos`` (edit distance). The shorter string may
    be a truncation of the longer one, in which case the missing suffix slightly lowers the
    similarity but adds no edits. Both fields are null if either input is null.
    """

    def score_variant(variant: str) -> Column:
        a, b = left[variant], right[variant]
        min_len, max_len = (
            func(F.length(a), F.length(b)) for func in (F.least, F.greatest)
        )

        def score_prefix(length: Column) -> Column:
            prefixes = F.left(a, length), F.left(b, length)
            distance = F.when(a == b, 0).otherwise(F.levenshtein(*prefixes))
            cost = distance + (max_len - length) * _TRUNCATION_PENALTY
            return F.struct(
                (1 - cost / max_len).alias("similarity"), distance.alias("typos")
            )

        prefix_lengths = F.array(
            *[F.least(length, max_len) for length in _cuts(min_len, max_len)]
        )
        return F.array_max(F.transform(F.array_distinct(prefix_lengths), score_prefix))

    is_abbreviated = (left.as_written != left.in_full) | (
        right.as_written != right.in_full
    )
    return F.greatest(
        score_variant("as_written"), F.when(is_abbreviated, score_variant("in_full"))
    )


def char_bitmask(text: Column) -> Column:
    """Return a bitmask of which of 32 character buckets occur at least once and at least twice."""

    def add_char(acc: Column, char: Column) -> Column:
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.ascii(char).bitwiseAND(31)
        )
        return acc.bitwiseOR(bit).bitwiseOR(F.shiftleft(acc.bitwiseAND(bit), 32))

    return F.aggregate(F.split(text, ""), F.lit(0).cast("bigint"), add_char)


def edit_distance_lower_bound(left: Column, right: Column) -> Column:
    """Return a lower bound on the edit distance between a string and any prefix of a longer one.

    The inputs are the :func:`char_bitmask` of both full strings, or of both truncated to the same
    length. Each character of the shorter string that is missing from the longer one needs an edit.
    """
    return F.least(F.bit_count(left), F.bit_count(right)) - F.bit_count(
        left.bitwiseAND(right)
    )


def maybe_within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Cheap prefilter that passes all pairs within ``max_edits`` under :func:`fuzzy_similarity`."""
    is_candidate = F.lit(False)
    for variant in ("as_written", "in_full"):
        a, b = left[variant], right[variant]
        min_len, max_len = (
            func(F.length(a), F.length(b)) for func in (F.least, F.greatest)
        )
        for length in _cuts(min_len, max_len):
            is_candidate |= (
                F.levenshtein(F.left(a, length), F.left(b, length), max_edits) >= 0
            )
    return is_candidate


def _cuts(min_len: Column, max_len: Column) -> list[Column]:
    return [min_len, min_len + 1, min_len + 2, max_len]
