"""Record linkage: find the facility ids that refer to the same hospital.

A switchboard number or a ZIP code may be shared by millions of facilities, so neither method
generates all pairs for a hot key.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doortime.functions import names
from doortime.operators.components import (
    group_by_shared_tokens,
    find_connected_components,
)
from doortime.operators.dedup import deduplicate_by_order
from doortime.operators.frames import (
    null_safe_join,
    ensure_min_partitions,
    split_by_keys,
    union_by_name,
    with_columns_no_pushdown,
)
from doortime.operators.pieces import sharing_a_piece
from doortime.session import bounded_tasks
from doortime.sources.workspace import materialize

#: The budget, in full comparisons per listing, for prefiltering all pairs in a block. Larger blocks
#: use a similarity search that finds the same matches.
BLOCK_LISTINGS = 32

#: At least this many pairs can be prefiltered by letter signature in the time of one comparison.
SCREENS_PER_COMPARISON = 64

_MIN_SIMILARITY = 0.75
_HIGH_CONFIDENCE_SIMILARITY = 0.9
_MAX_TYPOS = 3
_CHARACTERS_PER_TYPO = 6

# Fields used for matching. Listings are deduplicated on these before comparison.
_MATCH_FIELDS = ("name", "street", "house_number", "phone", "zip_code", "state")

# Prefilter on these prefixes as well as the whole string, since many differ only in the first word.
_PREFILTER_PREFIX_LENGTHS = {"name": (8, 12), "street": (12,)}
_SPELLING_VARIANTS = ("as_written", "in_full")


def link_renumbered_facilities(hospitals: DataFrame) -> DataFrame:
    """Return every facility with its group's smallest id and size.

    Facilities are linked transitively by the same ten-digit telephone number, or by the same ZIP
    code and address, ignoring ASCII case.
    """
    contact_tokens = _build_tokens(
        phone=[names.phone_digits(F.col("telephone_number"))],
        address=[F.col("zip_code"), names.ascii_lower(F.col("address"))],
    )
    tokens = hospitals.select(
        F.col("facility_id").alias("node"), F.explode(contact_tokens)
    )
    return _with_groups(hospitals.select("facility_id"), group_by_shared_tokens(tokens))


def match_misspelled_facilities(hospitals: DataFrame) -> DataFrame:
    """Find duplicate facility listings by fuzzy matching and group them under their smallest id.

    Listings that share a blocking key are candidates, and their full names and addresses are
    compared. They match if both agree apart from case, accents, punctuation, abbreviations, a few
    typos and truncation. With the same telephone number, a nearly identical name is enough.
    Same-name facilities in one ZIP code, units of a network and tenants of one building are not
    merged.

    ``name_similarity`` and ``address_similarity`` score each listing from 0 to 1 against its
    group's canonical listing, so that low-confidence matches can be reviewed first.
    """
    listings = materialize(_normalize_for_matching(hospitals), "listings")
    with bounded_tasks(listings):
        deduped = materialize(
            deduplicate_by_order(listings, _MATCH_FIELDS, ["facility_id"]), "listings"
        )
        parents = deduped.select(*_MATCH_FIELDS, F.col("facility_id").alias("parent"))
        exact_matches = null_safe_join(listings, parents, _MATCH_FIELDS).selectExpr(
            "facility_id AS node", "parent"
        )
        fuzzy_matches = _matching(generate_candidate_pairs(deduped), deduped)
        roots = find_connected_components(
            union_by_name([exact_matches.filter("parent < node"), fuzzy_matches])
        )

    canonical = listings.select(
        F.col("facility_id").alias("group_id"),
        F.struct("facility_name", "name", "street").alias("first"),
    )
    duplicates = _with_groups(listings, roots).filter(F.col("group_size") > 1)

    def similarity(field: str) -> Column:
        return names.fuzzy_similarity(F.col(field), F.col(f"first.{field}"))[
            "similarity"
        ]

    return null_safe_join(duplicates, canonical, ["group_id"], "inner").select(
        "facility_id",
        "facility_name",
        "address",
        "group_id",
        F.col("first.facility_name").alias("group_name"),
        "group_size",
        similarity("name").alias("name_similarity"),
        similarity("street").alias("address_similarity"),
    )


def generate_candidate_pairs(listings: DataFrame) -> DataFrame:
    """Return candidate pairs of ``node`` and smaller ``parent``, covering all matches in a block.

    Blocks grow as listings are added, so the number of pairs grows superlinearly. Pairs are
    prefiltered inside the self-join, so only possible matches are emitted as rows.
    """
    blocking_keys = _build_tokens(
        zip_code=[F.col("zip_code")],
        phone=[F.col("phone")],
        house=[F.col("state"), F.col("house_number")],
        sounds=[F.col("state"), F.col("street_sound"), F.col("name_sound")],
    )
    keyed = listings.filter(F.isnotnull("name")).select(
        "facility_id", "name", "street", "phone", blocking_keys.alias("places")
    )
    with_signatures = _with_letter_signatures(keyed)
    signatures = with_signatures.columns[len(keyed.columns) :]

    # The looser rules for a shared telephone number are only needed in that number's own block.
    same_phone = F.equal_null("block", F.get(_build_tokens(phone=[F.col("phone")]), 0))
    max_typos = [
        _allowed_typos([F.col(f"{field}.in_full")], F.col("same_phone")).alias(
            f"{field}_typos"
        )
        for field in _PREFILTER_PREFIX_LENGTHS
    ]
    members = (
        materialize(with_signatures, "blocks")
        .withColumn("block", F.explode("places"))
        .withColumn("same_phone", same_phone)
        .withColumn(
            "item",
            F.struct("facility_id", "name", "same_phone", *max_typos, *signatures),
        )
    )
    block_sizes = members.groupBy("block").count()
    oversized_blocks = block_sizes.filter(
        F.col("count") > BLOCK_LISTINGS * SCREENS_PER_COMPARISON
    )
    oversized_blocks = materialize(oversized_blocks.select("block"), "overfull-blocks")
    oversized_members, regular_members = split_by_keys(members, oversized_blocks)

    items = regular_members.select("block", "item.*")
    pairs = _prefilter_pairs(items.alias("one").join(items.alias("other"), "block"))
    pairs = pairs.selectExpr("one.facility_id AS node", "other.facility_id AS parent")
    if not oversized_blocks.isEmpty():
        pairs = union_by_name([pairs, _oversized_block_pairs(oversized_members)])
    return pairs.filter("parent < node").distinct()


def _oversized_block_pairs(members: DataFrame) -> DataFrame:
    """Return pairs from oversized blocks, pruning only those :func:`_matching` would reject."""
    high_confidence_typos = F.ceil(
        F.length("name.in_full") * (1 / _HIGH_CONFIDENCE_SIMILARITY - 1)
    )

    def build_search(search: str, spellings: Column, max_typos: Column) -> DataFrame:
        return members.select(
            "block",
            F.lit(search).alias("search"),
            "item",
            F.explode(spellings).alias("text"),
            max_typos.alias("typos"),
        )

    name, street = (
        F.array(f"{field}.as_written", f"{field}.in_full")
        for field in ("name", "street")
    )
    searches = [
        build_search("name", name, F.col("item.name_typos")),
        build_search("street or sure name", street, F.col("item.street_typos")),
        build_search(
            "street or sure name",
            name,
            F.when(F.col("item.same_phone"), high_confidence_typos),
        ),
        build_search("all", F.lit([""]), F.lit(0)),
    ]
    ids = ["one.facility_id", "other.facility_id"]
    is_close = names.maybe_within_edit_distance(
        F.col("one.name"), F.col("other.name"), _MAX_TYPOS + 1
    )
    pair_columns = {
        "node": F.greatest(*ids),
        "parent": F.least(*ids),
        "is_close": is_close,
    }
    candidates = _prefilter_pairs(sharing_a_piece(union_by_name(searches)))
    return (
        with_columns_no_pushdown(candidates, pair_columns)
        .filter("is_close")
        .select("node", "parent")
    )


def _with_letter_signatures(listings: DataFrame) -> DataFrame:
    """Add character bitmasks for prefiltering, reusing one when both spellings agree (most do)."""
    as_written = {
        "digits": names.char_bitmask(F.regexp_replace("street.in_full", "[^0-9]+", ""))
    }
    in_full = {}
    for field, prefix_lengths in _PREFILTER_PREFIX_LENGTHS.items():
        texts = [F.col(f"{field}.{variant}") for variant in _SPELLING_VARIANTS]
        prefixes = {
            length: [text.substr(1, length) for text in texts]
            for length in prefix_lengths
        }
        for part, (original, expanded) in {**prefixes, "whole": texts}.items():
            name = f"{field}_as_written_{part}"
            as_written[name] = names.char_bitmask(original)
            reused_mask = F.when(original == expanded, F.col(name))
            in_full[f"{field}_in_full_{part}"] = reused_mask.otherwise(
                names.char_bitmask(expanded)
            )
    return with_columns_no_pushdown(listings, as_written).withColumns(in_full)


def _prefilter_pairs(pairs: DataFrame) -> DataFrame:
    """Drop pairs of ``one`` and ``other`` whose letter signatures imply too many typos."""

    def within_limit(signature: str, limit: Column | int) -> Column:
        return (
            names.edit_distance_lower_bound(
                F.col(f"one.{signature}"), F.col(f"other.{signature}")
            )
            <= limit
        )

    def may_match(field: str) -> Column:
        limit = F.col(f"one.{field}_typos")
        parts = (*_PREFILTER_PREFIX_LENGTHS[field], "whole")
        by_variant = [
            [within_limit(f"{field}_{variant}_{part}", limit) for part in parts]
            for variant in _SPELLING_VARIANTS
        ]
        return reduce(
            operator.or_, [reduce(operator.and_, checks) for checks in by_variant]
        )

    location_may_match = F.col("one.same_phone") | (
        within_limit("digits", 1) & may_match("street")
    )
    return pairs.filter(location_may_match & may_match("name"))


def _allowed_typos(texts: list[Column], same_phone: Column) -> Column:
    by_length = [F.floor(F.length(text) / _CHARACTERS_PER_TYPO) for text in texts]
    return F.least(*by_length, F.lit(_MAX_TYPOS)) + same_phone.cast("int")


def _normalize_for_matching(hospitals: DataFrame) -> DataFrame:
    tokenized = with_columns_no_pushdown(
        ensure_min_partitions(hospitals, "facility_id"),
        {
            "name_words": names.normalized_words("facility_name"),
            "street_words": names.normalized_words("address"),
        },
    )
    return tokenized.select(
        *["facility_id", "facility_name", "address", "zip_code", "state"],
        names.spelling_variants("name_words", names.NAME_ABBREVIATIONS).alias("name"),
        names.spelling_variants("street_words", names.STREET_ABBREVIATIONS).alias(
            "street"
        ),
        F.regexp_substr("address", F.lit("[0-9]+")).alias("house_number"),
        names.phone_digits(F.col("telephone_number")).alias("phone"),
        F.soundex(F.array_join("name_words", "")).alias("name_sound"),
        F.soundex(F.get("street_words", 1)).alias("street_sound"),
    )


def _matching(pairs: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the candidate pairs that pass the full name and address comparison."""
    for endpoint in ("node", "parent"):
        attributes = listings.select(
            F.col("facility_id").alias(endpoint),
            F.struct(*_MATCH_FIELDS).alias(f"of_{endpoint}"),
        )
        pairs = null_safe_join(pairs, attributes, [endpoint], "inner")

    def column_pair(field: str) -> list[Column]:
        return [F.col(f"of_node.{field}"), F.col(f"of_parent.{field}")]

    same_phone = F.coalesce(operator.eq(*column_pair("phone")), F.lit(False))

    def field_matches(field: str, max_digit_edits: int) -> Column:
        texts = column_pair(f"{field}.in_full")
        # Compare digits separately: "district 1" is not a typo of "district 2". Also compare
        # equal-length prefixes, because truncation can drop trailing digits.
        digits = [F.regexp_replace(text, "[^0-9]+", "") for text in texts]
        prefixes = [F.left(value, F.least(*map(F.length, digits))) for value in digits]
        return (
            (F.col(f"{field}.similarity") >= _MIN_SIMILARITY)
            & (F.col(f"{field}.typos") <= _allowed_typos(texts, same_phone))
            & (
                F.least(F.levenshtein(*digits), F.levenshtein(*prefixes))
                <= max_digit_edits
            )
        )

    scored = with_columns_no_pushdown(
        pairs,
        {
            field: names.fuzzy_similarity(*column_pair(field))
            for field in ("name", "street")
        },
    )
    phone_match = same_phone & (F.col("name.similarity") >= _HIGH_CONFIDENCE_SIMILARITY)
    is_match = field_matches("name", 0) & (field_matches("street", 1) | phone_match)
    return scored.filter(is_match).select("node", "parent")


def _build_tokens(**parts_by_kind: list[Column]) -> Column:
    """Build an array with one token per kind whose parts are all non-null.

    Part lengths are appended so that different parts cannot concatenate to the same token.
    """
    tokens = [
        F.concat(*parts, F.concat_ws(":", F.lit(kind), *map(F.length, parts)))
        for kind, parts in parts_by_kind.items()
    ]
    return F.array_compact(F.array(*tokens))


def _with_groups(facilities: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``group_id`` and ``group_size``. An unlinked facility forms a singleton group."""
    members = roots.toDF("facility_id", "group_id")
    sizes = members.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    grouped = facilities.join(members, "facility_id", "left").withColumn(
        "group_id", F.coalesce("group_id", "facility_id")
    )
    return null_safe_join(grouped, sizes, ["group_id"]).fillna({"group_size": 1})
