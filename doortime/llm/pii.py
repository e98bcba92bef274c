"""Information-theoretic sanitisation of personal data (PII), using only DataFrame functions.

Masking an address is not enough if a nearby word co-occurs with that address and appears almost
nowhere else. Following Sánchez and Batet, "C-sanitized: A Privacy Model for Document Redaction and
Sanitization" (JASIST, 2016), corpus-wide document frequencies are used to estimate::

    information(entity)      = -log P(entity)
    disclosure(entity, term) =  log P(entity, term) / (P(entity) P(term))

In a document that contains the entity, a term that discloses too much of its information is
generalised to a short prefix, or removed if even the prefix would disclose too much.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doortime.llm.spans import SPAN_TYPE, find_matches, text_key
from doortime.operators.frames import null_safe_join, union_by_name
from doortime.sources.workspace import materialize

# The possessive quantifiers and look-behinds do not affect what matches. They keep Java's regex
# engine from overflowing its stack or taking quadratic time on a very long alphanumeric run.
_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IDENTIFIER_KINDS = tuple(_PATTERNS)
KINDS = (*IDENTIFIER_KINDS, "protected", "term")

_TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
_GENERALIZED_PREFIX_LENGTH = 3


def find_personal_data(
    docs: DataFrame,
    *,
    protected: Sequence[str] = (),
    max_disclosure: float = 0.9,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key`` and ``spans`` to sanitise with ``spans.redact``.

    The entities are e-mail addresses, IPv4 addresses, card numbers, telephone numbers and the
    ``protected`` phrases (case-insensitive). A ``term`` is reported if it discloses at least
    ``max_disclosure`` of an entity's information, however few texts contain the entity, so a word
    that only ever co-occurs with one entity is reported. Each copy of a text counts as a document.

    Texts are never truncated, and null or empty texts have no spans. Duplicate rows and rows with a
    null id each get a result. Empty input gives an empty result, and other columns are ignored.
    """
    patterns = dict(_PATTERNS)
    if protected:
        phrases = "|".join(map(re.escape, sorted(protected, key=len, reverse=True)))
        term_char = f"[{_TERM_CHARACTERS}]"
        patterns["protected"] = f"(?iu)(?<!{term_char})(?:{phrases})(?!{term_char})"

    # Only texts with a match are stored and shuffled; the others just add to the term counts.
    has_match = reduce(
        or_, (F.col("text").rlike(pattern) for pattern in patterns.values())
    )
    rows = docs.select("doc_id", F.when(has_match, F.col("text")).alias("text"))
    rows = materialize(rows.withColumn("text_key", text_key("text")), "personal-texts")
    candidates = rows.filter(F.isnotnull("text_key"))
    texts = candidates.groupBy("text_key").agg(
        F.any_value("text").alias("text"), F.count("*").alias("copies")
    )
    texts = materialize(texts, "personal-texts")
    mentions = materialize(
        find_matches(texts, patterns).filter(_is_valid()), "mentions"
    )

    rule = _DisclosureRule(rows.count(), max_disclosure)
    risky_terms = materialize(
        rule.revealing_terms(docs, texts, mentions), "revealing-terms"
    )
    matched = null_safe_join(
        candidates.drop("text"), _spans(texts, mentions, risky_terms), ["text_key"]
    )
    unmatched = rows.filter(F.isnull("text_key")).drop("text")
    empty_spans = F.array().cast(f"array<{SPAN_TYPE}>")
    return union_by_name([matched, unmatched]).withColumn(
        "spans", F.coalesce("spans", empty_spans)
    )


class _DisclosureRule:
    def __init__(self, num_docs: int, max_disclosure: float):
        self._documents = F.lit(float(num_docs))
        self._max_disclosure = max_disclosure

    def revealing_terms(
        self, docs: DataFrame, texts: DataFrame, mentions: DataFrame
    ) -> DataFrame:
        """Return each ``term`` to sanitise per ``text_key``, with its ``replacement``."""
        entities = materialize(self._entities(texts, mentions), "entities")
        term_counts = (
            docs.select(_terms()).groupBy("term").agg(F.count("*").alias("term_docs"))
        )
        term_counts = materialize(term_counts, "term-counts")

        # Prune term-entity pairs that stay below the threshold even at maximum co-occurrence.
        text_terms = texts.join(entities, "text_key", "left_semi").select(
            "text_key", "copies", _terms()
        )
        cooccurrences = (
            null_safe_join(text_terms, term_counts, ["term"], "inner")
            .join(entities, "text_key")
            .filter(
                self._reveals(F.least("term_docs", "entity_docs"), F.col("term_docs"))
            )
        )
        cooccurrences = materialize(cooccurrences, "meetings")
        risky_pairs = (
            cooccurrences.groupBy("footprint", "entity_docs", "term", "term_docs")
            .agg(F.sum("copies").alias("joint_docs"))
            .filter(self._reveals(F.col("joint_docs"), F.col("term_docs")))
        )

        # A prefix is at least as frequent as its most frequent term, which bounds its disclosure.
        prefix = F.left("term", F.lit(_GENERALIZED_PREFIX_LENGTH))
        prefixes = term_counts.groupBy(prefix.alias("form")).agg(
            F.max("term_docs").alias("form_docs")
        )
        is_risky_prefix = self._reveals(F.col("entity_docs"), F.col("form_docs"))
        drop_flags = null_safe_join(
            risky_pairs.withColumn("form", prefix), prefixes, ["form"]
        ).select("footprint", "term", is_risky_prefix.alias("drop"))
        replacement = F.when(F.bool_or("drop"), "[TERM]").otherwise(
            F.concat(prefix, F.lit("*"))
        )
        return (
            null_safe_join(cooccurrences, drop_flags, ["footprint", "term"], "inner")
            .groupBy("text_key", "term")
            .agg(replacement.alias("replacement"))
        )

    def _entities(self, texts: DataFrame, mentions: DataFrame) -> DataFrame:
        """Return the ``footprint`` and ``entity_docs`` of the entities in each ``text_key``.

        The footprint is a hash of the set of texts containing an entity. Entities in exactly the
        same texts share a footprint and statistics, so a directory of thousands of addresses is
        joined to its terms only once.
        """
        is_number = F.col("kind").isin("card", "phone")
        entity = F.when(is_number, _digits()).otherwise(F.lower("value"))
        text_entities = mentions.select(
            "text_key", "kind", entity.alias("entity")
        ).distinct()
        text_entities = text_entities.join(
            texts.select("text_key", "copies"), "text_key"
        )
        entity_stats = text_entities.groupBy("kind", "entity").agg(
            F.bit_xor(F.xxhash64("text_key")).alias("footprint"),
            F.sum("copies").alias("entity_docs"),
        )
        joined = null_safe_join(
            text_entities, entity_stats, ["kind", "entity"], "inner"
        )
        return joined.select("text_key", "footprint", "entity_docs").distinct()

    def _reveals(self, joint_docs: Column, term_docs: Column) -> Column:
        inverse_frequency = self._documents / F.col("entity_docs")
        disclosure = F.log2(joint_docs / term_docs * inverse_frequency)
        return (disclosure > 0) & (
            disclosure >= F.log2(inverse_frequency) * self._max_disclosure
        )


def _terms() -> Column:
    """Explode ``text`` into its distinct lower-case terms."""
    tokens = F.split(F.lower("text"), f"[^{_TERM_CHARACTERS}]+")
    return F.explode(F.array_remove(F.array_distinct(tokens), "")).alias("term")


def _digits() -> Column:
    return F.regexp_replace("value", "[^0-9]+", "")


def _is_valid() -> Column:
    """Validate a match according to its kind: octet range, Luhn checksum or digit count."""
    kind, digits = F.col("kind"), _digits()
    octets_in_range = F.forall(
        F.split("value", r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
    luhn_terms = F.transform(reversed_digits, _luhn_term)
    passes_luhn = F.aggregate(luhn_terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    return (
        F.when(kind == "ip", octets_in_range)
        .when(kind == "card", F.when(F.length(digits) <= 19, passes_luhn))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _luhn_term(digit: Column, place: Column) -> Column:
    return (
        F.when(place % 2 == 0, digit)
        .when(digit < 5, digit * 2)
        .otherwise(digit * 2 - 9)
    )


def _spans(texts: DataFrame, mentions: DataFrame, risky_terms: DataFrame) -> DataFrame:
    """Collect ``spans`` per ``text_key``: entity mentions and any risky terms they do not cover."""
    affected_texts = texts.join(risky_terms, "text_key", "left_semi")
    terms = find_matches(affected_texts, {"term": f"[{_TERM_CHARACTERS}]+"})
    terms = terms.withColumn("term", F.lower("value")).join(
        risky_terms, ["text_key", "term"]
    )
    masked = mentions.withColumn(
        "replacement", F.format_string("[%s]", F.upper("kind"))
    )

    is_term = F.col("kind") == "term"
    window = Window.partitionBy("text_key").orderBy("start")
    span = F.struct("start", "end", "kind", "replacement")
    return (
        union_by_name([masked, terms])
        .withColumn(
            "masked_to",
            F.zeroifnull(F.max(F.when(~is_term, F.col("end"))).over(window)),
        )
        .filter(~is_term | (F.col("end") > F.col("masked_to")))
        .groupBy("text_key")
        .agg(F.array_sort(F.collect_list(span)).alias("spans"))
    )
