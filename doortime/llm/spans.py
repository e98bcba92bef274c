"""Utilities for locating and redacting text spans.

A detector returns ``doc_id``, ``text_key`` and ``spans``. A span has a ``kind``, a ``start`` and an
exclusive ``end`` in code points, and a ``replacement`` string.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doortime.operators.frames import explode_variants

SPAN_TYPE = "struct<start: int, end: int, kind: string, replacement: string>"


def text_key(text: Column | str) -> Column:
    """Return a 128-bit digest for joining findings to texts, even with null or duplicate ids."""
    return F.unhex(F.left(F.sha2(text, 256), F.lit(32)))


def find_matches(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Find each pattern's leftmost, non-overlapping matches in rows of ``text_key`` and ``text``.

    Returns ``text_key``, the pattern's ``kind``, ``start``, ``end`` and the matched ``value``.
    Spark has no function for the offsets of all matches, so they are computed as a running sum of
    match and gap lengths, which is linear in the length of the text.
    """
    matches_by_kind = explode_variants(
        {
            "kind": kind,
            "found": F.arrays_zip(
                F.regexp_extract_all("text", F.lit(pattern), 0).alias("value"),
                F.transform(F.split("text", pattern), lambda gap: F.length(gap)).alias(
                    "gap"
                ),
            ),
        }
        for kind, pattern in patterns.items()
    )
    matches = (
        texts.select("text_key", matches_by_kind)
        .select("text_key", "kind", F.posexplode("found").alias("number", "match"))
        .select("text_key", "kind", "number", "match.*")
        .filter(F.isnotnull("value"))
    )
    match_window = Window.partitionBy("text_key", "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.length("value")).over(match_window).cast("int")
    return matches.withColumn("end", end).select(
        "text_key",
        "kind",
        (F.col("end") - F.length("value")).alias("start"),
        "end",
        "value",
    )


def redact(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return ``docs`` with each span in ``text`` replaced and everything else unchanged.

    Overlapping spans are merged and use the replacement of the span that starts first.
    """
    key_cols = ["doc_id", "text_key"]
    spans = findings.select(*key_cols, F.inline("spans")).distinct()
    preceding_window = (
        Window.partitionBy(*key_cols)
        .orderBy("start", F.desc("end"), "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn(
        "resume", F.zeroifnull(F.max("end").over(preceding_window))
    )
    edit = F.when(
        F.col("start") >= F.col("resume"), F.struct("resume", "start", "replacement")
    )
    edits = spans.groupBy(*key_cols).agg(
        F.array_sort(F.collect_list(edit)).alias("edits"), F.max("end").alias("tail")
    )

    joined = docs.select(F.struct("*").alias("doc")).join(
        edits,
        F.equal_null("doc.doc_id", "doc_id")
        & (text_key("doc.text") == F.col("text_key")),
        "left",
    )
    # A character array has constant-time access, whereas substring() would scan from the start.
    characters = F.when(F.isnotnull("edits"), F.split("doc.text", ""))
    parts = F.transform(
        "edits",
        lambda edit: F.concat(
            F.array_join(
                F.slice("characters", edit.resume + 1, edit.start - edit.resume), ""
            ),
            edit.replacement,
        ),
    )
    redacted = F.concat(
        F.array_join(parts, ""), F.substr("doc.text", F.col("tail") + 1)
    )
    return (
        joined.select(
            "doc", "edits", "tail", explode_variants([{"characters": characters}])
        )
        .select(
            F.col("doc")
            .withField("text", F.coalesce(redacted, "doc.text"))
            .alias("doc")
        )
        .select("doc.*")
    )
