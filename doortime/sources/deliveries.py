"""Read source deliveries, parsing each CSV file against its own header.

Columns are matched by name, in any order, and read as untrimmed strings. Empty and missing fields
become null and extra fields are dropped. A file is skipped and reported if its header omits or
duplicates a source column, or if it is read in blocks and ends with an unclosed quote.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doortime.functions.csv_text import first_record, split_fields, split_records
from doortime.operators.frames import (
    null_safe_join,
    ensure_min_partitions,
    union_by_name,
    with_columns_no_pushdown,
)
from doortime.schema import SOURCE_COLUMNS, SOURCE_HEADERS
from doortime.sources.files import list_files
from doortime.sources.records import (
    read_records,
    read_records_from_blocks,
    record_partition_key,
    with_fields,
)
from doortime.sources.workspace import materialize


class Deliveries(NamedTuple):
    """Per-file metadata (``file_id``, ``file_name``, ``header``, ``unclosed``) and parsed rows."""

    headers: DataFrame
    rows: DataFrame


def from_contents(files: DataFrame) -> Deliveries:
    """Parse deliveries from a DataFrame of ``file_id``, ``file_name`` and CSV ``content``."""
    content = F.col("content")
    header = _parse_header(first_record(content))
    records = (
        _filter_valid_headers(
            ensure_min_partitions(files, "file_id").withColumn("header", header)
        )
        .select("file_id", "positions", F.posexplode(split_records(content)))
        .toDF("file_id", "positions", "record_no", "record_text")
        .filter(F.col("record_no") > 0)
        .repartition(*record_partition_key())
    )
    headers = files.withColumns({"header": header, "unclosed": F.lit(False)}).drop(
        "content"
    )
    return Deliveries(headers, _rows(records))


def from_path(spark: SparkSession, path: str) -> Deliveries:
    """Read deliveries from a file, directory or glob. Even one large file is read in parallel."""
    return _from_records(list_files(spark, path), read_records(spark, path))


def from_blocks(blocks: DataFrame) -> Deliveries:
    """Parse deliveries whose ``content`` spans multiple rows, by ``file_name`` and ``block_id``."""
    blocks = blocks.withColumnRenamed("file_name", "file_id")
    files = blocks.selectExpr("file_id", "file_id AS file_name").distinct()
    return _from_records(files, read_records_from_blocks(blocks))


def detect_header_drift(headers: DataFrame) -> DataFrame:
    """Return one row per file and ``missing``, ``repeated`` or ``unexpected`` header name."""
    name = F.col("header_name")
    drift_type = (
        F.when(~name.isin(*SOURCE_HEADERS), "unexpected")
        .when(_count_header_occurrences(name) == 0, "missing")
        .when(_count_header_occurrences(name) > 1, "repeated")
    )
    return (
        headers.withColumn(
            "header_name", F.explode(F.array_union(_expected_header_names(), "header"))
        )
        .select("file_id", "file_name", "header_name", drift_type.alias("problem"))
        .filter(F.isnotnull("problem"))
    )


def find_invalid_files(deliveries: Deliveries) -> DataFrame:
    """Return every rejection ``reason`` for each skipped file. Extra header columns are allowed."""
    drift = detect_header_drift(deliveries.headers).filter(
        F.col("problem") != "unexpected"
    )
    unclosed = deliveries.headers.filter("unclosed").select(
        "file_id", "file_name", F.lit("unclosed_quote").alias("problem")
    )
    return union_by_name([drift, unclosed]).withColumnRenamed("problem", "reason")


def _from_records(files: DataFrame, records: DataFrame) -> Deliveries:
    is_header = F.col("record_no") == 1
    file_summaries = (
        records.filter(is_header | F.col("unclosed"))
        .groupBy("file_id")
        .agg(
            F.min_by("record_text", "record_no").alias("first"),
            F.max("unclosed").alias("unclosed"),
        )
    )
    headers = null_safe_join(files, file_summaries, ["file_id"]).select(
        "file_id",
        "file_name",
        _parse_header(F.col("first")).alias("header"),
        "unclosed",
    )
    headers = materialize(headers, "headers")
    layouts = _filter_valid_headers(headers.filter("NOT unclosed")).select(
        "file_id", "positions"
    )
    data_records = null_safe_join(
        records.filter(~is_header), layouts, ["file_id"], "inner"
    )
    return Deliveries(headers, _rows(data_records))


def _parse_header(record: Column) -> Column:
    return F.coalesce(split_fields(record), F.array())


def _filter_valid_headers(headers: DataFrame) -> DataFrame:
    """Keep files with a valid header and add the ``positions`` of the source columns."""

    def get_position(name: Column) -> Column:
        return F.when(
            _count_header_occurrences(name) == 1, F.array_position("header", name) - 1
        ).cast("int")

    indexed = with_columns_no_pushdown(
        headers, {"positions": F.transform(_expected_header_names(), get_position)}
    )
    return indexed.filter(F.forall("positions", F.isnotnull))


def _rows(records: DataFrame) -> DataFrame:
    parsed = with_fields(records, len(SOURCE_COLUMNS))
    # Prevent pushdown of downstream filters, which would parse each record again.
    parsed = with_columns_no_pushdown(parsed, {"fields": F.col("fields")})
    exprs = [
        f"get(fields, positions[{i}]) AS {name}"
        for i, name in enumerate(SOURCE_COLUMNS)
    ]
    return parsed.selectExpr("file_id", *exprs)


def _expected_header_names() -> Column:
    return F.lit(list(SOURCE_HEADERS))


def _count_header_occurrences(name: Column) -> Column:
    return F.size("header") - F.size(F.array_remove("header", name))
