"""Split CSV text of any size into numbered, unparsed records in parallel.

Quoted fields may contain line breaks, so Spark's CSV reader uses one task per file. This module
reads files as blocks of plain lines instead. A block may start inside or outside a quoted field, so
each is scanned under both initial quote states, and one summary row per block resolves the actual
state. As in Spark's reader, a quote only opens at the start of a field: ``5" pipe`` is literal.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from doortime.functions.csv_text import (
    has_unclosed_quote,
    is_valid_record,
    split_fields,
)
from doortime.functions.text import null_if_empty
from doortime.operators.frames import ensure_min_partitions, union_by_name
from doortime.operators.running import with_running_totals
from doortime.schema import WAREHOUSE_TABLES, TableSpec, build_string_schema
from doortime.session import bounded_tasks, map_concurrently
from doortime.sources.csv_files import QUOTE_OPTIONS
from doortime.sources.files import join
from doortime.sources.workspace import materialize

# Shuffle records in small contiguous chunks to avoid skew while still compressing well.
_RECORDS_PER_CHUNK = 256

# Block sizes for parallel processing: in lines of text, and in rows for text stored in a table.
_LINES_PER_BLOCK = 16_384
_ROWS_PER_BLOCK = 4096

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_INITIAL_QUOTE_STATES = {"if_outside": False, "if_inside": True}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records at a path as ``file_id`` (the file URI), ``record_no`` and ``record_text``.

    The header is record 1, and empty lines are skipped. Records are never truncated, unless a quote
    is still open at the end of the file. That record is flagged ``unclosed`` and contains only its
    first line, so that the caller can reject the file.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("block"),
        # A block is always read from its start, so these IDs are stable across task retries.
        F.monotonically_increasing_id().alias("position"),
        "value",
    )
    # Spark reads a compressed file as one block, so subdivide blocks by line position.
    sub_block = F.expr(f"position div {_LINES_PER_BLOCK}").alias("stretch")
    with bounded_tasks(lines):
        return _assemble_records(
            lines.withColumn("block", F.struct("block", sub_block))
        )


def read_records_from_blocks(blocks: DataFrame) -> DataFrame:
    """Read records as :func:`read_records` does, from ``content`` split at arbitrary offsets.

    ``block_id`` must increase within each ``file_id``.
    """
    with_offsets = with_running_totals(
        blocks.withColumn("breaks", F.regexp_count("content", F.lit("\n"))),
        ["breaks"],
        by=["file_id"],
        order=["block_id"],
        segment=F.expr(f"block_id div {_ROWS_PER_BLOCK}"),
    )
    parts = with_offsets.select(
        "*", F.posexplode(F.split("content", "\n")).alias("at", "value")
    )
    parts = parts.selectExpr(
        "file_id", "block_id", "value", "breaks_before + at AS position"
    )
    line = F.concat_ws(
        "", F.sort_array(F.collect_list(F.struct("block_id", "value")))["value"]
    )
    lines = (
        parts.withColumn("block", F.expr(f"position div {_LINES_PER_BLOCK}"))
        .repartition("file_id", "block")
        .groupBy("file_id", "block", "position")
        .agg(line.alias("value"))
    )
    without_bom = F.regexp_replace("value", r"\A\x{FEFF}", "")
    cleaned_line = F.when(F.col("position") == 0, without_bom).otherwise(F.col("value"))
    return _assemble_records(lines.withColumn("value", cleaned_line))


def read_staged_records(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Read each warehouse table's staged subdirectory or ``.csv`` file, adding ``target_table``."""

    def read_staged(table: TableSpec) -> DataFrame:
        path_glob = join(stage_dir, f"{{{table.name},{table.name}.csv}}")
        return read_records(spark, path_glob).withColumn(
            "target_table", F.lit(table.target)
        )

    return union_by_name(
        map_concurrently(spark, WAREHOUSE_TABLES, read_staged).values()
    )


def record_partition_key() -> list[Column]:
    """Return a partition key that distributes even a single file's records across all tasks."""
    return [F.col("file_id"), F.floor(F.col("record_no") / _RECORDS_PER_CHUNK)]


def repartition_for_parsing(records: DataFrame) -> DataFrame:
    """Ensure that stored records have enough partitions to use all cores."""
    return ensure_min_partitions(records, *record_partition_key())


def with_fields(records: DataFrame, width: int) -> DataFrame:
    """Parse each record into a ``fields`` array, converting empty values to null.

    ``from_csv`` is several times faster than the regex fallback, but is used only where the two
    agree: well-formed records of the expected ``width`` with no line feed or U+FFFF, which it can
    treat as a record terminator. A dummy leading field prevents it from stripping a U+FEFF.
    """
    text = F.col("record_text")
    use_parser = (
        ~text.contains("\n") & ~text.contains("\uffff") & is_valid_record(text, width)
    )
    csv_input = F.when(use_parser, F.concat(F.lit("-,"), text))
    names = [f"field_{i}" for i in range(width + 1)]
    csv_fields = F.when(
        F.isnotnull("parsed"), F.array(*[f"parsed.{name}" for name in names[1:]])
    )
    regex_fields = F.transform(split_fields(text), null_if_empty)
    return (
        records.withColumn(
            "parsed", F.from_csv(csv_input, build_string_schema(names), QUOTE_OPTIONS)
        )
        .withColumn("fields", F.coalesce(csv_fields, regex_fields))
        .drop("parsed")
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    lines = materialize(_scan_blocks(lines), "lines")
    blocks = materialize(_block_starts(lines), "blocks")

    def resolve(prefix: str) -> Column:
        return F.when(F.col("starts_inside"), F.col(f"{prefix}_if_inside")).otherwise(
            F.col(f"{prefix}_if_outside")
        )

    numbered = lines.join(blocks, ["file_id", "block"]).withColumns(
        {
            "inside": resolve("inside"),
            "record_no": F.col("records_before") + resolve("begun"),
        }
    )
    numbered = numbered.withColumn("unclosed", F.equal_null("record_no", "unclosed_no"))
    is_single_line = (
        ~F.col("inside") & (~F.col("opens") | F.col("unclosed")) & _is_non_empty_line()
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "position", "value")))
    multi_line = (
        numbered.filter("(inside OR opens) AND NOT unclosed")
        .groupBy("file_id", "record_no", "unclosed")
        .agg(F.concat_ws("\n", sorted_lines["value"]).alias("value"))
    )
    line = F.col("value")
    text = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    return union_by_name([numbered.filter(is_single_line), multi_line]).select(
        "file_id", "record_no", text.alias("record_text"), "unclosed"
    )


def _scan_blocks(lines: DataFrame) -> DataFrame:
    """Add each line's quote state and running record count under both initial block states."""
    line = F.col("value")
    has_quote = line.contains('"')
    lines = lines.withColumns(
        {
            "opens": has_quote & has_unclosed_quote(line),
            "stays": ~has_quote | has_unclosed_quote(F.concat(F.lit('"'), line)),
        }
    )
    window = Window.partitionBy("file_id", "block").orderBy("position")
    record_counts = {
        f"begun_{state}": F.count_if(
            ~F.col(f"inside_{state}") & _is_non_empty_line()
        ).over(window)
        for state in _INITIAL_QUOTE_STATES
    }
    is_last = F.lead("position").over(window).isNull()
    return _with_quote_states(lines, window).withColumns(
        {**record_counts, "is_last": is_last}
    )


def _block_starts(lines: DataFrame) -> DataFrame:
    """Return each block's initial quote state, record offset and any unclosed record number."""

    def ends_in_quotes(state: str) -> Column:
        return F.when(F.col(f"inside_{state}"), F.col("stays")).otherwise(
            F.col("opens")
        )

    blocks = lines.filter("is_last").withColumns(
        {"opens": ends_in_quotes("if_outside"), "stays": ends_in_quotes("if_inside")}
    )
    file_window = Window.partitionBy("file_id").orderBy("block")
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_quotes = F.col("inside_if_outside")
    record_count = F.when(in_quotes, F.col("begun_if_inside")).otherwise(
        F.col("begun_if_outside")
    )
    is_unclosed = F.last(ends_in_quotes("if_outside")).over(full_window)
    return _with_quote_states(blocks, file_window).select(
        "file_id",
        "block",
        in_quotes.alias("starts_inside"),
        (F.sum(record_count).over(file_window) - record_count).alias("records_before"),
        F.when(is_unclosed, F.sum(record_count).over(full_window)).alias("unclosed_no"),
    )


def _with_quote_states(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Flag whether each row starts ``inside`` quotes, under both initial states of the window.

    A row ends inside quotes if it starts outside and ``opens``, or starts inside and ``stays``. A
    row where the two flags are equal resets the state; after that, each ``opens`` row toggles it.
    """
    preceding = window.rowsBetween(*_PRECEDING_ROWS)
    df = df.withColumn("flips", F.count_if("opens").over(preceding))
    reset_at = F.max(F.when(F.col("opens") == F.col("stays"), F.col("flips"))).over(
        preceding
    )
    return df.withColumns(
        {
            f"inside_{state}": (
                F.col("flips") + F.coalesce(reset_at, F.lit(int(initial)))
            )
            % 2
            == 1
            for state, initial in _INITIAL_QUOTE_STATES.items()
        }
    ).drop("flips")


def _is_non_empty_line() -> Column:
    return ~F.col("value").isin("", "\r")
