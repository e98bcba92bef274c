"""Load curated CSV into typed warehouse tables, enforcing length and NOT NULL constraints.

Each load overwrites its table atomically, so reruns never duplicate rows and a failed run leaves
the previous data intact. Invalid records are handled in one of two ways: :func:`load_files` rejects
the whole file, while :func:`load_rows` rejects only the record.
"""

import logging
from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from doortime.jobs.quarantine import raise_if_rejected, write_quarantine
from doortime.operators.checks import KeyRules
from doortime.operators.frames import union_by_name
from doortime.plans import warehouse
from doortime.schema import WAREHOUSE_TABLES, TableSpec, build_string_schema
from doortime.session import cached, map_concurrently, run_concurrently
from doortime.sources import catalog
from doortime.sources.csv_files import READ_OPTIONS
from doortime.sources.files import join
from doortime.sources.records import read_staged_records, repartition_for_parsing
from doortime.sources.stored import Release, StoredTable

log = logging.getLogger(__name__)

STAGE_FORMATS = ("csv", "parquet")


def run_load(
    spark: SparkSession,
    stage_path: str,
    namespace: str,
    *,
    location: str | None = None,
    stage_format: str = "csv",
    strict: bool = False,
) -> DataFrame:
    """Read the records at ``stage_path`` and load them into a namespace with :func:`load_files`."""
    staged_df = open_stage(spark, stage_path, stage_format)
    return load_files(staged_df, namespace, location=location, strict=strict)


def open_stage(spark: SparkSession, path: str, stage_format: str = "csv") -> DataFrame:
    """Read staged records from a directory of curated ``csv`` files or a ``parquet`` table."""
    if stage_format not in STAGE_FORMATS:
        raise ValueError(
            f"stage_format must be one of {STAGE_FORMATS}, not {stage_format!r}"
        )
    if stage_format == "csv":
        return read_staged_records(spark, path)
    return repartition_for_parsing(spark.read.parquet(path))


def load_files(
    staged_df: DataFrame,
    namespace: str,
    *,
    location: str | None = None,
    tables: Sequence[TableSpec] = WAREHOUSE_TABLES,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the namespace's tables with the staged files that contain no invalid records.

    In strict mode, any invalid record fails the load before a table is overwritten. Per-file
    outcomes are written to :func:`file_report`. Returns one audit row per table with ``row_count``
    (counted from the loaded table), ``files_loaded`` and ``files_aborted``.
    """
    spark = staged_df.sparkSession
    warehouse_dir = catalog.create_namespace(spark, namespace, location)

    def write_file_report(table: TableSpec) -> DataFrame:
        report_table = file_report(spark, warehouse_dir, table)
        return report_table.replace(warehouse.summarize_file_outcomes(staged_df, table))

    file_outcomes = map_concurrently(spark, tables, write_file_report)
    if strict:
        aborted_df = union_by_name(file_outcomes.values()).filter("aborted")
        raise_if_rejected(
            aborted_df.withColumnRenamed("target_table", "reason"), "staged files"
        )

    def overwrite_table(table: TableSpec) -> None:
        valid_df = warehouse.select_loadable_rows(
            staged_df, file_outcomes[table], table
        )
        warehouse_table(spark, warehouse_dir, table).replace(valid_df)
        register_table(spark, warehouse_dir, table, namespace)

    def load_table(table: TableSpec) -> DataFrame:
        counts_df = file_outcomes[table].agg(F.count("*"), F.count_if("aborted"))
        (file_count, aborted_count), _ = run_concurrently(
            spark, counts_df.first, partial(overwrite_table, table)
        )
        if aborted_count:
            (report_path,) = file_report(spark, warehouse_dir, table).folders()
            log.warning(
                "Aborted %d of %d file(s); see %s",
                aborted_count,
                file_count,
                report_path,
            )
        return warehouse.row_count(
            spark.table(catalog.table_name(namespace, table)), table
        ).select(
            "*",
            F.lit(file_count - aborted_count).cast("bigint").alias("files_loaded"),
            F.lit(aborted_count).cast("bigint").alias("files_aborted"),
        )

    return union_by_name(map_concurrently(spark, tables, load_table).values())


def load_rows(
    spark: SparkSession, curated_dir: str, warehouse_dir: str, *, strict: bool = False
) -> dict[str, int]:
    """Load both curated tables, quarantine invalid rows, and return loaded row counts by table.

    Both tables are validated before either is written. In strict mode, any invalid row raises.
    """

    def validate_table(table: TableSpec) -> tuple[DataFrame, DataFrame, Row]:
        raw_df = read_typed_text(spark, join(curated_dir, table.name), table)
        checked_df = cache_stack.enter_context(
            cached(warehouse.with_load_error(raw_df, table))
        )
        is_valid = F.isnull("reason")
        if strict:
            raise_if_rejected(checked_df.filter(~is_valid), table.name)
        valid_df = warehouse.cast_to_table_schema(checked_df.filter(is_valid), table)
        key_rules = KeyRules(table.name, valid_df, table.key, allow_repeats=True)
        counts_df = checked_df.withColumn("count", is_valid.cast("int"))
        metrics = counts_df.agg(
            F.count_if(~is_valid).alias("refused"), *key_rules.figures()
        ).first()
        key_rules.enforce(metrics)
        return valid_df, checked_df.filter(~is_valid), metrics

    def write_table(table: TableSpec) -> int:
        valid_df, rejected_df, (rejected_count, loaded_count, *_) = validation_results[
            table
        ]
        run_concurrently(
            spark,
            lambda: write_quarantine(rejected_df, warehouse_dir, table.name),
            lambda: warehouse_table(spark, warehouse_dir, table).replace(valid_df),
        )
        log.info(
            "Loaded %d row(s) of %s, set aside %d",
            loaded_count,
            table.name,
            rejected_count,
        )
        return loaded_count

    with ExitStack() as cache_stack:
        validation_results = map_concurrently(spark, WAREHOUSE_TABLES, validate_table)
        row_counts = map_concurrently(spark, WAREHOUSE_TABLES, write_table)
    return {table.name: count for table, count in row_counts.items()}


def read_typed_text(spark: SparkSession, path: str, table: TableSpec) -> DataFrame:
    """Read a curated CSV into string columns by position, converting null tokens to null.

    Records with too few or too many fields are also preserved verbatim in ``malformed_record``.
    """
    schema = build_string_schema([*table.columns, warehouse.MALFORMED])
    reader = spark.read.options(
        **READ_OPTIONS, columnNameOfCorruptRecord=warehouse.MALFORMED
    )
    return warehouse.replace_null_tokens(reader.csv(path, schema), table)


def warehouse_table(
    spark: SparkSession,
    warehouse_dir: str,
    table: TableSpec,
    release: Release | None = None,
) -> StoredTable:
    """Return the storage handle for a warehouse table."""
    return StoredTable(spark, join(warehouse_dir, table.name), table.partition, release)


def register_table(
    spark: SparkSession, warehouse_dir: str, table: TableSpec, namespace: str
) -> None:
    """Register the table's current files in an existing catalog namespace.

    A table with upserted rows spans multiple directories, so it is registered as a view.
    """
    stored_table = warehouse_table(spark, warehouse_dir, table)
    first_dir, *other_dirs = stored_table.folders()
    if other_dirs:
        catalog.replace_view(spark, namespace, table.name, stored_table.as_sql())
    else:
        catalog.replace_table(spark, namespace, table, first_dir)


def file_report(
    spark: SparkSession, warehouse_dir: str, table: TableSpec
) -> StoredTable:
    """Return the stored report of per-file outcomes from the table's latest load."""
    return StoredTable(spark, join(warehouse_dir, "file_reports", table.name))
