"""Clean, deduplicate and cast the landing extracts, and write them as curated CSV files."""

import logging
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doortime.jobs.ingest import read_landing
from doortime.jobs.quarantine import raise_if_rejected, write_quarantine
from doortime.operators.checks import KeyRules
from doortime.plans import curated
from doortime.schema import HOSPITAL_TABLE, MEASURE_TABLE, WAREHOUSE_TABLES, TableSpec
from doortime.session import cached, map_concurrently, run_concurrently
from doortime.sources.csv_files import READ_OPTIONS, write_csv
from doortime.sources.files import join

log = logging.getLogger(__name__)


class _TableTransforms(NamedTuple):
    """Landing extract transforms: one tags rows as valid or rejected, one selects invalid rows."""

    sorted_out: Callable[[DataFrame], DataFrame]
    faulty: Callable[[DataFrame], DataFrame]


_TABLE_TRANSFORMS = {
    HOSPITAL_TABLE: _TableTransforms(
        curated.sort_out_hospitals, curated.keyless_hospitals
    ),
    MEASURE_TABLE: _TableTransforms(curated.sort_out_measures, curated.faulty_measures),
}


class RowCounts(NamedTuple):
    """Row count reconciliation for a landing extract: read = rejected + duplicate + written."""

    table_name: str
    rows_read: int
    rows_rejected: int
    rows_duplicate: int
    rows_written: int


def run_standardize(
    spark: SparkSession,
    landing_dir: str,
    curated_dir: str,
    *,
    strict: bool = False,
    single_file: bool = False,
) -> list[RowCounts]:
    """Standardize both extracts in a landing directory."""
    extracts = dict(zip(WAREHOUSE_TABLES, read_landing(spark, landing_dir)))
    return standardize(
        spark, extracts, curated_dir, strict=strict, single_file=single_file
    )


def standardize(
    spark: SparkSession,
    extracts: Mapping[TableSpec, DataFrame],
    curated_dir: str,
    *,
    strict: bool = False,
    single_file: bool = False,
) -> list[RowCounts]:
    """Build each table from its landing extract, validating all tables before overwriting any.

    Rows without a valid key are quarantined. Strict mode raises on them instead, and also on
    non-numeric time scores. Non-strict mode reads and shuffles each extract once.
    """
    if strict:
        for table, extract_df in extracts.items():
            raise_if_rejected(_TABLE_TRANSFORMS[table].faulty(extract_df), table.name)

    def classify_rows(table: TableSpec) -> DataFrame:
        return cache_stack.enter_context(
            cached(_TABLE_TRANSFORMS[table].sorted_out(extracts[table]))
        )

    def validate_table(table: TableSpec) -> RowCounts:
        key_rules = KeyRules(table.name, classified_dfs[table], table.key)
        is_valid = F.isnull("rejection_no")
        # The data is already partitioned by these columns, so this needs no extra shuffle.
        key_counts_df = (
            classified_dfs[table]
            .groupBy(*table.key, "rejection_no")
            .agg(F.count_if(is_valid).alias("count"), F.sum("copies").alias("copies"))
        )
        metrics = key_counts_df.agg(
            F.sum("copies"), F.count_if(~is_valid), *key_rules.figures()
        ).first()
        key_rules.enforce(metrics)
        read, rejected, written = metrics[:3]
        return RowCounts(table.name, read, rejected, read - rejected - written, written)

    def write_table(table: TableSpec) -> None:
        valid_df = (
            classified_dfs[table].filter("rejection_no IS NULL").select(*table.columns)
        )
        rejected_df = (
            classified_dfs[table]
            .filter("rejection_no IS NOT NULL")
            .select("rejected.*")
        )
        run_concurrently(
            spark,
            lambda: write_csv(
                valid_df, join(curated_dir, table.name), single_file=single_file
            ),
            lambda: write_quarantine(rejected_df, curated_dir, table.name),
        )
        log.info("Curated in %s: %s", curated_dir, row_counts[table])

    with ExitStack() as cache_stack:
        classified_dfs = map_concurrently(spark, extracts, classify_rows)
        row_counts = map_concurrently(spark, extracts, validate_table)
        map_concurrently(spark, extracts, write_table)
    return list(row_counts.values())


def read_curated(spark: SparkSession, curated_dir: str, table: TableSpec) -> DataFrame:
    """Read a curated CSV table using its declared schema."""
    return spark.read.csv(join(curated_dir, table.name), table.schema, **READ_OPTIONS)
