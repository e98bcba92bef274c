"""Ingest: split the source into a hospital extract and a measure extract, as landing CSV files."""

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from doortime.jobs.quarantine import raise_if_rejected, write_quarantine
from doortime.measures import EMERGENCY
from doortime.operators.checks import validate_tables
from doortime.plans import landing
from doortime.schema import HOSPITAL_COLUMNS, LANDING_MEASURE_COLUMNS, SOURCE_COLUMNS
from doortime.session import bounded_tasks, cached, run_concurrently
from doortime.sources import deliveries
from doortime.sources.csv_files import read_csv, with_source_headers, write_csv
from doortime.sources.deliveries import Deliveries
from doortime.sources.files import join
from doortime.sources.workspace import materialize, release

log = logging.getLogger(__name__)

HOSPITAL_EXTRACT = "hospital_reference"
MEASURE_EXTRACT = "measure_extract"
SOURCE_FILES = "source_files"
SOURCE_FORMATS = ("csv", "deliveries", "parquet")


class IngestCounts(NamedTuple):
    """Counts of rows read, selected by condition, rejected and written to each extract."""

    source: int
    selected: int
    rejected: int
    measure_extract: int
    hospital_extract: int


def run_ingest(
    spark: SparkSession,
    source_path: str,
    landing_dir: str,
    *,
    source_format: str = "csv",
    conditions: Sequence[str] = (EMERGENCY,),
    strict: bool = False,
    single_file: bool = False,
) -> IngestCounts:
    """Ingest a source in any format supported by :func:`read_source`. Fail if it is missing."""
    return ingest(
        read_source(spark, source_path, source_format, landing_dir, strict=strict),
        landing_dir,
        conditions=conditions,
        strict=strict,
        single_file=single_file,
        cache_selection=source_format != "parquet",
    )


def ingest(
    source: DataFrame,
    landing_dir: str,
    *,
    conditions: Sequence[str] = (EMERGENCY,),
    strict: bool = False,
    single_file: bool = False,
    cache_selection: bool = False,
) -> IngestCounts:
    """Validate both extracts, then overwrite both. If validation fails, nothing is written.

    Rows missing a facility or measure id are quarantined, or fail validation in strict mode. All
    counts and checks come from a single aggregation.

    The source is scanned twice: once for the measure extract, and once for a pre-aggregated copy in
    scratch storage that is used for everything else. With ``cache_selection``, the source is
    counted directly instead, and the three writes share the cached rows matching ``conditions``.
    """
    preaggregate = not cache_selection
    summary = source
    if preaggregate:
        with bounded_tasks(source):
            summary = materialize(
                landing.preaggregate_source(source, conditions), "source"
            )
    counts = IngestCounts(
        *landing.compute_ingest_counts(
            summary, conditions, condensed=preaggregate
        ).first()
    )
    log.info("Read %d source row(s)", counts.source)
    selected = landing.filter_by_conditions(source, conditions)
    if not counts.measure_extract or (strict and counts.rejected):
        validate_tables(
            *landing.extract_rules(
                selected if strict else landing.select_rows_with_ids(selected)
            )
        )

    def write_extract(df: DataFrame, name: str) -> None:
        write_csv(
            with_source_headers(df), join(landing_dir, name), single_file=single_file
        )

    with cached(selected) if cache_selection else nullcontext():
        measures = landing.measure_extract(landing.select_rows_with_ids(selected))
        selected_summary = (
            landing.filter_by_conditions(summary, conditions)
            if preaggregate
            else selected
        )
        hospitals = landing.build_hospital_extract(
            landing.select_rows_with_ids(selected_summary), condensed=preaggregate
        )
        run_concurrently(
            source.sparkSession,
            lambda: write_extract(measures, MEASURE_EXTRACT),
            lambda: write_extract(hospitals, HOSPITAL_EXTRACT),
            lambda: write_quarantine(
                landing.select_rows_missing_ids(selected_summary),
                landing_dir,
                MEASURE_EXTRACT,
            ),
        )
    if preaggregate:
        release(summary)
    log.info("Landed in %s: %s", landing_dir, counts)
    return counts


def accept_deliveries(
    batch: Deliveries, landing_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return delivered rows. Unreadable files are reported and skipped, or fail a strict run."""
    invalid_files = deliveries.find_invalid_files(batch)
    if strict:
        raise_if_rejected(invalid_files, "source files")
    if not write_quarantine(invalid_files, landing_dir, SOURCE_FILES).isEmpty():
        log.warning(
            "Skipped files that cannot be read; see the quarantine in %s", landing_dir
        )
    return batch.rows


def read_landing(spark: SparkSession, landing_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the hospital and measure extracts as string columns. Fail if either is missing."""
    hospitals, measures = run_concurrently(
        spark,
        lambda: read_csv(spark, join(landing_dir, HOSPITAL_EXTRACT), HOSPITAL_COLUMNS),
        lambda: read_csv(
            spark, join(landing_dir, MEASURE_EXTRACT), LANDING_MEASURE_COLUMNS
        ),
    )
    return hospitals, measures


def read_source(
    spark: SparkSession,
    path: str,
    source_format: str,
    report_dir: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Read the source's 16 string columns. The reader is chosen by format, never by file size.

    ``csv`` is for files that share a header; it uses one task per file and no shuffle.
    ``deliveries`` is for CSV files that each have their own header or are too large for one task;
    unreadable files are reported in ``report_dir``. ``parquet`` is columnar and read directly.
    """
    if source_format not in SOURCE_FORMATS:
        raise ValueError(
            f"source_format must be one of {SOURCE_FORMATS}, not {source_format!r}"
        )
    if source_format == "csv":
        return read_csv(spark, path, SOURCE_COLUMNS)
    if source_format == "parquet":
        return spark.read.parquet(path).select(*SOURCE_COLUMNS)
    batch = deliveries.from_path(spark, path)
    return accept_deliveries(batch, report_dir, strict=strict).select(*SOURCE_COLUMNS)
