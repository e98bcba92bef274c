"""Full refresh: run every stage from source to ranked mart, resumable at stage boundaries."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doortime.jobs.health import BLOCKING_TESTS, ESSENTIAL_TESTS
from doortime.jobs.ingest import run_ingest
from doortime.jobs.load import load_rows
from doortime.jobs.model import MART, StarSchema
from doortime.jobs.standardize import run_standardize
from doortime.sources.files import Location, join, list_files

log = logging.getLogger(__name__)

LAYERS = ("landing", "curated", "warehouse", "star")


def full_refresh(
    spark: SparkSession,
    source_path: str,
    root: str,
    *,
    source_format: str = "csv",
    strict: bool = False,
) -> DataFrame:
    """Build the four layers under ``root``, each from the previous one, and return the mart.

    Each stage writes a completion marker. If the last run was interrupted and the source files and
    options are unchanged, its completed stages are skipped. Otherwise every stage runs. In strict
    mode, the star schema is published only if all tests pass.
    """
    landing_dir, curated_dir, warehouse_dir, star_dir = (
        join(root, layer) for layer in LAYERS
    )
    star = StarSchema(spark, star_dir)
    stages: list[Callable[[], object]] = [
        lambda: run_ingest(
            spark, source_path, landing_dir, source_format=source_format, strict=strict
        ),
        lambda: run_standardize(spark, landing_dir, curated_dir, strict=strict),
        lambda: load_rows(spark, curated_dir, warehouse_dir, strict=strict),
        lambda: star.refresh_from(
            warehouse_dir, blocking=BLOCKING_TESTS if strict else ESSENTIAL_TESTS
        ),
    ]
    run_dir = _resume_or_start_run(
        spark, root, _fingerprint(spark, source_path, source_format, strict)
    )
    for layer, stage in zip(LAYERS, stages):
        if (run_dir / layer).exists():
            log.info("Skipping the %s layer, which the stopped run had finished", layer)
            continue
        stage()
        (run_dir / layer).create_marker()
    return star.read(MART)


def _resume_or_start_run(spark: SparkSession, root: str, fingerprint: str) -> Location:
    """Return the last run's marker directory if it is resumable; otherwise create a new one."""
    runs_dir = Location(spark, join(root, "_runs"))
    run_names = runs_dir.child_names()
    last_number, _, last_fingerprint = (
        run_names[-1].partition("-") if run_names else ("0", "", "")
    )
    if (
        last_fingerprint == fingerprint
        and not (runs_dir / run_names[-1] / LAYERS[-1]).exists()
    ):
        return runs_dir / run_names[-1]
    run_dir = runs_dir / f"{int(last_number) + 1:08d}-{fingerprint}"
    (run_dir / "started").create_marker()
    return run_dir


def _fingerprint(spark: SparkSession, source_path: str, *options: object) -> str:
    """Hash the options and each source file's name, size and mtime without opening any file."""
    file_hash = F.xxhash64("file_id", "bytes", "modified", F.lit(repr(options)))
    return (
        list_files(spark, source_path)
        .agg(F.hex(F.zeroifnull(F.bit_xor(file_hash))))
        .first()[0]
    )
