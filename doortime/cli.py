"""Emergency-department throughput analytics on Apache Spark.

Locations can be local paths or URIs on any Hadoop-compatible file system.
"""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from doortime.jobs import load, update
from doortime.jobs.conditions import refresh_condition_star
from doortime.jobs.dashboard import refresh_dashboard
from doortime.jobs.health import BLOCKING_TESTS, enforce_blocking_tests
from doortime.jobs.ingest import SOURCE_FORMATS, read_source, read_landing, run_ingest
from doortime.jobs.model import StarSchema
from doortime.jobs.quarantine import InvalidRowPolicy
from doortime.jobs.refresh import full_refresh
from doortime.jobs.standardize import run_standardize
from doortime.measures import EMERGENCY, MODELLED_CONDITIONS
from doortime.operators.frames import create_empty_df
from doortime.plans.curated import validate_landing
from doortime.plans.landing import validate_source
from doortime.plans.warehouse import find_load_errors
from doortime.queries.catalogue import all_queries
from doortime.queries.inputs import read_warehouse_tables
from doortime.schema import HOSPITAL_TABLE, MEASURE_TABLE, WAREHOUSE_TABLES
from doortime.session import get_session
from doortime.sources.catalog import create_namespace
from doortime.sources.tables import SCHEMAS
from doortime.sources.workspace import scratch_dir
from doortime.streaming.catalogue import STREAMS, run_stream

log = logging.getLogger("doortime")

_ARGUMENTS = {
    "source": {"help": "the source: a file, a folder or a glob"},
    "root": {"help": "the folder below which all four layers are kept"},
    "landing": {"help": "the folder of the landing extracts"},
    "curated": {"help": "the folder of the curated tables"},
    "stage": {"help": "a curated folder, or a Parquet table of staged records"},
    "namespace": {"help": "the catalog namespace to declare the tables in"},
    "warehouse": {"help": "the folder of the warehouse tables"},
    "star": {"help": "the folder of the star schema"},
    "updates": {"help": "Parquet files of newly published measure rows"},
    "stream": {"choices": STREAMS},
    "arrivals": {"help": "the folder in which files arrive"},
    "folder": {"help": "where the stream keeps its tables and checkpoints"},
    "query": {
        "choices": all_queries(),
        "metavar": "query",
        "help": "a name from `doortime list`",
    },
    "data": {"help": "a folder of Parquet tables, or that of the warehouse tables"},
    "--format": {"choices": SOURCE_FORMATS, "default": "csv", "help": "default: csv"},
    "--stage-format": {
        "choices": load.STAGE_FORMATS,
        "default": "csv",
        "help": "default: csv",
    },
    "--condition": {"action": "append", "help": "a condition to keep; may be repeated"},
    "--strict": {
        "action": "store_true",
        "help": "stop on bad data instead of setting it aside",
    },
    "--single-file": {
        "action": "store_true",
        "help": "write each table as one CSV file",
    },
    "--partition-fact": {
        "action": "store_true",
        "help": "keep the fact in one folder per period",
    },
    "--namespace": {
        "help": "also declare the written tables in this catalog namespace"
    },
    "--warehouse": {"help": "the folder of the warehouse tables"},
    "--export": {"help": "also write the result as CSV, to this folder"},
    "--hospitals": {"help": "Parquet files of newly published hospital rows"},
    "--measures": {"help": "Parquet files of newly published measure rows"},
    "--interval": {"help": "keep running, with a batch so often, such as '1 minute'"},
    "--files-per-batch": {"type": int, "help": "the most files that one batch takes"},
    "--csv": {
        "action": "store_true",
        "help": "the arriving files are CSV and not Parquet",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if its input is missing or fails validation."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__}")
        return 0
    spark = SparkSession.getActiveSession() or get_session(f"doortime {args.command}")
    try:
        args.run(spark, args)
    except (ValueError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="doortime", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    def register(
        name: str, run: Callable[[SparkSession, Namespace], None], arg_names: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    register("refresh", _refresh, "source root --format --strict")
    register("update", _update, "root --hospitals --measures --strict")
    register("check-source", _check_source, "source --format")
    register("check-landing", _check_landing, "landing")
    register(
        "ingest", _ingest, "source landing --format --condition --strict --single-file"
    )
    register("standardize", _standardize, "landing curated --strict --single-file")
    register("load", _load, "stage namespace --warehouse --stage-format --strict")
    register("load-rows", _load_rows, "curated warehouse --namespace --strict")
    register("load-errors", _load_errors, "stage --stage-format --output")
    register("model", _model, "warehouse star --partition-fact --namespace")
    register(
        "publish", _publish, "warehouse star --strict --partition-fact --namespace"
    )
    register("test", _test, "star")
    register("dashboard", _dashboard, "star --export --namespace")
    register("conditions", _conditions, "source star --format --condition --namespace")
    register("merge", _merge, "warehouse --hospitals --measures --strict --namespace")
    register("append-periods", _append_periods, "star updates --namespace")
    register("update-mart", _update_mart, "star --hospitals --measures --namespace")
    register(
        "stream",
        _stream,
        "stream arrivals folder --warehouse --csv --strict --interval --files-per-batch --output",
    )
    register("query", _query, "query data --output")
    subparsers.add_parser("list", help="Name and describe all queries.")
    return parser


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Run every stage from the source to the hospital mart, or resume an interrupted run."""
    full_refresh(
        spark, args.source, args.root, source_format=args.format, strict=args.strict
    )


def _update(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the warehouse, star schema, mart and dashboard together."""
    update.refresh_incrementally(
        args.root,
        _read_updates(spark, "hospital_updates", args.hospitals),
        _read_updates(spark, "measure_updates", args.measures),
        strict=args.strict,
    )


def _check_source(spark: SparkSession, args: Namespace) -> None:
    """Validate that a source CSV has emergency rows and that none lacks an id. Writes nothing."""
    report_dir = scratch_dir(spark, "source-check")
    validate_source(
        read_source(spark, args.source, args.format, report_dir, strict=True)
    )


def _check_landing(spark: SparkSession, args: Namespace) -> None:
    """Validate that landing extracts are non-empty with unique, non-null keys. Writes nothing."""
    validate_landing(*read_landing(spark, args.landing))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Split the source into a hospital extract and a measure extract."""
    run_ingest(
        spark,
        args.source,
        args.landing,
        source_format=args.format,
        conditions=args.condition or [EMERGENCY],
        strict=args.strict,
        single_file=args.single_file,
    )


def _standardize(spark: SparkSession, args: Namespace) -> None:
    """Clean, deduplicate and cast both landing extracts."""
    run_standardize(
        spark,
        args.landing,
        args.curated,
        strict=args.strict,
        single_file=args.single_file,
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the typed warehouse tables, loading or rejecting each staged file as a whole."""
    audit_df = load.run_load(
        spark,
        args.stage,
        args.namespace,
        location=args.warehouse,
        stage_format=args.stage_format,
        strict=args.strict,
    )
    audit_df.show(truncate=False)


def _load_rows(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the typed warehouse tables, quarantining only the rows that fail validation."""
    load.load_rows(spark, args.curated, args.warehouse, strict=args.strict)
    _register_warehouse_tables(spark, args)


def _load_errors(spark: SparkSession, args: Namespace) -> None:
    """List every staged record and field that would get its file rejected, without loading."""
    _output_result(
        find_load_errors(load.open_stage(spark, args.stage, args.stage_format)), args
    )


def _model(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the dimensions, fact table and hospital mart, and log data quality test results."""
    star = StarSchema(spark, args.star, partition_fact=args.partition_fact)
    star.refresh_from(args.warehouse)
    _register_star_tables(star, args)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the star schema and the mart, and publish them only if they pass every test."""
    star = StarSchema(spark, args.star, partition_fact=args.partition_fact)
    star.publish_if_sound(
        *read_warehouse_tables(spark, args.warehouse), strict=args.strict
    )
    _register_star_tables(star, args)


def _test(spark: SparkSession, args: Namespace) -> None:
    """Test the star schema's keys and referential integrity, and fail on any violation."""
    enforce_blocking_tests(StarSchema(spark, args.star).test(), BLOCKING_TESTS)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the dashboard KPIs and rankings from the hospital mart."""
    star = StarSchema(spark, args.star)
    refresh_dashboard(star, args.export)
    _register_star_tables(star, args)


def _conditions(spark: SparkSession, args: Namespace) -> None:
    """Build a star schema and mart that also cover sepsis care and electronic quality measures."""
    star = StarSchema(spark, args.star)
    source = read_source(spark, args.source, args.format, args.star)
    refresh_condition_star(star, source, args.condition or MODELLED_CONDITIONS)
    _register_star_tables(star, args)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert newly published rows into the warehouse tables."""
    on_invalid = InvalidRowPolicy.STOP if args.strict else InvalidRowPolicy.SET_ASIDE
    for table, name, path in (
        (HOSPITAL_TABLE, "hospital_updates", args.hospitals),
        (MEASURE_TABLE, "measure_updates", args.measures),
    ):
        if path:
            update.merge_into(
                args.warehouse, _read_updates(spark, name, path), table, on_invalid
            )
    _register_warehouse_tables(spark, args)


def _append_periods(spark: SparkSession, args: Namespace) -> None:
    """Append new reporting periods to the fact table, leaving existing periods unchanged."""
    star = StarSchema(spark, args.star)
    update.append_new_periods(
        star, _read_updates(spark, "measure_updates", args.updates)
    )
    _register_star_tables(star, args)


def _update_mart(spark: SparkSession, args: Namespace) -> None:
    """Merge newly published rows into the hospital mart, and save the rank changes."""
    star = StarSchema(spark, args.star)
    rank_changes = update.update_mart(
        star,
        _read_updates(spark, "hospital_updates", args.hospitals),
        _read_updates(spark, "measure_updates", args.measures),
    )
    star.table("rank_movements").replace(rank_changes)
    _register_star_tables(star, args)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the available files and show its table, or keep it running."""
    job = run_stream(
        spark,
        args.stream,
        args.arrivals,
        args.folder,
        warehouse_dir=args.warehouse,
        csv=args.csv,
        strict=args.strict,
        interval=args.interval,
        files_per_batch=args.files_per_batch,
    )
    _output_result(job.result(), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows of a query result, or write the full result."""
    _output_result(all_queries()[args.query](spark, args.data), args)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _read_updates(spark: SparkSession, name: str, path: str | None) -> DataFrame:
    if path is None:
        return create_empty_df(spark, SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _register_star_tables(star: StarSchema, args: Namespace) -> None:
    if args.namespace:
        star.declare(args.namespace)


def _register_warehouse_tables(spark: SparkSession, args: Namespace) -> None:
    if args.namespace:
        create_namespace(spark, args.namespace, args.warehouse)
        for table in WAREHOUSE_TABLES:
            load.register_table(spark, args.warehouse, table, args.namespace)
