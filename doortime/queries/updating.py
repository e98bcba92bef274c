"""Queries that apply or audit updates published after the warehouse load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doortime.jobs import update
from doortime.jobs.dashboard import CUBE, refresh_panel
from doortime.jobs.load import warehouse_table
from doortime.jobs.model import DIM_DATE, FACT, MART, TABLE_KEYS, StarSchema
from doortime.jobs.quarantine import InvalidRowPolicy
from doortime.operators.frames import create_literal_df
from doortime.plans import changes
from doortime.plans.star import date_dimension, hospital_dimension, build_measure_fact
from doortime.queries.inputs import (
    read_warehouse_hospitals,
    read_warehouse_measures,
    read_warehouse_tables,
)
from doortime.schema import (
    HOSPITAL_TABLE,
    MEASURE_TABLE,
    VERSION_COLUMNS,
    WAREHOUSE_TABLES,
    TableSpec,
)
from doortime.session import bounded_tasks, map_concurrently, run_concurrently
from doortime.sources.files import join
from doortime.sources.stored import StoredTable
from doortime.sources.tables import read_table
from doortime.sources.workspace import scratch_dir

# Key columns and minutes columns for the tables that an incremental refresh keeps in sync.
_LAYER_KEYS = {
    "warehouse_hospitals": HOSPITAL_TABLE.key,
    "warehouse_measures": MEASURE_TABLE.key,
    **TABLE_KEYS,
    "refresh_dashboard_cube": ("grain", "state", "ed_volume"),
}
_MINUTES_COLUMNS = {
    "warehouse_measures": "score_numeric",
    FACT: "score_numeric",
    MART: "ed_minutes",
}
_CHANGE_REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_after bigint, rows_added bigint, "
    "rows_removed bigint, rows_changed bigint, minutes_after double"
)


def merge_measure_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and restated measures and return the table with each row's merge outcome."""
    updates = read_table(spark, data_dir, "measure_updates")
    merged_df = _upsert_into_copy(
        read_warehouse_measures(spark, data_dir), updates, MEASURE_TABLE
    )
    return merged_df.drop("published_at")


def merge_hospital_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and changed hospitals and return the table with each row's merge outcome."""
    updates = read_table(spark, data_dir, "hospital_updates")
    return _upsert_into_copy(
        read_warehouse_hospitals(spark, data_dir), updates, HOSPITAL_TABLE
    ).drop(*VERSION_COLUMNS)


def incremental_refresh_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all layers, run one incremental refresh and report the changes to each table."""
    root_dir = scratch_dir(spark, "layers")
    warehouse_dir = join(root_dir, "warehouse")
    star = StarSchema(spark, join(root_dir, "star"))
    initial_dfs = dict(zip(WAREHOUSE_TABLES, read_warehouse_tables(spark, data_dir)))
    map_concurrently(
        spark,
        initial_dfs,
        lambda table: warehouse_table(spark, warehouse_dir, table).replace(
            initial_dfs[table]
        ),
    )
    star.refresh_from(warehouse_dir)
    refresh_panel(star, CUBE, star.read(MART))

    def read_layers() -> list[DataFrame]:
        # Exclude averages: floating-point rounding can differ even when the data is unchanged.
        cube = star.read(CUBE)
        comparable_cube = cube.select(
            [name for name in cube.columns if not name.startswith("avg_")]
        )
        return [
            *read_warehouse_tables(spark, warehouse_dir),
            *map(star.read, TABLE_KEYS),
            comparable_cube,
        ]

    tables = [
        warehouse_table(spark, warehouse_dir, table) for table in WAREHOUSE_TABLES
    ]
    tables += map(star.table, [*TABLE_KEYS, CUBE])
    before_dfs = read_layers()
    before_folders = [table.folders() for table in tables]
    updates = [
        read_table(spark, data_dir, name)
        for name in ("hospital_updates", "measure_updates")
    ]
    update.refresh_incrementally(root_dir, *updates)
    null_minutes = F.lit(None).cast("double")
    versions = zip(
        before_dfs,
        read_layers(),
        map(StoredTable.upserted_since, tables, before_folders),
    )
    comparisons = {
        name: changes.table_changes(
            before, after, key, _MINUTES_COLUMNS.get(name, null_minutes), upserted
        )
        for (name, key), (before, after, upserted) in zip(_LAYER_KEYS.items(), versions)
    }
    # Compare the tables sequentially to avoid building all of their prefilters at once.
    with bounded_tasks(*before_dfs, *updates):
        report_rows = [
            (name, *metrics_df.first()) for name, metrics_df in comparisons.items()
        ]
    return create_literal_df(spark, report_rows, _CHANGE_REPORT_SCHEMA)


def append_new_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, append newly published periods and return the appended rows."""
    star = StarSchema(spark, scratch_dir(spark, "star"))
    measures = read_warehouse_measures(spark, data_dir)
    run_concurrently(
        spark,
        lambda: star.table(FACT).replace(build_measure_fact(measures)),
        lambda: star.table(DIM_DATE).replace(date_dimension(measures)),
    )
    return update.append_new_periods(
        star, read_table(spark, data_dir, "measure_updates")
    )


def hospital_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each hospital with its validity interval (SCD Type 2)."""
    updates = read_table(spark, data_dir, "hospital_updates")
    history_df = changes.build_hospital_history(
        read_warehouse_hospitals(spark, data_dir), updates
    )
    return StoredTable(spark, scratch_dir(spark, "hospital-history")).replace(
        history_df
    )


def hospital_at_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each measure update with its hospital's name and state as of publication time."""
    updates = read_table(spark, data_dir, "measure_updates")
    return changes.with_hospital_at_publication(
        updates, hospital_history(spark, data_dir)
    )


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart, merge all updates into it and return the old and new ranks."""
    star = StarSchema(spark, scratch_dir(spark, "star"))
    hospitals, measures = read_warehouse_tables(spark, data_dir)
    star.build_mart(hospital_dimension(hospitals), build_measure_fact(measures))
    return update.update_mart(
        star,
        read_table(spark, data_dir, "hospital_updates"),
        read_table(spark, data_dir, "measure_updates"),
    )


def restated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every restatement, withdrawal or backfill of a published score."""
    updates = read_table(spark, data_dir, "measure_updates")
    return changes.find_restated_scores(
        read_warehouse_measures(spark, data_dir), updates
    )


def kpi_as_of_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national ED time as of the end of each publication month."""
    updates = read_table(spark, data_dir, "measure_updates")
    return changes.ed_time_by_month(*read_warehouse_tables(spark, data_dir), updates)


def _upsert_into_copy(
    loaded: DataFrame, updates: DataFrame, table: TableSpec
) -> DataFrame:
    """Upsert all updates into a scratch copy. Invalid rows are recorded but still applied."""
    warehouse_dir = scratch_dir(loaded.sparkSession, "warehouse")
    warehouse_table(loaded.sparkSession, warehouse_dir, table).replace(loaded)
    return update.merge_into(warehouse_dir, updates, table, InvalidRowPolicy.APPLY)
