"""Incremental loads: apply newly published rows to stored tables instead of rebuilding them.

Each job is idempotent and can be rerun with the same updates, including after a failure.
Readers see the previous version of all of a job's tables until it completes.
"""

import logging

from pyspark.sql import DataFrame

from doortime.jobs.dashboard import CUBE, PANELS, refresh_panel
from doortime.jobs.health import TableHealth
from doortime.jobs.load import warehouse_table
from doortime.jobs.model import (
    DIM_DATE,
    DIM_HOSPITAL,
    DIM_MEASURE,
    FACT,
    MART,
    MART_INPUTS,
    MEASURE_USAGE,
    StarSchema,
)
from doortime.jobs.quarantine import InvalidRowPolicy, validate_updates
from doortime.operators.checks import make_key_validator
from doortime.operators.frames import null_safe_join, prefilter_by_keys, union_by_name
from doortime.plans import changes
from doortime.plans.star import date_dimension, hospital_dimension, build_measure_fact
from doortime.schema import (
    HOSPITAL_KEY,
    MEASURE_KEY,
    MEASURE_TABLE,
    PERIOD_COLUMNS,
    WAREHOUSE_TABLES,
    TableSpec,
)
from doortime.session import bounded_tasks, map_concurrently, run_concurrently
from doortime.sources import workspace
from doortime.sources.files import join
from doortime.sources.stored import Release, StoredTable

log = logging.getLogger(__name__)


def refresh_incrementally(
    root: str,
    hospital_updates: DataFrame,
    measure_updates: DataFrame,
    *,
    strict: bool = False
) -> list[TableHealth]:
    """Apply updates to the ``warehouse`` and ``star`` layers under ``root`` and test the result.

    The warehouse, dimensions, fact table, mart and dashboard are updated atomically and match a
    full rebuild. Only changed rows are written to the two large tables, and the fact table is
    tested only for the affected periods. Updates that violate a table constraint are quarantined;
    in strict mode, they fail the run before any write.

    If the star schema is out of sync with the warehouse because another job changed only one of
    them, it is fully rebuilt.
    """
    spark = measure_updates.sparkSession
    warehouse_dir = join(root, "warehouse")
    policy = InvalidRowPolicy.STOP if strict else InvalidRowPolicy.SET_ASIDE
    updates = {
        table: validate_updates(df, table, warehouse_dir, policy)
        for table, df in zip(WAREHOUSE_TABLES, (hospital_updates, measure_updates))
    }
    current_measures_df = warehouse_table(spark, warehouse_dir, MEASURE_TABLE).read()
    with bounded_tasks(current_measures_df, measure_updates), Release(
        spark, root
    ) as release:
        star = StarSchema(spark, join(root, "star"), release=release)
        is_in_sync = star.agreement(warehouse_dir).exists()
        targets = {
            table: warehouse_table(spark, warehouse_dir, table, release)
            for table in updates
        }
        matched_dfs = map_concurrently(
            spark,
            updates,
            lambda table: _materialize_matched_rows(
                targets[table], updates[table], table
            ),
        )

        def merge_table(table: TableSpec) -> DataFrame:
            return _merge(targets[table], updates[table], table, matched_dfs[table])

        hospital_changes, measure_changes = map_concurrently(
            spark, updates, merge_table
        ).values()
        if is_in_sync:
            results = _propagate_to_star(
                star, hospital_changes, measure_changes, matched_dfs[MEASURE_TABLE]
            )
            star.agreement(warehouse_dir).create_marker()
        else:
            log.warning("The star schema does not match the warehouse, and is rebuilt")
            results = star.refresh_from(warehouse_dir)
        workspace.release(*matched_dfs.values())
        mart_df = star.read(MART)
        panels = [name for name in PANELS if name == CUBE or star.table(name).exists()]
        map_concurrently(spark, panels, lambda name: refresh_panel(star, name, mart_df))
    return results


def merge_into(
    warehouse_dir: str,
    updates: DataFrame,
    table: TableSpec,
    on_fault: InvalidRowPolicy = InvalidRowPolicy.SET_ASIDE,
) -> DataFrame:
    """Upsert updates into one warehouse table and return the full table with ``change_kind``.

    Only the affected periods are read and audited, and only new row versions are written. They
    are published if the keys in those periods are non-null and unique.
    """
    target = warehouse_table(updates.sparkSession, warehouse_dir, table)
    with bounded_tasks(target.read(), updates):
        _merge(target, validate_updates(updates, table, warehouse_dir, on_fault), table)
    return target.read().fillna({"change_kind": "unchanged"})


def append_new_periods(star: StarSchema, updates: DataFrame) -> DataFrame:
    """Append periods missing from the star schema and return the new fact rows.

    Files for existing periods are not rewritten. Only the fact table and date dimension change.
    """
    with star.candidate() as candidate:
        dim_date_df = candidate.read(DIM_DATE)
        appended_df = candidate.table(FACT).append(
            changes.build_new_period_facts(updates, dim_date_df)
        )
        candidate.table(DIM_DATE).replace(
            date_dimension(union_by_name([dim_date_df, appended_df]))
        )
    return appended_df


def update_mart(
    star: StarSchema, hospital_updates: DataFrame, measure_updates: DataFrame
) -> DataFrame:
    """Incrementally update only the mart and return each hospital's rank changes.

    Cost scales with the number of updates and hospitals; the fact table is not read. All hospitals
    are re-ranked, because a change to one hospital's time shifts the ranks of the others.
    """
    previous_mart_df = star.read(MART)
    inputs_df = changes.merge_mart_updates(
        star.read(MART_INPUTS), hospital_updates, measure_updates
    )
    return changes.rank_movements(
        star.build_mart_from_inputs(inputs_df), previous_mart_df
    )


def _materialize_matched_rows(
    target: StoredTable, updates: DataFrame, table: TableSpec
) -> DataFrame:
    """Materialize the rows that the updates may replace to scratch storage for downstream reuse."""
    matched_df, _ = prefilter_by_keys(
        target.read_partitions_of(updates), updates.select(*table.key)
    )
    return workspace.materialize(matched_df, "contested")


def _merge(
    target: StoredTable,
    updates: DataFrame,
    table: TableSpec,
    matched_df: DataFrame | None = None,
) -> DataFrame:
    """Upsert and return the updates that are newer than the target table's rows.

    Pass ``matched_df`` from :func:`_materialize_matched_rows` to avoid scanning for matches again.
    """
    current_df = (
        target.read_partitions_of(updates) if matched_df is None else matched_df
    )
    newer_df = changes.select_newer_versions(
        current_df, updates, table, narrowed=matched_df is not None
    )
    key_validator = make_key_validator(
        table.name, table.key, allow_empty=True, counted=True
    )
    return target.upsert(newer_df, table.key, audit=key_validator)


def _propagate_to_star(
    star: StarSchema,
    hospital_changes: DataFrame,
    measure_changes: DataFrame,
    matched_measures: DataFrame,
) -> list[TableHealth]:
    """Apply the changed warehouse rows to the star schema tables."""
    updated_keys_df = measure_changes.filter("change_kind != 'inserted'").select(
        *MEASURE_KEY
    )
    replaced_df = null_safe_join(
        matched_measures, updated_keys_df, MEASURE_KEY, "left_semi"
    )
    usage_df = changes.update_measure_usage(
        star.read(MEASURE_USAGE), measure_changes, replaced_df
    )
    run_concurrently(
        star.spark,
        lambda: star.table(DIM_HOSPITAL).upsert(
            hospital_dimension(hospital_changes), HOSPITAL_KEY
        ),
        lambda: star.table(FACT).upsert(
            build_measure_fact(measure_changes), MEASURE_KEY
        ),
        lambda: star.build_from_usage(star.table(MEASURE_USAGE).replace(usage_df)),
        lambda: update_mart(star, hospital_changes, measure_changes),
    )
    # Materialize the periods so Spark knows their size and can join without shuffling the fact table.
    periods_df = workspace.materialize(date_dimension(measure_changes), "periods")
    fact_keys_df = star.table(FACT).key_counts(MEASURE_KEY, partitions_of=periods_df)
    affected_keys_df = null_safe_join(
        fact_keys_df, periods_df, PERIOD_COLUMNS, "left_semi"
    )
    hospital_keys_df = star.table(DIM_HOSPITAL).key_counts(HOSPITAL_KEY)
    dimensions = [hospital_keys_df, star.read(DIM_MEASURE), star.read(DIM_DATE)]
    hospital_result, other_results, fact_result = run_concurrently(
        star.spark,
        lambda: TableHealth.of(
            DIM_HOSPITAL, hospital_keys_df, HOSPITAL_KEY, counted=True
        ),
        lambda: star.test([DIM_MEASURE, DIM_DATE, MART]),
        lambda: TableHealth.of(
            FACT, affected_keys_df, MEASURE_KEY, *dimensions, counted=True
        ),
    )
    workspace.release(periods_df)
    return (
        [hospital_result, *other_results, fact_result]
        if fact_result.row_count
        else [hospital_result, *other_results]
    )
