"""Tests that incremental loads are order-independent, idempotent and safe to retry."""

import pytest

from doortime.jobs import update
from doortime.jobs.dashboard import CUBE, refresh_panel
from doortime.jobs.load import warehouse_table
from doortime.jobs.model import (
    DIM_DATE,
    DIM_MEASURE,
    FACT,
    MART,
    MART_INPUTS,
    TABLE_KEYS,
    StarSchema,
)
from doortime.jobs.quarantine import InvalidRowPolicy, invalid_updates_table
from doortime.operators.checks import ValidationError
from doortime.operators.dedup import keep_latest
from doortime.operators.frames import union_by_name
from doortime.plans import star as star_plans
from doortime.queries.inputs import read_warehouse_tables
from doortime.schema import (
    HOSPITAL_TABLE,
    MEASURE_TABLE,
    VERSION_COLUMNS,
    WAREHOUSE_TABLES,
)
from doortime.sources.tables import read_table
from tests import tables
from tests.tables import create_df, hospital, measure_row, values

LOADED_MEASURES = [
    measure_row("01", 100),
    measure_row("02", 200),
    measure_row("03", 300),
]
NEWER_UPDATES = [
    tables.update(7, "2025-08-01", measure_row("01", 111)),
    tables.update(8, "2025-08-01", measure_row("01", None)),
    tables.update(3, "2025-08-01", measure_row("02", 200)),
    tables.update(4, "2025-08-01", measure_row("04", 400, 2025)),
]
LATE_UPDATES = [
    tables.update(9, "2025-07-01", measure_row("01", 999)),
    tables.update(10, "2025-07-01", measure_row("04", 999, 2025)),
]


@pytest.fixture
def stored(spark, tmp_path):
    table = warehouse_table(spark, str(tmp_path), MEASURE_TABLE)
    table.replace(create_df(spark, "warehouse_measures", LOADED_MEASURES))
    return table


@pytest.fixture
def merge(spark, tmp_path):
    def run_merge(updates: list[dict], **options: InvalidRowPolicy) -> list[tuple]:
        updates_df = create_df(spark, "measure_updates", updates)
        merged_df = update.merge_into(
            str(tmp_path), updates_df, MEASURE_TABLE, **options
        )
        return values(
            merged_df, "facility_id", "score_numeric", "update_id", "change_kind"
        )

    return run_merge


def test_merge_ignores_replays_and_stale_updates(stored, merge, stop_before_publishing):
    with stop_before_publishing(MEASURE_TABLE.name):
        merge(NEWER_UPDATES)
    assert values(stored.read(), "score_numeric") == [(100,), (200,), (300,)]
    expected = [
        ("01", None, 8, "updated"),
        ("02", 200, 3, "unchanged"),
        ("03", 300, None, "unchanged"),
        ("04", 400, 4, "inserted"),
    ]
    assert [merge(NEWER_UPDATES), merge(NEWER_UPDATES * 2), merge(LATE_UPDATES)] == [
        expected
    ] * 3


def test_merge_rejects_target_with_duplicate_keys(spark, stored, merge):
    stored.replace(create_df(spark, "warehouse_measures", LOADED_MEASURES * 2))
    with pytest.raises(ValidationError, match="3 repeated value"):
        merge([tables.update(1, "2025-08-01", measure_row("05", 500))])


def test_merge_preserves_existing_files_and_reads_only_affected_partitions(
    stored, merge, executed_plans, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    initial_files = set(stored.read().inputFiles())
    updates_df = create_df(stored.spark, "measure_updates", NEWER_UPDATES[-1:])
    with executed_plans() as plans:
        update._merge(stored, updates_df, MEASURE_TABLE)
    assert all("part=202401" in path for path in initial_files)
    assert plans and "part=202401" not in "".join(plans)
    assert len(merge(NEWER_UPDATES)) == 4
    assert initial_files < set(stored.read().inputFiles())


def test_invalid_updates_are_quarantined_or_fail_merge(spark, tmp_path, stored, merge):
    updates = [
        NEWER_UPDATES[0],
        tables.update(1, "2025-08-01", measure_row("02", 1, footnote="1, 2, 3, 4, 5")),
    ]
    initial_version = stored.version()
    with pytest.raises(ValidationError, match=r"footnote \(1\)"):
        merge(updates, on_fault=InvalidRowPolicy.STOP)
    assert stored.version() == initial_version
    for _ in range(2):
        assert [row[1] for row in merge(updates)] == [111, 200, 300]
    quarantined_df = invalid_updates_table(spark, str(tmp_path), MEASURE_TABLE).read()
    assert values(quarantined_df, "update_id", "refused_column") == [(1, "footnote")]


def test_incremental_refresh_is_atomic_and_matches_full_rebuild(
    spark, tmp_path, stop_before_publishing
):
    root = str(tmp_path)
    warehouse_dir = str(tmp_path / "warehouse")
    initial_dfs = {
        HOSPITAL_TABLE: create_df(
            spark, "warehouse_hospitals", map(hospital, ["01", "02", "03"])
        ),
        MEASURE_TABLE: create_df(
            spark,
            "warehouse_measures",
            [measure_row("01", 100, measure_name="A name"), *LOADED_MEASURES[1:]],
        ),
    }
    for table, df in initial_dfs.items():
        warehouse_table(spark, warehouse_dir, table).replace(df)

    def rebuild(name: str) -> StarSchema:
        star = StarSchema(spark, str(tmp_path / name))
        star.refresh_from(warehouse_dir)
        refresh_panel(star, CUBE, star.read(MART))
        return star

    def collect_layers(star: StarSchema) -> list[list[tuple]]:
        model_dfs = map(star.read, [*TABLE_KEYS, CUBE])
        return [
            values(df)
            for df in (*read_warehouse_tables(spark, warehouse_dir), *model_dfs)
        ]

    def apply_updates(measure_updates: list[dict]) -> list:
        hospital_updates_df = create_df(
            spark, "hospital_updates", [tables.update(1, "2025-08-01", hospital("04"))]
        )
        return update.refresh_incrementally(
            root,
            hospital_updates_df,
            create_df(spark, "measure_updates", measure_updates),
        )

    star = rebuild("star")
    before = collect_layers(star)
    fact_files = set(star.read(FACT).inputFiles())
    with stop_before_publishing(CUBE):
        apply_updates(NEWER_UPDATES)
    assert collect_layers(star) == before

    assert all(
        result.passed
        for result in apply_updates(NEWER_UPDATES)
        + apply_updates(NEWER_UPDATES + LATE_UPDATES)
    )
    assert collect_layers(star) == collect_layers(rebuild("rebuilt")) != before
    assert fact_files < set(star.read(FACT).inputFiles())

    out_of_band_updates = [tables.update(20, "2025-09-01", measure_row("03", 333))]
    update.merge_into(
        warehouse_dir,
        create_df(spark, "measure_updates", out_of_band_updates),
        MEASURE_TABLE,
    )
    apply_updates([])
    assert (333,) in values(star.read(MART), "ed_minutes")


def test_update_replaces_all_duplicates_of_key_and_reports_orphans(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    star = StarSchema(spark, str(tmp_path / "star"))
    duplicates = [
        measure_row("01", 100, measure_name=name)
        for name in ("A name", "Another", None)
    ]
    initial_dfs = {
        HOSPITAL_TABLE: create_df(spark, "warehouse_hospitals", [hospital("01")]),
        MEASURE_TABLE: create_df(spark, "warehouse_measures", duplicates),
    }
    for table, df in initial_dfs.items():
        warehouse_table(spark, warehouse_dir, table).replace(df)
    star.refresh_from(warehouse_dir)

    results = update.refresh_incrementally(
        str(tmp_path),
        create_df(spark, "hospital_updates", []),
        create_df(spark, "measure_updates", NEWER_UPDATES),
    )
    assert values(star.read(DIM_MEASURE), "measure_name") == [("ED time",)]
    assert sorted(results) == sorted(star.test())
    assert [result[:3] for result in results if not result.passed] == [(FACT, 3, 2)]


@pytest.mark.parametrize("stopped_at", [FACT, DIM_DATE])
def test_new_periods_are_appended_once(
    spark, tmp_path, stop_before_publishing, stopped_at
):
    initial_df = create_df(spark, "warehouse_measures", LOADED_MEASURES)
    star = StarSchema(spark, str(tmp_path))
    initial_files = star.build_fact(
        initial_df, star.build_date_dimension(initial_df)
    ).inputFiles()
    updates_df = create_df(spark, "measure_updates", NEWER_UPDATES + LATE_UPDATES)

    with stop_before_publishing(stopped_at):
        update.append_new_periods(star, updates_df)
    update.append_new_periods(star, updates_df)
    assert update.append_new_periods(star, updates_df).isEmpty()
    assert values(star.read(FACT), "score_numeric") == [(100,), (200,), (300,), (400,)]
    assert values(star.read(DIM_DATE), "date_key") == [(20240101,), (20250101,)]
    assert set(initial_files) < set(star.read(FACT).inputFiles())


def test_updated_mart_matches_full_rebuild(
    spark, odd_dir, tmp_path, stop_before_publishing
):
    def build_star(name: str, hospitals_df, measures_df) -> StarSchema:
        star = StarSchema(spark, str(tmp_path / name))
        star.build_mart(
            star_plans.hospital_dimension(hospitals_df),
            star_plans.build_measure_fact(measures_df),
        )
        return star

    initial_dfs = read_warehouse_tables(spark, odd_dir)
    update_dfs = [
        read_table(spark, odd_dir, name)
        for name in ("hospital_updates", "measure_updates")
    ]
    star = build_star("updated", *initial_dfs)
    before = values(star.read(MART))
    for table_name in (MART_INPUTS, MART):
        with stop_before_publishing(table_name):
            update.update_mart(
                star, *[df.filter("update_id % 3 = 0") for df in update_dfs]
            )
        assert values(star.read(MART)) == before
    for predicate in (
        "year(published_at) = 2026",
        "year(published_at) = 2025 OR update_id < 50",
    ):
        update.update_mart(star, *[df.filter(predicate) for df in update_dfs])

    merged_dfs = [
        keep_latest(union_by_name(table_dfs), table.key, VERSION_COLUMNS)
        for table, *table_dfs in zip(WAREHOUSE_TABLES, initial_dfs, update_dfs)
    ]
    assert (
        values(star.read(MART))
        == values(build_star("rebuilt", *merged_dfs).read(MART))
        != before
    )
