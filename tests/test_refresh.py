"""End-to-end tests from CSV to dashboard, using a small dataset with hand-computed results."""

import pytest

from doortime.jobs import conditions, refresh
from doortime.jobs.dashboard import refresh_dashboard
from doortime.jobs.health import DataQualityError, to_check_results
from doortime.jobs.model import (
    DIM_DATE,
    FACT,
    MART,
    TABLE_KEYS,
    TEST_REPORT,
    StarSchema,
)
from doortime.jobs.quarantine import quarantine_table
from doortime.operators.checks import ValidationError
from doortime.plans.conditions import condition_fact, condition_mart
from doortime.plans.star import date_dimension
from tests.tables import (
    create_df,
    hospital,
    measure_row,
    source_csv,
    source_row,
    values,
)

# Fictional hospitals.
ALPHA = {
    "facility_name": " Alpha General ",
    "state": " md ",
    "zip_code": "601",
    "county": None,
}
BETA = {
    "facility_name": 'Beta "North", Campus',
    "state": "MD",
    "zip_code": "21201-1234",
}
GAMMA = {"facility_name": "Gamma", "state": "DC", "zip_code": "20001"}
DELTA = {"facility_name": "Delta", "state": "DC", "zip_code": "20002"}
SOURCE_ROWS = [
    source_row("000001", "300", **ALPHA),
    source_row("000001", "300", **ALPHA),
    source_row("000001", "high", measure_id="EDV", **ALPHA),
    source_row("000001", "3", measure_id="OP_22", **ALPHA),
    source_row("000002", "300", **BETA),
    source_row("000002", "500", start_date="01/01/2023", end_date="12/31/2023", **BETA),
    source_row("000002", "410", measure_id="OP_18d", footnote="2, 3", **BETA),
    source_row("000003", "120", **GAMMA),
    source_row("000003", "N/A", measure_id="OP_18c", **GAMMA),
    source_row("000003", None, measure_id="OP_23", **GAMMA),
    source_row("000004", "Not Available", **DELTA),
    source_row("000005", "50", condition_name="Sepsis Care", measure_id="SEP_X"),
]
EXPECTED_RANKS = [
    ("000001", 300.0, 1, 1),
    ("000002", 300.0, 1, 1),
    ("000003", 120.0, 3, 1),
    ("000004", None, None, None),
]


def write_source(directory, rows=SOURCE_ROWS) -> str:
    (directory / "source.csv").write_text(source_csv(rows), newline="")
    return str(directory / "source.csv")


def collect_ranks(mart_df) -> list[tuple]:
    return values(mart_df, "facility_id", "ed_minutes", "national_rank", "state_rank")


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory) -> StarSchema:
    base_dir = tmp_path_factory.mktemp("refresh")
    refresh.full_refresh(
        spark, write_source(base_dir), str(base_dir / "root"), strict=True
    )
    return StarSchema(spark, str(base_dir / "root" / "star"))


def test_full_refresh_builds_expected_mart(star):
    mart_df = star.read(MART)
    assert collect_ranks(mart_df) == EXPECTED_RANKS
    columns = [
        "name",
        "state",
        "zip",
        "county",
        "ed_volume",
        "transfer_minutes",
        "left_unseen_pct",
    ]
    assert values(mart_df, *columns) == [
        ("Alpha General", "MD", "00601", "UNKNOWN", "high", None, 3.0),
        ('Beta "North", Campus', "MD", "21201", "Birch", None, 410.0, None),
        ("Delta", "DC", "20002", "Birch", None, None, None),
        ("Gamma", "DC", "20001", "Birch", None, None, None),
    ]


def test_star_schema_passes_quality_checks(star):
    results = star.test()
    assert [result.row_count for result in results] == [4, 6, 2, 10, 4]
    assert all(result.passed for result in results)
    assert values(star.read(DIM_DATE), "date_key") == [(20230101,), (20240101,)]


def test_dashboard_panels_are_built_and_registered(spark, star, tmp_path, namespace):
    panels = refresh_dashboard(star, str(tmp_path))
    assert values(panels["national_ed_time"]) == [(3, 240.0, 300.0)]
    assert values(panels["transfer_delay"]) == [(1, 410.0)]
    assert values(panels["psych_delay"]) == [(0, None)]
    assert values(panels["left_unseen"]) == [(1, 3.0)]
    assert values(panels["volume_mix"]) == [("high", 1, 1.0)]
    states = values(panels["state_comparison"], "state", "facilities", "median_minutes")
    assert states == [("DC", 1, 120.0), ("MD", 2, 300.0)]
    assert {panel_dir.name for panel_dir in tmp_path.iterdir()} == set(panels)

    star.declare(namespace)
    assert collect_ranks(spark.table(f"{namespace}.{MART}")) == EXPECTED_RANKS
    assert spark.table(f"{namespace}.slowest_in_nation").count() == 3


def test_refresh_resumes_after_interruption_and_restarts_after_success(
    spark, tmp_path, stop_before_publishing
):
    source_path = write_source(tmp_path)
    root = tmp_path / "root"
    with stop_before_publishing(MART):
        refresh.full_refresh(spark, source_path, str(root))
    upstream_files = set(root.glob("[lcw]*/**/part-*"))

    assert (
        collect_ranks(refresh.full_refresh(spark, source_path, str(root)))
        == EXPECTED_RANKS
    )
    assert set(root.glob("[lcw]*/**/part-*")) == upstream_files
    assert (
        collect_ranks(refresh.full_refresh(spark, source_path, str(root)))
        == EXPECTED_RANKS
    )
    assert set(root.glob("landing/**/*.csv")).isdisjoint(upstream_files)


def test_interrupted_refresh_restarts_when_source_changes(
    spark, tmp_path, stop_before_publishing
):
    root = str(tmp_path / "root")
    with stop_before_publishing("hospital_standardized"):
        refresh.full_refresh(spark, write_source(tmp_path), root)
    mart_df = refresh.full_refresh(spark, write_source(tmp_path, SOURCE_ROWS[:1]), root)
    assert collect_ranks(mart_df) == EXPECTED_RANKS[:1]


def test_failed_quality_checks_are_reported_without_rollback(spark, tmp_path):
    hospitals_df = create_df(spark, "warehouse_hospitals", [hospital("01")])
    single_day_row = measure_row("01", 90) | {
        "end_date": measure_row("01", 90)["start_date"]
    }
    rows = [
        measure_row("01", 80),
        single_day_row,
        measure_row("gone", 70),
        measure_row("gone", 70, 2023),
    ]
    star = StarSchema(spark, str(tmp_path), partition_fact=True)
    results = star.refresh(hospitals_df, create_df(spark, "warehouse_measures", rows))
    assert [check for check in to_check_results(results) if check.violations] == [
        (DIM_DATE, "date_key_shared", 3, 1, "warn"),
        (FACT, "facility_known", 4, 2, "fail"),
    ]
    assert [result.table_name for result in results if not result.passed] == [FACT]
    assert collect_ranks(star.read(MART)) == [("01", 80.0, 1, 1)]
    assert len(list(tmp_path.glob(f"{FACT}/*/part=*"))) == 2
    assert (
        dict(StarSchema(spark, str(tmp_path)).read(FACT).dtypes)["date_key"] == "bigint"
    )


def test_fact_with_unknown_period_is_not_published(spark, tmp_path):
    measures_df = create_df(
        spark,
        "warehouse_measures",
        [measure_row("01", 80), measure_row("01", 90, 2023)],
    )
    star = StarSchema(spark, str(tmp_path))
    with pytest.raises(ValidationError, match="1 fact row"):
        star.build_fact(
            measures_df, date_dimension(measures_df.filter("year(end_date) = 2024"))
        )
    assert not star.table(FACT).exists()


def test_quality_gate_publishes_tables_atomically(
    spark, tmp_path, stop_before_publishing
):
    star = StarSchema(spark, str(tmp_path))

    def publish(facility_ids: list[str], rows: list[dict], **options: bool) -> None:
        hospitals_df = create_df(
            spark, "warehouse_hospitals", map(hospital, facility_ids)
        )
        star.publish_if_sound(
            hospitals_df, create_df(spark, "warehouse_measures", rows), **options
        )

    def get_versions() -> list[str]:
        return [star.table(name).version() for name in TABLE_KEYS]

    single_day_row = measure_row("01", 90) | {
        "end_date": measure_row("01", 90)["start_date"]
    }
    publish(["01"], [measure_row("01", 80), single_day_row])
    published_versions = get_versions()
    rows_with_orphan = [measure_row("02", 60), measure_row("gone", 70)]
    with pytest.raises(
        DataQualityError, match=r"fact_ed_measures.facility_known \(1\)"
    ):
        publish(["02"], rows_with_orphan)
    assert star.read(TEST_REPORT).filter("outcome = 'fail'").count() == 1
    with stop_before_publishing(TEST_REPORT):
        publish(["02"], rows_with_orphan, strict=False)
    assert get_versions() == published_versions

    publish(["02"], rows_with_orphan, strict=False)
    assert collect_ranks(star.read(MART)) == [("02", 60.0, 1, 1)]
    assert values(
        quarantine_table(spark, str(tmp_path), FACT).read(), "facility_id"
    ) == [("gone",)]


def test_condition_filter_applies_to_all_tables(spark, tmp_path):
    star = StarSchema(spark, str(tmp_path))
    source_df = create_df(spark, "care_extract", SOURCE_ROWS)
    results = conditions.refresh_condition_star(star, source_df, ["Sepsis Care"])
    assert [result.row_count for result in results] == [1] * 5
    mart_df = star.read(conditions.MART)
    assert values(mart_df, "facility_id", "state", "sepsis_avg_score") == [
        ("000005", "QA", 50.0)
    ]


def test_standalone_mart_matches_mart_built_from_full_fact(spark, tmp_path):
    sepsis_fields = {"condition_name": "Sepsis Care", "measure_id": "SEP_1"}
    # Synthetic rows with ties, whitespace, missing IDs and invalid dates. Each is loaded twice.
    rows = [
        source_row("01", "9", measure_name="A", footnote="9"),
        source_row(
            " 01", "10", measure_name="A\t", measure_id=" OP_18b ", sample_size=None
        ),
        source_row("01", "1", measure_name="B"),
        source_row("01", "0", measure_name=None),
        source_row("01", None, measure_name="A"),
        source_row("01", "7", start_date="12/01/2024", end_date="12/30/2024"),
        source_row("01", "8", end_date="02/30/2025"),
        source_row("02", "50", **sepsis_fields),
        source_row("02", "N/A", start_date="07/01/2024", **sepsis_fields),
        source_row("02", "70", condition_name="Sepsis Care"),
        source_row("02", "80", condition_name="Sepsis Care", measure_id="*"),
        source_row("03", "5", measure_id="op_18b"),
        source_row("04", measure_id="EDV", start_date=None),
        source_row("05", measure_id=" "),
        source_row("06", measure_id=None),
        source_row("07", condition_name=" Sepsis Care"),
        source_row(None),
    ]
    star = StarSchema(spark, str(tmp_path))
    source_df = create_df(spark, "care_extract", rows * 2)
    expected = [
        ("01", 10.0, 0, None, 0, None),
        ("02", None, 2, 75.0, 0, None),
        ("03", None, 0, None, 0, None),
    ]
    assert values(conditions.build_condition_mart(star, source_df)) == expected
    assert values(condition_mart(condition_fact(source_df))) == expected
    assert conditions.build_condition_mart(star, source_df.limit(0)).isEmpty()
