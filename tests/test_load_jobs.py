"""Tests for the warehouse load. Staged records are synthetic, and some are deliberately corrupt."""

import pytest

from doortime.jobs import load
from doortime.jobs.quarantine import quarantine_table
from doortime.operators.checks import ValidationError
from doortime.schema import HOSPITAL_TABLE, MEASURE_TABLE, TableSpec
from tests.tables import values

HOSPITAL_RECORD = '001,"Alder ""North"",\nWing",,NULL,QA,00601,"","NULL"'
MEASURE_RECORD = "001,OP_18b,ED time,2024-01-01,2024-12-31,1.5e2,150,TRUE,50,"


@pytest.fixture
def stage(tmp_path):
    """Stage one valid CSV file per table and return a function that stages additional files."""

    def add_file(table: TableSpec, name: str, *records: str) -> str:
        table_dir = tmp_path / "stage" / table.name
        table_dir.mkdir(parents=True, exist_ok=True)
        (table_dir / f"{name}.csv").write_text(
            "\n".join([",".join(table.columns), *records])
        )
        return str(table_dir.parent)

    add_file(HOSPITAL_TABLE, "sound", HOSPITAL_RECORD)
    add_file(MEASURE_TABLE, "sound", MEASURE_RECORD, MEASURE_RECORD)
    return add_file


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "ware house")


def test_load_is_atomic_per_file(spark, stage, warehouse, namespace):
    stage(HOSPITAL_TABLE, "header_only")
    stage_dir = stage(
        MEASURE_TABLE,
        "bad",
        MEASURE_RECORD,
        MEASURE_RECORD.replace("12-31", "02-30"),
        MEASURE_RECORD,
    )
    assert values(load.run_load(spark, stage_dir, namespace, location=warehouse)) == [
        ("ED_THROUGHPUT_STANDARDIZED", 2, 1, 1),
        ("HOSPITAL_STANDARDIZED", 1, 2, 0),
    ]
    table_name = f"{namespace}.{HOSPITAL_TABLE.name}"
    assert values(spark.table(table_name)) == [
        ("001", 'Alder "North",\nWing', None, None, "QA", "00601", None, None)
    ]
    assert ("state", "varchar(2)", None) in values(spark.sql(f"DESCRIBE {table_name}"))

    (aborted,) = (
        load.file_report(spark, warehouse, MEASURE_TABLE)
        .read()
        .filter("aborted")
        .collect()
    )
    assert aborted.file_id.endswith("bad.csv")
    assert (aborted.records, aborted.bad_records, aborted.first_bad_record) == (3, 1, 3)


def test_failed_load_preserves_existing_rows_and_rerun_adds_no_duplicates(
    spark, stage, warehouse, namespace, stop_before_publishing
):
    def run(stage_dir: str, **options: bool) -> None:
        load.run_load(spark, stage_dir, namespace, location=warehouse, **options)

    def count_loaded_rows() -> int:
        return spark.table(f"{namespace}.{MEASURE_TABLE.name}").count()

    run(stage(MEASURE_TABLE, "more"))
    with stop_before_publishing(MEASURE_TABLE.name):
        run(stage(MEASURE_TABLE, "more", MEASURE_RECORD))
    assert count_loaded_rows() == 2

    stage_dir = stage(HOSPITAL_TABLE, "bad", HOSPITAL_RECORD.replace("QA", "QAA"))
    with pytest.raises(ValidationError, match=r"HOSPITAL_STANDARDIZED \(1\)"):
        run(stage_dir, strict=True)
    assert count_loaded_rows() == 2
    run(stage_dir)
    assert count_loaded_rows() == 3


def test_load_does_not_drop_managed_table_with_same_name(
    spark, stage, warehouse, namespace
):
    spark.sql(f"CREATE NAMESPACE {namespace}")
    spark.range(3).write.saveAsTable(f"{namespace}.{MEASURE_TABLE.name}")
    with pytest.raises(ValueError, match="is a managed table"):
        load.run_load(
            spark, stage(MEASURE_TABLE, "more"), namespace, location=warehouse
        )
    assert spark.table(f"{namespace}.{MEASURE_TABLE.name}").count() == 3


def test_load_rows_quarantines_only_invalid_rows(spark, stage, warehouse):
    records = ["002,NULL,,,,,,", "003,Cedar,,,QAA,,,", "004,Dogwood,,,,,,"]
    stage_dir = stage(HOSPITAL_TABLE, "mixed", *records)
    with pytest.raises(ValidationError, match="required: facility_name"):
        load.load_rows(spark, stage_dir, warehouse, strict=True)
    assert not load.warehouse_table(spark, warehouse, MEASURE_TABLE).exists()

    counts = load.load_rows(spark, stage_dir, warehouse)
    assert counts == {HOSPITAL_TABLE.name: 2, MEASURE_TABLE.name: 2}
    rejected_df = quarantine_table(spark, warehouse, HOSPITAL_TABLE.name).read()
    assert values(rejected_df, "facility_id", "reason") == [
        ("002", "required: facility_name"),
        ("003", "too_long: state"),
    ]


def test_load_rows_rejects_records_with_wrong_field_count(spark, stage, warehouse):
    stage_dir = stage(HOSPITAL_TABLE, "shifted", "002,Birch", "003,Cedar, Inc,,,,,,")
    assert load.load_rows(spark, stage_dir, warehouse)[HOSPITAL_TABLE.name] == 1
    rejected_df = quarantine_table(spark, warehouse, HOSPITAL_TABLE.name).read()
    assert values(rejected_df, "reason") == [("malformed_record",)] * 2
