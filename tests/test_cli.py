"""CLI tests that run commands in sequence on shared directories, as a scheduler would."""

import pyarrow.parquet as pq
import pytest

from doortime.cli import main
from doortime.queries.catalogue import all_queries
from tests.tables import (
    create_arrow_table,
    hospital,
    measure_row,
    source_csv,
    source_row,
    update,
    values,
)


def run(*args: object) -> int:
    return main(list(map(str, args)))


def test_pipeline_runs_from_source_to_updated_mart(spark, tmp_path, namespace):
    names = "source.csv landing curated warehouse star hospitals.parquet measures.parquet result"
    source, landing, curated, warehouse, star, hospitals, measures, result = (
        tmp_path / name for name in names.split()
    )
    sepsis_row = source_row(
        "01", "55", condition_name="Sepsis Care", measure_id="SEP_1"
    )
    source.write_text(
        source_csv([source_row("01", "100"), source_row("02", "200"), sepsis_row])
    )
    measure_updates = [update(1, "2026-01-01", measure_row("03", 300, 2025))]
    pq.write_table(create_arrow_table("measure_updates", measure_updates), measures)
    hospital_updates = [update(1, "2026-01-01", hospital("03"))]
    pq.write_table(create_arrow_table("hospital_updates", hospital_updates), hospitals)
    update_args = [
        "--hospitals",
        hospitals,
        "--measures",
        measures,
        "--namespace",
        namespace,
    ]

    assert run("ingest", source, landing, "--strict") == 0
    assert run("standardize", landing, curated, "--strict") == 0
    assert run("load", curated, namespace, "--warehouse", warehouse, "--strict") == 0
    assert run("model", warehouse, star) == 0
    assert run("test", star) == 0
    assert run("conditions", source, star) == 0
    assert run("dashboard", star, "--export", tmp_path / "export") == 0

    assert run("append-periods", star, measures) == 0
    assert run("test", star) == 1
    assert run("update-mart", star, *update_args) == 0
    movements_df = spark.table(f"{namespace}.rank_movements")
    assert values(movements_df, "national_rank", "previous_national_rank") == [
        (1, None),
        (2, 1),
        (3, 2),
    ]
    assert spark.table(f"{namespace}.fact_ed_measures").count() == 3
    assert spark.table(f"{namespace}.condition_fact").count() == 3

    assert run("merge", warehouse, *update_args) == 0
    assert spark.table(f"{namespace}.hospital_standardized").count() == 3
    assert run("query", "kpi_national_ed_time", warehouse, "--output", result) == 0
    assert values(spark.read.parquet(str(result))) == [(3, 200.0, 200.0)]


def test_load_errors_are_listed_for_single_staged_files(spark, tmp_path):
    (tmp_path / "hospital_standardized.csv").write_text("header\n01,Alder,,,QAA,,,\n")
    (tmp_path / "ed_throughput_standardized.csv").write_text("header\n01,OP_18b\n")
    assert run("load-errors", tmp_path, "--output", tmp_path / "errors") == 0
    errors_df = spark.read.parquet(str(tmp_path / "errors"))
    assert values(errors_df, "field_no", "rule_name") == [
        (0, "malformed_record"),
        (5, "too_long"),
    ]


def test_stream_prints_output_table(spark, tmp_path, capsys):
    updates_path = tmp_path / "updates.parquet"
    late_update = update(1, "2026-01-01", measure_row("01", 90), received="2026-01-03")
    pq.write_table(create_arrow_table("measure_updates", [late_update]), updates_path)
    assert run("stream", "monitor", updates_path, tmp_path / "job") == 0
    assert "172800.0" in capsys.readouterr().out


def test_validation_errors_report_table_columns_and_count(spark, tmp_path, caplog):
    source = tmp_path / "source.csv"
    landing = tmp_path / "landing"
    source.write_text(
        source_csv([source_row("01"), source_row("01", measure_id=None)] * 2)
    )
    assert run("check-source", source) == 1
    assert "measure has 2 row(s) with a null measure_id" in caplog.text
    assert run("ingest", source, landing) == 0
    assert run("check-landing", landing) == 1
    assert (
        "landing_measures has 1 repeated value(s) of the key (facility_id, "
        in caplog.text
    )


@pytest.mark.parametrize(
    "command", ["refresh", "ingest", "standardize", "load-rows", "model"]
)
def test_missing_input_logs_error_and_exits_nonzero(spark, tmp_path, caplog, command):
    assert run(command, tmp_path / "absent", tmp_path / "output") == 1
    assert "absent" in caplog.text


def test_alerts_stream_requires_warehouse_directory(spark, tmp_path, caplog):
    assert run("stream", "alerts", tmp_path, tmp_path / "job") == 1
    assert "needs the folder of the warehouse tables" in caplog.text


def test_every_query_is_listed_with_a_description(capsys):
    assert run("list") == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries())
    assert all(description.endswith(".") for description in descriptions.values())


def test_updates_propagate_to_all_layers_and_orphans_fail_validation(spark, tmp_path):
    source = tmp_path / "source.csv"
    root = tmp_path / "lake"
    updates_path = tmp_path / "updates.parquet"
    source.write_text(
        source_csv([source_row("01"), source_row("01", end_date="06/30/2024")])
    )
    assert run("refresh", source, root, "--strict") == 0
    assert run("test", root / "star") == 0

    orphan_update = update(1, "2026-01-01", measure_row("unlisted", 300))
    pq.write_table(create_arrow_table("measure_updates", [orphan_update]), updates_path)
    assert run("update", root, "--measures", updates_path) == 0
    assert run("test", root / "star") == 1
    assert run("publish", root / "warehouse", root / "star", "--strict") == 1
    assert run("publish", root / "warehouse", root / "star") == 0
    assert run("test", root / "star") == 0
