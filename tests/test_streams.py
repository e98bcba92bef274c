"""Tests that each stream's output matches its reference SQL regardless of batching or order."""

import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from doortime.jobs.load import register_table, warehouse_table
from doortime.plans import feed
from doortime.queries.definitions import definition
from doortime.queries.inputs import read_warehouse_measures, read_warehouse_tables
from doortime.schema import MEASURE_TABLE, WAREHOUSE_TABLES
from doortime.sources.tables import table_path
from doortime.streaming.catalogue import STREAMS, run_stream
from doortime.streaming.extracts import REJECTED_ROWS
from doortime.streaming.updates import BottleneckAlerts, FeedMonitor
from tests.comparison import assert_matches_sql
from tests.tables import (
    create_arrow_table,
    create_df,
    hospital,
    measure_row,
    source_csv,
    source_row,
    update,
    values,
)

# Stream name -> (reference SQL query, last table published in each micro-batch).
EXPECTED = {
    "ingest": ("stream_ingest_ed_rows", None),
    "standardize": ("stream_standardize_measures", "ed_throughput_standardized"),
    "deliveries": ("stream_deliveries_to_warehouse", "loaded_files"),
    "merge": ("stream_merge_measure_updates", "ed_throughput_standardized"),
    "states": ("stream_state_comparison", "state_comparison"),
    "monitor": ("stream_feed_monitor", "daily_counts"),
    "alerts": ("stream_bottleneck_alerts", "alerts"),
}


@pytest.fixture(scope="module")
def warehouse(spark, odd_dir, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    for table, df in zip(WAREHOUSE_TABLES, read_warehouse_tables(spark, odd_dir)):
        warehouse_table(spark, warehouse_dir, table).replace(df)
    return warehouse_dir


def delete_last_commits(job_dir) -> None:
    """Delete each query's latest checkpoint commit to simulate a crash between write and commit."""
    for commits_dir in job_dir.glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_despite_reordering_interruptions_and_replays(
    spark, odd_dir, warehouse, tmp_path, monkeypatch, stop_before_publishing, name
):
    monkeypatch.setattr("doortime.sources.stored.COMPACT_AFTER", 3)
    query_name, last_table = EXPECTED[name]
    source_table = pq.read_table(table_path(odd_dir, STREAMS[name].arriving))
    batch_indices = np.array_split(
        np.random.default_rng(0).permutation(source_table.num_rows), 3
    )
    input_dir = tmp_path / "arrivals"
    job_dir = tmp_path / "job"
    input_dir.mkdir()

    def write_batch(batch_number: int, row_indices: np.ndarray) -> None:
        pq.write_table(
            source_table.take(row_indices), input_dir / f"{batch_number}.parquet"
        )
        os.utime(input_dir / f"{batch_number}.parquet", (batch_number, batch_number))

    def run():
        options = {"warehouse_dir": warehouse, "files_per_batch": 1}
        return run_stream(spark, name, str(input_dir), str(job_dir), **options)

    write_batch(1, batch_indices[0])
    run()
    write_batch(2, batch_indices[1])
    if last_table:
        with stop_before_publishing(last_table):
            run()
    run()
    delete_last_commits(job_dir)
    write_batch(3, batch_indices[2])
    write_batch(4, batch_indices[2][:0])
    assert_matches_sql(run().result(), definition(query_name), odd_dir)


def test_csv_files_flow_through_ingest_and_standardize_streams(spark, tmp_path):
    input_dir, landing_dir, curated_dir = (
        tmp_path / name for name in ("arrivals", "landing", "curated")
    )
    input_dir.mkdir()
    batches = [
        [
            source_row("01", "200"),
            source_row(None),
            source_row("02", start_date="soon"),
        ],
        [source_row(" 01", "150", measure_name="two\nlines")],
    ]
    for batch_number, rows in enumerate(batches):
        (input_dir / f"{batch_number}.csv").write_text(source_csv(rows), newline="")
        run_stream(spark, "ingest", str(input_dir), str(landing_dir), csv=True)
        extract_dir = str(landing_dir / "measure_extract")
        job = run_stream(spark, "standardize", extract_dir, str(curated_dir), csv=True)
    assert values(job.result(), "facility_id", "score_numeric") == [("01", 200.0)]
    for job_dir, reason in [
        (landing_dir, "missing_facility_id"),
        (curated_dir, "bad_start_date"),
    ]:
        assert values(spark.read.parquet(str(job_dir / REJECTED_ROWS)), "reason") == [
            (reason,)
        ]


def test_csv_header_mismatch_fails_running_stream(spark, tmp_path):
    swapped_csv = source_csv([source_row("01")]).replace("Score,Sample", "Sample,Score")
    (tmp_path / "swapped.csv").write_text(swapped_csv)
    input_glob = str(tmp_path / "*.csv")
    job_dir = str(tmp_path / "job")
    with pytest.raises(StreamingQueryException):
        run_stream(spark, "ingest", input_glob, job_dir, csv=True, interval="1 second")


@pytest.mark.parametrize("name", ["ingest", "standardize", "monitor", "alerts"])
def test_empty_input_dir_produces_empty_table(spark, warehouse, tmp_path, name):
    (tmp_path / "arrivals").mkdir()
    paths = str(tmp_path / "arrivals"), str(tmp_path / "job")
    assert (
        run_stream(spark, name, *paths, warehouse_dir=warehouse).result().collect()
        == []
    )


def test_streaming_merge_into_warehouse_keeps_one_row_per_key(
    spark, tmp_path, namespace
):
    warehouse_dir = str(tmp_path / "warehouse")
    input_dir = tmp_path / "arrivals"
    initial_df = create_df(
        spark, "warehouse_measures", [measure_row("01", 100), measure_row("02", 200)]
    )
    warehouse_table(spark, warehouse_dir, MEASURE_TABLE).replace(initial_df)
    input_dir.mkdir()

    def merge_update(row: dict, **options: bool) -> None:
        pq.write_table(
            create_arrow_table("measure_updates", [row]),
            input_dir / f"{row['update_id']}.parquet",
        )
        run_stream(
            spark,
            "merge",
            str(input_dir),
            warehouse_dir,
            warehouse_dir=warehouse_dir,
            **options,
        )

    merge_update(update(2, "2025-09-01", measure_row("01", 120)))
    merge_update(update(1, "2025-08-01", measure_row("01", 110)))
    with pytest.raises(StreamingQueryException, match=r"footnote \(1\)"):
        merge_update(
            update(3, "2025-10-01", measure_row("02", 1, footnote="1, 2, 3, 4, 5")),
            strict=True,
        )
    with pytest.raises(ValueError, match="another job has written"):
        run_stream(spark, "standardize", str(input_dir), warehouse_dir)

    spark.sql(f"CREATE NAMESPACE {namespace}")
    register_table(spark, warehouse_dir, MEASURE_TABLE, namespace)
    for df in (
        read_warehouse_measures(spark, warehouse_dir),
        spark.table(f"{namespace}.{MEASURE_TABLE.name}"),
    ):
        assert values(df, "facility_id", "score_numeric") == [("01", 120), ("02", 200)]


def test_micro_batch_reads_only_affected_partitions(
    spark, tmp_path, executed_plans, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    hospitals_df = create_df(spark, "warehouse_hospitals", [hospital("01")])
    measures_df = create_df(spark, "warehouse_measures", [measure_row("01", 100)])
    past_updates = [
        update(month, f"2025-{month:02d}-01", measure_row("01", 300))
        for month in range(1, 13)
    ]
    recent_updates = [
        past_updates[-1],
        update(13, "2025-12-02", measure_row("01", 300)),
    ]
    for job, transform in [
        (FeedMonitor(spark, str(tmp_path)), feed.arrivals),
        (
            BottleneckAlerts(spark, str(tmp_path), hospitals_df, measures_df),
            feed.published_ed_times,
        ),
    ]:
        job.apply_batch(transform(create_df(spark, "measure_updates", past_updates)), 0)
        with executed_plans() as plans:
            job.apply_batch(
                transform(create_df(spark, "measure_updates", recent_updates)), 1
            )
        assert set(re.findall(r"/part=(\d+)", "".join(plans))) == {"202512"}
        assert job.result().count() == 13
