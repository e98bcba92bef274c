"""Scalability tests that check task, shuffle and file sizes stay small as tables grow."""

import re
from collections.abc import Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime import session
from doortime.jobs.model import FACT
from doortime.measures import MODELLED_CONDITIONS
from doortime.operators import frames
from doortime.plans import changes, conditions, landing
from doortime.queries import modelling, updating
from doortime.schema import MEASURE_TABLE
from doortime.sources import deliveries, records, stored
from doortime.sources.csv_files import write_csv
from doortime.sources.tables import read_table
from tests.tables import create_df, source_row, values, write_data_dir


def count_scans(plans: list[str], path: str) -> int:
    """Count the Parquet scans of ``path`` in the final executed plans."""
    count = 0
    for plan in plans:
        tree, *nodes = plan.split("\n\n")
        scan_ids = re.findall(
            r"Scan parquet +(\(\d+\))", tree.partition("== Initial Plan ==")[0]
        )
        count += sum(
            node.lstrip().startswith(tuple(scan_ids)) and path in node for node in nodes
        )
    return count


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def iter_shuffle_counts(node) -> Iterator[int]:
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(i))

    df.collect()
    return sum(
        iter_shuffle_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )


@pytest.fixture
def nothing_fits_a_broadcast(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(stored, "SIFT_ABOVE_BYTES", 0)


def test_version_diff_avoids_shuffling_unchanged_rows(
    spark, tmp_path, nothing_fits_a_broadcast
):
    table = stored.StoredTable(spark, str(tmp_path))
    before_df = table.replace(
        spark.range(10_000).selectExpr("nullif(id, 0) AS id", "1 AS score")
    )
    folders = table.folders()
    updates_df = spark.createDataFrame(
        [(None, 2), (7, 1), (8, None), (-1, 5)], before_df.schema
    )
    table.upsert(updates_df, ["id"])
    upserted_df = table.upserted_since(folders)
    metrics_df = changes.table_changes(
        before_df, table.read(), ["id"], "score", upserted_df
    )
    assert 0 < count_shuffled_rows(metrics_df) < 200
    assert tuple(metrics_df.first()) == (10_000, 10_001, 1, 0, 2, 10_005)
    assert (
        changes.table_changes(before_df, table.read(), ["id"], "score").first()
        == metrics_df.first()
    )

    table.append(updates_df.filter("id < 0").withColumn("id", F.col("id") * 2))
    assert table.upserted_since(folders) is None


@pytest.mark.parametrize("precedence", [(), ["score DESC"]])
def test_incremental_diff_matches_full_diff_after_each_upsert(
    spark, tmp_path, monkeypatch, precedence
):
    monkeypatch.setattr(frames, "SIEVE_WORDS", 1)
    table = stored.StoredTable(spark, str(tmp_path))
    before_df = table.replace(
        spark.range(2000).selectExpr("nullif(id, 0) AS id", "1 AS score")
    )
    folders = table.folders()
    for updates in (
        [],
        [(7, 3), (8, None), (-1, 5)],
        [(7, 1), (9, 0), (-1, 4), (None, 1)],
    ):
        table.upsert(
            spark.createDataFrame(updates, before_df.schema), ["id"], precedence
        )
        compute_diff = partial(
            changes.table_changes, before_df, table.read(), ["id"], "score"
        )
        assert (
            compute_diff(table.upserted_since(folders)).first()
            == compute_diff().first()
        )


@pytest.mark.parametrize(
    ("loaded", "news", "expected"),
    [
        ([], [], (0, 0, 0, 0, 0, None)),
        ([(1, None)], [(None, None)], (1, 2, 1, 0, 0, None)),
        ([(1, 2), (1, 3), (2, 4)], [(2, None)], (3, 3, 0, 0, 1, 5)),
    ],
)
def test_version_diff_handles_empty_tables_and_null_or_duplicate_keys(
    spark, tmp_path, loaded, news, expected
):
    table = stored.StoredTable(spark, str(tmp_path))
    before_df = table.replace(create_df(spark, "id bigint, score bigint", loaded))
    upserted_df = table.upsert(
        create_df(spark, "id bigint, score bigint", news), ["id"]
    )
    metrics_df = changes.table_changes(
        before_df, table.read(), ["id"], "score", upserted_df
    )
    assert values(metrics_df) == [expected]


def test_incremental_refresh_scans_large_tables_once_per_step(
    spark, sample_dir, nothing_fits_a_broadcast, executed_plans, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    with executed_plans() as plans:
        updating.incremental_refresh_all_layers(spark, sample_dir).collect()
    # Two scans to build the star schema, then one each for the merge, its audit and the report.
    assert count_scans(plans, f"{MEASURE_TABLE.name}/00000001") == 5
    # Three scans to build and test the star schema, then one each for the retest and the report.
    assert count_scans(plans, f"{FACT}/00000001") == 5


def test_undersized_key_prefilter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(frames, "SIEVE_WORDS", 4)
    keys_df = spark.range(100).selectExpr("CAST(id AS int) AS id")
    candidate_ids, excluded_ids = (
        values(df, "id") for df in frames.prefilter_by_keys(spark.range(1000), keys_df)
    )
    all_ids = [(i,) for i in range(1000)]
    assert set(all_ids[:100]) <= set(candidate_ids) and excluded_ids
    assert sorted(candidate_ids + excluded_ids) == all_ids


def test_overlapping_jobs_restore_session_config(spark):
    original_conf = dict(spark.conf.getAll)
    first, second = (
        session.bounded_tasks(spark.range(count)) for count in (10**8, 10**9)
    )
    first.__enter__()
    with second:
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) > 900
        first.__exit__(None, None, None)
    assert dict(spark.conf.getAll) == original_conf


def test_filtered_delivery_records_are_parsed_once(spark, sample_dir):
    delivery = deliveries.from_contents(read_table(spark, sample_dir, "source_files"))
    filtered_df = landing.filter_by_conditions(delivery.rows)
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("from_csv(")
        == 1
    )


def test_compressed_file_is_processed_in_blocks(spark, tmp_path, monkeypatch):
    df = spark.range(50, numPartitions=1).withColumn("note", F.lit('a\n"b"\n\nc'))
    write_csv(df, str(tmp_path / "notes"), compression="gzip")
    assert len(list(tmp_path.glob("notes/*.csv.gz"))) == 1
    original_block_starts = records._block_starts
    block_counts = []

    def spy_block_starts(lines_df):
        block_counts.append(original_block_starts(lines_df).count())
        return original_block_starts(lines_df)

    monkeypatch.setattr(records, "_LINES_PER_BLOCK", 3)
    monkeypatch.setattr(records, "_block_starts", spy_block_starts)
    actual = (
        records.read_records(spark, str(tmp_path / "notes"))
        .orderBy("record_no")
        .collect()
    )
    expected = ["id,note", *(f'{i},"a\n""b""\n\nc"' for i in range(50))]
    assert [(row.record_no, row.record_text) for row in actual] == list(
        enumerate(expected, 1)
    )
    assert block_counts == [67]


def test_hospital_attributes_are_deduplicated_before_sorting(spark, sample_dir, capsys):
    source_df = read_table(spark, sample_dir, "care_extract")
    conditions.build_condition_hospital_dimension(
        source_df, MODELLED_CONDITIONS
    ).explain()
    assert (
        re.findall("Sort|Exchange|HashAggregate", capsys.readouterr().out)[-1]
        == "HashAggregate"
    )


@pytest.fixture
def scan_tasks(spark, sample_dir, monkeypatch) -> list[int]:
    """Record the source's partition count at each table write, with tasks sized to 1/40 of it."""
    source_bytes = session.stored_bytes(read_table(spark, sample_dir, "care_extract"))
    original_replace = stored.StoredTable.replace
    partition_counts = []

    def spy_replace(*args):
        partition_counts.append(
            read_table(spark, sample_dir, "care_extract").rdd.getNumPartitions()
        )
        return original_replace(*args)

    monkeypatch.setattr(session, "TASK_BYTES", source_bytes // 40)
    monkeypatch.setattr(stored.StoredTable, "replace", spy_replace)
    return partition_counts


def test_multi_condition_fact_is_sorted_in_bounded_tasks(spark, sample_dir, scan_tasks):
    modelling.multi_condition_fact(spark, sample_dir)
    assert min(scan_tasks) >= 40


def test_merge_shuffles_only_candidate_rows(
    spark, sample_dir, nothing_fits_a_broadcast
):
    target_df = read_table(spark, sample_dir, "warehouse_measures")
    updates_df = read_table(spark, sample_dir, "measure_updates").filter(
        "update_id % 50 = 0"
    )
    newer_df = changes.select_newer_versions(target_df, updates_df, MEASURE_TABLE)
    assert 0 < count_shuffled_rows(newer_df) < target_df.count() / 10
    matched_count = target_df.join(
        updates_df, list(MEASURE_TABLE.key), "left_semi"
    ).count()
    assert newer_df.filter("change_kind != 'inserted'").count() == matched_count > 0


def test_multi_condition_mart_is_sorted_in_bounded_tasks(spark, sample_dir, scan_tasks):
    modelling.multi_condition_mart(spark, sample_dir)
    assert min(scan_tasks) >= 40


def test_multi_condition_mart_shuffles_only_candidate_rows(
    spark, tmp_path, monkeypatch
):
    ed_measures = [
        ("Emergency Department", measure_id)
        for measure_id in ("OP_18b", "OP_18c", "OP_22", "EDV")
    ]
    history = [
        source_row(
            "01",
            condition_name=condition,
            measure_id=measure_id,
            end_date=f"12/31/{year}",
        )
        for condition, measure_id in [*ed_measures, ("Sepsis Care", "SEP_1")]
        for year in range(2024, 2044)
    ]
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    original_value = spark.conf.get(conf_key)

    def capture_shuffle_stats(_table, mart_df: DataFrame) -> tuple[int, str]:
        return count_shuffled_rows(mart_df), spark.conf.get(conf_key)

    monkeypatch.setattr(stored.StoredTable, "replace", capture_shuffle_stats)
    data_dir = write_data_dir(tmp_path, care_extract=history)
    shuffled_count, task_bytes = modelling.multi_condition_mart(spark, data_dir)
    # One row each for the ED time, the other ED measures and the sepsis score, then one for the facility.
    assert shuffled_count == 4
    assert (
        int(task_bytes) == session.TASK_BYTES
        and spark.conf.get(conf_key) == original_value
    )
