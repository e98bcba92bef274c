"""Tests for atomic table writes and for scratch directories on shared storage."""

import shutil

import pytest
from pyspark.sql import functions as F

from doortime.operators.checks import ValidationError, make_key_validator
from doortime.sources.files import Location
from doortime.sources.stored import Release, StoredTable
from doortime.sources.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_dir,
    replace_materialized,
)
from tests.tables import create_df, values


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    stored_table = StoredTable(spark, str(tmp_path / "with space" / "numbers"))
    stored_table.replace(spark.range(2))
    return stored_table


def test_reading_unpublished_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_replace_accepts_query_on_same_table(table):
    original_df = table.read()
    table.replace(original_df.withColumn("id", F.col("id") + 10))
    assert values(table.read()) == [(10,), (11,)]
    assert values(original_df) == [(0,), (1,)]


def test_appended_rows_persist_until_next_replace(spark, table):
    table.append(spark.range(5, 6))
    assert values(table.read()) == [(0,), (1,), (5,)]
    table.replace(spark.range(0))
    assert values(table.read()) == []


def test_failed_writes_preserve_existing_rows(spark, table, stop_before_publishing):
    with pytest.raises(ValidationError):
        table.replace(
            spark.range(2).withColumn("id", F.lit(7)),
            make_key_validator("numbers", ["id"]),
        )
    with stop_before_publishing("numbers"):
        table.append(spark.range(5))
    assert values(table.read()) == [(0,), (1,)]
    table.append(spark.range(9, 10))
    assert values(table.read()) == [(0,), (1,), (9,)]


def test_materialize_writes_under_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in path for path in files)


def test_scratch_dir_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(
        "doortime.sources.workspace.CHECKPOINT_SETTING", "spark.unset.folder"
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor can reach"):
        scratch_dir(spark, "numbers")


def test_replace_materialized_deletes_previous_scratch_dir(spark):
    original_df = materialize(spark.range(3), "numbers")
    (original_dir,) = {path.rpartition("/")[0] for path in original_df.inputFiles()}
    assert values(
        replace_materialized(original_df, original_df.filter("id > 1"), "numbers")
    ) == [(2,)]
    assert not Location(spark, original_dir).exists()


def test_upsert_yields_one_row_per_key_in_dataframe_and_sql_reads(spark, table):
    for rows in ([(1, 5), (2, 1)], [(1, 4), (2, 2), (None, 1)], [(None, 2)]):
        table.upsert(
            create_df(spark, "id bigint, version bigint", rows),
            ["id"],
            ["version DESC"],
        )
    expected = [(None, 2), (0, None), (1, 5), (2, 2)]
    assert values(table.read()) == values(spark.sql(table.as_sql())) == expected

    table.upsert(create_df(spark, "id bigint, version bigint", [(2, 0)]), ["id"])
    assert (
        values(table.read())
        == values(spark.sql(table.as_sql()))
        == [*expected[:3], (2, 0)]
    )


def test_key_counts_match_visible_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "shelf")
    schema = "shelf bigint, id bigint"
    key_columns = ["shelf", "id"]
    table.replace(create_df(spark, schema, [(0, 1), (0, 2), (0, None), (1, None)] * 2))
    for updates in ([], [(0, 2), (0, None), (1, 3)], [(0, 2)]):
        assert values(table.key_counts(["id"])) == values(
            table.read().groupBy("id").count()
        )
        upserted = table.upsert(create_df(spark, schema, updates), key_columns)
        assert values(table.key_counts(key_columns)) == values(
            table.read().groupBy(key_columns).count()
        )
    assert values(table.key_counts(key_columns, upserted)) == [
        (0, None, 1),
        (0, 1, 2),
        (0, 2, 1),
    ]


def test_compaction_rewrites_only_modified_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("doortime.sources.stored.COMPACT_AFTER", 2)
    table = StoredTable(spark, str(tmp_path), "id % 2")
    even_files, odd_files = (
        {
            path
            for path in table.seed(spark.range(4)).inputFiles()
            if f"part={partition}" in path
        }
        for partition in (0, 1)
    )
    for row_id in (1, 5, 7):
        table.upsert(spark.range(row_id, row_id + 1), ["id"])
    assert values(table.read()) == [(0,), (1,), (2,), (3,), (5,), (7,)]
    assert (even_files | odd_files) & set(table.read().inputFiles()) == even_files


def test_release_publishes_tables_atomically_and_is_relocatable(spark, tmp_path):
    def get_table(root, name: str, release: Release | None = None) -> StoredTable:
        return StoredTable(spark, str(tmp_path / root / name), release=release)

    with Release(spark, str(tmp_path / "here")) as release:
        for name in "ab":
            get_table("here", name, release).replace(spark.range(1))
            assert (
                get_table("here", name, release).exists()
                and not get_table("here", "a").exists()
            )
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    assert all(
        get_table(root, name).exists() for root in ("here", "there") for name in "ab"
    )
