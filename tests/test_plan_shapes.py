"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.operators.ranking import with_ranks
from doortime.plans.changes import build_new_period_facts
from doortime.plans.star import date_dimension, build_measure_fact
from doortime.queries import dashboard, history, ingestion, modelling, steps, updating
from doortime.queries.inputs import read_warehouse_measures
from doortime.sources.tables import read_table


@pytest.fixture
def plan(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(autouse=True)
def as_for_large_tables(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


def test_condition_filter_and_projection_are_pushed_down(spark, sample_dir, plan):
    plan_text = plan(steps.project_measure_extract(spark, sample_dir))
    assert "EqualTo(condition_name,Emergency Department)" in plan_text
    assert "facility_name" not in plan_text and "Exchange" not in plan_text


def test_kpi_pushes_down_measure_filter_and_prunes_columns(spark, sample_dir, plan):
    plan_text = plan(dashboard.kpi_transfer_delay(spark, sample_dir))
    assert "EqualTo(measure_id,OP_18d)" in plan_text
    assert (
        "score_raw" not in plan_text
        and "ReadSchema: struct<facility_id:string>" in plan_text
    )


def test_measure_fact_requires_no_shuffle(spark, sample_dir, plan):
    assert "Exchange" not in plan(
        build_measure_fact(read_warehouse_measures(spark, sample_dir))
    )


def test_deduplication_applies_partial_group_limit_before_single_shuffle(
    spark, sample_dir, plan
):
    _, before_shuffle = plan(steps.dedup_measure_grain(spark, sample_dir)).split(
        "Exchange"
    )
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)


def test_new_period_deduplication_partitions_by_facility(spark, sample_dir, plan):
    updates_df = read_table(spark, sample_dir, "measure_updates")
    plan_text = plan(
        build_new_period_facts(
            updates_df, date_dimension(read_warehouse_measures(spark, sample_dir))
        )
    )
    assert "Exchange hashpartitioning(facility_id" in plan_text


@pytest.mark.parametrize(
    "query",
    [
        modelling.check_relationships,
        modelling.orphan_facilities,
        updating.kpi_as_of_month_end,
    ],
)
def test_measure_rows_are_aggregated_before_shuffle(spark, sample_dir, plan, query):
    lines = plan(query(spark, sample_dir)).splitlines()
    scan_indices = [
        i for i, line in enumerate(lines) if re.search(r"measure\w*\.parquet", line)
    ]
    assert scan_indices
    for scan_index in scan_indices:
        operators_above = re.findall("Exchange|Aggregate", "".join(lines[:scan_index]))
        assert operators_above[-1] == "Aggregate"


def test_pivot_uses_sort_aggregate_only_for_volume_labels(spark, sample_dir, plan):
    sort_aggregates = re.findall(
        "SortAggregate.*", plan(steps.pivot_measures(spark, sample_dir))
    )
    assert sort_aggregates and not any("minutes" in node for node in sort_aggregates)


@pytest.mark.parametrize(
    "query",
    [
        dashboard.kpi_facility_ed_time,
        dashboard.kpi_national_ed_time,
        dashboard.kpi_volume_mix,
        dashboard.top_bottlenecks_by_state,
        dashboard.bottleneck_concentration,
        dashboard.diversion_alternatives,
        dashboard.reporting_completeness,
        history.rank_history,
        history.persistent_bottlenecks,
        ingestion.read_source_csv,
        updating.kpi_as_of_month_end,
        updating.restated_scores,
    ],
)
def test_plan_has_no_cross_join_broadcast_python_udf_or_global_window(
    spark, sample_dir, plan, query
):
    plan_text = plan(query(spark, sample_dir))
    assert not re.search("CartesianProduct|Broadcast|Python", plan_text)
    for child_node in re.findall(
        r"Window .*\n.*Sort .*\n.*Exchange SinglePartition.*\n(.*)", plan_text
    ):
        assert "HashAggregate(keys=[_segment" in child_node


def test_ranking_distributes_skewed_value_across_tasks(spark, configure, plan):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    minutes = F.when(F.col("id") % 3 == 0, 100).otherwise(F.col("id") % 997)
    hospitals_df = spark.range(90_000, numPartitions=8).withColumn("minutes", minutes)
    ranked_df = with_ranks(hospitals_df, "minutes", {"national": []})
    result = ranked_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert result[result.minutes == 100].task.nunique() >= 4


def test_relationship_check_scans_each_table_once(spark, sample_dir, plan):
    plan_text = plan(modelling.check_relationships(spark, sample_dir))
    assert (
        plan_text.count("FileScan") == 3
        and plan_text.count("Exchange") == 2
        and "Join" not in plan_text
    )


def test_restated_scores_filters_to_updated_keys_before_windows(
    spark, sample_dir, plan
):
    plan_above_scan = plan(updating.restated_scores(spark, sample_dir)).split(
        "warehouse_meas"
    )[0]
    assert re.findall("Window|LeftSemi", plan_above_scan)[-1] == "LeftSemi"
