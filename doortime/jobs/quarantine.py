"""Handle rows that fail validation. Non-strict jobs quarantine them; strict jobs raise."""

import logging
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doortime.operators.checks import ValidationError
from doortime.plans.warehouse import refused_column
from doortime.schema import TableSpec
from doortime.sources.files import join
from doortime.sources.stored import Release, StoredTable

log = logging.getLogger(__name__)


class InvalidRowPolicy(Enum):
    """How to handle updates that violate a constraint. Every policy except ``STOP`` records them."""

    STOP = "stop"
    SET_ASIDE = "set aside"
    APPLY = "apply"


def quarantine_table(
    spark: SparkSession, layer_dir: str, table_name: str, release: Release | None = None
) -> StoredTable:
    """Return the quarantine table for rows rejected from one of a layer's tables."""
    return StoredTable(spark, join(layer_dir, "rejected", table_name), release=release)


def write_quarantine(
    rejected_df: DataFrame, layer_dir: str, table_name: str
) -> DataFrame:
    """Overwrite the quarantine table with this run's rejected rows and return the written rows."""
    return quarantine_table(rejected_df.sparkSession, layer_dir, table_name).replace(
        rejected_df
    )


def raise_if_rejected(
    rejected_df: DataFrame, subject: str, reason_col: str = "reason"
) -> None:
    """Raise if any rows were rejected, reporting the row count for each value of ``reason_col``."""
    reason_counts = sorted(rejected_df.groupBy(reason_col).count().collect())
    if reason_counts:
        summary = ", ".join(f"{reason} ({count})" for reason, count in reason_counts)
        raise ValidationError(f"A strict run refuses {subject}: {summary}")


def invalid_updates_table(
    spark: SparkSession, layer_dir: str, table: TableSpec
) -> StoredTable:
    """Return the table of invalid updates from all runs, each with its ``refused_column``."""
    return quarantine_table(spark, layer_dir, f"{table.name}_updates")


def validate_updates(
    updates_df: DataFrame, table: TableSpec, layer_dir: str, policy: InvalidRowPolicy
) -> DataFrame:
    """Validate updates against length and NOT NULL constraints and return the rows to apply."""
    invalid_column = refused_column(table)
    invalid_df = updates_df.withColumn("refused_column", invalid_column).filter(
        F.isnotnull("refused_column")
    )
    if policy is InvalidRowPolicy.STOP:
        raise_if_rejected(invalid_df, f"updates of {table.name}", "refused_column")
    elif not invalid_df.isEmpty():
        quarantine = invalid_updates_table(updates_df.sparkSession, layer_dir, table)
        quarantine.seed(invalid_df.limit(0))
        invalid_count = quarantine.upsert(invalid_df.distinct(), ["update_id"]).count()
        log.warning(
            "%d update(s) break a rule of %s: %s",
            invalid_count,
            table.name,
            policy.value,
        )
    return (
        updates_df
        if policy is InvalidRowPolicy.APPLY
        else updates_df.filter(invalid_column.isNull())
    )
