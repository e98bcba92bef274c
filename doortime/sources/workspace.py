"""Scratch space for intermediate results, on shared storage that survives executor loss."""

import tempfile
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from doortime.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder below ``spark.checkpoint.dir`` that lasts until the application ends."""
    return _create_temp_folder(spark, label).uri


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to scratch space as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics for deciding whether to broadcast the result in later joins.
    """
    spark = df.sparkSession
    folder = _create_temp_folder(spark, label)
    df.write.mode("append").partitionBy(*partition_by).parquet(folder.uri)
    materialized = spark.read.schema(df.schema).parquet(folder.uri)
    _SCRATCH_FOLDERS[materialized] = folder
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files of :func:`materialize` results. They must not be read again."""
    for df in dfs:
        _SCRATCH_FOLDERS.pop(df).remove()


def replace_materialized(previous: DataFrame, df: DataFrame, label: str) -> DataFrame:
    """Materialize an iteration's result, then release the previous result it was computed from."""
    materialized = materialize(df, label)
    release(previous)
    return materialized


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    return TemporaryFolder(spark, _get_checkpoint_root(spark), f"doortime-{label}")


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="doortime-"))
    return sc.getCheckpointDir()
