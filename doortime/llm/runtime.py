"""Spark session configuration and helpers shared by several operators."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doortime.sources.workspace import materialize

#: Maximum number of ids to broadcast (about 50 MB as a hash table).
MAX_BROADCAST_IDS = 1_000_000

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session to run this library's functions in Python workers.

    Unless the user has set a size, Arrow batches are limited to a few megabytes because workers
    hold them outside Spark-managed memory. In local mode the library is also added to the workers'
    ``PYTHONPATH``, in case it is not installed. A cluster gets it from ``--py-files`` or its image.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")
    context = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path
        for path in context.environment.get("PYTHONPATH", "").split(os.pathsep)
        if path
    ]
    if context.master.startswith("local") and root not in paths:
        context.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each action instead of waiting for garbage collection.

    A job that writes every step to shared storage then needs local disk for one step at a time.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Join documents to a list of ``doc_id`` values, and return the documents' columns.

    The ids are counted first. A small list is broadcast to avoid shuffling the document text.
    """
    ids = materialize(ids.select("doc_id"), "ids")
    right = F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    return docs.join(right, docs["doc_id"] == ids["doc_id"], how).select(docs["*"])
