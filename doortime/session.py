"""SparkSession setup and helpers for running independent job steps concurrently."""

from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from threading import Lock
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full refresh generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults, applied only when neither the cluster nor the caller has set the key.
_TUNING_SETTINGS = {
    # The tables compress so well that even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Sketch aggregations fall back to sorting above this many groups. Ours have a few hundred.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Let AQE use a hash join, avoiding a sort, when the build side's partitions are this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

#: Target on-disk input size per task. The data is about 20 times larger in memory.
TASK_BYTES = 8 * 2**20

_UNKNOWN_SIZE = 2**63 - 1
_SETTINGS_LOCK = Lock()
_PREVIOUS_SETTINGS: WeakKeyDictionary[SparkSession, list[dict]] = WeakKeyDictionary()


def get_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. The master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _TUNING_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all steps, then returns their results in order or raises the first failed step's error.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Collection[Item], step: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply ``step`` to each item via :func:`run_concurrently` and return the results by item."""
    return dict(
        zip(items, run_concurrently(spark, *[partial(step, item) for item in items]))
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist an expensive DataFrame, such as parsed CSV, and unpersist it on exit.

    Lineage is preserved, so partitions lost with an executor are recomputed.
    """
    rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rows
    finally:
        rows.unpersist()


def stored_bytes(rows: DataFrame) -> int:
    """Estimate a DataFrame's input size from plan statistics, skipping sources of unknown size."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


@contextmanager
def bounded_tasks(
    *inputs: DataFrame, shuffle_bytes: int | None = None
) -> Iterator[None]:
    """Temporarily cap partition sizes so that the task count scales with the input size.

    By default Spark splits scans by compressed size and uses a fixed shuffle partition count, which
    makes sorts spill. Session settings that already give smaller partitions are preserved. The
    context can be nested or entered from multiple threads.

    ``shuffle_bytes`` also caps the advisory size for coalescing small shuffle partitions.
    """
    spark = inputs[0].sparkSession
    num_tasks = sum(map(stored_bytes, inputs)) // TASK_BYTES
    with _SETTINGS_LOCK:
        conf = spark._jsparkSession.sessionState().conf()
        settings = {
            "spark.sql.files.maxPartitionBytes": min(
                conf.filesMaxPartitionBytes(), TASK_BYTES
            ),
            "spark.sql.files.openCostInBytes": min(
                conf.filesOpenCostInBytes(), TASK_BYTES // 32
            ),
            "spark.sql.shuffle.partitions": max(
                conf.defaultNumShufflePartitions(), num_tasks
            ),
        }
        if shuffle_bytes:
            conf_entries = spark._jvm.org.apache.spark.sql.internal.SQLConf
            advisory_entry = conf_entries.ADVISORY_PARTITION_SIZE_IN_BYTES()
            settings[advisory_entry.key()] = min(
                conf.getConf(advisory_entry), shuffle_bytes
            )
        settings_stack = _PREVIOUS_SETTINGS.setdefault(spark, [])
        settings_stack.append({key: spark.conf.get(key, None) for key in settings})
        _configure(spark, settings)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            _configure(spark, settings_stack.pop())


def _configure(spark: SparkSession, settings: Mapping[str, object]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, str(value))
