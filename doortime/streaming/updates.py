"""Streaming jobs that consume the measure update feed.

Updates can arrive arbitrarily late, so there is no watermark to evict state. The jobs therefore
persist their state in tables instead of Spark's state store. All tables in a micro-batch are
committed atomically, and replaying a micro-batch after a restart is idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from doortime.functions.scores import is_measure
from doortime.jobs.load import warehouse_table
from doortime.jobs.quarantine import InvalidRowPolicy, validate_updates
from doortime.measures import ED_TIME
from doortime.operators.dedup import keep_latest
from doortime.operators.frames import (
    null_safe_join,
    create_empty_df,
    union_by_name,
    anti_join_aggregate,
)
from doortime.plans import feed
from doortime.plans.changes import versioned_value, with_version_columns
from doortime.plans.kpis import ed_time_summary
from doortime.schema import (
    MEASURE_COLUMNS,
    MEASURE_KEY,
    MEASURE_TABLE,
    VERSION_COLUMNS,
    month_partition_expr,
)
from doortime.sources.stored import Release, StoredTable
from doortime.sources.tables import SCHEMAS
from doortime.streaming.base import StreamJob


class MeasureMergeStream(StreamJob):
    """Upserts each micro-batch into the measure table under ``folder``, which may be the warehouse.

    The table is seeded from ``loaded`` if missing. Each micro-batch writes only its own rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        loaded: DataFrame,
        on_fault: InvalidRowPolicy = InvalidRowPolicy.SET_ASIDE,
    ):
        super().__init__(spark, folder)
        self._on_fault = on_fault
        self._measures = warehouse_table(spark, folder, MEASURE_TABLE)
        self._measures.seed(loaded)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"merge": stream.writeStream.foreachBatch(self.apply_batch)}

    def apply_batch(self, updates: DataFrame, batch_id: int) -> None:
        updates = validate_updates(updates, MEASURE_TABLE, self.folder, self._on_fault)
        latest_updates = keep_latest(
            updates.select(*MEASURE_COLUMNS, *VERSION_COLUMNS),
            MEASURE_KEY,
            VERSION_COLUMNS,
        )
        self._measures.upsert(
            latest_updates, MEASURE_KEY, [f"{name} DESC" for name in VERSION_COLUMNS]
        )

    def result(self) -> DataFrame:
        measures = with_version_columns(self._measures.read())
        return measures.select(*MEASURE_COLUMNS, "update_id", "published_at")


class StateComparisonStream(StreamJob):
    """Tracks each hospital's latest ED time and refreshes the per-state summary every micro-batch.

    Superseded scores must be retracted and the median must be exact, so the summary is computed
    from hospital counts per state and ED time. Each micro-batch adjusts those counts incrementally,
    for only the hospitals it updates.
    """

    def __init__(
        self, spark: SparkSession, folder: str, hospitals: DataFrame, loaded: DataFrame
    ):
        super().__init__(spark, folder)
        if not self.table("ed_times").exists():
            readings = _get_latest_readings(with_version_columns(loaded))
            ed_times = hospitals.select("facility_id", "state").join(
                readings, "facility_id", "left"
            )
            with Release(spark, folder) as release:
                self._recount(
                    release,
                    _to_count_deltas(
                        self.table("ed_times", release).replace(ed_times), 1
                    ),
                )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        ed_times = stream.filter(is_measure([ED_TIME]))
        return {"states": ed_times.writeStream.foreachBatch(self.apply_batch)}

    def apply_batch(self, updates: DataFrame, batch_id: int) -> None:
        incoming_df = _get_latest_readings(updates).withColumnRenamed(
            "reading", "arrived"
        )
        existing_df = self.table("ed_times").read()
        newer_df = existing_df.join(incoming_df, "facility_id").filter(
            "reading IS NULL OR arrived > reading"
        )
        with Release(self.spark, self.folder) as release:
            upserted_df = self.table("ed_times", release).upsert(
                newer_df.selectExpr("facility_id", "state", "arrived AS reading"),
                ["facility_id"],
            )
            superseded_df = existing_df.join(upserted_df, "facility_id", "left_semi")
            counts = self.table("ed_time_counts").read()
            self._recount(
                release,
                counts,
                _to_count_deltas(upserted_df, 1),
                _to_count_deltas(superseded_df, -1),
            )

    def result(self) -> DataFrame:
        return self.table("state_comparison").read()

    def _recount(self, release: Release, *count_dfs: DataFrame) -> None:
        totals = (
            union_by_name(count_dfs)
            .groupBy("state", "ed_minutes")
            .agg(F.sum("hospitals").alias("hospitals"))
        )
        counts = self.table("ed_time_counts", release).replace(
            totals.filter("hospitals > 0")
        )
        summary = ed_time_summary(counts, ["state"], F.col("hospitals"))
        self.table("state_comparison", release).replace(summary)


class FeedMonitor(StreamJob):
    """Counts the updates, missing scores and late arrivals per publication day and measure.

    Each update is recorded once in the ``arrivals`` table. A micro-batch is deduplicated against
    that table, reading only its own publication days, and new rows are added to the stored counts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        empty_df = feed.arrivals(_empty_updates(spark))
        self.table("arrivals", partition=month_partition_expr("published_day")).seed(
            empty_df
        )
        self.table("daily_counts").seed(feed.daily_counts(empty_df))

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "monitor": feed.arrivals(stream).writeStream.foreachBatch(self.apply_batch)
        }

    def apply_batch(self, arrivals: DataFrame, batch_id: int) -> None:
        with Release(self.spark, self.folder) as release:
            new_arrivals = _append_new_updates(
                self.table("arrivals", release), arrivals, F.col("published_day")
            )
            batch_counts = feed.daily_counts(new_arrivals)
            counts_table = self.table("daily_counts", release)
            existing_counts = null_safe_join(
                counts_table.read(), batch_counts, feed.DAILY_KEY, "left_semi"
            )
            counts_table.upsert(
                feed.merge_daily_counts(union_by_name([existing_counts, batch_counts])),
                feed.DAILY_KEY,
            )

    def result(self) -> DataFrame:
        return self.table("daily_counts").read()


class BottleneckAlerts(StreamJob):
    """Appends one alert for each update whose ED time is well above the hospital's baseline."""

    def __init__(
        self, spark: SparkSession, folder: str, hospitals: DataFrame, loaded: DataFrame
    ):
        super().__init__(spark, folder)
        self._baselines = self.table("baselines").seed(
            feed.compute_baselines(hospitals, loaded)
        )
        self._alerts = self.table(
            "alerts", partition=month_partition_expr("published_at")
        )
        self._alerts.seed(
            feed.detect_alerts(
                feed.published_ed_times(_empty_updates(spark)), self._baselines
            )
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        ed_times = feed.published_ed_times(stream)
        return {"alerts": ed_times.writeStream.foreachBatch(self.apply_batch)}

    def apply_batch(self, ed_times: DataFrame, batch_id: int) -> None:
        alerts = feed.detect_alerts(ed_times, self._baselines)
        _append_new_updates(self._alerts, alerts, F.col("published_at").cast("date"))

    def result(self) -> DataFrame:
        return self._alerts.read()


def _append_new_updates(
    target: StoredTable, df: DataFrame, day_col: Column
) -> DataFrame:
    """Append and return the rows whose ``update_id`` is not already in ``target``.

    A replayed update keeps its publication day, so only the days present in ``df`` need checking.
    """
    days = [day for (day,) in df.select(day_col).distinct().collect()]
    existing_ids = (
        target.read_partitions_of(df).filter(day_col.isin(days)).select("update_id")
    )
    return target.append(anti_join_aggregate(df.distinct(), existing_ids))


def _get_latest_readings(measures: DataFrame) -> DataFrame:
    ed_times = measures.filter(is_measure([ED_TIME]))
    readings = ed_times.select("facility_id", versioned_value(ED_TIME).alias("reading"))
    return keep_latest(readings, ["facility_id"], ["reading"])


def _to_count_deltas(ed_times: DataFrame, hospitals: int) -> DataFrame:
    return ed_times.select(
        "state",
        F.col("reading.value").alias("ed_minutes"),
        F.lit(hospitals).alias("hospitals"),
    )


def _empty_updates(spark: SparkSession) -> DataFrame:
    return create_empty_df(spark, SCHEMAS["measure_updates"])
