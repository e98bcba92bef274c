"""From arriving source files all the way into the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from doortime.jobs.load import warehouse_table
from doortime.jobs.quarantine import (
    InvalidRowPolicy,
    quarantine_table,
    raise_if_rejected,
)
from doortime.operators.dedup import keep_latest
from doortime.operators.frames import create_empty_df, union_by_name
from doortime.plans import curated, landing, warehouse
from doortime.schema import HOSPITAL_TABLE, MEASURE_TABLE, WAREHOUSE_TABLES, TableSpec
from doortime.session import bounded_tasks, cached, map_concurrently, run_concurrently
from doortime.sources import deliveries
from doortime.sources.stored import Release, StoredTable
from doortime.streaming.base import StreamJob

INVALID_FILES = "delivered_files"
DROPPED_ROWS = "delivered_rows"

_FILE_ID_COLUMN = "file_id"
_TABLE_LABELS = {
    HOSPITAL_TABLE: "warehouse_hospitals",
    MEASURE_TABLE: "warehouse_measures",
}


class DeliveryStream(StreamJob):
    """Ingests, standardizes and validates each delivered file independently.

    Rows are upserted into the two warehouse tables under ``folder``, which are seeded from
    ``hospitals`` and ``measures`` if missing. Each key keeps the row with the highest ``file_id``,
    regardless of arrival order. Invalid files, dropped rows and rejected rows are quarantined under
    ``folder``. All tables in a micro-batch are committed atomically along with the processed file
    IDs, which makes replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        hospitals: DataFrame,
        measures: DataFrame,
        on_fault: InvalidRowPolicy = InvalidRowPolicy.SET_ASIDE,
    ):
        super().__init__(spark, folder)
        self._strict = on_fault is InvalidRowPolicy.STOP
        run_concurrently(
            spark,
            lambda: warehouse_table(spark, folder, HOSPITAL_TABLE).seed(hospitals),
            lambda: warehouse_table(spark, folder, MEASURE_TABLE).seed(measures),
            lambda: self.table("loaded_files").seed(
                create_empty_df(spark, f"{_FILE_ID_COLUMN} bigint")
            ),
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"deliveries": stream.writeStream.foreachBatch(self.apply_batch)}

    def apply_batch(self, files: DataFrame, batch_id: int) -> None:
        with bounded_tasks(files):
            self._ingest(
                files.join(
                    self.table("loaded_files").read(), _FILE_ID_COLUMN, "left_anti"
                )
            )

    def refused(self, table: TableSpec, release: Release | None = None) -> StoredTable:
        """Return the quarantine table of rows rejected from ``table``, with ``refused_column``."""
        return quarantine_table(
            self.spark, self.folder, f"{table.name}_deliveries", release
        )

    def result(self) -> DataFrame:
        """Return the union of both warehouse tables and their rejected rows."""
        dfs = [
            create_empty_df(
                self.spark,
                f"table_name string, {_FILE_ID_COLUMN} bigint, refused_column string",
            )
        ]
        columns = dfs[0].columns
        for table, label in _TABLE_LABELS.items():
            for stored_table in (
                warehouse_table(self.spark, self.folder, table),
                self.refused(table),
            ):
                if stored_table.exists():
                    dfs.append(
                        stored_table.read().withColumn("table_name", F.lit(label))
                    )
            columns += [name for name in table.columns if name not in columns]
        return union_by_name(dfs).select(columns)

    def _ingest(self, files: DataFrame) -> None:
        parsed = deliveries.from_contents(files)
        with cached(
            landing.filter_by_conditions(parsed.rows, extra=[_FILE_ID_COLUMN])
        ) as filtered_df:
            valid_df = landing.select_rows_with_ids(filtered_df)
            hospital_extract = landing.build_hospital_extract(valid_df, _FILE_ID_COLUMN)
            dropped_dfs = [
                landing.select_rows_missing_ids(filtered_df),
                curated.keyless_hospitals(hospital_extract, _FILE_ID_COLUMN),
                curated.find_invalid_key_measures(valid_df, _FILE_ID_COLUMN),
            ]
            quarantine_dfs = {
                INVALID_FILES: deliveries.find_invalid_files(parsed),
                DROPPED_ROWS: union_by_name(dropped_dfs),
            }
            hospitals = _validate_rows(
                curated.standardize_hospitals(hospital_extract, _FILE_ID_COLUMN),
                HOSPITAL_TABLE,
            )
            measures = _validate_rows(
                curated.standardize_measures(valid_df, _FILE_ID_COLUMN), MEASURE_TABLE
            )
            with cached(hospitals), cached(measures):
                self._load(
                    files,
                    dict(zip(WAREHOUSE_TABLES, (hospitals, measures))),
                    quarantine_dfs,
                )

    def _load(
        self,
        files: DataFrame,
        validated_dfs: dict[TableSpec, DataFrame],
        quarantine_dfs: dict[str, DataFrame],
    ) -> None:
        is_rejected = F.isnotnull("refused_column")
        if self._strict:
            for name, df in quarantine_dfs.items():
                raise_if_rejected(df, name)
            for table, df in validated_dfs.items():
                raise_if_rejected(df.filter(is_rejected), table.name, "refused_column")

        with Release(self.spark, self.folder) as release:

            def load_table(table: TableSpec) -> None:
                valid_df = (
                    validated_dfs[table]
                    .filter(~is_rejected)
                    .select(*table.columns, _FILE_ID_COLUMN)
                )
                target = warehouse_table(self.spark, self.folder, table, release)
                target.upsert(
                    keep_latest(valid_df, table.key, [_FILE_ID_COLUMN]),
                    table.key,
                    [f"{_FILE_ID_COLUMN} DESC"],
                )
                _append_or_create(
                    self.refused(table, release),
                    validated_dfs[table].filter(is_rejected),
                )

            def write_quarantine(name: str) -> None:
                _append_or_create(
                    quarantine_table(self.spark, self.folder, name, release),
                    quarantine_dfs[name],
                )

            map_concurrently(self.spark, validated_dfs, load_table)
            map_concurrently(self.spark, quarantine_dfs, write_quarantine)
            self.table("loaded_files", release).append(files.select(_FILE_ID_COLUMN))


def _validate_rows(df: DataFrame, table: TableSpec) -> DataFrame:
    normalized_df = warehouse.replace_null_tokens(df, table)
    return normalized_df.withColumn("refused_column", warehouse.refused_column(table))


def _append_or_create(target: StoredTable, df: DataFrame) -> None:
    (target.append if target.exists() else target.replace)(df)
