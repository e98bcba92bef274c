"""Modelling: rebuild the star schema and the mart from the warehouse tables, and test them."""

import hashlib
import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from doortime.jobs.health import (
    BLOCKING_TESTS,
    TableHealth,
    enforce_blocking_tests,
    to_check_results,
)
from doortime.jobs.load import warehouse_table
from doortime.jobs.quarantine import write_quarantine
from doortime.operators.checks import (
    ValidationError,
    make_key_validator,
    summarize_orphans,
)
from doortime.operators.frames import create_report_df, split_by_keys
from doortime.plans import mart, star
from doortime.schema import (
    PERIOD_PARTITION_EXPR,
    HOSPITAL_KEY,
    MEASURE_KEY,
    PERIOD_COLUMNS,
    WAREHOUSE_TABLES,
)
from doortime.session import bounded_tasks, map_concurrently, run_concurrently
from doortime.sources import catalog
from doortime.sources.files import Location, join
from doortime.sources.stored import Release, StoredTable

log = logging.getLogger(__name__)

DIM_HOSPITAL = "dim_hospital"
DIM_MEASURE = "dim_measure"
DIM_DATE = "dim_date"
FACT = "fact_ed_measures"
MART = "hospital_mart"
MART_INPUTS = "mart_inputs"
MEASURE_USAGE = "measure_usage"
TEST_REPORT = "test_report"

# Key columns used by the data quality tests for each star schema table.
TABLE_KEYS = {
    DIM_HOSPITAL: HOSPITAL_KEY,
    DIM_MEASURE: ("measure_id",),
    DIM_DATE: PERIOD_COLUMNS,
    FACT: MEASURE_KEY,
    MART: HOSPITAL_KEY,
}


class StarSchema:
    """Star schema tables under one directory. The ``build`` methods overwrite their target tables.

    ``partition_fact`` partitions the fact table by period start month.
    """

    def __init__(
        self,
        spark: SparkSession,
        star_dir: str,
        *,
        partition_fact: bool = False,
        release: Release | None = None,
    ):
        self.spark = spark
        self._star_dir = star_dir
        self._partition_fact = partition_fact
        self._release = release

    def table(self, name: str) -> StoredTable:
        partition_expr = (
            PERIOD_PARTITION_EXPR if name == FACT and self._partition_fact else None
        )
        return StoredTable(
            self.spark, join(self._star_dir, name), partition_expr, self._release
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    @contextmanager
    def candidate(self) -> Iterator["StarSchema"]:
        """Yield a handle to the same tables whose writes are published atomically on exit."""
        with Release(self.spark, self._star_dir) as release:
            yield StarSchema(
                self.spark,
                self._star_dir,
                partition_fact=self._partition_fact,
                release=self._release or release,
            )

    def refresh_from(
        self, warehouse_dir: str, *, blocking: Collection[str] = ()
    ) -> list[TableHealth]:
        """Run :meth:`refresh` on the two tables in ``warehouse_dir`` and write the sync marker."""
        tables = self._warehouse_tables(warehouse_dir)
        results = self.refresh(*[table.read() for table in tables], blocking=blocking)
        self.agreement(warehouse_dir).create_marker()
        return results

    def refresh(
        self,
        hospitals: DataFrame,
        measures: DataFrame,
        *,
        blocking: Collection[str] = (),
    ) -> list[TableHealth]:
        """Rebuild all five tables from the warehouse tables, test them, and publish them together.

        A failure of one of the ``blocking`` tests raises, and the earlier tables stay. Other
        failures are only reported.
        """
        with bounded_tasks(hospitals, measures), self.candidate() as candidate:
            return enforce_blocking_tests(
                candidate._build_and_test(hospitals, measures), blocking
            )

    def publish_if_sound(
        self, hospitals: DataFrame, measures: DataFrame, *, strict: bool = True
    ) -> DataFrame:
        """Like :meth:`refresh` with every test blocking, but return the stored ``test_report``.

        The report is written even if ``health.DataQualityError`` is raised. In non-strict mode,
        measure rows for unknown facilities are quarantined first.
        """
        if not strict:
            measures, orphans_df = split_by_keys(
                measures, hospitals.select(*HOSPITAL_KEY)
            )
            write_quarantine(orphans_df, self._star_dir, FACT)
        with self.candidate() as candidate:
            results = candidate._build_and_test(hospitals, measures)
            report_df = self.table(TEST_REPORT).replace(
                create_report_df(self.spark, to_check_results(results))
            )
            enforce_blocking_tests(results, BLOCKING_TESTS)
        return report_df

    def test(self, table_names: Sequence[str] = tuple(TABLE_KEYS)) -> list[TableHealth]:
        """Check stored tables for emptiness, null or duplicate keys and orphans; log the results."""
        return list(
            map_concurrently(self.spark, table_names, self._test_table).values()
        )

    def agreement(self, warehouse_dir: str) -> Location:
        """Return the marker location that records the star schema as in sync with the warehouse."""
        star_tables = map(self.table, [*TABLE_KEYS, MART_INPUTS, MEASURE_USAGE])
        versions = [
            table.version()
            for table in (*self._warehouse_tables(warehouse_dir), *star_tables)
        ]
        version_hash = hashlib.sha256(repr(versions).encode()).hexdigest()
        return Location(self.spark, join(self._star_dir, "_agreements", version_hash))

    def declare(self, namespace: str) -> None:
        """Register a view of each stored table's current version for SQL and dashboard users."""
        catalog.create_namespace(self.spark, namespace, self._star_dir)
        for name in Location(self.spark, self._star_dir).child_names():
            if self.table(name).exists():
                catalog.replace_view(
                    self.spark, namespace, name, self.table(name).as_sql()
                )

    def build_hospital_dimension(self, hospitals: DataFrame) -> DataFrame:
        return self._publish(DIM_HOSPITAL, star.hospital_dimension(hospitals))

    def build_measure_dimension(self, measures: DataFrame) -> DataFrame:
        return self.table(DIM_MEASURE).replace(star.measure_dimension(measures))

    def build_date_dimension(self, measures: DataFrame) -> DataFrame:
        """Rebuild the date dimension and write keys with multiple periods to ``shared_date_keys``."""
        dim_date_df = self.table(DIM_DATE).replace(star.date_dimension(measures))
        shared_count = (
            self.table("shared_date_keys")
            .replace(star.find_shared_date_keys(dim_date_df))
            .count()
        )
        if shared_count:
            log.warning(
                "%d date key(s) stand for several periods; see shared_date_keys",
                shared_count,
            )
        return dim_date_df

    def build_from_usage(self, usage_df: DataFrame) -> None:
        """Rebuild the measure and date dimensions from stored :func:`star.count_measure_usage` rows."""
        run_concurrently(
            self.spark,
            lambda: self.build_measure_dimension(usage_df),
            lambda: self.table(DIM_DATE).replace(star.date_dimension(usage_df)),
        )

    def build_fact(self, measures: DataFrame, dim_date_df: DataFrame) -> DataFrame:
        """Rebuild the fact table, publishing it only if every period is in the date dimension."""

        def validate_periods(fact_df: DataFrame) -> None:
            orphan_count = (
                summarize_orphans(fact_df, dim_date_df, PERIOD_COLUMNS)
                .first()
                .violations
            )
            if orphan_count:
                raise ValidationError(
                    f"{orphan_count} fact row(s) have a period that {DIM_DATE} lacks"
                )

        return self.table(FACT).replace(
            star.build_measure_fact(measures), validate_periods
        )

    def build_mart(self, dim_hospital_df: DataFrame, fact_df: DataFrame) -> DataFrame:
        return self.build_mart_from_inputs(
            mart.build_mart_inputs(dim_hospital_df, fact_df)
        )

    def build_mart_from_inputs(self, inputs_df: DataFrame) -> DataFrame:
        """Overwrite the stored mart inputs, then rebuild the mart from them."""
        return self._publish(MART, self._ranked(inputs_df))

    def _build_and_test(
        self, hospitals: DataFrame, measures: DataFrame
    ) -> list[TableHealth]:
        dim_hospital_df, fact_df, usage_df = run_concurrently(
            self.spark,
            lambda: self.table(DIM_HOSPITAL).replace(
                star.hospital_dimension(hospitals)
            ),
            lambda: self.table(FACT).replace(star.build_measure_fact(measures)),
            lambda: self.table(MEASURE_USAGE).replace(
                star.count_measure_usage(measures)
            ),
        )

        def build_dimensions_and_test() -> list[TableHealth]:
            self.build_from_usage(usage_df)
            return self.test([name for name in TABLE_KEYS if name != MART])

        def build_mart_and_test() -> list[TableHealth]:
            self.table(MART).replace(
                self._ranked(mart.build_mart_inputs(dim_hospital_df, fact_df))
            )
            return self.test([MART])

        # Ranking uses few cores, so build and test the remaining tables concurrently.
        star_results, mart_results = run_concurrently(
            self.spark, build_dimensions_and_test, build_mart_and_test
        )
        return [*star_results, *mart_results]

    def _publish(self, name: str, df: DataFrame) -> DataFrame:
        return self.table(name).replace(
            df, make_key_validator(name, TABLE_KEYS[name], allow_empty=True)
        )

    def _ranked(self, inputs_df: DataFrame) -> DataFrame:
        """Store the inputs, then rank them. Ranking reads them twice and later updates reuse them."""
        return mart.build_ranked_mart(self.table(MART_INPUTS).replace(inputs_df))

    def _test_table(self, name: str) -> TableHealth:
        dim_names = (DIM_HOSPITAL, DIM_MEASURE, DIM_DATE) if name == FACT else ()
        return TableHealth.of(
            name, self.read(name), TABLE_KEYS[name], *map(self.read, dim_names)
        )

    def _warehouse_tables(self, warehouse_dir: str) -> list[StoredTable]:
        return [
            warehouse_table(self.spark, warehouse_dir, table, self._release)
            for table in WAREHOUSE_TABLES
        ]
