"""The star schema: staging views, three dimensions, the fact table, and their integrity checks."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doortime.functions.dates import date_key
from doortime.functions.scores import measure_category
from doortime.operators.dedup import deduplicate
from doortime.operators.frames import null_safe_join, union_by_name
from doortime.schema import HOSPITAL_COLUMNS, MEASURE_COLUMNS, PERIOD_COLUMNS

# Maps warehouse hospital columns to their shorter star schema names.
HOSPITAL_RENAMES = {
    "facility_name": "name",
    "zip_code": "zip",
    "telephone_number": "phone",
}
DIMENSION_COLUMNS = tuple(HOSPITAL_RENAMES.get(name, name) for name in HOSPITAL_COLUMNS)

USAGE_KEY = ("measure_id", "measure_name", *PERIOD_COLUMNS)


def stage_hospitals(hospitals: DataFrame) -> DataFrame:
    """Rename the warehouse hospital columns for the star schema, leaving values unchanged."""
    return hospitals.withColumnsRenamed(HOSPITAL_RENAMES)


def stage_measures(measures: DataFrame) -> DataFrame:
    """Select the warehouse measure columns that downstream models may rely on."""
    return measures.select(*MEASURE_COLUMNS)


def hospital_dimension(hospitals: DataFrame) -> DataFrame:
    """Return one row per facility with its name, location and phone."""
    return stage_hospitals(hospitals).select(*DIMENSION_COLUMNS)


def count_measure_usage(measures: DataFrame) -> DataFrame:
    """Count rows by measure id, name and period. The result feeds the measure and date dimensions."""
    return measures.groupBy(*USAGE_KEY).count()


def measure_dimension(
    measures: DataFrame, key: Sequence[str] = ("measure_id",)
) -> DataFrame:
    """Return one row per measure id. Names change over time, so the one that sorts first is kept."""
    measure_names = measures.select(*key, "measure_name").distinct()
    category = measure_category(F.col("measure_id"))
    return deduplicate(measure_names, key).withColumn("measure_category", category)


def date_dimension(measures: DataFrame) -> DataFrame:
    """Return one row per reporting period. Periods with the same start date share a ``date_key``."""
    return (
        measures.select(*PERIOD_COLUMNS)
        .distinct()
        .select(date_key().alias("date_key"), *PERIOD_COLUMNS)
    )


def find_shared_date_keys(dates: DataFrame) -> DataFrame:
    """Return date keys shared by several periods. Joining on such a key alone would fan out rows."""
    return (
        dates.groupBy("date_key")
        .agg(F.count("*").alias("periods"))
        .filter("periods > 1")
    )


def build_measure_fact(measures: DataFrame) -> DataFrame:
    """Build the fact table, with one row per facility, measure and period.

    ``date_key`` is derived from the row's start date instead of being looked up, so the largest
    table is built without a join or a shuffle.
    """
    return (
        stage_measures(measures).drop("measure_name").withColumn("date_key", date_key())
    )


def profile_keys(
    df: DataFrame, key: Sequence[str], *, counted: bool = False
) -> DataFrame:
    """Return one row with ``row_count`` and the ``key_not_null`` and ``key_unique`` violation counts.

    Set ``counted`` if ``df`` is already aggregated to one row per key with a ``count`` column.
    """
    key_counts = df if counted else df.groupBy(*key).count()
    return key_counts.agg(*_sum_metrics(_key_metrics(key)))


def profile_periods(dates: DataFrame) -> DataFrame:
    """Return the :func:`profile_keys` metrics for a date dimension, plus a ``date_key_shared`` count."""
    metrics = _key_metrics(PERIOD_COLUMNS)
    period_counts = dates.groupBy("date_key", *PERIOD_COLUMNS).count()
    key_stats = period_counts.groupBy("date_key").agg(
        *_sum_metrics(metrics), F.count("*").alias("periods")
    )
    shared_key_count = F.count_if(F.col("periods") > 1).alias("date_key_shared")
    return key_stats.agg(
        *_sum_metrics({name: F.col(name) for name in metrics}), shared_key_count
    )


def profile_fact(
    fact: DataFrame,
    key: Sequence[str],
    hospitals: DataFrame,
    measures: DataFrame,
    dates: DataFrame,
    *,
    counted: bool = False,
) -> DataFrame:
    """Compute a fact table's :func:`profile_keys` metrics and orphan counts per dimension in one scan.

    ``orphan_rows`` counts rows unmatched in at least one dimension. Rows are aggregated by facility
    before the join to the hospitals.
    """

    def flag_matches(
        df: DataFrame, dimension: DataFrame, flag_column: str
    ) -> DataFrame:
        join_keys = [column for column in key if column in dimension.columns]
        return null_safe_join(
            df,
            dimension.select(join_keys).distinct().withColumn(flag_column, F.lit(True)),
            join_keys,
        )

    count = F.col("count")
    no_measure = F.isnull("has_measure")
    no_period = F.isnull("has_period")
    metrics = {
        **_key_metrics(key),
        "measure_known": F.when(no_measure, count),
        "period_known": F.when(no_period, count),
        "orphan_rows": F.when(no_measure | no_period, count),
    }
    key_counts = fact if counted else fact.groupBy(*key).count()
    flagged = flag_matches(
        flag_matches(key_counts, measures, "has_measure"), dates, "has_period"
    )
    stats = flag_matches(
        flagged.groupBy("facility_id").agg(*_sum_metrics(metrics)),
        hospitals,
        "is_listed",
    )
    unlisted_count = F.when(F.isnull("is_listed"), F.col("row_count"))
    totals = {name: F.col(name) for name in metrics}
    totals |= {
        "facility_known": unlisted_count,
        "orphan_rows": F.coalesce(unlisted_count, "orphan_rows"),
    }
    return stats.agg(*_sum_metrics(totals))


def build_relationship_report(
    hospitals: DataFrame, loaded: DataFrame, updates: DataFrame
) -> DataFrame:
    """Count orphan rows and missing dimension keys for each measure table and foreign key.

    Facility ids are checked against the hospital table, and measure ids and date keys against the
    loaded rows. Each table is scanned once, and all keys are counted in one aggregation.
    """
    parent_tables = {
        "facility_id": "warehouse_hospitals",
        "measure_id": "warehouse_measures",
        "date_key": "warehouse_measures",
    }
    facts = {
        "warehouse_measures": build_measure_fact(loaded),
        "measure_updates": build_measure_fact(updates),
    }
    tables = {**facts, "warehouse_hospitals": hospitals.select("facility_id")}
    key_counts = (
        union_by_name(
            df.withColumn("origin", F.lit(name)) for name, df in tables.items()
        )
        .groupingSets([[key] for key in parent_tables], *parent_tables)
        .agg(*[F.count_if(F.col("origin") == name).alias(name) for name in tables])
    )
    report_rows = []
    for name, (key, parent) in product(facts, parent_tables.items()):
        orphan_count = F.when(
            F.isnotnull(key) & (F.col(parent) == 0), F.nullifzero(name)
        )
        report_rows.append(
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(key).alias("column_name"),
                *_sum_metrics({"violations": orphan_count}),
                F.count(orphan_count).alias("missing_keys"),
            )
        )
    return key_counts.agg(F.array(*report_rows).alias("lines")).select(
        F.inline("lines")
    )


def _key_metrics(key: Sequence[str]) -> dict[str, Column]:
    """Return expressions for each key's contribution to the metrics, based on its row ``count``."""
    count = F.col("count")
    has_null = reduce(or_, map(F.isnull, key))
    return {
        "row_count": count,
        "key_not_null": F.when(has_null, count),
        "key_unique": F.when(count > 1, 1),
    }


def _sum_metrics(metrics: Mapping[str, Column]) -> list[Column]:
    return [F.zeroifnull(F.sum(value)).alias(name) for name, value in metrics.items()]
