"""Build a star schema for any list of conditions directly from the source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from doortime.jobs.health import BLOCKING_TESTS, TableHealth, enforce_blocking_tests
from doortime.jobs.model import StarSchema
from doortime.measures import MODELLED_CONDITIONS
from doortime.operators.checks import make_key_validator
from doortime.plans import conditions
from doortime.plans.star import date_dimension
from doortime.schema import HOSPITAL_KEY, PERIOD_COLUMNS
from doortime.session import (
    TASK_BYTES,
    bounded_tasks,
    map_concurrently,
    run_concurrently,
)

DIM_HOSPITAL = "condition_dim_hospital"
DIM_MEASURE = "condition_dim_measure"
DIM_DATE = "condition_dim_date"
FACT = "condition_fact"
MART = "condition_mart"

DIMENSION_KEYS = {
    DIM_HOSPITAL: HOSPITAL_KEY,
    DIM_MEASURE: conditions.CONDITION_MEASURE_KEY,
    DIM_DATE: PERIOD_COLUMNS,
}
_TABLE_KEYS = {
    **DIMENSION_KEYS,
    FACT: conditions.CONDITION_FACT_KEY,
    MART: HOSPITAL_KEY,
}


def refresh_condition_star(
    star: StarSchema, source: DataFrame, names: Sequence[str] = MODELLED_CONDITIONS
) -> list[TableHealth]:
    """Build the conditions' dimensions, fact table and mart, and publish if blocking tests pass."""
    with bounded_tasks(source), star.candidate() as staged:
        fact, hospitals, measures = run_concurrently(
            star.spark,
            lambda: build_condition_fact(staged, source, names),
            lambda: staged.table(DIM_HOSPITAL).replace(
                conditions.build_condition_hospital_dimension(source, names)
            ),
            lambda: staged.table(DIM_MEASURE).replace(
                conditions.build_condition_measure_dimension(source, names)
            ),
        )
        dates, _ = run_concurrently(
            star.spark,
            lambda: staged.table(DIM_DATE).replace(date_dimension(fact)),
            lambda: staged.table(MART).replace(
                hospitals.join(conditions.condition_mart(fact), "facility_id", "left")
            ),
        )

        def check_table(name: str) -> TableHealth:
            dimensions = (hospitals, measures, dates) if name == FACT else ()
            return TableHealth.of(
                name, staged.read(name), _TABLE_KEYS[name], *dimensions
            )

        return enforce_blocking_tests(
            list(map_concurrently(star.spark, _TABLE_KEYS, check_table).values()),
            BLOCKING_TESTS,
        )


def build_condition_fact(
    star: StarSchema, source: DataFrame, names: Sequence[str] = MODELLED_CONDITIONS
) -> DataFrame:
    """Overwrite only the fact table. Fail if the source has no valid rows for these conditions."""
    validator = make_key_validator(FACT, conditions.CONDITION_FACT_KEY)
    with bounded_tasks(source):
        return star.table(FACT).replace(
            conditions.condition_fact(source, names), validator
        )


def build_condition_mart(star: StarSchema, source: DataFrame) -> DataFrame:
    """Overwrite the mart with scores only, computed directly from the source."""
    latest_fact = conditions.condition_fact(
        conditions.mask_unused_values(source), latest_only=True
    )
    mart = conditions.condition_mart(latest_fact, latest_only=True)
    # These rows compress so well that Spark would otherwise assign too many to a single task.
    with bounded_tasks(source, shuffle_bytes=TASK_BYTES):
        return star.table(MART).replace(mart)
