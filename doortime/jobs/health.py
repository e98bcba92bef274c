"""The tests of modelled tables, and the gate that their failures close."""

import logging
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from doortime.operators.checks import ValidationError
from doortime.plans import star
from doortime.schema import PERIOD_COLUMNS

log = logging.getLogger(__name__)

ESSENTIAL_TESTS = ("not_empty", "key_not_null")
BLOCKING_TESTS = (
    *ESSENTIAL_TESTS,
    "key_unique",
    "facility_known",
    "measure_known",
    "period_known",
)


class DataQualityError(ValidationError):
    """A modelled table failed a test that it had to pass."""


class CheckResult(NamedTuple):
    """One test of one table. Periods that share a date key are valid, and only ``warn``."""

    table_name: str
    test_name: str
    rows_tested: int
    violations: int
    outcome: str


class TableHealth(NamedTuple):
    """How a written table did: its violations by test, and the rows that miss any dimension."""

    table_name: str
    row_count: int
    orphan_rows: int
    violations: dict[str, int]

    @classmethod
    def of(
        cls,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        *dimensions: DataFrame,
        counted: bool = False,
    ) -> "TableHealth":
        """Test a table in one action. A fact comes with its hospitals, measures and dates.

        ``counted`` says that ``rows`` are the ``key_counts`` of a table other than the dates.
        """
        if dimensions:
            profile = star.profile_fact(rows, key, *dimensions, counted=counted)
        elif key == PERIOD_COLUMNS:
            profile = star.profile_periods(rows)
        else:
            profile = star.profile_keys(rows, key, counted=counted)
        figures = profile.first().asDict()
        row_count = figures.pop("row_count")
        orphan_rows = figures.pop("orphan_rows", 0)
        health = cls(
            name, row_count, orphan_rows, {"not_empty": int(not row_count), **figures}
        )
        log.log(logging.INFO if health.passed else logging.WARNING, "Tested %s", health)
        return health

    @property
    def passed(self) -> bool:
        return not any(self.violations.get(test) for test in BLOCKING_TESTS)


def to_check_results(results: Iterable[TableHealth]) -> list[CheckResult]:
    """One line for each table and test."""
    return [
        CheckResult(
            table.table_name,
            test,
            table.row_count,
            count,
            _get_test_status(test, count),
        )
        for table in results
        for test, count in table.violations.items()
    ]


def enforce_blocking_tests(
    results: list[TableHealth], blocking: Collection[str]
) -> list[TableHealth]:
    """Raise :class:`FailedTests` if a ``blocking`` test failed, or else pass the results on."""
    failed = [
        line
        for line in to_check_results(results)
        if line.violations and line.test_name in blocking
    ]
    if failed:
        named = (
            f"{line.table_name}.{line.test_name} ({line.violations})" for line in failed
        )
        raise DataQualityError(f"Tests failed: {', '.join(named)}")
    return results


def _get_test_status(test: str, violations: int) -> str:
    if not violations:
        return "pass"
    return "fail" if test in BLOCKING_TESTS else "warn"
