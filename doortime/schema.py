"""Column names, keys and load constraints for the tables shared between jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

# Maps headers in the published source file to column names.
SOURCE_HEADERS = {
    "Facility ID": "facility_id",
    "Facility Name": "facility_name",
    "Address": "address",
    "City/Town": "city",
    "State": "state",
    "ZIP Code": "zip_code",
    "County/Parish": "county",
    "Telephone Number": "telephone_number",
    "Condition": "condition_name",
    "Measure ID": "measure_id",
    "Measure Name": "measure_name",
    "Score": "score",
    "Sample": "sample_size",
    "Footnote": "footnote",
    "Start Date": "start_date",
    "End Date": "end_date",
}
SOURCE_COLUMNS = tuple(SOURCE_HEADERS.values())
HEADER_NAMES = {column: header for header, column in SOURCE_HEADERS.items()}

PERIOD_COLUMNS = ("start_date", "end_date")
HOSPITAL_KEY = ("facility_id",)
MEASURE_ID_COLUMNS = ("facility_id", "measure_id")
MEASURE_KEY = (*MEASURE_ID_COLUMNS, *PERIOD_COLUMNS)

# Sort key for row versions, oldest first. Rows from the initial load have neither value.
VERSION_COLUMNS = ("published_at", "update_id")

LANDING_MEASURE_COLUMNS = (
    "facility_id",
    "condition_name",
    "measure_id",
    "measure_name",
    "score",
    "sample_size",
    "footnote",
    "start_date",
    "end_date",
)


def month_partition_expr(column: str) -> str:
    """Return a SQL expression that partitions a table by the month of a date or timestamp."""
    return f"coalesce(year({column}) * 100 + month({column}), 0)"


# Measure rows are partitioned by the start month of their reporting period.
PERIOD_PARTITION_EXPR = month_partition_expr("start_date")


@dataclass(frozen=True)
class Field:
    """A warehouse table column: either a length-limited string or a typed value."""

    name: str
    data_type: str = "string"
    max_length: int | None = None
    required: bool = False

    @property
    def definition(self) -> str:
        """The column DDL for a CREATE TABLE statement."""
        data_type = f"varchar({self.max_length})" if self.max_length else self.data_type
        return f"{self.name} {data_type}{' NOT NULL' if self.required else ''}"


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition. Field order matters because staged files load by position."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    partition: str | None = None

    @property
    def target(self) -> str:
        """The target table name used in staged records and load audits."""
        return self.name.upper()

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)


# The two warehouse tables, with their data types, maximum string lengths and required columns.
HOSPITAL_TABLE = TableSpec(
    name="hospital_standardized",
    key=HOSPITAL_KEY,
    fields=(
        Field("facility_id", max_length=10, required=True),
        Field("facility_name", max_length=200, required=True),
        Field("address", max_length=200),
        Field("city", max_length=100),
        Field("state", max_length=2),
        Field("zip_code", max_length=10),
        Field("county", max_length=100),
        Field("telephone_number", max_length=20),
    ),
)
MEASURE_TABLE = TableSpec(
    name="ed_throughput_standardized",
    key=MEASURE_KEY,
    fields=(
        Field("facility_id", max_length=10, required=True),
        Field("measure_id", max_length=50, required=True),
        Field("measure_name", max_length=500),
        Field("start_date", "date"),
        Field("end_date", "date"),
        Field("score_numeric", "double"),
        Field("score_raw", max_length=50),
        Field("score_available", "boolean"),
        Field("sample_size", max_length=50),
        Field("footnote", max_length=10),
    ),
    partition=PERIOD_PARTITION_EXPR,
)
WAREHOUSE_TABLES = (HOSPITAL_TABLE, MEASURE_TABLE)

HOSPITAL_COLUMNS = HOSPITAL_TABLE.columns
HOSPITAL_ATTRIBUTES = tuple(
    name for name in HOSPITAL_COLUMNS if name not in HOSPITAL_KEY
)
MEASURE_COLUMNS = MEASURE_TABLE.columns


def build_string_schema(columns: Sequence[str]) -> str:
    """Build an all-string DDL schema, which preserves leading zeros in IDs."""
    return ", ".join(f"{name} string" for name in columns)
