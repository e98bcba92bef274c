"""Parsing, validation and error reporting for loading curated CSV into typed warehouse tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doortime.functions.csv_text import is_valid_record
from doortime.functions.dates import parse_iso_date
from doortime.functions.scores import parse_decimal
from doortime.operators.frames import union_by_name
from doortime.schema import WAREHOUSE_TABLES, Field, TableSpec
from doortime.sources.records import with_fields

# Like an empty field, this value is loaded as null whether or not it is quoted.
NULL_TOKEN = "NULL"

MALFORMED = "malformed_record"

_PARSERS: dict[str, Callable[[Column], Column]] = {
    "date": parse_iso_date,
    "double": parse_decimal,
    "boolean": lambda text: F.when(
        F.lower(text).isin("true", "false"), text.try_cast("boolean")
    ),
}


def replace_null_tokens(df: DataFrame, table: TableSpec) -> DataFrame:
    """Replace the null token with null in the table's string columns."""
    string_columns = [
        name for name, dtype in df.dtypes if name in table.columns and dtype == "string"
    ]
    return df.withColumns(
        {name: F.nullif(name, F.lit(NULL_TOKEN)) for name in string_columns}
    )


def refused_column(table: TableSpec) -> Column:
    """Return the name of a typed row's first column that is too long or required but null, else null."""

    def is_invalid(field: Field) -> Column:
        too_long = (
            F.length(field.name) > field.max_length
            if field.max_length
            else F.lit(False)
        )
        return too_long | F.isnull(field.name) if field.required else too_long

    return F.coalesce(
        *[F.when(is_invalid(field), field.name) for field in table.fields]
    )


def cast_to_table_schema(df: DataFrame, table: TableSpec) -> DataFrame:
    """Cast string columns that have passed the load rules to the table's types."""
    return df.select(
        [
            F.col(field.name).try_cast(field.data_type).alias(field.name)
            for field in table.fields
        ]
    )


def with_load_error(df: DataFrame, table: TableSpec) -> DataFrame:
    """Add ``reason``, such as ``too_long: footnote``, for the first rule that a row violates."""
    reasons = [
        F.concat(_violated_rule(field), F.lit(f": {field.name}"))
        for field in table.fields
    ]
    malformed = F.when(F.isnotnull(MALFORMED), MALFORMED)
    return df.withColumn("reason", F.coalesce(malformed, *reasons))


def parse_staged_records(records: DataFrame, table: TableSpec) -> DataFrame:
    """Parse the table's staged records into string columns named after its fields."""
    parsed = with_fields(
        records.filter(F.col("target_table") == table.target), len(table.fields)
    )
    values = {name: F.get("fields", index) for index, name in enumerate(table.columns)}
    return replace_null_tokens(parsed.withColumns(values), table)


def find_load_errors(
    records: DataFrame, tables: Sequence[TableSpec] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return one row per staged record and field that violates a rule. Field 0 is the whole record."""
    return union_by_name(
        parse_staged_records(records, table)
        .select(
            "target_table",
            "file_id",
            "record_no",
            F.posexplode(_violated_rules(table)).alias("field_no", "rule_name"),
        )
        .filter(F.isnotnull("rule_name"))
        for table in tables
    )


def summarize_file_outcomes(records: DataFrame, table: TableSpec) -> DataFrame:
    """Summarize each of the table's staged files: total and bad records, and whether its load aborts."""
    return (
        parse_staged_records(records, table)
        .withColumn("bad", F.array_max(_violated_rules(table)).isNotNull())
        .groupBy("target_table", "file_id")
        .agg(
            F.count_if(~_is_header()).alias("records"),
            F.count_if("bad").alias("bad_records"),
            F.min(F.when(F.col("bad"), F.col("record_no"))).alias("first_bad_record"),
        )
        .withColumn("aborted", F.col("bad_records") > 0)
    )


def select_loadable_rows(
    records: DataFrame, outcomes: DataFrame, table: TableSpec
) -> DataFrame:
    """Return typed rows from all files that were not aborted. No key is enforced, so duplicates remain."""
    loadable = records.filter(~_is_header()).join(
        outcomes.filter("aborted"), "file_id", "left_anti"
    )
    return cast_to_table_schema(parse_staged_records(loadable, table), table)


def row_count(loaded: DataFrame, table: TableSpec) -> DataFrame:
    """Return one load audit row with ``table_name`` and ``row_count``."""
    return loaded.select(
        F.lit(table.target).alias("table_name"), F.count("*").alias("row_count")
    )


def _is_header() -> Column:
    return F.col("record_no") == 1


def _violated_rule(field: Field) -> Column:
    """Return the name of the rule that a string column violates, or null."""
    text = F.col(field.name)
    null_check = F.when(text.isNull(), "required" if field.required else None)
    if field.max_length:
        return null_check.when(F.length(text) > field.max_length, "too_long")
    return null_check.when(_PARSERS[field.data_type](text).isNull(), "bad_type")


def _violated_rules(table: TableSpec) -> Column:
    """Return an array of :func:`_violated_rule` by field number; null for a header, which is not loaded."""
    is_well_formed = is_valid_record(F.col("record_text"), len(table.fields))
    field_violations = F.array(F.lit(None), *map(_violated_rule, table.fields))
    return (
        F.when(_is_header(), None)
        .when(is_well_formed, field_violations)
        .otherwise(F.lit([MALFORMED]))
    )
