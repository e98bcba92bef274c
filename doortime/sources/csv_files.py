"""Read and write CSV files with headers, using RFC 4180 so that all values round-trip."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from doortime.operators.checks import ValidationError
from doortime.schema import HEADER_NAMES, SOURCE_HEADERS

# Quotes are doubled and backslashes are literal. Without the second option NUL would be dropped.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
READ_OPTIONS = {**QUOTE_OPTIONS, "header": True, "multiLine": True}

# Multiline CSV is not splittable, so limit the file size to bound the input of each read task.
RECORDS_PER_FILE = 500_000
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": RECORDS_PER_FILE,
}

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read ``columns`` as strings from a file, directory or glob, matching them by header name.

    Headers may use source names (``Facility ID``) or canonical column names (``facility_id``).
    Raises if the path does not exist, a column is missing or duplicated, or headers differ between
    files. For deliveries with differing headers see :mod:`doortime.sources.deliveries`.
    """
    df = spark.read.options(**READ_OPTIONS, enforceSchema=False).csv(path)
    headers = [name.removeprefix(_BYTE_ORDER_MARK).strip('"') for name in df.columns]
    names = [SOURCE_HEADERS.get(header, header) for header in headers]
    invalid_cols = [name for name in columns if names.count(name) != 1]
    if invalid_cols:
        raise ValidationError(
            f"{path} must have exactly one column for: {', '.join(invalid_cols)}"
        )
    return df.select([df[names.index(name)].alias(name) for name in columns])


def write_csv(
    df: DataFrame,
    path: str,
    *,
    single_file: bool = False,
    compression: str | None = None,
) -> None:
    """Write a DataFrame as CSV, overwriting the target directory.

    ``single_file`` writes with a single task, so use it only for small, manually shared extracts.
    ``compression`` is a codec such as ``gzip``, which readers infer from the file extension.
    """
    options = WRITE_OPTIONS
    if single_file:
        df = df.repartition(1)
        options = {**options, "maxRecordsPerFile": 0}
    df.write.options(**options).csv(path, mode="overwrite", compression=compression)


def with_source_headers(df: DataFrame) -> DataFrame:
    """Rename columns to their source file header names."""
    return df.withColumnsRenamed(HEADER_NAMES)
