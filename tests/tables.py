"""Helpers for building small test tables. All hospitals, addresses and numbers are synthetic."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from doortime.schema import SOURCE_COLUMNS, SOURCE_HEADERS
from doortime.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from dicts or tuples. `schema` is a DDL string or a table name."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    columns = arrow_schema.names
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_data_dir(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all tables to `folder` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def csv_text(records: Iterable[Sequence], **dialect: object) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def source_csv(rows: Iterable[Mapping], **dialect: object) -> str:
    records = [[row[name] for name in SOURCE_COLUMNS] for row in rows]
    return csv_text([list(SOURCE_HEADERS), *records], **dialect)


def hospital(facility_id: str | None, **changes: object) -> dict:
    return {
        "facility_id": facility_id,
        "facility_name": "Alder General Hospital",
        "address": "1 Oak Street",
        "city": "Alder",
        "state": "QA",
        "zip_code": "00601",
        "county": "Birch",
        "telephone_number": "UNKNOWN",
        **changes,
    }


def source_row(
    facility_id: str | None, score: str | None = "100", **changes: object
) -> dict:
    """Build a source row, which also includes every column of both landing extracts."""
    return {
        **hospital(facility_id),
        "condition_name": "Emergency Department",
        "measure_id": "OP_18b",
        "measure_name": "ED time",
        "score": score,
        "sample_size": "50",
        "footnote": None,
        "start_date": "01/01/2024",
        "end_date": "12/31/2024",
        **changes,
    }


def measure_row(
    facility_id: str, minutes: float | None, year: int = 2024, **changes: object
) -> dict:
    """Build a warehouse ED time row for a calendar year, marked unavailable if `minutes` is None."""
    return {
        "facility_id": facility_id,
        "measure_id": "OP_18b",
        "measure_name": "ED time",
        "start_date": date(year, 1, 1),
        "end_date": date(year, 12, 31),
        "score_numeric": minutes,
        "score_raw": "Not Available" if minutes is None else f"{minutes:g}",
        "score_available": minutes is not None,
        "sample_size": "50",
        "footnote": None,
        **changes,
    }


def update(
    update_id: int, published: str, row: Mapping, received: str | None = None
) -> dict:
    return {
        "update_id": update_id,
        "published_at": datetime.fromisoformat(published),
        "received_at": datetime.fromisoformat(received or published),
        **row,
    }
