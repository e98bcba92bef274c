"""Register tables and views in the session catalog so that they can be queried with SQL."""

from pyspark.sql import SparkSession

from doortime.schema import TableSpec
from doortime.sources.files import Location


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> str:
    """Create the namespace if it does not exist, and return the directory for its tables."""
    clause = (
        f"LOCATION {_quote_literal(Location(spark, location).uri)}" if location else ""
    )
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_qualified_name(namespace)} {clause}"
    )
    return (
        location
        or spark.catalog.getDatabase(_quote_qualified_name(namespace)).locationUri
    )


def table_name(namespace: str, table: TableSpec) -> str:
    """Return the qualified table name, quoted for SQL."""
    return _quote_qualified_name(f"{namespace}.{table.name}")


def replace_table(
    spark: SparkSession, namespace: str, table: TableSpec, location: str
) -> None:
    """Register an external Parquet table with the spec's types, lengths and nullability.

    An existing external table with the same schema only has its location updated, so it stays
    queryable throughout.
    """
    name = table_name(namespace, table)
    dtypes = [(field.name, field.data_type) for field in table.fields]
    if (
        _get_table_type(spark, name) == "EXTERNAL"
        and spark.table(name).dtypes == dtypes
    ):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(location)}")
        spark.catalog.refreshTable(name)
        return
    _drop_table_or_view(spark, name)
    columns = ", ".join(field.definition for field in table.fields)
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet "
        f"OPTIONS (recursiveFileLookup true) LOCATION {_quote_literal(location)}"
    )


def replace_view(spark: SparkSession, namespace: str, name: str, query: str) -> None:
    """Create or replace a view over ``query``. An existing view is replaced atomically."""
    name = _quote_qualified_name(f"{namespace}.{name}")
    if _get_table_type(spark, name) != "VIEW":
        _drop_table_or_view(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def _drop_table_or_view(spark: SparkSession, name: str) -> None:
    """Drop an external table or view if it exists. Data files are never deleted."""
    table_type = _get_table_type(spark, name)
    if table_type == "MANAGED":
        raise ValueError(
            f"{name} is a managed table, and replacing it would delete its files"
        )
    if table_type:
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def _quote_qualified_name(qualified_name: str) -> str:
    return ".".join(map(_quote_identifier, qualified_name.split(".")))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
