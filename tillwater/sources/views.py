"""Spark catalog views that give published tables stable names.

A view references the Parquet directories of one commit, so it can be queried with plain SQL. Views
persist as long as the catalog does. With a metastore, they are also visible to other applications.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillwater.sources import files


def create_database(spark: SparkSession, database: str, location: str) -> None:
    escaped = (
        files.qualify_path(spark, location).replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION '{escaped}'"
    )


def create_or_alter_view(
    spark: SparkSession,
    database: str,
    name: str,
    locations: Sequence[str],
    schema: StructType,
) -> None:
    """Create a view over Parquet directories. An existing view is altered so it stays available."""
    view = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
    columns = ", ".join(map(_quote_identifier, schema.names))
    null_columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) {_quote_identifier(field.name)}"
        for field in schema
    )
    paths = (
        files.without_wildcards(files.qualify_path(spark, location))
        for location in locations
    )
    query = " UNION ALL ".join(
        f"SELECT {columns} FROM parquet.{_quote_identifier(path)}" for path in paths
    )
    command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
    spark.sql(f"{command} VIEW {view} AS {query or f'SELECT {null_columns} LIMIT 0'}")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
