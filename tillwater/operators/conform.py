"""Conform DataFrames to a table's declared columns, column order and data types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, raise_error, when
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tillwater.errors import SchemaMismatchError
from tillwater.functions.times import to_utc_instant
from tillwater.model.spec import LANDED_AT, Default, Table


def conform_to_schema(df: DataFrame, table: Table, landed: bool = False) -> DataFrame:
    """Select and cast the table's columns by name, including ``landed_at`` if ``landed`` is set.

    Missing optional columns are filled with null and extra columns are dropped. A value that
    cannot be cast fails the job instead of silently becoming null.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    required = [field.name for field in table.fields if field.required]
    missing = [
        col
        for col in required + ([LANDED_AT] if landed else [])
        if col not in source_types
    ]
    if missing:
        raise SchemaMismatchError(
            f"{table.name} rows lack the columns {', '.join(missing)}"
        )
    schema = table.landed_schema if landed else table.schema
    return df.select(
        *(_checked_cast(field, source_types.get(field.name)) for field in schema)
    )


def apply_defaults(df: DataFrame, table: Table, now: Column) -> DataFrame:
    """Add missing columns that have a default. Nulls in existing columns are preserved."""
    existing_cols = set(df.columns)
    defaults = {
        field.name: (
            now if field.default is Default.NOW else lit(field.default).cast(field.type)
        )
        for field in table.fields
        if field.default is not None and field.name not in existing_cols
    }
    return df.withColumns(defaults)


def prepare_inserts(df: DataFrame, table: Table, now: Column) -> DataFrame:
    """Apply defaults and conform rows to the table schema, using ``now`` as the insert time."""
    return conform_to_schema(apply_defaults(df, table, now), table)


def _checked_cast(target: StructField, source: DataType | None) -> Column:
    if source is None:
        return lit(None).cast(target.dataType).alias(target.name)
    value = F.col(target.name)
    if source == target.dataType:
        return value
    if isinstance(target.dataType, TimestampType) and isinstance(source, NumericType):
        # Schema inference can type all-null columns as numeric. Reject non-nulls: unit is unknown.
        converted = lit(None).cast(target.dataType)
    elif isinstance(target.dataType, TimestampType) and source in (
        TimestampNTZType(),
        DateType(),
    ):
        converted = to_utc_instant(value, source)
    elif isinstance(target.dataType, IntegralType) and isinstance(
        source, FractionalType
    ):
        converted = when(value == floor(value), value.try_cast(target.dataType))
    else:
        converted = value.try_cast(target.dataType)
    error_msg = lit(
        f"a value of {target.name} does not fit {target.dataType.simpleString()}"
    )
    cast_failed = value.isNotNull() & converted.isNull()
    return (
        when(cast_failed, raise_error(error_msg))
        .otherwise(converted)
        .alias(target.name)
    )
