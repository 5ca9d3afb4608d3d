"""Data quality reports on the raw inputs of pending statements, for application maintainers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_distinct,
    isnull,
    length,
    posexplode,
    when,
)

from tillwater.functions.rules import parse_field, parse_violations
from tillwater.functions.text import first_matching_condition
from tillwater.model.requests import ID_INPUTS, KINDS, ROW_KINDS
from tillwater.operators.frames import literal_frame
from tillwater.writes.statements import get_input_entry


def find_missing_inputs(requests: DataFrame) -> DataFrame:
    """Count the statements missing each required input of a new row, after applying defaults.

    Empty or malformed strings do not count as missing.
    """
    kind_columns = ["table_name", "verb"]
    required_inputs = literal_frame(
        requests.sparkSession,
        (
            (kind.table.name, kind.verb, field.name, field.default is not None)
            for kind in ROW_KINDS
            for field in kind.inputs
            if field.required
        ),
        "table_name string, verb string, column_name string, has_default boolean",
    )
    column_name = col("column_name")
    entry = get_input_entry("column_name")
    is_missing = coalesce(
        *(when(column_name == column, isnull(column)) for column in ID_INPUTS),
        when(entry.isNull(), ~col("has_default")).otherwise(entry["val"].isNull()),
    )
    statement_count = count_distinct("write_id")
    checked_counts = requests.groupBy(kind_columns).agg(
        statement_count.alias("rows_checked")
    )
    violations = (
        requests.join(required_inputs, kind_columns)
        .where(is_missing)
        .groupBy("table_name", column_name)
        .agg(statement_count.alias("violations"))
    )
    return (
        required_inputs.join(checked_counts, kind_columns, "left")
        .join(violations, ["table_name", "column_name"], "left")
        .select("table_name", column_name, "rows_checked", "violations")
        .fillna(0)
        .withColumn("passed", col("violations") == 0)
    )


def find_type_violations(requests: DataFrame) -> DataFrame:
    """Return one row per text input with a ``too_long``, ``malformed`` or ``overflow`` error."""
    inputs = [(kind, field) for kind in KINDS for field in kind.text_inputs]
    declared_types = literal_frame(
        requests.sparkSession,
        (
            (k.table.name, k.verb, f.name, f.type.simpleString(), f.max_length)
            for k, f in inputs
        ),
        "table_name string, verb string, column_name string, type string, max_length int",
    )
    raw_value = col("raw_value")
    problem = when(length(raw_value) > col("max_length"), "too_long")
    for type_name, field in {
        field.type.simpleString(): field for _, field in inputs
    }.items():
        if type_name != "string":
            violation = first_matching_condition(
                parse_violations(field, raw_value, parse_field(field, raw_value))
            )
            problem = problem.when(col("type") == type_name, violation)
    return (
        requests.select("*", posexplode("params").alias("place", "entry"))
        .withColumns({"column_name": col("entry.col"), "raw_value": col("entry.val")})
        .where(array_position("params.col", col("column_name")) == col("place") + 1)
        .join(declared_types, ["table_name", "verb", "column_name"])
        .select(
            "write_id", "column_name", "table_name", problem.alias("problem"), raw_value
        )
        .dropna(subset="problem")
        .distinct()
    )
