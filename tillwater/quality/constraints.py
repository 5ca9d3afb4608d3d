"""Validate stored rows against their tables' declared constraints.

Each check takes the current rows of a set of tables and returns one row per table and column with
that type of constraint, reporting ``rows_checked``, ``violations`` and ``passed``.
"""

from collections.abc import Callable, Mapping
from operator import attrgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from tillwater.functions.rules import not_allowed, out_of_range, too_long
from tillwater.model.spec import Field, Table
from tillwater.operators.frames import literal_frame, union_all

Tables = Mapping[Table, DataFrame]
Rules = dict[Table, list[Field]]
Measure = Callable[[Field, Column], Column]

_RULE_COLUMNS = ["table_name", "column_name"]
_RESULT_COLUMNS = ["rows_checked", "violations", "passed"]


def check_not_null(tables: Tables) -> DataFrame:
    """Count nulls in required columns."""
    rules = _select_rules(tables, attrgetter("required"))
    return _count_violations(tables, rules, lambda _, value: value.isNull())


def check_ranges(tables: Tables) -> DataFrame:
    """Count out-of-range values. Nulls pass."""
    return _count_violations(
        tables, _select_rules(tables, attrgetter("bounded")), out_of_range
    )


def check_lengths(tables: Tables) -> DataFrame:
    """Count strings that exceed their column's maximum length in code points. Nulls pass."""
    return _count_violations(
        tables, _select_rules(tables, attrgetter("max_length")), too_long
    )


def check_allowed_values(tables: Tables) -> DataFrame:
    """Count disallowed values and report the ``commonest_bad_value`` (the smallest on ties)."""

    def invalid_value(field: Field, value: Column) -> Column:
        return when(not_allowed(field, value), value)

    rules = _select_rules(tables, attrgetter("allowed"))
    is_invalid = isnotnull("value")
    most_frequent = min_by("value", when(is_invalid, struct(-col("count"), "value")))
    report = _build_report(
        rules,
        _count_values(tables, rules, invalid_value),
        violations=F.sum(when(is_invalid, col("count"))),
        commonest_bad_value=most_frequent,
    )
    return report.select(*_RULE_COLUMNS, *_RESULT_COLUMNS, "commonest_bad_value")


def check_unique_keys(tables: Tables) -> DataFrame:
    """Count duplicates in primary and alternate keys, and the distinct ``repeated_values``.

    Unlike the quality gate, this check skips nulls and never treats them as duplicates.
    """
    rules = _select_rules(tables, attrgetter("unique"))
    value_counts = _count_values(tables, rules, lambda _, value: value.cast("string"))
    report = _build_report(
        rules,
        value_counts.dropna(subset="value"),
        violations=F.sum(col("count") - 1),
        repeated_values=count_if(col("count") > 1),
    )
    return report.select(*_RULE_COLUMNS, *_RESULT_COLUMNS, "repeated_values")


def check_foreign_keys(tables: Tables) -> DataFrame:
    """Count orphan rows with no match in their ``parent_table``, and distinct ``missing_keys``.

    Only foreign keys between the given tables are checked, and nulls pass. Each table is scanned
    once for its primary key and all its foreign keys. Keys are matched by aggregation rather than
    a join, so a parent with many children does not cause skew.
    """
    table_names = {table.name for table in tables}
    rules = _select_rules(tables, lambda field: field.parent in table_names)
    foreign_keys = [(table, field) for table in rules for field in rules[table]]

    def key_structs(table: Table) -> list[Column]:
        """Build a struct per key column with its foreign key index (null for the primary key)."""
        primary = [(table.name, table.key, None)] * any(
            f.parent == table.name for _, f in foreign_keys
        )
        foreign = [
            (f.parent, f.name, i) for i, (t, f) in enumerate(foreign_keys) if t == table
        ]
        return [
            _struct(
                parent=lit(parent), value=col(column), link=lit(fk_index).cast("int")
            )
            for parent, column, fk_index in primary + foreign
        ]

    child_counts = (
        _rule_struct(table, field, count=count_if(col("link") == fk_index))
        for fk_index, (table, field) in enumerate(foreign_keys)
    )
    value_counts = (
        union_all(
            tables[t].select(inline(array(*key_structs(t))))
            for t in tables
            if key_structs(t)
        )
        .dropna(subset="value")
        .groupBy("parent", "value")
        .agg(
            bool_or(isnull("link")).alias("known"),
            array(*child_counts).alias("children"),
        )
        .select("known", inline("children"))
        .where(col("count") > 0)
    )
    is_orphan = ~col("known")
    report = _build_report(
        rules,
        value_counts,
        violations=F.sum(when(is_orphan, col("count"))),
        missing_keys=count_if(is_orphan),
    )
    return report.select(
        *_RULE_COLUMNS,
        "parent_table",
        "rows_checked",
        "violations",
        "missing_keys",
        "passed",
    )


CHECKS = {
    "not_null": check_not_null,
    "ranges": check_ranges,
    "lengths": check_lengths,
    "allowed_values": check_allowed_values,
    "unique_keys": check_unique_keys,
    "foreign_keys": check_foreign_keys,
}


def _select_rules(tables: Tables, has_rule: Callable[[Field], object]) -> Rules:
    rules = {table: list(filter(has_rule, table.fields)) for table in tables}
    if not any(rules.values()):
        raise ValueError("none of the tables has a rule of this kind")
    return {table: fields for table, fields in rules.items() if fields}


def _count_violations(tables: Tables, rules: Rules, violates: Measure) -> DataFrame:
    reports = (
        tables[table]
        .agg(
            lit(table.name).alias("table_name"),
            count("*").alias("rows_checked"),
            *(
                count_if(violates(field, col(field.name))).alias(field.name)
                for field in fields
            ),
        )
        .unpivot(["table_name", "rows_checked"], None, "column_name", "violations")
        for table, fields in rules.items()
    )
    results = union_all(reports).withColumn("passed", col("violations") == 0)
    return results.select(*_RULE_COLUMNS, *_RESULT_COLUMNS)


def _count_values(tables: Tables, rules: Rules, value_fn: Measure) -> DataFrame:
    """Return the ``count`` of each ``value`` per rule, in a single pass over each table."""

    def unpivot_values(table: Table) -> DataFrame:
        structs = (
            _rule_struct(table, f, value=value_fn(f, col(f.name))) for f in rules[table]
        )
        return tables[table].select(inline(array(*structs)))

    return (
        union_all(map(unpivot_values, rules)).groupBy(*_RULE_COLUMNS, "value").count()
    )


def _rule_struct(table: Table, field: Field, **extra_fields: Column) -> Column:
    return _struct(
        table_name=lit(table.name), column_name=lit(field.name), **extra_fields
    )


def _struct(**fields: Column) -> Column:
    return struct(*(column.alias(name) for name, column in fields.items()))


def _build_report(rules: Rules, counts: DataFrame, **metrics: Column) -> DataFrame:
    """Aggregate value counts into one row per rule, including rules with no values."""
    totals = counts.groupBy(_RULE_COLUMNS).agg(
        F.sum("count").alias("rows_checked"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    report = (
        _rules_to_df(counts.sparkSession, rules)
        .join(totals, _RULE_COLUMNS, "left")
        .fillna(0)
    )
    return report.withColumn("passed", col("violations") == 0)


def _rules_to_df(spark: SparkSession, rules: Rules) -> DataFrame:
    return literal_frame(
        spark,
        (
            (table.name, field.name, field.parent)
            for table in rules
            for field in rules[table]
        ),
        "table_name string, column_name string, parent_table string",
    )
