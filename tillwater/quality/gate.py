"""Quality gate between Silver and Gold: a table's primary key must be non-null and unique.

Declared constraints can also be enforced. This is optional because Silver is not cleansed, so a
single invalid value would block the daily Gold refresh.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, when, zeroifnull

from tillwater.errors import QualityGateError, strip_jvm_stack_trace
from tillwater.model.shop import ORDERS
from tillwater.model.spec import Table
from tillwater.quality.constraints import CHECKS
from tillwater.sources.store import Store

log = logging.getLogger(__name__)

RULES = ("key_not_null", "key_unique")


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Return one row of ``row_count``, ``null_keys`` and ``distinct_keys`` (null counts once)."""
    return (
        df.groupBy(key)
        .count()
        .agg(
            zeroifnull(F.sum("count")).alias("row_count"),
            zeroifnull(F.sum(when(isnull(key), col("count")))).alias("null_keys"),
            count("*").alias("distinct_keys"),
        )
    )


def gate_report(df: DataFrame, key: str) -> DataFrame:
    """Return one row per rule from a single pass over the key column. An empty table passes."""
    duplicate_count = col("row_count") - col("distinct_keys")
    return (
        key_counts(df, key)
        .withColumns({"key_not_null": col("null_keys"), "key_unique": duplicate_count})
        .withColumn("gate_passed", greatest(*RULES) == 0)
        .unpivot(["row_count", "gate_passed"], list(RULES), "rule", "violations")
        .withColumn("passed", col("violations") == 0)
        .select("rule", "row_count", "violations", "passed", "gate_passed")
    )


def enforce_gate(store: Store, table: Table = ORDERS) -> None:
    """Raise ``QualityGateError`` if the table is unreadable, or for the first rule it violates."""
    try:
        report = {
            row.rule: row
            for row in gate_report(store.read(table.name), table.key).collect()
        }
    except Exception as error:
        raise QualityGateError(
            table.name, "readable", strip_jvm_stack_trace(error)
        ) from error
    for rule in RULES:
        _enforce_rule(table.name, rule, report[rule].violations, report[rule].row_count)


def enforce_constraints(
    store: Store, tables: Sequence[Table], checks: Sequence[str]
) -> None:
    """Run the named ``CHECKS`` on the tables, raising ``QualityGateError`` on the first failure."""
    for check in checks:
        report = CHECKS[check]({table: store.read(table.name) for table in tables})
        for row in sorted(report.collect()):
            _enforce_rule(
                f"{row.table_name}.{row.column_name}",
                check,
                row.violations,
                row.rows_checked,
            )


def _enforce_rule(target: str, rule: str, violations: int, row_count: int) -> None:
    summary = f"{violations} violations in {row_count} rows"
    if violations:
        raise QualityGateError(target, rule, summary)
    log.info("%s passed the rule %s: %s", target, rule, summary)
