"""Helpers for building test tables and comparing results."""

from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import takewhile
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwater.definitions import definition
from tillwater.model.requests import ID_INPUTS, REQUEST_SCHEMA, RequestKind
from tillwater.model.shop import SILVER_TABLES
from tillwater.model.spec import Table
from tillwater.operators.frames import literal_frame
from tillwater.sources.cursors import STATE_SCHEMA
from tillwater.sources.export import COPIED_TABLES

START = datetime(2025, 3, 1, tzinfo=UTC)

# Each example runs Spark jobs, so limit property tests to a few deterministic examples.
HYPOTHESIS_SETTINGS = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)

_DEFAULTS_BY_TYPE = {
    "string": "x",
    "timestamp": START,
    "boolean": True,
    "decimal": Decimal("1.00"),
}


def at(hours: float = 0, **timedelta_kwargs) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(hours=hours, **timedelta_kwargs)


def record(table: Table, key: int | None, **overrides) -> dict:
    """Build a row from valid defaults and ``overrides``. Decimals may be passed as strings."""
    row = {"landed_at": overrides.get("updated_at", START)}
    for field in table.fields:
        default = (
            field.allowed[0]
            if field.allowed
            else _DEFAULTS_BY_TYPE.get(field.type.typeName(), 1)
        )
        value = overrides.pop(field.name, default if field.required else None)
        is_decimal = field.type.typeName() == "decimal" and value is not None
        row[field.name] = Decimal(value) if is_decimal else value
    return row | {table.key: key} | overrides


def make_write_request(
    write_id: int, kind: RequestKind, txn_id: int | None = None, **inputs
) -> dict:
    """Build a write request, by default in its own transaction and issued at ``at(write_id)``."""
    return {
        "write_id": write_id,
        "txn_id": write_id if txn_id is None else txn_id,
        "issued_at": inputs.pop("issued_at", at(write_id)),
        "table_name": kind.table.name,
        "verb": kind.verb,
        **{name: inputs.pop(name, None) for name in ID_INPUTS},
        "params": [{"col": name, "val": value} for name, value in inputs.items()],
    }


def make_df(
    spark: SparkSession, schema: StructType, records: Iterable[dict]
) -> DataFrame:
    return literal_frame(
        spark, ([row[name] for name in schema.names] for row in records), schema
    )


def write_parquet(path: Path, schema: StructType, records: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), to_arrow_schema(schema)), path)


def write_export(export_dir: Path, **tables: list[dict]) -> str:
    """Write a Parquet export and return its path. Omitted tables are written empty."""
    schemas = {
        **{f"bronze_{table.name}": table.landed_schema for table in SILVER_TABLES},
        **{f"src_{table.name}": table.schema for table in COPIED_TABLES},
        "src_order_keys": StructType().add("order_id", "long"),
        "etl_watermarks": STATE_SCHEMA,
        "write_requests": REQUEST_SCHEMA,
    }
    assert tables.keys() <= schemas.keys()
    for name, schema in schemas.items():
        write_parquet(export_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(export_dir)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    selected = table.select(columns) if columns else table

    def sort_key(row: tuple) -> list:
        return [(v is None, 0 if v is None or isinstance(v, float) else v) for v in row]

    return sorted(
        zip(*(column.to_pylist() for column in selected.columns)), key=sort_key
    )


def measure_job(spark: SparkSession, job: Callable[[], object]) -> SimpleNamespace:
    """Run ``job`` and return its stage count, input record count and shuffle write metrics."""
    spark_context = spark.sparkContext._jsc.sc()

    def iter_stages() -> Iterator:
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        newest_first = spark_context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        return map(newest_first.apply, range(newest_first.size()))

    baseline_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    job()
    job_stages = list(
        takewhile(lambda stage: stage.stageId() > baseline_stage_id, iter_stages())
    )
    return SimpleNamespace(
        stages=len(job_stages),
        read=sum(stage.inputRecords() for stage in job_stages),
        shuffled=sum(stage.shuffleWriteRecords() for stage in job_stages),
        shuffled_bytes=sum(stage.shuffleWriteBytes() for stage in job_stages),
        shuffled_per_task=max(
            (
                stage.shuffleWriteRecords() / max(stage.numTasks(), 1)
                for stage in job_stages
            ),
            default=0,
        ),
    )


def run_sql(sql: str, export_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet file in the export registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(export_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def run_reference_query(name: str, export_dir: str) -> list[tuple]:
    """Run the named reference SQL query and return its sorted rows."""
    return rows(run_sql(definition(name), export_dir))


def assert_matches_sql(result_df: DataFrame, sql: str, export_dir: str) -> None:
    """Assert that column names and values match the SQL result, with a tolerance for floats."""
    expected = run_sql(sql, export_dir)
    expected_rows = [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in rows(expected)
    ]
    actual_rows = rows(result_df)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if pair[0] != pair[1]
    ]
    assert (
        result_df.columns == expected.column_names
    ), f"{result_df.columns} on {export_dir}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}, on {export_dir}"
    assert not mismatches, f"found and expected {mismatches[0]} on {export_dir}"
