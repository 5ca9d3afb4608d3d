"""Parse raw write requests into typed, validated statements. Invalid values never raise errors."""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, when

from tillwater.functions.rules import parse_field, parse_violations, value_violations
from tillwater.functions.text import first_matching_condition
from tillwater.model.requests import ID_INPUTS, KINDS, REQUEST_SCHEMA, RequestKind
from tillwater.model.spec import Field, Table
from tillwater.operators.changes import greatest_id

NEW_ID = "new_id"
PROBLEM = "problem"
REJECTED = "rejected_statements"

# Returns a table's rows as they are before the statements are applied.
TableReader = Callable[[Table], DataFrame]


def is_kind(*kinds: RequestKind) -> Column:
    """Build a predicate for requests whose table and verb exactly match one of ``kinds``."""
    conditions = (
        f"table_name = '{kind.table.name}' AND verb = '{kind.verb}'" for kind in kinds
    )
    return expr(" OR ".join(conditions))


def get_input_entry(name_sql: str) -> Column:
    """Return the first ``params`` entry named by the SQL expression, or null if there is none."""
    return expr(f"get(params, int(array_position(params.col, {name_sql})) - 1)")


def read_statements(requests: DataFrame, *kinds: RequestKind) -> DataFrame:
    """Parse the requests of the given kinds, deduplicating repeated deliveries."""
    return parse_statements(requests.where(is_kind(*kinds)).distinct(), kinds)


def parse_statements(
    requests: DataFrame, kinds: Sequence[RequestKind] = KINDS
) -> DataFrame:
    """Add typed input columns for the given kinds, and a ``problem`` column.

    ``problem`` is null for a valid statement and otherwise holds its first validation error, such
    as ``price:malformed``. Unique and foreign key constraints are not checked here.
    """
    error = when(~is_kind(*kinds), "unknown_kind")
    for kind in kinds:
        error = error.when(is_kind(kind), _first_validation_error(kind))
    return cast_inputs(requests, kinds).withColumn(PROBLEM, error)


def cast_inputs(requests: DataFrame, kinds: Sequence[RequestKind]) -> DataFrame:
    """Add a typed column for each text input of these kinds; it is null for any other kind.

    An omitted input takes its default, whereas an explicit null stays null.
    """
    cases = defaultdict(list)
    for kind in kinds:
        for field in kind.text_inputs:
            cases[field.name].append(when(is_kind(kind), _cast_input(field)))
    return requests.withColumns(
        {name: coalesce(*values) for name, values in cases.items()}
    )


def valid(statements: DataFrame) -> DataFrame:
    return statements.where(isnull(PROBLEM))


def get_rejected_statements(statements: DataFrame) -> DataFrame:
    """Return invalid statements in raw form with a reason, so they can be fixed and resubmitted."""
    reason = col(PROBLEM).alias("reason")
    return statements.where(isnotnull(PROBLEM)).select(*REQUEST_SCHEMA.names, reason)


def with_problem(statements: DataFrame, error: Column) -> DataFrame:
    """Set ``problem`` to ``error`` for statements that have no validation error yet."""
    return statements.withColumn(PROBLEM, coalesce(PROBLEM, error))


def new_id(
    table: Table,
    existing: DataFrame,
    requests: DataFrame,
    write_id_column: str = "write_id",
) -> Column:
    """Generate a surrogate key for the row inserted by the statement in ``write_id_column``.

    The key is the maximum existing id plus the statement's position in the log, so it requires no
    sort and is deterministic across reruns. Like a database sequence, it can leave gaps.
    """
    position = col(write_id_column) - requests.select(F.min("write_id")).scalar() + 1
    return greatest_id(existing, table.key) + position


def _get_field_entry(field: Field) -> Column:
    return get_input_entry(f"'{field.name}'")


def _cast_input(field: Field) -> Column:
    entry = _get_field_entry(field)
    value = parse_field(field, entry["val"])
    if field.default is None:
        return value
    return when(entry.isNotNull(), value).otherwise(field.default).cast(field.type)


def _first_validation_error(kind: RequestKind) -> Column:
    error_conditions = {}
    for field in kind.inputs:
        value = col(field.name)
        checks = value_violations(field, value)
        if field.name not in ID_INPUTS:
            checks = (
                parse_violations(field, _get_field_entry(field)["val"], value) | checks
            )
        error_conditions |= {
            f"{field.name}:{error}": condition for error, condition in checks.items()
        }
    return first_matching_condition(error_conditions)
