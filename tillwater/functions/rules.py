"""Predicates for field constraints, and strict parsing of strings to field types.

As in SQL, a null violates only the required (NOT NULL) constraint.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, trim, when
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampType,
)

from tillwater.model.spec import Field

# Accepted formats, ignoring leading and trailing spaces. Spark's casts are much more permissive.
_TYPE_PATTERNS = {
    IntegralType: r"-?[0-9]+",
    DecimalType: r"-?[0-9]+(\.[0-9]+)?",
    BooleanType: r"true|false",
    TimestampType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def out_of_range(field: Field, value: Column) -> Column:
    is_out_of_range = lit(False)
    if field.minimum is not None:
        is_out_of_range |= value < field.minimum
    if field.maximum is not None:
        is_out_of_range |= value > field.maximum
    return is_out_of_range


def not_allowed(field: Field, value: Column) -> Column:
    return ~value.isin(*field.allowed)


def too_long(field: Field, value: Column) -> Column:
    return length(value) > field.max_length


def value_violations(field: Field, value: Column) -> dict[str, Column]:
    """Return constraint violation predicates for a typed value, keyed by violation name."""
    violations = {}
    if field.required:
        violations["missing"] = value.isNull()
    if field.bounded:
        violations["out_of_range"] = out_of_range(field, value)
    if field.allowed:
        violations["not_allowed"] = not_allowed(field, value)
    return violations


def parse_field(field: Field, text: Column) -> Column:
    """Parse ``text`` as the field's type, returning null if it is malformed or overflows.

    Decimals are rounded half away from zero, and timestamps are interpreted as UTC.
    """
    if isinstance(field.type, StringType):
        return text
    normalized = trim(text)
    if isinstance(field.type, TimestampType):
        normalized = concat(normalized, lit("Z"))
    return when(_matches_type_pattern(field, text), normalized.try_cast(field.type))


def parse_violations(field: Field, text: Column, parsed: Column) -> dict[str, Column]:
    """Return type violation predicates keyed by name, given the result of ``parse_field``."""
    if isinstance(field.type, StringType):
        return {"too_long": too_long(field, text)} if field.max_length else {}
    parse_failed = text.isNotNull() & parsed.isNull()
    if isinstance(field.type, NumericType):
        return {
            "overflow": parse_failed & _matches_type_pattern(field, text),
            "malformed": parse_failed,
        }
    return {"malformed": parse_failed}


def _matches_type_pattern(field: Field, text: Column) -> Column:
    pattern = next(
        pattern
        for type_class, pattern in _TYPE_PATTERNS.items()
        if isinstance(field.type, type_class)
    )
    return text.rlike(rf"\A *({pattern}) *\z")
