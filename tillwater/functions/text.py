"""Text normalization."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    rlike,
    translate,
    trim,
    when,
)


def to_single_line(address: Column | str) -> Column:
    """Replace each line feed with a comma and a space."""
    return replace(address, lit("\n"), lit(", "))


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a name so that its variants group together."""
    return lower(trim(name))


def normalize_email(email: Column | str) -> Column:
    """Trim an email and lowercase its ASCII letters. Return null if the result is empty."""
    normalized = translate(trim(email), string.ascii_uppercase, string.ascii_lowercase)
    return nullif(normalized, lit(""))


def normalize_phone(phone: Column | str) -> Column:
    """Strip non-digits from a phone number. Return null for placeholders with no nonzero digit."""
    return when(rlike(phone, lit("[1-9]")), regexp_replace(phone, "[^0-9]", ""))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def first_matching_condition(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if there is none."""
    names = (when(condition, name) for name, condition in conditions.items())
    return coalesce(*names, lit(otherwise).cast("string"))
