from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.support import at, rows
from tillwater.functions import money, rules, text, times
from tillwater.model.shop import ORDER_ITEMS, PRODUCTS, REVIEWS, SHIPPING


@pytest.fixture
def evaluate(spark):
    def evaluate_expressions(*expressions):
        columns = (
            expression.alias(f"c{index}")
            for index, expression in enumerate(expressions)
        )
        return rows(spark.range(1).select(*columns))[0]

    return evaluate_expressions


def test_date_month_and_hour_truncation_uses_utc(evaluate):
    timestamp = lit(at(minutes=10))
    assert evaluate(
        times.utc_date(timestamp), times.utc_month(timestamp), times.utc_hour(timestamp)
    ) == (
        date(2025, 3, 1),
        date(2025, 3, 1),
        at(0),
    )


def test_utc_date_handles_pre_epoch_timestamp(evaluate):
    assert evaluate(times.utc_date(lit(times.EPOCH - times.MICROSECOND))) == (
        date(1969, 12, 31),
    )


def test_shift_uses_24_hour_days_across_dst_transition(evaluate):
    start = lit(at(0))
    assert evaluate(times.shift(start, 10), times.shift(start, -1, 3)) == (
        at(240),
        at(-21),
    )


@pytest.mark.parametrize("days", [3_000_000, -800_000, 2**31 - 1, -(2**31)])
def test_shift_returns_null_when_out_of_range(evaluate, days):
    assert evaluate(times.shift(lit(at(0)), days)) == (None,)


def test_batch_label_uses_utc_and_truncates_fractional_seconds(evaluate):
    landed_at = lit(datetime(2025, 3, 9, 2, 30, 59, 999999, UTC))
    assert evaluate(times.batch_label(lit("orders"), landed_at)) == (
        "orders_20250309_023059",
    )


@pytest.mark.parametrize(
    ("total", "discount", "tax"),
    [("100.00", "5.00", "7.60"), ("3.00", "15.00", "-0.96"), ("0.00", "0.06", "0.00")],
)
def test_tax_is_exact_and_can_be_negative(evaluate, total, discount, tax):
    tax_expr = money.order_tax(lit(Decimal(total)), lit(Decimal(discount)))
    assert evaluate(tax_expr) == (Decimal(tax),)


def test_to_single_line_replaces_only_line_feeds(evaluate):
    assert evaluate(text.to_single_line(lit(" a\nb\r\n"))) == (" a, b\r, ",)


def test_normalizes_emails_and_phone_numbers(evaluate):
    # The emails and phone numbers are synthetic.
    emails = (
        text.normalize_email(lit(email)) for email in (" ÉVA@Example.test ", "  ")
    )
    phones = (
        text.normalize_phone(lit(phone)) for phone in ("(555) 01-00", "000", "n/a")
    )
    assert evaluate(*emails, *phones) == (
        "Éva@example.test",
        None,
        "5550100",
        None,
        None,
    )


@pytest.mark.parametrize(
    ("field", "raw", "value", "problem"),
    [
        (ORDER_ITEMS["quantity"], " 007 ", 7, None),
        (ORDER_ITEMS["quantity"], "-2147483648", -(2**31), None),
        (ORDER_ITEMS["quantity"], "2147483648", None, "overflow"),
        (ORDER_ITEMS["quantity"], "9" * 60, None, "overflow"),
        (ORDER_ITEMS["quantity"], "+1", None, "malformed"),
        (ORDER_ITEMS["quantity"], "1\n", None, "malformed"),
        (ORDER_ITEMS["quantity"], "", None, "malformed"),
        (REVIEWS["rating"], "32768", None, "overflow"),
        (PRODUCTS["price"], "-2.345", Decimal("-2.35"), None),
        (PRODUCTS["price"], "1.004" + "9" * 60, Decimal("1.00"), None),
        (PRODUCTS["price"], "99999999.995", None, "overflow"),
        (PRODUCTS["price"], "1e3", None, "malformed"),
        (PRODUCTS["is_active"], "false", False, None),
        (PRODUCTS["is_active"], "TRUE", None, "malformed"),
        (PRODUCTS["sku"], "😀" * 50, "😀" * 50, None),
        (PRODUCTS["sku"], "a" * 50 + " ", "a" * 50 + " ", "too_long"),
        (SHIPPING["shipped_at"], "2025-03-01 02:00:00", at(2), None),
        (SHIPPING["shipped_at"], "2025-02-29 00:00:00", None, "malformed"),
        (SHIPPING["shipped_at"], "2025-03-01T02:00:00", None, "malformed"),
    ],
)
def test_text_is_parsed_strictly(evaluate, field, raw, value, problem):
    parsed = rules.parse_field(field, lit(raw))
    violation = text.first_matching_condition(
        rules.parse_violations(field, lit(raw), parsed)
    )
    assert evaluate(parsed, violation) == (value, problem)
