"""Approximate query results must stay within their error bounds of the exact results."""

import pytest

from tests.support import run_reference_query, rows
from tillwater.marts import queries


@pytest.fixture(params=["large", "awkward", "empty"])
def export(request, data_dir, awkward_export, empty_export) -> str:
    export_dirs = {
        "large": str(data_dir / "sf0.1"),
        "awkward": awkward_export,
        "empty": empty_export,
    }
    return export_dirs[request.param]


def assert_close_counts(pairs: list[tuple[int, int]]) -> None:
    errors = [(abs(estimate - count), count) for estimate, count in pairs]
    assert all(error <= max(0.15 * count, 5) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.9 * len(
        errors
    )


def test_approx_distinct_buyers(spark, export):
    actual = rows(queries.approx_distinct_buyers(spark, export))
    expected = run_reference_query("category_buyers", export)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert_close_counts(
        [(approx[3], exact[3]) for approx, exact in zip(actual, expected)]
    )


def test_approx_rolling_active_customers(spark, export):
    actual = rows(queries.approx_rolling_active_customers(spark, export))
    expected = run_reference_query("active_customers", export)
    assert [row[0] for row in actual] == [row[0] for row in expected]
    for window in (1, 2, 3):
        assert_close_counts(
            [(approx[window], exact[window]) for approx, exact in zip(actual, expected)]
        )


def test_approx_order_value_quantiles(spark, export):
    actual = rows(queries.approx_order_value_quantiles(spark, export))
    groups = run_reference_query("order_values", export)
    assert [row[:3] for row in actual] == [
        (*group, len(totals)) for *group, totals in groups
    ]
    for (*_, p50, p90, p99), (*_, totals) in zip(actual, groups):
        assert p50 <= p90 <= p99
        for quantile, value in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert value in totals
            assert (
                sum(total < value for total in totals)
                <= (quantile + 0.001) * len(totals) + 1
            )
            assert (
                sum(total <= value for total in totals)
                >= (quantile - 0.001) * len(totals) - 1
            )


def test_approx_hot_keys(spark, export):
    actual = {row[:3]: row[3:] for row in rows(queries.approx_hot_keys(spark, export))}
    exact_counts = {
        row[:3]: row[3:] for row in run_reference_query("key_traffic", export)
    }
    assert {
        key for key, (count, total) in exact_counts.items() if count >= 0.01 * total
    } <= actual.keys()
    for key, (estimate, month_rows) in actual.items():
        count, total = exact_counts[key]
        assert month_rows == total and count >= 0.005 * total >= abs(estimate - count)
