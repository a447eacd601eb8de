"""Exact arithmetic for means and monetary amounts, rounding half away from zero."""

from __future__ import annotations


def mean_to_integer(total: str, count: str) -> str:
    """Round the mean of integers to the nearest integer (2.5 becomes 3); null if the count is 0."""
    return f"((2 * {total} + IF({total} < 0, -{count}, {count})) DIV nullif(2 * {count}, 0))"


def mean_to_two_decimals(total: str, count: str) -> str:
    """Round the mean of integers to two decimal places; null if the count is 0."""
    return f"CAST(try_divide(CAST({total} AS decimal(20,0)), {count}) AS decimal(14,2))"


def round_to_cents(amount: str) -> str:
    """Round an amount to two decimal places, using a type wide enough for any total."""
    return f"CAST({amount} AS decimal(24,2))"


def double_literal(value: float) -> str:
    """Return a full-precision double literal for statistical jobs. Never use it for money."""
    return f"({float(value)!r}D)"
