"""Decimal expressions for money. Amounts that overflow their column become null, not errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from stockturn.schemas import MONEY, WIDE_MONEY


def as_money(amount: str) -> Column:
    """Cast a SQL expression to `MONEY`, returning null if it exceeds eight integer digits."""
    return expr(f"try_cast({amount} AS {MONEY})")


def as_wide_money(amount: str) -> Column:
    """Cast a SQL expression to `WIDE_MONEY`, which has enough precision for table-wide totals."""
    return expr(f"CAST({amount} AS {WIDE_MONEY})")


def total(amount: str) -> Column:
    """Sum a SQL expression over a group, returning null if all values are null."""
    return as_wide_money(f"sum({amount})")


def sum_or_zero(amount: str, where: str = "true") -> Column:
    """Sum a SQL expression over a group's rows that match `where`, coalescing null to 0."""
    return as_wide_money(f"coalesce(sum({amount}) FILTER (WHERE {where}), 0)")
