"""Deterministic arithmetic that is independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def stable_sum(expression: str) -> Column:
    """Deterministically sum a SQL expression of doubles below 10^9, to nine decimal places.

    Floating-point rounding depends on summation order, so values are summed as scaled integers.
    """
    return expr(
        f"double(sum(CAST(bigint(rint(({expression}) * 1e9)) AS decimal(19,0)))) / 1e9"
    )
