"""Column expressions and SQL predicates for order status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from stockturn.schemas import PENDING, PROCESSED

# Null-safe SQL predicates on the `status` column: a null status evaluates to false.
IS_PROCESSED = f"(status <=> '{PROCESSED}')"
IS_PENDING = f"(status <=> '{PENDING}')"


def label_status(is_allocated: Column) -> Column:
    """Return `PROCESSED` if the order was allocated stock, otherwise `PENDING`."""
    return when(is_allocated, PROCESSED).otherwise(PENDING)
