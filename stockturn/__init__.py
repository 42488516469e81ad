"""Order fulfilment on Spark: feed ingestion, all-or-nothing stock allocation and ledger updates."""

from stockturn.operators.allocation import allocate, allocate_orders
from stockturn.plans.processing import process_orders
from stockturn.policy import Policy
from stockturn.session import build_session
from stockturn.sources.tables import read_tables
from stockturn.sources.warehouse import Warehouse

__all__ = [
    "Policy",
    "Warehouse",
    "allocate",
    "allocate_orders",
    "build_session",
    "read_tables",
]
