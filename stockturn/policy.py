"""Policy settings that control allocation priority and what a run records."""

from __future__ import annotations

from dataclasses import dataclass

PRIORITIES = ("customer", "value", "payment_date")
STOCK_CHECK_MODES = ("sku", "line")
RECEIPT_KEYS = ("sku", "stock_id")
RECEIPT_DUE_MODES = ("own", "so_far", "all")


@dataclass(frozen=True)
class Policy:
    """Stock allocation settings for a run. The defaults prevent negative stock and double debits.

    Attributes:
        priority: Which orders are allocated first: the lowest `customer` id, the highest `value`
            or the earliest `payment_date`.
        check: With `sku`, stock is checked against an order's total quantity per SKU. With `line`,
            each line is checked separately, so an order that repeats a SKU can oversell it.
        distinct: Deduplicate identical lines within an order, since reloads create duplicates.
        reprocess: Also reallocate processed orders, which debits their stock again.
        fanout: Write each purchase once per staged row of its order, not once per line.
        receipts_by: The join key used to match receipts to stock.
        renormalise: Normalise all of staging in every run, which reinserts old lines as items.
        receipts_due: Which receipts a batch run books: only those of its `own` batch, or also the
            outstanding receipts of the batches `so_far`, or of `all` batches.
    """

    priority: str = "customer"
    check: str = "sku"
    distinct: bool = True
    reprocess: bool = False
    fanout: bool = False
    receipts_by: str = "sku"
    renormalise: bool = False
    receipts_due: str = "own"

    def __post_init__(self) -> None:
        choices = {
            "priority": PRIORITIES,
            "check": STOCK_CHECK_MODES,
            "receipts_by": RECEIPT_KEYS,
            "receipts_due": RECEIPT_DUE_MODES,
        }
        for name, allowed in choices.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be one of {allowed}, not {getattr(self, name)!r}"
                )


DEFAULT_POLICY = Policy()

# Every run normalises all of staging, reprocesses every order, checks stock per line and writes one
# purchase row per staged row.
LITERAL_POLICY = Policy(check="line", reprocess=True, fanout=True, renormalise=True)
