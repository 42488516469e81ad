"""Row-by-row Python reference implementation of the business rules, to verify the Spark jobs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from copy import deepcopy
from datetime import date
from decimal import Decimal

from stockturn.schemas import (
    FEED_COLUMNS,
    FEED_FIELDS,
    PENDING,
    PRIMARY_KEYS,
    PROCESSED,
    WAREHOUSE_TABLES,
    FeedField,
)


def parse_value(field: FeedField, text: str):
    """Parse text as the field's type. Raises ValueError if the text is invalid for the field."""
    if text == "":
        return None
    if field.type == "string" and len(text) <= field.max_length:
        return text
    if field.type == "date" and re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return date.fromisoformat(text)
    if field.type.startswith("decimal") and re.fullmatch(
        r"-?[0-9]{1,8}(\.[0-9]{1,2})?", text
    ):
        return Decimal(text)
    if field.type.endswith("int") and re.fullmatch("-?[0-9]+", text):
        bound = 2**63 if field.type == "bigint" else 2**31
        if -bound <= int(text) < bound:
            return int(text)
    raise ValueError(text)


def parse_line(line: str) -> dict | None:
    """Parse a data line into a record, or return None if it is malformed."""
    try:
        fields = zip(FEED_FIELDS, line.removesuffix("\r").split(";"), strict=True)
        return {field.name: parse_value(field, text) for field, text in fields}
    except ValueError:
        return None


def allocate_stock(
    baskets: Iterable[list[tuple]], stock: dict, check: str = "sku"
) -> list[str]:
    """Allocate baskets of (sku, quantity) in order and return their statuses. Mutates `stock`."""
    statuses = []
    for basket in baskets:
        totals = Counter()
        for sku, quantity in basket:
            totals[sku] += quantity
        demand = basket if check == "line" else totals.items()
        in_stock = all(quantity <= stock.get(sku, 0) for sku, quantity in demand)
        if in_stock:
            for sku, quantity in totals.items():
                stock[sku] = stock.get(sku, 0) - quantity
        statuses.append(PROCESSED if in_stock else PENDING)
    return statuses


def nulls_last_key(row: dict, *columns: str) -> list:
    return [(row[column] is None, row[column]) for column in columns]


class Shop:
    """In-memory model of the eight warehouse tables, each stored as a list of dicts."""

    def __init__(self, initial_tables: dict[str, list[dict]] | None = None) -> None:
        self.tables = {
            name: deepcopy((initial_tables or {}).get(name, []))
            for name in WAREHOUSE_TABLES
        }
        self.last_id = {
            table: max((row[key] for row in self.tables[table]), default=0)
            for table, key in PRIMARY_KEYS.items()
        }

    def insert(self, table: str, values: dict) -> dict:
        self.last_id[table] += 1
        row = {column: values.get(column) for column in WAREHOUSE_TABLES[table]}
        row[PRIMARY_KEYS[table]] = self.last_id[table]
        self.tables[table].append(row)
        return row

    def first_rows(self, table: str, column: str) -> dict:
        rows = sorted(self.tables[table], key=lambda row: -row[PRIMARY_KEYS[table]])
        return {row[column]: row for row in rows if row[column] is not None}

    def run(
        self, feed_lines: list[dict], receipts: list[dict], run_date: date
    ) -> list[dict]:
        """Run the full pipeline once and return the new fulfilment entries."""
        self.normalise(self.load(feed_lines))
        self.book((receipt["sku"], receipt["delta"]) for receipt in receipts)
        return self.process(run_date)

    def load(self, feed_lines: list[dict]) -> list[dict]:
        staged = [
            {"batch_id": line["batch_id"], **record}
            for line in feed_lines
            if line["line_no"] > 1 and (record := parse_line(line["line"]))
        ]
        self.tables["staging"] += staged
        return staged

    def run_batches(self, inputs: dict[str, list[dict]], run_date: date) -> list[dict]:
        """Run the pipeline for each feed batch and return fulfilment entries with their batch id."""
        entries = []
        for batch_id in sorted({line["batch_id"] for line in inputs["feed_lines"]}):
            lines, receipts = (
                [row for row in inputs[name] if row["batch_id"] == batch_id]
                for name in ("feed_lines", "stock_receipts")
            )
            batch_entries = self.run(lines, receipts, run_date)
            entries += [{"batch_id": batch_id, **entry} for entry in batch_entries]
        return entries

    def normalise(self, staged: list[dict]) -> None:
        required_keys = ("source_order_id", "tax_id", "sku")
        valid_rows = [
            row for row in staged if all(row[key] is not None for key in required_keys)
        ]
        sort_columns = (
            "purchase_date",
            "source_order_id",
            "source_item_id",
            *FEED_COLUMNS,
        )
        valid_rows.sort(key=lambda row: nulls_last_key(row, *sort_columns))

        def find_new_rows(table: str, key: str) -> list[dict]:
            earliest = {row[key]: row for row in reversed(valid_rows)}
            return [
                earliest[new_key]
                for new_key in sorted(earliest.keys() - self.first_rows(table, key))
            ]

        for row in find_new_rows("customers", "tax_id"):
            self.insert("customers", row | {"name": row["buyer_name"]})
        customers = self.first_rows("customers", "tax_id")
        for row in find_new_rows("order_headers", "source_order_id"):
            header = (
                customers[row["tax_id"]] | row | {"order_date": row["purchase_date"]}
            )
            self.insert("order_headers", header)
        stock_by_sku = self.first_rows("stock", "sku")
        for row in find_new_rows("products", "sku"):
            product = self.insert("products", row | {"name": row["product_name"]})
            if row["sku"] not in stock_by_sku:
                self.insert("stock", product | {"quantity": 0})
        headers = self.first_rows("order_headers", "source_order_id")
        products = self.first_rows("products", "sku")
        valid_rows.sort(
            key=lambda row: nulls_last_key(
                row, "source_order_id", "sku", "quantity", "currency"
            )
        )
        for row in valid_rows:
            self.insert(
                "order_items",
                headers[row["source_order_id"]] | products[row["sku"]] | row,
            )

    def book(self, movements: Iterable[tuple], key_column: str = "sku") -> None:
        rows = self.first_rows("stock", key_column)
        for key, delta in movements:
            if key in rows and delta is not None:
                rows[key]["quantity"] = (rows[key]["quantity"] or 0) + delta

    def on_hand(self) -> dict[str, int]:
        quantity_by_sku = Counter()
        for row in self.tables["stock"]:
            if row["sku"] is not None:
                quantity_by_sku[row["sku"]] += row["quantity"] or 0
        return quantity_by_sku

    def open_orders(self, literal: bool = False) -> list[dict]:
        """Return open orders sorted by customer, each with its `headers`, `lines` and `value`."""
        headers = self.first_rows("order_headers", "order_id")
        products = self.first_rows("products", "product_id")
        headers_by_order = defaultdict(list)
        lines_by_order = defaultdict(set)
        for header in headers.values():
            headers_by_order[header["source_order_id"]].append(header)
        for item in self.tables["order_items"]:
            has_valid_keys = (
                item["order_id"] in headers and item["product_id"] in products
            )
            if (
                has_valid_keys
                and item["quantity"] is not None
                and item["quantity"] >= 0
            ):
                source_order_id = headers[item["order_id"]]["source_order_id"]
                lines_by_order[source_order_id].add(
                    (item["product_id"], item["quantity"])
                )

        orders = []
        for source_order_id, items in lines_by_order.items():
            order_headers = headers_by_order[source_order_id]
            is_processed = any(
                header["status"] == PROCESSED for header in order_headers
            )
            if source_order_id is None or (is_processed and not literal):
                continue
            lines = [
                products[product_id] | {"quantity": quantity}
                for product_id, quantity in sorted(items)
            ]
            line_totals = [
                row["quantity"] * row["price"]
                for row in lines
                if row["price"] is not None
            ]
            orders.append(
                {
                    "source_order_id": source_order_id,
                    "order_id": min(header["order_id"] for header in order_headers),
                    "customer_id": min(
                        {row["customer_id"] for row in order_headers} - {None},
                        default=None,
                    ),
                    "value": sum(line_totals) if line_totals else None,
                    "headers": order_headers,
                    "lines": lines,
                    "basket": [(line["sku"], line["quantity"]) for line in lines],
                }
            )
        return sorted(
            orders,
            key=lambda row: nulls_last_key(row, "customer_id", "source_order_id"),
        )

    def process(self, run_date: date, literal: bool = False) -> list[dict]:
        """Allocate stock to the open orders and return their fulfilment entries."""
        dates_by_order = defaultdict(list)
        for row in self.tables["staging"]:
            dates_by_order[row["source_order_id"]].append(row["purchase_date"])
        orders = self.open_orders(literal)
        entries = []
        debits = []
        baskets = (row["basket"] for row in orders)
        check = "line" if literal else "sku"
        for order, status in zip(
            orders, allocate_stock(baskets, self.on_hand(), check)
        ):
            order |= {"status": status, "fulfilment_date": run_date}
            if abs(order["value"] or 0) >= 10**8:
                order["value"] = None
            entries.append(self.insert("fulfilments", order))
            for header in order["headers"]:
                header["status"] = status
            if status == PROCESSED:
                debits += [(sku, -quantity) for sku, quantity in order["basket"]]
            if staged_dates := dates_by_order[order["source_order_id"]]:
                earliest = min(set(staged_dates) - {None}, default=None)
                for line in order["lines"]:
                    for purchase_date in staged_dates if literal else [earliest]:
                        self.insert(
                            "purchases", order | line | {"purchase_date": purchase_date}
                        )
        self.book(debits)
        return entries
