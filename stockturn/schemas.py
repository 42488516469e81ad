"""Schemas and key constraints for feed records and warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

Schema = Mapping[str, str]
"""Mapping of column names to Spark SQL types, in table order."""

MONEY = "decimal(10,2)"
WIDE_MONEY = "decimal(38,2)"

# Order status values as stored in the order header and ledger tables.
PROCESSED = "Processado"
PENDING = "Pendente"


@dataclass(frozen=True)
class FeedField:
    """A field of a feed record. String fields have a maximum length in code points."""

    name: str
    type: str
    max_length: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the primary key of the `parent` table."""

    table: str
    column: str
    parent: str


# The 25 fields of a feed record, in file order, with their types and length limits.
FEED_FIELDS = (
    FeedField("source_product_id", "bigint"),
    FeedField("source_order_id", "bigint"),
    FeedField("source_item_id", "bigint"),
    FeedField("customer_code", "string", 6),
    FeedField("purchase_date", "date"),
    FeedField("payment_date", "date"),
    FeedField("email", "string", 255),
    FeedField("buyer_name", "string", 255),
    FeedField("tax_id", "string", 14),
    FeedField("phone", "string", 20),
    FeedField("sku", "string", 50),
    FeedField("product_name", "string", 255),
    FeedField("quantity", "int"),
    FeedField("currency", "string", 3),
    FeedField("price", MONEY),
    FeedField("ship_service", "string", 50),
    FeedField("recipient_name", "string", 255),
    FeedField("address1", "string", 255),
    FeedField("address2", "string", 255),
    FeedField("address3", "string", 255),
    FeedField("city", "string", 100),
    FeedField("state", "string", 100),
    FeedField("postal_code", "string", 20),
    FeedField("country", "string", 100),
    FeedField("ioss_number", "string", 20),
)
FEED_COLUMNS = tuple(field.name for field in FEED_FIELDS)
ADDRESS_COLUMNS = (
    "address1",
    "address2",
    "address3",
    "city",
    "state",
    "postal_code",
    "country",
)
CUSTOMER_DETAILS = (
    "customer_code",
    "name",
    "tax_id",
    "email",
    "phone",
    *ADDRESS_COLUMNS,
    "ioss_number",
)

WAREHOUSE_TABLES: Mapping[str, Schema] = {
    "staging": {
        "batch_id": "bigint",
        **{field.name: field.type for field in FEED_FIELDS},
    },
    "customers": {"customer_id": "bigint", **dict.fromkeys(CUSTOMER_DETAILS, "string")},
    "order_headers": {
        "order_id": "bigint",
        "source_order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "payment_date": "date",
        "ship_service": "string",
        "recipient_name": "string",
        "status": "string",
    },
    "products": {
        "product_id": "bigint",
        "name": "string",
        "sku": "string",
        "price": MONEY,
    },
    "order_items": {
        "item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "currency": "string",
    },
    "stock": {
        "stock_id": "bigint",
        "product_id": "bigint",
        "sku": "string",
        "quantity": "bigint",
    },
    "fulfilments": {
        "fulfilment_id": "bigint",
        "order_id": "bigint",
        "source_order_id": "bigint",
        "value": MONEY,
        "status": "string",
        "fulfilment_date": "date",
    },
    "purchases": {
        "purchase_id": "bigint",
        "order_id": "bigint",
        "source_order_id": "bigint",
        "product_id": "bigint",
        "purchase_date": "date",
        "status": "string",
    },
}

INPUT_TABLES: Mapping[str, Schema] = {
    "feed_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "batch_id": "bigint",
        "line": "string",
    },
    "stock_receipts": {
        "batch_id": "bigint",
        "stock_id": "bigint",
        "sku": "string",
        "delta": "bigint",
    },
}

SCHEMAS: Mapping[str, Schema] = {**WAREHOUSE_TABLES, **INPUT_TABLES}

QUARANTINE: Schema = {
    "batch_id": "bigint",
    "file": "string",
    "file_id": "bigint",
    "line_no": "bigint",
    "line": "string",
}

# Receipts applied to stock by each run, identified by its batch (`run`) and warehouse `version`.
BOOKED_RECEIPTS: Schema = {
    "batch_id": "bigint",
    "stock_id": "bigint",
    "sku": "string",
    "booked": "bigint",
    "run": "bigint",
    "version": "bigint",
}

UNBOOKED_RECEIPTS: Schema = {
    "batch_id": "bigint",
    "stock_id": "bigint",
    "sku": "string",
    "offered": "bigint",
    "booked": "bigint",
    "unbooked": "bigint",
    "reason": "string",
}

# Every table is partitioned by the write that stored its rows. `PARTITION_KEYS` adds subpartitions.
STORED_IN = "stored_in"
PARTITION_KEYS = {"staging": ("batch_id",)}

LEDGERS = ("fulfilments", "purchases")

PRIMARY_KEYS = {
    "customers": "customer_id",
    "order_headers": "order_id",
    "products": "product_id",
    "order_items": "item_id",
    "stock": "stock_id",
    "fulfilments": "fulfilment_id",
    "purchases": "purchase_id",
}
UNIQUE_KEYS = (("products", "sku"),)

# Lookup keys used during loads. Stored tables may contain duplicate values.
BUSINESS_KEYS = (
    ("customers", "tax_id"),
    ("order_headers", "source_order_id"),
    ("stock", "sku"),
)

# Lookup keys used by ETL runs, with values that increase over time.
RANGE_TRACKED_KEYS = (
    *((table, key) for table, key in PRIMARY_KEYS.items() if table != "stock"),
    ("staging", "source_order_id"),
    ("order_headers", "source_order_id"),
    ("order_items", "order_id"),
    ("booked_receipts", "batch_id"),
)

FOREIGN_KEYS = (
    ForeignKey("order_headers", "customer_id", "customers"),
    ForeignKey("order_items", "order_id", "order_headers"),
    ForeignKey("order_items", "product_id", "products"),
    ForeignKey("stock", "product_id", "products"),
    ForeignKey("fulfilments", "order_id", "order_headers"),
    ForeignKey("purchases", "order_id", "order_headers"),
    ForeignKey("purchases", "product_id", "products"),
)

# Child tables come before the parent tables they reference.
DROP_ORDER = (
    "staging",
    "fulfilments",
    "stock",
    "order_items",
    "purchases",
    "order_headers",
    "products",
    "customers",
)


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())
