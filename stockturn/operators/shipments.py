"""Build one shipment per order processed in a run, with the details a shipping service needs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockturn.functions.status import IS_PROCESSED
from stockturn.primitives.joins import semi_join, lookup_join
from stockturn.primitives.narrowing import prefilter_by_keys
from stockturn.primitives.picking import last_row_per_key
from stockturn.schemas import ADDRESS_COLUMNS
from stockturn.sources.scratch import materialize
from stockturn.sources.tables import Tables

DESTINATION_COLUMNS = (*ADDRESS_COLUMNS, "ioss_number")


def build_shipments(decisions: DataFrame, tables: Tables) -> DataFrame:
    """Return the processed orders in `decisions` with service, recipient, destination and value.

    Service, recipient and customer come from the order's first header. A customer record only holds
    the address of their first order, so all destination columns come from the order's latest
    staging row with an address, falling back to the customer record. `address_source` records which
    was used. Shipments missing a service, recipient or address are flagged as `held`.
    """
    processed = materialize(
        decisions.where(IS_PROCESSED).select(
            "source_order_id", "order_id", "units", "value"
        )
    )
    headers = prefilter_by_keys(tables.order_headers, processed, "order_id").drop(
        "source_order_id"
    )
    orders = processed.join(headers, "order_id")

    key = "source_order_id"
    destination_expr = f"struct({', '.join(DESTINATION_COLUMNS)})"
    staged = semi_join(
        prefilter_by_keys(tables.staging, processed, key).where("address1 IS NOT NULL"),
        processed,
        key,
    )
    latest_staged = last_row_per_key(
        staged, [key], ("batch_id", "source_item_id", *DESTINATION_COLUMNS)
    )
    customer_addresses = prefilter_by_keys(
        tables.customers, orders, "customer_id"
    ).where("address1 IS NOT NULL")

    orders = orders.join(
        latest_staged.selectExpr(key, f"{destination_expr} AS own"), key, "left"
    )
    customer_addresses = customer_addresses.selectExpr(
        "customer_id", f"{destination_expr} AS home"
    )
    source_expr = "CASE WHEN own IS NOT NULL THEN 'staging' WHEN home IS NOT NULL THEN 'customer' END"
    return (
        lookup_join(orders, customer_addresses, "customer_id", "left")
        .selectExpr("*", "coalesce(own, home) AS place")
        .selectExpr(
            key,
            "ship_service",
            "recipient_name",
            "place.*",
            f"{source_expr} AS address_source",
            "units",
            "value",
            "ship_service IS NULL OR recipient_name IS NULL OR place IS NULL AS held",
        )
    )
