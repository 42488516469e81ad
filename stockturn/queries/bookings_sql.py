"""DuckDB SQL for the expected results of a run's individual write steps."""

from stockturn.queries.shared_sql import (
    ALLOCATION_CTES,
    NEW_LEDGER_ENTRIES,
    OPEN_ORDERS_CTES,
)

RESTOCK = """
    SELECT stock_id, product_id, s.sku,
           CASE WHEN count(delta) = 0 THEN s.quantity
                ELSE coalesce(s.quantity, 0) + sum(delta) END::BIGINT AS quantity,
           coalesce(sum(delta), 0)::BIGINT AS received
    FROM stock s LEFT JOIN stock_receipts USING (stock_id)
    GROUP BY stock_id, product_id, s.sku, s.quantity"""

RESTOCK_LISTED_ROWS = """
    SELECT stock_id, product_id, sku,
           CASE WHEN stock_id IN (1, 2) THEN coalesce(quantity, 0) + 10 ELSE quantity END
               AS quantity,
           stock_id IN (1, 2) AS listed
    FROM stock"""

DEBIT_STOCK = f"""
    WITH RECURSIVE {ALLOCATION_CTES}
    SELECT sku, on_hand AS opening, coalesce(taken, 0) AS debited, opening - debited AS closing
    FROM shelf
    LEFT JOIN (SELECT sku, sum(quantity)::BIGINT AS taken
               FROM wanted JOIN decided USING (source_order_id)
               WHERE status = 'Processado' GROUP BY sku) USING (sku)"""

UPDATE_ORDER_STATUS = f"""
    WITH RECURSIVE {ALLOCATION_CTES}
    SELECT h.order_id, source_order_id, h.status AS old_status,
           coalesce(d.status, h.status) AS status
    FROM order_headers h LEFT JOIN decided d USING (source_order_id)"""

FULFILMENT_ENTRIES = f"WITH RECURSIVE {ALLOCATION_CTES} {NEW_LEDGER_ENTRIES}"

_EARLIEST_DATES_CTE = """
    dates AS (
        SELECT source_order_id, min(purchase_date) AS purchase_date FROM staging GROUP BY ALL)"""

JOIN_PURCHASE_DATES = f"""
    WITH {OPEN_ORDERS_CTES}, {_EARLIEST_DATES_CTE}
    SELECT source_order_id, product_id, quantity, sku, purchase_date
    FROM wanted JOIN dates USING (source_order_id)"""

_DATED_LINES = f"""
    WITH RECURSIVE {ALLOCATION_CTES}, {_EARLIEST_DATES_CTE}
    SELECT turn, order_id, source_order_id, product_id, purchase_date, status
    FROM wanted JOIN decided USING (source_order_id) JOIN dates USING (source_order_id)"""

PROCESSED_PURCHASES = f"{_DATED_LINES} WHERE status = 'Processado'"

PENDING_PURCHASES = f"{_DATED_LINES} WHERE status = 'Pendente'"

_PURCHASES = """
    SELECT (SELECT coalesce(max(purchase_id), 0) FROM purchases)
           + row_number() OVER (ORDER BY turn, product_id, purchase_date NULLS LAST) AS purchase_id,
           order_id, source_order_id, product_id, purchase_date, status
    FROM wanted JOIN decided USING (source_order_id) JOIN dates USING (source_order_id)"""

APPEND_PURCHASES = (
    f"WITH RECURSIVE {ALLOCATION_CTES}, {_EARLIEST_DATES_CTE} {_PURCHASES}"
)

APPEND_PURCHASES_FANOUT = f"""
    WITH RECURSIVE {ALLOCATION_CTES},
    dates AS (SELECT source_order_id, purchase_date FROM staging)
    {_PURCHASES}"""

_SHIPPING_COLUMNS = (
    "address1, address2, address3, city, state, postal_code, country, ioss_number"
)
_LATEST_ADDRESS_FIRST = ", ".join(
    f"{column} DESC NULLS LAST"
    for column in ("batch_id", "source_item_id", *_SHIPPING_COLUMNS.split(", "))
)

DISPATCH_MANIFEST = f"""
    WITH RECURSIVE {ALLOCATION_CTES},
    served AS (
        SELECT d.source_order_id, h.customer_id, ship_service, recipient_name, units, value
        FROM decided d JOIN order_headers h USING (order_id) WHERE d.status = 'Processado'),
    places AS (
        SELECT DISTINCT ON (source_order_id) *
        FROM (SELECT source_order_id, batch_id, source_item_id, {_SHIPPING_COLUMNS},
                     'staging' AS address_source
              FROM staging
              UNION ALL
              SELECT source_order_id, NULL, NULL, {_SHIPPING_COLUMNS}, 'customer'
              FROM served JOIN customers USING (customer_id))
        WHERE address1 IS NOT NULL ORDER BY address_source DESC, {_LATEST_ADDRESS_FIRST})
    SELECT source_order_id, ship_service, recipient_name, {_SHIPPING_COLUMNS}, address_source, units, value,
           ship_service IS NULL OR recipient_name IS NULL OR address1 IS NULL AS held
    FROM served LEFT JOIN places USING (source_order_id)"""

UNBOOKED_RECEIPTS = """
    SELECT batch_id, stock_id, sku, sum(delta)::BIGINT AS offered, 0::BIGINT AS booked,
           offered AS unbooked, if(sku IS NULL, 'missing_key', 'no_stock_row') AS reason
    FROM stock_receipts ANTI JOIN stock USING (sku)
    GROUP BY batch_id, stock_id, sku HAVING offered != 0"""
