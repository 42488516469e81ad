"""DuckDB SQL equivalents of the data quality audit and repair queries."""

from stockturn.queries.shared_sql import FIELDS, DISTINCT_LINES_CTE
from stockturn.schemas import (
    BUSINESS_KEYS,
    FOREIGN_KEYS,
    LEDGERS,
    PRIMARY_KEYS,
    UNIQUE_KEYS,
)

DUPLICATE_KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS key_value,
           count(*) AS row_count, min({PRIMARY_KEYS[table]}) AS lowest_id
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1"""
    for table, column in (*PRIMARY_KEYS.items(), *UNIQUE_KEYS, *BUSINESS_KEYS)
)

ORPHAN_REFERENCE_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{key.table}' AS table_name, '{key.column}' AS column_name,
           {PRIMARY_KEYS[key.table]} AS row_id, {key.column} AS missing_id
    FROM {key.table} ANTI JOIN {key.parent} USING ({key.column}) WHERE {key.column} IS NOT NULL"""
    for key in FOREIGN_KEYS
)

INVALID_ORDERS = """
    WITH headers AS (FROM order_headers WHERE source_order_id IS NOT NULL),
    items AS (FROM order_items JOIN headers USING (order_id)),
    problems AS (
        (SELECT source_order_id, 'no_customer' AS problem FROM headers
         EXCEPT
         SELECT source_order_id, 'no_customer' FROM headers JOIN customers USING (customer_id))
        UNION SELECT source_order_id, 'several_customers' FROM headers
              GROUP BY ALL HAVING count(DISTINCT customer_id) > 1
        UNION SELECT source_order_id, 'no_items'
              FROM headers ANTI JOIN items USING (source_order_id)
        UNION SELECT source_order_id, 'bad_quantity' FROM items WHERE coalesce(quantity, -1) < 0
        UNION SELECT source_order_id, 'unknown_product'
              FROM items ANTI JOIN products USING (product_id)
        UNION SELECT source_order_id, 'no_price'
              FROM items JOIN products USING (product_id) WHERE price IS NULL
        UNION SELECT source_order_id, 'mixed_currency' FROM items
              GROUP BY ALL HAVING count(DISTINCT currency) > 1)
    SELECT *,
           (SELECT count(*) FROM headers WHERE source_order_id = p.source_order_id) AS header_count,
           (SELECT count(*) FROM items WHERE source_order_id = p.source_order_id) AS item_count
    FROM problems p"""

LEFT_OUT_ITEMS = """
    SELECT item_id, i.order_id, i.product_id, quantity,
           CASE WHEN h.order_id IS NULL THEN 'unknown_header'
                WHEN source_order_id IS NULL THEN 'no_source_order'
                WHEN p.product_id IS NULL THEN 'unknown_product'
                WHEN coalesce(quantity, -1) < 0 THEN 'bad_quantity' END AS reason
    FROM order_items i
    LEFT JOIN order_headers h ON h.order_id = i.order_id
    LEFT JOIN products p ON p.product_id = i.product_id
    WHERE reason IS NOT NULL"""

LEDGER_RECONCILIATION = """
    WITH latest AS (
        SELECT DISTINCT ON (source_order_id) * FROM fulfilments WHERE source_order_id IS NOT NULL
        ORDER BY fulfilment_date DESC NULLS LAST, fulfilment_id DESC)
    SELECT source_order_id, 'no_entry' AS problem, NULL::BIGINT AS fulfilment_id
    FROM (SELECT source_order_id FROM purchases
          UNION SELECT source_order_id FROM order_headers WHERE status IS NOT NULL)
    ANTI JOIN latest USING (source_order_id) WHERE source_order_id IS NOT NULL
    UNION SELECT source_order_id, 'no_header', fulfilment_id
          FROM latest ANTI JOIN order_headers USING (source_order_id)
    UNION SELECT source_order_id, 'status_differs', fulfilment_id
          FROM latest l JOIN order_headers h USING (source_order_id)
          WHERE h.status IS DISTINCT FROM l.status
    UNION SELECT source_order_id, 'no_purchases', fulfilment_id
          FROM latest l ANTI JOIN purchases p
               ON p.source_order_id = l.source_order_id
               AND p.status IS NOT DISTINCT FROM l.status"""

DOUBLE_DEBIT_AUDIT = f"""
    WITH {DISTINCT_LINES_CTE}
    SELECT product_id, sku, count(DISTINCT source_order_id) AS order_count,
           sum(quantity * extra)::BIGINT AS excess_units,
           sum((quantity * extra)::DECIMAL(20,0) * price) AS excess_value
    FROM lines
    JOIN (SELECT source_order_id, count(*) - 1 AS extra FROM fulfilments
          WHERE status = 'Processado' GROUP BY ALL HAVING count(*) > 1) USING (source_order_id)
    GROUP BY ALL"""

STAGING_ITEM_RECONCILIATION = """
    SELECT source_order_id, sku, coalesce(s.n, 0) AS staged_rows, coalesce(i.n, 0) AS item_rows,
           coalesce(s.units, 0)::BIGINT AS staged_units, coalesce(i.units, 0)::BIGINT AS item_units
    FROM (SELECT source_order_id, sku, count(*) AS n, sum(quantity) AS units
          FROM staging GROUP BY ALL) s
    FULL JOIN (SELECT source_order_id, sku, count(*) AS n, sum(quantity) AS units
               FROM order_items JOIN order_headers USING (order_id) JOIN products USING (product_id)
               GROUP BY ALL) i USING (source_order_id, sku)
    WHERE source_order_id IS NOT NULL AND sku IS NOT NULL
      AND (staged_rows <> item_rows OR staged_units <> item_units)"""

BATCH_LOAD_PROFILE = f"""
    SELECT batch_id, count(*) AS row_count,
           count(*) FILTER (kind = 'reloaded') AS reloaded_rows,
           count(*) FILTER (kind = 'keyless') AS keyless_rows,
           count(*) FILTER (kind = 'late') AS late_rows,
           count(*) FILTER (kind = 'new') AS new_rows,
           count(DISTINCT source_order_id) FILTER (order_batch = batch_id) AS new_orders
    FROM (SELECT *, CASE WHEN record_batch < batch_id THEN 'reloaded'
                         WHEN source_order_id IS NULL OR tax_id IS NULL OR sku IS NULL
                              THEN 'keyless'
                         WHEN order_batch < batch_id THEN 'late' ELSE 'new' END AS kind
          FROM (SELECT *, min(batch_id) OVER (PARTITION BY {FIELDS}) AS record_batch,
                       min(batch_id) OVER (PARTITION BY source_order_id) AS order_batch
                FROM staging))
    GROUP BY batch_id"""

PRICE_DRIFT = """
    SELECT sku, currency, p.price AS catalogue_price, count(*) AS line_count,
           count(*) FILTER (s.price <> p.price) AS differing_lines,
           min(s.price) AS min_price, max(s.price) AS max_price,
           sum(quantity::DECIMAL(20,0) * (s.price - p.price)) AS value_gap
    FROM (SELECT DISTINCT source_order_id, sku, quantity, currency, price FROM staging) s
    JOIN products p USING (sku)
    WHERE source_order_id IS NOT NULL AND quantity > 0
      AND s.price IS NOT NULL AND p.price IS NOT NULL
    GROUP BY ALL HAVING differing_lines > 0"""

REPAIR_LEDGER_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{ledger}' AS ledger, {PRIMARY_KEYS[ledger]} AS row_id, source_order_id,
           l.order_id AS old_order_id, min(h.order_id) AS order_id
    FROM {ledger} l JOIN order_headers h USING (source_order_id)
    GROUP BY ALL HAVING count(*) FILTER (h.order_id = l.order_id) = 0"""
    for ledger in LEDGERS
)

COLLAPSE_DUPLICATE_HEADERS = """
    WITH members AS (
        SELECT *,
               CASE WHEN source_order_id IS NULL THEN order_id
                    ELSE min(order_id) OVER (PARTITION BY source_order_id, customer_id) END AS kept,
               (SELECT count(*) FROM order_items WHERE order_id = h.order_id) AS items,
               (SELECT count(*) FROM fulfilments WHERE order_id = h.order_id) AS entries,
               (SELECT count(*) FROM purchases WHERE order_id = h.order_id) AS bought
        FROM order_headers h)
    SELECT kept AS order_id, source_order_id, customer_id,
           CASE WHEN bool_or(status = 'Processado') THEN 'Processado'
                WHEN bool_or(status = 'Pendente') THEN 'Pendente'
                ELSE min(status) FILTER (members.order_id = kept) END AS status,
           count(*) AS merged_headers, sum(items)::BIGINT AS item_rows,
           sum(entries)::BIGINT AS fulfilment_rows, sum(bought)::BIGINT AS purchase_rows
    FROM members GROUP BY kept, source_order_id, customer_id"""

_REPAIRED_LEDGER_IDS = " UNION ALL ".join(f"""
        SELECT '{ledger}', {PRIMARY_KEYS[ledger]}, 'order_id', l.order_id, coalesce(
            (SELECT kept FROM headers h
             WHERE h.order_id = l.order_id AND h.source_order_id = l.source_order_id),
            (SELECT min(order_id) FROM headers h WHERE h.source_order_id = l.source_order_id),
            (SELECT kept FROM headers h WHERE h.order_id = l.order_id))
        FROM {ledger} l""" for ledger in LEDGERS)

_REPAIRED_PRODUCT_IDS = " UNION ALL ".join(
    f"""
        SELECT '{table}', {PRIMARY_KEYS[table]}, 'product_id', t.product_id, p.product_id
        FROM {table} t LEFT JOIN products p ON p.product_id = t.product_id"""
    for table in ("order_items", "stock", "purchases")
)

REPAIR_WAREHOUSE = f"""
    WITH people AS (
        SELECT customer_id, CASE WHEN tax_id IS NULL THEN customer_id
                                 ELSE min(customer_id) OVER (PARTITION BY tax_id) END AS person
        FROM customers),
    headers AS MATERIALIZED (
        SELECT *, min(order_id) OVER same AS kept,
               CASE WHEN bool_or(status = 'Processado') OVER same THEN 'Processado'
                    WHEN bool_or(status = 'Pendente') OVER same THEN 'Pendente'
                    ELSE status END AS final_status
        FROM order_headers LEFT JOIN people USING (customer_id)
        WINDOW same AS (
            PARTITION BY source_order_id, person, IF(source_order_id IS NULL, order_id, 0))),
    ids(table_name, row_id, column_name, old_id, new_id) AS (
        SELECT 'customers', customer_id, 'customer_id', customer_id, person FROM people
        UNION ALL SELECT 'order_headers', order_id, 'order_id', order_id, kept FROM headers
        UNION ALL SELECT 'order_headers', order_id, 'customer_id', customer_id, person
                  FROM headers WHERE kept = order_id
        UNION ALL SELECT 'order_items', item_id, 'order_id', order_id, kept
                  FROM order_items LEFT JOIN headers USING (order_id)
        UNION ALL {_REPAIRED_LEDGER_IDS}
        UNION ALL {_REPAIRED_PRODUCT_IDS})
    SELECT * FROM (
        SELECT table_name, row_id, column_name, old_id::TEXT AS old_value, new_id::TEXT AS new_value
        FROM ids
        UNION ALL SELECT 'order_headers', order_id, 'status', status, final_status
                  FROM headers WHERE kept = order_id)
    WHERE old_value IS DISTINCT FROM new_value"""

COMPACT_STAGING = f"""
    SELECT min(batch_id) AS batch_id, {FIELDS}, count(*) AS copies FROM staging GROUP BY {FIELDS}"""
