"""DuckDB reference queries for ETL runs and warehouse lifecycle operations."""

from stockturn.queries.shared_sql import (
    ALLOCATION_CTES,
    EARLIEST_FIRST,
    LEDGER_ENTRY_COLUMNS,
    DISTINCT_LINES_CTE,
    NEW_LEDGER_ENTRIES,
    ORDERS_AND_STOCK_CTES,
    FEED_RECORDS_CTES,
    build_allocation_ctes,
)
from stockturn.schemas import DROP_ORDER

_VALID_RECORDS_CTES = f"""{FEED_RECORDS_CTES},
    used AS (
        SELECT * FROM records
        WHERE source_order_id IS NOT NULL AND tax_id IS NOT NULL AND sku IS NOT NULL)"""

_FIRST_RUN_CTES = f"""
    WITH RECURSIVE {_VALID_RECORDS_CTES},
    prices AS (SELECT DISTINCT ON (sku) sku, price FROM used ORDER BY {EARLIEST_FIRST}),
    buyers AS (
        SELECT *, row_number() OVER (ORDER BY source_order_id) AS order_id
        FROM (SELECT DISTINCT ON (source_order_id) source_order_id, tax_id
              FROM used ORDER BY {EARLIEST_FIRST})),
    wanted AS (
        SELECT DISTINCT source_order_id, sku, quantity, prices.price
        FROM used JOIN prices USING (sku) WHERE quantity >= 0),
    waiting AS (
        SELECT source_order_id, order_id, tax_id, sum(quantity::DECIMAL(20,0) * price) AS value
        FROM wanted JOIN buyers USING (source_order_id) GROUP BY ALL),
    shelf AS (SELECT sku, sum(delta)::BIGINT AS on_hand FROM stock_receipts GROUP BY sku),
    {build_allocation_ctes("tax_id, source_order_id")}"""

RUN_ETL = f"{_FIRST_RUN_CTES} SELECT turn AS fulfilment_id, {LEDGER_ENTRY_COLUMNS} FROM decided"

RUN_AUDIT = f"""
    {_FIRST_RUN_CTES}
    SELECT 'load' AS step, 'staging' AS table_name, count(*) AS row_count FROM records
    UNION ALL SELECT 'load', 'quarantine', count(*) FROM data_lines WHERE NOT good
    UNION ALL SELECT 'normalise', 'customers', count(DISTINCT tax_id) FROM used
    UNION ALL SELECT 'normalise', 'order_headers', count(*) FROM buyers
    UNION ALL SELECT 'normalise', 'products', count(*) FROM prices
    UNION ALL SELECT 'normalise', 'order_items', count(*) FROM used
    UNION ALL SELECT 'normalise', 'stock', count(*) FROM prices
    UNION ALL SELECT 'restock', 'stock', count(on_hand) FROM prices JOIN shelf USING (sku)
    UNION ALL SELECT 'process', 'stock', count(DISTINCT sku)
              FROM wanted JOIN decided USING (source_order_id) WHERE status = 'Processado'
    UNION ALL SELECT 'process', 'order_headers', count(*) FROM decided
    UNION ALL SELECT 'process', 'fulfilments', count(*) FROM decided
    UNION ALL SELECT 'process', 'purchases', count(*) FROM wanted"""

# Each run takes one recursive step to book its receipts, then one per order to fulfil it if open.
RECONCILE_RECEIPTS = f"""
    WITH RECURSIVE {_VALID_RECORDS_CTES},
    runs AS (SELECT DISTINCT batch_id AS run FROM feed_lines),
    slots AS MATERIALIZED (
        SELECT sku, min(batch_id) AS known_from, row_number() OVER (ORDER BY sku) AS slot
        FROM used GROUP BY sku),
    bookings AS MATERIALIZED (
        SELECT batch_id, sku, run, sum(delta)::BIGINT AS units
        FROM (SELECT *, if(delta < 0, (SELECT max(run) FROM runs), known_from) AS run
              FROM stock_receipts JOIN slots USING (sku))
        GROUP BY ALL HAVING units != 0),
    moves AS (
        SELECT run, source_order_id, slot, sum(quantity)::BIGINT AS debit
        FROM (SELECT DISTINCT run, source_order_id, sku, quantity
              FROM used JOIN runs ON batch_id <= run WHERE quantity >= 0
              UNION ALL SELECT run, NULL, sku, -units FROM bookings)
        JOIN slots USING (sku) GROUP BY ALL),
    steps AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY run, since NULLS FIRST, tax_id, source_order_id) step
        FROM (SELECT run, source_order_id, list(slot ORDER BY slot) AS places,
                     list(debit ORDER BY slot) AS debits
              FROM moves GROUP BY ALL)
        LEFT JOIN (SELECT DISTINCT ON (source_order_id) source_order_id, tax_id
                   FROM used ORDER BY batch_id, {EARLIEST_FIRST}) USING (source_order_id)
        LEFT JOIN (SELECT tax_id, min(batch_id) AS since FROM used GROUP BY ALL) USING (tax_id)),
    walk(step, served, left_over) AS (
        SELECT 0::BIGINT, []::BIGINT[], (SELECT list(0::BIGINT) FROM slots)
        UNION ALL
        SELECT step, if(applies, list_append(served, source_order_id), served),
               if(applies, list_transform(left_over,
                      lambda held, slot: held - coalesce(debits[list_position(places, slot)], 0)),
                  left_over)
        FROM (SELECT s.*, w.served, w.left_over,
                     source_order_id IS NULL OR NOT list_contains(w.served, source_order_id)
                     AND list_bool_and(list_transform(list_select(w.left_over, places),
                                                      lambda held, i: held >= debits[i])) AS applies
              FROM walk w JOIN steps s ON s.step = w.step + 1))
    SELECT batch_id, sku, offered, coalesce(total, 0) AS booked, offered - booked AS unbooked,
           first_run, last_run, closing
    FROM (SELECT batch_id, sku, coalesce(sum(delta), 0)::BIGINT AS offered
          FROM stock_receipts GROUP BY ALL)
    LEFT JOIN (SELECT batch_id, sku, sum(units)::BIGINT AS total, min(run) AS first_run,
                      max(run) AS last_run
               FROM bookings GROUP BY ALL) USING (batch_id, sku)
    LEFT JOIN (SELECT sku, (SELECT arg_max(left_over, step) FROM walk)[slot] AS closing
               FROM slots) USING (sku)"""

_UPDATED_LEDGER = f"SELECT * FROM fulfilments UNION ALL {NEW_LEDGER_ENTRIES}"

PROCESS_ORDERS = f"WITH RECURSIVE {ALLOCATION_CTES} {_UPDATED_LEDGER}"

REPROCESS_ALL_ORDERS = f"""
    WITH RECURSIVE {DISTINCT_LINES_CTE}, wanted AS (FROM lines), {ORDERS_AND_STOCK_CTES}, {build_allocation_ctes(need="max")}
    {_UPDATED_LEDGER}"""

CREATE_WAREHOUSE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, table_name IN ('stock', 'fulfilments', 'purchases') AS created,
           (SELECT string_agg(column_name, ',') FROM (DESCRIBE {name})) AS column_names,
           CASE WHEN created THEN 0 ELSE (SELECT count(*) FROM {name}) END AS row_count"""
    for name in DROP_ORDER
)

RESET_WAREHOUSE = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, {position} AS drop_order, count(*) AS rows_before,
           false AS exists_after
    FROM {name}""" for position, name in enumerate(DROP_ORDER, 1))
