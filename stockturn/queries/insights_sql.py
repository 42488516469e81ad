"""DuckDB SQL equivalents of the service level, product and customer reports."""

from stockturn.queries.shared_sql import (
    DEMAND_CTE,
    DISTINCT_LINES_CTE,
    OPEN_ORDERS_CTES,
)
from stockturn.schemas import ADDRESS_COLUMNS

ORDER_FULFILMENT_HISTORY = """
    SELECT source_order_id, count(*) AS attempts,
           count(*) FILTER (status = 'Pendente') AS pending_attempts,
           min(fulfilment_date) AS first_date,
           min(fulfilment_date) FILTER (status = 'Processado') AS processed_date,
           (processed_date - first_date)::INT AS days_waited,
           count(*) FILTER (status = 'Pendente' AND served_before) > 0 AS reverted
    FROM (SELECT *, bool_or(status = 'Processado') OVER (
                        PARTITION BY source_order_id
                        ORDER BY fulfilment_date, fulfilment_id) AS served_before
          FROM fulfilments WHERE source_order_id IS NOT NULL AND fulfilment_date IS NOT NULL)
    GROUP BY source_order_id"""

RUN_FILL_RATE = """
    SELECT fulfilment_date, count(*) FILTER (served) AS processed,
           count(*) FILTER (NOT served) AS pending,
           coalesce(sum(value) FILTER (served), 0) AS processed_value,
           coalesce(sum(value) FILTER (NOT served), 0) AS pending_value,
           count(*) FILTER (retry) AS retries, count(*) FILTER (retry AND served) AS recovered,
           processed / count(*) AS fill_rate
    FROM (SELECT *, status = 'Processado' AS served,
                 EXISTS (FROM fulfilments e
                         WHERE e.source_order_id = f.source_order_id AND e.status = 'Pendente'
                           AND e.fulfilment_date < f.fulfilment_date) AS retry
          FROM fulfilments f
          WHERE fulfilment_date IS NOT NULL AND status IN ('Processado', 'Pendente'))
    GROUP BY fulfilment_date"""

PRODUCT_DELAY_RATE = """
    SELECT product_id, purchase_month, sku, count(*) AS order_count,
           count(*) FILTER (waits > 0) AS delayed_orders,
           count(*) FILTER (waits > 0 AND serves = 0) AS waiting_orders,
           delayed_orders / order_count AS delay_rate
    FROM (SELECT source_order_id, product_id, sku,
                 date_trunc('month', min(purchase_date))::DATE AS purchase_month,
                 count(*) FILTER (status = 'Pendente') AS waits,
                 count(*) FILTER (status = 'Processado') AS serves
          FROM purchases JOIN products USING (product_id)
          WHERE source_order_id IS NOT NULL AND purchase_date IS NOT NULL GROUP BY ALL)
    GROUP BY product_id, purchase_month, sku"""

BACKLOG_AGEING = f"""
    WITH {OPEN_ORDERS_CTES}
    SELECT ship_service, floor((DATE '2025-09-29' - order_date) / 7)::INT AS age_weeks,
           count(*) AS open_orders,
           count(*) FILTER (waiting.source_order_id IN (
               SELECT source_order_id FROM order_headers WHERE status = 'Pendente'))
               AS pending_orders,
           sum(units)::BIGINT AS units, coalesce(sum(value), 0) AS value
    FROM waiting JOIN order_headers USING (order_id) GROUP BY 1, 2"""

PROCESSED_VALUE_ROLLUP = """
    WITH kept AS (
        SELECT DISTINCT ON (source_order_id) source_order_id, value,
               date_trunc('month', fulfilment_date)::DATE AS fulfilment_month
        FROM fulfilments
        WHERE status = 'Processado' AND source_order_id IS NOT NULL AND fulfilment_date IS NOT NULL
        ORDER BY fulfilment_date, fulfilment_id),
    headers AS (SELECT DISTINCT ON (source_order_id) * FROM order_headers ORDER BY order_id)
    SELECT (3 - grouping(fulfilment_month) - grouping(country) - grouping(state))::INT AS depth,
           fulfilment_month, country, state, count(*) AS order_count,
           count(DISTINCT c.customer_id) AS customer_count, coalesce(sum(value), 0) AS value
    FROM kept LEFT JOIN headers h USING (source_order_id)
    LEFT JOIN customers c ON c.customer_id = h.customer_id
    GROUP BY ROLLUP (fulfilment_month, country, state) HAVING count(*) > 0"""

SKU_ABC_CLASSES = f"""
    WITH {DISTINCT_LINES_CTE},
    valued AS (
        SELECT product_id, sku, coalesce((
                   SELECT sum(quantity::DECIMAL(20,0) * l.price) FROM lines l
                   WHERE l.product_id = p.product_id AND l.price > 0 AND source_order_id IN (
                       SELECT source_order_id FROM order_headers WHERE status = 'Processado')
               ), 0) AS value
        FROM products p)
    SELECT *, row_number() OVER ranking AS value_rank,
           CASE WHEN value = 0 THEN 'C'
                WHEN 100 * (sum(value) OVER ranking - value) < 80 * sum(value) OVER () THEN 'A'
                WHEN 100 * (sum(value) OVER ranking - value) < 95 * sum(value) OVER () THEN 'B'
                ELSE 'C' END AS abc_class
    FROM valued WINDOW ranking AS (ORDER BY value DESC, product_id)"""

SKUS_ORDERED_TOGETHER = f"""
    WITH {DISTINCT_LINES_CTE},
    members AS (
        SELECT *, count(*) OVER (PARTITION BY product_id) AS n
        FROM (SELECT DISTINCT source_order_id, product_id FROM lines))
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_orders,
           a.n AS orders_a, b.n AS orders_b,
           count(*) * (SELECT count(DISTINCT source_order_id) FROM lines) / (a.n * b.n) AS lift
    FROM members a JOIN members b USING (source_order_id) WHERE a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.n, b.n HAVING count(*) >= 2"""

STOCK_COVER = f"""
    WITH {DEMAND_CTE}
    SELECT sku, coalesce(recent, 0)::BIGINT AS recent_units, coalesce(held, 0)::BIGINT AS on_hand,
           coalesce(coming, 0)::BIGINT AS incoming,
           28 * greatest(0, on_hand + incoming) / nullif(recent_units, 0) AS cover_days
    FROM (SELECT sku, sum(quantity) AS recent FROM demand
          WHERE purchase_date BETWEEN '2025-08-11' AND '2025-09-07' GROUP BY sku)
    FULL JOIN (SELECT sku, sum(quantity) AS held FROM stock GROUP BY sku) USING (sku)
    LEFT JOIN (SELECT sku, sum(delta) AS coming FROM stock_receipts GROUP BY sku) USING (sku)
    WHERE sku IS NOT NULL"""

_ADDRESS = ", ".join(ADDRESS_COLUMNS)
_LATEST_ADDRESS_FIRST = ", ".join(
    f"{column} DESC NULLS LAST"
    for column in ("source_order_id", "source_item_id", *ADDRESS_COLUMNS)
)

CUSTOMER_ADDRESS_HISTORY = f"""
    WITH daily AS (
        SELECT DISTINCT ON (tax_id, purchase_date) *, [{_ADDRESS}] AS address FROM staging
        WHERE tax_id IS NOT NULL AND source_order_id IS NOT NULL AND purchase_date IS NOT NULL
        ORDER BY {_LATEST_ADDRESS_FIRST}),
    moves AS (
        FROM daily QUALIFY address IS DISTINCT FROM
                           lag(address) OVER (PARTITION BY tax_id ORDER BY purchase_date))
    SELECT tax_id, row_number() OVER by_date AS version_no, {_ADDRESS}, purchase_date AS valid_from,
           lead(purchase_date) OVER by_date AS valid_to
    FROM moves WINDOW by_date AS (PARTITION BY tax_id ORDER BY purchase_date)"""

CUSTOMER_IDENTITY_GROUPS = """
    WITH RECURSIVE identifiers AS (
        SELECT customer_id, 1 AS kind, regexp_replace(tax_id, '[^0-9]', '', 'g') AS identifier
        FROM customers
        UNION ALL SELECT customer_id, 2, regexp_replace(phone, '[^0-9]', '', 'g') FROM customers
        UNION ALL SELECT customer_id, 3, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                   'abcdefghijklmnopqrstuvwxyz') FROM customers),
    links AS MATERIALIZED (
        SELECT DISTINCT a.customer_id, b.customer_id AS other
        FROM identifiers a JOIN identifiers b USING (kind, identifier) WHERE identifier <> ''),
    reach AS (
        SELECT customer_id, customer_id AS other FROM customers
        UNION SELECT r.customer_id, l.other FROM reach r JOIN links l ON l.customer_id = r.other)
    SELECT customer_id, min(other) AS group_id,
           count(*) OVER (PARTITION BY min(other)) AS group_size
    FROM reach GROUP BY customer_id"""
