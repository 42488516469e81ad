"""DuckDB reference SQL for the allocation and shortage queries."""

from stockturn.queries.shared_sql import (
    ALLOCATION_CTES,
    ITEM_LINES,
    OPEN_LINES_CTE,
    OPEN_ORDERS_CTES,
    ORDERS_AND_STOCK_CTES,
    VALUE_SORT_ORDER,
    build_allocation_ctes,
)

ALLOCATE_ORDERS = f"""
    WITH RECURSIVE {ALLOCATION_CTES}
    SELECT source_order_id, turn, customer_id, value, status FROM decided"""

ALLOCATE_BY_VALUE = f"""
    WITH RECURSIVE {OPEN_ORDERS_CTES}, {build_allocation_ctes(VALUE_SORT_ORDER)}
    SELECT source_order_id, turn, value, status FROM decided"""

ALLOCATE_BY_PAYMENT_DATE = f"""
    WITH RECURSIVE {OPEN_ORDERS_CTES}, {build_allocation_ctes("payment_date NULLS LAST, source_order_id")}
    SELECT source_order_id, turn, payment_date, status FROM decided"""

ALLOCATE_COUNTING_REPEATS = f"""
    WITH RECURSIVE lines AS ({ITEM_LINES}), {OPEN_LINES_CTE}, {ORDERS_AND_STOCK_CTES}, {build_allocation_ctes()}
    SELECT source_order_id, line_count, units, value, status FROM decided"""

COMPARE_PRIORITIES = f"""
    SELECT customer_id, count(*) AS open_orders,
           count(*) FILTER (c.status = 'Processado') AS orders_customer_first,
           count(*) FILTER (v.status = 'Processado') AS orders_value_first,
           coalesce(sum(c.value) FILTER (c.status = 'Processado'), 0) AS amount_customer_first,
           coalesce(sum(v.value) FILTER (v.status = 'Processado'), 0) AS amount_value_first
    FROM ({ALLOCATE_ORDERS}) c JOIN ({ALLOCATE_BY_VALUE}) v USING (source_order_id)
    GROUP BY customer_id"""

_ORDER_DEMAND_CTES = f"""
    WITH RECURSIVE {ALLOCATION_CTES},
    asked AS (
        SELECT source_order_id, turn, status, value, product_id, sku, price,
               coalesce(on_hand, 0) AS opening, sum(quantity)::BIGINT AS needed,
               sum(CASE WHEN status = 'Processado' THEN quantity ELSE 0 END) AS taken
        FROM wanted JOIN decided USING (source_order_id) LEFT JOIN shelf USING (sku) GROUP BY ALL),
    needs AS (
        SELECT *, (opening - sum(taken) OVER (PARTITION BY sku ORDER BY turn))::BIGINT AS remaining,
               (opening - sum(taken) OVER (PARTITION BY sku))::BIGINT AS closing
        FROM asked QUALIFY status = 'Pendente')"""

EXPLAIN_PENDING_ORDERS = f"""
    {_ORDER_DEMAND_CTES}
    SELECT source_order_id, product_id, sku, needed, remaining, opening >= needed AS taken_by_others
    FROM needs WHERE remaining < needed"""

REORDER_LIST = f"""
    {_ORDER_DEMAND_CTES}
    SELECT product_id, sku, pending_orders, pending_units, closing,
           pending_units - closing AS to_buy,
           (to_buy::DECIMAL(20,0) * price)::DECIMAL(38,2) AS catalogue_value
    FROM (SELECT product_id, sku, price, closing, count(*) AS pending_orders,
                 sum(needed)::BIGINT AS pending_units
          FROM needs GROUP BY ALL)
    WHERE pending_units > closing"""

BLOCKING_SKUS = f"""
    {_ORDER_DEMAND_CTES}
    SELECT product_id, sku, count(*) AS blocked_orders, sum(needed)::BIGINT AS blocked_units,
           coalesce(sum(value), 0) AS blocked_value
    FROM (FROM needs WHERE needed > closing QUALIFY count(*) OVER (PARTITION BY turn) = 1)
    GROUP BY ALL"""

STOCK_CONTENTION_GROUPS = f"""
    WITH RECURSIVE {OPEN_ORDERS_CTES},
    scarce AS (
        SELECT DISTINCT source_order_id, product_id FROM wanted LEFT JOIN shelf USING (sku)
        QUALIFY sum(quantity) OVER (PARTITION BY product_id) > coalesce(on_hand, 0)),
    neighbours AS MATERIALIZED (
        SELECT DISTINCT a.product_id, b.product_id AS other
        FROM scarce a JOIN scarce b USING (source_order_id)),
    reach AS (
        FROM neighbours
        UNION
        SELECT r.product_id, n.other FROM reach r JOIN neighbours n ON n.product_id = r.other),
    lowest AS (
        SELECT product_id, min(first_order) AS first_order
        FROM reach JOIN (SELECT product_id AS other, min(source_order_id) AS first_order
                         FROM scarce GROUP BY ALL) USING (other)
        GROUP BY product_id)
    SELECT source_order_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
           scarce_products
    FROM (SELECT source_order_id, coalesce(min(first_order), source_order_id) AS group_id,
                 count(product_id) AS scarce_products
          FROM waiting LEFT JOIN scarce USING (source_order_id) LEFT JOIN lowest USING (product_id)
          GROUP BY source_order_id)"""
