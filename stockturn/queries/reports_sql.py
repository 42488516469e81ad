"""DuckDB SQL equivalents of the order line reports."""

from stockturn.queries.shared_sql import (
    CUSTOMER_SORT_ORDER,
    OPEN_ORDERS_CTES,
    VALUE_SORT_ORDER,
)

JOIN_ORDER_LINES = """
    SELECT item_id, order_id, product_id, quantity, currency, source_order_id, customer_id, sku,
           price
    FROM order_items JOIN order_headers USING (order_id) JOIN products USING (product_id)"""

VALUE_LINES = f"""
    SELECT source_order_id, sku, quantity, customer_id, price,
           try_cast(quantity::DECIMAL(20,0) * price AS DECIMAL(10,2)) AS line_value, product_id
    FROM ({JOIN_ORDER_LINES})"""

ORDER_LINE_REPORT = f"SELECT DISTINCT * FROM ({VALUE_LINES})"

CUSTOMERS_WITH_ORDERS = f"SELECT DISTINCT customer_id FROM ({ORDER_LINE_REPORT})"

CUSTOMER_ORDERS = (
    f"SELECT DISTINCT customer_id, source_order_id FROM ({ORDER_LINE_REPORT})"
)

ORDER_TOTALS = f"""
    SELECT source_order_id, sum(line_value) AS order_value
    FROM ({ORDER_LINE_REPORT}) GROUP BY ALL"""

CUSTOMER_LINE_LOOKUP = f"""
    SELECT *, sum(line_value) OVER (PARTITION BY source_order_id) AS order_value
    FROM ({ORDER_LINE_REPORT})
    WHERE customer_id = (SELECT customer_id FROM order_headers WHERE customer_id IS NOT NULL
                         GROUP BY customer_id ORDER BY count(*) DESC, customer_id LIMIT 1)"""

LINES_BY_VALUE = f"""
    SELECT row_number() OVER (
               ORDER BY line_value DESC NULLS LAST, source_order_id NULLS LAST, sku NULLS LAST,
                        quantity NULLS LAST, customer_id NULLS LAST, product_id) AS line_rank, *
    FROM ({ORDER_LINE_REPORT})"""

ORDER_PRIORITY = f"""
    WITH {OPEN_ORDERS_CTES}
    SELECT source_order_id, customer_id, line_count, value,
           row_number() OVER (ORDER BY {CUSTOMER_SORT_ORDER}) AS customer_turn,
           row_number() OVER (ORDER BY {VALUE_SORT_ORDER}) AS value_turn
    FROM waiting"""

LOOKUP_STOCK = f"""
    WITH {OPEN_ORDERS_CTES}
    SELECT source_order_id, product_id, quantity, sku, coalesce(on_hand, 0) AS on_hand
    FROM wanted LEFT JOIN shelf USING (sku)"""

SHORT_LINES = f"""
    SELECT *, quantity - on_hand AS shortfall FROM ({LOOKUP_STOCK}) WHERE on_hand < quantity"""

ORDER_AVAILABILITY = f"""
    SELECT source_order_id, count(DISTINCT product_id) AS sku_count,
           count(DISTINCT product_id) FILTER (needed > on_hand) AS short_skus,
           bool_and(needed <= on_hand) AS available,
           bool_and(quantity <= on_hand) AS available_by_line
    FROM (SELECT *, sum(quantity) OVER (PARTITION BY source_order_id, product_id) AS needed
          FROM ({LOOKUP_STOCK}))
    GROUP BY source_order_id"""
