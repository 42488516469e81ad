"""DuckDB SQL for the expected results of feed ingestion and normalisation."""

from stockturn.functions.feed_format import PROBLEMS
from stockturn.queries.shared_sql import (
    EARLIEST_FIRST,
    FIELDS,
    LATEST_FIRST,
    FEED_RECORDS_CTES,
    fits,
)
from stockturn.schemas import FEED_FIELDS

READ_FEED = f"WITH {FEED_RECORDS_CTES} SELECT * FROM records"

LOAD_FEED = f"""
    WITH {FEED_RECORDS_CTES}
    SELECT * FROM staging UNION ALL SELECT batch_id, {FIELDS} FROM records"""

LOAD_FEED_STRICT = f"""
    WITH {FEED_RECORDS_CTES}
    SELECT *, bad_lines = 0 AS loaded, CASE WHEN loaded THEN data_lines ELSE 0 END AS loaded_rows
    FROM (SELECT file_id, batch_id, count(good) AS data_lines,
                 count(*) FILTER (NOT good) AS bad_lines,
                 min(line_no) FILTER (NOT good) AS first_bad_line
          FROM feed_lines LEFT JOIN data_lines USING (file_id, batch_id, line_no) GROUP BY ALL)"""

FEED_TYPE_VIOLATIONS = f"""
    WITH {FEED_RECORDS_CTES}
    SELECT file_id, line_no, 0 AS field_no, NULL::VARCHAR AS field_name, 'field_count' AS problem,
           content AS raw_value
    FROM data_lines WHERE len(f) <> 25""" + "".join(
    f"""
    UNION ALL SELECT file_id, line_no, {field_no}, '{field.name}', '{PROBLEMS[field.type]}', f[{field_no}]
    FROM data_lines WHERE len(f) = 25 AND NOT {fits(field, f"f[{field_no}]")}"""
    for field_no, field in enumerate(FEED_FIELDS, 1)
)

_VALID_STAGING_CTE = """
    used AS (
        SELECT * FROM staging
        WHERE source_order_id IS NOT NULL AND tax_id IS NOT NULL AND sku IS NOT NULL)"""

_CUSTOMER_DETAIL_COLUMNS = """
    customer_code, buyer_name AS name, tax_id, email, phone, address1, address2, address3, city,
    state, postal_code, country, ioss_number"""


def _next_id_sql(table: str, id_column: str, order_by: str) -> str:
    return f"""(SELECT coalesce(max({id_column}), 0) FROM {table})
               + row_number() OVER (ORDER BY {order_by}) AS {id_column}"""


def _new_rows_sql(join_key: str, table: str) -> str:
    return f"""(SELECT DISTINCT ON ({join_key}) * FROM used ANTI JOIN {table} USING ({join_key})
                ORDER BY {EARLIEST_FIRST})"""


_MERGE_CTES = f"""
    WITH {_VALID_STAGING_CTE},
    all_customers AS (
        FROM customers UNION ALL
        SELECT {_next_id_sql("customers", "customer_id", "tax_id")}, {_CUSTOMER_DETAIL_COLUMNS}
        FROM {_new_rows_sql("tax_id", "customers")}),
    all_headers AS (
        FROM order_headers UNION ALL
        SELECT {_next_id_sql("order_headers", "order_id", "source_order_id")}, source_order_id,
               (SELECT min(customer_id) FROM all_customers c WHERE c.tax_id = u.tax_id),
               purchase_date, payment_date, ship_service, recipient_name, NULL
        FROM {_new_rows_sql("source_order_id", "order_headers")} u),
    new_products AS (
        SELECT {_next_id_sql("products", "product_id", "sku")}, product_name, sku, price
        FROM {_new_rows_sql("sku", "products")}),
    all_products AS (FROM products UNION ALL FROM new_products),
    all_stock AS (
        FROM stock UNION ALL
        SELECT {_next_id_sql("stock", "stock_id", "sku")}, product_id, sku, 0
        FROM new_products ANTI JOIN stock USING (sku))"""

MERGE_CUSTOMERS = f"{_MERGE_CTES} SELECT * FROM all_customers"

MERGE_ORDER_HEADERS = f"{_MERGE_CTES} SELECT * FROM all_headers"

MERGE_PRODUCTS_AND_STOCK = f"""
    {_MERGE_CTES}
    SELECT p.*, min(stock_id) AS stock_id, coalesce(sum(quantity), 0)::BIGINT AS on_hand
    FROM all_products p LEFT JOIN all_stock s ON s.sku = p.sku GROUP BY ALL"""

_ITEM_SORT_ORDER = "source_order_id, sku, quantity NULLS LAST, currency NULLS LAST"

NORMALISE_STAGING = f"""
    {_MERGE_CTES}
    SELECT {_next_id_sql("order_items", "item_id", _ITEM_SORT_ORDER)},
           order_id, product_id, quantity, currency, customer_id, p.price
    FROM used
    JOIN (SELECT DISTINCT ON (source_order_id) * FROM all_headers ORDER BY order_id)
         USING (source_order_id)
    JOIN all_products p USING (sku)"""

UPSERT_CUSTOMER_DETAILS = f"""
    WITH {_VALID_STAGING_CTE},
    latest AS (SELECT DISTINCT ON (tax_id) {_CUSTOMER_DETAIL_COLUMNS} FROM used ORDER BY {LATEST_FIRST}),
    changed AS (
        SELECT customer_id, l.* FROM customers c JOIN latest l ON l.tax_id = c.tax_id
        EXCEPT FROM customers)
    SELECT *, 'updated' AS outcome FROM changed
    UNION ALL SELECT *, 'unchanged' FROM customers ANTI JOIN changed USING (customer_id)
    UNION ALL SELECT {_next_id_sql("customers", "customer_id", "tax_id")}, *, 'inserted'
              FROM latest ANTI JOIN customers USING (tax_id)"""
