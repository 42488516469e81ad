"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

from stockturn.schemas import FEED_COLUMNS, FEED_FIELDS, FeedField

FIELDS = ", ".join(FEED_COLUMNS)

_RECORD_SORT_COLUMNS = (
    "purchase_date",
    "source_order_id",
    "source_item_id",
    *FEED_COLUMNS,
)
EARLIEST_FIRST = ", ".join(f"{column} NULLS LAST" for column in _RECORD_SORT_COLUMNS)
LATEST_FIRST = ", ".join(f"{column} DESC NULLS LAST" for column in _RECORD_SORT_COLUMNS)

CUSTOMER_SORT_ORDER = "customer_id NULLS LAST, source_order_id"
VALUE_SORT_ORDER = "value DESC NULLS LAST, source_order_id"


def fits(field: FeedField, expr: str) -> str:
    """Build a SQL predicate that validates the string expression `expr` against a feed field."""
    if field.type == "string":
        return f"length({expr}) <= {field.max_length}"
    if field.type == "date":
        format_check = (
            f"{expr} SIMILAR TO '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]' AND {expr} >= '0001'"
        )
    elif field.type in ("int", "bigint"):
        format_check = f"{expr} SIMILAR TO '-?[0-9]+'"
    else:
        format_check = f"{expr} SIMILAR TO '-?[0-9]{{1,8}}([.][0-9][0-9]?)?'"
    return f"({expr} = '' OR {format_check} AND try_cast({expr} AS {field.type}) IS NOT NULL)"


_ALL_FIELDS_VALID = " AND ".join(
    fits(field, f"f[{i}]") for i, field in enumerate(FEED_FIELDS, 1)
)
_TYPED_FIELDS = ", ".join(
    f"try_cast(nullif(f[{i}], '') AS {field.type}) AS {field.name}"
    for i, field in enumerate(FEED_FIELDS, 1)
)

FEED_RECORDS_CTES = rf"""
    data_lines AS (
        SELECT file_id, line_no, batch_id, regexp_replace(line, '\r$', '') AS content,
               string_split(content, ';') AS f, len(f) = 25 AND {_ALL_FIELDS_VALID} AS good
        FROM feed_lines WHERE line_no > 1),
    records AS (SELECT batch_id, file_id, line_no, {_TYPED_FIELDS} FROM data_lines WHERE good)"""

ITEM_LINES = """
    SELECT source_order_id, product_id, quantity, sku, price
    FROM order_items JOIN order_headers USING (order_id) JOIN products USING (product_id)
    WHERE source_order_id IS NOT NULL AND quantity >= 0"""

DISTINCT_LINES_CTE = f"lines AS (SELECT DISTINCT * FROM ({ITEM_LINES}))"

OPEN_LINES_CTE = """
    wanted AS (
        SELECT * FROM lines l WHERE NOT EXISTS (
            SELECT 1 FROM order_headers h
            WHERE h.source_order_id = l.source_order_id AND h.status = 'Processado'))"""

ORDERS_AND_STOCK_CTES = """
    waiting AS (
        SELECT *
        FROM (SELECT source_order_id, count(*) AS line_count, sum(quantity)::BIGINT AS units,
                     sum(quantity::DECIMAL(20,0) * price) AS value
              FROM wanted GROUP BY ALL)
        JOIN (SELECT source_order_id, min(order_id) AS order_id, min(customer_id) AS customer_id,
                     min(payment_date) AS payment_date
              FROM order_headers GROUP BY ALL) USING (source_order_id)),
    shelf AS (
        SELECT sku, coalesce(sum(quantity), 0)::BIGINT AS on_hand
        FROM stock WHERE sku IS NOT NULL GROUP BY sku)"""

OPEN_ORDERS_CTES = f"{DISTINCT_LINES_CTE}, {OPEN_LINES_CTE}, {ORDERS_AND_STOCK_CTES}"


def build_allocation_ctes(
    order_by: str = CUSTOMER_SORT_ORDER, need: str = "sum"
) -> str:
    """Build CTEs that allocate stock to one order per recursive step, tracking remaining stock.

    Requires the CTEs `waiting` (orders), `wanted` (order lines) and `shelf` (stock on hand).
    The results are in `decided`.
    """
    return f"""
    queue AS (SELECT *, row_number() OVER (ORDER BY {order_by}) AS turn FROM waiting),
    slots AS (
        SELECT sku, row_number() OVER (ORDER BY sku) AS slot, coalesce(on_hand, 0) AS on_hand
        FROM (SELECT DISTINCT sku FROM wanted) LEFT JOIN shelf USING (sku)),
    baskets AS MATERIALIZED (
        SELECT turn, list(slot ORDER BY slot) AS places, list(need ORDER BY slot) AS needs,
               list(debit ORDER BY slot) AS debits
        FROM (SELECT turn, slot, {need}(quantity)::BIGINT AS need, sum(quantity)::BIGINT AS debit
              FROM wanted JOIN queue USING (source_order_id)
              JOIN slots ON slots.sku IS NOT DISTINCT FROM wanted.sku GROUP BY ALL)
        GROUP BY turn),
    walk(turn, served, left_over) AS (
        SELECT 0::BIGINT, false, (SELECT list(on_hand ORDER BY slot) FROM slots)
        UNION ALL
        SELECT turn, enough,
               CASE WHEN enough THEN list_transform(left_over,
                        lambda held, slot: held - coalesce(debits[list_position(places, slot)], 0))
                    ELSE left_over END
        FROM (SELECT b.*, w.left_over,
                     list_bool_and(list_transform(list_select(w.left_over, places),
                                                  lambda held, i: held >= needs[i])) AS enough
              FROM walk w JOIN baskets b ON b.turn = w.turn + 1)),
    decided AS MATERIALIZED (
        SELECT queue.*, CASE WHEN served THEN 'Processado' ELSE 'Pendente' END AS status
        FROM queue JOIN walk USING (turn))"""


ALLOCATION_CTES = f"{OPEN_ORDERS_CTES}, {build_allocation_ctes()}"

LEDGER_ENTRY_COLUMNS = """
    order_id, source_order_id, try_cast(value AS DECIMAL(10,2)) AS value, status,
    DATE '2025-09-29' AS fulfilment_date"""

NEW_LEDGER_ENTRIES = f"""
    SELECT turn + (SELECT coalesce(max(fulfilment_id), 0) FROM fulfilments) AS fulfilment_id,
           {LEDGER_ENTRY_COLUMNS}
    FROM decided"""

DEMAND_CTE = """
    demand AS (
        SELECT DISTINCT source_order_id, sku, quantity, purchase_date FROM staging
        WHERE source_order_id IS NOT NULL AND sku IS NOT NULL AND purchase_date IS NOT NULL
          AND quantity >= 0)"""
