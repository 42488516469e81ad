"""DuckDB reference queries for the streaming jobs' output once all input is processed."""

from stockturn.queries.shared_sql import DEMAND_CTE, FEED_RECORDS_CTES

STREAM_FEED_TO_STAGING = f"""
    WITH {FEED_RECORDS_CTES}
    SELECT file_id, batch_id, count(*) FILTER (good) AS loaded_rows,
           count(*) FILTER (NOT good) AS quarantined_rows,
           (SELECT count(DISTINCT source_order_id) FROM records WHERE file_id = d.file_id)
               AS order_count,
           (SELECT coalesce(sum(quantity), 0)::BIGINT FROM records WHERE file_id = d.file_id)
               AS units
    FROM data_lines d GROUP BY file_id, batch_id"""

STREAM_DAILY_SKU_DEMAND = f"""
    WITH {DEMAND_CTE}
    SELECT sku, purchase_date, count(*) AS line_count, sum(quantity)::BIGINT AS units
    FROM demand GROUP BY ALL"""

STREAM_STATUS_CHANGES = """
    WITH changes AS (
        SELECT fulfilment_id, source_order_id, fulfilment_date, status,
               lag(status) OVER (PARTITION BY source_order_id
                                 ORDER BY fulfilment_date, fulfilment_id) AS previous_status
        FROM fulfilments
        WHERE source_order_id IS NOT NULL AND status IS NOT NULL AND fulfilment_date IS NOT NULL
        QUALIFY status IS DISTINCT FROM previous_status)
    SELECT *, (fulfilment_date - lag(fulfilment_date) OVER (
                   PARTITION BY source_order_id
                   ORDER BY fulfilment_date, fulfilment_id))::INT AS days_in_previous
    FROM changes"""

STREAM_STOCK_ALERTS = f"""
    WITH {FEED_RECORDS_CTES},
    moves AS (
        SELECT sku, min(batch_id) AS batch_id, quantity AS ordered, 0 AS received FROM records
        WHERE source_order_id IS NOT NULL AND sku IS NOT NULL AND quantity >= 0
        GROUP BY source_order_id, sku, quantity
        UNION ALL
        SELECT sku, batch_id, 0, delta FROM stock_receipts
        WHERE sku IS NOT NULL AND delta IS NOT NULL),
    totals AS (
        SELECT sku, batch_id, sum(ordered)::BIGINT AS ordered, sum(received)::BIGINT AS received
        FROM moves GROUP BY ALL)
    SELECT totals.*, (coalesce(held, 0) + sum(received - ordered) OVER (
                          PARTITION BY sku ORDER BY batch_id))::BIGINT AS balance
    FROM totals LEFT JOIN (SELECT sku, sum(quantity) AS held FROM stock GROUP BY sku) USING (sku)
    QUALIFY balance < 0"""

STREAM_RECEIPTS = """
    WITH stock_rows AS (
        SELECT sku, quantity FROM stock
        UNION ALL
        SELECT sku, 0 FROM staging ANTI JOIN products USING (sku)
        WHERE source_order_id IS NOT NULL AND tax_id IS NOT NULL),
    opening AS (SELECT sku, coalesce(sum(quantity), 0) AS held FROM stock_rows GROUP BY sku),
    offered AS (SELECT batch_id, sku, sum(delta) AS units FROM stock_receipts GROUP BY ALL)
    SELECT batch_id, sku, IF(held IS NULL, 0, units)::BIGINT AS booked,
           IF(held IS NULL, units, 0)::BIGINT AS unbooked,
           (held + sum(units) OVER (PARTITION BY sku))::BIGINT AS closing
    FROM offered LEFT JOIN opening USING (sku) WHERE units != 0"""
