"""A run's scan and shuffle costs scale with its batch and open orders, not processed history."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql.functions import expr, lit

from stockturn import Warehouse, process_orders
from stockturn.functions.status import IS_PROCESSED
from stockturn.plans import history
from stockturn.plans.schema import ensure_tables
from stockturn.primitives.joins import stack
from stockturn.schemas import PENDING, PROCESSED
from stockturn.session import run_concurrently
from stockturn.sources.warehouse import Draft
from tests.support import NO_BROADCAST_CONF, get_final_plan, settings, table

ORDER_ID_COLUMNS = (
    "source_order_id",
    "order_id",
    "item_id",
    "fulfilment_id",
    "purchase_id",
)

# Scale the broadcast threshold, task counts and Parquet page size down to match the test data.
# Disable vectored reads because Spark's input metrics do not count their bytes.
SCALED_DOWN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "12k",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.files.minPartitionNum": "1",
    "parquet.page.row.count.limit": "1000",
    "parquet.hadoop.vectored.io.enabled": "false",
}


def make_fulfilled_warehouse(spark, root, num_orders):
    """Build a warehouse with `num_orders` fulfilled orders for one product, one per customer."""
    history_df = spark.range(1, num_orders + 1, numPartitions=2).selectExpr(
        *(f"id AS {name}" for name in (*ORDER_ID_COLUMNS, "customer_id")),
        *(f"1 AS {name}" for name in ("product_id", "stock_id", "quantity")),
        "string(id) AS tax_id",
        "'X' AS sku",
        f"'{PROCESSED}' AS status",
    )
    warehouse = Warehouse(spark, str(root))
    with warehouse.publish() as draft:
        for name in ensure_tables(draft):
            df = history_df.limit(1) if name in ("products", "stock") else history_df
            draft.append(name, stack([table(spark, name, []), df]))
    process_orders(warehouse)
    return warehouse


def make_weekly_orders_warehouse(
    spark, root, weeks, weekly_orders=2_000, num_pending=40
):
    """Build a warehouse of weekly orders from repeat customers, with evenly spaced pending ones."""
    warehouse = Warehouse(spark, str(root))
    with warehouse.publish() as draft:

        def populate_table(name):
            size = {"customers": 50, "products": 1, "stock": 1}.get(name, weekly_orders)
            for week in range(weeks if size == weekly_orders else 1):
                df = spark.range(
                    week * size + 1, (week + 1) * size + 1, 1, 1
                ).selectExpr(
                    *(f"id AS {column}" for column in ORDER_ID_COLUMNS),
                    *(f"1 AS {column}" for column in ("product_id", "stock_id")),
                    f"{int(name != 'stock')} AS quantity",
                    f"{week} AS batch_id",
                    "id % 50 AS customer_id",
                    "string(id % 50) AS tax_id",
                    "'X' AS sku",
                    f"IF(id % {weeks * weekly_orders // num_pending} = 1, '{PENDING}', '{PROCESSED}') status",
                )
                draft.append(name, stack([table(spark, name, []), df]))
                if name == "order_headers":
                    draft.settle(
                        name, draft.unsettled(name), expr(IS_PROCESSED), lit(True)
                    )

        run_concurrently(
            spark, *(partial(populate_table, name) for name in ensure_tables(draft))
        )
    # Scan the keys of all weeks once up front, as each weekly run would have done for its batch.
    process_orders(warehouse)
    return warehouse


def test_carryover_rows_reflect_late_items_reopened_orders_and_overwrites(
    spark, warehouse
):
    def make_headers(*statuses):
        rows = [
            {"order_id": n, "source_order_id": n, "status": status}
            for n, status in enumerate(statuses, 1)
        ]
        return "order_headers", table(spark, "order_headers", rows)

    def make_items(*item_ids):
        rows = [{"item_id": item_id, "order_id": item_id // 10} for item_id in item_ids]
        return "order_items", table(spark, "order_items", rows)

    changes = [
        (Draft.append, make_items(11, 21, 31), [11]),
        (Draft.append, make_items(12, 22), [11, 12]),
        (Draft.replace, make_headers(PROCESSED, PENDING, PROCESSED), [21, 22]),
        (Draft.replace, make_items(11, 23, 31), [23]),
        (Draft.append, make_items(32), [23]),
    ]
    with warehouse.publish() as draft:
        ensure_tables(draft)
        draft.append(*make_headers(None, PROCESSED, PROCESSED))
    for write, write_args, expected_ids in changes:
        with settings(spark, NO_BROADCAST_CONF), warehouse.publish() as draft:
            write(draft, *write_args)
            carryover = history.read_open_order_tables(draft).order_items
            assert sorted(row.item_id for row in carryover.collect()) == expected_ids
            history.update_key_ranges(draft)

    with settings(spark, NO_BROADCAST_CONF):
        candidates = history.near(warehouse.snapshot(), *make_items(32), "item_id")
        assert re.search(
            r"PartitionFilters: \[[^]]*stored_in#\d+ = part-",
            get_final_plan(candidates),
        )
