"""Tests for the shipping manifest of a small shop. All names and addresses are synthetic."""

from __future__ import annotations

from stockturn.plans.dispatching import dispatch, read_manifest
from stockturn.sources.tables import Tables
from tests.support import assert_same_rows, get_final_plan, make_shop_tables, table

SERVICES = ["post", "Post", "", "a/b é", None, "post", "post"]


def test_partitions_manifest_by_service_and_holds_incomplete_shipments(spark, tmp_path):
    shop_tables = make_shop_tables(
        spark, {"X": 12}, [[("X", 2), ("X", 2)]] * len(SERVICES)
    )
    id_columns = ("order_id", "source_order_id", "customer_id")
    rows = {
        "order_headers": [
            dict.fromkeys(id_columns, n)
            | {"ship_service": service, "recipient_name": "R"}
            for n, service in enumerate(SERVICES, 1)
        ],
        "customers": [
            {"customer_id": n, "address1": "home", "city": "H"} for n in range(1, 6)
        ],
        "staging": [
            {"batch_id": 1, "source_order_id": 1, "address1": "old", "city": "O"},
            *[{"batch_id": 2, "source_order_id": 1, "address1": "new"}] * 2,
            {"batch_id": 3, "source_order_id": 1, "city": "no address"},
        ],
    }
    tables = Tables(
        lambda name: (
            table(spark, name, rows[name]) if name in rows else shop_tables[name]
        )
    )

    shipments_df = dispatch(tables, str(tmp_path))

    assert_same_rows(
        shipments_df.select(
            "source_order_id", "address1", "city", "address_source", "units", "held"
        ),
        [
            (1, "new", None, "staging", 2, False),
            *((n, "home", "H", "customer", 2, n == 5) for n in (2, 3, 4, 5)),
            (6, None, None, None, 2, True),
        ],
    )
    assert spark.read.parquet(str(tmp_path / "held")).count() == 2
    for order_id, service in enumerate(SERVICES[:4], 1):
        manifest_df = read_manifest(spark, str(tmp_path), service)
        assert_same_rows(
            manifest_df.select("source_order_id", "ship_service"), [(order_id, service)]
        )
    assert "PartitionFilters: [isnotnull(service" in get_final_plan(manifest_df)
