"""Product analytics: ABC classification and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from stockturn.functions.money import as_wide_money
from stockturn.primitives.joins import lookup_join, tiled_join
from stockturn.primitives.numbering import number_rows
from stockturn.primitives.windows import add_exclusive_prefix_sums
from stockturn.sources.scratch import materialize


def classify_abc(
    lines: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products by their value in `lines` and assign ABC classes.

    A product's class depends on the cumulative value share of the products ranked above it.
    """
    units_sold = lines.groupBy("product_id").agg(expr("sum(quantity) AS units"))
    product_values = products.join(units_sold, "product_id", "left").select(
        "product_id", "sku", as_wide_money("greatest(units * price, 0)").alias("value")
    )
    ranked = number_rows(product_values, "value_rank", [desc("value"), "product_id"])
    abc_class = f"""
        CASE WHEN value = 0 THEN 'C'
             WHEN 100 * ahead < {a_percent} * total THEN 'A'
             WHEN 100 * ahead < {b_percent} * total THEN 'B'
             ELSE 'C' END"""
    return (
        add_exclusive_prefix_sums(ranked, {"ahead": col("value")}, [], "value_rank")
        .withColumn("total", ranked.agg(F.sum("value")).scalar())
        .selectExpr(
            "product_id", "sku", "value", "value_rank", f"{abc_class} AS abc_class"
        )
    )


def find_co_purchased_pairs(lines: DataFrame) -> DataFrame:
    """Return the product pairs that co-occur in at least two orders, with their lift.

    Enumerating all pairs per order would be quadratic in the size of the largest order. Prefix
    filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006) avoids this: two products that share two
    orders must share one that is not the largest order of either. Candidate pairs are generated
    with each product's largest order excluded, and one lookup per pair restores the exact count.
    The largest order overall is never expanded into pairs, and other orders are expanded only for
    products that also appear in a larger order.
    """
    order_products = materialize(
        lines.select("source_order_id", "product_id").distinct()
    )
    order_sizes = order_products.groupBy("source_order_id").agg(
        expr("count(*) AS size")
    )
    product_stats = materialize(
        lookup_join(order_products, order_sizes, "source_order_id")
        .groupBy("product_id")
        .agg(
            expr("count(*) AS orders"),
            expr("max(struct(size, source_order_id)) AS largest"),
        )
        .where("orders > 1")
    )
    prefixes = materialize(
        order_products.join(product_stats, "product_id")
        .where("source_order_id != largest.source_order_id")
        .select("source_order_id", "product_id")
    )
    candidate_pairs = (
        tiled_join(
            prefixes.toDF("source_order_id", "product_a"),
            prefixes.toDF("source_order_id", "product_b"),
            "source_order_id",
        )
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(expr("count(*) AS found"))
    )
    # Only the smaller of the two excluded orders can contain both products.
    probes = (
        candidate_pairs.join(
            product_stats.toDF("product_a", "orders_a", "largest_a"), "product_a"
        )
        .join(product_stats.toDF("product_b", "orders_b", "largest_b"), "product_b")
        .selectExpr(
            "*",
            "least(largest_a, largest_b).source_order_id AS source_order_id",
            "IF(largest_a < largest_b, product_b, product_a) AS product_id",
        )
    )
    return (
        probes.join(
            order_products.withColumn("hit", lit(1)),
            ["source_order_id", "product_id"],
            "left",
        )
        .withColumn("shared_orders", expr("found + coalesce(hit, 0)"))
        .where("shared_orders > 1")
        .withColumn("all_orders", order_sizes.agg(count("*")).scalar())
        .selectExpr(
            "product_a",
            "product_b",
            "shared_orders",
            "orders_a",
            "orders_b",
            "double(shared_orders) * all_orders / (double(orders_a) * orders_b) AS lift",
        )
    )
