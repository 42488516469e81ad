"""Tests that sketches stay within their error bounds and models beat baselines on held-out data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from stockturn.analytics import demand, risk, sketches
from stockturn.operators.orders import get_all_lines
from stockturn.queries import estimates
from stockturn.queries.shared_sql import DEMAND_CTE, DISTINCT_LINES_CTE
from stockturn.queries.working import LAST_WEEK_START, TRAINING_CUTOFF_DATE
from stockturn.schemas import PENDING, PROCESSED
from stockturn.sources.tables import read_tables
from tests.odd_data import read_dataset
from tests.support import assert_same_rows, make_df, run_sql, table


@pytest.mark.parametrize("dataset", ["sf0.1", "odd", "empty"])
def test_approx_distinct_counts_are_within_tolerance(spark, datasets, dataset):
    exact = run_sql(
        """SELECT sku, count(*) AS row_count, count(DISTINCT tax_id) AS buyer_estimate,
                  count(DISTINCT source_order_id) AS order_estimate
           FROM staging WHERE sku IS NOT NULL GROUP BY sku""",
        datasets[dataset],
    )
    exact = exact.to_pandas().set_index("sku").sort_index()
    approx = (
        estimates.approx_buyers_per_sku(spark, datasets[dataset]).toArrow().to_pandas()
    )
    approx = approx.set_index("sku").sort_index()

    abs_error = (approx - exact).abs()
    assert approx.row_count.equals(exact.row_count)
    assert (abs_error > (0.05 * exact).clip(lower=2)).any(axis=1).sum() <= 0.01 * len(
        exact
    )
    assert (abs_error <= (0.2 * exact).clip(lower=10)).all(axis=None)


def test_duplicate_rows_do_not_change_distinct_counts(spark, datasets):
    staging_df = read_tables(spark, datasets["sf0.01"]).staging
    duplicated_df = staging_df.union(staging_df).repartition(5)
    baseline_df, result_df = (
        sketches.estimate_buyers_per_sku(df).drop("row_count")
        for df in (staging_df, duplicated_df)
    )
    assert_same_rows(baseline_df, result_df)


@pytest.mark.parametrize("dataset", ["sf0.1", "odd", "empty"])
def test_approx_quantiles_are_input_values_within_rank_error(spark, datasets, dataset):
    groups = defaultdict(list)
    for entry in run_sql("FROM fulfilments", datasets[dataset]).to_pylist():
        if None not in (entry["fulfilment_date"], entry["status"], entry["value"]):
            groups[entry["fulfilment_date"], entry["status"]].append(entry["value"])

    actual = (
        estimates.approx_order_value_quantiles(spark, datasets[dataset])
        .toArrow()
        .to_pylist()
    )
    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row["fulfilment_date"], row["status"]]
        assert row["entry_count"] == len(values)
        for quantile, estimate in (
            (0.5, row["p50"]),
            (0.9, row["p90"]),
            (0.99, row["p99"]),
        ):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= len(values) * (quantile + 0.005) + 1
            )
            at_or_below = sum(value <= estimate for value in values)
            assert at_or_below >= len(values) * (quantile - 0.005) - 1


def assert_hot_skus(rows, exact_counts):
    total = exact_counts.total()
    reported = {row.sku: row.row_estimate for row in rows}
    assert all(row.total_rows == total for row in rows)
    assert {
        sku for sku, count in exact_counts.items() if count >= 0.005 * total
    } <= reported.keys()
    for sku, estimate in reported.items():
        assert (
            exact_counts[sku] >= 0.0025 * total
            and abs(estimate - exact_counts[sku]) <= 0.001 * total
        )


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "empty"])
def test_finds_all_hot_skus(spark, datasets, dataset):
    staging_rows = read_dataset(datasets[dataset])["staging"]
    exact_counts = Counter(row["sku"] for row in staging_rows if row["sku"] is not None)
    assert_hot_skus(
        estimates.approx_hot_skus(spark, datasets[dataset]).collect(), exact_counts
    )


def test_finds_hot_skus_when_cardinality_exceeds_sketch_capacity(spark):
    ids_df = spark.range(0, 400_000, 1, 8)
    staging_df = ids_df.selectExpr("string(IF(id % 200 < 3, id % 200, id)) AS sku")
    exact_counts = Counter(str(n % 200 if n % 200 < 3 else n) for n in range(400_000))
    assert_hot_skus(sketches.find_frequent_skus(staging_df).collect(), exact_counts)


@pytest.mark.parametrize("dataset, least_area", [("sf0.01", 0.7), ("sf0.1", 0.75)])
def test_risk_model_meets_minimum_auc_on_held_out_orders(
    spark, datasets, dataset, least_area
):
    scored_pdf = (
        estimates.predict_pending_orders(spark, datasets[dataset]).dropna().toPandas()
    )
    n_pending = scored_pdf.was_pending.sum()
    n_processed = (~scored_pdf.was_pending).sum()
    rank_sum = scored_pdf.risk.rank()[scored_pdf.was_pending].sum()
    assert (rank_sum - n_pending * (n_pending + 1) / 2) / (
        n_pending * n_processed
    ) >= least_area


@pytest.mark.parametrize("dataset", ["odd", "empty"])
def test_every_order_outside_training_set_gets_a_risk_score(spark, datasets, dataset):
    expected = run_sql(
        f"""WITH {DISTINCT_LINES_CTE}
            SELECT DISTINCT source_order_id, status = 'Pendente' AS was_pending FROM lines
            LEFT JOIN (SELECT DISTINCT ON (source_order_id) * FROM fulfilments
                       WHERE status IS NOT NULL AND fulfilment_date IS NOT NULL
                       ORDER BY fulfilment_date, fulfilment_id) USING (source_order_id)
            WHERE coalesce(fulfilment_date >= '{TRAINING_CUTOFF_DATE}', true)""",
        datasets[dataset],
    )
    scored_df = estimates.predict_pending_orders(spark, datasets[dataset])
    assert_same_rows(scored_df.where("risk BETWEEN 0 AND 1").drop("risk"), expected)


def test_risk_is_independent_of_post_cutoff_data_and_partitioning(spark, datasets):
    tables = read_tables(spark, datasets["sf0.01"])
    lines_df = get_all_lines(tables)
    before_cutoff = col("fulfilment_date") < TRAINING_CUTOFF_DATE
    baseline_df = risk.predict_pending(
        lines_df, tables.fulfilments, TRAINING_CUTOFF_DATE
    )
    training_df = tables.fulfilments.where(before_cutoff)
    result_df = risk.predict_pending(
        lines_df.repartition(5), training_df, TRAINING_CUTOFF_DATE
    )
    assert set(baseline_df.drop("was_pending").collect()) == set(
        result_df.drop("was_pending").collect()
    )


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_forecast_beats_previous_week_baseline(spark, datasets, dataset):
    forecast_pdf = estimates.forecast_sku_demand(spark, datasets[dataset]).toPandas()
    error = (forecast_pdf.forecast_units - forecast_pdf.actual_units).abs().sum()
    assert (
        error
        <= 0.9 * (forecast_pdf.last_week_units - forecast_pdf.actual_units).abs().sum()
    )


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "empty"])
def test_every_sku_with_demand_history_gets_a_forecast(spark, datasets, dataset):
    expected = run_sql(
        f"""WITH {DEMAND_CTE}
            SELECT sku, coalesce(sum(quantity) FILTER (day BETWEEN -7 AND -1), 0)::BIGINT AS before,
                   coalesce(sum(quantity) FILTER (day BETWEEN 0 AND 6), 0)::BIGINT AS actual
            FROM (SELECT *, purchase_date - DATE '{LAST_WEEK_START}' AS day FROM demand)
            GROUP BY sku HAVING min(day) < 0""",
        datasets[dataset],
    )
    forecast_df = estimates.forecast_sku_demand(spark, datasets[dataset])
    valid_df = forecast_df.where("forecast_units BETWEEN 0 AND 1e9")
    assert_same_rows(valid_df.drop("forecast_units"), expected)


def test_forecast_has_no_data_leakage_from_target_week(spark, datasets):
    staging_df = read_tables(spark, datasets["sf0.01"]).staging
    training_df = staging_df.where(col("purchase_date") < LAST_WEEK_START).repartition(
        5
    )
    baseline_df, result_df = (
        demand.forecast_weekly_demand(df, LAST_WEEK_START)
        for df in (staging_df, training_df)
    )
    assert set(baseline_df.drop("actual_units").collect()) == set(
        result_df.drop("actual_units").collect()
    )


def test_forecast_is_robust_to_single_outlier(spark):
    rows = [
        {
            "source_order_id": n,
            "sku": "X",
            "quantity": 2_000_000_000 if n == 0 else 2,
            "purchase_date": LAST_WEEK_START - timedelta(days=1 + n // 10),
        }
        for n in range(280)
    ]
    [row] = demand.forecast_weekly_demand(
        table(spark, "staging", rows), LAST_WEEK_START
    ).collect()
    assert row.forecast_units == pytest.approx(140, rel=0.1)


@pytest.mark.parametrize("factor", [1_000, 100_000])
def test_forecast_beats_baseline_with_scaled_quantities(spark, datasets, factor):
    staging_df = read_tables(spark, datasets["sf0.01"]).staging
    scaled_df = staging_df.withColumn(
        "quantity", col("quantity").cast("bigint") * factor
    )
    forecast_pdf = demand.forecast_weekly_demand(scaled_df, LAST_WEEK_START).toPandas()
    error = (forecast_pdf.forecast_units - forecast_pdf.actual_units).abs().sum()
    assert (
        error
        <= 0.9 * (forecast_pdf.last_week_units - forecast_pdf.actual_units).abs().sum()
    )


def test_risk_strictly_increases_with_quantity(spark):
    quantities = [1, 1, 1, 1, 1_000, 1_000_000, 1_000_000_000]
    schema = "source_order_id bigint, product_id bigint, quantity int"
    lines_df = make_df(
        spark, schema, [(n, 1, units) for n, units in enumerate(quantities)]
    )
    training_date = TRAINING_CUTOFF_DATE - timedelta(days=1)
    entries = [
        {"source_order_id": n, "status": status, "fulfilment_date": training_date}
        for n, status in enumerate([PENDING, PROCESSED, PROCESSED])
    ]
    scored_df = risk.predict_pending(
        lines_df, table(spark, "fulfilments", entries), TRAINING_CUTOFF_DATE
    )
    risks = [row.risk for row in scored_df.orderBy("source_order_id").collect()]
    assert risks == sorted(set(risks)) and len(risks) == 4


def test_tighter_tolerance_attributes_hazard_to_out_of_stock_product(spark):
    pending_rows = [
        (n, product_id, 1.0, True) for n in range(20) for product_id in (1, 2)
    ]
    processed_rows = [(n, 2, 1.0, False) for n in range(20, 40)]
    schema = "source_order_id bigint, product_id bigint, exposure double, was_pending boolean"
    training_df = make_df(spark, schema, pending_rows + processed_rows)
    loose_hazards, tight_hazards = (
        dict(risk.fit(training_df, tol).hazards.collect()) for tol in (0.5, 0.02)
    )
    assert tight_hazards[2] < 0.03 < loose_hazards[2] and tight_hazards[1] > 0.9
