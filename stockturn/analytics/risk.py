"""Predict the probability that an order is left pending on its first fulfilment attempt.

An order is delayed if any of its products is short of stock, so the model is a noisy-OR: each
product has a hazard, and an order is served with probability exp(-sum(hazard * exposure)) over its
products. Exposure is logarithmic in the quantity ordered, so every unit contributes without large
quantities dominating. The ledger does not record which product caused a delay, so
expectation-maximisation (EM) estimates each product's responsibility. Each iteration takes one join
and two aggregations, and the model parameters stay in a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, exp, expr, lit

from stockturn.functions.numbers import stable_sum
from stockturn.functions.status import IS_PENDING
from stockturn.primitives.joins import lookup_join
from stockturn.sources.scratch import materialize, materialize_with_metrics

# Pseudo-count of pending orders that shrinks each product's hazard towards the global average.
PRIOR_WEIGHT = 0.2


@dataclass(frozen=True)
class ShortageModel:
    """A fitted `hazard` per `product_id`, with a fallback hazard for unseen products."""

    hazards: DataFrame
    base_hazard: float

    def rate(self, exposures: DataFrame) -> DataFrame:
        """Add a `rate` column with each row's contribution to its order's total hazard."""
        hazard = coalesce("hazard", lit(self.base_hazard))
        with_hazards = exposures.join(self.hazards, "product_id", "left")
        return with_hazards.withColumn("rate", hazard * col("exposure")).drop("hazard")


def predict_pending(
    lines: DataFrame, fulfilments: DataFrame, train_cutoff: date
) -> DataFrame:
    """Train on orders first attempted before `train_cutoff` and predict `risk` for all others.

    `was_pending` is the observed outcome, if the ledger has one. It is never used for scoring.
    """
    entry = f"struct(fulfilment_date, fulfilment_id, {IS_PENDING} AS pending)"
    first_entries = (
        fulfilments.where("status IS NOT NULL AND fulfilment_date IS NOT NULL")
        .groupBy("source_order_id")
        .agg(expr(f"min({entry}) AS entry"))
    )
    exposures = lines.groupBy("source_order_id", "product_id").agg(
        expr("log2(1 + greatest(sum(quantity), 1)) AS exposure")
    )
    examples = materialize(
        lookup_join(exposures, first_entries, "source_order_id", "left").selectExpr(
            *exposures.columns,
            "entry.pending AS was_pending",
            f"coalesce(entry.fulfilment_date < DATE '{train_cutoff}', false) AS for_learning",
        )
    )
    model = fit(examples.where("for_learning"))
    return (
        model.rate(examples.where("NOT for_learning"))
        .groupBy("source_order_id", "was_pending")
        .agg((1 - exp(-stable_sum("rate"))).alias("risk"))
    )


def fit(examples: DataFrame, tolerance: float = 0.02) -> ShortageModel:
    """Fit hazards to rows of `source_order_id`, `product_id`, `exposure` and `was_pending`.

    Iterates until the total absolute change in expected delays, relative to their sum, is at most
    `tolerance`.
    """
    delayed = examples.where("was_pending")
    product_exposures, totals = materialize_with_metrics(
        examples.groupBy("product_id").agg(stable_sum("exposure").alias("seen")),
        seen=expr("coalesce(sum(ceil(seen)), 0)"),
    )
    base_hazard = (delayed.select("source_order_id").distinct().count() + 1) / (
        totals["seen"] + 2
    )

    hazards = product_exposures.withColumn("hazard", lit(base_hazard))
    model = ShortageModel(hazards.drop("seen"), base_hazard)
    while True:
        rates = model.rate(delayed)
        order_rates = rates.groupBy("source_order_id").agg(
            stable_sum("rate").alias("order_rate")
        )
        responsibilities = (
            lookup_join(rates, order_rates, "source_order_id")
            .groupBy("product_id")
            .agg(stable_sum("try_divide(rate, order_rate)").alias("blame"))
        )
        new_hazard = expr(
            f"(coalesce(blame, 0) + {PRIOR_WEIGHT}) / (seen + {PRIOR_WEIGHT / base_hazard}D)"
        )
        hazards, metrics = materialize_with_metrics(
            hazards.join(responsibilities, "product_id", "left").select(
                "product_id",
                "seen",
                col("hazard").alias("before"),
                new_hazard.alias("hazard"),
            ),
            moved=stable_sum("seen * abs(hazard - before)"),
            expected=stable_sum("seen * hazard"),
        )
        model = ShortageModel(hazards.select("product_id", "hazard"), base_hazard)
        if not metrics["moved"] or metrics["moved"] <= tolerance * metrics["expected"]:
            return model
