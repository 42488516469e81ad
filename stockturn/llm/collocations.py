"""Find bigram and trigram collocations per language.

A phrase's score is the minimum over its two-way splits. If the phrase occurs a times and the two
sides of a split occur l and r times, the split scores a * a / (l * r), in parts per million. This
is P(right side follows | left side) * P(left side precedes | right side).

Counts come from `phrase_counts`. Every subphrase of a frequent phrase is also frequent, so the
downstream steps only need the frequent phrases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, row_number, xxhash64

from stockturn.llm.phrase_counts import count_phrases
from stockturn.primitives.joins import lookup_join
from stockturn.session import shuffle_partitions
from stockturn.sources.scratch import materialize

# Maximum number of partial top-k results that one task merges per language.
FAN_IN = 16


def mine_collocations(
    docs: DataFrame,
    min_count: int = 10,
    top_k: int = 2000,
    nested_percent: int = 50,
    **layout: int,
) -> DataFrame:
    """Return the `top_k` phrases per language among those occurring at least `min_count` times.

    Returns `lang`, `rank` (1-based), `phrase`, its count `a`, the counts `l` and `r` of the sides
    of its lowest-scoring split, the language's word count `n`, and `score`. Tied splits resolve to
    the first. Phrases are ranked by score, then count, both descending, and then by byte order. A
    phrase is dropped if a frequent longer phrase containing it has at least `nested_percent`% of
    its count.

    Null text is treated as empty and a null language as `und`. Duplicate rows are each counted, and
    other columns are ignored. Empty input and languages without frequent phrases produce no rows.
    `layout` is forwarded to `count_phrases`, which also defines words and phrases.
    """
    counts = materialize(count_phrases(docs, min_count, **layout))
    candidates = counts.where("contains(phrase, ' ')").withColumnRenamed("count", "a")
    ranked = _top_k_per_language(
        _score_weakest_splits(_drop_nested_phrases(candidates, nested_percent), counts),
        top_k,
    )
    totals = counts.where("phrase = ''").selectExpr("lang", "count AS n")
    return lookup_join(ranked, totals, "lang").select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _enumerate_splits(candidates: DataFrame) -> DataFrame:
    """Explode each phrase into one row per split position `k`, with its `head` and `rest`."""
    word_count = "size(split(phrase, ' '))"
    return candidates.selectExpr(
        "*", f"explode(sequence(1, {word_count} - 1)) AS k"
    ).selectExpr(
        "*",
        "substring_index(phrase, ' ', k) AS head",
        f"substring_index(phrase, ' ', k - {word_count}) AS rest",
    )


def _drop_nested_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    subphrases = (
        _enumerate_splits(candidates)
        .selectExpr("lang", "explode(array(head, rest)) AS phrase", "a")
        .where("contains(phrase, ' ')")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    return (
        candidates.join(subphrases, ["lang", "phrase"], "left")
        .where(f"longer IS NULL OR 100 * longer < {percent} * a")
        .drop("longer")
    )


def _score_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute each phrase's minimum split score in 38-digit decimals, exact for counts <= 10**15."""
    splits = _enumerate_splits(candidates)
    for side, count_column in (("head", "l"), ("rest", "r")):
        splits = lookup_join(
            splits, counts.toDF("lang", side, count_column), ["lang", side]
        )
    score = (
        "(1000000 * CAST(a AS decimal(19,0)) * a) DIV (CAST(l AS decimal(19,0)) * r)"
    )
    return (
        splits.groupBy("lang", "phrase", "a")
        .agg(expr(f"min(struct({score} AS score, k, l, r)) AS cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def _top_k_per_language(scored: DataFrame, k: int) -> DataFrame:
    """Select the top k by tree reduction over salted buckets, so no task sorts a whole language."""
    num_buckets = shuffle_partitions(scored.sparkSession)
    while True:
        salt = [pmod(xxhash64("phrase"), lit(num_buckets))] if num_buckets > 1 else []
        window = Window.partitionBy("lang", *salt).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        scored = scored.withColumn("rank", row_number().over(window)).where(
            f"rank <= {k}"
        )
        if num_buckets == 1:
            return scored
        num_buckets = -(-num_buckets // FAN_IN)
