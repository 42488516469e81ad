"""Tests for URL parsing, rule matching and the URL classifier. All URLs are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from stockturn.llm import queries
from stockturn.llm.corpus import read_corpus
from stockturn.llm.queries_sql import URL_PARTS_AND_RULES
from stockturn.llm.url_filter import UrlRule, classify_urls, train_url_model
from tests.llm.corpora import run_duckdb_query, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule("allow", "test", "/"),
    UrlRule("block", "b.test", "/x"),
    UrlRule("block", "test", "/"),
]
LONG_PATH = "/p" * 200_000
CASES = [
    ("https://A.B.test/x/Y?q=/z#f", "a.b.test", "/x/Y", "b.test/x", "block"),
    ("http://b.test/xylophone", "b.test", "/xylophone", "b.test/x", "block"),
    ("http://ab.test/x", "ab.test", "/x", "test/", "allow"),
    ("http://b.test/X", "b.test", "/X", "test/", "allow"),
    ("http://b.test?/x", "b.test", "", None, "allow"),
    ("http://Ü.test:80#/x", "Ü.test:80", "", None, "allow"),
    (
        "x://a.invalid/to/http://b.test/x\n",
        "a.invalid",
        "/to/http://b.test/x\n",
        None,
        "allow",
    ),
    (f"://{LONG_PATH}", "", LONG_PATH, None, "allow"),
    ("b.test/x", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def generate_labelled_urls(seeds):
    for seed in seeds:
        rng, (name, page) = random.Random(seed), generate_text(seed, 2).split()
        host = rng.choice(
            ["jackpot-{}", "{}jackpots", *["{}", "www.{}", "news-{}"] * 2]
        )
        path = rng.choice(["/warez/{}", *["/{}", "/en/{}.html", "/blog/{}"] * 2])
        yield f"https://{host}.test{path}".format(
            name, page
        ), "jackpot" in host or "warez" in path


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    untrained_model = train_url_model(make_df(spark, LABELLED_URL_SCHEMA, []))
    pages = with_conflicting_columns(
        make_df(spark, "url string", [case[:1] for case in CASES])
    )
    classified_df = classify_urls(pages, untrained_model, RULES)
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), CASES
    )
    assert classify_urls(pages.limit(0), untrained_model).count() == 0


def test_model_generalises_to_unseen_urls_and_rules_take_precedence(spark):
    examples = [
        *generate_labelled_urls(range(600)),
        (None, True),
        ("", None),
        ("?", True),
        ("?", False),
    ]
    model = train_url_model(
        make_df(spark, LABELLED_URL_SCHEMA, examples), max_examples=500
    )
    unseen_df = make_df(
        spark, LABELLED_URL_SCHEMA, generate_labelled_urls(range(1_000, 1_500))
    )

    assert (
        classify_urls(unseen_df, model).where("blocked != (verdict = 'block')").count()
        <= 10
    )
    assert (
        classify_urls(unseen_df, model, RULES[:1]).where("verdict = 'block'").count()
        == 0
    )


def test_training_matches_newton_method_on_unhashed_ngrams(spark):
    def extract_ngram_features(parts):
        features = Counter({"intercept": 1.0})
        for field, text in enumerate(f"^{part}$" for part in parts):
            for size in (3, 4, 5):
                for start in range(len(text) - size + 1):
                    features[field, text[start : start + size]] += (
                        3 * len(text)
                    ) ** -0.5
        return features

    examples = list(generate_labelled_urls(range(14)))
    path_offsets = [(url, url.index("/", len("https://"))) for url, _ in examples]
    parts = [
        (url[len("https://") : offset], url[offset:]) for url, offset in path_offsets
    ]
    rows = [extract_ngram_features(url_parts) for url_parts in parts]
    feature_names = list(set().union(*rows))
    design_matrix = np.array([[row[name] for name in feature_names] for row in rows])
    x_train = design_matrix[:10]
    y_train = np.array([label for _, label in examples[:10]])
    weights = np.zeros(len(feature_names))
    for _ in range(10):
        probs = 1 / (1 + np.exp(-x_train @ weights))
        hessian = x_train.T * (probs * (1 - probs)) @ x_train + 0.1 * np.eye(
            len(feature_names)
        )
        weights -= np.linalg.solve(
            hessian, x_train.T @ (probs - y_train) + 0.1 * weights
        )

    model = train_url_model(
        make_df(spark, LABELLED_URL_SCHEMA, examples[:10]),
        buckets=2**22,
        tolerance=1e-8,
    )
    expected = 1 / (1 + np.exp(-design_matrix @ weights))
    assert model.block_chances(*zip(*parts)) == pytest.approx(expected, abs=1e-4)


def test_url_parts_and_rules_match_sql_on_sample_pages(spark, datasets):
    pages = read_corpus(spark, datasets["sf0.1"], "pages")
    classified_df = queries.url_filter_results(
        pages, make_df(spark, LABELLED_URL_SCHEMA, generate_labelled_urls(range(50)))
    )
    expected = run_duckdb_query(
        URL_PARTS_AND_RULES, pages.select("page_id", "url").toArrow(), "pages"
    )
    assert_same_rows(classified_df.select(expected.column_names), expected)
    rule_verdicts = {
        (rule.host + rule.path, rule.verdict) for rule in queries.URL_RULES
    }
    assert_same_rows(
        classified_df.select("rule", "verdict").dropna().distinct(), rule_verdicts
    )
