"""Products bought together, groups of like descriptions, and measures against verdicts and purchases."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecmatch.operators.baskets import shared_baskets
from vecmatch.plans import evaluation, product_text, word_vectors
from vecmatch.plans.catalog import Inputs, current_vectors


def test_large_baskets_are_paired_in_blocks(spark):
    baskets = {"x": range(60), "y": range(50, 75), "z": [3], "w": [3, 55]}
    rows = [(b, f"{i:02}") for b, items in baskets.items() for i in items] + [("x", "01"), ("x", None)]
    want = Counter(p for items in baskets.values() for p in combinations([f"{i:02}" for i in items], 2))
    for size in (7, 1000):
        found = shared_baskets(spark.createDataFrame(rows, "basket string, item string"), "basket", "item", size)
        assert {(r["a"], r["b"]): r["shared_invoices"] for r in found.collect()} == want


def _tfidf(spark, folder):
    weights = defaultdict(dict)
    for r in product_text.description_tfidf(spark, folder).collect():
        weights[r["StockCode"]][r["term"]] = r["weight"]
    return weights


def _cosine(a, b):
    return round(sum(w * b.get(t, 0.0) for t, w in a.items()), 6)


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_near_duplicate_groups_match_brute_force(spark, sf001, threshold):
    weights = _tfidf(spark, sf001)
    group = {r["StockCode"]: r["StockCode"] for r in Inputs(spark, sf001).product_features().collect()}
    for a, b in combinations(sorted(weights), 2):
        if _cosine(weights[a], weights[b]) >= threshold and group[a] != group[b]:
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {code: new if g == old else g for code, g in group.items()}
    sizes = Counter(group.values())
    found = product_text.product_near_duplicate_groups(spark, sf001, threshold).collect()
    assert sorted(map(tuple, found)) == sorted((code, g, sizes[g]) for code, g in group.items())
    assert threshold > 0.5 or max(sizes.values()) > 1


def test_similarity_methods_match_brute_force(spark, sf001):
    inputs = Inputs(spark, sf001)
    codes = {r["StockCode"] for r in inputs.product_features().collect()}
    vectors = {r["StockCode"]: r["vector"] for r in current_vectors(inputs.product_vectors()).collect()}
    embedded = {r["StockCode"]: r["prediction"] for r in word_vectors.product_embedding_inference(spark, sf001).collect()}
    weights = _tfidf(spark, sf001)
    judged = [(r["StockCode"], r["other_code"], r["label"]) for r in inputs.match_judgments().where("label is not null").collect()]
    judged = [j for j in judged if {j[0], j[1]} <= codes & set(vectors)]

    def dense(a, b):
        size = np.linalg.norm(a) * np.linalg.norm(b)
        return round(float(np.dot(a, b) / size), 6) if size else 0.0

    scores = {
        "product_vector": lambda a, b: dense(vectors[a], vectors[b]),
        "tfidf": lambda a, b: _cosine(weights[a], weights[b]),
        "word_vector": lambda a, b: dense(embedded[a], embedded[b]),
    }
    found = {r["method"]: r for r in evaluation.similarity_method_comparison(spark, sf001).collect()}
    assert set(found) == set(scores)
    for method, score in scores.items():
        scored = [(score(a, b), label) for a, b, label in judged]
        good, bad = [s for s, y in scored if y == 1], [s for s, y in scored if y == 0]
        wins = sum((g > b) + 0.5 * (g == b) for g in good for b in bad)
        called = [y for s, y in scored if s >= 0.8]
        row = found[method]
        assert row["n_pairs"] == len(judged)
        assert row["roc_auc"] == pytest.approx(wins / len(good) / len(bad))
        assert (row["precision"], row["recall"]) == pytest.approx((sum(called) / len(called), sum(called) / len(good)))


def test_backtest_holds_out_the_last_invoice(spark):
    vectors = {"a": [1.0, 0.0], "b": [0.9, 0.1], "c": [0.0, 1.0], "d": [0.1, 0.9]}
    bought = [  # customer, day, invoice, product
        ("one", 1, "1", "a"), ("one", 2, "2", "c"), ("one", 3, "3", "b"), ("one", 3, "3", "c"),
        ("two", 1, "4", "x"), ("two", 2, "5", "a"),
        ("three", 1, "6", "a"),  # a single invoice: takes no part
    ]
    rows = [(c, f"2023-01-0{day}", i, p, "f", n) for n, (c, day, i, p) in enumerate(bought)]
    purchases = spark.createDataFrame(rows, "CustomerID string, t string, InvoiceNo string, StockCode string, source_file string, line_no long")
    purchases = purchases.withColumn("invoice_ts", F.col("t").cast("timestamp"))
    items = spark.createDataFrame(list(vectors.items()), "StockCode string, vector array<double>")
    found = {(r["CustomerID"], r["method"]): tuple(r)[2:] for r in evaluation.backtest_recommendations(purchases, items, 2, dim=2).collect()}
    # the mean of a and c lies between b and d, which tie; the first hit is left out
    assert found == {
        ("one", "history"): (["d", "a"], 2, 0), ("one", "recent"): (["d", "a"], 2, 0),
        ("one", "popular"): (["a", "c"], 2, 1), ("two", "popular"): (["a", "c"], 1, 1),
    }


def test_backtest_stores_a_summary(spark, sf001, scratch):
    rows = evaluation.recommendation_backtest(spark, sf001, f"{scratch}/out").collect()
    for r in spark.read.parquet(f"{scratch}/out/summary").collect():
        hits = [x["n_hits"] for x in rows if x["method"] == r["method"]]
        assert (r["customers"], r["mean_hits"]) == (len(hits), pytest.approx(sum(hits) / len(hits)))
