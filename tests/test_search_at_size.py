"""Approximate search on generated items, text search in a stored index, and sums over sorted ranges."""

import re
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from vecmatch.operators.lsh import candidate_pairs
from vecmatch.operators.ordering import running_sums
from vecmatch.plans.text_index import TextIndex


def test_few_candidates_among_unlike_sets(spark):
    rng = np.random.default_rng(4)
    # word 0 is in every set; each set of an even number has a near copy after it
    sets = [[0, *rng.choice(np.arange(1, 50_000), 11, replace=False).tolist()] for _ in range(20_000)]
    for i in range(0, 20_000, 2):
        sets[i + 1] = sets[i][:-1] + [50_000 + i]
    df = spark.createDataFrame([(i, list(map(str, s))) for i, s in enumerate(sets)], "id int, set array<string>")
    found = {tuple(r) for r in candidate_pairs(df).collect()}
    assert sum((i, i + 1) in found for i in range(0, 20_000, 2)) >= 9_990
    assert len(found) < 40_000


def test_running_sums_continue_over_ranges(spark):
    rows = [(g, i, (i * 7) % 5) for g in ("a", "b") for i in range(500)]
    df = spark.createDataFrame(rows, "g string, i int, n int").repartition(7)
    got = {(r["g"], r["i"]): r["n_before"] for r in running_sums(df, "g", F.col("i").desc(), ["n"]).collect()}
    before = [0, *accumulate((i * 7) % 5 for i in range(499, 0, -1))]
    assert got == {(g, 499 - k): n for g in ("a", "b") for k, n in enumerate(before)}


@pytest.fixture()
def text_index(spark, scratch):
    words = spark.createDataFrame(list(WORDS.items()), "word string, vector array<double>")
    return TextIndex(spark, scratch).create(words, spark.createDataFrame([("the",)], "stopword string"))


WORDS = {"red": [1.0, 0.2], "mug": [0.1, 1.0], "lamp": [-1.0, 0.3], "blue": [0.7, -0.9], "unk": [0.3, 0.3]}


def test_text_search_matches_brute_force(spark, text_index):
    texts = {"A": "Red MUG", "B": "the blue lamp", "C": "lamp, lamp", "D": "unheard words", "E": "", "F": "red mug"}
    products = spark.createDataFrame(list(texts.items()), "StockCode string, Description string")
    text_index.append(products.where("StockCode < 'C'")).append(products.where("StockCode >= 'C'"), "cosine")
    asked = ["a red lamp", "blue", "nothing known", "", "the"]
    queries = spark.createDataFrame([(q,) for q in [*asked, "blue", None]], "query_text string")

    def unit(text):
        total = np.sum([WORDS[w] for w in re.findall(r"\w+", text.lower()) if w in WORDS] or [WORDS["unk"]], axis=0)
        return total / np.linalg.norm(total)

    for threshold, topn in ((0.8, 3), (None, 2), (0.1, None)):
        want = {}
        for q in asked:
            scored = sorted((-round(float(unit(q) @ unit(t)), 6), code) for code, t in texts.items())
            kept = [x for x in scored if threshold is None or -x[0] >= threshold][:topn]
            want |= {(q, i): (code, texts[code], -s) for i, (s, code) in enumerate(kept, 1)}
        found = TextIndex(spark, text_index.root).search(queries.repartition(2), threshold, topn)
        assert {(r["query_text"], r["rank"]): (r["StockCode"], r["match_text"], r["score"]) for r in found.collect()} == want


def test_text_index_refuses_and_clears(spark, text_index):
    one = spark.createDataFrame([("A", "red")], "StockCode string, Description string")
    text_index.append(one)
    with pytest.raises(ValueError, match="metric"):
        text_index.append(spark.createDataFrame([("B", "red")], one.schema), "l2")
    with pytest.raises(ValueError, match="already"):
        text_index.append(spark.createDataFrame([("A", "blue")], one.schema))
    text_index.clear()
    asked = one.select(F.col("Description").alias("query_text"))
    assert text_index.search(asked).count() == 0
    assert text_index.append(one).search(asked).count() == 1
