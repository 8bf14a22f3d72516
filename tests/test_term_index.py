"""The stored TF-IDF index against a plain version, after changes in any order."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vecmatch.sources.term_index import TermIndex

WORDS = "red blue green cup bowl plate tin large small retro heart star".split()


def _rows(seed, files):
    rng = random.Random(seed)
    return [
        (f"f{f}", n, f"P{rng.randrange(40):02d}", rng.choice([None, "", "THE"]) if rng.random() < 0.1 else " ".join(rng.choices(WORDS, range(1, 13), k=rng.randrange(1, 6))))
        for f in range(files) for n in range(30)
    ]


def _lines(spark, rows):
    df = spark.createDataFrame(rows, "source_file string, line_no long, StockCode string, Description string")
    return df.select("*", *[F.lit("1").alias(c) for c in "InvoiceNo Quantity InvoiceDate UnitPrice CustomerID Country".split()])


def _unit(counts, df, n):
    raw = {t: c * (math.log((1 + n) / (1 + df[t])) + 1) for t, c in counts.items() if df[t]}
    total = math.sqrt(sum(x * x for x in raw.values()))
    return {t: x / total for t, x in raw.items()}


def _expected(rows, texts, threshold, topn):
    last = {}
    for file, number, code, text in rows:
        if text is not None:
            last[code] = max(last.get(code, ("",)), (file, number, text))
    counts = {code: Counter(w for w in text.lower().split() if w != "the") for code, (*_, text) in last.items()}
    df = Counter(t for c in counts.values() for t in c)
    weights = {code: _unit(c, df, len(counts)) for code, c in counts.items()}
    found = {}
    for text in texts:
        asked = _unit(Counter(w for w in text.lower().split() if w != "the"), df, len(counts))
        scores = sorted((-round(sum(x * w.get(t, 0) for t, x in asked.items()), 6) + 0.0, code) for code, w in weights.items())
        found |= {(text, i + 1): (code, last[code][2], -s) for i, (s, code) in enumerate(scores[:topn]) if threshold is None or -s >= threshold}
    return found


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    return ["", "unknown", "the red cup", "Star", *(" ".join(rng.choices(WORDS, k=rng.randrange(1, 5))) for _ in range(20))]


def test_searches_equal_a_plain_version_after_changes(spark, scratch, texts):
    rows = _rows(1, 4)
    index = TermIndex(spark, scratch, buckets=3).create(spark.createDataFrame([("the",), (" ",), ("",)], "stopword string"))
    for n in (2, 0, 1, 2, 3):  # out of order, one file twice
        index.add_lines(_lines(spark, [r for r in rows if r[0] == f"f{n}"]))
    queries = spark.createDataFrame([(t,) for t in [*texts, None, texts[2]]], "query_text string")
    for threshold, topn in ((0.8, 3), (None, 2), (0.3, None)):
        got = {(r[0], r[1]): tuple(r)[2:] for r in TermIndex(spark, scratch).search(queries, threshold, topn).collect()}
        want = _expected(rows, set(texts), threshold, topn)
        assert got.keys() == want.keys()
        assert [got[k][2] for k in want] == pytest.approx([w[2] for w in want.values()], abs=2e-6)
        assert sum(got[k][:2] != w[:2] for k, w in want.items()) == 0


def test_searches_skip_blocks_out_of_reach(spark, scratch):
    index = TermIndex(spark, scratch).create(spark.createDataFrame([("the",)], "stopword string"))
    rows = [("f", i, f"P{i}", "cup " + " ".join(f"word{i}{chr(97 + j)}" for j in range(i % 12))) for i in range(120)]
    index.add_lines(_lines(spark, rows))
    blocks = index.blocks().where("term = 'cup'").select("*", index.within_reach(F.lit(1.0), F.col("low"), F.col("high"), 0.8).alias("read"))
    read = {r["read"]: r["n"] for r in blocks.groupBy("read").agg(F.sum(F.size("postings")).alias("n")).collect()}
    assert read[True] == 10 and read[False] == 110  # only the products that say nothing but "cup"
    found = index.search(spark.createDataFrame([("CUP",)], "query_text string"), topn=None).collect()
    assert sorted(r["StockCode"] for r in found) == sorted(f"P{i}" for i in range(0, 120, 12))
