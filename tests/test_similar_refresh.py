"""The similar-products table after any series of batches equals one computed at once."""

import random

import pytest
from pyspark.sql import functions as F

from vecmatch.streaming.similar_products import SimilarProducts

WORDS = {w: [float(x) for x in v] for w, v in {
    "red": (1, 0, 0, 0), "blue": (0, 1, 0, 0), "cup": (0, 0, 1, 0), "bowl": (0, 0, 0.9, 0.2), "tin": (0, 0, 0, 1), "old": (-1, 0, 0, 0.5)
}.items()}
COLUMNS = "InvoiceNo Description Quantity InvoiceDate UnitPrice CustomerID Country".split()


def _lines(spark, rows):
    """Invoice lines (file, number, code, description) that are complete; made up for the test."""
    df = spark.createDataFrame(rows, "source_file string, line_no long, StockCode string, Description string")
    return df.select("*", *[F.lit("1").alias(c) for c in COLUMNS if c != "Description"])


def _table(spark, root, run_time="2024-01-01 00:00:00", words=WORDS, version=1):
    vectors = spark.createDataFrame(list(words.items()), "word string, vector array<double>")
    stop = spark.createDataFrame([(" ",), ("",)], "stopword string")
    return SimilarProducts(root, stop, vectors, 4, version, run_time, k=3, buckets=4)


def _expected(rows, words=WORDS, k=3):
    last = {}
    for file, number, code, text in rows:
        if text is not None:
            last[code] = max(last.get(code, ("",)), (file, number, text))
    vector = {}
    for code, (*_, text) in last.items():
        known = [words[w] for w in text.lower().split() if w in words]
        vector[code] = [sum(x) / len(known) for x in zip(*known)] if known else [0.0] * 4

    def cosine(a, b):
        norms = (sum(x * x for x in a) * sum(x * x for x in b)) ** 0.5
        return round(sum(x * y for x, y in zip(a, b)) / norms, 6) if norms else 0.0

    def near(code):
        found = sorted((-cosine(vector[code], v), other) for other, v in vector.items() if other != code)
        return [(-s, other) for s, other in found if s < 0][:k]

    return {code: near(code) for code in vector}


def _got(table):
    return {r["StockCode"]: [(e["score"], e["doc"]) for e in r["similar_products"]] for r in table.similar.read().collect()}


def _same(got, want):
    assert got.keys() == want.keys()
    for code, near in want.items():
        assert [d for _, d in got[code]] == [d for _, d in near]
        assert [s for s, _ in got[code]] == pytest.approx([s for s, _ in near], abs=2e-6)


def _random_rows(seed, files):
    rng = random.Random(seed)
    texts = [None, "", "RED CUP", "BLUE CUP", "RED BOWL", "TIN", "OLD TIN", "BLUE", "UNKNOWN", "RED RED BLUE CUP", "BOWL TIN OLD"]
    return [(f"f{f}", n, f"P{rng.randrange(14):02d}", rng.choice(texts)) for f in range(files) for n in range(12)]


def test_batches_in_any_order_give_the_lists_of_one_run(spark, scratch):
    rows = _random_rows(3, 4)
    table = _table(spark, scratch)
    # files arrive out of order, one of them twice
    for n in (1, 0, 3, 1, 2):
        table.add_lines(_lines(spark, [r for r in rows if r[0] == f"f{n}"]))
    _same(_got(table), _expected(rows))


def test_rows_that_stay_the_same_keep_their_time(spark, scratch):
    rows = [("a", 1, "A", "RED CUP"), ("a", 2, "B", "RED BOWL"), ("a", 3, "C", "OLD"), ("a", 4, "D", "TIN OLD")]
    _table(spark, scratch).add_lines(_lines(spark, rows))
    later = _table(spark, scratch, "2024-01-02 00:00:00")
    more = [("b", 1, "E", "BLUE CUP"), ("b", 2, "C", "OLD")]  # C has a newer line with the same text
    later.add_lines(_lines(spark, more))
    _same(_got(later), _expected(rows + more))
    days = {r["StockCode"]: r["inference_timestamp"].day for r in later.similar.read().collect()}
    assert days == {"A": 2, "B": 2, "C": 1, "D": 1, "E": 2}


def test_a_batch_stopped_half_way_is_finished_by_its_second_run(spark, scratch, monkeypatch):
    rows = _random_rows(5, 2)
    table = _table(spark, scratch)
    table.add_lines(_lines(spark, [r for r in rows if r[0] == "f0"]))
    batch = _lines(spark, [r for r in rows if r[0] == "f1"])
    for stopped in ("similar", "latest"):
        with monkeypatch.context() as m, pytest.raises(InterruptedError):
            m.setattr(getattr(table, stopped), "merge", lambda df: (_ for _ in ()).throw(InterruptedError()))
            table.add_lines(batch)
    again = _table(spark, scratch)
    again.add_lines(batch)
    _same(_got(again), _expected(rows))


def test_other_word_vectors_change_products_without_new_lines(spark, scratch):
    rows = _random_rows(7, 1)
    first = _table(spark, scratch)
    first.use_current_model()
    first.add_lines(_lines(spark, rows))
    words = WORDS | {"cup": [0.5, 0.5, 0.0, 0.0]}
    second = _table(spark, scratch, words=words, version=2)
    second.use_current_model()
    _same(_got(second), _expected(rows, words))
    assert {r["model_version"] for r in second.similar.read().collect()} == {2}
