"""Cleaning, tokenising and stop-word rules, against a plain-Python statement of the rules."""

import pytest
from pyspark.sql import functions as F

from vecmatch.functions import text as T
from vecmatch.operators import text as text_ops

from reference_rules import py_clean


# Hand-made descriptions, including odd ones: tags, URLs, CJK, tabs, accents, symbols only.
CASES = [
    ("\tGreen <i>tea</i>pot&nbsp;set = 6杯; 新品?\n", ["green", "teapot", "set", "6杯", "新品?"]),
    ("red\nmug", ["redmug"]),
    ("blue mug.\nLarge plate", ["blue", "plate"]),
    ("mug (2.5) c++", ["mug", "(2.5)", "c++"]),
    ("red\tmug", ["red\tmug"]),
    ("café", ["caf"]),
    ("!!!", [""]),
    ("the a", []),
    ("see https://shop.example.com/item?id=3 now", ["see", "now"]),
    ("WHITE HANGING HEART T-LIGHT HOLDER ", ["white", "hanging", "heart", "light", "holder"]),
]


@pytest.fixture(scope="module")
def stop(spark):
    # a small list in the shape of the real one: common words, single letters and a space
    words = ["the", "of", "and", " "] + [chr(c) for c in range(ord("a"), ord("z") + 1)]
    return spark.createDataFrame([(w,) for w in words], "stopword string")


def test_clean_matches_python_reference(spark):
    texts = [c[0] for c in CASES] + ["x  y", "a\x0bb", "٣ apples", "<p>tag</p>  &nbsp;x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", T.clean_text(F.col("t")).alias("c"), T.clean_text_nospace(F.col("t")).alias("n")).collect()
    for row in got:
        assert row["c"] == py_clean(row["t"]), row["t"]
        assert row["n"] == py_clean(row["t"], nospace=True), row["t"]


def test_tokens_of_hand_cases(spark, stop):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "Description string")
    out = {r["Description"]: r["tokens"] for r in text_ops.description_tokens(df, stop).collect()}
    for text, expected in CASES:
        assert out[text] == expected, text


def test_stopword_set_keeps_values_exactly(spark):
    lines = spark.createDataFrame([("The",), ("the",), (" of",), (None,), ("",), ("the",)], "stopword string")
    got = sorted(r[0] for r in text_ops.stopword_set(lines).collect())
    assert got == sorted(["The", "the", " of", "", " "])


def test_stopword_join_path_equals_inline(spark, stop, monkeypatch):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "Description string")
    inline = {r["Description"]: r["tokens"] for r in text_ops.description_tokens(df, stop).collect()}
    monkeypatch.setattr(text_ops, "INLINE_STOPWORDS_LIMIT", 1)
    joined = {r["Description"]: r["tokens"] for r in text_ops.description_tokens(df, stop).collect()}
    assert inline == joined


def test_product_features_last_complete_line(spark, stop):
    cols = text_ops.INVOICE_CSV_COLUMNS + ["source_file", "line_no"]
    rows = [
        ("1", "A", "RED MUG", "1", "1/2/23 9:00", "1.0", "7", "UK", "f1", 2),
        ("2", "A", "BLUE MUG", "1", "1/3/23 9:00", "1.0", "7", "UK", "f1", 3),
        ("3", "A", "GREEN MUG", "1", "1/4/23 9:00", "1.0", None, "UK", "f2", 2),  # incomplete: ignored
        ("4", "B", "THE PLATE", "1", "bad date", "1.0", "8", "UK", "f1", 4),
        ("4", "B", "THE PLATE", "1", "bad date", "1.0", "8", "UK", "f1", 4),  # repeated delivery
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols[:-1]) + ", line_no bigint")
    out = {r["StockCode"]: (r["Description"], r["description_preprocessed"])
           for r in text_ops.product_description_features(df, stop).collect()}
    assert out == {"A": ("BLUE MUG", ["blue", "mug"]), "B": ("THE PLATE", ["plate"])}
    bounded = text_ops.product_description_features(df, stop, "2023-01-01", "2023-01-03").collect()
    assert [r["StockCode"] for r in bounded] == ["A"] and bounded[0]["Description"] == "RED MUG"


def test_regex_tokens_default_stopwords(spark):
    df = spark.createDataFrame([("A", "SET OF 3 Café MUGS")], "StockCode string, Description string")
    r = text_ops.description_regex_tokens(df).first()
    assert r["text_token"] == ["set", "of", "3", "caf", "mugs"]
    assert r["text_sw_removed"] == ["set", "3", "caf", "mugs"]
