"""One entry for every embedding method."""

import math

import pytest

from vecmatch.plans.word_vectors import embed_texts


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([("A", ["red", "mug"]), ("B", ["red", "mug", "mug"]), ("C", ["lamp"]), ("D", [])], "id string, tokens array<string>")


def test_counts_of_frequent_word_runs(docs):
    got = {tuple(r) for r in embed_texts(docs, "id", "tokens", "bow", ngram_range=(1, 2), min_df=2).collect()}
    assert got == {("A", "red", 1), ("A", "mug", 1), ("A", "red mug", 1), ("B", "red", 1), ("B", "mug", 2), ("B", "red mug", 1)}


def test_tfidf_weights(docs):
    got = {(r[0], r[1]): r[2] for r in embed_texts(docs, "id", "tokens", "tfidf").collect()}
    assert got.keys() == {("A", "red"), ("A", "mug"), ("B", "red"), ("B", "mug"), ("C", "lamp")}
    assert math.isclose(got["A", "red"], math.sqrt(0.5)) and math.isclose(got["B", "mug"], 2 / math.sqrt(5))


def test_word_vectors_fall_back_to_unk(spark, docs):
    words = spark.createDataFrame([("red", [1.0, 0.0]), ("mug", [0.0, 3.0]), ("unk", [9.0, 9.0])], "word string, vector array<double>")
    got = {r["id"]: r["vector"] for r in embed_texts(docs, "id", "tokens", "word_vectors", words).collect()}
    assert got == {"A": [0.5, 1.5], "B": [1 / 3, 2.0], "C": [9.0, 9.0], "D": [9.0, 9.0]}


def test_unknown_method(docs):
    with pytest.raises(ValueError, match="unknown"):
        embed_texts(docs, "id", "tokens", "guess")
