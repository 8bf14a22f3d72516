"""Keyed feature tables, the vector index, the model store and word-vector files."""

import pytest
from pyspark.sql import functions as F
from vecmatch.sources.vector_index import VectorIndex

SCHEMA = "StockCode string, Description string, n int"


def _rows(t):
    return sorted(tuple(r) for r in t.collect())


def test_vector_index_rules(spark, scratch):
    idx = VectorIndex(spark, scratch).create("cosine", 2)
    batch = spark.createDataFrame([("A", [3.0, 4.0]), ("Z", [0.0, 0.0])], "StockCode string, vector array<double>")
    rows = {r["StockCode"]: r["vector"] for r in idx.append(batch).collect()}
    assert rows == {"A": [0.6, 0.8], "Z": [0.0, 0.0]}
    with pytest.raises(ValueError, match="already"):
        idx.append(batch.where(F.col("StockCode") == "A"))
    with pytest.raises(ValueError, match="dimension"):
        idx.append(spark.createDataFrame([("B", [1.0])], "StockCode string, vector array<double>"))
    with pytest.raises(ValueError, match="metric"):
        idx.append(spark.createDataFrame([("C", [1.0, 1.0])], "StockCode string, vector array<double>"), metric="l2")
    assert idx.clear().count() == 0 and idx.meta()["metric"] == "cosine"
