"""An append-only product vector index on shared storage with a fixed metric and dimension.

Layout::

    <root>/_meta/          metric and dimension, fixed at creation
    <root>/seg=<n>/        appended batches (complete once _SUCCESS exists)
    <root>/_cleared/       number of the last segment dropped by ``clear``

Cosine indexes store unit vectors (zero stays zero), so search is an inner product;
Euclidean indexes store raw vectors.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecmatch.functions.vectors import unit
from vecmatch.sources import storage

INDEX_METRICS = ("cosine", "l2")


class VectorIndex:
    """The index at ``root``; ``extra`` names text columns that are stored beside each vector."""

    def __init__(self, spark: SparkSession, root: str, extra: tuple[str, ...] = ()):
        self.spark = spark
        self.extra = extra
        self.root = root.rstrip("/")

    def meta(self) -> dict | None:
        text = storage.read_small_text(self.spark, f"{self.root}/_meta")
        return json.loads(text) if text else None

    def create(self, metric: str, dim: int) -> "VectorIndex":
        if metric not in INDEX_METRICS:
            raise ValueError(f"metric must be one of {INDEX_METRICS}")
        meta = self.meta()
        if meta is not None:
            if meta != {"metric": metric, "dim": dim}:
                raise ValueError(f"index exists with {meta}")
            return self
        storage.write_small_text(self.spark, f"{self.root}/_meta", json.dumps({"metric": metric, "dim": dim}))
        return self

    def _segments(self) -> list[int]:
        segs = [
            int(n[4:]) for n in storage.list_dirs(self.spark, self.root)
            if n.startswith("seg=") and storage.exists(self.spark, f"{self.root}/{n}/_SUCCESS")
        ]
        cleared = storage.read_small_text(self.spark, f"{self.root}/_cleared")
        floor = int(cleared) if cleared else 0
        return sorted(s for s in segs if s > floor)

    def _all_segments(self) -> list[int]:
        return sorted(int(n[4:]) for n in storage.list_dirs(self.spark, self.root) if n.startswith("seg="))

    def read(self) -> DataFrame:
        meta = self.meta()
        if meta is None:
            raise FileNotFoundError(f"no index at {self.root}")
        segs = self._segments()
        if not segs:
            return self.spark.createDataFrame([], ", ".join(["StockCode string, vector array<double>, metric string", *(f"{c} string" for c in self.extra)]))
        paths = [f"{self.root}/seg={s}" for s in segs]
        return self.spark.read.parquet(*paths).select("StockCode", "vector", F.lit(meta["metric"]).alias("metric"), *self.extra)

    def append(self, batch: DataFrame, metric: str | None = None, id_col: str = "StockCode", vector_col: str = "vector") -> DataFrame:
        """Add a batch of ``(id, vector)`` rows; rejects another metric, dimension or a present id."""
        meta = self.meta()
        if meta is None:
            raise FileNotFoundError(f"no index at {self.root}; create it first")
        if metric is not None and metric != meta["metric"]:
            raise ValueError(f"index metric is {meta['metric']}, batch declares {metric}")
        rows = batch.select(F.col(id_col).alias("StockCode"), F.col(vector_col).cast("array<double>").alias("vector"), *self.extra)
        bad_dim = rows.where(F.col("vector").isNull() | (F.size("vector") != meta["dim"])).limit(1).collect()
        if bad_dim:
            raise ValueError(f"vector of another dimension than {meta['dim']} for {bad_dim[0][0]!r}")
        repeated = rows.groupBy("StockCode").count().where(F.col("count") > 1).limit(1).collect()
        present = self.read().select("StockCode")
        clash = rows.join(present, "StockCode", "left_semi").limit(1).collect()
        if repeated or clash:
            code = (repeated or clash)[0][0]
            raise ValueError(f"code {code!r} is already in the index")
        if meta["metric"] == "cosine":
            rows = rows.withColumn("vector", unit(F.col("vector")))
        nxt = (self._all_segments() or [0])[-1] + 1
        rows.write.mode("overwrite").parquet(f"{self.root}/seg={nxt}")
        return self.read()

    def clear(self) -> DataFrame:
        """Drop every row; the metric and dimension stay."""
        last = (self._all_segments() or [0])[-1]
        storage.write_small_text(self.spark, f"{self.root}/_cleared", str(last))
        return self.read()
