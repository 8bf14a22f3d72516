"""Binding of the named jobs to a folder of input tables (``<folder>/<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecmatch.operators import text as text_ops
from vecmatch.sources.tables import read_table


class Inputs:
    """Lazy accessors for the input tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def invoice_lines(self) -> DataFrame:
        return self.table("invoice_lines")

    def stopwords(self) -> DataFrame:
        return text_ops.stopword_set(self.table("stopword_lines"))

    def taxi_trips(self) -> DataFrame:
        return self.table("taxi_trips")

    def fare_scores(self) -> DataFrame:
        return self.table("fare_scores")

    def search_requests(self) -> DataFrame:
        return self.table("search_requests")

    def match_judgments(self) -> DataFrame:
        return self.table("match_judgments")

    def vector_file_lines(self) -> DataFrame:
        return self.table("vector_file_lines")

    def product_vectors(self) -> DataFrame:
        return self.table("product_vectors")

    def product_features(self) -> DataFrame:
        return text_ops.product_description_features(self.invoice_lines(), self.stopwords())


def current_vectors(product_vectors: DataFrame, model_version: int = 4, dim: int = 32) -> DataFrame:
    """Product vectors of one model version that are present and of the model's dimension."""
    return product_vectors.where(
        (F.col("model_version") == model_version) & F.col("vector").isNotNull() & (F.size("vector") == dim)
    ).select("StockCode", F.col("vector").cast("array<double>").alias("vector"))


def rejected_vectors(product_vectors: DataFrame, model_version: int = 4, dim: int = 32) -> DataFrame:
    """Rows of the model version that :func:`current_vectors` leaves out, with the reason."""
    reason = (
        F.when(F.col("vector").isNull(), F.lit("null_vector"))
        .when(F.size("vector") != dim, F.lit("wrong_dimension"))
    )
    return (
        product_vectors.where(F.col("model_version") == model_version)
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
    )
