"""Jobs that measure similarity and recommendations against what people judged or bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecmatch.functions import vectors as V
from vecmatch.operators import fare_sums, prep
from vecmatch.operators.models import classifier_metrics
from vecmatch.plans.catalog import Inputs, current_vectors
from vecmatch.plans.product_text import description_tfidf
from vecmatch.plans.product_vectors import customer_vectors, nearest_products
from vecmatch.plans.trips import trip_valid_range_filter
from vecmatch.plans.word_vectors import DEFAULT_INFERENCE_TIME, inference_rows, load_word_vectors
from vecmatch.sources.keyed_table import KeyedTable
from vecmatch.sources.storage import new_work_dir

SIMILARITY_METHODS = ("product_vector", "tfidf", "word_vector")


def _vector_scores(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``a, b, score``: cosine of the two products' vectors (``StockCode, vector``)."""
    left, right = vectors.toDF("a", "va"), vectors.toDF("b", "vb")
    return pairs.join(left, "a").join(right, "b").select("a", "b", V.cosine(F.col("va"), F.col("vb")).alias("score"))


def _term_scores(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """``a, b, score`` of pairs that share a term, from unit-length weights (``StockCode, term, weight``)."""
    left = pairs.join(weights.select(F.col("StockCode").alias("a"), "term", F.col("weight").alias("wa")), "a")
    right = weights.select(F.col("StockCode").alias("b"), "term", F.col("weight").alias("wb"))
    return left.join(right, ["b", "term"]).groupBy("a", "b").agg(F.sum(F.col("wa") * F.col("wb")).alias("score"))


def similarity_method_comparison(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """How well three ways of scoring product similarity agree with human verdicts.

    All methods score the same pairs: those with a verdict whose products both have a description and a
    current vector. A pair counts as similar from ``threshold`` on. Every method has a row; a measure
    without a denominator is null.
    """
    inputs = Inputs(spark, data_dir)
    current = current_vectors(inputs.product_vectors())
    scorable = inputs.product_features().select("StockCode").join(current, "StockCode", "left_semi").persist()
    judged = inputs.match_judgments().where("label is not null").select(
        F.col("StockCode").alias("a"), F.col("other_code").alias("b"), "label"
    ).join(scorable.toDF("a"), "a", "left_semi").join(scorable.toDF("b"), "b", "left_semi").select("a", "b", "label").persist()
    pairs = judged.select("a", "b").distinct()
    words, _, dim = load_word_vectors(spark, data_dir)
    embedded = inference_rows(spark, data_dir, words, dim, 1, DEFAULT_INFERENCE_TIME).select("StockCode", "prediction")
    scores = [_vector_scores(pairs, current), _term_scores(pairs, description_tfidf(spark, data_dir)), _vector_scores(pairs, embedded)]

    rows = None
    for method, found in zip(SIMILARITY_METHODS, scores, strict=True):
        scored = judged.join(found, ["a", "b"], "left").select(
            F.lit(method).alias("method"), "label", V.round_score(F.coalesce("score", F.lit(0.0))).alias("score")
        )
        rows = scored if rows is None else rows.unionByName(scored)
    measured = classifier_metrics(rows, "method", "label", "score", threshold).groupBy("method").pivot(
        "metric", ["example_count", "roc_auc", "precision", "recall", "f1"]
    ).agg(F.first("value"))
    methods = spark.range(1).select(F.explode(F.array(*map(F.lit, SIMILARITY_METHODS))).alias("method"))
    return methods.join(measured, "method", "left").select(
        "method", F.coalesce("example_count", F.lit(0)).cast("long").alias("n_pairs"), "roc_auc", "precision", "recall", "f1"
    )


def held_out_purchases(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the purchases of customers with two or more invoices into history and last basket.

    The basket is what was bought under the invoice of a customer's last purchase.
    """
    last = purchases.groupBy("CustomerID").agg(
        F.max(F.struct(*prep.PURCHASE_ORDER))["InvoiceNo"].alias("last_invoice"),
        (F.min("InvoiceNo") != F.max("InvoiceNo")).alias("several"),
    ).where("several").drop("several")
    split = purchases.join(last, "CustomerID")
    history = split.where("InvoiceNo <> last_invoice").drop("last_invoice")
    return history, split.where("InvoiceNo = last_invoice").select("CustomerID", "StockCode").distinct()


def backtest_recommendations(purchases: DataFrame, vectors: DataFrame, n: int = 5, dim: int = 32) -> DataFrame:
    """Recommend from each customer's history and count the hits in the last basket, held out.

    One row per customer and method: ``history`` (mean vector of the whole history), ``recent`` (of its
    last ten purchases) and ``popular`` (the products bought most over all histories). Customers whose
    purchases have no vector have no row for the methods that need one.
    """
    history, basket = held_out_purchases(purchases)
    history, basket = history.persist(), basket.persist()
    chosen = None
    for method, used in (("history", history), ("recent", prep.latest_rows(history, 10))):
        top = nearest_products(customer_vectors(used, vectors, dim), vectors, n).withColumn("method", F.lit(method))
        chosen = top if chosen is None else chosen.unionByName(top)
    best = history.groupBy("StockCode").count().orderBy(F.desc("count"), "StockCode").limit(n)
    listed = best.agg(F.array_sort(F.collect_list(F.struct(-F.col("count"), "StockCode")))["StockCode"].alias("codes"))
    customers = basket.groupBy("CustomerID").agg(F.count(F.lit(1)).cast("int").alias("n_held_out"))
    popular = customers.join(F.broadcast(listed)).select(  # one list of n codes for all
        "CustomerID", F.posexplode("codes").alias("rank", "StockCode"), F.lit("popular").alias("method")
    )
    hits = chosen.select("CustomerID", "rank", "StockCode", "method").unionByName(popular).join(
        basket.withColumn("hit", F.lit(1)), ["CustomerID", "StockCode"], "left"
    )
    return hits.groupBy("CustomerID", "method").agg(
        F.array_sort(F.collect_list(F.struct("rank", "StockCode")))["StockCode"].alias("recommended"),
        F.count("hit").cast("int").alias("n_hits"),
    ).join(customers, "CustomerID").select("CustomerID", "method", "recommended", "n_held_out", "n_hits")


def recommendation_backtest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Test the customer recommendations on each customer's last invoice, beside a best-seller list.

    The new folder ``out`` gets ``customers`` (the rows returned) and ``summary``: per method the number
    of customers, the share of them with a hit and the mean number of hits.
    """
    inputs = Inputs(spark, data_dir)
    out = out or new_work_dir(spark, "recommendation-backtest")
    purchases = prep.distinct_purchases(inputs.invoice_lines()).select("CustomerID", *prep.PURCHASE_ORDER)
    backtest_recommendations(purchases, current_vectors(inputs.product_vectors())).write.parquet(f"{out}/customers")
    rows = spark.read.parquet(f"{out}/customers")
    rows.groupBy("method").agg(
        F.count(F.lit(1)).alias("customers"), F.avg((F.col("n_hits") > 0).cast("int")).alias("share_with_hit"), F.avg("n_hits").alias("mean_hits")
    ).write.parquet(f"{out}/summary")
    return rows


def fare_model_walk_forward(spark: SparkSession, data_dir: str, window_days: int = 28, out: str | None = None) -> DataFrame:
    """How a fare model retrained every day would have done on the trips of that day.

    The model of a day is fitted on the trips received in the ``window_days`` days before it. The folder
    ``out`` gets ``sums``, a keyed table that later runs add their days to, and ``models``, one per day.
    """
    out = out or new_work_dir(spark, "fare-walk-forward")
    valid = trip_valid_range_filter(spark, data_dir)
    sums = KeyedTable(spark, f"{out}/sums").create_or_merge(fare_sums.daily_fare_sums(valid), "received")
    fare_sums.daily_models(sums, window_days).write.mode("overwrite").parquet(f"{out}/models")
    return fare_sums.score_by_day(valid, spark.read.parquet(f"{out}/models"))
