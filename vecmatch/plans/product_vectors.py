"""Jobs over trained product vectors: normalising, pair scores, index search and recommendations."""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecmatch.functions import vectors as V
from vecmatch.operators import prep
from vecmatch.operators.ann import ivf_cosine_topk
from vecmatch.operators.embed import l2_normalize
from vecmatch.operators.ordering import global_row_number
from vecmatch.operators.similarity import dense_candidates, dense_topk
from vecmatch.plans.catalog import Inputs, current_vectors, rejected_vectors
from vecmatch.sources.storage import new_work_dir
from vecmatch.sources.vector_index import VectorIndex


def normalized_vectors(product_vectors: DataFrame, model_version: int = 4, dim: int = 32) -> tuple[DataFrame, DataFrame]:
    """Unit vectors with their original norm, and the rejected rows with a reason."""
    cur = current_vectors(product_vectors, model_version, dim)
    return l2_normalize(cur).select("StockCode", "unit", "norm"), rejected_vectors(product_vectors, model_version, dim)


def product_vector_normalize(spark: SparkSession, data_dir: str, model_version: int = 4, out: str | None = None) -> DataFrame:
    """Every current product vector scaled to unit length, zero vectors left zero.

    The new folder ``out`` gets ``rejected``: the rows left out, with the reason.
    """
    units, rejected = normalized_vectors(Inputs(spark, data_dir).product_vectors(), model_version)
    rejected.write.parquet(f"{out or new_work_dir(spark, 'unit-vectors')}/rejected")
    return units


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_vectors(Inputs(spark, data_dir).product_vectors())


def product_cosine_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine of every ordered pair of current product vectors, diagonal included."""
    cur = _current(spark, data_dir)
    pairs = dense_candidates(cur, cur, "StockCode", "StockCode", metric="cosine")
    return pairs.select(F.col("q0").alias("left_code"), F.col("c0").alias("right_code"), "score")


def product_euclidean_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean distance of every ordered pair of current product vectors, diagonal included."""
    cur = _current(spark, data_dir)
    pairs = dense_candidates(cur, cur, "StockCode", "StockCode", metric="l2", descending=False)
    return pairs.select(F.col("q0").alias("left_code"), F.col("c0").alias("right_code"), F.col("score").alias("distance"))


def _judged_with_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    cur = current_vectors(inp.product_vectors())
    j = inp.match_judgments().select("judgment_id", "StockCode", "other_code")
    a = cur.select(F.col("StockCode"), F.col("vector").alias("va"))
    b = cur.select(F.col("StockCode").alias("other_code"), F.col("vector").alias("vb"))
    return j.join(a, "StockCode", "left").join(b, "other_code", "left")


def judged_pair_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine of the current vectors of the two products in each judged pair (null if one lacks a vector)."""
    j = _judged_with_vectors(spark, data_dir)
    score = F.when(F.col("va").isNotNull() & F.col("vb").isNotNull(), V.round_score(V.cosine(F.col("va"), F.col("vb"))))
    return j.select("judgment_id", "StockCode", "other_code", score.alias("score"))


def judged_pair_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean distance of the raw current vectors of each judged pair (0 for the same code)."""
    j = _judged_with_vectors(spark, data_dir)
    dist = (
        F.when(F.col("va").isNull() | F.col("vb").isNull(), F.lit(None).cast("double"))
        .when(F.col("StockCode") == F.col("other_code"), F.lit(0.0))
        .otherwise(V.round_score(V.euclidean(F.col("va"), F.col("vb"))))
    )
    return j.select("judgment_id", "StockCode", "other_code", dist.alias("distance"))


def item_recommend_all(spark: SparkSession, data_dir: str, stock_code: str | None = None, limit: int | None = None) -> DataFrame:
    """Every product ranked by cosine with one product's vector (the product itself included).

    Without ``stock_code`` the first code (in code order) that has a current vector is used.
    """
    cur = _current(spark, data_dir)
    if stock_code is None:
        first = cur.agg(F.min("StockCode")).first()[0]
        stock_code = first
    query = cur.where(F.col("StockCode") == F.lit(stock_code))
    cand = dense_candidates(query, cur, "StockCode", "StockCode", metric="cosine")
    ranked = global_row_number(cand, [F.col("score").desc(), F.col("c0")], "rank")
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= limit)
    return ranked.select(F.col("rank").cast("int").alias("rank"), F.col("c0").alias("StockCode"), "score")


def _descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = Inputs(spark, data_dir).product_features()
    return feats.select(F.col("StockCode").alias("match_code"), F.col("Description").alias("description"))


def product_vector_recommend(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For every product, the ``n`` most similar products after its first hit, with descriptions."""
    cur = _current(spark, data_dir)
    top = dense_topk(cur, cur, "StockCode", "StockCode", metric="cosine", k=n, skip_first=True)
    return top.select(F.col("q0").alias("StockCode"), "rank", F.col("c0").alias("match_code"), "score").join(
        _descriptions(spark, data_dir), "match_code", "left"
    ).select("StockCode", "rank", "match_code", "description", "score")


def customer_vectors(purchases: DataFrame, vectors: DataFrame, dim: int = 32) -> DataFrame:
    """Mean vector of each customer's purchases (repeats counted) over products with a vector.

    Purchases are first counted per (customer, product), so a heavy buyer contributes one row
    per distinct product; the per-customer sum runs in product order inside one expression.
    """
    return mean_vectors(purchases.groupBy("CustomerID", "StockCode").agg(F.count(F.lit(1)).alias("n")), vectors, dim)


def mean_vectors(counts: DataFrame, vectors: DataFrame, dim: int = 32) -> DataFrame:
    """:func:`customer_vectors` of purchases already counted as ``CustomerID, StockCode, n``."""
    known = counts.join(vectors, "StockCode")
    grouped = known.groupBy("CustomerID").agg(
        F.array_sort(F.collect_list(F.struct("StockCode", "n", "vector"))).alias("hits"),
        F.sum("n").alias("n_known"),
    )
    total = F.aggregate("hits", V.zeros(dim), lambda acc, h: F.zip_with(acc, h["vector"], lambda a, x: a + x * h["n"]))
    return grouped.select(
        "CustomerID",
        F.transform(total, lambda x: x / F.col("n_known")).alias("vector"),
        F.col("n_known").cast("bigint").alias("n_known"),
    )


def _distinct_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.distinct_purchases(Inputs(spark, data_dir).invoice_lines()).select("CustomerID", "StockCode")


def customer_history_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One taste vector per customer: the mean of the vectors of all products they bought."""
    return customer_vectors(_distinct_purchases(spark, data_dir), _current(spark, data_dir))


def _recent_purchases(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return prep.latest_purchases(Inputs(spark, data_dir).invoice_lines(), n).select("CustomerID", "StockCode")


def nearest_products(customers: DataFrame, vectors: DataFrame, n: int = 5) -> DataFrame:
    """``CustomerID, rank, StockCode, score``: the ``n`` nearest products after each customer's first hit."""
    top = dense_topk(customers, vectors, "CustomerID", "StockCode", metric="cosine", k=n, skip_first=True)
    return top.select(F.col("q0").alias("CustomerID"), "rank", F.col("c0").alias("StockCode"), "score")


def _recommend_for(customers: DataFrame, spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    descriptions = _descriptions(spark, data_dir).withColumnRenamed("match_code", "StockCode")
    return nearest_products(customers, _current(spark, data_dir), n).join(descriptions, "StockCode", "left").select(
        "CustomerID", "rank", "StockCode", "description", "score"
    )


def customer_history_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products recommended from the mean vector of each customer's whole purchase history."""
    return _recommend_for(customer_history_vectors(spark, data_dir), spark, data_dir)


def customer_recent_history_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products recommended from the mean vector of each customer's latest ten purchases."""
    vecs = customer_vectors(_recent_purchases(spark, data_dir), _current(spark, data_dir))
    return _recommend_for(vecs, spark, data_dir)


def build_product_index(spark: SparkSession, data_dir: str, metric: str = "cosine", root: str | None = None) -> VectorIndex:
    cur = _current(spark, data_dir)
    index = VectorIndex(spark, root or new_work_dir(spark, f"product-index-{metric}")).create(metric, 32)
    index.append(cur, metric)
    return index


def product_index_build(spark: SparkSession, data_dir: str, metric: str = "cosine") -> DataFrame:
    """Index content after building a product index from every current vector."""
    return build_product_index(spark, data_dir, metric).read()


def _index_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    codes = inp.match_judgments().select("StockCode").distinct()
    return current_vectors(inp.product_vectors()).join(codes, "StockCode", "left_semi")


def product_index_search(spark: SparkSession, data_dir: str, threshold: float = 0.8, topn: int | None = 3) -> DataFrame:
    """Best matches in a cosine index for each judged product, own code included."""
    index = build_product_index(spark, data_dir, "cosine").read()
    top = dense_topk(_index_queries(spark, data_dir), index, "StockCode", "StockCode", metric="cosine",
                     k=topn, threshold=threshold, inclusive=True)
    return top.select(F.col("q0").alias("query_code"), "rank", F.col("c0").alias("match_code"), "score")


def product_index_search_l2(spark: SparkSession, data_dir: str, threshold: float = 0.8, topn: int | None = 3) -> DataFrame:
    """Nearest products by squared distance in a Euclidean index, own code included."""
    index = build_product_index(spark, data_dir, "l2").read()
    top = dense_topk(_index_queries(spark, data_dir), index, "StockCode", "StockCode", metric="l2sq",
                     k=topn, threshold=threshold, inclusive=True)
    return top.select(F.col("q0").alias("query_code"), "rank", F.col("c0").alias("match_code"), "score")


def product_vector_projection_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-dimensional map of the current product vectors (principal components)."""
    cur = _current(spark, data_dir).withColumn("features", array_to_vector("vector"))
    model = PCA(k=2, inputCol="features", outputCol="xy").fit(cur)
    projected = model.transform(cur).withColumn("xy", vector_to_array("xy"))
    return projected.select("StockCode", F.col("xy")[0].alias("x"), F.col("xy")[1].alias("y"))


def approx_similar_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Approximate five nearest products by cosine for every product with a non-zero vector.

    An inverted-file index (k-means lists, nearest lists probed) narrows the candidates; the
    returned scores are exact.
    """
    cur = _current(spark, data_dir)
    queries = cur.where(V.norm(F.col("vector")) > 0)
    top = ivf_cosine_topk(queries, cur, "StockCode", k=k, exclude_self=True)
    return top.select(F.col("q0").alias("StockCode"), "rank", F.col("c0").alias("match_code"), "score")
