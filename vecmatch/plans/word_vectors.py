"""Jobs over pretrained word vectors and search texts: loading, pooling, inference, search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecmatch.functions import text as T
from vecmatch.functions import vectors as V
from vecmatch.operators import embed
from vecmatch.operators.encoder import encoder_embed
from vecmatch.operators import text as text_ops
from vecmatch.operators.prep import stamp_predictions
from vecmatch.operators.similarity import dense_topk
from vecmatch.operators.textsim import text_pair_scores, text_topk
from vecmatch.plans.catalog import Inputs
from vecmatch.sources import model_store
from vecmatch.sources.feature_lookup import FeatureLookup, create_training_set
from vecmatch.sources.storage import new_work_dir
from vecmatch.sources.tables import save_table
from vecmatch.sources.word_vectors import parse_word_vectors, word_vector_lines, write_word_vector_file

DEFAULT_INFERENCE_TIME = "2024-01-01 00:00:00"


def load_word_vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, int]:
    return parse_word_vectors(Inputs(spark, data_dir).vector_file_lines())


def word_vectors_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The word-to-vector table of the pretrained vector file.

    The new folder ``out`` gets ``vectors`` and ``rejected``: malformed lines with number and reason.
    """
    vectors, rejected, _ = load_word_vectors(spark, data_dir)
    out = out or new_work_dir(spark, "word-vectors")
    rejected.write.parquet(f"{out}/rejected")
    vectors.write.parquet(f"{out}/vectors")
    return spark.read.parquet(f"{out}/vectors")


def word_vectors_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-vector table written back as one word2vec text file, as ``(line_no, line)``."""
    vectors, _, _ = load_word_vectors(spark, data_dir)
    out = new_work_dir(spark, "word-vector-file")
    write_word_vector_file(vectors, out)
    return word_vector_lines(vectors)


def description_vectors_unk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean word vector of each product's tokens, or the ``unk`` vector when no token is known."""
    vectors, _, dim = load_word_vectors(spark, data_dir)
    unk = vectors.where(F.col("word") == "unk").select("vector").first()
    if unk is None:
        raise ValueError("the word-vector table has no 'unk' vector")
    feats = Inputs(spark, data_dir).product_features()
    pooled = embed.pooled_word_vectors(feats, ["StockCode"], "description_preprocessed", vectors, dim, "known")
    unk_lit = F.array(*[F.lit(float(x)) for x in unk[0]])
    return pooled.select("StockCode", F.coalesce("vector", unk_lit).alias("vector"))


def description_vectors_length_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of known word vectors divided by the number of all tokens, per (StockCode, Description)."""
    vectors, _, dim = load_word_vectors(spark, data_dir)
    docs = text_ops.description_regex_tokens(Inputs(spark, data_dir).invoice_lines())
    pooled = embed.pooled_word_vectors(docs, ["StockCode", "Description"], "text_sw_removed", vectors, dim, "all")
    return pooled.select("StockCode", "Description", "vector")


def inference_rows(spark: SparkSession, data_dir: str, vectors: DataFrame, dim: int, model_version: int,
                   inference_time: str) -> DataFrame:
    """Keys of complete lines, their features by key, and the mean known-word vector."""
    inp = Inputs(spark, data_dir)
    keys = text_ops.complete_lines(inp.invoice_lines()).select("StockCode").distinct()
    feats = inp.product_features().select("StockCode", "description_preprocessed")
    rows = create_training_set(keys, [FeatureLookup(feats, ["description_preprocessed"], "StockCode")]).withColumn(
        "description_preprocessed", F.coalesce("description_preprocessed", F.array().cast("array<string>"))
    )
    pooled = embed.pooled_word_vectors(rows, ["StockCode"], "description_preprocessed", vectors, dim, "known")
    scored = rows.join(pooled.select("StockCode", "vector"), "StockCode", "left").select(
        "StockCode", "description_preprocessed", F.coalesce("vector", V.zeros(dim)).alias("prediction")
    )
    return stamp_predictions(scored, model_version, inference_time)


def product_embedding_inference(spark: SparkSession, data_dir: str, model_version: int = 1,
                                inference_time: str = DEFAULT_INFERENCE_TIME) -> DataFrame:
    """Each sold product's mean word vector, stamped with model version and inference time."""
    vectors, _, dim = load_word_vectors(spark, data_dir)
    rows = inference_rows(spark, data_dir, vectors, dim, model_version, inference_time)
    out = new_work_dir(spark, "product-embeddings")
    return save_table(rows, "retail", "product_embeddings", f"{out}/product_embeddings", database_location=f"{out}/db")


def similar_products_batch(spark: SparkSession, data_dir: str, k: int = 5, model_version: int = 1,
                           inference_time: str = DEFAULT_INFERENCE_TIME) -> DataFrame:
    """Daily output: the five most similar other products by embedding cosine, as a nested list."""
    emb = product_embedding_inference(spark, data_dir, model_version, inference_time)
    top = dense_topk(emb, emb, "StockCode", "StockCode", q_vec="prediction", c_vec="prediction", metric="cosine",
                     k=k, threshold=0.0, inclusive=False, exclude_self=True)
    nested = top.groupBy(F.col("q0").alias("StockCode")).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "score", F.col("c0").alias("doc")))),
            lambda s: F.struct(s["score"].alias("score"), s["doc"].alias("doc")),
        ).alias("similar_products")
    )
    empty = F.array().cast("array<struct<score:double,doc:string>>")
    out = emb.join(nested, "StockCode", "left").withColumn(
        "similar_products", F.coalesce("similar_products", empty)
    ).select("StockCode", "description_preprocessed", "prediction", "model_version", "inference_timestamp",
             "similar_products")
    where = new_work_dir(spark, "similar-products")
    return save_table(out, "retail", "similar_products", f"{where}/similar_products", database_location=f"{where}/db")


LOOKUP_SPEC = {"feature_table": "product_features", "features": ["description_preprocessed"], "lookup_key": "StockCode"}


def model_roundtrip(spark: SparkSession, data_dir: str, model_version: int = 1) -> DataFrame:
    """Save the word-vector model with its lookup spec, reload it in a new session, and score the products there."""
    vectors, _, dim = load_word_vectors(spark, data_dir)
    root = new_work_dir(spark, "embedding-model")
    model_store.save_vector_model(spark, root, model_version, vectors, LOOKUP_SPEC)
    fresh = spark.newSession()
    loaded, spec = model_store.load_vector_model(fresh, root, model_version)
    if spec["lookup_key"] != "StockCode" or spec["features"] != ["description_preprocessed"]:
        raise ValueError(f"unexpected lookup spec {spec}")
    rows = inference_rows(fresh, data_dir, loaded, dim, model_version, DEFAULT_INFERENCE_TIME)
    return rows.select("StockCode", "prediction")


def length_mean_vectors(docs: DataFrame, id_cols: list[str], text_col: str, vectors: DataFrame, dim: int) -> DataFrame:
    """Sum of the word vectors of a text, without stop words, divided by the number of its words."""
    tokens = T.drop_listed(T.ascii_word_tokens(F.col(text_col)), text_ops.english_stopwords(), case_sensitive=False)
    with_tokens = docs.withColumn("_tokens", tokens)
    return embed.pooled_word_vectors(with_tokens, id_cols, "_tokens", vectors, dim, "all")


def keyword_vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    vectors, _, dim = load_word_vectors(spark, data_dir)
    inp = Inputs(spark, data_dir)
    queries = inp.search_requests().select("query_text").where(F.col("query_text").isNotNull()).distinct()
    q = length_mean_vectors(queries, ["query_text"], "query_text", vectors, dim)
    products = text_ops.description_regex_tokens(inp.invoice_lines()).select("StockCode", "Description")
    p = length_mean_vectors(products, ["StockCode", "Description"], "Description", vectors, dim)
    return q, p


def keyword_recommend(spark: SparkSession, data_dir: str, topn: int | None = None) -> DataFrame:
    """Every product ranked for each distinct search text by word-vector cosine."""
    q, p = keyword_vectors(spark, data_dir)
    top = dense_topk(q, p, "query_text", ["StockCode", "Description"], metric="cosine", k=topn)
    return top.select(F.col("q0").alias("query_text"), "rank", F.col("c0").alias("StockCode"),
                      F.col("c1").alias("Description"), "score")


def word_synonyms(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest other words by cosine for every known word of the search texts."""
    vectors, _, _ = load_word_vectors(spark, data_dir)
    inp = Inputs(spark, data_dir)
    texts = inp.search_requests().select(F.col("query_text").alias("Description")).where(F.col("Description").isNotNull())
    toks = text_ops.description_tokens(texts, inp.stopwords())
    words = toks.select(F.explode("tokens").alias("word")).distinct()
    queries = vectors.join(words, "word", "left_semi")
    top = dense_topk(queries, vectors, "word", "word", metric="cosine", k=k, exclude_self=True)
    return top.select(F.col("q0").alias("query_word"), "rank", F.col("c0").alias("word"), F.col("score").alias("similarity"))


def _search_corpora(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Distinct search texts and product descriptions as ``(id, tokens)`` corpora, same rules."""
    inp = Inputs(spark, data_dir)
    texts = inp.search_requests().select(F.col("query_text").alias("Description")).where(F.col("Description").isNotNull())
    queries = text_ops.description_tokens(texts, inp.stopwords()).select(F.col("Description").alias("id"), "tokens")
    feats = inp.product_features().persist()  # read for the weights, the scores and the descriptions
    products = feats.select(F.col("StockCode").alias("id"), F.col("description_preprocessed").alias("tokens"))
    return queries, products, feats


def search_text_similarity(spark: SparkSession, data_dir: str, metric: str = "cosine") -> DataFrame:
    """TF-IDF cosine of every distinct search text with every product description (zeros included)."""
    if metric != "cosine":
        raise ValueError(f"only the cosine metric is supported here, not {metric!r}")
    queries, products, _ = _search_corpora(spark, data_dir)
    scores = text_pair_scores(queries, products, "cosine", True)
    return scores.select(F.col("left_id").alias("query_text"), F.col("right_id").alias("StockCode"), "score")


def search_text_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean distance of the TF-IDF vectors of every search text and product description."""
    queries, products, _ = _search_corpora(spark, data_dir)
    scores = text_pair_scores(queries, products, "euclidean", True)
    return scores.select(F.col("left_id").alias("query_text"), F.col("right_id").alias("StockCode"),
                         F.col("score").alias("distance"))


def search_topk_products(spark: SparkSession, data_dir: str, threshold: float | None = 0.8, topn: int | None = 3) -> DataFrame:
    """Best products by TF-IDF cosine for each search text, above a threshold."""
    queries, products, feats = _search_corpora(spark, data_dir)
    top = text_topk(queries, products, threshold, topn)
    return top.join(feats.select(F.col("StockCode").alias("right_id"), F.col("Description").alias("match_text")),
                    "right_id", "left").select(
        F.col("left_id").alias("query_text"), "rank", F.col("right_id").alias("StockCode"), "match_text", "score")


def embed_texts(docs: DataFrame, id_col: str, tokens_col: str, method: str, word_vectors: DataFrame | None = None,
                unk_word: str = "unk", text_col: str | None = None, encoder_factory=None,
                encoder_mode: str = "cls", ngram_range: tuple[int, int] = (1, 1), min_df: int = 1) -> DataFrame:
    """Embed a corpus by ``method``.

    ``bow`` and ``tfidf`` return the long table ``(id, term, weight)``, whose terms are runs of
    ``ngram_range`` words that at least ``min_df`` documents hold; ``word_vectors``
    returns ``(id, vector)``, the mean of known word vectors with the ``unk`` fallback;
    ``encoder`` returns ``(id, vector)`` from a caller-supplied transformer encoder applied to
    the cleaned ``text_col`` (see :mod:`vecmatch.operators.encoder`).
    """
    if method == "encoder":
        if encoder_factory is None or text_col is None:
            raise ValueError("the encoder method needs text_col and encoder_factory")
        cleaned = docs.select(id_col, T.clean_text(F.col(text_col)).alias("_text"))
        return encoder_embed(cleaned, id_col, "_text", encoder_factory, encoder_mode)
    if method in ("bow", "tfidf"):
        counts = embed.ngram_counts(docs, id_col, tokens_col, *ngram_range, min_df).withColumnRenamed("ngram", "term")
        if method == "tfidf":
            return embed.tfidf(counts, id_col, docs.count())
        return counts.select(id_col, "term", F.col("count").cast("double").alias("weight"))
    if method == "word_vectors":
        if word_vectors is None:
            raise ValueError("word_vectors is required for this method")
        dim = embed.vector_dimension(word_vectors)
        unk = word_vectors.where(F.col("word") == unk_word).select("vector").first()
        pooled = embed.pooled_word_vectors(docs, [id_col], tokens_col, word_vectors, dim, "known")
        fallback = F.array(*[F.lit(float(x)) for x in unk[0]]) if unk else V.zeros(dim)
        return pooled.select(id_col, F.coalesce("vector", fallback).alias("vector"))
    raise ValueError(f"unknown embedding method {method!r}; expected bow, tfidf, word_vectors or encoder")


def text_embedding_dispatch(spark: SparkSession, data_dir: str, method: str = "word_vectors",
                            ngram_range: tuple[int, int] = (1, 1), min_df: int = 1) -> DataFrame:
    """Product descriptions embedded by the chosen method (pretrained word vectors by default)."""
    vectors, _, _ = load_word_vectors(spark, data_dir)
    feats = Inputs(spark, data_dir).product_features()
    return embed_texts(feats, "StockCode", "description_preprocessed", method, vectors, ngram_range=ngram_range, min_df=min_df)


def keyword_answerer(spark: SparkSession, data_dir: str, k: int = 5):
    """A function from a batch of ``(request_id, query_text)`` rows to their top-``k`` products.

    The product side (descriptions and word vectors) is computed once and persisted, as it is
    fixed for the lifetime of a stream.
    """
    vectors, _, dim = load_word_vectors(spark, data_dir)
    vectors = vectors.persist()
    products = text_ops.description_regex_tokens(Inputs(spark, data_dir).invoice_lines()).select("StockCode", "Description")
    p = length_mean_vectors(products, ["StockCode", "Description"], "Description", vectors, dim).persist()

    def answer(requests: DataFrame) -> DataFrame:
        live = requests.where(F.col("query_text").isNotNull())
        texts = live.select("query_text").distinct()
        q = length_mean_vectors(texts, ["query_text"], "query_text", vectors, dim)
        top = dense_topk(q, p, "query_text", ["StockCode", "Description"], metric="cosine", k=k)
        ranked = top.select(F.col("q0").alias("query_text"), "rank", F.col("c0").alias("StockCode"),
                            F.col("c1").alias("Description"), "score")
        return live.select("request_id", "query_text").join(ranked, "query_text").select(
            "request_id", "rank", "StockCode", "Description", "score"
        )

    return answer
