"""Product-description jobs: cleaning, tokens, bags of words, TF-IDF and text similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecmatch.functions.vectors import round_score
from vecmatch.operators import embed
from vecmatch.operators import text as text_ops
from vecmatch.operators.components import connected_components
from vecmatch.operators.lsh import near_duplicate_sets
from vecmatch.operators.similarity import rank_within, sparse_dot_above
from vecmatch.operators.textsim import matching_texts
from vecmatch.plans.catalog import Inputs


def stopword_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The working stop-word set: every distinct line of the word file plus a single space."""
    return Inputs(spark, data_dir).stopwords()


def description_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct description with its cleaned text (whitespace squeezed)."""
    return text_ops.description_clean(Inputs(spark, data_dir).invoice_lines())


def description_clean_nospace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct description with its cleaned text, all whitespace removed."""
    return text_ops.description_clean(Inputs(spark, data_dir).invoice_lines(), nospace=True)


def description_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct description with its preprocessed token list and joined text."""
    inp = Inputs(spark, data_dir)
    return text_ops.description_tokens(inp.invoice_lines(), inp.stopwords())


def product_description_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One preprocessed description per product code, from its last complete invoice line."""
    return Inputs(spark, data_dir).product_features()


def description_regex_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case ASCII word tokens per (StockCode, Description), default stop words removed."""
    return text_ops.description_regex_tokens(Inputs(spark, data_dir).invoice_lines())


def description_term_counts(spark: SparkSession, data_dir: str, min_df: int = 1) -> DataFrame:
    """Bag of words per product: ``(StockCode, term, count)``."""
    feats = Inputs(spark, data_dir).product_features()
    return embed.term_counts(feats, "StockCode", "description_preprocessed", min_df)


def description_ngram_counts(spark: SparkSession, data_dir: str, n_min: int = 1, n_max: int = 2, min_df: int = 1) -> DataFrame:
    """Bag of n-grams per product: ``(StockCode, ngram, count)``."""
    feats = Inputs(spark, data_dir).product_features()
    return embed.ngram_counts(feats, "StockCode", "description_preprocessed", n_min, n_max, min_df)


def _product_tfidf(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, int]:
    feats = Inputs(spark, data_dir).product_features().persist()
    n_docs = feats.count()
    counts = embed.term_counts(feats, "StockCode", "description_preprocessed")
    return feats, embed.tfidf(counts, "StockCode", n_docs).persist(), n_docs


def description_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length smoothed TF-IDF weights of each product's description terms."""
    return _product_tfidf(spark, data_dir)[1]


def description_vocabulary(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Preprocessed tokens occurring at least ``min_count`` times over all products."""
    feats = Inputs(spark, data_dir).product_features()
    return embed.vocabulary(feats, "StockCode", "description_preprocessed", min_count)


def _tfidf_neighbours(spark: SparkSession, data_dir: str, threshold: float | None, topn: int | None) -> DataFrame:
    """For each product, the others that score at least ``threshold`` (without one: above 0), the best ``topn``."""
    feats, weights, _ = _product_tfidf(spark, data_dir)
    terms = weights.withColumnRenamed("StockCode", "id")
    scores = matching_texts(terms, terms, threshold, topn, exclude_self=True)
    ranked = rank_within(scores, ["left_id"], "score", ["right_id"], True, topn)
    return ranked.select(F.col("left_id").alias("a"), "rank", F.col("right_id").alias("b"), "score").join(
        feats.select(F.col("StockCode").alias("b"), F.col("Description").alias("match_text")), "b", "left"
    )


def similar_products_tfidf_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the five others with the most similar description by TF-IDF cosine."""
    out = _tfidf_neighbours(spark, data_dir, None, 5)
    return out.select(
        F.col("a").alias("stock_code"),
        "rank",
        F.col("b").alias("match_code"),
        F.col("match_text").alias("match_description"),
        "score",
    )


def description_near_duplicates(spark: SparkSession, data_dir: str, threshold: float = 0.8, topn: int = 3) -> DataFrame:
    """For each product, the other products whose descriptions score at least ``threshold``."""
    out = _tfidf_neighbours(spark, data_dir, threshold, topn)
    return out.select(
        F.col("a").alias("StockCode"), "rank", F.col("b").alias("match_code"), "match_text", "score"
    )


def duplicate_description_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of two or more product codes whose token lists are identical."""
    feats = Inputs(spark, data_dir).product_features()
    return (
        feats.groupBy(F.col("description_preprocessed").alias("tokens"))
        .agg(F.array_sort(F.collect_list("StockCode")).alias("codes"))
        .withColumn("n_codes", F.size("codes").cast("int"))
        .where(F.col("n_codes") >= 2)
    )


def product_near_duplicate_groups(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Products whose descriptions are nearly the same, directly or through others, under one code.

    Products are linked at a TF-IDF cosine of at least ``threshold`` (above 0, at most 1). Equal
    descriptions are grouped first, so only one of each is compared with others. A product without a
    link is a group of its own.
    """
    feats, weights, _ = _product_tfidf(spark, data_dir)
    tokens = "description_preprocessed"
    worded = feats.join(weights.select("StockCode").distinct(), "StockCode", "left_semi")
    first = worded.groupBy(tokens).agg(F.min("StockCode").alias("first")).persist()
    kept = weights.join(first.select(F.col("first").alias("StockCode")), "StockCode", "left_semi")
    pairs = sparse_dot_above(kept.withColumnRenamed("StockCode", "a"), kept.withColumnRenamed("StockCode", "b"),
                             "a", "b", threshold - 5e-7, exclude_self=True)
    component = connected_components(pairs.where(round_score(F.col("dot")) >= threshold), "a", "b")
    named = first.join(component, F.col("first") == F.col("node"), "left").select(tokens, F.coalesce("component", "first").alias("group_code"))
    grouped = worded.select("StockCode", tokens).join(named, tokens).select("StockCode", "group_code")
    codes = feats.select("StockCode").join(grouped, "StockCode", "left").select("StockCode", F.coalesce("group_code", "StockCode").alias("group_code"))
    return codes.join(codes.groupBy("group_code").agg(F.count(F.lit(1)).alias("n_codes")), "group_code").select("StockCode", "group_code", "n_codes")


def approx_description_near_duplicates(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of products whose preprocessed token sets are nearly identical (MinHash LSH)."""
    feats = Inputs(spark, data_dir).product_features()
    pairs = near_duplicate_sets(feats, "StockCode", "description_preprocessed", threshold)
    return pairs.select(F.col("left_id").alias("left_code"), F.col("right_id").alias("right_code"), "jaccard")
