"""Text to vectors: term and n-gram counts, TF-IDF, vocabularies and pooled word vectors.

Sparse vectors stay long tables ``(doc, term, value)``; dense vectors are ``array<double>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecmatch.functions import text as T
from vecmatch.functions import vectors as V


def doc_terms(docs: DataFrame, id_col: str, tokens_col: str) -> DataFrame:
    """``(id, terms)``: the tokens joined by spaces, lower-cased, cut into letter/digit runs."""
    text = F.lower(F.array_join(F.col(tokens_col), " "))
    return docs.select(id_col, T.regex_terms(text).alias("terms"))


def _keep_min_df(counts: DataFrame, id_col: str, term_col: str, min_df: int) -> DataFrame:
    if min_df <= 1:
        return counts
    frequent = counts.groupBy(term_col).agg(F.count(F.lit(1)).alias("df")).where(F.col("df") >= min_df)
    return counts.join(frequent.select(term_col), term_col, "left_semi")


def term_counts(docs: DataFrame, id_col: str, tokens_col: str, min_df: int = 1) -> DataFrame:
    """Bag of words: ``(id, term, count)`` for every term of every document."""
    terms = doc_terms(docs, id_col, tokens_col)
    counts = (
        terms.select(id_col, F.explode("terms").alias("term"))
        .groupBy(id_col, "term")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return _keep_min_df(counts, id_col, "term", min_df)


def ngram_counts(docs: DataFrame, id_col: str, tokens_col: str, n_min: int = 1, n_max: int = 2, min_df: int = 1) -> DataFrame:
    """Bag of n-grams: ``(id, ngram, count)`` for each n in ``[n_min, n_max]``."""
    if n_min < 1 or n_max < n_min:
        raise ValueError("need 1 <= n_min <= n_max")
    terms = doc_terms(docs, id_col, tokens_col)

    def grams(n: int):
        starts = F.sequence(F.lit(0), F.size("terms") - n)
        return F.when(
            F.size("terms") >= n,
            F.transform(starts, lambda i: F.array_join(F.slice("terms", i + 1, n), " ")),
        ).otherwise(F.array().cast("array<string>"))

    all_grams = F.concat(*[grams(n) for n in range(n_min, n_max + 1)])
    counts = (
        terms.select(id_col, F.explode(all_grams).alias("ngram"))
        .groupBy(id_col, "ngram")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return _keep_min_df(counts, id_col, "ngram", min_df)


def tfidf(counts: DataFrame, id_col: str, n_docs: int, term_col: str = "term") -> DataFrame:
    """Smoothed TF-IDF, each document scaled to unit length.

    ``raw = count * (ln((1 + N) / (1 + df)) + 1)``; ``weight = raw / sqrt(sum(raw^2))`` per
    document. ``n_docs`` counts every document, including those without terms.
    """
    df_table = counts.groupBy(term_col).agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((F.lit(1.0 + n_docs)) / (F.col("df") + 1.0)) + 1.0
    raw = counts.join(df_table, term_col).withColumn("raw", F.col("count") * idf)
    per_doc = Window.partitionBy(id_col)
    total = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(per_doc))
    return raw.select(id_col, term_col, (F.col("raw") / total).alias("weight"))


def vocabulary(docs: DataFrame, id_col: str, tokens_col: str, min_count: int = 5) -> DataFrame:
    """Tokens occurring at least ``min_count`` times over all lists (repeats counted).

    ``occurrences`` is the total count, ``n_products`` the number of lists holding the token.
    Both steps are partial aggregates, so frequent tokens are combined before the shuffle.
    """
    per_doc = (
        docs.select(id_col, F.explode(tokens_col).alias("token"))
        .groupBy("token", id_col)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_doc.groupBy("token")
        .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("n_products"))
        .where(F.col("occurrences") >= min_count)
    )


def vector_dimension(vectors: DataFrame, vector_col: str = "vector") -> int:
    """The common length of a vector table; fails if lengths differ."""
    row = vectors.agg(F.min(F.size(vector_col)).alias("lo"), F.max(F.size(vector_col)).alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("empty vector table")
    if row["lo"] != row["hi"]:
        raise ValueError(f"vectors of unequal length: {row['lo']} and {row['hi']}")
    return int(row["hi"])


def pooled_word_vectors(
    docs: DataFrame,
    id_cols: list[str],
    tokens_col: str,
    word_vectors: DataFrame,
    dim: int,
    divisor: str = "known",
) -> DataFrame:
    """Sum of the word vectors of a document's known tokens, each occurrence counted.

    ``divisor="known"`` divides by the number of known token occurrences (the mean of known
    words; null when none is known), ``divisor="all"`` by the number of all tokens (zeros when
    there are none). The output has ``id_cols``, ``vector`` and ``n_known``.

    Tokens are counted per document before the join with the word table, and each document's
    vectors are summed in word order inside one array expression, so the result does not
    depend on partitioning.
    """
    counts = (
        docs.select(*id_cols, F.explode(tokens_col).alias("word"))
        .groupBy(*id_cols, "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = counts.join(word_vectors.select("word", "vector"), "word")
    summed = known.groupBy(*id_cols).agg(
        F.array_sort(F.collect_list(F.struct("word", "n", "vector"))).alias("hits"),
        F.sum("n").alias("n_known"),
    )
    total = F.aggregate(
        "hits",
        V.zeros(dim),
        lambda acc, h: F.zip_with(acc, h["vector"], lambda a, x: a + x * h["n"]),
    )
    summed = summed.select(*id_cols, total.alias("total"), "n_known")
    out = docs.select(*id_cols, F.size(tokens_col).alias("n_tokens")).join(summed, id_cols, "left")
    if divisor == "known":
        vec = F.when(F.col("n_known") > 0, F.transform("total", lambda x: x / F.col("n_known")))
    elif divisor == "all":
        vec = F.when(
            F.col("n_tokens") > 0,
            F.coalesce(F.transform("total", lambda x: x / F.col("n_tokens")), V.zeros(dim)),
        ).otherwise(V.zeros(dim))
    else:
        raise ValueError("divisor must be 'known' or 'all'")
    return out.select(*id_cols, vec.alias("vector"), F.coalesce("n_known", F.lit(0)).alias("n_known"))


def l2_normalize(df: DataFrame, vector_col: str = "vector", out_col: str = "unit") -> DataFrame:
    """Add the unit-length vector and the original norm; zero vectors stay zero."""
    return df.withColumn(out_col, V.unit(F.col(vector_col))).withColumn("norm", V.norm(F.col(vector_col)))
