"""Search for products by text in a stored index.

The index folder holds everything that turns a text into a vector (stop words, word vectors and the
vector for texts without a known word) beside the products' texts and vectors, so a later session
answers new texts as the one that built it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecmatch.operators import text as text_ops
from vecmatch.operators.embed import vector_dimension
from vecmatch.operators.similarity import dense_topk
from vecmatch.plans.catalog import Inputs
from vecmatch.plans.word_vectors import embed_texts, load_word_vectors
from vecmatch.sources import model_store
from vecmatch.sources.storage import new_work_dir
from vecmatch.sources.vector_index import VectorIndex


class TextIndex:
    """Product descriptions stored under ``root`` with their embedder and metric."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.vectors = VectorIndex(spark, f"{self.root}/vectors", extra=("text",))

    def create(self, word_vectors: DataFrame, stopwords: DataFrame, metric: str = "cosine") -> TextIndex:
        """Store the embedder and the metric in a new folder. ``word_vectors`` must hold the word ``unk``."""
        if word_vectors.where("word = 'unk'").isEmpty():
            raise ValueError("the word vectors lack the word 'unk'")
        dim = vector_dimension(word_vectors)
        stopwords.write.parquet(f"{self.root}/stopwords")
        model_store.save_vector_model(self.spark, f"{self.root}/embedder", 1, word_vectors, {"dim": dim})
        self.vectors.create(metric, dim)
        return self

    def _embed(self, texts: DataFrame) -> DataFrame:
        """``text, vector`` for each distinct text of the column ``text`` that is not null."""
        words, _ = model_store.load_vector_model(self.spark, f"{self.root}/embedder", 1)
        stopwords = self.spark.read.parquet(f"{self.root}/stopwords")
        tokens = text_ops.description_tokens(texts.withColumnRenamed("text", "Description"), stopwords)
        return embed_texts(tokens, "Description", "tokens", "word_vectors", words).withColumnRenamed("Description", "text")

    def append(self, products: DataFrame, metric: str | None = None) -> TextIndex:
        """Add ``products`` (``StockCode, Description``); another metric than the index's is refused.

        So is a code that the index holds already. A product without a description is left out.
        """
        entries = products.select("StockCode", F.col("Description").alias("text")).dropna()
        self.vectors.append(entries.join(self._embed(entries.select("text")), "text"), metric)
        return self

    def clear(self) -> None:
        """Remove all entries; the embedder and the metric stay."""
        self.vectors.clear()

    def search(self, texts: DataFrame, threshold: float | None = 0.8, topn: int | None = 3) -> DataFrame:
        """``query_text, rank, StockCode, match_text, score`` for each distinct text of ``query_text``.

        The best ``topn`` entries (all if null) that score at least ``threshold`` (any if null), by the
        index's metric; ties are ordered by code. Null texts take no part.
        """
        metric = self.vectors.meta()["metric"]
        queries = self._embed(texts.select(F.col("query_text").alias("text")))
        top = dense_topk(queries, self.vectors.read(), "text", ["StockCode", "text"], metric=metric, k=topn, threshold=threshold)
        return top.select(
            F.col("q0").alias("query_text"), "rank", F.col("c0").alias("StockCode"), F.col("c1").alias("match_text"), "score"
        )


def build_product_text_index(spark: SparkSession, data_dir: str, root: str | None = None) -> TextIndex:
    """An index of every product's description, embedded with the pretrained word vectors."""
    inputs = Inputs(spark, data_dir)
    index = TextIndex(spark, root or new_work_dir(spark, "text-index"))
    index.create(load_word_vectors(spark, data_dir)[0], inputs.stopwords())
    return index.append(inputs.product_features())


def product_text_index_search(spark: SparkSession, data_dir: str, threshold: float | None = 0.8, topn: int | None = 3) -> DataFrame:
    """Index all product descriptions, then answer every search text from the stored index."""
    root = build_product_text_index(spark, data_dir).root
    return TextIndex(spark, root).search(Inputs(spark, data_dir).search_requests(), threshold, topn)


def search_text_index_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest products for each search text, however far, from a stored index."""
    return product_text_index_search(spark, data_dir, threshold=None, topn=5).withColumnRenamed("match_text", "Description")
