"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what it kept; the result is written as
Parquet and read again as the next stage's documents, so a lost executor costs one stage at most.
The first stage numbers the rows in a column ``ROW``, by which the next two tell rows apart that share
a ``doc_id`` or have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecmatch.llm import exact_dedup, language_id, near_dedup, packing, pseudonyms
from vecmatch.llm.queries import byte_bpe, pseudonym_key
from vecmatch.sources.storage import new_work_dir
from vecmatch.sources.tables import read_table

ROW = "_row"


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter; fill in missing labels as far as other documents have some to learn from."""
    rows = docs.where(F.col("text").rlike(r"\p{L}")).select("text", F.struct("*").alias("row"))
    found = language_id.identify_languages(rows, language_id.train_languages(docs))
    lang = F.coalesce("row.lang", F.nullif("lang_pred", F.lit(language_id.UNDETERMINED))).alias("lang")
    columns = [lang if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns]
    return found.select(*columns, F.monotonically_increasing_id().alias(ROW))


def _drop_copies(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Of the rows in each of ``groups`` (ROW, group), keep the one with the smallest id; rows without an id come last."""
    groups = groups.join(docs.select(ROW, "doc_id"), ROW).checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW)
    first = groups.groupBy("group").agg(F.min(order).alias("first")).select(f"first.{ROW}")
    dropped = groups.select(ROW).join(first, ROW, "left_anti")
    return docs.join(dropped, ROW, "left_anti").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the smallest id."""
    found = exact_dedup.deduplicate(docs, exact_dedup.middle_id(docs, ROW), id_col=ROW)
    return _drop_copies(docs, found.where("group_size > 1").select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("group")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by their fingerprints, keep the one with the smallest id."""
    found = near_dedup.near_duplicates(docs, words=3, radius=2, id_col=ROW)
    return _drop_copies(docs, found.select(F.col("doc_id").alias(ROW), F.col("component_id").alias("group"))).drop(ROW)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    clean = pseudonyms.pseudonymise(docs, pseudonym_key(spark), count_col="_n_replaced")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut and pack the documents' token ids into sequences of 1024."""
    return packing.pack_documents(docs, byte_bpe(None), window=1024)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
