"""Exact deduplication of a growing corpus against immutable snapshots.

A snapshot keeps the SHA-256 digest of each distinct text it has seen, in buckets, and a binary fuse
filter for each bucket. Digests of a new batch pass the filters first; only the few that might be
known are joined with the bucket's digests. Copies inside the batch are grouped by themselves. The
texts behind equal digests are compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecmatch.llm.fuse_filter import FuseFilter
from vecmatch.sources.storage import new_work_dir

#: Distinct digests in a bucket of a snapshot, and so in a filter.
BUCKET_DIGESTS = 1 << 16


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text_sha256`` (lowercase hex, of the normalised text in UTF-8) for every row."""
    return docs.select(F.col(id_col).alias("doc_id"), F.sha2(normalised(F.col(text_col)), 256).alias("text_sha256"))


def _key() -> Column:
    """64 bits of the digest, independent of the bucket's bits."""
    return F.xxhash64("text_sha256")


def _bucket(buckets: int) -> Column:
    return F.pmod(F.conv(F.substring("text_sha256", 1, 8), 16, 10).cast("long"), F.lit(buckets)).cast("int")


class Snapshot:
    """Distinct texts seen so far: ``digests`` (text_sha256, keep_id, copies, bucket) and ``filters``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.digests = spark.read.parquet(f"{path}/digests")
        self.filters = spark.read.parquet(f"{path}/filters")

    @classmethod
    def write(cls, digests: DataFrame, path: str) -> Snapshot:
        """Store the distinct digests of ``digests`` (doc_id, text_sha256) at the new folder ``path``."""
        spark = digests.sparkSession
        distinct = digests.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
        distinct = distinct.checkpoint()
        buckets = distinct.count() // BUCKET_DIGESTS + 1
        distinct.withColumn("bucket", _bucket(buckets)).write.parquet(f"{path}/digests")

        def build(pdf: pd.DataFrame) -> pd.DataFrame:
            made = FuseFilter.build(pdf["key"].to_numpy(np.int64).view(np.uint64))
            return pd.DataFrame({"bucket": pdf["bucket"][:1], "buckets": buckets, "filter": [made.to_bytes()]})

        keys = spark.read.parquet(f"{path}/digests").select("bucket", _key().alias("key"))
        keys.groupBy("bucket").applyInPandas(build, "bucket int, buckets int, filter binary").write.parquet(f"{path}/filters")
        return cls(spark, path)

    def known(self, digests: DataFrame) -> DataFrame:
        """Of distinct ``digests`` (text_sha256 and more), those in the snapshot, with its ``keep_id`` and ``copies``."""
        first = self.filters.select("buckets").first()
        if first is None:
            return digests.join(self.digests.limit(0).drop("bucket"), "text_sha256")
        # a batch may be larger than the snapshot: its digests of a bucket then go to several tasks
        shares = digests.count() // (BUCKET_DIGESTS * first["buckets"]) + 1
        asked = digests.select(
            "text_sha256", _bucket(first["buckets"]).alias("bucket"), F.pmod(_key(), F.lit(shares)).alias("share"), _key().alias("key")
        )
        filters = self.filters.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)).cast("array<long>")))

        def screen(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
            if asked.empty or known.empty:
                return asked[["text_sha256"]][:0]
            held = FuseFilter.from_bytes(known["filter"].iloc[0]).contains(asked["key"].to_numpy(np.int64).view(np.uint64))
            return asked.loc[held, ["text_sha256"]]

        possible = (
            asked.groupBy("bucket", "share").cogroup(filters.groupBy("bucket", "share")).applyInPandas(screen, "text_sha256 string")
        )
        return digests.join(possible, "text_sha256").join(self.digests.drop("bucket"), "text_sha256")


def check_bytes(docs: DataFrame, text_col: str = "text") -> None:
    """Raise ``ValueError`` if two texts that differ have the same digest.

    Texts are told apart by their bytes; copies are reduced to one where they lie.
    """
    texts = docs.select(normalised(F.col(text_col)).alias("text")).distinct()
    if not texts.groupBy(F.sha2("text", 256)).count().where("count > 1").isEmpty():
        raise ValueError("different texts have the same SHA-256 digest")


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` joined with their groups. At most a thousand groups can hold a thousandth of the rows each;
    these are broadcast, so that no task gets all rows of a large one."""
    large = F.col("group_size") > max(rows.count() // 1000, 1)
    hot = F.broadcast(groups.where(large))
    others = rows.join(hot.select("text_sha256"), "text_sha256", "left_anti")
    return rows.join(hot, "text_sha256").unionByName(others.join(groups.where(~large), "text_sha256"))


def deduplicate(docs: DataFrame, known_until: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep, of equal texts, the row with the smallest id.

    Rows up to id ``known_until`` make the first snapshot, the others arrive as a batch after it: what
    the snapshot's filters let through and its digests confirm is a copy of a known text, all else is new.
    One row per document: ``doc_id, keep_id`` (the row that stays), ``group_size, kept,
    text_sha256``. Null texts count as empty texts and are copies of one another. Rows that share an
    id, or have none, cannot be told apart: those with the same text are kept or dropped together, and a
    row without an id stays only if no equal text has one.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "exact-dedup")
    text_digests(docs, id_col, text_col).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    early = F.coalesce(F.col("doc_id") <= known_until, F.lit(False))
    snapshot = Snapshot.write(rows.where(early), f"{folder}/snapshot")
    batch = (
        rows.where(~early).groupBy("text_sha256")
        .agg(F.min("doc_id").alias("batch_id"), F.count(F.lit(1)).alias("batch_copies")).checkpoint()
    )
    known = snapshot.known(batch).select("text_sha256", "batch_copies").checkpoint()
    seen = snapshot.digests.join(known, "text_sha256", "left").select(
        "text_sha256", "keep_id", (F.col("copies") + F.coalesce("batch_copies", F.lit(0))).alias("group_size")
    )
    new = batch.join(known, "text_sha256", "left_anti").select(
        "text_sha256", F.col("batch_id").alias("keep_id"), F.col("batch_copies").alias("group_size")
    )
    check_bytes(docs, text_col)
    return _with_groups(rows, seen.union(new).checkpoint()).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def middle_id(docs: DataFrame, id_col: str = "doc_id") -> int:
    """An id with about half of the rows up to it; 0 for an empty table."""
    return docs.agg(F.percentile_approx(F.col(id_col).cast("long"), 0.5)).first()[0] or 0
