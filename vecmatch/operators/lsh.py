"""Approximate set similarity with banded MinHash.

A band is the hash of several MinHash values, so sets meet only where all of these agree. Every pair
that meets is then scored exactly, so no returned pair is below the threshold. With ``bands`` bands of
``rows`` values, a pair with Jaccard ``j`` is missed with probability ``(1 - j^rows)^bands``: 3 in
100,000 at 0.8 with the defaults, while only 3 in 100 pairs at 0.2 meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecmatch.sources.storage import shared_root


def exact_jaccard(a, b):
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(0.0)).otherwise(inter / union)


def candidate_pairs(sets: DataFrame, bands: int = 20, rows: int = 4) -> DataFrame:
    """``a, b`` (``a < b``): ids of the distinct non-empty sets (``id, set``) that share a band."""

    def smallest(number: Column) -> Column:
        return F.array_min(F.transform("set", lambda token: F.xxhash64(number, token)))

    def band(number: Column) -> Column:
        return F.xxhash64(number, *[smallest(number * rows + i) for i in range(rows)])

    keyed = sets.select("id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), band)).alias("band"))
    return keyed.toDF("a", "band").join(keyed.toDF("b", "band"), "band").where("a < b").select("a", "b").distinct()


def near_duplicate_sets(
    docs: DataFrame, id_col: str, tokens_col: str, threshold: float = 0.8, bands: int = 20, rows: int = 4
) -> DataFrame:
    """Unordered id pairs (``left_id < right_id``) whose token sets have Jaccard >= ``threshold``.

    Ids are unique. Of identical sets one is hashed and compared; the others share its pairs.
    """
    shared_root(docs.sparkSession)
    sets = docs.select(F.col(id_col).alias("member"), F.array_sort(F.array_distinct(tokens_col)).alias("set"))
    sets = sets.where(F.size("set") > 0).checkpoint()
    distinct = sets.groupBy("set").agg(F.min("member").alias("id")).checkpoint()
    members = sets.join(distinct, "set").select("id", "member")

    found = candidate_pairs(distinct, bands, rows)
    scored = found.join(distinct.toDF("set_a", "a"), "a").join(distinct.toDF("set_b", "b"), "b")
    near = scored.select("a", "b", exact_jaccard(F.col("set_a"), F.col("set_b")).alias("jaccard"))
    same = distinct.select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(1.0).alias("jaccard"))
    linked = near.where(F.col("jaccard") >= threshold).unionByName(same)
    both = linked.join(members.toDF("a", "left"), "a").join(members.toDF("b", "right"), "b")
    return both.where("a <> b or left < right").select(
        F.least("left", "right").alias("left_id"), F.greatest("left", "right").alias("right_id"),
        F.round("jaccard", 6).alias("jaccard"),
    )
