"""Shards of equal size: range partitioning at sampled splitters.

Records are ordered by a hash of their text, then by id, so copies of a text lie side by side and
even a text that a third of the records share can be divided. Keys drawn in proportion to size give
the quantiles that cut this order into ranges; overfull ranges are subdivided by keys of their own.
With the exact size of each range known, a record finds its place in the whole order, and so its
shard, by looking only at its own range.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecmatch.sources.storage import shared_root

#: Keys drawn for each range, on average.
KEYS_PER_RANGE = 20


def _quantile_keys(rows: DataFrame, ranges: int, size: int) -> list[dict]:
    """Up to ``ranges - 1`` keys that cut ``rows`` (of ``size`` bytes) into ranges of about equal bytes."""
    # every byte has the same chance; the draw depends on the key alone, so a repeated task draws the same
    draw = F.xxhash64(F.lit("draw"), "key").bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    drawn = rows.where(draw * F.lit(size / (ranges * KEYS_PER_RANGE)) < F.col("size"))
    at = F.transform(F.sequence(F.lit(1), F.lit(ranges - 1)), lambda i: F.get("keys", (i * F.size("keys") / ranges).cast("int")))
    cuts = drawn.agg(F.sort_array(F.collect_list("key")).alias("keys")).select(F.to_json(F.array_distinct(at).alias("cuts")))
    return [k for k in json.loads(cuts.first()[0]) if k]


def _range_number(splitters: list[dict]) -> Column:
    """How many of the sorted ``splitters`` are at most the record's key, by binary search."""
    keys = F.from_json(F.lit(json.dumps(splitters)), "array<struct<hash:long,id:long>>")
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(splitters).bit_length() + 1))])

    def halve(low: Column, step: Column) -> Column:
        return F.when(F.coalesce(F.get(keys, low + step - 1) <= F.col("key"), F.lit(False)), low + step).otherwise(low)

    return F.aggregate(steps, F.lit(0), halve)


def _splitters(rows: DataFrame, ranges: int, total: int) -> list[dict]:
    """Sampled splitters; a range that got over twice its share is cut again."""
    first = _quantile_keys(rows, ranges, total)
    ranged = rows.withColumn("range", _range_number(first))
    overfull = ranged.groupBy("range").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > 2 * total / ranges).collect()
    more = [
        key for r in overfull
        for key in _quantile_keys(ranged.where(F.col("range") == r["range"]), 2 + r["bytes"] * ranges // total, r["bytes"])
    ]
    # nulls come first, as in Spark's order
    return sorted(first + more, key=lambda k: (k["hash"], "id" in k, k.get("id", 0)))


def shard_by_bytes(
    docs: DataFrame, shards: int = 16, ranges: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deal all records into ``shards`` shards of nearly equal bytes.

    Per record: ``doc_id, size`` (UTF-8 bytes of the text, none if null, plus 1), ``text_crc32``
    (of an empty text if null), ``shard`` (from 0) and ``slot`` (place in the shard, from 0 without
    gaps). A shard's size differs from the mean by one record's at most. Equal texts share a shard
    unless a border falls among them. Repeated rows each take a slot; rows without an id are dealt
    like others.
    """
    shared_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    doc_id = F.col(id_col).cast("long")
    rows = docs.select(
        doc_id.alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.struct(F.xxhash64(text).alias("hash"), doc_id.alias("id")).alias("key"),
    ).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranged = rows.withColumn("range", _range_number(_splitters(rows, ranges, total)))

    # one row per range, so this order fits one task
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).select(
        "range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
    )
    within = Window.partitionBy("range").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    middle = 2 * (F.col("bytes_before") + F.sum("size").over(within)) - F.col("size")  # twice the record's middle
    placed = ranged.join(F.broadcast(starts), "range").select(
        "doc_id", "size", "text_crc32", F.floor(middle * shards / F.lit(2 * total)).cast("int").alias("shard"),
        (F.col("rows_before") + F.count(F.lit(1)).over(within)).alias("place"),
    ).checkpoint()
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
