"""Products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Products of a basket that one task pairs with as many others, at most (on average).
BASKET_BLOCK = 1000


def shared_baskets(baskets: DataFrame, basket: str, item: str, block_size: int = BASKET_BLOCK) -> DataFrame:
    """``a, b, shared_invoices``: the number of baskets that hold both items, once per pair with a < b.

    A basket beyond ``block_size`` items is dealt into blocks and every two blocks are paired by
    themselves, so one very large basket is spread over many tasks. Repeated rows count once; rows
    with a null take no part.
    """
    items = baskets.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna().distinct()
    blocks = items.groupBy("basket").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_size)).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n"))
    dealt = items.join(blocks.where("n > 1"), "basket").select(
        "basket", "item", F.pmod(F.xxhash64("item"), "blocks").cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    left = dealt.select("basket", F.col("own").alias("row"), F.col("other").alias("column"), F.col("item").alias("a"))
    right = dealt.select("basket", F.col("other").alias("row"), F.col("own").alias("column"), F.col("item").alias("b"))
    pairs = left.join(right, ["basket", "row", "column"]).where("a < b")
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_invoices"))


def top_partners(pairs: DataFrame, n: int) -> DataFrame:
    """``item, rank, partner, shared_invoices``: the ``n`` partners each item shares most baskets with.

    Ties go to the partner first in order.
    """
    sides = F.explode(F.array(F.struct(F.col("a").alias("item"), F.col("b").alias("partner")),
                              F.struct(F.col("b").alias("item"), F.col("a").alias("partner"))))
    both = pairs.select(sides.alias("side"), "shared_invoices").select("side.*", "shared_invoices")
    order = Window.partitionBy("item").orderBy(F.desc("shared_invoices"), "partner")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
