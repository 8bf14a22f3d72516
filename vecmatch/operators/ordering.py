"""Row numbers and running sums over sorted data without sorting a whole group in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecmatch.sources.storage import shared_root


def global_row_number(df: DataFrame, order: list[Column], out_col: str = "row_no") -> DataFrame:
    """Number rows 1..n in ``order`` across all partitions.

    The sorted data is range-partitioned and checkpointed to the shared folder; the rows per
    partition are counted (one small row per partition) and turned into offsets, so no task
    ever sees more than its own partition.
    """
    shared_root(df.sparkSession)
    ranked = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted((r["_pid"], r["n"]) for r in ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    starts = [0] + list(accumulate(n for _, n in counts))[:-1]
    offsets = F.create_map(*[x for (pid, _), s in zip(counts, starts) for x in (F.lit(pid), F.lit(s))]) if counts else None
    if offsets is None:
        return ranked.drop("_pid", "_mid").withColumn(out_col, F.lit(None).cast("bigint"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return ranked.withColumn(out_col, (offsets[F.col("_pid")] + local + 1).cast("bigint")).drop("_pid", "_mid")


def running_sums(df: DataFrame, group: str, order: Column, values: list[str]) -> DataFrame:
    """Add ``<value>_before``: the sum of ``value`` over the rows before each row of its group.

    Rows are dealt into ranges of ``order``. Each range is summed by itself and starts from the sums
    of the ranges before it, so the window over a whole group sees one row per range.
    """
    shared_root(df.sparkSession)
    dealt = df.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    def total(value: str, window) -> Column:
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    ranges = dealt.groupBy(group, "_range").agg(*[F.sum(v).alias(v) for v in values])
    starts = ranges.select(group, "_range", *[total(v, earlier).alias(f"_{v}_start") for v in values])
    summed = dealt.join(starts, [group, "_range"])
    return summed.select(*df.columns, *[(F.col(f"_{v}_start") + total(v, within)).alias(f"{v}_before") for v in values])
