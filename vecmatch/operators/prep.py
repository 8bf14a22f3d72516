"""Row preparation: profiles, typing and validation, deduplication, splits and stamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecmatch.functions.timeutil import parse_invoice_time
from vecmatch.sources.storage import shared_root

QUANTITY_PATTERN = r"^-?[0-9]+\z"
PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, total ``rows`` and ``nulls`` (one pass, one row out)."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)
    ]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', _n{i}" for i, c in enumerate(df.columns))
    return wide.selectExpr(f"stack({len(df.columns)}, {pairs}) as (column_name, nulls)", "_rows as rows").select(
        "column_name", "rows", "nulls"
    )


def type_invoice_lines(lines: DataFrame) -> DataFrame:
    """Typed invoice lines with a validity flag and the first failing field.

    One row per distinct (source_file, line_no). ``quantity`` is a whole number, ``unit_price``
    a decimal with a point, ``invoice_ts`` the ``M/d/yy H:mm`` wall-clock time; a field that is
    null or does not follow its rule gives a null value and marks the line invalid.
    """
    return type_invoice_lines_stream(lines.dropDuplicates(["source_file", "line_no"]))


def type_invoice_lines_stream(one: DataFrame) -> DataFrame:
    """The typing and validation of :func:`type_invoice_lines` for lines already made unique."""
    q_ok = F.col("Quantity").rlike(QUANTITY_PATTERN)
    p_ok = F.col("UnitPrice").rlike(PRICE_PATTERN)
    quantity = F.when(q_ok, F.col("Quantity").try_cast("bigint"))
    price = F.when(p_ok, F.col("UnitPrice").try_cast("decimal(12,2)"))
    ts = parse_invoice_time(F.col("InvoiceDate"))
    typed = one.select(
        "source_file", "line_no", "InvoiceNo", "StockCode", "Description",
        quantity.alias("quantity"), price.alias("unit_price"), ts.alias("invoice_ts"),
        "CustomerID", "Country",
        F.coalesce(F.col("InvoiceNo").startswith("C"), F.lit(False)).alias("is_cancellation"),
    )
    reason = (
        F.when(F.col("quantity").isNull(), F.lit("Quantity"))
        .when(F.col("unit_price").isNull(), F.lit("UnitPrice"))
        .when(F.col("invoice_ts").isNull(), F.lit("InvoiceDate"))
    )
    return typed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).select(
        *typed.columns, "valid", "reason"
    )


def description_variants(lines: DataFrame) -> DataFrame:
    """Per product code: distinct descriptions in order of first appearance, line and null counts.

    Lines are first combined per file with a hash aggregate, so that only a row per text and file is sorted.
    """
    number = F.coalesce("line_no", F.lit(-(2**63)))  # a line without a number comes first in its file
    per_file = lines.where(F.col("StockCode").isNotNull()).groupBy("StockCode", "Description", "source_file").agg(
        F.min(number).alias("line_no"), F.count(F.lit(1)).alias("n")
    )
    per_text = per_file.groupBy("StockCode", "Description").agg(
        F.min(F.struct("source_file", "line_no")).alias("first"),
        F.sum("n").alias("n"),
    )
    return per_text.groupBy("StockCode").agg(
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("Description").isNotNull(), F.struct("first", "Description")))),
            lambda s: s["Description"],
        ).alias("descriptions"),
        F.sum("n").alias("n_lines"),
        F.coalesce(F.sum(F.when(F.col("Description").isNull(), F.col("n"))), F.lit(0)).alias("n_null_descriptions"),
    )


def purchase_lines(lines: DataFrame) -> DataFrame:
    """Purchases: lines with a customer, a product, a parseable date and no cancellation."""
    ts = parse_invoice_time(F.col("InvoiceDate"))
    return lines.where(
        F.col("CustomerID").isNotNull()
        & F.col("StockCode").isNotNull()
        & ts.isNotNull()
        & ~F.coalesce(F.col("InvoiceNo").startswith("C"), F.lit(False))
    ).withColumn("invoice_ts", ts)


def purchase_sequences(lines: DataFrame, last_n: int = 10) -> DataFrame:
    """Each customer's products in purchase order, plus the latest ``last_n``.

    Repeated deliveries of one line are identical, so a ``collect_set`` of the ordering struct
    removes them map-side while the sequence is gathered (one shuffle).
    """
    p = purchase_lines(lines)
    seq = p.groupBy("CustomerID").agg(
        F.array_sort(F.collect_set(F.struct("invoice_ts", "InvoiceNo", "StockCode", "source_file", "line_no"))).alias("s")
    )
    products = F.transform("s", lambda x: x["StockCode"])
    return seq.select(
        "CustomerID",
        products.alias("products"),
    ).select(
        "CustomerID",
        "products",
        F.slice("products", F.greatest(F.size("products") - last_n + 1, F.lit(1)), last_n).alias("last_ten"),
        F.size("products").cast("bigint").alias("n_purchases"),
    )


def holdout_split(df: DataFrame, key: str, seed: str, fraction: float = 0.2) -> DataFrame:
    """Stable pseudo-random split: ``validation`` when md5(seed:key)[:8] / 2^32 < fraction."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(seed + ":"), F.col(key))), 1, 8), 16, 10).cast("double")
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return keys.withColumn(
        "split", F.when(h / F.lit(float(2**32)) < fraction, F.lit("validation")).otherwise(F.lit("train"))
    )


def stamp_predictions(df: DataFrame, model_version: int, inference_time: str) -> DataFrame:
    """Add a constant model version and inference time (whole seconds)."""
    return df.withColumns({
        "model_version": F.lit(model_version).cast("int"),
        "inference_timestamp": F.date_trunc("second", F.to_timestamp(F.lit(inference_time))),
    })


def dedup_keep_last(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The last row per ``key`` in ``order`` (ties: any one of the tied rows).

    A partial ``max_by`` aggregate: a key holding a large share of rows is reduced map-side
    before the shuffle, unlike a window over the key.
    """
    rest = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_last"))
    return picked.select(*key, *[F.col(f"_last.{c}").alias(c) for c in rest]).select(*df.columns)


PURCHASE_ORDER = ["invoice_ts", "InvoiceNo", "StockCode", "source_file", "line_no"]


def distinct_purchases(lines: DataFrame) -> DataFrame:
    """Purchase lines, each (source_file, line_no) once."""
    return purchase_lines(lines).dropDuplicates(["source_file", "line_no"])


def latest_purchases(lines: DataFrame, n: int = 10) -> DataFrame:
    """Each customer's latest ``n`` purchases ``(CustomerID, StockCode, recency)``, 1 = latest."""
    return latest_rows(distinct_purchases(lines), n)


def latest_rows(purchases: DataFrame, n: int) -> DataFrame:
    """The latest ``n`` of each customer's distinct purchases, as :func:`latest_purchases` returns them.

    A ``row_number`` filter is planned as a partial and final top-n, so even a customer holding
    a large share of all purchases contributes only ``n`` rows per partition to the shuffle.
    """
    w = Window.partitionBy("CustomerID").orderBy(*[F.col(c).desc() for c in PURCHASE_ORDER])
    ranked = purchases.withColumn("recency", F.row_number().over(w))
    return ranked.where(F.col("recency") <= n).select("CustomerID", "StockCode", "recency")


def purchase_sentences(lines: DataFrame, max_len: int = 1000) -> DataFrame:
    """Purchase sequences cut into sentences of at most ``max_len`` consecutive purchases.

    The purchases are range-partitioned by (customer, purchase order), so one customer's history may
    span many partitions; counts per customer and partition continue its numbering from one to the
    next. A history within ``max_len`` stays whole, and no array is longer. Returns
    ``(CustomerID, chunk, products)``.
    """
    shared_root(lines.sparkSession)
    p = distinct_purchases(lines).select("CustomerID", *PURCHASE_ORDER)
    ordered = p.repartitionByRange("CustomerID", *PURCHASE_ORDER).withColumn("part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy("CustomerID").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = ordered.groupBy("CustomerID", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "CustomerID", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("CustomerID", "part").orderBy(*PURCHASE_ORDER)
    numbered = ordered.withColumn("number", F.row_number().over(within) - 1).join(before, ["CustomerID", "part"])
    return numbered.groupBy("CustomerID", F.floor((F.col("before") + F.col("number")) / max_len).alias("chunk")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(*PURCHASE_ORDER))), lambda s: s["StockCode"]).alias("products")
    )
