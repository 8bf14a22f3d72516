"""Invoice ingest, typing, profiling and purchase-history jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from vecmatch.operators import prep
from vecmatch.operators import text as text_ops
from vecmatch.operators.baskets import shared_baskets, top_partners
from vecmatch.plans.catalog import Inputs
from vecmatch.sources.storage import new_work_dir
from vecmatch.sources.tables import INVOICE_TEXT_SCHEMA, save_table


def ingest_invoice_lines(lines: DataFrame, database: str, table: str, location: str, database_location: str) -> DataFrame:
    """Replace ``database.table`` with the raw invoice lines, every field kept as text."""
    text = lines.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in INVOICE_TEXT_SCHEMA.fields])
    return save_table(text, database, table, location, "overwrite", database_location=database_location)


def invoice_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw invoice lines with a declared all-text schema and replace the invoices table."""
    lines = spark.read.schema(INVOICE_TEXT_SCHEMA).parquet(f"{data_dir.rstrip('/')}/invoice_lines.parquet")
    out = new_work_dir(spark, "invoices")
    return ingest_invoice_lines(lines, "retail", "invoices", f"{out}/invoices", f"{out}/db")


def stopword_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The working stop-word set, stored as a one-column table."""
    raw = spark.read.schema("stopword string").parquet(f"{data_dir.rstrip('/')}/stopword_lines.parquet")
    out = new_work_dir(spark, "stopwords")
    return save_table(text_ops.stopword_set(raw), "retail", "stopwords", f"{out}/stopwords", database_location=f"{out}/db")


def invoice_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and null count per column of the invoice lines."""
    return prep.null_profile(Inputs(spark, data_dir).invoice_lines())


def write_typed_invoices(lines: DataFrame, root: str) -> DataFrame:
    """Type the lines and write them in one pass, partitioned by validity: ``valid=true`` is the
    typed table, ``valid=false`` the quarantine (with the reason). Returns the written rows."""
    typed_lines = prep.type_invoice_lines(lines)
    typed_lines.write.mode("overwrite").partitionBy("valid").parquet(root)
    # the partition column is declared as text (partition values are read as text) and cast back
    stored = StructType([f for f in typed_lines.schema.fields if f.name != "valid"]).add("valid", StringType())
    written = lines.sparkSession.read.schema(stored).parquet(root)
    return written.withColumn("valid", F.col("valid").cast("boolean")).select(*typed_lines.columns)


def typed_invoice_tables(lines: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """The typed table and the quarantine table written by :func:`write_typed_invoices`."""
    written = write_typed_invoices(lines, root)
    return written.where(F.col("valid")), written.where(~F.col("valid"))


def invoice_typed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoice lines, valid ones and quarantined ones together with the validity flag."""
    lines = spark.read.schema(INVOICE_TEXT_SCHEMA).parquet(f"{data_dir.rstrip('/')}/invoice_lines.parquet")
    return write_typed_invoices(lines, new_work_dir(spark, "typed-invoices"))


def product_description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every description each product code was sold under, in order of first appearance."""
    return prep.description_variants(Inputs(spark, data_dir).invoice_lines())


def customer_purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's products in purchase order, and the latest ten."""
    return prep.purchase_sequences(Inputs(spark, data_dir).invoice_lines())


def product_holdout_split(spark: SparkSession, data_dir: str, seed: str = "holdout", fraction: float = 0.2) -> DataFrame:
    """Stable train/validation assignment of every product code (about 20% validation)."""
    return prep.holdout_split(Inputs(spark, data_dir).invoice_lines(), "StockCode", seed, fraction)


def basket_cooccurrence_top_partners(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """For each product, the ``n`` products most often bought in the same invoice; cancellations don't count."""
    lines = Inputs(spark, data_dir).invoice_lines().where(~F.col("InvoiceNo").startswith("C"))
    return top_partners(shared_baskets(lines, "InvoiceNo", "StockCode"), n).select(
        F.col("item").alias("StockCode"), "rank", F.col("partner").alias("partner_code"), "shared_invoices"
    )
