"""Reading input tables and writing catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# All-text schema of an invoice upload plus its origin columns.
INVOICE_TEXT_SCHEMA = StructType(
    [StructField(c, StringType()) for c in (
        "InvoiceNo", "StockCode", "Description", "Quantity",
        "InvoiceDate", "UnitPrice", "CustomerID", "Country", "source_file",
    )]
    + [StructField("line_no", LongType())]
)

# The eight columns of the CSV file itself, all text.
INVOICE_CSV_SCHEMA = StructType([StructField(c, StringType()) for c in INVOICE_TEXT_SCHEMA.names[:8]])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_invoice_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Invoice upload CSV files with a header, comma separator and every column as text."""
    return (
        spark.read.schema(INVOICE_CSV_SCHEMA)
        .option("header", True)
        .option("sep", ",")
        .option("inferSchema", False)
        .csv(paths)
    )


def read_typed_csv(spark: SparkSession, paths: str | list[str], fmt: str = "csv", index_name: str | None = None) -> DataFrame:
    """All rows of CSV files with a header, as one table whose column types follow from the values.

    Whole numbers become ``bigint``, other numbers ``double``, days and times ``timestamp`` (in UTC where
    the text names no zone); all else stays text. The first column, the row's index, is called
    ``index_name`` if given. Only the format ``csv`` is known.
    """
    if fmt != "csv":
        raise ValueError(f"only csv files can be loaded, not {fmt!r}")
    df = spark.read.options(header=True, inferSchema=True, timeZone="UTC").csv(paths)
    wide = {"int": "bigint", "date": "timestamp"}
    typed = df.select(*[F.col(f"`{c}`").cast(wide.get(kind, kind)).alias(c) for c, kind in df.dtypes])
    return typed.withColumnRenamed(df.columns[0], index_name) if index_name else typed


def save_table(
    df: DataFrame,
    database: str,
    table: str,
    location: str,
    mode: str = "overwrite",
    fmt: str = "parquet",
    database_location: str | None = None,
) -> DataFrame:
    """Create the database if absent and write ``df`` as ``database.table`` stored at ``location``.

    ``overwrite`` drops and replaces the table, so a rerun leaves one copy; ``error`` refuses
    to replace an existing table.
    """
    spark = df.sparkSession
    where = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    df.write.format(fmt).mode(mode).option("path", location).saveAsTable(f"`{database}`.`{table}`")
    return spark.table(f"`{database}`.`{table}`")
