"""Scheduled feature jobs: compute features and merge them into keyed feature tables.

``run_feature_job`` is the generic entry: read an input table, call a feature function
``fn(df, timestamp_column, start, end)``, then create the keyed table if absent and merge
the result by key. The product, pickup and dropoff jobs are instances of it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecmatch.functions.timeutil import parse_invoice_time, utc_instant
from vecmatch.operators import temporal as TP
from vecmatch.operators import text as text_ops
from vecmatch.plans.catalog import Inputs
from vecmatch.sources.keyed_table import KeyedTable, parse_keys
from vecmatch.sources.storage import new_work_dir

FeatureFn = Callable[[DataFrame, str, "str | None", "str | None"], DataFrame]


def run_feature_job(
    source: DataFrame,
    table_root: str,
    fn: FeatureFn,
    primary_keys: str,
    timestamp_column: str,
    start: str | None = None,
    end: str | None = None,
    partition_by: list[str] | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Compute ``fn`` over ``source`` and merge it by key into the table at ``table_root``.

    With ``table_name`` (``database.table``), the result can be read under that name.
    """
    if not table_root:
        raise ValueError("an output table location is required")
    keys = parse_keys(primary_keys)
    result = fn(source, timestamp_column, start, end)
    table = KeyedTable(source.sparkSession, table_root)
    merged = table.create_or_merge(result, keys, partition_by)
    if table_name:
        table.publish(table_name)
    return merged


def product_features_fn(stopwords: DataFrame) -> FeatureFn:
    def fn(df: DataFrame, timestamp_column: str, start: str | None, end: str | None) -> DataFrame:
        return text_ops.product_description_features(df, stopwords, start, end, timestamp_column or "InvoiceDate")
    return fn


def _window_features_fn(features: FeatureFn, minutes: int) -> FeatureFn:
    """``features`` as the complete windows of known zips that end in (start, end].

    Rows are read from ``minutes``, the length of a window, before ``start``. An absent or empty bound
    is not applied; without ``end``, the windows still open after the last row are written too.
    """

    def fn(df: DataFrame, timestamp_column: str, start: str | None, end: str | None) -> DataFrame:
        first = (datetime.fromisoformat(start) - timedelta(minutes=minutes)).isoformat(sep=" ") if start else None
        found = features(df, timestamp_column, first, end).where(F.col("zip").isNotNull())
        if start:
            found = found.where(F.col(timestamp_column) > utc_instant(start))
        if end:
            found = found.where(F.col(timestamp_column) <= utc_instant(end))
        return found

    return fn


pickup_features_fn = _window_features_fn(TP.pickup_window_features, 60)
dropoff_features_fn = _window_features_fn(TP.dropoff_window_features, 30)


def _wall_day_range(df: DataFrame, column: str) -> tuple[str, str, str]:
    """Whole days covering the parsed invoice wall-clock dates, and a middle day."""
    day = parse_invoice_time(F.col(column)).cast("date")
    row = df.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    if row["lo"] is None:
        raise ValueError(f"no parseable values in {column}")
    lo = datetime(row["lo"].year, row["lo"].month, row["lo"].day)
    hi = datetime(row["hi"].year, row["hi"].month, row["hi"].day) + timedelta(days=1)
    mid = lo + timedelta(days=max(1, (hi - lo).days // 2))
    return lo.isoformat(sep=" "), mid.isoformat(sep=" "), hi.isoformat(sep=" ")


def feature_table_create_checked(spark: SparkSession, data_dir: str, primary_keys: str = "StockCode") -> DataFrame:
    """Create the product feature table if absent, after checking keys; return its rows."""
    feats = Inputs(spark, data_dir).product_features()
    return KeyedTable(spark, new_work_dir(spark, "product-features")).create(feats, primary_keys)


def product_feature_job(spark: SparkSession, data_dir: str, table_root: str | None = None,
                        start: str | None = None, end: str | None = None,
                        timestamp_column: str = "InvoiceDate", primary_keys: str = "StockCode",
                        table_name: str = "features.product_descriptions") -> DataFrame:
    """Compute product description features and merge them into the feature table by StockCode."""
    inp = Inputs(spark, data_dir)
    root = table_root or new_work_dir(spark, "product-features")
    return run_feature_job(inp.invoice_lines(), root, product_features_fn(inp.stopwords()), primary_keys,
                           timestamp_column, start, end, table_name=table_name)


def product_feature_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two runs over consecutive invoice-date ranges, the second merged into the first's table."""
    inp = Inputs(spark, data_dir)
    lines = inp.invoice_lines()
    d0, d1, d2 = _wall_day_range(lines, "InvoiceDate")
    root = new_work_dir(spark, "product-features")
    fn = product_features_fn(inp.stopwords())
    run_feature_job(lines, root, fn, "StockCode", "InvoiceDate", d0, d1)
    return run_feature_job(lines, root, fn, "StockCode", "InvoiceDate", d1, d2)


def _window_job(spark: SparkSession, data_dir: str, fn: FeatureFn, name: str, timestamp_column: str,
                start: str | None, end: str | None, table_root: str | None, table_name: str) -> DataFrame:
    root = table_root or new_work_dir(spark, name)
    trips = Inputs(spark, data_dir).taxi_trips()
    return run_feature_job(trips, root, fn, f"zip, {timestamp_column}", timestamp_column, start, end, ["yyyy_mm"], table_name)


def pickup_feature_job(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                       timestamp_column: str = "tpep_pickup_datetime", table_root: str | None = None,
                       table_name: str = "features.trip_pickups") -> DataFrame:
    """Pickup window features merged into a table keyed by (zip, window end).

    Runs with the same ``table_root`` add to one table. An absent ``start`` or ``end`` is not applied,
    so consecutive runs that cover all time give the same table as one run without bounds.
    """
    return _window_job(spark, data_dir, pickup_features_fn, "pickup-features", timestamp_column, start, end, table_root, table_name)


def dropoff_feature_job(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                        timestamp_column: str = "tpep_pickup_datetime", table_root: str | None = None,
                        table_name: str = "features.trip_dropoffs") -> DataFrame:
    """Dropoff window features merged into a table keyed by (zip, window end)."""
    return _window_job(spark, data_dir, dropoff_features_fn, "dropoff-features", timestamp_column, start, end, table_root, table_name)
