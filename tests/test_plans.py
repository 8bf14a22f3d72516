"""Shape of the physical plans: built-in expressions, pushed filters, partial top-k."""

import re

import pytest
from pyspark.sql import functions as F

from vecmatch.operators import temporal as TP
from vecmatch.operators.prep import description_variants
from vecmatch.operators.text import INVOICE_CSV_COLUMNS, product_description_features
from vecmatch.plans import invoices, product_text, trips, word_vectors
from vecmatch.plans.catalog import Inputs, current_vectors


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_and_time_operators_stay_in_the_jvm(spark, sf001):
    for df in (product_text.description_clean(spark, sf001), product_text.product_description_features(spark, sf001),
               trips.trip_time_features(spark, sf001), trips.pickup_window_features(spark, sf001)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_filters_reach_the_scan(spark, sf001):
    taxi = Inputs(spark, sf001).taxi_trips()
    windows = TP.pickup_window_features(taxi, "tpep_pickup_datetime", "2023-03-01", "2023-04-01")
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in _plan(windows)
    cur = current_vectors(Inputs(spark, sf001).product_vectors())
    plan = _plan(cur)
    assert "EqualTo(model_version,4)" in plan and "ReadSchema: struct<StockCode:string,model_version:int,vector:array<double>>" in plan


def test_topk_is_a_partial_window_limit(spark, sf001):
    plan = _plan(product_text.similar_products_tfidf_top5(spark, sf001))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [
    invoices.product_description_variants,
    product_text.description_ngram_counts,
    product_text.description_term_counts,
    product_text.description_tfidf,
    product_text.description_vocabulary,
    word_vectors.text_embedding_dispatch,
])
def test_invoice_lines_are_combined_by_hash_before_any_sort(spark, sf001, job):
    lines = _plan(job(spark, sf001)).splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and "StockCode" in line]
    assert scans
    for scan in scans:
        above = next(line for line in reversed(lines[:scan]) if "Aggregate" in line or "Sort " in line)
        assert "HashAggregate" in above and "ObjectHash" not in above


def test_last_descriptions_need_no_row_per_file(spark, sf001):
    grouped = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", _plan(product_text.product_description_features(spark, sf001)))
    assert grouped and all("Description" in keys and "source_file" not in keys for keys in grouped)


def test_last_line_of_a_product_by_file_then_by_any_line_number(spark):
    rows = [("1", "OLD", "a", 2**63 - 1), ("1", "NEW", "b", -(2**63)), ("2", "NEW", "b", 10), ("2", "OLD", "b", 9), ("2", "OLD", None, 11),
            ("3", "NEW", "a", -5), ("3", "OLD", "a", None)]
    made = spark.createDataFrame(rows, "StockCode string, Description string, source_file string, line_no long")
    lines = made.withColumns({c: F.lit("1") for c in INVOICE_CSV_COLUMNS if c not in made.columns})
    last = product_description_features(lines, spark.createDataFrame([(" ",)], "stopword string"))
    assert {r["StockCode"]: r["Description"] for r in last.collect()} == {"1": "NEW", "2": "NEW", "3": "NEW"}


def test_searches_make_product_descriptions_once(spark, sf001):
    _, _, descriptions = word_vectors._search_corpora(spark, sf001)
    assert descriptions.is_cached


def test_last_description_and_first_appearance_over_several_files(spark):
    rows = [("1", "RED", "a", 9), ("1", "BLUE", "b", 1), ("1", "RED", "b", 2), ("1", None, "b", 3), ("1", "GREEN", "a", 2), ("2", "RED", "a", 1)]
    made = spark.createDataFrame(rows, "StockCode string, Description string, source_file string, line_no long")
    lines = made.withColumns({c: F.lit("1") for c in INVOICE_CSV_COLUMNS if c not in made.columns})
    stopwords = spark.createDataFrame([(" ",)], "stopword string")
    last = {r["StockCode"]: r["Description"] for r in product_description_features(lines, stopwords).collect()}
    assert last == {"1": "RED", "2": "RED"}
    got = {r["StockCode"]: tuple(r)[1:] for r in description_variants(lines).collect()}
    assert got == {"1": (["GREEN", "RED", "BLUE"], 5, 1), "2": (["RED"], 1, 0)}
