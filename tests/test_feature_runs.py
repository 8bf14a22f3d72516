"""Incremental feature runs, refused writes and rejected rows."""

import time

import pytest
from pyspark.sql import functions as F

from vecmatch.functions.text import clean_text
from vecmatch.operators.prep import QUANTITY_PATTERN
from vecmatch.plans.feature_jobs import dropoff_feature_job, pickup_feature_job
from vecmatch.plans.product_vectors import product_vector_normalize
from vecmatch.plans.word_vectors import word_vectors_load
from vecmatch.sources.storage import exists, list_dirs


def test_consecutive_runs_equal_one_run(spark, sf001, scratch):
    a, b, c = "2023-03-01 00:00:00", "2023-03-11 00:00:00", "2023-03-21 00:00:00"
    pickup_feature_job(spark, sf001, a, b, table_root=f"{scratch}/two")
    two = pickup_feature_job(spark, sf001, b, c, table_root=f"{scratch}/two")
    one = pickup_feature_job(spark, sf001, a, c, table_root=f"{scratch}/one")
    assert one.count() > 0 and sorted(map(str, two.collect())) == sorted(map(str, one.collect()))
    named = spark.table("features.trip_pickups").select(*one.columns)
    assert sorted(map(str, named.collect())) == sorted(map(str, one.collect()))
    assert list_dirs(spark, f"{scratch}/two/_staging") == []


@pytest.mark.parametrize("job", [pickup_feature_job, dropoff_feature_job])
def test_runs_with_one_bound_cover_all_time(spark, sf001, scratch, job):
    middle = "2023-07-01 10:10:00"
    job(spark, sf001, end=middle, table_root=f"{scratch}/two")
    two = job(spark, sf001, start=middle, table_root=f"{scratch}/two")
    assert sorted(map(str, two.collect())) == sorted(map(str, job(spark, sf001).collect()))


def test_rejected_rows_are_stored_with_a_reason(spark, sf001, scratch):
    word_vectors_load(spark, sf001, f"{scratch}/words")
    product_vector_normalize(spark, sf001, out=f"{scratch}/products")
    for table in ("words", "products"):
        rejected = spark.read.parquet(f"{scratch}/{table}/rejected")
        assert rejected.count() > 0 and rejected.where("reason is null").count() == 0


def test_text_rules_on_odd_input(spark):
    start = time.time()
    text = "x" * 100_000
    assert spark.createDataFrame([(text,)], "t string").select(clean_text(F.col("t"))).first()[0] == text
    assert time.time() - start < 10
    typed = spark.createDataFrame([("12",), ("12\n",)], "q string").select(F.col("q").rlike(QUANTITY_PATTERN))
    assert [r[0] for r in typed.collect()] == [True, False]
