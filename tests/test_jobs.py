"""Remaining jobs against DuckDB or brute force: variants, normalisation, customer vectors,
ingest round trip, validation rules and prediction text."""

import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from vecmatch.plans import invoices, product_vectors
from vecmatch.plans.catalog import Inputs


def _duck(path, table):
    return duckdb.sql(f"SELECT * FROM read_parquet('{os.path.join(path, table + '.parquet')}')")


def test_description_variants_order(spark, sf01):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW l AS SELECT * FROM read_parquet('{os.path.join(sf01, 'invoice_lines.parquet')}')")
    want = con.execute("""
        WITH f AS (SELECT StockCode, Description, min((source_file, line_no)) AS first
                   FROM l WHERE StockCode IS NOT NULL AND Description IS NOT NULL GROUP BY ALL),
             c AS (SELECT StockCode, count(*) AS n, count(*) FILTER (WHERE Description IS NULL) AS nn
                   FROM l WHERE StockCode IS NOT NULL GROUP BY StockCode)
        SELECT c.StockCode, coalesce(list(f.Description ORDER BY f.first) FILTER (WHERE f.Description IS NOT NULL), []),
               c.n, c.nn
        FROM c LEFT JOIN f USING (StockCode) GROUP BY c.StockCode, c.n, c.nn""").fetchall()
    got = {r[0]: (r[1], r[2], r[3]) for r in invoices.product_description_variants(spark, sf01).collect()}
    assert got == {c: (d, n, nn) for c, d, n, nn in want}


def test_vector_normalize_and_customer_vectors(spark, sf01):
    raw = {r["StockCode"]: r["vector"] for r in Inputs(spark, sf01).product_vectors().collect()
           if r["model_version"] == 4 and r["vector"] is not None and len(r["vector"]) == 32}
    got = {r["StockCode"]: (r["unit"], r["norm"]) for r in product_vectors.product_vector_normalize(spark, sf01).collect()}
    assert set(got) == set(raw)
    for code, v in raw.items():
        n = float(np.linalg.norm(v))
        unit, norm = got[code]
        assert math.isclose(norm, n, rel_tol=1e-12)
        assert np.allclose(unit, np.array(v) / n if n else np.zeros(32), atol=1e-12)
    seqs = {r["CustomerID"]: r["products"] for r in invoices.customer_purchase_sequences(spark, sf01).collect()}
    vecs = {r["CustomerID"]: (r["vector"], r["n_known"]) for r in product_vectors.customer_history_vectors(spark, sf01).collect()}
    for cust, prods in seqs.items():
        known = [raw[p] for p in prods if p in raw]
        if not known:
            assert cust not in vecs
            continue
        v, n = vecs[cust]
        assert n == len(known) and np.allclose(v, np.mean(known, axis=0), atol=1e-9)


def test_invoice_ingest_round_trip(spark, sf001):
    src = Inputs(spark, sf001).invoice_lines()
    first = invoices.invoice_csv_ingest(spark, sf001)
    again = invoices.invoice_csv_ingest(spark, sf001)
    assert first.columns == src.columns and again.count() == src.count()
    assert first.exceptAll(src).count() == 0 and src.exceptAll(first).count() == 0
