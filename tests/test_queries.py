"""Named jobs on the sf0.01 tables against DuckDB SQL and brute-force Python versions."""

import math
import os
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from reference_rules import py_clean

from vecmatch.plans import feature_jobs, invoices, oracle, product_text, product_vectors, trips, word_vectors

TABLES = ["invoice_lines", "taxi_trips", "fare_scores", "product_vectors", "search_requests",
          "match_judgments", "stopword_lines", "vector_file_lines"]


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf01, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 5)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.mark.parametrize("name, job", [
    ("invoice_null_profile", invoices.invoice_null_profile),
    ("basket_cooccurrence_top_partners", invoices.basket_cooccurrence_top_partners),
    ("stopword_table_ingest", invoices.stopword_table_ingest),
    ("trip_valid_range_filter", trips.trip_valid_range_filter),
    ("fare_weighted_mse", trips.fare_weighted_mse),
    ("pickup_window_features", trips.pickup_window_features),
    ("product_holdout_split", invoices.product_holdout_split),
    ("judged_pair_cosine", product_vectors.judged_pair_cosine),
    ("description_clean", product_text.description_clean),
    ("description_clean_nospace", product_text.description_clean_nospace),
    ("description_term_counts", product_text.description_term_counts),
    ("description_tfidf", product_text.description_tfidf),
    ("description_vocabulary", product_text.description_vocabulary),
    ("similar_products_tfidf_top5", product_text.similar_products_tfidf_top5),
    ("trip_time_features", trips.trip_time_features),
    ("dropoff_window_features", trips.dropoff_window_features),
    ("fare_regression_metrics", trips.fare_regression_metrics),
    ("judged_pair_euclidean", product_vectors.judged_pair_euclidean),
    ("product_cosine_all_pairs", product_vectors.product_cosine_all_pairs),
    ("item_recommend_all", product_vectors.item_recommend_all),
    ("trip_pickup_feature_asof", trips.trip_pickup_feature_asof),
    ("pickup_feature_job", feature_jobs.pickup_feature_job),
    ("dropoff_feature_job", feature_jobs.dropoff_feature_job),
    ("trip_feature_training_set", trips.trip_feature_training_set),
    ("product_euclidean_all_pairs", product_vectors.product_euclidean_all_pairs),
    ("product_index_search", product_vectors.product_index_search),
    ("product_index_search_l2", product_vectors.product_index_search_l2),
    ("product_vector_recommend", product_vectors.product_vector_recommend),
    ("description_near_duplicates", product_text.description_near_duplicates),
    ("search_text_similarity", word_vectors.search_text_similarity),
    ("search_text_distance", word_vectors.search_text_distance),
    ("search_topk_products", word_vectors.search_topk_products),
    ("invoice_typed_validation", invoices.invoice_typed_validation),
    ("match_classifier_metrics", trips.match_classifier_metrics),
    ("customer_history_recommend", product_vectors.customer_history_recommend),
    ("customer_recent_history_recommend", product_vectors.customer_recent_history_recommend),
])
def test_against_duckdb(spark, sf01, duck, name, job):
    sql = oracle.ORACLE_SQL[name]
    got = job(spark, sf01)
    want = duck.execute(sql).fetchall()
    cols = [d[0] for d in duck.description]
    assert cols == got.columns
    assert _bag(got.collect()) == _bag(want)


def test_description_clean_matches_python(spark, sf01):
    got = {r[0]: r[1] for r in product_text.description_clean(spark, sf01).collect()}
    assert got and all(py_clean(k) == v for k, v in got.items())
    nospace = {r[0]: r[1] for r in product_text.description_clean_nospace(spark, sf01).collect()}
    assert all(py_clean(k, nospace=True) == v for k, v in nospace.items())


def _features_py(duck):
    stop = {r[0] if r[0] is not None else "" for r in duck.execute("SELECT stopword FROM stopword_lines").fetchall()} | {" "}
    rows = duck.execute("""
        SELECT StockCode, Description FROM invoice_lines
        WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND Description IS NOT NULL AND Quantity IS NOT NULL
          AND InvoiceDate IS NOT NULL AND UnitPrice IS NOT NULL AND CustomerID IS NOT NULL AND Country IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY StockCode ORDER BY source_file DESC, line_no DESC) = 1
    """).fetchall()
    return {code: (desc, [t for t in py_clean(desc).split(" ") if t not in stop]) for code, desc in rows}


def test_product_features_match_python(spark, sf01, duck):
    want = _features_py(duck)
    got = {r[0]: (r[1], r[2]) for r in product_text.product_description_features(spark, sf01).collect()}
    assert got == want


def test_tfidf_top5_matches_brute_force(spark, sf01, duck):
    import regex

    feats = _features_py(duck)
    n = len(feats)
    counts = {c: Counter(regex.findall(r"[\p{L}\p{N}_]+", " ".join(toks).lower())) for c, (_, toks) in feats.items()}
    df = Counter(t for cnt in counts.values() for t in cnt)
    vecs = {}
    for c, cnt in counts.items():
        raw = {t: k * (math.log((1 + n) / (1 + df[t])) + 1) for t, k in cnt.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        vecs[c] = {t: v / norm for t, v in raw.items()} if norm else {}
    inverted = defaultdict(list)
    for c, v in vecs.items():
        for t, w in v.items():
            inverted[t].append((c, w))
    want = []
    for a, va in vecs.items():
        scores = Counter()
        for t, w in va.items():
            for b, wb in inverted[t]:
                if b != a:
                    scores[b] += w * wb
        ranked = sorted(((-round(s, 6), b) for b, s in scores.items() if round(s, 6) > 0))[:5]
        want += [(a, i + 1, b, feats[b][0], -s) for i, (s, b) in enumerate(ranked)]
    got = product_text.similar_products_tfidf_top5(spark, sf01).collect()
    assert _bag(got) == _bag(want)


def test_vector_recommend_matches_numpy(spark, sf01, duck):
    rows = duck.execute("SELECT StockCode, vector FROM product_vectors WHERE model_version = 4 AND vector IS NOT NULL "
                        "AND len(vector) = 32").fetchall()
    codes = [r[0] for r in rows]
    m = np.array([r[1] for r in rows], dtype=float)
    nrm = np.linalg.norm(m, axis=1)
    u = np.divide(m, nrm[:, None], out=np.zeros_like(m), where=nrm[:, None] > 0)
    s = np.round(u @ u.T, 6)
    want = {}
    for i, c in enumerate(codes):
        order = sorted(range(len(codes)), key=lambda j: (-s[i, j], codes[j]))[1:6]
        want[c] = [(codes[j], float(s[i, j])) for j in order]
    got = defaultdict(list)
    for r in sorted(product_vectors.product_vector_recommend(spark, sf01).collect(), key=lambda r: (r[0], r[1])):
        got[r["StockCode"]].append((r["match_code"], r["score"]))
    assert dict(got) == want


def test_purchase_sequences_match_duckdb(spark, sf01, duck):
    want = duck.execute("""
        WITH l AS (
          SELECT DISTINCT source_file, line_no, CustomerID, StockCode, InvoiceNo,
                 try_strptime(InvoiceDate, '%m/%d/%y %H:%M') AS ts
          FROM invoice_lines)
        SELECT CustomerID, list(StockCode ORDER BY ts, InvoiceNo, StockCode, source_file, line_no)
        FROM l WHERE CustomerID IS NOT NULL AND StockCode IS NOT NULL AND ts IS NOT NULL
          AND NOT starts_with(InvoiceNo, 'C')
        GROUP BY CustomerID""").fetchall()
    got = {r["CustomerID"]: (r["products"], r["last_ten"], r["n_purchases"])
           for r in invoices.customer_purchase_sequences(spark, sf01).collect()}
    assert got == {c: (p, p[-10:], len(p)) for c, p in want}


def test_ngram_counts_match_python(spark, sf01, duck):
    import regex

    want = Counter()
    for code, (_, toks) in _features_py(duck).items():
        terms = regex.findall(r"[\p{L}\p{N}_]+", " ".join(toks).lower())
        for n in (1, 2):
            for i in range(len(terms) - n + 1):
                want[(code, " ".join(terms[i:i + n]))] += 1
    got = {(r[0], r[1]): r[2] for r in product_text.description_ngram_counts(spark, sf01).collect()}
    assert got == dict(want)
