"""Word-vector jobs on the sf0.001 tables against plain-Python versions."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.feature import StopWordsRemover
from reference_rules import py_clean

from vecmatch.plans import product_text, word_vectors
from vecmatch.plans.catalog import Inputs

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
WS = re.compile(r"[\s\x0b\x1c-\x1f\x85   -     　]+")


def py_word_vectors(lines):
    header = dict(lines)[1].split()
    dim = int(header[1])
    out = {}
    for no, line in sorted(lines):
        if no == 1:
            continue
        f = WS.split(WS.sub(" ", line).strip()) if line else []
        if len(f) < 2 or f[0] == "" or len(f) - 1 != dim or not all(NUMBER.match(x) for x in f[1:]):
            continue
        vals = [float(x) for x in f[1:]]
        if not all(math.isfinite(v) for v in vals):
            continue
        out.setdefault(f[0], vals)
    return out, dim


@pytest.fixture(scope="module")
def wv(spark, sf001):
    lines = [(r["line_no"], r["line"]) for r in Inputs(spark, sf001).vector_file_lines().collect()]
    return py_word_vectors(lines)


def _close(a, b):
    return len(a) == len(b) and all(abs(x - y) <= 1e-9 for x, y in zip(a, b))


def test_word_vectors_load(spark, sf001, wv):
    got = {r["word"]: r["vector"] for r in word_vectors.word_vectors_load(spark, sf001).collect()}
    assert got == wv[0]


def test_export_reloads_identically(spark, sf001, wv):
    lines = [(r["line_no"], r["line"]) for r in word_vectors.word_vectors_export(spark, sf001).collect()]
    assert dict(lines)[1] == f"{len(wv[0])} {wv[1]}"
    words = [dict(lines)[i].split(" ")[0] for i in range(2, len(lines) + 1)]
    assert words == sorted(words)
    assert py_word_vectors(lines)[0] == wv[0]


def test_pooled_description_vectors(spark, sf001, wv):
    vecs, dim = wv
    feats = {r[0]: r[2] for r in product_text.product_description_features(spark, sf001).collect()}
    unk = {r["StockCode"]: r["vector"] for r in word_vectors.description_vectors_unk(spark, sf001).collect()}
    inference = {r["StockCode"]: r["prediction"] for r in word_vectors.product_embedding_inference(spark, sf001).collect()}
    for code, toks in feats.items():
        known = [vecs[t] for t in toks if t in vecs]
        mean = list(np.mean(known, axis=0)) if known else None
        assert _close(unk[code], mean if known else vecs["unk"]), code
        assert _close(inference[code], mean if known else [0.0] * dim), code


def test_length_mean_vectors(spark, sf001, wv):
    vecs, dim = wv
    stop = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")}
    got = {(r[0], r[1]): r[2] for r in word_vectors.description_vectors_length_mean(spark, sf001).collect()}
    for (code, desc), v in got.items():
        toks = [t for t in re.findall(r"[A-Za-z0-9_]+", desc.lower()) if t not in stop]
        total = np.sum([vecs[t] for t in toks if t in vecs], axis=0) if any(t in vecs for t in toks) else np.zeros(dim)
        want = list(total / len(toks)) if toks else [0.0] * dim
        assert _close(v, want), (code, desc)


def _cos(a, b):
    a, b = np.array(a), np.array(b)
    na, nb = np.linalg.norm(a), np.linalg.norm(b)
    return 0.0 if na == 0 or nb == 0 else round(float(a @ b / (na * nb)), 6)


def test_similar_products_batch(spark, sf001):
    rows = word_vectors.similar_products_batch(spark, sf001).collect()
    emb = {r["StockCode"]: r["prediction"] for r in rows}
    for r in rows:
        cands = sorted(((-_cos(r["prediction"], v), c) for c, v in emb.items() if c != r["StockCode"]))
        want = [(c, -s) for s, c in cands if -s > 0][:5]
        assert [(x["doc"], x["score"]) for x in r["similar_products"]] == want


def test_keyword_recommend_and_synonyms(spark, sf001, wv):
    vecs, _ = wv
    got = word_vectors.keyword_recommend(spark, sf001).collect()
    per_q = defaultdict(list)
    for r in got:
        per_q[r["query_text"]].append((r["rank"], r["StockCode"], r["Description"], r["score"]))
    products = {(r[0], r[1]) for r in product_text.description_regex_tokens(spark, sf001).collect()}
    assert all(len(v) == len(products) for v in per_q.values())
    for q, ranked in list(per_q.items())[:20]:
        ranks = [x[0] for x in sorted(ranked)]
        assert ranks == list(range(1, len(products) + 1))
        ordered = [x[1:] for x in sorted(ranked)]
        assert ordered == sorted(ordered, key=lambda x: (-x[2], x[0], x[1]))
    syn = word_vectors.word_synonyms(spark, sf001).collect()
    by_word = defaultdict(list)
    for r in syn:
        by_word[r["query_word"]].append((r["rank"], r["word"], r["similarity"]))
    for w, lst in list(by_word.items())[:10]:
        cands = sorted((-_cos(vecs[w], v), o) for o, v in vecs.items() if o != w)[:5]
        assert [(x[1], x[2]) for x in sorted(lst)] == [(o, -s) for s, o in cands]
