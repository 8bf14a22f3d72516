"""TF-IDF values, the blocked top-k kernel and the salted sparse join against brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecmatch.operators import embed, similarity
from vecmatch.operators import text as text_ops

DEMO = {
    0: "Blue mug with a blue lid",
    1: "Lid for the mug",
    2: "Garden lantern",
    3: "Tall blue garden chair",
    4: "The mug, a lid",
}
DEMO_STOPWORDS = {"with", "a", "for", "the", " "}


def _demo_corpus(spark):
    stop = spark.createDataFrame([(w,) for w in DEMO_STOPWORDS], "stopword string")
    docs = spark.createDataFrame(list(DEMO.items()), "id int, Description string")
    raw = docs.withColumn("raw", text_ops.tokens_of(F.col("Description")))
    return text_ops.remove_stopwords(raw, "raw", "tokens", stop, ["id"])


def _demo_weights():
    """TF-IDF by its formula: smoothed, unit length per text."""
    terms = {i: [t for t in text.lower().replace(",", "").split() if t not in DEMO_STOPWORDS] for i, text in DEMO.items()}
    weights = {}
    for i, own in terms.items():
        plain = {t: own.count(t) * (math.log((1 + len(DEMO)) / (1 + sum(t in o for o in terms.values()))) + 1) for t in own}
        length = math.sqrt(sum(x * x for x in plain.values()))
        weights |= {(i, t): x / length for t, x in plain.items()}
    return weights


def _demo_cosine(weights, i, j):
    return sum(x * weights.get((j, t), 0) for (k, t), x in weights.items() if k == i)


def test_tfidf_and_cosine_of_small_corpus(spark):
    w = embed.tfidf(embed.term_counts(_demo_corpus(spark), "id", "tokens"), "id", len(DEMO))
    want = _demo_weights()
    assert {(r["id"], r["term"]): r["weight"] for r in w.collect()} == pytest.approx(want)
    dots = similarity.sparse_dot(w.withColumnRenamed("id", "a"), w.withColumnRenamed("id", "b"), "a", "b", exclude_self=True)
    cosines = {(i, j): _demo_cosine(want, i, j) for i in DEMO for j in DEMO if i != j}
    assert {(r["a"], r["b"]): r["dot"] for r in dots.collect()} == pytest.approx({k: x for k, x in cosines.items() if x})


def _brute_topk(q, c, k, metric, exclude_self=False, skip_first=False, threshold=None):
    out = {}
    for qid, qv in q:
        scored = []
        for cid, cv in c:
            if exclude_self and qid == cid:
                continue
            a, b = np.array(qv), np.array(cv)
            if metric == "cosine":
                na, nb = np.linalg.norm(a), np.linalg.norm(b)
                s = 0.0 if na == 0 or nb == 0 else float(a @ b / (na * nb))
            else:
                s = float(((a - b) ** 2).sum())
            s = round(s, 6)
            if threshold is not None and (s < threshold if metric == "cosine" else s > threshold):
                continue
            scored.append((-s if metric == "cosine" else s, cid, s))
        scored.sort()
        if skip_first:
            scored = scored[1:]
        out[qid] = [(cid, s) for _, cid, s in (scored if k is None else scored[:k])]
    return out


@pytest.mark.parametrize("block", [3, 1024])
def test_dense_topk_matches_brute_force(spark, block):
    rnd = random.Random(5)
    # made-up vectors with exact duplicates (ties) and a zero vector
    base = [[rnd.choice([-1.0, 0.0, 1.0, 2.0]) for _ in range(4)] for _ in range(20)]
    base[3] = list(base[1])
    base[7] = list(base[1])
    base[9] = [0.0] * 4
    items = [(f"p{i:02d}", v) for i, v in enumerate(base)]
    df = spark.createDataFrame(items, "id string, vector array<double>")
    for metric, kw in [("cosine", {}), ("cosine", {"exclude_self": True}), ("cosine", {"skip_first": True}),
                       ("l2sq", {"threshold": 3.0}), ("cosine", {"threshold": 0.5})]:
        got = similarity.dense_topk(df, df, "id", "id", metric=metric, k=3, block_size=block, **kw).collect()
        by_q = {}
        for r in sorted(got, key=lambda r: (r["q0"], r["rank"])):
            by_q.setdefault(r["q0"], []).append((r["c0"], r["score"]))
        want = _brute_topk(items, items, 3, metric, **kw)
        assert by_q == {k: v for k, v in want.items() if v}, (metric, kw)


def test_all_pairs_count_and_symmetry(spark):
    rnd = random.Random(1)
    items = [(f"x{i}", [rnd.uniform(-1, 1) for _ in range(5)]) for i in range(9)]
    df = spark.createDataFrame(items, "id string, vector array<double>")
    pairs = similarity.dense_candidates(df, df, "id", "id", block_size=4).collect()
    assert len(pairs) == 81
    s = {(r["q0"], r["c0"]): r["score"] for r in pairs}
    assert all(abs(s[(a, b)] - s[(b, a)]) < 1e-12 for a, b in s)
    assert all(s[(a, a)] == 1.0 for a, _ in items)


def test_salted_sparse_dot_equals_plain(spark, monkeypatch):
    rnd = random.Random(2)
    rows = []
    for d in range(40):
        for t in rnd.sample(["hot", "a", "b", "c", "d", "e"], 3) + ["hot"]:
            rows.append((d, t, rnd.uniform(0.1, 1.0)))
    w = spark.createDataFrame(rows, "id int, term string, weight double").dropDuplicates(["id", "term"])
    plain = {(r[0], r[1]): r[2] for r in similarity.sparse_dot(w, w.withColumnRenamed("id", "b"), "id", "b").collect()}
    monkeypatch.setattr(similarity, "SALT_CHUNK", 3)
    salted = {(r[0], r[1]): r[2] for r in similarity.sparse_dot(w, w.withColumnRenamed("id", "b"), "id", "b").collect()}
    assert plain.keys() == salted.keys()
    assert all(math.isclose(plain[k], salted[k], rel_tol=1e-12) for k in plain)


def test_ngrams_and_vocabulary(spark):
    docs = spark.createDataFrame([("A", ["red", "mug", "red", "mug"]), ("B", ["red"]), ("C", [""])],
                                 "id string, tokens array<string>")
    grams = {(r[0], r[1]): r[2] for r in embed.ngram_counts(docs, "id", "tokens", 1, 2).collect()}
    assert grams == {("A", "red"): 2, ("A", "mug"): 2, ("A", "red mug"): 2, ("A", "mug red"): 1, ("B", "red"): 1}
    vocab = {r["token"]: (r["occurrences"], r["n_products"]) for r in embed.vocabulary(docs, "id", "tokens", 1).collect()}
    assert vocab == {"red": (3, 2), "mug": (2, 1), "": (1, 1)}


def test_minhash_near_duplicates_against_brute_force(spark):
    from itertools import combinations

    from vecmatch.operators.lsh import near_duplicate_sets

    rnd = random.Random(9)
    vocab = [f"w{i}" for i in range(30)]
    docs = []
    for d in range(60):
        base = rnd.sample(vocab, 6)
        docs.append((f"d{d:02d}", base))
        if d % 3 == 0:  # a near copy: one word swapped, plus repeats
            docs.append((f"e{d:02d}", base[:5] + [rnd.choice(vocab)] + base[:2]))
        if d % 10 == 0:  # an exact copy in another order
            docs.append((f"f{d:02d}", list(reversed(base))))
    docs.append(("z00", []))
    docs.append(("z01", []))
    df = spark.createDataFrame(docs, "id string, tokens array<string>")
    got = {(r[0], r[1]): r[2] for r in near_duplicate_sets(df, "id", "tokens", 0.8).collect()}
    want = {}
    for (a, ta), (b, tb) in combinations(sorted(docs), 2):
        sa, sb = set(ta), set(tb)
        j = len(sa & sb) / len(sa | sb) if sa | sb else 0.0
        if j >= 0.8:
            want[(a, b)] = round(j, 6)
    assert all(want.get(k) == v for k, v in got.items())  # nothing below the threshold, exact values
    assert len(set(got) & set(want)) >= 0.95 * len(want) and want


def test_duplicate_description_groups(spark, tmp_path):
    from vecmatch.plans import product_text
    from vecmatch.operators import text as text_ops

    cols = text_ops.INVOICE_CSV_COLUMNS + ["source_file", "line_no"]
    # made-up invoice lines: A and B share a description, C differs only in word order
    rows = [(str(i), code, desc, "1", "1/2/23 9:00", "1.0", "7", "UK", "f1", i)
            for i, (code, desc) in enumerate([("A", "RED MUG"), ("B", "red  mug"), ("C", "MUG RED"), ("D", "RED MUG ")])]
    lines = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols[:-1]) + ", line_no bigint")
    lines.write.parquet(str(tmp_path / "invoice_lines.parquet"))
    spark.createDataFrame([("the",)], "stopword string").write.parquet(str(tmp_path / "stopword_lines.parquet"))
    got = [(r["tokens"], r["codes"], r["n_codes"]) for r in product_text.duplicate_description_products(spark, str(tmp_path)).collect()]
    assert got == [(["red", "mug"], ["A", "B", "D"], 3)]


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.8, 0.95])
def test_prefix_filtered_dot_is_exact(spark, threshold):
    rnd = random.Random(int(threshold * 100))
    vocab = ["common"] * 6 + [f"t{i}" for i in range(25)]
    rows = []
    for d in range(80):
        terms = set(rnd.sample(vocab, rnd.randint(1, 5)))
        raw = {t: rnd.uniform(0.1, 2.0) * (0.2 if t == "common" else 1.0) for t in terms}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        rows += [(d, t, v / norm) for t, v in raw.items()]
    w = spark.createDataFrame(rows, "id int, term string, weight double")
    right = w.withColumnRenamed("id", "b")
    full = {(r[0], r[1]): r[2] for r in similarity.sparse_dot(w, right, "id", "b").collect()}
    pruned = {(r[0], r[1]): r[2] for r in similarity.sparse_dot_above(w, right, "id", "b", threshold).collect()}
    want = {k for k, v in full.items() if v >= threshold}
    assert want <= set(pruned)
    assert all(math.isclose(pruned[k], full[k], rel_tol=1e-12) for k in want)


@pytest.mark.parametrize("k", [1, 3, 5])
def test_sparse_topk_equals_brute_force(spark, k):
    rnd = random.Random(k)
    vocab = ["hot"] * 8 + ["warm"] * 4 + [f"t{i}" for i in range(20)]
    rows = []
    for d in range(90):
        terms = set(rnd.sample(vocab, rnd.randint(1, 5)))
        raw = {t: rnd.choice([0.5, 1.0, 1.5]) for t in terms}  # coarse weights make ties
        norm = math.sqrt(sum(v * v for v in raw.values()))
        rows += [(d, t, v / norm) for t, v in raw.items()]
    w = spark.createDataFrame(rows, "id int, term string, weight double")
    right = w.withColumnRenamed("id", "b")

    def top(pairs):
        scored = pairs.withColumn("score", F.round("dot", 6)).where(F.col("score") > 0)
        ranked = similarity.rank_within(scored, ["id"], "score", ["b"], True, k)
        return sorted((r["id"], r["rank"], r["b"], r["score"]) for r in ranked.collect())

    full = similarity.sparse_dot(w, right, "id", "b", exclude_self=True)
    fast = similarity.sparse_topk(w, right, "id", "b", k, exclude_self=True)
    assert top(fast) == top(full)


def test_sparse_topk_auto_switches_plans(spark, monkeypatch):
    rows = [(d, t, 1 / math.sqrt(2)) for d in range(30) for t in ("hot", f"t{d % 7}")]
    w = spark.createDataFrame(rows, "id int, term string, weight double")
    right = w.withColumnRenamed("id", "b")
    assert similarity.term_join_pairs(w, right) == 30 * 30 + sum(c * c for c in [5, 5, 4, 4, 4, 4, 4])
    plain = similarity.sparse_topk_auto(w, right, "id", "b", 3, exclude_self=True)
    monkeypatch.setattr(similarity, "PAIR_BUDGET_PER_DOC", 1)
    pruned = similarity.sparse_topk_auto(w, right, "id", "b", 3, exclude_self=True)

    def top(pairs):
        ranked = similarity.rank_within(pairs.withColumn("score", F.round("dot", 6)), ["id"], "score", ["b"], True, 3)
        return sorted((r["id"], r["rank"], r["b"], r["score"]) for r in ranked.collect())

    assert top(plain) == top(pruned)


def test_scores_of_a_block_pair_come_in_pieces():
    import pyarrow as pa

    def side(name, vectors, n):
        return pa.RecordBatch.from_pydict({name: [f"{i:04d}" for i in range(n)], vectors: [[float(i), 1.0] for i in range(n)]})

    spec = similarity._Spec("dot", None, None, True, True, False, 1, 1)
    pieces = list(similarity._score_block(side("q0", "qv", 300), side("c0", "cv", 200), spec))
    assert max(p.num_rows for p in pieces) <= similarity.SLICE * 200
    got = {(int(r["q0"]), int(r["c0"])): r["score"] for p in pieces for r in p.to_pylist()}
    assert got == {(i, j): i * j + 1.0 for i in range(300) for j in range(200)}


def test_rows_of_large_tables_are_not_copied_more_often():
    assert [similarity._n_blocks(n, 1024) for n in (1, 1024, 5000, 37_000, 240_000)] == [1, 1, 5, 16, 16]
    assert similarity._n_blocks(1_000_000, 1024) == 62  # blocks stay bounded
