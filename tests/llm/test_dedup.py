import hashlib
import random
import re

import numpy as np
import pytest

from vecmatch.llm.exact_dedup import deduplicate
from vecmatch.llm.fuse_filter import FuseFilter
from vecmatch.llm.near_dedup import BKTree, fingerprint_links, near_duplicates, simhash, spanning_links
from vecmatch.operators.components import connected_components


@pytest.mark.parametrize("n", [0, 1, 2, 3, 50, 1000, 70_000])
def test_filter_holds_every_key_and_few_others(n):
    keys = np.random.default_rng(n).integers(0, 2**64, n, np.uint64)
    made = FuseFilter.from_bytes(FuseFilter.build(keys).to_bytes())
    assert made.contains(keys).all()
    others = np.random.default_rng(n + 1).integers(0, 2**64, 20_000, np.uint64)
    assert made.contains(others).mean() < 0.01
    assert n < 70_000 or len(made.table) < 1.3 * n  # small filters pay for whole segments


@pytest.mark.parametrize("known_until", [-1, 3, 7, 100])
def test_smallest_id_of_equal_texts_stays(spark, known_until):
    texts = ["a  b", "a\tb", None, "", "c", "a b", "C", "c", "long " * 20_000, "long\n" * 20_000, " c"]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    want = {
        (i, norm.index(t), norm.count(t), norm.index(t) == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(norm)
    }
    assert set(map(tuple, deduplicate(docs, known_until).collect())) == want


def test_exact_dedup_of_nothing_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "x"), (4, "x"), (None, "y")], "doc_id long, text string")
    assert deduplicate(docs.limit(0), 0).collect() == []
    got = {(r["doc_id"], r["text_sha256"][:4]): (r["keep_id"], r["group_size"], r["kept"]) for r in deduplicate(docs, 9).collect()}
    x, y = (hashlib.sha256(t.encode()).hexdigest()[:4] for t in "xy")
    assert got == {(None, x): (4, 2, False), (4, x): (4, 2, True), (None, y): (None, 1, True)}


def test_one_id_with_two_texts(spark):
    docs = spark.createDataFrame([(9, "x"), (9, "y"), (4, "x")], "doc_id long, text string")
    for known_until in (0, 5, 20):
        got = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in deduplicate(docs, known_until).collect()}
        assert got == {(9, 4, 2, False), (4, 4, 2, True), (9, 9, 1, True)}


def test_known_texts_are_found_through_the_filters(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"text {i % 50}") for i in range(100)], "doc_id long, text string")
    assert deduplicate(docs, 49).where("kept").count() == 50
    monkeypatch.setattr(FuseFilter, "contains", lambda self, keys: np.zeros(len(keys), bool))
    assert deduplicate(docs, 49).where("kept").count() > 50


def _components(values, radius):
    root = list(range(len(values)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in range(len(values)):
        for j in range(i):
            if (int(values[i]) ^ int(values[j])).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(values))]


def _clustered(n, seed):
    """Distinct fingerprints, many of them a few bits from another."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64)]
    while len(set(values)) < n:
        base = rng.choice(values) if rng.random() < 0.7 else rng.getrandbits(64)
        values.append(base ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(4))}))
    return np.array(sorted(set(values)), np.uint64)


def test_tree_search_finds_all_within_the_radius():
    values = _clustered(300, 1)
    found = {(node, int(x)) for node, near in BKTree(values).links(2) for x in near}
    assert found == {(i, j) for i in range(len(values)) for j in range(len(values)) if (int(values[i]) ^ int(values[j])).bit_count() <= 2}
    links = list(spanning_links(values, 2))
    assert len(links) == len(values) - len(set(_components(values, 2)))


@pytest.mark.parametrize("shard_size", [10_000, 3])
@pytest.mark.parametrize("radius", [1, 2, 3])
def test_links_connect_what_brute_force_connects(spark, radius, shard_size):
    values = _clustered(250, radius)
    rows = spark.createDataFrame([(i, int(v)) for i, v in enumerate(values.view(np.int64))], "node long, bits long")
    got = connected_components(fingerprint_links(rows, radius, shard_size), "a", "b").collect()
    root = {r["node"]: r["component"] for r in got}
    assert [root.get(i, i) for i in range(len(values))] == _components(values, radius)


def test_near_duplicates_with_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(4000))
    texts = [(5, long), (2, long.upper().lower() + " end"), (9, None), (7, " \n"), (3, "one two"), (8, "ONE\ttwo"), (None, long), (3, "one two")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, bits string")
    got = {(r["doc_id"], r["fingerprint"]): r["component_id"] for r in near_duplicates(docs).collect()}
    assert got[(9, "0" * 16)] == got[(7, "0" * 16)] == 7
    assert got[(8, f"{simhash('one two'):016x}")] == 3
    assert got[(None, f"{simhash(long):016x}")] == got[(5, f"{simhash(long):016x}")]
    assert near_duplicates(docs.limit(0)).collect() == []
