import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from vecmatch.llm import spelling_variants
from vecmatch.llm.spelling_variants import close_pairs, one_edit, word_counts

letters = st.text("abé", min_size=1, max_size=6)


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@given(letters, letters)
def test_one_edit_against_its_definition(a, b):
    rows = [np.frombuffer(w.encode("latin-1"), np.uint8)[None] for w in (a, b)]
    assert one_edit(*rows).tolist() == [_one_edit(a, b)]


@given(st.lists(st.text("abcé", min_size=4, max_size=4), unique=True, min_size=1), st.lists(st.text("abcé", min_size=5, max_size=5), unique=True, min_size=1))
def test_blocks_against_all_pairs(short, long):
    def pairs(a, b):
        i, j = close_pairs([w.encode("latin-1") for w in a], b and [w.encode("latin-1") for w in b])
        return sorted(zip(i.tolist(), j.tolist()))

    assert pairs(short, None) == [(i, j) for i in range(len(short)) for j in range(i + 1, len(short)) if _one_edit(short[i], short[j])]
    assert pairs(long, short) == [(i, j) for i in range(len(long)) for j in range(len(short)) if _one_edit(long[i], short[j])]


def _brute_force(texts, min_length, min_count, ratio):
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in runs.items() if len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if _one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: f for w, f in form.items() if n[f] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("block_letters", [1 << 18, 64])
def test_variants_against_brute_force(spark, monkeypatch, block_letters):
    monkeypatch.setattr(spelling_variants, "BLOCK_LETTERS", block_letters)
    rng = random.Random(4)
    words = ["".join(rng.choice("aerstÉé") for _ in range(rng.randrange(4, 8))) for _ in range(150)]
    words += ["station", "statoin", "statio", "stations", "Station", "stationn", "l" * 5000, "l" * 4999]
    texts = [None, "", "12 _ 字station字", *(" ".join(rng.choices(words, [3 ** (i % 9) for i in range(len(words))], k=200)) for _ in range(60))]
    texts += ["l" * 5000 + "-" + "l" * 4999] * 3
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = spelling_variants.spelling_variants(docs, min_length=5, min_count=2, ratio=2).collect()
    want = _brute_force(texts, 5, 2, 2)
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert any(r["root"] != r["form"] for r in got if r["form"])


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("1 2",)], "text string")
    assert spelling_variants.spelling_variants(docs).collect() == []
    assert word_counts(docs.limit(0)).collect() == []
