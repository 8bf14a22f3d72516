"""Trained models: exact vocabularies, finite vectors of the right size, a useful regression."""

import math
from collections import Counter

import numpy as np
from vecmatch.plans.catalog import Inputs


def _cos(a, b):
    a, b = np.array(a), np.array(b)
    return float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b)))


def _cooccurring_beat_random(vectors, lists, n_pairs=200):
    import itertools
    import random

    pairs = Counter()
    for items in lists:
        known = sorted({t for t in items if t in vectors})
        pairs.update(itertools.combinations(known, 2))
    top = [p for p, _ in pairs.most_common(n_pairs)]
    rnd = random.Random(0)
    keys = sorted(vectors)
    random_pairs = [tuple(rnd.sample(keys, 2)) for _ in range(n_pairs)]
    return np.mean([_cos(vectors[a], vectors[b]) for a, b in top]) > np.mean(
        [_cos(vectors[a], vectors[b]) for a, b in random_pairs])


def test_projection_keeps_neighbours_close(spark, sf01):
    from vecmatch.plans import product_vectors
    from vecmatch.plans.catalog import current_vectors

    xy = {r[0]: (r[1], r[2]) for r in product_vectors.product_vector_projection_2d(spark, sf01).collect()}
    vec = {r[0]: r[1] for r in current_vectors(Inputs(spark, sf01).product_vectors()).collect()}
    codes = sorted(vec)
    x = np.array([vec[c] for c in codes])
    y = np.array([xy[c] for c in codes])
    assert np.isfinite(y).all()
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    m = ((y[:, None, :] - y[None, :, :]) ** 2).sum(-1)
    rng = np.random.default_rng(0)
    wins = []
    for i in range(len(codes)):
        nn = np.argsort(d[i])[1:11]
        rnd = rng.choice([j for j in range(len(codes)) if j != i], 10)
        wins.append(m[i, nn].mean() < m[i, rnd].mean())
    assert np.mean(wins) > 0.5
