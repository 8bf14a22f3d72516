import random

from vecmatch.operators.components import connected_components


def _expected(edges):
    root = {x: x for e in edges for x in e}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def test_chain_star_and_random_graph(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, 1000 + i) for i in range(1, 40)]
    loose = [(rng.randrange(2000, 2080), rng.randrange(2000, 2080)) for _ in range(50)]
    edges = [(a, b) for a, b in chain + star + loose if a != b]
    got = connected_components(spark.createDataFrame(edges + edges[:5], "x long, y long"), "x", "y")
    assert {r["node"]: r["component"] for r in got.collect()} == _expected(edges)


def test_no_edges_loops_and_nulls(spark):
    df = spark.createDataFrame([(1, 1), (None, 2), (3, None)], "x long, y long")
    assert connected_components(df, "x", "y").collect() == []
