"""Nearest vectors by inner product: inverted lists and an adaptive dimension scan.

Vectors get one more number that makes them equally long, so the largest inner product becomes the
smallest distance. They are rotated at random and dealt into lists by their nearest centre. A query
visits its nearest lists; there, distances grow block by block of numbers, and a candidate is given up
as soon as its partial distance, scaled to all numbers, is significantly beyond the best found so far.
(Gao and Long, "High-dimensional approximate nearest neighbor search", 2023.)
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from vecmatch.sources.storage import shared_root

#: Vectors the centres are fitted on, at most.
FIT_VECTORS = 20_000
#: Vectors, and queries, that one task holds, at most (on average).
TASK_ROWS = 65_536
#: Fewest vectors worth a task of their own.
LEAST_TASK_ROWS = 4096
#: Vectors of a list that are scanned together, at most.
LIST_BLOCK = 4096
#: Queries that scan a list together.
QUERIES_AT_ONCE = 256
#: Pairs whose products are computed together.
PAIRS_AT_ONCE = 65_536
#: Numbers added to the partial distances between two tests.
COLUMNS = 16


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, all numbers finite, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _centres(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """k-means centres of the sample."""
    centres = sample[np.random.default_rng(3).choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        nearest = _nearest(sample, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        counts = np.bincount(nearest, minlength=lists)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _to_centres(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each centre, less the row's own square."""
    return (centres**2).sum(axis=1) - 2 * rows @ centres.T


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Number of each row's nearest centre."""
    parts = [_to_centres(rows[at : at + 1024], centres).argmin(axis=1) for at in range(0, len(rows), 1024)]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


class Space:
    """The rotated space of equally long vectors, and its lists."""

    def __init__(self, sample: np.ndarray, longest: float, lists: int):
        self.longest = longest
        dim = sample.shape[1] + 1
        self.rotation = np.linalg.qr(np.random.default_rng(7).normal(size=(dim, dim)))[0]
        self.centres = _centres(self.items(sample), min(lists, len(sample)))

    def items(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]) @ self.rotation

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        """Queries scaled to the items' length, which changes no order."""
        scaled = vectors * (self.longest / np.linalg.norm(vectors, axis=1))[:, None]
        return np.column_stack([scaled, np.zeros(len(vectors))]) @ self.rotation

    def probes_for(self, sample: np.ndarray, k: int, recall: float, queries: int = 256) -> int:
        """Lists to visit so that a query meets ``recall`` of its true neighbours within the sample."""
        asking, items = self.queries(sample[:queries]), self.items(sample)
        lists = _nearest(items, self.centres)
        place = np.argsort(np.argsort(_to_centres(asking, self.centres), axis=1, kind="stable"), axis=1)  # of each list, per query
        true = np.argsort(-(asking @ items.T), axis=1)[:, : k + 1]
        met = np.take_along_axis(place, lists[true], axis=1)
        return int(np.quantile(met, recall, method="higher")) + 1

    def limits(self, vectors: np.ndarray, items: np.ndarray, k: int, probes: int) -> tuple[np.ndarray, np.ndarray]:
        """How far each query looks: to the ``probes``-th nearest centre, and to the ``k``-th nearest of some rotated ``items``."""
        reach, bound = np.full((2, len(vectors)), np.inf)
        for at in range(0, len(vectors), 128):
            rows, asking = slice(at, at + 128), self.queries(vectors[at : at + 128])
            if probes < len(self.centres):
                reach[rows] = np.partition(_to_centres(asking, self.centres), probes - 1, axis=1)[:, probes - 1]
            if k <= len(items):
                bound[rows] = np.partition(_distances(asking, items), k - 1, axis=1)[:, k - 1]
        rounding = 1e-9 * self.longest**2
        return reach + rounding, bound + rounding


def scan(queries: np.ndarray, items: np.ndarray, bound: np.ndarray, significance: float = 2.1) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, item), as positions, whose squared distance is within the query's ``bound``.

    After ``d`` of ``D`` numbers, a pair with partial distance ``p`` is given up if
    ``p > bound * d / D * (1 + significance / sqrt(d)) ** 2``: were it within the bound, a random
    rotation would rarely put so much of its distance into ``d`` numbers.
    """
    size, bound = queries.shape[1], bound[:, None]
    partial, pairs = np.zeros((len(queries), len(items))), None
    for at in range(0, size, COLUMNS):
        seen = min(at + COLUMNS, size)
        limit = bound if seen == size else bound * seen / size * (1 + significance / np.sqrt(seen)) ** 2
        if pairs is None:
            # a matrix product costs less than picking out pairs, until few are left
            partial += _distances(queries[:, at:seen], items[:, at:seen])
            near = partial <= limit
            if seen == size or np.count_nonzero(near) < near.size / 16:
                pairs = np.nonzero(near)
                partial = partial[pairs]
        else:
            asking, held = pairs
            partial = partial + ((items[held, at:seen] - queries[asking, at:seen]) ** 2).sum(axis=1)
            near = partial <= limit[asking, 0]
            pairs, partial = (asking[near], held[near]), partial[near]
    return pairs


def _distances(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Squared distance of each query to each item."""
    return (queries**2).sum(axis=1)[:, None] + (items**2).sum(axis=1) - 2 * queries @ items.T


def _best(query: np.ndarray, ids: np.ndarray, products: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` largest products of each query, ties to the smaller id."""
    order = np.lexsort((ids, -products, query))
    ordered = query[order]
    order = order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]
    return query[order], ids[order], products[order]


def _vectors(column: pd.Series) -> np.ndarray:
    return np.stack(column).astype(np.float64)


def search_lists(space: Space, asking: pd.DataFrame, held: pd.DataFrame, k: int, significance: float = 2.1) -> pd.DataFrame:
    """``query_id, vec_id, score``: the best ``k`` of the rows ``held`` (``id, v, list``) for each query.

    Queries (``id, v, reach, bound``) scan the lists whose centres are within ``reach``. Only a block of
    a list and some queries are compared at once, so memory depends on neither the number of lists nor
    on how many vectors are alike.
    """
    found = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
    if not len(asking) or not len(held):
        return found[0]
    held = held.sort_values("list", kind="stable")
    ids, exact, lists = held["id"].to_numpy(), _vectors(held["v"]), held["list"].to_numpy()
    rotated = space.items(exact)
    numbers, starts = np.unique(lists, return_index=True)
    blocks = [
        (i, at, min(at + LIST_BLOCK, end))
        for i, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])) for at in range(start, end, LIST_BLOCK)
    ]
    for first in range(0, len(asking), QUERIES_AT_ONCE):
        part = asking.iloc[first : first + QUERIES_AT_ONCE]
        query_ids, vectors, bound = part["id"].to_numpy(), _vectors(part["v"]), part["bound"].to_numpy()
        queries = space.queries(vectors)
        visits = _to_centres(queries, space.centres[numbers]) <= part["reach"].to_numpy()[:, None]
        kept = []
        for i, start, end in blocks:
            visiting = np.flatnonzero(visits[:, i])
            query, near = scan(queries[visiting], rotated[start:end], bound[visiting], significance)
            query, near = visiting[query], near + start
            other = ids[near] != query_ids[query]
            query, near = query[other], near[other]
            products = np.empty(len(query))
            for at in range(0, len(query), PAIRS_AT_ONCE):
                some = slice(at, at + PAIRS_AT_ONCE)
                products[some] = (exact[near[some]] * vectors[query[some]]).sum(axis=1)  # equal vectors get equal sums
            kept.append(_best(query, ids[near], products, k))
        query, vec_ids, products = _best(*map(np.concatenate, zip(*kept)), k)
        found.append(pd.DataFrame({"query_id": query_ids[query], "vec_id": vec_ids, "score": products}))
    return pd.concat(found[1:])


def nearest_by_product(
    vectors: DataFrame,
    queries: Column,
    k: int = 20,
    lists: int | None = None,
    recall: float = 0.97,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each row that ``queries`` selects, the ``k`` other rows with the largest inner products.

    ``query_id, rank`` (from 1), ``vec_id, score`` (the inner product in double precision); equal
    scores are ordered by id. There are about as many lists as the square root of the number of rows,
    unless ``lists`` says otherwise. A query visits as many as it takes to meet ``recall`` of the true
    neighbours, measured by brute force within the sample that the centres are fitted on; queries left
    with fewer than ``k`` rows visit all lists. Vectors that are null, zero or hold null, NaN or
    infinite numbers take no part, nor do rows without an id or of another length than most.
    Repeated rows count as one.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    result = "query_id long, rank int, vec_id long, score double"
    vector = F.col(vector_col)
    if vectors.schema[vector_col].dataType != ArrayType(FloatType()):  # single precision is kept, as it takes half the room
        vector = vector.cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("v"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("v"))).dropDuplicates(["id"])
    lengths = rows.groupBy(F.size("v").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    if lengths is None:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("v") == lengths["dim"]).checkpoint()
    total = lengths["count"]
    square = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    longest = rows.agg(F.max(square)).first()[0] ** 0.5
    sample = _vectors(rows.orderBy(F.xxhash64("id")).limit(FIT_VECTORS).select("v").toPandas()["v"])
    space = Space(sample, longest, lists or int(total**0.5) + 1)
    probes = space.probes_for(sample, k, recall)
    known = space.items(sample)
    kind = rows.schema["v"].dataType.simpleString()

    def place(frames):
        for pdf in frames:
            if len(pdf):
                yield pdf.assign(list=_nearest(space.items(_vectors(pdf["v"])), space.centres))

    items = rows.select("id", "v").mapInPandas(place, f"id long, v {kind}, list int").checkpoint()
    # neighbouring lists share a task; a list beyond a task's rows is dealt over several
    task_rows = min(TASK_ROWS, max(LEAST_TASK_ROWS, total // (2 * spark.sparkContext.defaultParallelism)))
    sizes = items.groupBy("list").count().orderBy("list").toPandas()
    before = sizes["count"].cumsum() - sizes["count"]
    sizes["first"], sizes["tasks"] = before // task_rows, -(-sizes["count"] // task_rows)
    tasks = int((sizes["first"] + sizes["tasks"]).max())
    dealt = spark.createDataFrame(sizes[["list", "first", "tasks"]], "list int, first int, tasks int")
    items = items.join(F.broadcast(dealt), "list").select(
        "id", "v", "list", (F.col("first") + F.pmod(F.xxhash64("id"), "tasks")).cast("int").alias("task")
    )

    def answer(asking: DataFrame, probes: int, significance: float) -> DataFrame:
        def look(frames):
            for pdf in frames:
                if len(pdf):
                    # twice as many as asked for, since some of them lie in lists that are not visited
                    reach, bound = space.limits(_vectors(pdf["v"]), known, 2 * k + 1, probes)
                    yield pdf.assign(reach=reach, bound=bound)

        def score(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            return search_lists(space, asking, held, k, significance)

        shares = asking.count() // TASK_ROWS + 1
        looking = asking.select("id", "v").mapInPandas(look, f"id long, v {kind}, reach double, bound double")
        looking = looking.withColumn("share", F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int")).withColumn(
            "task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1)))
        )
        held = items.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
        found = looking.groupBy("task", "share").cogroup(held.groupBy("task", "share")).applyInPandas(
            score, "query_id long, vec_id long, score double"
        )
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    asking = rows.where("asks")
    found = answer(asking, probes, 2.1).checkpoint()
    enough = found.groupBy("query_id").count().where(F.col("count") >= min(k, total - 1))
    short = asking.join(enough, asking["id"] == enough["query_id"], "left_anti").checkpoint()
    if not short.isEmpty():
        # every list, and no pair given up early
        found = found.join(short, found["query_id"] == short["id"], "left_anti").unionByName(answer(short, len(space.centres), np.inf))
    return found.select("query_id", "rank", "vec_id", "score")
