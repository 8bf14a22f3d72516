"""Exact similarity search: dense blocked scoring, sparse term joins and top-k ranking.

Exact top-k over n queries and m items is an n x m computation. It is cut into bounded
blocks: every query row is hashed into a query block and copied once per item block, every item
row likewise, and each (query block, item block) pair is scored with numpy matrix products, some
queries at a time, inside ``applyInArrow``. Blocks grow with the tables up to a bound, so that
rows are not copied more often as tables grow. A block pair holds its share of rows per side,
whatever the skew of the data, hands out its scores piece by piece, and keeps only the best
``k`` items per query before anything is shuffled again.
The final cut is a ``row_number`` filter, which Spark plans as a partial and final
``WindowGroupLimit``.

Scores are rounded to six decimals before thresholds and ranking, and ties go to the
smaller item id, both in the local cut and in the final one, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from vecmatch.functions.vectors import SCORE_DECIMALS
from vecmatch.sources.storage import shared_root

DEFAULT_BLOCK = 1024
METRICS = ("cosine", "dot", "l2", "l2sq")

# A side has up to this many blocks before its blocks grow, by up to the same factor. Every row is
# copied to each block of the other side.
BLOCKS = 16
# Left rows of a block whose scores are held at once; fewer where the right block is large.
SLICE = 64
SLICE_PAIRS = SLICE * DEFAULT_BLOCK
# Each pair of blocks is a task of its own, up to this many tasks.
MAX_BLOCK_TASKS = 4096

# Terms held by more documents than this are split over several join tasks (salted).
SALT_CHUNK = 20_000

# A plain term join is used while it pairs each document with at most this many others on
# average; beyond it the pruned (prefix-filtered) plans are used.
PAIR_BUDGET_PER_DOC = 200


@dataclass(frozen=True)
class _Spec:
    metric: str
    k: int | None
    threshold: float | None
    inclusive: bool
    descending: bool
    exclude_self: bool
    n_q: int
    n_c: int


def _as_list(cols: str | list[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _block_of(cols: list[str], n_blocks: int):
    return F.pmod(F.xxhash64(*cols), F.lit(n_blocks)).cast("int")


def _n_blocks(rows: int, block_size: int) -> int:
    """Blocks of ``block_size`` rows, or of up to ``BLOCKS`` times as many where there would be more than ``BLOCKS``."""
    return max(min(math.ceil(rows / block_size), BLOCKS), math.ceil(rows / (block_size * BLOCKS)))


def slice_rows(n_right: int) -> int:
    """Left rows whose scores with ``n_right`` right rows are held at once."""
    return min(SLICE, max(1, SLICE_PAIRS // max(1, n_right)))


def _ids(rows: pa.RecordBatch, cols: list[str]) -> list[np.ndarray]:
    return [rows.column(c).to_numpy(zero_copy_only=False) for c in cols]


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in vectors.to_pandas()])


def _unit_rows(m: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(m, axis=1)[:, None]
    return np.divide(m, norms, out=np.zeros_like(m), where=norms > 0)


def pair_batch(left: pa.RecordBatch, right: pa.RecordBatch, l_cols: list[str], r_cols: list[str],
               li: np.ndarray, ri: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    """One row per pair of row numbers ``li`` and ``ri``: the id columns of both sides and ``score``."""
    li, ri = pa.array(li), pa.array(ri)
    ids = [left.column(c).take(li) for c in l_cols] + [right.column(c).take(ri) for c in r_cols]
    return pa.RecordBatch.from_arrays(ids + [pa.array(scores, pa.float64())], names=l_cols + r_cols + ["score"])


def _score_block(q: pa.RecordBatch, c: pa.RecordBatch, spec: _Spec) -> Iterator[pa.RecordBatch]:
    q_cols = [f"q{i}" for i in range(spec.n_q)]
    c_cols = [f"c{i}" for i in range(spec.n_c)]
    qm, cm = _matrix(q.column("qv")), _matrix(c.column("cv"))
    if qm.shape[1] != cm.shape[1]:
        raise ValueError(f"vector dimensions differ: {qm.shape[1]} and {cm.shape[1]}")
    if spec.metric == "cosine":
        qm, cm = _unit_rows(qm), _unit_rows(cm)
    q_keys, c_keys = _ids(q, q_cols), _ids(c, c_cols)
    step = slice_rows(len(cm))
    for start in range(0, len(qm), step):
        part = slice(start, start + step)
        qi, ci, scores = _score_slice(qm[part], cm, [key[part] for key in q_keys], c_keys, spec)
        if qi.size:
            yield pair_batch(q, c, q_cols, c_cols, qi + start, ci, scores)


def _score_slice(qm: np.ndarray, cm: np.ndarray, q_keys: list[np.ndarray], c_keys: list[np.ndarray],
                 spec: _Spec) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers of the queries and items that are kept, and their scores."""
    if spec.metric in ("cosine", "dot"):
        scores = qm @ cm.T
    else:
        scores = np.empty((qm.shape[0], cm.shape[0]))
        for i in range(qm.shape[0]):
            d = cm - qm[i]
            scores[i] = np.einsum("ij,ij->i", d, d)
        if spec.metric == "l2":
            scores = np.sqrt(scores)
    scores = np.round(scores, SCORE_DECIMALS)

    keep = np.ones(scores.shape, dtype=bool)
    if spec.threshold is not None:
        t = spec.threshold
        if spec.descending:
            keep &= scores >= t if spec.inclusive else scores > t
        else:
            keep &= scores <= t if spec.inclusive else scores < t
    if spec.exclude_self:
        same = np.ones(scores.shape, dtype=bool)
        for qk, ck in zip(q_keys, c_keys):
            same &= qk[:, None] == ck[None, :]
        keep &= ~same
    if spec.k is None:
        qi, ci = np.nonzero(keep)
        return qi, ci, scores[qi, ci]

    rows_q, rows_c = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
    for i in range(scores.shape[0]):
        idx = np.nonzero(keep[i])[0]
        if idx.size > spec.k:
            s = scores[i, idx]
            # everything at least as good as the k-th best score survives the cut; ties are
            # then ordered by item id
            kth = np.partition(-s if spec.descending else s, spec.k - 1)[spec.k - 1]
            idx = idx[(-s if spec.descending else s) <= kth]
            s = scores[i, idx]
            order = np.lexsort([key[idx] for key in reversed(c_keys)] + [(-s if spec.descending else s)])
            idx = idx[order[: spec.k]]
        rows_q.append(np.full(idx.size, i))
        rows_c.append(idx)
    qi, ci = np.concatenate(rows_q), np.concatenate(rows_c)
    return qi, ci, scores[qi, ci]


def score_block_pairs(
    left: DataFrame,
    right: DataFrame,
    l_key: list[str],
    r_key: list[str],
    score: Callable[[pa.RecordBatch, pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: StructType,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Rows that ``score`` makes of every pair of a left and a right block.

    Rows go to a block by the hash of their key. Blocks have about ``block_size`` rows, in large tables up
    to ``BLOCKS`` times as many. ``score`` gets both blocks whole and yields its rows
    piece by piece, so a task never holds all of a block pair's scores.
    """
    shared_root(left.sparkSession)
    left, right = left.checkpoint(), right.checkpoint()  # computed once, for counting and for scoring
    n_left, n_right = left.count(), right.count()
    if n_left == 0 or n_right == 0:
        return left.sparkSession.createDataFrame([], schema)
    n_lb, n_rb = _n_blocks(n_left, block_size), _n_blocks(n_right, block_size)
    sides = [
        left.select(F.struct(*left.columns).alias("left"), _block_of(l_key, n_lb).alias("lb"),
                    F.explode(F.sequence(F.lit(0), F.lit(n_rb - 1))).alias("rb")),
        right.select(F.struct(*right.columns).alias("right"), F.explode(F.sequence(F.lit(0), F.lit(n_lb - 1))).alias("lb"),
                     _block_of(r_key, n_rb).alias("rb")),
    ]
    # a small block makes as many pairs as a large one, so blocks are not put together by size
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).repartition(min(n_lb * n_rb, MAX_BLOCK_TASKS), "lb", "rb")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks()
        blocks = [pa.RecordBatch.from_struct_array(side.drop_null()) for side in
                  (rows.column(name).combine_chunks() for name in ("left", "right"))]
        if all(block.num_rows for block in blocks):
            yield from score(*blocks)

    return both.groupBy("lb", "rb").applyInArrow(run, schema)


def dense_candidates(
    queries: DataFrame,
    items: DataFrame,
    q_id: str | list[str],
    c_id: str | list[str],
    q_vec: str = "vector",
    c_vec: str = "vector",
    metric: str = "cosine",
    k: int | None = None,
    threshold: float | None = None,
    inclusive: bool = True,
    descending: bool = True,
    exclude_self: bool = False,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Score queries against items block by block; keep at most ``k`` per query and item block.

    Returns ``q0.., c0.., score`` (id columns renamed positionally). Rows with a null vector are
    skipped. With ``k=None`` and no threshold every pair is returned.
    """
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    q_cols, c_cols = _as_list(q_id), _as_list(c_id)
    q = queries.where(F.col(q_vec).isNotNull()).select(
        *[F.col(c).alias(f"q{i}") for i, c in enumerate(q_cols)], F.col(q_vec).cast("array<double>").alias("qv")
    )
    c = items.where(F.col(c_vec).isNotNull()).select(
        *[F.col(col).alias(f"c{i}") for i, col in enumerate(c_cols)], F.col(c_vec).cast("array<double>").alias("cv")
    )
    schema = StructType(
        [StructField(f"q{i}", queries.schema[col].dataType) for i, col in enumerate(q_cols)]
        + [StructField(f"c{i}", items.schema[col].dataType) for i, col in enumerate(c_cols)]
        + [StructField("score", DoubleType())]
    )
    spec = _Spec(metric, k, threshold, inclusive, descending, exclude_self, len(q_cols), len(c_cols))

    def score(left: pa.RecordBatch, right: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return _score_block(left, right, spec)

    return score_block_pairs(q, c, q.columns[:-1], c.columns[:-1], score, schema, block_size)


def rank_within(
    df: DataFrame,
    group_cols: list[str],
    score_col: str,
    tie_cols: list[str],
    descending: bool = True,
    k: int | None = None,
    skip_first: bool = False,
    rank_col: str = "rank",
) -> DataFrame:
    """Number rows per group by score (then ties by ``tie_cols``) and keep ranks up to ``k``.

    With ``skip_first`` the first row of each group is dropped and the rest renumbered from 1.
    """
    order = [F.col(score_col).desc() if descending else F.col(score_col).asc()] + [F.col(c).asc() for c in tie_cols]
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w))
    limit = None if k is None else k + (1 if skip_first else 0)
    if limit is not None:
        ranked = ranked.where(F.col("_rn") <= limit)
    if skip_first:
        ranked = ranked.where(F.col("_rn") > 1).withColumn(rank_col, (F.col("_rn") - 1).cast("int"))
    else:
        ranked = ranked.withColumn(rank_col, F.col("_rn").cast("int"))
    return ranked.drop("_rn")


def dense_topk(
    queries: DataFrame,
    items: DataFrame,
    q_id: str | list[str],
    c_id: str | list[str],
    q_vec: str = "vector",
    c_vec: str = "vector",
    metric: str = "cosine",
    k: int | None = 5,
    threshold: float | None = None,
    inclusive: bool = True,
    exclude_self: bool = False,
    skip_first: bool = False,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Exact top-k items per query. Returns ``q0.., c0.., score, rank``.

    Cosine and dot rank descending, ``l2`` and ``l2sq`` ascending; ties go to the smaller item
    id. ``skip_first`` drops each query's first hit (normally the query itself).
    """
    descending = metric in ("cosine", "dot")
    local_k = None if k is None else k + (1 if skip_first else 0)
    cand = dense_candidates(
        queries, items, q_id, c_id, q_vec, c_vec, metric, local_k, threshold, inclusive, descending,
        exclude_self, block_size,
    )
    n_q, n_c = len(_as_list(q_id)), len(_as_list(c_id))
    return rank_within(
        cand, [f"q{i}" for i in range(n_q)], "score", [f"c{i}" for i in range(n_c)], descending, k, skip_first
    )


def _salted(left: DataFrame, right: DataFrame, term: str, l_key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split terms held by many right-side rows over several join tasks.

    Left rows of a hot term go to one of ``s`` salts by hash of their id; right rows of that
    term are copied to every salt. Each (term, salt) task then pairs at most
    ``SALT_CHUNK`` left rows with the term's right rows.
    """
    sizes = (
        left.groupBy(term).agg(F.count(F.lit(1)).alias("n"))
        .select(term, F.greatest(F.lit(1), F.ceil(F.col("n") / SALT_CHUNK)).cast("int").alias("salts"))
    )
    left_s = left.join(sizes, term).withColumn("salt", F.pmod(F.xxhash64(*l_key), F.col("salts")).cast("int"))
    right_s = right.join(sizes, term).withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
    return left_s.drop("salts"), right_s.drop("salts")


def sparse_dot(
    left: DataFrame,
    right: DataFrame,
    l_id: str,
    r_id: str,
    term: str = "term",
    weight: str = "weight",
    exclude_self: bool = False,
) -> DataFrame:
    """``(l_id, r_id, dot)`` for every pair sharing at least one term of the long tables.

    Pairs with no shared term score 0 and are absent here. The term join is salted for terms
    held by many documents; the per-pair sum is a partial aggregate.
    """
    lt = left.select(F.col(l_id).alias("_l"), F.col(term).alias("_t"), F.col(weight).alias("_wl"))
    rt = right.select(F.col(r_id).alias("_r"), F.col(term).alias("_t"), F.col(weight).alias("_wr"))
    lt, rt = _salted(lt, rt, "_t", ["_l"])
    pairs = lt.join(rt, ["_t", "salt"])
    if exclude_self:
        pairs = pairs.where(F.col("_l") != F.col("_r"))
    return pairs.groupBy("_l", "_r").agg(F.sum(F.col("_wl") * F.col("_wr")).alias("dot")).select(
        F.col("_l").alias(l_id), F.col("_r").alias(r_id), "dot"
    )


def block_pairs(left: DataFrame, right: DataFrame, l_key: list[str], r_key: list[str], block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Every (left, right) pair, produced block by block on an equi-join of block numbers.

    Used where the full pair table is itself the requested output. Each join key holds at most
    ``block_size`` rows per side.
    """
    n_l = max(1, math.ceil(left.count() / block_size))
    n_r = max(1, math.ceil(right.count() / block_size))
    lb = left.withColumn("_lb", _block_of(l_key, n_l)).withColumn(
        "_rb", F.explode(F.sequence(F.lit(0), F.lit(n_r - 1)))
    )
    rb = right.withColumn("_rb", _block_of(r_key, n_r)).withColumn(
        "_lb", F.explode(F.sequence(F.lit(0), F.lit(n_l - 1)))
    )
    return lb.join(rb, ["_lb", "_rb"]).drop("_lb", "_rb")


def sparse_dot_above(
    left: DataFrame,
    right: DataFrame,
    l_id: str,
    r_id: str,
    threshold: float,
    term: str = "term",
    weight: str = "weight",
    exclude_self: bool = False,
) -> DataFrame:
    """``(l_id, r_id, dot)`` for every pair whose dot product may reach ``threshold`` (exact).

    Prefix filtering (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007)
    for right-side vectors of norm at most 1: each left vector's terms are ordered rare-first
    (by document frequency on the right side, then term), and only the prefix whose remaining
    suffix still has norm >= ``threshold`` probes the right side. A pair sharing no prefix term
    has a dot product below the threshold, so no qualifying pair is lost, while frequent terms,
    which sit in the suffix, no longer pair every document holding them. Candidates are then
    scored exactly from per-document term maps. Returned dots may lie below the threshold.
    """
    if threshold <= 0:
        return sparse_dot(left, right, l_id, r_id, term, weight, exclude_self)
    lt = left.select(F.col(l_id).alias("_l"), F.col(term).alias("_t"), F.col(weight).alias("_wl"))
    rt = right.select(F.col(r_id).alias("_r"), F.col(term).alias("_t"), F.col(weight).alias("_wr"))
    df = rt.groupBy("_t").agg(F.count(F.lit(1)).alias("_df"))
    rare_first = Window.partitionBy("_l").orderBy(F.coalesce(F.col("_df"), F.lit(0)).asc(), F.col("_t").asc())
    suffix = F.sum(F.col("_wl") * F.col("_wl")).over(rare_first.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    prefix = (
        lt.join(df, "_t", "left").withColumn("_suffix", suffix)
        .where(F.col("_suffix") >= threshold * threshold).select("_l", "_t")
    )
    probe, posting = _salted(prefix.withColumn("_wl", F.lit(0.0)), rt, "_t", ["_l"])
    cand = probe.join(posting, ["_t", "salt"]).select("_l", "_r").distinct()
    if exclude_self:
        cand = cand.where(F.col("_l") != F.col("_r"))
    lmap = lt.groupBy("_l").agg(F.map_from_entries(F.collect_list(F.struct("_t", "_wl"))).alias("_ml"))
    rmap = rt.groupBy("_r").agg(F.map_from_entries(F.collect_list(F.struct("_t", "_wr"))).alias("_mr"))
    scored = cand.join(lmap, "_l").join(rmap, "_r")
    dot = F.aggregate(
        F.map_entries("_ml"), F.lit(0.0),
        lambda acc, e: acc + e["value"] * F.coalesce(F.try_element_at(F.col("_mr"), e["key"]), F.lit(0.0)),
    )
    return scored.select(F.col("_l").alias(l_id), F.col("_r").alias(r_id), dot.alias("dot"))


def _term_maps(lt: DataFrame, rt: DataFrame) -> tuple[DataFrame, DataFrame]:
    lmap = lt.groupBy("_l").agg(F.map_from_entries(F.collect_list(F.struct("_t", "_wl"))).alias("_ml"))
    rmap = rt.groupBy("_r").agg(F.map_from_entries(F.collect_list(F.struct("_t", "_wr"))).alias("_mr"))
    return lmap, rmap


def _map_dot():
    return F.aggregate(
        F.map_entries("_ml"), F.lit(0.0),
        lambda acc, e: acc + e["value"] * F.coalesce(F.try_element_at(F.col("_mr"), e["key"]), F.lit(0.0)),
    )


def sparse_topk(
    left: DataFrame,
    right: DataFrame,
    l_id: str,
    r_id: str,
    k: int,
    term: str = "term",
    weight: str = "weight",
    exclude_self: bool = False,
    seed_terms: int = 2,
) -> DataFrame:
    """Exact top-``k`` right documents per left document by sparse dot product (> 0).

    Returns ``(l_id, r_id, dot)`` holding every pair that can enter a left document's top ``k``
    (ties at the cut included); rank with :func:`rank_within` on the rounded score.

    Two phases, both exact for right vectors of norm at most 1:

    1. each left document probes with its ``seed_terms`` rarest terms; the ``k``-th best of those
       scores is a lower bound ``t`` on its true ``k``-th score (0 when it has fewer candidates);
    2. it probes again with the prefix of its rare-first terms whose suffix norm is at least
       ``t`` (prefix filtering, Bayardo et al. 2007): any pair scoring ``t`` or more shares a
       prefix term, so the top ``k`` is among the candidates, while frequent terms, which sit
       in the suffix, stop pairing every document that holds them.
    """
    lt = left.select(F.col(l_id).alias("_l"), F.col(term).alias("_t"), F.col(weight).alias("_wl"))
    rt = right.select(F.col(r_id).alias("_r"), F.col(term).alias("_t"), F.col(weight).alias("_wr"))
    df = rt.groupBy("_t").agg(F.count(F.lit(1)).alias("_df"))
    rare_first = Window.partitionBy("_l").orderBy(F.coalesce(F.col("_df"), F.lit(0)).asc(), F.col("_t").asc())
    ordered = lt.join(df, "_t", "left").select(
        "_l", "_t", "_wl",
        F.row_number().over(rare_first).alias("_pos"),
        F.sum(F.col("_wl") * F.col("_wl")).over(rare_first.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        .alias("_suffix"),
    ).persist()
    lmap, rmap = _term_maps(lt, rt)

    def candidates(probe_terms: DataFrame) -> DataFrame:
        probe, posting = _salted(probe_terms.withColumn("_wl", F.lit(0.0)), rt, "_t", ["_l"])
        cand = probe.join(posting, ["_t", "salt"]).select("_l", "_r").distinct()
        if exclude_self:
            cand = cand.where(F.col("_l") != F.col("_r"))
        return cand.join(lmap, "_l").join(rmap, "_r").select("_l", "_r", _map_dot().alias("dot"))

    seeds = candidates(ordered.where(F.col("_pos") <= seed_terms).select("_l", "_t")).where(F.col("dot") > 0)
    kth = (
        seeds.withColumn("_rk", F.row_number().over(Window.partitionBy("_l").orderBy(F.col("dot").desc())))
        .where(F.col("_rk") == k)
        .select("_l", (F.col("dot") - 1e-6).alias("_bound"))
    )
    bounded = ordered.join(kth, "_l", "left").withColumn("_bound", F.greatest(F.coalesce("_bound", F.lit(0.0)), F.lit(0.0)))
    prefix = bounded.where(F.col("_suffix") >= F.col("_bound") * F.col("_bound")).select("_l", "_t")
    found = candidates(prefix).join(bounded.select("_l", "_bound").distinct(), "_l").where(
        (F.col("dot") > 0) & (F.col("dot") >= F.col("_bound"))
    )
    return found.select(F.col("_l").alias(l_id), F.col("_r").alias(r_id), "dot")


def term_join_pairs(left: DataFrame, right: DataFrame, term: str = "term") -> int:
    """Number of (left, right) term matches a plain term join would produce: sum of df_l * df_r."""
    dl = left.groupBy(term).agg(F.count(F.lit(1)).alias("_nl"))
    dr = right.groupBy(term).agg(F.count(F.lit(1)).alias("_nr"))
    row = dl.join(dr, term).agg(F.sum(F.col("_nl") * F.col("_nr")).alias("p")).first()
    return int(row["p"] or 0)


def sparse_topk_auto(
    left: DataFrame,
    right: DataFrame,
    l_id: str,
    r_id: str,
    k: int,
    exclude_self: bool = False,
    n_left: int | None = None,
) -> DataFrame:
    """:func:`sparse_topk` when the plain term join would exceed its pair budget, else the plain join.

    Both return every pair that can enter a left document's top ``k``; the choice only changes
    how much work is done, decided from one aggregate over the document frequencies.
    """
    if n_left is None:
        n_left = left.select(l_id).distinct().count()
    if term_join_pairs(left, right) <= PAIR_BUDGET_PER_DOC * max(n_left, 1):
        return sparse_dot(left, right, l_id, r_id, exclude_self=exclude_self)
    return sparse_topk(left, right, l_id, r_id, k, exclude_self=exclude_self)
