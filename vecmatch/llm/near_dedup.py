"""Near-duplicate documents: SimHash fingerprints linked through BK-trees.

Two fingerprints that differ in at most ``r`` of their 64 bits agree on at least ``r`` of ``2 r``
equal blocks, so each fingerprint goes into one bucket for every choice of ``r`` blocks, keyed by
their bits. A bucket's fingerprints make a BK-tree, in which a search follows only the edges that can
hold a fingerprint within the radius. The trees travel to the tasks that need them rather than to all
executors, since the fingerprints of a corpus have no size bound.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecmatch.operators.components import connected_components
from vecmatch.sources.storage import shared_root

HASH_SEED = 42
#: Fingerprints of a bucket that one tree holds; larger buckets are split into pairs of shards.
SHARD_SIZE = 8192

_UPPER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def simhash(text: str, words: int = 3) -> int:
    """64-bit fingerprint of a text's ``words``-word shingles, repeats included.

    A bit is set if more than half of the shingles' XXH64 values have it. A text with fewer words
    is one shingle; a text without words has fingerprint 0.
    """
    import xxhash

    found = _WORD.findall(text.translate(_UPPER))
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    hashes = np.fromiter((xxhash.xxh64_intdigest(" ".join(s), HASH_SEED) for s in shingles), np.uint64)
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        set_bits += np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, bits`` (the fingerprint as a signed 64-bit integer); a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(t.as_py() or "", words) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["doc_id", "bits"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, "doc_id long, bits long")


class BKTree:
    """Fingerprints by Hamming distance: a node's children are keyed by their distance to it."""

    def __init__(self, values: np.ndarray):
        """``values``: distinct unsigned 64-bit integers; a node is the position of its value."""
        self.values = values
        self.children: list[dict[int, int]] = [{} for _ in values]
        open_nodes = [np.arange(len(values))] if len(values) else []
        while open_nodes:
            node, *_ = members = open_nodes.pop()
            rest = members[1:]
            distance = np.bitwise_count(values[rest] ^ values[node])
            for d in np.unique(distance):
                below = rest[distance == d]
                self.children[node][int(d)] = int(below[0])
                open_nodes.append(below)

    def links(self, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each node with the positions of all values within ``radius`` of it.

        All values search together: at each node, those go on along an edge whose distance to the
        node is within ``radius`` of the edge's.
        """
        searches = [(0, np.arange(len(self.values)))] if len(self.values) else []
        while searches:
            node, asking = searches.pop()
            distance = np.bitwise_count(self.values[asking] ^ self.values[node]).astype(np.int64)
            yield node, asking[distance <= radius]
            for d, child in self.children[node].items():
                further = asking[np.abs(distance - d) <= radius]
                if len(further):
                    searches.append((child, further))


def spanning_links(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Positions of linked values: enough links to connect all that are within ``radius``, no more."""
    group = np.arange(len(values))
    for node, near in BKTree(values).links(radius):
        others = np.unique(group[near])
        if len(others) > 1:
            for other in others[others != group[node]]:
                yield node, int(near[group[near] == other][0])
            group[np.isin(group, others)] = group[node]


def _bucket_keys(radius: int) -> Column:
    """One struct (choice of blocks, their bits) for each way to choose ``radius`` of ``2 * radius`` blocks."""
    blocks = 2 * radius
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), radius)):
        mask = sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("blocks"), F.col("bits").bitwiseAND(F.lit(signed)).alias("key")))
    return F.array(*keys)


def fingerprint_links(distinct: DataFrame, radius: int, shard_size: int = SHARD_SIZE) -> DataFrame:
    """``a, b``: links that connect all ``distinct`` fingerprints (node, bits) within ``radius`` bits.

    A bucket beyond ``shard_size`` fingerprints is dealt into shards, and every pair of shards has a
    tree of its own, so a task's memory is bounded and no link is lost.
    """
    bucket = ["blocks", "key"]
    keyed = distinct.select("node", "bits", F.explode(_bucket_keys(radius)).alias("b")).select("node", "bits", "b.*")
    shared = keyed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = shared.select(*bucket, F.ceil(F.col("n") / F.lit(shard_size)).cast("int").alias("shards"))
    dealt = keyed.join(shared, bucket).withColumn("own", F.pmod(F.xxhash64("bits"), F.col("shards")).cast("int"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).select(
        F.xxhash64(*bucket, F.least("own", "other"), F.greatest("own", "other")).alias("tree"), "node", "bits"
    )

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            held = frame if held is None else pd.concat([held, frame])
            whole = held["tree"] != held["tree"].iloc[-1]  # the last tree may go on in the next batch
            yield _tree_links(held[whole], radius)
            held = held[~whole]
        if held is not None:
            yield _tree_links(held, radius)

    sorted_trees = pairs.repartition("tree").sortWithinPartitions("tree")
    return sorted_trees.mapInPandas(link, "a long, b long")


def _tree_links(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    trees, nodes = rows["tree"].to_numpy(), rows["node"].to_numpy()
    values = rows["bits"].to_numpy().view(np.uint64)
    cuts = [0, *(np.flatnonzero(np.diff(trees)) + 1), len(trees)] if len(trees) else [0]
    found = [
        (nodes[lo + a], nodes[lo + b]) for lo, hi in zip(cuts, cuts[1:]) for a, b in spanning_links(values[lo:hi], radius)
    ]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def near_duplicates(
    docs: DataFrame, words: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits) and ``component_id`` for every row.

    Documents are linked if their fingerprints differ in at most ``radius`` (1 or more) bits;
    ``component_id`` is the smallest id that links reach. Texts without words share fingerprint 0
    and are linked like any other. Rows without an id take part only as members: their component is
    the smallest id among the others, or null.
    """
    shared_root(docs.sparkSession)
    rows = fingerprints(docs, words, id_col, text_col).checkpoint()
    distinct = rows.groupBy("bits").agg(F.min("doc_id").alias("node")).checkpoint()
    links = fingerprint_links(distinct.dropna(), radius)
    component = connected_components(links, "a", "b")
    named = distinct.join(component, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
