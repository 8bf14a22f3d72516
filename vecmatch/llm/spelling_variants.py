"""Groups of words that are spelled nearly alike: a rare spelling next to a much more common one.

Words are compared by the numbers of their letters. One inserted, deleted or replaced letter changes
these by a squared distance of at most two, and a matrix product gives the squared distances between two
whole blocks of words. Blocks hold words of one length and one mix of letter groups; a single edit leads
to a neighbouring block only, so no others are compared. Pairs within the distance have their letters
compared one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecmatch.llm.encoding import text_groups

#: Letters of words: A to Z in either case, and U+00C0 to U+00FF. All fit into a byte each.
_LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
_LOWER = bytes(i + 32 if 65 <= i <= 90 else i if i in _LETTERS else 32 for i in range(256))
#: Columns of letter counts; the letters beyond a to z share six of them, which can only shorten distances.
_COLUMN = np.array([i - 97 if 97 <= i <= 122 else 26 + i % 6 for i in range(256)])
_GROUPS = ["".join(chr(i) for i in _LETTERS if i % 3 == g) for g in range(3)]
#: Steps between blocks that one edit can make: none, a letter of one group more or less, or one for another.
_STEPS = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1) if abs(a + b + c) <= 1 and abs(a) + abs(b) + abs(c) <= 2]

#: Letters in a block that one task compares with another; larger blocks are split.
BLOCK_LETTERS = 1 << 18
_TILE_ROWS = 1024
_FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())])


def word_counts(docs: DataFrame, min_length: int = 1, text_col: str = "text") -> DataFrame:
    """``word, n``: runs of Latin letters of at least ``min_length``, with A to Z in lower case, and how often each occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_groups(batches, 0):
            # characters outside Latin-1 come out as question marks, which part words like any other
            data = b" " + "\n".join(texts).encode("latin-1", "replace").translate(_LOWER) + b" "
            inside = np.frombuffer(data, np.uint8) != 32
            edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
            if not len(edges):
                continue
            runs = pa.BinaryArray.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)])
            keep = np.diff(edges) >= min_length
            keep[1::2] = False  # what lies between words
            found = runs.filter(pa.array(keep)).value_counts()
            words = b" ".join(found.field("values").to_pylist()).decode("latin-1").split()
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), found.field("counts")], ["word", "n"])

    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: list[bytes]) -> np.ndarray:
    """Words of one length as a matrix of letters."""
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)


def _counts(letters: np.ndarray) -> np.ndarray:
    """Letter counts of each word, exact also when squared."""
    counts = np.zeros((len(letters), 32), np.float32 if letters.shape[1] < 2000 else np.float64)
    rows = np.arange(len(letters))
    for place in letters.T:
        counts[rows, _COLUMN[place]] += 1
    return counts


def one_edit(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether each row of ``left`` and ``right`` differs by exactly one inserted, deleted or replaced letter."""
    if left.shape[1] > right.shape[1]:
        left, right = right, left
    short = left.shape[1]
    same = left == right[:, :short]
    if short == right.shape[1]:
        return (~same).sum(axis=1) == 1
    if short + 1 != right.shape[1]:
        return np.zeros(len(left), bool)
    ahead = np.logical_and.accumulate(same, axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((left == right[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= short


def close_pairs(left: list[bytes], right: list[bytes] | None) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words of two blocks that are one edit apart; without ``right``, pairs within ``left``."""
    a = _letters(left)
    b = a if right is None else _letters(right)
    x, y = _counts(a), _counts(b)
    ones = [np.ones((len(m), 1), m.dtype) for m in (x, y)]
    # one product gives |x|^2 + |y|^2 - 2xy for all pairs
    x = np.hstack([x, (x * x).sum(axis=1, keepdims=True), ones[0]])
    y = np.hstack([-2 * y, ones[1], (y * y).sum(axis=1, keepdims=True)]).T
    found = []
    for at in range(0, len(a), _TILE_ROWS):
        near = np.flatnonzero((x[at : at + _TILE_ROWS] @ y).ravel() < 2.5)
        i, j = near // len(b) + at, near % len(b)
        if right is None:
            i, j = i[i < j], j[i < j]
        some = max(1, (1 << 22) // b.shape[1])  # pairs whose letters are compared at once
        for k in range(0, len(i), some):
            close = one_edit(a[i[k : k + some]], b[j[k : k + some]])
            found.append((i[k : k + some][close], j[k : k + some][close]))
    none = np.zeros(0, np.int64)
    return tuple(np.concatenate([none, *parts]) for parts in zip(*found)) if found else (none, none)


def _summary(words: list[bytes], n: np.ndarray, i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
    """Per word with partners: their number and the most frequent one (ties: first in order)."""
    spelled = np.array([w.decode("latin-1") for w in words], object)
    order = np.lexsort((np.argsort(np.argsort(spelled)), -n))
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    one, other = np.concatenate([i, j]), np.concatenate([j, i])
    best = np.full(len(words), len(words))
    np.minimum.at(best, one, place[other])
    near = np.bincount(one, minlength=len(words))
    has = np.flatnonzero(near)
    first = order[best[has]]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((spelled[has], near[has], spelled[first], n[first]), _FOUND)], schema=_FOUND)


def near_words(words: DataFrame) -> DataFrame:
    """Of distinct ``words`` (word, n), those with words one edit away: ``word, n_near``, and the most frequent of them, ``near, near_n``."""

    def in_group(letters: str) -> Column:
        return F.length("word") - F.length(F.translate("word", letters, ""))

    blocks = words.select("word", "n", F.struct(*[in_group(g).alias(f"g{i}") for i, g in enumerate(_GROUPS)]).alias("block"))
    parts = F.ceil(F.count(F.lit(1)) * F.greatest(F.lit(16), F.col("block.g0") + F.col("block.g1") + F.col("block.g2")) / BLOCK_LETTERS)
    sizes = blocks.groupBy("block").agg(parts.cast("int").alias("parts")).checkpoint()
    placed = blocks.join(sizes, "block").withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    steps = F.array(*[F.struct(*[(F.col(f"block.g{i}") + d).alias(f"g{i}") for i, d in enumerate(step)]) for step in _STEPS])
    partners = placed.drop("parts").withColumn("other", F.explode(steps)).join(sizes.select(F.col("block").alias("other"), "parts"), "other")
    met = partners.withColumn("part_of_other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    own, other = F.struct("block", "part"), F.struct(F.col("other").alias("block"), F.col("part_of_other").alias("part"))
    pairs = met.select(
        "word", "n", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), (own > other).alias("second")
    )

    def compare(table: pa.Table) -> pa.Table:
        second = table["second"].to_numpy()
        words = [w.encode("latin-1") for w in table["word"].to_pylist()]
        order = np.argsort(second, kind="stable")
        words, n, half = [words[k] for k in order], table["n"].to_numpy()[order], int((~second).sum())
        same = table["low"][0].as_py() == table["high"][0].as_py()
        if not same and half in (0, len(words)):
            return _FOUND.empty_table()
        i, j = close_pairs(words, None) if same else close_pairs(words[:half], words[half:])
        return pa.Table.from_batches([_summary(words, n, i, j if same else j + half)])

    found = pairs.groupBy("low", "high").applyInArrow(compare, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n")
    )


def spelling_variants(
    docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5, text_col: str = "text"
) -> DataFrame:
    """Each word of at least ``min_length`` letters and ``min_count`` occurrences, with the word it is a variant of.

    ``word, form`` (the most frequent word one edit away, if that occurs at least ``ratio`` times as
    often, ties by the order of characters; else null), ``root`` (where its forms lead; the word itself
    without any), ``n, n_near`` (words one edit away) and ``form_n``. Null and empty texts have no words.
    """
    if ratio < 2 or min_count < 1:
        raise ValueError("ratio must be 2 or more and min_count 1 or more")
    words = word_counts(docs, min_length, text_col).where(F.col("n") >= min_count).checkpoint()
    form = F.when(F.col("near_n") >= F.col("n") * ratio, F.struct(F.col("near").alias("form"), F.col("near_n").alias("form_n")))
    known = words.join(near_words(words), "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("to")).checkpoint()
    roots = known.where("to is not null").select("word", F.col("to.form").alias("root"))
    # each step multiplies the count, so the longest way is known; every join doubles the steps taken
    most = words.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.floor(math.log(most / min_count, ratio) + 1e-9)) if most > min_count else 1
    for _ in range(math.ceil(math.log2(steps))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return known.join(roots, "word", "left").select(
        "word", "to.form", F.coalesce("root", "word").alias("root"), "n", "n_near", "to.form_n"
    )
