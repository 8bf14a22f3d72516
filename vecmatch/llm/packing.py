"""Packing documents into token sequences of one length with minimum bin slack.

Documents are cut into whole windows first; what remains of each, shorter than a window, goes to a
pool. A window takes the longest remainder and then the set of remainders that fills it closest to
its capacity: a subset-sum table over the remaining lengths, one bit per reachable sum, with the
chosen counts traced back. Where no set fills a window, one more remainder is cut to fit.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecmatch.llm.encoding import encoded_documents

_PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)
_ARROW = pa.schema(
    [(c, pa.int64()) for c in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")] + [("ids", pa.binary())]
)


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths (at most ``counts`` of each) whose sum comes closest to ``room``.

    ``sums`` has bit ``s`` set when a multiset of the lengths seen so far adds up to ``s``. Copies
    of a length enter as 1, 2, 4, ... copies, so a length held often costs few steps.
    """
    sums, steps, within = 1, [], (1 << (room + 1)) - 1
    for length in range(room, 0, -1):
        if not (held := counts.get(length)):
            continue
        left, copies = min(held, room // length), 1
        while left and not sums >> room:
            taken = min(copies, left)
            steps.append((length, taken, sums))
            sums |= (sums << (length * taken)) & within
            left, copies = left - taken, copies * 2
        if sums >> room:
            break
    chosen: dict[int, int] = defaultdict(int)
    target = sums.bit_length() - 1
    for length, taken, before in reversed(steps):
        if not before >> target & 1:
            chosen[length] += taken
            target -= length * taken
    return dict(chosen)


class Pool:
    """Document remainders that wait for a window, by length."""

    def __init__(self, window: int):
        self.window = window
        self.waiting: dict[int, deque] = defaultdict(deque)
        self.counts: dict[int, int] = defaultdict(int)  # remainders of each length
        self.size = 0

    def add(self, doc_id, start: int, ids: np.ndarray, total: int) -> None:
        if len(ids):
            self.waiting[len(ids)].append((doc_id, start, ids, total))
            self.counts[len(ids)] += 1
            self.size += 1

    def _take(self, length: int) -> tuple:
        self.counts[length] -= 1
        self.size -= 1
        return self.waiting[length].popleft()

    def _longest(self) -> int:
        return next(length for length in range(self.window, 0, -1) if self.counts.get(length))

    def fill(self) -> list[tuple]:
        """Remainders for one window, full unless the pool runs out."""
        chosen = [self._take(self._longest())]
        room = self.window - len(chosen[0][2])
        for length, n in closest_fill(self.counts, room).items():
            chosen += [self._take(length) for _ in range(n)]
            room -= length * n
        if room and self.size:  # all that is left is longer than the room
            doc_id, start, ids, total = self._take(self._longest())
            chosen.append((doc_id, start, ids[:room], total))
            self.add(doc_id, start + room, ids[room:], total)
        return chosen


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 1024,
    end_id: int | None = 0,
    pool_size: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut and pack the ids of all texts into sequences of at most ``window`` ids.

    One row per piece: ``doc_id, start`` (the document's ids before it), ``length, doc_tokens,
    sequence_id, offset`` (place in the sequence, without gaps) and ``ids`` (little-endian unsigned
    32-bit integers). Each partition packs its own documents and holds at most ``pool_size``
    remainders, so nothing is shuffled; only its last sequence can be short. ``sequence_id`` is
    unique, not gapless. A null text counts as empty; an empty document without ``end_id`` has no
    piece.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool, rows = Pool(window), []
        sequence = TaskContext.get().partitionId() << 40

        def put(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc_id, start, ids, total in pieces:
                rows.append((doc_id, start, len(ids), total, sequence, offset, ids.tobytes()))
                offset += len(ids)
            sequence += 1

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)
            rows.clear()
            return out

        for doc_id, ids in encoded_documents(batches, tokenizer_file, end_id):
            whole = len(ids) - len(ids) % window
            for at in range(0, whole, window):
                put([(doc_id, at, ids[at : at + window], len(ids))])
            pool.add(doc_id, whole, ids[whole:].copy(), len(ids))
            while pool.size > pool_size:
                put(pool.fill())
            if len(rows) >= 4096:
                yield flush()
        while pool.size:
            put(pool.fill())
        if rows:
            yield flush()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(pack, _PIECES)
