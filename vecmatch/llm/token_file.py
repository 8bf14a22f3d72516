"""Token files: document ids bit-packed at the fewest bits the vocabulary needs.

A token file is a Parquet folder that Spark writes and any store can hold. Each row is a block of
whole documents: ``part, block`` (its place), ``first`` (ids of the part before it), ``doc_ids``,
``ends`` (offset after each document's last id, within the block), ``bits`` and ``ids``, the packed
ids. Id ``i`` of a block takes the bits from ``i * bits`` on, lowest bit first, so a document or any
slice is read without unpacking the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecmatch.llm.encoding import encoded_documents

#: A block closes at the first document end after so many ids.
BLOCK_IDS = 1 << 17

_BLOCKS = "part int, block int, first long, doc_ids array<long>, ends array<long>, bits int, ids binary"


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` at ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(each, bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block; touches only the bytes that hold them."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", stop - start, start * bits // 8).astype("<u4")
    skip = start % 8  # eight ids fill whole bytes
    held = np.frombuffer(packed, np.uint8)[(start - skip) * bits // 8 : (stop * bits + 7) // 8]
    flat = np.unpackbits(held, count=(stop - start + skip) * bits, bitorder="little").reshape(-1, bits)[skip:]
    whole = np.zeros((len(flat), 32), np.uint8)
    whole[:, :bits] = flat
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel()


def write_token_file(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    vocabulary: int,
    end_id: int | None = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the ids of all texts, in ascending ``id_col`` order, as a token file at ``path``.

    ``vocabulary`` is the number of ids; it fixes the width. ``end_id`` follows each document (none
    if ``None``). A null text counts as empty; rows with equal ids stay side by side; rows without
    an id come first. An empty table makes an empty file.
    """
    bits = max(1, (max(vocabulary, (end_id or 0) + 1) - 1).bit_length())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, first = TaskContext.get().partitionId(), 0, 0
        doc_ids, held, size = [], [], 0

        def close() -> pa.RecordBatch:
            ends = np.cumsum([len(x) for x in held]).tolist()
            row = ([part], [block], [first], [doc_ids], [ends], [bits], [pack_ids(np.concatenate(held), bits)])
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary())
            names = ("part", "block", "first", "doc_ids", "ends", "bits", "ids")
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(row, kinds)], names)

        for doc_id, ids in encoded_documents(batches, tokenizer_file, end_id):
            doc_ids.append(doc_id)
            held.append(ids)
            size += len(ids)
            if size >= BLOCK_IDS:
                yield close()
                block, first, doc_ids, held, size = block + 1, first + size, [], [], 0
        if doc_ids:
            yield close()

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    ordered = rows.repartitionByRange(F.col(id_col)).sortWithinPartitions(id_col)
    ordered.mapInArrow(pack, _BLOCKS).write.option("compression", "zstd").parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it in the file. ``ids`` holds little-endian
    unsigned 32-bit integers (``numpy.frombuffer(ids, '<u4')``).
    """
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    # one number per part that was written, whatever the number of documents
    totals = blocks.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("n")).orderBy("part").collect()
    before = dict(zip((r["part"] for r in totals), np.cumsum([0, *(r["n"] for r in totals)]).tolist()))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
                cuts = [0, *b["ends"]]
                ids = [unpack_ids(b["ids"], b["bits"], lo, hi).tobytes() for lo, hi in zip(cuts, cuts[1:])]
                start = [before[b["part"]] + b["first"] + lo for lo in cuts[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(b["doc_ids"], pa.int64()), pa.array(start, pa.int64()),
                     pa.array(np.diff(cuts), pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return blocks.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
