"""Fast exact encoding of long texts with a tokenizer of the ``tokenizers`` library.

Natural text repeats its words, so each distinct word is encoded once and kept for later texts. Texts
are cut where no token can cross, by the classes of the two characters at the cut; the parts' ids
joined are then exactly the ids of the whole text. Cutting and looking up parts works on whole arrays.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from vecmatch.functions.worker import once_per_worker

#: Classes of characters: what may be anything, the space, the line feed, other white space, letters,
#: numbers, the apostrophe, and the rest.
UNKNOWN, SPACE, LINE_FEED, WHITE, LETTER, NUMBER, APOSTROPHE, OTHER = range(8)
#: Characters from here on are of an unknown class; none of them is white space.
_TABLE_END = 0x3001

#: Characters of text that are encoded together; bounds what a task holds besides its Arrow batch.
CHARS_AT_ONCE = 1 << 21
#: New parts that are made together; what a tokenizer returns for a part takes many times the room of what is kept.
PARTS_AT_ONCE = 4096


def character_classes() -> np.ndarray:
    """Class of each character below ``_TABLE_END``, and of all others in the last place."""
    table = np.full(_TABLE_END + 1, UNKNOWN, np.uint8)
    of_category = {"L": LETTER, "N": NUMBER, "M": OTHER, "P": OTHER, "S": OTHER, "Z": WHITE}
    for i in range(_TABLE_END):
        table[i] = of_category.get(unicodedata.category(chr(i))[0], UNKNOWN)
    table[[*range(0x09, 0x0E), 0x85]] = WHITE
    table[ord(" ")], table[ord("\n")], table[ord("'")] = SPACE, LINE_FEED, APOSTROPHE
    return table


def byte_level_cuts() -> np.ndarray:
    """Between which classes (before, after) no token of byte-level BPE can lie.

    None goes over the start of white space, nor from letters or digits to other characters or back,
    but for an apostrophe, which may start a contraction.
    """
    cuts = np.zeros((8, 8), bool)
    white = [SPACE, LINE_FEED, WHITE]
    cuts[:, white] = True
    cuts[np.ix_(white, white)] = False
    cuts[[LETTER, NUMBER], OTHER] = cuts[OTHER, [LETTER, NUMBER]] = True
    return cuts


class Parts:
    """Texts cut into parts: ``distinct`` parts, the number of each part in order, and the parts in each text."""

    def __init__(self, texts: Sequence[str], classes: np.ndarray, cuts: np.ndarray):
        joined = "".join(texts)
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        chars = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        kinds = classes[np.minimum(chars, len(classes) - 1)]
        starts = np.zeros(len(chars) + 1, bool)
        starts[1:-1] = cuts.ravel()[kinds[:-1] * np.uint8(len(cuts)) + kinds[1:]]
        starts[0] = starts[-1] = True
        starts[ends] = True
        at = np.flatnonzero(starts)
        data = joined.encode()
        places = at
        if len(data) > len(chars):
            widths = np.ones(len(chars), np.uint8)
            for least in (0x80, 0x800, 0x10000):
                widths += chars >= least
            places = np.concatenate([[0], np.cumsum(widths, dtype=np.int64)])[at]
        number = len(at) - 1 if joined else 0
        found = pa.StringArray.from_buffers(number, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
        self.distinct: pa.StringArray = found.dictionary
        self.numbers = found.indices.to_numpy()
        #: place, among all parts, after the last part of each text
        self.ends = np.searchsorted(at, ends) if joined else np.zeros(len(texts), np.int64)

    def gather(self, held: list[bytes], kind: str) -> tuple[np.ndarray, np.ndarray]:
        """Values of all parts in order, given those of each distinct part as bytes, and the place after each text's last."""
        sizes = np.fromiter(map(len, held), np.int64, len(held)) // np.dtype(kind).itemsize
        return gather_slices(np.frombuffer(b"".join(held), kind), sizes, self.numbers, self.ends)


def gather_slices(values: np.ndarray, sizes: np.ndarray, numbers: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slices ``numbers`` of ``values`` (slice ``i`` has ``sizes[i]`` values, in order) joined, and where each of ``ends`` slices ends."""
    lengths = sizes[numbers]
    after = np.concatenate([[0], np.cumsum(lengths)])
    shift = (np.cumsum(sizes) - sizes)[numbers] - after[:-1]
    return values[np.repeat(shift, lengths) + np.arange(after[-1])], after[ends]


class PartMemory:
    """What was made of each distinct part, for at least the last ``size`` and at most twice as many parts.

    ``make`` takes a list of new parts and returns a value (not ``None``) for each.
    """

    def __init__(self, make, size: int = 150_000):
        self.make, self.size = make, size
        self._recent: dict = {}
        self._older: dict = {}

    def __call__(self, parts: list[str]) -> list:
        if len(self._recent) > self.size:
            self._recent, self._older = {}, self._recent
        found = list(map(self._recent.get, parts))
        missing = [i for i, value in enumerate(found) if value is None]
        if missing and self._older:
            for i in missing:
                found[i] = self._older.get(parts[i])
            self._recent.update((parts[i], found[i]) for i in missing if found[i] is not None)
            missing = [i for i in missing if found[i] is None]
        if missing:
            new = [parts[i] for i in missing]
            made = [value for at in range(0, len(new), PARTS_AT_ONCE) for value in self.make(new[at : at + PARTS_AT_ONCE])]
            self._recent.update(zip(new, made, strict=True))
            for i, value in zip(missing, made):
                found[i] = value
        return found


class WordEncoder:
    """Encodes texts part by part through a memory of encoded parts."""

    def __init__(self, tokenizer, cuts: np.ndarray):
        self.tokenizer, self.cuts, self.classes = tokenizer, cuts, character_classes()
        self.ids_of = PartMemory(self.encode_parts)

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers, without special tokens."""
        parts = Parts(texts, self.classes, self.cuts)
        ids, ends = parts.gather(self.ids_of(parts.distinct.to_numpy(zero_copy_only=False).tolist()), "<u4")
        return np.split(ids, ends[:-1]) if texts else []


def byte_level_encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's encoder for a byte-level BPE file; special tokens in a text are ordinary text."""

    def make() -> WordEncoder:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return WordEncoder(tokenizer, byte_level_cuts())

    return once_per_worker(("byte-level encoder", tokenizer_file), make)


def text_groups(batches, text: int = 1) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of Arrow ``batches`` with about ``CHARS_AT_ONCE`` characters, and their texts (null: empty)."""
    for batch in batches:
        texts = [t or "" for t in batch.column(text).to_pylist()]
        start = size = 0
        for i, t in enumerate(texts):
            size += len(t)
            if size >= CHARS_AT_ONCE or i == len(texts) - 1:
                yield batch.slice(start, i + 1 - start), texts[start : i + 1]
                start, size = i + 1, 0


def encoded_documents(batches, tokenizer_file: str, end_id: int | None) -> Iterator[tuple[object, np.ndarray]]:
    """Per row of Arrow ``batches`` (id, text): the id and the token ids, closed by ``end_id``."""
    encoder = byte_level_encoder(tokenizer_file)
    end = np.array([] if end_id is None else [end_id], "<u4")
    for rows, texts in text_groups(batches):
        for doc_id, ids in zip(rows.column(0).to_pylist(), encoder.encode(texts), strict=True):
            yield doc_id, np.concatenate([ids, end])
