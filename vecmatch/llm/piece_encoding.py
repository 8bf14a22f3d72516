"""SentencePiece models run by the ``tokenizers`` library.

The model file is parsed and its parts rebuilt: the normaliser, the mark that stands for a space, the
scores (unigram) or merge order (BPE) of the pieces, and bytes for characters without a piece. All ids
are compared with those of the ``sentencepiece`` library: texts are cut where no piece of the model can
cross, and each distinct part is encoded by both libraries when it is first seen. Models that allow no
such cut have their whole texts compared.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecmatch.functions.worker import once_per_worker
from vecmatch.llm.encoding import OTHER, SPACE, PartMemory, Parts, character_classes, text_groups

MARK = "▁"  # stands for a space
_UNIGRAM, _BPE = 1, 2  # model types of the format
#: New parts that are encoded in one go.
_PARTS_AT_ONCE = 1000


def _merges(pieces: dict[str, int], scores: list[float]) -> list[tuple[str, str]]:
    """Pairs of pieces that join into a piece, best score first."""
    found = []
    for piece, number in pieces.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in pieces and right in pieces:
                found.append((-scores[number], number, pieces[left], left, right))
    return [(left, right) for *_, left, right in sorted(found)]


class PieceModel:
    """A SentencePiece model file as a tokenizer."""

    def __init__(self, model_file: str, threads: int = 1):
        self.threads = threads
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as formats
        from tokenizers import AddedToken, Tokenizer, decoders, models, normalizers

        model = formats.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        kind, form = model.trainer_spec, model.normalizer_spec
        if kind.treat_whitespace_as_suffix or kind.model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models with spaces before words are supported")
        scores = [p.score for p in model.pieces]
        if kind.model_type == _UNIGRAM:
            rebuilt = models.Unigram([(p.piece, p.score) for p in model.pieces], kind.unk_id, kind.byte_fallback)
        else:
            ids = {p.piece: i for i, p in enumerate(model.pieces)}
            normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == p.NORMAL}
            unknown = model.pieces[kind.unk_id].piece
            rebuilt = models.BPE(ids, _merges(normal, scores), unk_token=unknown, fuse_unk=True, byte_fallback=kind.byte_fallback)
        tokenizer = Tokenizer(rebuilt)
        steps = [normalizers.Precompiled(form.precompiled_charsmap)] if form.precompiled_charsmap else []
        if form.remove_extra_whitespaces:
            steps += [normalizers.Strip(), normalizers.Replace(re_spaces(), " ")]
        if form.add_dummy_prefix:
            steps.append(normalizers.Prepend(" "))
        self.prefix = form.add_dummy_prefix
        self.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
        tokenizer.decoder = decoders.Sequence(
            [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *[decoders.Strip(" ", 1, 0)] * self.prefix]
        )
        tokenizer.add_special_tokens([AddedToken(p.piece, normalized=False) for p in model.pieces if p.type == p.CONTROL])
        tokenizer.encode_special_tokens = True
        self.tokenizer = tokenizer
        self.original = SentencePieceProcessor(model_file=model_file)
        self.classes = character_classes()
        self.classes[[ord(" "), ord(MARK)]] = OTHER, SPACE
        pieces = [p.piece for p in model.pieces if p.type not in (p.BYTE, p.CONTROL, p.UNKNOWN)]
        #: whether texts are as they come, but for the mark, and can be cut without a change of ids
        self.by_parts = not form.precompiled_charsmap and not form.remove_extra_whitespaces and kind.byte_fallback
        self.by_parts &= not any("\n" in p for p in pieces)
        self.cuts = self._cuts(pieces)
        self.newline = self.tokenizer.encode("\n", add_special_tokens=False).ids[-1]
        #: ids and decoded text of each part, as bytes
        self.made_of = PartMemory(self._make)

    def _cuts(self, pieces: list[str]) -> np.ndarray:
        """Between which classes of characters (before, after) no piece lies."""
        cuts = np.ones((8, 8), bool)
        for piece in pieces:
            kinds = self.classes[np.minimum([ord(c) for c in piece], len(self.classes) - 1)]
            cuts[kinds[:-1], kinds[1:]] = False
        return cuts

    def normalise(self, texts: list[str]) -> list[str]:
        if self.by_parts:
            return [(MARK * self.prefix + t).replace(" ", MARK) if t else t for t in texts]
        return [self.normalizer.normalize_str(t) for t in texts]

    def _make(self, parts: list[str]) -> list[tuple[bytes, bytes]]:
        """Ids and decoded text of new parts. Line ends, which are parts and tokens of their own, keep them apart."""
        made = {}
        others = [p for p in parts if p != "\n"]
        for at in range(0, len(others), _PARTS_AT_ONCE):
            some = others[at : at + _PARTS_AT_ONCE]
            joined = "\n".join(["", *some, ""])
            ids = self.tokenizer.encode(joined, add_special_tokens=False).ids
            want = self.original.encode(joined.replace(MARK, " "), num_threads=self.threads)
            found = np.array(ids, "<u4")
            ends = np.flatnonzero(found == self.newline)
            if ids != want[len(want) - len(ids) :] or len(ends) != len(some) + 1:
                wrong = next((p for p in some if self.differing([p.removeprefix(MARK)])), joined)
                raise ValueError(f"the rebuilt tokenizer differs from the model on {wrong.removeprefix(MARK)[:200]!r}")
            data, texts = found.tobytes(), self.tokenizer.decode(ids, skip_special_tokens=True).split("\n")[1:]
            for part, a, b, text in zip(some, ends[:-1].tolist(), ends[1:].tolist(), texts):
                made[part] = data[4 * a + 4 : 4 * b], text.encode()
        made["\n"] = np.array([self.newline], "<u4").tobytes(), b"\n"
        return [made[p] for p in parts]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers."""
        return self.encode_and_decode(texts)[0]

    def encode_and_decode(self, texts: list[str]) -> tuple[list[np.ndarray], list[str]]:
        """Ids of each text, and the text that they give back."""
        marked = self.normalise(texts)
        if not self.by_parts:
            found = [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(marked, add_special_tokens=False)]
            return found, self.tokenizer.decode_batch([x.tolist() for x in found], skip_special_tokens=True)
        (ids, ends), (data, stops) = self.marked_parts(marked)
        decoded = [x.tobytes().decode() for x in np.split(data, stops[:-1])] if texts else []
        return np.split(ids, ends[:-1]) if texts else [], [t.removeprefix(" ") if self.prefix else t for t in decoded]

    def marked_parts(self, marked: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of normalised texts, joined, and where each text's end; the same for the bytes of the decoded texts."""
        parts = Parts(marked, self.classes, self.cuts)
        made = self.made_of(parts.distinct.to_numpy(zero_copy_only=False).tolist())
        return [parts.gather([m[k] for m in made], kind) for k, kind in enumerate(("<u4", "u1"))]

    def differing(self, texts: list[str], ids: list[np.ndarray] | None = None) -> list[str]:
        """Texts for which the two libraries disagree on ids; ``ids`` are those of the tokenizers library, if already made."""
        if ids is None:
            marked = [self.normalizer.normalize_str(t) for t in texts]
            ids = [np.array(e.ids) for e in self.tokenizer.encode_batch_fast(marked, add_special_tokens=False)]
        wanted = self.original.encode(texts, num_threads=self.threads)
        return [t for t, found, want in zip(texts, ids, wanted, strict=True) if found.tolist() != want]


def re_spaces():
    """Pattern of a run of spaces, for the tokenizers library."""
    from tokenizers import Regex

    return Regex(" {2,}")


def encode_pieces(
    docs: DataFrame, model_file: str, threads: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, text, ids, decoded`` for every row: the whole text's piece ids, and the text they give back.

    ``ids`` holds little-endian unsigned 32-bit integers. A null text counts as empty. ``threads``
    is the number of threads that encode a batch (default: ``spark.task.cpus``). Ids that differ from the
    sentencepiece library's are an error.
    """
    threads = threads or int(docs.sparkSession.sparkContext.getConf().get("spark.task.cpus", "1"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = once_per_worker(("pieces", model_file, threads), lambda: PieceModel(model_file, threads))
        for batch, texts in text_groups(batches):
            ids, decoded = model.encode_and_decode(texts)
            if not model.by_parts and (wrong := model.differing(texts, ids)):
                raise ValueError(f"the rebuilt tokenizer differs from the model on {wrong[0][:200]!r}")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(decoded, pa.string())],
                ["doc_id", "text", "ids", "decoded"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, text string, ids binary, decoded string")
