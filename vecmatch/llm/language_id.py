"""Language identification with hyperdimensional n-gram profiles.

Each letter has a random vector of +1 and -1. A three-letter sequence is the product of its letters'
vectors, each shifted by its place; a text is the sum of its sequences, a language the sum of its
texts. A text gets the language whose vector has the highest cosine with its own.
(Joshi, Halseth and Kanerva, "Language geometry using random indexing", 2016.)
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecmatch.functions.worker import once_per_worker

UNDETERMINED = "und"
SYMBOLS = 64  # 0 stands for everything between words


def _symbol_table() -> np.ndarray:
    """Symbol of each code point: a-z have their own, other letters share the rest; case is ignored."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for point in range(sys.maxunicode + 1):
        if (char := chr(point)).isalpha():
            low = ord(char.lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low % (SYMBOLS - 27)
    return table


class Profiles:
    """Text vectors of ``dim`` numbers."""

    def __init__(self, dim: int, seed: int = 17):
        letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (SYMBOLS, dim))
        self.places = [np.roll(letters, shift, axis=1) for shift in (2, 1, 0)]
        self.table = once_per_worker("letter symbols", _symbol_table)

    def sequences(self, text: str) -> np.ndarray:
        """Code of each three-symbol sequence of the whole text; none if it has no letter."""
        symbols = self.table[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
        if not symbols.any():
            return np.zeros(0, np.int32)
        symbols = np.concatenate([[0], symbols, [0]]).astype(np.int32)
        symbols = symbols[np.concatenate([[True], (symbols[1:] > 0) | (symbols[:-1] > 0)])]
        return (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]

    def bundle(self, codes: np.ndarray) -> np.ndarray:
        """Sum of the sequences' vectors."""
        if len(codes) > SYMBOLS**2:
            each = np.bincount(codes)
            kinds = np.flatnonzero(each)
            counts = each[kinds]
        else:
            kinds, counts = np.unique(codes, return_counts=True)
        first, second, third = self.places
        total = np.zeros(first.shape[1], np.float32)
        for at in range(0, len(kinds), 8192):
            k = kinds[at : at + 8192]
            bound = first[k // SYMBOLS**2] * second[k // SYMBOLS % SYMBOLS] * third[k % SYMBOLS]
            total += counts[at : at + 8192].astype(np.float32) @ bound.astype(np.float32)
        return total


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", dim: int = 1024) -> dict[str, np.ndarray]:
    """Unit vector of each language, from every row with a text and a language.

    Each partition sums its texts per language; Spark adds these sums. What comes back is one
    vector per language. Rows whose text or language is null are ignored.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles, sums = Profiles(dim), {}
        for batch in (b.slice(at, 1024) for b in batches for at in range(0, b.num_rows, 1024)):
            codes: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                codes.setdefault(lang, []).append(profiles.sequences(text))
            for lang, found in codes.items():
                sums[lang] = sums.get(lang, 0) + profiles.bundle(np.concatenate(found)).astype(float)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))], ["lang", "v"]
        )

    known = docs.select(F.col(text_col), F.col(lang_col)).dropna()
    sums = known.mapInArrow(partial, "lang string, v array<double>").groupBy("lang").agg(
        vector_to_array(Summarizer.sum(array_to_vector("v"))).alias("v")
    )
    vectors = {r["lang"]: np.array(r["v"]) for r in sums.orderBy("lang").collect()}
    return {lang: v / np.linalg.norm(v) for lang, v in vectors.items() if v.any()}


def identify_languages(docs: DataFrame, languages: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole text of every row.

    ``score`` is the cosine with the chosen language, at least 0. A text that is null or has no
    letter, and any text when there are no languages, gets ``und`` and 0. Ties go to the language
    first in order.
    """
    names = sorted(languages)
    targets = np.array([languages[x] for x in names], np.float32)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        profiles = Profiles(targets.shape[1]) if names else None
        for i, text in enumerate(texts if names else ()):
            codes = profiles.sequences(text.as_py() or "")
            if len(codes):
                vector = profiles.bundle(codes)
                cosines = targets @ vector / max(np.linalg.norm(vector), 1e-9)
                found[i], scores[i] = names[int(cosines.argmax())], float(np.clip(cosines.max(), 0, 1))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    # a function that Spark takes for random runs once per row, wherever its result is used
    language = predict.asNondeterministic()(F.col(text_col).cast("string"))
    return docs.withColumn("_language", language).withColumns(
        {"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}
    ).drop("_language")
