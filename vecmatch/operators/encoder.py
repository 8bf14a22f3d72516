"""Transformer-encoder embeddings of a text column, batched in Python workers.

The encoder is supplied by the caller as a zero-argument factory returning a function
``encode(texts: list[str]) -> (hidden_states, mask)``: ``hidden_states`` has shape
(batch, tokens, dim) and ``mask`` (batch, tokens) marks real tokens. The factory runs once
per Python worker process (the model is loaded there, not shipped per row); this module owns
the batching and the pooling:

* ``cls``: the hidden state of the first token;
* ``mean``: the mean over all positions the mask marks, special tokens included.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from vecmatch.functions.worker import once_per_worker

Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]



def pool(hidden: np.ndarray, mask: np.ndarray, mode: str) -> np.ndarray:
    if mode == "cls":
        return hidden[:, 0, :]
    if mode == "mean":
        m = mask.astype(np.float64)[:, :, None]
        return (hidden * m).sum(axis=1) / np.maximum(m.sum(axis=1), 1.0)
    raise ValueError("mode must be 'cls' or 'mean'")


def encoder_embed(
    df: DataFrame,
    id_col: str,
    text_col: str,
    encoder_factory: Callable[[], Encoder],
    mode: str = "cls",
    batch_size: int = 64,
) -> DataFrame:
    """``(id, vector)`` for every row, computed with ``mapInPandas`` in batches of ``batch_size``."""
    if mode not in ("cls", "mean"):
        raise ValueError("mode must be 'cls' or 'mean'")
    schema = StructType([df.schema[id_col], StructField("vector", ArrayType(DoubleType()))])
    key = ("encoder", uuid.uuid4().hex)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = once_per_worker(key, encoder_factory)
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                chunk = pdf.iloc[start:start + batch_size]
                texts = chunk[text_col].fillna("").astype(str).tolist()
                hidden, mask = encode(texts)
                vecs = pool(np.asarray(hidden, dtype=np.float64), np.asarray(mask), mode)
                yield pd.DataFrame({id_col: chunk[id_col].to_numpy(), "vector": [v.tolist() for v in vecs]})

    return df.select(id_col, text_col).mapInPandas(run, schema)
