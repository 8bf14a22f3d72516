"""Batching and pooling of the encoder operator, with a made-up stand-in encoder."""

import numpy as np

from vecmatch.operators.encoder import encoder_embed


def test_cls_and_mean_pooling(spark):
    # defined inside the test so that it is shipped to the workers by value
    def stub_encoder_factory():
        # a made-up encoder: token i of a text gets the vector (len(word), i, 1)
        def encode(texts):
            toks = [["[CLS]"] + t.split() for t in texts]
            width = max(len(t) for t in toks)
            hidden = np.zeros((len(texts), width, 3))
            mask = np.zeros((len(texts), width))
            for b, words in enumerate(toks):
                for i, w in enumerate(words):
                    hidden[b, i] = (len(w), i, 1.0)
                    mask[b, i] = 1
            return hidden, mask

        return encode

    df = spark.createDataFrame([(1, "red mug"), (2, "plate"), (3, None)], "id int, text string")
    cls = {r["id"]: r["vector"] for r in encoder_embed(df, "id", "text", stub_encoder_factory, "cls", 2).collect()}
    assert cls == {1: [5.0, 0.0, 1.0], 2: [5.0, 0.0, 1.0], 3: [5.0, 0.0, 1.0]}
    mean = {r["id"]: r["vector"] for r in encoder_embed(df, "id", "text", stub_encoder_factory, "mean", 2).collect()}
    assert mean[1] == [(5 + 3 + 3) / 3, 1.0, 1.0]
    assert mean[2] == [(5 + 5) / 2, 0.5, 1.0]
    assert mean[3] == [5.0, 0.0, 1.0]
