import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from vecmatch.llm import encoding
from vecmatch.llm.encoding import byte_level_encoder
from vecmatch.llm.packing import closest_fill, pack_documents
from vecmatch.llm.piece_encoding import PieceModel, encode_pieces
from vecmatch.llm.token_file import pack_ids, read_token_file, unpack_ids, write_token_file

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, ids string, start string"  # the last two clash with columns that the operators make
TEXTS = [None, "", " ", "It's  one's\n\n own.", "<|endoftext|> as text", "a　 b\x1c c  d", "word " * 3000, "x" * 5000, "same", "same"]

any_text = st.text(st.one_of(st.sampled_from(" \n\t'.,_s1aé 　\x1c\x00ٱ"), st.characters(exclude_categories=["Cs", "Cn"])), max_size=40)


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.lists(any_text, max_size=4))
def test_parts_give_the_ids_of_whole_texts(plain, texts):
    assert [x.tolist() for x in byte_level_encoder(BYTE_BPE).encode(texts)] == [plain(t) for t in texts]


@settings(deadline=None)
@given(st.integers(1, 32), st.data())
def test_packed_ids_unpack_from_any_place(bits, data):
    ids = np.array(data.draw(st.lists(st.integers(0, 2**bits - 1), max_size=60)), "<u4")
    lo = data.draw(st.integers(0, len(ids)))
    hi = data.draw(st.integers(lo, len(ids)))
    packed = pack_ids(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    assert unpack_ids(packed, bits, lo, hi).tolist() == ids[lo:hi].tolist()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 7 % 10, t, "", "") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.mark.parametrize("vocabulary", [50257, 70000])
def test_token_file_round_trip(spark, docs, scratch, plain, vocabulary):
    write_token_file(docs, scratch, BYTE_BPE, vocabulary)
    got = sorted(read_token_file(spark, scratch).collect(), key=lambda r: r["doc_id"])
    start = 0
    for row, want in zip(got, sorted(docs.collect(), key=lambda r: r["doc_id"]), strict=True):
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["doc_id"], ids, row["start"]) == (want["doc_id"], plain(want["text"]) + [0], start)
        start += row["n_tokens"]


def test_empty_token_file(spark, docs, scratch):
    write_token_file(docs.limit(0), scratch, BYTE_BPE, 50257)
    assert read_token_file(spark, scratch).collect() == []


@given(st.dictionaries(st.integers(1, 12), st.integers(1, 3), max_size=5), st.integers(0, 20))
def test_closest_fill_is_the_best_subset(counts, room):
    sums = {0}
    for length, n in counts.items():
        sums = {s + length * k for s in sums for k in range(n + 1)}
    chosen = closest_fill(counts, room)
    assert all(n <= counts[length] for length, n in chosen.items())
    assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= room)


def test_packing_places_each_id_once(docs, plain):
    pieces = pack_documents(docs.repartition(2), BYTE_BPE, window=64, pool_size=3).collect()
    found, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids = found.setdefault(p["doc_id"], [])
        assert p["start"] == len(ids)
        ids += np.frombuffer(p["ids"], "<u4").tolist()
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert found == {r["doc_id"]: plain(r["text"]) + [0] for r in docs.collect()}
    for parts in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(parts)]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    assert sum(sum(n for _, n in parts) < 64 for parts in sequences.values()) <= 2  # the last of each partition


def test_packing_of_nothing(docs):
    assert pack_documents(docs.limit(0), BYTE_BPE).collect() == []


@pytest.fixture(scope="module")
def pieces():
    return PieceModel(PIECES)


def _unigram_file(path, bytes_for_unknown):
    """A small unigram model: letters, a few longer pieces with made-up scores, and bytes for the rest."""
    from sentencepiece import sentencepiece_model_pb2 as formats

    model = formats.ModelProto()
    with open(PIECES, "rb") as f:
        model.ParseFromString(f.read())
    kinds = formats.ModelProto.SentencePiece
    kept = [p for p in model.pieces if p.type != kinds.NORMAL]
    del model.pieces[:]
    model.pieces.extend(p for p in kept if bytes_for_unknown or p.type != kinds.BYTE)
    for i, piece in enumerate(["▁", *"aest.,1", "▁a", "as", "sa", "tea", "▁tea", "est", "ste", "▁▁", "aa", ".,"]):
        model.pieces.append(kinds(piece=piece, score=-1 - i * 0.37 % 3))
    model.trainer_spec.model_type = formats.TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = bytes_for_unknown
    path.write_bytes(model.SerializeToString())
    return str(path)


@settings(max_examples=300, deadline=None)
@given(st.lists(any_text, max_size=3))
def test_pieces_equal_the_original_library(pieces, texts):
    ids, decoded = pieces.encode_and_decode(texts)
    assert pieces.differing(texts, ids) == []
    assert decoded == [pieces.original.decode(pieces.original.encode(t)) for t in texts]


@pytest.mark.parametrize("bytes_for_unknown", [True, False])
def test_unigram_pieces_equal_the_original_library(tmp_path, bytes_for_unknown):
    model = PieceModel(_unigram_file(tmp_path / "unigram.model", bytes_for_unknown))
    assert model.by_parts == bytes_for_unknown

    @settings(max_examples=200, deadline=None)
    @given(st.lists(st.text("aest.,1 \n" + "é" * bytes_for_unknown, max_size=30), max_size=3))
    def compare(texts):
        assert model.differing(texts, model.encode(texts)) == []

    compare()


def test_pieces_of_an_empty_table(docs):
    assert encode_pieces(docs.limit(0), PIECES).collect() == []


def test_encoded_pieces_decode_to_the_text(docs):
    assert all(r["decoded"] == (r["text"] or "") for r in encode_pieces(docs, PIECES).collect())


def test_every_text_is_compared_with_the_original_library(spark, tmp_path):
    from sentencepiece import sentencepiece_model_pb2 as formats

    model = formats.ModelProto()
    with open(PIECES, "rb") as f:
        model.ParseFromString(f.read())
    # the two libraries treat a piece of this type differently
    next(p for p in model.pieces if p.piece == "ing").type = formats.ModelProto.SentencePiece.USER_DEFINED
    (tmp_path / "changed.model").write_bytes(model.SerializeToString())
    texts = spark.createDataFrame([(i, "a text") for i in range(300)] + [(300, "singing")], "doc_id long, text string").coalesce(1)
    assert encode_pieces(texts.where("doc_id < 300"), str(tmp_path / "changed.model")).count() == 300
    with pytest.raises(Exception, match="differs from the model on 'singing'"):
        encode_pieces(texts, str(tmp_path / "changed.model")).collect()


def test_new_parts_are_made_a_bounded_number_at_a_time():
    seen = []

    def make(parts):
        seen.append(len(parts))
        return [p.upper() for p in parts]

    parts = [f"w{i}" for i in range(3 * encoding.PARTS_AT_ONCE + 5)]
    assert encoding.PartMemory(make)(parts) == [p.upper() for p in parts]
    assert sum(seen) == len(parts) and max(seen) <= encoding.PARTS_AT_ONCE
