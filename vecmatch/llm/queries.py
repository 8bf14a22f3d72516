"""The training-data jobs over a folder of input tables, each a function of ``(spark, data_dir)``.

Jobs that need a tokenizer take the folder of its files; it defaults to the one that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecmatch.llm import exact_dedup, language_id, near_dedup, packing, page_text, pseudonyms, sharding, vector_search
from vecmatch.llm.chat_examples import chat_examples, read_back
from vecmatch.llm.piece_encoding import encode_pieces
from vecmatch.llm.spelling_variants import spelling_variants
from vecmatch.llm.token_file import read_token_file, write_token_file
from vecmatch.sources.storage import new_work_dir
from vecmatch.sources.tables import read_table

BYTE_BPE_IDS = 50257


def byte_bpe(tokenizer_dir: str | None) -> str:
    """The byte-level BPE tokenizer's file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_file(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as a packed token file and report what it holds, read back from it.

    ``doc_id, start`` (ids of all documents before), ``n_tokens`` (with the end id) and
    ``ids_crc32`` (checksum of the ids as little-endian unsigned 32-bit integers).
    """
    path = new_work_dir(spark, "token-file")
    write_token_file(read_table(spark, data_dir, "documents"), path, byte_bpe(tokenizer_dir), BYTE_BPE_IDS)
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter (by checksum of the id) whose labels were not learned from, so
    accuracy can be measured there.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    languages = language_id.train_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs.select("doc_id", "text"), languages)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with a SentencePiece model and decode it again.

    ``doc_id, n_pieces, ids_crc32`` (of the ids as little-endian unsigned 32-bit integers),
    ``decoded_crc32`` (of the decoded text) and ``lossless`` (whether that is the text itself).
    """
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = F.coalesce("text", F.lit(""))
    return encode_pieces(read_table(spark, data_dir, "documents"), model).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
        F.crc32(F.col("decoded").cast("binary")).alias("decoded_crc32"), (F.col("decoded") == text).alias("lossless"),
    )


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that pseudonyms depend on: the setting ``spark.vecmatch.pseudonym.key``.

    Without one, a random key is set for the session: its pseudonyms cannot be reversed, nor linked to
    those of other sessions.
    """
    if not spark.conf.get("spark.vecmatch.pseudonym.key", ""):
        spark.conf.set("spark.vecmatch.pseudonym.key", secrets.token_hex(32))
    return spark.conf.get("spark.vecmatch.pseudonym.key")


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced: ``doc_id, text, n_replaced``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark))


def document_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of equal documents stays; the older half of the ids is the snapshot the rest is held against."""
    docs = read_table(spark, data_dir, "documents")
    return exact_dedup.deduplicate(docs, exact_dedup.middle_id(docs))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document over three-word shingles, and its group within two bits."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), words=3, radius=2)


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    return vector_search.nearest_by_product(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in 16 shards of nearly equal bytes.

    ``law`` names what the shards hold to; ``grown_shard`` is null, since adding a shard deals anew.
    """
    dealt = sharding.shard_by_bytes(read_table(spark, data_dir, "documents"), shards=16)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    return page_text.extract_pages(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 ids."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), byte_bpe(tokenizer_dir), window=1024)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def conversation_examples(turns: DataFrame) -> DataFrame:
    """Training examples of all conversations, and digests of what their formatted texts hold.

    ``conv_id, n_turns, turns_sha256`` (of role, line feed, text and line feed per turn), ``loss_chars,
    loss_sha256`` (of all trainable text) and ``formatted_chars``.
    """

    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    replies = F.array_join("replies", "")
    return read_back(chat_examples(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(said).alias("turns_sha256"),
        F.length(replies).cast("long").alias("loss_chars"), digest(replies).alias("loss_sha256"), "formatted_chars",
    )


def word_forms(docs: DataFrame) -> DataFrame:
    """Words of six letters or more that occur five times or more, each with the far more common word it is a variant of."""
    return spelling_variants(docs, min_length=6, min_count=5, ratio=5)
