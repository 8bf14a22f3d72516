"""The similar-products table kept current while invoice lines arrive.

Each product has a list of the products most similar to it. A batch of lines changes the descriptions,
and so the vectors, of some products. Only these are compared with all others; the list of any other
product is corrected where a changed one enters it, leaves it or moves in it. A list that loses products
may need one that was never stored, and is then searched anew. Reverse lists tell which products' lists
hold a given one.

Three keyed tables lie below the job's folder: ``latest`` (the last line of each product), ``similar``
(the result) and ``holders`` (the reverse lists). A batch first adds to ``holders``, then merges
``similar``, and ``latest`` last. A batch that is run again, after a stop at any point, finds what
is left to do by comparing with ``similar``.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecmatch.functions import vectors as V
from vecmatch.operators import embed
from vecmatch.operators import text as text_ops
from vecmatch.operators.prep import stamp_predictions
from vecmatch.operators.similarity import dense_topk
from vecmatch.sources import storage
from vecmatch.sources.keyed_table import KeyedTable
from vecmatch.streaming.jobs import run_to_end, stage_batch

_LIST = "array<struct<score:double,doc:string>>"


def _entries(lists: Column) -> Column:
    """List entries as they rank: highest score first, then the smaller code."""
    return F.transform(lists, lambda e: F.struct((-e["score"]).alias("less"), e["doc"].alias("doc")))


class SimilarProducts:
    """The table at ``root`` with the ``k`` most similar products of each.

    ``word_vectors`` (word, vector of length ``dim``) and ``stopwords`` turn descriptions into vectors.
    Rows are stamped with ``model_version`` and ``run_time`` when they are written. All tables are parted
    into ``buckets`` by product code; merges rewrite only the buckets that they touch.
    """

    def __init__(self, root: str, stopwords: DataFrame, word_vectors: DataFrame, dim: int, model_version: int, run_time: str,
                 k: int = 5, buckets: int = 8):
        self.spark = word_vectors.sparkSession
        self.root, self.stopwords, self.vectors, self.dim = root, stopwords, word_vectors, dim
        self.model_version, self.run_time, self.k, self.buckets = model_version, run_time, k, buckets
        self.latest, self.similar, self.holders = (KeyedTable(self.spark, f"{root}/{name}") for name in ("latest", "similar", "holders"))

    def _embedded(self, latest: DataFrame) -> DataFrame:
        """``StockCode, description_preprocessed, prediction`` of the given products."""
        raw = latest.withColumn("raw_tokens", text_ops.tokens_of(F.col("line.Description")))
        docs = text_ops.remove_stopwords(raw, "raw_tokens", "description_preprocessed", self.stopwords, ["StockCode"])
        docs = docs.select("StockCode", "description_preprocessed")
        pooled = embed.pooled_word_vectors(docs, ["StockCode"], "description_preprocessed", self.vectors, self.dim, "known")
        return docs.join(pooled.select("StockCode", "vector"), "StockCode", "left").select(
            "StockCode", "description_preprocessed", F.coalesce("vector", V.zeros(self.dim)).alias("prediction")
        )

    def _searched(self, queries: DataFrame, items: DataFrame) -> DataFrame:
        """``StockCode, found``: the best ``k`` of ``items`` for each of ``queries`` that has any."""
        top = dense_topk(queries, items, "StockCode", "StockCode", q_vec="prediction", c_vec="prediction", metric="cosine",
                         k=self.k, threshold=0.0, inclusive=False, exclude_self=True)
        ranked = F.array_sort(F.collect_list(F.struct("rank", "score", F.col("c0").alias("doc"))))
        found = F.transform(ranked, lambda e: F.struct(e["score"].alias("score"), e["doc"].alias("doc")))
        return top.groupBy(F.col("q0").alias("StockCode")).agg(found.alias("found"))

    def _holding(self, changed: DataFrame) -> DataFrame:
        """``StockCode, left``: products whose lists may hold changed ones, and which."""
        asked = changed.select(self._bucket("StockCode"), F.col("StockCode").alias("doc"))
        return self.holders.lookup(asked, ["bucket", "doc"]).groupBy("StockCode").agg(F.collect_set("doc").alias("left"))

    def _bucket(self, code: str) -> Column:
        return F.pmod(F.xxhash64(code), F.lit(self.buckets)).cast("int").alias("bucket")

    def _corrected(self, old: DataFrame, changed: DataFrame) -> DataFrame:
        """``StockCode, found, sure`` for unchanged products whose lists a changed one may enter or leave.

        What was never stored ranks after the end of a full list, so a corrected list is ``sure`` as long
        as it does not reach beyond that end.
        """
        met = old.join(self._searched(old, changed), "StockCode", "left").join(self._holding(changed), "StockCode", "left")
        stay = F.filter("similar_products", lambda e: ~F.array_contains(F.coalesce("left", F.array().cast("array<string>")), e["doc"]))
        merged = F.slice(F.array_sort(_entries(F.concat(stay, F.coalesce("found", F.array().cast(_LIST))))), 1, self.k)
        met = met.where("found is not null or left is not null").withColumn("merged", merged).withColumn("before", _entries(F.col("similar_products")))
        full = F.size("before") == self.k
        sure = ~full | ((F.size("merged") == self.k) & (F.try_element_at("merged", F.lit(-1)) <= F.try_element_at("before", F.lit(-1))))
        back = F.transform("merged", lambda e: F.struct((-e["less"]).alias("score"), e["doc"].alias("doc")))
        return met.select("StockCode", back.alias("found"), sure.alias("sure"), F.col("similar_products").alias("stored"))

    def _refresh(self, latest: DataFrame) -> None:
        """Bring the table up to date with the last lines of some products."""
        new = self._embedded(latest).withColumn("fresh", F.lit(True))
        if self.similar.exists():
            known = self.similar.lookup(new).select("StockCode", F.struct("description_preprocessed", "prediction").alias("known"))
            new = new.join(known, "StockCode", "left").where(
                ~F.struct("description_preprocessed", "prediction").eqNullSafe(F.col("known"))
            ).drop("known")
        changed = new.checkpoint()
        if changed.isEmpty():
            return
        lists = self._searched
        if not self.similar.exists():
            rows = changed.join(lists(changed, changed), "StockCode", "left")
        else:
            old = self.similar.read().join(changed, "StockCode", "left_anti").checkpoint()
            products = old.select("StockCode", "description_preprocessed", "prediction", F.lit(False).alias("fresh"))
            everything = products.unionByName(changed)
            corrected = self._corrected(old, changed).checkpoint()
            unsure = products.join(corrected.where("not sure"), "StockCode", "left_semi")
            anew = unsure.unionByName(changed)
            searched = anew.join(lists(anew, everything), "StockCode", "left")
            moved = products.join(corrected.where("sure").select("StockCode", "found"), "StockCode")
            stored = corrected.select("StockCode", "stored")
            rows = searched.unionByName(moved).join(stored, "StockCode", "left").where(
                F.col("fresh") | ~F.coalesce("found", F.array().cast(_LIST)).eqNullSafe(F.col("stored"))
            )
        self._write(rows.withColumn("similar_products", F.coalesce("found", F.array().cast(_LIST))))

    def _write(self, rows: DataFrame) -> None:
        rows = stamp_predictions(rows.select("StockCode", "description_preprocessed", "prediction", "similar_products"), self.model_version, self.run_time)
        rows = rows.select("StockCode", "description_preprocessed", "prediction", "model_version", "inference_timestamp", "similar_products").checkpoint()
        held = rows.select("StockCode", F.explode("similar_products.doc").alias("doc")).select(self._bucket("doc"), "doc", "StockCode")
        self.holders.create_or_merge(held, ["bucket", "doc", "StockCode"], ["bucket"])
        self.similar.create_or_merge(rows, "StockCode", buckets=self.buckets)

    def add_lines(self, lines: DataFrame) -> None:
        """Take in a batch of invoice lines; lines that came before change nothing."""
        place = F.struct("source_file", "line_no")
        last = text_ops.complete_lines(lines).groupBy("StockCode").agg(
            F.max_by(F.struct("source_file", "line_no", "Description"), place).alias("line")
        )
        if self.latest.exists():
            stored = self.latest.lookup(last).select("StockCode", F.col("line").alias("stored"))
            last = last.join(stored, "StockCode", "left").where("stored is null or line > stored").drop("stored")
        last = last.checkpoint()
        self._refresh(last)
        self.latest.create_or_merge(last, "StockCode", buckets=self.buckets)

    def use_current_model(self) -> None:
        """Embed all products again if words, vectors or version differ from those of the last run."""
        def digest(df: DataFrame, *columns: str) -> str:
            return str(df.agg(F.sum(F.xxhash64(*columns).cast("decimal(38)"))).first()[0])

        model = json.dumps([digest(self.vectors, "word", "vector"), digest(self.stopwords, "stopword"), self.model_version])
        if self.latest.exists() and storage.read_small_text(self.spark, f"{self.root}/model") != model:
            self._refresh(self.latest.read())
            stale = self.similar.read().where(F.col("model_version") != self.model_version)
            self._write(stale)
        storage.write_small_text(self.spark, f"{self.root}/model", model)


def similar_products_refresh(lines: DataFrame, table: SimilarProducts, checkpoint: str) -> None:
    """Feed arriving invoice lines to ``table`` until the input available at the start is used up."""
    table.use_current_model()

    def add(batch: DataFrame, batch_id: int) -> None:
        table.add_lines(stage_batch(batch, f"{checkpoint}/_batches/batch={batch_id}"))

    run_to_end(lines.writeStream.foreachBatch(add), checkpoint)
