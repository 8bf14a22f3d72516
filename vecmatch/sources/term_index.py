"""A stored TF-IDF index of product descriptions that follows the catalogue and answers free-text searches.

The index keeps, in one keyed table, the terms of each product's last description and the number of
products that hold each term. A changed description takes its old terms' counts back and adds the new
ones; both parts are committed in one snapshot, so a batch that is run again changes nothing.

Weights depend on all counts, so posting blocks are written per snapshot, when it is first searched. A
block holds the products in which a term has nearly the same weight, with the lowest and highest of these
weights. Both sides of a search are unit vectors, so one weight in each bounds their product: a search
for scores above a threshold skips every block in which no product can reach it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecmatch.functions.vectors import SCORE_DECIMALS, round_score
from vecmatch.operators import embed
from vecmatch.operators import text as text_ops
from vecmatch.operators.similarity import block_pairs, rank_within
from vecmatch.operators.textsim import matching_texts
from vecmatch.sources import storage
from vecmatch.sources.keyed_table import KeyedTable

_COLUMNS = "kind string, bucket int, name string, line struct<source_file:string,line_no:bigint,Description:string>, terms array<struct<term:string,count:bigint>>, df bigint"
_BANDS = 64  # of equal width, for weights from 0 to 1
_BLOCK_ENTRIES = 4096


class TermIndex:
    """The index at ``root``; ``buckets`` is the number of parts that merges can leave alone, per kind of row."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 8):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self.table = KeyedTable(spark, f"{self.root}/table")

    def create(self, stopwords: DataFrame) -> TermIndex:
        """An empty index with its stop words; one that exists stays as it is."""
        if not self.table.exists():
            stopwords.write.mode("overwrite").parquet(f"{self.root}/stopwords")
            self.table.create(self.spark.createDataFrame([], _COLUMNS), ["kind", "bucket", "name"], ["kind", "bucket"])
        return self

    # -- keeping up with the catalogue
    def _rows(self, kind: str, rows: DataFrame) -> DataFrame:
        """``rows`` (name and more) as rows of the table."""
        bucket = F.pmod(F.xxhash64("name"), F.lit(self.buckets)).cast("int").alias("bucket")
        empty = {"line": "struct<source_file:string,line_no:bigint,Description:string>", "terms": "array<struct<term:string,count:bigint>>", "df": "bigint"}
        values = [F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in empty.items()]
        return rows.select(F.lit(kind).alias("kind"), bucket, "name", *values)

    def _stored(self, kind: str, names: DataFrame) -> DataFrame:
        return self.table.lookup(self._rows(kind, names.select("name")))

    def _counts(self, texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """``id, term, count`` of texts by the rules of the catalogue's descriptions."""
        stopwords = self.spark.read.parquet(f"{self.root}/stopwords")
        raw = texts.select(F.col(id_col).alias("id"), text_ops.tokens_of(F.col(text_col)).alias("raw"))
        return embed.term_counts(text_ops.remove_stopwords(raw, "raw", "tokens", stopwords, ["id"]), "id", "tokens")

    def add_lines(self, lines: DataFrame) -> None:
        """Take in invoice lines, in any order and repeatedly: each product has the description of its last complete line."""
        place = F.struct("source_file", "line_no")
        last = text_ops.complete_lines(lines).groupBy(F.col("StockCode").alias("name")).agg(
            F.max_by(F.struct("source_file", "line_no", "Description"), place).alias("line")
        ).checkpoint()
        known = self._stored("product", last).select("name", F.col("line").alias("old_line"), F.col("terms").alias("old_terms"))
        later = last.join(known, "name", "left").where("old_line is null or line > old_line").withColumn("text", F.col("line.Description")).checkpoint()
        if later.isEmpty():
            return
        held = self._counts(later, "name", "text").groupBy(F.col("id").alias("name")).agg(
            F.array_sort(F.collect_list(F.struct("term", "count"))).alias("terms")
        )
        products = later.join(held, "name", "left").withColumn("terms", F.coalesce("terms", F.array().cast("array<struct<term:string,count:bigint>>"))).checkpoint()

        def changes(column: str, by: int) -> DataFrame:
            return products.select(F.explode(f"{column}.term").alias("name"), F.lit(by).alias("change"))

        moved = changes("terms", 1).union(changes("old_terms", -1)).groupBy("name").agg(F.sum("change").alias("change")).where("change <> 0").checkpoint()
        counted = moved.join(self._stored("term", moved).select("name", "df"), "name", "left").select(
            "name", (F.coalesce("df", F.lit(0)) + F.col("change")).alias("df")
        )
        self.table.merge(self._rows("product", products).unionByName(self._rows("term", counted)))

    # -- searching
    def _idf(self, terms: DataFrame) -> DataFrame:
        """``terms`` (id, term, count) that the catalogue holds, with weights of unit length: ``id, term, weight``."""
        rows = self.table.read()
        products = rows.where("kind = 'product'").count()
        known = rows.where("kind = 'term' and df > 0").select(F.col("name").alias("term"), (F.log((1.0 + products) / (F.col("df") + 1.0)) + 1.0).alias("idf"))
        raw = terms.join(known, "term").select("id", "term", (F.col("count") * F.col("idf")).alias("raw"))
        total = raw.groupBy("id").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("total"))
        return raw.join(total, "id").select("id", "term", (F.col("raw") / F.col("total")).alias("weight"))

    def blocks(self) -> DataFrame:
        """Posting blocks of the current snapshot: ``term, low, high, postings`` (name, weight)."""
        path = f"{self.root}/blocks/v={self.table.current_version()}"
        if not storage.exists(self.spark, f"{path}/_SUCCESS"):
            products = self.table.read().where("kind = 'product'").select(F.col("name").alias("id"), F.explode("terms").alias("t"))
            weights = self._idf(products.select("id", "t.term", "t.count")).withColumn("band", F.floor(F.col("weight") * _BANDS))
            sizes = weights.groupBy("term", "band").agg(F.ceil(F.count(F.lit(1)) / _BLOCK_ENTRIES).alias("parts"))
            placed = weights.join(sizes, ["term", "band"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
            made = placed.groupBy("term", "band", "part").agg(
                F.min("weight").alias("low"), F.max("weight").alias("high"), F.collect_list(F.struct(F.col("id").alias("name"), "weight")).alias("postings")
            )
            made.select("term", "low", "high", "postings").write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @staticmethod
    def within_reach(weight: Column, low: Column, high: Column, threshold: float) -> Column:
        """Whether a unit vector with a weight from ``low`` to ``high`` for a term can reach ``threshold`` with one of ``weight``.

        The rest of both vectors adds most when it points the same way.
        """
        nearest = F.least(F.greatest(weight, low), high)
        rest = F.sqrt(F.greatest(F.lit(0.0), (1 - weight * weight) * (1 - nearest * nearest)))
        return weight * nearest + rest >= threshold - 10.0**-SCORE_DECIMALS

    def search(self, texts: DataFrame, threshold: float | None = 0.8, topn: int | None = 3) -> DataFrame:
        """``query_text, rank, StockCode, match_text, score`` for each distinct text of ``query_text`` that is not null.

        The best ``topn`` products (all if null) by cosine that score at least ``threshold`` (any if null),
        ties by code. A text without a term of the catalogue scores 0 everywhere.
        """
        queries = texts.select("query_text").dropna().distinct().checkpoint()
        asked = self._idf(self._counts(queries, "query_text", "query_text"))
        products = self.table.read().where("kind = 'product'").select("name", F.col("line.Description").alias("match_text"))
        if threshold is not None and threshold > 0:
            asked = asked.checkpoint()
            probes = asked.select(F.col("term").alias("probe"), F.col("weight").alias("asked"))
            reached = (F.col("term") == F.col("probe")) & self.within_reach(F.col("asked"), F.col("low"), F.col("high"), threshold)
            # a product's weights in blocks that no search reaches only matter to scores below the threshold
            postings = self.blocks().join(probes, reached, "left_semi").select("term", F.inline("postings"))
            found = matching_texts(asked, postings.withColumnRenamed("name", "id"), threshold, topn).toDF("id", "name", "score")
        else:
            met = asked.withColumnRenamed("weight", "asked").join(self.blocks(), "term")
            found = met.select("id", "asked", F.explode("postings").alias("p")).groupBy("id", F.col("p.name").alias("name")).agg(
                round_score(F.sum(F.col("asked") * F.col("p.weight"))).alias("score")
            )
            pairs = block_pairs(queries.withColumnRenamed("query_text", "id"), products.select("name"), ["id"], ["name"])
            found = pairs.join(found, ["id", "name"], "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
        if threshold is not None:
            found = found.where(F.col("score") >= threshold)
        return rank_within(found, ["id"], "score", ["name"], True, topn).join(products, "name").select(
            F.col("id").alias("query_text"), "rank", F.col("name").alias("StockCode"), "match_text", "score"
        )
