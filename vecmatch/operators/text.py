"""Text preparation operators: stop-word sets, token lists and per-product descriptions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecmatch.functions import text as T
from vecmatch.functions.timeutil import parse_invoice_time
from vecmatch.operators.ordering import global_row_number

# The eight columns of an invoice upload, in file order.
INVOICE_CSV_COLUMNS = [
    "InvoiceNo", "StockCode", "Description", "Quantity",
    "InvoiceDate", "UnitPrice", "CustomerID", "Country",
]

# Stop-word lists up to this many words are inlined into the plan as a hash set; longer
# lists are applied with a join instead.
INLINE_STOPWORDS_LIMIT = 100_000

# Numbers of up to this many upload files are sent to every task; more are joined by a shuffle.
BROADCAST_FILES_LIMIT = 100_000


def stopword_set(lines: DataFrame, column: str = "stopword") -> DataFrame:
    """The working stop-word set of a headerless word file.

    A blank line (null) counts as the empty string, values are kept exactly, repeats give
    one row, and a single space is always a member.
    """
    words = lines.select(F.coalesce(F.col(column), F.lit("")).alias("stopword"))
    space = lines.sparkSession.range(1).select(F.lit(" ").alias("stopword"))
    return words.unionByName(space).distinct()


def english_stopwords() -> list[str]:
    """Spark's built-in English stop-word list (the default of ``StopWordsRemover``)."""
    return list(StopWordsRemover.loadDefaultStopWords("english"))


def _inline_words(stopwords: DataFrame) -> list[str] | None:
    """The stop words as a Python list if the set is small enough to inline, else ``None``."""
    head = stopwords.select("stopword").limit(INLINE_STOPWORDS_LIMIT + 1).collect()
    if len(head) > INLINE_STOPWORDS_LIMIT:
        return None
    return sorted({r[0] for r in head if r[0] is not None})


def remove_stopwords(df: DataFrame, tokens_col: str, out_col: str, stopwords: DataFrame, key: list[str]) -> DataFrame:
    """Drop tokens that equal a stop word exactly, keeping order and repeats.

    ``key`` identifies a row of ``df``; it is used only when the stop-word set is too large to
    inline, in which case tokens are exploded, anti-joined and reassembled in order.
    """
    words = _inline_words(stopwords)
    if words is not None:
        return df.withColumn(out_col, T.drop_listed(F.col(tokens_col), words))
    exploded = df.select(*key, F.posexplode(tokens_col).alias("pos", "tok"))
    kept = exploded.join(stopwords.withColumnRenamed("stopword", "tok"), "tok", "left_anti")
    rebuilt = kept.groupBy(*key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "tok"))), lambda s: s["tok"]).alias(out_col)
    )
    return (
        df.join(rebuilt, key, "left")
        .withColumn(out_col, F.coalesce(F.col(out_col), F.array().cast("array<string>")))
    )


def tokens_of(text: Column) -> Column:
    """Cleaned text split on single spaces (before stop-word removal)."""
    return T.split_on_space(T.clean_text(text))


def description_clean(lines: DataFrame, nospace: bool = False) -> DataFrame:
    """One row per distinct non-null Description with its cleaned text."""
    fn = T.clean_text_nospace if nospace else T.clean_text
    distinct = lines.select("Description").where(F.col("Description").isNotNull()).distinct()
    return distinct.select("Description", fn(F.col("Description")).alias("cleaned"))


def description_tokens(lines: DataFrame, stopwords: DataFrame) -> DataFrame:
    """One row per distinct non-null Description: its preprocessed tokens and their joined text."""
    distinct = lines.select("Description").where(F.col("Description").isNotNull()).distinct()
    raw = distinct.withColumn("raw_tokens", tokens_of(F.col("Description")))
    out = remove_stopwords(raw, "raw_tokens", "tokens", stopwords, ["Description"])
    return out.select("Description", "tokens", F.array_join("tokens", " ").alias("joined"))


def complete_lines(lines: DataFrame) -> DataFrame:
    """Invoice lines whose eight upload columns are all present (empty strings count)."""
    return lines.na.drop(how="any", subset=INVOICE_CSV_COLUMNS)


def filter_invoice_dates(lines: DataFrame, start: str | None, end: str | None, column: str = "InvoiceDate") -> DataFrame:
    """Keep ``start <= parsed date < end``; an absent or empty bound is not applied.

    Dates that do not parse fail any given bound.
    """
    if not start and not end:
        return lines
    ts = parse_invoice_time(F.col(column))
    cond = ts.isNotNull()
    if start:
        cond = cond & (ts >= F.to_timestamp(F.lit(start)))
    if end:
        cond = cond & (ts < F.to_timestamp(F.lit(end)))
    return lines.where(cond)


def with_upload_place(lines: DataFrame) -> DataFrame:
    """Add ``place``, one number that orders lines by (source_file, line_no).

    A hash aggregate can keep the largest number of a group in place, but not the largest text or struct.
    """
    files = global_row_number(lines.select("source_file").distinct(), [F.col("source_file")], "file_no")
    # files lie further apart than any two line numbers
    starts = files.select("source_file", (F.col("file_no").cast("decimal(16,0)") * F.lit(Decimal(10**20))).alias("start"))
    if files.count() <= BROADCAST_FILES_LIMIT:
        starts = F.broadcast(starts)
    number = F.coalesce("line_no", F.lit(-(2**63))).cast("decimal(20,0)")
    return lines.join(starts, "source_file", "left").withColumn("place", F.coalesce("start", F.lit(Decimal(0))) + number).drop("start")


def product_description_features(
    lines: DataFrame,
    stopwords: DataFrame,
    start: str | None = None,
    end: str | None = None,
    timestamp_column: str = "InvoiceDate",
) -> DataFrame:
    """One preprocessed description per product code.

    Complete lines only; per StockCode the last line in upload order (source_file, line_no)
    supplies the Description. Each text's last line is found first, by a hash aggregate that keeps a
    row per product and text, however many lines and files there are. The costly text cleaning runs
    once per product, after deduplication.
    """
    kept = filter_invoice_dates(complete_lines(with_upload_place(lines)), start, end, timestamp_column)
    per_text = kept.groupBy("StockCode", "Description").agg(F.max("place").alias("place"))
    last = per_text.groupBy("StockCode").agg(F.max_by("Description", "place").alias("Description"))
    raw = last.withColumn("raw_tokens", tokens_of(F.col("Description")))
    out = remove_stopwords(raw, "raw_tokens", "description_preprocessed", stopwords, ["StockCode"])
    return out.select("StockCode", "Description", "description_preprocessed")


def description_regex_tokens(lines: DataFrame) -> DataFrame:
    """Lower-case ASCII word runs per (StockCode, Description), with Spark's English stop words
    removed case-insensitively."""
    pairs = (
        lines.select("StockCode", "Description")
        .where(F.col("StockCode").isNotNull() & F.col("Description").isNotNull())
        .distinct()
    )
    tokens = T.ascii_word_tokens(F.col("Description"))
    return pairs.select(
        "StockCode",
        "Description",
        tokens.alias("text_token"),
        T.drop_listed(tokens, english_stopwords(), case_sensitive=False).alias("text_sw_removed"),
    )
