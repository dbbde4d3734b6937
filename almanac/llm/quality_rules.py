"""Quality rules: fixed limits per text, then a likelihood ratio of hashed n-grams.

The second rule compares two multinomial models over hashed word n-grams: one
of texts that people marked as good, one of the raw corpus. A text's score is
the mean log-likelihood ratio of its n-grams, so that its length does not
matter, and a text below a fixed threshold is rejected. All of it is SQL
expressions: one pass counts n-grams into a table of fixed size, one pass scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.tasks import broadcast_if_small

BUCKETS = 1 << 16
PSEUDO_COUNT = 20.0
THRESHOLD = -0.12
REPEAT_WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
SYMBOLS = "#*$%&|<>"
OTHER_SPACES = "\t\n\x0b\x0c\r"


def _let(value: Column, body) -> Column:
    """body(value) with value computed once, also where body uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def _one_space(text: Column) -> Column:
    """text with every white-space character as a plain space."""
    for space in OTHER_SPACES:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return text


def _word_hashes(text: Column) -> Column:
    words = F.filter(F.split(_one_space(text), " "), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _rows_of_two(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))


def with_word_hashes(docs: DataFrame) -> DataFrame:
    """Add singles and pairs: hashes of all words and of all pairs of neighbouring words."""
    docs = docs.withColumn("singles", _word_hashes(F.coalesce("text", F.lit(""))))
    pairs = F.greatest(F.size("singles") - 1, F.lit(0))
    return docs.withColumn(
        "pairs", _rows_of_two(F.slice("singles", 1, pairs), F.slice("singles", 2, pairs)))


def _covered(sorted_windows: Column) -> Column:
    """Words in windows with a twin; equal windows are neighbours in the sorted array."""
    last = F.size(sorted_windows) - 1
    twins = F.filter(
        F.transform(sorted_windows, lambda w, i: F.when(
            ((i > 0) & (sorted_windows[F.greatest(i - 1, F.lit(0))]["h"] == w["h"]))
            | ((i < last) & (sorted_windows[F.least(i + 1, last)]["h"] == w["h"])), w["i"])),
        lambda i: i.isNotNull())
    total = F.aggregate(
        F.array_sort(twins), F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("at")),
        lambda acc, i: F.struct(
            (acc["n"] + F.least(i - acc["at"], F.lit(REPEAT_WINDOW))).alias("n"), i.alias("at")))
    return total["n"]


def text_measures(docs: DataFrame) -> DataFrame:
    """Add n_words and the base measures to docs with word hashes; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    no_space = F.replace(_one_space(text), F.lit(" "), F.lit(""))
    no_symbol = text
    for symbol in SYMBOLS:
        no_symbol = F.replace(no_symbol, F.lit(symbol), F.lit(""))
    windows = F.greatest(F.size("singles") - (REPEAT_WINDOW - 1), F.lit(0))
    fours = _rows_of_two(F.slice("pairs", 1, windows), F.slice("pairs", 3, windows))
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return (
        docs.withColumn("windows", _rows_of_two(fours, F.slice("singles", REPEAT_WINDOW, windows)))
        .withColumn("lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("n_words", F.size("singles").cast("long"))
        .withColumn("word_chars", F.length(no_space).cast("long"))
        .withColumn("n_symbols", (F.octet_length(text) - F.octet_length(no_symbol)).cast("long"))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("n_repeat_words", F.when(
            F.size(F.array_distinct("windows")) == F.size("windows"), F.lit(0))
            .otherwise(_let(placed, _covered)).cast("long"))
        .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (
            100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
        .drop("windows", "lines")
    )


def _bucket(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def ratio_table(spark: SparkSession, docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """One row with an array: each bucket's log ratio of trusted to raw frequency.

    Both counts get PSEUDO_COUNT expected occurrences, so that a rare n-gram
    says little either way. trusted_ids has a column doc_id without repeats.
    """
    marked = docs.select("doc_id", "text").join(
        broadcast_if_small(trusted_ids.withColumn("trusted", F.lit(1))), "doc_id", "left")
    grams = with_word_hashes(marked).select("trusted", F.explode(F.concat("singles", "pairs")).alias("gram"))
    grams = grams.select("trusted", _bucket(F.col("gram")).alias("bucket"))
    counts = (
        grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("good"))
        .unionByName(spark.range(BUCKETS).select(
            F.col("id").cast("int").alias("bucket"), F.lit(0).cast("long").alias("raw"),
            F.lit(0).cast("long").alias("good")))
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")))
    table = counts.agg(
        F.array_sort(F.collect_list(F.struct("bucket", "raw", "good"))).alias("t"),
        (F.sum("good") / F.greatest(F.sum("raw"), F.lit(1))).alias("share"))
    return table.select(F.transform("t", lambda x: F.log(
        (x["good"] + PSEUDO_COUNT) / (x["raw"] * F.col("share") + PSEUDO_COUNT))).alias("ratios"))


def score_quality(spark: SparkSession, docs: DataFrame, trusted_ids: DataFrame,
                  threshold: float = THRESHOLD) -> DataFrame:
    """docs with its measures, llr (mean log ratio) and kept (true: passes both rules).

    Null and empty texts have no words, fail the base rule and get llr 0. Repeated
    rows are judged alike, one by one. Without trusted texts every llr is 0.
    Columns of docs with the names added here are replaced.
    """
    ratios = ratio_table(spark, docs, trusted_ids).scalar()
    total = _let(F.col("ratios"), lambda r: F.aggregate(
        "pairs", F.aggregate("singles", F.lit(0.0), lambda acc, h: acc + F.get(r, _bucket(h))),
        lambda acc, h: acc + F.get(r, _bucket(h))))
    n_grams = F.greatest(2 * F.col("n_words") - 1, F.lit(1))
    return (
        text_measures(with_word_hashes(docs))
        .withColumn("ratios", ratios)
        .withColumn("llr", total / n_grams)
        .withColumn("kept", ~F.col("base_failed") & (F.col("llr") >= threshold))
        .drop("singles", "pairs", "ratios"))


def keep_good(scored: DataFrame) -> DataFrame:
    """Rows with kept true.

    rand() lies in [0, 1), so it is below 1 and never below 0. It stops the optimiser
    from copying the whole computation of kept into the filter, where it would run
    once more for every use of a part of it.
    """
    return scored.withColumn("kept", F.rand() < F.col("kept").cast("int")).where("kept")


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids that people marked as good; an id with contradicting marks is left out."""
    return (labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id")
            .agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    trusted = trusted_documents(spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(spark, docs, trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "llr")
