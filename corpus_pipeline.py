"""From raw documents to packed training sequences, stage by stage.

Each stage is written as Parquet and read again before the next one starts, so a
lost executor costs at most the stage that was running.

Stages work on the columns doc_id and text. All others travel along in one column, so their
names can't clash with what a stage adds. Documents without a doc_id are treated like the others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm import jaccard_join, packing, quality_classifier, quality_rules
from almanac.storage import fresh_path, write_table


def _packed(docs: DataFrame) -> DataFrame:
    """doc_id, text and whole_row, a struct of all columns but text.

    A missing doc_id is replaced by a number above all usual ones that depends on the text.
    """
    stand_in = F.lit(1 << 62) + F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), stand_in).alias("doc_id"), "text",
                       F.struct(*[c for c in docs.columns if c != "text"]).alias("whole_row"))


def _unpacked(kept: DataFrame, columns: list[str]) -> DataFrame:
    return kept.select(*[F.col("text") if c == "text" else F.col("whole_row").getField(c).alias(c) for c in columns])


def drop_failing_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trusted = quality_rules.trusted_documents(spark.read.parquet(f"{folder}/labels.parquet"))
    return _unpacked(quality_rules.keep_good(quality_rules.score_quality(spark, _packed(docs), trusted)), docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier takes for good ones.

    It learns from all labelled documents of the folder: few bad ones are left in docs.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    corpus = spark.read.parquet(f"{folder}/documents.parquet")
    model = quality_classifier.train(quality_classifier.labelled_texts(corpus, labels))
    scored = quality_classifier.score(_packed(docs), model)
    return _unpacked(scored.where(scored["score"] >= quality_classifier.PREDICT_FROM), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _unpacked(jaccard_join.one_per_group(spark, _packed(docs)), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of similar documents."""
    return packing.pack_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_failing_rules),
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the folder's documents; the result is the last stage's."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        write_table(stage(spark, docs, folder), path)
        docs = spark.read.parquet(path)
    return docs
