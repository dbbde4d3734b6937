"""Text quality classifier: a linear support-vector machine over naive Bayes features.

A text is the set of its hashed words and word pairs. Each is scaled by how much
more often it occurs in good than in bad labelled texts (the log-count ratio),
and a linear hinge-loss model is fitted on the scaled sets by dual coordinate
descent. The counts behind the ratios cover every labelled training text; the
fit takes a sample of at most FIT_TEXTS of them, and a held-back part of the
sample turns margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm import words as W
from almanac.llm.tasks import broadcast_if_small

FEATURE_BITS = 17
FIT_TEXTS = 12_000
EPOCHS = 12
PENALTY = 1.0
PREDICT_FROM = 0.3


class Model(NamedTuple):
    """weight per feature (fit times ratio), ratio per feature, and the margin's slope and offset."""

    weights: np.ndarray
    ratios: np.ndarray
    slope: float
    offset: float


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature number of every distinct word and word pair of each text."""
    found = W.find_words(*W.text_bytes(column), lower=False)
    same = found.doc[1:] == found.doc[:-1]
    pairs = W.mix(found.hash[1:] + found.hash[:-1] * np.uint64(31))[same]
    doc = np.concatenate([found.doc, found.doc[1:][same]]).astype(np.uint64)
    code = np.concatenate([found.hash, pairs]) >> np.uint64(64 - FEATURE_BITS)
    keys = np.sort((doc << np.uint64(FEATURE_BITS)) | code)
    keys = keys[np.insert(keys[1:] != keys[:-1], 0, True)] if len(keys) else keys
    return ((keys >> np.uint64(FEATURE_BITS)).astype(np.int64),
            (keys & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << FEATURE_BITS), np.int64)
    for batch in W.slices(batches, "text"):
        doc, feature = text_features(batch.column("text"))
        good = batch.column("quality").to_numpy(zero_copy_only=False) == 1
        for side in (0, 1):
            counts[side] += np.bincount(feature[good[doc] == side], minlength=counts.shape[1])
    seen = np.flatnonzero(counts.sum(0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])],
        ["feature", "bad", "good"])


def log_count_ratios(labelled: DataFrame) -> np.ndarray:
    """log of each feature's share among good over its share among bad texts, smoothed by one."""
    counts = labelled.mapInArrow(_count_features, "feature long, bad long, good long")
    rows = counts.groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()
    table = np.ones((2, 1 << FEATURE_BITS))
    table[0, rows["feature"]] += rows["bad"]
    table[1, rows["feature"]] += rows["good"]
    return np.log(table[1] / table[1].sum()) - np.log(table[0] / table[0].sum())


def _unit_rows(doc: np.ndarray, feature: np.ndarray, ratios: np.ndarray, n: int):
    """Row borders and scaled values; each text's values have length one."""
    values = ratios[feature]
    norms = np.sqrt(np.bincount(doc, values * values, minlength=n))
    values = values / np.where(norms[doc] > 0, norms[doc], 1.0)
    return np.searchsorted(doc, np.arange(n + 1)), values


def descend(borders: np.ndarray, feature: np.ndarray, values: np.ndarray, target: np.ndarray,
            size: int, epochs: int = EPOCHS, penalty: float = PENALTY) -> np.ndarray:
    """Weights of the hinge-loss model, by coordinate descent on its dual.

    target is 1 or -1; the rarer class weighs more, so that both count alike.
    The last weight belongs to a constant feature.
    """
    weights = np.zeros(size + 1)
    alpha = np.zeros(len(target))
    share = np.maximum([np.mean(target < 0), np.mean(target > 0)], 1e-9)
    limit = np.where(target > 0, penalty * 0.5 / share[1], penalty * 0.5 / share[0])
    rows = [(feature[a:b], values[a:b]) for a, b in zip(borders[:-1], borders[1:])]
    rng = np.random.default_rng(7)
    for _ in range(epochs):
        for i in rng.permutation(len(target)):
            at, x = rows[i]
            slope = target[i] * (weights[at] @ x + weights[-1]) - 1.0
            moved = min(max(alpha[i] - slope / (x @ x + 1.0), 0.0), limit[i])
            if moved != alpha[i]:
                step = (moved - alpha[i]) * target[i]
                weights[at] += step * x
                weights[-1] += step
                alpha[i] = moved
    return weights


def _fit_probability(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to the share of good texts."""
    n_good, n_bad = good.sum(), (~good).sum()
    goal = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    slope, offset = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margin + offset, -30, 30)))
        w = np.maximum(p * (1 - p), 1e-9)
        a, b, c = (w * margin * margin).sum() + 1e-3, (w * margin).sum(), w.sum() + 1e-6
        g, h = ((p - goal) * margin).sum() + 1e-3 * (slope - 1), (p - goal).sum()
        det = a * c - b * b
        slope, offset = slope - (c * g - b * h) / det, offset - (a * h - b * g) / det
    return max(slope, 1e-3), offset


def _fit_task(ratios):
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, features, good, n = [], [], [], 0
        for batch in W.slices(batches, "text"):
            doc, feature = text_features(batch.column("text"))
            docs.append(doc + n)
            features.append(feature)
            good.append(batch.column("quality").to_numpy(zero_copy_only=False) == 1)
            n += batch.num_rows
        if not n:
            return
        doc, feature, good = np.concatenate(docs), np.concatenate(features), np.concatenate(good)
        borders, values = _unit_rows(doc, feature, ratios.value, n)
        held = np.arange(n) % 5 == 0
        train = np.flatnonzero(~held)
        keep = ~held[doc]
        sizes = np.diff(borders)[train]
        weights = descend(np.insert(np.cumsum(sizes), 0, 0), feature[keep], values[keep],
                          np.where(good[train], 1.0, -1.0), len(ratios.value))
        margin = np.bincount(doc, weights[feature] * values, minlength=n) + weights[-1]
        slope, offset = _fit_probability(margin[held], good[held])
        yield pa.RecordBatch.from_arrays([pa.array([np.append(weights, [slope, offset])])], ["model"])
    return fit


def train(labelled: DataFrame, fit_texts: int = FIT_TEXTS) -> Model:
    """Fit on rows of text and quality (1 good, 0 bad); other quality values are left out.

    With only one class, or without rows, every text gets the share of good rows
    (one half without rows).
    """
    labelled = labelled.where("quality in (0, 1)").select("doc_id", "text", "quality")
    sizes = labelled.agg(F.count("*").alias("n"), F.avg("quality").alias("good")).first()
    flat = np.zeros(1 << FEATURE_BITS)
    if not sizes["n"] or sizes["good"] in (0.0, 1.0):
        good = min(max(sizes["good"] if sizes["n"] else 0.5, 1e-3), 1 - 1e-3)
        return Model(flat, flat, 1.0, float(np.log(good / (1 - good))))
    ratios = log_count_ratios(labelled)
    share = min(1.0, fit_texts / sizes["n"])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < share * (1 << 20))
    shared = labelled.sparkSession.sparkContext.broadcast(ratios)
    fitted = np.array(
        sample.repartition(1).sortWithinPartitions("doc_id", "text")
        .mapInArrow(_fit_task(shared), "model array<double>").first()["model"])
    weights, bias, slope, offset = fitted[:-3], fitted[-3], fitted[-2], fitted[-1]
    return Model(weights * ratios, ratios, slope, slope * bias + offset)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """docs with score, the probability from 0 to 1 that a text is good.

    Null and empty texts get the score of a text without features. A column of
    docs named score is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in W.slices(batches, "text"):
            doc, feature = text_features(batch.column("text"))
            n = batch.num_rows
            norms = np.sqrt(np.bincount(doc, np.square(m.ratios)[feature], minlength=n))
            margin = np.bincount(doc, m.weights[feature], minlength=n) / np.where(norms > 0, norms, 1)
            p = 1 / (1 + np.exp(-np.clip(m.slope * margin + m.offset, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p)], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, docs.withColumn("score", F.lit(0.0)).schema)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that labels are never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Training rows: labelled documents outside the held-out fifth."""
    labels = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"))
              .where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train(labelled_texts(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return score(docs, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"))
