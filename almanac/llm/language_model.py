"""Log-likelihood of whole texts under a recurrent language model learned from the corpus.

Word counts come from all training texts and give the vocabulary and a unigram
score. The network then learns from all words of every training text, cut into
stretches: in each round tasks train copies side by side, and their weights are
averaged. For scoring, a text's state is carried from its first word to its end,
whatever its length; texts of similar length run side by side.

Counts of the HEAD most frequent words go to every task. Rarer words are looked up
by a join, so the vocabulary of the corpus may be of any size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm import gated_network as G
from almanac.llm import words as W
from almanac.storage import fresh_path, materialize, write_table

HEAD = 400_000
STRETCH = 64
ROUNDS = 4
TEXTS_AT_ONCE = 160
STRETCHES_AT_ONCE = 10_000
LANES = 384
SCORE_STEPS = 32
SCORE_BYTES = 12 << 20
SMOOTHING = 0.1
END = np.uint64(0xE0D)
BLOCKS = 64

SCORED = ("row_no long, doc_id long, n_tokens long, n_known long, base double, model double, "
          "rare array<long>")


def held_out(doc_id: Column) -> Column:
    """True for the tenth of the documents that nothing is learned from."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(10)) == 0


def text_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each text closed by END, and the n + 1 borders."""
    found = W.find_words(*W.text_bytes(column), lower=True)
    ends = np.cumsum(np.bincount(found.doc, minlength=len(column)))
    return np.insert(found.hash, ends, END), np.insert(ends + np.arange(1, len(ends) + 1), 0, 0)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in W.slices(batches, "text"):
        codes, found = pd.factorize(text_tokens(batch.column("text"))[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), pa.array(np.bincount(codes, minlength=len(found)))], ["word", "n"])


def head_limit(counts: DataFrame, size: int = HEAD) -> int:
    """The least count that at most size words reach."""
    words = counts.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    fits = words["n"][words["words"].cumsum() <= size]
    return int(fits.min()) if len(fits) else int(words["n"].max()) + 1 if len(words) else 1


class Vocabulary:
    """The most frequent words: their counts and their numbers in the network."""

    def __init__(self, head: pd.DataFrame):
        head = head.sort_values(["n", "word"], ascending=[False, True])
        words, counts = head["word"].to_numpy(np.int64).view(np.uint64), head["n"].to_numpy(np.float64)
        order = np.argsort(words)
        self.words = np.append(words[order], np.uint64(2 ** 64 - 1))
        self.logs = np.append(np.log10(counts[order] + SMOOTHING), 0.0)
        self.numbers = np.append(np.minimum(order, G.OTHER), G.OTHER)
        self.top = np.zeros(G.VOCABULARY)
        self.top[:len(counts)] = counts[:G.VOCABULARY]

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Network number, log10 of the smoothed count, and whether the word is in the head."""
        codes, found = pd.factorize(tokens)
        place = np.searchsorted(self.words[:-1], found)
        place = np.where(self.words[place] == found, place, len(self.words) - 1)[codes]
        return self.numbers[place], self.logs[place], place < len(self.words) - 1


def _stretches(shared):
    """Every text cut into stretches that cover all its words, as network numbers with the word before.

    The stretches are dealt to the rounds in turn, so that each is learned once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        end = int(vocabulary.look_up(np.array([END]))[0][0])
        for batch in W.slices(batches, "text"):
            tokens, borders = text_tokens(batch.column("text"))
            numbers = np.concatenate([vocabulary.look_up(tokens)[0], np.full(STRETCH, G.OTHER)]).astype(np.int16)
            size = np.diff(borders)
            pieces = -(-size // STRETCH)
            text = np.repeat(np.arange(len(size)), pieces)
            first = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH
            for k in range(0, len(text), STRETCHES_AT_ONCE):
                own, begin = text[k:k + STRETCHES_AT_ONCE], first[k:k + STRETCHES_AT_ONCE]
                rows = numbers[np.maximum((borders[own] + begin)[:, None] + np.arange(-1, STRETCH), 0)]
                rows[begin == 0, 0] = end
                rows[np.arange(STRETCH + 1) > (size[own] - begin)[:, None]] = -1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r.tobytes() for r in rows], pa.binary()), pa.array(np.arange(len(rows)) % ROUNDS, pa.int32())],
                    ["words", "round"])
    return run


def _train(shared):
    """One task's weights after its stretches, in blocks, each with the number of stretches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = G.Trainer(G.unflatten(shared.value.copy()))
        n = 0
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column("words").to_pylist()), np.int16)
            rows = rows.reshape(batch.num_rows, STRETCH + 1).astype(np.int64)
            length = (rows >= 0).sum(axis=1) - 1
            rows = rows[np.argsort(-length, kind="stable")]
            length = np.sort(length)[::-1]
            groups = range(0, len(rows), TEXTS_AT_ONCE)
            for first in np.random.default_rng(n).permutation(groups).tolist():
                part = rows[first:first + TEXTS_AT_ONCE]
                steps = int(length[first])
                trainer.learn(np.maximum(part[:, :steps], 0).T, part[:, 1:steps + 1].T)
            n += len(rows)
        if n:
            blocks = np.array_split(G.flatten(trainer.net), BLOCKS)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(BLOCKS)), pa.array(np.full(BLOCKS, n)),
                pa.array([b.astype(np.float32).tobytes() for b in blocks])], ["block", "n", "weights"])
    return run


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, list] = {}
    for batch in batches:
        for block, n, weights in zip(*(batch.column(k).to_pylist() for k in ("block", "n", "weights"))):
            total = totals.setdefault(block, [0, 0.0])
            total[0] += n
            total[1] = total[1] + n * np.frombuffer(weights, np.float32).astype(np.float64)
    for block, (n, total) in totals.items():
        yield pa.RecordBatch.from_arrays([
            pa.array([block]), pa.array([n]), pa.array([(total / n).astype(np.float32).tobytes()])],
            ["block", "n", "weights"])


def train_network(stretches: DataFrame, vocabulary: Vocabulary, other: float) -> np.ndarray:
    """Weights after ROUNDS rounds, each of side-by-side training on its own stretches and averaging."""
    schema = "block long, n long, weights binary"
    weights = G.flatten(G.start_weights(vocabulary.top, other))
    for number in range(ROUNDS):
        shared = stretches.sparkSession.sparkContext.broadcast(weights)
        rows = (stretches.where(F.col("round") == number).select("words").mapInArrow(_train(shared), schema)
                .repartition("block").mapInArrow(_average, schema).toPandas().sort_values("block"))
        if len(rows):
            weights = np.concatenate([np.frombuffer(w, np.float32) for w in rows["weights"]])
    return weights


def text_likelihoods(net: dict[str, np.ndarray], numbers: np.ndarray, borders: np.ndarray,
                     begin: int) -> np.ndarray:
    """Natural log-likelihood of every text, its state carried from begin to its last word."""
    size = np.diff(borders)
    lanes = min(LANES, len(size))
    load = [(0, k) for k in range(lanes)]
    members: list[list[int]] = [[] for _ in range(lanes)]
    for i in np.argsort(-size, kind="stable").tolist():
        length, k = heapq.heappop(load)
        members[k].append(i)
        heapq.heappush(load, (length + int(size[i]), k))
    members = [m for _, k in sorted(load, reverse=True) for m in [members[k]]]
    order = np.concatenate([np.array(m) for m in members])
    length = np.array([int(size[m].sum()) for m in members])
    start = np.cumsum(length) - length
    spans = size[order]
    at = np.repeat(borders[order] - (np.cumsum(spans) - spans), spans) + np.arange(spans.sum())
    targets, text = numbers[at], np.repeat(order, spans)
    given = np.insert(targets[:-1], 0, begin)
    fresh = np.insert(text[1:] != text[:-1], 0, True)
    given[fresh] = begin
    total = np.zeros(len(size))
    state = np.zeros((lanes, G.STATE), np.float32)
    for t in range(0, int(length[0]), SCORE_STEPS):
        states, places = [], []
        for now in range(t, min(t + SCORE_STEPS, int(length[0]))):
            active = int(np.searchsorted(-length, -now, "left"))
            place = start[:active] + now
            state = state[:active]
            begun = np.flatnonzero(fresh[place])
            if len(begun):
                state[begun] = 0
            state, _ = G.step(net, state, given[place])
            states.append(state.copy())
            places.append(place)
        place = np.concatenate(places)
        total += np.bincount(text[place], G.log_likelihood(net, np.concatenate(states), targets[place]),
                             minlength=len(size))
    return total


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights, base_total, other_total = shared.value
        net = G.unflatten(weights)
        begin = int(vocabulary.look_up(np.array([END]))[0][0])
        row = TaskContext.get().partitionId() << 36
        for batch in W.slices(batches, "text", SCORE_BYTES):
            n = batch.num_rows
            tokens, borders = text_tokens(batch.column("text"))
            numbers, logs, known = vocabulary.look_up(tokens)
            text = np.repeat(np.arange(n), np.diff(borders))
            logs = np.where(known, logs, 0.0)
            size = np.diff(borders)
            other = numbers == G.OTHER
            model = text_likelihoods(net, numbers, borders, begin) / np.log(10)
            model += np.bincount(text, np.where(other, logs - np.log10(other_total), 0.0), minlength=n)
            unknown = ~known
            rare = np.insert(np.cumsum(np.bincount(text[unknown], minlength=n)), 0, 0)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + n)), batch.column("doc_id"), pa.array(size),
                pa.array(np.bincount(text, known, minlength=n).astype(np.int64)),
                pa.array(np.bincount(text, logs, minlength=n) - size * np.log10(base_total)), pa.array(model),
                pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(tokens[unknown].view(np.int64)))],
                [part.split()[0] for part in SCORED.split(", ")])
            row += n
    return run


def score_texts(spark: SparkSession, docs: DataFrame, is_training) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row of docs.

    is_training is a condition on doc_id. Both scores are log10 probabilities of the
    whole text with its end; base_score takes words alone, score is the network's.
    Null and empty texts consist of the end. Repeated rows are scored one by one.
    Without training texts, all words are unknown. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    training = docs.where(F.coalesce(is_training, F.lit(True))).select("text")
    counts = materialize(training.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    vocabulary = Vocabulary(counts.where(F.col("n") >= head_limit(counts)).toPandas())
    top = vocabulary.top
    other = size["tokens"] - float(top.sum())
    path = fresh_path(spark, "stretches")
    stretches = training.mapInArrow(_stretches(spark.sparkContext.broadcast(vocabulary)), "words binary, round int")
    write_table(stretches, path, partition_by=["round"])
    weights = train_network(spark.read.schema("words binary, round int").parquet(path), vocabulary, other)
    base_total = size["tokens"] + SMOOTHING * (size["words"] + 1)
    other_total = other + SMOOTHING * (size["words"] - int((top > 0).sum()) + 1)
    shared = spark.sparkContext.broadcast((vocabulary, weights, base_total, other_total))
    path = fresh_path(spark, "text-scores")
    write_table(docs.mapInArrow(_score(shared), SCORED), path)
    scored = spark.read.schema(SCORED).parquet(path)
    rare = (scored.select("row_no", F.explode("rare").alias("word")).groupBy("row_no", "word").agg(
                F.count("*").alias("times"))
            .join(counts, "word", "left").groupBy("row_no").agg(
                F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("logs"),
                F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("known")))
    logs = F.coalesce("logs", F.lit(0.0))
    # The network's share of a rare word is its part of the class of all other words.
    return scored.join(rare, "row_no", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(size["tokens"]).cast("long").alias("train_tokens"),
        (F.col("base") + logs).alias("base_score"), (F.col("model") + logs).alias("score"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document, learned outside the held-out tenth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    return score_texts(spark, docs, ~held).select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
