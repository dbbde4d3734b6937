"""Pack documents into fixed token windows next to lexically similar documents.

Documents become token ids, cut into full windows and one shorter rest each. Full
windows are sequences of their own. The rests are sorted by the rare terms that they
share with others and cut into shards of about SHARD_PIECES, so that similar rests
meet however many shards there are; rests with a common term in front are told apart
by the next ones. Each shard builds a BM25 inverted index of its rests; every window
starts from a seed, asks the index for the best unused neighbours and takes them in
that order until it is full, cutting the last one. What is cut off stays available.
Rests that share no term with the seed only fill what its neighbours leave free.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from almanac.llm import words as W
from almanac.llm.pieces import UnitCache, stacked
from almanac.storage import fresh_path, write_table

WINDOW = 1024
SHARD_PIECES = 8192
ROUTING_TERMS, TERM_BITS = 3, 21
NO_TERM = (1 << TERM_BITS) - 1
QUERY_TERMS = 12
NEIGHBOURS = 24
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
END_ID = 0
ENCODED_AT_ONCE = 20_000

STAGED = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary, slot long")
PACKED = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def unicode_white(data: np.ndarray) -> np.ndarray:
    """True at every byte of a Unicode white-space character in UTF-8 text."""
    white = W.is_white(data)
    n = len(data)
    for lead, tails in ((0xC2, [(0x85,), (0xA0,)]), (0xE1, [(0x9A, 0x80)]), (0xE3, [(0x80, 0x80)]),
                        (0xE2, [*((0x80, x) for x in (*range(0x80, 0x8B), 0xA8, 0xA9, 0xAF)), (0x81, 0x9F)])):
        at = np.flatnonzero(data == lead)
        for tail in tails if len(at) else ():
            found = at[at + len(tail) < n]
            for k, byte in enumerate(tail, 1):
                found = found[data[found + k] == byte]
            for k in range(len(tail) + 1):
                white[found + k] = True
    return white


@lru_cache(maxsize=1)
def _cached_ids(path: str) -> UnitCache:
    tokenizer = Tokenizer.from_file(path)
    # Bytes of each id: byte-level pieces have a character per byte.
    widths = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for piece, i in tokenizer.get_vocab().items():
        widths[i] = len(piece)

    def ids_of(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # Units with white space before and none after don't affect each other: many make one text.
        texts = [u.decode() for u in found]
        free = np.array([u[0] in b" \t\n\v\f\r" and not t.isspace() for u, t in zip(found, texts)], bool)
        joined, others = np.flatnonzero(free), np.flatnonzero(~free)
        sizes, flat = np.zeros(len(found), np.int64), []
        for first in range(0, len(joined), ENCODED_AT_ONCE):
            part = joined[first:first + ENCODED_AT_ONCE]
            ids = np.array(ids_of("".join([texts[i] for i in part])), np.int32)
            ends = np.cumsum([len(found[i]) for i in part])
            sizes[part] = np.diff(np.searchsorted(np.cumsum(widths[ids]), ends), prepend=-1)
            flat.append(ids)
        sizes[others], rest = stacked([ids_of(texts[i]) for i in others])
        order = np.concatenate([joined, others])
        starts = np.zeros(len(found), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return sizes, np.concatenate([*flat, rest])[at]

    return UnitCache(encode)


def document_ids(column: pa.Array, tokenizer_path: str) -> tuple[np.ndarray, np.ndarray]:
    """All texts' ids, each followed by END_ID, and the n + 1 borders between texts."""
    data, offsets = W.text_bytes(column)
    units = W.find_units(data, offsets, unicode_white(data))
    sizes, ids = _cached_ids(tokenizer_path).look_up(data, units)
    ends = np.cumsum(np.bincount(units.doc, sizes, minlength=len(column)).astype(np.int64))
    ids = np.insert(ids, ends, END_ID).astype(np.uint32)
    return ids, np.insert(ends + np.arange(1, len(ends) + 1), 0, 0)


def _cut(tokenizer_path: str, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, row = TaskContext.get().partitionId() << 36, 0
        for batch in W.slices(batches, "text", 4 << 20):
            ids, borders = document_ids(batch.column("text"), tokenizer_path)
            total = np.diff(borders)
            pieces = -(-total // window)
            doc = np.repeat(np.arange(len(total)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
            length = np.minimum(window, total[doc] - start)
            first = (borders[doc] + start).tolist()
            spans = [ids[a:a + n] for a, n in zip(first, length.tolist())]
            rest = [None if len(s) == window else s.astype(np.uint32).tobytes() for s in spans]
            slots = np.arange(row, row + len(doc)) + base
            row += len(doc)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()).take(pa.array(doc)), pa.array(start),
                pa.array(length), pa.array([zlib.crc32(s) for s in spans], pa.int64()),
                pa.array(total[doc]), pa.array(rest, pa.binary()),
                pa.array(slots),
            ], [part.split()[0] for part in STAGED.split(", ")])
    return run


def _piece_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many rests each id occurs in, over this task's rows."""
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column("ids").to_pylist():
            found = np.unique(np.frombuffer(ids, np.uint32))
            if found[-1] >= len(counts):
                counts = np.append(counts, np.zeros(int(found[-1]) + 1 - len(counts), np.int64))
            counts[found] += 1
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["term", "n"])


def term_ranks(frequency: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """A fixed random order of the terms in which rare ones tend to come first.

    Two rests have the same first term with a chance that grows with the weight of the
    terms they share (weighted min-wise hashing). Terms of a single rest come last.
    """
    draw = (W.mix(np.arange(1, len(idf) + 1, dtype=np.uint64)) >> np.uint64(11)) / 2.0**53
    late = np.where(frequency > 1, -np.log(draw + 2.0**-54) / idf, np.inf)
    rank = np.empty(len(idf), np.int64)
    rank[np.argsort(late, kind="stable")] = np.arange(len(idf))
    return np.where(frequency > 1, np.minimum(rank, NO_TERM), NO_TERM)


def routing_keys(column: pa.Array, rank: np.ndarray) -> np.ndarray:
    """For each row of ids, its ROUTING_TERMS lowest different ranks as one number, the lowest in front."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    borders = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] // 4
    places = rank[np.frombuffer(data, np.uint32, borders[-1])[borders[0]:]]
    starts, sizes = borders[:-1] - borders[0], np.diff(borders)
    keys = np.zeros(len(column), np.int64)
    for _ in range(ROUTING_TERMS):
        lowest = np.minimum.reduceat(places, starts)
        keys = keys << TERM_BITS | lowest
        places[places == np.repeat(lowest, sizes)] = NO_TERM
    return keys


def _route(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("route", pa.array(routing_keys(batch.column("ids"), shared.value)))
    return run


class Index:
    """BM25 inverted index of a shard's rests."""

    def __init__(self, ids: list[np.ndarray], idf: np.ndarray, mean_length: float):
        lengths = np.array([len(x) for x in ids])
        keys = np.concatenate(ids).astype(np.uint64) | (
            np.repeat(np.arange(len(ids), dtype=np.uint64), lengths) << np.uint64(32))
        keys.sort()
        edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        counts = np.diff(np.append(edges, len(keys)))
        piece = (keys[edges] >> np.uint64(32)).astype(np.int64)
        self.terms = (keys[edges] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        self.borders = np.searchsorted(piece, np.arange(len(ids) + 1))
        self.idf = idf
        norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths / mean_length)
        weight = idf[self.terms] * counts * (SATURATION + 1) / (counts + norm[piece])
        order = np.argsort(self.terms, kind="stable")
        self.postings, self.weights = piece[order], weight[order]
        self.term_start = np.searchsorted(self.terms[order], np.arange(len(idf) + 1))
        self.in_shard = np.diff(self.term_start)

    def neighbours(self, seed: int, unused: np.ndarray) -> Iterator[list[int]]:
        """Groups of unused rests, best first, until no rest is left that shares a term with the seed.

        The seed's most telling terms are asked first, the others once those have no more rests.
        """
        terms = self.terms[self.borders[seed]:self.borders[seed + 1]]
        terms = terms[(self.in_shard[terms] > 1) & (terms != END_ID)]
        terms = terms[np.argsort(-self.idf[terms], kind="stable")]
        for first in range(0, len(terms), QUERY_TERMS):
            spans = [slice(self.term_start[t], self.term_start[t + 1]) for t in terms[first:first + QUERY_TERMS].tolist()]
            scores = np.bincount(np.concatenate([self.postings[s] for s in spans]),
                                 np.concatenate([self.weights[s] for s in spans]), minlength=len(unused))
            found = np.flatnonzero((scores > 0) & unused)
            while len(found):
                best = np.arange(len(found))
                if len(found) > NEIGHBOURS:
                    best = np.argpartition(-scores[found], NEIGHBOURS)[:NEIGHBOURS]
                near = found[best]
                yield near[np.argsort(-scores[near], kind="stable")].tolist()
                found = np.delete(found, best)


def fill_windows(ids: list[np.ndarray], index: Index, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of (rest, first id, number of ids); all are full but the last."""
    left = [len(x) for x in ids]
    begin = [0] * len(ids)
    unused = np.ones(len(ids), bool)
    seeds = iter(np.argsort([-n for n in left], kind="stable").tolist())
    spare, at = np.argsort(left, kind="stable").tolist(), 0
    for seed in seeds:
        while unused[seed]:
            placed, space = [], window

            def take(i: int) -> None:
                nonlocal space
                n = min(left[i], space)
                placed.append((i, begin[i], n))
                begin[i], left[i], space = begin[i] + n, left[i] - n, space - n
                unused[i] = left[i] > 0

            take(seed)
            for near in index.neighbours(seed, unused) if space else ():
                for i in near:
                    if unused[i] and left[i] <= space:
                        take(i)
                for i in near:
                    if space and unused[i]:
                        take(i)
                if not space:
                    break
            while space and at < len(spare):
                if unused[spare[at]]:
                    take(spare[at])
                else:
                    at += 1
            yield placed


def _pack(shared, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, mean_length = shared.value
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        rests = pa.Table.from_batches(batches)
        base = TaskContext.get().partitionId() << 32
        ids = [np.frombuffer(x, np.uint32) for x in rests.column("ids").to_pylist()]
        rows = []
        for number, placed in enumerate(fill_windows(ids, Index(ids, idf, mean_length), window)):
            offset = 0
            for i, first, n in placed:
                rows.append((i, first, n, zlib.crc32(ids[i][first:first + n]), 2 * (base + number), offset))
                offset += n
        piece, first, length, crc, sequence, offset = np.array(rows, np.int64).T
        source = rests.select(["doc_id", "start", "doc_tokens"]).take(pa.array(piece)).combine_chunks()
        yield pa.RecordBatch.from_arrays([
            source.column("doc_id").combine_chunks(),
            pa.array(source.column("start").to_numpy() + first),
            pa.array(length), pa.array(crc), source.column("doc_tokens").combine_chunks(),
            pa.array(sequence), pa.array(offset)], [part.split()[0] for part in PACKED.split(", ")])
    return run


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str,
                   window: int = WINDOW, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """One row per piece: which ids of which document lie where in which sequence.

    Every document ends with END_ID, so a null or empty text is one id long. All
    ids lie in exactly one piece. Repeated rows are packed one by one, and equal scores
    are taken in the order of the shard. Only the columns doc_id and text are read. At
    most one sequence per shard isn't full. Full windows have odd sequence numbers,
    those put together from rests have even ones. The tokenizer file must exist on
    every worker.
    """
    path = fresh_path(spark, "token-pieces")
    write_table(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                .mapInArrow(_cut(tokenizer_path, window), STAGED), path)
    pieces = spark.read.schema(STAGED).parquet(path)
    rests = pieces.where("ids is not null")
    size = rests.agg(F.count("*").alias("n"), F.avg("length").alias("mean")).first()
    counts = (rests.select("ids").mapInArrow(_piece_frequency, "term long, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).toPandas())
    frequency = np.zeros(int(counts["term"].max()) + 1 if len(counts) else 1)
    frequency[counts["term"]] = counts["n"]
    idf = np.log1p((size["n"] - frequency + 0.5) / (frequency + 0.5))
    # Both hold a number per vocabulary entry, whatever the number of texts.
    ranks = spark.sparkContext.broadcast(term_ranks(frequency, idf))
    shared = spark.sparkContext.broadcast((idf, size["mean"] or 1.0))
    packed = (rests.mapInArrow(_route(ranks), STAGED + ", route long")
              .repartitionByRange(max(1, -(-size["n"] // shard_pieces)), "route", "slot")
              .sortWithinPartitions("route", "slot")
              .mapInArrow(_pack(shared, window), PACKED))
    full = pieces.where("ids is null").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("slot") * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(full)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of at most WINDOW ids."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"), path)
