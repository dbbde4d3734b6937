"""SentencePiece encoding and decoding, with giant texts encoded in parallel.

Encoding finds the split of a text into vocabulary pieces with the highest total
score. A text of ordinary size is encoded in one go. A giant one is cut into
chunks anywhere. Since a piece may cross a border, a chunk's result is a matrix:
the best score from each place where its first piece may start to each place
where its last piece may end. Matrices combine associatively (add and take the
maximum), which fixes the best place at every border; then each chunk's pieces
are traced on their own.

No piece of the vocabulary has a space after another character, so the best split
of a text is that of its words put together, and a worker solves each word once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from almanac.llm import words as W
from almanac.llm.pieces import UnitCache, stacked
from almanac.llm.tasks import key_runs
from almanac.storage import fresh_path, write_table

CHUNK = 1 << 16
SPACE = "▁"
ENCODED = "doc_id long, chunk int, source binary, ids array<int>, score double"
CHUNKS = "doc_id long, text_no long, chunk int, size int, data binary"
_UNITS = re.compile(rb" *[^ ]+| +")


class PieceModel:
    """Pieces and scores of a model file, as bytes with plain spaces."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        self.bytes = [b""] * n
        self.scores = np.zeros(n)
        self.table: dict[bytes, tuple[float, int]] = {}
        for i in range(n):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.bytes[i] = piece.replace(SPACE, " ").encode()
                self.scores[i] = model.get_score(i)
                self.table[self.bytes[i]] = (self.scores[i], i)
        if any(b" " in piece.lstrip(b" ") for piece in self.table):
            raise ValueError("a piece of this vocabulary crosses the start of a word")
        self._rescale_ranks()
        # A byte piece is the last resort: it scores below every other piece.
        lowest = self.scores.min() - 10
        for i in range(n):
            if model.is_byte(i):
                self.scores[i] = lowest
                self.table.setdefault(self.bytes[i], (lowest, i))
        self.longest = max(map(len, self.table))
        self.cache = UnitCache(lambda found: stacked([self.best_split(u) for u in found]))
        lengths = np.array([len(b) for b in self.bytes])
        self.flat, self.lengths = np.frombuffer(b"".join(self.bytes), np.uint8), lengths
        self.starts = np.cumsum(lengths) - lengths

    def _rescale_ranks(self) -> None:
        """Turn merge ranks into log-probabilities, taking the k-th piece to have 1/k of the first one's share.

        Merge-based files number their pieces 0, -1, -2 and so on instead of scoring
        them. Sums of such whole numbers would favour many short pieces.
        """
        own = np.array([i for _, i in self.table.values()])
        if (self.scores[own] % 1).any():
            return
        place = np.argsort(np.argsort(-self.scores[own], kind="stable")) + 1
        self.scores[own] = -np.log(place * np.sum(1 / place))
        self.table = {piece: (self.scores[i], i) for piece, (_, i) in self.table.items()}

    def best_split(self, text: bytes, limit: int | None = None) -> list[int]:
        """Ids of the best split of text in which every piece starts before limit."""
        n, table, longest = len(text), self.table, self.longest
        best, back = [-np.inf] * (n + 1), [(0, 0)] * (n + 1)
        best[0] = 0.0
        for at in range(n if limit is None else min(n, limit)):
            here = best[at]
            if here == -np.inf:
                continue
            for end in range(at + 1, min(n, at + longest) + 1):
                found = table.get(text[at:end])
                if found and here + found[0] > best[end]:
                    best[end], back[end] = here + found[0], (at, found[1])
        ids = []
        while n:
            n, piece = back[n]
            ids.append(piece)
        return ids[::-1]

    def spread(self, data: bytes, starts: int, size: int) -> np.ndarray:
        """Best score from each of the first starts places to each place from size on."""
        best = np.full((size + self.longest, starts), -np.inf)
        best[np.arange(starts), np.arange(starts)] = 0.0
        for at in range(size):
            if best[at].max() == -np.inf:
                continue
            for end in range(at + 1, min(len(data), at + self.longest) + 1):
                found = self.table.get(data[at:end])
                if found:
                    np.maximum(best[end], best[at] + found[0], out=best[end])
        return best[size:].T

    def transfer(self, data: bytes, size: int) -> np.ndarray:
        """Matrix of a chunk: data is its size bytes and what a last piece may need of the next ones.

        Lines stand for the bytes that the piece before the chunk takes of it, also all of them and more.
        """
        words = [m.start() for m in re.finditer(rb"(?<=[^ ]) ", data[:size])]
        if not words:
            return self.spread(data, self.longest, size)
        first, last = words[0], words[-1]
        into = np.full(self.longest, -np.inf)
        inside = min(first + 1, self.longest)
        into[:inside] = self.spread(data[:first], inside, first)[:, 0]
        middle = sum(self.scores[self.best_split(u)].sum() for u in _UNITS.findall(data[first:last]))
        out = self.spread(data[last:], 1, size - last)[0]
        return into[:, None] + middle + out[None, :]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all pieces one after the other."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self.flat[np.repeat(self.starts[ids] - (ends - sizes), sizes) + np.arange(total)]


@lru_cache(maxsize=1)
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


def _encode_short(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(path)
        for batch in W.slices(batches, "text", 4 << 20):
            text = batch.column("text")
            data, offsets = W.text_bytes(text)
            units = W.find_units(data, offsets, data == 32)
            sizes, ids = model.cache.look_up(data, units)
            counts = np.bincount(units.doc, sizes, minlength=batch.num_rows).astype(np.int64)
            ends = np.insert(np.cumsum(counts), 0, 0)
            totals = np.insert(np.cumsum(model.scores[ids]), 0, 0.0)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.zeros(batch.num_rows, np.int32)),
                text.cast(pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                pa.array(totals[ends[1:]] - totals[ends[:-1]])],
                ["doc_id", "chunk", "source", "ids", "score"])
    return run


def _split_giants(path: str, chunk: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        more = load_model(path).longest
        number = TaskContext.get().partitionId() << 36
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                data = text.as_py().encode()
                for k, at in enumerate(range(0, len(data), chunk)):
                    part = data[at:at + chunk + more]
                    yield pa.RecordBatch.from_pylist([{
                        "doc_id": doc_id.as_py(), "text_no": number, "chunk": k,
                        "size": min(chunk, len(data) - at), "data": part}],
                        schema=pa.schema([("doc_id", pa.int64()), ("text_no", pa.int64()), ("chunk", pa.int32()),
                                          ("size", pa.int32()), ("data", pa.binary())]))
                number += 1
    return run


def _matrices(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(path)
        for batch in batches:
            for row in batch.to_pylist():
                matrix = model.transfer(row["data"], row["size"])
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["text_no"]]), pa.array([row["chunk"]], pa.int32()),
                    pa.array([len(matrix)], pa.int32()), pa.array([matrix.tobytes()])],
                    ["text_no", "chunk", "starts", "matrix"])
    return run


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each chunk's first piece starts and its last piece ends, from all matrices of a text."""
    for text in key_runs(batches, "text_no"):
        best, sources = np.zeros(1), []
        for starts, matrix in zip(text.column("starts").to_pylist(), text.column("matrix")):
            table = np.frombuffer(matrix.as_py()).reshape(starts, -1)
            reach = min(starts, len(best))
            through = best[:reach, None] + table[:reach]
            sources.append(through.argmax(axis=0))
            best = through.max(axis=0)
        end, ends = 0, []
        for source in reversed(sources):
            ends.append((int(source[end]), end))
            end = int(source[end])
        first, last = zip(*reversed(ends))
        yield pa.RecordBatch.from_arrays([
            text.column("text_no").combine_chunks(), text.column("chunk").combine_chunks(),
            pa.array(first, pa.int32()), pa.array(last, pa.int32())], ["text_no", "chunk", "first", "last"])


def _trace(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(path)
        for batch in batches:
            for row in batch.to_pylist():
                source = row["data"][row["first"]:row["size"] + row["last"]]
                limit, at, ids = row["size"] - row["first"], 0, []
                for unit in _UNITS.findall(source):
                    ids += model.best_split(unit, limit - at)
                    at += len(unit)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["doc_id"]], pa.int64()), pa.array([row["chunk"]], pa.int32()),
                    pa.array([source]), pa.array([ids], pa.list_(pa.int32())),
                    pa.array([float(model.scores[ids].sum())])], ["doc_id", "chunk", "source", "ids", "score"])
    return run


def encode_texts(spark: SparkSession, docs: DataFrame, model_path: str, chunk: int = CHUNK) -> DataFrame:
    """ids and score of every text; texts of over chunk bytes have a row per chunk, in order.

    source holds the bytes that the ids stand for, with the space that the model
    puts before each text. Null and empty texts have no ids. Repeated rows are
    encoded one by one. Only the columns doc_id and text are read. The model file
    must exist on every worker.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.when(text == "", text).otherwise(F.concat(F.lit(" "), text)).alias("text"))
    is_giant = F.octet_length("text") > chunk
    short = docs.where(~is_giant).mapInArrow(_encode_short(model_path), ENCODED)
    path = fresh_path(spark, "giant-texts")
    write_table(docs.where(is_giant).mapInArrow(_split_giants(model_path, chunk), CHUNKS), path)
    chunks = spark.read.schema(CHUNKS).parquet(path)
    spread_out = chunks.repartition("text_no", "chunk")
    borders = (spread_out.mapInArrow(_matrices(model_path), "text_no long, chunk int, starts int, matrix binary")
               .repartition("text_no").sortWithinPartitions("text_no", "chunk")
               .mapInArrow(_borders, "text_no long, chunk int, first int, last int"))
    giants = chunks.join(borders, ["text_no", "chunk"]).mapInArrow(_trace(model_path), ENCODED)
    return short.unionByName(giants)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """encoded with the bytes of its ids in a column decoded; null ids give no bytes."""
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_path)
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                part = batch.slice(first, 2000)
                ids = part.column("ids")
                counts = pc.list_value_length(ids).fill_null(0).to_numpy()
                flat = ids.flatten().to_numpy()
                ends = np.insert(np.cumsum(model.lengths[flat]), 0, 0)[np.insert(np.cumsum(counts), 0, 0)]
                decoded = pa.Array.from_buffers(pa.binary(), part.num_rows, [
                    None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(model.decode(flat))])
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, encoded.withColumn("decoded", F.lit(b"")).schema)


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pieces of every document and chunk, and whether decoding gives its text back."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return decode_pieces(encode_texts(spark, docs, path), path).select(
        "doc_id", "chunk", F.size("ids").cast("long").alias("n_pieces"), "score",
        (F.col("decoded") == F.col("source")).alias("round_trip"))
