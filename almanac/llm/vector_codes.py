"""Short codes for vectors: product quantization in exact integer arithmetic.

Vectors are turned into integers and cut into equal parts. Each part position has a
codebook; a vector's code names the nearest codebook entry of each of its parts. The
codebooks are learned in a fixed number of passes over all vectors: every part is
assigned to its nearest entry, and every entry moves to the mean of its parts.

Distances come from matrix products. To keep them exact in floating point, integers are
split into limbs so small that no product of limb matrices reaches 2**53; the partial
products are put together again as 64-bit integers. Results therefore don't depend on
how rows are dealt to tasks, nor on the order of additions.

Tasks send one sum per codebook entry and component, never rows. Only the codebooks, whose
size is fixed, pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.tasks import as_matrix, is_finite_vector, of_usual_length
from almanac.storage import materialize

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
ROWS_AT_ONCE = 4096


def _limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """x as limbs of that many bits, lowest first, each a float64 matrix; the last one carries the sign."""
    limbs = []
    while x.size and (x.max() >= 1 << bits or x.min() < -(1 << bits)):
        limbs.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*limbs, x.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of a with all rows of b, exact for 64-bit integers whose results fit."""
    bits = (53 - int(a.shape[1]).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(_limbs(b, bits)):
            total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry, the first one among equals, and the squared distance to it."""
    far = (entries * entries).sum(1) - 2 * exact_products(parts, entries)
    best = far.argmin(1)
    return best, far[np.arange(len(parts)), best] + (parts * parts).sum(1)


def _integer_parts(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """First row and the integer parts of a block of rows, block by block."""
    for first in range(0, len(column), ROWS_AT_ONCE):
        x = as_matrix(column.slice(first, ROWS_AT_ONCE)).astype(np.float64)
        yield first, np.array_split(np.floor(x * SCALE).astype(np.int64), PARTS, axis=1)


def _entry_sums(codebooks: list[np.ndarray]):
    """Counts and component sums of the parts assigned to each entry, over a whole task.

    Components are numbered through all parts, entries and positions; the number -1 - k
    stands for the count of the k-th entry.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(book.shape, np.int64) for book in codebooks]
        counts = [np.zeros(len(book), np.int64) for book in codebooks]
        for batch in batches:
            for _, parts in _integer_parts(batch.column("embedding")):
                for part, book, total, count in zip(parts, codebooks, sums, counts):
                    entry, _ = nearest_entries(part, book)
                    order = np.argsort(entry, kind="stable")
                    used, starts = np.unique(entry[order], return_index=True)
                    total[used] += np.add.reduceat(part[order], starts, axis=0)
                    count += np.bincount(entry, minlength=len(book))
        values = np.concatenate([x.ravel() for x in sums + counts])
        n = len(values) - sum(map(len, counts))
        slots = np.concatenate([np.arange(n), -1 - np.arange(len(values) - n)])
        used = values != 0
        yield pa.RecordBatch.from_arrays([pa.array(slots[used]), pa.array(values[used])], ["slot", "total"])
    return run


def _codes(codebooks: list[np.ndarray]):
    """Code and summed squared distance of each vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, parts in _integer_parts(batch.column("embedding")):
                found = [nearest_entries(part, book) for part, book in zip(parts, codebooks)]
                names = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                rows = batch.slice(first, len(names))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("vec_id"), rows.column("label"), pa.array([x.tobytes().hex() for x in names]),
                     pa.array(sum(error for _, error in found))], ["vec_id", "label", "code", "error"])
    return run


def codable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and embedding (doubles) of the rows that get a code.

    Left out: null vectors, those with a null or non-finite component or of another length
    than most, and those with components so large that a squared distance could leave 64 bits
    (about 185,000 for 64 components).
    """
    vectors = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    limit = F.sqrt(F.lit(2.0 ** 60) / F.greatest(F.size("embedding"), F.lit(1))) / SCALE
    return of_usual_length(vectors.where(is_finite_vector("embedding")), "embedding").where(
        F.forall("embedding", lambda x: F.abs(x) < limit))


def learn_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One integer codebook per part position, learned from all vectors.

    They start from the vectors with the smallest vec_ids, so there are fewer than ENTRIES
    entries if there are fewer vectors. Entries without parts stay as they are.
    """
    first = vectors.orderBy("vec_id", "embedding").limit(ENTRIES).select("embedding").toArrow()
    blocks = [parts for _, parts in _integer_parts(first.column("embedding").combine_chunks())]
    if not blocks:
        return []
    codebooks = blocks[0]
    ends = np.cumsum([book.size for book in codebooks])
    for _ in range(rounds):
        sums = (vectors.select("embedding").mapInArrow(_entry_sums(codebooks), "slot long, total long")
                .groupBy("slot").agg(F.sum("total").alias("total")).toArrow())
        slots, totals = (sums.column(name).to_numpy() for name in ("slot", "total"))
        components = np.zeros(ends[-1], np.int64)
        components[slots[slots >= 0]] = totals[slots >= 0]
        counts = np.zeros(sum(map(len, codebooks)), np.int64)
        counts[-1 - slots[slots < 0]] = totals[slots < 0]
        counts = np.split(counts, np.cumsum([len(book) for book in codebooks])[:-1])
        codebooks = [np.where(count[:, None] > 0, total.reshape(book.shape) // np.maximum(count, 1)[:, None], book)
                     for book, total, count in zip(codebooks, np.split(components, ends[:-1]), counts)]
    return codebooks


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal text, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """vec_id, label, code (two hex digits a part) and error (squared distance) of each vector."""
    schema = f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, code string, error long"
    return vectors.mapInArrow(_codes(codebooks), schema)


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Codes of all vectors with codebooks learned from them, and the error by label.

    Repeated rows are coded one by one and count as often as they occur. Null labels form
    one group. Without any usable vector the result is empty.
    """
    usable = codable_vectors(vectors)
    codebooks = learn_codebooks(usable)
    coded = materialize(encode_vectors(usable, codebooks))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of every stored embedding."""
    return compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
