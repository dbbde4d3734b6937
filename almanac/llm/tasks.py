"""Helpers for the work inside Spark tasks and for joins with tables of unknown size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark df for broadcast if it has at most that many (narrow) rows, else for a shuffled hash join."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df.hint("shuffle_hash")


def key_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Each run of rows with an equal key as one table; the partition must be sorted by key.

    Only the current run is held, so memory follows the largest run.
    """
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for first, last in zip(edges, edges[1:]):
            if held and keys[first] != current:
                yield pa.Table.from_batches(held)
                held = []
            current = keys[first]
            held.append(batch.slice(first, last - first))
    if held:
        yield pa.Table.from_batches(held)


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), len(flat) // max(1, len(column)))


def of_usual_length(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose array has the length that most rows have (the shorter one, if two are equally common)."""
    size = vectors.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return vectors.where(F.size(column) == (size["size"] if size else 0))


def is_finite_vector(column: str):
    """Condition: the array is there and holds only finite numbers."""
    return F.coalesce(F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
                      F.lit(False))
