"""Matrices as tables: dense rows, coordinate triples and diagonals.

A dense matrix is one row per matrix row with an array of values; a sparse
matrix is a set of (row, column, value) triples. Conversions are narrow
explodes or one aggregation keyed by matrix row, whose size is bounded by
the matrix width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dense_to_sparse(rows: DataFrame) -> DataFrame:
    """Coordinate triples of the non-zero entries (negative zero counts as zero)."""
    return (rows.select("matrix_id", "row_idx", F.posexplode("vals").alias("pos", "value"))
            .where(F.col("value") != 0)
            .select("matrix_id", "row_idx", F.col("pos").cast("long").alias("col_idx"), "value"))


def coo_to_rows(cells: DataFrame) -> DataFrame:
    """Sparse rows from triples; repeated coordinates add up, stored zeros stay.

    The cells are hashed by (matrix, row) once: both the per-coordinate sum
    and the per-row collection cluster on that key, so one shuffle serves both.
    """
    summed = (cells.repartition("matrix_id", "row_idx")
              .groupBy("matrix_id", "row_idx", "col_idx").agg(F.sum("value").alias("v")))
    return (summed.groupBy("matrix_id", "row_idx")
            .agg(F.array_sort(F.collect_list(F.struct("col_idx", "v"))).alias("_e"))
            .select("matrix_id", "row_idx",
                    F.transform("_e", lambda e: e["col_idx"]).alias("cols"),
                    F.transform("_e", lambda e: e["v"]).alias("vals")))


def diagonals(rows: DataFrame, ks=(0, 1)) -> DataFrame:
    """Entries (i, i + k) of each dense matrix for the offsets ks, zeros included.

    Row i holds column i + k when i + k is inside its array; every matrix row
    is present, so no shuffle is needed.
    """
    parts = []
    for k in ks:
        idx = F.col("row_idx") + k
        parts.append(rows.where((idx >= 0) & (idx < F.size("vals")))
                     .select("matrix_id", F.lit(k).alias("k"), F.col("row_idx").alias("i"),
                             F.try_element_at("vals", (idx + 1).cast("int")).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def vector_to_diagonal(rows: DataFrame) -> DataFrame:
    """Each vector as the diagonal of a square matrix, listed as (i, i, v[i]) triples."""
    return (rows.select("matrix_id", "row_idx", F.posexplode("vals").alias("pos", "value"))
            .select("matrix_id", "row_idx", F.col("pos").cast("long").alias("i"),
                    F.col("pos").cast("long").alias("j"), "value"))
