"""Matrix jobs over the matrix_rows and matrix_cells tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.operators import matrix
from almanac.sources.tables import read_table


def dense_to_sparse(spark: SparkSession, root: str) -> DataFrame:
    return matrix.dense_to_sparse(read_table(spark, root, "matrix_rows"))


def coo_to_rows(spark: SparkSession, root: str) -> DataFrame:
    return matrix.coo_to_rows(read_table(spark, root, "matrix_cells"))


def matrix_diagonal(spark: SparkSession, root: str) -> DataFrame:
    return matrix.diagonals(read_table(spark, root, "matrix_rows"))


def vector_to_diagonal(spark: SparkSession, root: str) -> DataFrame:
    return matrix.vector_to_diagonal(read_table(spark, root, "matrix_rows"))


DENSE_TO_SPARSE_SQL = """
SELECT matrix_id, row_idx, col_idx, value FROM (
  SELECT matrix_id, row_idx, CAST(generate_subscripts(vals, 1) - 1 AS BIGINT) AS col_idx,
         unnest(vals) AS value
  FROM matrix_rows
) WHERE value <> 0
"""

COO_TO_ROWS_SQL = """
SELECT matrix_id, row_idx, list(col_idx ORDER BY col_idx) AS cols, list(v ORDER BY col_idx) AS vals
FROM (SELECT matrix_id, row_idx, col_idx, sum(value) AS v FROM matrix_cells GROUP BY 1, 2, 3)
GROUP BY 1, 2
"""

MATRIX_DIAGONAL_SQL = """
SELECT matrix_id, 0 AS k, row_idx AS i, vals[row_idx + 1] AS value
FROM matrix_rows WHERE row_idx < len(vals)
UNION ALL
SELECT matrix_id, 1 AS k, row_idx AS i, vals[row_idx + 2] AS value
FROM matrix_rows WHERE row_idx + 1 < len(vals)
"""

VECTOR_TO_DIAGONAL_SQL = """
SELECT matrix_id, row_idx, i, i AS j, value FROM (
  SELECT matrix_id, row_idx, CAST(generate_subscripts(vals, 1) - 1 AS BIGINT) AS i,
         unnest(vals) AS value
  FROM matrix_rows
)
"""
