"""Explicit schemas of the raw input tables and a reader that enforces them.

Each table is one Parquet dataset named ``<table>.parquet`` under a root folder.
Reading with a declared schema (instead of inferring one) fails fast on a
missing column and lets Catalyst prune and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "menu_sales": T.StructType([
        T.StructField("sale_date", T.StringType()),
        T.StructField("store_menu", T.StringType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
    "forecast_context": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("sale_date", T.StringType()),
        T.StructField("store_menu", T.StringType()),
        T.StructField("qty", T.DoubleType()),
    ]),
    "submission_columns": T.StructType([
        T.StructField("col_pos", T.LongType()),
        T.StructField("store_menu", T.StringType()),
    ]),
    "specimens": T.StructType([
        T.StructField("specimen_id", T.LongType()),
        T.StructField("sepal_length", T.DoubleType()),
        T.StructField("sepal_width", T.DoubleType()),
        T.StructField("petal_length", T.DoubleType()),
        T.StructField("petal_width", T.DoubleType()),
        T.StructField("variety", T.StringType()),
    ]),
    "specimen_lines": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "quadrant_points": T.StructType([
        T.StructField("point_id", T.LongType()),
        T.StructField("x1", T.DoubleType()),
        T.StructField("x2", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
    ]),
    "matrix_cells": T.StructType([
        T.StructField("matrix_id", T.LongType()),
        T.StructField("row_idx", T.LongType()),
        T.StructField("col_idx", T.LongType()),
        T.StructField("value", T.DoubleType()),
    ]),
    "matrix_rows": T.StructType([
        T.StructField("matrix_id", T.LongType()),
        T.StructField("row_idx", T.LongType()),
        T.StructField("vals", T.ArrayType(T.DoubleType())),
    ]),
}


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema; fail early when it or a column is missing.

    The names are compared in the files' own schema: with a declared one, Spark
    would read a missing column as nulls.
    """
    path = table_location(root, name)
    require_columns(spark.read.parquet(path), SCHEMAS[name].names, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {missing}")
