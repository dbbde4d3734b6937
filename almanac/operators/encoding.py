"""Key dictionaries: encode keys to dense ids and decode ids back to keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def encode(df: DataFrame, dictionary: DataFrame, key: str, out: str, strict: bool = True) -> DataFrame:
    """Adds ``out`` by joining the dictionary; with ``strict`` an unseen key fails the job."""
    joined = df.join(dictionary.select(key, F.col(out)), key, "left")
    if strict:
        joined = joined.withColumn(out, F.when(F.col(out).isNull() & F.col(key).isNotNull(),
                                               F.raise_error(F.concat(F.lit("unseen key: "), F.col(key))))
                                   .otherwise(F.col(out)).cast("int"))
    return joined


def decode(df: DataFrame, dictionary: DataFrame, id_col: str, key: str, out: str) -> DataFrame:
    """Adds ``out``, the key of each id."""
    names = dictionary.select(F.col(id_col), F.col(key).alias(out))
    return df.join(names, id_col, "left")


def minmax_inverse(scaled: Column, lo: Column, hi: Column) -> Column:
    """Undo min-max scaling: scaled * range + lo, a zero range counting as 1."""
    rng = F.when(hi == lo, F.lit(1.0)).otherwise(hi - lo)
    return scaled * rng + lo
