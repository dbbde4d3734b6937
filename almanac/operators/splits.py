"""Reproducible train/test splits of exact sizes.

Rows are ranked by a seeded hash of their id (ties broken by the id), so the
split depends only on the seed and the rows, never on row order or
partitioning. Ranks come from global positions, not from a single-task window.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil, floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.operators.positions import global_positions, positions_and_count


def seeded_order(id_col: str, seed: int) -> F.Column:
    return F.xxhash64(F.lit(seed), F.col(id_col))


def holdout_split(df: DataFrame, id_col: str, seed: int = 0,
                  test_fraction: Fraction = Fraction(1, 4)) -> DataFrame:
    """Adds ``is_test``: exactly ceil(n * test_fraction) rows, chosen by the seed."""
    ranked, n = positions_and_count(df.withColumn("_h", seeded_order(id_col, seed)),
                                    ["_h", id_col], "_pos")
    n_test = ceil(Fraction(n) * test_fraction)
    return ranked.withColumn("is_test", F.col("_pos") < n_test).drop("_h", "_pos")


def head_split(df: DataFrame, id_col: str, seed: int = 0,
               train_fraction: Fraction = Fraction(2, 3)) -> DataFrame:
    """Shuffle by the seed, then the first floor(n * train_fraction) rows train."""
    ranked, n = positions_and_count(df.withColumn("_h", seeded_order(id_col, seed)),
                                    ["_h", id_col], "_pos")
    n_train = floor(Fraction(n) * train_fraction)
    return ranked.withColumn("is_test", F.col("_pos") >= n_train).drop("_h", "_pos")


def stratified_quotas(class_counts: dict[str, int],
                      test_fraction: Fraction = Fraction(3, 10)) -> dict[str, int]:
    """Test rows per class by largest remainder.

    The test set has ceil(f * n) rows; class c first gets floor(f * n_c) and the
    remaining places go one each to the classes with the largest fractional
    parts, ties by class name ascending.
    """
    n = sum(class_counts.values())
    total = ceil(test_fraction * n)
    exact = {c: test_fraction * k for c, k in class_counts.items()}
    quotas = {c: floor(v) for c, v in exact.items()}
    left = total - sum(quotas.values())
    order = sorted(class_counts, key=lambda c: (-(exact[c] - quotas[c]), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, id_col: str, label_col: str, seed: int = 42,
                     test_fraction: Fraction = Fraction(3, 10)) -> DataFrame:
    """Adds ``is_test`` keeping each class's share (largest-remainder quotas).

    Rows are globally ordered by (class, seeded hash, id); a row's rank within
    its class is its position minus the class's first position, which the
    driver derives from the per-class counts. No window is partitioned by the
    class, so a dominant class does not become a dominant task.
    """
    counts = {r[label_col]: int(r["count"])
              for r in df.groupBy(label_col).count().collect()}
    quotas = stratified_quotas(counts, test_fraction)
    starts, running = [], 0
    for c in sorted(counts):
        starts.append((c, running, quotas[c]))
        running += counts[c]
    spark = df.sparkSession
    bounds = spark.createDataFrame(starts, f"{label_col} string, _start long, _quota long")
    ranked = global_positions(df.withColumn("_h", seeded_order(id_col, seed)),
                              [label_col, "_h", id_col], "_pos")
    return (ranked.join(F.broadcast(bounds), label_col)   # one row per class
            .withColumn("is_test", (F.col("_pos") - F.col("_start")) < F.col("_quota"))
            .drop("_h", "_pos", "_start", "_quota"))
