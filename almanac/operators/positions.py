"""Global row positions in a total order, computed without a single-task window.

A window with no partitioning would move every row into one task. Instead the
rows are range-partitioned and sorted on the ordering columns, tagged with
their partition and in-partition index, and checkpointed once to the shared
folder (so every later pass sees the same tags); each row's position is its
partition's offset plus its index inside the partition. Only one count per
partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.storage import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def global_positions(df: DataFrame, order_cols: list, out: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Adds ``out``: the 0-based place of each row in the order of ``order_cols``.

    Positions run 0..n-1 without gaps. With unique ordering keys the result
    does not depend on the input's row order or partitioning.
    """
    return positions_and_count(df, order_cols, out, partitions)[0]


def positions_and_count(df: DataFrame, order_cols: list, out: str = "position",
                        partitions: int | None = None) -> tuple[DataFrame, int]:
    """global_positions and the row count, which the per-partition counts give for free."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The id is stored with the rows, so later plans over them are deterministic
    # and the partition index travels inside the id itself.
    tagged = materialize(df.repartitionByRange(n_parts, *order_cols)
                         .sortWithinPartitions(*order_cols)
                         .withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = sorted(tagged.groupBy(part.alias("p")).count().collect())
    offsets, running = [], 0
    for row in counts:
        offsets.append((int(row["p"]), running))
        running += int(row["count"])
    table = spark.createDataFrame(offsets, "p long, offset long")
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    positioned = (tagged.withColumn("p", part)
                  .join(F.broadcast(table), "p")   # one row per partition: size bounded
                  .withColumn(out, F.col("offset") + local)
                  .drop("p", "offset", "_mid"))
    return positioned, running


def dense_ids(keys: DataFrame, key: str, out: str) -> DataFrame:
    """Numbers the distinct values of ``key`` from 0 in ascending (code point) order."""
    distinct = keys.select(key).distinct()
    return global_positions(distinct, [key], out).select(key, F.col(out).cast("int").alias(out))


def expanding_fold_column(position: str, n: int, n_folds: int = 5) -> F.Column:
    """Validation fold of a position among n, for expanding-window validation.

    With t = n // (n_folds + 1), fold k validates positions
    n - (n_folds - k) * t .. n - (n_folds - 1 - k) * t - 1 and trains on every
    earlier position; positions before the first block get null.
    """
    t = n // (n_folds + 1)
    start = n - n_folds * t
    if t == 0:
        return F.lit(None).cast("int")
    return F.when(F.col(position) >= start,
                  F.floor((F.col(position) - F.lit(start)) / F.lit(t)).cast("int"))
