"""Look-back features over each series' rows, ordered by date.

All features look only at earlier rows of the same series (counted in rows,
not days), so a missing day does not shift them, and changing a value never
changes the features of earlier days. A statistic over the previous ``n`` rows
is null unless ``n`` earlier rows exist and all their values are non-null.

Every feature uses the same partitioning (the series key) and ordering (the
date), so Catalyst evaluates them after a single shuffle and sort. A series
spans a bounded number of days, which bounds the size of each window group
whatever the total data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.numeric import ratio

DAYS_SINCE_CAP = 60


def _spec(partition: list[str], order: str):
    return Window.partitionBy(*partition).orderBy(order)


def _prev(partition, order, n):
    return _spec(partition, order).rowsBetween(-n, -1)


def _full(value: str, partition, order, n: int, expr: Column) -> Column:
    """expr when the previous n rows exist and all hold a non-null value."""
    return F.when(F.count(value).over(_prev(partition, order, n)) == n, expr)


def lag_columns(value: str = "qty", partition=("store_menu",), order: str = "sale_date",
                lags=(1, 7, 14, 28), prefix: str = "lag") -> dict[str, Column]:
    w = _spec(list(partition), order)
    return {f"{prefix}{k}": F.lag(value, k).over(w) for k in lags}


def rolling_columns(value: str = "qty", partition=("store_menu",), order: str = "sale_date",
                    names=("roll7_mean", "roll14_mean", "mean28", "roll7_std")) -> dict[str, Column]:
    """Statistics over the previous rows; names pick which ones to build."""
    p = list(partition)
    v = F.col(value)

    def prev(n):
        return _prev(p, order, n)

    def lagged(k):
        return F.lag(value, k).over(_spec(p, order))

    zero = F.when(v == 0, 1).otherwise(0)
    builders = {
        "roll7_mean": lambda: _full(value, p, order, 7, F.avg(v).over(prev(7))),
        "roll14_mean": lambda: _full(value, p, order, 14, F.avg(v).over(prev(14))),
        "mean28": lambda: _full(value, p, order, 28, F.avg(v).over(prev(28))),
        "roll7_std": lambda: _full(value, p, order, 7, F.stddev_samp(v).over(prev(7))),
        "roll7_median": lambda: _full(value, p, order, 7,
                                      F.array_sort(F.array(*[lagged(k) for k in range(1, 8)]))[3].cast("double")),
        "min28": lambda: _full(value, p, order, 28, F.min(v).over(prev(28))),
        "max28": lambda: _full(value, p, order, 28, F.max(v).over(prev(28))),
        "zeros7": lambda: F.when(F.count(F.lit(1)).over(prev(7)) == 7,
                                 F.sum(zero).over(prev(7))).cast("double"),
        "zeros14": lambda: F.when(F.count(F.lit(1)).over(prev(14)) == 14,
                                  F.sum(zero).over(prev(14))).cast("double"),
        "zeros28": lambda: F.when(F.count(F.lit(1)).over(prev(28)) == 28,
                                  F.sum(zero).over(prev(28))).cast("double"),
        # Least-squares slope through (0, y0) .. (6, y6), y6 the previous row:
        # sum((x - 3) * y) / sum((x - 3)^2) with the lags as y6..y0.
        "trend7": lambda: _full(value, p, order, 7,
                                (3.0 * (lagged(1) - lagged(7)) + 2.0 * (lagged(2) - lagged(6))
                                 + (lagged(3) - lagged(5))) / 28.0),
    }
    return {n: builders[n]() for n in names}


def add_days_since_nonzero(df: DataFrame, value: str = "qty", partition=("store_menu",),
                           order: str = "sale_date", out: str = "days_since_nz") -> DataFrame:
    """Rows in a row before this one without a positive value, capped at 60.

    With rows numbered from 1, the value is this row's number minus the number
    of the latest earlier positive row minus 1, or this row's number when no
    earlier row is positive. Null, zero and negative values are not positive.
    """
    p = list(partition)
    w = _spec(p, order)
    numbered = df.withColumn("_rn", F.row_number().over(w))
    last_pos = F.max(F.when(F.col(value) > 0, F.col("_rn"))).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    since = F.when(last_pos.isNull(), F.col("_rn")).otherwise(F.col("_rn") - last_pos - 1)
    return numbered.withColumn(out, F.least(F.lit(DAYS_SINCE_CAP), since).cast("double")).drop("_rn")


def add_same_weekday_mean(df: DataFrame, value: str = "qty", partition=("store_menu",),
                          order: str = "sale_date", weekday: str = "weekday",
                          out: str = "weekday_roll4_mean") -> DataFrame:
    """Mean of the 4 latest earlier rows on the same weekday (all 4 non-null).

    The window is partitioned by (series, weekday); data already hashed by the
    series key satisfies that clustering, so no second shuffle is planned.
    """
    p = [*partition, weekday]
    w = _prev(p, order, 4)
    return df.withColumn(out, F.when(F.count(value).over(w) == 4, F.avg(value).over(w)))


def momentum_columns() -> dict[str, Column]:
    return {
        "lag1_div_lag7": ratio(F.col("lag1"), F.col("lag7")),
        "lag1_minus_lag7": F.col("lag1") - F.col("lag7"),
        "vol7": ratio(F.col("roll7_std"), F.col("roll7_mean")),
    }


def level_ratio_columns() -> dict[str, Column]:
    return {
        "lag1_div_mean28": ratio(F.col("lag1"), F.col("mean28")),
        "lag7_div_mean28": ratio(F.col("lag7"), F.col("mean28")),
        "roll7_div_mean28": ratio(F.col("roll7_mean"), F.col("mean28")),
    }


def sequence_windows(panel: DataFrame, n_in: int = 28, n_out: int = 7, value: str = "qty",
                     key: str = "store_menu", order: str = "sale_date") -> DataFrame:
    """Stride-one samples: ``n_in`` input values and the ``n_out`` that follow.

    A series of n rows gives n - n_in - n_out + 1 samples (none when shorter).
    """
    w = _spec([key], order)

    def values(first: int, n: int) -> Column:
        return F.array(*[F.lead(value, k).over(w) for k in range(first, first + n)])

    return (panel
            .select(key, F.col(order).alias("start_date"), values(0, n_in).alias("inputs"),
                    values(n_in, n_out).alias("targets"),
                    F.lead(F.lit(True), n_in + n_out - 1, False).over(w).alias("_whole"))
            .where("_whole").drop("_whole"))
