"""Hand-computed cases on small rows built by the tests."""

import datetime as dt
import math

from pyspark.sql import functions as F

from almanac.functions.dates import calendar_columns
from almanac.operators import matrix
from almanac.operators.knn import nearest_neighbour
from almanac.operators.positions import expanding_fold_column, global_positions
from almanac.operators.windows import (add_days_since_nonzero, add_same_weekday_mean,
                                       lag_columns, rolling_columns, sequence_windows)
from almanac.plans.features import calendar_lag_columns
from almanac.plans.panel import densify
from almanac.sources.specimen_lines import parse_cells

D0 = dt.date(2023, 1, 1)


def ramp(spark, n=35, key="s"):
    return spark.createDataFrame([(key, D0 + dt.timedelta(days=t - 1), float(t))
                                  for t in range(1, n + 1)], "store_menu string, sale_date date, qty double")


def row_at(df, day):
    return df.where(F.col("sale_date") == D0 + dt.timedelta(days=day - 1)).collect()[0]


def test_ramp_lags_and_rolling(spark):
    cols = {**lag_columns(), **rolling_columns(names=(
        "roll7_mean", "roll14_mean", "mean28", "roll7_std", "roll7_median", "min28", "max28",
        "trend7"))}
    r = row_at(ramp(spark).withColumns(cols), 29)
    assert (r.lag1, r.lag7, r.lag14, r.lag28) == (28, 22, 15, 1)
    assert (r.roll7_mean, r.roll14_mean, r.mean28) == (25, 21.5, 14.5)
    assert math.isclose(r.roll7_std, 2.160247, rel_tol=1e-6)
    assert (r.roll7_median, r.min28, r.max28) == (25, 1, 28)
    assert math.isclose(r.trend7, 1.0)


def test_warm_up_rows_are_null(spark):
    cols = rolling_columns(names=("roll7_mean", "zeros7"))
    r = row_at(ramp(spark).withColumns(cols), 7)
    assert r.roll7_mean is None and r.zeros7 is None


def test_same_weekday_mean(spark):
    df = ramp(spark).withColumn("weekday", F.weekday("sale_date"))
    assert row_at(add_same_weekday_mean(df), 29).weekday_roll4_mean == 11.5


def test_days_since_nonzero(spark):
    vals = [0, 0, 5, 0, 0, 2, 0]
    df = spark.createDataFrame([("s", D0 + dt.timedelta(days=i), float(v)) for i, v in enumerate(vals)],
                               "store_menu string, sale_date date, qty double")
    got = [r.days_since_nz for r in add_days_since_nonzero(df).orderBy("sale_date").collect()]
    assert got == [1, 2, 3, 0, 1, 2, 0]


def test_row_lag_versus_calendar_lag(spark):
    df = spark.createDataFrame([("s", D0, 10.0), ("s", D0 + dt.timedelta(days=1), 20.0),
                                ("s", D0 + dt.timedelta(days=3), 40.0)],
                               "store_menu string, sale_date date, qty double")
    r = (df.withColumns(lag_columns(lags=(1,))).withColumns(calendar_lag_columns(lags=(1,)))
         .where(F.col("qty") == 40.0).collect()[0])
    assert r.lag1 == 20.0 and r.dlag1 is None


def test_calendar_of_new_year(spark):
    cols = calendar_columns(F.lit(D0), extended=True)
    r = spark.range(1).select(*[c.alias(n) for n, c in cols.items()]).collect()[0]
    assert (r.weekday, r.is_weekend, r.doy, r.weekofyear, r.is_month_start) == (6, 1, 1, 52, 1)


def test_sequence_window_counts(spark):
    df = ramp(spark, 34, "a").union(ramp(spark, 35, "b")).union(ramp(spark, 40, "c"))
    got = {r.store_menu: r["count"] for r in sequence_windows(df).groupBy("store_menu").count().collect()}
    assert got == {"b": 1, "c": 6}
    first = sequence_windows(ramp(spark, 35)).collect()[0]
    assert first.inputs == [float(t) for t in range(1, 29)] and first.targets == [29.0, 30, 31, 32, 33, 34, 35]


def test_sequence_windows_keep_nulls_in_place(spark):
    rows = [("s", D0 + dt.timedelta(days=i), None if i == 3 else float(i)) for i in range(35)]
    df = spark.createDataFrame(rows, "store_menu string, sale_date date, qty double")
    r = sequence_windows(df).collect()[0]
    assert r.inputs[3] is None and len(r.inputs) == 28


def test_expanding_folds_of_twenty(spark):
    df = spark.range(20).withColumn("valid_fold", expanding_fold_column("id", 20))
    starts = [r["min(id)"] for r in df.where("valid_fold IS NOT NULL").groupBy("valid_fold")
              .agg(F.min("id")).orderBy("valid_fold").collect()]
    assert starts == [5, 8, 11, 14, 17]


def test_global_positions_ignore_partitioning(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k"))
    a = {r.k: r.position for r in global_positions(df.repartition(7), ["k"]).collect()}
    assert a == {k: k for k in range(1000)}


def test_parse_cells_number_rule(spark):
    lines = spark.createDataFrame([("f", 1, "h"), ("f", 2, "5.1,.2,-1,1e3,1.2.3\r")],
                                  "file_name string, line_no long, line string")
    cells = parse_cells(lines).collect()[0].cells
    assert [(c.num, c.text) for c in cells] == [(5.1, None), (0.2, None), (None, "-1"),
                                                  (None, "1e3"), (None, "1.2.3")]


def test_diagonals_of_three_by_three(spark):
    rows = spark.createDataFrame([(1, i, [float(3 * i + j + 1) for j in range(3)]) for i in range(3)],
                                 "matrix_id long, row_idx long, vals array<double>")
    got = sorted((r.k, r.i, r.value) for r in matrix.diagonals(rows).collect())
    assert [v for k, _, v in got if k == 0] == [1, 5, 9]
    assert [v for k, _, v in got if k == 1] == [2, 6]


def test_densify_fills_gaps_only_inside_span(spark):
    df = spark.createDataFrame([("s", D0, 1.0), ("s", D0 + dt.timedelta(days=3), None)],
                               "store_menu string, sale_date date, qty double")
    got = [(r.qty, r.filled) for r in densify(df).orderBy("sale_date").collect()]
    assert got == [(1.0, False), (0.0, True), (0.0, True), (None, False)]


def test_coo_sums_repeats_and_keeps_zeros(spark):
    cells = spark.createDataFrame([(1, 0, 2, 1.0), (1, 0, 2, 2.0), (1, 0, 0, 0.0), (1, 1, 1, -1.0)],
                                  "matrix_id long, row_idx long, col_idx long, value double")
    got = {r.row_idx: (r.cols, r.vals) for r in matrix.coo_to_rows(cells).collect()}
    assert got == {0: ([0, 2], [0.0, 3.0]), 1: ([1], [-1.0])}


def test_nearest_neighbour_broadcasts_neither_side(spark):
    labelled = spark.createDataFrame([(1, 0.0, 0.0, "a"), (2, 5.0, 5.0, "b"), (3, 5.0, 5.0, "c")], "id long, x double, y double, kind string")
    asked = spark.createDataFrame([(10, 1.0, 0.0), (11, 4.0, 5.0), (12, 4.0, 5.0)], "id long, x double, y double")
    found = nearest_neighbour(asked, labelled, "id", ["x", "y"], "kind")
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [(10, 1, 1.0, "a"), (11, 2, 1.0, "b"), (12, 2, 1.0, "b")]
