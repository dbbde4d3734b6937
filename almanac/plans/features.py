"""Look-back and calendar features of the clean panel, and the training matrices.

The three training matrices differ in their column presets:

* 16 features (basic forecast): calendar, cyclical month and weekday, item id,
  lags 1/7/14, 7- and 14-row means and the 7-row standard deviation, over the
  unclipped panel;
* 17 features (tuned and blended forecasts): the same plus lag 28, over the
  panel clipped to its interquartile fences;
* 38 features (rich ensemble): adds the extended calendar, median, min/max,
  zero counts, days since a positive sale, trend, same-weekday mean,
  momentum and level ratios, over the clipped panel.

A row enters a matrix only when all its features and the target are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions.dates import calendar_columns, strict_date
from almanac.operators.cleaning import clip_outliers_iqr
from almanac.operators.positions import dense_ids, expanding_fold_column, positions_and_count
from almanac.operators.windows import (add_days_since_nonzero, add_same_weekday_mean,
                                       lag_columns, level_ratio_columns, momentum_columns,
                                       rolling_columns, sequence_windows)
from almanac.sources.contexts import training_series
from almanac.sources.sales import CLEAN_PANEL_SQL, clean_panel
from almanac.sources.tables import read_table

KEY = ["store_menu", "sale_date"]

CALENDAR_16 = ["year", "month", "day", "weekday", "is_weekend",
               "month_sin", "month_cos", "wday_sin", "wday_cos"]
CALENDAR_38 = CALENDAR_16 + ["doy", "doy_sin", "doy_cos", "weekofyear",
                             "is_month_start", "is_month_end"]
CALENDAR_ALL = ["year", "month", "day", "weekday", "is_weekend", "doy", "weekofyear",
                "is_month_start", "is_month_end", "month_sin", "month_cos",
                "wday_sin", "wday_cos", "doy_sin", "doy_cos"]

FEATURES_16 = CALENDAR_16 + ["item_id", "lag1", "lag7", "lag14",
                             "roll7_mean", "roll14_mean", "roll7_std"]
FEATURES_17 = CALENDAR_16 + ["item_id", "lag1", "lag7", "lag14", "lag28",
                             "roll7_mean", "roll14_mean", "roll7_std"]
FEATURES_38 = CALENDAR_38 + [
    "item_id", "lag1", "lag7", "lag14", "lag28", "roll7_mean", "roll14_mean", "roll7_std",
    "roll7_median", "min28", "max28", "zeros7", "zeros14", "zeros28", "days_since_nz",
    "trend7", "weekday_roll4_mean", "lag1_div_lag7", "lag1_minus_lag7", "vol7",
    "lag1_div_mean28", "lag7_div_mean28", "roll7_div_mean28"]

PRESETS = {16: FEATURES_16, 17: FEATURES_17, 38: FEATURES_38}


# ---------------------------------------------------------------- single features

def lag_features(spark: SparkSession, root: str) -> DataFrame:
    return clean_panel(spark, root).withColumns(lag_columns()).select(
        *KEY, "lag1", "lag7", "lag14", "lag28")


def calendar_lag_columns(lags=(1, 7, 14, 28), value: str = "qty") -> dict:
    """Value exactly k calendar days earlier (null when that day has no row)."""
    w = Window.partitionBy("store_menu").orderBy(F.unix_date("sale_date"))
    return {f"dlag{k}": F.max(value).over(w.rangeBetween(-k, -k)) for k in lags}


def calendar_lags(spark: SparkSession, root: str) -> DataFrame:
    return (clean_panel(spark, root).withColumns(calendar_lag_columns())
            .select(*KEY, "dlag1", "dlag7", "dlag14", "dlag28"))


def rolling_means(spark: SparkSession, root: str) -> DataFrame:
    cols = rolling_columns(names=("roll7_mean", "roll14_mean", "mean28"))
    return clean_panel(spark, root).withColumns(cols).select(*KEY, *cols)


def rolling_std(spark: SparkSession, root: str) -> DataFrame:
    cols = rolling_columns(names=("roll7_std",))
    return clean_panel(spark, root).withColumns(cols).select(*KEY, *cols)


def rolling_median(spark: SparkSession, root: str) -> DataFrame:
    cols = rolling_columns(names=("roll7_median",))
    return clean_panel(spark, root).withColumns(cols).select(*KEY, *cols)


def rolling_min_max(spark: SparkSession, root: str) -> DataFrame:
    cols = rolling_columns(names=("min28", "max28"))
    return clean_panel(spark, root).withColumns(cols).select(*KEY, *cols)


def rolling_zero_counts(spark: SparkSession, root: str) -> DataFrame:
    cols = rolling_columns(names=("zeros7", "zeros14", "zeros28"))
    return clean_panel(spark, root).withColumns(cols).select(*KEY, *cols)


def days_since_nonzero(spark: SparkSession, root: str) -> DataFrame:
    return add_days_since_nonzero(clean_panel(spark, root)).select(*KEY, "days_since_nz")


def rolling_trend(spark: SparkSession, root: str) -> DataFrame:
    cols = rolling_columns(names=("trend7",))
    return clean_panel(spark, root).withColumns(cols).select(*KEY, *cols)


def same_weekday_mean(spark: SparkSession, root: str) -> DataFrame:
    p = clean_panel(spark, root).withColumn("weekday", F.weekday("sale_date"))
    return add_same_weekday_mean(p).select(*KEY, "weekday_roll4_mean")


def momentum_features(spark: SparkSession, root: str) -> DataFrame:
    p = (clean_panel(spark, root).withColumns(lag_columns(lags=(1, 7)))
         .withColumns(rolling_columns(names=("roll7_mean", "roll7_std"))))
    return p.withColumns(momentum_columns()).select(
        *KEY, "lag1_div_lag7", "lag1_minus_lag7", "vol7")


def level_ratios(spark: SparkSession, root: str) -> DataFrame:
    p = (clean_panel(spark, root).withColumns(lag_columns(lags=(1, 7)))
         .withColumns(rolling_columns(names=("roll7_mean", "mean28"))))
    return p.withColumns(level_ratio_columns()).select(
        *KEY, "lag1_div_mean28", "lag7_div_mean28", "roll7_div_mean28")


def sequence_samples(spark: SparkSession, root: str) -> DataFrame:
    return sequence_windows(clean_panel(spark, root))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar and cyclical features of every valid date in the sales and contexts."""
    dates = (read_table(spark, root, "menu_sales").select(strict_date("sale_date").alias("d"))
             .union(read_table(spark, root, "forecast_context")
                    .select(strict_date("sale_date").alias("d")))
             .where(F.col("d").isNotNull()).distinct())
    cols = calendar_columns("d", extended=True)
    return dates.select(F.col("d").alias("sale_date"), *[cols[c].alias(c) for c in CALENDAR_ALL])


# ---------------------------------------------------------------- training matrices

def series_ids(spark: SparkSession, root: str) -> DataFrame:
    return dense_ids(training_series(read_table(spark, root, "menu_sales")),
                     "store_menu", "item_id")


def build_feature_table(panel: DataFrame, ids: DataFrame, preset: int) -> DataFrame:
    """Training matrix of a preset over a panel (``qty`` already clipped if wanted)."""
    names = PRESETS[preset]
    extended = preset == 38
    df = panel.join(ids, "store_menu", "left")
    cal = calendar_columns("sale_date", extended=extended)
    df = df.withColumns({n: cal[n] for n in (CALENDAR_38 if extended else CALENDAR_16)})
    lags = (1, 7, 14) if preset == 16 else (1, 7, 14, 28)
    df = df.withColumns(lag_columns(lags=lags))
    rolls = ("roll7_mean", "roll14_mean", "roll7_std")
    if extended:
        rolls += ("mean28", "roll7_median", "min28", "max28", "zeros7", "zeros14",
                  "zeros28", "trend7")
    df = df.withColumns(rolling_columns(names=rolls))
    if extended:
        df = add_days_since_nonzero(df)
        df = add_same_weekday_mean(df)
        df = df.withColumns(momentum_columns()).withColumns(level_ratio_columns())
    out = df.select(*KEY, *names, "qty")
    return out.na.drop(subset=[*names, "qty"])


def clipped_panel(spark: SparkSession, root: str) -> DataFrame:
    clipped = clip_outliers_iqr(clean_panel(spark, root))
    return clipped.select(*KEY, F.col("qty_clipped").alias("qty"))


def feature_table_16(spark: SparkSession, root: str) -> DataFrame:
    return build_feature_table(clean_panel(spark, root), series_ids(spark, root), 16)


def feature_table_17(spark: SparkSession, root: str) -> DataFrame:
    return build_feature_table(clipped_panel(spark, root), series_ids(spark, root), 17)


def feature_table_38(spark: SparkSession, root: str) -> DataFrame:
    return build_feature_table(clipped_panel(spark, root), series_ids(spark, root), 38)


def with_expanding_folds(rows: DataFrame, n_folds: int = 5) -> DataFrame:
    """Adds position (series-then-date order) and valid_fold for expanding-window validation."""
    positioned, n = positions_and_count(rows, KEY, "position")
    return positioned.withColumn("valid_fold", expanding_fold_column("position", n, n_folds))


def expanding_folds(spark: SparkSession, root: str) -> DataFrame:
    rows = feature_table_16(spark, root).select(*KEY)
    return with_expanding_folds(rows).select(*KEY, "position", "valid_fold")


# ---------------------------------------------------------------- reference SQL

_W = "PARTITION BY store_menu ORDER BY sale_date"


def _full(n, expr):
    return (f"CASE WHEN count(qty) OVER ({_W} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) = {n} "
            f"THEN {expr} OVER ({_W} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) END")


def _zeros(n):
    return (f"CASE WHEN count(*) OVER ({_W} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) = {n} "
            f"THEN CAST(sum(CASE WHEN qty = 0 THEN 1 ELSE 0 END) OVER ({_W} ROWS BETWEEN {n} "
            f"PRECEDING AND 1 PRECEDING) AS DOUBLE) END")


def _features_cte(source: str, name: str) -> str:
    """All look-back features of a panel CTE, as one DuckDB CTE."""
    return f"""
, {name}_numbered AS (
  SELECT *, row_number() OVER ({_W}) AS rn, isodow(sale_date) - 1 AS wd FROM {source}
),
{name} AS (
  SELECT store_menu, sale_date, qty,
    lag(qty, 1) OVER ({_W}) AS lag1, lag(qty, 7) OVER ({_W}) AS lag7,
    lag(qty, 14) OVER ({_W}) AS lag14, lag(qty, 28) OVER ({_W}) AS lag28,
    {_full(7, 'avg(qty)')} AS roll7_mean,
    {_full(14, 'avg(qty)')} AS roll14_mean,
    {_full(28, 'avg(qty)')} AS mean28,
    {_full(7, 'stddev_samp(qty)')} AS roll7_std,
    {_full(7, 'quantile_cont(qty, 0.5)')} AS roll7_median,
    {_full(28, 'min(qty)')} AS min28,
    {_full(28, 'max(qty)')} AS max28,
    {_zeros(7)} AS zeros7, {_zeros(14)} AS zeros14, {_zeros(28)} AS zeros28,
    CAST(least(60, rn - coalesce(max(CASE WHEN qty > 0 THEN rn END) OVER ({_W}
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1, 0)) AS DOUBLE) AS days_since_nz,
    {_full(7, 'regr_slope(qty, rn)')} AS trend7,
    CASE WHEN count(qty) OVER (PARTITION BY store_menu, wd ORDER BY sale_date
                               ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) = 4
         THEN avg(qty) OVER (PARTITION BY store_menu, wd ORDER BY sale_date
                             ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) END AS weekday_roll4_mean
  FROM {name}_numbered
)
"""


def _ratio(a, b):
    return f"CASE WHEN {b} + 0.000001 <> 0 THEN {a} / ({b} + 0.000001) END"


PANEL_FEATURES_CTE = _features_cte("clean_panel", "panel_features")

LAG_FEATURES_SQL = CLEAN_PANEL_SQL + PANEL_FEATURES_CTE + \
    "SELECT store_menu, sale_date, lag1, lag7, lag14, lag28 FROM panel_features"

CALENDAR_LAGS_SQL = CLEAN_PANEL_SQL + """
SELECT p.store_menu, p.sale_date, a.qty AS dlag1, b.qty AS dlag7, c.qty AS dlag14, d.qty AS dlag28
FROM clean_panel p
LEFT JOIN clean_panel a ON a.store_menu = p.store_menu AND a.sale_date = p.sale_date - 1
LEFT JOIN clean_panel b ON b.store_menu = p.store_menu AND b.sale_date = p.sale_date - 7
LEFT JOIN clean_panel c ON c.store_menu = p.store_menu AND c.sale_date = p.sale_date - 14
LEFT JOIN clean_panel d ON d.store_menu = p.store_menu AND d.sale_date = p.sale_date - 28
"""

ROLLING_MEANS_SQL = CLEAN_PANEL_SQL + PANEL_FEATURES_CTE + \
    "SELECT store_menu, sale_date, roll7_mean, roll14_mean, mean28 FROM panel_features"
ROLLING_STD_SQL = CLEAN_PANEL_SQL + PANEL_FEATURES_CTE + \
    "SELECT store_menu, sale_date, roll7_std FROM panel_features"
ROLLING_MEDIAN_SQL = CLEAN_PANEL_SQL + PANEL_FEATURES_CTE + \
    "SELECT store_menu, sale_date, roll7_median FROM panel_features"
ROLLING_MIN_MAX_SQL = CLEAN_PANEL_SQL + PANEL_FEATURES_CTE + \
    "SELECT store_menu, sale_date, min28, max28 FROM panel_features"
ROLLING_ZERO_COUNTS_SQL = CLEAN_PANEL_SQL + PANEL_FEATURES_CTE + \
    "SELECT store_menu, sale_date, zeros7, zeros14, zeros28 FROM panel_features"
DAYS_SINCE_NONZERO_SQL = CLEAN_PANEL_SQL + PANEL_FEATURES_CTE + \
    "SELECT store_menu, sale_date, days_since_nz FROM panel_features"
ROLLING_TREND_SQL = CLEAN_PANEL_SQL + PANEL_FEATURES_CTE + \
    "SELECT store_menu, sale_date, trend7 FROM panel_features"
SAME_WEEKDAY_MEAN_SQL = CLEAN_PANEL_SQL + PANEL_FEATURES_CTE + \
    "SELECT store_menu, sale_date, weekday_roll4_mean FROM panel_features"
MOMENTUM_FEATURES_SQL = CLEAN_PANEL_SQL + PANEL_FEATURES_CTE + f"""
SELECT store_menu, sale_date, {_ratio('lag1', 'lag7')} AS lag1_div_lag7,
       lag1 - lag7 AS lag1_minus_lag7, {_ratio('roll7_std', 'roll7_mean')} AS vol7
FROM panel_features
"""
LEVEL_RATIOS_SQL = CLEAN_PANEL_SQL + PANEL_FEATURES_CTE + f"""
SELECT store_menu, sale_date, {_ratio('lag1', 'mean28')} AS lag1_div_mean28,
       {_ratio('lag7', 'mean28')} AS lag7_div_mean28,
       {_ratio('roll7_mean', 'mean28')} AS roll7_div_mean28
FROM panel_features
"""

SEQUENCE_WINDOWS_SQL = CLEAN_PANEL_SQL + f"""
, w AS (
  SELECT store_menu, sale_date AS start_date,
         list(qty) OVER ({_W} ROWS BETWEEN CURRENT ROW AND 27 FOLLOWING) AS inputs,
         list(qty) OVER ({_W} ROWS BETWEEN 28 FOLLOWING AND 34 FOLLOWING) AS targets
  FROM clean_panel
)
SELECT * FROM w WHERE len(targets) = 7
"""

CALENDAR_FEATURES_SQL = f"""
WITH dates AS (
  SELECT DISTINCT CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) AS d
  FROM (SELECT sale_date FROM menu_sales UNION ALL SELECT sale_date FROM forecast_context)
  WHERE regexp_full_match(sale_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_strptime(sale_date, '%Y-%m-%d') IS NOT NULL
)
SELECT d AS sale_date,
  CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
  CAST(day(d) AS INTEGER) AS day, CAST(isodow(d) - 1 AS INTEGER) AS weekday,
  CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend,
  CAST(dayofyear(d) AS INTEGER) AS doy, CAST(weekofyear(d) AS INTEGER) AS weekofyear,
  CASE WHEN day(d) = 1 THEN 1 ELSE 0 END AS is_month_start,
  CASE WHEN d = last_day(d) THEN 1 ELSE 0 END AS is_month_end,
  sin(2 * pi() * month(d) / 12) AS month_sin, cos(2 * pi() * month(d) / 12) AS month_cos,
  sin(2 * pi() * (isodow(d) - 1) / 7) AS wday_sin, cos(2 * pi() * (isodow(d) - 1) / 7) AS wday_cos,
  sin(2 * pi() * dayofyear(d) / 365.25) AS doy_sin, cos(2 * pi() * dayofyear(d) / 365.25) AS doy_cos
FROM dates
"""

_DICT_CTE = """
, series_ids AS (
  SELECT store_menu, CAST(row_number() OVER (ORDER BY store_menu) - 1 AS INTEGER) AS item_id
  FROM (SELECT DISTINCT store_menu FROM clean_panel)
)
"""


def _matrix_sql(source_cte: str, feats: str, names: list[str]) -> str:
    cal = """
  CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
  CAST(day(sale_date) AS INTEGER) AS day, CAST(isodow(sale_date) - 1 AS INTEGER) AS weekday,
  CASE WHEN isodow(sale_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
  sin(2 * pi() * month(sale_date) / 12) AS month_sin, cos(2 * pi() * month(sale_date) / 12) AS month_cos,
  sin(2 * pi() * (isodow(sale_date) - 1) / 7) AS wday_sin,
  cos(2 * pi() * (isodow(sale_date) - 1) / 7) AS wday_cos,
  CAST(dayofyear(sale_date) AS INTEGER) AS doy,
  sin(2 * pi() * dayofyear(sale_date) / 365.25) AS doy_sin,
  cos(2 * pi() * dayofyear(sale_date) / 365.25) AS doy_cos,
  CAST(weekofyear(sale_date) AS INTEGER) AS weekofyear,
  CASE WHEN day(sale_date) = 1 THEN 1 ELSE 0 END AS is_month_start,
  CASE WHEN sale_date = last_day(sale_date) THEN 1 ELSE 0 END AS is_month_end,
"""
    full = f"""
, matrix AS (
  SELECT f.store_menu, f.sale_date, {cal} i.item_id, f.lag1, f.lag7, f.lag14, f.lag28,
    f.roll7_mean, f.roll14_mean, f.roll7_std, f.roll7_median, f.min28, f.max28,
    f.zeros7, f.zeros14, f.zeros28, f.days_since_nz, f.trend7, f.weekday_roll4_mean,
    {_ratio('f.lag1', 'f.lag7')} AS lag1_div_lag7, f.lag1 - f.lag7 AS lag1_minus_lag7,
    {_ratio('f.roll7_std', 'f.roll7_mean')} AS vol7,
    {_ratio('f.lag1', 'f.mean28')} AS lag1_div_mean28,
    {_ratio('f.lag7', 'f.mean28')} AS lag7_div_mean28,
    {_ratio('f.roll7_mean', 'f.mean28')} AS roll7_div_mean28, f.qty
  FROM {feats} f JOIN series_ids i USING (store_menu)
)
"""
    cols = ", ".join(["store_menu", "sale_date", *names, "qty"])
    cond = " AND ".join(f"{c} IS NOT NULL" for c in [*names, "qty"])
    return CLEAN_PANEL_SQL + source_cte + _features_cte(
        source_cte and "clipped_input" or "clean_panel", feats) + _DICT_CTE + full + \
        f"SELECT {cols} FROM matrix WHERE {cond}"


def _clipped_input_cte() -> str:
    from almanac.plans.panel import CLIPPED_PANEL_CTE
    return CLIPPED_PANEL_CTE + """
, clipped_input AS (SELECT store_menu, sale_date, qty_clipped AS qty FROM clipped_panel)
"""


FEATURE_TABLE_16_SQL = _matrix_sql("", "f16", FEATURES_16)
FEATURE_TABLE_17_SQL = _matrix_sql(_clipped_input_cte(), "f17", FEATURES_17)
FEATURE_TABLE_38_SQL = _matrix_sql(_clipped_input_cte(), "f38", FEATURES_38)

EXPANDING_FOLDS_SQL = f"""
SELECT store_menu, sale_date, position,
       CASE WHEN t > 0 AND position >= n - 5 * t
            THEN CAST(floor((position - (n - 5 * t)) / t) AS INTEGER) END AS valid_fold
FROM (
  SELECT store_menu, sale_date,
         row_number() OVER (ORDER BY store_menu, sale_date) - 1 AS position,
         count(*) OVER () AS n, count(*) OVER () // 6 AS t
  FROM ({FEATURE_TABLE_16_SQL}) ft
)
"""
