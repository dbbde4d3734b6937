"""Store-level reports: weekly profiles, drift of the forecast contexts, and
forecast errors, plus the two series checks they rest on (new series, and
series whose key has several spellings)."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.functions.keys import store_of
from almanac.operators.recursion import history_arrays, recursive_forecast
from almanac.operators.windows import lag_columns
from almanac.plans.contexts import CONTEXT_SQL
from almanac.plans.forecast import _recursion_sql, fixed_scorer
from almanac.plans.panel import STORE_DAILY_ROLLUP_SQL, store_daily_rollup
from almanac.sources.contexts import clean_contexts
from almanac.sources.sales import CLEAN_PANEL_SQL, clean_panel, clean_rows
from almanac.sources.tables import read_table
from almanac.storage import fresh_path, write_table


def store_weekly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread of each store's daily totals per weekday (0 is Monday)."""
    return (store_daily_rollup(spark, root)
            .groupBy("store", F.weekday("sale_date").alias("weekday"))
            .agg(F.count("total_qty").alias("n_days"), F.avg("total_qty").alias("mean_qty"),
                 F.stddev_samp("total_qty").alias("std_qty")))


STORE_WEEKLY_PROFILE_SQL = f"""
SELECT store, CAST(isodow(sale_date) - 1 AS INTEGER) AS weekday, count(total_qty) AS n_days,
       avg(total_qty) AS mean_qty, stddev_samp(total_qty) AS std_qty
FROM ({STORE_DAILY_ROLLUP_SQL}) GROUP BY 1, 2
"""


def series_new_in_context(spark: SparkSession, root: str) -> DataFrame:
    """Series that occur in forecast contexts but never in the clean panel."""
    return (clean_contexts(spark, root).where(~F.col("known")).groupBy("store_menu")
            .agg(F.min("sale_date").alias("first_date"), F.count("*").alias("n_rows"),
                 F.array_sort(F.collect_set("context")).alias("contexts")))


SERIES_NEW_IN_CONTEXT_SQL = CONTEXT_SQL + """
SELECT store_menu, min(sale_date) AS first_date, count(*) AS n_rows,
       list_sort(list(DISTINCT context)) AS contexts
FROM clean_context WHERE NOT known GROUP BY 1
"""


def context_drift_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Largest gap between the cumulative shares of training and context quantities.

    Quantities are counted per value first, so a store's curve has one row per
    distinct value, however many sales it has.
    """
    trained = (clean_panel(spark, root).groupBy(store_of("store_menu").alias("store"), "qty")
               .agg(F.count("*").alias("n")))
    recent = (clean_contexts(spark, root).groupBy("context", store_of("store_menu").alias("store"), "qty")
              .agg(F.count("*").alias("n")))
    pairs = recent.select("context", "store").distinct()
    none = F.lit(0).cast("long")
    values = (recent.select("context", "store", "qty", none.alias("a"), F.col("n").alias("b"))
              .unionByName(pairs.join(trained, "store").select(
                  "context", "store", "qty", F.col("n").alias("a"), none.alias("b")))
              .groupBy("context", "store", "qty").agg(F.sum("a").alias("a"), F.sum("b").alias("b")))
    unit = Window.partitionBy("context", "store")
    known = F.col("qty").isNotNull()
    so_far = unit.orderBy("qty").rowsBetween(Window.unboundedPreceding, 0)
    counted = values.withColumns({
        "a": F.when(known, F.col("a")).otherwise(0), "b": F.when(known, F.col("b")).otherwise(0)})
    shares = counted.withColumns({
        "gap": F.abs(F.try_divide(F.sum("a").over(so_far), F.sum("a").over(unit))
                     - F.try_divide(F.sum("b").over(so_far), F.sum("b").over(unit)))})
    return (shares.groupBy("context", "store").agg(
        F.sum("a").alias("n_train"), F.sum("b").alias("n_context"),
        F.try_divide(F.sum(F.col("a") * F.col("qty")), F.sum("a")).alias("mean_train"),
        F.try_divide(F.sum(F.col("b") * F.col("qty")), F.sum("b")).alias("mean_context"),
        F.max("gap").alias("distance")))


CONTEXT_DRIFT_BY_STORE_SQL = CONTEXT_SQL + """
, train AS (SELECT split_part(store_menu, '_', 1) AS store, qty FROM clean_panel),
recent AS (SELECT context, split_part(store_menu, '_', 1) AS store, qty FROM clean_context),
pairs AS (SELECT DISTINCT context, store FROM recent),
rows_ AS (
  SELECT context, store, qty, 0 AS a, 1 AS b FROM recent
  UNION ALL SELECT p.context, p.store, t.qty, 1, 0 FROM pairs p JOIN train t USING (store)
),
sizes AS (
  SELECT context, store, count(qty) FILTER (WHERE a = 1) AS n_train, count(qty) FILTER (WHERE b = 1) AS n_context,
         avg(qty) FILTER (WHERE a = 1) AS mean_train, avg(qty) FILTER (WHERE b = 1) AS mean_context
  FROM rows_ GROUP BY 1, 2
),
curve AS (
  SELECT context, store, sum(a) OVER w AS a, sum(b) OVER w AS b FROM rows_ WHERE qty IS NOT NULL
  WINDOW w AS (PARTITION BY context, store ORDER BY qty RANGE UNBOUNDED PRECEDING)
)
SELECT s.*, (SELECT max(abs(c.a / nullif(s.n_train, 0) - c.b / nullif(s.n_context, 0))) FROM curve c
             WHERE c.context = s.context AND c.store = s.store) AS distance
FROM sizes s
"""


def forecast_accuracy_by_store(spark: SparkSession, root: str, first: str = "2024-05-12",
                               last: str = "2024-06-08") -> DataFrame:
    """Errors per store of two untrained forecasts of the week after last.

    The seasonal forecast repeats the seventh earlier row; the fixed scorer
    forecasts recursively from the rows in [first, last]. Both are scored on the
    same series and days.
    """
    panel = clean_panel(spark, root).withColumns(lag_columns(lags=(7,)))
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    state = history_arrays(panel.where(F.col("sale_date").between(start, end)).select(
        "store_menu", "sale_date", "qty"), ["store_menu"]).withColumn("last_date", end)
    forecast = recursive_forecast(state, ["store_menu"], fixed_scorer).select(
        "store_menu", F.col("target_date").alias("sale_date"), "pred")
    scored = (panel.where(F.col("qty").isNotNull() & F.col("lag7").isNotNull())
              .join(forecast, ["store_menu", "sale_date"]))
    methods = F.array(F.struct(F.lit("seasonal_naive").alias("method"), F.col("lag7").alias("pred")),
                      F.struct(F.lit("fixed_scorer").alias("method"), F.col("pred")))
    errors = (scored.select(store_of("store_menu").alias("store"), "qty", F.explode(methods).alias("m"))
              .select("store", "m.method", "qty", (F.col("qty") - F.col("m.pred")).alias("error")))
    return (errors.groupBy("store", "method")
            .agg(F.count("*").alias("n"), F.sum("qty").alias("actual_qty"),
                 F.avg(F.abs("error")).alias("mae"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse")))


FORECAST_ACCURACY_BY_STORE_SQL = CLEAN_PANEL_SQL + """
, bt_hist AS (
  SELECT 'all' AS context, store_menu, sale_date, qty FROM clean_panel
  WHERE sale_date BETWEEN DATE '2024-05-12' AND DATE '2024-06-08'
),
bt_units AS (SELECT DISTINCT context, store_menu, DATE '2024-06-08' AS last_date FROM bt_hist)
""" + _recursion_sql("bt_hist", "bt_units") + """
, lagged AS (
  SELECT *, lag(qty, 7) OVER (PARTITION BY store_menu ORDER BY sale_date) AS lag7 FROM clean_panel
),
scored AS (
  SELECT split_part(l.store_menu, '_', 1) AS store, l.qty, l.lag7, p.pred
  FROM lagged l JOIN preds p ON p.store_menu = l.store_menu AND p.target_date = l.sale_date
  WHERE l.qty IS NOT NULL AND l.lag7 IS NOT NULL
),
errors AS (
  SELECT store, 'seasonal_naive' AS method, qty, qty - lag7 AS e FROM scored
  UNION ALL SELECT store, 'fixed_scorer', qty, qty - pred FROM scored
)
SELECT store, method, count(*) AS n, sum(qty) AS actual_qty, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM errors GROUP BY 1, 2
"""


@F.pandas_udf(T.StringType())
def _composed(text: pd.Series) -> pd.Series:
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def series_key(store_menu: str) -> Column:
    """The key that all spellings of a series share: composed Unicode without outer spaces."""
    return F.trim(_composed(store_menu)).alias("series_key")


def series_spelling_merge(spark: SparkSession, root: str) -> DataFrame:
    """One history per series over all spellings of its key, the latest received row winning.

    Spellings differ in Unicode composition or in outer spaces. Writes the merged
    panel and the table of spellings, and returns the panel.
    """
    rows = clean_rows(read_table(spark, root, "menu_sales"))
    spellings_path, panel_path = fresh_path(spark, "series-spellings"), fresh_path(spark, "merged-panel")
    keys = rows.select("store_menu").distinct()
    write_table(keys.select("store_menu", series_key("store_menu")), spellings_path)
    spellings = spark.read.parquet(spellings_path)
    counts = spellings.groupBy("series_key").agg(F.count("*").alias("n_spellings"))
    # A null quantity loses to any number received at the same time.
    latest = F.max(F.struct("received_at", F.col("qty").isNotNull().alias("known"), "qty")).alias("w")
    per_spelling = rows.groupBy("store_menu", "sale_date").agg(latest)
    merged = (per_spelling.join(spellings, "store_menu").groupBy("series_key", "sale_date")
              .agg(F.max("w").alias("w")).join(counts, "series_key")
              .select("series_key", "sale_date", F.col("w.qty").alias("qty"),
                      F.col("w.received_at").alias("received_at"), "n_spellings"))
    write_table(merged, panel_path)
    return spark.read.parquet(panel_path)


SERIES_SPELLING_MERGE_SQL = """
WITH valid AS (
  SELECT trim(nfc_normalize(store_menu), ' ') AS series_key, store_menu,
         CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) AS sale_date,
         CASE WHEN isnan(qty) THEN NULL ELSE qty END AS qty, received_at
  FROM menu_sales
  WHERE regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(sale_date, '%Y-%m-%d') IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_key, sale_date
                               ORDER BY received_at DESC, qty DESC NULLS LAST) AS r
  FROM valid
)
SELECT r.series_key, r.sale_date, r.qty, r.received_at, s.n_spellings
FROM ranked r JOIN (SELECT series_key, count(DISTINCT store_menu) AS n_spellings FROM valid GROUP BY 1) s
  USING (series_key)
WHERE r.r = 1
"""


def store_context_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of each store's trained series that occur in each forecast context.

    A low share hints at a closed or renamed menu. Spellings of one series count once,
    and stores without any series in a context are listed with a share of 0.
    """
    recent = clean_contexts(spark, root).select("context", "store_menu").distinct()
    # One name per context file.
    contexts = sorted(r["context"] for r in recent.select("context").distinct().collect())
    trained = (clean_panel(spark, root).select("store_menu").distinct().select(series_key("store_menu")).distinct())
    present = (recent.select("context", series_key("store_menu")).distinct().join(trained, "series_key")
               .groupBy("context", store_of("series_key").alias("store")).agg(F.count("*").alias("n_present")))
    names = F.array(*[F.lit(c) for c in contexts]).cast("array<string>")
    return (trained.groupBy(store_of("series_key").alias("store")).agg(F.count("*").alias("n_trained"))
            .select(F.explode(names).alias("context"), "store", "n_trained")
            .join(present, ["context", "store"], "left").na.fill(0, ["n_present"])
            .withColumn("share", F.col("n_present") / F.col("n_trained")))


STORE_CONTEXT_COVERAGE_SQL = CONTEXT_SQL + """
, trained AS (SELECT DISTINCT trim(nfc_normalize(store_menu), ' ') AS series_key FROM clean_panel),
recent AS (SELECT DISTINCT context, trim(nfc_normalize(store_menu), ' ') AS series_key FROM clean_context)
SELECT c.context, split_part(t.series_key, '_', 1) AS store, count(*) AS n_trained,
       count(r.series_key) AS n_present, count(r.series_key) / count(*) AS share
FROM trained t CROSS JOIN (SELECT DISTINCT context FROM recent) c
LEFT JOIN recent r ON r.context = c.context AND r.series_key = t.series_key
GROUP BY 1, 2
"""
