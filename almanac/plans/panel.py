"""Jobs over the clean sales panel: dictionary, reports, scaling and positions.

Every job takes a SparkSession and the folder holding the raw tables, and
returns a DataFrame; the clean panel is derived from ``menu_sales`` with the
rules in :mod:`almanac.sources.sales`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions.keys import store_of
from almanac.functions.numeric import nan_to_null
from almanac.operators import cleaning
from almanac.operators.positions import dense_ids, global_positions
from almanac.operators.windows import lag_columns
from almanac.sources.contexts import training_series
from almanac.sources.sales import CLEAN_PANEL_SQL, clean_panel, tag_valid
from almanac.sources.tables import read_table


def series_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based item ids of the panel's series keys, in code point order.

    Only the set of keys matters, so they come from the validated rows
    without the full latest-row dedup.
    """
    keys = training_series(read_table(spark, root, "menu_sales"))
    return dense_ids(keys, "store_menu", "item_id")


SERIES_DICTIONARY_SQL = CLEAN_PANEL_SQL + """
SELECT store_menu, CAST(row_number() OVER (ORDER BY store_menu) - 1 AS INTEGER) AS item_id
FROM (SELECT DISTINCT store_menu FROM clean_panel)
"""


def densify(panel: DataFrame) -> DataFrame:
    """Every day from each series' first to last date; absent days get qty 0 and filled true.

    Each row emits itself plus the missing days up to the series' next row,
    so the job needs one shuffle by series and no join.
    """
    w = Window.partitionBy("store_menu").orderBy("sale_date")
    panel = panel.withColumn("_next", F.lead("sale_date").over(w))
    nxt = F.col("_next")
    gap = F.when(F.datediff(nxt, F.col("sale_date")) > 1,
                 F.sequence(F.date_add("sale_date", 1), F.date_sub(nxt, 1)))
    own = F.array(F.struct(F.col("sale_date").alias("d"), F.col("qty").alias("q"),
                           F.lit(False).alias("f")))
    filled = F.transform(F.coalesce(gap, F.array().cast("array<date>")),
                         lambda d: F.struct(d.alias("d"), F.lit(0.0).alias("q"),
                                            F.lit(True).alias("f")))
    return (panel.select("store_menu", F.explode(F.concat(own, filled)).alias("r"))
            .select("store_menu", F.col("r.d").alias("sale_date"),
                    F.col("r.q").alias("qty"), F.col("r.f").alias("filled")))


def panel_densify(spark: SparkSession, root: str) -> DataFrame:
    return densify(clean_panel(spark, root))


PANEL_DENSIFY_SQL = CLEAN_PANEL_SQL + """
, spans AS (SELECT store_menu, min(sale_date) AS lo, max(sale_date) AS hi FROM clean_panel GROUP BY 1),
grid AS (SELECT store_menu, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS sale_date FROM spans)
SELECT g.store_menu, g.sale_date,
       CASE WHEN p.sale_date IS NULL THEN 0.0 ELSE p.qty END AS qty,
       p.sale_date IS NULL AS filled
FROM grid g LEFT JOIN clean_panel p USING (store_menu, sale_date)
"""


def series_profile(spark: SparkSession, root: str) -> DataFrame:
    """Span, rows, nulls, zero share and mean level of each series."""
    p = clean_panel(spark, root)
    n_null = F.count_if(F.col("qty").isNull())
    return p.groupBy("store_menu").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        n_null.alias("n_null"),
        F.count_if(F.col("qty") == 0).alias("n_zero"),
        F.try_divide(F.count_if(F.col("qty") == 0).cast("double"),
                     (F.count(F.lit(1)) - n_null).cast("double")).alias("zero_share"),
        F.avg("qty").alias("mean_qty"))


SERIES_PROFILE_SQL = CLEAN_PANEL_SQL + """
SELECT store_menu, count(*) AS n_rows, min(sale_date) AS first_date, max(sale_date) AS last_date,
       count(*) FILTER (WHERE qty IS NULL) AS n_null,
       count(*) FILTER (WHERE qty = 0) AS n_zero,
       CASE WHEN count(qty) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE qty = 0) AS DOUBLE) / count(qty) END AS zero_share,
       avg(qty) AS mean_qty
FROM clean_panel GROUP BY store_menu
"""


def series_last_sale(spark: SparkSession, root: str) -> DataFrame:
    p = clean_panel(spark, root)
    return (p.groupBy("store_menu")
            .agg(F.max("sale_date").alias("last_date"),
                 F.max(F.when(F.col("qty") > 0, F.col("sale_date"))).alias("last_positive_date"))
            .withColumn("days_since_positive",
                        F.datediff("last_date", "last_positive_date").cast("int")))


SERIES_LAST_SALE_SQL = CLEAN_PANEL_SQL + """
SELECT store_menu, max(sale_date) AS last_date,
       max(sale_date) FILTER (WHERE qty > 0) AS last_positive_date,
       CAST(max(sale_date) - max(sale_date) FILTER (WHERE qty > 0) AS INTEGER) AS days_since_positive
FROM clean_panel GROUP BY store_menu
"""


def positive_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.positive_quartiles(clean_panel(spark, root))


POSITIVE_QUARTILES_CTE = """
, quartiles AS (
  SELECT store_menu, count(*) FILTER (WHERE qty > 0) AS n_pos,
         quantile_cont(qty, 0.25) FILTER (WHERE qty > 0) AS q1,
         quantile_cont(qty, 0.75) FILTER (WHERE qty > 0) AS q3
  FROM clean_panel GROUP BY store_menu
)
"""

POSITIVE_QUARTILES_SQL = CLEAN_PANEL_SQL + POSITIVE_QUARTILES_CTE + "SELECT * FROM quartiles"


def clip_outliers(spark: SparkSession, root: str) -> DataFrame:
    return (cleaning.clip_outliers_iqr(clean_panel(spark, root))
            .select("store_menu", "sale_date", "qty", "qty_clipped", "lo", "hi"))


CLIPPED_PANEL_CTE = POSITIVE_QUARTILES_CTE + """
, fences AS (
  SELECT store_menu,
         CASE WHEN n_pos >= 5 THEN greatest(0.0, q1 - 1.5 * (q3 - q1)) END AS lo,
         CASE WHEN n_pos >= 5 THEN q3 + 1.5 * (q3 - q1) END AS hi
  FROM quartiles
),
clipped_panel AS (
  SELECT p.store_menu, p.sale_date, p.qty,
         CASE WHEN p.qty IS NULL OR f.lo IS NULL THEN p.qty
              ELSE least(greatest(p.qty, f.lo), f.hi) END AS qty_clipped,
         f.lo, f.hi
  FROM clean_panel p JOIN fences f USING (store_menu)
)
"""

CLIP_OUTLIERS_SQL = CLEAN_PANEL_SQL + CLIPPED_PANEL_CTE + "SELECT * FROM clipped_panel"


def series_minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    return (cleaning.minmax_scale(clean_panel(spark, root))
            .select("store_menu", "sale_date", "qty_scaled", "lo", "hi"))


SERIES_MINMAX_SCALE_SQL = CLEAN_PANEL_SQL + """
, bounds AS (SELECT store_menu, min(qty) AS lo, max(qty) AS hi FROM clean_panel GROUP BY 1)
SELECT p.store_menu, p.sale_date,
       (p.qty - b.lo) / CASE WHEN b.hi = b.lo THEN 1.0 ELSE b.hi - b.lo END AS qty_scaled,
       b.lo, b.hi
FROM clean_panel p JOIN bounds b USING (store_menu)
"""


def sales_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per raw series key: malformed dates, repeats, corrections, nulls, returns, gaps.

    Copies collapse first in an aggregation with a map-side combine, so a hot
    group of copies never lands in one task; the distinct rows are then hashed
    by series once, for the days' figures and the series' alike. A valid day has
    one spelling, so the rows of a day are those with the same sale_date.
    """
    raw = tag_valid(read_table(spark, root, "menu_sales"))
    distinct_rows = (raw.groupBy("store_menu", "sale_date", "received_at")
                     .agg(F.count(F.lit(1)).alias("copies"), F.max(nan_to_null("qty")).alias("qty"))
                     .repartition("store_menu"))
    days = (tag_valid(distinct_rows.groupBy("store_menu", "sale_date")
                      .agg(F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("copies"),
                           F.max_by("qty", "received_at").alias("qty"))))
    is_day = F.col("day").isNotNull()
    return (days.groupBy("store_menu")
            .agg(F.sum("copies").alias("raw_rows"),
                 F.sum(F.when(is_day, 0).otherwise(F.col("copies"))).alias("bad_date_rows"),
                 F.sum(F.col("copies") - F.col("versions")).alias("repeat_rows"),
                 F.count_if(is_day & (F.col("versions") >= 2)).alias("corrected_keys"),
                 F.count_if(is_day & F.col("qty").isNull()).alias("null_qty"),
                 F.count_if(is_day & (F.col("qty") < 0)).alias("negative_qty"),
                 F.min("day").alias("first_date"),
                 F.max("day").alias("last_date"),
                 F.count("day").alias("_days"))
            .withColumn("missing_days", (F.datediff("last_date", "first_date") + 1 - F.col("_days")).cast("long"))
            .drop("_days"))


SALES_QUALITY_REPORT_SQL = CLEAN_PANEL_SQL + """
, raw_keys AS (
  SELECT store_menu, count(*) AS raw_rows,
         count(*) FILTER (WHERE NOT regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          OR try_strptime(sale_date, '%Y-%m-%d') IS NULL) AS bad_date_rows,
         count(*) - count(DISTINCT (sale_date, received_at)) AS repeat_rows
  FROM menu_sales GROUP BY store_menu
),
versions AS (
  SELECT store_menu, sale_date, count(DISTINCT received_at) AS n FROM valid_sales GROUP BY 1, 2
),
per_key AS (
  SELECT p.store_menu,
         count(*) FILTER (WHERE v.n >= 2) AS corrected_keys,
         count(*) FILTER (WHERE p.qty IS NULL) AS null_qty,
         count(*) FILTER (WHERE p.qty < 0) AS negative_qty,
         min(p.sale_date) AS first_date, max(p.sale_date) AS last_date, count(*) AS n_days
  FROM clean_panel p JOIN versions v USING (store_menu, sale_date) GROUP BY p.store_menu
)
SELECT r.store_menu, r.raw_rows, r.bad_date_rows, r.repeat_rows,
       coalesce(k.corrected_keys, 0) AS corrected_keys, coalesce(k.null_qty, 0) AS null_qty,
       coalesce(k.negative_qty, 0) AS negative_qty, k.first_date, k.last_date,
       CAST(k.last_date - k.first_date + 1 - k.n_days AS BIGINT) AS missing_days
FROM raw_keys r LEFT JOIN per_key k USING (store_menu)
"""


def store_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Units per store and day. Partial aggregation runs map-side, so the
    store holding a tenth of all rows only sends one partial row per day and task."""
    p = clean_panel(spark, root)
    return (p.groupBy(store_of("store_menu").alias("store"), "sale_date")
            .agg(F.sum("qty").alias("total_qty"), F.count(F.lit(1)).alias("n_series")))


STORE_DAILY_ROLLUP_SQL = CLEAN_PANEL_SQL + """
SELECT split_part(store_menu, '_', 1) AS store, sale_date,
       sum(qty) AS total_qty, count(*) AS n_series
FROM clean_panel GROUP BY 1, 2
"""


def panel_row_positions(spark: SparkSession, root: str) -> DataFrame:
    p = clean_panel(spark, root).select("store_menu", "sale_date")
    return global_positions(p, ["store_menu", "sale_date"], "position")


PANEL_ROW_POSITIONS_SQL = CLEAN_PANEL_SQL + """
SELECT store_menu, sale_date,
       row_number() OVER (ORDER BY store_menu, sale_date) - 1 AS position
FROM clean_panel
"""


def seasonal_naive_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the forecast 'same as the 7th earlier row' per series."""
    p = clean_panel(spark, root).withColumns(lag_columns(lags=(7,)))
    err = F.when(F.col("qty").isNotNull() & F.col("lag7").isNotNull(), F.col("qty") - F.col("lag7"))
    return (p.groupBy("store_menu")
            .agg(F.count(err).alias("n"), F.avg(F.abs(err)).alias("mae"),
                 F.avg(err * err).alias("mse"))
            .withColumn("rmse", F.sqrt("mse")))


SEASONAL_NAIVE_BACKTEST_SQL = CLEAN_PANEL_SQL + """
, lagged AS (
  SELECT store_menu, qty - lag(qty, 7) OVER (PARTITION BY store_menu ORDER BY sale_date) AS err
  FROM clean_panel
)
SELECT store_menu, count(err) AS n, avg(abs(err)) AS mae, avg(err * err) AS mse,
       sqrt(avg(err * err)) AS rmse
FROM lagged GROUP BY store_menu
"""


def approx_positive_quartiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles of positive sales from a mergeable quantile sketch.

    percentile_approx keeps a bounded summary per group (rank error about
    1/accuracy), so the memory per series does not grow with its history.
    """
    p = clean_panel(spark, root)
    pos = F.when(F.col("qty") > 0, F.col("qty"))
    qs = F.percentile_approx(pos, [0.25, 0.75], accuracy)
    return (p.groupBy("store_menu").agg(F.count(pos).alias("n_pos"), qs.alias("_q"))
            .select("store_menu", "n_pos", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")))


def approx_series_per_store(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct series per store and month from HyperLogLog sketches (relative error rsd).

    A sketch of few series takes only the space of these, so many small stores need little memory.
    """
    p = clean_panel(spark, root)
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    return (p.groupBy(store_of("store_menu").alias("store"),
                      F.trunc("sale_date", "month").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("store_menu", registers)).cast("double").alias("approx_series"),
                 F.count(F.lit(1)).alias("n_rows")))
