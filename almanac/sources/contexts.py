"""Clean forecast-context table from the raw context files.

Each context file (``TEST_nn``) is a recent history to forecast from. Rows are
tagged with their context taken from the file name, malformed dates are
quarantined, exact repeats count once and, where different rows share
``(context, store_menu, sale_date)``, the largest qty is kept (a null qty loses
to any number). ``known`` tells whether the series occurs in the clean sales
panel; unknown series stay in the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.dates import strict_date
from almanac.functions.keys import context_of
from almanac.functions.numeric import nan_to_null
from almanac.sources.sales import clean_rows
from almanac.sources.tables import read_table, require_columns
from almanac.storage import input_path, write_table

CONTEXT_KEY = ["context", "store_menu", "sale_date"]


def tag_contexts(raw: DataFrame) -> DataFrame:
    return (raw.withColumn("context", context_of("source_file"))
            .withColumn("day", strict_date("sale_date")))


def training_series(sales_raw: DataFrame) -> DataFrame:
    """Distinct series keys of the clean panel.

    The clean panel holds exactly the keys of the valid rows, so the keys come
    from the validated rows without the full latest-row dedup.
    """
    return clean_rows(sales_raw).select("store_menu").distinct()


def build_clean_contexts(raw: DataFrame, known_series: DataFrame) -> DataFrame:
    deduped = (tag_contexts(raw).where(F.col("day").isNotNull())
               .groupBy("context", "store_menu", F.col("day").alias("sale_date"))
               .agg(F.max(nan_to_null("qty")).alias("qty")))
    flags = known_series.select("store_menu", F.lit(True).alias("known"))
    return (deduped.join(flags, "store_menu", "left")
            .select(*CONTEXT_KEY, "qty", F.coalesce("known", F.lit(False)).alias("known")))


def clean_contexts(spark: SparkSession, root: str) -> DataFrame:
    """Clean context table (lazy) from forecast_context and menu_sales under ``root``."""
    raw = read_table(spark, root, "forecast_context")
    require_columns(raw, ["source_file", "sale_date", "store_menu", "qty"], "forecast_context")
    return build_clean_contexts(raw, training_series(read_table(spark, root, "menu_sales")))


def ingest_contexts(spark: SparkSession, root: str) -> DataFrame:
    """Validate the context files, write the clean table, quarantine and unknown-series report."""
    raw = read_table(spark, root, "forecast_context")
    tagged = tag_contexts(raw)
    write_table(tagged.where(F.col("day").isNull()).drop("day")
                .withColumn("reason", F.lit("malformed sale_date")),
                input_path(spark, root, "contexts", "quarantine"))
    clean_path = input_path(spark, root, "contexts", "clean")
    write_table(build_clean_contexts(raw, training_series(read_table(spark, root, "menu_sales"))),
                clean_path)
    clean = spark.read.parquet(clean_path)
    write_table(clean.where(~F.col("known")).groupBy("context", "store_menu")
                .agg(F.count(F.lit(1)).alias("rows")),
                input_path(spark, root, "contexts", "unknown_series"))
    return clean


# DuckDB statement of the clean context table (needs the clean panel CTEs before it).
CLEAN_CONTEXT_CTE = """,
clean_context AS (
  SELECT c.context, c.store_menu, c.sale_date, c.qty,
         c.store_menu IN (SELECT store_menu FROM clean_panel) AS known
  FROM (
    SELECT regexp_extract(source_file, 'TEST_[0-9]+', 0) AS context, store_menu,
           CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) AS sale_date,
           max(CASE WHEN isnan(qty) THEN NULL ELSE qty END) AS qty
    FROM forecast_context
    WHERE regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(sale_date, '%Y-%m-%d') IS NOT NULL
    GROUP BY 1, 2, 3
  ) c
)
"""
