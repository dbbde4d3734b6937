"""Clean daily sales panel from raw menu sales.

Rules of the clean panel:

* a row is valid when ``sale_date`` is exactly ``yyyy-MM-dd`` and a real day;
  invalid rows go to a quarantine table with their raw values;
* ``store_menu`` is kept byte for byte (no trimming or Unicode normalisation);
* exact repeated rows count once, and among valid rows of one
  ``(store_menu, sale_date)`` the latest ``received_at`` wins (rows equal in
  those three columns are copies);
* a NaN ``qty`` becomes null; negative values and spikes stay.

The dedup is one hash aggregation on the fine-grained key with a map-side
combine, so neither a hot store nor a hot group of copies makes a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.dates import strict_date
from almanac.functions.numeric import nan_to_null
from almanac.sources.tables import read_table
from almanac.storage import input_path, materialize, write_table

PANEL_KEY = ["store_menu", "sale_date"]
STORED_PANEL = "store_menu string, sale_date date, qty double, received_at timestamp_ntz, sale_month int"


def sale_month(day: str) -> Column:
    """The month of a day as a number such as 202406."""
    return F.year(day) * 100 + F.month(day)


def tag_valid(raw: DataFrame) -> DataFrame:
    """Adds ``day`` (the parsed date, null when malformed) to raw sales rows."""
    return raw.withColumn("day", strict_date("sale_date"))


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose sale_date is malformed, kept as received."""
    return (tag_valid(raw).where(F.col("day").isNull()).drop("day")
            .withColumn("reason", F.lit("malformed sale_date")))


def latest_per_key(valid: DataFrame, key: list[str]) -> DataFrame:
    """One row per key: the qty and received_at of the latest received row."""
    return (valid.groupBy(*key)
            .agg(F.max_by("qty", "received_at").alias("qty"),
                 F.max("received_at").alias("received_at")))


def clean_rows(raw: DataFrame) -> DataFrame:
    """Valid rows with parsed dates and NaN turned into null, before dedup."""
    return (tag_valid(raw).where(F.col("day").isNotNull())
            .select("store_menu", F.col("day").alias("sale_date"),
                    nan_to_null("qty").alias("qty"), "received_at"))


def build_clean_panel(raw: DataFrame) -> DataFrame:
    """The clean panel: one row per valid (store_menu, sale_date).

    The dedup aggregates map-side before its shuffle, so even a group of
    exact copies holding a large share of all rows collapses in the tasks
    that read it instead of landing in one task.
    """
    return latest_per_key(clean_rows(raw), PANEL_KEY).select(
        "store_menu", "sale_date", "qty", "received_at")


def clean_panel(spark: SparkSession, root: str) -> DataFrame:
    """Clean panel computed from the menu_sales table under ``root``."""
    return build_clean_panel(read_table(spark, root, "menu_sales"))


def ingest_sales(spark: SparkSession, root: str) -> DataFrame:
    """Read raw menu sales, quarantine malformed dates and write the clean panel.

    Both tables are overwritten on every run, so re-running the job replaces
    its output instead of appending to it. Returns the written clean table.
    """
    raw = read_table(spark, root, "menu_sales")
    clean_path = input_path(spark, root, "sales", "clean")
    quarantine_path = input_path(spark, root, "sales", "quarantine")
    write_table(quarantined_rows(raw), quarantine_path)
    write_table(build_clean_panel(raw), clean_path)
    return spark.read.parquet(clean_path)


def upsert_latest(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into ``stored`` by panel key; the later received_at wins.

    Keys only in ``updates`` are inserted, keys only in ``stored`` are kept,
    nothing is deleted. Both inputs hold at most one row per key.
    """
    s = stored.select(*PANEL_KEY, F.col("qty").alias("s_qty"),
                      F.col("received_at").alias("s_at"))
    u = updates.select(*PANEL_KEY, F.col("qty").alias("u_qty"),
                       F.col("received_at").alias("u_at"))
    take_update = F.col("s_at").isNull() | (F.col("u_at").isNotNull() & (F.col("u_at") > F.col("s_at")))
    return (s.join(u, PANEL_KEY, "full_outer")
            .select(*PANEL_KEY,
                    F.when(take_update, F.col("u_qty")).otherwise(F.col("s_qty")).alias("qty"),
                    F.when(take_update, F.col("u_at")).otherwise(F.col("s_at")).alias("received_at")))


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The panel stored at path, with the month that its files are laid out by."""
    return spark.read.schema(STORED_PANEL).parquet(path)


def store_panel(panel: DataFrame, path: str, replace: str = "static") -> None:
    """Write the panel by month. With replace="dynamic", months without a row in panel stay as they are."""
    (panel.withColumn("sale_month", sale_month("sale_date")).write.mode("overwrite")
     .option("partitionOverwriteMode", replace).partitionBy("sale_month").parquet(path))


def merge_into_stored(spark: SparkSession, late: DataFrame, path: str, quarantine_path: str) -> None:
    """Upsert raw late rows into the panel stored at path, and add malformed ones to the quarantine.

    Only the months that the late rows touch are read and written again. Merging the
    same rows once more changes nothing in the panel.
    """
    write_table(quarantined_rows(late), quarantine_path, mode="append")
    updates = materialize(build_clean_panel(late))
    months = [r["m"] for r in updates.select(sale_month("sale_date").alias("m")).distinct().collect()]
    if months:
        touched = read_stored(spark, path).where(F.col("sale_month").isin(months))
        store_panel(materialize(upsert_latest(touched, updates)), path, replace="dynamic")


def merge_late_sales(spark: SparkSession, root: str,
                     cutoff: str = "2024-06-01 00:00:00") -> DataFrame:
    """Store the panel of rows received before ``cutoff``, then merge the later rows into it.

    The result is the stored table after the merge. It equals the clean panel over all
    rows, whatever the cutoff. Malformed rows of both parts end in one quarantine table.
    """
    raw = read_table(spark, root, "menu_sales")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    path, quarantine_path = (input_path(spark, root, "sales_merge", name) for name in ("panel", "quarantine"))
    early = raw.where(F.col("received_at") < cut)
    write_table(quarantined_rows(early), quarantine_path)
    store_panel(build_clean_panel(early), path)
    merge_into_stored(spark, raw.where(F.col("received_at") >= cut), path, quarantine_path)
    return read_stored(spark, path).drop("sale_month")


# DuckDB statement of the clean panel over the raw menu_sales table; the other
# panel queries' reference SQL builds on it.
CLEAN_PANEL_SQL = """
WITH valid_sales AS (
  SELECT store_menu,
         CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) AS sale_date,
         CASE WHEN isnan(qty) THEN NULL ELSE qty END AS qty,
         received_at
  FROM menu_sales
  WHERE regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(sale_date, '%Y-%m-%d') IS NOT NULL
),
ranked_sales AS (
  SELECT *, row_number() OVER (PARTITION BY store_menu, sale_date
                               ORDER BY received_at DESC) AS rn
  FROM valid_sales
),
clean_panel AS (
  SELECT store_menu, sale_date, qty, received_at FROM ranked_sales WHERE rn = 1
)
"""

SALES_INGEST_SQL = CLEAN_PANEL_SQL + "SELECT * FROM clean_panel"
