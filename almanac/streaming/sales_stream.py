"""Streaming ingest of menu sales into the clean panel, and live store totals.

Rows arrive as files in a landing folder, in any batch size and with any
delay. Every micro-batch is validated with the batch rules (malformed dates
quarantined, NaN qty as null, keys byte for byte), reduced to the latest row
per (store_menu, sale_date), and upserted into the clean table.

The clean table is merge-on-read: each batch writes its reduced rows as its
own ``batch=<id>`` partition, and readers resolve the latest ``received_at``
per key across partitions. Periodic compaction folds the partitions into a
snapshot, so readers only merge the snapshot with the batches after it. Because a batch id always overwrites its own
partition and "latest wins" is order-free, a batch replayed after a crash or
restart changes nothing; the stream checkpoint records which batches are
done, so a restart resumes without losing or repeating rows.

Store totals are recomputed, per batch, for the (store, day) keys the batch
touched, from the merged clean table, and written the same way; the latest
batch's row per key is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from almanac.functions.keys import store_of
from almanac.sources.sales import PANEL_KEY, build_clean_panel, quarantined_rows
from almanac.sources.tables import SCHEMAS


COMPACT_EVERY = 50
PANEL_LOG = "store_menu string, sale_date date, qty double, received_at timestamp_ntz, batch long"
TOTALS_LOG = "store string, sale_date date, total_qty double, n_series long, batch long"


def read_sales_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """menu_sales files as a stream with the declared schema, oldest files first.

    Every batch is merged with the rows before it, so many small files are best taken together.
    """
    return (spark.readStream.schema(SCHEMAS["menu_sales"])
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(landing))


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def upsert_batch(batch: DataFrame, batch_id: int, table: str, compact_every: int = 0) -> DataFrame:
    """Quarantine malformed rows and add the batch's latest rows per key to the table.

    With ``compact_every`` > 0, every that many batches the table is compacted
    into a snapshot, so reads do not grow with the number of batches. Returns the
    rows added, read from the table.
    """
    _write_partition(quarantined_rows(batch), f"{table}/quarantine", batch_id)
    _write_partition(build_clean_panel(batch), f"{table}/log", batch_id)
    if compact_every > 0 and (batch_id + 1) % compact_every == 0:
        compact_panel(batch.sparkSession, table, batch_id)
    return (batch.sparkSession.read.schema(PANEL_LOG).parquet(f"{table}/log")
            .where(F.col("batch") == batch_id).drop("batch"))


def _last_compaction(spark: SparkSession, table: str) -> int | None:
    try:
        marks = spark.read.parquet(f"{table}/compactions")
    except Exception:   # no compaction has finished yet
        return None
    return marks.agg(F.max("upto")).first()[0]


def compact_panel(spark: SparkSession, table: str, upto: int) -> None:
    """Write the panel as of batch ``upto`` as a snapshot, then record it as finished.

    The marker is written only after the snapshot commits; a crash in between
    leaves readers on the previous snapshot plus the log, which is kept.
    """
    snapshot = _resolve(spark, table, upto)
    snapshot.write.mode("overwrite").parquet(f"{table}/snapshot/upto={upto}")
    (spark.createDataFrame([(upto,)], "upto long").write.mode("overwrite")
     .parquet(f"{table}/compactions/mark={upto}"))


def _resolve(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    log = spark.read.schema(PANEL_LOG).parquet(f"{table}/log")
    base = _last_compaction(spark, table)
    if upto is not None:
        log = log.where(F.col("batch") <= upto)
        if base is not None and base >= upto:
            base = None
    parts = log.select(*PANEL_KEY, "qty", "received_at")
    if base is not None:
        parts = (log.where(F.col("batch") > base).select(*PANEL_KEY, "qty", "received_at")
                 .unionByName(spark.read.parquet(f"{table}/snapshot/upto={base}")
                              .select(*PANEL_KEY, "qty", "received_at")))
    return (parts.groupBy(*PANEL_KEY)
            .agg(F.max_by("qty", "received_at").alias("qty"),
                 F.max("received_at").alias("received_at"))
            .select("store_menu", "sale_date", "qty", "received_at"))


def current_panel(spark: SparkSession, table: str) -> DataFrame:
    """The clean panel as of the last finished batch: latest received_at per key.

    Reads the newest finished snapshot and only the log batches after it
    (the batch partition column prunes the rest).
    """
    return _resolve(spark, table)


def start_panel_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       files_per_batch: int = 1, available_now: bool = True,
                       compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    stream = read_sales_stream(spark, landing, files_per_batch)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: upsert_batch(df, bid, table, compact_every)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def store_totals(panel: DataFrame) -> DataFrame:
    return (panel.groupBy(store_of("store_menu").alias("store"), "sale_date")
            .agg(F.sum("qty").alias("total_qty"), F.count(F.lit(1)).alias("n_series")))


def update_totals(batch: DataFrame, batch_id: int, table: str) -> None:
    """Upsert the batch into the panel, then refresh totals of the (store, day) keys it touched.

    Only the days between the batch's first and last are read from the panel.
    """
    reduced = upsert_batch(batch, batch_id, f"{table}/panel", COMPACT_EVERY)
    touched = reduced.select(store_of("store_menu").alias("store"), "sale_date").distinct()
    days = reduced.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last")).first()
    panel = current_panel(batch.sparkSession, f"{table}/panel").where(
        F.col("sale_date").between(F.lit(days["first"]), F.lit(days["last"])))
    fresh = (panel.withColumn("store", store_of("store_menu"))
             .join(touched, ["store", "sale_date"], "left_semi"))
    _write_partition(store_totals(fresh), f"{table}/totals", batch_id)


def start_totals_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    stream = read_sales_stream(spark, landing, files_per_batch)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: update_totals(df, bid, table)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_totals(spark: SparkSession, table: str) -> DataFrame:
    """Store totals as of the last finished batch: each key's row from its latest batch."""
    log = spark.read.schema(TOTALS_LOG).parquet(f"{table}/totals")
    latest = (log.groupBy("store", "sale_date")
              .agg(F.max_by(F.struct("total_qty", "n_series"), "batch").alias("t")))
    return latest.select("store", "sale_date", F.col("t.total_qty").alias("total_qty"),
                         F.col("t.n_series").alias("n_series"))
