"""Streaming ingest: result equals the batch panel, and a restart resumes without repeats."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from almanac.sources.sales import build_clean_panel
from almanac.sources.tables import SCHEMAS
from almanac.streaming import sales_stream


def _rows():
    t0 = dt.datetime(2024, 1, 2, 3)
    rows = []
    for k in range(6):
        for d in range(1, 6):
            rows.append((f"2024-01-0{d}", f"store{k % 2}_menu{k}", float(d + k), t0 + dt.timedelta(hours=d)))
    rows.append(("2024-01-01", "store0_menu0", 99.0, t0 + dt.timedelta(days=30)))   # late correction
    rows.append(("2024/01/02", "store0_menu0", 5.0, t0))                          # malformed date
    rows.append(("2024-01-03", "store1_menu1", float("nan"), t0 + dt.timedelta(days=40)))
    rows.append(rows[0])                                                          # exact repeat
    return rows


def test_stream_restart_equals_batch(spark):
    rows = _rows()
    raw = spark.createDataFrame(rows, SCHEMAS["menu_sales"])
    base = tempfile.mkdtemp(prefix="almanac-stream-")
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], SCHEMAS["menu_sales"]).write.parquet(f"{base}/landing/a=1")
    q = sales_stream.start_totals_stream(spark, f"{base}/landing", f"{base}/t", f"{base}/ck")
    q.awaitTermination()
    spark.createDataFrame(rows[half:], SCHEMAS["menu_sales"]).write.parquet(f"{base}/landing/a=2")
    q = sales_stream.start_totals_stream(spark, f"{base}/landing", f"{base}/t", f"{base}/ck")
    q.awaitTermination()
    want = build_clean_panel(raw)
    got = sales_stream.current_panel(spark, f"{base}/t/panel")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    totals = sales_stream.current_totals(spark, f"{base}/t")
    want_totals = sales_stream.store_totals(want)
    assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, want_totals.collect()))
    late = got.where((F.col("store_menu") == "store0_menu0") & (F.col("sale_date") == dt.date(2024, 1, 1)))
    assert late.first().qty == 99.0


def test_compacted_panel_equals_batch(spark):
    rows = _rows()
    raw = spark.createDataFrame(rows, SCHEMAS["menu_sales"])
    base = tempfile.mkdtemp(prefix="almanac-stream-")
    for k, chunk in enumerate((rows[:10], rows[10:20], rows[20:])):
        spark.createDataFrame(chunk, SCHEMAS["menu_sales"]).write.parquet(f"{base}/landing/k={k}")
    q = sales_stream.start_panel_stream(spark, f"{base}/landing", f"{base}/p", f"{base}/ck",
                                        compact_every=2)
    q.awaitTermination()
    assert spark.read.parquet(f"{base}/p/compactions").count() >= 1   # one per two batches
    got = sales_stream.current_panel(spark, f"{base}/p")
    want = build_clean_panel(raw)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_first_batch_of_malformed_dates_and_replayed_compaction(spark, tmp_path):
    table = str(tmp_path / "totals")
    stamp = dt.datetime(2024, 1, 2)
    bad = spark.createDataFrame([("2024/01/01", "a_x", 1.0, stamp)], SCHEMAS["menu_sales"])
    good = spark.createDataFrame([("2024-01-01", "a_x", 2.0, stamp)], SCHEMAS["menu_sales"])
    sales_stream.update_totals(bad, 0, table)
    assert sales_stream.current_totals(spark, table).count() == 0
    sales_stream.update_totals(good, 1, table)
    for _ in range(2):
        sales_stream.compact_panel(spark, f"{table}/panel", 1)
    assert [r.qty for r in sales_stream.current_panel(spark, f"{table}/panel").collect()] == [2.0]
    assert [r.total_qty for r in sales_stream.current_totals(spark, table).collect()] == [2.0]
