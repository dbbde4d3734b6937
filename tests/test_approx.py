"""Sketch-based answers stay within their stated error bounds."""

import math

from pyspark.sql import functions as F

from almanac.functions.keys import store_of
from almanac.plans import panel
from almanac.sources.sales import clean_panel


def test_approx_quartiles_within_rank_band(spark, root):
    approx = {r.store_menu: r for r in panel.approx_positive_quartiles(spark, root).collect()}
    values = (clean_panel(spark, root).where("qty > 0").groupBy("store_menu")
              .agg(F.sort_array(F.collect_list("qty")).alias("v")).collect())
    assert values
    for row in values:
        a, v, n = approx[row.store_menu], row.v, len(row.v)
        assert a.n_pos == n
        for p, q in ((0.25, a.q1), (0.75, a.q3)):
            lo = max(1, math.floor((p - 0.01) * n))
            hi = min(n, math.ceil((p + 0.01) * n) + 1)
            assert q in v[lo - 1:hi], (row.store_menu, p, q)


def test_approx_series_per_store_within_five_percent(spark, root):
    got = {(r.store, r.month): r for r in panel.approx_series_per_store(spark, root).collect()}
    exact = (clean_panel(spark, root)
             .groupBy(store_of("store_menu").alias("store"), F.trunc("sale_date", "month").alias("month"))
             .agg(F.countDistinct("store_menu").alias("n"), F.count(F.lit(1)).alias("rows")).collect())
    assert len(exact) == len(got)
    for e in exact:
        g = got[(e.store, e.month)]
        assert g.n_rows == e.rows
        assert abs(g.approx_series - e.n) <= 0.05 * e.n


def test_few_series_are_counted_exactly(spark, tmp_path):
    # Their sketches hold the series themselves, not a full set of registers.
    rows = spark.range(8000).select(
        F.lit("2024-01-05").alias("sale_date"), F.format_string("shop%d_item%d", F.col("id") % 20, "id").alias("store_menu"),
        F.lit(1.0).alias("qty"), F.lit("2024-01-06").cast("timestamp_ntz").alias("received_at"))
    rows.write.parquet(str(tmp_path / "menu_sales.parquet"))
    got = panel.approx_series_per_store(spark, str(tmp_path)).collect()
    assert [r.approx_series for r in got] == [400.0] * 20


def test_quality_report_goes_through_the_sales_once(spark, root, capsys):
    panel.sales_quality_report(spark, root).explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and plan.count("FileScan") == 1
