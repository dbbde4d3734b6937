"""Late sales are merged into the stored panel itself."""

import datetime as dt

from almanac.sources import sales
from almanac.storage import input_path

RAW = "sale_date string, store_menu string, qty double, received_at timestamp_ntz"


def _at(day, hour=1):
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)


def test_late_rows_change_only_their_months(spark, tmp_path):
    # Made-up sales: a correction, a new key, an older duplicate and malformed days on both sides of the cutoff.
    rows = [("2024-04-30", "a_x", 1.0, _at("2024-05-01")), ("2024-05-30", "a_x", 2.0, _at("2024-05-31")),
            ("2024-05-31", "a_x", 3.0, _at("2024-05-31", 9)), ("2024/05/01", "a_x", 9.0, _at("2024-05-02")),
            ("2024-05-30", "a_x", 5.0, _at("2024-06-02")), ("2024-05-29", "b_y", float("nan"), _at("2024-06-03")),
            ("NaT", "b_y", 7.0, _at("2024-06-03"))]
    root = str(tmp_path)
    spark.createDataFrame(rows, RAW).write.parquet(f"{root}/menu_sales.parquet")
    found = {(r.store_menu, str(r.sale_date)): r.qty for r in sales.merge_late_sales(spark, root).collect()}
    assert found == {("a_x", "2024-04-30"): 1.0, ("a_x", "2024-05-30"): 5.0, ("a_x", "2024-05-31"): 3.0,
                     ("b_y", "2024-05-29"): None}
    path, quarantine = (input_path(spark, root, "sales_merge", x) for x in ("panel", "quarantine"))
    assert sales.read_stored(spark, path).count() == 4
    assert sorted(r.sale_date for r in spark.read.parquet(quarantine).collect()) == ["2024/05/01", "NaT"]

    def april_files():
        return {f for f in spark.read.parquet(path).inputFiles() if "sale_month=202404" in f}

    files = april_files()
    late = spark.createDataFrame([("2024-05-31", "a_x", 8.0, _at("2024-06-05"))], RAW)
    sales.merge_into_stored(spark, late, path, quarantine)
    assert files and april_files() == files
    assert sales.read_stored(spark, path).where("qty = 8").count() == 1


def test_any_cutoff_works(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([("2024-05-30", "a_x", 2.0, _at("2024-05-31"))], RAW).write.parquet(f"{root}/menu_sales.parquet")
    for cutoff in ("2020-01-01 00:00:00", "2030-01-01 00:00:00"):
        assert [r.qty for r in sales.merge_late_sales(spark, root, cutoff).collect()] == [2.0]
