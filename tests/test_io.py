"""CSV sources and the wide submission sink."""

import csv
import datetime as dt
import glob
import os
import tempfile

import pytest
from almanac.operators.encoding import decode, encode
from almanac.sources.tables import read_table


def test_missing_column_is_reported_before_any_work(spark, tmp_path):
    spark.range(3).selectExpr("'2024-01-01' sale_date", "'a_b' store_menu").write.parquet(
        str(tmp_path / "menu_sales.parquet"))
    with pytest.raises(ValueError, match="qty"):
        read_table(spark, str(tmp_path), "menu_sales")
