"""Uploaded measurement CSV files, stored one row per raw line.

Two readers with different strictness:

* :func:`parse_cells` splits each data line into cells and turns cells made
  only of ASCII digits and dots that read as one decimal number into
  numbers, keeping every other cell as text (signs, exponents, '1.2.3' and
  full-width digits stay text);
* :func:`load_specimens` types each data line into four measurements and a
  variety, and quarantines lines that do not fit that schema.

Both skip line 1 of each file, its header. Parsing is per line, so files of
any size spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.sources.tables import read_table
from almanac.storage import table_path, write_table

PLAIN_NUMBER = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
SIGNED_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def data_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_no") != 1)


def parse_cells(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, cells) with cells as array<struct<num, text>>."""
    stripped = F.regexp_replace("line", r"^\s+|\s+$", "")
    cells = F.split(stripped, ",", -1)
    typed = F.transform(cells, lambda c: F.when(
        c.rlike(PLAIN_NUMBER),
        F.struct(c.cast("double").alias("num"), F.lit(None).cast("string").alias("text")))
        .otherwise(F.struct(F.lit(None).cast("double").alias("num"), c.alias("text"))))
    return data_lines(lines).select("file_name", "line_no", typed.alias("cells"))


def parse_specimen_lines(spark: SparkSession, root: str) -> DataFrame:
    return parse_cells(read_table(spark, root, "specimen_lines"))


def _measure(cell: F.Column) -> F.Column:
    t = F.trim(cell)
    return F.when((t == "") | (t == "NA"), F.lit(None).cast("double")).otherwise(t.try_cast("double"))


def _measure_ok(cell: F.Column) -> F.Column:
    t = F.trim(cell)
    return (t == "") | (t == "NA") | t.rlike(SIGNED_NUMBER)


def typed_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their cells and an ``accepted`` flag and ``reason``."""
    text = F.regexp_replace("line", "\r$", "")
    staged = (data_lines(lines).withColumn("_text", text)
              .where(F.col("_text") != "")
              .withColumn("_cells", F.split("_text", ",", -1)))
    five = F.size("_cells") == 5
    numeric_ok = F.lit(True)
    for i in range(4):
        numeric_ok = numeric_ok & _measure_ok(F.col("_cells")[i])
    variety = F.trim(F.try_element_at("_cells", F.lit(5)))
    unquoted = F.when(variety.rlike(r'^".*"$') & (F.length(variety) >= 2),
                      F.expr("substring(trim(_cells[4]), 2, length(trim(_cells[4])) - 2)")) \
        .otherwise(variety)
    return staged.select(
        "file_name", "line_no", "line",
        five.alias("_five"),
        F.when(five, numeric_ok).otherwise(F.lit(False)).alias("accepted"),
        *[F.when(five, _measure(F.try_element_at("_cells", F.lit(i + 1)))).alias(m)
          for i, m in enumerate(MEASUREMENTS)],
        F.when(five, unquoted).alias("variety"))


def quarantine(typed: DataFrame) -> DataFrame:
    reason = F.when(~F.col("_five"), "not five cells").otherwise("malformed number")
    return (typed.where(~F.col("accepted"))
            .select("file_name", "line_no", "line", reason.alias("reason")))


def load_specimens(spark: SparkSession, root: str) -> DataFrame:
    """Typed specimen table from the uploaded files; writes it and the quarantine."""
    typed = typed_lines(read_table(spark, root, "specimen_lines"))
    write_table(quarantine(typed), table_path(spark, "specimens", "quarantine"))
    out_path = table_path(spark, "specimens", "loaded")
    write_table(typed.where("accepted").select("file_name", "line_no", *MEASUREMENTS, "variety"),
                out_path)
    return spark.read.parquet(out_path)


def accepted_specimens(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rows of the typed load, without writing tables (lazy)."""
    typed = typed_lines(read_table(spark, root, "specimen_lines"))
    return typed.where("accepted").select("file_name", "line_no", *MEASUREMENTS, "variety")


SPECIMEN_CSV_LOAD_SQL = r"""
WITH staged AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS c
  FROM specimen_lines
  WHERE line_no <> 1 AND regexp_replace(line, '\r$', '') <> ''
),
checked AS (
  SELECT *, len(c) = 5 AND list_bool_and(list_transform(c[1:4], lambda x:
      trim(x) = '' OR trim(x) = 'NA' OR
      regexp_full_match(trim(x), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))) AS ok
  FROM staged
)
SELECT file_name, line_no,
  CASE WHEN trim(c[1]) IN ('', 'NA') THEN NULL ELSE CAST(trim(c[1]) AS DOUBLE) END AS sepal_length,
  CASE WHEN trim(c[2]) IN ('', 'NA') THEN NULL ELSE CAST(trim(c[2]) AS DOUBLE) END AS sepal_width,
  CASE WHEN trim(c[3]) IN ('', 'NA') THEN NULL ELSE CAST(trim(c[3]) AS DOUBLE) END AS petal_length,
  CASE WHEN trim(c[4]) IN ('', 'NA') THEN NULL ELSE CAST(trim(c[4]) AS DOUBLE) END AS petal_width,
  CASE WHEN length(trim(c[5])) >= 2 AND starts_with(trim(c[5]), '"') AND ends_with(trim(c[5]), '"')
       THEN substring(trim(c[5]), 2, length(trim(c[5])) - 2) ELSE trim(c[5]) END AS variety
FROM checked WHERE ok
"""

PARSE_SPECIMEN_LINES_SQL = r"""
SELECT file_name, line_no,
  list_transform(string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ','), lambda x:
    CASE WHEN regexp_full_match(x, '([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN {'num': CAST(x AS DOUBLE), 'text': NULL::VARCHAR}
         ELSE {'num': NULL::DOUBLE, 'text': x} END) AS cells
FROM specimen_lines WHERE line_no <> 1
"""
