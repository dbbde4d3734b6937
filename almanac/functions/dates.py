"""Strict date parsing and calendar features as JVM-side column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

BASIC_CALENDAR = ["year", "month", "day", "weekday", "is_weekend"]
CYCLICAL = ["month_sin", "month_cos", "wday_sin", "wday_cos"]
EXTENDED_CALENDAR = ["doy", "doy_sin", "doy_cos", "weekofyear", "is_month_start", "is_month_end"]


def strict_date(text: Column | str) -> Column:
    """Date from text that is exactly yyyy-MM-dd and names a real day, else null.

    Nothing is trimmed: ' 2023-01-01' or '2023-1-01' are rejected, as are
    impossible days such as 2023-02-30.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(ISO_DATE_PATTERN), col.try_cast("date"))


def _cyc(value: Column, period: float, fn) -> Column:
    return fn(F.lit(2.0 * math.pi) * value.cast("double") / F.lit(period))


def calendar_columns(date: Column | str, extended: bool = False) -> dict[str, Column]:
    """Calendar features of a date column, keyed by output name.

    weekday counts Monday as 0 and Sunday as 6; weekofyear is the ISO week.
    Cyclical encodings use periods 12 (month), 7 (weekday) and 365.25 (day of year).
    """
    d = F.col(date) if isinstance(date, str) else date
    month = F.month(d)
    weekday = F.weekday(d)
    cols = {
        "year": F.year(d),
        "month": month,
        "day": F.dayofmonth(d),
        "weekday": weekday,
        "is_weekend": F.when(weekday >= 5, 1).otherwise(0),
        "month_sin": _cyc(month, 12.0, F.sin),
        "month_cos": _cyc(month, 12.0, F.cos),
        "wday_sin": _cyc(weekday, 7.0, F.sin),
        "wday_cos": _cyc(weekday, 7.0, F.cos),
    }
    if extended:
        doy = F.dayofyear(d)
        cols.update({
            "doy": doy,
            "doy_sin": _cyc(doy, 365.25, F.sin),
            "doy_cos": _cyc(doy, 365.25, F.cos),
            "weekofyear": F.weekofyear(d),
            "is_month_start": F.when(F.dayofmonth(d) == 1, 1).otherwise(0),
            "is_month_end": F.when(d == F.last_day(d), 1).otherwise(0),
        })
    return {name: c.cast("int") if name in ("year", "month", "day", "weekday", "is_weekend",
                                            "doy", "weekofyear", "is_month_start",
                                            "is_month_end") else c
            for name, c in cols.items()}


def with_calendar(df, date_col: str, extended: bool = False, names: list[str] | None = None):
    cols = calendar_columns(date_col, extended)
    if names is not None:
        cols = {n: cols[n] for n in names}
    return df.withColumns(cols)
