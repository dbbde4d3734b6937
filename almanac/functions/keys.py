"""Expressions over series keys and forecast labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def store_of(store_menu: Column | str) -> Column:
    """Store name: the text before the first '_' of the key, or the whole key."""
    key = F.col(store_menu) if isinstance(store_menu, str) else store_menu
    return F.substring_index(key, "_", 1)


def context_of(source_file: Column | str) -> Column:
    """Context id 'TEST_nn' taken from a context file's path."""
    path = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(path, r"TEST_[0-9]+", 0)


def row_label(context: Column | str, step: Column | str) -> Column:
    """Submission row label such as 'TEST_03+7일' (context, '+', step, '일')."""
    ctx = F.col(context) if isinstance(context, str) else context
    st = F.col(step) if isinstance(step, str) else step
    return F.format_string("%s+%d일", ctx, st)
