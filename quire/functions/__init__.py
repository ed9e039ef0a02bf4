"""Column expressions. Every function takes and returns ``Column`` values and
stays inside Spark's generated code; none needs a Python worker."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
