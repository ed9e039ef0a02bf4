"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from quire.functions import col
from quire.operators.ordered import join_carry

#: Bits of a value that one pass settles. A group has at most 2 ** BITS different ones in a pass.
BITS = 16


def exact_medians(df: DataFrame, by: Sequence[str], value: Column | str, name: str = "median") -> DataFrame:
    """The median of a whole-number ``value`` per group, the mean of the middle two for an even count.

    Nulls are left out, and so are groups without a value. Nothing is sorted or
    gathered. The rows are counted by their leading bits; the counts tell which
    bits the middle ranks have, and the next pass counts only rows with those by
    the bits that follow. Every pass reads ``df``, so store what is costly to
    compute.
    """
    values = df.select(*by, col(value).cast("bigint").alias("_value")).where("_value IS NOT NULL")
    middle = F.array(F.expr("(_n - 1) div 2"), F.expr("_n div 2"))
    sought = (values.groupBy(*by).agg(F.count("*").alias("_n"))
              .select(*by, F.posexplode(middle).alias("_side", "_rank"), F.lit(0).cast("bigint").alias("_lead")))
    for shift in range(64 - BITS, -1, -BITS):
        rows = join_carry(values, sought, by)
        if shift < 64 - BITS:
            rows = rows.where(F.shiftright("_value", shift + BITS) == F.col("_lead"))
        counts = rows.groupBy(*by, "_side", "_rank", F.shiftright("_value", shift).alias("_lead")).agg(
            F.count("*").alias("_n"))
        up_to = F.sum("_n").over(Window.partitionBy(*by, "_side").orderBy("_lead"))
        sought = (counts.withColumn("_before", up_to - F.col("_n"))
                  .where("_rank >= _before AND _rank < _before + _n")
                  .select(*by, "_side", (F.col("_rank") - F.col("_before")).alias("_rank"), "_lead"))
    return sought.groupBy(*by).agg(F.avg("_lead").alias(name))
