"""Integer ranges as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def range_source(spark: SparkSession, start: int, end: int, num_partitions: int | None = None) -> DataFrame:
    """Integers from ``start`` up to but excluding ``end`` in column ``id``.

    Generated in parallel on the executors, split into ``num_partitions``.
    """
    return spark.range(start, end, 1, num_partitions)
