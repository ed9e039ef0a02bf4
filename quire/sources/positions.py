"""Tables stored in an order, for reads at any position.

Rows are numbered once and stored in blocks of equally many, a folder for each.
The folder of a position follows by division, so a read far into the table
opens its own blocks only, however many rows stand before them. A small file
beside the blocks holds the number of rows and the schema; it is written last,
and a table without it is not complete.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from quire.operators.ordered import sequential_index
from quire.sources import files

SUMMARY = "_summary"


def store_in_order(df: DataFrame, order: Sequence[Column | str], path: str, name: str = "row_pos",
                   block_rows: int = 1_000_000) -> None:
    """Store ``df`` at ``path`` with each row's position in ``order``, counted from 0, as column ``name``.

    ``path`` must not exist. Rows are sorted by range and written where they
    lie: a block that spans two tasks has a file of each.
    """
    spark, block = df.sparkSession, "_block"
    numbered = sequential_index(df, order, name)
    (numbered.withColumn(block, F.floor(F.col(name) / block_rows)).sortWithinPartitions(block, name)
     .write.partitionBy(block).parquet(path))
    files.replace_small(spark, f"{path}/{SUMMARY}", json.dumps(
        {"rows": numbered.count(), "block_rows": block_rows, "position": name, "schema": numbered.schema.jsonValue()}))


def _summary(spark: SparkSession, path: str) -> dict:
    return json.loads(files.read_small(spark, f"{path}/{SUMMARY}"))


def count_stored(spark: SparkSession, path: str) -> int:
    """The number of rows stored at ``path``, without reading them."""
    return _summary(spark, path)["rows"]


def read_positions(spark: SparkSession, path: str, start: int, n: int) -> DataFrame:
    """The rows at positions ``start`` to ``start + n - 1``; fewer, or none, at the end of the table."""
    if start < 0 or n < 0:
        raise ValueError("positions and numbers of rows cannot be negative")
    about = _summary(spark, path)
    schema, end = T.StructType.fromJson(about["schema"]), min(start + n, about["rows"])
    if start >= end:
        return spark.createDataFrame([], schema)
    blocks = range(start // about["block_rows"], (end - 1) // about["block_rows"] + 1)
    position = F.col(about["position"])
    return (spark.read.schema(schema).parquet(*[f"{path}/_block={block}" for block in blocks])
            .where((position >= start) & (position < end)))
