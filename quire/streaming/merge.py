"""Stored tables kept current by micro-batches.

A table is a folder with one plain Parquet folder per micro-batch. A batch
writes only what it has to say about its own keys, however large the table is,
and readers merge the batches by key. A batch that runs again after a failure
replaces its own folder, so it changes nothing. Once a stream has ended, every
batch is complete.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quire.operators.ordered import join_carry
from quire.sources import files

#: The column, and the name of the folders, that tell the batches apart.
BATCH = "batch"


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store the rows of one micro-batch, in place of those of an earlier attempt at it."""
    rows.drop(BATCH).write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all batches with the ``batch`` that they are from; none if nothing was stored yet."""
    stored = StructType([*schema.fields, StructField(BATCH, LongType())])
    if not files.exists(spark, path):
        return spark.createDataFrame([], stored)
    return spark.read.schema(stored).parquet(path)


def run_batches(stream: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append") -> None:
    """Run ``each`` on every micro-batch until the available input is consumed."""
    (stream.writeStream.foreachBatch(each).outputMode(output_mode).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def of_latest_batch(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Merges batches that bring all rows of each of their keys: those of the key's latest batch stay."""
    def merge(rows: DataFrame) -> DataFrame:
        latest = rows.groupBy(*keys).agg(F.max(BATCH).alias("_latest"))
        return join_carry(rows, latest, keys).where(F.col(BATCH) == F.col("_latest")).drop("_latest")
    return merge


def upsert_stream(stream: DataFrame, path: str, checkpoint: str, merge: Callable[[DataFrame], DataFrame],
                  output_mode: str = "append") -> DataFrame:
    """Merge every micro-batch of ``stream`` into the table at ``path`` and return the table.

    ``merge`` reduces rows, which have a ``batch``, to those that stay. It is
    applied to each batch alone and to all of them when the table is read, so
    its result must not depend on how rows are spread over batches. In output
    mode ``update`` a batch already is the current result of its keys. It is
    stored as it comes, so that stateful steps before it run once.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        rows = batch if output_mode == "update" else merge(batch.withColumn(BATCH, F.lit(batch_id)))
        write_batch(rows, path, batch_id)

    run_batches(stream, each, checkpoint, output_mode)
    return merge(read_batches(stream.sparkSession, path, stream.schema)).select(*stream.columns)
