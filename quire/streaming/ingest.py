"""Exactly-once ingestion of a file feed into a file sink.

The file source records which input files each micro-batch took, and the file
sink commits each batch's output files in its metadata log; together with a
checkpoint this delivers every record once, also across reruns and restarts.
Readers of the sink see only committed files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def feed(spark: SparkSession, folder: str, schema: StructType, pattern: str = "*.parquet",
         fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the files of ``folder`` whose names match ``pattern``."""
    reader = spark.readStream.schema(schema).format(fmt).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def ingest_once(spark: SparkSession, folder: str, schema: StructType, sink: str, checkpoint: str,
                dedupe_keys: Sequence[str] | None = None, pattern: str = "*.parquet",
                fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every new matching file of ``folder`` into ``sink``; return the sink's rows.

    With ``dedupe_keys``, a row whose keys were already delivered (in this or
    any earlier batch) is dropped; the seen keys live in the state store, so
    use RocksDB state for large key sets. Nothing is dropped for lateness.
    Runs until the available input is consumed (``availableNow``).
    """
    stream = feed(spark, folder, schema, pattern, fmt, max_files_per_trigger)
    if dedupe_keys:
        stream = stream.dropDuplicates(list(dedupe_keys))
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(sink))
    query.awaitTermination()
    return spark.read.schema(schema).parquet(sink)
