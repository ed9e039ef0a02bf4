"""Text datasets: scanning by line or by file, and writing safely.

Spark's text writer ends every record with a newline and writes a null as a
blank line, so the writers here refuse nulls. Overwrites are published in one
step: a failed job leaves the old lines in force, and a job that reads the
dataset it would overwrite is refused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quire.functions import col
from quire.sources.binary import read_whole_files
from quire.sources.published import current_version, publish


def text_scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line; '\\n', '\\r\\n' and a lone '\\r' end lines and are removed.

    Spark drops a byte-order mark at the start of each file. Text that may begin
    with one must be stored whole or as Parquet.
    """
    return spark.read.text(current_version(spark, path)).withColumnRenamed("value", "line")


def text_scan_whole(spark: SparkSession, path: str, many: bool = False) -> DataFrame:
    """One row per non-empty file with its whole content, terminators kept.

    ``many`` is for folders with very many small files: Spark's text reader lists
    all on the driver and copies the Hadoop configuration for each. Tasks then
    list the folders, the result also has the ``path`` of each file, and
    compressed files are not unpacked.
    """
    path = current_version(spark, path)
    if many:
        return read_whole_files(spark, path).select("path", F.col("data").cast("string").alias("body"))
    return spark.read.text(path, wholetext=True).withColumnRenamed("value", "body")


def _refuse_nulls(c: Column | str, what: str) -> Column:
    v = col(c)
    return F.when(v.isNull(), F.raise_error(F.lit(f"refusing to write a null {what}"))).otherwise(v)


def text_write_overwrite(df: DataFrame, column: Column | str, path: str) -> DataFrame:
    """Replace the text dataset at ``path`` with one line per value and read it back.

    Refused when ``df`` reads from ``path``. Nulls fail the job before anything
    is published. Read the lines with ``text_scan_lines``.
    """
    publish(df.select(_refuse_nulls(column, "line").alias("value")), path, "text")
    return text_scan_lines(df.sparkSession, path)


def text_write_append(df: DataFrame, column: Column | str, path: str) -> DataFrame:
    """Add one line per value to the text dataset at ``path``, keeping what is there."""
    spark = df.sparkSession
    df.select(_refuse_nulls(column, "line").alias("value")).write.mode("append").text(current_version(spark, path))
    return text_scan_lines(spark, path)


def snapshot_then_append(new: DataFrame, path: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Append ``new`` to a stored dataset and return (snapshot before, dataset after).

    The snapshot pins the files that existed before the append, so it never
    sees the appended records, even when it is read afterwards.
    """
    spark = new.sparkSession
    before_files = spark.read.format(fmt).load(path).inputFiles()
    new.write.mode("append").format(fmt).save(path)
    after = spark.read.format(fmt).load(path)
    snapshot = (spark.read.format(fmt).schema(after.schema).load(before_files)
                if before_files else spark.createDataFrame([], after.schema))
    return snapshot, after
