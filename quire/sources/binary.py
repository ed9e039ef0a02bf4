"""Byte datasets: raw files (exact bytes, one file per record) and Parquet blobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quire.session import ship_package
from quire.sources.raw_files import RawFiles


def _register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(RawFiles)


def spread_name(name: Column, folders: int = 64) -> Column:
    """``name`` below one of a few folders, for ``write_raw_files`` with many files.

    Tasks that make files in the same folder wait for each other, and
    ``read_whole_files`` reads each folder in a task.
    """
    return F.format_string("%d/%s", F.pmod(F.xxhash64(name), F.lit(folders)), name)


def write_raw_files(df: DataFrame, name_col: str, content_col: str, path: str) -> None:
    """Write each row's bytes to ``path/<name>``, exactly.

    ``path`` must be new, and all files appear in it at once: a failed job
    leaves none behind. Names may contain '/' to place files in sub-folders (see
    ``safe_relative_path``). Rows without content give no file.
    """
    _register(df.sparkSession)
    (df.where(F.col(content_col).isNotNull())
     .select(F.col(name_col).cast("string").alias("name"), F.col(content_col).cast("binary").alias("data"))
     .write.format(RawFiles.name()).mode("append").save(path))


def read_from_byte(spark: SparkSession, path: str, offset: int = 0) -> DataFrame:
    """``path``, ``start`` and ``data`` of consecutive ranges of a file of any size, or of all files below a folder.

    Bytes before ``offset`` are not read. A large file is read by many tasks.
    """
    _register(spark)
    return spark.read.format(RawFiles.name()).option("from", offset).load(path)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``data`` of every non-empty file below a folder, for many small files.

    Each folder in it is listed and read by one task, so neither the driver's
    memory nor the number of tasks grows with the files. Hidden files are skipped.
    """
    _register(spark)
    return spark.read.format(RawFiles.name()).option("whole", True).load(path).select("path", "data")


def binary_scan(spark: SparkSession, path: str, many: bool = False) -> DataFrame:
    """One row per non-empty file: ``path``, ``name``, ``n_bytes``, ``content``.

    Names starting with '_' or '.' are skipped, as Spark skips them for every
    file source. With ``many`` tasks list the folders, see ``read_whole_files``.
    """
    if many:
        files = read_whole_files(spark, path).select("path", F.octet_length("data").cast("long").alias("length"),
                                                     F.col("data").alias("content"))
    else:
        files = spark.read.format("binaryFile").load(path).where(F.col("length") > 0)
    return files.select("path", F.regexp_extract("path", r"([^/]+)$", 1).alias("name"),
                        F.col("length").alias("n_bytes"), "content")


def binary_write(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Store rows holding ``binary`` columns as Parquet and read them back unchanged."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
