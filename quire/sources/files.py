"""Folder-level operations on the driver through Hadoop's FileSystem API.

Only metadata calls and files of a few bytes are handled on the driver; data
always moves in Spark tasks. Paths may name any Hadoop file system.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path, for comparing it with input file names."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p)).rstrip("/")


def read_small(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return str(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def replace_small(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file in one step: readers find the old text or the new one, never none."""
    jvm, written = spark._jvm, f"{path}.{uuid.uuid4().hex}"
    fs, new = _fs(spark, written)
    stream = fs.create(new, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(new), fs.makeQualified(_fs(spark, path)[1]), overwrite)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder; [] when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p)]


def local_uri(path: str) -> str:
    """A URI that pyarrow's file systems accept for a Hadoop-style path."""
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + "/" + path[len("file:"):].lstrip("/")
    if path.startswith("/"):
        return "file://" + path
    return path
