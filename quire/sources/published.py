"""Datasets that are replaced as a whole, in one step.

A published dataset is a folder with a sub-folder for each version and a small
file that names the current one. A new version is written beside the others;
then the file is replaced by an atomic rename. Whatever happens before that
leaves the old version in force, and there is nothing to repair afterwards.
Readers that already have a version keep it, since versions never change.

Old versions stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quire.sources import files

POINTER = "_current"


def current_version(spark: SparkSession, path: str) -> str:
    """The folder that holds the current rows: a version, or ``path`` itself if it was never published to."""
    pointer = f"{path}/{POINTER}"
    return f"{path}/{files.read_small(spark, pointer)}" if files.exists(spark, pointer) else path


def read_published(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The rows of the current version."""
    return spark.read.format(fmt).load(current_version(spark, path))


def reads_from(df: DataFrame, path: str) -> bool:
    """Whether ``df`` reads files of the dataset at ``path``, of any version."""
    def form(uri: str) -> str:
        # Local file URIs come as 'file:/x' or 'file:///x'.
        return "file:/" + uri[len("file:"):].lstrip("/") if uri.startswith("file:") else uri

    target = form(files.qualified(df.sparkSession, path)) + "/"
    return any(form(own).startswith(target) for own in df.inputFiles())


def _publish(df: DataFrame, path: str, fmt: str, replaces: str) -> DataFrame:
    spark, version = df.sparkSession, f"version-{uuid.uuid4().hex}"
    df.write.format(fmt).save(f"{path}/{version}")
    if current_version(spark, path) != replaces:
        raise RuntimeError(f"{path} was published by another job in the meantime")
    files.replace_small(spark, f"{path}/{POINTER}", version)
    return read_published(spark, path, fmt)


def publish(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Make ``df`` the whole content of the dataset at ``path`` and return it as stored.

    Refused when ``df`` reads from that dataset; ``rewrite_dataset`` is for that.
    """
    if reads_from(df, path):
        raise ValueError(f"refusing to overwrite {path}: the job reads from it")
    return _publish(df, path, fmt, current_version(df.sparkSession, path))


def rewrite_dataset(spark: SparkSession, path: str, transform: Callable[[DataFrame], DataFrame],
                    fmt: str = "parquet") -> DataFrame:
    """Publish ``transform`` of the current rows in their place.

    A failure leaves the current version in force. So does another job that
    publishes while this one runs: then this one fails, since its rows come
    from a version that no longer counts.
    """
    source = current_version(spark, path)
    if source == path:
        raise ValueError(f"{path} is not a published dataset")
    return _publish(transform(spark.read.format(fmt).load(source)), path, fmt, source)
