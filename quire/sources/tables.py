"""Access to the input tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` once as Parquet at ``path`` and return the stored rows.

    Every later reader, in this job or another, sees the same rows; a cached
    or recomputed DataFrame need not, since its inputs may change or its
    cache may be lost with an executor.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
