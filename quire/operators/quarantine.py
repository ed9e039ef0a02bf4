"""Setting rows aside: rejected rows are stored with their reason, not dropped silently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def split_accepted(df: DataFrame, accepted: Column) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame on a condition; a null condition counts as rejected."""
    ok = F.coalesce(accepted, F.lit(False))
    return df.where(ok), df.where(~ok)


def store_rejected(rejected: DataFrame, path: str, reason: str | Column) -> str:
    """Write rejected rows with a ``reason`` column to ``path`` (Parquet)."""
    reason_col = F.lit(reason) if isinstance(reason, str) else reason
    rejected.withColumn("reason", reason_col).write.mode("overwrite").parquet(path)
    return path


def quarantine(df: DataFrame, accepted: Column, path: str, reason: str | Column) -> DataFrame:
    """Store the rows failing ``accepted`` under ``path`` and return the others."""
    good, bad = split_accepted(df, accepted)
    store_rejected(bad, path, reason)
    return good
