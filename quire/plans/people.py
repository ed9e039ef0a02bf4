"""Jobs over customer and supplier names: positional pairing and text round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quire.operators.ordered import zip_by_position
from quire.operators.quarantine import split_accepted, store_rejected
from quire.session import work_path
from quire.sources.tables import read_table
from quire.sources.text import text_write_append, text_write_overwrite


def suppliers_with_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The i-th supplier (by key) paired with the i-th customer (by key).

    Surplus customers are ignored; too few customers fail the job.
    """
    sup = read_table(spark, tables_dir, "supplier").select("s_suppkey", "s_name")
    cust = read_table(spark, tables_dir, "customer").select("c_custkey", "c_name")
    paired = zip_by_position(sup, cust, ["s_suppkey"], ["c_custkey"], "pos")
    return paired.select("pos", "s_name", "c_name")


ZIP_SQL = """
SELECT CAST(a.pos - 1 AS BIGINT) AS pos, s_name, c_name
FROM (SELECT s_name, row_number() OVER (ORDER BY s_suppkey) AS pos FROM supplier) a
JOIN (SELECT c_name, row_number() OVER (ORDER BY c_custkey) AS pos FROM customer) b USING (pos)
"""


def _names(spark: SparkSession, tables_dir: str, table: str, column: str, rejected: str) -> DataFrame:
    df = read_table(spark, tables_dir, table).select(F.col(column).alias("line"))
    good, bad = split_accepted(df, F.col("line").isNotNull())
    store_rejected(bad, rejected, "null_line")
    return good


def names_overwritten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write customer names as text lines, overwrite them with supplier names, read back."""
    root = work_path(spark, "names-overwrite")
    path = f"{root}/lines"
    text_write_overwrite(_names(spark, tables_dir, "customer", "c_name", f"{root}/rejected-c"), "line", path)
    return text_write_overwrite(_names(spark, tables_dir, "supplier", "s_name", f"{root}/rejected-s"),
                                "line", path)


NAMES_OVERWRITTEN_SQL = """
SELECT s_name AS line FROM supplier WHERE s_name IS NOT NULL
"""


def names_appended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write customer names as text lines, append supplier names, read back both."""
    root = work_path(spark, "names-append")
    path = f"{root}/lines"
    text_write_append(_names(spark, tables_dir, "customer", "c_name", f"{root}/rejected-c"), "line", path)
    return text_write_append(_names(spark, tables_dir, "supplier", "s_name", f"{root}/rejected-s"),
                             "line", path)


NAMES_APPENDED_SQL = """
SELECT c_name AS line FROM customer WHERE c_name IS NOT NULL
UNION ALL SELECT s_name FROM supplier WHERE s_name IS NOT NULL
"""
