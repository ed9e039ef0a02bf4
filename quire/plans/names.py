"""Jobs over nested name lists: flattening with positions and occurrence filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quire.functions.text import count_occurrences
from quire.operators.rows import flatten_positions
from quire.sources.tables import read_table


def flatten_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per name of each nested list, numbered from 0 across its groups."""
    lists = read_table(spark, tables_dir, "name_lists")
    return flatten_positions(lists, ["list_id"], "names", "pos", "name")


FLATTENED_SQL = """
SELECT list_id, CAST(generate_subscripts(a, 1) - 1 AS INTEGER) AS pos, unnest(a) AS name
FROM (SELECT list_id, flatten(list_filter(names, lambda g: g IS NOT NULL)) AS a
      FROM name_lists WHERE names IS NOT NULL)
"""


def names_with_two_e(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened names holding exactly two 'e' (case-sensitive); repeats stay."""
    flat = flatten_nested(spark, tables_dir)
    return flat.where(count_occurrences("name", "e") == 2)


NAMES_WITH_TWO_E_SQL = f"""
SELECT * FROM ({FLATTENED_SQL}) WHERE length(name) - length(replace(name, 'e', '')) = 2
"""


def name_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name: its occurrences across all nested lists and how many lists hold it.

    Names compare exactly (case included); null names are not counted. Two
    partial aggregates, per (name, list) and then per name, so a name found in
    a large share of all lists is reduced on every task before its shuffle.
    """
    flat = flatten_nested(spark, tables_dir).where(F.col("name").isNotNull())
    per_list = flat.groupBy("name", "list_id").agg(F.count(F.lit(1)).alias("n"))
    return per_list.groupBy("name").agg(F.sum("n").cast("bigint").alias("n_occurrences"),
                                        F.count(F.lit(1)).cast("bigint").alias("n_lists"))


NAME_FREQUENCIES_SQL = f"""
SELECT name, CAST(count(*) AS BIGINT) AS n_occurrences, CAST(count(DISTINCT list_id) AS BIGINT) AS n_lists
FROM ({FLATTENED_SQL}) WHERE name IS NOT NULL GROUP BY name
"""
