"""Jobs over integer inputs: multiples, exact squares and sums, labels and parity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quire.functions.numeric import exact_square, multiple_of, parity_of_digits, range_sum
from quire.functions.text import concat_text
from quire.sources.tables import read_table

K = 3
# Messages for an even and for an odd number.
EVEN_SUFFIX, ODD_SUFFIX = "为偶数", "为奇数"


def numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "numbers")


def multiples_of_three(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inputs that are multiples of three (negatives and 0 included)."""
    return numbers(spark, tables_dir).where(multiple_of("n", K)).select("num_id", "n")


MULTIPLES_SQL = """
SELECT num_id, n FROM numbers WHERE n % 3 = 0
"""


def squares_of_multiples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multiples of three with their exact squares."""
    m = multiples_of_three(spark, tables_dir)
    return m.select("num_id", "n", exact_square("n").alias("sq"))


SQUARES_SQL = """
SELECT num_id, n, CAST(CAST(n AS HUGEINT) * CAST(n AS HUGEINT) AS DECIMAL(38,0)) AS sq
FROM numbers WHERE n % 3 = 0
"""


def item_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'item' followed by each input in decimal; null inputs give null."""
    return numbers(spark, tables_dir).select("num_id", concat_text(F.lit("item"), "n").alias("tag"))


ITEM_TAGS_SQL = """
SELECT num_id, 'item' || n AS tag FROM numbers
"""


def triangular_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 + 2 + ... + n for every input, exact; 0 below 1."""
    return numbers(spark, tables_dir).select("num_id", "n", range_sum("n").alias("total"))


TRIANGULAR_SQL = """
SELECT num_id, n,
  CAST(CASE WHEN n < 1 THEN 0 ELSE CAST(n AS HUGEINT) * (CAST(n AS HUGEINT) + 1) // 2 END AS DECIMAL(38,0)) AS total
FROM numbers
"""


def parity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Even or odd for each well-formed decimal digit string, with its message."""
    n = numbers(spark, tables_dir)
    parity = parity_of_digits("digits")
    line = F.concat("digits", F.when(parity == "even", F.lit(EVEN_SUFFIX))
                    .when(parity == "odd", F.lit(ODD_SUFFIX)))
    return n.select("num_id", "digits", parity.alias("parity"), line.alias("line"))


PARITY_SQL = """
SELECT num_id, digits,
  CASE WHEN regexp_full_match(digits, '-?[0-9]+')
       THEN CASE WHEN right(digits, 1) IN ('0', '2', '4', '6', '8') THEN 'even' ELSE 'odd' END END AS parity,
  CASE WHEN regexp_full_match(digits, '-?[0-9]+')
       THEN digits || CASE WHEN right(digits, 1) IN ('0', '2', '4', '6', '8') THEN '为偶数' ELSE '为奇数' END
  END AS line
FROM numbers
"""
