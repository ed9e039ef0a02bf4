"""Jobs over logged function calls: positional ``args`` and keyword ``kwargs``.

Argument lists may be null, empty, hold nulls or values near 2^62, so sums are
exact ``decimal(38,0)``. Keyword names compare exactly ('drink' is not 'Drink').
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quire.functions.nested import (array_sum, array_sum_present, count_present, element_at0,
                                    has_key, invert_map)
from quire.functions.text import concat_text
from quire.operators.quarantine import quarantine
from quire.session import work_path
from quire.sources.tables import read_table


def calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "call_args")


def open_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'打开' (open) followed by each call's function name."""
    return calls(spark, tables_dir).select("call_id", concat_text(F.lit("打开"), "fn_name").alias("msg"))


OPEN_MESSAGES_SQL = """
SELECT call_id, '打开' || fn_name AS msg FROM call_args
"""


def he_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact total of the positional arguments of every 'he' call."""
    c = calls(spark, tables_dir).where(F.col("fn_name") == "he")
    return c.select("call_id", array_sum("args").alias("total"))


HE_TOTALS_SQL = """
SELECT call_id,
  CASE WHEN args IS NULL OR list_has_any(list_transform(args, lambda x: x IS NULL), [true]) THEN NULL
       ELSE CAST(coalesce(list_sum(list_transform(args, lambda x: CAST(x AS HUGEINT))), 0) AS DECIMAL(38,0))
  END AS total
FROM call_args WHERE fn_name = 'he'
"""


def totals_per_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact total and count of all non-null positional arguments per function name.

    Each call is first reduced to its own sum and count inside the row, then a
    partial aggregate per name combines them: no explode, and a hot name is
    reduced on every task before the shuffle.
    """
    c = calls(spark, tables_dir)
    per_call = c.select("fn_name", array_sum_present("args").alias("s"), count_present("args").alias("n"))
    return per_call.groupBy("fn_name").agg(
        F.sum("s").cast("decimal(38,0)").alias("total"), F.sum("n").cast("bigint").alias("n_values"))


TOTALS_PER_FUNCTION_SQL = """
SELECT fn_name, CAST(coalesce(sum(CAST(x AS HUGEINT)), 0) AS DECIMAL(38,0)) AS total,
  CAST(count(x) AS BIGINT) AS n_values
FROM (SELECT fn_name, unnest(CASE WHEN args IS NULL OR len(args) = 0 THEN [NULL] ELSE args END) AS x
      FROM call_args)
GROUP BY fn_name
"""


def drink_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'drink' keyword and first positional argument of each call.

    Calls without the keyword, or without any positional argument, are stored
    aside instead of getting nulls.
    """
    c = calls(spark, tables_dir)
    ok = has_key("kwargs", "drink") & F.col("args").isNotNull() & (F.size("args") >= 1)
    accepted = quarantine(c, ok, work_path(spark, "drink-lookup-rejected"), "lookup_miss")
    return accepted.select("call_id", F.col("kwargs")["drink"].alias("drink"),
                           element_at0("args", 0).alias("first_arg"),
                           F.size("args").cast("int").alias("n_args"))


DRINK_LOOKUP_SQL = """
SELECT call_id, kwargs['drink'] AS drink, args[1] AS first_arg, CAST(len(args) AS INTEGER) AS n_args
FROM call_args
WHERE kwargs IS NOT NULL AND map_contains(kwargs, 'drink') AND args IS NOT NULL AND len(args) >= 1
"""

D_DEFAULT = "5"


def num_bindings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bind each 'num' call: a, b, c, the remaining arguments, and keyword d (default '5').

    Calls with fewer than three positional arguments are stored aside.
    """
    c = calls(spark, tables_dir).where(F.col("fn_name") == "num")
    ok = F.col("args").isNotNull() & (F.size("args") >= 3)
    accepted = quarantine(c, ok, work_path(spark, "num-bindings-rejected"), "too_few_args")
    return accepted.select(
        "call_id", element_at0("args", 0).alias("a"), element_at0("args", 1).alias("b"),
        element_at0("args", 2).alias("c"),
        F.slice("args", 4, F.greatest(F.size("args") - 3, F.lit(0))).alias("rest"),
        F.when(has_key("kwargs", "d"), F.col("kwargs")["d"]).otherwise(F.lit(D_DEFAULT)).alias("d"))


NUM_BINDINGS_SQL = """
SELECT call_id, args[1] AS a, args[2] AS b, args[3] AS c, args[4:] AS rest,
  CASE WHEN kwargs IS NOT NULL AND map_contains(kwargs, 'd') THEN kwargs['d'] ELSE '5' END AS d
FROM call_args WHERE fn_name = 'num' AND args IS NOT NULL AND len(args) >= 3
"""


def inverted_kwargs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each call's keyword map inverted: values become keys, the last entry winning.

    Entries with null values are left out. The inversion runs inside the row in
    ``O(n log n)``; keyword maps are per call and small.
    """
    c = calls(spark, tables_dir)
    return c.select("call_id", invert_map("kwargs").alias("inverted"))


def kwargs_key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword name folded to lower case without surrounding spaces, its spellings.

    Keyword lookups here compare names exactly; this report shows what a
    case-insensitive lookup would merge: how often the folded name is used,
    in how many spellings, the most used spelling (ties to the smallest), and
    how many calls hold two or more spellings of it, which such a lookup could
    not tell apart. Rows are counted as delivered.

    Both branches aggregate inside each task before they shuffle: a name used
    by a third of all calls sends one partial row per spelling and task, and
    the per-call spelling count is spread by call id, shuffled once.
    """
    entries = (calls(spark, tables_dir)
               .select("call_id", F.explode(F.map_keys("kwargs")).alias("spelling"))
               .withColumn("key", F.lower(F.trim("spelling"))))
    spellings = (entries.groupBy("key", "spelling").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("key").agg(
                     F.sum("n").alias("n_uses"),
                     F.count(F.lit(1)).alias("n_spellings"),
                     F.min_by("spelling", F.struct(-F.col("n"), F.col("spelling"))).alias("top_spelling")))
    # Partitioned by call id, the distinct spellings and their count per
    # (call, name) are found without a further shuffle of every entry.
    colliding = (entries.repartition("call_id")
                 .groupBy("call_id", "key").agg(F.count_distinct("spelling").alias("k"))
                 .where(F.col("k") > 1).groupBy("key").agg(F.count(F.lit(1)).alias("n_colliding_calls")))
    return (spellings.join(colliding, "key", "left")
            .select("key", "n_uses", "n_spellings", "top_spelling",
                    F.coalesce("n_colliding_calls", F.lit(0)).alias("n_colliding_calls")))


KWARGS_KEY_VARIANTS_SQL = """
WITH e AS (
  SELECT call_id, k AS spelling, lower(trim(k)) AS key
  FROM (SELECT call_id, unnest(map_keys(kwargs)) AS k FROM call_args)),
s AS (SELECT key, spelling, count(*) AS n FROM e GROUP BY key, spelling),
c AS (
  SELECT key, count(*) AS n_colliding_calls
  FROM (SELECT call_id, key FROM e GROUP BY call_id, key HAVING count(DISTINCT spelling) > 1)
  GROUP BY key)
SELECT s.key, CAST(sum(n) AS BIGINT) AS n_uses, count(*) AS n_spellings,
  first(spelling ORDER BY n DESC, spelling) AS top_spelling,
  coalesce(any_value(c.n_colliding_calls), 0) AS n_colliding_calls
FROM s LEFT JOIN c ON s.key = c.key
GROUP BY s.key
"""
