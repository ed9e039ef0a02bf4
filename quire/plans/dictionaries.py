"""Jobs over dictionary assignment logs and parallel key/value lists.

A dictionary's final value for a key is the one assigned with the greatest
``seq``; a null value is a value. Keys compare exactly (case, white space and
the empty string matter). A few dictionaries are very large, so everything is
keyed by (dictionary, key) and reduced with partial aggregates; no dictionary
is ever gathered into one row or one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quire.functions.nested import last_position_per_key
from quire.operators.ordered import number_in_chunks
from quire.operators.quarantine import store_rejected
from quire.operators.rows import latest_by
from quire.session import work_path
from quire.sources.tables import read_table


def entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dict_entries")


def final_entries(log: DataFrame) -> DataFrame:
    """One row per (dict_id, k) with its last assigned value and that ``seq``."""
    return latest_by(log, ["dict_id", "k"], ["seq"], ["v", "seq"]).select("dict_id", "k", "v", "seq")


def dictionary_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final content of every dictionary from its assignment log."""
    return final_entries(entries(spark, tables_dir))


FINAL_ENTRIES_SQL = """
SELECT dict_id, k, arg_max_null(v, seq) AS v, max(seq) AS seq FROM dict_entries GROUP BY dict_id, k
"""


def dictionary_invert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every final dictionary inverted: value to key, the key assigned last winning.

    Keys whose final value is null are left out.
    """
    final = final_entries(entries(spark, tables_dir)).where(F.col("v").isNotNull())
    return latest_by(final, ["dict_id", "v"], ["seq"], ["k"]).select("dict_id", "v", "k")


INVERTED_SQL = f"""
SELECT dict_id, v, arg_max(k, seq) AS k FROM ({FINAL_ENTRIES_SQL}) WHERE v IS NOT NULL GROUP BY dict_id, v
"""

LOOKUP_KEY = "drink"


def dictionary_lookup(spark: SparkSession, tables_dir: str, key: str = LOOKUP_KEY) -> DataFrame:
    """The final value of one key in every dictionary that holds it.

    The key filter is pushed below the aggregate and into the scan. Dictionaries
    without the key are stored aside, not given a null.
    """
    log = entries(spark, tables_dir)
    found = final_entries(log.where(F.col("k") == key)).select("dict_id", "v")
    all_ids = log.select("dict_id").distinct()
    store_rejected(all_ids.join(found.select("dict_id"), "dict_id", "left_anti"),
                   work_path(spark, "dictionary-lookup-rejected"), "key_missing")
    return found


LOOKUP_SQL = """
SELECT dict_id, arg_max_null(v, seq) AS v FROM dict_entries WHERE k = 'drink' GROUP BY dict_id
"""


def parallel_lists_to_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zip key and value lists into (key, value) rows, the last duplicate key winning.

    Pairs whose value list is null or shorter than the key list are stored
    aside; surplus values are ignored and null keys skipped. The winners are
    found inside each row by sorting (key, position) pairs, so no shuffle runs.
    """
    lists = read_table(spark, tables_dir, "key_lists")
    ok = F.col("vs").isNotNull() & (F.size("vs") >= F.size("ks"))
    store_rejected(lists.where(~F.coalesce(ok, F.lit(False))),
                   work_path(spark, "parallel-lists-rejected"), "too_few_values")
    accepted = lists.where(ok)
    winners = accepted.select("pair_id", "vs", F.explode(last_position_per_key("ks")).alias("w"))
    return winners.select("pair_id", F.col("w.k").alias("k"),
                          F.element_at("vs", F.col("w.pos") + 1).alias("v"),
                          F.col("w.pos").cast("int").alias("pos"))


PARALLEL_LISTS_SQL = """
SELECT pair_id, k, vs[max(pos) + 1] AS v, CAST(max(pos) AS INTEGER) AS pos
FROM (SELECT pair_id, vs, unnest(ks) AS k, generate_subscripts(ks, 1) - 1 AS pos
      FROM key_lists WHERE vs IS NOT NULL AND len(vs) >= len(ks))
WHERE k IS NOT NULL
GROUP BY pair_id, k, vs
"""


def dictionary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dictionary: assignments, distinct keys, keys whose final value is null,
    and assignments overwritten by a later one.

    Two partial aggregates (per key, then per dictionary), so the very large
    dictionaries are reduced on every task before they are shuffled.
    """
    log = entries(spark, tables_dir)
    # seq is unique within a dictionary, so a key's last assignment is the one
    # with the greatest seq. max_by keeps a boolean and a long per key, a hash
    # aggregate, where a maximum over struct(seq, v) would sort every task.
    per_key = log.groupBy("dict_id", "k").agg(
        F.count(F.lit(1)).alias("n"), F.max_by(F.col("v").isNull(), "seq").alias("last_is_null"))
    return per_key.groupBy("dict_id").agg(
        F.sum("n").cast("bigint").alias("n_assignments"),
        F.count(F.lit(1)).cast("bigint").alias("n_keys"),
        F.sum(F.when(F.col("last_is_null"), 1).otherwise(0)).cast("bigint").alias("n_null_values"),
        F.sum(F.col("n") - 1).cast("bigint").alias("n_overwritten"))


DICTIONARY_STATS_SQL = """
SELECT dict_id, CAST(sum(n) AS BIGINT) AS n_assignments, CAST(count(*) AS BIGINT) AS n_keys,
  CAST(sum(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_null_values,
  CAST(sum(n - 1) AS BIGINT) AS n_overwritten
FROM (SELECT dict_id, k, count(*) AS n, arg_max_null(v, seq) AS v FROM dict_entries GROUP BY dict_id, k)
GROUP BY dict_id
"""


# Width, in ``seq`` values, of the chunks a key's assignments are numbered in.
CHANGE_CHUNK = 4096


def dictionary_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The assignments that change a key's value, with the value they replace.

    Per (dict_id, k), assignments are taken in (seq, entry_id) order. The
    first one counts with a null ``prev_entry_id``; a later one counts when
    its value differs from the previous assignment's (null-safely: a null
    after a value is a change, a null after a null is not). Re-assigning the
    same value is left out, so the result is an audit log of real changes.
    A key may hold a large share of a dictionary's assignments, so neighbours
    are found with ``number_in_chunks`` over ranges of ``seq`` on separate
    tasks, not with a window over the whole key.
    """
    log = entries(spark, tables_dir).select("dict_id", "k", "entry_id", "seq", "v")
    numbered = number_in_chunks(log, ["dict_id", "k"], ["seq", "entry_id"],
                                F.floor(F.col("seq") / CHANGE_CHUNK),
                                next_cols=["entry_id", "seq", "v"])
    fields = ["entry_id", "seq", "v", "prev_entry_id", "prev_v"]
    first = F.when(F.col("position") == 1, F.struct(
        "entry_id", "seq", "v", F.lit(None).cast("bigint").alias("prev_entry_id"),
        F.lit(None).cast("string").alias("prev_v")))
    changed = F.when(F.col("has_next") & ~F.col("next_v").eqNullSafe(F.col("v")), F.struct(
        F.col("next_entry_id").alias("entry_id"), F.col("next_seq").alias("seq"),
        F.col("next_v").alias("v"), F.col("entry_id").alias("prev_entry_id"), F.col("v").alias("prev_v")))
    emitted = numbered.select("dict_id", "k", F.explode(F.array_compact(F.array(first, changed))).alias("_e"))
    return emitted.select("dict_id", "k", *[F.col(f"_e.{f}").alias(f) for f in fields])


DICTIONARY_CHANGES_SQL = """
SELECT dict_id, k, entry_id, seq, v, prev_entry_id, prev_v FROM (
  SELECT dict_id, k, entry_id, seq, v,
    lag(entry_id) OVER w AS prev_entry_id, lag(v) OVER w AS prev_v, row_number() OVER w AS n
  FROM dict_entries
  WINDOW w AS (PARTITION BY dict_id, k ORDER BY seq, entry_id))
WHERE n = 1 OR v IS DISTINCT FROM prev_v
"""
