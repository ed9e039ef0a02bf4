"""Chat training text from reply trees.

Messages form trees: each replies to another one or starts a conversation. A
path from a root to a leaf is one conversation. Paths are found with self-joins
that double their reach each time, ranked by score, and written in a template
whose control strings cannot be forged by the text of a message.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import work_path
from quire.sources.tables import materialize

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: Strings that chat templates in use treat as control; a message that holds one gets a backslash before it.
CONTROL_STRINGS = (TURN_START, TURN_END, "<|endoftext|>", "<|system|>", "<|user|>", "<|assistant|>",
                   "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = "|".join(re.sub(r"([|\[\]])", r"\\\1", text) for text in CONTROL_STRINGS)


def escape_controls(text: Column) -> Column:
    """``text`` with one more backslash before each control string and the backslashes before it."""
    return F.regexp_replace(text, rf"(\\*(?:{_CONTROL}))", r"\\$1")


def unescape_controls(text: Column) -> Column:
    """The text that ``escape_controls`` was given."""
    return F.regexp_replace(text, rf"\\(\\*(?:{_CONTROL}))", "$1")


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """``tree_id``, ``leaf_id``, ``node_id`` and ``height`` (steps above the leaf) for every path.

    ``messages`` has ``tree_id``, ``node_id`` (unique in its tree) and
    ``parent_id``. A message whose parent is null or absent is a root. Fails if
    replies run in a circle.
    """
    spark = messages.sparkSession
    nodes = materialize(messages.select("tree_id", "node_id", "parent_id"), work_path(spark, "messages"))
    parents = nodes.select("tree_id", F.col("parent_id").alias("node_id")).where("node_id IS NOT NULL").distinct()
    paths = (nodes.join(parents, ["tree_id", "node_id"], "left_anti")
             .select("tree_id", F.col("node_id").alias("leaf_id"), "node_id", F.lit(0).cast("long").alias("height")))
    known = nodes.select("tree_id", F.col("node_id").alias("above"))
    steps = materialize(nodes.select("tree_id", "node_id", F.col("parent_id").alias("above"))
                        .join(known, ["tree_id", "above"], "left_semi").select("tree_id", "node_id", "above"),
                        work_path(spark, "steps"))
    reach, most = 1, nodes.count()
    while not steps.isEmpty():
        if reach > most:
            raise ValueError("replies run in a circle")
        further = paths.join(steps, ["tree_id", "node_id"]).select(
            "tree_id", "leaf_id", F.col("above").alias("node_id"), (F.col("height") + reach).alias("height"))
        paths = materialize(paths.unionByName(further), work_path(spark, "paths"))
        next_steps = steps.select("tree_id", F.col("node_id").alias("above"), F.col("above").alias("top"))
        steps = materialize(steps.join(next_steps, ["tree_id", "above"])
                            .select("tree_id", "node_id", F.col("top").alias("above")), work_path(spark, "steps"))
        reach *= 2
    return paths


def best_paths(paths: DataFrame, messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """The ``per_tree`` paths of each tree with the highest mean ``score``, ties to the smaller leaf."""
    scored = (paths.join(messages.select("tree_id", "node_id", "score"), ["tree_id", "node_id"])
              .groupBy("tree_id", "leaf_id").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("path_score")))
    order = Window.partitionBy("tree_id").orderBy(F.desc("path_score"), "leaf_id")
    chosen = scored.withColumn("path_rank", F.row_number().over(order)).where(F.col("path_rank") <= per_tree)
    return paths.join(chosen, ["tree_id", "leaf_id"])


def format_conversations(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """One row per chosen path: ``tree_id``, ``leaf_id``, ``path_rank``, ``formatted`` and ``loss_spans``.

    ``messages`` has ``tree_id``, ``node_id``, ``parent_id``, ``score``,
    ``role`` and ``text``; other columns are left out. Null roles, texts and
    scores count as empty or 0, line breaks in a role as spaces. ``loss_spans``
    lists the start and end (exclusive, in characters of ``formatted``) of the
    assistant's texts, the only ones to learn from.
    """
    chosen = best_paths(root_to_leaf_paths(messages), messages, per_tree)
    role = F.regexp_replace(F.coalesce("role", F.lit("")), r"[\r\n]", " ")
    turns = (chosen.join(messages.select("tree_id", "node_id", "role", "text"), ["tree_id", "node_id"])
             .withColumn("head", F.concat(F.lit(TURN_START), escape_controls(role), F.lit("\n")))
             .withColumn("body", escape_controls(F.coalesce("text", F.lit("")))))
    turn = F.concat("head", "body", F.lit(f"\n{TURN_END}\n"))
    before = (Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("height"))
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.coalesce(F.sum(F.length(turn)).over(before), F.lit(0)) + F.length("head")
    placed = turns.select(
        "tree_id", "leaf_id", "path_rank",
        F.struct((-F.col("height")).alias("depth"), turn.alias("turn"), (F.col("role") == "assistant").alias("learn"),
                 start.cast("int").alias("start"), (start + F.length("body")).cast("int").alias("end")).alias("t"))
    grouped = (placed.groupBy("tree_id", "leaf_id", "path_rank")
               .agg(F.sort_array(F.collect_list("t")).alias("turns")))
    return grouped.select(
        "tree_id", "leaf_id", "path_rank", F.array_join("turns.turn", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t.learn),
                    lambda t: F.struct(t.start.alias("start"), t.end.alias("end"))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    ended = F.split(formatted, r"\n<\|im_end\|>\n")
    turn = F.slice(ended, F.lit(1), F.size(ended) - 1)

    def parts(text: Column) -> Column:
        head = F.substring_index(text, "\n", 1)
        return F.struct(
            unescape_controls(F.substring(head, F.lit(len(TURN_START) + 1), F.length(head))).alias("role"),
            unescape_controls(F.substring(text, F.length(head) + 2, F.length(text))).alias("text"))

    return F.transform(turn, parts)


def read_loss_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask as they were before escaping."""
    return F.transform(spans, lambda s: unescape_controls(F.substring(formatted, s.start + 1, s.end - s.start)))


def turns_as_messages(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Messages of conversations stored as rows with ``turn``, ``role`` and ``text``: each replies to the one before.

    Null turns come last; rows with one turn follow each other by role and text.
    """
    order = Window.partitionBy(id_col).orderBy(F.asc_nulls_last("turn"), "role", "text")
    number = F.row_number().over(order).cast("long")
    return (turns.select(F.col(id_col).alias("tree_id"), number.alias("node_id"), "role", "text")
            .withColumn("parent_id", F.when(F.col("node_id") > 1, F.col("node_id") - 1))
            .withColumn("score", F.lit(0.0)))
