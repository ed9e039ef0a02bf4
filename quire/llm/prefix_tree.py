"""The tree of shared beginnings of conversations.

A node stands for a distinct sequence of first turns. Conversations are first
grouped by digests at the ends of blocks of ``BLOCK`` turns. Where a whole group
goes through a block together, one of them speaks for all in it; single turns
are compared only inside blocks in which a group parts.

Every node is named by the smallest conversation in it. A conversation that
names a node also names those below it on its own path, so the nodes form
chains, and sums over subtrees need as many steps as the logarithm of the
number of chains that hang one below the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.ordered import join_carry, number_in_chunks
from quire.session import work_path
from quire.sources.tables import materialize

#: Turns in a block.
BLOCK = 8
#: A window runs over so many rows of a conversation at most; longer ones are put together from such stretches.
STRETCH = 1_000
WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class PrefixTree:
    """``nodes``, and ``ends``: each ``member`` with the node at which it ends."""

    nodes: DataFrame
    ends: DataFrame


def running(rows: DataFrame, order: str, total: Callable[[str], Column], combine: Callable[[Column, Column], Column],
            names: dict[str, str]) -> DataFrame:
    """``rows`` with the ``total`` of each column in ``names`` up to each row of its conversation, under a new name.

    ``order`` is a whole number, unique in the conversation. Negative ones run backwards from the end.
    """
    rows = rows.withColumn("_stretch", F.floor(F.col(order) / STRETCH))
    before = Window.partitionBy("conv_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = rows.groupBy("conv_id", "_stretch").agg(*[total(c).alias(f"_{c}") for c in names])
    carry = stretches.select("conv_id", "_stretch", *[
        F.coalesce(total(f"_{c}").over(before), F.lit(0)).alias(f"_{c}") for c in names])
    within = (Window.partitionBy("conv_id", "_stretch").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (join_carry(rows, carry, ["conv_id", "_stretch"])
            .withColumns({new: combine(F.col(f"_{c}"), total(c).over(within)) for c, new in names.items()})
            .drop("_stretch", *[f"_{c}" for c in names]))


def exclusive_or(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def turn_blocks(turns: DataFrame) -> DataFrame:
    """One row for each block of a conversation, with the digests before it and of all turns in it.

    The digest of a sequence is the exclusive or of 128-bit hashes of its turns and their places.
    """
    texts = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    numbered = number_in_chunks(texts, ["conv_id"], ["turn", "role", "text"], F.floor(F.col("turn") / STRETCH), "depth")
    hashed = numbered.select(
        "conv_id", "depth", F.expr(f"(depth - 1) div {BLOCK}").alias("block"), F.xxhash64("depth", "role", "text").alias("d1"),
        F.xxhash64(F.lit(1), "depth", "role", "text").alias("d2"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"), (~F.col("has_next")).alias("last"))
    within = (Window.partitionBy("conv_id", "block").orderBy("depth")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    turn = F.struct("depth", "d1", "d2", "r1", "r2", "words")
    blocks = (hashed.withColumns({"r1": F.bit_xor("d1").over(within), "r2": F.bit_xor("d2").over(within)})
              .groupBy("conv_id", "block")
              .agg(F.bit_xor("d1").alias("t1"), F.bit_xor("d2").alias("t2"), F.max("last").alias("last"),
                   (F.count("*") == BLOCK).alias("full"), F.collect_list(turn).alias("turns")))
    ended = running(blocks, "block", F.bit_xor, exclusive_or, {"t1": "end1", "t2": "end2"})
    return ended.withColumns({"start1": exclusive_or(F.col("end1"), F.col("t1")),
                              "start2": exclusive_or(F.col("end2"), F.col("t2"))})


def groups_at(digests: DataFrame, place: str) -> DataFrame:
    """``digests`` with its columns named for joining them to the ``start`` or ``end`` of a block."""
    return digests.select(F.col("p1").alias(f"{place}1"), F.col("p2").alias(f"{place}2"),
                          F.col("conv_id").alias(f"{place}_conv_id"), F.col("n_convs").alias(f"{place}_convs"))


def subtree_sums(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``n_children``, ``n_leaves`` and ``saved_words``, the last two over whole subtrees."""
    spark, sums = nodes.sparkSession, ("leaves", "saved")
    children = (nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count("*").alias("n_children")))
    nodes = materialize(
        nodes.join(children, ["conv_id", "depth"], "left").fillna(0, "n_children")
        .withColumns({"leaves": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("words")}),
        work_path(spark, "tree-nodes"))
    chains = materialize(
        nodes.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in sums],
                                     F.min(F.struct("depth", "parent_conv_id")).alias("top")), work_path(spark, "chains"))
    hung = chains.select("conv_id", F.col("top.parent_conv_id").alias("above"), (F.col("top.depth") - 1).alias("depth"))
    # Each step adds what stands within twice the distance below, and looks twice as far up.
    totals, steps = chains.select("conv_id", *sums), hung.where("above IS NOT NULL").select("conv_id", "above")
    while not steps.isEmpty():
        further = totals.join(steps, "conv_id").select(F.col("above").alias("conv_id"), *sums)
        totals = materialize(totals.unionByName(further).groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in sums]),
                             work_path(spark, "chain-totals"))
        next_steps = steps.select(F.col("conv_id").alias("above"), F.col("above").alias("top"))
        steps = materialize(steps.join(next_steps, "above").select("conv_id", F.col("top").alias("above")),
                            work_path(spark, "chain-steps"))
    below = (hung.join(totals, "conv_id").groupBy(F.col("above").alias("conv_id"), "depth")
             .agg(*[F.sum(c).alias(f"{c}_below") for c in sums]))
    rows = (nodes.join(below, ["conv_id", "depth"], "left").withColumn("up", -F.col("depth"))
            .withColumns({c: F.col(c) + F.coalesce(f"{c}_below", F.lit(0)) for c in sums}))
    return (running(rows, "up", F.sum, lambda a, b: a + b, {"leaves": "n_leaves", "saved": "saved_words"})
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTree:
    """The tree of the distinct beginnings of all conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    left out. Turns are put in order by ``turn``, null first, then role and
    text; null roles and texts count as empty. Rows without ``conv_id`` belong
    to no conversation. ``conversations`` may name further ones, by
    ``conv_id``, that have no turn and end at the root. Without any
    conversation there is no node.

    ``nodes`` has for each beginning ``conv_id``, the smallest conversation that
    has it, ``depth``, its number of turns, and ``parent_conv_id`` (null for the
    root); ``n_convs`` conversations that have it and ``n_children`` next
    turns; over the node and all below it ``n_leaves``, nodes without children, and
    ``saved_words``, the words that need not be read again when each beginning
    is read once. ``ends`` has ``conv_id``, ``depth`` and ``member``.
    """
    spark = turns.sparkSession
    blocks = materialize(turn_blocks(turns), work_path(spark, "turn-blocks"))
    members = blocks.where("block = 0").select("conv_id")
    turnless = None
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
        turnless = materialize(named.join(members, "conv_id", "left_anti"), work_path(spark, "turnless"))
        members = members.unionByName(turnless)
    count = [F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")]
    root = members.agg(*count).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("p1"), F.lit(0).cast("long").alias("p2"), "n_convs", "conv_id")
    groups = materialize(
        root.unionByName(blocks.where("full").groupBy(F.col("end1").alias("p1"), F.col("end2").alias("p2"))
                         .agg(*count).where("n_convs > 1")), work_path(spark, "block-groups"))
    joined = (blocks.join(groups_at(groups, "start"), ["start1", "start2"], "left")
              .join(groups_at(groups, "end"), ["end1", "end2"], "left")
              .fillna(1, ["start_convs", "end_convs"]))
    alone = F.col("start_convs") == 1
    together = alone | (F.col("full") & (F.col("start_convs") == F.col("end_convs")))
    speaks = alone | (F.col("conv_id") == F.col("end_conv_id"))
    straight = (joined.where(together & speaks).select("conv_id", "start_convs", F.explode("turns").alias("t"))
                .select("conv_id", "t.depth", F.col("start_convs").alias("n_convs"), "t.words",
                        F.col("conv_id").alias("parent_conv_id")))

    def digest(half: int) -> Column:
        return exclusive_or(F.col(f"start{half}"), F.col(f"t.r{half}"))

    parting = (joined.where(~together).select("conv_id", "start1", "start2", F.explode("turns").alias("t"))
               .groupBy(digest(1).alias("p1"), digest(2).alias("p2"))
               .agg(*count, *[F.max(f"t.{c}").alias(c) for c in ("depth", "words", "d1", "d2")]))
    parting = materialize(parting, work_path(spark, "parting-turns"))
    # Whoever is not in here is alone at its place, and names it.
    names = (groups.where("n_convs > 1").select("p1", "p2", F.col("conv_id").alias("name"))
             .unionByName(parting.where(f"n_convs > 1 AND depth % {BLOCK} != 0")
                          .select("p1", "p2", F.col("conv_id").alias("name"))))
    parents = parting.select("conv_id", "depth", "n_convs", "words", *[
        exclusive_or(F.col(f"p{half}"), F.col(f"d{half}")).alias(f"p{half}") for half in (1, 2)])
    parted = (parents.join(names, ["p1", "p2"], "left")
              .select("conv_id", "depth", "n_convs", "words", F.coalesce("name", "conv_id").alias("parent_conv_id")))
    top = groups.where("p1 = 0 AND p2 = 0").select(
        "conv_id", F.lit(0).cast("long").alias("depth"), "n_convs", F.lit(0).cast("long").alias("words"),
        F.lit(None).cast("long").alias("parent_conv_id"))
    nodes = materialize(top.unionByName(straight).unionByName(parted), work_path(spark, "beginnings"))

    last = blocks.where("last").select(F.col("end1").alias("p1"), F.col("end2").alias("p2"),
                                       F.array_max("turns.depth").alias("depth"), F.col("conv_id").alias("member"))
    if turnless is not None:
        zero = F.lit(0).cast("long")
        last = last.unionByName(turnless.select(zero.alias("p1"), zero.alias("p2"), zero.alias("depth"),
                                                F.col("conv_id").alias("member")))
    ends = last.join(names, ["p1", "p2"], "left").select(F.coalesce("name", "member").alias("conv_id"), "depth", "member")
    return PrefixTree(subtree_sums(nodes), ends)


def member_digests(ends: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` and ``ends_sha256``, a digest of the ids that end there, ascending and joined by commas.

    Ids are joined in parts on many tasks. The digest of a node then takes in
    its parts one after the other, so that no task holds the list of a node.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("member")), lambda x: x.cast("string")), ",")
    parts = (ends.groupBy("conv_id", "depth", F.floor(F.col("member") / 1000).alias("part")).agg(ids.alias("ids"))
             .repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
             .select("conv_id", "depth", "ids"))

    def digest(batches):
        node, found = None, None
        for batch in batches:
            rows = []
            for *own, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if own == node:
                    found.update(b"," + ids.encode())
                    continue
                if node:
                    rows.append((*node, found.hexdigest()))
                node, found = own, hashlib.sha256(ids.encode())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)],
                                                 names=["conv_id", "depth", "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, found.hexdigest())],
                                             names=["conv_id", "depth", "ends_sha256"])

    return parts.mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")
