"""Words of texts that are stored in pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from quire.functions.text import WHITE_SPACE
from quire.operators.ordered import join_carry


def word_positions(pieces: DataFrame, text_id: str, order: str, piece: str) -> DataFrame:
    """``text_id``, ``position`` and ``word`` for every word, numbered from 0 through each whole text.

    A text is its pieces in ``order`` with nothing between them, so a word may
    span any number of pieces. Words are parted by Unicode white space.

    Texts are never put together. A piece with white space has an edge before
    and after it and whole words between them; a piece without is all edge.
    The edges between two pieces with white space form a gap, which holds one
    word or none. Windows run over one small row per gap, not over texts, and
    ``(text_id, order)`` must be unique.
    """
    parts = F.split(piece, f"[{WHITE_SPACE}]+", -1)
    split = pieces.where(F.col(piece).isNotNull()).select(text_id, order, parts.alias("_parts"))
    broken = F.size("_parts") > 1
    small = split.select(text_id, order, broken.cast("int").alias("_broken"), F.greatest(F.size("_parts") - 2, F.lit(0))
                         .alias("_inner"), (F.element_at("_parts", 1) != "").alias("_first"),
                         (F.element_at("_parts", -1) != "").alias("_last"))
    before = Window.partitionBy(text_id).orderBy(F.asc_nulls_first(order)).rowsBetween(Window.unboundedPreceding, -1)
    numbered = small.withColumn("_gap", F.coalesce(F.sum("_broken").over(before), F.lit(0)))
    sides = F.array(F.struct(F.col("_gap").alias("gap"), F.col("_first").alias("word"), F.col("_inner").alias("inner")),
                    F.struct((F.col("_gap") + 1).alias("gap"), F.col("_last").alias("word"), F.lit(0).alias("inner")))
    gaps = (numbered.select(text_id, F.explode(F.slice(sides, F.lit(1), F.col("_broken") + 1)).alias("_s"))
            .groupBy(text_id, F.col("_s.gap").alias("_gap"))
            .agg(F.max(F.col("_s.word").cast("int")).alias("_word"), F.sum("_s.inner").alias("_inner")))
    earlier = Window.partitionBy(text_id).orderBy("_gap").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.col("_word") + F.col("_inner")).over(earlier), F.lit(0))
    starts = gaps.select(text_id, "_gap", start.cast("bigint").alias("_start"), "_word")

    placed = join_carry(split, numbered.select(text_id, order, "_gap"), [text_id, order])
    whole = (join_carry(placed.where(broken), starts, [text_id, "_gap"])
             .select(text_id, (F.col("_start") + F.col("_word")).alias("_start"),
                     F.posexplode(F.slice("_parts", F.lit(2), F.size("_parts") - 2)).alias("_at", "word"))
             .select(text_id, (F.col("_start") + F.col("_at")).alias("position"), "word"))
    edges = F.array(F.struct(F.col("_gap").alias("gap"), F.element_at("_parts", 1).alias("text")),
                    F.struct((F.col("_gap") + 1).alias("gap"), F.element_at("_parts", -1).alias("text")))
    joined = (placed.select(text_id, order, F.explode(F.slice(edges, F.lit(1), F.when(broken, 2).otherwise(1))).alias("_e"))
              .where("_e.text != ''").groupBy(text_id, F.col("_e.gap").alias("_gap"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(
                  F.col(order).isNotNull().alias("known"), F.col(order).alias("order"), F.col("_e.text").alias("text")))),
                  lambda e: e.text), "").alias("word")))
    return whole.unionByName(join_carry(joined, starts, [text_id, "_gap"])
                             .select(text_id, F.col("_start").alias("position"), "word"))
