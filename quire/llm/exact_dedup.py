"""Removing exact copies while only possible copies are shuffled.

Two Bloom filters, built with plain aggregates over 64-bit words. The first has
a bit for every text; a word that holds fewer set bits than texts has a bit hit
twice. The second, of fixed size and broadcast, holds the words found that way.
Rows that miss it are unique and pass straight through. The others are compared
by SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.bit_filter import bit, flag_possible, word
from quire.session import work_path
from quire.sources.tables import materialize

#: Words of the first filter. More texts than this fill it up: more rows are then compared, with the same result.
TEXT_WORDS = 2**36


def possible_copies(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with ``maybe_copy``: false only where no other row has the same ``text``."""
    hashed = F.xxhash64(text)
    repeated = (docs.select(word(hashed, TEXT_WORDS).alias("word"), bit(hashed).alias("bit"))
                .groupBy("word").agg(F.bit_or("bit").alias("bits"), F.count("*").alias("texts"))
                .where(F.bit_count("bits") < F.col("texts")).select("word"))
    return flag_possible(docs, word(hashed, TEXT_WORDS), repeated, "maybe_copy")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows whose texts are equal form a group; null counts as the empty text. The
    row with the largest id stays (``kept``) and is named in ``keep_id``. Ids
    are taken to be unique: of rows equal in both text and id all stay. Columns
    of ``docs`` that have the names of the new ones are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.drop("keep_id", "group_size", "kept", "text_sha256", "maybe_copy")
    tested = possible_copies(docs, text).withColumn("text_sha256", F.sha2(text, 256))
    alone = tested.where(~F.col("maybe_copy")).withColumns(
        {"keep_id": F.col(id_col), "group_size": F.lit(1).cast("long")})
    maybe = tested.where("maybe_copy")
    # Stored, so that the join below reads both sides afresh and can split a group that holds many rows.
    groups = materialize(
        maybe.groupBy("text_sha256").agg(F.max(id_col).alias("keep_id"), F.count("*").alias("group_size")),
        work_path(docs.sparkSession, "copies"))
    return (alone.unionByName(maybe.join(groups, "text_sha256"))
            .withColumn("kept", F.col("keep_id").eqNullSafe(F.col(id_col)))
            .select(*docs.columns, "keep_id", "group_size", "kept", "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row with a larger id has too."""
    return mark_copies(docs, id_col, text_col).where("kept").select(*docs.columns)
