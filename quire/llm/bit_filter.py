"""A Bloom filter of bounded size, in plain columns, that spares rows a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter has at most this many rows of 64 bits, whatever it is built from, so it can be broadcast.
WORDS = 2**20


def bit(hashed: Column) -> Column:
    """A long in which the bit is set that the lowest six bits of ``hashed`` name."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), hashed.bitwiseAND(F.lit(63)).cast("int"))


def word(hashed: Column, words: int) -> Column:
    """Which of ``words`` longs holds the bit of ``hashed``."""
    return F.pmod(F.shiftright(hashed, 6), F.lit(words))


def flag_possible(rows: DataFrame, value: Column, members: DataFrame, flag: str) -> DataFrame:
    """``rows`` with a boolean ``flag``, false only where ``value`` is not in ``members``.

    ``members`` has one column of the type of ``value``. The more members there
    are, the more other rows are flagged too. A null value is never flagged.
    """
    hashed = F.xxhash64(members[members.columns[0]])
    bits = (members.select(word(hashed, WORDS).alias("_word"), bit(hashed).alias("_bit"))
            .groupBy("_word").agg(F.bit_or("_bit").alias("_bits")))
    own = F.xxhash64(value)
    found = F.coalesce(F.col("_bits").bitwiseAND(bit(own)) != 0, F.lit(False)) & value.isNotNull()
    return (rows.join(F.broadcast(bits), word(own, WORDS) == F.col("_word"), "left")
            .withColumn(flag, found).drop("_word", "_bits"))
