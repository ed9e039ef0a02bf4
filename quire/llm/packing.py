"""Packing documents into token sequences of one length under a source mixture.

Every source is a queue of documents. Deficit round-robin serves them: each
source is granted its share of every token that leaves, and gives a document, or
a window's length of a long one, once its grants reach the middle of it. What
it gave too much or too little is carried on, also across windows and
partitions, so no source is ever off its grants by more than half of that.

The time at which a document leaves follows from its place in its queue. So the
order of all is a distributed sort of small rows, running sums give each its
place, and documents are cut only where a window ends.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.batches import texts, with_derived
from quire.llm.chunks import ChunkCache, ChunkEncoder, latin_pieces, split_words
from quire.llm.token_counts import load_tokenizer
from quire.session import ship_package, work_path
from quire.sources.tables import materialize


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> Callable[[str], bytes]:
    """Token ids of texts, 32 bits each. A worker keeps those of words from one task to the next."""
    encoder = ChunkEncoder(load_tokenizer(definition))
    words, pieces = ChunkCache(encoder), latin_pieces(definition)

    def encode(text: str) -> bytes:
        found = pieces(text) if pieces else None
        if found is None:
            return b"".join(map(words.__getitem__, split_words(text)))
        return b"".join(map(encoder.pieces.__getitem__, found))

    return encode


def tokenize_documents(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str,
                       source_col: str) -> DataFrame:
    """Ids of each document with its source and the tokens of that source before it in its partition."""
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
                       F.spark_partition_id().alias("part"))

    def start():
        encode, end, sent = text_encoder(shared.value), np.array([end_id], "<u4").tobytes(), {}

        def derive(batch):
            ids = [encode(text) + end for part in texts(batch.column("text")) for text in part]
            before = []
            for source, own in zip(batch.column("source").to_pylist(), ids, strict=True):
                before.append(sent.get(source, 0))
                sent[source] = before[-1] + len(own) // 4
            return [pa.array(ids, pa.binary()), pa.array([len(own) // 4 for own in ids], pa.int64()),
                    pa.array(before, pa.int64())]

        return derive

    return with_derived(rows, [T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
                               T.StructField("before", T.LongType())], start).drop("text")


def place_documents(stored: DataFrame, length: int, mixture: dict[str, float]) -> DataFrame:
    """``part``, ``source``, ``before`` of each document and its ``turns``: start, length and place among all tokens."""
    spark = stored.sparkSession
    parts = stored.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens"))
    by_source = Window.partitionBy("source")
    earlier = by_source.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    queues = materialize(
        parts.select("source", "part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("part_start"),
                     F.sum("tokens").over(by_source).alias("total")), work_path(spark, "queues"))
    favour = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in mixture.items() for x in pair]), F.col("source"))
                        if mixture else F.lit(None), F.lit(1.0))
    turn = F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(length).cast("long"))).alias("start")
    turns = (stored.join(queues, ["source", "part"]).select("part", "source", "before", "doc_tokens", "part_start", "total", turn)
             .withColumn("length", F.least(F.lit(length), F.col("doc_tokens") - F.col("start")))
             .withColumn("due", (F.col("part_start") + F.col("before") + F.col("start") + F.col("length") / 2)
                         / (F.col("total") * favour)))
    order = ["due", "source", "part", "before", "start"]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(turns.select(*order, "length").repartitionByRange(ranges, *order)
                         .withColumn("range", F.spark_partition_id()), work_path(spark, "turns"))
    # One row per range, whose number is set, so it can be broadcast.
    sums = ranged.groupBy("range").agg(F.sum("length").alias("tokens"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("range", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("range").orderBy(*order)
    place = F.col("offset") + F.sum("length").over(within) - F.col("length")
    return (ranged.join(F.broadcast(offsets), "range").withColumn("place", place)
            .groupBy("part", "source", "before").agg(F.collect_list(F.struct("start", "length", "place")).alias("turns")))


PIECE = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
    T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType())])


def last_edges(total: int, length: int) -> list[int]:
    """Where the sequences after the last full one begin and end: cut at powers of two, they need no padding."""
    rest = total % length
    edges = [total - rest]
    for bit in range(length.bit_length() - 1, -1, -1):
        if rest >> bit & 1:
            edges.append(edges[-1] + (1 << bit))
    return edges


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 4096,
                   mixture: dict[str, float] | None = None, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source") -> DataFrame:
    """The pieces of ``docs`` in sequences of ``length`` tokens (a power of two).

    Each row is a piece: ``doc_id``, ``start`` (tokens of its document before
    it), ``length``, ``ids`` (unsigned 32-bit little-endian), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Every token, with ``end_id``
    after each document, lies in one piece. Sequences are full; the tokens left
    at the end form shorter ones whose lengths are powers of two.

    ``mixture`` weighs sources, 1 for those not named, times their size: the
    default fills each window in the proportions of the corpus. A null or empty
    text is its ``end_id`` alone, null sources form one queue, an empty table
    gives no pieces, and repeated rows are packed each.
    """
    if length & (length - 1):
        raise ValueError("length must be a power of two")
    spark = docs.sparkSession
    stored = materialize(tokenize_documents(docs, tokenizer_path, end_id, id_col, text_col, source_col),
                         work_path(spark, "token-ids"))
    total = stored.agg(F.sum("doc_tokens")).first()[0]
    if not total:
        return spark.createDataFrame([], PIECE)
    ends, full = last_edges(total, length), total // length
    placed = stored.join(place_documents(stored, length, mixture or {}), ["part", "source", "before"])

    def cut(batches):
        for batch in batches:
            rows: list[tuple] = []
            for doc, ids, tokens, turns in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                for turn in turns:
                    start, left, place = turn["start"], turn["length"], turn["place"]
                    while left:
                        window = place // length if place < ends[0] else full + bisect_right(ends, place) - 1
                        begin, end = ((window * length, (window + 1) * length) if window < full else
                                      (ends[window - full], ends[window - full + 1]))
                        size = min(left, end - place)
                        rows.append((doc, start, size, ids[4 * start:4 * (start + size)], tokens, window, place - begin))
                        start, left, place = start + size, left - size, place + size
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, pa.binary() if name == "ids" else pa.int64())
                     for name, values in zip(PIECE.names, zip(*rows, strict=True), strict=True)], names=PIECE.names)

    ship_package(spark)
    return placed.select("doc_id", "ids", "doc_tokens", "turns").mapInArrow(cut, PIECE)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """One row per sequence: its ``ids`` in order, and the ``doc_ids`` and ``lengths`` of its pieces.

    A group holds one sequence, so its size is bounded by the sequence length.
    """
    piece = F.struct("offset", "doc_id", "length", "ids")
    ordered = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    return ordered.select(
        "sequence_id", F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p.length).alias("n_tokens"),
        F.col("pieces.doc_id").alias("doc_ids"), F.col("pieces.length").alias("lengths"),
        F.aggregate("pieces", F.lit("").cast("binary"), lambda ids, p: F.concat(ids, p.ids)).alias("ids"))
