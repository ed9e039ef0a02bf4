"""Near-duplicate groups by Jaccard similarity of word shingles.

Documents get a signature of 16-bit minimum hashes. Two signatures that differ
in few places are found by a multi-index: cut into chunks, some chunk holds at
most one difference as long as there are fewer than two per chunk in all, so an
index entry for every chunk with every single place left out brings the two
together. What the index connects is then compared on full shingle sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.batches import texts
from quire.llm.bit_filter import flag_possible
from quire.llm.components import connected_components
from quire.session import ship_package, work_path
from quire.sources.tables import materialize

#: The signature: so many chunks of so many hashes. Pairs with up to 2 * CHUNKS - 1 differing hashes are always met.
CHUNKS, PLACES = 9, 7
#: What one task compares at most: so many sets, and about so many shingles, from each of two blocks.
BLOCK_SETS, BLOCK_SHINGLES = 1_000, 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words in UTF-8, with A to Z in lower case."""

    def __missing__(self, word: bytes) -> int:
        value = int.from_bytes(hashlib.blake2b(word.lower(), digest_size=8).digest(), "little")
        if len(self) >= 1_000_000:
            self.clear()
        if len(word) <= 64:
            self[word] = value
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str, width: int, hashes: WordHashes) -> np.ndarray:
    """The sorted hashes of the distinct runs of ``width`` words; of all words if there are fewer.

    Words are parted by spaces and the ASCII controls from tab to carriage return.
    """
    words = text.encode().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = total * MIX + hashed[i:len(words) - width + 1 + i]
    return np.unique(mixed(total))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``CHUNKS * PLACES`` minimum hashes, cut to 16 bits, for each non-empty set."""
    values = np.concatenate(sets)
    starts = np.cumsum([0] + [len(own) for own in sets[:-1]])
    factors = mixed(np.arange(1, CHUNKS * PLACES + 1, dtype=np.uint64)) | np.uint64(1)
    least = [np.minimum.reduceat(values * factor, starts) for factor in factors]
    return (mixed(np.stack(least, 1)) & np.uint64(0xFFFF)).astype("<u2")


def describe_sets(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets) and ``signature`` of each row."""
    ship_package(docs.sparkSession)

    def describe(batches):
        hashes = WordHashes()
        for batch in batches:
            start = 0
            for part in texts(batch.column(1), 500):
                sets = [shingle_set(text, width, hashes) for text in part]
                full = [own for own in sets if len(own)]
                found = iter(signatures(full)) if full else iter(())
                ids = [hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None for own in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(part)), pa.array([len(own) for own in sets], pa.int64()),
                     pa.array(ids, pa.binary()),
                     pa.array([next(found).tobytes() if len(own) else None for own in sets], pa.binary())],
                    names=["doc_id", "n_shingles", "set_id", "signature"])
                start += len(part)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        describe, "doc_id long, n_shingles long, set_id binary, signature binary")


def index_links(sets: DataFrame) -> DataFrame:
    """``a`` and ``b``: each set with the first one of every index entry that it shares."""
    def place(first: int, count: int) -> Column:
        return F.substring("signature", 2 * first + 1, 2 * count)

    entries = [F.xxhash64(F.lit(chunk * PLACES + out), place(chunk * PLACES, out),
                          place(chunk * PLACES + out + 1, PLACES - 1 - out))
               for chunk in range(CHUNKS) for out in range(PLACES)]

    def link(batches):
        """Rows come sorted by entry, so that only the first set of the current one is remembered."""
        entry, first = None, None
        for batch in batches:
            keys, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if not len(keys):
                continue
            begins = np.append(entry is None or keys[0] != entry, keys[1:] != keys[:-1])
            at = np.cumsum(begins)
            firsts = np.append(0 if first is None else first, ids[begins])[at]
            entry, first = keys[-1], firsts[-1]
            other = firsts != ids
            pairs = np.unique(np.stack([firsts[other], ids[other]], 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return (sets.select(F.explode(F.array(*entries)).alias("entry"), "doc_id")
            .repartition("entry").sortWithinPartitions("entry")
            .mapInArrow(link, "a long, b long").distinct())


def similar_links(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, threshold: float) -> list[tuple]:
    """Links that connect all sets with at least ``threshold`` similarity, none within a group twice.

    ``side`` is 0 or 1 for sets of two different blocks, compared across only,
    and 2 where all are compared. Sets already connected are not compared again.
    """
    group, links = np.arange(len(ids)), []
    sizes = np.array([len(own) for own in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(codes.max() + 1, np.int32)
    for i in range(len(ids) - 1):
        later = np.arange(i + 1, len(ids))
        fits = ((group[later] != group[i]) & ((side[later] != side[i]) | (side[i] == 2))
                & (np.minimum(sizes[later], sizes[i]) >= threshold * np.maximum(sizes[later], sizes[i])))
        if not fits.any():
            continue
        own = codes[starts[i]:starts[i + 1]]
        marked[own] = 1
        shared = np.add.reduceat(marked[codes[starts[i + 1]:]], starts[i + 1:-1] - starts[i + 1])
        marked[own] = 0
        # In whole per cent, so that pairs at the threshold itself are decided exactly.
        union = sizes[i] + sizes[later] - shared
        for j in later[fits & (100 * shared >= round(100 * threshold) * union)]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((int(ids[i]), int(ids[j])))
    return links


def confirm_links(docs: DataFrame, clusters: DataFrame, width: int, threshold: float, id_col: str,
                  text_col: str) -> DataFrame:
    """``a`` and ``b``: links on full sets that connect each group of similar documents.

    ``clusters`` has ``node``, ``component`` and ``n_shingles``. Large clusters
    are cut into blocks, and a task compares one block with itself or another,
    so that no task holds more than two blocks.
    """
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES))
    sized = materialize(clusters.groupBy("component").agg(blocks.cast("int").alias("blocks")),
                        work_path(docs.sparkSession, "cluster-sizes"))
    members = clusters.join(sized, "component").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))

    def sets_of(batches):
        hashes = WordHashes()
        for batch in batches:
            found = [shingle_set(text, width, hashes).tobytes()
                     for part in texts(batch.column(1), 500) for text in part]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["node", "hashes"])

    # Most documents are in no cluster; the filter keeps their texts out of the shuffle.
    rows = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("text"))
    full = (flag_possible(rows, F.col("node"), clusters.select("node"), "in_cluster").where("in_cluster")
            .select("node", "text").mapInArrow(sets_of, "node long, hashes binary"))
    meetings = members.join(full, "node").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keys = ["component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(own, np.uint64) for own in frame["hashes"]]
        side = np.where(frame["block"] == frame["other"], 2, frame["block"] > frame["other"])
        return pd.DataFrame(similar_links(frame["node"].to_numpy(), sets, side, threshold), columns=["a", "b"])

    return meetings.select("component", "node", "block", "other", "hashes").groupBy(*keys).applyInPandas(
        compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of each row of ``docs``.

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of ``threshold`` (whole per cent) or more. A component is
    what links connect; its id is its smallest ``doc_id``, whose row is the one
    kept. Fewer than ``width`` words count as one shingle. Documents without
    words, or without text, are linked with nothing. Ids must be unique.
    """
    spark = docs.sparkSession
    described = materialize(describe_sets(docs, width, id_col, text_col), work_path(spark, "signatures"))
    sets = materialize(
        described.where("n_shingles > 0").groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("s"), F.count("*").alias("copies"))
        .select("set_id", "copies", "s.*"), work_path(spark, "sets"))
    clusters = connected_components(index_links(sets)).join(
        sets.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    clusters = materialize(clusters, work_path(spark, "clusters"))
    links = materialize(confirm_links(docs, clusters, width, threshold, id_col, text_col), work_path(spark, "links"))
    joined = connected_components(links).withColumnRenamed("node", "doc_id")
    # Only sets that lead to another document; all other rows keep their own id.
    moved = materialize(
        sets.join(joined, "doc_id", "left").where("copies > 1 OR component IS NOT NULL")
        .select("set_id", F.coalesce("component", "doc_id").alias("component")), work_path(spark, "moved"))
    return (described.join(moved, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
