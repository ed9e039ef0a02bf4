"""Byte-level BPE encoding and decoding of whole texts.

Merging uses a segment tree over byte positions. A leaf holds the rank of the
pair that starts there, an inner node the leftmost minimum below it, so the
root names the next merge, and each merge updates the leaves of the live
neighbours and the nodes above them. Many pieces are merged at once, one row
of the arrays each.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quire.llm.batches import texts, with_derived
from quire.llm.chunks import CHUNK, LONGEST_CACHED

#: The split pattern that belongs to the public 50k byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.int64(2**31 - 1)


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The tokens in the content of a rank file: base64 of the bytes and the rank in each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


class Merger:
    """Encodes pieces by repeatedly merging the leftmost pair of the lowest rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        pairs = {(ranks[token[:cut]] << 32) | ranks[token[cut:]]: rank
                 for token, rank in ranks.items() for cut in range(1, len(token))
                 if token[:cut] in ranks and token[cut:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[pair] for pair in self.pairs.tolist()], np.int64)
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], np.int64)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.merged[at], NO_PAIR)

    def encode(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The ids of each piece. A piece that is a token itself has that id alone."""
        found: list = [np.array([self.ranks[piece]]) if piece in self.ranks else None for piece in pieces]
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if found[i] is None:
                by_width.setdefault(max(2, 1 << (len(piece) - 1).bit_length()), []).append(i)
        for width, members in by_width.items():
            rows = max(1, 2**20 // width)
            for first in range(0, len(members), rows):
                some = members[first:first + rows]
                for i, ids in zip(some, self._merge([pieces[i] for i in some], width), strict=True):
                    found[i] = ids
        return found

    def _merge(self, pieces: list[bytes], width: int) -> list[np.ndarray]:
        """``width`` is a power of two; the column after it stands for "no neighbour"."""
        count, shift = len(pieces), width.bit_length() - 1
        ids = np.full((count, width + 1), -1, np.int64)
        for row, piece in enumerate(pieces):
            ids[row, :len(piece)] = self.of_byte[np.frombuffer(piece, np.uint8)]
        after = np.tile(np.append(np.arange(1, width + 1), width), (count, 1))
        before = np.tile(np.append(np.append(width, np.arange(width - 1)), width), (count, 1))
        tree = np.full((count, 2 * width), NO_PAIR << shift, np.int64)
        # Rank first, then position: the minimum is the lowest rank and, of equal ranks, the leftmost.
        tree[:, width:] = (self.pair_rank(ids[:, :-1], ids[:, 1:]) << shift) | np.arange(width)
        for node in range(width - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        row = np.arange(count)
        while len(row := row[tree[row, 1] >> shift < NO_PAIR]):
            best = tree[row, 1]
            here = best & (width - 1)
            gone = after[row, here]
            right, left = after[row, gone], before[row, here]
            ids[row, here], ids[row, gone] = best >> shift, -1
            after[row, here], before[row, right] = right, here
            ids[row, width] = -1
            rows, leaves = np.tile(row, 3), np.concatenate([here, gone, left])
            rank = np.concatenate([self.pair_rank(ids[row, here], ids[row, right]),
                                   np.full(len(row), NO_PAIR), self.pair_rank(ids[row, left], ids[row, here])])
            live = leaves < width
            rows, leaves, rank = rows[live], leaves[live], rank[live]
            node = leaves + width
            tree[rows, node] = (rank << shift) | leaves
            for _ in range(shift):
                node >>= 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        return [line[line >= 0] for line in ids[:, :width]]


class ChunkIds(dict):
    """Ids of chunks, 32 bits each, merged for many new chunks at once."""

    def __init__(self, rank_file: bytes, pattern: str, size: int = 400_000):
        import regex

        super().__init__()
        self.merger, self.split, self.size = Merger(read_ranks(rank_file)), regex.compile(pattern).findall, size

    def learn(self, chunks: set[str]) -> None:
        """Adds what is missing of ``chunks``; if that is too much, forgets all others first."""
        new = list(chunks - self.keys())
        pieces = [[piece.encode() for piece in self.split(chunk)] for chunk in new]
        distinct = list(dict.fromkeys(chain.from_iterable(pieces)))
        ids = {piece: found.astype("<u4").tobytes()
               for piece, found in zip(distinct, self.merger.encode(distinct), strict=True)}
        if len(self) + len(new) > self.size:
            kept = {chunk: self[chunk] for chunk in chunks & self.keys()}
            self.clear()
            self.update(kept)
        self.update({chunk: b"".join(map(ids.__getitem__, own)) for chunk, own in zip(new, pieces, strict=True)})

    def encode(self, texts: list[str]) -> list[bytes]:
        chunks = [CHUNK.findall(text) for text in texts]
        distinct = set(chain.from_iterable(chunks))
        self.learn(distinct)
        encoded = [b"".join(map(self.__getitem__, own)) for own in chunks]
        for chunk in distinct:
            if len(chunk) > LONGEST_CACHED:
                del self[chunk]
        return encoded


@lru_cache(maxsize=1)
def chunk_ids(rank_file: bytes, pattern: str) -> ChunkIds:
    """The ids of chunks that a worker keeps from one task to the next."""
    return ChunkIds(rank_file, pattern)


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, text_col: str = "text",
                 ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids_col``; a null text has none.

    Every match of ``pattern`` is encoded on its own and no special tokens
    exist. Workers remember the ids of short chunks. Other columns stay, except
    one that has the name ``ids_col``.
    """
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        known = chunk_ids(shared.value, pattern)

        def derive(batch):
            encoded = [ids for part in texts(batch.column(text_col)) for ids in known.encode(part)]
            offsets = np.cumsum([0] + [len(ids) // 4 for ids in encoded])
            return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                             pa.array(np.frombuffer(b"".join(encoded), "<i4")))]

        return derive

    return with_derived(docs, [T.StructField(ids_col, T.ArrayType(T.IntegerType()))], start)


def decode_ids(encoded: DataFrame, ranks_path: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its ids stand for in ``bytes_col``; null ids give no bytes."""
    with open(ranks_path, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def start():
        token = {rank: token for token, rank in read_ranks(shared.value).items()}.__getitem__

        def derive(batch):
            column = batch.column(ids_col)
            return [pa.array([b"".join(map(token, column[i].values.to_numpy().tolist())) if column[i].is_valid else b""
                              for i in range(len(column))], pa.binary())]

        return derive

    return with_derived(encoded, [T.StructField(bytes_col, T.BinaryType())], start)
