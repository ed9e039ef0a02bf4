"""Runs of words that repeat with a fixed period, found and collapsed.

A run has at least ``copies`` copies of its period, so each of its words stands
at least that often in it. A word that is rarer than that in its segment is in
no run and splits the segment. Splitting makes other words rare, and goes on
until nothing changes. Ordinary prose falls apart in a few steps; what is left
is compared with itself at every possible lag.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from quire.llm.batches import with_derived

#: Texts are split together up to so many words, and lags tried together up to so many places.
WORDS_AT_ONCE, PLACES_AT_ONCE = 500_000, 1_000_000

RUN = T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")])
RUN_ARROW = pa.list_(pa.struct([pa.field(name, pa.int64(), False) for name in ("start", "length", "period")]))


def repetitive_segments(codes: np.ndarray, text: np.ndarray, copies: int, least: int) -> Iterator[tuple[int, int]]:
    """Start and end of the segments of ``least`` words or more in which no word stands less than ``copies`` times.

    ``codes`` numbers the words and ``text``, ascending, the texts that they are from.
    """
    at, segment = np.arange(len(codes)), text
    while len(at):
        segment = np.cumsum(np.append(True, (at[1:] != at[:-1] + 1) | (segment[1:] != segment[:-1]))) - 1
        long = np.bincount(segment)[segment] >= least
        at, segment = at[long], segment[long]
        _, word, times = np.unique(segment * (int(codes.max()) + 1) + codes[at], return_inverse=True, return_counts=True)
        rare = times[word] < copies
        split = np.bincount(segment, rare)[segment] > 0
        whole = at[~split]
        first = np.flatnonzero(np.append(True, segment[~split][1:] != segment[~split][:-1])[:len(whole)])
        yield from zip(whole[first].tolist(), (whole[np.append(first[1:], len(whole)) - 1] + 1).tolist()
                       if len(whole) else [], strict=True)
        at, segment = at[split & ~rare], segment[split & ~rare]


def window_names(words: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4 and so on words from each place on: numbers that are equal where the words are."""
    names, width = [np.unique(words, return_inverse=True)[1].astype(np.int64)], 1
    while 2 * width <= len(words):
        last = names[-1]
        pairs = last[:-width] * (int(last.max()) + 1) + last[width:]
        names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int64))
        width *= 2
    return names


def candidate_lags(words: np.ndarray, copies: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and lags at which a run may repeat, every run among them.

    A run of lag q holds ``copies`` words that stand at multiples of q, one
    after the other, and they are equal, so only such places are looked at.
    """
    lag, longest = 1, len(words) // copies
    while lag <= longest:
        last = min(longest, lag + PLACES_AT_ONCE * lag // len(words))
        lags = np.arange(lag, last + 1)
        places = (len(words) - 1) // lags - copies + 2
        lags = np.repeat(lags, places)
        at = (np.arange(len(lags)) - np.repeat(np.cumsum(places) - places, places)) * lags
        for step in range(1, copies):
            same = words[at] == words[at + step * lags]
            at, lags = at[same], lags[same]
        yield at, lags
        lag = last + 1


def segment_runs(words: np.ndarray, copies: int, least: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of the runs in ``words``, in order."""
    names, periods = window_names(words), {}
    for at, lag in candidate_lags(words, copies):
        start, end = at.copy(), at.copy()
        for level in range(len(names) - 1, -1, -1):
            name, width = names[level], 1 << level
            right = end + lag + width <= len(words)
            right[right] = name[end[right]] == name[(end + lag)[right]]
            end[right] += width
            left = start >= width
            left[left] = name[start[left] - width] == name[(start + lag)[left] - width]
            start[left] -= width
        length = end + lag - start
        # The lags of one stretch are the multiples of its smallest period, which comes first.
        for key in zip(*(x[length >= np.maximum(least, copies * lag)].tolist() for x in (start, length, lag)),
                       strict=True):
            periods.setdefault(key[:2], key[2])
    return sorted((start, length, period) for (start, length), period in periods.items())


def kept_words(count: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """False for the words that a run holds after its first period."""
    change = np.zeros(count + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:-1]) == 0


def runs_of_texts(texts: list[list[bytes]], copies: int, least: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each of several texts, given as their words."""
    numbers = defaultdict(count().__next__)
    sizes = np.array([len(words) for words in texts])
    codes = np.fromiter((numbers[word] for words in texts for word in words), np.int64, sizes.sum())
    starts, found = np.cumsum(sizes) - sizes, [[] for _ in texts]
    for start, end in repetitive_segments(codes, np.repeat(np.arange(len(texts)), sizes), copies, least):
        text = int(np.searchsorted(starts, start, "right")) - 1
        shift = start - int(starts[text])
        found[text] += [(shift + at, length, period)
                        for at, length, period in segment_runs(codes[start:end], copies, least)]
    return [sorted(runs) for runs in found]


def find_runs(docs: DataFrame, text_col: str = "text", copies: int = 4, least: int = 6) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, the text without the repeats.

    Words are what spaces and the ASCII controls from tab to carriage return
    part; they compare exactly and are numbered from 0. A run is a longest
    stretch of at least ``least`` words, and at least ``copies`` times its
    smallest period, that equals itself moved by that period. Each is given as
    ``start``, ``length`` and ``period`` in words, by start, then period; runs
    may overlap. ``collapsed`` joins by one space the words that no run holds
    after its first period. Null and empty texts have no run and collapse to
    the empty text. Rows stay where they are, whole texts are read, and columns
    of ``docs`` that have the names of the new ones are replaced.
    """
    if copies < 2:
        raise ValueError("a run needs at least two copies of its period")

    def start():
        def derive(batch):
            column, found, collapsed, waiting, size = batch.column(text_col), [], [], [], 0
            for row in range(len(column) + 1):
                if row == len(column) or size >= WORDS_AT_ONCE:
                    for words, runs in zip(waiting, runs_of_texts(waiting, copies, least), strict=True):
                        found.append([dict(zip(RUN.names, run, strict=True)) for run in runs])
                        kept = kept_words(len(words), runs).tolist() if runs else None
                        collapsed.append(b" ".join([w for w, keep in zip(words, kept, strict=True) if keep]
                                                   if runs else words).decode())
                    waiting, size = [], 0
                if row < len(column):
                    waiting.append((column[row].as_py() or "").encode().split())
                    size += len(waiting[-1])
            return [pa.array(found, RUN_ARROW), pa.array(collapsed, pa.string())]

        return derive

    return with_derived(docs, [T.StructField("runs", T.ArrayType(RUN, False)), T.StructField("collapsed", T.StringType())],
                        start)
