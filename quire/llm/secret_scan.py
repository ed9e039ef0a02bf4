"""Finding and masking credentials in whole texts.

Known forms are matched by pattern. Unknown ones show as runs of characters
without the regularity of words: a window slides over each candidate string
and the Shannon entropy of its characters, kept up to date by counts, must
pass a threshold that depends on the character class. An allow list holds back
strings that only look random.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.batches import texts, with_derived

#: Kinds in the order in which spans at one start are listed.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]{12,}")
HEX = re.compile("[0-9a-f]{32,}")
CANDIDATE = re.compile("[A-Za-z0-9+/_=-]{20,}")

#: Character class, window and the bits per character that a random string of it exceeds there.
CLASSES = ((re.compile("[0-9a-fA-F-]+"), 20, 3.0), (re.compile("[A-Za-z0-9+/_=-]+"), 20, 3.7))

#: Strings that are no secrets: words and numbers joined by signs, as in paths, ids in the form of a UUID, placeholders.
#: Each can match a string in one way only, so the time does not grow with the number of ways.
ALLOWED = (
    r"(?:(?:[A-Z]?[a-z]*|[A-Z]{2,}|[0-9]+)(?:[-_/=+]|$))*",
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r".*(?i:example|placeholder|x{6}|0{8}|changeme).*",
)
SPAN = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                 T.StructField("end", T.IntegerType())]))


def highest_entropy(text: str, window: int) -> float:
    """The highest entropy, in bits per character, of any ``window`` characters of ``text``.

    With counts c the entropy is log2(w) - sum(c log2 c) / w, so each step only
    changes the terms of the character that enters and of the one that leaves.
    """
    window = min(window, len(text))
    if not window:
        return 0.0
    term = [0.0] + [n * log2(n) for n in range(1, window + 1)]
    counts: dict[str, int] = {}
    total, least = 0.0, float("inf")
    for i, char in enumerate(text):
        if i >= window:
            old = text[i - window]
            counts[old] -= 1
            total += term[counts[old]] - term[counts[old] + 1]
        counts[char] = counts.get(char, 0) + 1
        total += term[counts[char]] - term[counts[char] - 1]
        if i >= window - 1:
            least = min(least, total)
    return log2(window) - least / window


def find_secrets(text: str, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """The spans (kind, start, end) of one text in code points, by start and then kind."""
    lower = text.lower()
    spans = []
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    for m in CANDIDATE.finditer(text):
        spans += [("hex", m.start() + n.start(), m.start() + n.end()) for n in HEX.finditer(m[0])]
        _, window, threshold = next(c for c in CLASSES if c[0].fullmatch(m[0]))
        if not allowed.fullmatch(m[0]) and highest_entropy(m[0], window) > threshold:
            spans.append(("entropy", *m.span()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def scan_secrets(docs: DataFrame, text_col: str = "text", spans_col: str = "secrets",
                 allow: Iterable[str] = ALLOWED) -> DataFrame:
    """``docs`` with the secrets of each whole text in ``spans_col``: kind, start and end (exclusive).

    ``allow`` lists patterns of whole strings whose entropy is not reported.
    Spans of different kinds may overlap. A null or empty text has none. A
    column of ``docs`` named ``spans_col`` is replaced.
    """
    allow = "|".join(f"(?:{pattern})" for pattern in allow)

    def start():
        allowed = re.compile(allow)
        return lambda batch: [pa.array(
            [[dict(zip(("kind", "start", "end"), span, strict=True)) for span in find_secrets(text, allowed)]
             for part in texts(batch.column(text_col)) for text in part],
            pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))]

    return with_derived(docs, [T.StructField(spans_col, SPAN)], start)


def mask_secrets(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans are replaced together."""
    def step(state: Column, span: Column) -> Column:
        before = F.concat(F.substring(text, state.at + 1, span.start - state.at), F.lit(mask))
        return F.when(span.end <= state.at, state).otherwise(F.struct(
            F.concat(state.done, F.when(span.start >= state.at, before).otherwise(F.lit(""))).alias("done"),
            span.end.alias("at")))

    def rest(state: Column) -> Column:
        return F.concat(state.done, F.substring(text, state.at + 1, F.length(text)))

    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, rest))
