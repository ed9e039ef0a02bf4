"""Telling the language of a text: its family first, then the language within it.

Families differ much and are easy to tell apart. Languages of one family share
many letter sequences, so each pair of them gets a linear support vector machine
of its own that looks only for what parts the two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.batches import with_derived
from quire.session import ship_package, work_path
from quire.sources.tables import materialize

#: ISO 639 codes by family. A language that is not listed is a family of its own.
FAMILIES = {
    "austronesian": "id jv mg mi ms su tl",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "indic": "bn gu hi mr ne pa sd si ur",
    "iranian": "fa ku ps tg",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
}
FEATURES = 2**12
#: Texts are described together up to so many characters and rows.
CHARACTERS_AT_ONCE, TEXTS_AT_ONCE = 500_000, 250
UNKNOWN = "und"


def family_of(language: str) -> str:
    """The family of a code such as ``en`` or ``pt-BR``."""
    code = language.lower().replace("_", "-").split("-")[0]
    return next((family for family, codes in FAMILIES.items() if code in codes.split()), language)


@cache
def letters() -> np.ndarray:
    """True for every code point that is a letter."""
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def letter_shares(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each text, shares of hashed sequences of one to three letters and word ends; and if it has a letter."""
    lowered = [f" {text.lower()}" for text in texts]
    sizes = np.array([len(text) for text in lowered])
    codes = np.frombuffer("".join(lowered).encode("utf-32-le"), "<u4")
    known = letters()[codes]
    codes, row = np.append(np.where(known, codes, 0), [0, 0]).astype(np.uint32), np.repeat(np.arange(len(texts)), sizes)
    first, second, third = codes[:-2], codes[1:-1], codes[2:]
    one = first * np.uint32(0x9E3779B1)
    two = one + second * np.uint32(0x85EBCA77) + np.uint32(1)
    three = two + third * np.uint32(0xC2B2AE3D) + np.uint32(1)
    places = []
    for hashed, used in ((one, known), (two, (first | second) > 0), (three, second > 0)):
        hashed = (hashed[used] ^ (hashed[used] >> np.uint32(15))) * np.uint32(0x27D4EB2F)
        places.append(row[used] * FEATURES + (hashed >> np.uint32(20)))
    counts = np.bincount(np.concatenate(places), minlength=len(texts) * FEATURES).reshape(len(texts), FEATURES)
    return counts / np.maximum(counts.sum(1, keepdims=True), 1), np.bincount(row, known, len(texts)) > 0


def described(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``letter_shares`` of the texts of a column, a few at a time; null counts as empty."""
    waiting, size = [], 0
    for row in range(len(column)):
        waiting.append(column[row].as_py() or "")
        size += len(waiting[-1])
        if size >= CHARACTERS_AT_ONCE or len(waiting) == TEXTS_AT_ONCE or row == len(column) - 1:
            yield letter_shares(waiting)
            waiting, size = [], 0


def fit_machine(rows: np.ndarray, side: np.ndarray, cost: float = 10.0, passes: int = 20) -> np.ndarray:
    """Weights of a linear support vector machine, by coordinate descent on its dual; ``side`` is 1 or -1."""
    weights, shares = np.zeros(rows.shape[1], rows.dtype), np.zeros(len(rows))
    norms, order = (rows * rows).sum(1), np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            if norms[i]:
                share = np.clip(shares[i] - (side[i] * (rows[i] @ weights) - 1) / norms[i], 0, cost)
                weights += rows.dtype.type((share - shares[i]) * side[i]) * rows[i]
                shares[i] = share
    return weights


@dataclass(frozen=True)
class Duels:
    """One machine for each pair of ``names``; positive speaks for the first of the pair."""

    names: list[str]
    weights: np.ndarray

    def decide(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place in ``names`` of the one that wins most duels, ties by the sum of margins, and its least margin."""
        margins = rows @ self.weights
        duel = np.full((len(rows), len(self.names), len(self.names)), np.inf)
        for k, (a, b) in enumerate(combinations(range(len(self.names)), 2)):
            duel[:, a, b], duel[:, b, a] = margins[:, k], -margins[:, k]
        total = np.where(np.isinf(duel), 0, np.clip(duel, -1, 1)).sum(2)
        winner = np.argmax((duel > 0).sum(2) + total / (2 * len(self.names)), 1)
        return winner, duel[np.arange(len(rows)), winner].min(1)


def fit_duels(rows: np.ndarray, labels: np.ndarray) -> Duels:
    names = sorted(set(labels.tolist()))
    machines = [fit_machine(rows[pair], np.where(labels[pair] == a, 1, -1))
                for a, b in combinations(names, 2) for pair in [(labels == a) | (labels == b)]]
    return Duels(names, np.array(machines).T if machines else np.zeros((rows.shape[1], 0)))


@dataclass(frozen=True)
class LanguageModel:
    """``scale`` evens out frequent and rare sequences; ``languages`` has the duels of each family."""

    scale: np.ndarray
    families: Duels
    languages: list[Duels]

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row and, from 0 to 1, how clear its narrowest duel was."""
        rows = rows * self.scale
        family, margin = self.families.decide(rows)
        found = np.empty(len(rows), object)
        for k, duels in enumerate(self.languages):
            own = np.flatnonzero(family == k)
            winner, inner = duels.decide(rows[own])
            found[own], margin[own] = np.array(duels.names, object)[winner], np.minimum(margin[own], inner)
        return found, 1 / (1 + np.exp(-4 * np.clip(margin, -5, 5)))


def fit_languages(rows: np.ndarray, labels: np.ndarray) -> LanguageModel | None:
    """Learns from rows of ``letter_shares`` and their languages; None without any."""
    if not len(rows):
        return None
    scale = (1 / np.sqrt(rows.mean(0, np.float64) + 1e-5)).astype(rows.dtype)
    family = np.array([family_of(label) for label in labels.tolist()], object)
    families = fit_duels(rows * scale, family)
    return LanguageModel(scale, families, [fit_duels(rows[family == name] * scale, labels[family == name])
                                           for name in families.names])


def train_languages(docs: DataFrame, usable: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang", sample: int = 3_000) -> LanguageModel | None:
    """Learns from about ``sample`` distinct texts at most, as many of each language as there are.

    ``usable`` is a condition on the columns of ``docs`` that rows must meet to
    be learned from. Rows without a language or a letter are left out. A text
    that has several languages counts for the most frequent one. Ids must be unique.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.where((F.lit(True) if usable is None else usable) & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    distinct = materialize(
        rows.groupBy(F.xxhash64(text_col).alias("_text"), F.col(lang_col).alias("_lang"))
        .agg(F.count("*").alias("n"), F.min(id_col).alias(id_col))
        .groupBy("_text").agg(F.max(F.struct("n", "_lang", id_col)).alias("_most"))
        .select("_text", f"_most._lang", f"_most.{id_col}"), work_path(spark, "distinct-texts"))
    languages = distinct.groupBy("_lang").agg(F.count("*").alias("_texts"))
    share = F.lit(sample) / F.greatest(F.lit(1), F.lit(languages.count())) / F.col("_texts")
    chosen = distinct.join(languages, "_lang").where(F.pmod("_text", F.lit(2**30)) < share * 2**30)
    # The sample has a bounded size, so that only its texts leave their place.
    found = docs.select(id_col, text_col).join(F.broadcast(chosen.select(id_col, "_text", "_lang")), id_col)

    def describe(batches):
        for batch in batches:
            known = [(row.astype(np.float32).tobytes(), has) for shares, has in described(batch.column(0))
                     for row, has in zip(shares, has, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(2), pa.array([row if has else None for row, has in known], pa.binary())],
                names=["order", "language", "shares"])

    learned = sorted((row for row in found.select(text_col, "_text", "_lang").mapInArrow(
        describe, "order long, language string, shares binary").where("shares IS NOT NULL").collect()),
        key=lambda row: (row.order, row.language))
    return fit_languages(np.array([np.frombuffer(row.shares, np.float32) for row in learned]),
                         np.array([row.language for row in learned], object))


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text",
                       lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """``docs`` with the language of the whole text and how sure it is, from 0 to 1.

    Texts that are null or have no letter are ``und`` with score 0, and so are
    all texts if there was nothing to learn from. Columns of ``docs`` that have
    the names of the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def derive(batch):
            names, scores = [], []
            for shares, has_letter in described(batch.column(text_col)):
                has_letter &= model is not None
                found, score = np.full(len(shares), UNKNOWN, object), np.zeros(len(shares))
                if has_letter.any():
                    found[has_letter], score[has_letter] = model.predict(shares[has_letter])
                names += found.tolist()
                scores += score.tolist()
            return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

        return derive

    return with_derived(docs, [T.StructField(lang_col, T.StringType()), T.StructField(score_col, T.DoubleType())], start)
