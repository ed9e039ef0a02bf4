"""Scoring toxicity with a classifier learned from confirmed toxic and unlabelled text.

Few texts are confirmed toxic and the rest are mostly unlabelled, so the model
minimises the non-negative risk of positive-unlabelled learning: with the
share of toxic texts (the class prior) known, the risk on clean texts is that
on unlabelled ones less the part that toxic ones among them explain, and never
less than zero.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.batches import texts, with_derived
from quire.session import ship_package, work_path
from quire.sources.tables import materialize

FEATURES = 2**20
EDGE = re.compile(r"^\W+|\W+$")


def word_features(word: str) -> list[int]:
    """Hashed features of a word: itself and, for inflected forms, its first four and five letters."""
    word = EDGE.sub("", word.lower())
    parts = [f"={word}"] + [f"{n}{word[:n]}" for n in (4, 5) if len(word) >= n] if word else []
    return [zlib.crc32(part.encode()) % FEATURES for part in parts]


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model over the distinct features of a text."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def feature_rates(rows: list[np.ndarray]) -> np.ndarray:
    """The share of texts that have each feature."""
    return np.bincount(np.concatenate([np.array([], np.int64), *rows]).astype(np.int64), minlength=FEATURES) / max(1, len(rows))


def estimate_prior(positive: list[np.ndarray], unlabelled: list[np.ndarray], marks: int = 10) -> float:
    """The share of toxic texts among the unlabelled ones.

    Clean texts hardly have the features that mark toxic ones best. So the rate
    of these among unlabelled texts, against that among confirmed ones, is the
    share of toxic texts. Each half of the texts is measured by the ``marks``
    features that stand out in the other half, so that chance finds do not
    count. Only features of at least a tenth of the confirmed texts are used. With
    few of these the result stays near one in ten.
    """
    found = np.zeros(2)
    for half in (0, 1):
        toxic, common = feature_rates(positive[half::2]), feature_rates(unlabelled[half::2])
        often = np.flatnonzero((toxic >= 0.1) & (toxic * len(positive[half::2]) >= 3))
        best = often[np.argsort((common[often] + 1 / max(1, len(unlabelled))) / toxic[often], kind="stable")[:marks]]
        found += [feature_rates(rows[1 - half::2])[best].sum() for rows in (unlabelled, positive)]
    finds = found * len(positive) / 2
    return float(np.clip((finds[0] + 5) / (finds[1] + 50), 0.001, 0.5))


def fit_positive_unlabelled(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
                            steps: int = 300, step_size: float = 0.05, share: float = 0.0) -> ToxicityModel:
    """Fits the weights by full-batch Adam on the non-negative risk.

    ``positive`` and ``unlabelled`` hold the feature ids of each text. Features
    hardly more frequent in confirmed texts than in clean ones (less than ten
    times, or within chance) get no weight, so ordinary words do not add up in
    long texts. ``share`` is the part of all texts that
    ``unlabelled`` holds; rates over all of them have no sampling error.
    """
    rows = positive + unlabelled
    if not positive or not unlabelled:
        return ToxicityModel(np.array([], np.int64), np.array([]), -20.0)
    known, column = np.unique(np.concatenate(rows).astype(np.int64), return_inverse=True)
    row = np.repeat(np.arange(len(rows)), [len(features) for features in rows])
    # Only features that confirmed texts clearly have more often than others can have a weight.
    seen = np.bincount(column[row < len(positive)], minlength=len(known))
    others = np.bincount(column[row >= len(positive)], minlength=len(known))
    rate, pooled = seen / len(positive), (seen + others) / len(rows)
    spread = np.sqrt(pooled * (1 - pooled) * (1 / len(positive) + (1 - share) / len(unlabelled))) + 1e-12
    clean = np.maximum(0, others / len(unlabelled) - prior * rate) / (1 - prior)
    support = (seen >= 3) & (rate > 10 * clean) & ((rate - clean) / spread > 5)
    keep = support[column]
    column, row = (np.cumsum(support) - 1)[column[keep]], row[keep]
    known, toxic = known[support], np.arange(len(rows)) < len(positive)
    weights, bias = np.zeros(len(known)), -2.0
    mean, square = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    for step in range(1, steps + 1):
        score = np.bincount(row, weights[column], len(rows)) + bias
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        clean_loss = np.logaddexp(0, score)
        clean_risk = clean_loss[~toxic].mean() - prior * clean_loss[toxic].mean()
        slope = np.where(toxic, prior * (chance - 1) / len(positive), 0.0)
        clean = np.where(toxic, -prior * chance / len(positive), chance / len(unlabelled))
        # Below zero the clean part only fits noise: step back from it instead.
        slope = slope + clean if clean_risk >= 0 else -clean
        gradient = np.append(np.bincount(column, slope[row], len(known)), slope.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = step_size * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    # Without any mark of toxic text, a text is no likelier toxic than texts are on average.
    bias = min(bias, np.log(prior / (1 - prior)))
    used = np.flatnonzero(weights)
    return ToxicityModel(known[used], weights[used], float(bias))


def sampled_features(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str, size: int) -> list[np.ndarray]:
    """Distinct feature ids of ``size`` of the ``chosen`` rows of ``docs``, by the hash of their id."""
    ship_package(docs.sparkSession)

    def extract(batches):
        for batch in batches:
            found = [sorted({f for word in set(text.split()) for f in word_features(word)})
                     for part in texts(batch.column(1)) for text in part]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))],
                                             names=["order", "features"])

    sample = chosen.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(size)
    rows = docs.join(F.broadcast(sample), id_col, "left_semi").select(F.xxhash64(id_col).alias("order"), text_col)
    found = rows.mapInArrow(extract, "order long, features array<int>").collect()
    return [np.array(row.features, np.int64) for row in sorted(found, key=lambda row: (row.order, row.features))]


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, id_col: str = "doc_id",
                   text_col: str = "text", max_toxic: int = 2_000, max_unlabelled: int = 4_000,
                   prior: float | None = None) -> ToxicityModel:
    """Learns from at most ``max_toxic`` confirmed and ``max_unlabelled`` texts of any kind.

    ``labels`` has ``id_col`` and ``toxic``; ``usable`` is a condition on
    ``id_col`` that rows must meet to be learned from. Only toxic labels are
    used, so there may be no others. Copies of a text count once, as toxic if
    any of them is labelled so. ``prior`` is the share of toxic texts among all;
    it is estimated if it is not given. Without any toxic label the model calls
    nothing toxic.
    """
    spark = docs.sparkSession
    usable = F.lit(True) if usable is None else usable
    marked = labels.where(usable & F.col("toxic").isNotNull()).select(id_col, (F.col("toxic") == 1).alias("_toxic"))
    hashed = docs.where(usable).select(id_col, F.xxhash64(text_col).alias("_text"))
    distinct = materialize(
        hashed.join(marked, id_col, "left").groupBy("_text")
        .agg(F.min(id_col).alias(id_col), F.max("_toxic").alias("_toxic")), work_path(spark, "distinct-texts"))
    count = distinct.count()
    positive = sampled_features(docs, distinct.where("_toxic"), id_col, text_col, max_toxic)
    unlabelled = sampled_features(docs, distinct, id_col, text_col, max_unlabelled)
    prior = estimate_prior(positive, unlabelled) if prior is None else prior
    return fit_positive_unlabelled(positive, unlabelled, prior, share=len(unlabelled) / max(count, 1))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   score_col: str = "score") -> DataFrame:
    """``docs`` with the chance in ``score_col`` that the whole text is toxic.

    Null and empty texts get the score of a text without any known feature. A
    column of ``docs`` named ``score_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value
        weight = dict(zip(model.features.tolist(), model.weights.tolist(), strict=True))
        known: dict[str, tuple[int, ...]] = {}

        def features(word: str) -> tuple[int, ...]:
            if (found := known.get(word)) is None:
                found = tuple(f for f in word_features(word) if f in weight)
                if len(known) >= 500_000:
                    known.clear()
                if len(word) <= 64:
                    known[word] = found
            return found

        def derive(batch):
            sums = [sum(map(weight.__getitem__, set().union(*filter(None, map(features, set(text.split()))))))
                    for part in texts(batch.column(text_col)) for text in part]
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums, np.float64) + model.bias, -30, 30)))
            return [pa.array(scores, pa.float64())]

        return derive

    return with_derived(docs, [T.StructField(score_col, T.DoubleType())], start)
