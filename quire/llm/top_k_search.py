"""Exact search for the vectors with the highest inner products.

Vectors are lists of integer term values. Candidates of a block lie close to
each other, and the extremes of each term over a block bound every score in it.
A query visits blocks in the order of that bound, scores them from the block's
own table of values, and stops at the first whose bound is below its k-th score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import ship_package

#: Candidates in a block, and candidates and queries that one task compares at most, on average.
BLOCK, CELL_CANDIDATES, CELL_QUERIES = 256, 8192, 1024


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its values are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def table(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector; shorter vectors count as ending in zeros."""
    found = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors):
        found[row, :len(vector)] = vector
    return found


def search_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and scores of each query's best ``k``, ties to the smaller candidate id.

    Scores are sums of whole numbers, exact in doubles below 2**53.
    """
    # Candidates with the same strongest terms share blocks, which keeps the bounds tight.
    order = np.lexsort((ids, *np.argsort(-vectors, 1)[:, :3].T[::-1]))
    ids, vectors = ids[order], vectors[order]
    cuts = np.arange(0, len(ids), BLOCK)
    bound = (np.maximum(queries, 0) @ np.maximum.reduceat(vectors, cuts).T
             + np.minimum(queries, 0) @ np.minimum.reduceat(vectors, cuts).T)
    visits = np.argsort(-bound, 1, kind="stable")
    none = np.iinfo(np.int64).max
    best, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), none)
    for step in range(len(cuts)):
        block = visits[:, step]
        active = bound[np.arange(len(queries)), block] >= best[:, -1]
        if not active.any():
            break
        for number in np.unique(block[active]):
            asking = np.flatnonzero(active & (block == number))
            own = slice(cuts[number], cuts[number] + BLOCK)
            scores = queries[asking] @ vectors[own].T
            scores[query_ids[asking, None] == ids[own]] = -np.inf
            scores = np.hstack([best[asking], scores])
            names = np.hstack([found[asking], np.broadcast_to(ids[own], (len(asking), len(ids[own])))])
            top = np.lexsort((names, -scores))[:, :k]
            best[asking] = np.take_along_axis(scores, top, 1)
            found[asking] = np.take_along_axis(names, top, 1)
    row, place = np.nonzero(best > -np.inf)
    return query_ids[row], found[row, place], best[row, place].astype(np.int64)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best candidates of each query.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers. A
    query is no candidate of its own; ties go to the smaller ``vec_id``. With
    fewer candidates all are returned. Queries and candidates meet in a grid of
    cells of bounded size, each of which keeps ``k`` per query.
    """
    ship_package(candidates.sparkSession)
    n_candidates, width = candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_queries, query_width = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    rows, columns = max(1, -(-n_candidates // CELL_CANDIDATES)), max(1, -(-n_queries // CELL_QUERIES))
    width = max(width or 0, query_width or 0)

    def dealt(vectors: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        """A copy of each vector for every cell of its row or column of the grid."""
        return vectors.select(
            "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long"))).alias(other))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({name: pd.Series([], dtype="int64") for name in ("query_id", "vec_id", "score")})
        found = search_blocks(asked["vec_id"].to_numpy(), table(asked["vector"], width),
                              held["vec_id"].to_numpy(), table(held["vector"], width), k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    met = (dealt(queries, "column", columns, "row", rows).groupBy("row", "column")
           .cogroup(dealt(candidates, "row", rows, "column", columns).groupBy("row", "column"))
           .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
