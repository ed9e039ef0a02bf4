"""Connected components of a graph stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import work_path
from quire.sources.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected to, from ``a`` and ``b``.

    Each pass moves every node to the neighbour, or itself, with the smallest
    hash and merges nodes that moved to one place; hashes put long chains out
    of order, so few passes are left whatever the ids are. Every pass is
    written to the shared folder, which also cuts the lineage. Nodes without an
    edge to another node are left out.
    """
    spark = edges.sparkSession
    both = edges.where("a != b").select("a", "b").unionByName(edges.where("a != b").selectExpr("b AS a", "a AS b"))
    left, places = materialize(both.distinct(), work_path(spark, "edges")), None
    while not left.isEmpty():
        nearest = left.groupBy("a").agg(F.min(F.struct(F.xxhash64("b"), F.col("b"))).alias("n"))
        own = F.struct(F.xxhash64("a"), F.col("a").alias("b"))
        moved = materialize(nearest.select("a", F.least("n", own)["b"].alias("to")), work_path(spark, "moves"))
        places = (moved.withColumnRenamed("a", "node") if places is None else
                  places.join(moved, places["to"] == moved["a"], "left")
                  .select("node", F.coalesce(moved["to"], places["to"]).alias("to")))
        places = materialize(places, work_path(spark, "places"))
        ends = moved.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        left = materialize(left.join(moved, "a").join(ends, "b").where("to != to_b")
                           .select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct(),
                           work_path(spark, "edges"))
    if places is None:
        return left.selectExpr("a AS node", "b AS component")
    smallest = materialize(places.groupBy("to").agg(F.min("node").alias("component")), work_path(spark, "components"))
    return places.join(smallest, "to").select("node", "component")
