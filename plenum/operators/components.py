"""Connected components of large graphs by contraction.

In each round every node joins the neighbour that comes first in a random order,
or stays if it is first itself. The edges move along, those within a node and
repeated ones go, and the next round has about half the nodes, however long the
chains are. The moves of all rounds, followed in turn, lead the nodes of a
component to the same one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenum.session import scratch_path


def linked_groups(edges: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(keys..., id, component) for all nodes of `edges` (keys..., src, dst): the smallest node that edges lead to.

    Edges count both ways and join nodes of equal `keys` only. A node without an edge to another is left out.
    """
    spark, keys = edges.sparkSession, keys or []

    def stored(frame: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    def tidy(frame: DataFrame) -> DataFrame:
        return frame.where("src != dst").select(*keys, F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()

    edges = stored(tidy(edges), "edges")
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        place = lambda node: F.struct(F.xxhash64(node, F.lit(len(moves))), F.col(node).alias("node"))
        both = edges.unionByName(edges.toDF(*keys, "dst", "src"))
        first = both.groupBy(*keys, "src").agg(F.min(place("dst")).alias("other"))
        moves.append(stored(first.select(*keys, F.col("src").alias("id"), F.least(place("src"), "other")["node"].alias("component")), "moves"))
        for end in ("src", "dst"):
            edges = edges.join(moves[-1].withColumnRenamed("id", end), [*keys, end]).drop(end).withColumnRenamed("component", end)
        edges = stored(tidy(edges), "edges")
    if not moves:
        return edges.select(*keys, F.col("src").alias("id"), F.col("dst").alias("component"))
    labels = moves.pop()
    while moves:
        further = labels.toDF(*keys, "component", "last")
        labels = moves.pop().join(further, [*keys, "component"], "left").select(*keys, "id", F.coalesce("last", "component").alias("component"))
    labels = stored(labels, "labels")
    smallest = labels.groupBy(*keys, "component").agg(F.min("id").alias("smallest"))
    return labels.join(smallest, [*keys, "component"]).select(*keys, "id", F.col("smallest").alias("component"))
