"""Groups of vectors that point almost the same way.

Each vector is described by the reference points nearest to it, the pivots.
Vectors that are close have most of them in common, so an inverted list for each
pivot brings them together. In each list, only pairs that share enough pivots
are candidates, and the cosine decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenum.operators.components import linked_groups
from plenum.session import scratch_path


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, NaN or infinite component, and not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def directions(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in getattr(vectors, "chunks", [vectors])]).astype(float)
    rows = flat.reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pick_pivots(vectors: DataFrame, pivots: int, apart: float = 0.5, sample: int = 8192) -> dict[int, np.ndarray]:
    """Up to `pivots` reference points for each vector length, from about `sample` vectors picked by hash.

    No two of them have a cosine above `apart`: among many close vectors, only one can become a pivot.
    """
    one_in = -(-vectors.count() // sample) or 1
    picked = vectors.where(F.pmod(F.xxhash64("vector"), F.lit(one_in)) == 0).orderBy(F.xxhash64("vector", F.lit(1))).limit(2 * sample).select("vector").toArrow()
    sizes = np.fromiter((len(v) for v in picked["vector"]), np.int64, len(picked))
    found = {}
    for size in np.unique(sizes).tolist():
        chosen = np.zeros((0, size))
        for row in directions(picked["vector"].take(np.flatnonzero(sizes == size))):
            if len(chosen) < pivots and (chosen @ row <= apart).all():
                chosen = np.vstack([chosen, row])
        found[size] = chosen
    return found


def nearest_pivots(vectors: DataFrame, pivots: dict[int, np.ndarray], nearest: int) -> DataFrame:
    """`vectors` (id, copies, vector) with the numbers of the pivots nearest to each, closest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.fromiter((len(v) for v in batch["vector"]), np.int64, len(batch))
            for size in np.unique(sizes).tolist():
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                rows = directions(part["vector"])
                order = np.argsort(-(rows @ pivots.get(size, np.zeros((0, size))).T), axis=1, kind="stable")[:, :nearest]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(order.tolist(), pa.list_(pa.int32()))], [*part.schema.names, "pivots"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInArrow(run, f"id long, copies long, vector {kind}, pivots array<int>")


def deal_lists(described: DataFrame, most: int) -> DataFrame:
    """(list, own, other, ...): each vector in the list of each of its pivots.

    A list of more than `most` vectors is cut into parts, and every two parts
    meet in a group of their own; `mine` tells on which side a vector stands.
    """
    listed = described.select("*", F.size("vector").alias("size"), F.explode("pivots").alias("pivot"))
    sizes = listed.groupBy("size", "pivot").count().select("size", "pivot", F.ceil(F.col("count") / most).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    dealt = listed.join(F.broadcast(sizes), ["size", "pivot"]).withColumn("mine", part).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.select("size", "pivot", F.least("mine", "with").alias("a"), F.greatest("mine", "with").alias("b"), "mine", "id", "copies", "vector", "pivots")


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`root` after linking each a with its b; the root is the smallest number of its class."""
    while (apart := root[a] != root[b]).any():
        x, y = root[a][apart], root[b][apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (up := root[root]).tobytes() != root.tobytes():
            root = up
    return root


def link_list(least: float, shared: int, block: int = 512):
    """A function that finds the links of one group of a list: (id, how many others, copies included; one of them)."""

    def links(rows: pa.Table) -> pa.Table:
        ids, copies, mine = (rows[c].to_numpy() for c in ("id", "copies", "mine"))
        order = np.argsort(ids)
        ids, copies, mine = ids[order], copies[order], mine[order]
        vectors = directions(rows["vector"])[order]
        near = np.array(rows["pivots"].to_pylist())[order]
        pivot, across = rows["pivot"][0].as_py(), rows["a"][0].as_py() != rows["b"][0].as_py()
        named, column = np.unique(near, return_inverse=True)
        marks = np.zeros((len(ids), len(named)), np.float32)
        marks[np.arange(len(ids))[:, None], column.reshape(near.shape)] = 1
        earlier = marks[:, named < pivot]
        found, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for i in range(0, len(ids), block):
            own = slice(i, i + block)
            close = (vectors[own] @ vectors.T >= least) & (marks[own] @ marks.T >= shared)
            close &= earlier[own] @ earlier.T == 0  # a pair counts in the list of its first common pivot only
            if across:
                close &= mine[own, None] != mine[None, :]
            a, b = np.nonzero(close)
            a += i
            a, b = a[a != b], b[a != b]
            found += np.bincount(a, copies[b], len(ids)).astype(np.int64)
            root = join_roots(root, a, b)
        some = np.flatnonzero(found)
        return pa.table({"id": pa.array(ids[some]), "n_links": pa.array(found[some]), "root": pa.array(ids[root[some]])})

    return links


def near_vectors(
    vectors: DataFrame, least: float, pivots: int = 512, nearest: int = 5, shared: int = 2, most: int = 4096, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of `vectors`.

    Vectors are linked if their cosine is `least` or more and they have at
    least `shared` of their `nearest` pivots in common. No pair below `least`
    is linked; a few at the limit may be missed, as they share too few pivots.
    `component_id` is the smallest id that links lead to, and one row of each
    component is `kept`. Equal vectors are compared once, however many there
    are. Vectors that are null or zero, or hold a null, NaN or infinite
    component, have no links; nor do vectors of different length. Repeated ids
    count as vectors of their own, and a null id can't name a component.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.when(usable(F.col(vector)), F.col(vector)).alias("vector"))
    path = scratch_path(spark, "distinct-vectors")
    distinct = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    distinct.select(F.monotonically_increasing_id().alias("id"), "first", "copies", "vector").write.parquet(path)
    distinct = spark.read.schema(f"id long, first long, copies long, vector {rows.schema['vector'].dataType.simpleString()}").parquet(path)
    described = nearest_pivots(distinct.select("id", "copies", "vector"), pick_pivots(distinct, pivots), nearest)
    lists = deal_lists(described, most).groupBy("size", "pivot", "a", "b")
    path = scratch_path(spark, "vector-links")
    lists.applyInArrow(link_list(least, shared), "id long, n_links long, root long").write.parquet(path)
    links = spark.read.schema("id long, n_links long, root long").parquet(path)
    groups = linked_groups(links.where("id != root").select(F.col("id").alias("src"), F.col("root").alias("dst")))
    counted = distinct.drop("vector").join(links.groupBy("id").agg(F.sum("n_links").alias("found")), "id", "left").join(groups, "id", "left")
    counted = counted.select("id", "first", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    smallest = counted.groupBy("component").agg(F.min("first").alias("component_id"))
    known = distinct.select("id", "vector").join(counted.join(smallest, "component"), "id").select("vector", "n_links", "component_id")
    named = rows.join(known, "vector", "left")
    component = F.coalesce("component_id", "vec_id")
    return named.select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept")
    )
