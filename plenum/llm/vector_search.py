"""Exact search for the vectors of largest inner product, with k-d trees.

The vectors are dealt out to shards. Each shard splits its vectors at the
median of the widest axis down to small leaves, and keeps the tight bounding
box of every node. A query visits nodes in order of the largest inner product
that their boxes allow and stops when no box can beat its k-th best score. Each
query first searches its own shard; the score reached there goes with it to all
others, which so skip most of their boxes where the data allow it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plenum.session import scratch_path

NO_FLOOR = -(1 << 63)


class BoxTree:
    """A k-d tree over whole-number vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = 128):
        self.ids, self.vectors = ids, vectors
        lows, highs, self.children, self.rows = [], [], [], []
        waiting = [(np.arange(len(ids)), -1)]
        while waiting:
            rows, parent = waiting.pop()
            own = vectors[rows]
            low, high = own.min(axis=0), own.max(axis=0)
            if parent >= 0:
                self.children[parent].append(len(lows))
            lows.append(low)
            highs.append(high)
            self.children.append([])
            axis = int(np.argmax(high.astype(float) - low)) if len(low) else 0
            if len(rows) <= leaf or (low == high).all():
                self.rows.append(rows)
                continue
            self.rows.append(None)
            order = np.argpartition(own[:, axis], len(rows) // 2)
            waiting += [(rows[order[: len(rows) // 2]], len(lows) - 1), (rows[order[len(rows) // 2 :]], len(lows) - 1)]
        self.low, self.high = np.array(lows, float), np.array(highs, float)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, no less than any inner product in the node's box."""
        q = queries.astype(float)
        reach = np.maximum(q, 0) @ self.high.T + np.minimum(q, 0) @ self.low.T
        rounding = np.abs(q) @ np.maximum(np.abs(self.low), np.abs(self.high)).T
        return reach + rounding * (1e-15 * q.shape[1])

    def best(self, own_id: int, query: np.ndarray, bounds: np.ndarray, k: int, floor: int) -> list[tuple[int, int]]:
        """Up to k (score, id) of at least `floor`, best first, ties by smaller id; not the query's own id."""
        found: list[tuple[int, int]] = []  # a heap: the worst of the best k first
        nodes = [(-bounds[0], 0)]
        while nodes:
            bound, node = heapq.heappop(nodes)
            if -bound < floor:
                break
            rows = self.rows[node]
            if rows is None:
                for child in self.children[node]:
                    if bounds[child] >= floor:
                        heapq.heappush(nodes, (-bounds[child], child))
                continue
            scores = self.vectors[rows] @ query
            for i in np.flatnonzero(scores >= floor):
                item = (int(scores[i]), -int(self.ids[rows[i]]))
                if -item[1] == own_id:
                    continue
                if len(found) < k:
                    heapq.heappush(found, item)
                elif item > found[0]:
                    heapq.heapreplace(found, item)
            if len(found) == k:
                floor = max(floor, found[0][0])
        return [(score, -key) for score, key in sorted(found, reverse=True)]


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null for a vector that is null or holds a null, NaN or infinite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def search_shards(rows: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score) of each shard's best k for the queries sent to it.

    `rows` has (shard, asks, id, vector, floor): a shard's vectors and the
    queries. Only one shard's vectors and one batch of queries are held.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, vectors, tree = None, [], [], None
        for batch in batches:
            shards, asks, keys, floors = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "asks", "id", "floor"))
            values, offsets = batch.column("vector").values.to_numpy(), batch.column("vector").offsets.to_numpy()
            cuts = np.flatnonzero((shards[1:] != shards[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(keys)]):
                if a == b:
                    continue
                block = values[offsets[a] : offsets[b]].reshape(b - a, -1)
                if shards[a] != current:
                    current, ids, vectors, tree = shards[a], [], [], None
                if not asks[a]:
                    ids.append(keys[a:b])
                    vectors.append(block)
                    continue
                if not ids:
                    continue
                tree = tree or BoxTree(np.concatenate(ids), np.concatenate(vectors))
                out: list[tuple[int, int, int]] = []
                for i in range(0, b - a, 256):
                    for key, query, bounds, floor in zip(keys[a + i : b], block[i : i + 256], tree.bounds(block[i : i + 256]), floors[a + i : b]):
                        out += [(key, found, score) for score, found in tree.best(int(key), query, bounds, k, int(floor))]
                columns = zip(*out) if out else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    placed = rows.repartition("shard").sortWithinPartitions("shard", "asks")
    return placed.mapInArrow(run, "query_id long, vec_id long, score long")


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int, scale: int = 1024, shard_rows: int = 16_384, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that `is_query` marks, the
    k other rows of largest inner product, ties by smaller id.

    Components count as floor(scale * x). A vector that is null or holds a
    null, NaN or infinite component takes no part; vectors of different length
    don't meet. Rows with the query's own id are left out. Rows that repeat
    are found as often as they occur. The result is exact.
    """
    spark, path = vectors.sparkSession, scratch_path(vectors.sparkSession, "vectors")
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("id"), is_query.alias("asks"), whole_numbers(F.col(vector), scale).alias("vector")
    ).where("id is not null and vector is not null")
    rows.write.parquet(path)
    rows = spark.read.schema("id long, asks boolean, vector array<long>").parquet(path)
    shards = -(-rows.count() // shard_rows) or 1
    # Vectors of one length share shards: a shard is a length and a number.
    shard = lambda number: F.size("vector") * F.lit(shards).cast("long") + number
    home = F.pmod(F.xxhash64("id"), F.lit(shards))
    held = rows.select(shard(home).alias("shard"), F.lit(False).alias("asks"), "id", "vector", F.lit(NO_FLOOR).alias("floor"))
    queries = rows.where("asks").dropDuplicates(["id"])
    near = search_shards(held.unionByName(queries.select(shard(home).alias("shard"), "asks", "id", "vector", F.lit(NO_FLOOR).alias("floor"))), k)
    near = near.checkpoint()
    full = near.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") == k, F.min("score")).alias("reached"))
    elsewhere = queries.join(full, "id", "left").withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(F.col("number") != home)
    sent = elsewhere.select(shard(F.col("number")).alias("shard"), "asks", "id", "vector", F.coalesce("reached", F.lit(NO_FLOOR)).alias("floor"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        near.unionByName(search_shards(held.unionByName(sent), k))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
