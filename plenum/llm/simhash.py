"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits agree in some of their bit blocks, so
only fingerprints that share two blocks are compared. The comparison is
bit-sliced: bit j of all fingerprints of a sorted run lies in plane j, one
machine word for 64 of them. Neighbours at one distance in the run are compared
by shifting the planes, and carry-save counters add up the differing bits of
all 64 at once. Words in which every count exceeds the radius are given up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenum.llm.batches import extend
from plenum.operators.components import linked_groups
from plenum.session import scratch_path

ONES = np.uint64(0xFFFFFFFFFFFFFFFF)
SHINGLE_BLOCK = 1 << 16


def fingerprint(text: str | None, words: int) -> int:
    """64-bit SimHash of the text's shingles of so many words, as a signed integer.

    A-Z count as lower case, and ASCII white space separates words. A text of
    fewer words is one shingle; one without words has fingerprint 0.
    """
    import xxhash

    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(words, len(found)) - 1 :].tolist()
    hash_of, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(ends), SHINGLE_BLOCK):
        hashes = [hash_of(joined[a:b], 42) for a, b in zip(starts[i : i + SHINGLE_BLOCK], ends[i : i + SHINGLE_BLOCK])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(ends)).view(">i8")[0])


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Bit j of all fingerprints as row j, 64 of them in a word, and a spare word at the end."""
    lanes = -(-len(prints) // 64) * 64 + 64
    bits = np.zeros((64, lanes), np.uint8)
    bits[:, : len(prints)] = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    return np.packbits(bits, axis=1, bitorder="little").view("<u8")


def close_neighbours(planes: np.ndarray, same: np.ndarray, step: int, radius: int) -> np.ndarray:
    """The i for which `same[i]` holds and fingerprints i and i + step differ in at most `radius` bits."""
    lanes = np.zeros((planes.shape[1] - 1) * 64, np.uint8)
    lanes[: len(same)] = same
    wanted = np.packbits(lanes, bitorder="little").view("<u8")
    at = np.flatnonzero(wanted)
    alive = wanted[at]
    over, (skip, shift) = np.zeros(len(at), np.uint64), divmod(step, 64)
    # Counters start so high that the count after `radius` overflows them.
    size = (radius + 1).bit_length()
    start = (1 << size) - 1 - radius
    counters = [np.full(len(at), ONES if start >> k & 1 else 0, np.uint64) for k in range(size)]
    for j in range(64):
        other = planes[j][np.minimum(at + skip, planes.shape[1] - 1)]
        if shift:
            beyond = planes[j][np.minimum(at + skip + 1, planes.shape[1] - 1)]
            other = other >> np.uint64(shift) | beyond << np.uint64(64 - shift)
        carry = planes[j][at] ^ other
        for k in range(size):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if j % 8 == 7:
            left = np.flatnonzero(alive & ~over)
            if len(left) < len(at):
                at, alive, over, counters = at[left], alive[left], over[left], [c[left] for c in counters]
            if not len(at):
                return at
    near = np.zeros(len(lanes) // 64, "<u8")
    near[at] = alive & ~over
    return np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little"))


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`root` after linking each a with its b; the root is the smallest index of its class."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (up := root[root]).tobytes() != root.tobytes():
            root = up


def linked_in_runs(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by key: fingerprints with a close one of the same key, each beside the first of its class."""
    planes, root, step = bit_planes(prints), np.arange(len(prints)), 1
    while step < len(keys) and (same := keys[step:] == keys[:-step]).any():
        near = close_neighbours(planes, same, step, radius)
        if len(near):
            root = join_roots(root, near, near + step)
        step += 1
    linked = np.flatnonzero(root != np.arange(len(root)))
    return prints[linked], prints[root[linked]]


def shared_blocks(print_: Column, radius: int) -> Column:
    """Keys of a fingerprint: its bits in every two of `radius` + 2 blocks. Close ones share a key."""
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    masks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(masks, 2))]
    return F.array(*(F.struct(F.lit(i).alias("pair"), print_.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)))


def close_links(prints: DataFrame, radius: int, most: int = 20_000) -> DataFrame:
    """(src, dst): links that connect all distinct fingerprints `print` within `radius` bits, directly or in steps.

    A key of more than `most` fingerprints is dealt out: they are cut into
    parts, and every two parts meet in a group of their own.
    """
    keyed = prints.select("print", F.explode(shared_blocks(F.col("print"), radius)).alias("key"))
    crowded = keyed.groupBy("key").count().where(F.col("count") > most)
    parts = F.coalesce(F.ceil(F.col("count") / most), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("print"), parts).cast("int")
    dealt = (
        keyed.join(crowded, "key", "left")
        .select("print", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .select("print", F.xxhash64("key.pair", "key.bits", F.least("own", "other"), F.greatest("own", "other")).alias("key"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        rows = 0

        def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x) for x in linked_in_runs(keys, values, radius)], ["src", "dst"])

        for batch in batches:
            held.append((batch.column("key").to_numpy(), batch.column("print").to_numpy()))
            rows += batch.num_rows
            if rows >= SHINGLE_BLOCK and held[-1][0][-1] != held[0][0][0]:
                keys, values = (np.concatenate(x) for x in zip(*held))
                cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
                yield links(keys[:cut], values[:cut])
                held, rows = [(keys[cut:], values[cut:])], len(keys) - cut
        if rows:
            yield links(*(np.concatenate(x) for x in zip(*held)))

    placed = dealt.repartition("key").sortWithinPartitions("key")
    return placed.mapInArrow(run, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, words: int, radius: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of `docs`.

    Documents whose fingerprints differ in at most `radius` bits are linked;
    `component_id` is the smallest id that links lead to. The fingerprint is
    written as 16 hexadecimal digits. Texts without words, null ones included,
    have fingerprint 0 and are linked like any other. Equal texts share a
    fingerprint, so copies cost one comparison however many they are. Repeated
    rows stay; a null id gets the component of its text.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "fingerprints")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    extend(rows, ["text"], {"print": "long"}, lambda: lambda texts: ([fingerprint(t, words) for t in texts],), drop=("text",)).write.parquet(path)
    marked = spark.read.schema(f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, print long").parquet(path)
    firsts = marked.groupBy("print").agg(F.min("doc_id").alias("first"))
    classes = linked_groups(close_links(firsts.select("print"), radius))
    rooted = firsts.join(classes.withColumnRenamed("id", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("print", "component_id")
    return marked.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
