"""Words that are likely misspellings of more frequent ones.

One wrong letter changes the number of times each letter occurs in a word by at
most two in all, so words near each other in spelling have letter counts near
each other. The words of each length are dealt out to cells of a k-d tree over
letter counts. Within a cell, a k-d tree with a tight box around each node finds
the words whose counts are close enough, and only these are compared letter by
letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenum.session import scratch_path

LETTERS = "[a-zÀ-ÿ]"
AXES = 32  # letters whose code points differ by a multiple of it share a count, which only brings words closer


def count_words(docs: DataFrame, shortest: int, most_held: int = 1 << 18) -> DataFrame:
    """(word, n) over all texts of `docs` (text): runs of at least `shortest` Latin letters, with A-Z in lower case."""
    pattern = f"{LETTERS}{{{shortest},}}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = re.compile(pattern), Counter()
        out = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                counts.update(words.findall((text or b"").lower().decode()))
                if len(counts) > most_held:
                    yield out()
                    counts.clear()
        yield out()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letters_of(words: list[str]) -> np.ndarray:
    """The letters of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    counts, rows = np.zeros((len(letters), AXES), np.int32), np.arange(len(letters))
    for column in letters.T:
        counts[rows, column % AXES] += 1
    return counts


class CountTree:
    """A k-d tree over letter counts: each node has a box and two children, or the rows of a leaf.

    The boxes are tight around the rows. With `whole`, they instead cover all
    counts that fall on their side of each split, also those of other words.
    """

    def __init__(self, counts: np.ndarray, leaf: int, whole: bool = False):
        self.low, self.high, self.children, self.rows = [], [], [], []
        box = (np.zeros(AXES, np.int32), np.full(AXES, np.iinfo(np.int32).max, np.int32))
        waiting = [(np.arange(len(counts)), box, -1)]
        while waiting:
            rows, box, parent = waiting.pop()
            if parent >= 0:
                self.children[parent].append(len(self.low))
            own = counts[rows]
            tight = (own.min(axis=0), own.max(axis=0)) if len(rows) else box
            self.low.append(box[0] if whole else tight[0])
            self.high.append(box[1] if whole else tight[1])
            self.children.append([])
            if len(rows) <= leaf or (tight[0] == tight[1]).all():
                self.rows.append(rows)
                continue
            self.rows.append(None)
            axis = int(np.argmax(own.var(axis=0)))
            cut = min(int(np.median(own[:, axis])), int(tight[1][axis]) - 1)
            for below in (True, False):
                side = box[0].copy(), box[1].copy()
                side[below][axis] = cut if below else cut + 1
                waiting.append((rows[(own[:, axis] <= cut) == below], side, len(self.low) - 1))

    def near(self, counts: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, the rows of `counts` within `radius` of its box) for all leaves that are near any."""
        waiting = [(0, np.arange(len(counts)))]
        while waiting:
            node, rows = waiting.pop()
            own = counts[rows]
            away = (np.maximum(self.low[node] - own, 0) + np.maximum(own - self.high[node], 0)).sum(axis=1)
            rows = rows[away <= radius]
            if len(rows):
                if self.rows[node] is not None:
                    yield node, rows
                waiting += [(child, rows) for child in self.children[node]]


def sketch(counts: np.ndarray) -> np.ndarray:
    """Two bits for each letter: whether it occurs, and whether twice. No more bits differ than counts do."""
    bits = np.stack([counts > 0, counts > 1], axis=2).reshape(len(counts), -1)
    return np.packbits(bits, axis=1).view(np.uint64)[:, 0]


def one_letter_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each word of `a` turns into that of `b` by one letter replaced or, where `b` is longer, inserted."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return start + end >= a.shape[1]


def near_words(tree: CountTree, letters: np.ndarray, sketches: np.ndarray, asking: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows of `asking`, rows of `letters`) of all pairs that are one letter apart."""
    counts = letter_counts(asking)
    own, radius = sketch(counts), 2 if asking.shape[1] == letters.shape[1] else 1
    for leaf, rows in tree.near(counts, radius):
        members = tree.rows[leaf]
        for i in range(0, len(rows), 1 << 14):
            part = rows[i : i + (1 << 14)]
            a, b = np.nonzero(np.bitwise_count(own[part][:, None] ^ sketches[members][None, :]) <= radius)
            a, b = part[a], members[b]
            near = one_letter_apart(asking[a], letters[b])
            yield a[near], b[near]


def fit_cells(words: DataFrame, most: int, sample: int = 1 << 17) -> dict[int, CountTree]:
    """For each word length with more than `most` words, a k-d tree whose leaves are cells of about that
    many words. It is fitted on about `sample` words, picked by hash, and covers all others."""
    sizes = {r["size"]: r["count"] for r in words.groupBy(F.length("word").alias("size")).count().where(F.col("count") > most).collect()}
    if not sizes:
        return {}
    one_in = -(-sum(sizes.values()) // sample)
    picked = words.where(F.length("word").isin(list(sizes)) & (F.pmod(F.xxhash64("word"), F.lit(one_in)) == 0))
    by_size: dict[int, list[str]] = {}
    for row in picked.select("word").toLocalIterator():
        by_size.setdefault(len(row["word"]), []).append(row["word"])
    return {size: CountTree(letter_counts(letters_of(found)), max(1, len(found) * most // sizes[size]), whole=True) for size, found in by_size.items()}


def deal_words(words: DataFrame, cells: dict[int, CountTree]) -> DataFrame:
    """(size, cell, asks, word, n): each word in its own cell, and once more, asking, in each
    later cell of its length and each cell of the next that may hold words near it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            for size in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == size)
                counts = letter_counts(letters_of([words[i] for i in rows]))
                home = np.zeros(len(rows), np.int64)
                if size in cells:
                    for cell, found in cells[size].near(counts, 0):
                        home[found] = cell
                dealt = [(size, home, np.arange(len(rows)), False)]
                for other, radius in ((size, 2), (size + 1, 1)):
                    places = cells[other].near(counts, radius) if other in cells else [(0, np.arange(len(rows)))]
                    for cell, found in places:
                        found = found[home[found] < cell] if other == size else found
                        dealt.append((other, np.full(len(found), cell), found, True))
                for other, cell, found, asks in dealt:
                    picked = rows[found]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(found), other)),
                            pa.array(cell),
                            pa.array(np.full(len(found), asks)),
                            pa.array([words[i] for i in picked], pa.string()),
                            pa.array(n[picked]),
                        ],
                        ["size", "cell", "asks", "word", "n"],
                    )

    return words.mapInArrow(run, "size long, cell long, asks boolean, word string, n long")


def search_cell(rows: pa.Table) -> pa.Table:
    """For each word that has near ones in this cell: how many, and the most frequent of them."""
    asks, n = rows["asks"].to_numpy(), rows["n"].to_numpy()
    words = np.array(rows["word"].to_pylist(), object)
    found, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    order = np.lexsort((words.astype(str), -n))
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    members = np.flatnonzero(~asks)
    if len(members):
        letters = letters_of(words[members].tolist())
        counts = letter_counts(letters)
        tree, sketches = CountTree(counts, 64), sketch(counts)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for size in np.unique(lengths[asks]).tolist():
            asking = np.flatnonzero(asks & (lengths == size))
            for a, b in near_words(tree, letters, sketches, letters_of(words[asking].tolist())):
                a, b = asking[a], members[b]
                for own, other in ((a, b), (b, a)):
                    np.add.at(found, own, 1)
                    np.minimum.at(best, own, place[other])
        for a, b in near_words(tree, letters, sketches, letters):
            np.add.at(found, members[a], 1)
            np.minimum.at(best, members[a], place[members[b]])
    some = np.flatnonzero(found)
    form = order[best[some]]
    return pa.table({
        "word": pa.array(words[some].tolist(), pa.string()),
        "n_near": pa.array(found[some]),
        "form": pa.array(words[form].tolist(), pa.string()),
        "form_n": pa.array(n[form], pa.int64()),
    })


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for `forms` (word, form): the last word that forms lead to. Each pass doubles the steps taken."""
    spark, steps = forms.sparkSession, forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while True:
        path = scratch_path(spark, "roots")
        steps.write.parquet(path)
        steps = spark.read.schema("word string, root string, moved boolean").parquet(path)
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, factor: int = 5, cell_words: int = 1 << 15, text: str = "text") -> DataFrame:
    """(word, form, root, n, n_near, form_n) for all words of at least `shortest`
    letters and `least` occurrences in the texts.

    Words are near if they differ by one letter inserted, deleted or replaced;
    a word has `n_near` such. Its `form` is the most frequent of them, the
    first in code-point order among equals, if that has at least `factor`
    times its occurrences; else null. `root` follows forms to the last, and is
    the word itself without one. Words are runs of Latin letters, with A-Z in
    lower case. Null and empty texts have none, repeated rows count each time,
    and a text may be of any length. No word is left out of the search.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "words")
    count_words(docs.select(F.col(text).alias("text")), shortest).where(F.col("n") >= least).write.parquet(path)
    words = spark.read.schema("word string, n long").parquet(path)
    dealt = deal_words(words, fit_cells(words, cell_words))
    near = dealt.groupBy("size", "cell").applyInArrow(search_cell, "word string, n_near long, form string, form_n long")
    nearest = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    strong = -F.col("best.less") >= factor * F.col("n")
    path = scratch_path(spark, "forms")
    words.join(nearest, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(strong, F.col("best.form")).alias("form"),
        F.when(strong, -F.col("best.less")).alias("form_n"),
    ).write.parquet(path)
    formed = spark.read.schema("word string, n long, n_near long, form string, form_n long").parquet(path)
    roots = follow_forms(formed.where("form is not null").select("word", "form"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
