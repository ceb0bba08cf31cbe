"""Word sequences that occur more often than their parts suggest, per language.

The words of the documents are cut into shards, and each shard gets an FM-index
over word numbers: its rotations in sorted order, of which only the word before
each is kept. Rotations that start with the same phrase are neighbours there, so
a phrase is an interval, and its length the count. Phrases grow one word at a
time in all shards at once: the phrase of one interval is extended to the left by
the words before it, and kept where the interval of its first words is frequent
too. Counts are summed over all shards before the next word, so that only
phrases frequent in the whole corpus grow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plenum.session import scratch_path

BREAK = b"."
# A-Z to lower case, tabs to spaces, and all that ends a piece to the break.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 9)
PLACE_BITS = 31  # of a place, the bits for the row of the index; the others number the shard
MOST_ROWS = (1 << PLACE_BITS) - 1


def words_and_breaks(texts: list[bytes]) -> list[bytes]:
    """All words of the texts in order, with a break after each piece."""
    return [*BREAK.join(texts).translate(FOLD).replace(BREAK, b" . ").split(), BREAK]


def word_before(words: np.ndarray, depth: int) -> np.ndarray:
    """For each rotation of `words`, sorted by its first `depth` words, the word before it."""
    rank, reach = words.astype(np.int64), 1
    order = np.argsort(rank)
    while reach < depth:
        step = min(reach, depth - reach)
        pair = rank * (int(rank.max()) + 1) + np.roll(rank, -step)
        order = np.argsort(pair)
        pair = pair[order]
        rank = np.empty_like(rank)
        rank[order] = np.concatenate([[0], np.cumsum(pair[1:] != pair[:-1])])
        reach += step
    return words[order - 1]


def index_shards(docs: DataFrame, depth: int, shard_words: int) -> DataFrame:
    """The index of each shard of `docs` (lang, text), compressed as `before`, with
    its distinct `words`, the row of each word's first rotation and its number of
    rotations, and the number of all words. Word 0 is the break."""
    schema = "shard long, lang string, words array<string>, firsts array<long>, counts array<long>, n_words long, before binary"
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.int64(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = 0
        numbers: dict[str, dict[bytes, int]] = {}
        held: dict[str, list[np.ndarray]] = {}

        def shard(lang: str) -> pa.RecordBatch:
            nonlocal made
            words, text = [w.decode() for w in numbers.pop(lang)], np.concatenate(held.pop(lang))
            counts = np.bincount(text)
            packed = zstandard.compress(word_before(text, depth).tobytes(), 1)
            number = TaskContext.get().partitionId() << 12 | made
            made += 1
            values = [number, lang, words, np.cumsum(counts) - counts, counts, len(text) - counts[0], packed]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()
            for lang in sorted(set(langs)):
                own = [t for t, other in zip(texts, langs) if other == lang]
                for i in range(0, len(own), 256):
                    known = numbers.setdefault(lang, {BREAK: 0})
                    found = words_and_breaks(own[i : i + 256])
                    for word in set(found).difference(known):
                        known[word] = len(known)
                    held.setdefault(lang, []).append(np.fromiter(map(known.__getitem__, found), np.int32, len(found)))
                    if sum(map(len, held[lang])) >= shard_words:
                        yield shard(lang)
        for lang in list(held):
            yield shard(lang)

    return docs.mapInArrow(run, schema)


def extend_phrases(first: np.ndarray, length: np.ndarray, phrase: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
    """Extends the phrases of one index by a word.

    Each phrase is `length` rows from row `first` on. Returns, for each longer
    phrase whose first and last words are both among `phrase`, these two, its
    first row and its number of rows.
    """
    starts = np.zeros(len(before), np.int64)
    order = np.argsort(first)
    at = np.repeat(first[order] - np.concatenate([[0], np.cumsum(length[order])[:-1]]), length[order]) + np.arange(length.sum())
    starts[at] = np.repeat(order + 1, length[order])  # 1 + the phrase that each row starts with
    # The k-th row before which a word stands is the rest of the k-th row that starts with that word.
    rest = np.argsort(before, kind="stable")
    rows = np.flatnonzero((starts > 0) & (starts[rest] > 0))
    head, tail = starts[rows], starts[rest[rows]]
    new = np.flatnonzero(np.concatenate([[True], (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])])) if len(rows) else rows
    return phrase[head[new] - 1], phrase[tail[new] - 1], rows[new], np.diff(np.append(new, len(rows)))


def longer_phrases(shards: DataFrame, phrases: DataFrame) -> DataFrame:
    """(head, tail, place, n): in each shard, the phrases a word longer than `phrases`
    (place, n, id) whose first and last words are among these."""

    def extended(index: pa.Table, known: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64)] * 4
        if len(known) and len(index):
            before = np.frombuffer(zstandard.decompress(index["before"][0].as_py()), np.int32)
            place, n, phrase = (known[c].to_numpy() for c in ("place", "n", "id"))
            head, tail, first, length = extend_phrases(place & MOST_ROWS, n, phrase, before)
            columns = [head, tail, first + (int(place[0]) & ~MOST_ROWS), length]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["head", "tail", "place", "n"])

    own = phrases.select(F.shiftright("place", PLACE_BITS).alias("shard"), "place", "n", "id")
    both = shards.select("shard", "before").groupBy("shard").cogroup(own.groupBy("shard"))
    return both.applyInArrow(extended, "head long, tail long, place long, n long")


def frequent_everywhere(found: DataFrame, phrase: list[str], least: int) -> DataFrame:
    """The rows of `found` (phrase..., place, n) whose phrase has at least `least` occurrences in all
    shards together, with this `total` and the `id` of the phrase: its smallest place."""
    same = Window.partitionBy(*phrase)
    marked = found.select("*", F.sum("n").over(same).alias("total"), F.min("place").over(same).alias("id"))
    return marked.where(F.col("total") >= least)


def stored(frame: DataFrame, name: str) -> DataFrame:
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def phrase_counts(docs: DataFrame, least: int, longest: int, shard_words: int = 1 << 22, lang: str = "lang", text: str = "text") -> DataFrame:
    """All phrases of 2 to `longest` words with at least `least` occurrences in their language.

    Returns (lang, words, starts, ends, longer, n). `starts` has the counts of
    the phrase's first 1, 2, ... words, `ends` those of its last; both end with
    the count of the phrase. `longer` is the largest count of a phrase of up to
    `longest` words around it, or null; `n` counts all words of the language.
    Words are split at spaces and tabs, A-Z count as lower case, and no phrase
    reaches over `.,;:!?` or the end of a line. Overlapping occurrences count,
    and so do repeated rows. A null text is empty, a null language `und`.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")), F.coalesce(F.col(text), F.lit("")))
    shards = stored(index_shards(rows, longest, shard_words), "phrase-index")
    sizes = shards.groupBy("lang").agg(F.sum("n_words").alias("n"))
    words = shards.select("shard", "lang", F.explode(F.slice(F.arrays_zip("words", "firsts", "counts"), 2, 1 << 30)).alias("w"))
    place = F.shiftleft("shard", PLACE_BITS) + F.col("w.firsts")
    words = words.select("lang", F.col("w.words").alias("word"), place.alias("place"), F.col("w.counts").alias("n"))
    level = stored(frequent_everywhere(words, ["lang", "word"], least), "frequent-words")
    known = level.where("place = id").select("id", "lang", F.array("word").alias("words"), F.array("total").alias("starts"), F.array("total").alias("ends"))
    found = None
    for length in range(2, longest + 1):
        level = stored(frequent_everywhere(longer_phrases(shards, level), ["head", "tail"], least), f"frequent-phrases-{length}")
        distinct = level.where("place = id").select("id", "head", "tail", "total")
        if length > 2:
            around = distinct.select(F.explode(F.array("head", "tail")).alias("id"), "total").groupBy("id").agg(F.max("total").alias("longer"))
            complete = known.join(around, "id", "left").drop("id")
            found = found.unionByName(complete) if found else complete
        heads, tails = known.withColumnRenamed("id", "head").drop("ends"), known.select(F.col("id").alias("tail"), F.col("words").alias("last"), "ends")
        known = stored(
            distinct.join(heads, "head").join(tails, "tail").select(
                "id",
                "lang",
                F.concat("words", F.slice("last", -1, 1)).alias("words"),
                F.concat("starts", F.array("total")).alias("starts"),
                F.concat("ends", F.array("total")).alias("ends"),
            ),
            f"phrases-{length}",
        )
    complete = known.drop("id").withColumn("longer", F.lit(None).cast("long"))
    return (found.unionByName(complete) if found else complete).join(sizes, "lang")


def collocations(docs: DataFrame, least: int, longest: int, top: int, within: int = 100, **columns: str) -> DataFrame:
    """Each language's `top` phrases of 2 to `longest` words that hold together best.

    A phrase of `a` occurrences that is cut into parts of `l` and `r`
    occurrences scores floor(1000 a n / (l r)) there, with `n` the words of the
    language; its weakest cut counts, the first of equals. A phrase goes if one
    around it, of up to `longest` words, has at least `within` percent of its
    occurrences. Returns (lang, rank, phrase, a, l, r, n, score), ordered by
    score, occurrences and phrase. `phrase_counts` says what counts as a phrase.
    Tables without a frequent phrase give no rows.
    """
    free = phrase_counts(docs, least, longest, **columns).where(
        F.col("longer").isNull() | (100 * F.col("longer") < within * F.element_at("starts", -1))
    )
    # Decimals, as the products may pass 64 bits.
    cuts = F.expr("""
        transform(sequence(1, size(words) - 1), k -> struct(
            (1000BD * element_at(starts, -1)::decimal(19, 0) * n::decimal(19, 0))
                div (starts[k - 1]::decimal(19, 0) * ends[size(words) - k - 1]::decimal(19, 0)) AS score,
            k, starts[k - 1] AS l, ends[size(words) - k - 1] AS r))""")
    scored = free.select("lang", F.array_join("words", " ").alias("phrase"), F.element_at("starts", -1).alias("a"), "n", F.array_min(cuts).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
