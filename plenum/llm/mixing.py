"""Sample documents so that sources, languages and topics reach target weights.

Iterative proportional fitting works on one row per combination of source,
language and topic: it scales the token weights until they add up to each
target in turn, over and over, until all hold at once. Each document is then
kept with a probability in proportion to its combination's weight.
"""

from __future__ import annotations

from warnings import warn
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenum.llm.batches import extend
from plenum.llm.tokens import Encoder
from plenum.session import scratch_path


def vocabulary_topics(docs: DataFrame, topics: int, tokenizer: str, text: str = "text") -> DataFrame:
    """`docs` with `n_words`, `n_tokens` and, for tables without a topic of their own,
    `topic`: the one of so many equal parts of the vocabulary from which most of the
    text's longer words come; null without such words.

    `tokenizer` is the path of a byte-level BPE file on every executor.
    """

    def start():
        length = Encoder(tokenizer).length

        def work(texts):
            counts, found = [], []
            for body in texts:
                words = (body or "").lower().encode().split()
                long = np.fromiter((crc32(w) for w in words if len(w) > 8), np.int64)
                counts.append(len(words))
                found.append(int(np.bincount(long % topics).argmax()) if len(long) else None)
            return counts, [length(t) for t in texts], found

        return work

    return extend(docs, [text], {"n_words": "long", "n_tokens": "long", "topic": "int"}, start)


def category(name: str) -> Column:
    """The value as text that also tells null from any value."""
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(""))


def tempered_shares(cells: DataFrame, column: str, power: float) -> DataFrame:
    """(column, share): each category's share of the tokens, raised to `power` and scaled to add up to 1.
    A power under 1 lifts small categories."""
    sizes = cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0]
    return sizes.select(column, F.try_divide("size", F.lit(total)).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3) -> DataFrame:
    """`cells` with `weight`: shares of the tokens that meet all targets.

    `cells` has a column for each target and `tokens`; each target is (column,
    share). Goes on until no category is off by more than `tolerance` of its
    share. Targets may contradict each other; once a pass brings them less than 1%
    closer, a warning says how far off they are, and the last one holds exactly. A category without
    a target gets no weight, one without tokens stays empty.
    """
    spark = cells.sparkSession
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    off_before = float("inf")
    while True:
        off = []
        for column, target in targets.items():
            sums = cells.groupBy(column).agg(F.sum("weight").alias("_sum"))
            factors = sums.join(target, column, "left").select(
                column, F.coalesce(F.try_divide("share", "_sum"), F.lit(0.0)).alias("_factor"), F.abs(F.try_divide("_sum", "share") - 1).alias(f"_off_{column}")
            )
            cells = cells.join(factors, column).withColumn("weight", F.col("weight") * F.col("_factor")).drop("_factor")
            off.append(f"_off_{column}")
        path = scratch_path(spark, "raked")
        cells.write.parquet(path)
        cells = spark.read.parquet(path)
        worst = cells.agg(F.greatest(*(F.max(c) for c in off), F.lit(0.0))).first()[0]
        cells = cells.drop(*off)
        if worst <= tolerance:
            return cells
        if worst > 0.99 * off_before:
            warn(f"Targets are hard to meet together: a category is off by {worst:.1%} of its share.", stacklevel=2)
            return cells
        off_before = worst


def keep_rates(cells: DataFrame, share: float) -> DataFrame:
    """`cells` with `rate`, at most 1 and otherwise in proportion to weight over
    tokens, such that `share` of all tokens are expected to stay."""
    pull = F.try_divide("weight", "tokens")
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    factor, fixed = 0.0, -1.0
    while True:
        over = (pull * factor >= 1) if factor else F.lit(False)
        full, rest = cells.agg(
            F.coalesce(F.sum(F.when(over, F.col("tokens"))), F.lit(0)), F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0))
        ).first()
        if full == fixed or not rest:
            return cells.withColumn("rate", F.least(F.lit(1.0), F.coalesce(pull * (factor or 0.0), F.lit(1.0))))
        fixed, factor = full, (share * total - full) / rest


def mix(docs: DataFrame, powers: dict[str, float], share: float, tokens: str = "n_words", seed: int = 0, doc_id: str = "doc_id") -> DataFrame:
    """`docs` with `rate`, the probability with which each is kept, and `chosen`.

    `powers` names the columns to balance and how far (`tempered_shares`);
    `share` is the part of all tokens to keep. Null is a category of its own.
    The choice hangs on doc_id and `seed` alone, so repeated rows share it and
    a task that runs again makes the same one. Documents without tokens are
    kept.
    """
    path = scratch_path(docs.sparkSession, "counted")  # written, as the counts are read twice
    docs.select("*", *(category(c).alias(f"_mix_{c}") for c in powers)).write.parquet(path)
    marked = docs.sparkSession.read.parquet(path)
    names = [f"_mix_{c}" for c in powers]
    path = scratch_path(docs.sparkSession, "cells")
    marked.groupBy(*names).agg(F.sum(tokens).alias("tokens")).write.parquet(path)
    cells = docs.sparkSession.read.parquet(path)
    targets = {f"_mix_{c}": tempered_shares(cells, f"_mix_{c}", p) for c, p in powers.items()}
    rates = keep_rates(rake(cells, targets), share).select(*names, F.col("rate").alias("_rate"))
    drawn = F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    rated = marked.drop("rate", "chosen").join(rates, names, "left").drop(*names)
    return rated.withColumnRenamed("_rate", "rate").withColumn("chosen", drawn < F.col("rate"))
