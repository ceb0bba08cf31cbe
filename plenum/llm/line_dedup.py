"""Drop lines that many documents share.

The keys of all lines seen so far are held in sorted runs on levels: each new
batch of documents adds one small run, and when a level is full its runs merge
into one run of the next level. So a key is rewritten a few times only, however
many batches come. Documents are cleaned by joining their line keys with the
runs; lines without a match there stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenum.llm.batches import extend
from plenum.session import scratch_path


def line_keys(text: str | None) -> list[bytes]:
    """One key per line: a 128-bit hash of the line without white space at its
    ends and with A-Z in lower case; of a blank line, nothing."""
    import xxhash

    lines = (text or "").encode().lower().split(b"\n")
    return [xxhash.xxh3_128_digest(k) if (k := line.strip(b" \t\n\v\f\r")) else b"" for line in lines]


class LineRuns:
    """Sorted runs of (key, n_docs, first_doc) in a shared folder, on levels of up to `fanout` runs."""

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 4):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, keys: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}-run-{self.written}"
        self.written += 1
        keys.sortWithinPartitions("key").write.parquet(path)
        self.levels.extend([] for _ in range(level + 1 - len(self.levels)))
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = [self.spark.read.parquet(p) for p in paths]
        return reduce(DataFrame.unionByName, runs).groupBy("key").agg(
            F.sum("n_docs").alias("n_docs"), F.min("first_doc").alias("first_doc")
        )

    def add(self, lines: DataFrame) -> None:
        """Adds a batch of (key, doc), one row for each key and document."""
        self._write(lines.groupBy("key").agg(F.count("*").alias("n_docs"), F.min("doc").alias("first_doc")), 0)

    def common(self, min_docs: int) -> DataFrame:
        """Keys found in at least `min_docs` documents of all batches."""
        return self._merged([p for level in self.levels for p in level]).where(F.col("n_docs") >= min_docs)


def drop_common_lines(
    docs: DataFrame, min_docs: int, keep_first: bool = False, batches: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """`docs` with `text` freed of lines found in at least `min_docs` documents,
    and with `n_lines` (before) and `n_dropped`.

    Lines are compared without white space at their ends and without A-Z case.
    With `keep_first`, the document of smallest id keeps its copies; rows without
    an id come last. Blank lines always stay. A null or empty text is one blank
    line and comes back empty; one of any length is split into all its lines.
    Each row counts as one document, also where rows or ids repeat. The documents go into the
    runs in `batches` parts, all before the first line is dropped.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "line-runs")

    def start_keys():
        return lambda texts: ([list({k for k in line_keys(t) if k}) for t in texts],)

    numbered = f"{folder}/documents"  # written, as row numbers may differ when worked out again
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(numbered)
    docs = spark.read.parquet(numbered)
    doc = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.col("_row").alias("row"))
    rows = docs.select(doc.alias("doc"), F.col(text).alias("body"))
    found = extend(rows, ["body"], {"keys": "array<binary>"}, start_keys, drop=("body",))
    part = F.pmod(F.xxhash64("doc.row"), F.lit(batches)).alias("part")
    found.select("doc", part, F.explode("keys").alias("key")).write.partitionBy("part").parquet(f"{folder}/lines")
    lines = spark.read.schema("doc {}, key binary, part int".format(rows.schema["doc"].dataType.simpleString())).parquet(f"{folder}/lines")

    runs = LineRuns(spark, f"{folder}/runs")
    for i in range(batches):
        runs.add(lines.where(F.col("part") == i))
    common = runs.common(min_docs)
    common.write.parquet(f"{folder}/common")  # read back, Spark can split the lines of a very common key over tasks
    hits = lines.join(spark.read.schema(common.schema).parquet(f"{folder}/common"), "key")
    if keep_first:
        hits = hits.where("doc.row != first_doc.row")
    gone = hits.groupBy(F.col("doc.row").alias("_row")).agg(F.collect_set("key").alias("_gone"))

    def start_drop():
        def work(texts, dropped):
            kept, n_lines, n_dropped = [], [], []
            for body, keys in zip(texts, dropped):
                split = (body or "").split("\n")
                rest = split
                if keys:
                    keys = set(keys)
                    rest = [line for line, key in zip(split, line_keys(body)) if key not in keys]
                kept.append("\n".join(rest))
                n_lines.append(len(split))
                n_dropped.append(len(split) - len(rest))
            return kept, n_lines, n_dropped

        return work

    joined = docs.join(gone, "_row", "left").drop("_row")
    new = {text: "string", "n_lines": "long", "n_dropped": "long"}
    return extend(joined, [text, "_gone"], new, start_drop, drop=("_gone",))
