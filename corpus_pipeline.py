"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the last
return the columns of `documents`. `run` writes each result to the shared work
folder and reads it back, so a stage that fails can start again from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenum.llm import line_dedup, mixing, packing, quality, simhash
from plenum.llm.jobs import BYTE_BPE
from plenum.llm.tokens import tokenizer_file
from plenum.session import scratch_path, ship_package, table_path


USED = ["doc_id", "text", "source", "lang"]


def put_aside(docs: DataFrame) -> DataFrame:
    """`docs` with all columns that no stage uses in one, where none clashes with a stage's own."""
    rest = [c for c in docs.columns if c not in USED]
    return docs.select(*USED, F.struct(*(rest or ["doc_id"])).alias("_rest"))


def as_documents(made: DataFrame, docs: DataFrame) -> DataFrame:
    """`made` with the columns of `docs` again, and the length of the texts as they are now."""
    taken = {c: F.col(c) if c in USED else F.col("_rest").getField(c) for c in docs.columns}
    taken |= {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    return made.select(*(column.alias(name) for name, column in taken.items()))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes lines that are decoration, menus or boilerplate, and documents that are mostly such."""
    return as_documents(quality.quality_signals(put_aside(docs)).where("kept"), docs)


def shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves a line that ten or more documents share to the first of them; documents without text go."""
    ship_package(spark)
    cleaned = line_dedup.drop_common_lines(put_aside(docs), min_docs=10, keep_first=True)
    return as_documents(cleaned.where(F.col("text").rlike(quality.WORD)), docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of near copies: that of smallest id, or one without an id if none has any."""
    ship_package(spark)
    path = scratch_path(spark, "numbered")  # written, as row numbers may differ when worked out again
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("_row").alias("row"))
    groups = simhash.near_duplicates(rows.select(key.alias("key"), "text"), words=3, radius=3, doc_id="key")
    firsts = groups.where("doc_id.row = component_id.row").select(F.col("doc_id.row").alias("_row"))
    return rows.join(firsts, "_row", "left_semi").select(*docs.columns)


def balanced(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Samples documents so that small sources, languages and topics weigh more."""
    ship_package(spark)
    marked = mixing.vocabulary_topics(put_aside(docs), topics=8, tokenizer=tokenizer_file(BYTE_BPE))
    mixed = mixing.mix(marked, {"source": 0.8, "lang": 0.8, "topic": 0.9}, share=0.8, tokens="n_tokens")
    return as_documents(mixed.where("chosen"), docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 tokens, with their token ids."""
    ship_package(spark)
    return packing.pack(docs, tokenizer_file(BYTE_BPE), size=1024, end_id=0)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", shared_lines),
    ("near duplicates", near_copies),
    ("mixing", balanced),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in `folder`."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
