"""Jobs over the landed `documents`, `labels` and `embeddings` tables.

Each takes (spark, folder) and covers every row and every whole text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenum.llm import collocations, line_dedup, mixing, packing, pii, quality, simhash, token_counts, token_files, toxicity, vector_groups, vector_search
from plenum.llm.tokens import tokenizer_file
from plenum.session import scratch_path, ship_package, table_path

BYTE_BPE = "byte_bpe_50k.json"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(folder, table))


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many of them ten or more documents share, and a digest of the rest."""
    cleaned = line_dedup.drop_common_lines(read(spark, folder, "documents").select("doc_id", "text"), min_docs=10)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def balanced_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the rate at which its source, language and topic are sampled, and whether it was chosen."""
    docs = mixing.vocabulary_topics(read(spark, folder, "documents"), topics=8, tokenizer=tokenizer_file(BYTE_BPE)).drop("text")
    mixed = mixing.mix(docs, {"source": 0.8, "lang": 0.8, "topic": 0.9}, share=0.8, tokens="n_tokens")
    return mixed.select("doc_id", "source", "lang", "topic", "n_words", "n_tokens", "rate", "chosen")


def text_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds 512 tokens."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file(BYTE_BPE), limit=512)


def toxicity_scores(spark: SparkSession, folder: str, most_examples: int = 16_000) -> DataFrame:
    """Per document: a toxicity score by a model that never saw a third of the labels, and which third that is."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    weights = toxicity.fit_toxicity(toxicity.sample_examples(docs, labels, ~held_out, most_examples))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), weights)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: quality signals and whether it is worth keeping."""
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality.quality_signals(read(spark, folder, "documents").select("doc_id", "text")).select(*names)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Each piece of each document in training sequences of 1024 tokens."""
    docs = read(spark, folder, "documents")
    pieces = packing.pack(docs, tokenizer_file(BYTE_BPE), size=1024, end_id=0)
    return packing.piece_checksums(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id among its near duplicates."""
    return simhash.near_duplicates(read(spark, folder, "documents"), words=3, radius=3)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much personal data of each kind the fixed patterns find, and where all of it stands."""
    found = pii.find_personal_data(read(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in pii.PATTERNS]
    everything = pii.span_text(F.concat("base", "more"))
    return found.select("doc_id", *counts, F.sha2(pii.span_text(F.col("base")), 256).alias("base_sha256"), everything.alias("spans"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and returns, from the files, where each document lies and its checksum."""
    docs = read(spark, folder, "documents")
    target = scratch_path(spark, "tokens")
    token_files.write_token_files(docs, target, tokenizer_file(BYTE_BPE), end_id=2)
    return token_files.read_token_files(spark, target)


def nearest_by_inner_product(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector, the ten others of largest inner product."""
    return vector_search.top_inner_products(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def bound_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases of two to five words that hold together best, of those found 100 times or more."""
    return collocations.collocations(read(spark, folder, "documents"), least=100, longest=5, top=2000)


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: how many others point almost the same way, and the group that such links make up."""
    return vector_groups.near_vectors(read(spark, folder, "embeddings"), least=0.95)
