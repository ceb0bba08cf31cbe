"""Packing, token files, vector search, toxicity, mixing and the whole pipeline on small tables."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from plenum.llm import jobs, mixing, packing, token_files, toxicity, vector_search
from plenum.llm.jobs import BYTE_BPE
from plenum.llm.tokens import ID, tokenizer_file

# All texts are made up for these tests.
TEXTS = [None, "", "one", "a b c <|endoftext|>", "word " * 4000, "é" * 9000, "漢字\n😀"] + [f"text {i} " * (i % 90) for i in range(300)]
ROWS = [(i, t, "own") for i, t in enumerate(TEXTS)] + [(2, "one", "own"), (None, "no id", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, length string").repartition(3).cache()


def true_ids(text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file(BYTE_BPE)).encode(text or "", add_special_tokens=False).ids


def test_packed_pieces_hold_every_id_once(docs):
    pieces = packing.pack(docs, tokenizer_file(BYTE_BPE), size=64, end_id=0).collect()
    sequences, parts = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
        if p.doc_id not in (2, None):
            parts[p.doc_id].append(p)
    for held in sequences.values():
        held.sort(key=lambda p: p.offset)
        assert [p.offset for p in held] == [sum(q.length for q in held[:i]) for i in range(len(held))]
        assert sum(p.length for p in held) <= held[0].padded_length <= 64
    for i, text, _ in ROWS:
        if i not in (2, None):
            own = sorted(parts[i], key=lambda p: p.start)
            assert np.frombuffer(b"".join(p.ids for p in own), ID).tolist() == [*true_ids(text), 0]
            assert {p.doc_tokens for p in own} == {sum(p.length for p in own)}
    padding = sum(s[0].padded_length - sum(p.length for p in s) for s in sequences.values())
    assert padding < 64 * docs.rdd.getNumPartitions()


def test_full_level_array_is_topped_up():
    packer = packing.Packer(100, cut_cost=4)
    for row in range(50):
        packer.add(row, 60, np.arange(60, dtype=ID))
        assert packer.counts.sum() < 5
    sequences = packer.take() + packer.close()
    assert sorted(sum(len(p[3]) for p in s) for s in sequences) == [100] * 30


@pytest.mark.parametrize("block,file_ids", [(7, 1 << 20), (1 << 12, 500)])
def test_token_files_round_trip(spark, docs, tmp_path, block, file_ids):
    folder = f"file://{tmp_path}/tokens"
    files = token_files.write_token_files(docs, folder, tokenizer_file(BYTE_BPE), end_id=2, block=block, file_ids=file_ids)
    store, base = token_files.open_store(folder)
    listed = [(f.name, f.doc_ids) for f in files.orderBy("part", "file").collect()]
    read = []
    for name, keys in listed:
        with store.open_input_file(f"{base}/{name}") as file:
            read += list(zip(keys, (ids.tolist() for ids in token_files.read_planes(file))))
    assert read == [(i, [*true_ids(t), 2]) for i, t, _ in sorted(ROWS, key=lambda r: -1 if r[0] is None else r[0])]
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [r.start for r in got] == [sum(len(ids) for _, ids in read[:i]) for i in range(len(read))]
    assert [(r.doc_id, r.n_tokens) for r in got] == [(i, len(ids)) for i, ids in read]


def test_search_equals_all_products(spark):
    draw = np.random.default_rng(5)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(draw.normal(size=(700, 6)))]
    rows += [(700 + i, rows[i % 3][1]) for i in range(60)]  # ties
    rows += [(800, None), (801, [1.0, None] + [0.0] * 4), (802, [math.nan] * 6), (803, [math.inf] * 6), (805, [1.0, 2.0]), (810, [3.0, 4.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    wanted = set()
    for q, a in whole.items():
        if q % 5 == 0:
            others = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole.items() if i != q and len(a) == len(b))
            wanted |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(others[:10])}
    for shard_rows in (100, 10_000):
        found = vector_search.top_inner_products(table, F.col("vec_id") % 5 == 0, k=10, shard_rows=shard_rows)
        assert {tuple(r) for r in found.collect()} == wanted


def test_tree_skips_boxes_that_cannot_win():
    points = np.stack(np.meshgrid(range(-50, 50), range(-50, 50)), -1).reshape(-1, 2).astype(np.int64)
    tree = vector_search.BoxTree(np.arange(len(points)), points, leaf=16)
    query, read = np.array([3, 1]), []

    class Rows(list):
        def __getitem__(self, node):
            read.append(node)
            return super().__getitem__(node)

    tree.rows = Rows(tree.rows)
    best = tree.best(-1, query, tree.bounds(query[None])[0], 5, vector_search.NO_FLOOR)
    assert [s for s, _ in best] == sorted((points @ query).tolist(), reverse=True)[:5]
    assert len(read) < len(tree.rows) / 5


def test_toxicity_on_held_out_texts(spark):
    draw = np.random.default_rng(1)
    plain = [f"w{i}" for i in range(400)]

    def text(label: int) -> str:
        words = list(draw.choice(plain, 80))
        if label:
            words[int(draw.integers(80))] = str(draw.choice(["rudeone", "rudetwo", "rudethree"]))
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(1600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights = toxicity.fit_toxicity(table.where("doc_id < 1200"))
    assert 0 < len(weights[0]) < 1000
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(table, weights).collect()}
    right = [(scored[i] >= 0.7) == bool(y) for i, _, y in rows[1200:]]
    assert sum(right) / len(right) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (2, "x" * 100_000)], "doc_id long, text string")
    assert all(0 <= r.score < 0.7 for r in toxicity.score_toxicity(odd, weights).collect())
    nothing = toxicity.fit_toxicity(table.limit(0))
    assert {r.score for r in toxicity.score_toxicity(odd, nothing).collect()} == {0.5}


def test_raked_weights_meet_all_targets(spark):
    draw = np.random.default_rng(2)
    rows = [(f"s{a}", f"l{b}", int(draw.integers(10, 1000))) for a in range(5) for b in range(3)]
    cells = spark.createDataFrame(rows, "source string, lang string, tokens long")
    targets = {c: mixing.tempered_shares(cells, c, 0.5) for c in ("source", "lang")}
    raked = mixing.rake(cells, targets, tolerance=1e-6)
    for column, target in targets.items():
        off = raked.groupBy(column).agg(F.sum("weight").alias("w")).join(target, column).select(F.abs(F.col("w") - F.col("share")))
        assert max(r[0] for r in off.collect()) < 1e-5
    rates = mixing.keep_rates(raked, 0.4)
    assert rates.agg(F.sum(F.col("rate") * F.col("tokens")) / F.sum("tokens")).first()[0] == pytest.approx(0.4)
    assert rates.where("rate > 1 or rate < 0").count() == 0


def test_mix_keeps_the_share_and_lifts_small_sources(spark):
    rows = [(i, "large" if i % 10 else "small", None if i % 3 else "en", 100, "own") for i in range(20_000)] + [(1, "large", None, 100, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_words long, rate string")
    mixed = mixing.mix(docs, {"source": 0.5, "lang": 1.0}, share=0.5)
    assert mixed.count() == len(rows)
    kept = {r.source: r.k for r in mixed.groupBy("source").agg(F.avg(F.col("chosen").cast("int")).alias("k")).collect()}
    assert kept["small"] == 1.0 or kept["small"] > 2 * kept["large"]
    assert mixed.agg(F.avg(F.col("chosen").cast("int"))).first()[0] == pytest.approx(0.5, abs=0.02)
    assert mixing.mix(docs.limit(0), {"source": 0.5}, share=0.5).count() == 0


def test_mix_weighs_documents_by_their_tokens(spark, docs, tmp_path):
    odd = ["  two  spaces\n \n end ", " a\n  b", "a \n b\t c  ", "\u3000 x \xa0 y", " ", "x <|endoftext|>  <|endoftext|> y"]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd, 1000)), "doc_id long, text string"))
    marked = mixing.vocabulary_topics(table, topics=8, tokenizer=tokenizer_file(BYTE_BPE)).collect()
    assert [r.n_tokens for r in marked] == [len(true_ids(r.text)) for r in marked]

    # Equal tokens in both languages, but one of them has no spaces.
    spaced, joined = "some plain words in a row " * 20, "漢字仮名交" * 20
    sizes = [len(true_ids(t)) for t in (spaced, joined)]
    rows = [(i, spaced, "s", "en") for i in range(20 * sizes[1])] + [(-1 - i, joined, "s", "ja") for i in range(20 * sizes[0])]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    rates = {r.lang: r.rate for r in jobs.balanced_mix(spark, str(tmp_path)).select("lang", "rate").distinct().collect()}
    assert rates["en"] == pytest.approx(rates["ja"], rel=0.01)


def test_one_row_of_each_group_of_near_copies_stays(spark):
    import corpus_pipeline as pipeline

    text = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    rows = [(None, text(0)), (None, text(1)), (None, text(1)), (None, text(2)), (7, text(2)), (5, text(2))]
    rows += [(8, text(3)), (8, text(3)), (8, text(4)), (9, text(4))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in pipeline.near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, text(0)), (None, text(1)), (5, text(2)), (8, text(3)), (8, text(4))], key=str)


def test_pipeline_stages_keep_columns_and_clean_documents(spark):
    import corpus_pipeline as pipeline

    plain = lambda i: "\n".join(" ".join(f"w{i}x{j}x{k}" for k in range(12)) + "." for j in range(8))
    rows = [(i, plain(i), "s", "en", i, i, "own") for i in range(40)]
    rows += [(100 + i, plain(0), "s", None, None, None, None) for i in range(15)] + [(200, plain(1) + " end", None, "en", 1, 1, "own")]
    rows += [(300, None, "s", "en", 0, 0, "own"), (301, "!! " * 80, "s", "en", 0, 0, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, n_words int, kept string")
    wanted = [set(range(40)) | {*range(100, 115), 200}, set(range(40)) | {200}, set(range(40))]
    for (_, stage), ids in zip(pipeline.STAGES[:3], wanted):
        docs_now = stage(spark, docs, "").cache()
        assert docs_now.columns == docs.columns
        assert {r.doc_id for r in docs_now.collect()} == ids
        docs = docs_now
    assert {r.kept for r in docs.collect()} == {"own"}
    mixed = pipeline.balanced(spark, docs, "")
    assert mixed.columns == docs.columns and 20 < mixed.count() <= 40
    assert pipeline.packed(spark, mixed, "").select("doc_id").distinct().count() == mixed.count()
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
