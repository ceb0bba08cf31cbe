"""Phrases, spelling variants and vector groups against direct calculations. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from plenum.llm import collocations, spelling, vector_groups
from plenum.session import ship_package


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_package(spark)


def direct_collocations(rows, least, longest, top, within=100):
    n, counts = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    around = defaultdict(int)
    for (lang, p), a in frequent.items():
        for i, j in ((i, j) for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)):
            around[lang, p[i:j]] = max(around[lang, p[i:j]], a)
    found = defaultdict(list)
    for (lang, p), a in frequent.items():
        if 100 * around[lang, p] < within * a:
            score, k = min((1000 * a * n[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p)))
            found[lang].append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return {(g, i + 1, x[2].decode(), -x[1], x[3], x[4], n[g], -x[0]) for g, own in found.items() for i, x in enumerate(sorted(own)[:top])}


@pytest.mark.parametrize("shard_words", [50, 1 << 22])
def test_collocations_equal_a_direct_count(spark, shard_words):
    pick = random.Random(4)
    parts = ["new york", "New York city", "the", "a a a", "é b", "x\x1cy", "\t", ",", ".", "\n", "of", "漢字 漢字", "b"]
    texts = [(pick.choice(["en", "fr", None]), " ".join(pick.choices(parts, k=pick.randrange(60))), i) for i in range(60)]
    texts += [("en", None, 1), ("en", "", 1), ("en", "new york " * 3000, 1), ("de", "ein Wort", 1)] + texts[:5]
    docs = spark.createDataFrame(texts, "lang string, text string, n long")  # `n` clashes with a column of the result
    phrases = collocations.phrase_counts(docs, 6, 4, shard_words)
    assert all(r.starts[-1] == r.ends[-1] >= 6 and len(r.starts) == len(r.words) for r in phrases.collect())
    got = collocations.collocations(docs, 6, 4, 25, within=90)
    assert {tuple(r) for r in got.collect()} == direct_collocations([t[:2] for t in texts], 6, 4, 25, 90)
    assert collocations.collocations(docs.limit(0), 6, 4, 25).count() == 0


def direct_variants(texts, shortest, least, factor):
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in Counter(runs).items() if len(w) >= shortest and c >= least}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    out = {}
    for word in n:
        others = [o for o in n if near(word, o)]
        best = min(others, key=lambda o: (-n[o], o), default=None)
        out[word] = (best if best and n[best] >= factor * n[word] else None, n[word], len(others))
    root = lambda w: root(out[w][0]) if out[w][0] else w
    return {(w, form, root(w), c, k, n[form] if form else None) for w, (form, c, k) in out.items()}


@pytest.mark.parametrize("cell_words", [8, 1 << 15])
def test_spelling_variants_equal_a_direct_search(spark, cell_words):
    pick = random.Random(2)
    words = ["".join(pick.choices("abÉéz", k=pick.randrange(3, 8))) for _ in range(150)] + ["x" * 5000, "x" * 4999]
    texts = [" ".join(pick.choices(words, weights=[1 + 200 // (i + 1) for i in range(len(words))], k=60)) for _ in range(40)]
    texts += [None, "", "1 2 3", "aaab-aaab_aaab", "Qwerty " * 40 + "qwertu " * 10 + "qwerbu " * 2, *texts[:5]]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = spelling.spelling_variants(docs, shortest=4, least=2, factor=3, cell_words=cell_words)
    want = direct_variants(texts, 4, 2, 3)
    assert {tuple(r) for r in got.collect()} == want
    assert any(form and form != root for _, form, root, *_ in want)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most", [20, 4096])
def test_vector_groups_equal_all_pairs(spark, most):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(30, 16))
    near = np.vstack([base, np.repeat(base[:3], 40, axis=0) + rng.normal(size=(120, 16)) * 0.05, base[:2], 3 * base[:2]])
    rows = [(i + 10, [float(x) for x in v], "label") for i, v in enumerate(near)]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0, 2.0], []]
    rows += [(1000 + i, v, "odd") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component_id string")
    got = {r.vec_id: tuple(r)[1:] for r in vector_groups.near_vectors(table, 0.95, most=most).collect()}
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    counts, first = linked.sum(axis=1) - 1, np.arange(len(near))
    for _ in range(len(near)):
        first = np.array([first[row].min() for row in linked])
    assert got == {i + 10: (int(counts[i]), int(first[i]) + 10, first[i] == i) for i in range(len(near))} | {1000 + i: (0, 1000 + i, True) for i in range(len(odd))}
    assert vector_groups.near_vectors(table.limit(0), 0.95).count() == 0
