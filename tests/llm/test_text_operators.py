"""Text operators against plain Python versions over small odd tables."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plenum.llm import line_dedup, pii, quality, simhash, token_counts
from plenum.llm.jobs import BYTE_BPE
from plenum.llm.tokens import Encoder, tokenizer_file

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, kept string, n_lines int"  # two columns clash with results

# All texts, numbers and addresses are made up for these tests.
TEXTS = [
    None,
    "",
    "   \n\t\n",
    "one two",
    "Same line\nanother LINE \n same LINE",
    "The cat sat. The cat sat. The cat sat on the mat.\nÉtat É état",
    "a b c d a b c e f a b c",
    "x y z w <|endoftext|> it's  three   spaces\r\n end ",
    "mail ann.b@mail.example.com,c_d@x.example or +1 (555) 010-9999 now",
    "ip 10.0.0.1 not 10.0.0.999 or 1.2.3.4.5 card 4111 1111 1111 1111 bad 4111 1111 1111 1112",
    "@a@b.example.org a@b a@b.c@d.e 12 34-56 +1234567 +12 3456 78",
    "word " * 3000,
    "x" * 50_000,
    "9" * 30_000 + " " + "1 2" * 9_000,
    "漢字 仮名\nshared boilerplate line\n😀 ok",
    "Shared Boilerplate Line  \nmore text here",
]
ROWS = [(i, t, "own", i) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], "own", 4), (None, TEXTS[4], None, None)]
ROWS += [(None, "only rows without an id\nshare this", None, None)] * 3


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


def key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))


@pytest.mark.parametrize("keep_first", [False, True])
def test_common_lines_go(docs, keep_first):
    found = Counter(k for _, t, *_ in ROWS for k in {key(x) for x in (t or "").split("\n")} if k)
    made = line_dedup.drop_common_lines(docs, min_docs=2, keep_first=keep_first, batches=5)
    assert sorted(made.columns) == ["doc_id", "kept", "n_dropped", "n_lines", "text"]
    places = sorted(range(len(ROWS)), key=lambda p: (ROWS[p][0] is None, ROWS[p][0] or 0, p))
    first = {k: next(p for p in places if k in map(key, (ROWS[p][1] or "").split("\n"))) for k in found}
    wanted = []
    for p, (i, text, *_) in enumerate(ROWS):
        lines = (text or "").split("\n")
        kept = [x for x in lines if found[key(x)] < 2 or keep_first and first[key(x)] == p]
        wanted.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = [tuple(r) for r in made.select("doc_id", "text", "n_lines", "n_dropped").collect()]
    assert sorted(got, key=str) == sorted(wanted, key=str)


def test_runs_merge_up_the_levels(spark, tmp_path):
    runs = line_dedup.LineRuns(spark, str(tmp_path), fanout=2)
    for i in range(7):
        runs.add(spark.createDataFrame([(b"all", i), (b"%d" % i, i)], "key binary, doc long"))
    assert [len(level) for level in runs.levels] == [1, 1, 1]
    assert [tuple(r) for r in runs.common(2).collect()] == [(b"all", 7, 0)]


def test_token_counts_equal_the_tokenizer(docs):
    from tokenizers import Tokenizer

    path = tokenizer_file(BYTE_BPE)
    tokenizer, encoder = Tokenizer.from_file(path), Encoder(path)
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for _, t, *_ in ROWS]
    assert [encoder.encode(t).tolist() for _, t, *_ in ROWS] == ids
    wanted = [(i, len((t or "").encode()), len(x), len(x) > 5) for (i, t, *_), x in zip(ROWS, ids)]
    got = token_counts.count_tokens(docs, path, limit=5).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)


def plain_fingerprint(text: str | None) -> int:
    import xxhash

    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], radius: int) -> dict[int, int]:
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if root[j] < root[i] and (prints[i] ^ prints[j]).bit_count() <= radius:
                    root[i], changed = root[j], True
    return root


def test_near_duplicates_equal_all_pairs(spark):
    base = [f"w{i}" for i in range(900)]
    texts = dict(enumerate(t for t in TEXTS if t != "x" * 50_000))
    for i in range(60):  # copies of one text with a few words changed
        words = list(base)
        for j in range(12 * (i % 7)):
            words[(i * 37 + j * 101) % 900] = f"changed{i}"
        texts[100 + i] = " ".join(words)
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    wanted = {(i, f"{prints[i]:016x}", c) for i, c in plain_components(prints, 3).items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {tuple(r) for r in simhash.near_duplicates(docs, words=3, radius=3).collect()} == wanted
    assert len({c for i, _, c in wanted if i >= 100}) > 1


@pytest.mark.parametrize("radius,most", [(3, 20_000), (3, 40), (5, 40)])
def test_close_links_join_what_all_pairs_join(spark, radius, most):
    import random

    draw = random.Random(radius)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        middle = draw.getrandbits(64)
        prints |= {middle ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 6))) for _ in range(40)}
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    rows = spark.createDataFrame([(s,) for s in signed.values()], "print long")
    root = {s: s for s in signed.values()}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in simhash.close_links(rows, radius, most).collect():
        assert top(a) == top(b) or not root.update({max(top(a), top(b)): min(top(a), top(b))})
    by_links, by_pairs = {}, plain_components(signed | {p: p for p in prints}, radius)
    for p, s in signed.items():
        by_links.setdefault(top(s), set()).add(p)
    wanted = {}
    for p, r in by_pairs.items():
        wanted.setdefault(r, set()).add(p)
    assert sorted(map(sorted, by_links.values())) == sorted(map(sorted, wanted.values()))


def test_quality_signals_equal_plain_counts(docs):
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    wanted = []
    for i, text, *_ in ROWS:
        text = text or ""
        words = re.findall(WORD, text)
        windows = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        often = Counter(windows)
        covered = {j + k for j, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        failed = len(words) < 50 or 2 * len(covered) > len(words)
        wanted.append((i, len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed))
    got = [tuple(r) for r in quality.quality_signals(docs).select(*names).collect()]
    assert sorted(got, key=str) == sorted(wanted, key=str)


def test_quality_drops_lines_then_documents(spark):
    prose = [" ".join(f"word{i}x{j}" for j in range(9)) + "." for i in range(12)]
    menu, notice = "Home | News | Sport | Contact", "All rights reserved."
    rows = [(1, "\n".join([menu, *prose, notice])), (2, "\n".join([menu.replace("News", f"N{i}") for i in range(40)] + prose[:2])), (3, "\n".join(prose))]
    got = {r.doc_id: r for r in quality.quality_signals(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].kept for i in (1, 2, 3)] == [True, False, True]
    assert got[1].text == got[3].text == "\n".join(prose)


def test_quality_keeps_clean_short_lines(spark):
    clean = [
        "## Installation guide", "### C++", "• 2 cups flour", "  · salt", "> Thanks, that worked.", "> > Did it?", "Really?? Yes!!",
        "« Bonjour, dit-elle. »", "« Oui. » « Non. » « Si. » « Ah. »", "»Ja«, »nein«, »doch«, »so«", "**Name** Ann **Age** 40 **Town** Rome",
        "if (a == b)", "if (a == b && c == d || e == f)", "a || b || c || d", "i++", "x ** 2", "ls -l | sort | uniq -c | head", "| a | b | c |", "---x", "",
    ]
    bad = ["Home | News | Sport | Contact", "Home|News|Sport|Contact", "Home > Shop > Shoes > Red", "BUY!! IT!! NOW!!", "BUY !! IT !! NOW !!", "the*** word%%% is&&& odd###", "*****", "=== * ==="]
    rows = spark.createDataFrame([(x,) for x in clean + bad], "line string")
    failed = {r.line for r in rows.where(quality.line_fails(F.col("line"))).collect()}
    assert failed == set(bad)
    pages = [(1, "\n".join(f"• {i} cups flour{i}" for i in range(40))), (2, "\n".join(f"## Part{i} guide{i}" for i in range(40)))]
    assert all(r.kept for r in quality.quality_signals(spark.createDataFrame(pages, "doc_id long, text string")).collect())


PII = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[str]:
    found = []
    for kind, pattern in PII.items():
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
            luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
            good = {
                "email": True,
                "ip": kind == "ip" and all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn,
                "phone": 8 <= len(digits) <= 15,
            }
            if good[kind]:
                found.append(f"{kind}:{m.start()}:{m.end()}")
    return found


def test_fixed_patterns_equal_plain_search(docs):
    made = pii.find_personal_data(docs).select("doc_id", pii.span_text(F.col("base")).alias("s")).collect()
    wanted = [(i, ",".join(plain_spans(t or "")) if len(t or "") < 20_000 else None) for i, t, *_ in ROWS]
    long = {i for i, s in wanted if s is None}
    got = [(i, None if i in long else s) for i, s in made]
    assert sorted(got, key=str) == sorted(wanted, key=str)


def test_contexts_lead_to_unknown_identifiers(spark):
    rows = [(i, f"some text {i} please call +1 (555) 010-{1000 + i} today and go on") for i in range(20)]
    rows += [(50, "you can please call 5550107777 today or not"), (51, "section 2024-11 of version 5550107778 is here")]
    got = {r.doc_id: r.more for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.kind, s.value) for s in got[50]] == [("phone", "5550107777")]
    assert not any(found for i, found in got.items() if i != 50)


def test_contexts_lead_to_numbers_in_groups(spark):
    numbers = ["06 12 34 56 78", "(555) 010-1234", "020 7946 0958", "0 (20) 7946 0959", "5550107777"]
    rows = [(i, f"some text {i} please call +1 (555) 010-{1000 + i} today and go on") for i in range(40)]
    rows += [(50 + i, f"you can please call {n} today or not") for i, n in enumerate(numbers)]
    rows += [(60, "you can please call 020 7946 0960 2 times"), (61, "from 10.0.0.1 55501078 today or please call 5550107779 12 times")]
    got = {r.doc_id: [s.value for s in r.more] for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[50 + i] for i in range(len(numbers))] == [[n] for n in numbers]
    assert got[60] == ["020 7946 0960"] and got[61] == ["55501078", "5550107779"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.drop_common_lines(none, 10).count() == 0
    assert token_counts.count_tokens(none, tokenizer_file(BYTE_BPE), 1).count() == 0
    assert simhash.near_duplicates(none, 3, 3).count() == 0
    assert quality.quality_signals(none).count() == 0
    assert pii.find_personal_data(none).count() == 0
