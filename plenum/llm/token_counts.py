"""How many tokens each text has under a byte-level BPE tokenizer.

Counting needs no ids: a word of n bytes starts as n symbols and each merge
takes one away. Merges are found with a heap of adjacent pairs by rank over a
linked list of symbols, so a word of any length costs n log n steps. Counts of
words met before are kept.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame

from plenum.llm.batches import extend
from plenum.llm.tokens import WORD_PATTERN, read_vocabulary


def merged_length(word: bytes, ranks: dict[bytes, int]) -> int:
    """Number of tokens of one word: its bytes minus the merges that apply.

    Of all adjacent pairs, the one of lowest rank merges first; the leftmost
    of equals.
    """
    end = len(word)
    if end < 2:
        return end
    after = list(range(1, end + 1))  # where the symbol that starts here ends, and the next starts
    before = list(range(-1, end - 1))
    alive = [True] * end
    heap = [(ranks[p], i, i + 2) for i in range(end - 1) if (p := word[i : i + 2]) in ranks]
    heapify(heap)
    merges = 0
    while heap:
        _, left, stop = heappop(heap)
        if not alive[left] or (right := after[left]) == end or after[right] != stop:
            continue  # one of the two symbols has merged since
        merges += 1
        alive[right] = False
        after[left] = stop
        if stop < end:
            before[stop] = left
            if (p := word[left : after[stop]]) in ranks:
                heappush(heap, (ranks[p], left, after[stop]))
        if (previous := before[left]) >= 0 and (p := word[previous:stop]) in ranks:
            heappush(heap, (ranks[p], previous, stop))
    return end - merges


class WordCounts(dict):
    """Token counts by word, worked out when first asked for."""

    def __init__(self, ranks: dict[bytes, int], keep: int = 1_000_000):
        super().__init__()
        self.ranks, self.keep = ranks, keep

    def __missing__(self, word: str) -> int:
        if len(self) >= self.keep:
            self.clear()
        self[word] = count = merged_length(word.encode(), self.ranks)
        return count


class TokenCounter:
    """Counts tokens of whole texts; an added token written out in a text counts as one."""

    def __init__(self, path: str):
        import regex

        ranks, added = read_vocabulary(path)
        self.words, self.count = regex.compile(WORD_PATTERN), WordCounts(ranks)
        self.added = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        parts = self.added.split(text) if self.added else [text]
        return len(parts) - 1 + sum(sum(map(self.count.__getitem__, self.words.findall(p))) for p in parts)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, text: str = "text") -> DataFrame:
    """`docs` without its texts, with `n_bytes` (UTF-8), `n_tokens` and `over_limit`.

    `tokenizer` is the path of a byte-level BPE file on every executor. Null
    and empty texts have no bytes and no tokens. Rows are counted one by one,
    so repeated rows and repeated ids each keep their row. There is no
    shuffle.
    """

    def start():
        count = TokenCounter(tokenizer)

        def work(texts):
            tokens = [count(t) for t in texts]
            return [len(t.encode()) if t else 0 for t in texts], tokens, [n > limit for n in tokens]

        return work

    return extend(docs, [text], {"n_bytes": "long", "n_tokens": "long", "over_limit": "boolean"}, start, drop=(text,))
