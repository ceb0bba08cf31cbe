"""Token ids of whole texts under a public byte-level BPE tokenizer file.

The file is one of the `tokenizers` library (.json), which gives the ids. Words
come back again and again, so each is encoded once and then looked up for as long as it is in use.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
from tokenizers import Tokenizer

ID = np.dtype("<u4")

WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to `TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of ordinary tokens by their bytes, and of added tokens by their text.

    Ids of ordinary tokens rise in the order in which their merges apply.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ordinary = {t: i for t, i in spec["model"]["vocab"].items() if t not in added}
    return {bytes(byte_of[c] for c in t): i for t, i in ordinary.items()}, added


# A word with the white space before it; a mark that ends letters is apart, so fewer words differ. No token of a
# byte-level vocabulary reaches over these bounds. The separators from 1C to 1F aren't white space there.
CHUNK = re.compile(r"[^\S\x1C-\x1F]*(?:[^\W\d_]+(?=[\s,.;:])|[\S\x1C-\x1F]+)|[^\S\x1C-\x1F]+")


class WordIds:
    """Ids of words under a tokenizer, as bytes; those of words met lately are looked up.

    Two tables of up to `most` words of up to `longest` characters are held.
    When the first is full, it takes the place of the second, from which words
    still in use come back.
    """

    def __init__(self, path: str, most: int = 1 << 18, longest: int = 40):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task for each core
        self.core, self.most, self.longest = Tokenizer.from_file(path), most, longest
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        plain = {t.content: i for i, t in self.core.get_added_tokens_decoder().items() if not (t.lstrip or t.rstrip or t.single_word)}
        self.mark, self.mark_id = next(iter(plain.items()), (None, None))

    def _ids(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Encodes many words in one text, with an added token between them, as no token reaches over it."""
        apart = [w for w in words if self.mark is None or self.mark in w]
        for word, found in zip(apart, self.core.encode_batch_fast(apart, add_special_tokens=False)):
            yield word, np.array(found.ids, ID).tobytes()
        joined = [w for w in words if self.mark is not None and self.mark not in w]
        groups = [joined[i : i + 500] for i in range(0, len(joined), 500)]
        for group, found in zip(groups, self.core.encode_batch_fast([self.mark.join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, ID)
            ends, packed = ID.itemsize * np.flatnonzero(ids == self.mark_id), ids.tobytes()
            yield from zip(group, map(packed.__getitem__, map(slice, [0, *(ends + ID.itemsize).tolist()], [*ends.tolist(), len(packed)])))

    def __call__(self, text: str | None) -> list[bytes]:
        """The ids of the text, cut into words."""
        words = CHUNK.findall(text or "")
        new = set(words).difference(self.recent)
        if back := [w for w in new if w in self.older]:
            self.recent.update((w, self.older[w]) for w in back)
            new.difference_update(back)
        self.recent.update(self._ids(list(new)))
        found = list(map(self.recent.__getitem__, words))
        for word in new:
            if len(word) > self.longest:
                del self.recent[word]
        if len(self.recent) > self.most:
            self.older, self.recent = self.recent, {}
        return found


word_ids = cache(WordIds)  # a Python worker keeps one from task to task


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit integers.

    Equals `Tokenizer.encode(text, add_special_tokens=False)`: added tokens
    written out in a text become their own ids. None counts as empty.
    """

    def __init__(self, path: str):
        self.words = word_ids(path)

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(self.words(text)), ID)

    def length(self, text: str | None) -> int:
        """The number of ids."""
        return sum(map(len, self.words(text))) // ID.itemsize
