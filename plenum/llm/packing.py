"""Pack documents into token sequences of a fixed length with little padding.

Full sequences are cut off long documents. What is left goes, one document at
a time, into the partly filled sequence, or a new one, that keeps the sum of
squares of the numbers of sequences at each fill level smallest. That leaves
sequences of all levels open, so that most later pieces find an exact fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenum.llm.tokens import ID, Encoder

Piece = tuple[int, int, int, np.ndarray]  # row of the document, its tokens, where the piece starts, its ids


class Packer:
    """Places pieces one by one; `take()` hands over the sequences that are complete.

    `open` is the level array: for each fill level, the sequences that are
    filled so far. A piece may also be cut to complete a sequence, which counts
    as much as `cut_cost` in the sum of squares. So pieces are cut only while
    many sequences wait at one level, and never more than that wait.
    """

    def __init__(self, size: int, cut_cost: int = 16):
        self.size, self.cut_cost = size, cut_cost
        self.open: list[list[list[Piece]]] = [[] for _ in range(size)]
        self.counts = np.zeros(size + 1, np.int64)
        self.done: list[list[Piece]] = []

    def add(self, row: int, total: int, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.size
        self.done += [[(row, total, at, ids[at : at + self.size])] for at in range(0, whole, self.size)]
        if whole < len(ids):
            self._place((row, total, whole, ids[whole:]))

    def _place(self, piece: Piece) -> None:
        row, total, at, ids = piece
        length, never = len(ids), np.iinfo(np.int64).max
        # Change of the sum of squares when a sequence moves from level h to h + length.
        change = 2 * (self.counts[length:] - self.counts[: self.size + 1 - length]) + 2
        change[0] = 2 * self.counts[length] + 1  # a new sequence leaves no level
        change[-1] -= 1  # a full one enters none
        usable = self.counts[: self.size + 1 - length] > 0
        usable[0] = True
        change = np.where(usable, change, never)
        level = int(np.argmin(change))
        # The same when one at level h is completed and the rest of the piece starts a new one.
        rests, levels = self.counts[1:length], self.counts[self.size - length + 1 : self.size]
        cuts = np.where(levels > 0, 2 * (rests - levels) + 2 + self.cut_cost, never)
        if length > 1 and cuts.min() < change[level]:
            rest = int(np.argmin(cuts)) + 1
            self._put((row, total, at, ids[: length - rest]), self.size - length + rest)
            self._put((row, total, at + length - rest, ids[length - rest :]), 0)
        else:
            self._put(piece, level)

    def _put(self, piece: Piece, level: int) -> None:
        sequence = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        sequence.append(piece)
        filled = level + len(piece[3])
        if filled == self.size:
            self.done.append(sequence)
        else:
            self.open[filled].append(sequence)
            self.counts[filled] += 1

    def top_up(self) -> None:
        """Completes the open sequences, fullest first, with pieces of the emptiest; one may stay open."""
        waiting = [s for level in self.open for s in level]
        self.open = [[] for _ in range(self.size)]
        self.counts[:] = 0
        first, last = 0, len(waiting) - 1
        spare: list[Piece] = []
        while first <= last or spare:
            if first <= last:
                target = waiting[last]
                last -= 1
            else:
                target = []
            room = self.size - sum(len(p[3]) for p in target)
            while room and (spare or first <= last):
                if not spare:
                    spare = waiting[first]
                    first += 1
                row, total, at, ids = spare.pop()
                target.append((row, total, at, ids[:room]))
                if len(ids) > room:
                    spare.append((row, total, at + room, ids[room:]))
                room -= min(room, len(ids))
            if room:
                self.open[self.size - room].append(target)
                self.counts[self.size - room] += 1
            else:
                self.done.append(target)

    def take(self) -> list[list[Piece]]:
        done, self.done = self.done, []
        return done

    def close(self) -> list[list[Piece]]:
        """All sequences that are left; at most one of them is not full."""
        self.top_up()
        return self.take() + [s for level in self.open for s in level]


def pack(docs: DataFrame, tokenizer: str, size: int, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each piece: doc_id, start, length, ids (binary, little-endian
    unsigned 32-bit), doc_tokens, sequence_id, offset, padded_length.

    A document is its token ids and then `end_id`, so a null or empty text is
    one token. `start` counts the ids of the document before the piece,
    `offset` those of the sequence. A sequence that isn't full is padded to
    `size`, unless its length is a power of two. Each input partition is
    packed on its own and leaves at most one such sequence; there is no
    shuffle. Rows are packed one by one, also where rows or ids repeat.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, padded_length long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = Encoder(tokenizer), Packer(size)
        number = TaskContext.get().partitionId() << 40
        waiting: dict[int, list] = {}  # row: its id, and how many of its tokens aren't out yet
        end, row, kind = np.array([end_id], ID), 0, None

        def out(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal number
            columns: list[list] = [[] for _ in range(8)]
            for sequence in sequences:
                filled = sum(len(p[3]) for p in sequence)
                padded, offset = filled if filled & (filled - 1) == 0 else size, 0
                for key, total, at, ids in sequence:
                    held = waiting[key]
                    values = (held[0], at, len(ids), ids.tobytes(), total, number, offset, padded)
                    for column, value in zip(columns, values):
                        column.append(value)
                    offset += len(ids)
                    held[1] -= len(ids)
                    if not held[1]:
                        del waiting[key]
                number += 1
            types = [kind, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "padded_length"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            kind = batch.column(0).type
            for key, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.concatenate([encoder.encode(body.as_py()), end])
                waiting[row] = [key, len(ids)]
                packer.add(row, len(ids), ids)
                row += 1
                if len(packer.done) >= 4096:
                    yield out(packer.take())
        if kind is not None:
            yield out(packer.close())

    return rows.mapInArrow(run, schema)


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """`pieces` with `ids_crc32` in place of the ids."""
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


