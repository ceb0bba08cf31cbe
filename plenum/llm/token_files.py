"""Token ids in binary files, in order of document id.

A file holds blocks of a fixed number of ids. The bytes of a block are
transposed into planes, so all lowest bytes stand together, then all second
bytes, and so on; each plane is compressed with zstandard. High bytes of token
ids hardly vary, so their planes shrink to almost nothing. After the blocks
come the numbers of tokens of the documents and the block index, then the
index's size and a mark, so one read at the end finds any block.

Layout: planes of block 0, planes of block 1, ..., footer (zstandard, JSON),
footer's size (8 bytes, little-endian), b"TOKPLANE".
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plenum.llm.tokens import ID, Encoder

MARK = b"TOKPLANE"


class PlaneWriter:
    """Writes documents' ids into one file, holding one block at most."""

    def __init__(self, file: BinaryIO, block: int, level: int = 1):
        import zstandard

        self.file, self.block, self.pack = file, block, zstandard.ZstdCompressor(level=level).compress
        self.waiting: list[np.ndarray] = []
        self.rows = self.total = self.at = 0
        self.lengths: list[int] = []
        self.index: list[list[int]] = []  # where each block starts, then the sizes of its planes

    def add(self, ids: np.ndarray) -> None:
        self.lengths.append(len(ids))
        self.total += len(ids)
        self.waiting.append(ids)
        self.rows += len(ids)
        if self.rows >= self.block:
            ids = np.concatenate(self.waiting)
            full = len(ids) - len(ids) % self.block
            for i in range(0, full, self.block):
                self._write(ids[i : i + self.block])
            self.waiting, self.rows = [ids[full:]], len(ids) - full

    def _write(self, ids: np.ndarray) -> None:
        planes = [self.pack(np.ascontiguousarray(p).tobytes()) for p in ids.astype(ID).view(np.uint8).reshape(-1, ID.itemsize).T]
        self.index.append([self.at, *map(len, planes)])
        for plane in planes:
            self.file.write(plane)
            self.at += len(plane)

    def close(self) -> None:
        if self.rows:
            self._write(np.concatenate(self.waiting))
        footer = self.pack(json.dumps({"block": self.block, "lengths": self.lengths, "index": self.index}).encode())
        self.file.write(footer + len(footer).to_bytes(8, "little") + MARK)


def read_planes(file: pa.NativeFile) -> Iterator[np.ndarray]:
    """The ids of each document of a file, reading one block at a time."""
    import zstandard

    unpack, size = zstandard.ZstdDecompressor().decompress, file.size()
    file.seek(size - 16)
    tail = file.read(16)
    if tail[8:] != MARK:
        raise ValueError("not a complete token file")
    length = int.from_bytes(tail[:8], "little")
    file.seek(size - 16 - length)
    footer = json.loads(unpack(file.read(length)))
    blocks, held = iter(footer["index"]), np.empty(0, ID)
    for wanted in footer["lengths"]:
        parts = [held]
        while (missing := wanted - sum(map(len, parts))) > 0:
            start, *sizes = next(blocks)
            file.seek(start)
            planes = [np.frombuffer(unpack(file.read(n)), np.uint8) for n in sizes]
            parts.append(np.ascontiguousarray(np.stack(planes, axis=1)).view(ID).ravel())
        ids = parts[0] if len(parts) == 1 else np.concatenate(parts)
        held = ids[wanted:]
        yield ids[:wanted]


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it. Hadoop's names of S3 count as `s3`."""
    uri = re.sub("^s3[an]:", "s3:", uri)
    scheme, _, path = uri.rpartition("file:")
    return fs.FileSystem.from_uri(f"file:///{path.lstrip('/')}" if not scheme and path.startswith("/") else uri)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, block: int = 1 << 17, file_ids: int = 1 << 28, file_docs: int = 1 << 20, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Writes each text's ids, and `end_id` after them, in ascending order of
    doc_id, and returns the list of files: (part, file, path, tokens, doc_ids).

    `folder` is a store that all executors reach. Texts are dealt out by ranges
    of doc_id. A task writes under new names, and only files of tasks that
    ended well are listed, so a lost executor leaves nothing that counts. A file
    ends after `file_ids` ids or `file_docs` documents; a text of any length is
    in one file. A null or empty text is `end_id` alone. Null ids come first; rows of equal id
    stand in no set order.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        encoder, end, part = Encoder(tokenizer), np.array([end_id], ID), TaskContext.get().partitionId()
        writer, ids, number, name = None, [], 0, ""

        def listed() -> pa.RecordBatch:
            writer.close()
            writer.file.close()
            values = [part], [number], [name], [writer.total], [ids]
            types = pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.list_(pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], ["part", "file", "name", "tokens", "doc_ids"])

        for batch in batches:
            for key, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    name, ids = f"part-{part:05}-{number:05}-{uuid.uuid4().hex}.tok", []
                    writer = PlaneWriter(store.open_output_stream(f"{base}/{name}"), block)
                writer.add(np.concatenate([encoder.encode(body.as_py()), end]))
                ids.append(key)
                if writer.total >= file_ids or len(ids) >= file_docs:
                    yield listed()
                    writer, number = None, number + 1
        if writer is not None:
            yield listed()

    schema = "part int, file int, name string, tokens long, doc_ids array<long>"
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, schema).write.parquet(f"{folder}/files")
    return spark.read.schema(schema).parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files listed in
    `folder`; `start` counts the ids of all documents before it, and the checksum
    is that of its ids as little-endian unsigned 32-bit integers."""
    files = spark.read.parquet(f"{folder}/files")
    before = F.sum("tokens").over(Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("part", "file", F.coalesce(before, F.lit(0)).alias("before"))  # one short row a file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        names = ["doc_id", "start", "n_tokens", "ids_crc32"]
        for batch in batches:
            for name, before, keys in zip(*(batch.column(c).to_pylist() for c in ("name", "before", "doc_ids"))):
                with store.open_input_file(f"{base}/{name}") as file:
                    at, starts, lengths, sums = before, [], [], []
                    for ids in read_planes(file):
                        starts.append(at)
                        lengths.append(len(ids))
                        sums.append(zlib.crc32(ids.tobytes()))
                        at += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in (keys, starts, lengths, sums)], names)

    spread = files.join(placed, ["part", "file"]).repartition("name")
    return spread.select("name", "before", "doc_ids").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
