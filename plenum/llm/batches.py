"""Python work on Arrow batches that leaves all other columns untouched."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ARROW = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<binary>": pa.list_(pa.binary()),
}


def extend(
    docs: DataFrame,
    inputs: list[str],
    new: dict[str, str],
    start: Callable[[], Callable[..., tuple]],
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """`docs` without the columns `drop`, with new columns worked out from `inputs`.

    `new` gives names and types. `start` runs once in each task and returns
    the function that turns lists of input values into lists of new values.
    A column of `docs` named like a new one gives way to it.
    """
    gone = {*new, *drop}
    kept = [i for i, c in enumerate(docs.columns) if c not in gone]
    at = [docs.columns.index(c) for c in inputs]
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    used = sorted({*kept, *at})
    given, passed = [used.index(i) for i in at], [used.index(i) for i in kept]
    names = [f"c{i}" for i in kept] + [f"n{i}" for i in range(len(new))]
    types = [ARROW[t] for t in new.values()]
    made = StructType.fromDDL(", ".join(f"n{i} {t}" for i, t in enumerate(new.values())))
    fields = StructType([*(plain.schema[i] for i in kept), *made])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            values = work(*(batch.column(i).to_pylist() for i in given))
            arrays = [batch.column(i) for i in passed] + [pa.array(v, t) for v, t in zip(values, types)]
            yield pa.RecordBatch.from_arrays(arrays, names)

    named = [docs.columns[i] for i in kept] + list(new)
    return plain.select(*(f"c{i}" for i in used)).mapInArrow(run, fields).toDF(*named)
