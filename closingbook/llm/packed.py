"""Rows that carry many numbers in packed form: counting the numbers of a table and adding up what each stands for.

A column of packed numbers costs one or two bytes a number and one row a document. Exploded into rows of their own, the
numbers would cost ten times that in every shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

#: Numbers that a worker counts before it hands them on, and keys that one lookup table holds.
COUNTED, TABLE_KEYS = 4_000_000, 16_000_000
PLANES = 5


def pack(numbers: np.ndarray) -> bytes:
    """Sorted numbers below 2^40 as their differences, in compressed planes of bytes."""
    steps = np.diff(numbers, prepend=0).astype("<u8")
    return zstandard.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T[:PLANES]).tobytes(), 1)


def unpack(packed: bytes | None) -> np.ndarray:
    """The numbers given to ``pack``; none for null or empty bytes."""
    if not packed:
        return np.zeros(0, np.int64)
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(PLANES, -1)
    steps = np.zeros((planes.shape[1], 8), np.uint8)
    steps[:, :PLANES] = planes.T
    return np.cumsum(steps.view("<i8").ravel())


def key_counts(rows: DataFrame, column: str) -> DataFrame:
    """``key, n``: how often each number occurs in the packed ``column`` of all ``rows``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [np.zeros(0, np.int64)], 0
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                held.append(unpack(packed))
                size += len(held[-1])
                if size >= COUNTED:
                    yield counted(held)
                    held, size = [np.zeros(0, np.int64)], 0
        yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["key", "n"])

    return rows.select(column).mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def looked_up_sums(rows: DataFrame, column: str, table: DataFrame, always: Callable[[np.ndarray], float] | None = None) -> DataFrame:
    """``row`` and, for each value column of ``table(key, ...)``, the sum over the numbers in the packed ``column``.

    Numbers without a key add nothing. ``always`` adds to the first sum what it makes of all numbers of a row. Workers
    get at most TABLE_KEYS keys at a time, and every further table takes one more pass over the packed rows.
    """
    names = [c for c in table.columns if c != "key"]
    tables = 1 + table.count() // TABLE_KEYS

    def one(part: int) -> DataFrame:
        found = table.filter(F.pmod(F.xxhash64("key"), F.lit(tables)) == part).toArrow()
        order = np.argsort(keys := found.column("key").to_numpy())
        # One more key that no number reaches, so that every search ends at a key.
        values = [np.append(found.column(n).to_numpy()[order].astype(np.float64), 0) for n in names]
        model = table.sparkSession.sparkContext.broadcast((np.append(keys[order], np.iinfo(np.int64).max), values))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, values = model.value
            for batch in batches:
                sums = np.zeros((len(names), batch.num_rows))
                for i, packed in enumerate(batch.column(1).to_pylist()):
                    wanted = unpack(packed)
                    at = np.searchsorted(keys, wanted)
                    at = at[keys[at] == wanted]
                    sums[:, i] = [v[at].sum() for v in values]
                    if always and not part:
                        sums[0, i] += always(wanted)
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums)], names=["row", *names])

        return rows.select("row", column).mapInArrow(run, "row long, " + ", ".join(f"`{n}` double" for n in names))

    return reduce(DataFrame.unionByName, map(one, range(tables))).groupBy("row").agg(*(F.sum(n).alias(n) for n in names))
