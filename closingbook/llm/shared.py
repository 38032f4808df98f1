"""Helpers shared by the corpus operators: stored tables, bounded batches, characters as numbers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from closingbook.session import ship_code_to_workers, work_dir

SLICE_BYTES = 2 << 20
#: How the byte-level vocabularies split a text before merging.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ship_code_to_workers(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back.

    Later steps start from the written files, so a lost executor costs no recomputation.
    """
    path = f"{work_dir(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut an Arrow batch so that each part holds about ``size`` bytes of text, or one longer row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes.astype(np.int64)) // size
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def map_texts(df: DataFrame, function: Callable[[list[str], list[list]], list], schema: str,
              size: int = SLICE_BYTES) -> DataFrame:
    """Apply ``function(texts, other columns)`` to slices of ``df`` with about ``size`` bytes of text.

    ``df`` holds the columns that pass through and the column ``text``, which comes last; null texts
    arrive as empty strings. The function returns the new columns that take the text's place.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", size):
                texts = [t or "" for t in part.column("text").to_pylist()]
                kept = part.columns[:-1]
                yield pa.RecordBatch.from_arrays([*kept, *function(texts, kept)], names=names)

    from pyspark.sql.types import StructType
    names = StructType.fromDDL(schema).fieldNames()
    return df.mapInArrow(run, schema)


def code_points(texts: list[str], separator: str = "\n") -> tuple[np.ndarray, np.ndarray]:
    """All characters of ``texts`` as numbers, each text followed by the separator, and the texts' starts."""
    joined = separator.join([*texts, ""]).encode("utf-32-le", "surrogatepass")
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + len(separator)
    return np.frombuffer(joined, np.uint32), np.cumsum(lengths) - lengths


@cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@cache
def lower_case() -> np.ndarray:
    """For every code point, its lower-case form where that is one character, else itself."""
    return np.fromiter((ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(0x110000)), np.uint32, 0x110000)


def sampled(df: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``key``; all rows if there are fewer.

    Only for fitting models on a bounded number of labelled rows.
    """
    share = min(1.0, rows / max(df.count(), 1))
    return df.filter(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))


def numbered(copies: int) -> Column:
    """Repeat each row ``copies`` times, numbered from 0."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))
