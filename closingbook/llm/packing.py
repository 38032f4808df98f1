"""Token ids packed into rows of fixed length by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from closingbook.llm.pieces import read_model
from closingbook.llm.shared import slices

SCHEMA = "input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<bigint>, doc_offsets array<int>"


class Capacities:
    """Open rows by their free space; a segment tree finds the tightest one that still fits."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.open = bytearray(2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        node = free + self.leaves
        while node and not self.open[node]:
            self.open[node] = 1
            node //= 2

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (free space, row) with the least free space of at least ``size``."""
        node = size + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: the next larger spaces hang higher up
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        free = node - self.leaves
        row = self.rows[free].pop()
        if not self.rows[free]:
            self.open[node] = 0
            while node > 1 and not self.open[node ^ 1]:
                node //= 2
                self.open[node] = 0
        return free, row


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Deal items of at most ``length`` to rows: largest first, each to the row it fills best."""
    spaces, rows = Capacities(length), []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        found = spaces.take(size)
        if found is None:
            found = length, len(rows)
            rows.append([])
        free, row = found
        rows[row].append(item)
        if free > size:
            spaces.add(free - size, row)
    return rows


def _packed(ids: list[np.ndarray], docs: list[int | None], length: int, pad: int) -> pa.RecordBatch:
    """Pack the token ids of some documents; documents over ``length`` are cut and lose nothing."""
    parts = [(d, at, tokens[at:at + length]) for d, tokens in zip(docs, ids) for at in range(0, len(tokens), length)]
    rows = best_fit(np.array([len(p[2]) for p in parts], np.int64), length)
    matrix = np.full((len(rows), length), pad, ids[0].dtype)
    positions = np.zeros((len(rows), length), np.uint16 if length <= 1 << 16 else np.uint32)
    ends, names, offsets = [], [], []
    steps = np.arange(length, dtype=positions.dtype)
    for r, items in enumerate(rows):
        end, bounds = 0, [0]
        for i in items:
            start, end = end, end + len(parts[i][2])
            matrix[r, start:end] = parts[i][2]
            positions[r, start:end] = steps[:end - start]
            bounds.append(end)
        ends.append(bounds)
        names.append([parts[i][0] for i in items])
        offsets.append([parts[i][1] for i in items])
    return pa.RecordBatch.from_arrays(
        [pa.array([m.tobytes() for m in matrix], pa.binary()), pa.array([p.tobytes() for p in positions], pa.binary()),
         pa.array(ends, pa.list_(pa.int32())), pa.array(names, pa.list_(pa.int64())),
         pa.array(offsets, pa.list_(pa.int32()))],
        names=["input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_offsets"])


def pack(docs: DataFrame, length: int = 2048, model_path: str | None = None, end_id: int = 2, pad_id: int = 0,
         pool_tokens: int = 4_000_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every document and pack the ids, each followed by ``end_id``, into rows of ``length``.

    Returns one row per packed sequence: ``input_ids`` and ``position_ids`` as ``length`` little-endian 16-bit numbers
    (positions start at 0 in every segment), ``cu_seqlens`` with the segment ends after a leading 0, and per
    segment the document and where in it the segment begins. What follows the last segment is ``pad_id``.

    Each task packs pools of about ``pool_tokens`` tokens, which bounds its memory and needs no shuffle; only
    the last rows of a pool have notable padding. A null or empty text gives a segment that holds just
    ``end_id``; an empty table gives no rows. Repeated rows are packed as often as they occur.
    """
    model = read_model(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        encode = SentencePieceProcessor(model_proto=model).encode
        ids, names, size = [], [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                names += part.column(0).to_pylist()
                for text in part.column(1).to_pylist():
                    ids.append(np.array([*encode(text or "", num_threads=1), end_id], np.uint16))
                    size += len(ids[-1])
                if size >= pool_tokens:
                    yield _packed(ids, names, length, pad_id)
                    ids, names, size = [], [], 0
        if ids:
            yield _packed(ids, names, length, pad_id)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, SCHEMA)
