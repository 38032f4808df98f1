"""Cross-tokenizer alignment: which tokens of two tokenizers cover the same bytes of a text.

Places where tokens of both end are shared cuts. They are found by divide and conquer: take a common end near the
middle of an interval, recurse on both halves, and leave intervals without one as groups. All intervals of one depth
are bisected together.

Two tokens are linked where their byte ranges overlap. How often a pair of ids is linked in the whole corpus tells
which token of one vocabulary stands for a token of the other.
"""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from closingbook.llm.packed import key_counts, looked_up_sums, pack
from closingbook.llm.shared import BYTE_LEVEL_SPLIT, slices, stored

#: Ends tried one by one around the middle of an interval before the whole interval is searched.
NEAR = 8


class ByteLevel:
    """A byte-level merge vocabulary from a ``tokenizers`` JSON file. Its special tokens are plain text here."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary, special = content["model"]["vocab"], {token["id"] for token in content["added_tokens"]}
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        written = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            if all(c in written for c in token):
                self.bytes[i] = bytes(written[c] for c in token)
        ranks = {b: i for i, b in enumerate(self.bytes) if b and i not in special}
        self.encoding = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.asarray(self.encoding.encode_ordinary(" " + t), np.int64) for t in texts]


class PieceLevel:
    """A SentencePiece model, which puts a space before every text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.bytes = [bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(map(self.model.id_to_piece, range(self.model.vocab_size())))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.asarray(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


@cache
def tokenizer(path: str) -> ByteLevel | PieceLevel:
    """The tokenizer in a file, loaded once per worker."""
    return PieceLevel(path) if path.endswith(".model") else ByteLevel(path)


def size(path: str) -> int:
    """How many ids the tokenizer in a file has."""
    return len(tokenizer(path).bytes)


def default_tokenizers() -> tuple[str, str]:
    """A byte-level and a SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _shared(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each of ``ends`` is among the sorted ``others``, by bisection. The last of both is the same."""
    return others[np.searchsorted(others, ends)] == ends


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Indexes of ``a_ends`` that are among ``b_ends``, within the disjoint intervals from ``low`` up to before ``high``.

    What was tried around a common end belongs to neither half. An interval without one near its middle is searched whole.
    """
    cuts = []
    while len(low := low[keep := low < high]):
        high = high[keep]
        middle, cut, tried = (low + high) // 2, np.full(len(low), -1), np.zeros(len(low), np.int64)
        open_ = np.arange(len(low))
        for step in range(NEAR):
            # 0, 1, -1, 2, -2: every other step goes left.
            place = middle[open_] + ((step + 1) // 2 if step % 2 else -(step // 2))
            inside = (low[open_] <= place) & (place < high[open_])
            hit = inside.copy()
            hit[inside] = _shared(a_ends[place[inside]], b_ends)
            cut[open_[hit]], tried[open_[hit]] = place[hit], step
            reach = (step + 1) // 2
            open_ = open_[~hit & ((middle[open_] - reach >= low[open_]) | (middle[open_] + reach < high[open_] - 1))]
        for i in open_:
            common = low[i] + np.flatnonzero(_shared(a_ends[low[i]:high[i]], b_ends))
            cuts.append(common)
        found = np.flatnonzero(cut >= 0)
        cuts.append(cut[found])
        left, right = middle[found] - tried[found] // 2, middle[found] + (tried[found] + 1) // 2 + 1
        low, high = np.concatenate([low[found], right]), np.concatenate([left, high[found]])
    return np.sort(np.concatenate(cuts)) if cuts else np.zeros(0, np.int64)


@cache
def _written(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every id below ``size`` in decimal before each of ``,``, ``|``, ``;`` and nothing, padded with zero bytes, and the lengths."""
    width = len(str(size)) + 1
    texts = [f"{i}{mark}".encode() for i in range(size) for mark in (",", "|", ";", "")]
    padded = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8).reshape(-1, width)
    return padded, np.fromiter(map(len, texts), np.int64, len(texts))


def _group_texts(a: np.ndarray, b: np.ndarray, cuts: np.ndarray, b_cuts: np.ndarray, last: np.ndarray, docs: np.ndarray,
                 size: int) -> pa.Array:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``. ``last`` marks the cuts that end a text, ``docs`` the texts with tokens."""
    a_group, b_group = (np.repeat(np.arange(len(c)), np.diff(c, prepend=-1)) for c in (cuts, b_cuts))
    coded = np.empty(len(a) + len(b), np.int64)
    a_mark, b_mark = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    a_mark[cuts], b_mark[b_cuts] = 1, np.where(last, 3, 2)
    coded[np.arange(len(a)) + np.append(0, b_cuts[:-1] + 1)[a_group]] = a * 4 + a_mark
    coded[np.arange(len(b)) + (cuts + 1)[b_group]] = b * 4 + b_mark
    padded, lengths = _written(size)
    ends = np.cumsum(lengths[coded])[(cuts + b_cuts + 1)[last]]
    sizes = np.zeros(len(docs), np.int64)
    sizes[docs] = np.diff(ends, prepend=0)
    data = padded[coded].ravel()
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(docs), pa.py_buffer(offsets), pa.py_buffer(data[data != 0]))


def _align(texts: list[str | None], a: ByteLevel | PieceLevel, b: ByteLevel | PieceLevel) -> list[pa.Array]:
    """The columns of ``align`` for some texts."""
    coded = [(x, y) if t and all(b"".join(map(side.bytes.__getitem__, ids.tolist())) == b" " + t.encode() for side, ids in ((a, x), (b, y)))
             else (x[:0], y[:0]) for t, x, y in zip(texts, a.encode([t or "" for t in texts]), b.encode([t or "" for t in texts]))]
    n_a, n_b = (np.array([len(pair[k]) for pair in coded], np.int64) for k in (0, 1))
    a_ids, b_ids = (np.concatenate([np.zeros(0, np.int64), *(pair[k] for pair in coded)]) for k in (0, 1))
    a_ends, b_ends = (np.cumsum(np.fromiter(map(len, side.bytes), np.int64, len(side.bytes))[ids]) for side, ids in ((a, a_ids), (b, b_ids)))
    docs = n_a > 0
    ends = np.cumsum(n_a)[docs] - 1
    if not len(ends):
        nothing = pa.array([0] * len(texts), pa.int64())
        return [nothing, nothing, nothing, nothing, pa.array([""] * len(texts)), pa.array([b""] * len(texts))]
    inner = shared_cuts(a_ends, b_ends, np.append(0, ends[:-1] + 1), ends)
    cuts = np.sort(np.concatenate([inner, ends]))
    b_cuts = np.searchsorted(b_ends, a_ends[cuts])
    last = np.zeros(len(cuts), bool)
    last[np.searchsorted(cuts, ends)] = True
    n_groups = np.zeros(len(texts), np.int64)
    n_groups[docs] = np.diff(np.flatnonzero(last), prepend=-1)
    # A token of A is linked to all tokens of B from the one with its first byte to the one with its last.
    first = np.searchsorted(b_ends, np.append(0, a_ends[:-1]), "right")
    width = np.searchsorted(b_ends, a_ends) - first + 1
    start = np.cumsum(width) - width
    other = np.arange(width.sum()) + np.repeat(first - start, width)
    links = np.repeat(a_ids, width) * len(b.bytes) + b_ids[other]
    edges = np.append(0, np.cumsum(width)[np.cumsum(n_a)[docs] - 1])
    packed = iter([pack(np.sort(links[s:e])) for s, e in zip(edges, edges[1:])])
    groups = _group_texts(a_ids, b_ids, cuts, b_cuts, last, docs, max(len(a.bytes), len(b.bytes))).cast(pa.string())
    return [*map(pa.array, (n_a, n_b, n_groups, n_a + n_b - n_groups)), groups, pa.array([next(packed) if d else b"" for d in docs], pa.binary())]


def align(docs: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups, links`` for every row of ``docs(doc_id, text)``.

    ``groups`` has the ids of the smallest groups of tokens that cover the same bytes, as ``a1,a2|b1;a3|b2,b3``.
    ``links`` has the linked pairs in packed form, for ``score_links``. Both tokenizers see a text with a space before
    it. Texts that are null or empty, or that a tokenizer does not give back byte for byte, have no tokens.
    """
    paths = default_tokenizers()
    a_path, b_path = a_path or paths[0], b_path or paths[1]
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]

    def run(batches):
        a, b = tokenizer(a_path), tokenizer(b_path)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                yield pa.RecordBatch.from_arrays([part.column(0), *_align(part.column(1).to_pylist(), a, b)], names=names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary")


def score_links(aligned: DataFrame, b_size: int) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links``, which are packed with a vocabulary of ``b_size`` ids.

    ``count_sum`` adds up the corpus-wide counts of a row's linked pairs. ``n_best`` counts the links whose pair is the
    most frequent one of its second id; several may be. The pairs are bounded by the two vocabularies, not by the corpus.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()))
    counts = stored(key_counts(rows, "links").withColumn("b", F.col("key") % b_size))
    highest = counts.groupBy("b").agg(F.max("n").alias("most"))
    table = counts.join(highest, "b").select("key", (F.col("n") == F.col("most")).cast("long").alias("n_best"), F.col("n").alias("count_sum"))
    sums = looked_up_sums(rows.filter("n_links > 0"), "links", table)
    return rows.drop("links").join(sums, "row", "left").select(
        *(c for c in aligned.columns if c != "links"), *(F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(c) for c in ("n_best", "count_sum")))
