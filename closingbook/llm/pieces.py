"""SentencePiece encoding and decoding with forward results shared between words.

A merge vocabulary joins the best-scored neighbours first. What it makes of a prefix does not depend on
what follows, so the path through the word lattice is fixed by one forward value per prefix: its last
piece. A piece may follow another only if merging the two alone leaves them apart, which rules
out every path but one. Distinct words are walked in sorted order, that is depth-first through their
trie, and the forward values of the common prefix with the word before are kept.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from hashlib import sha256
from operator import eq

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from closingbook.llm.shared import map_texts

SPACE = "▁"
#: Characters of words, and piece pairs, that a worker remembers before it starts anew.
KNOWN_CHARACTERS, KNOWN_PAIRS = 2_000_000, 400_000
CHUNKS = re.compile(" ( *[^ ]*)")


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """A merge vocabulary with byte fallback, read from the bytes of a SentencePiece model file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        read = SentencePieceProcessor(model_proto=model)
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.written: list[bytes] = []
        self.bytes: dict[int, int] = {}
        for i in range(read.vocab_size()):
            piece = read.id_to_piece(i)
            if read.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.written.append(bytes([int(piece[1:-1], 16)]))
            elif read.is_control(i) or read.is_unknown(i):
                self.written.append(b"")
            else:
                self.ids[piece], self.scores[piece] = i, read.get_score(i)
                self.written.append(piece.replace(SPACE, " ").encode())
        #: Finds every piece that ends at a place, the longest first. Pieces that merging cannot produce never occur.
        self.found = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if self.merge(piece) == [piece]:
                self.found.add_word(piece, (len(piece), i, i.to_bytes(4, "little")))
        self.found.make_automaton()
        self.longest = max(map(len, self.ids))
        self.names = {i: piece for piece, i in self.ids.items()}
        self.table = pa.array(self.written, pa.binary())
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.remembered = 0

    def merge(self, text: str) -> list[str]:
        """Join the best-scored neighbours of a short text until no two make a piece."""
        parts = list(text)
        while True:
            joined = [(self.scores[p], -i) for i, p in enumerate(map("".join, zip(parts, parts[1:]))) if p in self.scores]
            if not joined:
                return parts
            at = -max(joined)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _apart(self, left: int, right: int) -> bool:
        """Whether the two pieces stay as they are next to each other."""
        if len(self.pairs) >= KNOWN_PAIRS:
            self.pairs.clear()
        names = [self.names[left], self.names[right]]
        apart = self.pairs[left << 32 | right] = self.merge("".join(names)) == names
        return apart

    def learn(self, words: Iterable[str]) -> None:
        """Encode new words, given without their leading space, and remember their ids as 4-byte numbers.

        ``last[i]`` is the last piece of the first i characters (-1: none, or a character written as bytes,
        which merges with nothing), ``start[i]`` the place where it begins and ``code[i]`` its id. The ids of a
        word are read backwards from its end, so that memory grows with the length of a word, not its square.
        """
        pairs, matches, longest = self.pairs, self.found.iter, self.longest
        last, start, code, before = [-1], [0], [b""], ""
        for word in sorted(words):
            marked = SPACE + word.replace(" ", SPACE)
            same = len(last) - 1
            while not marked.startswith(before[:same]):
                same -= 1
            del last[same + 1:], start[same + 1:], code[same + 1:]
            done = same
            for at, (size, piece, written) in matches(marked, max(0, same + 1 - longest)):
                if at < done:
                    continue
                if at > done:
                    self._spell(marked[done:at], last, start, code)
                    done = at
                left = last[at + 1 - size]
                if left < 0 or ((apart := pairs.get(left << 32 | piece)) is None and self._apart(left, piece)) or apart:
                    last.append(piece)
                    start.append(at + 1 - size)
                    code.append(written)
                    done += 1
            if done < len(marked):
                self._spell(marked[done:], last, start, code)
            before = marked
            path, at = [], len(marked)
            while at:
                path.append(code[at])
                at = start[at]
            self.words[word] = b"".join(reversed(path))

    def _spell(self, characters: str, last: list[int], start: list[int], code: list[bytes]) -> None:
        """Write characters outside the vocabulary as bytes."""
        for c in characters:
            start.append(len(last) - 1)
            last.append(-1)
            code.append(b"".join(self.bytes[b].to_bytes(4, "little") for b in c.encode()))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Piece ids of every text as little-endian 4-byte numbers."""
        split = [(CHUNKS.findall(" " + t) if "  " in t or t[:1] == " " else t.split(" ")) if t else [] for t in texts]
        new = set().union(*split)
        if self.remembered > KNOWN_CHARACTERS:
            self.words.clear()
            self.remembered = 0
        new -= self.words.keys()
        self.remembered += sum(map(len, new))
        self.learn(new)
        return [b"".join(map(self.words.__getitem__, s)) for s in split]

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of every list of ids; null lists give an empty text."""
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, self.table.take(ids.flatten())), b"")
        return [text.decode("utf-8", "replace")[1:] for text in joined.to_pylist()]


_loaded: dict[bytes, Pieces] = {}


def loaded(model: bytes) -> Pieces:
    """The vocabulary, built once per worker process."""
    if model not in _loaded:
        _loaded.clear()
        _loaded[model] = Pieces(model)
    return _loaded[model]


def read_model(path: str | None) -> bytes:
    with open(path or default_model(), "rb") as file:
        return file.read()


def _lists(ids: list[bytes]) -> pa.ListArray:
    """Ids written as 4-byte numbers, as one list for each text."""
    offsets = np.concatenate(([0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def encode(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_pieces, piece_ids`` of every row's whole text.

    The ids equal those of the SentencePiece library for a merge (BPE) model that leaves texts as they are.
    Null and empty texts have no pieces. Rows keep their number; other columns are ignored. A literal
    U+2581 in a text stands for a space, as that format has it.
    """
    model = read_model(model_path)

    def run(texts: list[str], _) -> list[pa.Array]:
        ids = _lists(loaded(model).encode(texts))
        return [pc.list_value_length(ids).cast(pa.int64()), ids]

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_texts(rows, run, "doc_id long, n_pieces long, piece_ids array<int>", size=8 << 20)


def round_trip(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What ``encode`` gives, and of the text decoded from the ids its SHA-256 and whether it is the text of the row.

    Null texts count as empty. Only texts with a literal U+2581 come back changed.
    """
    model = read_model(model_path)

    def run(texts: list[str], _) -> list[pa.Array]:
        ids = _lists(loaded(model).encode(texts))
        decoded = loaded(model).decode(ids)
        digests = [sha256(text.encode()).hexdigest() for text in decoded]
        return [pc.list_value_length(ids).cast(pa.int64()), ids, pa.array(digests, pa.string()),
                pa.array(map(eq, decoded, texts), pa.bool_())]

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_texts(rows, run, "doc_id long, n_pieces long, piece_ids array<int>, decoded_sha256 string, restored boolean",
                     size=8 << 20)


def decode(encoded: DataFrame, model_path: str | None = None, id_col: str = "doc_id",
           ids_col: str = "piece_ids") -> DataFrame:
    """``doc_id, text`` from piece ids; null ids give an empty text."""
    model = read_model(model_path)

    def run(batches):
        for batch in batches:
            texts = loaded(model).decode(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select(F.col(id_col).cast("long").alias("doc_id"), F.col(ids_col).alias("ids")).mapInArrow(
        run, "doc_id long, text string")
