"""Secrets in text: known forms by pattern, other random strings by character Markov models."""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from closingbook.llm.shared import map_texts, sampled, slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")
#: Strings that could be keys, and those among them that are long enough to be judged.
KEY_CHARACTER = "[A-Za-z0-9+/_=-]"
SHORTEST = 16
STRING = re.compile(f"{KEY_CHARACTER}+")
LONG_STRING = re.compile(f"(?<!{KEY_CHARACTER}){KEY_CHARACTER}{{{SHORTEST},}}")
CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
START = len(CHARACTERS)
#: Common words of names in source code, in alphabetical order. Ordinary identifiers are made of them.
NAME_WORDS = """
abstract account active address after alias allow app array auth back batch before block bool buffer builder
button cache catalog channel check class clear clock close code color command commit compare component
connection const content control convert copy current custom data date decode delete detail dialog disable
document download driver element empty encode entity error example execute factory feature field filter find
flag folder format from gateway get graph group handler header helper history host http image index init input
instance internal item job key language layout level limit list loader lock login main mapper maximum memory
merge meta minimum mode module move native next notify number offset open order owner page parser patch
permission pipeline platform plugin policy port preview print process profile property provider public push
queue random rate record reduce remote render replace request reset response retry role route runtime scale
schema screen search security sender server session shadow show simple size socket source split start static
step store string style summary switch sync table task template text title tool total track transfer trigger
union unit upload user valid variable version view visible warning web width worker
""".split()
#: Steps that the strings of the texts and the identifiers each count for in the ordinary model.
ORDINARY_STEPS = 50_000
NUMBER = np.full(128, START, np.int64)
NUMBER[[ord(c) for c in CHARACTERS]] = range(START)


def known_forms(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, kind number and end of every match of the fixed patterns."""
    if ":" in text or "=" in text:
        for m in ASSIGN.finditer(text):
            if m.end(2) - m.start(2) >= 12:
                yield m.start(), 0, m.end()
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        for m in pattern.finditer(text):
            yield m.start(), kind, m.end()


def identifiers(words: list[str], n: int, seed: int = 5) -> list[str]:
    """``n`` names of two to six ``words``, as in source code: snake, kebab and camel case, constants, headers and paths."""
    draw, names = random.Random(seed), []
    for _ in range(n):
        own = draw.choices(words, k=draw.randint(2, 6))
        titled = [w.title() for w in own]
        name = draw.choice(["_".join(own), "-".join(own), "/".join(own), own[0] + "".join(titled[1:]), "".join(titled), "_".join(own).upper(), "-".join(titled)])
        names.append(name + (draw.choice(["", "_", "-"]) + str(draw.randrange(3000)) if draw.random() < 0.2 else ""))
    return names


def _moves(tokens: str) -> np.ndarray:
    """The steps from character to character as numbers; the first of each token, after a blank, is from the start."""
    own = NUMBER[np.frombuffer(tokens.encode("ascii"), np.uint8)]
    return (np.append(START, own[:-1]) * START + own)[own != START]


def fit(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of every character step from ``samples(token, secret)``.

    Two models count the steps in random strings and in ordinary ones, both over all samples, and are compared after adding
    one to each count. Texts have few identifiers, so made-up ones weigh as much in the ordinary model as all its samples.
    Null rows and characters outside CHARACTERS take no part.
    """
    def run(batches):
        for batch in batches:
            tokens, secret = batch.columns
            counts = np.stack([np.bincount(_moves(" ".join(tokens.filter(own).to_pylist())), minlength=(START + 1) * START)
                               for own in (pc.invert(secret), secret)])
            kind, move = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(move), pa.array(counts[kind, move])], names=["kind", "move", "n"])

    usable = samples.filter(F.col("secret").isNotNull() & F.col("token").rlike(r"^[A-Za-z0-9+/_=.-]+$"))
    counts = np.zeros((2, START + 1, START))
    for kind, move, n in usable.select("token", "secret").mapInArrow(run, "kind long, move long, n long").groupBy(
            "kind", "move").agg(F.sum("n")).collect():
        counts[kind, move // START, move % START] += n
    named = np.bincount(_moves(" ".join(identifiers(NAME_WORDS, 20_000))), minlength=(START + 1) * START).reshape(START + 1, START)
    counts[0] = sum(ORDINARY_STEPS * c / max(c.sum(), 1) for c in (counts[0], named))
    counts += 1
    logs = np.log(counts / counts.sum(2, keepdims=True))
    return (logs[1] - logs[0]).ravel()


def labelled_samples(docs: DataFrame, max_documents: int = 20_000) -> DataFrame:
    """``token, secret`` from about ``max_documents`` documents: values of known forms, and all other strings."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                tokens, secret = [], []
                for text in part.column(0).to_pylist():
                    spans, between, at = sorted((s, e) for s, _, e in known_forms(text)), [], 0
                    for start, end in spans:
                        between.append(text[at:start])
                        at = max(at, end)
                    values = [STRING.findall(text[s:e])[-1] for s, e in spans]
                    others = [t for t in STRING.findall(" ".join([*between, text[at:]])) if len(t) >= 6]
                    tokens += values + others
                    secret += [True] * len(values) + [False] * len(others)
                yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.string()), pa.array(secret, pa.bool_())], names=["token", "secret"])

    return sampled(docs.filter("text is not null"), max_documents).select("text").mapInArrow(run, "token string, secret boolean")


def _unknown(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Start and end of what the sorted known forms leave of every long string, if it is still long enough."""
    first = 0
    reach = list(accumulate((e for _, _, e in known), max))
    for part in LONG_STRING.finditer(text):
        at, end = part.span()
        first = bisect_right(reach, at, first)
        for i in range(first, len(known)):
            if known[i][0] >= end:
                break
            if known[i][0] - at >= SHORTEST:
                yield at, known[i][0]
            at = max(at, reach[i])
        if end - at >= SHORTEST:
            yield at, end


def scan_text(text: str, ratio: np.ndarray, least: float) -> list[tuple[int, int, int]]:
    """All spans of one text by start and kind; random strings only where no known form lies."""
    found, judged = sorted(known_forms(text)), {}
    strings = []
    for start, end in _unknown(text, found):
        token = text[start:end]
        if token not in judged:
            judged[token] = ratio[_moves(token)].sum() >= least
        if judged[token]:
            strings.append((start, 3, end))
    return sorted(found + strings)


def scan(docs: DataFrame, ratio: np.ndarray, least: float = 8.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every row: ``doc_id``, counts of the known forms, and ``spans(kind, start, end)`` in code points.

    What the known forms leave of a string counts as random if it has SHORTEST or more characters and its
    log-likelihood ratio is at least ``least``. Null texts have no spans; repeated rows stay; other columns are ignored.
    """
    def run(texts: list[str], _) -> list[pa.Array]:
        found = [scan_text(t, ratio, least) for t in texts]
        counts = [pa.array([sum(k == kind for _, k, _ in spans) for spans in found], pa.int64()) for kind in range(3)]
        spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in own] for own in found]
        digest = [sha256(",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in own if k < 3).encode()).hexdigest() for own in found]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return [*counts, pa.array(digest), pa.array(spans, kind)]

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_texts(rows, run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, "
                                "spans array<struct<kind: string, start: bigint, end: bigint>>")
