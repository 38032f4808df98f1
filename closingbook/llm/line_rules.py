"""Quality rules: lines labelled as content or boilerplate decide whether a document is kept."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from closingbook.llm import chain
from closingbook.llm.shared import code_points, letters, map_texts, sampled

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
BOILERPLATE, CONTENT = 0, 1
FEATURES = 11


@dataclass(frozen=True)
class LineModel:
    weights: np.ndarray
    transitions: np.ndarray


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Number of words that lie in a window of ``width`` words found twice or more."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + width - max(i, end)
            end = i + width
    return covered


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all lines of all texts: features and characters within words; per text: lines, repeated lines."""
    points, _ = code_points(texts)
    ends = np.flatnonzero(points == 10)
    starts = np.concatenate(([0], ends[:-1] + 1)).astype(np.int64)
    sizes = ends - starts
    small = np.minimum(points, 0x7F)

    def count(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(mask, dtype=np.int32)))
        return (total[ends] - total[starts]).astype(np.float64)

    letter = count(letters()[points])
    upper = count((points >= 65) & (points <= 90))
    digit = count((small >= 48) & (small <= 57))
    symbol = count(np.isin(small, [ord(c) for c in SYMBOLS]))
    shout = count(small == ord("!"))
    blank = count((small == 32) | ((small >= 9) & (small <= 13)))
    solid = sizes - blank
    last = points[np.maximum(ends - 1, 0)]
    again, repeats, lengths = [], [], []
    for text in texts:
        seen: set[str] = set()
        lines, own = text.split("\n"), 0
        for line in lines:
            again.append(line in seen and bool(line.strip(BLANKS)))
            own += again[-1]
            seen.add(line)
        repeats.append(own)
        lengths.append(len(lines))
    base = np.maximum(solid, 1)
    features = np.stack([
        np.ones(len(ends)), letter / base, upper / np.maximum(letter, 1), digit / base, symbol / base * 3, shout / base * 3,
        np.log1p(solid) / 5, solid / (blank + 1) / 10, np.isin(last, [ord(c) for c in ".?!"]), np.array(again, float),
        solid == 0], 1)
    return features, solid, np.array(lengths, np.int64), np.array(repeats, np.int64)


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = 3000) -> LineModel:
    """Train the line model on at most about ``max_documents`` labelled documents.

    The lines of good documents serve as examples of content, those of bad ones as boilerplate. Without
    documents of both kinds every line counts as content.
    """
    def run(texts: list[str], _) -> list[pa.Array]:
        features, _, lengths, _ = line_features(texts)
        parts = np.split(features, np.cumsum(lengths)[:-1])
        return [pa.array([p.astype(np.float32).tobytes() for p in parts], pa.binary())]

    marks = sampled(labels.filter("quality is not null").select("doc_id", F.col("quality").cast("long").alias("good")), max_documents)
    rows = docs.select("doc_id", "text").join(marks, "doc_id").select("good", "text")
    found = map_texts(rows, run, "good long, lines binary").collect()
    if len({r.good for r in found}) < 2:
        return LineModel(np.eye(FEATURES, 2, 1), np.zeros((2, 2)))
    lines = [np.frombuffer(r.lines, np.float32).reshape(-1, FEATURES) for r in found]
    lengths, features = np.array([len(x) for x in lines]), np.concatenate(lines).astype(np.float64)
    gold = np.repeat([CONTENT if r.good else BOILERPLATE for r in found], lengths)
    return LineModel(*chain.train(lambda w: features @ w, lambda d: features.T @ d, FEATURES, gold, lengths, 2))


def quality_rules(docs: DataFrame, model: LineModel, min_content: float = 0.5, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Counts, base checks and the verdict for every row of ``docs``.

    ``content_share`` is the share of a text's non-blank characters on lines that the best label path marks
    as content. A document is kept if it passes the base checks (at least 10 words, at most a fifth of them in
    repeated 5-word windows) and that share is at least ``min_content``. Null and blank texts have no
    words and fail. Repeated rows stay; other columns are ignored.
    """
    def run(texts: list[str], _) -> list[pa.Array]:
        features, solid, lengths, repeats = line_features(texts)
        content = chain.best_labels(features @ model.weights, model.transitions, lengths) == CONTENT
        starts = np.cumsum(lengths) - lengths
        total = np.add.reduceat(solid, starts)
        share = np.add.reduceat(solid * content, starts) / np.maximum(total, 1)
        split = [t.encode("utf-8", "surrogatepass").split() for t in texts]
        words = np.array([len(w) for w in split], np.int64)
        again = np.array([repeated_words(w) for w in split], np.int64)
        symbols = np.array([sum(map(t.count, SYMBOLS)) for t in texts], np.int64)
        failed = (words < 10) | (100 * again > 20 * words)
        return [pa.array(x) for x in (words, total.astype(np.int64), symbols, repeats, again, failed,
                                      ~failed & (share >= min_content), share)]

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_texts(rows, run, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                "n_repeat_words long, base_failed boolean, kept boolean, content_share double")
