"""Language of words and documents by a linear-chain conditional random field over words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from closingbook.llm import chain
from closingbook.llm.shared import code_points, letters, lower_case, map_texts

BUCKETS = 1 << 16
#: Affixes of two and three letters, two groups of three letters between them, and the word itself.
TEMPLATES = 7
#: Longer runs of letters, as in scripts without spaces, are cut into words of this length. All letters of a word then
#: belong to an affix or to an inner group.
LONGEST = 12
UNKNOWN = "und"
#: An odd factor for each place in a word.
PLACES = np.random.default_rng(1).integers(0, 1 << 63, LONGEST, np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features (words, TEMPLATES), each word's start and end in its text, and the words per text.

    A word is a run of up to LONGEST letters. The lexicon feature is a hash of all its letters in their order.
    """
    points, text_starts = code_points(texts)
    is_letter = letters()[points]
    edges = np.flatnonzero(np.diff(is_letter, prepend=False))
    starts, ends = edges[::2], edges[1::2]  # a text ends with a separator, so every word ends
    parts = -((starts - ends) // LONGEST)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts, ends = np.repeat(starts, parts) + LONGEST * number, np.repeat(ends, parts)
    ends = np.minimum(starts + LONGEST, ends)
    points, size = lower_case()[points].astype(np.uint64), ends - starts

    def letter(at: np.ndarray, there: np.ndarray | bool = True) -> np.ndarray:
        return np.where(there, points[np.maximum(at, 0)], 0)

    a, b, c = letter(starts), letter(starts + 1, size > 1), letter(np.minimum(starts + 2, ends - 1), size > 2)
    z, y, x = letter(ends - 1), letter(ends - 2, size > 1), letter(ends - 3, size > 2)
    inner = [[letter(np.minimum(starts + k + i, ends - 1), size > k + i) for i in range(3)] for k in (3, 6)]
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    spelled = (points[np.repeat(starts, size) + place] + np.uint64(1)) * PLACES[place]
    whole = np.add.reduceat(spelled, np.cumsum(size) - size) if len(size) else np.zeros(0, np.uint64)

    def hashed(*parts: np.ndarray) -> np.ndarray:
        value = np.zeros(len(starts), np.uint64)
        for p in parts:
            value = (value ^ p) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        return value % np.uint64(BUCKETS)

    columns = [hashed(a, b), hashed(a, b, c), hashed(y, z), hashed(x, y, z), *(hashed(*i) for i in inner), hashed(whole)]
    features = np.stack([h.astype(np.int32) + i * BUCKETS for i, h in enumerate(columns)], 1)
    bounds = np.searchsorted(starts, np.append(text_starts, len(points)))
    lengths = np.diff(bounds)
    shift = np.repeat(text_starts, lengths)
    return features, starts - shift, ends - shift, lengths


def _scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    total = weights[features[:, 0]]
    for i in range(1, features.shape[1]):
        total = total + weights[features[:, i]]
    return total


def fit(docs: DataFrame, max_documents: int = 600, words_per_language: int = 40_000, seed: int = 7,
        text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Train on code-switched text composed from documents of known language.

    Per language about ``max_documents`` rows, chosen by a hash of their text, give runs of words; runs of
    different languages are joined, so that the model learns how rarely the language changes. All
    languages weigh the same. Rows without a language or text take no part.
    """
    known = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    shares = {r.lang: min(1.0, max_documents / r.n) for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(shares)
    if not languages:
        return LanguageModel([], np.zeros((TEMPLATES * BUCKETS, 0), np.float32), np.zeros((0, 0)))
    limit = F.create_map(*(F.lit(v) for lang in languages for v in (lang, int(shares[lang] * 1_000_000))))[F.col("lang")]

    def run(texts: list[str], _) -> list[pa.Array]:
        features, _, _, lengths = word_features(texts)
        draw, runs = np.random.default_rng(seed), []
        for own in np.split(features, np.cumsum(lengths)[:-1]):
            cuts = np.cumsum(draw.integers(3, 20, len(own) // 3 + 1))
            pieces = np.split(own, cuts[cuts < len(own)])
            runs.append([p.tobytes() for p in map(pieces.__getitem__, draw.permutation(len(pieces))[:12])])
        return [pa.array(runs, pa.list_(pa.binary()))]

    chosen = known.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < limit)
    draw, runs = np.random.default_rng(seed), []
    by_lang: dict[str, list[np.ndarray]] = {lang: [] for lang in languages}
    for r in map_texts(chosen, run, "lang string, runs array<binary>").orderBy("lang", "runs").collect():
        by_lang[r.lang] += [np.frombuffer(x, np.int32).reshape(-1, TEMPLATES) for x in r.runs if x]
    for k, lang in enumerate(languages):
        own, total = by_lang[lang], 0
        while own and total < words_per_language:
            runs.append((k, own[draw.integers(len(own))]))
            total += len(runs[-1][1])
    if not runs:
        return LanguageModel([], np.zeros((TEMPLATES * BUCKETS, 0), np.float32), np.zeros((0, 0)))
    runs = [runs[i] for i in draw.permutation(len(runs))]
    features = np.concatenate([f for _, f in runs])
    gold = np.repeat([k for k, _ in runs], [len(f) for _, f in runs])
    lengths = np.array([sum(len(f) for _, f in runs[i:i + 5]) for i in range(0, len(runs), 5)])
    size = TEMPLATES * BUCKETS
    flat = features.ravel()

    def spread(difference: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(flat, np.repeat(d, TEMPLATES), size) for d in difference.T], 1)

    weights, moves = chain.train(lambda w: _scores(w, features), spread, size, gold, lengths, len(languages), rounds=40)
    return LanguageModel(languages, weights.astype(np.float32), moves.astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Label the words of every row and name the language that most of them have.

    Returns ``doc_id``, ``lang_pred``, its ``score`` (mean probability over all words, 0 to 1) and ``runs``: stretches of
    words of one language with start and end in code points. Null texts and texts without a letter are
    ``und`` with score 0; so is everything if the model knows no language. Equal scores go to the first
    language by name.
    """
    names = [*model.languages, UNKNOWN]

    def run(texts: list[str], _) -> list[pa.Array]:
        features, starts, ends, lengths = word_features(texts)
        if not model.languages:
            lengths = np.zeros(len(texts), np.int64)
            features, starts, ends = features[:0], starts[:0], ends[:0]
            likely = np.zeros((0, 1), np.float32)
        else:
            likely, _, _ = chain.marginals(_scores(model.weights, features), model.transitions, lengths)
        some, first = lengths > 0, np.cumsum(lengths) - lengths
        mean = np.zeros((len(texts), likely.shape[1]))
        if some.any():
            mean[some] = np.add.reduceat(likely.astype(np.float64), first[some]) / lengths[some, None]
        best = np.where(some, mean.argmax(1), len(names) - 1)
        label = likely.argmax(1)
        text_of = np.repeat(np.arange(len(texts)), lengths)
        new = np.flatnonzero((np.diff(label, prepend=-1) != 0) | (np.diff(text_of, prepend=-1) != 0))
        stop = np.append(new[1:], len(label))[:len(new)] - 1
        spans = pa.StructArray.from_arrays(
            [pa.array(starts[new], pa.int64()), pa.array(ends[stop], pa.int64()), pa.array(np.array(names, object)[label[new]], pa.string())],
            names=["start", "end", "lang"])
        offsets = np.searchsorted(text_of[new], np.arange(len(texts) + 1)).astype(np.int32)
        return [pa.array(np.array(names, object)[best], pa.string()), pa.array(np.minimum(mean.max(1), 1.0)),
                pa.ListArray.from_arrays(pa.array(offsets), spans)]

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_texts(rows, run, "doc_id long, lang_pred string, score double, "
                                "runs array<struct<start: bigint, end: bigint, lang: string>>", size=4 << 20)
