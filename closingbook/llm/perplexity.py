"""Quality classifier: perplexity under a token-pair model of trusted text.

The model is interpolated modified Kneser-Ney over pairs of tokens of a public byte-level vocabulary, which spells any
text. Pairs are counted over all trusted text and grow with it. What belongs to single tokens has a row for each id
of the vocabulary at most, so it reaches every worker; the counts of pairs are joined table by table.

A document's log probability is that of its tokens after any token, plus a correction for each pair that trusted text has.
"""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from closingbook.llm.packed import key_counts, looked_up_sums, pack
from closingbook.llm.shared import BYTE_LEVEL_SPLIT, slices, stored

BUCKETS = 1 << 20


def default_vocabulary() -> str:
    """A byte-level vocabulary for many languages in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@cache
def vocabulary(path: str):
    """The ``tiktoken`` encoding in a file of ranks, loaded once per worker."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("tokens", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_pairs(docs: DataFrame, path: str) -> DataFrame:
    """``kept, pairs, n, row`` for every row of ``docs``: the other columns than ``text``, and the row's packed token pairs.

    A pair of ids is the number ``first * size + second``, where ``size`` counts the ids and one more that stands before
    and after every text. Null and empty texts have no pairs.
    """
    def run(batches):
        encoding = vocabulary(path)
        edge = encoding.n_vocab
        for batch in batches:
            for part in slices(batch, "text"):
                packed, sizes = [], []
                for text in part.column(1).to_pylist():
                    ids = np.array([edge, *encoding.encode_ordinary(text), edge] if text else [], np.int64)
                    pairs = np.sort(ids[:-1] * (edge + 1) + ids[1:])
                    packed.append(pack(pairs) if text else None)
                    sizes.append(len(pairs))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(packed, pa.binary()), pa.array(sizes, pa.int64())], names=["kept", "pairs", "n"])

    rows = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("kept"), "text")
    schema = StructType([rows.schema["kept"]]).add("pairs", "binary").add("n", "long")
    return rows.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id())


def _discount(counts: DataFrame) -> Column:
    """What modified Kneser-Ney takes off a count of ``n``, from how many keys occur one to four times."""
    few = dict(counts.filter("n <= 4").groupBy("n").count().collect())
    ones, twos = few.get(1, 0), few.get(2, 0)
    ratio = ones / (ones + 2 * twos) if ones and twos else 0.5
    off = [min(max(i - (i + 1) * ratio * few.get(i + 1, 0) / few[i], 0.1), i - 0.1) if few.get(i) else 0.5 for i in (1, 2, 3)]
    return F.when(F.col("n") == 1, off[0]).when(F.col("n") == 2, off[1]).otherwise(off[2])


class PairModel:
    """Interpolated modified Kneser-Ney from ``counts(key, n)`` of token pairs, with ``size`` ids.

    ``after[a] + alone[b]`` is the log probability of ``b`` after ``a`` for a pair that was not counted. ``corrections``
    has what a counted pair adds to it.
    """

    def __init__(self, counts: DataFrame, size: int):
        pairs = counts.select("key", "n", F.floor(F.col("key") / size).alias("first"), (F.col("key") % size).alias("second"))
        off = _discount(counts)
        firsts = stored(pairs.groupBy("first").agg(F.sum("n").alias("total"), F.sum(off).alias("spare")))
        # A single token counts once for every different token before it.
        seconds = stored(pairs.groupBy("second").agg(F.count("*").alias("n")))
        taken = _discount(seconds)
        total, spare = seconds.agg(F.sum("n"), F.sum(taken)).first()
        rest = spare / total / size if total else 1 / size
        singles = seconds.select("second", ((F.col("n") - taken) / F.lit(float(total or 1)) + rest).alias("p"))
        self.after, self.alone = np.zeros(size), np.full(size, np.log(rest))
        for values, found in ((self.after, firsts.select("first", F.log(F.col("spare") / F.col("total")))), (self.alone, singles.select("second", F.log("p")))):
            arrow = found.toArrow()
            values[arrow.column(0).to_numpy()] = arrow.column(1).to_numpy()
        added = F.log1p((F.col("n") - off) / (F.col("spare") * F.col("p")))
        self.corrections = stored(pairs.join(F.broadcast(firsts), "first").join(F.broadcast(singles), "second").select("key", added.alias("log_p")))


def score(rows: DataFrame, trusted: DataFrame, size: int) -> DataFrame:
    """``row, log_p`` of all ``rows(row, pairs)`` under a model of ``trusted(pairs)``."""
    model = PairModel(stored(key_counts(trusted, "pairs")), size)
    vectors = rows.sparkSession.sparkContext.broadcast((model.after, model.alone))

    def apart(pairs: np.ndarray) -> float:
        after, alone = vectors.value
        return after[pairs // size].sum() + alone[pairs % size].sum()

    return looked_up_sums(rows.filter("n > 0"), "pairs", model.corrections, apart)


def labelled(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """The ``rows`` whose doc_id is in ``labels(doc_id)``.

    A first pass by hash bucket (at most BUCKETS of them) keeps most others out of the shuffle. The labels
    grow with the documents, so the exact join is a shuffled one at every size.
    """
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)).alias("bucket")
    likely = rows.select("*", bucket).join(F.broadcast(labels.select(bucket).distinct()), "bucket", "left_semi").drop("bucket")
    return likely.join(labels.hint("merge"), "doc_id", "left_semi")


def classify(docs: DataFrame, labels: DataFrame, quantile: float = 0.99, vocabulary_path: str | None = None) -> DataFrame:
    """``docs(doc_id, text, lang, ...)`` with ``perplexity, threshold, kept`` in place of ``text``, row by row.

    Trusted are documents labelled as good and not as toxic. One in five of them is held out of the model, and a document
    is kept if its perplexity per token is at most the ``quantile`` of those in its language. Languages without such
    documents take the quantile over all of them. Documents without text have no perplexity and are not kept. Without
    trusted documents every document with text is kept. Rows that share a doc_id, also a null one, are judged by themselves.
    """
    path = vocabulary_path or default_vocabulary()
    pairs = token_pairs(docs.withColumn("doc_id", F.col("doc_id").cast("long")), path)
    rows = stored(pairs.select("*", "kept.doc_id", "kept.lang"))
    held_out = F.pmod(F.xxhash64(F.col("doc_id").cast("long"), F.lit("held out")), F.lit(5)) == 0
    good = stored(labels.filter("quality = 1 and coalesce(toxic, 0) = 0").select(F.col("doc_id").cast("long")).distinct())
    scores = score(rows, labelled(rows.select("doc_id", "pairs"), good.filter(~held_out)), vocabulary(path).n_vocab + 1)
    found = stored(rows.drop("pairs").join(scores, "row", "left").withColumn("perplexity", F.exp(-F.col("log_p") / F.col("n"))))
    measured = found.filter("perplexity is not null").select("doc_id", "lang", "perplexity").join(good.filter(held_out), "doc_id", "left_semi")
    bound = F.percentile_approx("perplexity", quantile, 10_000).alias("own")
    general = measured.agg(bound).first()[0]
    limits = measured.filter("lang is not null").groupBy("lang").agg(bound)
    threshold = F.coalesce("own", F.lit(float("inf") if general is None else general))
    return found.join(F.broadcast(limits), "lang", "left").select(
        *(f"kept.{c}" for c in docs.columns if c not in ("text", "perplexity", "threshold", "kept")), "perplexity", threshold.alias("threshold"),
        F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("kept"))
