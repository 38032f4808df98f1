"""From raw documents to token ids for training: filter, deduplicate, redact, mix and encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from closingbook.llm import mixing, perplexity, personal, pieces, simhash
from closingbook.llm.shared import stored, table


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``, a hash of the whole row. Ids may be null or shared; rows of one key are copies."""
    return docs.withColumn("row_key", F.xxhash64(*docs.columns, *(F.col(c).isNull() for c in docs.columns)))


def by_key(docs: DataFrame) -> DataFrame:
    """``docs`` with the row key as doc_id, for operators that tell rows apart by it."""
    return keyed(docs).withColumn("doc_id", F.col("row_key")).drop("row_key")


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is the only column of ``keys``."""
    return keyed(docs).join(keys.toDF("row_key").distinct(), "row_key", "left_anti").select(*docs.columns)


def keep_trusted_style(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that read unlike trusted text of their language, and those without text."""
    judged = perplexity.classify(keyed(docs).select("doc_id", "text", "lang", "row_key"), table(spark, root, "labels"))
    return without(docs, judged.filter("not kept").select("row_key"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies, once if its row repeats."""
    groups = stored(simhash.near_duplicates(by_key(docs), width=3, distance=2))
    kept = without(docs, groups.filter("doc_id <> component_id").select("doc_id"))
    repeated = stored(groups.groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("row_key")))
    if repeated.isEmpty():
        return kept
    once = keyed(kept).join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])
    return without(kept, repeated).unionByName(once.select(*kept.columns))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text."""
    return personal.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sample documents so that no source, language or topic dominates."""
    mixed = mixing.mix(by_key(docs), mixing.text_topic())
    return without(docs, mixed.filter("not sampled").select("doc_id"))


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The SentencePiece ids of every document that is left."""
    return pieces.encode(docs)


STAGES = [
    ("quality classifier", keep_trusted_style),
    ("near duplicates", keep_one_of_near_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each stage reads what the one before has written."""
    docs = table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
