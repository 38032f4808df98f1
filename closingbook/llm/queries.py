"""The corpus jobs: each applies one operator to its whole table, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from closingbook.llm import (
    alignment, language, line_rules, mixing, packing, perplexity, personal, pieces, secret_scan, sharding, simhash, topk,
)
from closingbook.llm.shared import table


def simhash_near_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose 64-bit fingerprints of 3-word shingles differ in at most 2 bits."""
    return simhash.near_duplicates(table(spark, root, "documents"), width=3, distance=2)


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Decide by the share of content lines which documents are worth keeping."""
    docs = table(spark, root, "documents")
    return line_rules.quality_rules(docs, line_rules.fit(docs, table(spark, root, "labels")))


def packed_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token ids in training rows of 2048 positions."""
    return packing.pack(table(spark, root, "documents"), length=2048)


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """Name the language of every document, learned from two thirds of them; the rest measures accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    found = language.identify(docs, language.fit(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "runs")


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return pieces.round_trip(table(spark, root, "documents"))


def trusted_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Keep documents that read like trusted text of their language."""
    return perplexity.classify(table(spark, root, "documents"), table(spark, root, "labels"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors of largest inner product for every fiftieth vector, against all rows."""
    vectors = table(spark, root, "embeddings")
    return topk.top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Find keys, tokens and other random strings in every document."""
    docs = table(spark, root, "documents")
    found = secret_scan.scan(docs, secret_scan.fit(secret_scan.labelled_samples(docs)))
    return found.withColumn("spans", span_text("spans"))


def span_text(column: Column | str) -> Column:
    """Spans written as kind:start:end, joined by commas."""
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Sample documents towards flatter shares of sources, languages and topics."""
    return mixing.mix(table(spark, root, "documents"), mixing.text_topic())


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Find mail and network addresses, cards, phones and account numbers in every document."""
    found = personal.find_personal_data(table(spark, root, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*personal.BASE))
    return found.select("doc_id", *map(count, personal.BASE), F.sha2(span_text(base), 256).alias("base_sha256"), span_text("spans").alias("spans"),
                        F.col("spans.score").alias("scores"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Where the tokens of two vocabularies cover the same bytes of every document, and how common their links are."""
    found = alignment.align(table(spark, root, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    b_size = alignment.size(alignment.default_tokenizers()[1])
    return alignment.score_links(found.withColumn("groups_sha256", digest).drop("groups"), b_size)


def byte_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into 16 shards of nearly equal bytes, copies side by side."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key"))
    return sharding.into_shards(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
