"""The operators of this package applied to the whole tables of one folder.

Each job takes the session and the folder, and returns ids with compact digests
of what its operator makes; the operators themselves return texts and tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmatch.llm import (
    byte_bpe,
    centroids,
    conversations,
    fill_in_middle,
    fingerprints,
    line_templates,
    main_text,
    neighbours,
    packing,
    quality_model,
    quality_rules,
    sharding,
    simhash,
    vector_groups,
)
from graphmatch.llm.batches import tokenizer_file
from graphmatch.sources.tables import read_table

#: Shards of the training corpus.
SHARDS = [f"shard-{i:04d}" for i in range(256)]


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page: ``(page_id, url, text, n_chars)``."""
    texts = main_text.extract_main_text(read_table(spark, base, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that a document with a smaller id has: ``(doc_id, text, n_chars)``."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every piece of every document in training sequences of at most 4096 tokens."""
    pieces = packing.pack_documents(read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def rendered_conversations(spark: SparkSession, base: str) -> DataFrame:
    """Logged conversations that begin no longer one, as training text."""
    return conversations.render_conversations(read_table(spark, base, "conversations"))


def judged_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its measures and the verdict of the quality rules."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return quality_rules.judge(docs).select("doc_id", *quality_rules.MEASURES, "base_failed", "kept")


def vector_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every vector with its number of near-duplicates and its group."""
    return vector_groups.near_duplicate_vectors(read_table(spark, base, "embeddings"))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of every document's byte-level BPE ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = byte_bpe.encode_texts(read_table(spark, base, "documents"), ranks, decode=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the quality that a model learned from labelled documents gives it."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    weights = quality_model.train_on_labels(docs, read_table(spark, base, "labels"))
    return quality_model.score_texts(docs, weights).select(
        "doc_id",
        quality_model.is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def sharded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Shard of every document: ``(doc_id, slot, shard)``."""
    docs = read_table(spark, base, "documents")
    return sharding.assign_shards(docs, SHARDS).select("doc_id", "slot", "shard")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of its near-duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, base, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprinted_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of every document, compared with those of its edited text and of the next document.

    In the edited text the start of the next document, by id, replaces the second half.
    """
    docs = read_table(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = neighbours.with_next(fingerprints.add_sketch(docs), "doc_id", F.xxhash64("text"), ["text", "sketch"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = paired.select("*", F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)).alias("edited"))
    sketched = fingerprints.add_sketch(edited, "edited", "edited_sketch")
    return sketched.select(
        "doc_id",
        n.cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("sketch")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        fingerprints.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def rearranged_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document rearranged for filling in the middle, with digests of that text and of the original rebuilt from it."""
    return fill_in_middle.add_restored_digest(fill_in_middle.fill_in_middle(read_table(spark, base, "documents")))


def clustered_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Cluster of every usable vector, with the summed distances and a digest of its centroid."""
    placed = centroids.cluster_vectors(read_table(spark, base, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return placed.withColumn("centroid_sha256", digest).drop("centroid")
