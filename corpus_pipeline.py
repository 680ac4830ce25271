"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before it kept, works on all of
them, and returns a DataFrame that is written and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmatch.llm import line_templates, packing, quality_model, quality_rules, simhash
from graphmatch.llm.batches import tokenizer_file
from graphmatch.session import scratch_dir
from graphmatch.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality model scores 0.5 or more."""
    weights = quality_model.train_on_labels(docs, read_table(spark, base, "labels"))
    scored = quality_model.score_texts(docs, weights)
    return scored.where("score >= 0.5").select(*docs.columns)


def keep_rule_abiding(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality_rules.judge(docs).where("kept").select(*docs.columns)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the lines that an earlier document has."""
    return line_templates.drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences.

    Few words are remembered, as the Python processes also hold what the stages before keep.
    """
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), cached_words=200_000)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_rule_abiding),
    ("line dedup", drop_recurring_lines),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Packed sequences of the ``documents`` table in ``base``; each stage's result is kept in the shared folder."""
    docs = read_table(spark, base, "documents")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
