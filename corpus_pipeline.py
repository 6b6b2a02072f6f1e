"""Prepare the documents for training, stage by stage.

Each stage works on all rows that the one before it kept. Its result is written
as Parquet to the shared folder and read back, so a lost executor never causes
earlier stages to run again. The first stage gives each row a key, by which the
later ones decide: ids may be null or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelens.llm import contamination, encoding, lines, simhash, toxicity
from quakelens.llm.samples import fold
from quakelens.llm.work import ROW, numbered, staged, table


def reject_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    labels = table(spark, source_dir, "labels").where(fold("doc_id", 3) != 1)
    model = toxicity.learn_toxicity(docs, labels)
    kept = docs.where(toxicity.toxicity(model, F.col("text")) < toxicity.REJECT_FROM)
    return kept.withColumn(ROW, F.monotonically_increasing_id())


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier line of the corpus, exactly or nearly; all documents stay."""
    return lines.dedupe_lines(docs).drop("n_lines", "n_dropped").withColumn(
        "n_chars", F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; null ids come last."""
    docs = numbered(docs)
    groups = simhash.near_duplicates(docs, id_col=ROW).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    kept = docs.select("doc_id", ROW).join(groups, ROW).groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(kept.select(F.col(f"first.{ROW}")), ROW, "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    docs = numbered(docs)
    found = contamination.contaminated(docs, table(spark, source_dir, "benchmark"), id_col=ROW)
    return docs.join(found.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti")


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every text, as little-endian 32-bit numbers, and digests to check them by."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], encoding.TOKENIZER)
    encoded = encoding.encode(docs.drop(ROW), path)
    return encoding.digests(encoded, "ids")


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus of a folder of tables, filtered, deduplicated and encoded."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), name)
    return docs
