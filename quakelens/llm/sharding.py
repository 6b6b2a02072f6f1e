"""Deal documents out to shards by weighted rendezvous hashing of their keys.

Every shard draws a score for a key from a hash of both, scaled by the shard's
weight; the highest score wins. A further shard therefore takes rows from the
others and moves none between them, and only the key and the shards decide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakelens.llm.work import table

SHARDS = 40
#: Bytes that a stored row takes besides its text.
ROW_BYTES = 16
#: Parts of a shard that are numbered side by side.
PARTS = 1024


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """The winning shard (0 to ``len(weights) - 1``) for a key; shards of weight 0 win nothing."""
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must be zero or more, and one must be above zero")

    def bid(shard: int, weight: float) -> Column:
        # 52 bits of the hash give a number strictly between 0 and 1.
        drawn = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
        return F.struct((F.lit(float(weight)) / -F.ln(drawn)).alias("score"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[bid(i, w) for i, w in enumerate(weights) if w > 0]))["shard"]


def numbered(rows: DataFrame, shard_col: str, key_col: str) -> DataFrame:
    """``rows`` with ``slot``: each shard's rows numbered from 0 without gaps.

    A shard is numbered in ``PARTS`` parts, so that no task sorts a whole shard.
    """
    part = F.pmod(F.xxhash64(key_col, F.lit("part")), F.lit(PARTS))
    parted = rows.withColumn("_part", part)
    before = Window.partitionBy(shard_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard and part, whatever the size of the input.
    starts = parted.groupBy(shard_col, "_part").count().select(
        shard_col, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(shard_col, "_part").orderBy(key_col))
    return parted.withColumn("_within", within).join(F.broadcast(starts), [shard_col, "_part"]).withColumn(
        "slot", (F.col("_start") + F.col("_within") - 1).cast("long")).drop("_part", "_start", "_within")


def shard(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row.

    ``size`` is the text's UTF-8 length plus ``ROW_BYTES``. A null text has no
    bytes and checksum 0. Rows with equal ids, null ids among them, share a
    shard and get slots of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    return numbered(rows.withColumn("shard", rendezvous(F.col("doc_id"), weights)), "shard", "doc_id")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    return shard(table(spark, source_dir, "documents"), [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        rendezvous(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))
