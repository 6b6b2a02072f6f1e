"""Global row numbers over a total order without funnelling rows through one task.

A window with no partition puts every row in one task. Instead the rows are
range-partitioned on the order, numbered within each partition, and offset
by the row counts of the partitions before them (one small row per
partition). The numbered rows are checkpointed first, so the partition of
each row is fixed even if a task is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quakelens.session import shared_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "rn") -> DataFrame:
    """``df`` with a 1-based position ``name`` in ``order``, which must be total."""
    spark = df.sparkSession
    shared_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    local = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    local = local.checkpoint(eager=True)
    sizes = local.groupBy("_part").agg(F.count("*").alias("_n"))
    # One row per partition: this window is bounded by the partition count.
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))
