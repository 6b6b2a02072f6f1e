"""How often quakes of each size occur: the Gutenberg-Richter law, fitted per country.

The law says that the number of quakes of magnitude ``m`` or more falls as
``10 ** (a - b * m)``. It holds from the magnitude on at which a catalogue is
complete; below it, networks miss quakes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Magnitudes are counted in steps of this size.
STEP = 0.1


def magnitude_frequency(mart: DataFrame) -> DataFrame:
    """``country_name, completeness, events, a_value, b_value, b_error``, one row per country.

    Magnitudes that are null or 0 (missing) don't count. ``completeness`` is the
    most frequent magnitude of a country, the lowest on a tie, and ``events``
    are those from it on. ``b_value`` is the maximum-likelihood estimate for
    magnitudes in steps. Events without a country form a group of their own.
    """
    # The events are counted by country and step first; all later steps work on these few counts.
    counts = mart.where("mag is not null and mag <> 0").groupBy(
        "country_name", F.round("mag", 1).cast("decimal(12, 1)").alias("m")).agg(F.count(F.lit(1)).alias("n"))
    most = F.max(F.struct("n", (-F.col("m")).alias("low"))).over(Window.partitionBy("country_name"))
    complete = counts.withColumn("completeness", -most["low"]).where("m >= completeness")
    # Sums of decimals are exact, so the order of rows never shows in the result.
    fitted = complete.groupBy("country_name").agg(
        F.first("completeness").cast("double").alias("completeness"), F.sum("n").alias("events"),
        F.sum((F.col("m") - F.col("completeness")) * F.col("n")).cast("double").alias("above"))
    b_value = F.lit(math.log10(math.e)) / (F.col("above") / F.col("events") + F.lit(STEP / 2))
    return fitted.withColumn("b_value", b_value).select(
        "country_name", "completeness", "events",
        (F.log10("events") + F.col("b_value") * F.col("completeness")).alias("a_value"), "b_value",
        (F.col("b_value") / F.sqrt("events")).alias("b_error"))
