"""Exact nearest-rank percentiles of many groups at once, however large some of them are.

Values are first counted by range: those with equal length and equal leading digits.  The counts tell in which range
a percentile lies, and only the values of such ranges are put in order.  So no task sorts a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Leading digits that values of one range have in common.
DIGITS = 3


def _range(value: str) -> Column:
    """Ranges in the order of their values; those of negative numbers run backwards."""
    digits = F.abs(F.col(value)).cast("decimal(38,0)").cast("string")
    sign = F.when(F.col(value) < 0, -1).otherwise(1)
    return F.struct((F.length(digits) * sign).alias("length"), (F.substring(digits, 1, DIGITS).cast("int") * sign).alias("lead"))


def exact_percentiles(counts: DataFrame, keys: list[str], value: str, n: str, percents: tuple[int, ...]) -> DataFrame:
    """One row for each group of ``keys`` with a column ``p<percent>`` for each of ``percents``.

    ``counts`` says how often (``n``) each whole-number ``value`` occurs in a group.  A percentile is the least value that at
    least so many percent of the group don't exceed.  Keys and values must not be null.
    """
    counts = counts.withColumn("_range", _range(value))
    by_range = counts.groupBy(*keys, "_range").agg(F.sum(n).alias("_n"))
    group = Window.partitionBy(*keys)
    before = F.sum("_n").over(group.orderBy("_range")) - F.col("_n")
    placed = by_range.withColumns({"_before": before, "_all": F.sum("_n").over(group)})
    holds = [(F.col("_all") * p > F.col("_before") * 100) & (F.col("_all") * p <= (F.col("_before") + F.col("_n")) * 100) for p in percents]
    holding = placed.withColumn("_holds", F.array(*holds)).where(F.exists("_holds", lambda h: h)).drop("_n")
    reached = F.col("_before") + F.sum(n).over(Window.partitionBy(*keys, "_range").orderBy(value))
    ordered = counts.join(holding, [*keys, "_range"]).withColumn("_reached", reached)
    found = [F.min(F.when(F.col("_holds")[i] & (F.col("_reached") * 100 >= F.col("_all") * p), F.col(value))).alias(f"p{p}")
             for i, p in enumerate(percents)]
    return ordered.groupBy(*keys).agg(*found)
