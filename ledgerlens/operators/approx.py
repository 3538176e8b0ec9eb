"""Bounded-error summaries: sketches, approximate quantiles, heavy hitters, samples.

Each is a mergeable aggregate: tasks build a small sketch of their rows,
sketches are merged after the shuffle, and no group's rows are ever
gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import is_address
from ledgerlens.operators.monthly import with_month


def approx_distinct_senders(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct senders per month (relative standard error ``rsd``)."""
    return with_month(tx).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.approx_count_distinct("from_address", rsd).cast("double").alias("approx_senders"))


def approx_gas_price_quantiles(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile gas price per month from a quantile sketch.

    The rank error is at most 1/``accuracy`` of the month's rows.
    """
    rows = with_month(tx.where(F.col("gas_price").isNotNull()))
    q = F.percentile_approx(F.col("gas_price").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n_tx"), q.alias("_q"))
    return agg.select("month", "n_tx", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"),
                      F.col("_q")[2].alias("q99"))


def heavy_recipients(tx: DataFrame, share: float = 0.01) -> DataFrame:
    """Recipients receiving more than ``share`` of all transactions with a recipient.

    Counts come from a partially aggregated group-by, so they are exact;
    the total is a scalar subquery evaluated in the same job.
    """
    rows = tx.where(is_address("to_address"))
    counts = rows.groupBy("to_address").agg(F.count(F.lit(1)).alias("_c"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    return (counts.where(F.col("_c") > total * F.lit(share))
            .select("to_address", F.col("_c").cast("double").alias("approx_count")))


def sample_per_month(tx: DataFrame, n: int = 100, seed: int = 7) -> DataFrame:
    """A uniform sample of up to ``n`` rows per month, without replacement.

    Each row gets a seeded random key and the ``n`` smallest keys of a
    month are kept; Spark's group limit keeps only ``n`` candidates per
    month in every task before the shuffle.  A row's key depends on the
    seed, its content and which of its copies it is, so the same seed gives
    the same sample however the input is split.
    """
    shown = ["month", "hash", "block_hash", "from_address", "to_address", "value"]
    copies = with_month(tx).groupBy(*shown).agg(F.count(F.lit(1)).cast("int").alias("_n"))
    rows = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n")))).withColumn(
        "_key", F.xxhash64(F.lit(seed), *shown, "_copy"))
    w = Window.partitionBy("month").orderBy("_key")
    picked = rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    return picked.select(*shown)
