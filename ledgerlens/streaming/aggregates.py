"""Streaming aggregations over arriving transaction files.

Rows may arrive in any order and arbitrarily late; no watermark is set,
because no month or recipient is ever final - a late row must still
update its group.  The aggregation state therefore keeps one entry per
month (a few hundred) or per recipient.  For recipients that is the
number of addresses, so on a cluster run with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on
local disk and checkpoints it incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.monthly import with_month
from ledgerlens.functions.text import address_or_null
from ledgerlens.sources.schemas import TRANSACTIONS
from ledgerlens.streaming.common import file_stream, latest_per_key, read_batches, run_available, write_batch

MONTH_COUNTS = T.StructType([T.StructField("month", T.StringType()), T.StructField("tx_count", T.LongType())])
RECIPIENT_TOTALS = T.StructType([T.StructField("to_address", T.StringType()), T.StructField("n_tx", T.LongType()),
                                 T.StructField("total_value", T.DecimalType(38, 0))])


def _run_update_stream(aggregated: DataFrame, out: str, checkpoint: str) -> None:
    writer = aggregated.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(batch, out, batch_id))
    run_available(writer, checkpoint)


def stream_monthly_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                          files_per_batch: int | None = None) -> None:
    """Fold newly arrived transaction files into monthly counts."""
    rows = file_stream(spark, source, TRANSACTIONS, files_per_batch)
    counts = with_month(rows).groupBy("month").agg(F.count(F.lit(1)).alias("tx_count"))
    _run_update_stream(counts, out, checkpoint)


def current_monthly_counts(spark: SparkSession, out: str) -> DataFrame:
    updates = read_batches(spark, out, MONTH_COUNTS)
    return latest_per_key(updates, ["month"])


def stream_value_by_recipient(spark: SparkSession, source: str, out: str, checkpoint: str,
                              files_per_batch: int | None = None) -> None:
    """Fold newly arrived transaction files into exact per-recipient value totals."""
    rows = file_stream(spark, source, TRANSACTIONS, files_per_batch).where(F.col("value").isNotNull())
    totals = rows.groupBy(address_or_null("to_address").alias("to_address")).agg(
        F.count(F.lit(1)).alias("n_tx"), F.sum("value").cast("decimal(38,0)").alias("total_value"))
    _run_update_stream(totals, out, checkpoint)


def current_value_by_recipient(spark: SparkSession, out: str) -> DataFrame:
    updates = read_batches(spark, out, RECIPIENT_TOTALS)
    return latest_per_key(updates, ["to_address"])
