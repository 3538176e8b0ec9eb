"""Matching transactions with their receipts while both keep arriving, in any order and with any delay.

Both streams become partial facts about one transaction in one block, and a running aggregate folds
the facts together.  Maxima do not depend on order, and a repeated row changes nothing, so any batching and any
restart lead to the same result.  A transaction is reported as pending as soon as it is seen and again when its receipt arrives.

The state keeps one entry for each transaction, since no receipt is ever too late.  On a cluster it
belongs in RocksDB (``--rocksdb-state``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.schemas import TABLES
from ledgerlens.streaming.common import file_stream, latest_per_key, read_batches, run_available, write_batch

KEYS = ["hash", "block_hash"]
OUTCOMES = T.StructType([T.StructField("hash", T.StringType()), T.StructField("block_hash", T.StringType()),
                         T.StructField("outcome", T.StringType()), T.StructField("gas_used", T.LongType()),
                         T.StructField("fee", T.DecimalType(38, 0))])


def stream_transaction_outcomes(spark: SparkSession, source: str, out: str, checkpoint: str,
                                files_per_batch: int | None = None) -> None:
    """Fold newly arrived files of ``<source>/ledger_txs`` and ``<source>/ledger_receipts`` into outcomes."""
    tx = file_stream(spark, f"{source}/ledger_txs", TABLES["ledger_txs"], files_per_batch)
    receipts = file_stream(spark, f"{source}/ledger_receipts", TABLES["ledger_receipts"], files_per_batch)
    facts = tx.select(*KEYS, "gas_price", F.lit(True).alias("sent")).unionByName(
        receipts.select(F.col("transaction_hash").alias("hash"), "block_hash", "gas_used", "status", F.lit(True).alias("run")),
        allowMissingColumns=True)
    known = facts.groupBy(*KEYS).agg(*[F.max(c).alias(c) for c in ("sent", "run", "gas_price", "gas_used", "status")])
    outcome = (F.when(F.col("run").isNull(), "pending").when(F.col("status") == 1, "succeeded")
               .when(F.col("status") == 0, "failed").otherwise("unknown"))
    fee = (F.col("gas_used").cast("decimal(38,0)") * F.col("gas_price")).cast("decimal(38,0)")
    rows = known.where("sent").select(*KEYS, outcome.alias("outcome"), "gas_used", fee.alias("fee"))
    writer = rows.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: write_batch(batch, out, batch_id))
    run_available(writer, checkpoint)


def current_transaction_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """What is known so far, one row for each transaction and block."""
    return latest_per_key(read_batches(spark, out, OUTCOMES), KEYS)
