"""Per-address activity: distinct actives, first appearances, flows of value.

Each transaction is unpivoted into one row per role (sender, recipient)
and aggregated by address.  A busy address is folded inside every task
by the partial aggregation, so no address's rows are gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import is_address
from ledgerlens.functions.time import label_to_month_start, month_label, valid_ts

WEI = "decimal(38,0)"


def _roles(tx: DataFrame, *extra) -> DataFrame:
    """(address, is_sender) rows: one per non-empty sender and recipient of each transaction."""
    roles = F.explode(F.array(
        F.struct(F.col("from_address").alias("address"), F.lit(True).alias("is_sender")),
        F.struct(F.col("to_address").alias("address"), F.lit(False).alias("is_sender"))))
    return (tx.select(roles.alias("r"), *extra)
            .select(F.col("r.address").alias("address"), F.col("r.is_sender").alias("is_sender"), *extra)
            .where(is_address("address")))


def distinct_addresses_per_month(tx: DataFrame) -> DataFrame:
    rows = tx.where(valid_ts("block_timestamp")).withColumn("month", month_label("block_timestamp"))
    roles = _roles(rows, "month")
    per = roles.groupBy("month", "address").agg(
        F.max(F.col("is_sender").cast("int")).alias("_s"),
        F.max((~F.col("is_sender")).cast("int")).alias("_r"))
    return per.groupBy("month").agg(F.sum("_s").cast("bigint").alias("n_senders"),
                                    F.sum("_r").cast("bigint").alias("n_recipients"),
                                    F.count(F.lit(1)).alias("n_active"))


def new_addresses_per_month(tx: DataFrame) -> DataFrame:
    rows = tx.where(valid_ts("block_timestamp")).withColumn("month", month_label("block_timestamp"))
    first = (_roles(rows, "month")
             .withColumn("month_start", label_to_month_start(F.col("month")))
             .groupBy("address").agg(F.min("month_start").alias("month_start")))
    per = first.groupBy("month_start").agg(F.count(F.lit(1)).alias("new_addresses"))
    w = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select(F.date_format("month_start", "MM-yyyy").alias("month"), "month_start",
                      "new_addresses", F.sum("new_addresses").over(w).cast("bigint").alias("cumulative_addresses"))


def activity_profile(tx: DataFrame) -> DataFrame:
    ts = F.when(valid_ts("block_timestamp"), F.col("block_timestamp"))
    roles = _roles(tx.select("from_address", "to_address", "value", ts.alias("_ts")), "value", "_ts")
    s = F.col("is_sender")
    return roles.groupBy("address").agg(
        F.count(F.when(s, 1)).alias("n_sent"),
        F.count(F.when(~s, 1)).alias("n_received"),
        F.coalesce(F.sum(F.when(s, F.col("value"))), F.lit(0)).cast(WEI).alias("value_sent"),
        F.coalesce(F.sum(F.when(~s, F.col("value"))), F.lit(0)).cast(WEI).alias("value_received"),
        F.min("_ts").alias("first_seen"),
        F.max("_ts").alias("last_seen"))


def net_value_flow(tx: DataFrame) -> DataFrame:
    rows = tx.where(F.col("value").isNotNull())
    roles = _roles(rows, "value")
    s = F.col("is_sender")
    agg = roles.groupBy("address").agg(
        F.coalesce(F.sum(F.when(~s, F.col("value"))), F.lit(0)).cast(WEI).alias("received"),
        F.coalesce(F.sum(F.when(s, F.col("value"))), F.lit(0)).cast(WEI).alias("sent"))
    return agg.withColumn("net_value", (F.col("received") - F.col("sent")).cast(WEI))
