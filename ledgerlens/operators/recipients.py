"""Value, gas and call counts by recipient, sender and contract.

Every operator aggregates transactions by address *before* touching the
contract list.  A popular contract can receive a tenth of all rows; the
partial aggregation folds those rows inside each task, so the shuffle
and the join that follow see one row per address instead of one per
transaction.  The join against the contract list uses the distinct
addresses, so a contract listed twice never doubles a total; adaptive
execution broadcasts the list when its measured size is small and keeps
a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import address_or_null, is_address
from ledgerlens.functions.time import month_label, utc_year, valid_ts
from ledgerlens.operators.monthly import with_month
from ledgerlens.operators.ordering import top_k, top_k_per_group

WEI = "decimal(38,0)"


def contract_addresses(contracts: DataFrame, name: str = "address") -> DataFrame:
    """Distinct listed contract addresses."""
    return contracts.select(F.col("address").alias(name)).where(F.col(name).isNotNull()).distinct()


def only_contracts(per_address: DataFrame, contracts: DataFrame, key: str = "to_address") -> DataFrame:
    """Keep rows of an already aggregated frame whose ``key`` is a listed contract.

    Written as an inner join with the *distinct* contract addresses rather
    than a semi join: Catalyst pushes a semi join below an aggregation,
    which with a large contract list would shuffle every transaction row
    (hot contract included) before aggregating.  The inner join stays above
    the aggregation, and adaptive execution broadcasts the list only when
    its measured size allows.
    """
    return per_address.join(contract_addresses(contracts, key), key, "inner")


def value_by_recipient(tx: DataFrame) -> DataFrame:
    """Exact value received per recipient; null and '' form one null group."""
    rows = tx.where(F.col("value").isNotNull())
    return (rows.groupBy(address_or_null("to_address").alias("to_address"))
            .agg(F.count(F.lit(1)).alias("n_tx"), F.sum("value").cast(WEI).alias("total_value")))


def _recipient_totals(tx: DataFrame) -> DataFrame:
    """Per non-empty recipient: exact value total plus gas sums over rows with value and gas."""
    rows = tx.where(F.col("value").isNotNull() & is_address("to_address"))
    has_gas = F.col("gas").isNotNull()
    return rows.groupBy("to_address").agg(
        F.sum("value").cast(WEI).alias("total_value"),
        F.count(F.when(has_gas, 1)).alias("_n_gas"),
        F.sum(F.when(has_gas, F.col("gas"))).alias("_sum_gas"))


def contract_value_totals(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Each contract row with the total value its address received (repeats kept)."""
    totals = value_by_recipient(tx).where(F.col("to_address").isNotNull())
    return (contracts.select("address")
            .join(totals, F.col("address") == F.col("to_address"), "inner")
            .select("address", "total_value"))


def top_contracts_by_value(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The k contracts that received the most value, ranked 1..k."""
    totals = _recipient_totals(tx)
    cands = only_contracts(totals, contracts)
    ranked = top_k(cands.select(F.col("to_address").alias("address"), "total_value"),
                   k, "total_value", "address")
    return ranked


def avg_gas_of_top_contracts(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """Mean gas of the transactions sent to each of the k top-value contracts.

    Ranking and averaging come from the same per-recipient aggregate, so
    the transaction table is scanned once and no address list is pasted in.
    """
    totals = _recipient_totals(tx)
    cands = only_contracts(totals, contracts)
    ranked = top_k(cands.select(F.col("to_address").alias("address"), "total_value", "_n_gas", "_sum_gas"),
                   k, "total_value", "address")
    return (ranked.where(F.col("_n_gas") > 0)
            .select("rank", "address", F.col("_n_gas").alias("n_tx"),
                    (F.col("_sum_gas").cast("double") / F.col("_n_gas")).alias("avg_gas")))


def txs_to_contracts(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Transaction rows sent to a listed contract, all columns unchanged.

    A row-level semi join: a skewed contract partition is split by
    adaptive skew-join handling rather than processed by one task.  That
    needs both sides to come straight from their shuffles, so the contract
    list is not made distinct first.
    """
    listed = contracts.where(is_address("address")).select(F.col("address").alias("to_address"))
    return tx.join(listed, "to_address", "left_semi").select(*tx.columns)


def filter_address_list(tx: DataFrame, addresses: list[str]) -> DataFrame:
    """Transactions sent to one of an explicit list of addresses."""
    return tx.where(F.col("to_address").isin(list(addresses)))


def top_recipients_by_gas(tx: DataFrame, k: int = 10) -> DataFrame:
    rows = tx.where(F.col("gas").isNotNull() & is_address("to_address"))
    totals = rows.groupBy("to_address").agg(F.sum("gas").cast("bigint").alias("total_gas"))
    return top_k(totals, k, "total_gas", "to_address")


def top_contracts_by_gas(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The k listed contracts whose incoming transactions allowed the most gas in total."""
    rows = tx.where(F.col("gas").isNotNull() & is_address("to_address"))
    totals = rows.groupBy("to_address").agg(F.count(F.lit(1)).alias("n_tx"),
                                            F.sum("gas").cast("bigint").alias("total_gas"))
    cands = only_contracts(totals, contracts).select(F.col("to_address").alias("address"), "n_tx", "total_gas")
    return top_k(cands, k, "total_gas", "address")


def top_senders_by_value(tx: DataFrame, k: int = 20) -> DataFrame:
    rows = tx.where(F.col("value").isNotNull())
    totals = rows.groupBy("from_address").agg(F.count(F.lit(1)).alias("n_tx"),
                                              F.sum("value").cast(WEI).alias("total_value"))
    return top_k(totals, k, "total_value", "from_address")


def top_sender_recipient_pairs(tx: DataFrame, k: int = 20) -> DataFrame:
    rows = tx.where(is_address("to_address"))
    pairs = rows.groupBy("from_address", "to_address").agg(
        F.count(F.lit(1)).alias("n_tx"),
        F.coalesce(F.sum("value"), F.lit(0)).cast(WEI).alias("total_value"))
    return top_k(pairs, k, "n_tx", ["from_address", "to_address"])


def top_contracts_by_tx_count(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The k contracts receiving the most rows, with their distinct senders.

    Folding to (recipient, sender) first turns the distinct count into a
    second plain aggregation instead of an expand of every row.
    """
    pairs = (tx.where(is_address("to_address"))
             .groupBy("to_address", "from_address").agg(F.count(F.lit(1)).alias("_c")))
    per = pairs.groupBy("to_address").agg(F.sum("_c").cast("bigint").alias("n_tx"),
                                          F.count("from_address").alias("n_senders"))
    cands = only_contracts(per, contracts)
    return top_k(cands.select(F.col("to_address").alias("address"), "n_tx", "n_senders"),
                 k, "n_tx", "address")


def _period_top_contracts(tx: DataFrame, contracts: DataFrame, period_col, period_name: str,
                          k: int) -> DataFrame:
    rows = tx.where(F.col("value").isNotNull() & is_address("to_address") & valid_ts("block_timestamp"))
    totals = (rows.groupBy(period_col.alias(period_name), F.col("to_address"))
              .agg(F.sum("value").cast(WEI).alias("total_value")))
    cands = only_contracts(totals, contracts)
    best = top_k_per_group(cands.withColumnRenamed("to_address", "address"), k, period_name,
                           "total_value", "address")
    return best.select(period_name, "rank", "address", "total_value")


def top_contracts_per_month(tx: DataFrame, contracts: DataFrame, k: int = 5) -> DataFrame:
    return _period_top_contracts(tx, contracts, month_label("block_timestamp"), "month", k)


def top_contracts_per_year(tx: DataFrame, contracts: DataFrame, k: int = 5) -> DataFrame:
    return _period_top_contracts(tx, contracts, utc_year("block_timestamp"), "year", k)


def monthly_top_value_share(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the share of value that went to the k all-time top contracts.

    The top list has at most k rows, so broadcasting it is safe at any scale.
    """
    top = top_contracts_by_value(tx, contracts, k).select(F.col("address").alias("to_address"),
                                                          F.lit(True).alias("_top"))
    rows = with_month(tx.where(F.col("value").isNotNull()))
    per = rows.groupBy("month", "to_address").agg(F.sum("value").alias("_v"))
    flagged = per.join(F.broadcast(top), "to_address", "left")
    agg = flagged.groupBy("month").agg(
        F.sum("_v").cast(WEI).alias("total_value"),
        F.coalesce(F.sum(F.when(F.col("_top"), F.col("_v"))), F.lit(0)).cast(WEI).alias("top10_value"))
    return agg.withColumn("share", F.when(F.col("total_value") != 0,
                                          F.col("top10_value").cast("double") /
                                          F.col("total_value").cast("double")))


def contract_call_share(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per month: creations, calls to listed contracts, and other transfers."""
    rows = with_month(tx)
    per = rows.groupBy("month", address_or_null("to_address").alias("to_address")).agg(
        F.count(F.lit(1)).alias("_c"))
    listed = contract_addresses(contracts, "to_address").withColumn("_listed", F.lit(True))
    flagged = per.join(listed, "to_address", "left")
    agg = flagged.groupBy("month").agg(
        F.sum(F.when(F.col("to_address").isNull(), F.col("_c")).otherwise(0)).cast("bigint").alias("n_creation"),
        F.sum(F.when(F.col("_listed"), F.col("_c")).otherwise(0)).cast("bigint").alias("n_contract"),
        F.sum(F.when(F.col("to_address").isNotNull() & F.col("_listed").isNull(), F.col("_c"))
              .otherwise(0)).cast("bigint").alias("n_other"))
    total = F.col("n_creation") + F.col("n_contract") + F.col("n_other")
    return agg.withColumn("contract_share", F.col("n_contract") / total)


def token_activity_per_month(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Monthly calls to contracts flagged as fungible tokens."""
    tokens = (contracts.where(F.col("is_erc20"))
              .select(F.col("address").alias("to_address")).distinct())
    rows = with_month(tx.where(is_address("to_address")))
    per = rows.groupBy("month", "to_address", "from_address").agg(
        F.count(F.lit(1)).alias("_c"), F.sum("value").alias("_v"))
    calls = per.join(tokens, "to_address", "inner")
    return calls.groupBy("month").agg(
        F.sum("_c").cast("bigint").alias("n_tx"),
        F.countDistinct("to_address").alias("n_tokens"),
        F.countDistinct("from_address").alias("n_callers"),
        F.coalesce(F.sum("_v"), F.lit(0)).cast(WEI).alias("total_value"))


def active_contracts_per_month(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per month: listed contracts that received at least one transaction, and those calls."""
    per = (with_month(tx.where(is_address("to_address")))
           .groupBy("month", "to_address").agg(F.count(F.lit(1)).alias("_c")))
    called = only_contracts(per, contracts)
    return called.groupBy("month").agg(F.count(F.lit(1)).alias("n_contracts"),
                                       F.sum("_c").cast("bigint").alias("n_calls"),
                                       F.max("_c").cast("bigint").alias("max_calls_one_contract"))
