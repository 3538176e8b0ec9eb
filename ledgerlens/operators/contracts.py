"""Operators centred on the contract list: deployments, selectors, clones, dormancy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import is_address
from ledgerlens.functions.time import month_label, valid_ts


def distinct_contracts(contracts: DataFrame) -> DataFrame:
    """One row per contract address (rows sharing an address are copies)."""
    return contracts.where(F.col("address").isNotNull()).dropDuplicates(["address"])


def _block_times(blocks: DataFrame) -> DataFrame:
    """Smallest block time per height."""
    return blocks.groupBy(F.col("number").alias("block_number")).agg(F.min("block_timestamp").alias("created_at"))


def deployments_per_month(tx: DataFrame, contracts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Creations per month, from creating transactions and from the contract list."""
    creations = (tx.where(valid_ts("block_timestamp") & ~is_address("to_address"))
                 .groupBy(month_label("block_timestamp").alias("month"))
                 .agg(F.count(F.lit(1)).alias("creation_txs")))
    listed = (distinct_contracts(contracts).select("address", "block_number")
              .join(_block_times(blocks), "block_number")
              .where(valid_ts("created_at"))
              .groupBy(month_label("created_at").alias("month"))
              .agg(F.count(F.lit(1)).alias("listed_contracts")))
    out = creations.join(listed, "month", "full")
    return out.select("month", F.coalesce("creation_txs", F.lit(0)).cast("bigint").alias("creation_txs"),
                      F.coalesce("listed_contracts", F.lit(0)).cast("bigint").alias("listed_contracts"))


def function_selector_usage(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Calls per 4-byte selector, with callers, targets and declaring contracts."""
    calls = tx.where(is_address("to_address") & F.col("input").startswith("0x")
                     & (F.length("input") >= 10))
    sel = F.lower(F.substring("input", 1, 10))
    per = calls.groupBy(sel.alias("selector"), "from_address", "to_address").agg(F.count(F.lit(1)).alias("_c"))
    usage = per.groupBy("selector").agg(F.sum("_c").cast("bigint").alias("n_tx"),
                                        F.countDistinct("from_address").alias("n_callers"),
                                        F.countDistinct("to_address").alias("n_targets"))
    declared = (contracts.where(F.col("address").isNotNull())
                .select("address", F.explode(F.array_distinct(F.transform("function_sighashes", F.lower)))
                        .alias("selector"))
                .groupBy("selector").agg(F.countDistinct("address").alias("n_declaring")))
    out = usage.join(declared, "selector", "left")
    return out.select("selector", "n_tx", "n_callers", "n_targets",
                      F.coalesce("n_declaring", F.lit(0)).cast("bigint").alias("n_declaring"))


def bytecode_clone_groups(contracts: DataFrame) -> DataFrame:
    """Groups of two or more contracts deploying exactly the same code."""
    c = distinct_contracts(contracts).where(F.col("bytecode").isNotNull() & (F.col("bytecode") != ""))
    # Code is long: a digest and its length stand for it in the shuffle.
    c = c.select("address", "block_number", F.sha2("bytecode", 256).alias("code"),
                 F.char_length("bytecode").cast("bigint").alias("code_chars"))
    groups = c.groupBy("code", "code_chars").agg(F.min("address").alias("group_address"),
                                                 F.count(F.lit(1)).alias("n_contracts"),
                                                 F.min("block_number").alias("first_block"))
    return groups.where(F.col("n_contracts") >= 2).select(
        "group_address", "n_contracts", "code_chars", "first_block")


def dormant_contracts(contracts: DataFrame, tx: DataFrame) -> DataFrame:
    """Listed contracts that no transaction is sent to (exact address match)."""
    called = tx.select(F.col("to_address").alias("address")).where(F.col("address").isNotNull()).distinct()
    return (distinct_contracts(contracts).join(called, "address", "left_anti")
            .select("address", "block_number", "is_erc20", "is_erc721"))


def first_call_delay(contracts: DataFrame, tx: DataFrame, blocks: DataFrame) -> DataFrame:
    """Seconds from a contract's creating block to its first incoming transaction."""
    first = (tx.where(valid_ts("block_timestamp") & F.col("to_address").isNotNull())
             .groupBy(F.col("to_address").alias("address"))
             .agg(F.min("block_timestamp").alias("first_call_at")))
    created = distinct_contracts(contracts).select("address", "block_number").join(_block_times(blocks),
                                                                                  "block_number")
    out = created.join(first, "address").where(F.col("created_at").isNotNull())
    return out.select("address", "created_at", "first_call_at",
                      (F.col("first_call_at") - F.col("created_at")).alias("delay_seconds"))
