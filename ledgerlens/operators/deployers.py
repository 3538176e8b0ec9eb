"""Who is behind a contract: chains of creators, followed back to an account that nobody created."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.recipients import contract_addresses
from ledgerlens.sources.scratch import drop, keep


def creators(tx: DataFrame, receipts: DataFrame, traces: DataFrame) -> DataFrame:
    """(address, creator) for every address whose creation is recorded; the earliest creation counts.

    Contracts are created by a transaction that didn't fail or by another contract while it ran.
    """
    made = receipts.where("contract_address is not null and (status is null or status <> 0)")
    made = made.select(F.col("transaction_hash").alias("hash"), "block_hash", F.col("contract_address").alias("address")).distinct()
    by_tx = tx.select("hash", "block_hash", "block_number", F.col("from_address").alias("creator")).join(made, ["hash", "block_hash"])
    by_contract = traces.where("call_type = 'create' and status = 1 and to_address is not null").select(
        F.col("to_address").alias("address"), "block_number", F.col("from_address").alias("creator"))
    both = by_tx.select("address", "block_number", "creator").unionByName(by_contract)
    return both.groupBy("address").agg(F.min(F.struct("block_number", "creator")).alias("first")).select("address", "first.creator")


def chain_ends(links: DataFrame) -> DataFrame:
    """(node, root, steps) for every ``node`` of ``links`` (node, next): the end of its chain and how far away it is.

    Each round doubles the length of all jumps, so a chain of a million links takes twenty rounds.  The chain
    nearest to its end gets there in every round; when none does, the nodes left run into a loop, and their root and steps
    are null.
    """
    jumps = keep(links.select("node", F.col("next").alias("root"), F.lit(1).cast("long").alias("steps"), F.lit(False).alias("ended")), "jumps")
    going = None
    while (left := jumps.where("not ended").count()) not in (0, going):
        going = left
        onward = jumps.select(F.col("node").alias("root"), F.col("root").alias("_root"), F.col("steps").alias("_steps"), F.col("ended").alias("_ended"))
        before, jumps = jumps, keep(jumps.join(onward, "root", "left").select(
            "node", F.coalesce("_root", "root").alias("root"), (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
            F.coalesce("_ended", F.lit(True)).alias("ended")), "jumps")
        drop(before)
    return jumps.select("node", F.when(F.col("ended"), F.col("root")).alias("root"), F.when(F.col("ended"), F.col("steps")).alias("steps"))


def root_deployers(tx: DataFrame, contracts: DataFrame, receipts: DataFrame, traces: DataFrame) -> DataFrame:
    """Per contract: who created it, the account at the start of its chain of creators, and how many contracts that one is behind."""
    made = keep(creators(tx, receipts, traces), "creators")
    ends = chain_ends(made.select(F.col("address").alias("node"), F.col("creator").alias("next"))).withColumnRenamed("node", "address")
    found = (contract_addresses(contracts).join(made, "address", "left").join(ends, "address", "left")
             .withColumn("steps", F.when(F.col("creator").isNull(), 0).otherwise(F.col("steps")).cast("int")))
    sizes = found.where("root is not null").groupBy("root").agg(F.count(F.lit(1)).alias("family_size"))
    return found.join(sizes, "root", "left").select("address", "creator", F.col("root").alias("root_deployer"),
                                                    F.col("steps").alias("n_steps"), "family_size")
