"""Block-table operators: miners, sizes, header overhead, chain shape.

Rows sharing a block hash are copies, so questions about *blocks* first
reduce to one row per hash; questions about *rows* (sizes, counts by
miner) count every row as exported.  Joins from transactions to blocks
aggregate the transactions per block hash first, so the join sees one
row per block rather than one per transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import char_count, hex_to_text
from ledgerlens.functions.time import month_label, valid_ts
from ledgerlens.operators.ordering import top_k, with_neighbour

WEI = "decimal(38,0)"

# The five block-header hash fields whose text size is measured.
HEADER_FIELDS = ["sha3_uncles", "logs_bloom", "transactions_root", "state_root", "receipts_root"]


def with_block_month(blocks: DataFrame) -> DataFrame:
    return blocks.where(valid_ts("block_timestamp")).withColumn("month", month_label("block_timestamp"))


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """One row per block hash (copies of a block are identical)."""
    return blocks.dropDuplicates(["hash"])


def size_by_miner(blocks: DataFrame) -> DataFrame:
    rows = blocks.where(F.col("size").isNotNull())
    return rows.groupBy("miner").agg(F.count(F.lit(1)).alias("n_blocks"),
                                     F.sum("size").cast("bigint").alias("total_size"))


def top_miners_by_size(blocks: DataFrame, k: int = 10) -> DataFrame:
    return top_k(size_by_miner(blocks).select("miner", "total_size"), k, "total_size", "miner")


def top_miners_by_count(blocks: DataFrame, k: int = 10) -> DataFrame:
    """Miners with the most block rows, and how many distinct heights they hold."""
    per_height = blocks.groupBy("miner", "number").agg(F.count(F.lit(1)).alias("_c"))
    per = per_height.groupBy("miner").agg(F.sum("_c").cast("bigint").alias("n_blocks"),
                                          F.count("number").alias("distinct_heights"))
    return top_k(per, k, "n_blocks", "miner")


def field_lengths(blocks: DataFrame) -> DataFrame:
    """Character length of each header hash field, per block row."""
    return blocks.select("number", "hash",
                         *[char_count(c).alias(f"{c}_len") for c in HEADER_FIELDS])


def header_overhead(blocks: DataFrame) -> DataFrame:
    """Total characters per header field plus a 'total' row, from one scan."""
    sums = blocks.agg(*[F.coalesce(F.sum(char_count(c)), F.lit(0)).cast("bigint").alias(c)
                        for c in HEADER_FIELDS])
    pairs = [f"'{c}', {c}" for c in HEADER_FIELDS] + ["'total', " + " + ".join(HEADER_FIELDS)]
    return sums.selectExpr(f"stack({len(pairs)}, {', '.join(pairs)}) AS (column_name, n_chars)")


def overhead_by_month(blocks: DataFrame) -> DataFrame:
    rows = with_block_month(blocks)
    lens = [F.coalesce(char_count(c), F.lit(0)) for c in HEADER_FIELDS]
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.sum(sum(lens[1:], lens[0])).cast("bigint").alias("n_chars"),
        F.sum(F.coalesce(char_count("logs_bloom"), F.lit(0))).cast("bigint").alias("bloom_chars"))


def miner_monthly_share(blocks: DataFrame) -> DataFrame:
    per = with_block_month(blocks).groupBy("month", "miner").agg(F.count(F.lit(1)).alias("n_blocks"))
    w = Window.partitionBy("month")
    return per.withColumn("share", F.col("n_blocks") / F.sum("n_blocks").over(w))


def miner_size_share_per_month(blocks: DataFrame) -> DataFrame:
    """Per month and miner: total block size and its share of the month's size."""
    rows = with_block_month(blocks.where(F.col("size").isNotNull()))
    per = rows.groupBy("month", "miner").agg(F.count(F.lit(1)).alias("n_blocks"),
                                             F.sum("size").cast("bigint").alias("total_size"))
    w = Window.partitionBy("month")
    month_total = F.sum("total_size").over(w)
    return per.withColumn("size_share", F.when(month_total > 0, F.col("total_size") / month_total))


def miner_concentration(blocks: DataFrame) -> DataFrame:
    """Per month: top miner share, Herfindahl index, and miners needed for a majority.

    Works on the (month, miner) aggregate, whose size is months x miners.
    """
    per = with_block_month(blocks).groupBy("month", "miner").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("month")
    w_cum = w.orderBy(F.col("_c").desc(), F.col("miner")).rowsBetween(Window.unboundedPreceding, -1)
    per = (per.withColumn("_n", F.sum("_c").over(w))
           .withColumn("_before", F.coalesce(F.sum("_c").over(w_cum), F.lit(0))))
    share = F.col("_c") / F.col("_n")
    return per.groupBy("month").agg(
        F.first("_n").cast("bigint").alias("n_blocks"),
        F.count(F.lit(1)).alias("n_miners"),
        F.max(share).alias("top_share"),
        F.sum(share * share).alias("hhi"),
        F.count(F.when(F.col("_before") * 2 <= F.col("_n"), 1)).cast("int").alias("majority_miners"))


def block_fullness(blocks: DataFrame) -> DataFrame:
    rows = with_block_month(blocks.where(F.col("gas_used").isNotNull() & F.col("gas_limit").isNotNull()
                                         & (F.col("gas_limit") > 0)))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.avg(F.col("gas_used") / F.col("gas_limit")).alias("avg_fullness"),
        F.sum("gas_used").cast("bigint").alias("total_gas_used"),
        (F.sum("gas_limit").cast("double") / F.count(F.lit(1))).alias("avg_gas_limit"))


def block_stats(blocks: DataFrame) -> DataFrame:
    rows = with_block_month(blocks)
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        (F.sum("size").cast("double") / F.count("size")).alias("avg_size"),
        (F.sum("transaction_count").cast("double") / F.count("transaction_count")).alias("avg_tx_count"),
        F.count(F.when(F.col("transaction_count") == 0, 1)).alias("empty_blocks"),
        (F.sum("difficulty").cast("double") / F.count("difficulty")).alias("avg_difficulty"))


def tx_count_reconciliation(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """Blocks whose declared transaction count differs from the distinct
    transactions present for them."""
    present = (tx.select("block_hash", "hash").distinct()
               .groupBy("block_hash").agg(F.count(F.lit(1)).alias("present")))
    b = distinct_blocks(blocks).select("hash", "number", "transaction_count")
    joined = b.join(present, b["hash"] == present["block_hash"], "left")
    out = joined.select("hash", "number", "transaction_count",
                        F.coalesce(F.col("present"), F.lit(0)).alias("present"))
    out = out.withColumn("missing", F.col("transaction_count") - F.col("present"))
    return out.where(F.col("transaction_count").isNull() | (F.col("transaction_count") != F.col("present")))


def txs_without_block(tx: DataFrame, blocks: DataFrame) -> DataFrame:
    hashes = blocks.select(F.col("hash").alias("block_hash")).where(F.col("block_hash").isNotNull())
    orphans = tx.join(hashes, "block_hash", "left_anti")
    per = orphans.groupBy("block_hash", "hash").agg(F.count(F.lit(1)).alias("_c"),
                                                    F.min("block_number").alias("_lo"),
                                                    F.max("block_number").alias("_hi"))
    return per.groupBy("block_hash").agg(
        F.sum("_c").cast("bigint").alias("n_rows"),
        F.count("hash").alias("n_distinct_tx"),
        F.min("_lo").alias("min_block_number"),
        F.max("_hi").alias("max_block_number"))


def competing_blocks(blocks: DataFrame) -> DataFrame:
    per = blocks.groupBy("number").agg(
        F.sort_array(F.collect_set("hash")).alias("hashes"),
        F.sort_array(F.collect_set("miner")).alias("miners"))
    per = per.withColumn("n_hashes", F.size("hashes").cast("bigint"))
    return per.where(F.col("n_hashes") >= 2).select("number", "n_hashes", "hashes", "miners")


def missing_parent_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks whose parent is absent, with the height gap to the block below."""
    b = distinct_blocks(blocks).select("hash", "number", "parent_hash")
    known = blocks.select(F.col("hash").alias("parent_hash")).where(F.col("parent_hash").isNotNull())
    orphans = b.join(known, "parent_hash", "left_anti")
    heights = blocks.select("number").where(F.col("number").isNotNull()).distinct()
    below = with_neighbour(heights, "number", [], "prev").select("number", "prev_number")
    out = orphans.join(below, "number", "left")
    return out.select("hash", "number", "parent_hash",
                      (F.col("number") - F.col("prev_number")).alias("gap"))


def block_interval_stats(blocks: DataFrame) -> DataFrame:
    """Time between consecutive exported heights, summarised by the month of the later block."""
    times = (blocks.where(valid_ts("block_timestamp") & F.col("number").isNotNull())
             .groupBy("number").agg(F.min("block_timestamp").alias("t")))
    nxt = with_neighbour(times, "number", ["t"], "next").where(F.col("next_number").isNotNull())
    gaps = nxt.select(month_label(F.col("next_t")).alias("month"),
                      (F.col("next_t") - F.col("t")).alias("gap"))
    return gaps.groupBy("month").agg(F.count(F.lit(1)).alias("n_gaps"),
                                     F.avg("gap").alias("avg_gap"),
                                     F.min("gap").alias("min_gap"),
                                     F.max("gap").alias("max_gap"))


def max_fees_by_miner(tx: DataFrame, blocks: DataFrame) -> DataFrame:
    """Upper bound of fees per miner: gas limit x gas price of the transactions in its blocks."""
    fee = (F.col("gas").cast(WEI) * F.col("gas_price")).cast(WEI)
    per_block = (tx.where(F.col("gas").isNotNull() & F.col("gas_price").isNotNull())
                 .groupBy("block_hash").agg(F.count(F.lit(1)).alias("_n"), F.sum(fee).alias("_fee")))
    miners = distinct_blocks(blocks).select(F.col("hash").alias("block_hash"), "miner")
    joined = per_block.join(miners, "block_hash")
    return joined.groupBy("miner").agg(F.sum("_n").cast("bigint").alias("n_tx"),
                                       F.sum("_fee").cast(WEI).alias("total_max_fee"))


def pool_tag(extra_data: str = "extra_data"):
    """Pool name a miner writes into extra data: the decoded text up to the
    first '/', lower-cased.  Only fully printable text counts, so random
    bytes that happen to decode are not mistaken for a name."""
    text = hex_to_text(extra_data)
    tag = F.lower(F.trim(F.substring_index(text, "/", 1)))
    return F.when(text.rlike(r"\A\P{C}+\z") & tag.rlike(r"\A[\p{L}\p{N}][\p{L}\p{M}\p{N} ._-]*\z"), tag)


def miner_pool_attribution(blocks: DataFrame) -> DataFrame:
    """Attribute each miner address to the pool name it most often writes in
    block extra data.

    Returns one row per miner: its block rows, the winning pool tag (null
    when no block carries a readable tag), the blocks carrying that tag
    and their share of the miner's blocks, and how many distinct tags the
    miner used.  Ties between tags go to the alphabetically first.
    """
    # Miners write the same few texts again and again, so each is decoded once.
    written = blocks.groupBy("miner", "extra_data").agg(F.count(F.lit(1)).alias("_c"))
    per = written.groupBy("miner", pool_tag().alias("pool")).agg(F.sum("_c").alias("_c"))
    ranked = per.where(F.col("pool").isNotNull()).withColumn(
        "_r", F.row_number().over(Window.partitionBy("miner").orderBy(F.col("_c").desc(), F.col("pool"))))
    winner = ranked.where(F.col("_r") == 1).select("miner", "pool", F.col("_c").alias("pool_blocks"))
    totals = per.groupBy("miner").agg(F.sum("_c").cast("bigint").alias("n_blocks"),
                                      F.count("pool").alias("n_tags"))
    out = totals.join(winner, "miner", "left")
    return out.select("miner", "n_blocks", "pool",
                      F.coalesce(F.col("pool_blocks"), F.lit(0)).cast("bigint").alias("pool_blocks"),
                      (F.coalesce(F.col("pool_blocks"), F.lit(0)) / F.col("n_blocks")).alias("pool_share"),
                      "n_tags")
