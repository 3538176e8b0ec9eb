"""Questions about blocks and miners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import blocks as B
from ledgerlens.sources.tables import blocks, transactions


def top_miners_by_block_size(spark: SparkSession, root: str) -> DataFrame:
    """The ten miners whose block rows have the largest total size."""
    return B.top_miners_by_size(blocks(spark, root), 10)


TOP_MINERS_BY_BLOCK_SIZE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sum(size) DESC, miner) AS INTEGER) AS rank,
       miner, CAST(sum(size) AS BIGINT) AS total_size
FROM ledger_blocks WHERE size IS NOT NULL
GROUP BY miner ORDER BY total_size DESC, miner LIMIT 10
"""


def size_by_miner(spark: SparkSession, root: str) -> DataFrame:
    """Total block size and block rows per miner."""
    return B.size_by_miner(blocks(spark, root))


SIZE_BY_MINER_SQL = """
SELECT miner, count(*) AS n_blocks, CAST(sum(size) AS BIGINT) AS total_size
FROM ledger_blocks WHERE size IS NOT NULL GROUP BY miner
"""


def block_header_overhead(spark: SparkSession, root: str) -> DataFrame:
    """Characters taken by five header hash fields, per field and in total."""
    return B.header_overhead(blocks(spark, root))


BLOCK_HEADER_OVERHEAD_SQL = """
WITH s AS (
  SELECT CAST(coalesce(sum(length(sha3_uncles)), 0) AS BIGINT) AS a,
         CAST(coalesce(sum(length(logs_bloom)), 0) AS BIGINT) AS b,
         CAST(coalesce(sum(length(transactions_root)), 0) AS BIGINT) AS c,
         CAST(coalesce(sum(length(state_root)), 0) AS BIGINT) AS d,
         CAST(coalesce(sum(length(receipts_root)), 0) AS BIGINT) AS e
  FROM ledger_blocks
)
SELECT 'sha3_uncles' AS column_name, a AS n_chars FROM s
UNION ALL SELECT 'logs_bloom', b FROM s
UNION ALL SELECT 'transactions_root', c FROM s
UNION ALL SELECT 'state_root', d FROM s
UNION ALL SELECT 'receipts_root', e FROM s
UNION ALL SELECT 'total', a + b + c + d + e FROM s
"""


def block_field_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Length of each header hash field, per block row."""
    return B.field_lengths(blocks(spark, root))


BLOCK_FIELD_LENGTHS_SQL = """
SELECT number, hash,
       CAST(length(sha3_uncles) AS INTEGER) AS sha3_uncles_len,
       CAST(length(logs_bloom) AS INTEGER) AS logs_bloom_len,
       CAST(length(transactions_root) AS INTEGER) AS transactions_root_len,
       CAST(length(state_root) AS INTEGER) AS state_root_len,
       CAST(length(receipts_root) AS INTEGER) AS receipts_root_len
FROM ledger_blocks
"""


def block_overhead_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Header hash characters per month."""
    return B.overhead_by_month(blocks(spark, root))


BLOCK_OVERHEAD_BY_MONTH_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') AS month,
       count(*) AS n_blocks,
       CAST(sum(coalesce(length(sha3_uncles), 0) + coalesce(length(logs_bloom), 0)
                + coalesce(length(transactions_root), 0) + coalesce(length(state_root), 0)
                + coalesce(length(receipts_root), 0)) AS BIGINT) AS n_chars,
       CAST(sum(coalesce(length(logs_bloom), 0)) AS BIGINT) AS bloom_chars
FROM ledger_blocks
WHERE block_timestamp BETWEEN -62135596800 AND 253402300799
GROUP BY 1
"""


def miner_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    """Blocks per miner per month and the miner's share of the month."""
    return B.miner_monthly_share(blocks(spark, root))


MINER_MONTHLY_SHARE_SQL = """
WITH per AS (
  SELECT strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') AS month, miner,
         count(*) AS n_blocks
  FROM ledger_blocks WHERE block_timestamp BETWEEN -62135596800 AND 253402300799
  GROUP BY 1, 2
)
SELECT month, miner, n_blocks,
       CAST(n_blocks AS DOUBLE) / sum(n_blocks) OVER (PARTITION BY month) AS share
FROM per
"""


def miner_size_share_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Total block size per miner per month and the miner's share of the month's bytes."""
    return B.miner_size_share_per_month(blocks(spark, root))


MINER_SIZE_SHARE_PER_MONTH_SQL = """
WITH per AS (
  SELECT strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') AS month, miner,
         count(*) AS n_blocks, CAST(sum(size) AS BIGINT) AS total_size
  FROM ledger_blocks
  WHERE block_timestamp BETWEEN -62135596800 AND 253402300799 AND size IS NOT NULL
  GROUP BY 1, 2
)
SELECT month, miner, n_blocks, total_size,
       CASE WHEN sum(total_size) OVER (PARTITION BY month) > 0
            THEN CAST(total_size AS DOUBLE) / sum(total_size) OVER (PARTITION BY month) END AS size_share
FROM per
"""


def top_miners_by_block_count(spark: SparkSession, root: str) -> DataFrame:
    """The ten miners with the most block rows."""
    return B.top_miners_by_count(blocks(spark, root), 10)


TOP_MINERS_BY_BLOCK_COUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, miner) AS INTEGER) AS rank,
       miner, count(*) AS n_blocks, count(DISTINCT number) AS distinct_heights
FROM ledger_blocks GROUP BY miner ORDER BY n_blocks DESC, miner LIMIT 10
"""


def monthly_block_fullness(spark: SparkSession, root: str) -> DataFrame:
    """Mean ratio of gas used to gas limit per month."""
    return B.block_fullness(blocks(spark, root))


MONTHLY_BLOCK_FULLNESS_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') AS month,
       count(*) AS n_blocks,
       avg(CAST(gas_used AS DOUBLE) / gas_limit) AS avg_fullness,
       CAST(sum(gas_used) AS BIGINT) AS total_gas_used,
       CAST(sum(gas_limit) AS DOUBLE) / count(*) AS avg_gas_limit
FROM ledger_blocks
WHERE block_timestamp BETWEEN -62135596800 AND 253402300799
  AND gas_used IS NOT NULL AND gas_limit IS NOT NULL AND gas_limit > 0
GROUP BY 1
"""


def monthly_block_stats(spark: SparkSession, root: str) -> DataFrame:
    """Monthly block count, mean size, mean transactions, empty blocks, mean difficulty."""
    return B.block_stats(blocks(spark, root))


MONTHLY_BLOCK_STATS_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') AS month,
       count(*) AS n_blocks,
       CAST(sum(size) AS DOUBLE) / nullif(count(size), 0) AS avg_size,
       CAST(sum(transaction_count) AS DOUBLE) / nullif(count(transaction_count), 0) AS avg_tx_count,
       count(*) FILTER (WHERE transaction_count = 0) AS empty_blocks,
       CAST(sum(difficulty) AS DOUBLE) / nullif(count(difficulty), 0) AS avg_difficulty
FROM ledger_blocks
WHERE block_timestamp BETWEEN -62135596800 AND 253402300799
GROUP BY 1
"""


def block_tx_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Blocks whose declared transaction count differs from the transactions present."""
    return B.tx_count_reconciliation(blocks(spark, root), transactions(spark, root))


BLOCK_TX_COUNT_RECONCILIATION_SQL = """
WITH b AS (
  SELECT DISTINCT ON (hash) hash, number, transaction_count FROM ledger_blocks
), p AS (
  SELECT block_hash, count(DISTINCT hash) AS present FROM ledger_txs GROUP BY 1
)
SELECT b.hash, b.number, b.transaction_count, coalesce(p.present, 0) AS present,
       b.transaction_count - coalesce(p.present, 0) AS missing
FROM b LEFT JOIN p ON p.block_hash = b.hash
WHERE b.transaction_count IS NULL OR b.transaction_count <> coalesce(p.present, 0)
"""


def txs_without_block(spark: SparkSession, root: str) -> DataFrame:
    """Transactions pointing at a block absent from the block table, per block hash."""
    return B.txs_without_block(transactions(spark, root), blocks(spark, root))


TXS_WITHOUT_BLOCK_SQL = """
SELECT block_hash, count(*) AS n_rows, count(DISTINCT hash) AS n_distinct_tx,
       min(block_number) AS min_block_number, max(block_number) AS max_block_number
FROM ledger_txs
WHERE block_hash NOT IN (SELECT hash FROM ledger_blocks WHERE hash IS NOT NULL)
GROUP BY block_hash
"""


def competing_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Heights carrying more than one distinct block."""
    return B.competing_blocks(blocks(spark, root))


COMPETING_BLOCKS_SQL = """
SELECT number, count(DISTINCT hash) AS n_hashes,
       list_sort(list_distinct(list(hash))) AS hashes,
       list_sort(list_distinct(list(miner))) AS miners
FROM ledger_blocks GROUP BY number HAVING count(DISTINCT hash) >= 2
"""


def missing_parent_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Blocks whose parent is absent: gaps in the exported chain."""
    return B.missing_parent_blocks(blocks(spark, root))


MISSING_PARENT_BLOCKS_SQL = """
WITH b AS (SELECT DISTINCT ON (hash) hash, number, parent_hash FROM ledger_blocks)
SELECT hash, number, parent_hash,
       number - (SELECT max(x.number) FROM ledger_blocks x WHERE x.number < b.number) AS gap
FROM b
WHERE parent_hash NOT IN (SELECT hash FROM ledger_blocks WHERE hash IS NOT NULL)
"""


def block_interval_stats(spark: SparkSession, root: str) -> DataFrame:
    """Seconds between consecutive exported heights, per month."""
    return B.block_interval_stats(blocks(spark, root))


BLOCK_INTERVAL_STATS_SQL = """
WITH t AS (
  SELECT number, min(block_timestamp) AS t FROM ledger_blocks
  WHERE block_timestamp BETWEEN -62135596800 AND 253402300799 AND number IS NOT NULL
  GROUP BY number
), g AS (
  SELECT lead(t) OVER (ORDER BY number) AS nt, lead(t) OVER (ORDER BY number) - t AS gap FROM t
)
SELECT strftime(make_timestamp(nt * 1000000), '%m-%Y') AS month, count(*) AS n_gaps,
       avg(gap) AS avg_gap, min(gap) AS min_gap, max(gap) AS max_gap
FROM g WHERE nt IS NOT NULL GROUP BY 1
"""


def max_fees_by_miner(spark: SparkSession, root: str) -> DataFrame:
    """Upper bound of fees each miner could collect from its blocks' transactions."""
    return B.max_fees_by_miner(transactions(spark, root), blocks(spark, root))


MAX_FEES_BY_MINER_SQL = """
WITH b AS (SELECT DISTINCT ON (hash) hash, miner FROM ledger_blocks)
SELECT b.miner, count(*) AS n_tx,
       CAST(sum(CAST(t.gas AS HUGEINT) * CAST(t.gas_price AS HUGEINT)) AS DECIMAL(38,0)) AS total_max_fee
FROM ledger_txs t JOIN b ON t.block_hash = b.hash
WHERE t.gas IS NOT NULL AND t.gas_price IS NOT NULL
GROUP BY b.miner
"""


def miner_concentration_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Top share, Herfindahl index and majority size of mining per month."""
    return B.miner_concentration(blocks(spark, root))


MINER_CONCENTRATION_PER_MONTH_SQL = """
WITH per AS (
  SELECT strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') AS month, miner, count(*) AS c
  FROM ledger_blocks WHERE block_timestamp BETWEEN -62135596800 AND 253402300799
  GROUP BY 1, 2
), r AS (
  SELECT month, c, sum(c) OVER (PARTITION BY month) AS n,
         coalesce(sum(c) OVER (PARTITION BY month ORDER BY c DESC, miner
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM per
)
SELECT month, CAST(max(n) AS BIGINT) AS n_blocks, count(*) AS n_miners,
       max(CAST(c AS DOUBLE) / n) AS top_share,
       sum((CAST(c AS DOUBLE) / n) * (CAST(c AS DOUBLE) / n)) AS hhi,
       CAST(count(*) FILTER (WHERE before * 2 <= n) AS INTEGER) AS majority_miners
FROM r GROUP BY month
"""


def miner_pool_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each miner's most frequent pool name, decoded from block extra data."""
    return B.miner_pool_attribution(blocks(spark, root))
