"""Questions about listed contracts: deployments, selectors, clones, dormancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import contracts as C
from ledgerlens.sources.tables import blocks, contracts, transactions


def contract_deployments_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Contract creations per month, from transactions and from the contract list."""
    return C.deployments_per_month(transactions(spark, root), contracts(spark, root), blocks(spark, root))


CONTRACT_DEPLOYMENTS_PER_MONTH_SQL = """
WITH c AS (
  SELECT strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') AS month, count(*) AS n
  FROM ledger_txs
  WHERE block_timestamp BETWEEN -62135596800 AND 253402300799 AND (to_address IS NULL OR to_address = '')
  GROUP BY 1
), bt AS (
  SELECT number, min(block_timestamp) AS t FROM ledger_blocks GROUP BY number
), l AS (
  SELECT strftime(make_timestamp(bt.t * 1000000), '%m-%Y') AS month, count(*) AS n
  FROM (SELECT DISTINCT ON (address) address, block_number FROM ledger_contracts WHERE address IS NOT NULL) k
  JOIN bt ON bt.number = k.block_number
  WHERE bt.t BETWEEN -62135596800 AND 253402300799
  GROUP BY 1
)
SELECT coalesce(c.month, l.month) AS month, coalesce(c.n, 0) AS creation_txs,
       coalesce(l.n, 0) AS listed_contracts
FROM c FULL OUTER JOIN l ON c.month = l.month
"""


def function_selector_usage(spark: SparkSession, root: str) -> DataFrame:
    """Calls per 4-byte function selector."""
    return C.function_selector_usage(transactions(spark, root), contracts(spark, root))


FUNCTION_SELECTOR_USAGE_SQL = """
WITH u AS (
  SELECT lower(substr(input, 1, 10)) AS selector, count(*) AS n_tx,
         count(DISTINCT from_address) AS n_callers, count(DISTINCT to_address) AS n_targets
  FROM ledger_txs
  WHERE to_address IS NOT NULL AND to_address <> '' AND starts_with(input, '0x') AND length(input) >= 10
  GROUP BY 1
), d AS (
  SELECT lower(s) AS selector, count(DISTINCT address) AS n_declaring
  FROM (SELECT address, unnest(function_sighashes) AS s FROM ledger_contracts WHERE address IS NOT NULL)
  GROUP BY 1
)
SELECT u.selector, u.n_tx, u.n_callers, u.n_targets, coalesce(d.n_declaring, 0) AS n_declaring
FROM u LEFT JOIN d ON u.selector = d.selector
"""


def bytecode_clone_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of contracts sharing identical code."""
    return C.bytecode_clone_groups(contracts(spark, root))


BYTECODE_CLONE_GROUPS_SQL = """
WITH c AS (
  SELECT DISTINCT ON (address) address, bytecode, block_number FROM ledger_contracts
  WHERE address IS NOT NULL
)
SELECT min(address) AS group_address, count(*) AS n_contracts,
       CAST(length(bytecode) AS BIGINT) AS code_chars, min(block_number) AS first_block
FROM c WHERE bytecode IS NOT NULL AND bytecode <> ''
GROUP BY bytecode HAVING count(*) >= 2
"""


def dormant_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Listed contracts that never receive a transaction."""
    return C.dormant_contracts(contracts(spark, root), transactions(spark, root))


DORMANT_CONTRACTS_SQL = """
SELECT DISTINCT ON (address) address, block_number, is_erc20, is_erc721
FROM ledger_contracts
WHERE address IS NOT NULL
  AND address NOT IN (SELECT to_address FROM ledger_txs WHERE to_address IS NOT NULL)
"""


def contract_first_call_delay(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from a contract's creation to its first incoming transaction."""
    return C.first_call_delay(contracts(spark, root), transactions(spark, root), blocks(spark, root))


CONTRACT_FIRST_CALL_DELAY_SQL = """
WITH k AS (SELECT DISTINCT ON (address) address, block_number FROM ledger_contracts WHERE address IS NOT NULL),
bt AS (SELECT number, min(block_timestamp) AS created_at FROM ledger_blocks GROUP BY number),
f AS (
  SELECT to_address AS address, min(block_timestamp) AS first_call_at FROM ledger_txs
  WHERE block_timestamp BETWEEN -62135596800 AND 253402300799 GROUP BY 1
)
SELECT k.address, bt.created_at, f.first_call_at, f.first_call_at - bt.created_at AS delay_seconds
FROM k JOIN bt ON bt.number = k.block_number JOIN f ON f.address = k.address
WHERE bt.created_at IS NOT NULL
"""
