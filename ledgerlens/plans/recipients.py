"""Questions about who receives and sends value: totals, rankings, contract calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import recipients as R
from ledgerlens.sources.tables import contracts, transactions


def top_contracts_by_value(spark: SparkSession, root: str) -> DataFrame:
    """The ten contracts that received the most value."""
    return R.top_contracts_by_value(transactions(spark, root), contracts(spark, root), 10)


TOP_CONTRACTS_BY_VALUE_SQL = """
WITH totals AS (
  SELECT to_address AS address, CAST(sum(value) AS DECIMAL(38,0)) AS total_value
  FROM ledger_txs
  WHERE value IS NOT NULL AND to_address IS NOT NULL AND to_address <> ''
  GROUP BY 1
), cands AS (
  SELECT * FROM totals WHERE address IN (SELECT address FROM ledger_contracts)
)
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, address) AS INTEGER) AS rank,
       address, total_value
FROM cands
ORDER BY total_value DESC, address
LIMIT 10
"""


def avg_gas_of_top_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Mean gas of the transactions sent to each of the ten top-value contracts."""
    return R.avg_gas_of_top_contracts(transactions(spark, root), contracts(spark, root), 10)


AVG_GAS_OF_TOP_CONTRACTS_SQL = """
WITH totals AS (
  SELECT to_address AS address, sum(value) AS total_value
  FROM ledger_txs
  WHERE value IS NOT NULL AND to_address IS NOT NULL AND to_address <> ''
  GROUP BY 1
), top AS (
  SELECT address, row_number() OVER (ORDER BY total_value DESC, address) AS rank
  FROM totals WHERE address IN (SELECT address FROM ledger_contracts)
  ORDER BY total_value DESC, address LIMIT 10
)
SELECT CAST(top.rank AS INTEGER) AS rank, top.address, count(*) AS n_tx,
       CAST(sum(t.gas) AS DOUBLE) / count(*) AS avg_gas
FROM top JOIN ledger_txs t ON t.to_address = top.address
WHERE t.value IS NOT NULL AND t.gas IS NOT NULL
GROUP BY top.rank, top.address
"""


def top_recipients_by_gas(spark: SparkSession, root: str) -> DataFrame:
    """The ten recipients whose incoming transactions allowed the most gas."""
    return R.top_recipients_by_gas(transactions(spark, root), 10)


TOP_RECIPIENTS_BY_GAS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sum(gas) DESC, to_address) AS INTEGER) AS rank,
       to_address, CAST(sum(gas) AS BIGINT) AS total_gas
FROM ledger_txs
WHERE gas IS NOT NULL AND to_address IS NOT NULL AND to_address <> ''
GROUP BY to_address
ORDER BY total_gas DESC, to_address
LIMIT 10
"""


def top_contracts_by_gas(spark: SparkSession, root: str) -> DataFrame:
    """The ten listed contracts whose incoming transactions allowed the most gas."""
    return R.top_contracts_by_gas(transactions(spark, root), contracts(spark, root), 10)


TOP_CONTRACTS_BY_GAS_SQL = """
WITH per AS (
  SELECT to_address AS address, count(*) AS n_tx, CAST(sum(gas) AS BIGINT) AS total_gas
  FROM ledger_txs
  WHERE gas IS NOT NULL AND to_address IN (SELECT address FROM ledger_contracts)
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_gas DESC, address) AS INTEGER) AS rank, address, n_tx, total_gas
FROM per ORDER BY total_gas DESC, address LIMIT 10
"""


def value_by_recipient(spark: SparkSession, root: str) -> DataFrame:
    """Exact value received per recipient, every recipient."""
    return R.value_by_recipient(transactions(spark, root))


VALUE_BY_RECIPIENT_SQL = """
SELECT nullif(to_address, '') AS to_address, count(*) AS n_tx,
       CAST(sum(value) AS DECIMAL(38,0)) AS total_value
FROM ledger_txs WHERE value IS NOT NULL
GROUP BY 1
"""


def contract_value_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each contract listing with the total value its address received."""
    return R.contract_value_totals(transactions(spark, root), contracts(spark, root))


CONTRACT_VALUE_TOTALS_SQL = """
WITH totals AS (
  SELECT to_address, CAST(sum(value) AS DECIMAL(38,0)) AS total_value
  FROM ledger_txs
  WHERE value IS NOT NULL AND to_address IS NOT NULL AND to_address <> ''
  GROUP BY 1
)
SELECT c.address, t.total_value
FROM ledger_contracts c JOIN totals t ON c.address = t.to_address
"""


def txs_to_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Transactions sent to a listed contract."""
    return R.txs_to_contracts(transactions(spark, root), contracts(spark, root))


TXS_TO_CONTRACTS_SQL = """
SELECT * FROM ledger_txs
WHERE to_address IN (SELECT address FROM ledger_contracts WHERE address IS NOT NULL)
"""


def top_contracts_by_tx_count(spark: SparkSession, root: str) -> DataFrame:
    """The ten contracts receiving the most transactions."""
    return R.top_contracts_by_tx_count(transactions(spark, root), contracts(spark, root), 10)


TOP_CONTRACTS_BY_TX_COUNT_SQL = """
WITH per AS (
  SELECT to_address AS address, count(*) AS n_tx, count(DISTINCT from_address) AS n_senders
  FROM ledger_txs
  WHERE to_address IN (SELECT address FROM ledger_contracts)
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n_tx DESC, address) AS INTEGER) AS rank,
       address, n_tx, n_senders
FROM per ORDER BY n_tx DESC, address LIMIT 10
"""


def top_senders_by_value(spark: SparkSession, root: str) -> DataFrame:
    """The twenty senders that sent the most value."""
    return R.top_senders_by_value(transactions(spark, root), 20)


TOP_SENDERS_BY_VALUE_SQL = """
WITH per AS (
  SELECT from_address, count(*) AS n_tx, CAST(sum(value) AS DECIMAL(38,0)) AS total_value
  FROM ledger_txs WHERE value IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, from_address) AS INTEGER) AS rank,
       from_address, n_tx, total_value
FROM per ORDER BY total_value DESC, from_address LIMIT 20
"""


def top_sender_recipient_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The twenty busiest sender-to-recipient pairs."""
    return R.top_sender_recipient_pairs(transactions(spark, root), 20)


TOP_SENDER_RECIPIENT_PAIRS_SQL = """
WITH per AS (
  SELECT from_address, to_address, count(*) AS n_tx,
         CAST(coalesce(sum(value), 0) AS DECIMAL(38,0)) AS total_value
  FROM ledger_txs WHERE to_address IS NOT NULL AND to_address <> ''
  GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY n_tx DESC, from_address, to_address) AS INTEGER) AS rank,
       from_address, to_address, n_tx, total_value
FROM per ORDER BY n_tx DESC, from_address, to_address LIMIT 20
"""


def top_contracts_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the five contracts that received the most value."""
    return R.top_contracts_per_month(transactions(spark, root), contracts(spark, root), 5)


TOP_CONTRACTS_PER_MONTH_SQL = """
WITH per AS (
  SELECT strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') AS month,
         to_address AS address, CAST(sum(value) AS DECIMAL(38,0)) AS total_value
  FROM ledger_txs
  WHERE block_timestamp BETWEEN -62135596800 AND 253402300799 AND value IS NOT NULL
    AND to_address IN (SELECT address FROM ledger_contracts)
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY total_value DESC, address) AS rank FROM per
)
SELECT month, CAST(rank AS INTEGER) AS rank, address, total_value FROM r WHERE rank <= 5
"""


def top_contracts_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar year, the five contracts that received the most value."""
    return R.top_contracts_per_year(transactions(spark, root), contracts(spark, root), 5)


TOP_CONTRACTS_PER_YEAR_SQL = """
WITH per AS (
  SELECT CAST(year(make_timestamp(block_timestamp * 1000000)) AS INTEGER) AS year,
         to_address AS address, CAST(sum(value) AS DECIMAL(38,0)) AS total_value
  FROM ledger_txs
  WHERE block_timestamp BETWEEN -62135596800 AND 253402300799 AND value IS NOT NULL
    AND to_address IN (SELECT address FROM ledger_contracts)
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_value DESC, address) AS rank FROM per
)
SELECT year, CAST(rank AS INTEGER) AS rank, address, total_value FROM r WHERE rank <= 5
"""


def monthly_top10_value_share(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the share of value sent to the ten all-time top contracts."""
    return R.monthly_top_value_share(transactions(spark, root), contracts(spark, root), 10)


MONTHLY_TOP10_VALUE_SHARE_SQL = """
WITH totals AS (
  SELECT to_address AS address, sum(value) AS total_value
  FROM ledger_txs
  WHERE value IS NOT NULL AND to_address IN (SELECT address FROM ledger_contracts)
  GROUP BY 1
), top AS (
  SELECT address FROM totals ORDER BY total_value DESC, address LIMIT 10
)
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') AS month,
       CAST(sum(value) AS DECIMAL(38,0)) AS total_value,
       CAST(coalesce(sum(value) FILTER (WHERE to_address IN (SELECT address FROM top)), 0)
            AS DECIMAL(38,0)) AS top10_value,
       CASE WHEN sum(value) <> 0 THEN
         CAST(coalesce(sum(value) FILTER (WHERE to_address IN (SELECT address FROM top)), 0) AS DOUBLE)
         / CAST(sum(value) AS DOUBLE) END AS share
FROM ledger_txs
WHERE block_timestamp BETWEEN -62135596800 AND 253402300799 AND value IS NOT NULL
GROUP BY 1
"""


def monthly_contract_call_share(spark: SparkSession, root: str) -> DataFrame:
    """Per month, transactions to contracts, to other addresses, and creations."""
    return R.contract_call_share(transactions(spark, root), contracts(spark, root))


MONTHLY_CONTRACT_CALL_SHARE_SQL = """
WITH r AS (
  SELECT strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') AS month,
         CASE WHEN to_address IS NULL OR to_address = '' THEN 'creation'
              WHEN to_address IN (SELECT address FROM ledger_contracts WHERE address IS NOT NULL) THEN 'contract'
              ELSE 'other' END AS kind
  FROM ledger_txs
  WHERE block_timestamp BETWEEN -62135596800 AND 253402300799
)
SELECT month,
       count(*) FILTER (WHERE kind = 'creation') AS n_creation,
       count(*) FILTER (WHERE kind = 'contract') AS n_contract,
       count(*) FILTER (WHERE kind = 'other') AS n_other,
       CAST(count(*) FILTER (WHERE kind = 'contract') AS DOUBLE) / count(*) AS contract_share
FROM r GROUP BY month
"""


def token_contract_activity_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly use of contracts flagged as fungible tokens."""
    return R.token_activity_per_month(transactions(spark, root), contracts(spark, root))


TOKEN_CONTRACT_ACTIVITY_PER_MONTH_SQL = """
SELECT strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') AS month,
       count(*) AS n_tx, count(DISTINCT to_address) AS n_tokens,
       count(DISTINCT from_address) AS n_callers,
       CAST(coalesce(sum(value), 0) AS DECIMAL(38,0)) AS total_value
FROM ledger_txs
WHERE block_timestamp BETWEEN -62135596800 AND 253402300799
  AND to_address IN (SELECT address FROM ledger_contracts WHERE is_erc20)
GROUP BY 1
"""


def active_contracts_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Listed contracts called each month, the calls they received, and the busiest one's calls."""
    return R.active_contracts_per_month(transactions(spark, root), contracts(spark, root))


ACTIVE_CONTRACTS_PER_MONTH_SQL = """
WITH per AS (
  SELECT strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') AS month, to_address, count(*) AS c
  FROM ledger_txs
  WHERE block_timestamp BETWEEN -62135596800 AND 253402300799
    AND to_address IN (SELECT address FROM ledger_contracts)
  GROUP BY 1, 2
)
SELECT month, count(*) AS n_contracts, CAST(sum(c) AS BIGINT) AS n_calls,
       CAST(max(c) AS BIGINT) AS max_calls_one_contract
FROM per GROUP BY month
"""
