"""Questions about addresses: activity, first appearances, value flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import addresses as A
from ledgerlens.sources.tables import transactions


def distinct_addresses_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Exact active senders, recipients and addresses per month."""
    return A.distinct_addresses_per_month(transactions(spark, root))


DISTINCT_ADDRESSES_PER_MONTH_SQL = """
WITH r AS (
  SELECT strftime(make_timestamp(block_timestamp * 1000000), '%m-%Y') AS month, from_address, to_address
  FROM ledger_txs WHERE block_timestamp BETWEEN -62135596800 AND 253402300799
)
SELECT month,
       count(DISTINCT from_address) FILTER (WHERE from_address <> '') AS n_senders,
       count(DISTINCT to_address) FILTER (WHERE to_address <> '') AS n_recipients,
       (SELECT count(DISTINCT a) FROM (
          SELECT from_address AS a FROM r r2 WHERE r2.month = r.month AND from_address <> ''
          UNION ALL
          SELECT to_address FROM r r3 WHERE r3.month = r.month AND to_address <> '')) AS n_active
FROM r GROUP BY month
"""


def new_addresses_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Addresses seen for the first time each month, with the running total."""
    return A.new_addresses_per_month(transactions(spark, root))


NEW_ADDRESSES_PER_MONTH_SQL = """
WITH r AS (
  SELECT date_trunc('month', make_timestamp(block_timestamp * 1000000))::DATE AS ms, from_address AS a
  FROM ledger_txs WHERE block_timestamp BETWEEN -62135596800 AND 253402300799 AND from_address <> ''
  UNION ALL
  SELECT date_trunc('month', make_timestamp(block_timestamp * 1000000))::DATE, to_address
  FROM ledger_txs WHERE block_timestamp BETWEEN -62135596800 AND 253402300799 AND to_address <> ''
), f AS (SELECT a, min(ms) AS ms FROM r GROUP BY a),
m AS (SELECT ms, count(*) AS n FROM f GROUP BY ms)
SELECT strftime(ms, '%m-%Y') AS month, ms AS month_start, n AS new_addresses,
       CAST(sum(n) OVER (ORDER BY ms) AS BIGINT) AS cumulative_addresses
FROM m
"""


def address_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per address: transactions and value sent and received, first and last activity."""
    return A.activity_profile(transactions(spark, root))


ADDRESS_ACTIVITY_PROFILE_SQL = """
WITH r AS (
  SELECT from_address AS address, 1 AS s, value,
         CASE WHEN block_timestamp BETWEEN -62135596800 AND 253402300799 THEN block_timestamp END AS ts
  FROM ledger_txs WHERE from_address IS NOT NULL AND from_address <> ''
  UNION ALL
  SELECT to_address, 0, value,
         CASE WHEN block_timestamp BETWEEN -62135596800 AND 253402300799 THEN block_timestamp END
  FROM ledger_txs WHERE to_address IS NOT NULL AND to_address <> ''
)
SELECT address, count(*) FILTER (WHERE s = 1) AS n_sent, count(*) FILTER (WHERE s = 0) AS n_received,
       CAST(coalesce(sum(value) FILTER (WHERE s = 1), 0) AS DECIMAL(38,0)) AS value_sent,
       CAST(coalesce(sum(value) FILTER (WHERE s = 0), 0) AS DECIMAL(38,0)) AS value_received,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM r GROUP BY address
"""


def net_value_flow_by_address(spark: SparkSession, root: str) -> DataFrame:
    """Net wei received minus sent per address."""
    return A.net_value_flow(transactions(spark, root))


NET_VALUE_FLOW_BY_ADDRESS_SQL = """
WITH r AS (
  SELECT from_address AS address, 1 AS s, value FROM ledger_txs
  WHERE value IS NOT NULL AND from_address IS NOT NULL AND from_address <> ''
  UNION ALL
  SELECT to_address, 0, value FROM ledger_txs
  WHERE value IS NOT NULL AND to_address IS NOT NULL AND to_address <> ''
)
SELECT address,
       CAST(coalesce(sum(value) FILTER (WHERE s = 0), 0) AS DECIMAL(38,0)) AS received,
       CAST(coalesce(sum(value) FILTER (WHERE s = 1), 0) AS DECIMAL(38,0)) AS sent,
       CAST(coalesce(sum(value) FILTER (WHERE s = 0), 0) - coalesce(sum(value) FILTER (WHERE s = 1), 0)
            AS DECIMAL(38,0)) AS net_value
FROM r GROUP BY address
"""
