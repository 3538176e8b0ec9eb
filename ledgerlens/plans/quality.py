"""Data-quality questions: repeats, deduplication, column profiles, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import quality as Q
from ledgerlens.sources.tables import blocks, contracts, transactions


def duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Hashes in more than one row, as repeats or competing-block copies."""
    return Q.duplicate_transactions(transactions(spark, root))


DUPLICATE_TRANSACTIONS_SQL = """
SELECT hash, count(*) AS n_rows, count(DISTINCT block_hash) AS n_blocks,
       CASE WHEN count(DISTINCT block_hash) = 1 THEN 'repeat' ELSE 'competing' END AS kind
FROM ledger_txs GROUP BY hash HAVING count(*) >= 2
"""


def dedupe_transactions(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction hash, preferring a copy in a confirmed block."""
    return Q.dedupe_transactions(transactions(spark, root), blocks(spark, root))


DEDUPE_TRANSACTIONS_SQL = """
WITH f AS (
  SELECT t.*, CASE WHEN t.block_hash IN (SELECT parent_hash FROM ledger_blocks WHERE parent_hash IS NOT NULL)
                   THEN 0 ELSE 1 END AS pref
  FROM ledger_txs t
), r AS (
  SELECT *, row_number() OVER (PARTITION BY hash ORDER BY pref, block_hash) AS rn FROM f
)
SELECT hash, nonce, block_hash, block_number, transaction_index, from_address, to_address, value, gas,
       gas_price, input, block_timestamp, max_fee_per_gas, max_priority_fee_per_gas, transaction_type
FROM r WHERE rn = 1
"""


def large_value_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction moving at least 10^21 wei."""
    return Q.large_value_transfers(transactions(spark, root))


LARGE_VALUE_TRANSFERS_SQL = """
SELECT hash, block_hash, block_number, from_address, to_address, value, block_timestamp
FROM ledger_txs WHERE value >= CAST('1000000000000000000000' AS DECIMAL(38,0))
"""


def value_magnitude_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rows and value per decimal order of magnitude."""
    return Q.value_magnitude_histogram(transactions(spark, root))


VALUE_MAGNITUDE_HISTOGRAM_SQL = """
SELECT CAST(CASE WHEN value = 0 THEN -1 ELSE length(CAST(abs(value) AS VARCHAR)) - 1 END AS INTEGER) AS bucket,
       count(*) AS n_tx, CAST(sum(value) AS DECIMAL(38,0)) AS total_value
FROM ledger_txs WHERE value IS NOT NULL GROUP BY 1
"""


def latest_transactions_preview(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most recent transactions."""
    return Q.latest_transactions(transactions(spark, root), 20)


LATEST_TRANSACTIONS_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY block_timestamp DESC, block_number DESC NULLS LAST,
            transaction_index NULLS FIRST, hash NULLS FIRST, block_hash NULLS FIRST) AS INTEGER) AS pos,
       hash, block_hash, block_number, transaction_index, block_timestamp, from_address, to_address, value
FROM ledger_txs
WHERE block_timestamp BETWEEN -62135596800 AND 253402300799
ORDER BY block_timestamp DESC, block_number DESC NULLS LAST, transaction_index NULLS FIRST,
         hash NULLS FIRST, block_hash NULLS FIRST
LIMIT 20
"""


def column_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, empties and distinct values of every column of the three ledger tables."""
    return Q.column_quality_report({"ledger_txs": transactions(spark, root),
                                    "ledger_blocks": blocks(spark, root),
                                    "ledger_contracts": contracts(spark, root)})


def _profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, kind in columns:
        if kind == "s":
            empty = f"count(*) FILTER (WHERE {name} = '')"
        elif kind == "a":
            empty = f"count(*) FILTER (WHERE len({name}) = 0)"
        else:
            empty = "0"
        parts.append(f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows, "
                     f"count(*) - count({name}) AS n_null, CAST({empty} AS BIGINT) AS n_empty, "
                     f"count(DISTINCT {name}) AS n_distinct FROM {table}")
    return "\nUNION ALL\n".join(parts)


# Column kinds: s = string, a = array, o = other.
_PROFILED = {
    "ledger_txs": [("hash", "s"), ("nonce", "o"), ("block_hash", "s"), ("block_number", "o"),
                   ("transaction_index", "o"), ("from_address", "s"), ("to_address", "s"), ("value", "o"),
                   ("gas", "o"), ("gas_price", "o"), ("input", "s"), ("block_timestamp", "o"),
                   ("max_fee_per_gas", "o"), ("max_priority_fee_per_gas", "o"), ("transaction_type", "o")],
    "ledger_blocks": [("number", "o"), ("hash", "s"), ("parent_hash", "s"), ("nonce", "s"), ("sha3_uncles", "s"),
                      ("logs_bloom", "s"), ("transactions_root", "s"), ("state_root", "s"),
                      ("receipts_root", "s"), ("miner", "s"), ("difficulty", "o"), ("total_difficulty", "o"),
                      ("size", "o"), ("extra_data", "s"), ("gas_limit", "o"), ("gas_used", "o"),
                      ("block_timestamp", "o"), ("transaction_count", "o"), ("base_fee_per_gas", "o")],
    "ledger_contracts": [("address", "s"), ("bytecode", "s"), ("function_sighashes", "a"), ("is_erc20", "o"),
                         ("is_erc721", "o"), ("block_number", "o")],
}

COLUMN_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_profile_sql(t, cols) for t, cols in _PROFILED.items())
