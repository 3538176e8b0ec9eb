"""Declared schemas of the ledger tables.

Column order is the exporter's CSV field order, so the same lists drive
both Parquet reads and the positional parse of delivered CSV lines.
"""

from __future__ import annotations

from pyspark.sql import types as T

WEI = T.DecimalType(38, 0)

TRANSACTION_FIELDS = [
    ("hash", T.StringType()),
    ("nonce", T.LongType()),
    ("block_hash", T.StringType()),
    ("block_number", T.LongType()),
    ("transaction_index", T.LongType()),
    ("from_address", T.StringType()),
    ("to_address", T.StringType()),
    ("value", WEI),
    ("gas", T.LongType()),
    ("gas_price", WEI),
    ("input", T.StringType()),
    ("block_timestamp", T.LongType()),
    ("max_fee_per_gas", WEI),
    ("max_priority_fee_per_gas", WEI),
    ("transaction_type", T.LongType()),
]

BLOCK_FIELDS = [
    ("number", T.LongType()),
    ("hash", T.StringType()),
    ("parent_hash", T.StringType()),
    ("nonce", T.StringType()),
    ("sha3_uncles", T.StringType()),
    ("logs_bloom", T.StringType()),
    ("transactions_root", T.StringType()),
    ("state_root", T.StringType()),
    ("receipts_root", T.StringType()),
    ("miner", T.StringType()),
    ("difficulty", WEI),
    ("total_difficulty", WEI),
    ("size", T.LongType()),
    ("extra_data", T.StringType()),
    ("gas_limit", T.LongType()),
    ("gas_used", T.LongType()),
    ("block_timestamp", T.LongType()),
    ("transaction_count", T.LongType()),
    ("base_fee_per_gas", WEI),
]

CONTRACT_FIELDS = [
    ("address", T.StringType()),
    ("bytecode", T.StringType()),
    ("function_sighashes", T.ArrayType(T.StringType())),
    ("is_erc20", T.BooleanType()),
    ("is_erc721", T.BooleanType()),
    ("block_number", T.LongType()),
]

RECEIPT_FIELDS = [
    ("transaction_hash", T.StringType()),
    ("block_hash", T.StringType()),
    ("block_number", T.LongType()),
    ("gas_used", T.LongType()),
    ("status", T.LongType()),
    ("contract_address", T.StringType()),
]

TRACE_FIELDS = [
    ("transaction_hash", T.StringType()),
    ("trace_address", T.StringType()),
    ("block_number", T.LongType()),
    ("call_type", T.StringType()),
    ("from_address", T.StringType()),
    ("to_address", T.StringType()),
    ("value", WEI),
    ("status", T.LongType()),
]

EXPORT_LINE_FIELDS = [
    ("file_name", T.StringType()),
    ("delivered_at", T.TimestampType()),
    ("line_no", T.LongType()),
    ("line", T.StringType()),
]


def struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TRANSACTIONS = struct(TRANSACTION_FIELDS)
BLOCKS = struct(BLOCK_FIELDS)
CONTRACTS = struct(CONTRACT_FIELDS)
EXPORT_LINES = struct(EXPORT_LINE_FIELDS)

# Table name -> schema, for the tables of an export.
TABLES = {
    "ledger_txs": TRANSACTIONS,
    "ledger_blocks": BLOCKS,
    "ledger_contracts": CONTRACTS,
    "ledger_receipts": struct(RECEIPT_FIELDS),
    "ledger_traces": struct(TRACE_FIELDS),
    "export_lines": EXPORT_LINES,
}

# Delivered file kind -> (table fields, CSV field count).
DELIVERY_KINDS = {
    "transactions": (TRANSACTION_FIELDS, 15),
    "blocks": (BLOCK_FIELDS, 19),
    "contracts": (CONTRACT_FIELDS, 6),
}
