"""Chains of creators, account statements, percentiles, published versions and the CSV report, on rows made up for the test."""

import glob
import json
import os
import random
import re
from decimal import Decimal

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F
from conftest import data_root
from ledgerlens.operators import deployers, percentiles
from ledgerlens.plans import blocks, jobs, monthly, recipients, report
from ledgerlens.sources import tables
from ledgerlens.sources.schemas import TABLES
from ledgerlens.streaming import outcomes

MOVED = "hash string, block_number long, transaction_index long, from_address string, to_address string, value decimal(38,0)"


def test_chains_of_any_length_and_loops(spark):
    links = [(f"n{i}", f"n{i + 1}") for i in range(300)]  # ends at n300
    links += [("a", "b"), ("b", "c"), ("c", "a"), ("into", "a"), ("self", "self"), ("one", "root")]
    found = {r["node"]: (r["root"], r["steps"]) for r in deployers.chain_ends(spark.createDataFrame(links, "node string, next string")).collect()}
    expected = {f"n{i}": ("n300", 300 - i) for i in range(300)} | dict.fromkeys(["a", "b", "c", "into", "self"], (None, None))
    assert found == expected | {"one": ("root", 1)}


def test_loops_alone_and_no_links(spark):
    loop = spark.createDataFrame([("a", "b"), ("b", "a")], "node string, next string")
    assert {tuple(r) for r in deployers.chain_ends(loop).collect()} == {("a", None, None), ("b", None, None)}
    assert deployers.chain_ends(loop.where("false")).collect() == []


def test_earliest_successful_creation_counts(spark):
    tx = spark.createDataFrame([("t1", "b", 5, "late"), ("t2", "b", 3, "early"), ("t3", "b", 1, "failed")],
                               "hash string, block_hash string, block_number long, from_address string")
    receipts = spark.createDataFrame([("t1", "b", "x", None), ("t2", "b", "x", 1), ("t3", "b", "x", 0), ("t2", "b", "x", 1)],
                                     "transaction_hash string, block_hash string, contract_address string, status long")
    traces = spark.createDataFrame([("x", "y", 9, "create", 1), ("q", "x", 1, "call", 1), ("q", "x", 1, "create", 0)],
                                   "from_address string, to_address string, block_number long, call_type string, status long")
    assert {tuple(r) for r in deployers.creators(tx, receipts, traces).collect()} == {("x", "early"), ("y", "x")}


def test_percentiles_of_wide_and_narrow_groups(spark):
    rng = random.Random(5)
    groups = {"wide": [rng.randrange(-10 ** 20, 10 ** 20) for _ in range(500)], "narrow": [rng.randrange(1_000_000, 1_000_900) for _ in range(900)],
              "one": [7], "few": [0, 0, 1, -1], "signs": [rng.randrange(-30, 30) for _ in range(99)]}
    rows = [(k, Decimal(v)) for k, values in groups.items() for v in values]
    counts = spark.createDataFrame(rows, "k string, v decimal(38,0)").groupBy("k", "v").agg(F.count("v").alias("n"))
    found = {r["k"]: (r["p1"], r["p50"], r["p95"], r["p100"]) for r in percentiles.exact_percentiles(counts, ["k"], "v", "n", (1, 50, 95, 100)).collect()}
    assert found == {k: tuple(sorted(v)[-(-len(v) * p // 100) - 1] for p in (1, 50, 95, 100)) for k, v in groups.items()}


ORIGINAL = {"monthly_tx_counts": monthly.MONTHLY_TX_COUNTS_SQL, "monthly_avg_tx_value": monthly.MONTHLY_AVG_TX_VALUE_SQL,
            "top_contracts_by_value": recipients.TOP_CONTRACTS_BY_VALUE_SQL, "top_miners_by_block_size": blocks.TOP_MINERS_BY_BLOCK_SIZE_SQL,
            "monthly_gas_price_and_gas": monthly.MONTHLY_GAS_PRICE_AND_GAS_SQL, "overall_avg_gas": monthly.OVERALL_AVG_GAS_SQL,
            "avg_gas_of_top_contracts": recipients.AVG_GAS_OF_TOP_CONTRACTS_SQL, "block_header_overhead": blocks.BLOCK_HEADER_OVERHEAD_SQL}


def test_report_job_saves_every_answer(spark, tmp_path):
    paths = jobs.run(spark, "csv_export_report", data_root("odd"), str(tmp_path))
    assert len(paths) == 17
    pairs = [json.loads(r["value"]) for r in spark.read.text([p for p in paths if p.endswith("overall_avg_gas-n_tx")]).collect()]
    assert len(pairs) == 1 and pairs[0][0] == "all" and pairs[0][1] > 0


@pytest.mark.parametrize("receipts_first", [True, False])
def test_outcomes_in_either_order_and_after_a_stop(spark, tmp_path, receipts_first):
    tx = spark.createDataFrame([(f"t{i}", "b", Decimal(10 + i) if i else None) for i in range(5)], "hash string, block_hash string, gas_price decimal(38,0)")
    tx = spark.createDataFrame([], tables.TABLES["ledger_txs"]).unionByName(tx, allowMissingColumns=True)
    receipts = spark.createDataFrame([("t0", "b", 3, 1), ("t1", "b", 3, 1), ("t2", "b", 4, 0), ("t3", "b", None, None), ("t4", "other", 1, 1)],
                                     "transaction_hash string, block_hash string, gas_used long, status long")
    receipts = spark.createDataFrame([], tables.TABLES["ledger_receipts"]).unionByName(receipts, allowMissingColumns=True)
    sides = [("ledger_txs", tx), ("ledger_receipts", receipts)]
    for name, rows in sides:
        rows.where("false").write.parquet(f"{tmp_path}/in/{name}")
    for name, rows in [*(reversed(sides) if receipts_first else sides), sides[0]]:  # transactions arrive again at the end
        rows.write.mode("append").parquet(f"{tmp_path}/in/{name}")
        outcomes.stream_transaction_outcomes(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint", files_per_batch=2)
        if name == "ledger_txs" and not receipts_first and not glob.glob(f"{tmp_path}/again"):
            assert {r["outcome"] for r in outcomes.current_transaction_outcomes(spark, f"{tmp_path}/out").collect()} == {"pending"}
            os.mkdir(f"{tmp_path}/again")
    found = {r["hash"]: (r["outcome"], r["gas_used"], r["fee"]) for r in outcomes.current_transaction_outcomes(spark, f"{tmp_path}/out").collect()}
    assert found == {"t0": ("succeeded", 3, None), "t1": ("succeeded", 3, 33), "t2": ("failed", 4, 48), "t3": ("unknown", None, None), "t4": ("pending", None, None)}
