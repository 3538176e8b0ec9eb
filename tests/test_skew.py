"""A recipient holding a third of all rows, with shuffle joins forced and skew splitting on."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import recipients as R
from ledgerlens.sources.tables import contracts, transactions

FORCED = {
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def forced_shuffle(spark):
    before = {k: spark.conf.get(k, None) for k in FORCED}
    for k, v in FORCED.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.fixture()
def skewed(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    c = contracts(spark, root)
    hot = c.where(F.col("address").isNotNull()).agg(F.min("address")).first()[0]
    tx = transactions(spark, root)
    # Send every third row (by a row hash) to one listed contract.
    to = F.when(F.abs(F.xxhash64(*[F.col(x) for x in tx.columns])) % 3 == 0, F.lit(hot)).otherwise(F.col("to_address"))
    return tx.withColumn("to_address", to).select(*tx.columns), c, hot


def test_row_level_contract_join_under_skew(spark, forced_shuffle, skewed):
    tx, c, hot = skewed
    listed = {r["address"] for r in c.collect() if r["address"] is not None}
    rows = tx.collect()
    assert sum(r["to_address"] == hot for r in rows) >= len(rows) // 4
    out = R.txs_to_contracts(tx, c)
    got = collections.Counter(tuple(r) for r in out.collect())
    want = collections.Counter(tuple(r) for r in rows if r["to_address"] in listed)
    assert got == want
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_rankings_under_skew(spark, forced_shuffle, skewed):
    tx, c, hot = skewed
    listed = {r["address"] for r in c.collect() if r["address"] is not None}
    totals = collections.Counter()
    for r in tx.collect():
        if r["value"] is not None and r["to_address"] in listed:
            totals[r["to_address"]] += int(r["value"])
    want = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r["address"], int(r["total_value"])) for r in R.top_contracts_by_value(tx, c).collect()]
    assert got == want
    assert got[0][0] == hot
