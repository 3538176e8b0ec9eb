"""Helpers that the questions are built from."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.blocks import miner_pool_attribution
from ledgerlens.operators.ordering import top_k, top_k_per_group, with_neighbour


@pytest.mark.parametrize("width", [1, 3, 1000])
@pytest.mark.parametrize("direction", ["next", "prev"])
def test_neighbour_across_ranges(spark, width, direction):
    keys = [1, 2, 5, 9, 10, 11, 30, 31, 100, -4]
    df = spark.createDataFrame([(k, None if k == 9 else k * 10) for k in keys], "k long, v long")
    got = {r["k"]: (r[f"{direction}_k"], r[f"{direction}_v"])
           for r in with_neighbour(df, "k", ["v"], direction, bucket_width=width).collect()}
    ordered = sorted(keys)
    for i, k in enumerate(ordered):
        j = i + 1 if direction == "next" else i - 1
        if 0 <= j < len(ordered):
            other = ordered[j]
            assert got[k] == (other, None if other == 9 else other * 10)
        else:
            assert got[k] == (None, None)


def test_top_k_ties_and_short_input(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7), ("d", None)], "key string, m long")
    rows = top_k(df, 10, "m", "key").collect()
    assert [(r["rank"], r["key"]) for r in rows] == [(1, "c"), (2, "a"), (3, "b"), (4, "d")]
    per = top_k_per_group(df.withColumn("g", F.lit(1)), 2, "g", "m", "key").collect()
    assert sorted(r["key"] for r in per) == ["a", "c"]


def test_pool_attribution_from_extra_data(spark):
    # Invented blocks: pool names written as hex text, one random blob, one null.
    def hexed(text):
        return "0x" + text.encode().hex()
    rows = [("0xm1", hexed("alpha-pool/v1")), ("0xm1", hexed("alpha-pool/v2")), ("0xm1", hexed("beta/v1")),
            ("0xm2", "0x4811b1fa08"), ("0xm2", None), ("0xm3", hexed("beta/v3")), ("0xm3", hexed("alpha-pool"))]
    df = spark.createDataFrame(rows, "miner string, extra_data string")
    got = {r["miner"]: r for r in miner_pool_attribution(df).collect()}
    assert got["0xm1"]["pool"] == "alpha-pool" and got["0xm1"]["pool_blocks"] == 2
    assert got["0xm1"]["n_blocks"] == 3 and got["0xm1"]["n_tags"] == 2
    assert got["0xm2"]["pool"] is None and got["0xm2"]["pool_share"] == 0.0
    assert got["0xm3"]["pool"] == "alpha-pool"
