"""Cases that once were cut short or misread: long chains, line ends, old months, skew, samples."""

from pyspark.sql import functions as F

from ledgerlens.functions.numbers import strict_integer
from ledgerlens.operators import approx, blocks, classify, graph, recipients


def test_line_ends_are_no_part_of_a_number(spark):
    rows = spark.createDataFrame([("123\r",), ("123\n",), (" +7 ",), ("1.5",)], "t string")
    for kind in ("bigint", "decimal(38,0)"):
        assert [r[0] for r in rows.select(strict_integer("t", kind)).collect()] == [None, None, 7, None]


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "src long, dst long")
    labels = {r["node"]: r["label"] for r in graph.component_labels(links).collect()}
    assert labels == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_classifier_scores_every_address_without_shared_selectors_or_labels(spark):
    schema = "address string, is_erc20 boolean, function_sighashes array<string>"
    rows = [("0x1", True, ["0xaa"]), ("0x2", False, ["0xbb"]), ("0x3", None, None)]
    assert classify.token_scores(spark.createDataFrame(rows, schema)).count() == 3
    unlabelled = spark.createDataFrame([(a, None, s) for a, _, s in rows], schema)
    assert {r["p_token"] for r in classify.token_scores(unlabelled).collect()} == {0.5}


def test_short_and_foreign_pool_names_are_kept(spark):
    names = ["F2/x", "鱼池/1"]  # invented pool names
    rows = spark.createDataFrame([("0x" + n.encode().hex(),) for n in names], "extra_data string")
    assert [r[0] for r in rows.select(blocks.pool_tag()).collect()] == ["f2", "鱼池"]


def test_sample_does_not_depend_on_how_the_input_is_split(spark):
    tx = spark.range(500).select(
        F.col("id").cast("string").alias("hash"), F.lit("b").alias("block_hash"), F.lit("x").alias("from_address"),
        F.lit("y").alias("to_address"), F.lit(1).cast("decimal(38,0)").alias("value"),
        F.lit(1_500_000_000).cast("long").alias("block_timestamp"))
    picks = [{r["hash"] for r in approx.sample_per_month(tx.repartition(n), 20).collect()} for n in (1, 7)]
    assert picks[0] == picks[1] and len(picks[0]) == 20


def test_contract_list_is_joined_straight_from_its_shuffle(spark):
    tx = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "to_address string, n int")
    listed = spark.createDataFrame([("a",), ("a",), (None,)], "address string")
    kept = recipients.txs_to_contracts(tx, listed)
    assert sorted(r["n"] for r in kept.collect()) == [1, 2]
    assert "Aggregate" not in kept._jdf.queryExecution().optimizedPlan().toString()
