"""Estimates, samples, graph measures, code similarity and a learned classifier.

These questions have no single exact answer a SQL query could state:
each carries a stated error bound or quality target instead, checked by
the tests against brute-force computations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import approx, classify, graph, similarity
from ledgerlens.sources.tables import contracts, transactions


def approx_distinct_senders_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct senders per month (HyperLogLog++, 1% standard error)."""
    return approx.approx_distinct_senders(transactions(spark, root))


def approx_gas_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile gas price per month."""
    return approx.approx_gas_price_quantiles(transactions(spark, root))


def approx_top_recipients(spark: SparkSession, root: str) -> DataFrame:
    """Recipients of more than 1% of all transactions."""
    return approx.heavy_recipients(transactions(spark, root), 0.01)


def sample_transactions_per_month(spark: SparkSession, root: str) -> DataFrame:
    """A seeded uniform sample of up to 100 transactions per month."""
    return approx.sample_per_month(transactions(spark, root), 100, seed=7)


def address_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of addresses that transacted with each other."""
    return graph.connected_components(transactions(spark, root))


def address_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of every address over who-sends-to-whom counts."""
    return graph.pagerank(transactions(spark, root))


def hops_from_busiest_recipient(spark: SparkSession, root: str) -> DataFrame:
    """Link distance of every reachable address from the most-used recipient."""
    return graph.hops_from(transactions(spark, root))


def near_duplicate_bytecode(spark: SparkSession, root: str) -> DataFrame:
    """Contract pairs with nearly identical code, found by MinHash LSH."""
    return similarity.near_duplicate_pairs(contracts(spark, root))


def token_contract_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each contract is a fungible token, learned from its selectors."""
    return classify.token_scores(contracts(spark, root))
