"""Physical plans: no Python in the hot path, bounded top-k, one scan, pushdown, pruning."""

import os

import pytest

from ledgerlens.plans import blocks, monthly, quality, recipients


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("fn", [recipients.top_contracts_by_value, blocks.top_miners_by_block_size,
                                recipients.top_recipients_by_gas, quality.latest_transactions_preview],
                         ids=lambda f: f.__name__)
def test_top_k_is_bounded(spark, fn):
    df = fn(spark, _root())
    df.collect()
    text = plan_text(df)
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize("fn,scans", [(blocks.block_header_overhead, 1),
                                      (monthly.monthly_series_in_date_order, 1),
                                      (monthly.monthly_tx_summary, 1),
                                      (recipients.avg_gas_of_top_contracts, 2),
                                      (recipients.top_contracts_by_value, 2)],
                         ids=lambda x: getattr(x, "__name__", str(x)))
def test_one_scan_per_table(spark, fn, scans):
    text = optimized_text(fn(spark, _root()))
    assert text.count("Relation [") == scans


def test_columns_are_pruned_and_filters_pushed(spark):
    df = quality.large_value_transfers(spark, _root())
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(value), GreaterThanOrEqual(value" in text
    assert "input" not in text.split("ReadSchema:")[1].split("\n")[0]
    overhead = plan_text(blocks.block_header_overhead(spark, _root()))
    schema = overhead.split("ReadSchema:")[1].split("\n")[0]
    assert "miner" not in schema and "logs_bloom" in schema


def test_repartitioning_changes_nothing(spark):
    from ledgerlens.operators import recipients as R
    from ledgerlens.sources.tables import contracts as C, transactions
    tx = transactions(spark, _root())
    a = R.top_contracts_by_value(tx, C(spark, _root())).collect()
    b = R.top_contracts_by_value(tx.repartition(13), C(spark, _root()).repartition(5)).collect()
    assert a == b


@pytest.mark.parametrize("fn", [recipients.value_by_recipient, recipients.top_contracts_by_value,
                                recipients.top_contracts_by_tx_count, monthly.monthly_tx_counts],
                         ids=lambda f: f.__name__)
def test_aggregation_is_partial_before_the_shuffle(spark, fn):
    """A hot key (one recipient or month holding a third of the rows) is folded inside each task."""
    text = plan_text(fn(spark, _root()))
    first_exchange = text.index("Exchange")
    assert "HashAggregate" in text[first_exchange:]
    assert "partial_" in text


def test_aggregation_runs_before_the_contract_join(spark):
    text = optimized_text(recipients.top_contracts_by_value(spark, _root()))
    join_at = text.index("Join Inner")
    assert "Aggregate [to_address" in text[join_at:]
