"""All original questions at once, answered from the CSV text that exporters deliver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import blocks as B
from ledgerlens.operators import monthly as M
from ledgerlens.operators import recipients as R
from ledgerlens.operators.deliveries import load_delivered
from ledgerlens.sources.scratch import keep
from ledgerlens.sources.tables import FORMAT, blocks, contracts, export_lines, transactions

#: The key column of each answer; the mean over everything has none.
ANSWERS = {"monthly_tx_counts": "month", "monthly_avg_tx_value": "month", "top_contracts_by_value": "address",
           "top_miners_by_block_size": "miner", "monthly_gas_price_and_gas": "month", "overall_avg_gas": None,
           "avg_gas_of_top_contracts": "address", "block_header_overhead": "column_name"}


def answer_all(tx: DataFrame, block_rows: DataFrame, contract_rows: DataFrame) -> dict[str, DataFrame]:
    """The answer to each of the questions in ``ANSWERS`` over the given rows.

    The columns that the questions need are written once, so CSV text is parsed once and not for every question.
    """
    tx = keep(tx.select("to_address", "value", "gas", "gas_price", "block_timestamp"), "report-txs")
    block_rows = keep(block_rows.select("miner", "size", *B.HEADER_FIELDS), "report-blocks")
    contract_rows = keep(contract_rows.select("address"), "report-contracts")
    return {
        "monthly_tx_counts": M.count_per_month(tx),
        "monthly_avg_tx_value": M.avg_value_per_month(tx),
        "top_contracts_by_value": R.top_contracts_by_value(tx, contract_rows),
        "top_miners_by_block_size": B.top_miners_by_size(block_rows.where("miner is not null")),
        "monthly_gas_price_and_gas": M.gas_price_and_gas_per_month(tx),
        "overall_avg_gas": M.overall_avg_gas(tx),
        "avg_gas_of_top_contracts": R.avg_gas_of_top_contracts(tx, contract_rows),
        "block_header_overhead": B.header_overhead(block_rows),
    }


def as_measures(name: str, answer: DataFrame) -> DataFrame:
    """(query, item, measure, whole_value, real_value): one row for each value of an answer."""
    key = ANSWERS[name]
    cells = [F.struct(F.lit(f.name).alias("measure"),
                      F.lit(None).cast("decimal(38,0)").alias("whole_value") if isinstance(f.dataType, T.DoubleType)
                      else F.col(f.name).cast("decimal(38,0)").alias("whole_value"),
                      F.col(f.name).alias("real_value") if isinstance(f.dataType, T.DoubleType)
                      else F.lit(None).cast("double").alias("real_value"))
             for f in answer.schema if f.name != key]
    item = F.col(key) if key else F.lit("all")
    return answer.select(F.lit(name).alias("query"), item.alias("item"), F.explode(F.array(*cells)).alias("_c")).select("query", "item", "_c.*")


def csv_answers(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """``answer_all`` over delivered lines, or over CSV files if the session reads those."""
    if spark.conf.get(FORMAT, "parquet") == "csv":
        return answer_all(transactions(spark, root), blocks(spark, root), contracts(spark, root))
    lines = export_lines(spark, root)
    return answer_all(*(load_delivered(lines, kind) for kind in ("transactions", "blocks", "contracts")))


def csv_export_report(spark: SparkSession, root: str) -> DataFrame:
    """Every figure of the original questions from CSV exports, in one table."""
    parts = [as_measures(name, answer) for name, answer in csv_answers(spark, root).items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
