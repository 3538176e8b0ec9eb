"""Run any question as a standalone Spark job.

    spark-submit --py-files ledgerlens.zip ledgerlens/plans/jobs.py top_contracts_by_value \\
        --input s3a://bucket/ledger --output s3a://bucket/results

(or ``python -m ledgerlens.plans.jobs ...`` for a local run).  ``--format csv`` reads the exporter's CSV files
instead.  ``filter_address_list`` and ``address_statements`` take ``--address``.  Iterative
questions and in-place merges need ``spark.checkpoint.dir`` on shared
storage when run on a cluster.  Tables are
read from ``<input>/<table>.parquet`` with declared schemas.  Keyed
results are saved as JSON ``[key, value]`` lines under
``<output>/<job>/<UTC run time>/<name>``; other results as Parquet under
``<output>/<job>/<UTC run time>/result``.  Loaders append to
``<output>/<kind>``; merges write a new version of the table they merge into, under ``<input>/<table>.versions``,
which all jobs then read; earlier versions and the original stay.  ``publish_clean_transactions`` writes versions under
``<output>/publish_clean_transactions`` in the same way.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import deliveries as D
from ledgerlens.plans import (addresses, advanced, blocks, contracts, deliveries, monthly, quality, receipts,
                              recipients)
from ledgerlens.operators.publishing import publish
from ledgerlens.operators.recipients import filter_address_list
from ledgerlens.plans.report import ANSWERS, csv_answers
from ledgerlens.session import build_session, configure
from ledgerlens.sinks import run_stamp, write_json_result, write_table
from ledgerlens.sources.tables import FORMAT, HEADER, export_lines, read_table, transactions, versions_path
from ledgerlens.sources.versions import finish, new_version

# Questions saved as JSON [key, value] lines: name -> list of (result name, key, value).
JSON_RESULTS = {
    "monthly_tx_counts": [("monthly_tx_counts", "month", "tx_count")],
    "monthly_avg_tx_value": [("monthly_avg_tx_value", "month", "avg_value")],
    "top_contracts_by_value": [("top10_contracts", "address", "total_value")],
    "top_miners_by_block_size": [("top10_miners", "miner", "total_size")],
    "monthly_gas_price_and_gas": [("gas_price_per_month", "month", "avg_gas_price"),
                                  ("gas_per_month", "month", "avg_gas")],
    "avg_gas_of_top_contracts": [("avg_gas_of_top_contracts", "address", "avg_gas")],
    "top_recipients_by_gas": [("top10_recipients_by_gas", "to_address", "total_gas")],
}

PLAN_MODULES = [monthly, recipients, blocks, contracts, quality, addresses, deliveries, advanced, receipts]

# Questions whose rows are appended to a table under the output root.
LOADERS = {"load_transactions_csv": "transactions", "load_blocks_csv": "blocks",
           "load_contracts_csv": "contracts", "quarantine_bad_export_lines": "quarantine"}
MERGES = {"upsert_transactions_from_deliveries": ("ledger_txs", "transactions"),
          "upsert_blocks_from_deliveries": ("ledger_blocks", "blocks"),
          "upsert_contracts_from_deliveries": ("ledger_contracts", "contracts")}


def find_question(name: str):
    for mod in PLAN_MODULES:
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise SystemExit(f"unknown question: {name}")


def merge(spark: SparkSession, root: str, table: str, kind: str) -> str:
    """Merge deliveries into a ledger table under ``root``, as a new version that readers get once it is complete.

    Re-running with the same deliveries gives the same table.
    """
    version = new_version(versions_path(root, table))
    D.upsert(read_table(spark, root, table), export_lines(spark, root), kind).write.parquet(version)
    finish(spark, version)
    return version


def save_answers(spark: SparkSession, root: str, output_root: str, name: str, stamp: str) -> list[str]:
    """Save every measure of the report's answers as JSON lines; a mean over everything has the key 'all'."""
    paths = []
    for question, answer in csv_answers(spark, root).items():
        key = F.col(ANSWERS[question]) if ANSWERS[question] else F.lit("all")
        paths += [write_json_result(answer, output_root, name, f"{question}-{measure}", key, measure, stamp)
                  for measure in answer.columns if measure != ANSWERS[question]]
    return paths


def run(spark: SparkSession, name: str, input_root: str, output_root: str,
        addresses: list[str] | None = None) -> list[str]:
    configure(spark)
    stamp = run_stamp()
    if name in MERGES:
        table, kind = MERGES[name]
        return [merge(spark, input_root, table, kind)]
    if name == "csv_export_report":
        return save_answers(spark, input_root, output_root, name, stamp)
    if name == "publish_clean_transactions":
        return [publish(deliveries.clean_transactions(spark, input_root), f"{output_root.rstrip('/')}/{name}")]
    if name == "address_statements" and addresses:
        return [write_table(receipts.statements_of(spark, input_root, addresses), f"{output_root.rstrip('/')}/{name}/{stamp}/result")]
    if name == "filter_address_list":
        df = filter_address_list(transactions(spark, input_root), addresses or [])
    else:
        df = find_question(name)(spark, input_root)
    if name in LOADERS:
        path = f"{output_root.rstrip('/')}/{LOADERS[name]}"
        df.write.mode("append").parquet(path)
        return [path]
    if name in JSON_RESULTS:
        return [write_json_result(df, output_root, name, result, key, value, stamp)
                for result, key, value in JSON_RESULTS[name]]
    return [write_table(df, f"{output_root.rstrip('/')}/{name}/{stamp}/result")]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    parser.add_argument("question")
    parser.add_argument("--input", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--output", required=True, help="root folder for results")
    parser.add_argument("--master", default=None)
    parser.add_argument("--format", choices=["parquet", "csv"], help="of transactions, blocks and contracts")
    parser.add_argument("--no-header", action="store_true", help="CSV files start with data")
    parser.add_argument("--address", action="append", default=[], help="for filter_address_list and address_statements; can be repeated")
    args = parser.parse_args(argv)
    if args.question == "filter_address_list" and not args.address:
        parser.error("filter_address_list needs at least one --address")
    if args.question in MERGES and args.format == "csv":
        parser.error("merges replace Parquet tables; CSV exports can't be merged into")
    spark = build_session(f"ledgerlens-{args.question}", master=args.master)
    if args.format:
        spark.conf.set(FORMAT, args.format)
        spark.conf.set(HEADER, str(not args.no_header).lower())
    paths = run(spark, args.question, args.input, args.output, args.address)
    print(json.dumps({"question": args.question, "written": paths}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
