"""Run a streaming job until everything that has landed is processed.

    python -m ledgerlens.streaming.run load_deliveries \\
        --source s3a://bucket/landing --out s3a://bucket/loaded --checkpoint s3a://bucket/checkpoints/load

Jobs: ``load_deliveries`` (typed tables and quarantine from delivery
files), ``late_transactions`` (late delivered lines), ``monthly_counts``
and ``value_by_recipient`` (running aggregates over transaction files), and ``transaction_outcomes``
(transactions matched with receipts, from ``<source>/ledger_txs`` and ``<source>/ledger_receipts``).
Each run resumes from ``--checkpoint``; schedule it as often as files
arrive, or loop it.  ``--rocksdb-state`` keeps aggregation state in
RocksDB on executor disks (checkpointed incrementally) instead of on the
JVM heap - the right choice for per-recipient totals, whose state grows
with the number of addresses.  Choose it when the checkpoint is first
created; a checkpoint keeps the state store it was started with.
"""

from __future__ import annotations

import argparse
import sys

from ledgerlens.session import build_session
from ledgerlens.streaming import aggregates, deliveries, outcomes

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

JOBS = {
    "load_deliveries": deliveries.stream_load_deliveries,
    "late_transactions": deliveries.stream_late_transactions,
    "monthly_counts": aggregates.stream_monthly_counts,
    "value_by_recipient": aggregates.stream_value_by_recipient,
    "transaction_outcomes": outcomes.stream_transaction_outcomes,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--source", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--files-per-batch", type=int, default=None)
    parser.add_argument("--rocksdb-state", action="store_true")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(f"ledgerlens-stream-{args.job}", master=args.master)
    if args.rocksdb_state:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    kwargs = {} if args.files_per_batch is None else {"files_per_batch": args.files_per_batch}
    JOBS[args.job](spark, args.source, args.out, args.checkpoint, **kwargs)
    return 0


if __name__ == "__main__":
    sys.exit(main())
