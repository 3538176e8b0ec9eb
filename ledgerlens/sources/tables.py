"""Readers for the ledger tables with declared schemas.

Tables live under one root as ``<root>/<table>.parquet`` (a file or a
folder of part files).  The root can be any Hadoop path: a local folder,
HDFS, or an object store such as ``s3a://bucket/prefix`` configured
through ``spark.hadoop.fs.s3a.*``.  Declaring the schema avoids a
footer-inference pass over thousands of files and fails fast when an
export changes shape.

Transactions, blocks and contracts can also be read from the exporter's CSV files, at
``<root>/<table>.csv``, by the session settings ``spark.ledgerlens.format=csv`` and, for files without a
header line, ``spark.ledgerlens.header=false``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import configure
from ledgerlens.sources.delivery_lines import scan_csv
from ledgerlens.sources.schemas import TABLES
from ledgerlens.sources.versions import current_version

FORMAT, HEADER = "spark.ledgerlens.format", "spark.ledgerlens.header"
CSV_KINDS = {"ledger_txs": "transactions", "ledger_blocks": "blocks", "ledger_contracts": "contracts"}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def versions_path(root: str, name: str) -> str:
    """Where versions of a table lie that merges have written."""
    return f"{root.rstrip('/')}/{name}.versions"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one ledger table under ``root`` with its declared schema: its last merged version if there is one."""
    configure(spark)
    if name in CSV_KINDS and spark.conf.get(FORMAT, "parquet") == "csv":
        return scan_csv(spark, table_path(root, name, "csv"), CSV_KINDS[name], spark.conf.get(HEADER, "true") == "true")
    merged = current_version(spark, versions_path(root, name)) if name in CSV_KINDS else None
    return spark.read.schema(TABLES[name]).parquet(merged or table_path(root, name))


def transactions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_txs")


def blocks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_blocks")


def contracts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_contracts")


def receipts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_receipts")


def traces(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_traces")


def export_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_lines")


@dataclass
class Ledger:
    """The four tables of one export, read lazily."""

    txs: DataFrame
    blocks: DataFrame
    contracts: DataFrame
    lines: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Ledger":
        return cls(transactions(spark, root), blocks(spark, root),
                   contracts(spark, root), export_lines(spark, root))
