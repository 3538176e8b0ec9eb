"""ledgerlens: Spark-native analytics over blockchain ledger exports.

The package reads transaction, block and contract tables (Parquet, a
catalog, or the raw CSV deliveries of an exporter), validates them, and
answers questions about monthly activity, value and gas, rankings of
contracts and miners, data quality and the address graph.  Every
operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst can prune columns, push filters
into the scan and pick join strategies.
"""

__version__ = "0.1.0"
