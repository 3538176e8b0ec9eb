"""Streaming load of delivered CSV lines, and lateness of arriving deliveries.

Delivery files land as Parquet files of ``export_lines`` rows (file name,
delivery time, line number, line).  Each micro-batch is typed exactly as
the batch loaders type it and written to the kind's table and to the
quarantine, one folder per batch, so a stop at any moment followed by a
restart neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.numbers import strict_integer
from ledgerlens.sources.delivery_lines import KINDS, data_lines, fields_of, parse_lines, quarantine
from ledgerlens.sources.schemas import DELIVERY_KINDS, EXPORT_LINES, struct
from ledgerlens.streaming.common import file_stream, read_batches, run_available, write_batch

QUARANTINE = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
                           T.StructField("kind", T.StringType()), T.StructField("reason", T.StringType()),
                           T.StructField("n_fields", T.IntegerType())])


def loaded_schema(kind: str) -> T.StructType:
    head = [("file_name", T.StringType()), ("line_no", T.LongType())]
    return struct(head + DELIVERY_KINDS[kind][0])


def _load_batch(lines: DataFrame, out: str, batch_id: int) -> None:
    lines = lines.persist()
    try:
        for kind in KINDS:
            write_batch(parse_lines(lines, kind), f"{out}/{kind}", batch_id)
        write_batch(quarantine(lines), f"{out}/quarantine", batch_id)
    finally:
        lines.unpersist()


def stream_load_deliveries(spark: SparkSession, source: str, out: str, checkpoint: str,
                           files_per_batch: int | None = None) -> None:
    """Type every newly arrived delivery line into ``<out>/<kind>`` and ``<out>/quarantine``."""
    lines = file_stream(spark, source, EXPORT_LINES, files_per_batch)
    writer = lines.writeStream.foreachBatch(lambda df, batch_id: _load_batch(df, out, batch_id))
    run_available(writer, checkpoint)


def loaded_table(spark: SparkSession, out: str, kind: str) -> DataFrame:
    return read_batches(spark, f"{out}/{kind}", loaded_schema(kind)).drop("batch")


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/quarantine", QUARANTINE).drop("batch")


def load_summary(spark: SparkSession, out: str) -> DataFrame:
    """Rows loaded and quarantined per kind, counted in the written outputs."""
    counts = None
    for kind in KINDS:
        n = loaded_table(spark, out, kind).agg(F.count(F.lit(1)).alias("loaded_rows"))
        row = n.select(F.lit(kind).alias("kind"), "loaded_rows")
        counts = row if counts is None else counts.unionByName(row)
    q = quarantined(spark, out).groupBy("kind").agg(F.count(F.lit(1)).alias("quarantined_rows"))
    return (counts.join(q, "kind", "left")
            .select("kind", "loaded_rows", F.coalesce("quarantined_rows", F.lit(0)).cast("bigint")
                    .alias("quarantined_rows")))


# --- lateness -----------------------------------------------------------------

LATE_LINES = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
                           T.StructField("hash", T.StringType()), T.StructField("block_timestamp", T.LongType()),
                           T.StructField("watermark", T.LongType()),
                           T.StructField("lateness_seconds", T.LongType())])
RUNNING_MAX = T.StructType([T.StructField("max_ts", T.LongType())])

ONE_DAY = 86400


def _valid_transaction_times(lines: DataFrame) -> DataFrame:
    """(file_name, delivered_at, line_no, hash, block_timestamp) of valid transaction data lines."""
    f = fields_of("line")
    rows = data_lines(lines, "transactions").where(F.size(f) == 15)
    rows = rows.select("file_name", "delivered_at", "line_no",
                       F.when(F.get(f, 0) != "", F.get(f, 0)).alias("hash"),
                       strict_integer(F.get(f, 11), "bigint").alias("block_timestamp"))
    return rows.where(F.col("block_timestamp").isNotNull())


def late_lines(lines: DataFrame, prior_max=None, slack: int = ONE_DAY) -> DataFrame:
    """Lines whose time is more than ``slack`` seconds below their file's watermark.

    A file's watermark is the largest valid transaction time among all
    files delivered before it, in (delivered_at, file_name) order, and
    ``prior_max`` (the largest time of earlier batches, a column or
    None).  Per-file maxima are one row per file, so ordering them needs
    no parallelism; the lines themselves are joined back in parallel.
    """
    valid = _valid_transaction_times(lines)
    files = lines.groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"))
    per_file = valid.groupBy("file_name").agg(F.max("block_timestamp").alias("_file_max"))
    files = files.join(per_file, "file_name", "left")
    w = Window.orderBy("delivered_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.max("_file_max").over(w)
    mark = earlier if prior_max is None else F.greatest(earlier, prior_max)
    files = files.select("file_name", mark.alias("watermark"))
    joined = valid.join(files.where(F.col("watermark").isNotNull()), "file_name")
    late = joined.where(F.col("block_timestamp") < F.col("watermark") - slack)
    return late.select("file_name", "line_no", "hash", "block_timestamp", "watermark",
                       (F.col("watermark") - F.col("block_timestamp")).alias("lateness_seconds"))


def _late_batch(lines: DataFrame, out: str, batch_id: int) -> None:
    spark = lines.sparkSession
    history = read_batches(spark, f"{out}/_running_max", RUNNING_MAX).where(F.col("batch") < batch_id)
    prior = history.agg(F.max("max_ts")).first()[0]
    lines = lines.persist()
    try:
        prior_col = None if prior is None else F.lit(prior).cast("bigint")
        write_batch(late_lines(lines, prior_col), f"{out}/late", batch_id)
        batch_max = _valid_transaction_times(lines).agg(F.max("block_timestamp")).first()[0]
        running = max([v for v in (prior, batch_max) if v is not None], default=None)
        write_batch(spark.createDataFrame([(running,)], RUNNING_MAX), f"{out}/_running_max", batch_id)
    finally:
        lines.unpersist()


def stream_late_transactions(spark: SparkSession, source: str, out: str, checkpoint: str,
                             files_per_batch: int | None = None) -> None:
    """Report late transaction lines as delivery files arrive.

    Files of one batch are put in the order of their delivery.  A file that lands in a later batch than files delivered after
    it is judged by those as well, so small batches (``files_per_batch``) suit only landings in delivery order.

    The running maximum of earlier batches is kept as a one-row table per
    batch, so a restarted or replayed batch sees exactly the history
    before it.  Late lines are reported, not removed: loading is separate.
    """
    lines = file_stream(spark, source, EXPORT_LINES, files_per_batch)
    writer = lines.writeStream.foreachBatch(lambda df, batch_id: _late_batch(df, out, batch_id))
    run_available(writer, checkpoint)


def reported_late_lines(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/late", LATE_LINES).drop("batch")
