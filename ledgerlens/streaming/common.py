"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import configure


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own folder, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batch folders under ``root`` with a ``batch`` column; empty when none was written."""
    full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    try:
        return spark.read.schema(full).option("basePath", root).parquet(f"{root.rstrip('/')}/batch=*")
    except Exception as err:  # an empty landing: no batch folder yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err).lower():
            return spark.createDataFrame([], full)
        raise


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The newest update of each key: the row from the highest batch id.

    Update-mode streaming aggregations emit a key again whenever it
    changes, each time with its full current value, so the newest row per
    key is the current result.
    """
    rest = [c for c in updates.columns if c not in keys and c != "batch"]
    best = updates.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in rest]), F.col("batch")).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def file_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    """A stream of the Parquet files arriving in ``source``, oldest first."""
    configure(spark)
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_available(writer, checkpoint: str) -> None:
    """Process everything that has arrived, then stop (resumable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))


