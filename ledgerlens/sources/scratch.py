"""Tables that a job writes for itself and removes again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import scratch_path


def keep(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to the shared scratch folder and read it from there, so that nothing before it runs again."""
    path = scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    out = frame.sparkSession.read.schema(frame.schema).parquet(path)
    out.kept_at = path
    return out


def drop(frame: DataFrame) -> None:
    """Remove the files of a frame that ``keep`` has written and nothing reads any more."""
    file_system(frame.sparkSession, frame.kept_at).delete(hadoop_path(frame.sparkSession, frame.kept_at), True)


def hadoop_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def file_system(spark: SparkSession, path: str):
    return hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())
