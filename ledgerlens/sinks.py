"""Result sinks: keyed results as JSON pair lines, typed tables as Parquet."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def run_stamp(now: datetime.datetime | None = None) -> str:
    """UTC run time as yyyyMMdd'T'HHmmss'Z'."""
    now = now or datetime.datetime.now(datetime.timezone.utc)
    return now.astimezone(datetime.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def json_pairs(df: DataFrame, key: str | Column, value: str | Column) -> DataFrame:
    """One ``line`` per row: a compact JSON array ``[key, value]``.

    Both elements go through ``variant`` so a string key and a numeric
    value keep their JSON types (a wei total stays an exact integer).
    """
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return df.select(F.to_json(F.array(k.cast("variant"), v.cast("variant"))).alias("line"))


def result_path(root: str, job: str, name: str, stamp: str | None = None) -> str:
    return f"{root.rstrip('/')}/{job}/{stamp or run_stamp()}/{name}"


def write_json_result(df: DataFrame, root: str, job: str, name: str, key: str, value: str,
                      stamp: str | None = None) -> str:
    """Write ``[key, value]`` lines under ``<root>/<job>/<UTC run time>/<name>``.

    The write fails if the path already exists, so a run never mixes its
    output with an earlier one.  Returns the path written.
    """
    path = result_path(root, job, name, stamp)
    json_pairs(df, key, value).write.mode("errorifexists").text(path)
    return path


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).parquet(path)
    return path
