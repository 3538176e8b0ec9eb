"""Finding long runs that occur more than once, without comparing every position.

A window is ``length`` consecutive items (words or bytes) of one text.  Of the
shorter runs inside it, the one with the lowest hash is its anchor; equal
windows have the same anchor at the same place, and neighbouring windows mostly share
theirs.  So one row for each anchor stands for up to ``length - prefix + 1`` windows:

``prefix``   hash of the anchor run,
``context``  hash of all items that its windows cover, with the anchor's place among them,
``start``    first window, ``windows`` their number.

Rows with equal contexts stand for equal windows.  Windows can only be equal if their prefixes are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import flat_text
from ledgerlens.session import scratch_path

#: Turns a batch of texts into item values, back to back, and the n + 1 offsets of the texts in them.
Items = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
ANCHORS = "prefix long, context long, doc_id long, start int, windows int"


def word_items(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_text.utf8(texts)
    starts, ends, firsts = flat_text.words(data, offsets)
    return flat_text.span_hash(flat_text.running(data), starts, ends), firsts


def stored(frame: DataFrame, label: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Write a frame to the shared folder and read it again, so that later steps don't repeat it.

    The shuffle files behind it are then of no more use, and Spark may remove them at once.  With ``keys``, rows are
    written in sorted buckets, which joins on exactly these keys read where they lie.
    """
    spark, setting = frame.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    path, before = scratch_path(spark, label), spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        out = _in_buckets(frame, path, keys) if keys else _in_files(frame, path)
    finally:
        spark.conf.set(setting, before)
    out.stored_at = path
    return out


def _in_files(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _in_buckets(frame: DataFrame, path: str, keys: tuple[str, ...]) -> DataFrame:
    """As many buckets as shuffles have partitions, so that shuffled rows match them."""
    spark, table = frame.sparkSession, f"spark_catalog.default.{path.rsplit('/', 1)[-1].replace('-', '_')}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    frame.write.bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(table, format="parquet", path=path)
    out = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # only the entry: Spark learns of buckets from its catalog, and now knows them
    return out


def discard(frame: DataFrame) -> None:
    """Remove the files of a frame that ``stored`` has written and nothing reads any more."""
    spark = frame.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(frame.stored_at)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def find_anchors(values: np.ndarray, firsts: np.ndarray, length: int, prefix: int
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Prefix, context, text number, first window (place in ``values``) and number of windows of every anchor."""
    n = len(values)
    if n < length:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    sums = flat_text.running(values)
    hashes = flat_text.run_hashes(sums, prefix)
    anchor = flat_text.lowest(hashes, length - prefix + 1)
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    starts = np.flatnonzero(text[:n - length + 1] == text[length - 1:])
    anchor = anchor[starts]
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[starts[1:]] != text[starts[:-1]])])
    new = new[:len(starts)]
    first, anchor = starts[new], anchor[new]
    windows = np.diff(np.r_[new, len(starts)])
    context = flat_text.span_hash(sums, first, first + windows + length - 1)
    return hashes[anchor], context ^ flat_text.mix((anchor - first).astype(np.uint64)), text[first], first, windows


def anchors(documents: DataFrame, items: Items, length: int, prefix: int) -> DataFrame:
    """One row for each anchor of every text of ``documents`` (doc_id, text); ``start`` counts from the text's start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in flat_text.slices(batches):
            values, firsts = items(part.column("text"))
            hashes, context, text, first, windows = find_anchors(values, firsts, length, prefix)
            ids = part.column("doc_id").take(pa.array(text))
            yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(context.view(np.int64)), ids,
                                   pa.array((first - firsts[text]).astype(np.int32)),
                                   pa.array(windows.astype(np.int32))], ["prefix", "context", "doc_id", "start", "windows"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ANCHORS)


def window_hashes(documents: DataFrame, ranges: DataFrame, items: Items, length: int, depths: list[int]) -> DataFrame:
    """(doc_id, start, path): windows in ``ranges`` (doc_id, start, windows), with their hashes to each of ``depths``."""
    by_text = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("ranges"))
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(by_text, "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in flat_text.slices(batches):
            values, firsts = items(part.column("text"))
            sums = flat_text.running(values)
            lists = part.column("ranges")
            inner, counts = lists.flatten(), np.diff(np.asarray(lists.offsets))
            text = np.repeat(np.arange(part.num_rows), counts)
            start, windows = np.asarray(inner.field("start"), np.int64), np.asarray(inner.field("windows"), np.int64)
            begins = np.cumsum(windows) - windows
            place = np.arange(windows.sum()) - np.repeat(begins - start, windows)
            text = np.repeat(text, windows)
            inside = place + length <= np.diff(firsts)[text]
            place, text = place[inside], text[inside]
            at = place + firsts[text]
            path = [pa.array(flat_text.span_hash(sums, at, at + d).view(np.int64)) for d in depths]
            for i in range(0, len(at), 50_000):
                yield pa.record_batch([part.column("doc_id").take(pa.array(text[i:i + 50_000])),
                                       pa.array(place[i:i + 50_000].astype(np.int32)),
                                       *[p[i:i + 50_000] for p in path]], names)

    names = ["doc_id", "start", *[f"depth_{d}" for d in depths]]
    return texts.mapInArrow(run, "doc_id long, start int, " + ", ".join(f"depth_{d} long" for d in depths))


def several_contexts(contexts: DataFrame) -> DataFrame:
    """(doc_id, start, windows) of the ``contexts`` (prefix, context, at) that share their prefix with others.

    Only in these can windows be equal though their contexts are not.
    """
    shared = stored(contexts.groupBy("prefix").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("prefix"), "prefixes")
    mixed = stored(contexts.join(shared, "prefix", "left_semi").select("at.*"), "mixed")
    discard(shared)
    return mixed


def with_places(documents: DataFrame, first: DataFrame, mixed: DataFrame, kept: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text) with the windows that ``covered_items`` takes.

    Windows in the ranges ``first`` (doc_id, start, windows) stay, all others are removed.  Of the ranges
    ``mixed``, only the windows in ``kept`` (doc_id, start) stay.  The places are written before the texts are
    read, so the files behind the three frames may then be removed.
    """
    frames = {"first": first, "mixed": mixed, "kept": kept.withColumn("windows", F.lit(1))}
    ranges = [frame.select("doc_id", "start", "windows", F.lit(i).cast("byte").alias("kind"))
              for i, frame in enumerate(frames.values())]
    lists = [F.collect_list(F.when(F.col("kind") == i, F.struct("start", "windows"))).alias(name)
             for i, name in enumerate(frames)]
    places = ranges[0].unionByName(ranges[1]).unionByName(ranges[2]).groupBy("doc_id").agg(*lists)
    return documents.select(F.col("doc_id").cast("long"), "text").join(stored(places, "places"), "doc_id", "left")


def covered_items(part: pa.RecordBatch, firsts: np.ndarray, length: int) -> np.ndarray:
    """Which items of a batch of ``with_places`` lie in windows to remove."""
    n = int(firsts[-1])

    def inside(name: str) -> np.ndarray:
        column = part.column(name).fill_null([])
        ranges, change = column.flatten(), np.zeros(n + 1, np.int64)
        start = np.asarray(ranges.field("start"), np.int64) + np.repeat(firsts[:-1], np.diff(np.asarray(column.offsets)))
        np.add.at(change, start, 1)
        np.add.at(change, start + np.asarray(ranges.field("windows"), np.int64), -1)
        return np.cumsum(change)[:n] > 0

    remove = ~inside("first") | inside("mixed") & ~inside("kept")
    ends = np.repeat(firsts[1:], np.diff(firsts))
    starts = np.flatnonzero(remove & (np.arange(n) + length <= ends))
    cover = np.zeros(n + 1, np.int64)
    cover[starts] += 1
    cover[starts + length] -= 1
    return np.cumsum(cover)[:n] > 0
