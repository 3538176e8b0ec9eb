"""Removal of long byte strings seen before, with a family of suffix arrays.

Texts arrive in batches, ordered by id.  Each batch gets a suffix array: its
suffixes, sorted, at the places that ``passages`` picks so that no long match can avoid them.  The
new array is merge-scanned against the arrays of earlier batches, and what they know already is left
out.  Arrays of equal rank are merged before the next batch comes in, so there are only about log2(batches) of
them and every suffix is rewritten as often at most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import flat_text, passages


class SuffixArrays:
    """The first place of every stretch of text seen so far: tables of (prefix, context, at), in sorted buckets.

    A key is in one table only, and in the same bucket of each, so scans and merges of tables need no shuffle.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    @staticmethod
    def _sorted(rows: DataFrame) -> DataFrame:
        return passages.stored(rows, "level", ("prefix", "context"))

    def add(self, anchors: DataFrame) -> None:
        """Take in a batch's ``anchors``; all its ids must be above those of earlier batches."""
        if len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (rank, one), (_, other) = self.levels.pop(), self.levels.pop()
            # A union would lose the buckets; a full join merges them.
            both = one.join(other.withColumnRenamed("at", "_at"), ["prefix", "context"], "full")
            self.levels.append((rank + 1, self._sorted(both.select("prefix", "context", F.coalesce("at", "_at").alias("at")))))
            passages.discard(one)
            passages.discard(other)
        new = anchors.groupBy("prefix", "context").agg(F.min(F.struct("doc_id", "start", "windows")).alias("at"))
        for _, level in self.levels:
            new = new.join(level.select("prefix", "context"), ["prefix", "context"], "left_anti")
        self.levels.append((0, self._sorted(new)))

    def rows(self) -> DataFrame:
        last = self.levels[-1][1]
        return last.sparkSession.read.schema(last.schema).parquet(*[level.stored_at for _, level in self.levels])

    def discard(self) -> None:
        """Remove the files of all arrays."""
        for _, level in self.levels:
            passages.discard(level)


def byte_items(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return flat_text.utf8(texts)


def remove_seen(documents: DataFrame, length: int = 100, prefix: int = 64, batches: int = 4,
                text: bool = True) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) for every row of ``documents`` (doc_id, text).

    Removes each UTF-8 byte in a string of ``length`` bytes that also starts earlier: in a text with a
    lower id, or further left in the same one.  ``kept`` has the other bytes.  Null texts are empty.  Rows that repeat
    a doc_id count as one text, and rows without one are returned as they are.
    """
    known = documents.where(F.col("doc_id").isNotNull())
    shares = [i / batches for i in range(1, batches)]
    cuts = known.agg(F.percentile_approx(F.col("doc_id").cast("long"), shares, 10_000)).first()[0] if shares else []
    cuts = sorted(set(cuts or []))
    index = SuffixArrays()
    for low, high in zip([None, *cuts], [*cuts, None], strict=True):
        batch = known if low is None else known.where(F.col("doc_id") > low)
        batch = batch if high is None else batch.where(F.col("doc_id") <= high)
        index.add(passages.anchors(batch, byte_items, length, prefix))
    first = index.rows()
    mixed = passages.several_contexts(first)
    windows = passages.window_hashes(known, mixed, byte_items, length, [length // 2, length])
    # Each string keeps its first place.
    origins = passages.stored(windows.groupBy(f"depth_{length // 2}", f"depth_{length}").agg(
        F.min(F.struct("doc_id", "start")).alias("at")).select("at.*"), "origins")
    placed = passages.with_places(documents, first.select("at.*"), mixed, origins)
    index.discard()
    for used in (mixed, origins):
        passages.discard(used)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in flat_text.slices(batches):
            data, firsts = flat_text.utf8(part.column("text"))
            gone = passages.covered_items(part, firsts, length) & np.repeat(
                np.asarray(part.column("doc_id").is_valid()), np.diff(firsts))
            begins = gone.copy()
            inner = np.setdiff1d(np.arange(1, len(gone)), firsts) if gone.any() else np.zeros(0, np.int64)
            begins[inner] &= ~gone[inner - 1]
            removed, spans = np.r_[0, np.cumsum(gone)], np.r_[0, np.cumsum(begins)]
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
            columns = [part.column("doc_id"), pa.array(np.diff(firsts)), pa.array(np.diff(removed[firsts])),
                       pa.array(np.diff(spans[firsts])), pa.array([hashlib.sha256(k).hexdigest() for k in kept])]
            if text:
                columns.append(pa.array(kept, pa.binary()))
            yield pa.record_batch(columns, names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * text
    return placed.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
                             + ", kept binary" * text)


def document_seen_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occurred before."""
    return remove_seen(spark.read.parquet(f"{root}/documents.parquet"), text=False)
