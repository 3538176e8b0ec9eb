"""Removal of benchmark passages from training texts.

The benchmark's windows of normalised words (13, or all words of a shorter
item) go to every task as a sorted table of hashes.  Each task hashes its own
texts' windows, looks them up, and compares the words of every hit with those
of the benchmark before it counts.  Benchmarks of any size are taken in
blocks of at most ``BLOCK_WINDOWS`` windows, which bounds what is broadcast.

Words are runs of a-z, 0-9 and non-ASCII characters after A-Z are lower-cased.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import flat_text
from ledgerlens.llm.passages import stored

WINDOW = 13
BLOCK_WINDOWS = 500_000
#: ASCII characters between words: all but digits and lower-case letters.
SEPARATORS = np.array([b < 128 and not chr(b).isdigit() and not chr(b).islower() for b in range(256)])
HITS = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = flat_text.utf8(texts)
    data = flat_text.lower_ascii(data)
    starts, ends, firsts = flat_text.words(data, offsets, SEPARATORS)
    return data, starts, ends, firsts, flat_text.running(flat_text.span_hash(flat_text.running(data), starts, ends))


def joined(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same ranges in order, those that overlap or touch made one."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans


class Windows:
    """One block of benchmark windows: their hashes by length, and the words and items behind each hash."""

    def __init__(self, rows: list[tuple[str, str]], window: int) -> None:
        self.text: dict[int, bytes] = {}
        self.items: dict[int, set[str]] = defaultdict(set)
        hashes: dict[int, set[int]] = defaultdict(set)
        data, starts, ends, firsts, sums = _words(pa.array([text for _, text in rows], pa.string()))
        for k, (item, _) in enumerate(rows):
            n = int(firsts[k + 1] - firsts[k])
            size = min(window, n)
            for at in range(int(firsts[k]), int(firsts[k + 1]) - size + 1 if n else 0):
                found = int(flat_text.span_hash(sums, np.array([at]), np.array([at + size]))[0])
                self.text[found] = b" ".join(bytes(data[starts[w]:ends[w]]) for w in range(at, at + size))
                self.items[found].add(item)
                hashes[size].add(found)
        self.hashes = {size: np.sort(np.array(list(found), np.uint64)) for size, found in hashes.items()}

    def hits(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int]], list[str]]]:
        """For each text: its words, the word ranges that windows cover, and the items they come from."""
        data, starts, ends, firsts, sums = _words(texts)
        found: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for size, table in self.hashes.items():
            at = np.arange(max(0, len(starts) - size + 1))
            hashes = flat_text.span_hash(sums, at, at + size)
            near = np.zeros(1 << 20, bool)  # most windows fail this cheaper test
            near[(table >> np.uint64(44)).astype(np.int64)] = True
            at = at[near[(hashes >> np.uint64(44)).astype(np.int64)]]
            if not len(at):
                continue
            place = np.minimum(np.searchsorted(table, hashes[at]), len(table) - 1)
            at = at[table[place] == hashes[at]]
            text = np.searchsorted(firsts, at, "right") - 1
            for w, k in zip(at[at + size <= firsts[text + 1]].tolist(),
                            text[at + size <= firsts[text + 1]].tolist(), strict=True):
                words = b" ".join(bytes(data[starts[i]:ends[i]]) for i in range(w, w + size))
                if self.text[int(hashes[w])] == words:
                    found[k].append((w - int(firsts[k]), w - int(firsts[k]) + size, int(hashes[w])))
        for k in range(len(texts)):
            spans = joined((start, end) for start, end, _ in found.get(k, ()))
            items = set().union(*(self.items[h] for _, _, h in found.get(k, ())))
            yield int(firsts[k + 1] - firsts[k]), spans, sorted(items)


def _blocks(benchmark: DataFrame, most: int) -> Iterator[list[tuple[str, str]]]:
    """Benchmark items in blocks that hold at most ``most`` words, or one item."""
    rows, words = [], 0
    items = benchmark.select(F.col("item_id").cast("string"), "text").dropna().distinct().orderBy("item_id", "text")
    for item, text in items.toLocalIterator():
        size = len(text) // 2 + 1
        if rows and words + size > most:
            yield rows
            rows, words = [], 0
        rows.append((item, text))
        words += size
    yield rows


def find_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, spans, items) for every row of ``documents`` (doc_id, text).

    ``spans`` are the ranges of words that windows of ``benchmark`` (item_id,
    text) cover, end exclusive; ``items`` are those items' ids.  A null text has no
    words, benchmark rows with a null are left out, repeated rows and null
    doc_ids are kept, and an empty benchmark hits nothing.
    """
    blocks = _blocks(benchmark, BLOCK_WINDOWS)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return _scan(documents, first, window)
    # Blocks meet by row, since ids may repeat or be missing.  Only one is held at a time: its hits are written first.
    rows = stored(documents.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()), "rows")
    keyed = rows.select(F.col("row").alias("doc_id"), "text")
    found = reduce(DataFrame.unionByName, [stored(_scan(keyed, block, window), "hits") for block in chain([first, second], blocks)])
    met = found.groupBy(F.col("doc_id").alias("row")).agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))

    def join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            spans = [joined((s["start"], s["end"]) for s in ranges) for ranges in part.column("spans").to_pylist()]
            yield pa.record_batch([part.column("row"), part.column("n_words"), _spans(spans), part.column("items")],
                                  ["row", "n_words", "spans", "items"])

    return rows.select("row", "doc_id").join(met.mapInArrow(join_spans, f"row long, {HITS}"), "row").drop("row")


def _spans(spans: Iterable[list[tuple[int, int]]]) -> pa.Array:
    return pa.array([[{"start": a, "end": b} for a, b in s] for s in spans],
                    pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


#: The windows that a worker process looks for at present; later tasks find them ready.
_windows: dict[str, Windows] = {}


def _scan(documents: DataFrame, block: list[tuple[str, str]], window: int) -> DataFrame:
    """What ``find_benchmark`` returns, for one block of the benchmark."""
    names, kind = ["doc_id", "n_words", "spans", "items"], documents.schema["doc_id"].dataType.simpleString()
    shared, name = documents.sparkSession.sparkContext.broadcast(block), uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _windows:
            _windows.clear()
            _windows[name] = Windows(shared.value, window)
        windows = _windows[name]
        for part in flat_text.slices(batches):
            n, spans, items = zip(*windows.hits(part.column("text")), strict=True)
            yield pa.record_batch([part.column("doc_id"), pa.array(n, pa.int64()), _spans(spans),
                                   pa.array(items, pa.list_(pa.string()))], names)

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {HITS}")


def covered(spans: str) -> F.Column:
    """Number of words in sorted ranges, words in several of them counted once."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"),
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("n")),
        lambda a: a["n"].cast("long"))


def judge(hits: DataFrame, share: float = 0.05) -> DataFrame:
    """Adds ``n_hit`` and ``contaminated``: whether at least ``share`` of the words come from the benchmark."""
    return (hits.withColumn("n_hit", covered("spans"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * round(1 / share) >= F.col("n_words"))))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words and items in every document, and which documents count as contaminated."""
    hits = judge(find_benchmark(spark.read.parquet(f"{root}/documents.parquet"),
                                spark.read.parquet(f"{root}/benchmark.parquet")))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"), "contaminated",
                       "spans")
