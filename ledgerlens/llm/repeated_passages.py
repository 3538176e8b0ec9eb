"""Removal of long word passages that occur more than once, with suffix trees.

A suffix tree over a whole corpus fits in no machine, but its suffixes can be
dealt out by their first words: every group is a subtree of its own.  Groups
that are too large are divided by longer prefixes, so each fits in memory;
where even the longest prefix does not divide them, the group is one deep node and needs no tree.

Only suffixes that can lie in a repeat enter the trees.  ``passages`` finds
them: of the places with equal surroundings one stands for all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import flat_text, passages

#: Suffixes that one subtree may hold.
GROUP = 200_000


def lone_leaves(group: pa.Table) -> pa.Table:
    """Suffixes (doc_id, start) of one group's subtree that hang from no deep internal node.

    The suffixes are sorted by their paths; neighbours whose paths agree to the full
    depth hang from the same internal node, which is a repeat.  A suffix given twice counts once.
    """
    depths = [name for name in group.column_names if name.startswith("depth_")]
    path = [group.column(name).to_numpy() for name in depths]
    doc, start = group.column("doc_id").to_numpy(), group.column("start").to_numpy()
    order = np.lexsort([start, doc, *path[::-1]])
    same = np.logical_and.reduce([p[order][1:] == p[order][:-1] for p in path])
    other = (doc[order][1:] != doc[order][:-1]) | (start[order][1:] != start[order][:-1])
    node = np.cumsum(np.r_[True, ~same])[:len(order)]
    places = np.bincount(node, np.r_[True, other | ~same][:len(order)])
    return group.select(["doc_id", "start"]).take(pa.array(order[places[node] == 1]))


def unrepeated_suffixes(suffixes: DataFrame, group: int = GROUP) -> DataFrame:
    """(doc_id, start) of the ``suffixes`` whose whole path (columns depth_...) no other one shares."""
    depths = [name for name in suffixes.columns if name.startswith("depth_")]
    keyed = suffixes.withColumn("prefix", F.col(depths[0]))
    for depth in [*depths[1:], None]:
        large = keyed.groupBy("prefix").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > group)
        large = passages.stored(large.select("prefix", F.lit(True).alias("_large")), "large-groups")
        if large.isEmpty():
            break
        divided = keyed.join(large, "prefix", "left")
        if depth:
            longer = F.when(F.col("_large"), F.xxhash64("prefix", depth)).otherwise(F.col("prefix"))
            keyed = divided.withColumn("prefix", longer).drop("_large")
        else:  # still large at full depth: one node, all of it repeated
            keyed = divided.where("_large is null").drop("_large")
    bins = suffixes.count() // group + 1
    spread = keyed.withColumn("prefix", F.pmod(F.xxhash64("prefix"), F.lit(bins)))
    return spread.groupBy("prefix").applyInArrow(lone_leaves, "doc_id long, start int")


def remove_repeats(documents: DataFrame, length: int = 50, prefix: int = 16, text: bool = True) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256, kept) for every row of ``documents`` (doc_id, text).

    Removes each word in a run of ``length`` words that also starts elsewhere, in
    the same text or another; ``kept`` joins the rest by single spaces.  Null and empty texts have no words.
    Rows that repeat a doc_id count as one text, and rows without one are returned as they are.
    """
    known = documents.where(F.col("doc_id").isNotNull())
    places = F.struct("doc_id", "start", "windows")
    contexts = passages.stored(
        passages.anchors(known, passages.word_items, length, prefix).groupBy("prefix", "context")
        .agg(F.min(places).alias("at"), F.max(places).alias("_last"))
        .select("prefix", "context", "at", (F.col("at") == F.col("_last")).alias("single")), "contexts")
    step = -(-length // 5)
    depths = [*range(step, length, step), length]
    mixed = passages.several_contexts(contexts)
    suffixes = passages.stored(passages.window_hashes(known, mixed, passages.word_items, length, depths), "suffixes")
    leaves = passages.stored(unrepeated_suffixes(suffixes), "leaves")
    placed = passages.with_places(documents, contexts.where("single").select("at.*"), mixed, leaves)
    for used in (contexts, mixed, suffixes, leaves):
        passages.discard(used)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in flat_text.slices(batches):
            data, offsets = flat_text.utf8(part.column("text"))
            starts, ends, firsts = flat_text.words(data, offsets)
            gone = passages.covered_items(part, firsts, length) & np.repeat(
                np.asarray(part.column("doc_id").is_valid()), np.diff(firsts))
            counts = np.r_[0, np.cumsum(gone)]
            kept = []
            for k, (a, b) in enumerate(zip(firsts[:-1], firsts[1:], strict=True)):
                words = bytes(data[offsets[k]:offsets[k + 1]]).translate(_SPACES).split(b" ")
                words = [w for w in words if w]
                if counts[b] > counts[a]:
                    words = [w for w, g in zip(words, gone[a:b].tolist(), strict=True) if not g]
                kept.append(b" ".join(words))
            columns = [part.column("doc_id"), pa.array(np.diff(firsts)), pa.array(np.diff(counts[firsts])),
                       pa.array([hashlib.sha256(k).hexdigest() for k in kept])]
            if text:
                columns.append(pa.array([k.decode() for k in kept]))
            yield pa.record_batch(columns, names)

    names = ["doc_id", "n_words", "n_removed", "kept_sha256"] + ["kept"] * text
    return placed.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept string" * text)


_SPACES = bytes(32 if blank else i for i, blank in enumerate(flat_text.BLANK))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 35 words that occur more than once."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet"), 35, text=False)
