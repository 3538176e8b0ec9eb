"""Hard negatives for contrastive training: rows of another label that are almost as similar as a true match.

Similarity is the inner product of whole-number vectors.  For each anchor and each of its best matches of the same label, the
wanted rows are the most similar ones of other labels whose product lies in a window below the match's.

Rows are laid out along a Hilbert curve and stored in that order, in blocks of neighbours.  Every block has a zone map: the
least and greatest value of each component.  Interval arithmetic turns it into limits for the product of
an anchor with any row of the block, so blocks that can't meet a window are not read.  Anchors are dealt with in
bounded chunks, each of which is sent to all tasks; rows never are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.passages import discard, stored
from ledgerlens.llm.vectors import is_finite, whole_components
from ledgerlens.session import scratch_path

#: Blocks hold 2 ** BLOCK_BITS rows; so many anchors are sent to all tasks at once.
BLOCK_BITS, AT_ONCE = 10, 8192
#: The curve runs through the components that vary most, each cut into 2 ** CURVE_BITS steps.
CURVE_AXES, CURVE_BITS = 12, 4
#: Block numbers may be broadcast up to this many (8 bytes each).
MOST_NUMBERS = 4_000_000
_SLICE = 512


def curve_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along a Hilbert curve of every row of ``cells``, which holds whole numbers from 0 to 2**bits - 1.

    From the coarsest bit on, each step turns and mirrors the axes so that the next cube starts where the last one ended.
    """
    axes = [a.copy() for a in cells.astype(np.int64).T]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turn = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    out = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            out = out << 1 | (axis ^ turn) >> level & 1
    return out


def _on_curve(rows: DataFrame, scale: int) -> DataFrame:
    """``rows`` (vec_id, label, is_anchor, vector) with whole-number vectors and their place on the ``curve``."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_components(batch.column("vector"), scale)
            stats = [np.full(x.shape[1], len(x)), x.sum(0), (x ** 2).sum(0), x.min(0), x.max(0)]
            yield pa.record_batch([pa.array(np.arange(x.shape[1])), *(pa.array(s.astype(np.float64)) for s in stats)],
                                  ["axis", "n", "s", "q", "low", "high"])

    stats = rows.select("vector").mapInArrow(spread, "axis long, n double, s double, q double, low double, high double")
    total = stats.groupBy("axis").agg(*[F.sum(c).alias(c) for c in "nsq"], F.min("low").alias("low"), F.max("high").alias("high"))
    widest = sorted(total.collect(), key=lambda r: (r["s"] ** 2 / r["n"] - r["q"], r["axis"]))[:CURVE_AXES]
    axes, low = [r["axis"] for r in widest], np.array([r["low"] for r in widest])
    span = np.array([r["high"] - r["low"] + 1 for r in widest])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_components(batch.column("vector"), scale)
            cells = ((x[:, axes] - low) * (1 << CURVE_BITS) // span).astype(np.int64)
            lists = pa.ListArray.from_arrays(batch.column("vector").offsets, pa.array(x.astype(np.int32).ravel()))
            yield pa.record_batch([pa.array(curve_positions(cells, CURVE_BITS)), *(batch.column(c) for c in kept), lists],
                                  ["curve", *kept, "vector"])

    kept = ["vec_id", "label", "is_anchor"]
    return rows.mapInArrow(place, "curve long, vec_id long, label int, is_anchor boolean, vector array<int>")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The rows of each block in the batches with their vectors; a block that lies in two batches comes in two pieces."""
    for batch in batches:
        numbers = np.asarray(batch.column("place")) >> BLOCK_BITS
        cuts = np.flatnonzero(np.r_[True, numbers[1:] != numbers[:-1], True]) if len(numbers) else []
        for first, last in zip(cuts[:-1], cuts[1:]):
            piece = batch.slice(first, last - first)
            yield piece, np.asarray(piece.column("vector").flatten(), np.float64).reshape(piece.num_rows, -1)


class Wanted(NamedTuple):
    """What to look for, one row for each search: products with ``vectors`` from ``low`` to ``high``.

    Only rows whose label equals ``labels`` count if ``same`` is true, only others if it is false; never the row ``own``.
    """

    vectors: np.ndarray
    labels: np.ndarray
    own: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool

    def possible(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Which searches may find a product of ``least`` or more among rows between ``low`` and ``high``."""
        a, b = self.vectors * low, self.vectors * high
        return np.flatnonzero((np.maximum(a, b).sum(1) >= least) & (np.minimum(a, b).sum(1) <= self.high))


def _best(wanted: Wanted, batches: Iterator[pa.RecordBatch], keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``keep`` best rows of each search; higher scores first, then lower ids.  Gaps score -inf."""
    scores, ids = np.full((len(wanted.own), keep), -np.inf), np.full((len(wanted.own), keep), np.iinfo(np.int64).max)
    for piece, x in _pieces(batches):
        row_ids, labels = np.asarray(piece.column("vec_id")), np.asarray(piece.column("label"))
        hopeful = wanted.possible(x.min(0), x.max(0), np.maximum(wanted.low, scores[:, -1]))
        for i in range(0, len(hopeful), _SLICE):
            part = hopeful[i:i + _SLICE]
            products = wanted.vectors[part] @ x.T
            least = np.maximum(wanted.low[part], scores[part, -1])
            fits = (products >= least[:, None]) & (products <= wanted.high[part][:, None])
            search, row = np.nonzero(fits)
            right = ((labels[row] == wanted.labels[part][search]) == wanted.same) & (row_ids[row] != wanted.own[part][search])
            search, row = search[right], row[right]
            # What was best so far competes with what this piece adds.
            among = np.concatenate([np.repeat(np.arange(len(part)), keep), search])
            score = np.concatenate([scores[part].ravel(), products[search, row]])
            found = np.concatenate([ids[part].ravel(), row_ids[row]])
            order = np.lexsort((found, -score, among))
            among = among[order]
            rank = np.arange(len(among)) - np.searchsorted(among, among)
            order, among, rank = order[rank < keep], among[rank < keep], rank[rank < keep]
            scores[part[among], rank], ids[part[among], rank] = score[order], found[order]
    return scores, ids


def _zones(rows: DataFrame) -> DataFrame:
    """(block, lows, highs): the least and greatest value of each component in every block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, x in _pieces(batches):
            lists = [pa.array([v.astype(np.int32)], pa.list_(pa.int32())) for v in (x.min(0), x.max(0))]
            yield pa.record_batch([pa.array([piece.column("place")[0].as_py() >> BLOCK_BITS]), *lists], ["block", "lows", "highs"])

    return rows.select("place", "vector").mapInArrow(run, "block long, lows array<int>, highs array<int>")


def _anchors(rows: DataFrame, positives: int) -> DataFrame:
    """The anchors, each with a product (``least``) that its last positive will reach: the one of its own block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, x in _pieces(batches):
            chosen = np.flatnonzero(np.asarray(piece.column("is_anchor")))
            ids, labels = np.asarray(piece.column("vec_id"))[chosen], np.asarray(piece.column("label"))[chosen]
            anywhere = np.full(len(chosen), np.inf)
            near = Wanted(x[chosen], labels, ids, -anywhere, anywhere, True)
            least = _best(near, iter([piece]), positives)[0][:, -1] if len(chosen) else anywhere
            anchors = piece.select(["place", "vec_id", "label", "vector"]).take(pa.array(chosen))
            yield pa.record_batch([*anchors.columns, pa.array(least)], [*anchors.schema.names, "least"])

    kept = rows.select("place", "vec_id", "label", "is_anchor", "vector")
    return kept.mapInArrow(run, "place long, vec_id long, label int, vector array<int>, least double")


def _search(rows: DataFrame, zones: DataFrame, wanted: Wanted, keep: int) -> DataFrame:
    """(search, rank, score, vec_id): the ``keep`` best rows for each search in ``wanted``."""
    sent = rows.sparkSession.sparkContext.broadcast(wanted)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for zone in batches:
            limits = zip(*(np.asarray(zone.column(c).flatten(), np.float64).reshape(zone.num_rows, -1) for c in ("lows", "highs")))
            some = [len(sent.value.possible(low, high, sent.value.low)) > 0 for low, high in limits]
            yield zone.select(["block"]).filter(pa.array(some, pa.bool_()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, ids = _best(sent.value, batches, keep)
        search, rank = np.nonzero(scores > -np.inf)
        yield pa.record_batch([pa.array(search), pa.array(scores[search, rank].astype(np.int64)), pa.array(ids[search, rank])],
                              ["search", "score", "vec_id"])

    blocks = stored(zones.mapInArrow(choose, "block long").distinct(), "blocks")
    n, first, last = blocks.agg(F.count("block"), F.min("block"), F.max("block")).first()
    # Whole parts of the file outside this range are skipped; inside it, rows of other blocks are.
    near = rows.where(F.col("place").between((first or 0) << BLOCK_BITS, ((last or 0) + 1) << BLOCK_BITS))
    near = near.withColumn("block", F.shiftright("place", BLOCK_BITS))
    read = near.join(F.broadcast(blocks) if n <= MOST_NUMBERS else blocks, "block", "left_semi")
    found = read.select("place", "vec_id", "label", "vector").mapInArrow(scan, "search long, score long, vec_id long")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine(vectors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """Hard negatives (anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for all anchors.

    ``vectors`` has the columns vec_id, label, vector and is_anchor.  Scores are inner products of
    floor(``scale`` * x).  An anchor's positives are its best ``positives`` other rows of the same label.  For
    each, the best ``negatives`` rows of other labels are returned that score from ``low`` to ``high`` percent of what the
    positive does.  Equal scores are ordered by id.  If there are fewer positives or negatives, all come.

    Rows without an id or label take no part, nor do vectors that are null or hold a null, NaN or infinity.  Rows that
    share an id count once, with the lowest label and vector.
    """
    spark = vectors.sparkSession
    good = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite("vector"))
    once = good.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("int").alias("label"), "vector", "is_anchor")).alias("row"))
    once = stored(once.select("vec_id", "row.label", F.coalesce("row.is_anchor", F.lit(False)).alias("is_anchor"), "row.vector"), "vectors")
    on_curve = _on_curve(once, scale).repartitionByRange("curve", "vec_id").sortWithinPartitions("curve", "vec_id")
    # Rows of a task get consecutive numbers, so the upper bits of a place name a block of neighbours.
    rows = stored(on_curve.drop("curve").select(F.monotonically_increasing_id().alias("place"), "*"), "rows")
    discard(once)
    zones, anchors = stored(_zones(rows), "zones"), stored(_anchors(rows, positives), "anchors")

    chunks = -(-anchors.count() // AT_ONCE)
    cuts = anchors.agg(F.percentile_approx("place", [i / chunks for i in range(1, chunks)], 100_000)).first()[0] if chunks > 1 else []
    edges = [-1, *sorted(set(cuts)), (1 << 63) - 1]
    out = scratch_path(spark, "negatives")
    for i, (after, upto) in enumerate(zip(edges[:-1], edges[1:])):
        table = anchors.where((F.col("place") > after) & (F.col("place") <= upto)).toArrow().combine_chunks()
        if not table.num_rows:
            continue
        ids, labels, least = (table.column(c).to_numpy() for c in ("vec_id", "label", "least"))
        x = np.asarray(table.column("vector").combine_chunks().flatten(), np.float64).reshape(len(ids), -1)
        found = _search(rows, zones, Wanted(x, labels, ids, least, np.full(len(ids), np.inf), True), positives).toArrow()
        anchor, positive, score = (found.column(c).to_numpy() for c in ("search", "vec_id", "score"))
        # Whole numbers between these shares of the positive's score.
        window = Wanted(x[anchor], labels[anchor], ids[anchor], -(-low * score // 100), high * score // 100, False)
        pairs = spark.createDataFrame(pa.table({"search": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": positive,
                                                "positive_score": score}))
        best = _search(rows, zones, window, negatives).withColumnRenamed("vec_id", "negative_id").withColumnRenamed("score", "negative_score")
        best.join(F.broadcast(pairs), "search").drop("search").write.parquet(f"{out}/chunk={i}")
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not chunks:
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(f"{out}/chunk=*")
