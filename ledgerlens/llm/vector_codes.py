"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learnt by k-means in whole numbers, so results don't depend on how rows are dealt out.
Most distances are never computed.  For each group of entries, a part keeps a lower bound of its
distance to all of them and the round in which that bound was measured.  All codebooks so far are
retained, so a bound need only shrink by how far its entries have moved in a straight line since that round.  This
net displacement is the norm of a sum of steps; adding up the norms of the steps would allow for more.  Only
groups whose bound no longer exceeds the distance to the part's present entry are scanned again.

Each round is one pass over the rows, written to shared storage.  Only codebooks and their sums go
through Spark's driver: a few hundred short rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.passages import discard, stored
from ledgerlens.llm.vectors import is_finite, whole_components

#: Entries that share one bound.
GROUP = 16
#: Bounds are kept in single precision and lowered by more than it rounds.
_LESS = 1 - 1e-6
_STATE = "entries array<short>, bounds array<float>, since array<byte>, error long"


def _squared(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all entries."""
    return (rows ** 2).sum(1)[:, None] - 2 * rows @ entries.T + (entries ** 2).sum(1)


def _others(distances: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Bound of a scanned group: the least distance to an entry other than ``own`` (its place there, or none)."""
    distances = distances.copy()
    inside = np.flatnonzero((own >= 0) & (own < distances.shape[1]))
    distances[inside, own[inside]] = np.inf
    return np.sqrt(distances.min(1)) * _LESS


def reassign(rows: np.ndarray, history: list[np.ndarray], own: np.ndarray, bounds: np.ndarray, since: np.ndarray
             ) -> np.ndarray:
    """Give every row of one part its nearest entry of the last codebook in ``history``, the lowest among equals.

    ``own``, ``bounds`` and ``since`` (row; row and group; row and group) are brought up to date.  Returns squared
    distances.  In the first round all bounds are 0, so that every group is scanned.
    """
    now, book = len(history) - 1, history[-1]
    before = own.copy()
    best = ((rows - book[own]) ** 2).sum(1)
    kept, moved = best.copy(), np.array([np.sqrt(((book - old) ** 2).sum(1)) for old in history])
    stale, scanned = [], []
    for g, first in enumerate(range(0, len(book), GROUP)):
        drift = moved[:, first:first + GROUP].max(1)[since[:, g]]
        again = np.flatnonzero(bounds[:, g] - drift * (2 - _LESS) <= np.sqrt(kept))
        distances = _squared(rows[again], book[first:first + GROUP])
        nearest = distances.argmin(1)
        least, entry = distances[np.arange(len(again)), nearest], nearest + first
        wins = (least < best[again]) | (least == best[again]) & (entry < own[again])
        own[again[wins]], best[again[wins]] = entry[wins], least[wins]
        stale.append(drift)
        scanned.append((again, distances))
    for g, (again, distances) in enumerate(scanned):
        # An entry that a row has left counts among the others of its group from now on.
        left = np.flatnonzero((before != own) & (before // GROUP == g))
        bounds[left, g] = np.minimum(bounds[left, g] - stale[g][left] * (2 - _LESS), np.sqrt(kept[left])) * _LESS
        since[left, g] = now
        bounds[again, g], since[again, g] = _others(distances, own[again] - g * GROUP), now
    return best


def _assign(rows: DataFrame, history: list[np.ndarray], scale: int) -> DataFrame:
    """``rows`` with the entries, bounds and errors that the last of the codebooks ``history`` (part, entry, position) gives."""
    schema = rows.select("vec_id", "label", "vector").schema
    parts, size = history[0].shape[:2]
    groups = -(-size // GROUP)
    first = "entries" not in rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, n = whole_components(batch.column("vector"), scale), batch.num_rows
            cut = values.reshape(n, parts, -1)

            def state(name: str, kind: type, *shape: int) -> np.ndarray:
                if first:
                    return np.zeros((parts, n, *shape), kind)
                return np.moveaxis(np.array(batch.column(name).flatten(), kind).reshape(n, parts, *shape), 0, 1).copy()

            own, bounds, since = state("entries", np.int64), state("bounds", np.float64, groups), state("since", np.int64, groups)
            error = sum(reassign(cut[:, p], [book[p] for book in history], own[p], bounds[p], since[p]) for p in range(parts))

            def lists(values: np.ndarray, kind: type) -> pa.Array:
                values = np.moveaxis(values, 1, 0).reshape(n, -1).astype(kind)
                return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))

            yield pa.record_batch([*(batch.column(c) for c in schema.names), lists(own, np.int16), lists(bounds, np.float32),
                                   lists(since, np.int8), pa.array(error.astype(np.int64))],
                                  [*schema.names, "entries", "bounds", "since", "error"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    return rows.mapInArrow(run, f"{kinds}, {_STATE}")


def _means(assigned: DataFrame, book: np.ndarray, scale: int) -> np.ndarray:
    """The next codebook: entries move to the rounded-down mean of their parts; those without parts stay."""
    parts, size, width = book.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * size, width), np.int64), np.zeros(parts * size, np.int64)
        for batch in batches:
            values = whole_components(batch.column("vector"), scale).reshape(-1, width).astype(np.int64)
            place = np.asarray(batch.column("entries").flatten(), np.int64) + np.tile(np.arange(parts) * size, batch.num_rows)
            np.add.at(sums, place, values)
            counts += np.bincount(place, minlength=parts * size)
        used = np.flatnonzero(counts)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1, dtype=np.int32) * width), pa.array(sums[used].ravel()))
        yield pa.record_batch([pa.array(used), pa.array(counts[used]), lists], ["place", "n", "sums"])

    some = assigned.select("vector", "entries").mapInArrow(run, "place long, n long, sums array<long>")
    total = some.groupBy("place").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    out = book.reshape(-1, width).copy()
    for place, n, sums in total.collect():
        out[place] = np.array(sums, np.int64) // n
    return out.reshape(book.shape)


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
             ) -> tuple[DataFrame, np.ndarray]:
    """Codes for ``vectors`` (vec_id, label, vector), and the codebooks (part, entry, position) they refer to.

    The codes are rows (vec_id, label, entries, error): one entry number for each of the ``parts`` of a vector, and the
    squared distance between the vector and what its code stands for, in units of 1 / ``scale``.  Codebooks start as the vectors
    with the lowest ids and are improved ``rounds`` times.  Vectors that are null or hold a null, NaN or infinity are left out.
    Repeated rows each count.  Rows without an id come last in the order of ids.  Without any vector there are no codebooks.
    """
    rows = vectors.select("vec_id", "label", "vector").where(is_finite("vector"))
    start = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    if not start.num_rows:
        return rows.select("vec_id", "label", F.lit(None).cast("array<short>").alias("entries"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0))
    seeds = whole_components(start.column("vector").combine_chunks(), scale)
    if seeds.shape[1] % parts:
        raise ValueError(f"vectors of {seeds.shape[1]} components can't be cut into {parts} equal parts")
    history = [seeds.reshape(len(seeds), parts, -1).swapaxes(0, 1).copy()]
    assigned = stored(_assign(rows, history, scale), "codes")
    for _ in range(rounds):
        history.append(_means(assigned, history[-1], scale))
        before, assigned = assigned, stored(_assign(assigned, history, scale), "codes")
        discard(before)
    return assigned.select("vec_id", "label", "entries", "error"), history[-1].astype(np.int64)


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte codes of all embeddings, with their errors and a digest of the codebooks."""
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    codes, books = compress(table.withColumnRenamed("embedding", "vector"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    code = F.concat_ws("", F.transform("entries", lambda e: F.lower(F.lpad(F.hex(e), 2, "0"))))
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
