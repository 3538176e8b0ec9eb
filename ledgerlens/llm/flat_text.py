"""Array views of a batch of texts, so per-character work stays inside numpy.

An Arrow string column already holds all texts of a batch back to back as
UTF-8.  The helpers here find words, hash every run of k items and pick
content-defined positions over that one buffer, for all texts at once.
Hashes are 64-bit and depend only on content, never on the batch or machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_powers = {base: np.ones(1, np.uint64) for base in (_ODD, _INVERSE)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: Mixed value of every byte.
_BYTES = mix(np.arange(256, dtype=np.uint64) + np.uint64(_ODD))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64."""
    known = _powers[base]
    while len(known) <= n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    _powers[base] = known
    return known[:n + 1]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``most_bytes`` of text (one longer text is a piece of its own)."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
        start, total = 0, 0
        for i, size in enumerate(sizes):
            if i > start and total + size > most_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if len(sizes) > start:
            yield batch.slice(start)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes back to back, and the n + 1 offsets of the texts in them; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z to lower case, all else as it is."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


#: Space and the control characters tab, line feed, vertical tab, form feed and carriage return end a word.
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, and the n + 1 word offsets of the texts.

    A word is a run of bytes that are not separators and lie in one text.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~separators[data]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[firsts] = inside[firsts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    lasts = firsts[firsts > 0] - 1
    ends[lasts] = inside[lasts]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def running(values: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` and ``run_hashes`` give the hash of any run of ``values``."""
    out = np.zeros(len(values) + 1, np.uint64)
    mixed = _BYTES[values] if values.dtype == np.uint8 else mix(values.astype(np.uint64) + np.uint64(_ODD))
    np.cumsum(mixed * powers(_ODD, len(values))[:-1], out=out[1:])
    return out


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Content hashes of the runs [start, end) of the values behind ``sums``."""
    spread = (sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts]
    return mix(spread + (np.asarray(ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))


def run_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """Content hashes of all runs of ``size`` values behind ``sums``, as ``span_hash`` gives them."""
    spread = (sums[size:] - sums[:-size]) * powers(_INVERSE, len(sums))[:len(sums) - size]
    return mix(spread + np.uint64(size * 0xD6E8FEB86659FD93 % (1 << 64)))


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """For each full window of ``width`` values, the position of the lowest by its upper half, the first among equals."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    # The lower half of each value makes way for its position, so that one minimum finds both.
    best, size = (values & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(values), dtype=np.uint64), 1
    while size < width:  # windows double until one more, overlapping step completes them
        step = min(size, width - size)
        best = np.minimum(best[step:], best[:len(best) - step])
        size += step
    return (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
