"""Operators on embeddings and the dealing out of texts against brute force, on rows made up for the test."""

import hashlib
import random
import zlib
from bisect import bisect_left

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import balanced_shards, hard_negatives, vector_codes

ROWS = "vec_id long, label int, embedding array<float>, code string"


def vectors(rng, n, size=8):
    """Vectors in clusters, in which ties are common, with odd rows among them."""
    centres = rng.normal(size=(9, size)) / 3
    out = [(i, int(c), [float(x) for x in np.float32((centres[c] + rng.normal(size=size) / 30).round(2))], "x")
           for i, c in enumerate(rng.integers(0, 9, n))]
    odd = [None, [], [float("nan")] * size, [0.5] * (size - 1) + [float("inf")], [None] + [0.5] * (size - 1)]
    return out + [(n + i, 1, v, "x") for i, v in enumerate(odd)] + [(n + 9, None, out[0][2], "x"), (n + 10, 4, out[0][2], None)]


def clean(rows):
    return sorted((r for r in rows if r[2] and all(x is not None and np.isfinite(x) for x in r[2])), key=lambda r: r[0])


@pytest.mark.parametrize("n", [1, 40, 2500])
def test_vector_codes_equal_plain_k_means(spark, tmp_path, n):
    rows = vectors(np.random.default_rng(n), n)
    spark.createDataFrame(rows, ROWS).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    kept = clean(rows)
    x = np.floor(np.array([r[2] for r in kept], np.float32).astype(float) * 1024).astype(int)
    codes, error, books = [], 0, []
    for part in np.split(x, 4, axis=1):
        book = part[:256].copy()
        for last in (False, False, False, False, True):
            distances = ((part[:, None] - book) ** 2).sum(2)
            own = distances.argmin(1)
            for entry in set(own) if not last else ():
                book[entry] = part[own == entry].sum(0) // (own == entry).sum()
        codes.append(own)
        error = error + distances.min(1)
        books.append(book)
    by_label = {label: sum(int(e) for r, e in zip(kept, error) if r[1] == label) for label in {r[1] for r in kept}}
    digest = hashlib.sha256(",".join(str(v) for book in books for v in book.ravel()).encode()).hexdigest()
    expected = {r[0]: ("".join(f"{c[i]:02x}" for c in codes), int(error[i]), by_label[r[1]], digest) for i, r in enumerate(kept)}
    assert {r[0]: tuple(r)[1:] for r in vector_codes.vector_codes(spark, str(tmp_path)).collect()} == expected


def test_bounds_spare_distances_and_stay_below_them():
    rng = np.random.default_rng(1)
    rows = np.floor(np.concatenate([rng.normal(size=(300, 4)) * 20 + c for c in range(0, 40_000, 1000)]))
    history = [rows[::len(rows) // 64][:64] + 5]
    own, bounds, since = np.zeros(len(rows), int), np.zeros((len(rows), 4)), np.zeros((len(rows), 4), int)
    for _ in range(4):
        best = vector_codes.reassign(rows, history, own, bounds, since)
        distances = ((rows[:, None] - history[-1]) ** 2).sum(2)
        assert (own == distances.argmin(1)).all() and (best == distances.min(1)).all()
        distances[np.arange(len(rows)), own] = np.inf
        drift = np.array([np.sqrt(((history[-1] - old) ** 2).sum(1)) for old in history]).reshape(len(history), 4, 16).max(2)
        assert (bounds - drift[since, np.arange(4)] <= np.sqrt(distances.reshape(-1, 4, 16).min(2))).all()
        history.append(np.array([rows[own == e].mean(0).round() if (own == e).any() else history[-1][e] for e in range(64)]))
    assert (since < 3).mean() > 0.5


def test_no_vectors_no_codes(spark, tmp_path):
    spark.createDataFrame([(1, 1, None, "x")], ROWS).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.vector_codes(spark, str(tmp_path)).collect() == []


def best_negatives(rows, anchors, positives, negatives):
    kept = [r for r in clean(rows) if r[1] is not None]
    x = np.floor(np.array([r[2] for r in kept], np.float32).astype(float) * 256).astype(int)
    out = set()
    for a in [i for i, r in enumerate(kept) if r[0] in anchors]:
        scores = x @ x[a]
        order = sorted(range(len(kept)), key=lambda i: (-scores[i], kept[i][0]))
        for p in [i for i in order if kept[i][1] == kept[a][1] and i != a][:positives]:
            fit = [i for i in order if kept[i][1] != kept[a][1] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out |= {(kept[a][0], kept[p][0], rank, kept[i][0], int(scores[p]), int(scores[i]))
                    for rank, i in enumerate(fit[:negatives], 1)}
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    rows = vectors(np.random.default_rng(2), 3000)
    rows += rows[:40]  # repeated rows count once
    anchors = {r[0] for r in rows if r[0] % 90 == 0} | {rows[-41][0]}
    monkeypatch.setattr(hard_negatives, "AT_ONCE", 10)  # several chunks of anchors
    frame = spark.createDataFrame(rows, ROWS).repartition(4).withColumnRenamed("embedding", "vector")
    found = hard_negatives.mine(frame.withColumn("is_anchor", F.col("vec_id").isin(anchors)))
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    result = [tuple(r) for r in found.select(columns).collect()]
    assert len(set(result)) == len(result) > 100
    assert set(result) == best_negatives(rows[:-40], anchors, 5, 3)


def test_no_anchor_no_negatives(spark):
    frame = spark.createDataFrame([(1, 1, [1.0], False), (2, 1, [1.0], None)], "vec_id long, label int, vector array<float>, is_anchor boolean")
    assert hard_negatives.mine(frame).collect() == []
    assert hard_negatives.mine(frame.where("false")).collect() == []


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (5, 2)])
def test_curve_visits_neighbours(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
    places = hard_negatives.curve_positions(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1) == 1).all()


def test_zone_limits_leave_out_far_blocks():
    x = np.array([[10.0, 0.0], [0.0, 10.0]])
    wanted = hard_negatives.Wanted(x, np.zeros(2), np.zeros(2), np.full(2, 50.0), np.full(2, 90.0), True)
    low, high = np.array([6.0, -3.0]), np.array([8.0, 3.0])
    assert list(wanted.possible(low, high, wanted.low)) == [0]
    assert list(wanted.possible(low + 9, high + 9, wanted.low)) == [1]


def greedy(sizes, capacity):
    """Runs that greedy filling needs."""
    runs, filled = 1, 0
    for size in sizes:
        if size > capacity:
            return 10 ** 9
        runs, filled = (runs + 1, size) if filled + size > capacity else (runs, filled + size)
    return runs


@pytest.mark.parametrize("seed, groups, shards", [(1, 3, 5), (2, 40, 7), (3, 3000, 5), (4, 3000, 7)])
def test_cuts_have_the_smallest_capacity(spark, seed, groups, shards):
    rng = random.Random(seed)
    sizes = [rng.choice([1, rng.randint(1, 50), rng.randint(1, 1000)]) for _ in range(groups)]
    ends = np.cumsum(sizes)
    frame = spark.createDataFrame([(int(e),) for e in ends], "end long")
    found = balanced_shards.find_cuts(frame, int(ends[-1]), shards, detail=16)
    rest, expected = sizes, []
    for left in range(shards, 1, -1):
        capacity = bisect_left(range(sum(rest) + 1), True, key=lambda c: greedy(rest, c) <= left) if rest else 0
        taken = int(np.searchsorted(np.cumsum(rest), capacity, "right"))
        expected.append((expected or [0])[-1] + sum(rest[:taken]))
        rest = rest[taken:]
    assert found == expected


def test_shards_keep_copies_together(spark, tmp_path):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abé中 ", k=rng.randrange(200))) for _ in range(900)]
    texts += texts[:200] + ["copied text " * 9] * 700 + ["", None, None]
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)] + [(3, texts[3], "x", 7), (None, "abc", None, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, shard string, slot int").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    found = balanced_shards.document_shards(spark, str(tmp_path)).collect()
    expected = sorted((str(i), len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _, _ in rows)
    assert sorted((str(r["doc_id"]), r["size"], r["text_crc32"]) for r in found) == expected
    assert all(len({r["shard"] for r in found if r["text_crc32"] == c}) == 1 for c in {r["text_crc32"] for r in found})
    sizes = [sum(r["size"] for r in found if r["shard"] == s) for s in range(24)]
    copied = sizes.pop()  # larger than a fair share, so alone in the last shard
    assert copied == 700 * 116
    assert max(sizes) - min(sizes) < 800  # the largest other group
    for shard in range(24):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_fewer_texts_than_shards(spark):
    frame = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert len({r["shard"] for r in balanced_shards.balanced_shards(frame).collect()}) == 2
    assert balanced_shards.balanced_shards(frame.where("false")).collect() == []
