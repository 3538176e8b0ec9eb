"""Dealing texts out to shards of nearly equal size, with all copies of a text in one shard.

Groups of equal texts are put in the order of their digests and cut into as many consecutive runs as there are shards.  The
largest run shall be as small as possible: that capacity is found by binary search, where each candidate is
checked greedily, by filling one shard after the other.  The search is repeated for what is left after each cut, so
that the last shards don't come out short.  A group that exceeds a fair share by itself gets its own shard.

Since runs follow the order of digests, a row's shard is known from its digest and the few digests at the cuts.

Spark's driver never sees the groups.  It searches a summary of bounded size: the first and last group end in each
of many equal steps.  Where an answer depends on ends within a step, that part is summarised again in finer steps,
until the cuts are exact.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.passages import discard, stored

#: Steps of a summary.
DETAIL = 1 << 16
#: Parts in which the rows of a shard are numbered side by side.
PARTS = 1024

Steps = list[tuple[int, int]]


def _summary(ends: DataFrame, parts: list[tuple[int, int, int]]) -> Steps:
    """First and last group end in every step of the ``parts`` (from, to, length of a step); two ends make two steps."""
    step = F.lit(None)
    for i, (low, high, length) in enumerate(parts):
        step = F.when(F.col("end").between(low, high), F.struct(F.lit(i), F.floor((F.col("end") - low) / length))).otherwise(step)
    near = ends.where(F.col("end").between(parts[0][0], parts[-1][1])).select("end", step.alias("step")).where("step is not null")
    rows = near.groupBy("step").agg(F.min("end"), F.max("end"), F.count("end")).collect()
    return sorted({pair for _, low, high, n in rows for pair in ([(low, high)] if n > 2 else [(low, low), (high, high)])})


def _reach(steps: Steps, limit: int, hopeful: bool) -> int:
    """The last group end up to ``limit``.  If it lies within a step, the least or (``hopeful``) greatest it can be."""
    low, high = steps[bisect_right(steps, limit, key=lambda s: s[0]) - 1]
    return high if high <= limit else limit if hopeful and low < high else low


def _fill(steps: Steps, start: int, capacity: int, shards: int, hopeful: bool) -> list[int]:
    """Where shards of ``capacity`` end if each takes as much as it can."""
    out = [start]
    for _ in range(shards):
        out.append(_reach(steps, out[-1] + capacity, hopeful))
    return out[1:]


def find_cuts(ends: DataFrame, total: int, shards: int, detail: int = DETAIL) -> list[int]:
    """The ``shards`` - 1 positions that cut groups with the given ``ends`` into runs whose largest is as small as possible."""
    steps = [(0, 0), *_summary(ends, [(1, total, -(-total // detail))])]
    cuts = [0]
    while len(cuts) < shards:
        start, left = cuts[-1], shards - len(cuts) + 1

        def smallest(hopeful: bool) -> int:
            return bisect_left(range(total - start), True,
                               key=lambda capacity: _fill(steps, start, capacity, left, hopeful)[-1] >= total)

        # The true capacity lies between these two, and the true cuts between those that they lead to.
        low, high = smallest(True), smallest(False)
        between = list(zip(_fill(steps, start, low, left, False), _fill(steps, start, high, left, True)))
        unsure = [s for s in steps if s[0] < s[1] and any(s[0] <= b and a <= s[1] for a, b in between)]
        if not unsure:
            cuts.append(between[0][0])
            continue
        parts = []
        for first, last in unsure:
            if parts and any(a <= parts[-1][1] and first <= b for a, b in between):
                parts[-1] = (parts[-1][0], last, max(parts[-1][2], last - first))
            else:
                parts.append((first, last, last - first))
        # Finer than before in any case, and as fine as the bounded summary allows.
        parts = [(a, b, max(1, min((b - a) * len(parts) // detail, widest // 2))) for a, b, widest in parts]
        outside = [s for s in steps if not any(a <= s[0] <= b for a, b, _ in parts)]
        steps = sorted({*outside, *_summary(ends, parts)})
    return cuts[1:]


def balanced_shards(documents: DataFrame, shards: int = 24, overhead: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``documents`` (doc_id, text).

    ``size`` is the text's length in UTF-8 plus ``overhead`` bytes; a null text is like an empty one.  ``slot`` numbers the
    rows of a shard from 0 without gaps, in an order that mixes them.  Repeated rows each get a slot.  With fewer groups than
    shards, some shards stay empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("digest"))
    rows = stored(rows, "sizes")
    groups = stored(rows.groupBy("digest").agg(F.sum("size").alias("size")), "groups")
    total = groups.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    alone = []
    for digest, size in groups.orderBy(F.desc("size"), "digest").limit(shards).collect():
        if size * (shards - len(alone)) <= total:
            break
        alone.append(digest)
        total -= size

    # Running sums: within ranges of digests first, then over the ranges.
    others = groups.where(~F.col("digest").isin(alone)).withColumn("range", F.substring("digest", 1, 3))
    before = others.groupBy("range").agg(F.sum("size").alias("size"))
    before = before.select("range", (F.sum("size").over(Window.orderBy("range")) - F.col("size")).alias("before"))
    within = F.sum("size").over(Window.partitionBy("range").orderBy("digest"))
    ends = stored(others.withColumn("within", within).join(F.broadcast(before), "range")
                  .select("digest", (F.col("before") + F.col("within")).alias("end")), "ends")
    cuts = find_cuts(ends, total, shards - len(alone)) if total else []
    at = {end: digest for digest, end in ends.where(F.col("end").isin(cuts)).collect()}
    last = F.array(*[F.lit(at.get(c, "")) for c in cuts]).cast("array<string>")
    shard = F.size(F.filter(last, lambda digest: digest < F.col("digest")))
    for i, digest in enumerate(alone):
        shard = F.when(F.col("digest") == digest, F.lit(shards - len(alone) + i)).otherwise(shard)
    discard(groups)
    discard(ends)

    placed = rows.select("*", shard.alias("shard"), F.pmod(F.xxhash64("doc_id", "digest"), F.lit(PARTS)).cast("int").alias("part"))
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select("shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("first"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "digest"))
    return (placed.withColumn("number", number).join(F.broadcast(counts), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("number") - 1).alias("slot")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards with nearly the same number of bytes."""
    placed = balanced_shards(spark.read.parquet(f"{root}/documents.parquet"))
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
