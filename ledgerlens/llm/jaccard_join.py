"""Exact Jaccard join of texts on word n-grams, in metric space.

The distance 1 - |x & y| / |x | y| obeys the triangle inequality, but unrelated
texts all lie at distance 1 from each other, where pivots tell nothing.  The
join therefore goes down in steps, none of which can lose a link:

1. Texts with equal n-gram sets become one.
2. Regions: n-grams are dealt out to classes by their hash, a few more classes than linked texts can have
   differences.  So linked texts agree on all n-grams of some class, and that class with its content names a
   region which both are in.  Passages that many texts share don't bring them together, since each class also
   draws on the rest of a text.
3. In each region the text that meets most others is the pivot, and all others are compared with it.  Those linked to it
   are connected through it and need no links between them.  If others remain, they fall into rings around
   the pivot.  A text also visits the next ring if, by the triangle inequality, a text linked to it
   may be there.  Every ring is a smaller region with a new pivot, until few enough texts are left to be compared directly.
   Texts linked to one pivot don't count for that: they are compared with the others only, however many they are.
4. Each comparison that sizes and sketches don't rule out is made on the whole sets.

Distances to pivots are taken between sketches: how many n-grams fall into each of 64
hash classes.  The summed difference of two sketches is a metric too, and never exceeds the
number of n-grams that only one text has.  Texts that share most of their n-grams, yet too few for a link, pass this test.
Finer sketches, one bit for each of 1024 classes, rule out most of them before whole sets are moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import flat_text
from ledgerlens.llm.passages import discard, stored
from ledgerlens.operators.graph import component_labels

#: Hash classes of a sketch, and the most that one counts.  Cut counts never differ by more than whole ones.
SKETCH, MOST = 64, 32_767
#: Hash classes of a fine sketch, which only tells whether a class holds an odd number of n-grams.
FINE = 1024
#: Regions of so many texts are compared in one piece; those with more unsettled texts are divided so many times at most, and
#: then compared in pieces.
SMALL_REGION, DIVISIONS = 1024, 8
#: Names of regions are counted in so many shares.
SHARES = 4
#: So many keys of eight bytes may be sent to every task.
MOST_KEYS = 4_000_000
#: Texts of small regions that one task looks at together.
TOGETHER = 20_000


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words, or of all words if it has fewer."""
    data, offsets = flat_text.utf8(texts)
    data = flat_text.lower_ascii(data)
    starts, ends, firsts = flat_text.words(data, offsets)
    sums = flat_text.running(flat_text.span_hash(flat_text.running(data), starts, ends))
    hashes = flat_text.run_hashes(sums, size) if len(starts) >= size else np.zeros(0, np.uint64)
    for first, last in zip(firsts[:-1], firsts[1:], strict=True):
        if last - first >= size:
            yield np.unique(hashes[first:last - size + 1])
        else:
            yield flat_text.span_hash(sums, np.array([first]), np.array([last]))[:last - first]


def gram_sets(documents: DataFrame, size: int) -> DataFrame:
    """(doc_id, grams): the distinct n-gram hashes of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in flat_text.slices(batches):
            grams = [g.view(np.int64) for g in _sets(part.column("text"), size)]
            lengths = np.cumsum([0, *map(len, grams)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate(grams)))
            yield pa.record_batch([part.column("doc_id"), lists], ["doc_id", "grams"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, grams array<long>")


def _differences(n: np.ndarray, percent: int) -> np.ndarray:
    """The most n-grams by which a set of ``n`` can differ from a linked one that isn't smaller."""
    return n * (100 - percent) // percent


def _classes(differences: np.ndarray) -> np.ndarray:
    """How many classes to use for so many differences: more than those, with a margin for classes that stay empty.

    There are only two numbers of classes for each power of two, so that texts of similar sizes mostly use the same.
    """
    least = (differences + 1) * 1.05 + 3
    power = 2 ** np.ceil(np.log2(least)).astype(np.int64)
    return np.where(power * 3 // 4 >= least, power * 3 // 4, power)


def region_names(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of the regions of all ``sets`` (sorted hashes) back to back, and how many each set has."""
    n = np.array([len(s) for s in sets], np.int64)
    grams, owner = np.concatenate([*sets, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(n)), n)
    sums, upper = flat_text.running(grams), (grams >> np.uint64(32)).astype(np.int64)
    # The smaller of two linked texts decides the classes, so a text uses all from those of the smallest it can be linked to.
    most_classes, classes = _classes(_differences(n, percent)), _classes(_differences(-(-percent * n // 100), percent))
    names, owners = [], []
    while True:
        used = (n > 0) & (classes <= most_classes)
        place = np.flatnonzero(used[owner])
        if not len(place):
            break
        of, which = owner[place], upper[place] * classes[owner[place]] >> 32
        first = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (which[1:] != which[:-1])])
        starts, ends = place[first], place[np.r_[first[1:], len(place)] - 1] + 1
        salt = flat_text.mix(classes.astype(np.uint64))
        names.append(flat_text.span_hash(sums, starts, ends) ^ salt[of[first]])
        owners.append(of[first])
        # With too few classes in use, all of them may differ.  Such texts share one of their first n-grams instead.
        most = np.minimum(_differences(n, percent), ((classes - 3) / 1.05).astype(np.int64) - 1)
        for i in np.flatnonzero(used & (np.bincount(of[first], minlength=len(n)) <= most)):
            names.append(flat_text.mix(sets[i][:n[i] - -(-percent * n[i] // 100) + 1]) ^ salt[i])
            owners.append(np.full(len(names[-1]), i))
        classes = np.where(classes & (classes - 1), classes * 4 // 3, classes * 3 // 2)
    owners = np.concatenate([*owners, np.zeros(0, np.int64)])
    order = np.argsort(owners, kind="stable")
    return np.concatenate([*names, np.zeros(0, np.uint64)])[order], np.bincount(owners, minlength=len(n))


def _odd_classes(grams: np.ndarray) -> np.ndarray:
    """One bit for each of the FINE hash classes, in words of 64: whether ``grams`` has an odd number there."""
    odd = np.bincount((grams >> np.uint64(20)).astype(np.int64) % FINE, minlength=FINE) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _profiles(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, digest, regions, sketch, odd) of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in flat_text.slices(batches):
            sets = list(_sets(part.column("text"), size))
            names, counts = region_names(sets, percent)
            regions = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]).astype(np.int32)), pa.array(names.view(np.int64)))
            digests = [hashlib.blake2b(grams.tobytes(), digest_size=16).digest() for grams in sets]
            sketches = [np.bincount((grams >> np.uint64(7)).astype(np.int64) % SKETCH, minlength=SKETCH).clip(max=MOST) for grams in sets]
            yield pa.record_batch([part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()), regions,
                                   pa.array([s.astype(np.int16) for s in sketches], pa.list_(pa.int16())),
                                   pa.array([_odd_classes(grams) for grams in sets], pa.list_(pa.int64()))],
                                  ["doc_id", "n_shingles", "digest", "regions", "sketch", "odd"])

    return documents.mapInArrow(run, "doc_id long, n_shingles long, digest binary, regions array<long>, sketch array<smallint>, odd array<long>")


def _apart(a: Column, b: Column) -> Column:
    """Distance of two sketches, at most the number of n-grams in one text only."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.abs(x - y)), F.lit(0), lambda s, d: s + d)


def _odd_apart(a: Column, b: Column) -> Column:
    """In how many classes two fine sketches differ, at most the number of n-grams in one text only."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, d: s + d)


def _near(n: Column, m: Column, apart: Column, percent: int) -> Column:
    """What sizes and sketches say about sets of ``n`` and ``m``: false only if they can't be linked."""
    # |x ^ y| <= (100 - p) / (100 + p) * (|x| + |y|) is the threshold, written for the symmetric difference.
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * apart <= (100 - percent) * (n + m))


def _possible_pairs(table: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs in one region that sizes, sketches and what lies behind them don't rule out."""
    n, done, piece = (table.column(c).to_numpy() for c in ("n_shingles", "done", "piece"))
    order = np.argsort(n, kind="stable")
    n, done, piece = n[order], done[order], piece[order]
    sketch = np.asarray(table.column("sketch").combine_chunks().flatten()).reshape(len(n), SKETCH)[order]
    odd = np.asarray(table.column("odd").combine_chunks().flatten()).reshape(len(n), FINE // 64)[order]
    several = piece.min() != piece.max()  # texts of one piece meet in a region of their own
    found = []
    for i in range(len(n) - 1):
        last = np.searchsorted(n, n[i] * 100 // percent, "right")  # linked sets are of similar size
        there = np.arange(i + 1, last)
        there = there[(done[there] & done[i] == 0) & ((piece[there] != piece[i]) | (not several))]
        apart = np.abs(sketch[there] - sketch[i]).sum(1, dtype=np.int64)
        there = there[(100 + percent) * apart <= (100 - percent) * (n[there] + n[i])]
        apart = np.bitwise_count(odd[there] ^ odd[i]).sum(1, dtype=np.int64)
        there = there[(100 + percent) * apart <= (100 - percent) * (n[there] + n[i])]
        found.append((np.full(len(there), i), there))
    return tuple(order[np.concatenate(side)] for side in zip(*found))


def _meetings(cells: DataFrame) -> DataFrame:
    """The rows of ``cells``, each with the ``piece`` of its cell that it is in and every ``region`` where it meets others.

    A cell of more than SMALL_REGION ``texts`` is cut into pieces, and two pieces make a region, so no region holds more than two.
    Its ``settled`` texts have the bit ``behind`` in common and needn't meet each other: they meet the others only.
    """
    small = F.col("texts") <= SMALL_REGION
    bodies = F.when(small, 0).otherwise(F.ceil(F.col("settled") / SMALL_REGION))
    pieces = bodies + F.when(small, 1).otherwise(F.ceil((F.col("texts") - F.col("settled")) / SMALL_REGION))
    settled = ~small & (F.col("done").bitwiseAND(F.col("behind")) != 0)
    draw = F.xxhash64("doc_id")
    piece = F.when(settled, F.pmod(draw, bodies)).otherwise(bodies + F.pmod(draw, pieces - bodies))
    rows = cells.select("*", piece.alias("piece"), F.explode(F.sequence(F.when(settled, bodies).otherwise(0), pieces - 1)).alias("other"))
    return rows.withColumn("region", F.xxhash64("cell", F.least("piece", "other"), F.greatest("piece", "other")))


def _direct_pairs(cells: DataFrame, percent: int) -> DataFrame:
    """(a, b): the pairs within each of the ``cells`` that may be linked."""
    rows = _meetings(cells)
    tasks = cells.count() // TOGETHER + 1

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("region")
        region, ids = table.column("region").to_numpy(), table.column("doc_id").to_numpy()
        cuts = np.flatnonzero(np.r_[True, region[1:] != region[:-1], True])
        pairs = [(a, _possible_pairs(table.slice(a, b - a), percent)) for a, b in zip(cuts[:-1], cuts[1:]) if b - a > 1]
        one, two = (np.concatenate([ids[:0], *[ids[a + pair[side]] for a, pair in pairs]]) for side in (0, 1))
        return pa.table({"a": np.minimum(one, two), "b": np.maximum(one, two)})

    kept = rows.select("region", "doc_id", "n_shingles", "sketch", "odd", "done", "piece", F.pmod(F.xxhash64("region"), F.lit(tasks)).alias("task"))
    return kept.groupBy("task").applyInArrow(run, "a long, b long")


def _linked(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The distinct ``pairs`` (a, b) whose whole sets are similar enough."""
    pairs = stored(pairs.distinct(), "pairs")
    # Most texts are in no pair.  Sets take more room than texts, so they are made here, for those in pairs, and not kept.
    paired = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired")
    sets = gram_sets(_only(documents, paired), size).dropDuplicates(["doc_id"])
    left = sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("_x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("_y"))
    both = F.size(F.array_intersect("_x", "_y"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * both >= percent * (F.size("_x") + F.size("_y") - both)).select("a", "b"))


def _only(frame: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``frame`` whose key is in the stored, one-column ``keys``; few enough keys go to every task, so rows needn't move."""
    return frame.join(F.broadcast(keys) if keys.count() <= MOST_KEYS else keys, keys.columns[0], "left_semi")


def _members(profiles: DataFrame) -> DataFrame:
    """(cell, doc_id, n_shingles, sketch, odd, meets): texts with different sets by region, for regions that several are in.

    Of regions with the same texts, one is kept.  ``meets`` counts the regions of a text.
    """
    first = stored(profiles.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct(), "first")
    kept = _only(profiles, first)
    # Most regions hold one text.  They are counted by name alone, and one share of the names after the other, which
    # keeps little on disk at a time.
    placed = kept.select("doc_id", F.explode("regions").alias("cell"))
    shares = [stored(placed.where(F.pmod("cell", F.lit(SHARES)) == i).groupBy("cell").agg(F.count(F.lit(1)).alias("_n"))
                     .where("_n > 1").select("cell"), "shared") for i in range(SHARES)]
    met = stored(_only(placed, reduce(DataFrame.unionByName, shares)), "met")
    # Two hashes of its texts stand for a region's content.
    content = [F.bit_xor(F.xxhash64("doc_id", F.lit(i))).alias(f"_x{i}") for i in range(2)]
    different = met.groupBy("cell").agg(F.count(F.lit(1)).alias("_n"), *content).groupBy("_n", "_x0", "_x1").agg(F.min("cell").alias("cell"))
    different = stored(different.select("cell"), "cells")
    placed = stored(_only(met, different), "placed")
    central = stored(placed.groupBy("doc_id").agg(F.count(F.lit(1)).alias("meets")), "central")
    known = _only(kept.select("doc_id", "n_shingles", "sketch", "odd"), central.select("doc_id"))
    members = stored(placed.join(known.join(central, "doc_id"), "doc_id"), "members")
    for used in (first, *shares, met, different, placed, central):
        discard(used)
    return members


def links(documents: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """(src, dst): links that connect all texts which links of the full join connect.

    ``members`` says which texts are in which regions.
    Both texts of a link are the lowest ids of their sets.
    """
    # What two texts have behind them: bits for being linked to one pivot, or visiting one ring from another.
    cells = members.withColumn("done", F.lit(0).cast("long"))
    found = []
    for division in range(DIVISIONS + 1):
        fresh = F.struct(F.col("done") == 0, "meets", -F.col("doc_id"))
        pivot = F.max_by(F.struct("doc_id", "n_shingles", "sketch", "odd"), fresh).alias("p")
        # The bit that most texts of the cell have behind them, and how many those are.
        bits = [F.struct(F.count_if(F.col("done").bitwiseAND(F.lit(1 << i)) != 0).alias("settled"), F.lit(1 << i).cast("long").alias("behind"))
                for i in range(2 * division)]
        most = F.array_max(F.array(F.struct(F.lit(0).cast("long").alias("settled"), F.lit(0).cast("long").alias("behind")), *bits))
        live = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("texts"), F.max("n_shingles").alias("longest"), most.alias("_most"), pivot)
        live = stored(live.select("cell", "texts", "longest", "p", "_most.*").where("texts > greatest(settled, 1)"), "live")
        if live.isEmpty():
            break
        # Pivots come first everywhere, as they settle most regions.
        direct = F.lit(division > 0) & ((F.col("texts") - F.col("settled") <= SMALL_REGION) | F.lit(division == DIVISIONS))
        pairs = _direct_pairs(stored(cells.join(live.where(direct).select("cell", "texts", "settled", "behind"), "cell"), "few"), percent)
        around = cells.join(live.where(~direct), "cell").where(F.col("doc_id") != F.col("p.doc_id"))
        around = stored(around.withColumn("apart", _apart(F.col("sketch"), F.col("p.sketch"))), "around")
        apart = F.greatest("apart", _odd_apart(F.col("odd"), F.col("p.odd")))
        may = _near(F.col("n_shingles"), F.col("p.n_shingles"), apart, percent)
        to_pivot = around.where(may).select(F.col("doc_id").alias("a"), F.col("p.doc_id").alias("b"))
        new = stored(_linked(pairs.unionByName(to_pivot), documents, size, percent), "links")
        found.append(new)

        linked = new.select(F.col("a").alias("doc_id"), F.col("b").alias("_pivot"), F.lit(1 << 2 * division).cast("long").alias("_linked"))
        # No linked texts of a region are further apart than this.
        reach = F.col("longest") * 2 * (100 - percent) / (100 + percent)
        ring = F.floor(F.col("apart") / (2 * reach + 1))
        visits = F.col("apart") + reach >= (ring + 1) * (2 * reach + 1)
        here, there = F.struct(ring.alias("ring"), F.lit(0).cast("long").alias("bit")), F.struct(
            (ring + 1).alias("ring"), F.lit(2 << 2 * division).cast("long").alias("bit"))
        cells = stored(
            around.withColumn("_pivot", F.col("p.doc_id")).join(linked, ["doc_id", "_pivot"], "left")
            .withColumn("to", F.explode(F.when(visits, F.array(here, there)).otherwise(F.array(here))))
            .select(F.xxhash64("cell", "to.ring").alias("cell"), "doc_id", "n_shingles", "sketch", "odd", "meets",
                    F.col("done").bitwiseOR(F.coalesce("_linked", F.lit(0))).bitwiseOR(F.col("to.bit")).alias("done")), "cells")
        discard(around)
    links = found[0] if found else members.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).where("false")
    for more in found[1:]:
        links = links.unionByName(more)
    return links.select(F.col("a").alias("src"), F.col("b").alias("dst"))


def similar_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text).

    Texts are linked when ``percent`` of their distinct runs of ``size`` words
    are common to both; ``component_id`` is the lowest id that links lead to.  Texts without
    words are linked with nothing.  Rows without an id can't be named in a group: they come back with a null
    component.  Rows that repeat an id are in one group.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    wide = stored(_profiles(texts, size, percent), "profiles")
    profiles = stored(wide.select("doc_id", "n_shingles", "digest"), "sizes")
    known = profiles.where(F.col("doc_id").isNotNull())
    # Names of regions take most of the room and are of no use once texts have met in them.
    members = _members(wide.where(F.col("doc_id").isNotNull()))
    discard(wide)
    labels = component_labels(links(texts, members, size, percent))
    # Equal sets share a group, which takes the label of the set's lowest id.
    equal = known.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node"))
    grouped = equal.join(labels, "node", "left").select("digest", F.coalesce("label", "node").alias("component_id"))
    empty = profiles.where("n_shingles = 0 or doc_id is null").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (known.where("n_shingles > 0").join(stored(grouped, "groups"), "digest")
            .select("doc_id", "n_shingles", "component_id").unionByName(empty))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word runs."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"), 3, 90)
