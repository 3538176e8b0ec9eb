"""SimHash fingerprints of texts, and search for those that differ in few bits.

Every word votes on each of 64 bits with its hash, for or against, with more weight
the longer it is; the signs of the sums are the fingerprint.  To find fingerprints
within a Hamming radius, the bits are cut into more blocks than may differ.
Some blocks must then agree entirely, so one table is kept for each choice of agreeing blocks, and equal
keys in any table are compared bit by bit.

Everything runs as DataFrame functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.passages import stored

BITS = 64
_HALVES = 0x0000000100000001
WORD_BREAK = "[ \t-\r]+"


def with_fingerprints(texts: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """One row for each of the ``keys``, with the fingerprint (long) of each text column in ``columns`` under its new name.

    Null texts and texts without words have fingerprint 0.  Rows with equal keys must have equal texts, and are returned once;
    without an id among the keys, add one first if each row shall come back.
    """
    kinds = F.array(*[F.struct(F.lit(i).alias("part"), F.coalesce(F.col(c), F.lit("")).alias("text"))
                      for i, c in enumerate(columns)])
    parts = texts.select(*keys, F.explode(kinds).alias("_t")).select(*keys, "_t.part", F.lower("_t.text").alias("_text"))
    words = parts.select(*keys, "part", F.explode(F.split("_text", WORD_BREAK)).alias("_word"))
    # Two bits share one sum, 32 bits apart, which leaves room for the votes of any text.
    weight = F.least(F.length("_word"), F.lit(10)).cast("long")
    votes = words.select(*keys, "part", F.xxhash64("_word").alias("_h"), weight.alias("_w"))
    sums = [F.sum(F.shiftright("_h", i).bitwiseAND(F.lit(_HALVES)) * F.col("_w")).alias(f"_b{i}") for i in range(32)]
    summed = votes.groupBy(*keys, "part").agg(F.sum("_w").alias("_all"), *sums)
    bits = F.lit(0).cast("long")
    for i in range(32):
        low, high = F.col(f"_b{i}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"_b{i}", 32)
        for votes_for, bit in ((low, i), (high, i + 32)):
            one = F.lit(1 << bit if bit < 63 else -(1 << 63)).cast("long")
            bits = bits.bitwiseOR(F.when(2 * votes_for > F.col("_all"), one).otherwise(F.lit(0).cast("long")))
    each = summed.select(*keys, "part", bits.alias("_bits"))
    return each.groupBy(*keys).agg(*[F.max(F.when(F.col("part") == i, F.col("_bits"))).alias(name)
                                     for i, name in enumerate(columns.values())])


def likeness(a: str, b: str) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / BITS


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """(query, found, distance): all pairs of different fingerprints at most ``radius`` bits apart.

    Both frames hold a column ``fingerprint``; nulls match nothing and repeated fingerprints count once, so join the
    result back to name texts.  More ``blocks`` mean more tables with longer keys.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError("there must be more blocks than bits that may differ")
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def tables(frame: DataFrame, name: str) -> DataFrame:
        distinct = frame.where("fingerprint is not null").select(F.col("fingerprint").alias(name)).distinct()
        keys = F.array(*[F.col(name).bitwiseAND(F.lit(m).cast("long")) for m in signed])
        return distinct.select(name, F.posexplode(keys).alias("table", "key"))

    apart = F.bit_count(F.col("query").bitwiseXOR(F.col("found")))
    return (tables(queries, "query").join(tables(fingerprints, "found"), ["table", "key"])
            .where((F.col("query") != F.col("found")) & (apart <= radius))
            .select("query", "found", apart.alias("distance")).distinct())


def near_documents(prints: DataFrame, chosen: Column, radius: int = 3) -> DataFrame:
    """(fingerprint, near): for the fingerprints of ``chosen`` rows, how many other rows lie within ``radius`` bits.

    ``prints`` has one row for each text with its ``fingerprint``.  Texts with equal fingerprints are counted first,
    so copies are never paired with each other.
    """
    counts = stored(prints.where("fingerprint is not null").groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("texts"), F.max(chosen).alias("chosen")), "fingerprints")
    queries = counts.where("chosen")
    pairs = within_radius(queries, counts, radius).join(counts.select(F.col("fingerprint").alias("found"), "texts"), "found")
    others = pairs.groupBy(F.col("query").alias("fingerprint")).agg(F.sum("texts").alias("_others"))
    return queries.join(others, "fingerprint", "left").select("fingerprint", (F.col("texts") - 1 + F.coalesce("_others", F.lit(0))).alias("near"))


def with_next(texts: DataFrame, ranges: int) -> DataFrame:
    """Adds ``next_id`` and ``next_text``: those of the next lower doc_id, and after the last those of the first.

    Rows are dealt out by ``ranges`` of ids, and the first row of a range also visits the range before it.
    """
    cuts = texts.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()[0]
    cuts = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts or []))]).cast("array<long>")
    placed = texts.withColumn("_range", F.size(F.filter(cuts, lambda c: F.col("doc_id") > c)))
    tops = sorted((r["_range"], r["top"]) for r in placed.where("doc_id is not null").groupBy("_range").agg(F.max("doc_id").alias("top")).collect())
    visits = [(tops[i][1], tops[i + 1][0]) for i in range(len(tops) - 1)]
    if tops:
        visits.append((tops[-1][1], tops[0][0]))  # the highest id follows the lowest
    to = F.element_at(F.map_from_arrays(F.array(*[F.lit(top).cast("long") for top, _ in visits]),
                                        F.array(*[F.lit(where) for _, where in visits])),
                      F.col("doc_id")) if visits else F.lit(None).cast("int")
    own = F.struct(F.col("_range").alias("_to"), F.lit(False).alias("_guest"))
    guest = F.when(to.isNotNull(), F.array(own, F.struct(to.alias("_to"), F.lit(True).alias("_guest"))))
    dealt = placed.select(*texts.columns, F.explode(F.coalesce(guest, F.array(own))).alias("_at")).select(*texts.columns, "_at.*")
    # Both come from one window over plain columns, so texts are moved and sorted once.
    order = Window.partitionBy("_to").orderBy("_guest", F.desc("doc_id"), "text")
    following = [F.lead(c).over(order).alias(f"next_{name}") for c, name in (("doc_id", "id"), ("text", "text"))]
    return dealt.select("*", *following).where(~F.col("_guest")).drop("_to", "_guest")
