"""Near-duplicate contract code by MinHash locality-sensitive hashing.

A contract's shingles are all its 16-character substrings; two contracts'
similarity is the Jaccard index of their shingle sets.  Comparing every
pair is quadratic, so:

1. identical bytecode is collapsed first (a clone family becomes one code);
2. each distinct code gets a one-permutation MinHash signature of
   ``bands * rows`` values: shingles are hashed once and the smallest hash
   of each hash bin is kept, by a partial aggregation;
3. codes that agree on all values of some band become candidate pairs;
   with 4 values per band and 20 bands a pair at 0.9 similarity agrees on
   a whole band with probability 0.9^4 per band, so it is missed with
   probability about (1 - 0.9^4)^20, near 1e-9;
4. every candidate's Jaccard index is then computed from the two full
   sets of 64-bit shingle hashes (a hash collision inside one pair's sets
   has probability near 1e-11, far inside the allowed error), and only
   pairs at or above ``min_similarity`` are kept;
5. pairs of codes expand to pairs of addresses, and addresses sharing
   identical code pair up with similarity 1.

The expansion in step 5 is the size of the answer itself: every pair of
contracts above the threshold is a row of the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE = 16


def _shingle_hashes(wide, n_chars, seed: int):
    """Distinct 64-bit hashes of all 16-character substrings of a code.

    Slicing a UTF-8 string at a character position scans it from the start,
    which makes shingling quadratic in the code's length.  The code is
    therefore re-encoded once, before this runs, as UTF-32 (``wide``: four
    bytes per character), and each shingle is a fixed 64-byte slice of that
    binary, found in constant time.
    """
    n = n_chars - SHINGLE + 1
    return F.array_distinct(F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.xxhash64(F.substring(wide, (i - 1) * 4 + 1, 4 * SHINGLE), F.lit(seed))))


def near_duplicate_pairs(contracts: DataFrame, min_similarity: float = 0.8, bands: int = 20,
                         rows: int = 4, seed: int = 17) -> DataFrame:
    """(address_a, address_b, similarity) for contract pairs whose code is nearly the same."""
    c = (contracts.where(F.col("address").isNotNull() & (F.char_length("bytecode") >= SHINGLE))
         .select("address", "bytecode").dropDuplicates(["address"]))
    # The UTF-32 form is produced by the aggregation, so the optimizer cannot
    # inline it into the per-shingle lambda (where it would be re-encoded
    # for every shingle).
    codes = (c.groupBy("bytecode").agg(F.min("address").alias("code_id"),
                                       F.first(F.encode("bytecode", "UTF-32")).alias("_wide"))
             .withColumn("shingles", _shingle_hashes(F.col("_wide"), F.char_length("bytecode"), seed))
             .drop("_wide"))
    slots = bands * rows
    # One-permutation MinHash: every shingle is hashed once and falls in one
    # of ``slots`` bins by its hash; a code's signature is the smallest hash
    # in each bin.  The per-(code, bin) minimum is a partial aggregation, so
    # a code's shingles are never gathered, and each code ends with at most
    # ``slots`` values.
    hashed = codes.select("code_id", F.explode(
        "shingles").alias("h"))
    binned = hashed.groupBy("code_id", F.pmod(F.col("h"), F.lit(slots)).alias("bin")).agg(F.min("h").alias("m"))
    sig = binned.groupBy("code_id").agg(F.map_from_entries(F.collect_list(F.struct("bin", "m"))).alias("sig"))
    # A band without any shingle says nothing and gets no bucket: short codes have many of them.
    values = [[F.col("sig")[F.lit(b * rows + j).cast("long")] for j in range(rows)] for b in range(bands)]
    band_keys = [F.when(F.coalesce(*v).isNotNull(), F.xxhash64(*v)) for v in values]
    banded = sig.select("code_id", F.posexplode(F.array(*band_keys)).alias("band", "bucket")).where("bucket is not null")
    # Codes sharing a band bucket; each bucket's members pair up as candidates.
    a = banded.alias("a")
    b = banded.alias("b")
    cands = (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
                    & (F.col("a.code_id") < F.col("b.code_id")))
             .select(F.col("a.code_id").alias("id_a"), F.col("b.code_id").alias("id_b")).distinct())
    sh = codes.select("code_id", "shingles")
    scored = (cands.join(sh.select(F.col("code_id").alias("id_a"), F.col("shingles").alias("sa")), "id_a")
              .join(sh.select(F.col("code_id").alias("id_b"), F.col("shingles").alias("sb")), "id_b")
              .select("id_a", "id_b",
                      (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb")))
                      .alias("similarity"))
              .where(F.col("similarity") >= min_similarity))
    members = c.join(codes.select("bytecode", "code_id"), "bytecode").select("code_id", "address")
    across = (scored.join(members.select(F.col("code_id").alias("id_a"), F.col("address").alias("x")), "id_a")
              .join(members.select(F.col("code_id").alias("id_b"), F.col("address").alias("y")), "id_b")
              .select(F.least("x", "y").alias("address_a"), F.greatest("x", "y").alias("address_b"),
                      "similarity"))
    within = (members.alias("m1").join(members.alias("m2"),
                                       (F.col("m1.code_id") == F.col("m2.code_id"))
                                       & (F.col("m1.address") < F.col("m2.address")))
              .select(F.col("m1.address").alias("address_a"), F.col("m2.address").alias("address_b"),
                      F.lit(1.0).alias("similarity")))
    return across.unionByName(within)
