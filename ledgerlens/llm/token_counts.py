"""Token counts of texts, kept in a cache that only distinct new texts are added to.

A cache row is keyed by two digests: that of a text's normalised content and
that of the tokenizer file, so another tokenizer version never reads stale
counts.  A run joins its texts to the cache, tokenizes one copy of each text
that is missing, appends those counts and reads all counts from the cache.

For tokenizers that drop all white space, texts that differ only there have the same content and share a
count.  For all others, every character is part of the content.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import scratch_path

WORDS_KEPT = 500_000
CACHE = "content binary, tokenizer string, n_tokens long"
_counters: dict[str, Callable[[list[str]], list[int]]] = {}


def _counter(name: str, model: bytes) -> Callable[[list[str]], list[int]]:
    """Counts tokens of whole texts; one per worker process and model."""
    if name.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(texts: list[str]) -> list[int]:
        return [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    if not _splits_at_blanks(tokenizer.to_str()):
        return count
    known: dict[str, int] = {"": 0}

    def by_word(texts: list[str]) -> list[int]:
        split = [re.split("[ \t\n\r]+", text) for text in texts]
        missing = list({w for ws in split for w in ws if w not in known})
        if len(known) + len(missing) > WORDS_KEPT:
            known.clear()
            known[""] = 0
            missing = list({w for ws in split for w in ws if w})
        for at in range(0, len(missing), 10_000):
            part = missing[at:at + 10_000]
            known.update(zip(part, count(part), strict=True))
        return [sum(map(known.__getitem__, ws)) for ws in split]

    return by_word


def _splits_at_blanks(description: str) -> bool:
    """Whether a tokenizer drops all white space before it looks at words.

    Then a text has as many tokens as its words have one by one.  Only the
    form with a removing split pattern that excludes white space is known.
    """
    import json

    model = json.loads(description)
    steps = (model.get("pre_tokenizer") or {}).get("pretokenizers") or []
    first = steps[0] if steps else {}
    pattern = (first.get("pattern") or {}).get("Regex", "")
    blanks_in_added = any(re.search(r"\s", x["content"]) or x["lstrip"] or x["rstrip"] or x["single_word"]
                          for x in model["added_tokens"])
    no_prefix = all(not x.get("add_prefix_space") for x in steps)
    return (first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert") is True
            and pattern.endswith(r"[^\s\p{L}\p{N}]+") and " " not in pattern and no_prefix and not blanks_in_added)


def _ignores_blanks(name: str, model: bytes) -> bool:
    """Whether white space never matters to the tokenizer, except that it ends words."""
    if name.endswith(".model"):
        return False
    from tokenizers import Tokenizer

    return _splits_at_blanks(Tokenizer.from_str(model.decode()).to_str())


def content_digest(text: str, collapse: bool) -> F.Column:
    """SHA-256 of a text column's content, white space ``collapse``d or as it is; null counts as empty."""
    content = F.coalesce(F.col(text), F.lit(""))
    return F.unhex(F.sha2(F.regexp_replace(content, "[ \t\n\r]+", " ") if collapse else content, 256))


def count_tokens(documents: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row of ``documents`` (doc_id, text).

    Null and empty texts have no tokens; repeated rows are each returned; a
    null doc_id is kept.  ``cache_path`` is a Parquet folder that is made when
    it does not exist and grows by the texts that it lacks.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, "rb") as f:
        model = f.read()
    version, name = hashlib.sha256(model).hexdigest(), os.path.basename(tokenizer_path)
    shared = spark.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if version not in _counters:
                _counters[version] = _counter(name, shared.value)
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                counts = _counters[version](part.column("text").to_pylist())
                yield pa.record_batch([part.column("content"), pa.array([version] * len(counts)),
                                       pa.array(counts, pa.int64())], ["content", "tokenizer", "n_tokens"])

    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache_path)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = texts.withColumn("content", content_digest("text", _ignores_blanks(name, model)))
    cached = spark.read.schema(CACHE).parquet(cache_path).where(F.col("tokenizer") == version)
    # One copy of each new text is tokenized: the one with the lowest id.
    misses = (keyed.select("content", "doc_id").groupBy("content").agg(F.min("doc_id").alias("doc_id"))
              .join(cached.select("content"), "content", "left_anti"))
    chosen = keyed.join(misses.withColumnRenamed("content", "wanted"),
                        keyed["doc_id"].eqNullSafe(misses["doc_id"]) & (F.col("content") == F.col("wanted")),
                        "left_semi")
    chosen.select("content", "text").mapInArrow(encode, CACHE).write.mode("append").parquet(cache_path)
    counts = (spark.read.schema(CACHE).parquet(cache_path).where(F.col("tokenizer") == version)
              .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))
    sized = keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content")
    return sized.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, root: str, tokenizer: str = "word_bpe_49k.json",
                          limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    counts = count_tokens(spark.read.parquet(f"{root}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], tokenizer), scratch_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
