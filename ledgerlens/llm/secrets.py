"""Secrets in texts, found through an inverted index of trigrams.

Every rule's regular expression is turned into a Boolean query over trigrams
that any match must hold, such as (``akia`` needs ``aki`` and ``kia``).  The
index lists, for each of these trigrams, the texts that have it; intersecting
the lists leaves few candidates, and only these are matched against the
rule.  A rule without such trigrams is matched against every text.

All of it is DataFrame work.  Spark gives the matches of an expression but not
their places, so the text between matches is measured as well.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Terms = frozenset[frozenset[str]]
#: Matches whose places are summed up together.
BLOCK = 128


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what it looks like, and how long the given group of a match must be."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 8),
    Rule("access", "AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", "[0-9a-f]+", 0, 32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def required_trigrams(pattern: str) -> Terms:
    """Alternatives of trigrams, lower-cased: a match holds all trigrams of at least one of them.

    An empty set of alternatives means that nothing is known of a match.
    Only literal text, groups, choices and optional parts are looked at.
    """
    tree = re._parser.parse(pattern)

    def texts(items) -> list[list[str]]:
        """Ways to match, each as the literal stretches that it holds."""
        ways = [[""]]
        for op, value in items:
            name = str(op)
            if name == "LITERAL":
                more = [[chr(value).lower()]]
            elif name == "SUBPATTERN":
                more = texts(value[-1])
            elif name == "BRANCH":
                more = [way for branch in value[1] for way in texts(branch)]
            elif name == "MAX_REPEAT" and value[0] == 0 and value[1] == 1:
                more = [[""], *texts(value[2])]
            else:
                more = [["", ""]]  # anything: what follows is another stretch
            ways = [[*a[:-1], a[-1] + b[0], *b[1:]] for a in ways for b in more]
            if len(ways) > 64:
                return [["", ""]]
        return ways

    found = frozenset(frozenset(s[i:i + 3] for s in way for i in range(len(s) - 2)) for way in texts(tree))
    return frozenset() if frozenset() in found else found


def trigram_postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, doc_id): the texts in which each of the given lower-case trigrams occurs in any case."""
    text = F.lower(F.coalesce("text", F.lit("")))
    held = F.array_compact(F.array(*[F.when(F.contains(F.col("_lower"), F.lit(t)), F.lit(t)) for t in trigrams]))
    return (documents.select("doc_id", text.alias("_lower")).select("doc_id", F.explode(held).alias("trigram"))
            .select("trigram", "doc_id"))


def candidates(postings: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc_id, kinds): texts that hold the trigrams of some rule, with those rules' kinds."""
    queries = {rule.kind: terms for rule in rules if (terms := required_trigrams(rule.pattern))}
    trigrams = sorted({t for terms in queries.values() for term in terms for t in term})
    bit = {t: 1 << i for i, t in enumerate(trigrams)}
    # A text's trigrams meet as bits of one number, so a partial aggregation intersects the lists.
    bits = F.create_map(*[F.lit(x) for t in trigrams for x in (t, bit[t])])
    held = postings.groupBy("doc_id").agg(F.bit_or(bits[F.col("trigram")].cast("long")).alias("held"))

    def met(terms: Terms) -> Column:
        cases = [sum(bit[t] for t in term) for term in sorted(terms, key=sorted)]
        return F.array_max(F.array(*[F.col("held").bitwiseAND(F.lit(c)) == F.lit(c) for c in cases]))

    kinds = F.array_compact(F.array(*[F.when(met(terms), F.lit(kind)) for kind, terms in queries.items()]))
    return held.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _named(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def matches(text: Column, rule: Rule) -> Column:
    """Places of a rule's matches, leftmost first and not overlapping: array of (start, end, kind) in characters.

    Places are running sums of lengths.  They are summed up block by block, since an array that grows
    by one element is copied each time.
    """
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")

    def with_lengths(between: Column, match: Column, value: Column) -> Column:
        return F.transform(F.arrays_zip(between.alias("between"), match.alias("match"), value.alias("value")), lambda row: F.struct(
            F.char_length(row["between"]).alias("between"), F.coalesce(F.char_length(row["match"]), F.lit(0)).alias("match"),
            (F.char_length(row["value"]) >= rule.least).alias("long")))

    def step(state: Column, row: Column) -> Column:
        start = state["at"] + row["between"]
        span = F.struct(start.alias("start"), (start + row["match"]).alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct((start + row["match"]).alias("at"),
                        F.when(row["long"], F.concat(state["out"], F.array(span))).otherwise(state["out"]).alias("out"))

    def placed(blocks: Column) -> Column:
        ends = F.aggregate(blocks, F.array(F.lit(0)), lambda at, block: F.concat(at, F.array(
            F.aggregate(block, F.element_at(at, -1), lambda n, row: n + row["between"] + row["match"]))))
        return _named(ends, lambda begins: F.flatten(F.transform(blocks, lambda block, i: F.aggregate(
            block, F.struct(F.get(begins, i).alias("at"), none.alias("out")), step, lambda state: state["out"]))))

    def in_blocks(rows: Column) -> Column:
        last = F.floor((F.size(rows) - 1) / BLOCK).cast("int")
        return _named(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(rows, i * BLOCK + 1, F.lit(BLOCK))), placed)

    return _named(with_lengths(F.split(text, rule.pattern, -1), found, value), in_blocks)


def _quick(rule: Rule) -> str:
    """For a rule of one repeated character class, an expression that only long enough runs match."""
    one_class = re.fullmatch(r"(\[[^\]]+\])\+", rule.pattern)
    return f"{one_class[1]}{{{rule.least},}}" if one_class and not rule.group else rule.pattern


def mark_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, column: str = "spans") -> DataFrame:
    """``documents`` (doc_id, text, ...) with the matches of all rules, by start and then by the order of the rules.

    A null text has none; repeated rows and null ids are kept.
    """
    content, kinds = F.coalesce("text", F.lit("")), F.col("_kinds")
    trigrams = sorted({t for r in rules for term in required_trigrams(r.pattern) for t in term})
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    if trigrams:
        found = candidates(trigram_postings(documents, trigrams), rules)
        found = found.select(F.col("doc_id").alias("_id"), F.col("kinds").alias("_kinds"))
        texts = documents.join(found, documents["doc_id"].eqNullSafe(found["_id"]), "left").drop("_id")
    else:
        texts = documents.withColumn("_kinds", F.array().cast("array<string>"))
    parts = []
    for rule in rules:
        scanned = F.array_contains(kinds, rule.kind) if required_trigrams(rule.pattern) else content.rlike(_quick(rule))
        exact = Rule(rule.kind, _quick(rule), rule.group, rule.least)
        parts.append(F.when(scanned, matches(content, exact)).otherwise(none))
    order = {rule.kind: i for i, rule in enumerate(rules)}
    rank = F.create_map(*[F.lit(x) for item in order.items() for x in item])
    ranked = F.transform(F.concat(*parts), lambda s: F.struct(
        s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return texts.withColumn(column, F.array_sort(ranked)).drop("_kinds")


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, spans) for every row of ``documents``; see ``mark_secrets``."""
    return mark_secrets(documents.select("doc_id", "text"), rules).select("doc_id", "spans")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span, or what overlapping ones cover, replaced by the kind of the first in brackets."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        between = F.substr(text, state["at"] + 1, s["start"] - state["at"])
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], between, F.lit("["), s["kind"], F.lit("]")))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.otherwise(state["out"]).alias("out"))

    clean = F.aggregate(spans, start, step, lambda state: F.concat(state["out"], F.substr(text, state["at"] + 1)))
    return F.when(F.size(spans) > 0, clean).otherwise(text)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found, spans = find_secrets(spark.read.parquet(f"{root}/documents.parquet")), F.col("spans")
    base = F.filter(spans, lambda s: s["kind"].isin("assign", "access", "hex"))

    def number(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(number, ("assign", "access", "hex"))
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"),
                        written(spans).alias("spans"))
