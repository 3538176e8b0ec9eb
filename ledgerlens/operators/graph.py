"""The address graph: connected components, PageRank, and hop distance.

Nodes are non-empty sender and recipient addresses; each transaction
with both links them.  All three algorithms iterate DataFrame joins and
aggregations - each round is a distributed job.  Addresses get numbers first,
since rounds move links and a number takes a fraction of an address's room.  PageRank, with its many rounds, counts them
through for the shortest numbers; the others hash them, so that links need no join to get theirs.  Whatever a round hands
to the next is written to shared storage, so plans stay one round
deep and a lost executor costs at most one round.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import is_address
from ledgerlens.operators.ordering import top_k
from ledgerlens.session import scratch_path
from ledgerlens.sources.scratch import drop, keep

#: So many rounds of PageRank are added up at a time.
ROUNDS_TOGETHER = 16


def graph_nodes(tx: DataFrame) -> DataFrame:
    """(address, node, out_weight, in_weight): distinct addresses in either role, numbered, with the links they send and receive."""
    linked = (is_address("from_address") & is_address("to_address")).cast("bigint")
    none = F.lit(0).cast("bigint")
    roles = F.array(F.struct(F.col("from_address").alias("address"), linked.alias("sent"), none.alias("received")),
                    F.struct(F.col("to_address").alias("address"), none.alias("sent"), linked.alias("received")))
    nodes = tx.select(F.inline(roles)).where(is_address("address")).groupBy("address").agg(
        F.sum("sent").alias("out_weight"), F.sum("received").alias("in_weight"))
    # The numbers hold once the table is written.
    return keep(nodes.select("address", F.monotonically_increasing_id().alias("node"), "out_weight", "in_weight"), "nodes")


def weighted_edges(tx: DataFrame, nodes: DataFrame) -> DataFrame:
    """(src, dst, w): transactions from node src to node dst, repeats and self-sends counted."""
    rows = tx.where(is_address("from_address") & is_address("to_address")).select("from_address", "to_address")
    for role, end in (("from_address", "src"), ("to_address", "dst")):
        rows = rows.join(nodes.select(F.col("address").alias(role), F.col("node").alias(end)), role).drop(role)
    return rows.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))


def _hashed(address: str, salt: int) -> Column:
    return F.xxhash64(F.lit(salt), address)


def hashed_nodes(tx: DataFrame) -> tuple[DataFrame, int]:
    """(address, received, node) for every distinct address, and the salt under which their hashes, ``node``, all differ.

    ``received`` counts the rows that name it as recipient.
    """
    roles = F.array(F.struct(F.col("from_address").alias("address"), F.lit(0).cast("bigint").alias("received")),
                    F.struct(F.col("to_address").alias("address"), F.lit(1).cast("bigint").alias("received")))
    addresses = tx.select(F.inline(roles)).where(is_address("address")).groupBy("address").agg(F.sum("received").alias("received"))
    for salt in count():
        nodes = keep(addresses.withColumn("node", _hashed("address", salt)), "nodes")
        if nodes.agg(F.count_distinct("node") == F.count(F.lit(1))).first()[0]:
            return nodes, salt
        drop(nodes)


def hashed_links(tx: DataFrame, salt: int) -> DataFrame:
    """(src, dst), src < dst: every distinct pair of different addresses that a transaction links, by their hashes."""
    ends = tx.where(is_address("from_address") & is_address("to_address")).select(
        _hashed("from_address", salt).alias("a"), _hashed("to_address", salt).alias("b"))
    return ends.where("a != b").select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct()


def _merged(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (src, dst): nodes have the same label if links connect them.

    Each round every node picks, of itself and its neighbours, the one whose hash comes first.  Links then lead from pick
    to pick, and those within one pick vanish.  So rounds get smaller quickly, for long chains and for nodes with many links.
    """
    links = keep(links.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst"), "links")
    picks = []
    while not picks or not links.isEmpty():
        ends = F.array(*[F.struct(F.col(a).alias("node"), F.col(b).alias("near")) for a in ("src", "dst") for b in ("src", "dst")])
        picks.append(keep(links.select(F.inline(ends)).groupBy("node").agg(F.min_by("near", F.xxhash64("near")).alias("pick")), "picks"))
        moved = links
        for end in ("src", "dst"):
            moved = moved.join(picks[-1].select(F.col("node").alias(end), F.col("pick").alias(f"_{end}")), end).drop(end)
        moved = moved.where("_src != _dst").select(F.least("_src", "_dst").alias("src"), F.greatest("_src", "_dst").alias("dst"))
        before, links = links, keep(moved.distinct(), "links")
        drop(before)
    labels = picks[-1].select("node", F.col("pick").alias("label"))
    for pick in reversed(picks[:-1]):
        labels = (pick.join(labels.withColumnRenamed("node", "pick"), "pick", "left")
                  .select("node", F.coalesce("label", "pick").alias("label")))
    labels = keep(labels, "labels")
    for used in (links, *picks):
        drop(used)
    return labels


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (src, dst): the smallest node it can reach."""
    merged = _merged(links)
    smallest = merged.groupBy("label").agg(F.min("node").alias("smallest"))
    return merged.join(smallest, "label").select("node", F.col("smallest").alias("label"))


def connected_components(tx: DataFrame) -> DataFrame:
    """Label every address with the smallest address of its component."""
    nodes, salt = hashed_nodes(tx)
    found = _merged(hashed_links(tx, salt))
    labels = keep(nodes.select("address", "node").join(found, "node", "left")
                  .select("address", F.coalesce("label", "node").alias("label")), "components")
    for used in (nodes, found):
        drop(used)
    components = labels.groupBy("label").agg(F.min("address").alias("component"), F.count(F.lit(1)).alias("component_size"))
    return labels.join(components, "label").select("address", "component", "component_size")


def pagerank(tx: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_rounds: int = 300) -> DataFrame:
    """PageRank over transaction counts as edge weights.

    Rank held by addresses that send nothing is spread evenly over all
    nodes, so the vector always sums to 1.  Such an even share only scales the vector: every node starts with 1, each
    round passes on what the round before brought, and the sum of all rounds is scaled at the end.  Only
    nodes that both receive and send take part in the rounds; the others get theirs from one last pass.
    Iterates until a round adds less than ``tol`` of the whole, and fails when that takes more than ``max_rounds``.
    """
    nodes = graph_nodes(tx)
    n = nodes.count()
    if n == 0:
        return nodes.select("address", F.lit(None).cast("double").alias("pagerank"), "out_weight", "in_weight")
    sends = nodes.where("out_weight > 0").select(F.col("node").alias("src"), "out_weight", (F.col("in_weight") > 0).alias("receives"))
    links = keep(weighted_edges(tx, nodes).join(sends, "src")
                 .select("src", "dst", (F.lit(damping) * F.col("w") / F.col("out_weight")).alias("share"), "receives"), "links")
    inner = keep(links.where("receives").join(sends.select(F.col("src").alias("dst")), "dst").select("src", "dst", "share"), "inner")
    brought = keep(links.groupBy("dst").agg(F.sum("share").alias("rank")), "ranks")
    rounds, whole = [brought], float(n)
    for _ in range(max_rounds):
        added = brought.agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
        whole += added
        if added < tol * whole:
            break
        brought = keep(inner.join(brought.withColumnRenamed("dst", "src"), "src")
                       .groupBy("dst").agg(F.sum(F.col("rank") * F.col("share")).alias("rank")), "ranks")
        rounds.append(brought)
        if len(rounds) > ROUNDS_TOGETHER:
            rounds = [_added_up(rounds[:-1]), brought]
    else:
        raise RuntimeError(f"ranks have not settled after {max_rounds} rounds; allow more, or a larger tol")
    drop(inner)
    ranks = _added_up(rounds)
    flow = (links.join(ranks.withColumnRenamed("dst", "src"), "src", "left")
            .groupBy(F.col("dst").alias("node")).agg(F.sum((F.coalesce("rank", F.lit(0.0)) + 1) * F.col("share")).alias("_in")))
    out = keep(nodes.join(flow, "node", "left").select("address", (F.coalesce("_in", F.lit(0.0)) + 1).alias("rank"),
                                                       "out_weight", "in_weight"), "pagerank")
    for used in (links, ranks, nodes):
        drop(used)
    total = out.agg(F.sum("rank")).first()[0]
    return out.select("address", (F.col("rank") / total).alias("pagerank"), "out_weight", "in_weight")


def _added_up(rounds: list[DataFrame]) -> DataFrame:
    """The sum of ``rounds`` (dst, rank) for each node; their files are removed."""
    out = keep(reduce(DataFrame.unionByName, rounds).groupBy("dst").agg(F.sum("rank").alias("rank")), "ranks")
    for used in rounds:
        drop(used)
    return out


def hops_from(tx: DataFrame, source: str | None = None) -> DataFrame:
    """Fewest links from ``source`` (default: the recipient with the most rows, ties by address) to every reachable address.

    Breadth-first search: each round follows the links of the nodes found last.  Those lead to new nodes, or back to nodes
    of the last two rounds, so no others need to be looked at.  Links stay where they are, dealt out by the node they start from.
    """
    spark = tx.sparkSession
    nodes, salt = hashed_nodes(tx)
    first = (nodes.where(F.col("address") == source) if source is not None
             else top_k(nodes.where("received > 0"), 1, "received", "address"))
    ends = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = hashed_links(tx, salt).select(F.inline(ends)).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src").persist()
    folder, found = scratch_path(spark, "hops"), first.select("node")
    recent = []
    for k in count():
        found.write.parquet(f"{folder}/hops={k}")
        recent = [*recent[-1:], spark.read.schema("node long").parquet(f"{folder}/hops={k}")]
        if recent[-1].isEmpty():
            break
        reached = links.join(recent[-1].withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node")).distinct()
        found = reached.join(reduce(DataFrame.unionByName, recent), "node", "left_anti")
    links.unpersist()
    return nodes.join(spark.read.schema("node long, hops int").parquet(folder), "node").select("address", "hops")
