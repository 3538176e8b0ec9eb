"""Queries without a single exact answer, checked against brute force on small inputs."""

import collections
import decimal
import os

import numpy as np
import pytest

from ledgerlens.operators import approx, classify, graph, similarity
from ledgerlens.operators.monthly import with_month
from ledgerlens.sources.tables import contracts, transactions


def _root(sf):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="module")
def tx_rows(spark):
    return transactions(spark, _root("sf0.01")).collect()


def _month_rows(spark, root):
    return with_month(transactions(spark, root)).collect()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_distinct_senders_within_five_percent(spark, sf):
    exact = collections.defaultdict(set)
    for r in _month_rows(spark, _root(sf)):
        if r["from_address"] is not None:
            exact[r["month"]].add(r["from_address"])
    got = {r["month"]: r["approx_senders"] for r in approx.approx_distinct_senders(
        transactions(spark, _root(sf))).collect()}
    assert set(got) == set(exact)
    for m, s in exact.items():
        assert abs(got[m] - len(s)) <= 0.05 * len(s)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, sf):
    prices = collections.defaultdict(list)
    for r in _month_rows(spark, _root(sf)):
        if r["gas_price"] is not None:
            prices[r["month"]].append(float(r["gas_price"]))
    for r in approx.approx_gas_price_quantiles(transactions(spark, _root(sf))).collect():
        xs = np.array(prices[r["month"]])
        n = len(xs)
        assert r["n_tx"] == n
        for p, q in ((0.5, r["q50"]), (0.9, r["q90"]), (0.99, r["q99"])):
            assert (xs < q).sum() <= (p + 0.01) * n
            assert (xs <= q).sum() >= (p - 0.01) * n


def test_heavy_recipients(spark, tx_rows):
    counts = collections.Counter(r["to_address"] for r in tx_rows if r["to_address"])
    n = sum(counts.values())
    got = {r["to_address"]: r["approx_count"] for r in approx.heavy_recipients(
        transactions(spark, _root("sf0.01"))).collect()}
    for a, c in counts.items():
        if c > 0.01 * n:
            assert a in got
        if c < 0.009 * n:
            assert a not in got
    for a, c in got.items():
        assert abs(c - counts[a]) <= 0.001 * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sample_laws(spark, sf):
    rows = _month_rows(spark, _root(sf))
    cols = ("month", "hash", "block_hash", "from_address", "to_address", "value")
    population = collections.defaultdict(collections.Counter)
    for r in rows:
        population[r["month"]][tuple(r[c] for c in cols)] += 1
    sample = approx.sample_per_month(transactions(spark, _root(sf)), 100, seed=3).collect()
    drawn = collections.defaultdict(collections.Counter)
    for r in sample:
        drawn[r["month"]][tuple(r[c] for c in cols)] += 1
    assert set(drawn) == set(population)
    for m, pop in population.items():
        n = sum(pop.values())
        assert sum(drawn[m].values()) == min(100, n)
        assert not (drawn[m] - pop)
    again = approx.sample_per_month(transactions(spark, _root(sf)), 100, seed=3).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, sample), key=repr)


# A small invented graph with odd rows: an empty recipient, a null
# recipient, a self-send, a repeated edge and two separate components.
EDGES = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "b"), ("d", "e"), ("e", "e"), ("f", ""),
         ("g", None), ("c", "h"), ("h", "d2")]


@pytest.fixture(scope="module")
def small_graph(spark):
    rows = [(f"h{i}", "blk", 1, i, s, t, decimal.Decimal(1), 21000, decimal.Decimal(1), "0x", 1500000000, None, None, 0)
            for i, (s, t) in enumerate(EDGES)]
    schema = ("hash string, block_hash string, block_number bigint, transaction_index bigint, "
              "from_address string, to_address string, value decimal(38,0), gas bigint, gas_price decimal(38,0), "
              "input string, block_timestamp bigint, max_fee_per_gas decimal(38,0), "
              "max_priority_fee_per_gas decimal(38,0), transaction_type bigint")
    return spark.createDataFrame(rows, schema)


def _nodes():
    return sorted({x for e in EDGES for x in e if x})


def _components():
    parent = {x: x for x in _nodes()}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for s, t in EDGES:
        if s and t:
            a, b = find(s), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for x in parent:
        groups[find(x)].append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_connected_components_match_union_find(small_graph):
    got = {r["address"]: (r["component"], r["component_size"])
           for r in graph.connected_components(small_graph).collect()}
    assert got == _components()


def test_pagerank_matches_power_iteration(small_graph):
    nodes = _nodes()
    idx = {x: i for i, x in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, t in EDGES:
        if s and t:
            w[idx[s], idx[t]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        r = 0.15 / n + 0.85 * (dangling / n + flow)
    got = {x["address"]: x for x in graph.pagerank(small_graph).collect()}
    assert set(got) == set(nodes)
    for x in nodes:
        assert got[x]["pagerank"] == pytest.approx(r[idx[x]], rel=1e-8)
        assert got[x]["out_weight"] == out[idx[x]]
        assert got[x]["in_weight"] == w[:, idx[x]].sum()
    assert sum(v["pagerank"] for v in got.values()) == pytest.approx(1.0, rel=1e-9)


def test_hops_match_bfs(small_graph):
    adj = collections.defaultdict(set)
    for s, t in EDGES:
        if s and t and s != t:
            adj[s].add(t)
            adj[t].add(s)
    counts = collections.Counter(t for _, t in EDGES if t)
    source = sorted(counts, key=lambda a: (-counts[a], a))[0]
    dist, frontier = {source: 0}, [source]
    while frontier:
        nxt = []
        for x in frontier:
            for y in adj[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    nxt.append(y)
        frontier = nxt
    got = {r["address"]: r["hops"] for r in graph.hops_from(small_graph).collect()}
    assert got == dist


def _jaccard(a, b, k=16):
    sa = {a[i:i + k] for i in range(len(a) - k + 1)}
    sb = {b[i:i + k] for i in range(len(b) - k + 1)}
    return len(sa & sb) / len(sa | sb)


def test_near_duplicate_code_against_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = "".join(rng.choice(list("0123456789abcdef"), 600))
    codes = {
        "0x01": base,
        "0x02": base,                                   # identical clone
        "0x03": base[:590] + "ffffffffff",              # small tail change
        "0x04": base[:300] + "0" * 40 + base[340:],     # a middle edit
        "0x05": "".join(rng.choice(list("0123456789abcdef"), 600)),
        "0x06": base[:400],                              # a prefix: about 0.66
        "0x07": "0x1234",                                # too short to shingle
    }
    rows = [(a, c, [], False, False, 1) for a, c in codes.items()] + [("0x01", base, [], False, False, 1)]
    df = spark.createDataFrame(rows, "address string, bytecode string, function_sighashes array<string>, "
                                     "is_erc20 boolean, is_erc721 boolean, block_number bigint")
    got = {(r["address_a"], r["address_b"]): r["similarity"] for r in similarity.near_duplicate_pairs(df).collect()}
    long_codes = {a: c for a, c in codes.items() if len(c) >= 16}
    for a in long_codes:
        for b in long_codes:
            if a < b:
                s = _jaccard(long_codes[a], long_codes[b])
                if s >= 0.9:
                    assert (a, b) in got
                if s < 0.7:
                    assert (a, b) not in got
                if (a, b) in got:
                    assert abs(got[(a, b)] - s) <= 0.05
    assert got[("0x01", "0x02")] == 1.0


def test_token_classifier_held_out_accuracy(spark):
    scores = classify.token_scores(contracts(spark, _root("sf0.01")))
    labels = {r["address"]: r["is_erc20"] for r in contracts(spark, _root("sf0.01")).collect()}
    rows = scores.collect()
    assert len(rows) == len(labels)
    held = [r for r in rows if r["held_out"] and labels[r["address"]] is not None]
    assert held
    agree = sum(r["is_token_pred"] == labels[r["address"]] for r in held)
    assert agree >= 0.9 * len(held)
    assert all(0.0 <= r["p_token"] <= 1.0 for r in rows)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_near_duplicate_code_on_table_against_all_pairs(spark, sf):
    rows = contracts(spark, _root(sf)).collect()
    codes = {}
    for r in rows:
        if r["address"] is not None and r["bytecode"] is not None and len(r["bytecode"]) >= 16:
            codes[r["address"]] = r["bytecode"]
    sets = {a: {c[i:i + 16] for i in range(len(c) - 15)} for a, c in codes.items()}
    got = {(r["address_a"], r["address_b"]): r["similarity"]
           for r in similarity.near_duplicate_pairs(contracts(spark, _root(sf))).collect()}
    addrs = sorted(sets)
    for i, a in enumerate(addrs):
        for b in addrs[i + 1:]:
            inter = len(sets[a] & sets[b])
            if inter == 0:
                assert (a, b) not in got
                continue
            s = inter / len(sets[a] | sets[b])
            if s >= 0.9:
                assert (a, b) in got, (a, b, s)
            if s < 0.7:
                assert (a, b) not in got
            if (a, b) in got:
                assert abs(got[(a, b)] - s) <= 0.05


@pytest.fixture(scope="module")
def odd_edges(spark):
    rows = transactions(spark, _root("odd")).select("from_address", "to_address").collect()
    return [(r["from_address"], r["to_address"]) for r in rows]


def test_components_on_odd_table(spark, odd_edges):
    nodes = {a for e in odd_edges for a in e if a}
    parent = {a: a for a in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for s, t in odd_edges:
        if s and t:
            a, b = find(s), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for a in nodes:
        members[find(a)].append(a)
    expected = {a: (min(g), len(g)) for g in members.values() for a in g}
    got = {r["address"]: (r["component"], r["component_size"])
           for r in graph.connected_components(transactions(spark, _root("odd"))).collect()}
    assert got == expected


def test_hops_on_odd_table(spark, odd_edges):
    adj = collections.defaultdict(set)
    for s, t in odd_edges:
        if s and t and s != t:
            adj[s].add(t)
            adj[t].add(s)
    counts = collections.Counter(t for _, t in odd_edges if t)
    source = sorted(counts, key=lambda a: (-counts[a], a))[0]
    dist, frontier = {source: 0}, [source]
    while frontier:
        nxt = []
        for x in frontier:
            for y in adj[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    nxt.append(y)
        frontier = nxt
    got = {r["address"]: r["hops"] for r in graph.hops_from(transactions(spark, _root("odd"))).collect()}
    assert got == dist


def test_pagerank_on_odd_table(spark, odd_edges):
    nodes = sorted({a for e in odd_edges for a in e if a})
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    src, dst = [], []
    for s, t in odd_edges:
        if s and t:
            src.append(idx[s])
            dst.append(idx[t])
    src, dst = np.array(src), np.array(dst)
    out = np.bincount(src, minlength=n).astype(float)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.bincount(dst, weights=r[src] / out[src], minlength=n)
        new = 0.15 / n + 0.85 * (r[out == 0].sum() / n + flow)
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    got = {x["address"]: x["pagerank"] for x in graph.pagerank(transactions(spark, _root("odd"))).collect()}
    assert set(got) == set(nodes)
    for a in nodes:
        assert got[a] == pytest.approx(r[idx[a]], rel=1e-6)


def _texts_moved_by_rounds(monkeypatch, question, tx):
    """Text columns in tables that rounds read again, apart from the list of nodes and the result."""
    kept, keep = [], graph.keep

    def watched(frame, label):
        kept.extend((label, c) for c, kind in frame.dtypes if kind == "string" and label not in ("nodes", "components", "pagerank"))
        return keep(frame, label)

    monkeypatch.setattr(graph, "keep", watched)
    question(tx).collect()
    return kept


def test_pagerank_rounds_move_numbers_only(small_graph, monkeypatch):
    assert _texts_moved_by_rounds(monkeypatch, graph.pagerank, small_graph) == []


def test_component_rounds_move_numbers_only(small_graph, monkeypatch):
    assert _texts_moved_by_rounds(monkeypatch, graph.connected_components, small_graph) == []


def test_hop_rounds_move_numbers_only(small_graph, monkeypatch):
    assert _texts_moved_by_rounds(monkeypatch, graph.hops_from, small_graph) == []


def _rows_written(monkeypatch, question, frame):
    """Rows of all tables that rounds hand on."""
    rows, keep = [], graph.keep

    def watched(frame, label):
        out = keep(frame, label)
        rows.append(out.count())
        return out

    monkeypatch.setattr(graph, "keep", watched)
    question(frame).collect()
    return sum(rows)


def test_component_rounds_get_smaller(spark, monkeypatch):
    chain = spark.range(1000).selectExpr("id AS src", "id + 1 AS dst")
    assert _rows_written(monkeypatch, graph.component_labels, chain) < 7 * 1000


def test_hop_rounds_hand_on_new_nodes_only(spark, monkeypatch):
    chain = spark.range(8).selectExpr("'a' || id AS from_address", "'a' || (id + 1) AS to_address")
    assert _rows_written(monkeypatch, lambda tx: graph.hops_from(tx, "a0"), chain) <= 2 * 9
