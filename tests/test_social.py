from collections import defaultdict

import numpy as np

from strata.operators import graph as g
from tests.conftest import duck_rows


def _edges(root):
    return [tuple(r) for r in duck_rows("SELECT src, dst FROM social_edges", root)[1]]


def test_hop_hand_case(spark):
    e = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4)], "src long, dst long")
    s = spark.createDataFrame([(1,)], "node long")
    edges, nodes = g.hop(e, s, 2)
    assert sorted(map(tuple, edges.collect())) == [(1, 2), (2, 3)]
    assert sorted(r.node for r in nodes.collect()) == [1, 2, 3]


def test_chain_hand_case(spark):
    from pyspark.sql import functions as F
    e = spark.createDataFrame([(1, 2), (1, 5), (2, 3)], "src long, dst long")
    nodes = g.endpoints(e)
    edges, n = g.chain(e, nodes, [g.NodeStep(F.col("node") == 1), g.EdgeStep(1), g.NodeStep(),
                                  g.EdgeStep(1), g.NodeStep()])
    assert sorted(map(tuple, edges.collect())) == [(1, 2), (2, 3)]
    assert sorted(r.node for r in n.collect()) == [1, 2, 3]


def _brute_chain(edges):
    out = defaultdict(set)
    for s, d in set(edges):
        out[s].add(d)
    keep = set()
    for a in out[0]:
        if a % 2 != 1:
            continue
        for b in out[a]:
            keep.add((0, a)); keep.add((a, b))
            if b % 2 == 1:
                for c in out[b]:
                    keep.add((b, c))
    return keep


def _tarjan(nodes, edges):
    adj = defaultdict(list)
    for s, d in edges:
        adj[s].append(d)
    index, low, on, stack, comps = {}, {}, set(), [], {}
    counter = [0]
    import sys
    sys.setrecursionlimit(100000)

    def visit(v):
        index[v] = low[v] = counter[0]; counter[0] += 1
        stack.append(v); on.add(v)
        for w in adj[v]:
            if w not in index:
                visit(w); low[v] = min(low[v], low[w])
            elif w in on:
                low[v] = min(low[v], index[w])
        if low[v] == index[v]:
            members = []
            while True:
                w = stack.pop(); on.discard(w); members.append(w)
                if w == v:
                    break
            m = min(members)
            for w in members:
                comps[w] = (m, len(members))
    for v in nodes:
        if v not in index:
            visit(v)
    return comps


def test_clique_counts_small(spark):
    import itertools
    # A made-up graph: a 4-clique, a triangle sharing node 3 and a pendant edge.
    pairs = [(0, 1), (0, 2), (0, 3), (1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (3, 5), (5, 6), (6, 6)]
    e = spark.createDataFrame(pairs + [(1, 0)], "src long, dst long")
    got = {r.node: (r.cliques, r.largest) for r in g.clique_counts(e).collect()}
    adj = defaultdict(set)
    for a, b in pairs:
        if a != b:
            adj[a].add(b); adj[b].add(a)
    nodes = sorted(adj)
    cliques = []
    for k in range(2, len(nodes) + 1):
        for c in itertools.combinations(nodes, k):
            if all(b in adj[a] for a, b in itertools.combinations(c, 2)):
                cliques.append(set(c))
    maximal = [c for c in cliques if not any(c < d for d in cliques)]
    exp = {v: (sum(v in c for c in maximal), max(len(c) for c in maximal if v in c)) for v in nodes}
    assert got == exp


def test_pagerank_finds_the_total_in_few_steps(spark):
    """With few accounts that link to nobody, plain steps only shrink an error of the total by about 0.8 each."""
    rng = np.random.default_rng(4)
    size = 300
    links = np.zeros((size, size))
    for a in range(size - 15):
        links[rng.choice(size, 12, replace=False), a] = 1
    edges = [(int(a), int(b)) for b, a in np.argwhere(links)]
    got = {r["node"]: r["rank"] for r in g.pagerank(spark.createDataFrame(edges, "src long, dst long"), max_iter=40).collect()}
    true = np.linalg.solve(np.eye(size) - 0.85 * links / np.maximum(links.sum(0), 1), np.full(size, 0.15 / size))
    assert np.allclose([got[n] for n in range(size)], true / true.sum(), rtol=1e-6, atol=0)


def test_spectral_layout_follows_the_second_eigenvector(spark):
    """A path is laid out in order; a node with only a link to itself sits at 0."""
    from strata.operators import graph
    edges = spark.createDataFrame([(i, i + 1) for i in range(5)] + [(9, 9)], "src long, dst long")
    at = {r.node: r.x for r in graph.spectral_layout(edges, dim=1, iters=80).collect()}
    line = [at[i] for i in range(6)]
    assert at[9] == 0 and line in (sorted(line), sorted(line, reverse=True))
