"""Property-graph operators on edge DataFrames.

Traversals run one join per hop: the frontier is semi-joined to the edges,
new nodes are anti-joined against the visited set, and every round is
checkpointed so that plans stay flat and a lost executor only repeats one
round.  The driver learns only whether the frontier is empty.  Iterative
algorithms (PageRank, components, layouts) follow the same pattern.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.session import cut


# ------------------------------------------------------------------ basics

def endpoints(edges: DataFrame, src: str = "src", dst: str = "dst", node: str = "node") -> DataFrame:
    """Distinct endpoints of the edges."""
    return edges.select(F.explode(F.array(src, dst)).alias(node)).distinct()


def degrees(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """In, out and total degree of every endpoint; every row counts, so a
    self-loop adds two.  Map-side partial counts absorb hub nodes."""
    ends = edges.select(F.posexplode(F.array(src, dst)).alias("_side", "node"))
    return (ends.groupBy("node")
                .agg(F.count_if(F.col("_side") == 1).alias("in_degree"),
                     F.count_if(F.col("_side") == 0).alias("out_degree"))
                .withColumn("degree", F.col("in_degree") + F.col("out_degree")))


def simplify_undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row per unordered pair of distinct nodes with its multiplicity and
    whether rows exist in both directions."""
    e = edges.filter(F.col(src) != F.col(dst))
    return (e.groupBy(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
             .agg(F.count(F.lit(1)).alias("n"),
                  (F.count_if(F.col(src) < F.col(dst)) > 0).alias("_fwd"),
                  (F.count_if(F.col(src) > F.col(dst)) > 0).alias("_bwd"))
             .select("a", "b", "n", (F.col("_fwd") & F.col("_bwd")).alias("mutual")))


def undirected_pairs(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct unordered pairs ``a < b`` without self-loops."""
    return (edges.filter(F.col(src) != F.col(dst))
                 .select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).distinct())


def summary(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Rows, distinct edges, distinct self-loops, nodes and density."""
    pairs = edges.select(src, dst).distinct()
    e_stats = pairs.agg(F.count(F.lit(1)).alias("edges"),
                        F.count_if(F.col(src) == F.col(dst)).alias("self_loops"))
    rows = edges.agg(F.count(F.lit(1)).alias("rows"))
    nodes = endpoints(edges, src, dst).agg(F.count(F.lit(1)).alias("nodes"))
    one = rows.withColumn("_k", F.lit(0)).join(e_stats.withColumn("_k", F.lit(0)), "_k") \
              .join(nodes.withColumn("_k", F.lit(0)), "_k")
    n = F.col("nodes")
    dens = F.when(n >= 2, (F.col("edges") - F.col("self_loops")) / (n * (n - 1)))
    return one.select("rows", "edges", "self_loops", "nodes", dens.cast("double").alias("density"))


# ------------------------------------------------------------------ traversal

def bfs(edges: DataFrame, seeds: DataFrame, max_dist: int, src: str = "src", dst: str = "dst",
        include_seeds: bool = True) -> DataFrame:
    """Fewest-step distance ``(node, dist)`` from the seeds, up to ``max_dist``.

    With ``include_seeds=False`` the seeds are not marked at distance 0, so a
    seed gets the length of the shortest non-empty walk that returns to it.
    """
    travel = edges.select(F.col(src).alias("_u"), F.col(dst).alias("_v"))
    start = seeds.select(F.col("node")).distinct()
    if include_seeds:
        visited = cut(start.withColumn("dist", F.lit(0)))
        frontier = visited.select("node")
        first = 1
    else:
        visited = None
        frontier = start
        first = 1
    for d in range(first, max_dist + 1):
        nxt = (travel.join(frontier.withColumnRenamed("node", "_u"), "_u", "left_semi")
                     .select(F.col("_v").alias("node")).distinct())
        if visited is not None:
            nxt = nxt.join(visited.select("node"), "node", "left_anti")
        nxt = cut(nxt.withColumn("dist", F.lit(d)))
        if nxt.isEmpty():
            break
        visited = nxt if visited is None else cut(visited.unionByName(nxt))
        frontier = nxt.select("node")
    if visited is None:
        return start.limit(0).withColumn("dist", F.lit(0))
    return visited


def hop(edges: DataFrame, seeds: DataFrame, hops: int, direction: str = "forward",
        src: str = "src", dst: str = "dst") -> tuple[DataFrame, DataFrame]:
    """Subgraph within ``hops`` steps of the seeds.

    Returns ``(edge_rows, node_rows)``: every input edge (repeats kept, own
    direction) whose start is at most ``hops - 1`` steps from a seed, and the
    endpoints of those edges with their smallest distance.  ``direction`` is
    'forward', 'reverse' (steps go from dst to src) or 'undirected'.
    """
    if direction == "forward":
        travel = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    elif direction == "reverse":
        travel = edges.select(F.col(dst).alias("src"), F.col(src).alias("dst"))
    elif direction == "undirected":
        travel = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).unionByName(
            edges.select(F.col(dst).alias("src"), F.col(src).alias("dst")))
    else:
        raise ValueError(direction)
    dist = bfs(travel, seeds, hops)
    near = dist.filter(F.col("dist") <= hops - 1).select("node")
    if direction == "forward":
        kept = edges.join(near.withColumnRenamed("node", src), src, "left_semi")
    elif direction == "reverse":
        kept = edges.join(near.withColumnRenamed("node", dst), dst, "left_semi")
    else:
        # An edge counts once even when both of its ends are near.
        kept = (edges.join(near.select(F.col("node").alias(src), F.lit(1).alias("_a")), src, "left")
                     .join(near.select(F.col("node").alias(dst), F.lit(1).alias("_b")), dst, "left")
                     .filter(F.col("_a").isNotNull() | F.col("_b").isNotNull()))
    kept = kept.select(src, dst)
    nodes = endpoints(kept, src, dst).join(dist, "node")
    return kept, nodes


def traversal_rows(edge_rows: DataFrame, node_rows: DataFrame, src: str = "src",
                   dst: str = "dst", with_dist: bool = True) -> DataFrame:
    """Edges and nodes of a subgraph as one table with a ``kind`` column."""
    e = edge_rows.select(F.lit("edge").alias("kind"), F.col(src).cast("long").alias("src"),
                         F.col(dst).cast("long").alias("dst"), F.lit(None).cast("long").alias("node"),
                         *([F.lit(None).cast("int").alias("dist")] if with_dist else []))
    n = node_rows.select(F.lit("node").alias("kind"), F.lit(None).cast("long").alias("src"),
                         F.lit(None).cast("long").alias("dst"), F.col("node").cast("long"),
                         *([F.col("dist").cast("int")] if with_dist else []))
    return e.unionByName(n)


@dataclass
class NodeStep:
    """Nodes that satisfy ``where`` (a predicate on the node table), or all."""
    where: Column | None = None


@dataclass
class EdgeStep:
    """One to ``hops`` forward edges; ``source_where`` must hold for the
    source of every hop and ``edge_where`` for every edge."""
    hops: int = 1
    source_where: Column | None = None
    edge_where: Column | None = None


@dataclass
class _Resolved:
    edges: DataFrame
    start: DataFrame
    dist_start: DataFrame = field(default=None)


def chain(edges: DataFrame, nodes: DataFrame, steps: list, src: str = "src",
          dst: str = "dst") -> tuple[DataFrame, DataFrame]:
    """Subgraph on complete matches of an alternating node/edge step list.

    Forward pass: each edge step runs a bounded BFS from the nodes matched so
    far.  Backward pass: from the nodes that end a complete match, a reverse
    BFS gives each node its distance to an end, and an edge of a multi-hop
    step is kept when ``dist_from_start(src) + 1 + dist_to_end(dst) <= hops``.
    Returns ``(edge_rows, node_rows)``; edge rows keep input repeats.  A chain
    of node steps only returns no edges.
    """
    norm = []
    for s in steps:
        if isinstance(s, EdgeStep) and (not norm or isinstance(norm[-1], EdgeStep)):
            norm.append(NodeStep())
        norm.append(s)
    if isinstance(norm[-1], EdgeStep):
        norm.append(NodeStep())
    node_ids = nodes.select("node")

    def matching(step: NodeStep) -> DataFrame:
        return node_ids if step.where is None else nodes.filter(step.where).select("node")

    base = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()
    current = cut(matching(norm[0]))
    resolved: list[_Resolved] = []
    for i in range(1, len(norm), 2):
        es: EdgeStep = norm[i]
        e = base if es.edge_where is None else edges.filter(es.edge_where).select(
            F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()
        if es.source_where is not None:
            ok = nodes.filter(es.source_where).select(F.col("node").alias("src"))
            e = e.join(ok, "src", "left_semi")
        e = cut(e)
        reach = bfs(e, current, es.hops, include_seeds=False)
        ds = reach.unionByName(current.withColumn("dist", F.lit(0))) \
                  .groupBy("node").agg(F.min("dist").alias("ds"))
        ends = reach.select("node").join(matching(norm[i + 1]), "node", "left_semi")
        resolved.append(_Resolved(e, current, cut(ds)))
        current = cut(ends)

    kept_pairs = None
    targets = current
    for r, es in zip(reversed(resolved), reversed([norm[i] for i in range(1, len(norm), 2)])):
        back = bfs(r.edges, targets, es.hops - 1, src="dst", dst="src")
        cand = (r.edges.join(r.dist_start.withColumnRenamed("node", "src"), "src")
                       .join(back.withColumnRenamed("node", "dst").withColumnRenamed("dist", "de"), "dst"))
        keep = cut(cand.filter(F.col("ds") + 1 + F.col("de") <= es.hops).select("src", "dst"))
        kept_pairs = keep if kept_pairs is None else kept_pairs.unionByName(keep)
        targets = cut(r.start.join(
            keep.filter(F.col("src").isNotNull()).select(F.col("src").alias("node")), "node", "left_semi"))
    if kept_pairs is None:
        return edges.limit(0).select(src, dst), current
    kept_pairs = kept_pairs.distinct()
    rows = edges.join(kept_pairs.withColumnRenamed("src", src).withColumnRenamed("dst", dst),
                      [src, dst], "left_semi").select(src, dst)
    node_rows = endpoints(kept_pairs, "src", "dst")
    return rows, node_rows


# ------------------------------------------------------------------ PageRank

def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-8, max_iter: int = 300,
             block: int = 10, src: str = "src", dst: str = "dst") -> DataFrame:
    """PageRank on the directed simple graph; dangling rank is spread evenly.

    With a uniform teleport the rank with dangling redistribution is the
    normalised solution of ``x = (1-d)/N + d * P'x`` where dangling rows of P
    are zero, so iterations need no global scalar.  A node without in-edges
    keeps ``(1-d)/N``; its contributions are computed once, and only nodes
    with in-edges iterate.  Their new ranks are exactly the per-``dst`` sums,
    which arrive hash-partitioned for the next step's join with the edges
    (hash-partitioned on ``src`` once and cached), so each step costs one
    shuffle of map-side combined sums.  ``block`` steps chain in one plan;
    the last two ranks of a block are stored and compared (largest relative
    change).  Only N, sums and the change reach the driver.  Later steps add up to a
    few times the last change, so ranks end well within 1e-6 of the fixed point.

    Steps alone take long to reach the right total: its error only shrinks by
    ``damping`` a step.  The total is known from one step, though, so every
    block starts from ranks scaled to it.
    """
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()
    nodes = cut(endpoints(e, "src", "dst"))
    n = nodes.count()
    base = (1.0 - damping) / n
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("_d"))
    weighted = e.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("_d")).alias("w"))
    targets = weighted.select(F.col("dst").alias("src")).distinct()
    # Edges out of nodes that nobody links to carry a constant rank.
    fixed = cut(weighted.join(targets, "src", "left_anti").groupBy("dst")
                        .agg(F.sum(F.col("w") * F.lit(base)).alias("_c")))
    ew = cut(weighted.join(targets, "src", "left_semi"))
    ew = ew.repartition("src").cache()

    def step(x: DataFrame) -> DataFrame:
        moving = ew.join(x.select(F.col("node").alias("src"), "x"), "src").select(
            "dst", (F.col("x") * F.col("w")).alias("_c"))
        return (moving.unionByName(fixed).groupBy("dst").agg(F.sum("_c").alias("_c"))
                      .select(F.col("dst").alias("node"), (F.lit(base) + F.lit(damping) * F.col("_c")).alias("x")))

    x = targets.select(F.col("src").alias("node"), F.lit(1.0 / n).alias("x"))
    # What a step adds to the total, whatever the ranks before it.
    added = base * targets.count() + damping * (fixed.agg(F.sum("_c")).first()[0] or 0.0)
    it = 0
    try:
        while it < max_iter:
            for _ in range(max(block - 1, 0)):
                x = step(x)
                it += 1
            prev = cut(x)
            x = cut(step(prev))
            it += 1
            end = x.join(prev.withColumnRenamed("x", "prev"), "node").agg(
                F.max(F.abs(F.col("x") - F.col("prev")) / F.col("x")).alias("change"), F.sum("x").alias("x"), F.sum("prev").alias("prev")).first()
            if end["change"] is None or end["change"] < tol:
                break
            # Ranks times ``scale`` keep their total in a step.
            scale = added / (end["prev"] - end["x"] + added)
            x = prev.select("node", (F.col("x") * F.lit(scale)).alias("x"))
        else:
            raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} steps")
    finally:
        ew.unpersist()
    full = (nodes.join(x, "node", "left")
                 .select("node", F.coalesce("x", F.lit(base)).alias("x")))
    total = full.agg(F.sum("x")).first()[0]
    return full.select("node", (F.col("x") / F.lit(total)).alias("rank"))


# ------------------------------------------------------------------ components

def weak_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)``: the smallest id of each weakly connected component.

    Alternating large-star and small-star rounds (Kiveris et al. 2014) turn
    every component into a star around its smallest node in a logarithmic
    number of rounds; each round is two aggregations and joins.
    """
    nodes = endpoints(edges, src, dst)
    p = cut(undirected_pairs(edges, src, dst))
    while True:
        # Large star: attach every larger neighbour of u to min(u, N(u)).
        d = p.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            p.select(F.col("b").alias("u"), F.col("a").alias("v")))
        m = d.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = (d.filter(F.col("v") > F.col("u")).join(m, "u")
                  .select(F.least("v", "m").alias("a"), F.greatest("v", "m").alias("b"))
                  .filter(F.col("a") != F.col("b")).distinct())
        # Small star: connect u and its smaller neighbours to the smallest of them.
        ms = large.groupBy("b").agg(F.min("a").alias("m"))
        small = (large.join(ms, "b")
                 .select(F.explode(F.array(
                     F.struct(F.least("a", "m").alias("a"), F.greatest("a", "m").alias("b")),
                     F.struct(F.col("m").alias("a"), F.col("b").alias("b")))).alias("e"))
                 .select("e.a", "e.b").filter(F.col("a") != F.col("b")).distinct())
        p = cut(small)
        # Done when every pair is (centre, leaf): leaves have one centre and
        # no centre is a leaf.
        leaves = p.groupBy("b").agg(F.count(F.lit(1)).alias("_k"))
        multi = leaves.filter(F.col("_k") > 1).limit(1).count()
        nested = p.select(F.col("a").alias("b")).join(leaves.select("b"), "b", "left_semi").limit(1).count()
        if multi == 0 and nested == 0:
            break
    label = p.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return (nodes.join(label, "node", "left")
                 .select("node", F.coalesce("component", "node").alias("component")))


def with_component_size(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")


def strong_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                      trim_rounds: int = 3) -> DataFrame:
    """``(node, component)``: smallest id of each strongly connected component.

    Forward-backward colouring: after trimming nodes without in- or out-edges
    (singletons), every node takes the smallest id that reaches it; a node
    whose colour is its own id is a root, and the nodes of its colour that
    reach it backwards form its component.  Found components are removed and
    the rest is coloured again.
    """
    e = cut(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
                 .filter(F.col("src") != F.col("dst")).distinct())
    rest = cut(endpoints(edges, src, dst))
    found = []
    while not rest.isEmpty():
        for _ in range(trim_rounds):
            has_in = e.select(F.col("dst").alias("node")).distinct()
            has_out = e.select(F.col("src").alias("node")).distinct()
            core = rest.join(has_in, "node", "left_semi").join(has_out, "node", "left_semi")
            trimmed = cut(rest.join(core, "node", "left_anti"))
            if trimmed.isEmpty():
                break
            found.append(trimmed.select("node", F.col("node").alias("component")))
            rest = cut(core)
            e = cut(e.join(rest.withColumnRenamed("node", "src"), "src", "left_semi")
                     .join(rest.withColumnRenamed("node", "dst"), "dst", "left_semi"))
        if rest.isEmpty():
            break
        color = cut(rest.select("node", F.col("node").alias("c")))
        while True:
            prop = (e.join(color.withColumnRenamed("node", "src"), "src")
                     .groupBy("dst").agg(F.min("c").alias("_nc")))
            new = (color.join(prop.withColumnRenamed("dst", "node"), "node", "left")
                        .select("node", F.least("c", F.coalesce("_nc", "c")).alias("c"),
                                (F.coalesce("_nc", "c") < F.col("c")).alias("_ch")))
            new = cut(new)
            changed = new.filter("_ch").limit(1).count()
            color = new.drop("_ch")
            if changed == 0:
                break
        same = (e.join(color.withColumnRenamed("node", "src").withColumnRenamed("c", "cs"), "src")
                 .join(color.withColumnRenamed("node", "dst").withColumnRenamed("c", "cd"), "dst")
                 .filter(F.col("cs") == F.col("cd")).select("src", "dst", F.col("cs").alias("c")))
        same = cut(same)
        reached = cut(color.filter(F.col("node") == F.col("c")))
        frontier = reached
        while True:
            step = (same.join(frontier.select(F.col("node").alias("dst"), "c"), ["dst", "c"], "left_semi")
                        .select(F.col("src").alias("node"), "c").distinct()
                        .join(reached.select("node"), "node", "left_anti"))
            step = cut(step)
            if step.isEmpty():
                break
            reached = cut(reached.unionByName(step))
            frontier = step
        found.append(reached.select("node", F.col("c").alias("component")))
        rest = cut(rest.join(reached.select("node"), "node", "left_anti"))
        e = cut(e.join(rest.withColumnRenamed("node", "src"), "src", "left_semi")
                 .join(rest.withColumnRenamed("node", "dst"), "dst", "left_semi"))
    out = found[0] if found else rest.select("node", F.col("node").alias("component"))
    for f in found[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------------ cliques

def _maximal_cliques(v: int, nbrs: dict[int, set[int]]) -> list[list[int]]:
    """Maximal cliques whose smallest member is ``v`` (Bron-Kerbosch with pivot)."""
    out: list[list[int]] = []
    mine = nbrs.get(v, set())

    def expand(r: list[int], p: set[int], x: set[int]) -> None:
        if not p and not x:
            out.append(list(r))
            return
        pivot = max(p | x, key=lambda u: len(nbrs.get(u, set()) & p))
        for u in list(p - nbrs.get(pivot, set())):
            nu = nbrs.get(u, set())
            expand(r + [u], p & nu, x & nu)
            p = p - {u}
            x = x | {u}

    expand([v], {u for u in mine if u > v}, {u for u in mine if u < v})
    return out


def clique_counts(edges: DataFrame, max_degree: int = 50, src: str = "src",
                  dst: str = "dst") -> DataFrame:
    """Maximal cliques containing each node of the undirected simple graph.

    Nodes of degree above ``max_degree`` are removed first; the cap bounds
    every neighbourhood, so each node's cliques are enumerated in one task
    from its own neighbour lists (at most ``max_degree**2`` ids).  A clique
    is reported once, by its smallest member.
    """
    pairs = undirected_pairs(edges, src, dst)
    both = pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        pairs.select(F.col("b").alias("u"), F.col("a").alias("v")))
    deg = both.groupBy("u").agg(F.count(F.lit(1)).alias("d"))
    small = deg.filter(F.col("d") <= max_degree).select("u")
    both = (both.join(small, "u", "left_semi")
                .join(small.withColumnRenamed("u", "v"), "v", "left_semi"))
    adj = cut(both.groupBy("u").agg(F.sort_array(F.collect_list("v")).alias("nb")))
    hood = (adj.select("u", F.explode("nb").alias("w"))
               .join(adj.select(F.col("u").alias("w"), F.col("nb").alias("wnb")), "w")
               .groupBy("u").agg(F.collect_list(F.struct("w", "wnb")).alias("hood")))
    hood = hood.join(adj, "u")

    def enumerate_cliques(batches):
        for pdf in batches:
            us, cl = [], []
            for u, nb, h in zip(pdf["u"], pdf["nb"], pdf["hood"]):
                nbrs = {int(u): set(int(x) for x in nb)}
                for item in h:
                    nbrs[int(item["w"])] = set(int(x) for x in item["wnb"])
                for c in _maximal_cliques(int(u), nbrs):
                    us.append(int(u))
                    cl.append(c)
            yield pd.DataFrame({"u": pd.Series(us, dtype="int64"), "clique": cl})

    cliques = hood.mapInPandas(enumerate_cliques, "u long, clique array<long>")
    members = cliques.select(F.explode("clique").alias("node"), F.size("clique").alias("k"))
    return members.groupBy("node").agg(F.count(F.lit(1)).alias("cliques"),
                                       F.max("k").cast("int").alias("largest"))


# ------------------------------------------------------------------ layout

def spectral_layout(edges: DataFrame, dim: int = 2, iters: int = 60, seed: int = 7,
                    src: str = "src", dst: str = "dst") -> DataFrame:
    """Coordinates from the leading non-trivial eigenvectors of the normalised
    adjacency (the smallest of the normalised Laplacian).

    Block power iteration on ``(I + D^-1/2 A D^-1/2) / 2``: one join and sum per
    step, with the trivial vector projected out and the block orthonormalised
    from its small Gram matrix, the only data that reaches the driver.
    Coordinates are ``D^-1/2`` times the vectors; isolated nodes sit at 0.
    """
    pairs = undirected_pairs(edges, src, dst)
    both = cut(pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        pairs.select(F.col("b").alias("u"), F.col("a").alias("v"))))
    deg = both.groupBy("u").agg(F.count(F.lit(1)).cast("double").alias("d"))
    nodes = endpoints(edges, src, dst).join(deg.withColumnRenamed("u", "node"), "node", "left") \
                                      .fillna(0.0, ["d"])
    nodes = cut(nodes.select("node", F.sqrt("d").alias("s")))
    ssum = nodes.agg(F.sum(F.col("s") * F.col("s"))).first()[0] or 1.0
    k = dim
    cols = [f"y{i}" for i in range(k)]
    y = nodes.select("node", "s", *[((F.pmod(F.xxhash64(F.lit(seed + i), "node"), F.lit(10007)) / 10007.0)
                                    - 0.5).alias(c) for i, c in enumerate(cols)])

    def orthonormalise(y: DataFrame) -> DataFrame:
        # Remove the trivial direction s / |s|, then whiten with the Gram matrix of the rest.
        y = cut(y)
        sums = y.agg(*[F.sum(F.col(c) * F.col("s")).alias(c) for c in cols],
                     *[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a in cols for b in cols]).first()
        along = np.array([sums[c] or 0.0 for c in cols])
        g = np.array([[sums[f"{a}_{b}"] or 0.0 for b in cols] for a in cols]) - np.outer(along, along) / ssum
        vals, vecs = np.linalg.eigh(g + 1e-300 * np.eye(k))
        t = vecs @ np.diag(1.0 / np.sqrt(np.maximum(vals, 1e-300))) @ vecs.T
        rest = [F.col(c) - F.lit(float(x / ssum)) * F.col("s") for c, x in zip(cols, along)]
        return y.select("node", "s", *[sum(F.lit(float(t[j, i])) * rest[j] for j in range(k)).alias(cols[i]) for i in range(k)])

    # Edges are dealt once by the end that is read, so a step moves only nodes and sums.
    both = both.repartition("v").cache()
    try:
        y = orthonormalise(y)
        for _ in range(iters):
            sent = y.filter("s > 0").select(F.col("node").alias("v"), *[(F.col(c) / F.col("s")).alias(c) for c in cols])
            got = both.join(sent, "v").groupBy(F.col("u").alias("node")).agg(*[F.sum(c).alias("_" + c) for c in cols])
            y = orthonormalise(y.join(got, "node", "left").select("node", "s", *[
                ((F.col(c) + F.coalesce(F.col("_" + c) / F.col("s"), F.lit(0.0))) / 2.0).alias(c) for c in cols]))
    finally:
        both.unpersist()
    coord = lambda c: F.when(F.col("s") > 0, F.col(c) / F.col("s")).otherwise(F.lit(0.0))
    return y.select("node", coord("y0").alias("x"), coord("y1").alias("y") if k > 1 else F.lit(0.0).alias("y"))
