"""A Merkle manifest of a dataset, with a proof for every row.

A row's leaf is the SHA-256 of its columns.  The leaves of a group ascend by id;
every two consecutive nodes have a parent, whose digest is the hash of
theirs, until one node remains.  The groups' roots are joined in the same way to
the root of the dataset.

The store is content-addressed: it maps a digest to the digests of its children,
so equal subtrees are stored once.  A request for a leaf starts at the root. The
digits of the leaf's rank select a child at every node, and the children
not selected are the proof.  Collected on the way down, they are reversed at the end.

Records of ten levels travel together as one row (a pack), and requests for leaves of
one pack descend to it as one.  A shuffle therefore serves ten levels,
and no task holds more than a pack.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.frames import with_row_id
from strata.session import cut

#: Children of a node.
FANOUT = 2
#: Levels of a pack; it holds up to FANOUT ** LEVELS nodes of the level below.
LEVELS = 10

_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def row_digest(*columns: str) -> Column:
    """SHA-256 of the columns in order: ``-`` for null, else the length of the
    value in UTF-8 bytes, a colon and the value."""
    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@dataclass
class Forest:
    """Hash trees over ranked nodes, one for each value of ``tree``.

    ``packs`` holds the records of each tier of packs, lowest first, by the digest
    of their top; ``tops`` has ``(tree, digest, tier)``: the root of each
    tree and the tier of its pack.
    """
    levels: int
    packs: list[DataFrame] = field(default_factory=list)
    tops: DataFrame | None = None


def _pack(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """Hash the nodes of each pack up to its top."""
    for batch in batches:
        digests, records, heights = [], [], []
        for nodes, alone in zip(batch.column("nodes").to_pylist(), batch.column("alone").to_pylist()):
            level, known, height = [n["digest"] for n in nodes], {}, 0
            # The only pack of a tree ends at the first single node; others have all their levels.
            while len(level) > 1 or (not alone and height < levels):
                runs = [level[i:i + FANOUT] for i in range(0, len(level), FANOUT)]
                level, height = [_digest("".join(run)) for run in runs], height + 1
                known.update(zip(level, runs))
            digests.append(level[0]), records.append(list(known.items())), heights.append(height)
        yield pa.RecordBatch.from_arrays(
            [batch.column("tree"), batch.column("block"), batch.column("alone"), pa.array(digests, pa.string()),
             pa.array(records, pa.map_(pa.string(), pa.list_(pa.string()))), pa.array(heights, pa.int32())],
            ["tree", "block", "alone", "digest", "records", "height"])


def build_forest(nodes: DataFrame, levels: int = LEVELS) -> Forest:
    """The trees over ``nodes``: ``(tree, rank, digest)``, ranks from 0 without a gap."""
    forest, size, kind = Forest(levels), FANOUT**levels, dict(nodes.dtypes)["tree"]
    while True:
        sizes = nodes.groupBy("tree").agg((F.count(F.lit(1)) <= size).alias("alone"))
        grouped = (nodes.groupBy("tree", F.floor(F.col("rank") / size).alias("block"))
                        .agg(F.sort_array(F.collect_list(F.struct("rank", "digest"))).alias("nodes"))
                        .join(sizes, "tree"))
        tier = cut(grouped.mapInArrow(lambda batches: _pack(batches, levels), f"tree {kind}, block long, alone boolean, digest string, "
                                             "records map<string, array<string>>, height int"))
        forest.packs.append(tier.select("digest", "records", "height"))
        tops = tier.filter("alone").select("tree", "digest", F.lit(len(forest.packs) - 1).alias("tier"))
        forest.tops = tops if forest.tops is None else forest.tops.unionByName(tops)
        nodes = tier.filter("not alone").select("tree", F.col("block").alias("rank"), "digest")
        if nodes.isEmpty():
            return forest


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer the requests for the nodes of each pack."""
    for batch in batches:
        row, ranks, digests, paths = [], [], [], []
        columns = (batch.column(c).to_pylist() for c in ("digest", "records", "height", "wanted", "path"))
        for k, (top, records, height, wanted, above) in enumerate(zip(*columns)):
            known = dict(records)
            for rank in wanted:
                node, path = top, list(above)
                for level in range(height - 1, -1, -1):
                    digit, children = rank // FANOUT**level % FANOUT, known[node]
                    path.append({"before": "".join(children[:digit]), "after": "".join(children[digit + 1:])})
                    node = children[digit]
                row.append(k), ranks.append(rank), digests.append(node), paths.append(path)
        yield pa.RecordBatch.from_arrays(
            [batch.column("tree").take(pa.array(row, pa.int64())), pa.array(ranks, pa.int64()), pa.array(digests, pa.string()),
             pa.array(paths, pa.list_(_STEP))], ["tree", "rank", "digest", "path"])


def descend(forest: Forest, requests: DataFrame) -> DataFrame:
    """``(tree, rank, digest, path)`` for each distinct requested ``(tree, rank)``.

    ``path`` lists the children passed by, from the root down, each as the digests
    ``before`` and ``after`` the selected one.
    """
    kind = dict(requests.dtypes)["tree"]
    schema = f"tree {kind}, rank long, digest string, path array<struct<before: string, after: string>>"
    found, size = None, FANOUT**forest.levels
    for tier in range(len(forest.packs) - 1, -1, -1):
        start = forest.tops.filter(F.col("tier") == tier).select(
            "tree", F.lit(0).cast("long").alias("block"), "digest", F.array().cast("array<struct<before: string, after: string>>").alias("path"))
        reached = start if found is None else start.unionByName(found.withColumnRenamed("rank", "block"))
        wanted = (requests.select("tree", F.floor(F.col("rank") / size**tier).alias("rank")).distinct()
                          .groupBy("tree", F.floor(F.col("rank") / size).alias("block")).agg(F.collect_list("rank").alias("wanted")))
        same = reached["tree"].eqNullSafe(wanted["tree"]) & (reached["block"] == wanted["block"])
        asked = wanted.join(reached, same).select(wanted["tree"], "wanted", "digest", "path")
        found = asked.join(forest.packs[tier].dropDuplicates(["digest"]), "digest").mapInArrow(_descend, schema)
        found = cut(found) if tier else found
    return found


@dataclass
class Manifest:
    """``leaves`` has ``(tree, rank, group, id, leaf)``; ``groups`` has ``(tree, subroot, above)``
    with the path from the root down to the group's root."""
    leaves: DataFrame
    groups: DataFrame
    forest: Forest
    root: str | None


def build_manifest(docs: DataFrame, columns: list[str], id_col: str, group_col: str, levels: int = LEVELS) -> Manifest:
    """Hash ``columns`` of every row and build the trees.

    Groups ascend by their UTF-8 bytes, null first; leaves by id (null first), then digest,
    so equal rows are interchangeable.  An empty table has no root.
    """
    rows = docs.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), row_digest(*columns).alias("leaf"))
    placed = with_row_id(rows, ["group", "id", "leaf"], "place")
    first = cut(placed.groupBy("group").agg(F.min("place").alias("first")))
    numbered = cut(with_row_id(first, ["group"], "tree"))
    leaves = cut(placed.join(numbered, placed["group"].eqNullSafe(numbered["group"])).select(
        "tree", (F.col("place") - F.col("first")).alias("rank"), placed["group"], "id", "leaf"))
    forest = build_forest(leaves.select("tree", "rank", F.col("leaf").alias("digest")), levels)
    whole = F.lit(0).cast("long").alias("tree")
    crown = build_forest(forest.tops.select(whole, F.col("tree").alias("rank"), "digest"), levels)
    above = descend(crown, numbered.select(whole, F.col("tree").alias("rank")))
    groups = cut(above.select(F.col("rank").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("above")))
    top = crown.tops.first()
    return Manifest(leaves, groups, forest, top["digest"] if top else None)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof (from the leaf up) lead to."""
    return F.aggregate(proof, leaf, lambda node, x: F.sha2(F.concat(x["before"], node, x["after"]), 256))


def verify(manifest: Manifest, docs: DataFrame, columns: list[str], id_col: str, group_col: str) -> DataFrame:
    """Check every row of ``docs``, as received, against the manifest.

    A row belongs to the leaf with its group, id and content.  If there is none, it belongs
    to the leaf with its group and id, provided that there is only one such leaf; it
    then counts as changed.  Rows without either are unknown: their proof and digests are
    null.  Returns ``id``, ``leaf`` and ``subroot`` as recorded, ``proof`` from the leaf
    up (``before`` and ``after`` at each level), ``folded`` (the root that the received
    row leads to) and ``verified`` (whether that is the root).
    """
    received = (docs.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), row_digest(*columns).alias("got"))
                    .groupBy("group", "id", "got").agg(F.count(F.lit(1)).alias("times")))
    leaves = manifest.leaves
    exact = leaves.groupBy("group", "id", "leaf").agg(F.min(F.struct("tree", "rank", "leaf")).alias("same"))
    alone = leaves.groupBy("group", "id").agg(F.min(F.struct("tree", "rank", "leaf")).alias("only"), F.count(F.lit(1)).alias("n"))
    alone = alone.filter("n = 1 and id is not null")

    def same(a: DataFrame, b: DataFrame) -> Column:
        return a["group"].eqNullSafe(b["group"]) & a["id"].eqNullSafe(b["id"])

    met = received.join(exact, same(received, exact) & (received["got"] == exact["leaf"]), "left")
    met = met.select(received["group"], received["id"], "got", "times", "same")
    met = met.join(alone, same(met, alone), "left").select(met["id"], "got", "times", F.coalesce("same", "only").alias("at"))
    met = cut(met.select("id", "got", "times", "at.*"))
    paths = descend(manifest.forest, met.filter("rank is not null").select("tree", "rank")).select("tree", "rank", "path")
    up = F.reverse(F.concat("above", "path"))
    proven = (met.join(paths, ["tree", "rank"], "left").join(manifest.groups, "tree", "left")
                 .withColumn("proof", up).withColumn("folded", fold(F.col("got"), F.col("proof"))))
    root = F.lit(manifest.root)
    return (proven.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "times")))
                  .select("id", "leaf", "subroot", "proof", "folded", F.coalesce(F.col("folded") == root, F.lit(False)).alias("verified")))
