"""Manifests against hash trees built one node at a time."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm.merkle_manifest import build_manifest, verify

COLUMNS = ["id", "lang", "text"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """Root, and the siblings of every node from the bottom up."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            proofs[k] += "".join(nodes[j] for j in (i - 1, i + 1) if j // 2 == i // 2 and 0 <= j < len(nodes))
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_proofs_equal_plain_trees(spark, levels):
    rows = [(i, "ab"[i % 7 == 0], f"text {i} é") for i in range(37)] + [(50, None, None), (51, "é", ""), (52, "z", "x" * 50_000)]
    docs = spark.createDataFrame(rows, "id long, lang string, text string").withColumns({"leaf": F.lit(1), "tree": F.lit("x")})
    manifest = build_manifest(docs, COLUMNS, "id", "lang", levels)
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    inner = {g: tree([leaf(r) for r in groups[g]]) for g in names}
    root, outer = tree([inner[g][0] for g in names])
    want = {r[0]: (leaf(r), inner[g][0], p + up) for g, up in zip(names, outer) for r, p in zip(groups[g], inner[g][1])}
    changed = docs.withColumn("text", F.when(F.col("id") == 5, "new").otherwise(F.col("text")))
    got = verify(manifest, changed, COLUMNS, "id", "lang").collect()
    assert manifest.root == root and len(got) == len(rows)
    for r in got:
        assert (r["leaf"], r["subroot"], "".join(x["before"] + x["after"] for x in r["proof"])) == want[r["id"]]
        assert r["verified"] == (r["id"] != 5) == (r["folded"] == root)


def test_repeated_and_unknown_rows(spark):
    rows = [(1, "a", "x")] * 5 + [(None, "a", "y"), (None, "a", "z"), (2, None, "w"), (2, None, "v")]
    docs = spark.createDataFrame(rows, "id long, lang string, text string")
    manifest = build_manifest(docs, COLUMNS, "id", "lang")
    checked = verify(manifest, docs, COLUMNS, "id", "lang").collect()
    assert len(checked) == len(rows) and all(r["verified"] for r in checked)
    # Neither an unknown id nor one of several leaves with the same id tells which leaf is meant.
    other = spark.createDataFrame([(9, "a", "x"), (2, None, "new"), (None, "a", "new")], docs.schema)
    assert [(r["proof"], r["verified"]) for r in verify(manifest, other, COLUMNS, "id", "lang").collect()] == [(None, False)] * 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "id long, lang string, text string")
    manifest = build_manifest(docs, COLUMNS, "id", "lang")
    assert manifest.root is None and verify(manifest, docs, COLUMNS, "id", "lang").collect() == []
