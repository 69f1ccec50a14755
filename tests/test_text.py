import html as htmlmod
import re

import numpy as np
import pytest


def _py_lines(text):
    out = []
    for i, line in enumerate(text.split("\n")):
        sq = re.sub(r"\s+", " ", line).strip()
        if len(sq) >= 50:
            out.append((i, sq))
    return out


def _py_page_text(h):
    if h is None:
        return None
    t = re.sub(r"(?is)<script\b[^>]*>.*?</script\s*>", "", h)
    t = re.sub(r"(?is)<style\b[^>]*>.*?</style\s*>", "", t)
    t = re.sub(r"(?s)<!--.*?-->", "", t)
    t = re.sub(r"(?s)<[^>]*>", "", t)

    def ent(m):
        e = m.group(0)
        if e.startswith("&#x") or e.startswith("&#X"):
            return chr(int(e[3:-1], 16))
        if e.startswith("&#"):
            return chr(int(e[2:-1]))
        return {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&nbsp;": "\xa0"}[e]
    t = re.sub(r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|amp|lt|gt|quot|nbsp);", ent, t)
    return re.sub(r"\s+", " ", t).strip()


def test_crawl_on_linked_pages(spark):
    # Made-up pages: 1 -> 2 -> 3 -> 4 -> 5, and 1 -> 3.
    from strata.operators.graph import bfs
    e = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (4, 5), (1, 3)], "src long, dst long")
    d = {r.node: r.dist for r in bfs(e, spark.createDataFrame([(1,)], "node long"), 3).collect()}
    assert d == {1: 0, 2: 1, 3: 1, 4: 2, 5: 3}
