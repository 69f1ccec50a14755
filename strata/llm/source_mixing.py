"""Mix sources to target weights by balanced sampling.

Every source has a share of all words as its target.  A source that is
smaller than its target repeats its documents, a larger one is sampled.  With
f = target / size of the source, each document is taken floor(f) times, and
once more with probability f - floor(f).  The extra copies are drawn by the
cube method (Deville and Tille 2004): the vector of inclusion probabilities
moves inside the null space of the balancing constraints until almost every
probability is 0 or 1, so the number of documents and of words stay at
their expected totals.

The flight runs in blocks of a few thousand documents.  Each block leaves at
most two undecided documents, which meet in new blocks until one small block
per source is left.  Its landing tries every choice for the undecided
documents and a dozen others, and takes the one nearest to the totals.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.frames import with_row_id
from strata.session import cut
from strata.sources.tables import read_table

BLOCK = 4_096
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
EPS = 1e-9
#: Documents of a source that are left to the landing besides those still open.
LANDING = 12


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``, one row per source.

    Sources in code point order (null last) weigh ``weights``, repeating, and
    share the sum of all sizes.  A target stops at ``most`` times its source's
    size; the excess goes to the others by weight until none is above.
    """
    ranked = with_row_id(sizes.withColumn("_last", F.col("source").isNull().cast("int"))
                              .withColumn("_key", F.coalesce("source", F.lit(""))), ["_last", "_key"], "_rank")
    weight = F.array(*(F.lit(float(w)) for w in weights))[(F.col("_rank") % len(weights)).cast("int")]
    ranked = cut(ranked.select("source", "source_size", weight.alias("w"),
                               (F.col("source_size") * float(most)).alias("cap")))
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0  # words per unit of weight; only rises, so that capped sources stay capped
    while True:
        free = F.col("cap") > F.col("w") * F.lit(level)
        left = ranked.agg(F.sum(F.when(~free, F.col("cap")).otherwise(0.0)), F.sum(F.when(free, F.col("w")))).first()
        if not left[1]:
            break
        higher = (total - left[0]) / left[1]
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return ranked.select("source", "source_size", F.least("cap", F.col("w") * F.lit(level)).alias("target"))


def flight(p: np.ndarray, size: np.ndarray, seed: int) -> np.ndarray:
    """Move probabilities to 0 or 1 while their sum and ``p @ size`` stay.

    At most two entries stay in between.  Three documents and two
    constraints always leave a direction to move in: the cross product of
    (1, 1, 1) and their sizes, or, for equal sizes, an exchange of two.
    """
    p, draw = p.copy(), random.Random(seed)
    open_: list[int] = []
    for k in range(len(p)):
        if not EPS < p[k] < 1 - EPS:
            p[k] = round(p[k])
            continue
        open_.append(k)
        if len(open_) < 3:
            continue
        a, b, c = open_
        u = (size[c] - size[b], size[a] - size[c], size[b] - size[a])
        if u == (0, 0, 0):
            u = (1.0, -1.0, 0.0)
        up = min((1 - p[i]) / d if d > 0 else p[i] / -d for i, d in zip(open_, u) if d)
        down = min(p[i] / d if d > 0 else (1 - p[i]) / -d for i, d in zip(open_, u) if d)
        step = up if draw.random() * (up + down) < down else -down
        for i, d in zip(open_, u):
            p[i] += step * d
            if not EPS < p[i] < 1 - EPS:
                p[i] = round(p[i])
        open_ = [i for i in open_ if 0 < p[i] < 1]
    return p


def landing_set(size: np.ndarray) -> np.ndarray:
    """Up to ``LANDING`` entries whose sizes halve from one to the next.

    Their sums come close to any total below the largest size.
    """
    order = np.argsort(size, kind="stable")
    aims = size[order[-1]] / 2.0 ** np.arange(1, LANDING + 1)
    return np.unique(order[np.minimum(np.searchsorted(size[order], aims), len(order) - 1)])


def landing(p: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the few open entries: the choice whose words, then documents,
    are nearest to the expected totals."""
    open_ = np.flatnonzero((p > 0) & (p < 1))
    choices = (np.arange(1 << len(open_))[:, None] >> np.arange(len(open_))) & 1
    error = np.abs(choices @ size[open_] - p[open_] @ size[open_]) + np.abs(choices.sum(1) - p[open_].sum())
    out = p.copy()
    out[open_] = choices[np.argmin(error)]
    return out


def _fly(rows: DataFrame) -> DataFrame:
    """One round over blocks; ``p`` becomes 0, 1 or stays open.  A source that
    fits into one block lands."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["h", "id", "size"], kind="stable")
        size, p = block["size"].to_numpy(float), block["p"].to_numpy(float)
        flies, last = np.ones(len(p), bool), block["blocks"].iloc[0] <= 1
        if last:
            flies[landing_set(size)] = False
        out = p.copy()
        out[flies] = flight(p[flies], size[flies], int(block["h"].iloc[0]))
        if last:
            out = landing(out, size)
        return block.assign(p=out)

    return rows.groupBy("source", "block").applyInPandas(run, rows.schema)


def balanced_draw(rows: DataFrame, block: int = BLOCK) -> DataFrame:
    """``(id, source, size, p)`` with every probability ``p`` moved to 0 or 1.
    Further columns stay with their rows.

    Per source the drawn sizes add up to the expected total but for the
    landing, whose error is a few words where sizes vary.  Draws depend on
    the rows alone, not on their order or partitions.
    """
    rows = rows.withColumn("h", F.xxhash64(F.lit(5), "id", "size"))
    done = []
    salt = 0
    while True:
        groups = rows.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
        groups = cut(groups)
        most = groups.agg(F.max("blocks")).first()[0] or 0
        spread = F.pmod(F.xxhash64(F.lit(salt), "h"), F.col("blocks"))
        placed = (rows.join(groups.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
                      .select(*rows.columns, "blocks", spread.alias("block")))
        moved = cut(_fly(placed).drop("block", "blocks"))
        if most <= 1:
            return _union([*done, moved]).drop("h")
        done.append(moved.filter("p <= 0 or p >= 1"))
        rows = moved.filter("p > 0 and p < 1")
        salt += 1


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS,
                id_col: str = "doc_id") -> DataFrame:
    """``(id_col, source, size, source_size, target, taken)`` for every row.

    ``taken`` is the number of words that the mix takes from the document,
    repeats counted: a multiple of its size, at most ``most`` times.  Null
    texts and texts without words have size 0 and are taken 0 words.  Rows
    without a source form a source of their own.
    """
    sized = docs.select(F.col(id_col).alias("id"), "source", word_count(F.col("text")).alias("size"))
    return _taken(cut(sized), weights, most).withColumnRenamed("id", id_col)


def _taken(sized: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """``(id, source, size)`` with ``source_size``, ``target`` and ``taken``.
    Further columns stay with their rows."""
    sources = cut(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most))
    facts = sources.select(F.col("source").alias("_s"), "source_size", "target",
                           F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                            .otherwise(0.0).alias("f"))
    rates = facts.select("_s", F.least(F.floor(F.col("f") + EPS), F.lit(most)).alias("whole"), "f")
    rows = (sized.join(rates, F.col("source").eqNullSafe(F.col("_s")))
                 .select(*sized.columns, F.greatest(F.col("f") - F.col("whole"), F.lit(0.0)).alias("p")))
    drawn = balanced_draw(rows)
    out = drawn.join(facts, F.col("source").eqNullSafe(F.col("_s")))
    copies = F.least(F.floor(F.col("f") + EPS), F.lit(most)) + F.col("p")
    return out.select(*sized.columns, "source_size", "target", (F.col("size") * copies).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS,
                    id_col: str = "doc_id") -> DataFrame:
    """The documents of the mix with all their columns, and ``size``,
    ``source_size``, ``target`` and ``taken`` as in ``mix_sources``.

    Documents of which the mix takes no words are left out; those without
    words stay.  Every row is drawn for itself, also where ids repeat or are
    null.  The new columns replace columns of the same name.
    """
    added = ["size", "source_size", "target", "taken"]
    rows = cut(docs.drop(*added).withColumn("_row", F.monotonically_increasing_id()))
    # Only equal documents share an id here, so the draw does not depend on the order of rows.
    sized = cut(rows.select(F.xxhash64(id_col, "text").alias("id"), "source", word_count(F.col("text")).alias("size"), "_row"))
    drawn = _taken(sized, weights, most).filter("taken > 0 or size = 0").select("_row", *added)
    return rows.join(drawn, "_row").drop("_row")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mix_sources(read_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")
