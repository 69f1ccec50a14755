"""Exact nearest neighbours of binary codes by multi-index hashing.

A 64-bit code is cut into four segments of 16 bits, and every segment has its
own index.  If two codes differ in at most d bits, they differ in at most d // 4
bits in some segment.  The search therefore looks up segments at distance 0,
then 1, and so on.  After radius r, every code within 4 * (r + 1) - 1 bits has
been seen, and a query ends as soon as its kth neighbour lies within that
bound.  Norouzi, Punjani and Fleet (2012) describe the method.

Equal codes are one entry with their smallest ids, so that a vector which
a third of all rows share costs as much as any other.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.session import cut
from strata.sources.tables import read_table

BITS, SEGMENT = 64, 16
SEGMENTS = BITS // SEGMENT
#: Neighbours of a query.
K = 10
#: Largest index, in rows of four numbers, that every executor gets a copy of.
BROADCAST_ROWS = 1_000_000
#: Lookups of a task, about.
TASK_PROBES = 1_000_000
_VALUES = np.arange(1 << SEGMENT)
_WEIGHT = np.array([v.bit_count() for v in range(1 << SEGMENT)])


def sign_code(vector: Column) -> Column:
    """The signs of the first 64 numbers of a vector as the bits of a long.

    Missing numbers count as not positive; a null vector has no code.
    """
    bits = F.transform(F.slice(vector, 1, BITS), lambda x, i: F.when(x > 0, F.expr("1L")).otherwise(F.expr("0L")))
    code = F.aggregate(bits, F.expr("0L"), lambda a, b: F.shiftleft(a, 1).bitwiseOR(b))
    return F.when(vector.isNotNull(), code)


def _segment(code: Column, i: int) -> Column:
    return F.shiftrightunsigned(code, i * SEGMENT).bitwiseAND(F.lit((1 << SEGMENT) - 1)).cast("int")


def _segments(codes: DataFrame, name: str) -> DataFrame:
    """One row per code and segment: the columns, ``s`` and the segment's value."""
    return codes.select("*", F.posexplode(F.array(*(_segment(F.col("code"), i) for i in range(SEGMENTS)))).alias("s", name))


def nearest_neighbors(codes: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """``(query_id, rank, neighbor_id, distance)``: the ``k`` rows of ``codes``
    nearest to each row of ``queries``, by distance, then id.

    Both tables have ``id`` and ``code``.  A query is not its own neighbour.
    Rows without an id or a code are left out, and repeated rows count once.
    If there are fewer than ``k`` others, all of them are returned.
    """
    codes = codes.filter("id is not null and code is not null").select("id", "code").distinct()
    by_id = Window.partitionBy("code").orderBy("id")
    # A query may meet itself, so one more than k ids of a code can matter.
    entries = cut(codes.withColumn("r", F.row_number().over(by_id)).filter(F.col("r") <= k + 1)
                       .groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids"),
                                            F.count(F.lit(1)).alias("n")))
    queries = cut(queries.filter("id is not null and code is not null").select("id", "code").distinct())
    index = cut(_segments(entries.select("code", F.col("ids")[0].alias("first")), "v"))
    # Probes are many more than they look to the planner, so it must not broadcast them.
    held = F.broadcast(index) if index.count() <= BROADCAST_ROWS else index.hint("merge")
    # A code further away than ``limit`` can't be among the nearest any more.
    left = cut(queries.select("code", F.lit(BITS).alias("limit")).distinct())
    total = entries.agg(F.sum("n")).first()[0] or 0
    need = min(k + 1, total)
    nearest = Window.partitionBy("q").orderBy("d", "first")
    done, found = [], None
    for radius in range(SEGMENT + 1):
        waiting, masks = left.count(), _VALUES[_WEIGHT == radius].astype(np.int32)
        if not waiting:
            break
        tasks = waiting * SEGMENTS * len(masks) // TASK_PROBES + 1
        probes = (_segments(left.repartition(tasks, "code"), "u").withColumn("mask", F.explode(F.lit(masks)))
                  .select(F.col("code").alias("q"), "limit", "s", F.col("u").bitwiseXOR(F.col("mask")).alias("v")))
        met = probes.join(held, ["s", "v"]).withColumn("x", F.col("q").bitwiseXOR(F.col("code")))
        # A pair of codes counts once: in the nearest of its segments, the first one on ties.
        near = F.array(*(F.bit_count(_segment(F.col("x"), i)) for i in range(SEGMENTS)))
        met = met.filter((F.array_min(near) == radius) & (F.array_position(near, radius) == F.col("s") + 1))
        new = met.select("q", "limit", "code", "first", F.bit_count("x").alias("d")).filter("d <= limit").drop("limit")
        seen = new if found is None else new.unionByName(found)
        # By distance and smallest id, the k + 1 nearest codes hold the k + 1 nearest rows.
        best = seen.withColumn("r", F.row_number().over(nearest)).filter(F.col("r") <= k + 1).drop("r")
        found = cut(best)
        bound = SEGMENTS * (radius + 1) - 1
        inside = (found.filter(F.col("d") <= bound).join(entries.select("code", "n"), "code")
                       .groupBy("q").agg(F.sum("n").alias("n")).filter(F.col("n") >= need))
        ended = cut(inside.select("q"))
        done.append(found.join(ended, "q", "left_semi"))
        found = cut(found.join(ended, "q", "left_anti"))
        full = found.groupBy(F.col("q").alias("code")).agg(F.max("d").alias("furthest"), F.count(F.lit(1)).alias("n")).filter(F.col("n") > k)
        left = cut(left.join(ended.withColumnRenamed("q", "code"), "code", "left_anti").join(full, "code", "left")
                       .select("code", F.coalesce("furthest", F.lit(BITS)).alias("limit")))
    near = found if found is not None else left.select(F.col("code").alias("q"), "code", F.lit(0).alias("d"))
    for part in done:
        near = near.unionByName(part)
    answers = (near.join(entries, "code").select("q", "d", F.explode("ids").alias("neighbor_id"))
                   .withColumn("r", F.row_number().over(Window.partitionBy("q").orderBy("d", "neighbor_id")))
                   .filter(F.col("r") <= k + 1).groupBy("q")
                   .agg(F.array_sort(F.collect_list(F.struct("d", "neighbor_id"))).alias("near")))
    others = F.slice(F.filter("near", lambda x: x["neighbor_id"] != F.col("id")), 1, k)
    return (queries.join(answers, queries["code"] == answers["q"])
                   .select(F.col("id").alias("query_id"), F.posexplode(others).alias("rank", "x"))
                   .select("query_id", (F.col("rank") + 1).alias("rank"), "x.neighbor_id", F.col("x.d").alias("distance")))


def embedding_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Neighbours of every 20th embedding among all, by the signs of their numbers."""
    codes = cut(read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code")))
    return nearest_neighbors(codes, codes.filter("id % 20 = 0"))
