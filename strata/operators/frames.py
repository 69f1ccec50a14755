"""Relational building blocks that take more than one Spark call."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.session import cut


#: An exact draw splits the range of places into so many parts (as bits) at a time, and
#: sorts the places of a part on the driver once there are few enough.
RANGE_BITS, MOST_PLACES = 12, 10_000


def with_row_id(df: DataFrame, order_by: list[str], name: str = "row_id") -> DataFrame:
    """Dense 0-based ids in ``order_by`` order without a single-task window.

    Rows are range-partitioned on the order keys and checkpointed, so the
    partition boundaries are fixed; per-partition counts (one row per
    partition) give each partition its offset, and a row number within the
    partition completes the id.  ``order_by`` must be unique.
    """
    ranged = cut(df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
                 .withColumn("_pid", F.spark_partition_id()))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_pid").orderBy(*order_by)
    out = ranged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_off") + F.row_number().over(within) - 1).cast("long")) \
              .drop("_pid", "_off")


def running_counts(df: DataFrame, col: str) -> DataFrame:
    """``(col, smaller, upto)`` per distinct non-null value: how many rows hold
    a smaller value, and a smaller or equal one.

    Values are counted first, then range-partitioned; partition totals
    give each partition its start, so no task sees more than its own range.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ranged = cut(counts.repartitionByRange(col).withColumn("_pid", F.spark_partition_id()))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_pid").agg(F.sum("_n").alias("_t")).select(
        "_pid", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_start"))
    upto = F.col("_start") + F.sum("_n").over(Window.partitionBy("_pid").orderBy(col))
    return ranged.join(starts, "_pid").select(col, "_n", upto.alias("upto")).select(
        col, (F.col("upto") - F.col("_n")).alias("smaller"), "upto")


def bounds(df: DataFrame, col: str) -> tuple:
    """(min, max) of a column, one row to the driver."""
    r = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return r["lo"], r["hi"]


def equal_width_histogram(df: DataFrame, col: str, bins: int, by: list[str] | None = None) -> DataFrame:
    """Counts in ``bins`` equal-width bins from the minimum to the maximum.

    The maximum falls in the last bin; when min equals max every value is in
    bin 0.  Empty bins are included.  Bounds are computed per group of ``by``
    (one aggregate row per group) and joined back.
    """
    drop_key = not by
    if drop_key:
        # A constant group key turns the single-group case into an equi-join.
        df = df.withColumn("_g", F.lit(0))
        by = ["_g"]
    stats = df.groupBy(*by).agg(F.min(col).cast("double").alias("_lo"),
                                F.max(col).cast("double").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    stats = stats.withColumn("_w", width)
    joined = df.join(F.broadcast(stats) if drop_key else stats, by)
    b = F.when(F.col("_w") > 0, F.least(F.floor((F.col(col) - F.col("_lo")) / F.col("_w")),
                                        F.lit(bins - 1))).otherwise(F.lit(0)).cast("int")
    counts = joined.groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    grid = grid.select(*by, "bin",
                       (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lo"),
                       (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("hi"))
    out = (grid.join(counts, [*by, "bin"], "left")
               .select(*by, "bin", "lo", "hi", F.coalesce("count", F.lit(0)).alias("count")))
    return out.drop("_g") if drop_key else out


def hash_unit(seed: int, *cols) -> Column:
    """A uniform number in [0, 1) from a seeded hash of ``cols``; the same for
    a row whatever the partitioning."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))


def sample_exact(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, count)`` rows drawn uniformly without replacement.

    A row's place in the draw is a seeded hash of its content and of its number among equal
    rows, so the draw doesn't depend on files or partitions.  The ``n`` smallest places win.
    The nth place is found from counts per range of places; only counts and the places of
    one narrow range reach the driver, whatever the size of the sample.
    """
    content = F.xxhash64(*df.columns)
    copies = cut(df.groupBy(content.alias("row")).agg(F.count(F.lit(1)).alias("copies")))
    placed = copies.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(
        "row", F.struct(F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row", "copy"), 1).alias("u"), "row", "copy").alias("place"))
    low, bits, missing, inside = 0, 63, n, placed
    total = copies.agg(F.sum("copies")).first()[0] or 0
    if n >= total:
        return df
    while total > MOST_PLACES and bits > RANGE_BITS:
        bits -= RANGE_BITS
        span = F.shiftrightunsigned(F.col("place.u") - F.lit(low), bits)
        for r in inside.groupBy(span.alias("span")).count().orderBy("span").collect():
            if r["count"] >= missing:
                break
            missing -= r["count"]
        low, total = low + (r["span"] << bits), r["count"]
        inside = placed.filter((F.col("place.u") >= low) & (F.col("place.u") <= low + (1 << bits) - 1))
    drawn = placed.limit(0)
    if n > 0:
        last = sorted(tuple(r["place"]) for r in inside.select("place").collect())[missing - 1]
        drawn = placed.filter(F.col("place") <= F.struct(*(F.lit(x).cast("long").alias(c) for x, c in zip(last, ("u", "row", "copy")))))
    times = drawn.groupBy("row").agg(F.count(F.lit(1)).alias("_times"))
    # Rows are fetched once each and then repeated as often as they were drawn.
    kept = df.withColumn("_row", content).join(times.withColumnRenamed("row", "_row"), "_row").dropDuplicates(["_row"])
    return kept.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_times"))).select(*df.columns)


def _bit(position: Column) -> Column:
    """``1 << position`` as a long, for positions below 53."""
    return F.pow(F.lit(2.0), position).cast("long")


def overlap_counts(members: DataFrame, group: list[str], item: list[str], set_col: str,
                   sets: DataFrame | None = None) -> DataFrame:
    """Inclusive and exclusive sizes of every non-empty combination of sets.

    ``members`` holds one row per (group, set, item).  Each item gets the
    bit mask of the sets holding it; exclusive counts are counts per mask, and
    inclusive counts sum the exclusive counts of every superset mask.  The
    sets of one group are few (they become bits), the items many.  ``sets``
    names all (group, set) pairs if some of them may have no member.
    """
    names = (members if sets is None else sets).select(*group, set_col).distinct()
    w = Window.partitionBy(*group).orderBy(set_col)
    names = names.withColumn("_bit", (F.row_number().over(w) - 1).cast("int"))
    # Sets become bits of a mask, so a group may hold at most 52 of them.
    tagged = members.join(names, [*group, set_col])
    masks = tagged.groupBy(*group, *item).agg(
        F.bit_or(_bit(F.col("_bit"))).alias("_mask"))
    per_mask = masks.groupBy(*group, "_mask").agg(F.count(F.lit(1)).alias("_n"))
    listed = names.groupBy(*group).agg(F.sort_array(F.collect_list(F.struct("_bit", set_col))).alias("_s"))
    combos = listed.withColumn("_k", F.size("_s")).withColumn(
        "_combo", F.explode(F.sequence(F.lit(1).cast("long"), _bit(F.col("_k")) - 1)))
    combos = combos.withColumn("combo", F.array_join(F.transform(
        F.filter("_s", lambda s: F.col("_combo").bitwiseAND(_bit(s["_bit"])) != 0),
        lambda s: s[set_col]), "&"))
    j = combos.join(per_mask, group, "left")
    sup = (F.col("_mask").bitwiseAND(F.col("_combo")) == F.col("_combo"))
    return (j.groupBy(*group, "combo", "_combo")
             .agg(F.sum(F.when(sup, F.col("_n")).otherwise(0)).alias("inclusive"),
                  F.sum(F.when(F.col("_mask") == F.col("_combo"), F.col("_n")).otherwise(0)).alias("exclusive"))
             .select(*group, "combo", F.col("inclusive").cast("long"), F.col("exclusive").cast("long")))
