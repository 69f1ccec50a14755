"""Panel series preparation: positions, splits, sliding windows, scaling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_steps(df: DataFrame, keys: list[str], time: str, step: str = "step",
               length: str | None = None) -> DataFrame:
    """0-based position of each row in its series, and optionally the series length."""
    w = Window.partitionBy(*keys).orderBy(time)
    out = df.withColumn(step, (F.row_number().over(w) - 1).cast("int"))
    if length:
        out = out.withColumn(length, F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return out


def sliding_windows(series: DataFrame, keys: list[str], time: str, value: str,
                    n_in: int, n_out: int) -> DataFrame:
    """All full (input, output) windows of each series.

    One row per start position ``p`` with ``0 <= p <= n - n_in - n_out``:
    ``x`` holds values ``p .. p+n_in-1`` and ``y`` the next ``n_out`` values.
    Both arrays come from bounded row frames, so each series streams through
    one sort and is never collected whole.
    """
    w = Window.partitionBy(*keys).orderBy(time)
    out = (series.withColumn("start", (F.row_number().over(w) - 1).cast("int"))
           .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
           .withColumn("x", F.collect_list(value).over(w.rowsBetween(0, n_in - 1)))
           .withColumn("y", F.collect_list(value).over(w.rowsBetween(n_in, n_in + n_out - 1))))
    return (out.filter(F.col("start") <= F.col("_n") - n_in - n_out)
               .select(*keys, "start", "x", "y"))


def time_split(series: DataFrame, keys: list[str], time: str, frac: float) -> DataFrame:
    """First ``floor(n * frac)`` steps of each series are 'train', the rest 'test'."""
    out = with_steps(series, keys, time, "step", "_n")
    return out.withColumn("part", F.when(F.col("step") < F.floor(F.col("_n") * F.lit(frac)), "train")
                          .otherwise("test")).drop("_n")


def block_mean(series: DataFrame, keys: list[str], step: str, value: str, size: int = 2) -> DataFrame:
    """Average adjacent positions: block ``floor(step / size)``."""
    return (series.groupBy(*keys, F.floor(F.col(step) / size).cast("int").alias("block"))
                  .agg(F.avg(value).alias("value"), F.count(value).cast("int").alias("n")))


def minmax(value: Column, lo: Column, hi: Column) -> Column:
    """Scale to [0, 1]; a constant range maps to 0."""
    return F.when(hi > lo, (value - lo) / (hi - lo)).otherwise(F.lit(0.0))
