"""Trailing-window operators over panel data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def trailing_mean(value: str, keys: list[str], day: Column | str, days: int) -> Column:
    """Mean of ``value`` over rows of the same ``keys`` whose day lies in
    ``(d - days, d]``, the current row included (frame open on the left).

    ``day`` is an integer day number such as ``unix_date(month_start)``.
    """
    day = F.col(day) if isinstance(day, str) else day
    w = Window.partitionBy(*keys).orderBy(day).rangeBetween(-(days - 1), 0)
    return F.avg(value).over(w)


def trailing_mean_tie_break(df: DataFrame, value: str, keys: list[str], day: str,
                            order: str, days: int, out: str) -> DataFrame:
    """Trailing mean that stops at the current row among rows of equal day.

    Rows of earlier days in ``(d - days, d)`` all count; rows of the same day
    count only up to the current row in ``order``.  This is the semantics of
    a time-indexed rolling mean over rows sorted by time, where later rows of
    the same time are not yet seen.  It is computed as per-day sums over a
    range frame that ends one day back, joined to a running sum within the day,
    so no window frame ever has to hold a whole hot key.
    """
    per_day = df.groupBy(*keys, day).agg(F.sum(value).alias("_s"), F.count(value).alias("_c"))
    w_prev = Window.partitionBy(*keys).orderBy(day).rangeBetween(-(days - 1), -1)
    per_day = per_day.select(*keys, day,
                             F.coalesce(F.sum("_s").over(w_prev), F.lit(0.0)).alias("_ps"),
                             F.coalesce(F.sum("_c").over(w_prev), F.lit(0)).alias("_pc"))
    w_run = Window.partitionBy(*keys, day).orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0)
    cur = df.withColumn("_rs", F.sum(value).over(w_run)).withColumn("_rc", F.count(value).over(w_run))
    out_df = cur.join(per_day, [*keys, day], "left")
    return out_df.withColumn(out, (F.col("_ps") + F.col("_rs")) / (F.col("_pc") + F.col("_rc"))) \
                 .drop("_rs", "_rc", "_ps", "_pc")
