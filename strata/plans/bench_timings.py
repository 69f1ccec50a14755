"""Stage timings of two implementations: totals, speed-ups and failures.

``bench_timings`` holds one row per dataset, variant, stage and repetition;
a null time marks a baseline run that did not finish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources import read_table


def bench_speedup(spark: SparkSession, root: str) -> DataFrame:
    """Mean time of each variant per dataset and stage, plus a 'total' stage,
    and the candidate's speed-up over the baseline."""
    t = read_table(spark, root, "bench_timings")
    mean = lambda v: F.avg(F.when(F.col("variant") == v, F.col("seconds")))
    stages = t.groupBy("dataset", "stage").agg(
        F.max("n_rows").alias("n_rows"), F.max("n_cols").alias("n_cols"),
        mean("baseline").alias("baseline_s"), mean("candidate").alias("candidate_s"))
    totals = stages.groupBy("dataset").agg(
        F.lit("total").alias("stage"), F.max("n_rows").alias("n_rows"), F.max("n_cols").alias("n_cols"),
        F.sum("baseline_s").alias("baseline_s"), F.sum("candidate_s").alias("candidate_s"))
    out = stages.unionByName(totals)
    return out.withColumn("speedup", F.try_divide(F.col("baseline_s"),
                                                   F.when(F.col("candidate_s") != 0, F.col("candidate_s"))))


def bench_overall(spark: SparkSession, root: str) -> DataFrame:
    """Per variant: runs, unfinished runs, total time and cells per second."""
    t = read_table(spark, root, "bench_timings")
    ok = F.col("seconds").isNotNull()
    return (t.groupBy("variant")
             .agg(F.count(F.lit(1)).alias("runs"), F.count_if(~ok).alias("missing"),
                  F.sum("seconds").alias("total_s"),
                  F.sum(F.when(ok, F.col("n_rows") * F.col("n_cols"))).alias("_cells"))
             .withColumn("cells_per_s", F.try_divide(F.col("_cells").cast("double"), F.col("total_s")))
             .drop("_cells"))


# DuckDB statements used as independent checks.
SPEEDUP_SQL = r"""
WITH s AS (
  SELECT dataset, stage, max(n_rows) AS n_rows, max(n_cols) AS n_cols,
         avg(seconds) FILTER (WHERE variant = 'baseline') AS baseline_s,
         avg(seconds) FILTER (WHERE variant = 'candidate') AS candidate_s
  FROM bench_timings GROUP BY ALL
), u AS (
  SELECT * FROM s
  UNION ALL
  SELECT dataset, 'total', max(n_rows), max(n_cols), sum(baseline_s), sum(candidate_s) FROM s GROUP BY dataset
)
SELECT *, CASE WHEN candidate_s <> 0 THEN baseline_s / candidate_s END AS speedup FROM u
"""

OVERALL_SQL = r"""
SELECT variant, count(*)::BIGINT AS runs, count(*) FILTER (WHERE seconds IS NULL)::BIGINT AS missing,
       sum(seconds) AS total_s,
       sum(n_rows * n_cols) FILTER (WHERE seconds IS NOT NULL) / sum(seconds) AS cells_per_s
FROM bench_timings GROUP BY variant
"""
