"""Shipment series: monthly pill series per entity, prepared for forecasting.

A series is the monthly pill sum of valid rows of one entity (buyer, cleaned
drug name, dose), ordered by month, present months only.  The jobs here cut
series into sliding windows, split them in time, change their resolution,
select series that shifted, prune correlated drug series, fit a pooled
next-month autoregression and score its recursive forecasts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators.blocks import block_pairs, stack
from strata.operators.series import block_mean, minmax, sliding_windows, time_split, with_steps
from strata.plans.shipments import ENTITY, entity_months, shipments, valid_rows
from strata.session import scratch_path

N_IN, N_OUT = 5, 1
TRAIN_FRAC = 0.68


def series(spark: SparkSession, root: str) -> DataFrame:
    em = entity_months(shipments(spark, root))
    return em.select(*ENTITY, "month_start", "pills")


def shipment_series_windows(spark: SparkSession, root: str) -> DataFrame:
    """Sliding windows of 5 input months and 1 output month per entity."""
    return sliding_windows(series(spark, root), ENTITY, "month_start", "pills", N_IN, N_OUT)


def shipment_series_time_split(spark: SparkSession, root: str) -> DataFrame:
    """Leading 68% of each series' months as train, the rest as test."""
    out = time_split(series(spark, root), ENTITY, "month_start", TRAIN_FRAC)
    return out.select(*ENTITY, "month_start", "step", "pills", "part")


def shipment_block_mean(spark: SparkSession, root: str) -> DataFrame:
    """Each series at half resolution: the mean of steps 2b and 2b+1."""
    s = with_steps(series(spark, root), ENTITY, "month_start")
    return block_mean(s, ENTITY, "step", "pills", 2).select(*ENTITY, "block", "value", "n")


def shipment_shifted_series(spark: SparkSession, root: str, min_shift: float = 0.4) -> DataFrame:
    """Series whose min-max scaled mean moved by ``min_shift`` or more between
    steps [10, 20) and [30, 40)."""
    s = with_steps(series(spark, root), ENTITY, "month_start")
    stats = s.groupBy(*ENTITY).agg(F.min("pills").alias("lo"), F.max("pills").alias("hi"))
    scaled = s.join(stats, ENTITY).withColumn("v", minmax(F.col("pills"), F.col("lo"), F.col("hi")))
    step = F.col("step")
    agg = scaled.groupBy(*ENTITY).agg(
        F.avg(F.when((step >= 10) & (step < 20), F.col("v"))).alias("early"),
        F.avg(F.when((step >= 30) & (step < 40), F.col("v"))).alias("late"))
    out = agg.filter(F.col("early").isNotNull() & F.col("late").isNotNull()) \
             .withColumn("shift", F.col("late") - F.col("early"))
    return out.filter(F.abs("shift") >= min_shift)


def shipment_prune_correlated(spark: SparkSession, root: str, threshold: float = 0.75) -> DataFrame:
    """Keep a drug series unless an earlier drug (by name), dropped or not,
    correlates with it above ``threshold`` in absolute value.

    Features are national monthly pill sums per drug over every valid month
    of the table, zero where a drug has no rows.  Each drug becomes one dense
    vector; pairs are scored block against block.
    """
    valid = valid_rows(shipments(spark, root))
    months = valid.select("month_start").distinct()
    # Distinct months are few (one per calendar month), so one ordered window is fine.
    months = months.withColumn("m", F.dense_rank().over(Window.orderBy("month_start")) - 1)
    n_months = months.count()
    sums = valid.groupBy("drug_name", "month_start").agg(F.sum("pills_per_month").alias("v"))
    sums = sums.join(F.broadcast(months), "month_start")
    vectors = sums.groupBy("drug_name").agg(
        F.map_from_entries(F.collect_list(F.struct("m", "v"))).alias("mv"))
    vectors = vectors.select("drug_name", F.transform(
        F.sequence(F.lit(0), F.lit(n_months - 1)),
        lambda i: F.coalesce(F.col("mv")[i], F.lit(0.0))).alias("vec"))

    def pairs(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        xa, xb = stack(a["vec"]), stack(b["vec"])
        ca, cb = xa - xa.mean(1, keepdims=True), xb - xb.mean(1, keepdims=True)
        na, nb = np.sqrt((ca ** 2).sum(1)), np.sqrt((cb ** 2).sum(1))
        with np.errstate(invalid="ignore", divide="ignore"):
            r = (ca @ cb.T) / np.outer(na, nb)
        ia, ib = np.nonzero(np.abs(np.nan_to_num(r, nan=0.0)) > threshold)
        da, db = a["drug_name"].to_numpy()[ia], b["drug_name"].to_numpy()[ib]
        lo, hi = np.where(da < db, da, db), np.where(da < db, db, da)
        keep = da != db
        return pd.DataFrame({"earlier": lo[keep], "later": hi[keep]})

    strong = block_pairs(vectors, None, "drug_name", pairs, "earlier string, later string",
                         block_size=512).distinct()
    dropped = strong.select(F.col("later").alias("drug_name")).distinct()
    return (vectors.select("drug_name")
            .join(dropped.withColumn("_d", F.lit(True)), "drug_name", "left")
            .select("drug_name", F.col("_d").isNull().alias("kept")))


# ---------------------------------------------------------------- forecasting

def _prepared(spark: SparkSession, root: str) -> DataFrame:
    """Series with step, part and train min/max scaling."""
    split = time_split(series(spark, root), ENTITY, "month_start", TRAIN_FRAC)
    train = split.filter(F.col("part") == "train")
    stats = train.groupBy(*ENTITY).agg(
        F.min("pills").alias("lo"), F.max("pills").alias("hi"),
        F.count(F.lit(1)).alias("n_train"),
        F.sort_array(F.collect_list(F.struct("step", "pills"))).alias("_hist"))
    stats = stats.withColumn("last_value", F.element_at(F.col("_hist"), -1)["pills"])
    out = split.join(stats, ENTITY)
    return out.withColumn("scaled", minmax(F.col("pills"), F.col("lo"), F.col("hi")))


def fit_forecaster(windows: DataFrame, reg: float = 1e-4) -> "LinearRegression":
    """Pooled next-step ridge autoregression on scaled training windows."""
    feats = windows.select(*[F.col("x")[i].alias(f"x{i}") for i in range(N_IN)],
                           F.col("y")[0].alias("label"))
    assembled = VectorAssembler(inputCols=[f"x{i}" for i in range(N_IN)],
                                outputCol="features").transform(feats)
    return LinearRegression(regParam=reg, elasticNetParam=0.0, standardization=False).fit(assembled)


def forecast_rows(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    prep = _prepared(spark, root)
    train = prep.filter(F.col("part") == "train")
    windows = sliding_windows(train, ENTITY, "month_start", "scaled", N_IN, N_OUT)
    model = fit_forecaster(windows)
    path = model_path or scratch_path(spark, "shipment-forecaster")
    model.write().overwrite().save(path)
    w = [float(c) for c in model.coefficients]
    b = float(model.intercept)

    # History: the last five scaled training values of each entity.
    hist = (train.groupBy(*ENTITY).agg(
        F.first("lo").alias("lo"), F.first("hi").alias("hi"), F.first("n_train").alias("n_train"),
        F.first("last_value").alias("last_value"),
        F.sort_array(F.collect_list(F.struct("step", "scaled"))).alias("h"))
        .filter(F.col("n_train") >= N_IN)
        .withColumn("win", F.transform(F.slice("h", -N_IN, N_IN), lambda s: s["scaled"])))
    test = prep.filter(F.col("part") == "test").select(*ENTITY, "month_start", "step", "pills")
    horizon = test.groupBy(*ENTITY).agg(F.max("step").alias("last_step"))
    hist = hist.join(horizon, ENTITY).withColumn("h_len", F.col("last_step") - F.col("n_train") + 1)

    def predict(win):
        acc = F.lit(b)
        for i, wi in enumerate(w):
            acc = acc + F.lit(wi) * F.element_at(win, i + 1)
        return acc

    init = F.struct(F.col("win").alias("win"), F.array().cast("array<double>").alias("out"))
    fc = F.aggregate(
        F.sequence(F.lit(1), F.col("h_len")), init,
        lambda acc, _: F.struct(
            F.concat(F.slice(acc["win"], 2, N_IN - 1), F.array(predict(acc["win"]))).alias("win"),
            F.concat(acc["out"], F.array(predict(acc["win"]))).alias("out")))
    hist = hist.withColumn("fc", fc["out"])
    out = test.join(hist.select(*ENTITY, "lo", "hi", "n_train", "last_value", "fc"), ENTITY)
    scaled_fc = F.element_at(F.col("fc"), (F.col("step") - F.col("n_train") + 1).cast("int"))
    inv = F.when(F.col("hi") > F.col("lo"), scaled_fc * (F.col("hi") - F.col("lo")) + F.col("lo")) \
           .otherwise(F.col("lo"))
    return out.select(*ENTITY, "month_start", F.col("pills").alias("actual"),
                      inv.alias("forecast"), "last_value")


def shipment_forecast(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Recursive forecasts of every test month of entities with 5+ training months."""
    return forecast_rows(spark, root, model_path).drop("last_value")


def shipment_forecast_rmse(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of the forecasts and of repeating the last training value, per drug and overall."""
    rows = forecast_rows(spark, root)
    err = F.pow(F.col("actual") - F.col("forecast"), 2)
    naive = F.pow(F.col("actual") - F.col("last_value"), 2)
    return (rows.rollup("drug_name")
                .agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err)).alias("rmse"),
                     F.sqrt(F.avg(naive)).alias("naive_rmse")))


_SERIES_SQL = r"""
WITH cleaned AS (
  SELECT DISTINCT buyer_dea_no, buyer_state, buyer_county, buyer_bus_act,
         replace(drug_name, chr(9), '') AS drug_name, month_date, dos_str,
         pills_per_month, calc_weight_per_month_grams, ds
  FROM shipments
), valid AS (
  SELECT *, CAST(try_strptime(month_date || '-01', '%Y-%m-%d') AS DATE) AS month_start
  FROM cleaned
  WHERE pills_per_month IS NOT NULL
    AND regexp_full_match(coalesce(month_date, ''), '[0-9]{4}-(0[1-9]|1[0-2])')
), s AS (
  SELECT buyer_dea_no, drug_name, dos_str, month_start, sum(pills_per_month) AS pills
  FROM valid GROUP BY buyer_dea_no, drug_name, dos_str, month_start
), st AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY buyer_dea_no, drug_name, dos_str
                                    ORDER BY month_start) - 1 AS INTEGER) AS step,
         count(*) OVER (PARTITION BY buyer_dea_no, drug_name, dos_str) AS n
  FROM s
)
"""

# DuckDB statement of the train/test split of each series.
TIME_SPLIT_SQL = _SERIES_SQL + r"""
SELECT buyer_dea_no, drug_name, dos_str, month_start, step, pills,
       CASE WHEN step < floor(n * 0.68) THEN 'train' ELSE 'test' END AS part
FROM st
"""

# DuckDB statement of the half-resolution series.
BLOCK_MEAN_SQL = _SERIES_SQL + r"""
SELECT buyer_dea_no, drug_name, dos_str, CAST(step // 2 AS INTEGER) AS block,
       avg(pills) AS value, CAST(count(*) AS INTEGER) AS n
FROM st GROUP BY ALL
"""

# DuckDB statement of the sliding windows (5 in, 1 out).
SERIES_WINDOWS_SQL = _SERIES_SQL + r"""
SELECT buyer_dea_no, drug_name, dos_str, step AS start,
       list(pills) OVER (PARTITION BY buyer_dea_no, drug_name, dos_str ORDER BY step
                         ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS x,
       list(pills) OVER (PARTITION BY buyer_dea_no, drug_name, dos_str ORDER BY step
                         ROWS BETWEEN 5 FOLLOWING AND 5 FOLLOWING) AS y,
       n
FROM st
QUALIFY step <= n - 6
"""

# DuckDB statement of the shifted series.
SHIFTED_SERIES_SQL = _SERIES_SQL + r"""
, sc AS (
  SELECT *, CASE WHEN max(pills) OVER w > min(pills) OVER w
                 THEN (pills - min(pills) OVER w) / (max(pills) OVER w - min(pills) OVER w)
                 ELSE 0.0 END AS v
  FROM st WINDOW w AS (PARTITION BY buyer_dea_no, drug_name, dos_str)
), a AS (
  SELECT buyer_dea_no, drug_name, dos_str,
         avg(v) FILTER (WHERE step >= 10 AND step < 20) AS early,
         avg(v) FILTER (WHERE step >= 30 AND step < 40) AS late
  FROM sc GROUP BY ALL
)
SELECT *, late - early AS shift FROM a
WHERE early IS NOT NULL AND late IS NOT NULL AND abs(late - early) >= 0.4
"""
