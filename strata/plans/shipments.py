"""Shipment severity: which buyer-months exceed trailing volume thresholds?

Raw monthly shipments per buyer, drug and dose are validated, summed per
entity-month and compared with five thresholds: a fixed cap, the trailing
183-day mean, two and three times the trailing 365-day mean and the mean of
the calendar year.  The flags are combined into a severity score from 0 to
1.2 ``(cap + m6 + 2*x3 + x2 + year) / 5`` and written as a report
partitioned by state.

Plan shape: one scan with pruned columns, a partial+final aggregate to
entity-months (map-side combine absorbs hot buyers), then one exchange on the
entity for all windows.  An entity has at most one row per month, so no
window partition can grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators.windows import trailing_mean, trailing_mean_tie_break
from strata.sources import read_table, with_file_position, write_partitioned

ENTITY = ["buyer_dea_no", "drug_name", "dos_str"]
CAP = 8000.0
MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
RAW_COLUMNS = ["buyer_dea_no", "buyer_state", "buyer_county", "buyer_bus_act", "drug_name",
               "month_date", "dos_str", "pills_per_month", "calc_weight_per_month_grams", "ds"]


def shipments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shipments")


def month_is_valid(col: str = "month_date"):
    return F.coalesce(F.col(col).rlike(MONTH_PATTERN), F.lit(False))


def month_start(col: str = "month_date"):
    """First day of a ``yyyy-MM`` month; null unless the text is valid."""
    return F.when(month_is_valid(col), F.make_date(
        F.substring(col, 1, 4).cast("int"), F.substring(col, 6, 2).cast("int"), F.lit(1)))


def quarantine_reason():
    """First failing check of a raw row, or null when it passes."""
    pills, grams = F.col("pills_per_month"), F.col("calc_weight_per_month_grams")
    return (F.when(~month_is_valid(), "bad_month")
             .when(pills.isNull(), "null_pills")
             .when((pills < 0) | (grams < 0), "negative"))


def shipment_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that fail validation, unchanged, with the first failing reason."""
    raw = shipments(spark, root)
    return (raw.withColumn("reason", quarantine_reason()).filter(F.col("reason").isNotNull())
               .select("buyer_dea_no", "drug_name", "month_date", "dos_str", "pills_per_month",
                       "calc_weight_per_month_grams", "reason"))


def cleaned(raw: DataFrame) -> DataFrame:
    """Tabs removed from drug names, exact repeats dropped."""
    return raw.withColumn("drug_name", F.regexp_replace("drug_name", "\t", "")) \
              .select(*RAW_COLUMNS).distinct()


def valid_rows(raw: DataFrame) -> DataFrame:
    """Cleaned rows with a valid month and pills, plus ``month_start``."""
    return (cleaned(raw)
            .filter(month_is_valid() & F.col("pills_per_month").isNotNull())
            .withColumn("month_start", month_start()))


def entity_months(raw: DataFrame) -> DataFrame:
    """One row per entity and month: summed pills and grams, and the state."""
    return (valid_rows(raw)
            .groupBy(*ENTITY, "month_start")
            .agg(F.min("buyer_state").alias("buyer_state"),
                 F.sum("pills_per_month").alias("pills"),
                 F.sum("calc_weight_per_month_grams").alias("grams")))


def with_thresholds(em: DataFrame, cap: float = CAP) -> DataFrame:
    """Add trailing means, the calendar-year mean and the five strict flags."""
    day = F.unix_date("month_start")
    year_w = Window.partitionBy(*ENTITY, F.year("month_start"))
    out = (em.withColumn("mean6", trailing_mean("pills", ENTITY, day, 183))
             .withColumn("mean12", trailing_mean("pills", ENTITY, day, 365))
             .withColumn("year_mean", F.avg("pills").over(year_w)))
    pills = F.col("pills")
    return (out.withColumn("cap", pills > F.lit(cap))
               .withColumn("m6", pills > F.col("mean6"))
               .withColumn("x2", pills > 2 * F.col("mean12"))
               .withColumn("x3", pills > 3 * F.col("mean12"))
               .withColumn("above_year", pills > F.col("year_mean")))


def severity_score(cap="cap", m6="m6", x2="x2", x3="x3", year="above_year"):
    """``(cap + m6 + 2*x3 + x2 + year) / 5``; a null flag counts as 0.

    The weights add to six while the divisor is five, so scores run from
    0 to 1.2; this keeps scores comparable with earlier reports.
    """
    f = lambda c: F.coalesce(F.col(c).cast("int"), F.lit(0))
    return (f(cap) + f(m6) + 2 * f(x3) + f(x2) + f(year)) / F.lit(5.0)


def shipment_threshold_flags(spark: SparkSession, root: str) -> DataFrame:
    """Five threshold flags and the means behind them, per entity-month."""
    flags = with_thresholds(entity_months(shipments(spark, root)))
    return flags.select(*ENTITY, "month_start", "pills", "mean6", "mean12", "year_mean",
                        "cap", "m6", "x2", "x3", "above_year")


def severity_rows(raw: DataFrame, cap: float = CAP) -> DataFrame:
    flags = with_thresholds(entity_months(raw), cap)
    return flags.select(
        "buyer_state", "drug_name", "buyer_dea_no", "dos_str",
        F.year("month_start").alias("year"), F.month("month_start").alias("month"),
        "pills", "grams",
        *[F.col(c).cast("int").alias(c) for c in ("cap", "m6", "x2", "x3", "above_year")],
        severity_score().alias("severity"))


def shipment_severity_report(spark: SparkSession, root: str) -> DataFrame:
    """Scored entity-months of the whole shipment table."""
    return severity_rows(shipments(spark, root))


def run_severity_report(spark: SparkSession, root: str, report_path: str,
                        quarantine_path: str) -> None:
    """The batch job: quarantine invalid rows, write the report by state.

    States already present under ``report_path`` are skipped, so a restart
    after a failure only computes what is missing.  Each state folder is
    committed whole by the dynamic partition overwrite.
    """
    raw = shipments(spark, root)
    bad = (cleaned(raw).withColumn("reason", quarantine_reason())
           .filter(F.col("reason").isin("bad_month", "null_pills")))
    bad.write.mode("overwrite").parquet(quarantine_path)
    write_partitioned(severity_rows(raw), report_path, ["buyer_state"], skip_existing=True)


def shipment_state_drug_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per state, drug and year: scored buyer-months and how severe they were."""
    rows = shipment_severity_report(spark, root)
    return (rows.groupBy("buyer_state", "drug_name", "year")
                .agg(F.count(F.lit(1)).alias("buyer_months"),
                     F.count_distinct("buyer_dea_no").alias("buyers"),
                     F.sum("pills").alias("pills"),
                     F.count_if(F.col("severity") >= 0.6).alias("flagged"),
                     F.avg("severity").alias("mean_severity"),
                     F.max("severity").alias("max_severity")))


def shipment_segment_rolling_flags(spark: SparkSession, root: str) -> DataFrame:
    """Literal variant of the flags: trailing means over all buyers of a
    state and drug, in row order.

    Each valid row carries the monthly sum of its entity; the trailing means
    run over every row of the (state, drug) segment whose month lies in the
    window, stopping at the current row among rows of the same month (file
    order breaks ties).  The year mean is the mean of the entity's row values
    in the calendar year, and the flags compare the row's own pills.
    """
    raw = with_file_position(shipments(spark, root), "row_no")
    rows = (raw.withColumn("drug_name", F.regexp_replace("drug_name", "\t", ""))
               .filter(month_is_valid() & F.col("pills_per_month").isNotNull())
               .withColumn("month_start", month_start())
               .withColumn("day", F.unix_date("month_start")))
    rows = rows.withColumn("month_sum", F.sum("pills_per_month").over(
        Window.partitionBy(*ENTITY, "month_start")))
    seg = ["buyer_state", "drug_name"]
    rows = trailing_mean_tie_break(rows, "month_sum", seg, "day", "row_no", 183, "mean6")
    rows = trailing_mean_tie_break(rows, "month_sum", seg, "day", "row_no", 365, "mean12")
    rows = rows.withColumn("year_mean", F.avg("pills_per_month").over(
        Window.partitionBy(*ENTITY, F.year("month_start"))))
    p = F.col("pills_per_month")
    rows = (rows.withColumn("cap", p > F.lit(CAP)).withColumn("m6", p > F.col("mean6"))
                .withColumn("x2", p > 2 * F.col("mean12")).withColumn("x3", p > 3 * F.col("mean12"))
                .withColumn("above_year", p > F.col("year_mean")))
    return rows.select("row_no", "buyer_state", "drug_name", "buyer_dea_no", "dos_str",
                       "month_start", F.col("pills_per_month").alias("pills"), "month_sum",
                       "mean6", "mean12", "year_mean", "cap", "m6", "x2", "x3", "above_year",
                       severity_score().alias("severity"))


# DuckDB statement of the scored entity-months, used as an independent check.
SEVERITY_REPORT_SQL = r"""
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
), em AS (
  SELECT buyer_dea_no, drug_name, dos_str, month_start, min(buyer_state) AS buyer_state,
         sum(pills_per_month) AS pills, sum(calc_weight_per_month_grams) AS grams,
         date_diff('day', DATE '1970-01-01', month_start) AS d
  FROM valid GROUP BY buyer_dea_no, drug_name, dos_str, month_start
), w AS (
  SELECT *,
    avg(pills) OVER (PARTITION BY buyer_dea_no, drug_name, dos_str ORDER BY d
                     RANGE BETWEEN 182 PRECEDING AND CURRENT ROW) AS mean6,
    avg(pills) OVER (PARTITION BY buyer_dea_no, drug_name, dos_str ORDER BY d
                     RANGE BETWEEN 364 PRECEDING AND CURRENT ROW) AS mean12,
    avg(pills) OVER (PARTITION BY buyer_dea_no, drug_name, dos_str, year(month_start)) AS year_mean
  FROM em
), f AS (
  SELECT *, CAST(pills > 8000 AS INTEGER) AS cap, CAST(pills > mean6 AS INTEGER) AS m6,
         CAST(pills > 2 * mean12 AS INTEGER) AS x2, CAST(pills > 3 * mean12 AS INTEGER) AS x3,
         CAST(pills > year_mean AS INTEGER) AS above_year
  FROM w
)
SELECT buyer_state, drug_name, buyer_dea_no, dos_str,
       CAST(year(month_start) AS INTEGER) AS year, CAST(month(month_start) AS INTEGER) AS month,
       pills, grams, cap, m6, x2, x3, above_year,
       (cap + m6 + 2 * x3 + x2 + above_year) / 5.0 AS severity
FROM f
"""

# DuckDB statement of the flags table before scoring.
THRESHOLD_FLAGS_SQL = SEVERITY_REPORT_SQL.split("), f AS (")[0] + r"""
)
SELECT buyer_dea_no, drug_name, dos_str, month_start, pills, mean6, mean12, year_mean,
       pills > 8000 AS cap, pills > mean6 AS m6, pills > 2 * mean12 AS x2,
       pills > 3 * mean12 AS x3, pills > year_mean AS above_year
FROM w
"""

# DuckDB statement of the quarantined raw rows.
QUARANTINE_SQL = r"""
SELECT buyer_dea_no, drug_name, month_date, dos_str, pills_per_month,
       calc_weight_per_month_grams, reason
FROM (
  SELECT *, CASE
      WHEN NOT regexp_full_match(coalesce(month_date, ''), '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'bad_month'
      WHEN pills_per_month IS NULL THEN 'null_pills'
      WHEN pills_per_month < 0 OR calc_weight_per_month_grams < 0 THEN 'negative'
    END AS reason
  FROM shipments
) WHERE reason IS NOT NULL
"""

# DuckDB statement of the per state, drug and year summary.
STATE_DRUG_SUMMARY_SQL = "WITH report AS (" + SEVERITY_REPORT_SQL + r""")
SELECT buyer_state, drug_name, year, count(*) AS buyer_months,
       count(DISTINCT buyer_dea_no) AS buyers, sum(pills) AS pills,
       count(*) FILTER (WHERE severity >= 0.6) AS flagged,
       avg(severity) AS mean_severity, max(severity) AS max_severity
FROM report GROUP BY buyer_state, drug_name, year
"""
