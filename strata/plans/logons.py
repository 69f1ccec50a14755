"""Windows security event log: ingest, sampling and feature encoding.

The log is sparse (most fields null for most event codes) and skewed (one
scheduler account holds a large share of rows), so every job aggregates with
map-side partial results and none windows over the user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import features as fe
from strata.operators.frames import sample_exact
from strata.operators.topics import fit_topics
from strata.session import cut, scratch_path
from strata.sources import read_table, with_file_position, write_partitioned
from strata.streaming import latest_rows, run_changelog, shifted_seconds, state_partitions, stream_table, unshifted_seconds

COLUMNS = ["event_time", "event_id", "log_host", "user_name", "domain_name", "logon_id",
           "subject_logon_id", "status", "source", "destination", "service_name", "process_id",
           "parent_process_id", "process_name", "logon_type"]
ONE_HOT_FIELDS = ["event_id", "domain_name", "status", "logon_type"]


def logons(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "logons")


def _invalid():
    return F.col("event_time").isNull() | (F.col("event_time") < 0) | F.col("event_id").isNull()


def normalised(raw: DataFrame) -> DataFrame:
    return (raw.withColumn("user_name", F.lower("user_name"))
               .withColumn("domain_name", F.upper("domain_name"))
               .withColumn("status", F.upper("status")))


def logon_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Distinct normalised events with their day number."""
    clean = normalised(logons(spark, root)).filter(~_invalid()).distinct()
    day = F.floor(F.col("event_time") / 86400).cast("int")
    return clean.select("event_time", day.alias("day"), *COLUMNS[1:])


def run_logon_ingest(spark: SparkSession, root: str, path: str, quarantine_path: str) -> None:
    """The ingest job: quarantine invalid rows, write clean events by day.

    Day folders are replaced whole (dynamic partition overwrite), so rerunning
    after a stop rewrites the days it produces and adds no duplicates.
    """
    raw = logons(spark, root)
    raw.filter(_invalid()).write.mode("overwrite").parquet(quarantine_path)
    write_partitioned(logon_ingest(spark, root), path, ["day"])


def logon_sample(spark: SparkSession, root: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    """Exactly ``n`` events drawn uniformly without replacement; the draw
    depends on the seed and the events only."""
    return sample_exact(logons(spark, root), n, seed).select("event_time", "event_id", "log_host", "user_name")


def log_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return fe.profile_columns(logons(spark, root)).drop("pos")


def log_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Long-form indicators of the low-cardinality event fields."""
    df = with_file_position(logons(spark, root).select(*ONE_HOT_FIELDS), "row_no")
    return fe.one_hot_long(df, ONE_HOT_FIELDS, "row_no")


def log_ngram_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """Word 1-2-gram TF-IDF over the distinct lower-cased process paths."""
    docs = logons(spark, root).select(F.lower("process_name").alias("document")) \
                              .filter(F.col("document").isNotNull()).distinct()
    return fe.ngram_tfidf(docs, "document")


def log_table_encoding(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Every event as a numeric feature vector, each column routed by its role."""
    df = with_file_position(logons(spark, root), "row_no")
    model = fe.fit_table_encoder(df, exclude=["row_no"])
    model.save(spark, model_path or scratch_path(spark, "logon-table-encoder"))
    return model.transform(df, keep=["row_no"])


def log_topic_encoding(spark: SparkSession, root: str, k: int = 8, model_path: str | None = None) -> DataFrame:
    """``(field, value, topics)``: topic shares of the distinct process paths and service names.

    Each field has topics of its own, saved below ``model_path`` if given.  Rows of
    the log join back on (field, value).
    """
    raw, encoded = logons(spark, root), None
    for field in ("process_name", "service_name"):
        values = cut(raw.select(F.lit(field).alias("field"), F.col(field).alias("value")).filter("value is not null").distinct())
        model = fit_topics(values, k)
        if model_path:
            model.save(spark, f"{model_path}/{field}")
        part = model.transform(values.repartition(spark.sparkContext.defaultParallelism))
        encoded = part if encoded is None else encoded.unionByName(part)
    return encoded


HOURLY_KEYS = ["user", "hour"]
HOURLY_SCHEMA = T.StructType([
    T.StructField("user", T.StringType()), T.StructField("hour", T.LongType()),
    T.StructField("events", T.LongType()), T.StructField("logons", T.LongType()),
    T.StructField("failures", T.LongType()), T.StructField("hosts", T.LongType())])


def hourly_user_updates(stream: DataFrame, lateness: str = "6 hours") -> DataFrame:
    """Per (lower-cased user, epoch hour) counts of a logon event stream.

    ``event_time`` is in seconds; the watermark runs on it as a (shifted)
    timestamp, and hour windows align with whole hours of it, so the window
    start in seconds divided by 3600 is the hour number.  Exact repeats
    count once; the stream remembers a 16-byte digest of each event, not the event.
    """
    digest = F.unhex(F.md5(F.to_json(F.struct(*stream.columns))))
    s = (stream.select("user_name", "event_id", "log_host", shifted_seconds(F.col("event_time")).alias("_ts"), digest.alias("_event"))
               .withWatermark("_ts", lateness).dropDuplicates(["_ts", "_event"]))
    g = s.groupBy(F.lower("user_name").alias("user"), F.window("_ts", "1 hour").start.alias("_w"))
    out = g.agg(F.count(F.lit(1)).alias("events"),
                F.sum((F.col("event_id") == 4624).cast("long")).alias("logons"),
                F.sum((F.col("event_id") == 4625).cast("long")).alias("failures"),
                F.size(F.collect_set("log_host")).cast("long").alias("hosts"))
    hour = F.floor(unshifted_seconds(F.col("_w")) / 3600).cast("long")
    return out.select("user", hour.alias("hour"), "events", "logons", "failures", "hosts")


def run_hourly_user_stream(stream: DataFrame, output: str, checkpoint: str, **trigger):
    """Run the hourly user counts into the changelog at ``output``."""
    return run_changelog(hourly_user_updates(stream), output, checkpoint, **trigger)


def hourly_user_result(spark: SparkSession, output: str) -> DataFrame:
    return latest_rows(spark, output, HOURLY_SCHEMA, HOURLY_KEYS)


def logon_hourly_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly logons and failures per user, computed by streaming the event
    log to its end and reading the final hours.

    By default the finite log is one batch, so no event is late whatever the order of the files."""
    base = scratch_path(spark, "logon-hourly-stream")
    run_hourly_user_stream(stream_table(spark, root, "logons", max_files_per_trigger),
                           f"{base}/changes", f"{base}/checkpoint", partitions=state_partitions(logons(spark, root)))
    return hourly_user_result(spark, f"{base}/changes")


# DuckDB statements used as independent checks.
INGEST_SQL = r"""
SELECT DISTINCT event_time, CAST(floor(event_time / 86400) AS INTEGER) AS day, event_id, log_host,
       lower(user_name) AS user_name, upper(domain_name) AS domain_name, logon_id, subject_logon_id,
       upper(status) AS status, source, destination, service_name, process_id, parent_process_id,
       process_name, logon_type
FROM logons WHERE event_time >= 0 AND event_id IS NOT NULL
"""

TFIDF_SQL = r"""
WITH d AS (SELECT DISTINCT lower(process_name) AS document FROM logons WHERE process_name IS NOT NULL),
w AS (SELECT document, regexp_extract_all(document, '[\p{L}\p{N}]+') AS w FROM d),
t AS (SELECT document, unnest(w) AS term FROM w
      UNION ALL
      SELECT document, unnest(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) FROM w),
tf AS (SELECT document, term, count(*)::BIGINT AS tf FROM t GROUP BY ALL),
df AS (SELECT term, count(*)::BIGINT AS df FROM tf GROUP BY term),
n AS (SELECT count(*) AS n FROM d)
SELECT document, term, tf, df, tf * (ln((1 + n) / (1 + df)) + 1) AS weight FROM tf JOIN df USING (term), n
"""

COLUMN_PROFILE_SQL = r"""
WITH s AS (
  SELECT x.c AS c, x.v AS v, CASE WHEN x.s THEN
           len(list_filter(regexp_split_to_array(x.v, '\s+'), lambda t: t <> '')) END AS w
  FROM (SELECT unnest([
    {'c': 'event_time', 'v': CAST(event_time AS VARCHAR), 's': false},
    {'c': 'event_id', 'v': CAST(event_id AS VARCHAR), 's': false},
    {'c': 'log_host', 'v': log_host, 's': true}, {'c': 'user_name', 'v': user_name, 's': true},
    {'c': 'domain_name', 'v': domain_name, 's': true}, {'c': 'logon_id', 'v': logon_id, 's': true},
    {'c': 'subject_logon_id', 'v': subject_logon_id, 's': true}, {'c': 'status', 'v': status, 's': true},
    {'c': 'source', 'v': source, 's': true}, {'c': 'destination', 'v': destination, 's': true},
    {'c': 'service_name', 'v': service_name, 's': true}, {'c': 'process_id', 'v': process_id, 's': true},
    {'c': 'parent_process_id', 'v': parent_process_id, 's': true},
    {'c': 'process_name', 'v': process_name, 's': true},
    {'c': 'logon_type', 'v': CAST(logon_type AS VARCHAR), 's': false}]) AS x FROM logons)
), a AS (
  SELECT c AS "column", count(*) FILTER (WHERE v IS NULL)::BIGINT AS nulls,
         count(DISTINCT v)::BIGINT AS "distinct", avg(w) FILTER (WHERE v IS NOT NULL) AS mean_words
  FROM s GROUP BY c
), t AS (
  SELECT * FROM (VALUES ('event_time', 'long'), ('event_id', 'long'), ('log_host', 'string'),
    ('user_name', 'string'), ('domain_name', 'string'), ('logon_id', 'string'),
    ('subject_logon_id', 'string'), ('status', 'string'), ('source', 'string'),
    ('destination', 'string'), ('service_name', 'string'), ('process_id', 'string'),
    ('parent_process_id', 'string'), ('process_name', 'string'), ('logon_type', 'double')) v("column", type)
)
SELECT "column", type, nulls, "distinct", mean_words,
       CASE WHEN type IN ('long', 'double') THEN 'numeric' WHEN mean_words >= 2.5 THEN 'text'
            WHEN "distinct" <= 40 THEN 'low_card' ELSE 'high_card' END AS role
FROM t JOIN a USING ("column")
"""

ONE_HOT_SQL = r"""
WITH r AS (SELECT (file_row_number)::BIGINT AS row_no, * FROM read_parquet('{root}/logons.parquet', file_row_number = true)),
l AS (
  SELECT row_no, 'event_id' AS field, CAST(event_id AS VARCHAR) AS value FROM r
  UNION ALL SELECT row_no, 'domain_name', domain_name FROM r
  UNION ALL SELECT row_no, 'status', status FROM r
  UNION ALL SELECT row_no, 'logon_type', CAST(logon_type AS VARCHAR) FROM r
), v AS (SELECT field, value, (row_number() OVER (PARTITION BY field ORDER BY value) - 1)::INTEGER AS index
         FROM (SELECT DISTINCT field, value FROM l WHERE value IS NOT NULL))
SELECT row_no, field, value, index FROM l JOIN v USING (field, value)
"""

HOURLY_USERS_SQL = r"""
SELECT lower(user_name) AS "user", CAST(floor(event_time / 3600) AS BIGINT) AS hour,
       count(*) AS events,
       sum(CASE WHEN event_id = 4624 THEN 1 ELSE 0 END) AS logons,
       sum(CASE WHEN event_id = 4625 THEN 1 ELSE 0 END) AS failures,
       count(DISTINCT log_host) AS hosts
FROM (SELECT DISTINCT * FROM logons)
GROUP BY 1, 2
"""
