"""Streaming aggregations written as an idempotent changelog.

A windowed aggregation in update mode emits, per micro-batch, the keys whose
totals changed.  ``run_changelog`` writes each batch to its own
``batch=<id>`` folder, replacing that folder whole, so a batch replayed
after a crash or restart overwrites its earlier attempt instead of adding
to it; the checkpoint restores the state store, so every input row counts
once.  ``latest_rows`` turns the changelog into the final table: for each
key, the row of the highest batch (``max_by`` combines map-side, so the
shuffle carries one row per key and partition; a changelog of one batch is
read without a shuffle).

State stays bounded: the event-time watermark lets Spark drop window state
and deduplication keys once no further row may arrive for them.  State is
kept in RocksDB, on disk, so a long table that is read as one batch does
not have to fit the memory of the executors.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from strata.session import local_path
from strata.sources.tables import SCHEMAS, table_path

BATCH = "batch"
#: Rows of a table for each partition of a stream's state, and how that state is kept.
STATE_ROWS = 250_000
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting the rows of the state reads each key before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A batch without input would only clear old state, which the next batch with input does too.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# Spark's first watermark is the epoch and stateful operators treat rows at
# or before the watermark as late, so event times are moved forward by this
# whole number of hours (about 320 years) before windowing and moved back in
# the output.  Windows of any width dividing an hour keep their alignment.
EVENT_TIME_SHIFT_SECONDS = 3600 * 2_800_000


def shifted_seconds(seconds) -> F.Column:
    """Epoch seconds as a watermark-safe timestamp."""
    return F.timestamp_seconds(seconds + F.lit(EVENT_TIME_SHIFT_SECONDS))


def shifted_time(ts) -> F.Column:
    """A timestamp moved forward into the watermark-safe range."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(EVENT_TIME_SHIFT_SECONDS * 1_000_000))


def unshifted_time(ts) -> F.Column:
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(EVENT_TIME_SHIFT_SECONDS * 1_000_000))


def unshifted_seconds(ts) -> F.Column:
    return F.unix_seconds(ts) - F.lit(EVENT_TIME_SHIFT_SECONDS)


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` below ``root`` as a stream of its files in
    modification order.

    A table stored as one file streams from its folder with a filter on the
    file name; a table stored as a folder of parts streams that folder.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if os.path.isfile(local_path(path)):
        folder, file_name = os.path.split(path)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def stream_folder(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def state_partitions(table: DataFrame) -> int:
    """Partitions for the state of a stream that reads ``table`` to its end: more for longer tables, and
    never fewer than other shuffles have."""
    usual = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, math.ceil(table.count() / STATE_ROWS))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the duration of a block; a stream keeps those it was started with."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_changelog(updates: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                  processing_time: str | None = None, partitions: int | None = None):
    """Run an update-mode streaming aggregation into a changelog table.

    With ``available_now`` the query processes everything present and
    stops; otherwise it keeps running on ``processing_time`` triggers and
    the started query is returned for the caller to manage.  ``partitions``
    of the state are fixed by the first start from a checkpoint.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output.rstrip('/')}/{BATCH}={batch_id}")

    writer = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time or "1 minute"}
    with _settings(updates.sparkSession, STATE_STORE | ({"spark.sql.shuffle.partitions": str(partitions)} if partitions else {})):
        query = writer.trigger(**trigger).start()
    if available_now:
        query.awaitTermination()
    return query


def latest_rows(spark: SparkSession, output: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The final table of a changelog: per key, the values of its last batch."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType(), True)])
    try:
        log = spark.read.schema(full).parquet(output)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    # A batch holds each key once, so the rows of a single batch are final as they stand.
    if len({os.path.dirname(file) for file in log.inputFiles()}) == 1:
        return log.select(*keys, *values)
    last = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return last.select(*keys, *[F.col("_v")[c].alias(c) for c in values])
