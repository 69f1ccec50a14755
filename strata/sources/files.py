"""File-level helpers: delimited text, many-file scans, file-order positions,
restartable partitioned writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def read_delimited(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
                   schema: T.StructType | None = None, comment: str | None = None) -> DataFrame:
    """Comma, tab or space separated text, plain or compressed."""
    reader = spark.read.option("sep", sep).option("header", header)
    if comment:
        reader = reader.option("comment", comment)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_many(spark: SparkSession, root: str, glob: str, fmt: str = "parquet",
              schema: T.StructType | None = None, **options) -> DataFrame:
    """Scan every matching file below ``root`` and tag rows with ``source_file``."""
    reader = (spark.read.format(fmt).option("recursiveFileLookup", "true")
              .option("pathGlobFilter", glob).options(**options))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(root)
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def with_file_position(df: DataFrame, name: str = "row_no") -> DataFrame:
    """Add the 0-based position of each row in file order.

    ``df`` must be a plain Parquet scan.  The position is the row index
    inside its file plus the row counts of all files sorting before it, so
    it is the same however the scan is split into partitions.  Only one
    small row per file reaches the driver.
    """
    tagged = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row_index"))
    counts = tagged.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_file", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    # Offsets are one row per file: a broadcast side whose size is the file count.
    out = tagged.join(F.broadcast(offsets), "_file")
    return out.withColumn(name, (F.col("_off") + F.col("_row_index")).cast("long")) \
              .drop("_file", "_row_index", "_off")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def existing_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column`` whose ``column=value`` folder already exists under ``path``."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    prefix = f"{column}="
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            out.append(name[len(prefix):])
    return sorted(out)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_partitioned(df: DataFrame, path: str, by: list[str], skip_existing: bool = False,
                      fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``by`` with dynamic partition overwrite.

    Only partitions present in ``df`` are replaced, so a rerun after a stop
    rewrites the partitions it produces instead of appending copies.  With
    ``skip_existing`` (one partition column only) partitions already on disk
    are left alone and filtered out of the input before any work is done.
    """
    spark = df.sparkSession
    if skip_existing:
        if len(by) != 1:
            raise ValueError("skip_existing needs exactly one partition column")
        done = existing_partitions(spark, path, by[0])
        if done:
            df = df.filter(~F.col(by[0]).cast("string").isin(done))
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*by).format(fmt).save(path))
