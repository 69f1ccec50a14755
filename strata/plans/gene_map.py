"""A map of genes by their expression over subjects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import neighbors as nb
from strata.operators.matrix import dense_rows
from strata.session import cut
from strata.sources import read_table

NEIGHBOURS = 12


def scaled_values(expression: DataFrame) -> DataFrame:
    """``(symbol, subject, value)``: mean values, scaled within each subject.

    Scaling takes away the subject's median and divides by its interquartile range; where that
    range is 0, all values are 0.  NaN counts as missing.
    """
    means = cut(expression.filter("symbol is not null and value is not null and not isnan(value)")
                          .groupBy("symbol", "subject").agg(F.avg("value").alias("value")))
    ranges = means.groupBy("subject").agg(F.percentile("value", F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias("q"))
    width = F.col("q")[2] - F.col("q")[0]
    scaled = F.when(width > 0, (F.col("value") - F.col("q")[1]) / width).otherwise(0.0)
    return means.join(ranges, "subject").select("symbol", "subject", scaled.alias("value"))


def gene_vectors(values: DataFrame) -> DataFrame:
    """``(symbol, vec)``: a gene's values in the order of subjects, 0 where missing."""
    rows, _, _ = dense_rows(values, "symbol", "subject", "value")
    return rows.withColumn("vec", F.transform("vec", lambda x: F.nanvl(x, F.lit(0.0))))


def expression_gene_map(spark: SparkSession, root: str) -> DataFrame:
    """The nearest genes of every gene and its place on a two-dimensional map."""
    points = cut(gene_vectors(scaled_values(read_table(spark, root, "expression"))))
    near = cut(nb.knn_exact(points, "symbol", NEIGHBOURS))
    graph = nb.fuzzy_graph(near, NEIGHBOURS)
    places = nb.graph_layout(points.select(F.col("symbol").alias("node")), graph, nb.pca_init(points, "symbol"))
    return near.join(places.withColumnRenamed("node", "src"), "src").select(
        F.col("src").alias("symbol"), "rank", F.col("dst").alias("other"), "dist", "x", "y")
