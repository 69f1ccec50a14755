"""How regulation changes with disease, within each sex and between the sexes.

Every sex-by-status cohort gets a regulatory network of its own, from its own graded
motif evidence, its own expression and the interactions that all share.  Networks are
written once and then compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.expression import expression_cohort_split
from strata.plans.regulatory import infer_networks
from strata.session import cut, scratch_path
from strata.sources import read_table, write_partitioned


def _sex() -> Column:
    return F.substring_index("key", "_", 1)


def write_cohort_networks(expression: DataFrame, motifs: DataFrame, ppi: DataFrame, path: str, **inference) -> bool:
    """Infer the network of every cohort of the sexes that have both a case and a control cohort.

    ``expression(cohort, subject, symbol, value)``, ``motifs(cohort, tf, gene, score)`` and
    ``ppi(source, target, weight)``.  Regulators need an interaction, and genes a value in
    both cohorts of their sex.  Each cohort is a partition ``key=<sex>_<status>`` of ``(tf, gene, weight)`` below
    ``path``.  Returns whether there was anything to write.
    """
    values = cut(expression.filter("symbol is not null and value is not null").groupBy(F.col("cohort").alias("key"), "subject", F.col("symbol").alias("gene"))
                           .agg(F.avg("value").alias("value")))
    motifs = cut(motifs.select(F.col("cohort").alias("key"), "tf", "gene", F.col("score").alias("weight")).distinct())
    links = cut(ppi.select(F.col("source").alias("a"), F.col("target").alias("b"), "weight").distinct())
    measured = values.select("key", "gene").distinct().groupBy(_sex().alias("sex"), "gene").agg(F.count(F.lit(1)).alias("n"))
    genes = cut(measured.filter("n = 2").join(motifs.select("gene").distinct(), "gene", "left_semi").select("sex", "gene"))
    ends = links.select(F.explode(F.array("a", "b")).alias("tf"))
    tfs = cut(motifs.select("tf").distinct().join(ends, "tf", "left_semi"))
    sexes = [r["sex"] for r in genes.select("sex").distinct().orderBy("sex").collect()]
    if not sexes or tfs.isEmpty():
        return False
    for sex in sexes:
        own = values.filter(_sex() == sex)
        names = genes.filter(F.col("sex") == sex).select("gene")
        network = infer_networks(own.join(names, "gene", "left_semi"), motifs.filter(_sex() == sex), links, tfs, names,
                                 own.select("key").distinct(), **inference)
        write_partitioned(network.select("key", "tf", "gene", "weight"), path, ["key"])
    return True


def network_change(networks: DataFrame) -> DataFrame:
    """One row per sex, regulator and gene: the weight in cases and controls, the difference, and
    each regulator's sum over all genes (its targeting score)."""
    edges = networks.withColumn("sex", _sex())
    keys = ["sex", "tf", "gene"]
    case = edges.filter(F.col("key").endswith("_case")).select(*keys, F.col("weight").alias("w_case"))
    control = edges.filter(F.col("key").endswith("_control")).select(*keys, F.col("weight").alias("w_control"))
    both = case.join(control, keys)
    target = both.groupBy("sex", "tf").agg(F.sum("w_case").alias("target_case"), F.sum("w_control").alias("target_control"))
    return (both.withColumn("diff", F.col("w_case") - F.col("w_control")).join(target, ["sex", "tf"])
                .select(*keys, "w_case", "w_control", "diff", "target_case", "target_control"))


def sex_contrast(change: DataFrame) -> DataFrame:
    """``(tf, gene, diff_m, diff_f, contrast)`` of the edges that both sexes have."""
    side = lambda sex, name: change.filter(F.col("sex") == sex).select("tf", "gene", F.col("diff").alias(name))
    return side("M", "diff_m").join(side("F", "diff_f"), ["tf", "gene"]).withColumn("contrast", F.col("diff_m") - F.col("diff_f"))


def regulatory_network_diff(spark: SparkSession, root: str) -> DataFrame:
    """Edges and regulators that change between controls and cases, within each sex."""
    path = scratch_path(spark, "cohort-networks")
    ppi = read_table(spark, root, "regulatory_links").filter("kind = 'ppi'")
    written = write_cohort_networks(expression_cohort_split(spark, root), read_table(spark, root, "cohort_motifs"), ppi, path)
    schema = "tf string, gene string, weight double, key string"
    return network_change(spark.read.schema(schema).parquet(path) if written else spark.createDataFrame([], schema))


def regulatory_sex_contrast(spark: SparkSession, root: str) -> DataFrame:
    """Edges whose response to disease differs between men and women."""
    return sex_contrast(cut(regulatory_network_diff(spark, root)))
