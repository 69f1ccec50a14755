"""Longitudinal microbiome: which species dominate each subject over time?

Taxonomic profiles arrive in long form, one row per clade level and sample.
The species level is joined to the sample sheet (subject and sampling day
from the alias) and to the subject sheet, then ranked within each subject
over the first visits.  Downstream jobs build visit profiles, the nodes and
links of a visit-to-visit flow chart, and stacked-bar totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators import neighbors as nb
from strata.operators.density import dbscan
from strata.operators.frames import with_row_id
from strata.session import cut
from strata.sources import read_table

ALIAS = r"^(.*)-([0-9]+)_.*$"
VISITS, RANKS = 4, 9


def species_rows(profile: DataFrame) -> DataFrame:
    """Species-level rows: exactly seven levels, the last one ``s__<name>``."""
    levels = F.split("clade_name", r"\|")
    return (profile.filter(F.col("abundance").isNotNull())
                   .filter((F.size(levels) == 7) & F.get(levels, 6).startswith("s__"))
                   .distinct()
                   .select("sample", F.regexp_replace(F.get(levels, 6), "^s__", "").alias("species"),
                           "abundance"))


def abundance_table(spark: SparkSession, root: str) -> DataFrame:
    """Mean species abundance per sample with subject, day and subject data."""
    prof = species_rows(read_table(spark, root, "clade_abundance"))
    prof = prof.groupBy("sample", "species").agg(F.avg("abundance").alias("abundance"))
    samples = read_table(spark, root, "samples").filter(F.col("alias").rlike(ALIAS)).select(
        "sample", F.regexp_extract("alias", ALIAS, 1).alias("subject"),
        F.regexp_extract("alias", ALIAS, 2).cast("int").alias("day"))
    subjects = read_table(spark, root, "subjects").select("subject", "sex", "age", "bmi")
    return (prof.join(samples, "sample").join(subjects, "subject")
                .select("subject", "day", "sample", "species", "abundance", "sex", "age", "bmi"))


def dominant_species(spark: SparkSession, root: str, visits: int = VISITS,
                     ranks: int = RANKS) -> DataFrame:
    """Top dense ranks of abundance per subject over the first ``visits`` visits.

    ``rank < 10`` keeps nine dense ranks, so ties can give more than nine rows.
    """
    t = abundance_table(spark, root).filter(F.col("abundance") > 0)
    t = t.withColumn("visit", F.dense_rank().over(Window.partitionBy("subject").orderBy("day")).cast("int"))
    t = t.filter(F.col("visit") <= visits)
    t = t.withColumn("rank", F.dense_rank().over(
        Window.partitionBy("subject").orderBy(F.desc("abundance"))).cast("int"))
    return t.filter(F.col("rank") <= ranks).select("subject", "visit", "day", "species", "abundance", "rank")


def visit_profiles(spark: SparkSession, root: str) -> DataFrame:
    """A zero-filled vector per subject and visit over all dominant species."""
    dom = dominant_species(spark, root)
    axis = with_row_id(dom.select("species").distinct(), ["species"], "i")
    n = axis.count()
    cells = (dom.groupBy("subject", "visit", "species").agg(F.avg("abundance").alias("v"))
                .join(axis, "species"))
    # Each value brings the zeros between it and the one before; the runs of a visit make up its vector.
    before = F.lag("i", 1, -1).over(Window.partitionBy("subject", "visit").orderBy("i"))
    zeros = lambda count: F.array_repeat(F.lit(0.0), count.cast("int"))
    runs = cells.withColumn("run", F.concat(zeros(F.col("i") - before - 1), F.array("v")))
    per = runs.groupBy("subject", "visit").agg(F.sort_array(F.collect_list(F.struct("i", "run"))).alias("m"), F.max("i").alias("last"))
    return per.select("subject", "visit", F.concat_ws("_", "subject", F.col("visit").cast("string")).alias("label"),
                      F.concat(F.flatten("m.run"), zeros(F.lit(n - 1) - F.col("last"))).alias("profile"))


def hellinger(profile) -> F.Column:
    """Square roots of relative abundances: Euclidean distance between such
    vectors is the Hellinger distance of the compositions."""
    total = F.aggregate(profile, F.lit(0.0), lambda acc, x: acc + x)
    # As an element of an array the total is worked out once, not for each value.
    return F.transform(F.array(total), lambda t: F.transform(
        profile, lambda x: F.when(t > 0, F.sqrt(x / t)).otherwise(F.lit(0.0))))[0]


def abundance_similarity_map(spark: SparkSession, root: str, k: int = 10, eps: float = 0.5,
                             min_samples: int = 5) -> DataFrame:
    """A map of subject visits for exploration: each visit's species profile
    is embedded in two dimensions through its ``k`` nearest visits (fuzzy
    neighbour graph and force layout), and density clusters are found on
    that layout; visits in sparse regions are noise (-1)."""
    prof = cut(visit_profiles(spark, root))
    pts = cut(prof.select(F.col("label").alias("node"), hellinger(F.col("profile")).alias("vec")))
    g = cut(nb.fuzzy_graph(nb.knn_exact(pts, "node", k), k))
    layout = nb.graph_layout(pts.select("node"), g.select("a", "b", "weight"), nb.pca_init(pts, "node"))
    clusters = dbscan(layout.select("node", F.array("x", "y").alias("vec")), "node", eps, min_samples)
    degree = g.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(
        F.count(F.lit(1)).alias("neighbours"))
    return (prof.select("subject", "visit", F.col("label").alias("node"))
                .join(layout, "node").join(clusters, "node").join(degree, "node", "left")
                .select("subject", "visit", F.col("node").alias("label"), "x", "y", "cluster", "is_core",
                        F.coalesce("neighbours", F.lit(0)).alias("neighbours")))


def species_flow_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (visit, species) of the dominant table with a running index."""
    dom = dominant_species(spark, root)
    nodes = dom.groupBy("visit", "species").agg(F.count_distinct("subject").alias("subjects"))
    nodes = with_row_id(nodes, ["visit", "species"], "idx")
    return nodes.select("idx", "visit", "species",
                        F.concat(F.lit("V"), F.col("visit").cast("string"), F.lit(" "), "species").alias("name"),
                        "subjects")


def species_flow_links(spark: SparkSession, root: str) -> DataFrame:
    """Subjects moving from the top species of one visit to that of the next."""
    dom = dominant_species(spark, root)
    top = (dom.groupBy("subject", "visit", "species").agg(F.max("abundance").alias("a"))
              .groupBy("subject", "visit")
              .agg(F.min_by("species", F.struct(F.col("a") * -1.0, F.col("species"))).alias("species")))
    nxt = top.select("subject", (F.col("visit") - 1).alias("visit"), F.col("species").alias("next_species"))
    moves = top.join(nxt, ["subject", "visit"])
    nodes = species_flow_nodes(spark, root).select("idx", "visit", "species")
    src = nodes.select(F.col("idx").alias("source"), "visit", "species")
    dst = nodes.select(F.col("idx").alias("target"), (F.col("visit") - 1).alias("visit"),
                       F.col("species").alias("next_species"))
    return (moves.join(src, ["visit", "species"]).join(dst, ["visit", "next_species"])
                 .groupBy("source", "target", "visit").agg(F.count(F.lit(1)).alias("count"))
                 .select("source", "target", "visit", "count"))


def species_composition(spark: SparkSession, root: str) -> DataFrame:
    """Abundance totals per sex, visit and species, with the share of the bar."""
    dom = dominant_species(spark, root)
    sex = read_table(spark, root, "subjects").select("subject", "sex")
    t = (dom.join(sex, "subject").groupBy("sex", "visit", "species")
            .agg(F.sum("abundance").alias("total"), F.count_distinct("subject").alias("subjects")))
    bar = Window.partitionBy("sex", "visit")
    return t.withColumn("share", F.col("total") / F.sum("total").over(bar))


# DuckDB statements used as independent checks.
ABUNDANCE_TABLE_SQL = r"""
WITH p AS (
  SELECT DISTINCT sample, substr(split_part(clade_name, '|', 7), 4) AS species, abundance
  FROM clade_abundance
  WHERE abundance IS NOT NULL AND len(string_split(clade_name, '|')) = 7
    AND starts_with(split_part(clade_name, '|', 7), 's__')
), a AS (SELECT sample, species, avg(abundance) AS abundance FROM (SELECT DISTINCT * FROM p) GROUP BY ALL),
s AS (SELECT sample, regexp_extract(alias, '^(.*)-([0-9]+)_.*$', 1) AS subject,
             CAST(regexp_extract(alias, '^(.*)-([0-9]+)_.*$', 2) AS INTEGER) AS day
      FROM samples WHERE regexp_full_match(alias, '^(.*)-([0-9]+)_.*$'))
SELECT s.subject, s.day, a.sample, a.species, a.abundance, u.sex, u.age, u.bmi
FROM a JOIN s USING (sample) JOIN subjects u ON u.subject = s.subject
"""

DOMINANT_SPECIES_SQL = "WITH t AS (" + ABUNDANCE_TABLE_SQL + r"""),
v AS (SELECT *, dense_rank() OVER (PARTITION BY subject ORDER BY day)::INTEGER AS visit FROM t WHERE abundance > 0),
r AS (SELECT *, dense_rank() OVER (PARTITION BY subject ORDER BY abundance DESC)::INTEGER AS rank
      FROM v WHERE visit <= 4)
SELECT subject, visit, day, species, abundance, rank FROM r WHERE rank <= 9
"""

FLOW_NODES_SQL = "WITH d AS (" + DOMINANT_SPECIES_SQL + r""")
SELECT (row_number() OVER (ORDER BY visit, species) - 1)::BIGINT AS idx, visit, species,
       'V' || visit || ' ' || species AS name, subjects
FROM (SELECT visit, species, count(DISTINCT subject)::BIGINT AS subjects FROM d GROUP BY ALL)
"""

FLOW_LINKS_SQL = "WITH d AS (" + DOMINANT_SPECIES_SQL + r"""),
n AS (SELECT (row_number() OVER (ORDER BY visit, species) - 1)::BIGINT AS idx, visit, species
      FROM (SELECT DISTINCT visit, species FROM d)),
m AS (SELECT subject, visit, species, max(abundance) AS a FROM d GROUP BY ALL),
top AS (SELECT subject, visit, arg_min(species, [-a, 0]) AS species FROM (
          SELECT *, row_number() OVER (PARTITION BY subject, visit ORDER BY a DESC, species) AS rn FROM m)
        WHERE rn = 1 GROUP BY ALL)
SELECT s.idx AS source, t.idx AS target, x.visit, count(*)::BIGINT AS count
FROM top x JOIN top y ON x.subject = y.subject AND y.visit = x.visit + 1
JOIN n s ON s.visit = x.visit AND s.species = x.species
JOIN n t ON t.visit = y.visit AND t.species = y.species
GROUP BY ALL
"""

COMPOSITION_SQL = "WITH d AS (" + DOMINANT_SPECIES_SQL + r"""),
t AS (SELECT u.sex, d.visit, d.species, sum(d.abundance) AS total, count(DISTINCT d.subject)::BIGINT AS subjects
      FROM d JOIN subjects u USING (subject) GROUP BY ALL)
SELECT *, total / sum(total) OVER (PARTITION BY sex, visit) AS share FROM t
"""
