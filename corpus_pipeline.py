"""From raw documents to a mixed training corpus, stage by stage.

Every stage takes ``(spark, docs, root)``, where ``root`` holds the tables
``labels`` and ``benchmark``, and returns a DataFrame.  ``run`` writes each
result as Parquet in the shared checkpoint folder and reads it again as the next
stage's documents, so that a lost executor only repeats part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.decontamination import remove_benchmark
from strata.llm.near_duplicates import drop_near_duplicates
from strata.llm.personal_data import mask_personal_data
from strata.llm.quality_ranking import fit_quality, keep_good
from strata.llm.source_mixing import mixed_documents
from strata.session import cut
from strata.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality ranking rejects."""
    return keep_good(docs, fit_quality(docs, read_table(spark, root, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return remove_benchmark(docs, read_table(spark, root, "benchmark"))


def mask_private(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return mask_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents of the mix, with the number of words it takes from each."""
    return mixed_documents(docs)


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", cut_benchmark),
    ("personal_data", mask_private),
    ("mixing", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``root``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = cut(stage(spark, docs, root))
    return docs
