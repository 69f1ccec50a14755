import re

import numpy as np
from pyspark.sql import functions as F

from strata.llm import decontamination, personal_data, quality_ranking
from strata.llm.labelled import held_out


def test_many_identifiers_in_one_text(spark):
    # Made-up addresses; every third one is written with an accent before it.
    text = " ".join(("é " if i % 3 == 0 else "") + f"user{i}@mail.example" for i in range(40_000)) + " end"
    docs = spark.createDataFrame([(1, text, len(text))], "doc_id long, text string, n_chars long")
    found = personal_data.find_personal_data(docs).first()
    assert [(s.start, s.end) for s in found.email] == [m.span() for m in re.finditer(r"\S+@\S+", text)]
    masked = personal_data.mask_personal_data(docs).first()
    want = re.sub(r"\S+@\S+", "[email]", text)
    assert (masked.text, masked.n_chars) == (want, len(want))


def test_columns_of_the_caller_stay(spark):
    passage = " ".join(f"word{i}" for i in range(12))
    # Made-up values in columns that are named like those of the operators.
    docs = spark.createDataFrame([(1, f"Write to a@b.example. {passage}", 0)], "doc_id long, text string, n_chars long").select(
        "*", F.lit("owner@x.example").alias("Email"), F.lit(7).alias("context"), F.lit(5).alias("n_words"),
        F.lit("mine").alias("hit_spans"))
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    for result in (personal_data.mask_personal_data(docs), decontamination.remove_benchmark(docs, bench)):
        row = result.first()
        assert result.columns == docs.columns and row.text != docs.first().text
        assert (row.Email, row.context, row.n_words, row.hit_spans) == ("owner@x.example", 7, 5, "mine")


def test_quality_learns_from_every_labelled_document(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("Some words "), F.repeat(F.lit("A1 "), F.pmod("id", F.lit(9)).cast("int"))).alias("text"))
    labels = docs.select("doc_id", (F.pmod("doc_id", F.lit(9)) < 7).cast("int").alias("quality"))
    model = quality_ranking.fit_quality(docs, labels)
    seen = [quality_ranking.measures(b"Some words " + b"A1 " * (r["doc_id"] % 9)) for r in docs.filter(~held_out()).select("doc_id").collect()]
    assert np.allclose(model.mean, np.mean(seen, axis=0))
    right = quality_ranking.score_quality(docs, model).join(labels, "doc_id").filter((F.col("score") >= quality_ranking.CUT) == (F.col("quality") == 1))
    assert right.count() == 30_000
