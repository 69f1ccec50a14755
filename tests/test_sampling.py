"""Exact draws: size, repeats, and independence of the partitioning."""

from collections import Counter

from pyspark.sql import functions as F

from strata.operators import frames
from strata.operators.frames import sample_exact


def test_exact_size_and_stable_rows(spark, monkeypatch):
    # Half of all rows are one and the same.
    rows = spark.range(4000).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("a"),
                                    F.when(F.col("id") % 4 == 1, "x").alias("b"))
    pool = Counter(map(tuple, rows.collect()))
    for most in (10_000, 5):  # the second one narrows the range several times
        monkeypatch.setattr(frames, "MOST_PLACES", most)
        for n in (0, 1, 1500, 3999, 4000, 9000):
            got = Counter(map(tuple, sample_exact(rows, n, 3).collect()))
            assert sum(got.values()) == min(n, 4000) and not got - pool
            if n == 1500:
                assert got == Counter(map(tuple, sample_exact(rows.repartition(13), n, 3).collect()))
                assert 650 < got[max(got, key=got.get)] < 850
                assert got != Counter(map(tuple, sample_exact(rows, n, 4).collect()))
    assert sample_exact(rows.limit(0), 5, 1).count() == 0
