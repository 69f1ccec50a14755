"""Matrices with many more columns than rows."""

import numpy as np
from pyspark.sql import functions as F

from strata.operators.matrix import dense_rows


def test_rows_of_many_columns(spark):
    """Work grows with the cells, not with the square of the columns."""
    n = 40_000
    cells = spark.range(n * 20).select((F.col("id") % 20).alias("r"), F.floor(F.col("id") / 20).alias("c"), F.col("id").cast("double").alias("v"))
    rows, _, width = dense_rows(cells.filter("r != 3 or c != 7").withColumn("v", F.expr("if(r = 4 and c = 8, null, v)")), "r", "c", "v")
    assert width == n
    got = {r["r"]: np.array(r["vec"], float) for r in rows.collect()}
    want = np.arange(n * 20, dtype=float).reshape(n, 20).T
    want[3, 7] = want[4, 8] = np.nan
    assert len(got) == 20 and all(np.array_equal(got[i], want[i], equal_nan=True) for i in range(20))
