import numpy as np
import pytest


def test_singular_values_of_merged_blocks(spark):
    from strata.operators.matrix import singular_values
    rng = np.random.default_rng(2)
    sizes = {"a": (90, 4), "b": (3, 7), "c": (1, 1)}
    matrices = {k: rng.normal(size=s) for k, s in sizes.items()}
    rows = spark.createDataFrame([(k, i, v.tolist()) for k, m in matrices.items() for i, v in enumerate(m)], "g string, i int, vec array<double>")
    for r in singular_values(rows, "g", "i", block=5, merged=2).collect():
        np.testing.assert_allclose(r["values"], np.linalg.svd(matrices.pop(r["g"]), compute_uv=False))
    assert not matrices
