import numpy as np
import pytest

from strata.operators import blockmatrix as bm
from strata.plans import regulatory as rg
from tests.panda_reference import correlation, panda, zscore_both


def _blocks(spark, mats, shape):
    rows = [(k, int(i), int(j), float(m[i, j])) for k, m in mats.items()
            for i in range(m.shape[0]) for j in range(m.shape[1])]
    entries = spark.createDataFrame(rows, "key string, i long, j long, v double")
    keys = spark.createDataFrame([(k,) for k in mats], "key string")
    return bm.from_entries(entries, keys, shape)


def _dense(df, shape, keys):
    out = {k: np.zeros((shape.rows, shape.cols)) for k in keys}
    for r in bm.to_entries(df, shape).collect():
        out[r.key][r.i, r.j] = r.v
    return out


def test_block_ops_match_numpy(spark):
    rng = np.random.default_rng(3)
    xs, ys = bm.Shape(5, 7, 3), bm.Shape(7, 4, 3)
    x = {"a": rng.normal(size=(5, 7)), "b": rng.normal(size=(5, 7))}
    y = {"a": rng.normal(size=(7, 4)), "b": rng.normal(size=(7, 4))}
    xb, yb = _blocks(spark, x, xs), _blocks(spark, y, ys)
    prod = _dense(bm.matmul(xb, xs, yb, ys), bm.Shape(5, 4, 3), x)
    tan = _dense(bm.tanimoto(xb, xs, yb, ys), bm.Shape(5, 4, 3), x)
    z = _dense(bm.zscore_both(xb, xs), xs, x)
    t = _dense(bm.transpose(xb, xs), xs.T, x)
    for k in x:
        a = x[k] @ y[k]
        np.testing.assert_allclose(prod[k], a, atol=1e-9)
        d = np.sqrt((x[k] ** 2).sum(1)[:, None] + (y[k] ** 2).sum(0)[None, :] - np.abs(a))
        np.testing.assert_allclose(tan[k], a / d, atol=1e-9)
        np.testing.assert_allclose(z[k], zscore_both(x[k]), atol=1e-9)
        np.testing.assert_allclose(t[k], x[k].T, atol=1e-12)


@pytest.mark.parametrize("one_task", [0, 100])
def test_message_passing_matches_direct_iteration(spark, monkeypatch, one_task):
    monkeypatch.setattr(rg, "ONE_TASK", one_task)
    rng = np.random.default_rng(11)
    n_tf, n_gene = 6, 9
    # Made-up prior, interactions and expression for two groups.
    motif = (rng.random((n_tf, n_gene)) < 0.3).astype(float)
    ppi = np.eye(n_tf)
    for a, b in [(0, 1), (1, 2), (3, 4), (4, 5), (0, 5)]:
        ppi[a, b] = ppi[b, a] = rng.uniform(0.2, 1.0)
    expr = {"g1": rng.normal(size=(12, n_gene)), "g2": rng.normal(size=(8, n_gene))}
    expr["g2"][3, 2] = np.nan
    corr = {k: correlation(v) for k, v in expr.items()}

    ws = bm.Shape(n_tf, n_gene, 4)
    ps, cs = bm.Shape(n_tf, n_tf, 4), bm.Shape(n_gene, n_gene, 4)
    w = _blocks(spark, {k: motif for k in expr}, ws)
    p = _blocks(spark, {k: ppi for k in expr}, ps)
    c = _blocks(spark, corr, cs)
    got, steps = rg.message_passing(w, p, c, ws, max_iter=60)
    dense = _dense(got, ws, expr)
    for k in expr:
        want, it = panda(motif, ppi, corr[k], max_iter=60)
        assert steps[k] == it
        np.testing.assert_allclose(dense[k], want, rtol=1e-6, atol=1e-8)


def test_coexpression_blocks_match_numpy(spark):
    values = spark.createDataFrame(
        [("c1", f"s{s}", f"g{g}", float(v)) for s, row in enumerate(np.random.default_rng(5).normal(size=(6, 4)))
         for g, v in enumerate(row) if not (s == 2 and g == 1)],
        "key string, subject string, gene string, value double")
    genes = spark.createDataFrame([(f"g{g}", g) for g in range(4)], "gene string, i long")
    cs = bm.Shape(4, 4, 3)
    got = _dense(rg.coexpression_blocks(values, genes, cs), cs, ["c1"])["c1"]
    x = np.full((6, 4), np.nan)
    for r in values.collect():
        x[int(r.subject[1:]), int(r.gene[1:])] = r.value
    np.testing.assert_allclose(got, correlation(x), atol=1e-9)


def test_products_over_a_long_axis_hold_few_blocks(spark):
    """However many rows are summed over, a task gets a bounded number of blocks."""
    import numpy as np
    from strata.operators import blockmatrix as bm
    x = np.random.default_rng(4).normal(size=(150, 3))
    shape = bm.Shape(150, 3, 2)
    cells = spark.createDataFrame([("k", i, j, float(x[i, j])) for i in range(150) for j in range(3)], "key string, i int, j int, v double")
    blocks = bm.from_entries(cells, None, shape)
    product = bm.matmul(bm.transpose(blocks, shape), shape.T, blocks, shape)
    got = np.zeros((3, 3))
    for r in bm.to_entries(product, bm.Shape(3, 3, 2)).collect():
        got[r.i, r.j] += r.v
    assert np.allclose(got, x.T @ x) and product.count() == 4
    plan = product._jdf.queryExecution().analyzed().toString()
    assert plan.count("FlatMapGroupsInPandas") >= 4
