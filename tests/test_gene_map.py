import numpy as np
import pandas as pd

from strata.plans.gene_map import expression_gene_map


def test_nearest_genes_equal_all_pairs(spark, root):
    table = pd.read_parquet(f"{root}/expression.parquet").dropna(subset=["symbol", "value"])
    wide = table.groupby(["symbol", "subject"])["value"].mean().unstack()
    low, mid, high = (wide.quantile(q) for q in (0.25, 0.5, 0.75))
    scaled = ((wide - mid) / (high - low)).fillna(0.0)
    scaled.loc[:, high <= low] = 0.0
    x, genes = scaled.to_numpy(), list(scaled.index)
    got = {}
    for r in expression_gene_map(spark, root).collect():
        assert np.isfinite([r.x, r.y]).all()
        got.setdefault(r.symbol, []).append((r.rank, r.other, r.dist))
    assert set(got) == set(genes)
    for i, gene in enumerate(genes):
        far = np.sqrt(((x - x[i]) ** 2).sum(1))
        near = sorted(got[gene])
        assert [r for r, _, _ in near] == list(range(1, min(12, len(genes) - 1) + 1))
        assert np.allclose([d for _, _, d in near], np.sort(np.delete(far, i))[:12])
        assert np.allclose([far[genes.index(o)] for _, o, _ in near], [d for _, _, d in near])
