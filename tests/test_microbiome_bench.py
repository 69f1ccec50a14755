import pytest

from strata.plans import bench_timings as bt
from strata.plans import microbiome as mb
from tests.conftest import assert_same_rows, data_root, duck_rows

CASES = [
    (mb.abundance_table, mb.ABUNDANCE_TABLE_SQL),
    (mb.dominant_species, mb.DOMINANT_SPECIES_SQL),
    (mb.species_flow_nodes, mb.FLOW_NODES_SQL),
    (mb.species_flow_links, mb.FLOW_LINKS_SQL),
    (mb.species_composition, mb.COMPOSITION_SQL),
    (bt.bench_speedup, bt.SPEEDUP_SQL),
    (bt.bench_overall, bt.OVERALL_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, fn, sql):
    assert_same_rows(fn(spark, root), sql, root)


def test_visit_profiles(spark, root):
    rows = mb.visit_profiles(spark, root).collect()
    cols, dom = duck_rows(mb.DOMINANT_SPECIES_SQL, root)
    species = sorted({r[3] for r in dom})
    for r in rows:
        assert len(r.profile) == len(species)
        assert r.label == f"{r.subject}_{r.visit}"
        cells = [d for d in dom if d[0] == r.subject and d[1] == r.visit]
        for d in cells:
            vals = [c[4] for c in cells if c[3] == d[3]]
            assert abs(r.profile[species.index(d[3])] - sum(vals) / len(vals)) < 1e-9
        assert sum(1 for v in r.profile if v != 0) == len({c[3] for c in cells})
    assert len(rows) == len({(d[0], d[1]) for d in dom})


def test_abundance_similarity_map_matches_brute_force(spark):
    import numpy as np
    root = data_root("sf0.001")
    rows = mb.abundance_similarity_map(spark, root).collect()
    visits = mb.visit_profiles(spark, root).select("subject", "visit").collect()
    assert sorted((r.subject, r.visit) for r in rows) == sorted((v.subject, v.visit) for v in visits)
    xy = np.array([[r.x, r.y] for r in rows])
    assert np.isfinite(xy).all()
    near = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1)) <= 0.5
    core = near.sum(1) >= 5
    assert [bool(r.is_core) for r in rows] == list(core)
    # Cores within reach of each other share a cluster; separate groups do not.
    idx = np.flatnonzero(core)
    for i in idx:
        for j in idx:
            linked = near[i, j]
            if linked:
                assert rows[i].cluster == rows[j].cluster
    for i, r in enumerate(rows):
        if not core[i]:
            reach = [rows[j].cluster for j in idx if near[i, j]]
            assert r.cluster == (min(reach) if reach else -1)


def test_hellinger_adds_up_a_profile_once(spark):
    """A wide profile takes time in proportion to its width, not to its square."""
    import time
    from pyspark.sql import functions as F
    wide = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(30_000)), lambda i: i.cast("double")).alias("p"))
    began = time.monotonic()
    got = wide.select(mb.hellinger(F.col("p")).alias("h")).first()["h"]
    assert time.monotonic() - began < 10
    assert len(got) == 30_000 and abs(sum(x * x for x in got) - 1) < 1e-9
