"""Networks with a prior for each cohort, against direct iteration over made-up measurements."""

import numpy as np
import pytest

from strata.plans.regulatory_change import network_change, sex_contrast, write_cohort_networks
from tests.panda_reference import correlation, panda

COHORTS = ["F_case", "F_control", "M_case", "M_control"]
TFS, GENES = [f"t{i}" for i in range(5)], [f"g{i}" for i in range(8)]


@pytest.fixture(scope="module")
def inputs():
    rng = np.random.default_rng(8)
    motifs = {c: np.where(rng.random((5, 8)) < 0.4, rng.random((5, 8)), 0.0) for c in COHORTS}
    values = {c: rng.normal(size=(7, 8)) for c in COHORTS}
    return motifs, values


def change(spark, motifs, values, path):
    # g7 has no value in women with the disease, and t9 has no interaction.
    expression = [(c, f"{c}{s}", g, float(v)) for c, m in values.items() for s, row in enumerate(m) for g, v in zip(GENES, row)
                  if (c, g) != ("F_case", "g7")]
    scores = [(c, t, g, float(v)) for c, m in motifs.items() for t, row in zip(TFS, m) for g, v in zip(GENES, row) if v]
    links = [(a, b, 1.0) for a, b in zip(TFS, TFS[1:])]
    written = write_cohort_networks(
        spark.createDataFrame(expression + expression[:3], "cohort string, subject string, symbol string, value double"),
        spark.createDataFrame(scores + scores[:3] + [("F_case", "t9", "g0", 1.0)], "cohort string, tf string, gene string, score double"),
        spark.createDataFrame(links, "source string, target string, weight double"), path)
    assert written
    return network_change(spark.read.parquet(path)).cache()


def test_changes_follow_from_direct_networks(spark, inputs, tmp_path):
    motifs, values = inputs
    got = change(spark, motifs, values, str(tmp_path / "a"))
    rows = {(r["sex"], r["tf"], r["gene"]): r for r in got.collect()}
    ppi = np.eye(5) + np.eye(5, k=1) + np.eye(5, k=-1)
    assert len(rows) == 5 * 7 + 5 * 8
    for sex, n in (("F", 7), ("M", 8)):
        case, control = (panda(motifs[c][:, :n], ppi, correlation(values[c][:, :n]))[0] for c in (f"{sex}_case", f"{sex}_control"))
        for i, t in enumerate(TFS):
            for j, g in enumerate(GENES[:n]):
                r = rows[sex, t, g]
                np.testing.assert_allclose([r["w_case"], r["w_control"], r["diff"], r["target_case"], r["target_control"]],
                                           [case[i, j], control[i, j], case[i, j] - control[i, j], case[i].sum(), control[i].sum()], atol=1e-7)
    contrast = {(r["tf"], r["gene"]): r["contrast"] for r in sex_contrast(got).collect()}
    assert contrast == {(t, g): rows["M", t, g]["diff"] - rows["F", t, g]["diff"] for t in TFS for g in GENES[:7]}


def test_a_sex_without_both_cohorts_has_no_network(spark, inputs, tmp_path):
    motifs, values = inputs
    got = change(spark, motifs, {c: v for c, v in values.items() if c != "M_case"}, str(tmp_path / "b"))
    assert {r["sex"] for r in got.select("sex").distinct().collect()} == {"F"}
    assert sex_contrast(got).count() == 0
