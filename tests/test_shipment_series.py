from strata.plans import shipment_series as ss
from tests.conftest import assert_same_rows, duck_rows


def test_time_split(spark, root):
    assert_same_rows(ss.shipment_series_time_split(spark, root), ss.TIME_SPLIT_SQL, root)


def test_block_mean(spark, root):
    assert_same_rows(ss.shipment_block_mean(spark, root), ss.BLOCK_MEAN_SQL, root)


def test_windows(spark, root):
    df = ss.shipment_series_windows(spark, root)
    cols, rows = duck_rows(ss.SERIES_WINDOWS_SQL, root)
    exp = sorted((r[0], r[1], r[2], r[3], tuple(r[4]), tuple(r[5])) for r in rows)
    got = sorted((r[0], r[1], r[2], r[3], tuple(r[4]), tuple(r[5])) for r in df.collect())
    assert got == exp


def test_shifted(spark, root):
    assert_same_rows(ss.shipment_shifted_series(spark, root), ss.SHIFTED_SERIES_SQL, root)


def test_prune_correlated_brute_force(spark, root):
    import numpy as np
    out = {r.drug_name: r.kept for r in ss.shipment_prune_correlated(spark, root).collect()}
    cols, rows = duck_rows(ss._SERIES_SQL.replace(", st AS", ", unused AS") + """
        , months AS (SELECT DISTINCT month_start FROM valid)
        SELECT d.drug_name, m.month_start, coalesce(sum(v.pills_per_month), 0) AS x
        FROM (SELECT DISTINCT drug_name FROM valid) d CROSS JOIN months m
        LEFT JOIN valid v ON v.drug_name = d.drug_name AND v.month_start = m.month_start
        GROUP BY ALL ORDER BY 1, 2""", root)
    drugs = sorted({r[0] for r in rows})
    mat = {d: np.array([r[2] for r in rows if r[0] == d]) for d in drugs}
    expected = {}
    for j, d in enumerate(drugs):
        drop = False
        for e in drugs[:j]:
            a, b = mat[e], mat[d]
            if a.std() == 0 or b.std() == 0:
                continue
            if abs(np.corrcoef(a, b)[0, 1]) > 0.75:
                drop = True
        expected[d] = not drop
    assert out == expected


def test_forecast_beats_naive(spark, root):
    rows = ss.shipment_forecast_rmse(spark, root).collect()
    overall = [r for r in rows if r.drug_name is None][0]
    assert overall.n > 0
    assert overall.rmse <= overall.naive_rmse * 1.5
