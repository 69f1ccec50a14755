import pytest

from strata.plans import logons as lg
from tests.conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("fn,sql", [(lg.logon_ingest, lg.INGEST_SQL), (lg.log_ngram_tfidf, lg.TFIDF_SQL),
                                    (lg.log_column_profile, lg.COLUMN_PROFILE_SQL)],
                         ids=["ingest", "tfidf", "profile"])
def test_matches_sql(spark, root, fn, sql):
    assert_same_rows(fn(spark, root), sql, root)


def test_one_hot(spark, root):
    assert_same_rows(lg.log_one_hot(spark, root), lg.ONE_HOT_SQL.replace("{root}", root), root)


def test_sample_exact_and_stable(spark, root):
    a = lg.logon_sample(spark, root, n=500)
    rows = a.collect()
    assert len(rows) == 500
    _, all_rows = duck_rows("SELECT event_time, event_id, log_host, user_name FROM logons", root)
    pool = {}
    for r in all_rows:
        pool[tuple(r)] = pool.get(tuple(r), 0) + 1
    for r in rows:
        assert tuple(r) in pool
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        b = sorted(map(tuple, lg.logon_sample(spark, root, n=500).collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert b == sorted(map(tuple, rows), key=str)
