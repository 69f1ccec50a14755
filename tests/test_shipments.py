from strata.plans import shipments as sh
from tests.conftest import assert_same_rows


def test_severity_report_matches_sql(spark, root):
    assert_same_rows(sh.shipment_severity_report(spark, root), sh.SEVERITY_REPORT_SQL, root)


def test_threshold_flags_match_sql(spark, root):
    assert_same_rows(sh.shipment_threshold_flags(spark, root), sh.THRESHOLD_FLAGS_SQL, root)


def test_quarantine_matches_sql(spark, root):
    assert_same_rows(sh.shipment_quarantine(spark, root), sh.QUARANTINE_SQL, root)


def test_state_drug_summary_matches_sql(spark, root):
    assert_same_rows(sh.shipment_state_drug_summary(spark, root), sh.STATE_DRUG_SUMMARY_SQL, root)


def test_tie_break_hand_case(spark):
    # Values 1, 3, 5, 7 on days 1, 1, 3, 4 with a three-day window.
    from strata.operators.windows import trailing_mean, trailing_mean_tie_break
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(1, 1, 1.0, 0), (1, 1, 3.0, 1), (1, 3, 5.0, 2), (1, 4, 7.0, 3)],
                               "k int, day int, v double, pos int")
    plain = df.withColumn("m", trailing_mean("v", ["k"], "day", 3)).orderBy("pos")
    assert [r.m for r in plain.collect()] == [2.0, 2.0, 3.0, 6.0]
    tb = trailing_mean_tie_break(df, "v", ["k"], "day", "pos", 3, "m").orderBy("pos")
    assert [r.m for r in tb.collect()] == [1.0, 2.0, 3.0, 6.0]


