import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["logons", "social_edges", "shipments", "flows", "office_flows", "grn_edges", "subjects", "samples",
          "clade_abundance", "expression", "regulatory_links", "cohort_motifs", "compounds", "bench_timings",
          "documents", "pages", "benchmark", "labels", "conversations"]


def data_root(sf: str = "sf0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="strata-test-ckpt-")
    s = (SparkSession.builder.master("local[4]").appName("strata-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", ckpt)
         .config("spark.driver.memory", "4g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


def duck_rows(sql: str, root: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalise(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(x, y, tol):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=tol, abs_tol=tol)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, tol) for a, b in zip(x, y))
    return x == y


def assert_same_rows(df, sql, root, digits=4, tol=1e-7):
    """Compare a DataFrame with a DuckDB statement as multisets of rows.

    Rows are sorted on values rounded to ``digits``; doubles then compare
    with a relative and absolute tolerance.
    """
    cols, expected = duck_rows(sql, root)
    got = [tuple(r) for r in df.select(*cols).collect()]
    a = sorted(((normalise([r], digits)[0], normalise([r], 12)[0]) for r in got),
               key=lambda p: tuple((x is None, str(x)) for x in p[0]))
    b = sorted(((normalise([r], digits)[0], normalise([r], 12)[0]) for r in expected),
               key=lambda p: tuple((x is None, str(x)) for x in p[0]))
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for (_, x), (_, y) in zip(a, b):
        assert _close(x, y, tol), f"{x} != {y}"
