"""Dense-matrix kernels over long tables: correlations, leave-one-out
updates and singular values, with NumPy inside bounded Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.blocks import block_pairs
from strata.operators.frames import with_row_id

#: Matrix cells that a task holds at a time for one side of its work.
ROW_CELLS = 1 << 22


def dense_rows(long: DataFrame, row: str, col: str, value: str, by: list[str] | None = None,
               col_index: DataFrame | None = None) -> tuple[DataFrame, DataFrame, int]:
    """One array per ``row`` over a dense column axis; missing cells are NaN.

    Returns ``(rows, index, n_cols)`` where ``index`` maps ``col`` to its
    position (sorted by ``col``).  A row's array has one slot per column, so
    the column axis must be of a size one row can hold.
    """
    by = by or []
    index = col_index if col_index is not None else with_row_id(long.select(col).distinct(), [col], "_j")
    n = index.count()
    cells = long.join(index, col)
    per = cells.groupBy(*by, row).agg(F.collect_list(F.struct("_j", F.col(value).cast("double").alias("_v"))).alias("_c"))
    keep = [*by, row]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, ROW_CELLS // max(n, 1))
        for batch in (whole.slice(i, step) for whole in batches for i in range(0, whole.num_rows, step)):
            places, values = batch.column("_j"), batch.column("_v").flatten().to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(batch.num_rows), places.value_lengths().to_numpy(zero_copy_only=False))
            full = np.full((batch.num_rows, n), np.nan)
            full[owner, places.flatten().to_numpy(zero_copy_only=False)] = values
            vec = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * n, pa.int32()), pa.array(full.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), vec], [*keep, "vec"])

    kinds = dict(per.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in keep) + ", vec array<double>"
    return per.select(*keep, "_c._j", "_c._v").mapInArrow(spread, schema), index, n


def pairwise_correlation(rows: DataFrame, key: str, min_n: int = 3, min_abs: float = 0.0,
                         block_size: int = 1024) -> DataFrame:
    """Pearson correlation of every pair ``a < b`` of rows over the columns
    where both have a value (NaN marks a missing cell).

    Each vector is centred on its own mean first (Pearson is shift-invariant
    on any subset), then all sums come from masked matrix products of the two
    blocks.  Pairs with fewer than ``min_n`` shared columns, a constant side
    or ``|r| < min_abs`` are dropped inside the task.
    """
    def pairs(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        xa = np.vstack([np.asarray(v, float) for v in a["vec"]])
        xb = np.vstack([np.asarray(v, float) for v in b["vec"]])
        ma, mb = ~np.isnan(xa), ~np.isnan(xb)
        ca = np.where(ma, xa - np.nanmean(np.where(ma, xa, np.nan), axis=1, keepdims=True), 0.0)
        cb = np.where(mb, xb - np.nanmean(np.where(mb, xb, np.nan), axis=1, keepdims=True), 0.0)
        fa, fb = ma.astype(float), mb.astype(float)
        n = fa @ fb.T
        sa, sb = ca @ fb.T, fa @ cb.T
        saa, sbb = (ca * ca) @ fb.T, fa @ (cb * cb).T
        sab = ca @ cb.T
        with np.errstate(invalid="ignore", divide="ignore"):
            va = n * saa - sa * sa
            vb = n * sbb - sb * sb
            r = (n * sab - sa * sb) / np.sqrt(va * vb)
        ka, kb = a[key].to_numpy(), b[key].to_numpy()
        ok = (n >= min_n) & (va > 0) & (vb > 0) & np.isfinite(r) & (np.abs(r) >= min_abs)
        # Blocks of different hash buckets hold disjoint keys; a diagonal block
        # pairs with itself and sees every pair twice.
        if ka[0] in set(kb):
            ok &= ka[:, None] < kb[None, :]
        else:
            ok &= ka[:, None] != kb[None, :]
        ia, ib = np.nonzero(ok)
        x, y = ka[ia], kb[ib]
        lo, hi = np.where(x < y, x, y), np.where(x < y, y, x)
        return pd.DataFrame({"a": lo, "b": hi, "r": np.clip(r[ia, ib], -1.0, 1.0),
                             "n": n[ia, ib].astype("int64")})

    return block_pairs(rows.select(key, "vec"), None, key, pairs,
                       "a string, b string, r double, n long", block_size=block_size)


def column_sums(rows: DataFrame, k: int, by: list[str] | None = None) -> pd.DataFrame:
    """Count, sums and cross-product sums of ``vec`` (length ``k``) per group.

    Every task reduces its rows to one small record; only those records
    (groups times partitions) reach the driver.
    """
    by = by or []

    def partial(batches):
        acc = {}
        for pdf in batches:
            for keyvals, grp in (pdf.groupby(by, dropna=False) if by else [((), pdf)]):
                x = np.vstack([np.asarray(v, float) for v in grp["vec"]])
                kv = keyvals if isinstance(keyvals, tuple) else (keyvals,)
                n, s, ss = acc.get(kv, (0, np.zeros(k), np.zeros((k, k))))
                acc[kv] = (n + len(x), s + x.sum(0), ss + x.T @ x)
        for kv, (n, s, ss) in acc.items():
            row = {c: [v] for c, v in zip(by, kv)}
            row.update({"n": [n], "s": [s.tolist()], "ss": [ss.ravel().tolist()]})
            yield pd.DataFrame(row)

    schema = ", ".join([f"`{c}` string" for c in by] + ["n long", "s array<double>", "ss array<double>"])
    parts = rows.select(*[F.col(c).cast("string") for c in by], "vec").mapInPandas(partial, schema).toPandas()
    out = []
    for kv, grp in (parts.groupby(by) if by else [((), parts)]):
        kv = kv if isinstance(kv, tuple) else (kv,)
        out.append({**dict(zip(by, kv)), "n": int(grp["n"].sum()),
                    "s": np.sum(np.vstack(grp["s"].to_list()), axis=0),
                    "ss": np.sum(np.vstack(grp["ss"].to_list()), axis=0).reshape(k, k)})
    return pd.DataFrame(out)


def leave_one_out_rows(n: int, s: np.ndarray, ss: np.ndarray, x: np.ndarray, names: list[str]):
    """Exact and fast leave-one-out correlations for the rows of ``x``.

    ``n``, ``s`` and ``ss`` are the count, sums and cross-products of all
    rows.  For a left-out row the sums of the others are the totals minus
    its own terms, computed on centred values to avoid cancellation.
    """
    k = len(names)
    mean = s / n
    cov_full = ss / n - np.outer(mean, mean)
    sd = np.sqrt(np.clip(np.diag(cov_full), 0, None))
    with np.errstate(invalid="ignore", divide="ignore"):
        c_full = cov_full / np.outer(sd, sd)
    css = ss - n * np.outer(mean, mean)
    iu, ju = np.triu_indices(k, 1)
    m = n - 1
    for row in x:
        c = row - mean
        s_o = -c
        ss_o = css - np.outer(c, c)
        cov = ss_o - np.outer(s_o, s_o) / m
        var = np.diag(cov)
        with np.errstate(invalid="ignore", divide="ignore"):
            exact = cov / np.sqrt(np.outer(var, var))
            z = c / sd
            fast = ((n - 1) * c_full - np.outer(z, z)) / (n - 2)
        yield iu, ju, exact[iu, ju], fast[iu, ju], c_full[iu, ju]


def singular_values(rows: DataFrame, group: str, row: str, block: int = 1024, merged: int = 8) -> DataFrame:
    """``(group, values)``: the singular values of each group's matrix, whose rows are ``vec``.

    A block of about ``block`` rows becomes its triangular QR factor.  Factors are merged in a
    tree, ``merged`` at a time, so no task holds more than these, however many rows a group has.
    """
    kind = dict(rows.dtypes)[group]
    parts = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).alias("_parts"))
    most = parts.agg(F.max("_parts")).first()[0] or 0
    factors = rows.join(parts, group).select(group, F.pmod(F.xxhash64(row), F.col("_parts")).alias("part"), F.array("vec").alias("r"))

    def factor(pdf: pd.DataFrame) -> pd.DataFrame:
        stacked = np.array([np.asarray(v, float) for r in pdf["r"] for v in r])
        return pd.DataFrame({group: pdf[group].iloc[:1], "part": pdf["part"].iloc[:1], "r": [list(np.linalg.qr(stacked, mode="r"))]})

    schema = f"`{group}` {kind}, part long, r array<array<double>>"
    factors = factors.groupBy(group, "part").applyInPandas(factor, schema)
    while most > 1:
        most = -(-most // merged)
        factors = factors.withColumn("part", F.floor(F.col("part") / merged)).groupBy(group, "part").applyInPandas(factor, schema)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def values(r: pd.Series) -> pd.Series:
        return pd.Series([np.linalg.svd(np.array([np.asarray(v, float) for v in m]), compute_uv=False) for m in r])

    return factors.select(group, values("r").alias("values"))
