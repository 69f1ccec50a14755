"""Dense matrices as tables of square blocks, one matrix per group key.

A matrix is a DataFrame ``(key, bi, bj, blk)``: ``blk`` holds block
``(bi, bj)`` of the matrix of group ``key`` row-major as ``array<double>``;
every block is present (zeros included) and block shapes follow from the
axis lengths, which are the same for every group.  Products join the left
blocks with the right blocks on the inner block index and sum the partial
products per output block, so a task holds a few blocks, never a whole
matrix; element-wise steps join blocks on their position.  Many groups (for
example cohorts) iterate together in the same jobs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_SCHEMA = "key string, bi int, bj int, blk array<double>"


@dataclass(frozen=True)
class Shape:
    rows: int
    cols: int
    block: int

    @property
    def row_blocks(self) -> int:
        return max(1, math.ceil(self.rows / self.block))

    @property
    def col_blocks(self) -> int:
        return max(1, math.ceil(self.cols / self.block))

    def block_shape(self, bi: int, bj: int) -> tuple[int, int]:
        return (min(self.block, self.rows - bi * self.block), min(self.block, self.cols - bj * self.block))

    @property
    def T(self) -> "Shape":
        return Shape(self.cols, self.rows, self.block)


def _arr(blk, shape: tuple[int, int]) -> np.ndarray:
    return np.asarray(blk, dtype=float).reshape(shape)


def from_entries(entries: DataFrame, keys: DataFrame | None, shape: Shape, i: str = "i", j: str = "j",
                 v: str = "v") -> DataFrame:
    """Blocks of the matrices given as entries ``(key, i, j, v)``; missing
    entries are zero and repeated entries add up.  ``keys(key)`` lists the
    groups, so that a group without entries still gets all its zero blocks;
    without ``keys`` a group gets the row blocks that hold entries, each with
    all its column blocks (for tall matrices whose groups own disjoint rows).
    """
    b = shape.block
    cells = entries.select(F.col("key").cast("string").alias("key"),
                           F.floor(F.col(i) / b).cast("int").alias("bi"),
                           F.floor(F.col(j) / b).cast("int").alias("bj"),
                           F.pmod(F.col(i), F.lit(b)).cast("int").alias("_r"),
                           F.pmod(F.col(j), F.lit(b)).cast("int").alias("_c"),
                           F.col(v).cast("double").alias("_v"))
    if keys is not None:
        rows = (keys.select("key").distinct()
                    .withColumn("bi", F.explode(F.sequence(F.lit(0), F.lit(shape.row_blocks - 1)))))
    else:
        rows = cells.select("key", "bi").distinct()
    grid = (rows.withColumn("bj", F.explode(F.sequence(F.lit(0), F.lit(shape.col_blocks - 1))))
                .select("key", "bi", "bj", F.lit(None).cast("int").alias("_r"),
                        F.lit(None).cast("int").alias("_c"), F.lit(None).cast("double").alias("_v")))

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        bi, bj = int(pdf["bi"].iloc[0]), int(pdf["bj"].iloc[0])
        m = np.zeros(shape.block_shape(bi, bj))
        c = pdf.dropna(subset=["_v"])
        np.add.at(m, (c["_r"].to_numpy(int), c["_c"].to_numpy(int)), c["_v"].to_numpy(float))
        return pd.DataFrame({"key": [pdf["key"].iloc[0]], "bi": [bi], "bj": [bj], "blk": [m.ravel()]})

    return grid.unionByName(cells).groupBy("key", "bi", "bj").applyInPandas(build, BLOCK_SCHEMA)


def to_entries(blocks: DataFrame, shape: Shape) -> DataFrame:
    """Entries ``(key, i, j, v)`` of every cell."""
    b = shape.block

    def explode(batches):
        for pdf in batches:
            out = []
            for key, bi, bj, blk in zip(pdf["key"], pdf["bi"], pdf["bj"], pdf["blk"]):
                r, c = shape.block_shape(int(bi), int(bj))
                ii, jj = np.meshgrid(np.arange(r), np.arange(c), indexing="ij")
                out.append(pd.DataFrame({"key": key, "i": (ii.ravel() + bi * b).astype("int64"),
                                         "j": (jj.ravel() + bj * b).astype("int64"),
                                         "v": np.asarray(blk, float)}))
            if out:
                yield pd.concat(out, ignore_index=True)

    return blocks.mapInPandas(explode, "key string, i long, j long, v double")


def transpose(blocks: DataFrame, shape: Shape) -> DataFrame:
    def flip(batches):
        for pdf in batches:
            blks = [_arr(x, shape.block_shape(int(i), int(j))).T.ravel()
                    for x, i, j in zip(pdf["blk"], pdf["bi"], pdf["bj"])]
            yield pd.DataFrame({"key": pdf["key"], "bi": pdf["bj"], "bj": pdf["bi"], "blk": blks})

    return blocks.mapInPandas(flip, BLOCK_SCHEMA)


#: Blocks along the inner axis that one task multiplies, and partial products that it adds up.
INNER_BLOCKS = 8


def matmul(x: DataFrame, xs: Shape, y: DataFrame, ys: Shape) -> DataFrame:
    """Per group, the product of ``x`` (``xs``) and ``y`` (``ys``).

    However long the inner axis is, a task holds only ``INNER_BLOCKS`` pairs of blocks or partial products.
    """
    left = x.select("key", "bi", F.col("bj").alias("bk"), F.col("blk").alias("xb"))
    right = y.select("key", F.col("bi").alias("bk"), "bj", F.col("blk").alias("yb"))
    part = F.floor(F.col("part") / INNER_BLOCKS).cast("int")

    def one(pdf: pd.DataFrame, acc: np.ndarray) -> pd.DataFrame:
        return pdf[["key", "bi", "bj", "part"]].iloc[:1].assign(blk=[acc.ravel()])

    def product(pdf: pd.DataFrame) -> pd.DataFrame:
        bi, bj = int(pdf["bi"].iloc[0]), int(pdf["bj"].iloc[0])
        acc = np.zeros((xs.block_shape(bi, 0)[0], ys.block_shape(0, bj)[1]))
        for bk, xb, yb in zip(pdf["bk"], pdf["xb"], pdf["yb"]):
            acc += _arr(xb, xs.block_shape(bi, int(bk))) @ _arr(yb, ys.block_shape(int(bk), bj))
        return one(pdf, acc)

    def total(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = np.zeros(len(pdf["blk"].iloc[0]))
        for blk in pdf["blk"]:
            acc += blk
        return one(pdf, acc)

    schema, parts = f"{BLOCK_SCHEMA}, part int", math.ceil(xs.col_blocks / INNER_BLOCKS)
    joined = left.join(right, ["key", "bk"]).withColumn("part", F.col("bk")).withColumn("part", part)
    out = joined.groupBy("key", "bi", "bj", "part").applyInPandas(product, schema)
    while parts > 1:
        out = out.withColumn("part", part).groupBy("key", "bi", "bj", "part").applyInPandas(total, schema)
        parts = math.ceil(parts / INNER_BLOCKS)
    return out.drop("part")


def combine(fn: Callable[..., np.ndarray], shape: Shape, *mats: DataFrame) -> DataFrame:
    """Element-wise ``fn(a, b, ...)`` of equally shaped matrices."""
    joined = mats[0].select("key", "bi", "bj", F.col("blk").alias("m0"))
    for n, m in enumerate(mats[1:], start=1):
        joined = joined.join(m.select("key", "bi", "bj", F.col("blk").alias(f"m{n}")), ["key", "bi", "bj"])
    names = [f"m{n}" for n in range(len(mats))]

    def run(batches):
        for pdf in batches:
            blks = []
            for row in pdf.itertuples(index=False):
                s = shape.block_shape(int(row.bi), int(row.bj))
                blks.append(np.asarray(fn(*[_arr(getattr(row, c), s) for c in names]), float).ravel())
            yield pd.DataFrame({"key": pdf["key"], "bi": pdf["bi"], "bj": pdf["bj"], "blk": blks})

    return joined.mapInPandas(run, BLOCK_SCHEMA)


def _line_sums(blocks: DataFrame, shape: Shape, axis: int, power: int = 2) -> DataFrame:
    """Per group and row block (``axis=1``) or column block (``axis=0``),
    the vector of sums of ``x ** power`` along the other axis."""
    own = "bi" if axis == 1 else "bj"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = None
        for bi, bj, blk in zip(pdf["bi"], pdf["bj"], pdf["blk"]):
            part = (_arr(blk, shape.block_shape(int(bi), int(bj))) ** power).sum(axis=axis)
            acc = part if acc is None else acc + part
        return pd.DataFrame({"key": [pdf["key"].iloc[0]], "b": [int(pdf[own].iloc[0])], "vec": [acc]})

    return blocks.groupBy("key", own).applyInPandas(run, "key string, b int, vec array<double>")


def row_sums(blocks: DataFrame, shape: Shape, power: int = 2) -> DataFrame:
    return _line_sums(blocks, shape, axis=1, power=power)


def col_sums(blocks: DataFrame, shape: Shape, power: int = 2) -> DataFrame:
    return _line_sums(blocks, shape, axis=0, power=power)


def with_vectors(blocks: DataFrame, rows: DataFrame | None, cols: DataFrame | None,
                 whole: DataFrame | None = None) -> DataFrame:
    """Attach per-row-block (``rv``), per-column-block (``cv``) vectors and
    per-group values (``gv``) to each block."""
    out = blocks
    if rows is not None:
        out = out.join(rows.select("key", F.col("b").alias("bi"), F.col("vec").alias("rv")), ["key", "bi"])
    if cols is not None:
        out = out.join(cols.select("key", F.col("b").alias("bj"), F.col("vec").alias("cv")), ["key", "bj"])
    if whole is not None:
        out = out.join(whole, "key")
    return out


def tanimoto(x: DataFrame, xs: Shape, y: DataFrame, ys: Shape) -> DataFrame:
    """``A / sqrt(|x_i|^2 + |y_j|^2 - |A|)`` with ``A = x y``: the
    continuous Tanimoto similarity of the rows of ``x`` and columns of ``y``."""
    out = Shape(xs.rows, ys.cols, xs.block)
    a = with_vectors(matmul(x, xs, y, ys), row_sums(x, xs), col_sums(y, ys))

    def run(batches):
        for pdf in batches:
            blks = []
            for bi, bj, blk, rv, cv in zip(pdf["bi"], pdf["bj"], pdf["blk"], pdf["rv"], pdf["cv"]):
                m = _arr(blk, out.block_shape(int(bi), int(bj)))
                d = np.sqrt(np.maximum(np.asarray(rv)[:, None] + np.asarray(cv)[None, :] - np.abs(m), 0.0))
                with np.errstate(invalid="ignore", divide="ignore"):
                    blks.append(np.where(d > 0, m / d, 0.0).ravel())
            yield pd.DataFrame({"key": pdf["key"], "bi": pdf["bi"], "bj": pdf["bj"], "blk": blks})

    return a.select("key", "bi", "bj", "blk", "rv", "cv").mapInPandas(run, BLOCK_SCHEMA)


def zscore_both(blocks: DataFrame, shape: Shape) -> DataFrame:
    """``(z_columns + z_rows) / sqrt(2)``: each entry standardised within its
    column and within its row (population deviations); a row or column
    without spread uses the z-score over the whole matrix instead."""
    n = float(shape.rows * shape.cols)
    rs, rss = row_sums(blocks, shape, 1), row_sums(blocks, shape, 2)
    cs, css = col_sums(blocks, shape, 1), col_sums(blocks, shape, 2)
    whole = (rs.select("key", F.aggregate("vec", F.lit(0.0), lambda a, x: a + x).alias("s"))
               .groupBy("key").agg(F.sum("s").alias("s"))
               .join(rss.select("key", F.aggregate("vec", F.lit(0.0), lambda a, x: a + x).alias("ss"))
                        .groupBy("key").agg(F.sum("ss").alias("ss")), "key"))
    rows = rs.join(rss.withColumnRenamed("vec", "sq"), ["key", "b"]).select(
        "key", "b", F.arrays_zip("vec", "sq").alias("vec"))
    cols = cs.join(css.withColumnRenamed("vec", "sq"), ["key", "b"]).select(
        "key", "b", F.arrays_zip("vec", "sq").alias("vec"))
    j = with_vectors(blocks, rows, cols, whole)

    def stats(pairs, count):
        s = np.array([p["vec"] for p in pairs], float)
        ss = np.array([p["sq"] for p in pairs], float)
        mu = s / count
        return mu, np.sqrt(np.maximum(ss / count - mu * mu, 0.0))

    def run(batches):
        for pdf in batches:
            blks = []
            for row in pdf.itertuples(index=False):
                m = _arr(row.blk, shape.block_shape(int(row.bi), int(row.bj)))
                mu0 = row.s / n
                sd0 = math.sqrt(max(row.ss / n - mu0 * mu0, 0.0)) or 1.0
                z0 = (m - mu0) / sd0
                rmu, rsd = stats(row.rv, shape.cols)
                cmu, csd = stats(row.cv, shape.rows)
                with np.errstate(invalid="ignore", divide="ignore"):
                    zr = np.where(rsd[:, None] > 0, (m - rmu[:, None]) / rsd[:, None], z0)
                    zc = np.where(csd[None, :] > 0, (m - cmu[None, :]) / csd[None, :], z0)
                blks.append(((zr + zc) / math.sqrt(2.0)).ravel())
            yield pd.DataFrame({"key": pdf["key"], "bi": pdf["bi"], "bj": pdf["bj"], "blk": blks})

    return j.select("key", "bi", "bj", "blk", "rv", "cv", "s", "ss").mapInPandas(run, BLOCK_SCHEMA)


def diagonal(blocks: DataFrame, shape: Shape) -> DataFrame:
    """The diagonal of a square matrix as vectors per diagonal block."""
    def run(batches):
        for pdf in batches:
            vecs = [np.diag(_arr(blk, shape.block_shape(int(b), int(b)))).copy()
                    for blk, b in zip(pdf["blk"], pdf["bi"])]
            yield pd.DataFrame({"key": pdf["key"], "b": pdf["bi"], "vec": vecs})

    return blocks.filter(F.col("bi") == F.col("bj")).mapInPandas(run, "key string, b int, vec array<double>")


def spread_diagonal(blocks: DataFrame, shape: Shape, scale: float) -> DataFrame:
    """Replace the diagonal of square matrices by ``scale`` times the
    population deviation of each row's off-diagonal entries."""
    n = shape.cols - 1
    s1, s2, dg = row_sums(blocks, shape, 1), row_sums(blocks, shape, 2), diagonal(blocks, shape)
    stats = (s1.join(s2.withColumnRenamed("vec", "sq"), ["key", "b"])
               .join(dg.withColumnRenamed("vec", "dg"), ["key", "b"])
               .select("key", F.col("b").alias("bi"), F.col("vec").alias("s1"), "sq", "dg"))
    diag = blocks.filter(F.col("bi") == F.col("bj")).join(stats, ["key", "bi"])

    def run(batches):
        for pdf in batches:
            blks = []
            for row in pdf.itertuples(index=False):
                m = _arr(row.blk, shape.block_shape(int(row.bi), int(row.bj))).copy()
                d = np.asarray(row.dg, float)
                mu = (np.asarray(row.s1, float) - d) / n
                sd = np.sqrt(np.maximum((np.asarray(row.sq, float) - d * d) / n - mu * mu, 0.0))
                np.fill_diagonal(m, sd * scale)
                blks.append(m.ravel())
            yield pd.DataFrame({"key": pdf["key"], "bi": pdf["bi"], "bj": pdf["bj"], "blk": blks})

    fixed = diag.select("key", "bi", "bj", "blk", "s1", "sq", "dg").mapInPandas(run, BLOCK_SCHEMA)
    return blocks.filter(F.col("bi") != F.col("bj")).unionByName(fixed)
