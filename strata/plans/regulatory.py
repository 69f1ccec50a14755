"""Regulatory network inference by message passing, per cohort.

Three networks describe the same regulators (transcription factors, TFs)
and genes: a motif prior (TF -> gene), protein interactions between TFs,
and gene co-expression within the cohort.  Message passing (the PANDA
scheme of Glass et al., 2013) refines them together: the TF-gene network
moves toward the average of its agreement with the interaction network
(responsibility) and with the co-expression network (availability), then
the other two move toward what the TF-gene network implies, each step a
mix with weight ``alpha``, until the mean change of the TF-gene network
falls below ``threshold``.  Similarity is the PANDA form
``a / sqrt(|x|^2 + |y|^2 - |a|)``, and after each step the diagonals of the
two square networks are reset to the spread of their rows times the matrix
size times ``exp(2 * alpha * step)``.

The matrices are dense and blocked (``operators.blockmatrix``); all
cohorts iterate together and a converged cohort drops out.  Co-expression
comes from a distributed Gram product of the centred subject-by-gene
matrix, so expression volume only adds rows to that one aggregation.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import blockmatrix as bm
from strata.operators.frames import with_row_id
from strata.plans.expression import subject_phenotypes, symbol_matrix
from strata.session import cut
from strata.sources import read_table

ALPHA, THRESHOLD, MAX_ITER, BLOCK = 0.1, 1e-3, 300, 512
MIN_SUBJECTS = 3
#: Networks of up to so many regulators and genes are refined in one task each (three matrices of at
#: most 32 MB); larger ones as block tables.
ONE_TASK = 2048


def coexpression_blocks(values: DataFrame, genes: DataFrame, gene_shape: bm.Shape) -> DataFrame:
    """Per cohort, the gene-by-gene Pearson correlation as blocks.

    ``values(key, subject, gene, value)``.  Values are centred per cohort
    and gene; a missing value counts as the gene's mean (it adds nothing to
    the centred sums).  A gene without spread correlates 0 with all genes.
    """
    v = values.join(genes, "gene")
    mean = v.groupBy("key", "i").agg(F.avg("value").alias("_m"))
    subjects = with_row_id(v.select("key", "subject").distinct(), ["key", "subject"], "s")
    n_rows = subjects.count()
    xs = bm.Shape(max(n_rows, 1), gene_shape.rows, gene_shape.block)
    x = (v.join(mean, ["key", "i"]).join(subjects, ["key", "subject"])
          .select("key", F.col("s").alias("r"), F.col("i").alias("c"), (F.col("value") - F.col("_m")).alias("x")))
    xb = bm.from_entries(x, None, xs, i="r", j="c", v="x")
    gram = cut(bm.matmul(bm.transpose(xb, xs), xs.T, xb, xs))
    d = bm.diagonal(gram, gene_shape)
    joined = bm.with_vectors(gram, d, d)

    def run(batches):
        import pandas as pd
        for pdf in batches:
            blks = []
            for bi, bj, blk, rv, cv in zip(pdf["bi"], pdf["bj"], pdf["blk"], pdf["rv"], pdf["cv"]):
                m = np.asarray(blk, float).reshape(gene_shape.block_shape(int(bi), int(bj)))
                den = np.sqrt(np.outer(np.asarray(rv), np.asarray(cv)))
                with np.errstate(invalid="ignore", divide="ignore"):
                    blks.append(np.clip(np.where(den > 0, m / den, 0.0), -1.0, 1.0).ravel())
            yield pd.DataFrame({"key": pdf["key"], "bi": pdf["bi"], "bj": pdf["bj"], "blk": blks})

    return joined.select("key", "bi", "bj", "blk", "rv", "cv").mapInPandas(run, bm.BLOCK_SCHEMA)


def message_passing(w: DataFrame, p: DataFrame, c: DataFrame, ws: bm.Shape, alpha: float = ALPHA,
                    threshold: float = THRESHOLD, max_iter: int = MAX_ITER) -> tuple[DataFrame, dict]:
    """Iterate the three normalised networks of every group to convergence.

    ``w``: TF x gene, ``p``: TF x TF, ``c``: gene x gene block tables of the
    same groups.  Returns the final TF-gene blocks and, per group, the
    number of iterations run.
    """
    ps, cs = bm.Shape(ws.rows, ws.rows, ws.block), bm.Shape(ws.cols, ws.cols, ws.block)
    if max(ws.rows, ws.cols) <= ONE_TASK:
        return _small_networks(w, p, c, ws, alpha, threshold, max_iter)
    cells = float(ws.rows * ws.cols)
    w, p, c = (cut(bm.zscore_both(w, ws)), cut(bm.zscore_both(p, ps)), cut(bm.zscore_both(c, cs)))
    done, steps = [], {}
    active = sorted(r.key for r in w.select("key").distinct().collect())
    for it in range(1, max_iter + 1):
        resp = bm.tanimoto(p, ps, w, ws)
        avail = bm.tanimoto(w, ws, c, cs)
        w_next = cut(bm.combine(lambda old, r, a: (1 - alpha) * old + alpha * 0.5 * (r + a), ws, w, resp, avail))
        # w_next - w = alpha * (new - w), so the change needs only the two tables.
        diff = bm.combine(lambda n, old: np.abs(n - old) / alpha, ws, w_next, w)
        ham = {r.key: r.d / cells for r in bm.row_sums(diff, ws, 1)
               .select("key", F.aggregate("vec", F.lit(0.0), lambda a, x: a + x).alias("d"))
               .groupBy("key").agg(F.sum("d").alias("d")).collect()}
        finished = [k for k in active if ham.get(k, 0.0) <= threshold]
        for k in finished:
            steps[k] = it
        if finished:
            done.append(w_next.filter(F.col("key").isin(finished)))
        active = [k for k in active if k not in finished]
        if not active:
            break
        w_next = w_next.filter(F.col("key").isin(active))
        wt = bm.transpose(w_next, ws)
        # The self-similarity diagonals grow with the step, which damps the
        # messages toward the current network and makes the scheme converge.
        grow = float(np.exp(2 * alpha * (it - 1)))
        p_msg = bm.spread_diagonal(bm.tanimoto(w_next, ws, wt, ws.T), ps, ws.rows * grow)
        c_msg = bm.spread_diagonal(bm.tanimoto(wt, ws.T, w_next, ws), cs, ws.cols * grow)
        p = cut(bm.combine(lambda old, t: (1 - alpha) * old + alpha * t, ps, p.filter(F.col("key").isin(active)), p_msg))
        c = cut(bm.combine(lambda old, t: (1 - alpha) * old + alpha * t, cs, c.filter(F.col("key").isin(active)), c_msg))
        w = w_next
    _all_converged(active, max_iter)
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out, steps


def _standard(m: np.ndarray) -> np.ndarray:
    """As ``bm.zscore_both``."""
    def scaled(axis):
        spread = m.std(axis, keepdims=True)
        with np.errstate(invalid="ignore", divide="ignore"):
            return np.where(spread > 0, (m - m.mean(axis, keepdims=True)) / spread, (m - m.mean()) / (m.std() or 1.0))

    return (scaled(0) + scaled(1)) / np.sqrt(2)


def _agreement(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """As ``bm.tanimoto``."""
    a = x @ y
    d = np.sqrt(np.maximum((x * x).sum(1)[:, None] + (y * y).sum(0)[None, :] - np.abs(a), 0))
    return np.divide(a, d, out=np.zeros_like(a), where=d > 0)


def _damped(m: np.ndarray, scale: float) -> np.ndarray:
    """As ``bm.spread_diagonal``."""
    others = m[~np.eye(len(m), dtype=bool)].reshape(len(m), -1)
    m = m.copy()
    np.fill_diagonal(m, scale * (others.std(1) if others.size else 0.0))
    return m


def refine(w: np.ndarray, p: np.ndarray, c: np.ndarray, alpha: float, threshold: float, max_iter: int) -> tuple[np.ndarray, int]:
    """Message passing on whole matrices: the refined network and the iterations run, 0 if they did not suffice."""
    w, p, c = _standard(w), _standard(p), _standard(c)
    for step in range(1, max_iter + 1):
        new = (_agreement(p, w) + _agreement(w, c)) / 2
        change, w = np.abs(new - w).mean(), (1 - alpha) * w + alpha * new
        if change <= threshold:
            return w, step
        grow = np.exp(2 * alpha * (step - 1))
        p = (1 - alpha) * p + alpha * _damped(_agreement(w, w.T), w.shape[0] * grow)
        c = (1 - alpha) * c + alpha * _damped(_agreement(w.T, w), w.shape[1] * grow)
    return w, 0


def _small_networks(w: DataFrame, p: DataFrame, c: DataFrame, ws: bm.Shape, alpha: float, threshold: float,
                    max_iter: int) -> tuple[DataFrame, dict]:
    """``message_passing`` with one task for each group."""
    shapes = {"w": ws, "p": bm.Shape(ws.rows, ws.rows, ws.block), "c": bm.Shape(ws.cols, ws.cols, ws.block)}

    def solve(pdf):
        whole = {name: np.zeros((s.rows, s.cols)) for name, s in shapes.items()}
        for name, bi, bj, blk in zip(pdf["name"], pdf["bi"], pdf["bj"], pdf["blk"]):
            part = np.asarray(blk, float).reshape(shapes[name].block_shape(bi, bj))
            whole[name][bi * ws.block:, bj * ws.block:][:part.shape[0], :part.shape[1]] = part
        out, steps = refine(whole["w"], whole["p"], whole["c"], alpha, threshold, max_iter)
        mine = pdf[pdf["name"] == "w"][["key", "bi", "bj"]]
        b = ws.block
        return mine.assign(blk=[out[i * b:(i + 1) * b, j * b:(j + 1) * b].ravel() for i, j in zip(mine["bi"], mine["bj"])], steps=steps)

    named = [m.select("key", "bi", "bj", "blk", F.lit(name).alias("name")) for name, m in (("w", w), ("p", p), ("c", c))]
    solved = cut(named[0].unionByName(named[1]).unionByName(named[2]).groupBy("key").applyInPandas(solve, f"{bm.BLOCK_SCHEMA}, steps int"))
    steps = {r["key"]: r["steps"] for r in solved.select("key", "steps").distinct().collect()}
    _all_converged([k for k, n in steps.items() if not n], max_iter)
    return solved.drop("steps"), steps


def _all_converged(active: list[str], max_iter: int) -> None:
    if active:
        raise RuntimeError(f"no convergence after {max_iter} iterations: {', '.join(sorted(active))}")


def regulatory_network_inference(spark: SparkSession, root: str, alpha: float = ALPHA,
                                 threshold: float = THRESHOLD, max_iter: int = MAX_ITER,
                                 block: int = BLOCK) -> DataFrame:
    """Refined TF -> gene edge weights of every cohort with at least three
    subjects: ``(cohort, tf, gene, prior, weight, iterations)``.

    TFs are the motif sources and both ends of interactions; genes are motif
    targets with expression.  The prior is the motif weight (0 without a
    motif); interactions are symmetric with a unit diagonal.
    """
    links = read_table(spark, root, "regulatory_links")
    motif = links.filter(F.col("kind") == "motif").select(F.col("source").alias("tf"), F.col("target").alias("gene"),
                                                           "weight")
    ppi = links.filter(F.col("kind") == "ppi").select(F.col("source").alias("a"), F.col("target").alias("b"), "weight")
    expr = symbol_matrix(spark, root).select(F.col("symbol").alias("gene"), "subject", "value")

    tf_names = motif.select("tf").union(ppi.select(F.col("a").alias("tf"))).union(ppi.select(F.col("b").alias("tf")))
    gene_names = motif.select("gene").distinct().join(expr.select("gene").distinct(), "gene")
    cohorts = subject_phenotypes(spark, root).filter(F.col("cohort").isNotNull()).select("subject", "cohort")
    values = expr.join(cohorts, "subject").select(F.col("cohort").alias("key"), "subject", "gene", "value")
    sizes = values.groupBy("key").agg(F.count_distinct("subject").alias("_n"))
    keys = cut(sizes.filter(F.col("_n") >= MIN_SUBJECTS).select("key"))
    # The prior is the same for every cohort.
    prior = _per_key(motif, keys)
    return infer_networks(values.join(keys, "key", "left_semi"), prior, ppi, tf_names.distinct(), gene_names, keys,
                          alpha, threshold, max_iter, block).withColumnRenamed("key", "cohort")


def infer_networks(values: DataFrame, prior: DataFrame, ppi: DataFrame, tf_names: DataFrame, gene_names: DataFrame,
                   keys: DataFrame, alpha: float = ALPHA, threshold: float = THRESHOLD, max_iter: int = MAX_ITER,
                   block: int = BLOCK) -> DataFrame:
    """``(key, tf, gene, prior, weight, iterations)``: one network over all regulators and genes for each key.

    ``values(key, subject, gene, value)`` is the expression, ``prior(key, tf, gene, weight)`` the motif
    evidence of each key (no row: 0), ``ppi(a, b, weight)`` the interactions of all.  Repeated pairs
    count with their largest weight.  Genes without values in a key correlate with none.
    """
    tfs, genes = cut(with_row_id(tf_names, ["tf"], "i")), cut(with_row_id(gene_names, ["gene"], "i"))
    n_tf, n_gene = tfs.count(), genes.count()
    ws = bm.Shape(n_tf, n_gene, block)
    ps, cs = bm.Shape(n_tf, n_tf, block), bm.Shape(n_gene, n_gene, block)
    w_entries = (prior.join(tfs, "tf").join(genes.withColumnRenamed("i", "j"), "gene")
                      .groupBy("key", "i", "j").agg(F.max("weight").alias("v")))
    pairs = ppi.join(tfs.withColumnRenamed("tf", "a"), "a").join(
        tfs.withColumnRenamed("tf", "b").withColumnRenamed("i", "j"), "b").filter(F.col("i") != F.col("j"))
    p_entries = (pairs.select("i", "j", "weight").unionByName(pairs.select(F.col("j").alias("i"), F.col("i").alias("j"),
                                                                           "weight"))
                      .groupBy("i", "j").agg(F.max("weight").alias("v"))
                      .unionByName(tfs.select("i", F.col("i").alias("j"), F.lit(1.0).alias("v"))))
    w0 = cut(bm.from_entries(w_entries, keys, ws))
    p0 = cut(bm.from_entries(_per_key(p_entries, keys), keys, ps))
    c0 = cut(coexpression_blocks(values, genes, cs))

    w, steps = message_passing(w0, p0, c0, ws, alpha, threshold, max_iter)
    final = bm.to_entries(w, ws).join(bm.to_entries(w0, ws).withColumnRenamed("v", "prior"), ["key", "i", "j"])
    it = values.sparkSession.createDataFrame([(k, int(v)) for k, v in steps.items()], "key string, iterations int")
    return (final.join(tfs, "i").join(genes.withColumnRenamed("i", "j"), "j").join(F.broadcast(it), "key")
                 .select("key", "tf", "gene", "prior", F.col("v").alias("weight"), "iterations"))


def _per_key(entries: DataFrame, keys: DataFrame) -> DataFrame:
    """Copy shared entries to every group (one copy per cohort; cohorts are
    few and the prior is of fixed size)."""
    names = [r.key for r in keys.collect()]
    return entries.withColumn("key", F.explode(F.array(*[F.lit(k) for k in names]).cast("array<string>")))
