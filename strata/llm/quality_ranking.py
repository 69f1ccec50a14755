"""Document quality by Bradley-Terry pairwise ranking.

Each text becomes a few measures of its form.  A preference pair is a
document labelled good and one labelled bad; the probability that the first
wins is the logistic function of the difference of their scores, and scores
are linear in the measures.  Maximising the likelihood of the observed
preferences is logistic regression on feature differences.  The cut between
accepted and rejected documents is a quantile of the fitted scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import raw_texts, slices
from strata.llm.labelled import held_out, labelled
from strata.operators.frames import with_row_id
from strata.session import cut
from strata.sources.tables import read_table

STEPS, RIDGE = 30, 1e-3
#: Documents that are compared with each other: each good one with each bad one.
GROUP = 64
#: Score of a document exactly at the cut.
CUT = 0.3

# Byte classes: 1 upper case, 2 lower case, 3 digit, 4 white space, 5 full stop or comma, 6 other ASCII.
_CLASS = np.zeros(256, np.uint8)
_CLASS[:128] = 6
_CLASS[65:91], _CLASS[97:123], _CLASS[48:58] = 1, 2, 3
_CLASS[[9, 10, 11, 12, 13, 32]], _CLASS[[44, 46]] = 4, 5


def measures(text: bytes) -> list[float]:
    """Shares of letter cases, digits and symbols, and how words repeat."""
    words = text.split()
    n, w = max(len(text), 1), max(len(words), 1)
    kinds = np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=7) / n
    again = sum(map(bytes.__eq__, words, words[1:])) / w
    # Among w draws of running text the distinct words grow like a power of w.
    variety = np.log(max(len(set(words)), 1)) / np.log(w) if w > 1 else 1.0
    small = [kinds[1], kinds[3], kinds[6], again]
    return [*small, *(np.log1p(1000 * x) for x in small), kinds[4], kinds[5], variety, 1.0 * (w < 5),
            np.log1p(len(words)), min(len(text) / w, 50.0)]


def _measured(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and the measures ``m`` of every text (null: empty)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            m = pa.array([measures(t) for t in raw_texts(batch.column("text"))], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), m], [*keep, "m"])

    kinds = dict(docs.dtypes)
    return docs.select(*keep, "text").mapInArrow(run, ", ".join(f"`{c}` {kinds[c]}" for c in keep) + ", m array<double>")


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def scaled(self, m: np.ndarray) -> np.ndarray:
        return np.clip((m - self.mean) / self.scale, -8, 8)

    def strength(self, m: np.ndarray) -> np.ndarray:
        return self.scaled(m) @ self.weights

    def score(self, m: np.ndarray) -> np.ndarray:
        """0 to 1, and ``CUT`` at the accepted quantile."""
        return 1 / (1 + np.exp(-np.clip(self.strength(m) - self.cut, -30, 30) - np.log(CUT / (1 - CUT))))


def _pair_groups(rows: DataFrame, counts: dict[int, int]) -> DataFrame:
    """``(good, bad)``: the measures of about ``GROUP`` documents, end to end, of both kinds.

    Every document is in a group, and every group has both kinds: the rarer kind is repeated where it
    would not reach all groups.
    """
    groups = -(-sum(counts.values()) // GROUP)
    sides = []
    for kind, n in counts.items():
        placed = with_row_id(rows.filter(F.col("y") == kind).select(F.xxhash64("doc_id").alias("h"), "doc_id", "m"), ["h", "doc_id"], "i")
        place = F.sequence(F.pmod("i", F.lit(groups)), F.lit(groups - 1).cast("long"), F.lit(min(n, groups)).cast("long")) if n < groups \
            else F.array(F.pmod("i", F.lit(groups)))
        sides.append(placed.select(F.explode(place).alias("g"), F.lit(kind).alias("y"), "m"))
    side = lambda kind: F.flatten(F.collect_list(F.when(F.col("y") == kind, F.col("m"))))
    return sides[0].unionByName(sides[1]).groupBy("g").agg(side(1).alias("good"), side(0).alias("bad")).select("good", "bad")


def _slopes(pairs: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivative of the mean log likelihood of all pairs, by the weights."""
    width = len(model.weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + width + width * width)
        for batch in batches:
            for good, bad in zip(batch.column("good"), batch.column("bad")):
                g, b = (model.scaled(side.values.to_numpy().reshape(-1, width)) for side in (good, bad))
                lost = 1 / (1 + np.exp(np.clip((g @ model.weights)[:, None] - (b @ model.weights)[None, :], -30, 30)))
                bend = lost * (1 - lost)
                mixed = g.T @ bend @ b
                second = (g.T * bend.sum(1)) @ g + (b.T * bend.sum(0)) @ b - mixed - mixed.T
                total += np.concatenate([[lost.size], lost.sum(1) @ g - lost.sum(0) @ b, second.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["t"])

    total = np.sum([r["t"] for r in pairs.mapInArrow(run, "t array<double>").collect()], axis=0)
    return total[1:1 + width] / total[0], total[1 + width:].reshape(width, width) / total[0]


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all labelled documents outside the held-out fold.

    Without both kinds of label there is no preference to learn: every
    document then scores at the cut and is accepted.
    """
    # Measures are much shorter than texts, so they are taken before the join.
    known = labelled(labels, "quality").select("doc_id", (F.col("y") > 0).cast("int").alias("y"))
    rows = cut(_measured(docs, ["doc_id"]).join(known, "doc_id"))
    width = len(measures(b""))
    counts = {r["y"]: r["n"] for r in rows.groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()}
    model = QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    if len(counts) < 2:
        return model
    column = [F.col("m")[i] for i in range(width)]
    spread = rows.agg(F.array(*map(F.avg, column)).alias("mean"), F.array(*map(F.stddev_pop, column)).alias("scale")).first()
    model.mean, model.scale = np.array(spread["mean"]), np.array(spread["scale"]) + 1e-6
    pairs = cut(_pair_groups(rows, counts))
    for _ in range(STEPS):
        first, second = _slopes(pairs, model)
        step = np.linalg.solve(second + RIDGE * np.eye(width), first - RIDGE * model.weights)
        # Short steps cannot overshoot far while the weights are still wrong.
        model.weights = model.weights + step * min(1.0, 4 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-4:
            break

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = batch.column("m").flatten().to_numpy().reshape(-1, width)
            yield pa.RecordBatch.from_arrays([pa.array(model.strength(m)), batch.column("doc_id")], ["s", "doc_id"])

    # The quantile that rejects as many documents as their labels do, midway between neighbours.
    scored = rows.select("m", "doc_id").mapInArrow(strengths, f"s double, doc_id {dict(rows.dtypes)['doc_id']}")
    ranked, k = with_row_id(cut(scored), ["s", "doc_id"], "i"), counts[0]
    model.cut = float(ranked.filter(F.col("i").isin(k - 1, k)).agg(F.avg("s")).first()[0])
    return model


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, score)`` of every row, from its whole text (null: empty)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            m = np.array([measures(t) for t in raw_texts(batch.column("text"))], float)
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(model.score(m))], [id_col, "score"])

    return docs.select(id_col, "text").mapInArrow(run, f"`{id_col}` {dict(docs.dtypes)[id_col]}, score double")


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` whose whole text reaches the cut, unchanged."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            m = np.array([measures(t) for t in raw_texts(batch.column("text"))], float)
            yield batch.filter(pa.array(model.score(m) >= CUT))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, with the held-out fold marked."""
    docs = read_table(spark, root, "documents")
    model = fit_quality(docs, read_table(spark, root, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
