"""Non-negative topic weights of dirty strings, from their character n-grams.

Every n-gram counts: it is hashed to one of a fixed number of slots.  The counts of a
string are explained as a mixture of topics, and a topic is a distribution over slots
(factorisation under the Kullback-Leibler divergence).  In each round every
task explains its own strings and returns sums for each slot; the summed table, of bounded size,
gives the next topics.  Strings never leave their partition.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.operators.features import char_ngrams
from strata.operators.text_search import letter_digit_words
from strata.session import cut

SLOTS, ROUNDS, STEPS = 4096, 40, 30
#: Strings that the first topics are drawn from.
FIRST = 1000
#: N-grams that are explained together, about.
TOGETHER = 1 << 14
#: Part of a topic that is spread over all slots, so that new n-grams count too.
SMOOTH = 0.01


def slot_counts(strings: DataFrame, value: str = "value") -> DataFrame:
    """Add ``slots``: the slot of each character 2- to 4-gram, with a space at both ends of the string."""
    padded = F.concat(F.lit(" "), F.lower(value), F.lit(" "))
    slots = F.transform(char_ngrams(padded), lambda g: F.pmod(F.xxhash64(g), F.lit(SLOTS)).cast("int"))
    return strings.withColumn("slots", F.when(F.col(value).isNotNull(), slots))


def _explained(likely: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Topic weights of each string, and the part of every n-gram that each topic explains.

    ``likely`` has strings, n-grams and topics; a string's places after its n-grams are 0.
    """
    weights = np.repeat(sizes[:, None] / likely.shape[2], likely.shape[2], 1)
    for _ in range(STEPS):
        before, mix = weights, np.matmul(likely, weights[:, :, None])[:, :, 0]
        rest = np.divide(1, mix, out=np.zeros_like(mix), where=mix > 0)
        weights = before * np.matmul(rest[:, None, :], likely)[:, 0]
    return weights, likely * before[:, None, :] * rest[:, :, None]


@dataclass
class TopicModel:
    """``topics`` has a row for each topic that sums to 1 over all slots."""
    topics: np.ndarray

    def explain(self, slots: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Weights of each string, which sum to its number of n-grams, and the part of
        every n-gram that each topic explains, with the n-grams' slots."""
        flat = slots.flatten().to_numpy(zero_copy_only=False)
        sizes = slots.value_lengths().to_numpy(zero_copy_only=False)
        k, starts = len(self.topics), np.cumsum(sizes) - sizes
        by_slot = np.vstack([self.topics.T, np.zeros(k)])
        weights, part = np.zeros((len(sizes), k)), np.zeros((len(flat), k))
        # Strings of like size share a block, small enough for the processor's cache.
        order = np.argsort(sizes, kind="stable")
        order = order[sizes[order] > 0]
        while len(order):
            some = order[-max(1, TOGETHER // sizes[order[-1]]):]
            order = order[:-len(some)]
            place = np.arange(sizes[some[-1]])
            real = place < sizes[some][:, None]
            at = (starts[some][:, None] + place)[real]
            slot = np.full(real.shape, len(by_slot) - 1)
            slot[real] = flat[at]
            weights[some], explained = _explained(by_slot[slot], sizes[some])
            part[at] = explained[real]
        return weights, part.T, flat

    def transform(self, strings: DataFrame, value: str = "value") -> DataFrame:
        """Add ``topics``: the share of each topic in a string; empty for null and zeros for strings without n-grams."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                weights = self.explain(batch.column("slots").fill_null([]))[0]
                shares = weights / np.maximum(weights.sum(1, keepdims=True), 1)
                values = [s if known else [] for s, known in zip(shares.tolist(), batch.column("slots").is_valid().to_pylist())]
                keep = [c for c in batch.schema.names if c != "slots"]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(values, pa.list_(pa.float64()))], [*keep, "topics"])

        strings = strings.drop("topics")
        kinds = ", ".join(f"`{c}` {t}" for c, t in strings.dtypes)
        return slot_counts(strings, value).mapInArrow(run, f"{kinds}, topics array<double>")

    def labels(self, strings: DataFrame, value: str = "value", words: int = 3) -> list[str]:
        """A name for each topic: the words that belong to it most clearly and occur in most strings."""
        seen = strings.select(F.explode(F.array_distinct(letter_digit_words(F.col(value)))).alias("value"))
        seen = self.transform(seen.groupBy("value").agg(F.count(F.lit(1)).alias("n")))
        clear = seen.select("value", "n", F.posexplode("topics").alias("topic", "share"))
        weight = F.pow("share", 2) * F.log1p("n")
        best = Window.partitionBy("topic").orderBy(weight.desc(), "value")
        top = clear.withColumn("r", F.row_number().over(best)).filter((F.col("r") <= words) & (F.col("share") > 1 / len(self.topics)))
        named = {r["topic"]: r["w"] for r in top.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("r", "value"))).alias("w")).collect()}
        return [", ".join(x["value"] for x in named.get(k, [])) for k in range(len(self.topics))]

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(self.topics.tolist()),)], "topics string").write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        return cls(np.array(json.loads(spark.read.parquet(path).first()["topics"])))


def _smoothed(counts: np.ndarray) -> np.ndarray:
    total = np.maximum(counts.sum(1, keepdims=True), 1e-12)
    return (1 - SMOOTH) * counts / total + SMOOTH / counts.shape[1]


def _first_topics(strings: DataFrame, k: int) -> np.ndarray:
    """Topics around strings that differ most from each other, in a bounded sample."""
    rows = strings.select("slots").distinct().orderBy(F.xxhash64("slots"), "slots").limit(FIRST).collect()
    counts = np.array([np.bincount(r["slots"], minlength=SLOTS) for r in rows], float).reshape(len(rows), SLOTS)
    unit = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-12)
    chosen = [int((unit @ unit.mean(0)).argmax())] if len(rows) else []
    while len(chosen) < min(k, len(rows)):
        chosen.append(int((unit @ unit[chosen].T).max(1).argmin()))
    home = (unit @ unit[chosen].T).argmax(1) if len(rows) else np.zeros(0, int)
    return _smoothed(np.array([counts[home == i].sum(0) for i in range(k)]).reshape(k, SLOTS))


def fit_topics(strings: DataFrame, k: int = 8, value: str = "value", tolerance: float = 1e-3) -> TopicModel:
    """Learn ``k`` topics from all non-null strings.

    Rounds end when the topics move less than ``tolerance`` on average, or after ``ROUNDS``.
    """
    # Strings are few and short for the work they make: without a deal, one task would get them all.
    strings = strings.filter(F.col(value).isNotNull()).select(value).repartition(strings.sparkSession.sparkContext.defaultParallelism)
    strings = cut(slot_counts(strings, value).select("slots"))
    model = TopicModel(_first_topics(strings, k))
    names = [f"t{i}" for i in range(k)]
    for _ in range(ROUNDS):
        def sums(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            total = np.zeros((k, SLOTS))
            for batch in batches:
                _, part, slots = model.explain(batch.column("slots"))
                total += np.stack([np.bincount(slots, p, SLOTS) for p in part])
            used = np.flatnonzero(total.sum(0))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(t[used]) for t in total)], ["slot", *names])

        summed = strings.mapInArrow(sums, "slot long, " + ", ".join(f"{n} double" for n in names))
        rows = summed.groupBy("slot").agg(*(F.sum(n).alias(n) for n in names)).toPandas()
        counts = np.zeros((k, SLOTS))
        counts[:, rows["slot"].to_numpy(np.int64)] = rows[names].to_numpy(float).T
        new = TopicModel(_smoothed(counts))
        moved, model = np.abs(new.topics - model.topics).sum(1).mean(), new
        if moved < tolerance:
            break
    return model
