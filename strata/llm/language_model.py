"""Score texts with a class-factored maximum-entropy language model.

The probability of a word is that of its class after the two words before it,
times that of the word inside its class.

* Frequent words are classes of their own.  Other words fall into classes by
  their ending, so that a word never seen in training has a class too.
* The class follows a maximum-entropy (softmax) model with hashed features
  of the history: the class before (n-gram), the one before that (skip), and
  the pair.  A word's history matters through its class only, so the corpus
  condenses to counts of class triples.  Gradients are summed over partitions
  of those counts, and each step updates the weights.
* Inside a class, words follow their add-one smoothed counts over all
  training documents.

A unigram model with add-one smoothing is reported beside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import raw_texts, slices, words
from strata.session import cut
from strata.sources.tables import read_table

#: Classes: one for the end of a text, one for each of the most frequent words, the rest by ending.
TOP, ENDINGS = 31, 64
CLASSES = 1 + TOP + ENDINGS
#: Slots of the hashed pair features, gradient steps, step size, and the weight
#: of the prior that pulls weights to zero, in tokens.
SLOTS, STEPS, RATE, PRIOR = 1 << 12, 20, 0.4, 4.0
#: Tasks of a gradient step; the table that they read has a fixed largest size.
TASKS = 4
#: Tokens whose counts travel with the model.
FREQUENT = 50_000
#: The end of a text as a token: no word holds white space.
END = b"\n"


def class_of(token: bytes, top: dict[bytes, int]) -> int:
    if token == END:
        return 0
    return top.get(token) or 1 + TOP + crc32(token.rstrip(b".,;:!?")[-3:]) % ENDINGS


class Tokens:
    """The tokens of some texts as numbers of their distinct tokens, in one row."""

    def __init__(self, texts: list[bytes]):
        numbers: dict[bytes, int] = {}
        row, self.lengths = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            tokens = words(text)
            tokens.append(END)
            self.lengths[i] = len(tokens)
            row += [numbers.setdefault(t, len(numbers)) for t in tokens]
        self.distinct = list(numbers)
        self.row = np.array(row, np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def classes(self, top: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
        """``(context, class)`` of each token; a text starts as if after two ends."""
        target = np.array([class_of(t, top) for t in self.distinct], np.int64)[self.row]
        before, skip = np.roll(target, 1), np.roll(target, 2)
        before[self.starts] = skip[self.starts] = 0
        later = self.starts[self.lengths > 1] + 1
        skip[later] = 0
        return skip * CLASSES + before, target


class ClassModel:
    """Softmax over classes with weights for bias, class before, class skipped
    and hashed pairs."""

    def __init__(self) -> None:
        self.started = False
        self.bias = np.zeros(CLASSES)
        self.before = np.zeros((CLASSES, CLASSES))
        self.skip = np.zeros((CLASSES, CLASSES))
        self.pair = np.zeros((SLOTS, CLASSES))

    def parts(self) -> list[np.ndarray]:
        return [self.bias, self.before, self.skip, self.pair]

    @staticmethod
    def slot(context: np.ndarray) -> np.ndarray:
        return (context * 2654435761 >> 7) % SLOTS

    def log_probabilities(self, context: np.ndarray) -> np.ndarray:
        """Natural logarithms, one row per context."""
        z = self.bias + self.before[context % CLASSES] + self.skip[context // CLASSES] + self.pair[self.slot(context)]
        z -= z.max(axis=1, keepdims=True)
        return z - np.log(np.exp(z).sum(axis=1, keepdims=True))

    def gradient(self, context: np.ndarray, target: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
        """Observed minus expected feature counts over weighted class triples.

        Before the first step the expected ones are left out.
        """
        seen, at = np.unique(context, return_inverse=True)
        error = np.bincount(at * CLASSES + target, n, len(seen) * CLASSES).reshape(-1, CLASSES)
        if self.started:
            error -= np.exp(self.log_probabilities(seen)) * error.sum(axis=1, keepdims=True)
        each = np.zeros((CLASSES**2, CLASSES))
        each[seen] = error
        slots = self.slot(np.arange(CLASSES**2))
        order = np.argsort(slots, kind="stable")
        used, first = np.unique(slots[order], return_index=True)
        pair = np.zeros_like(self.pair)
        pair[used] = np.add.reduceat(each[order], first)
        each = each.reshape(CLASSES, CLASSES, CLASSES)  # class skipped, class before, target
        return [error.sum(axis=0), each.sum(axis=0), each.sum(axis=1), pair]


def fit_classes(triples: DataFrame) -> ClassModel:
    """Distributed gradient steps over ``(context, target, n)``.

    The table has at most CLASSES ** 3 rows whatever the corpus.  A task
    returns the sums of its partition, whose size is that of the weights.
    """
    model, spark = ClassModel(), triples.sparkSession
    triples = triples.coalesce(TASKS)
    total = triples.agg(F.sum("n")).first()[0]
    if not total:
        return model
    sizes = np.cumsum([p.size for p in model.parts()])[:-1]
    for _ in range(STEPS + 1):
        shared = spark.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            columns = [[b.column(c).to_numpy() for c in ("context", "target", "n")] for b in batches]
            if columns:
                g = np.concatenate([x.ravel() for x in shared.value.gradient(*map(np.concatenate, zip(*columns)))])
                yield pa.RecordBatch.from_arrays([pa.array([g.astype(np.float32).tobytes()], pa.binary())], ["g"])

        found = sum(np.frombuffer(r["g"], np.float32).astype(float) for r in triples.mapInArrow(run, "g binary").collect())
        found = [g.reshape(p.shape) for g, p in zip(np.split(found, sizes), model.parts())]
        if not model.started:
            observed, model.started = found, True
            model.bias += np.log(observed[0] + 1) - np.log(total + CLASSES)
            continue
        # Features seen often move by their relative error, and rare ones less.
        for p, g, seen in zip(model.parts()[1:], found[1:], observed[1:]):
            p += np.clip(RATE * (g - PRIOR * p) / (seen + PRIOR), -1, 1)
        shared.unpersist()
    return model


def _token_counts(docs: DataFrame) -> DataFrame:
    """``(token, c)``: how often each token occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            tokens = Tokens(raw_texts(batch.column("text")))
            n = np.bincount(tokens.row, minlength=len(tokens.distinct))
            yield pa.RecordBatch.from_arrays([pa.array(tokens.distinct, pa.binary()), pa.array(n, pa.int64())], ["token", "c"])

    return docs.select("text").mapInArrow(run, "token binary, c long").groupBy("token").agg(F.sum("c").alias("c"))


def _class_triples(docs: DataFrame, top: dict[bytes, int]) -> DataFrame:
    """``(context, target, n)`` over all texts, at most CLASSES ** 3 rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(CLASSES**3, np.int64)
        for batch in (part for whole in batches for part in slices(whole, "text")):
            context, target = Tokens(raw_texts(batch.column("text"))).classes(top)
            at, k = np.unique(context * CLASSES + target, return_counts=True)
            n[at] += k
        at = np.flatnonzero(n)
        for i in range(0, len(at), 100_000):
            part = at[i:i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part // CLASSES), pa.array(part % CLASSES), pa.array(n[part])],
                                             ["context", "target", "n"])

    return (docs.select("text").mapInArrow(run, "context long, target long, n long")
                .groupBy("context", "target").agg(F.sum("n").alias("n")))


def _class_totals(counts: DataFrame, top: dict[bytes, int]) -> np.ndarray:
    """Tokens plus distinct tokens plus one of each class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES, np.int64)
        for b in batches:
            own = np.array([class_of(t, top) for t in b.column("token").to_pylist()], np.int64)
            np.add.at(total, own, b.column("c").to_numpy() + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(total)], ["class", "n"])

    rows = counts.mapInArrow(run, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).collect()
    out = np.ones(CLASSES)
    for r in rows:
        out[r["class"]] += r["n"]
    return out


def _scored(docs: DataFrame, id_col: str, top: dict[bytes, int], frequent: dict[bytes, int], model: ClassModel,
            totals: np.ndarray) -> DataFrame:
    """A row per text with ``n`` tokens, the class part of its score and the sum
    of log10(count + 1) of its frequent tokens; and a row per text and rarer
    token, whose counts are joined later."""
    table = model.log_probabilities(np.arange(CLASSES**2)) / np.log(10) - np.log10(totals)
    shared = docs.sparkSession.sparkContext.broadcast((top, frequent, table.astype(np.float32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, frequent, table = shared.value
        key = TaskContext.get().partitionId() << 40
        for batch in (part for whole in batches for part in slices(whole, "text")):
            tokens = Tokens(raw_texts(batch.column("text")))
            context, target = tokens.classes(top)
            c = np.array([frequent.get(t, 0) for t in tokens.distinct])[tokens.row]
            add = lambda x, tokens=tokens: np.add.reduceat(x, tokens.starts)
            keys = key + np.arange(len(tokens.lengths))
            key += len(keys)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), batch.column("id"), pa.nulls(len(keys), pa.binary()), pa.array(tokens.lengths),
                 pa.array(add(table[context, target].astype(float))), pa.array(add(np.log10(c + 1.0))),
                 pa.array(add((c > 0).astype(np.int64)))], names)
            rare = np.flatnonzero(c == 0)
            pair = np.repeat(np.arange(len(keys)), tokens.lengths)[rare] * len(tokens.distinct) + tokens.row[rare]
            pair, n = np.unique(pair, return_counts=True)
            held = pa.array(tokens.distinct, pa.binary()).take(pa.array(pair % len(tokens.distinct)))
            none = pa.nulls(len(pair), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[pair // len(tokens.distinct)]), pa.nulls(len(pair), pa.int64()), held, pa.array(n), none, none,
                 pa.nulls(len(pair), pa.int64())], names)

    names = ["key", "id", "token", "n", "classes", "counts", "known"]
    return docs.select(F.col(id_col).cast("long").alias("id"), "text").mapInArrow(
        run, "key long, id long, token binary, n long, classes double, counts double, known long")


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, n_tokens, n_known, train_tokens, base_score, score)`` per row.

    Trains on the rows where ``train`` holds.  Tokens are lower-cased words
    between ASCII white space, then one end; a null or empty text has the end
    only.  ``base_score`` and ``score`` are the log10 probability of the text under
    the unigram model and under the class-factored one.  Repeated rows are
    scored each; without training rows every token is unknown.
    """
    trained = docs.filter(train)
    counts = cut(_token_counts(trained))
    n, v = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    # A bounded list of the most frequent tokens travels with the model; the counts of all others are joined.
    frequent = {bytes(r["token"]): r["c"] for r in counts.orderBy(F.desc("c"), "token").limit(FREQUENT).collect()}
    top = {t: i + 1 for i, t in enumerate([t for t in list(frequent)[:TOP + 1] if t != END][:TOP])}
    model = fit_classes(cut(_class_triples(trained, top)))
    rows = cut(_scored(docs, id_col, top, frequent, model, _class_totals(counts, top)))
    rare = (rows.filter("token is not null").select("key", "token", "n").join(counts, "token")
                .groupBy("key").agg(F.sum(F.col("n") * F.log10(F.col("c") + 1.0)).alias("more"), F.sum("n").alias("seen")))
    whole = rows.filter("token is null").join(rare, "key", "left")
    counted = F.col("counts") + F.coalesce("more", F.lit(0.0))
    return whole.select(
        F.col("id").alias(id_col), F.col("n").alias("n_tokens"), (F.col("known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), (counted - F.col("n") * F.log10(F.lit(float(n + v + 1)))).alias("base_score"),
        (counted + F.col("classes")).alias("score"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out."""
    out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    scored = score_texts(read_table(spark, root, "documents"), ~out)
    return scored.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
