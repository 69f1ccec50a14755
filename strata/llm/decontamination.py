"""Remove benchmark passages from training texts with full-text indexes.

Each task cuts its documents into shards and builds an FM-index of each: the
Burrows-Wheeler transform of the shard's words, held as a wavelet matrix whose
levels answer "how often does this word occur before row i".  All windows of
the benchmark search the index backwards at once, one word a step.  The rows
found lead to text positions by steps to the nearest sampled suffix, and the
spans found in a document are merged.

The alphabet is the vocabulary of the benchmark.  A run of words without a
gap is indexed only if the shortest window fits into it, since nothing else
can match; this keeps an index far smaller than its shard.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import TERMS, raw_texts, slices
from strata.llm.columns import restored, set_aside
from strata.session import cut
from strata.sources.tables import read_table

WINDOW = 10
#: Suffix positions kept in an index: one in so many.
SAMPLED = 16
#: Benchmark text that is searched, and broadcast, at once.
BLOCK_BYTES = 16 << 20


class WaveletMatrix:
    """Ranks over a sequence of small integers, one bit vector a level."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.ones, self.zeros = bits, [], []
        for level in range(bits - 1, -1, -1):
            bit = (symbols >> level) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bit, dtype=np.int64))))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.concatenate((symbols[bit == 0], symbols[bit == 1]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs in the first ``end`` entries."""
        start = np.zeros_like(end)
        for i, level in enumerate(range(self.bits - 1, -1, -1)):
            bit, ones = (symbol >> level) & 1 == 1, self.ones[i]
            start = np.where(bit, self.zeros[i] + ones[start], start - ones[start])
            end = np.where(bit, self.zeros[i] + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """Count and locate word sequences in a text of word numbers.

    Number 0 separates runs and is in no pattern.
    """

    def __init__(self, text: np.ndarray, alphabet: int):
        text = np.append(text, 0)
        n = len(text)
        order = np.argsort(text, kind="stable")
        rank = np.cumsum(np.concatenate(([0], np.diff(text[order]) != 0)))[np.argsort(order, kind="stable")]
        width = 1
        while rank.max() < n - 1:  # prefix doubling; the text is read as a ring
            order = np.lexsort((np.roll(rank, -width), rank))
            a, b = rank[order], np.roll(rank, -width)[order]
            new = np.cumsum(np.concatenate(([False], (np.diff(a) != 0) | (np.diff(b) != 0))))
            rank = np.empty_like(rank)
            rank[order] = new
            width *= 2
            if width >= 2 * n:  # a text that repeats itself all the way round
                break
        self.order = np.argsort(rank, kind="stable")
        self.last = text[self.order - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=alphabet + 1))))
        self.ranks = WaveletMatrix(self.last, max(1, int(alphabet).bit_length()))
        self.sampled = self.order % SAMPLED == 0

    def find(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(pattern, position)`` of every occurrence of every pattern."""
        lo = np.zeros(len(patterns), np.int64)
        hi = np.full(len(patterns), len(self.order), np.int64)
        for step in range(patterns.shape[1]):
            live = np.flatnonzero((step < lengths) & (lo < hi))
            if not len(live):
                continue
            word = patterns[live, lengths[live] - 1 - step]
            lo[live] = self.before[word] + self.ranks.rank(word, lo[live])
            hi[live] = self.before[word] + self.ranks.rank(word, hi[live])
        many = np.maximum(hi - lo, 0)
        which = np.repeat(np.arange(len(patterns)), many)
        rows = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(lo, many)
        return which, self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            at = rows[walking]
            rows[walking] = self.before[self.last[at]] + self.ranks.rank(self.last[at], at)
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.order[rows] + steps


@dataclass
class Windows:
    """Benchmark windows as word numbers, with the items that hold each."""
    words: dict[bytes, int]
    patterns: np.ndarray
    lengths: np.ndarray
    items: list[list[int]]

    @classmethod
    def of(cls, items: list[tuple[int, bytes]], window: int) -> Windows:
        words: dict[bytes, int] = {}
        held = defaultdict(set)
        for item, text in items:
            ids = [words.setdefault(w, len(words) + 1) for w in TERMS.findall(text.lower())]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                held[tuple(ids[i:i + window])].add(item)
        patterns = np.zeros((len(held), window), np.int64)
        for i, w in enumerate(held):
            patterns[i, :len(w)] = w
        return cls(words, patterns, np.array([len(w) for w in held], np.int64),
                   [sorted(x for x in s if x is not None) for s in held.values()])


def _search(texts: list[bytes], windows: Windows) -> list[tuple[int, list[int], list[int]]]:
    """Word count, hit spans (flat: start, end, ...) and items of each text."""
    least = int(windows.lengths.min()) if len(windows.lengths) else 0
    counts, runs, doc, start, at, total = [], [], [], [], [], 0
    get = windows.words.get
    for d, text in enumerate(texts):
        tokens = TERMS.findall(text.lower())
        counts.append(len(tokens))
        if not least or len(tokens) < least:
            continue
        ids = np.fromiter((get(t, 0) for t in tokens), np.int64, len(tokens))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], ids != 0, [0]))))
        for a, b in edges.reshape(-1, 2)[np.diff(edges.reshape(-1, 2), axis=1)[:, 0] >= least]:
            runs += [ids[a:b], [0]]
            doc.append(d), start.append(a), at.append(total)
            total += b - a + 1
    spans, items = [[] for _ in texts], [set() for _ in texts]
    if runs:
        which, position = FMIndex(np.concatenate(runs), len(windows.words)).find(windows.patterns, windows.lengths)
        run = np.searchsorted(at, position, side="right") - 1
        first = position - np.array(at)[run] + np.array(start)[run]
        for w, r, a in zip(which.tolist(), run.tolist(), first.tolist()):
            spans[doc[r]].append((a, a + int(windows.lengths[w])))
            items[doc[r]].update(windows.items[w])
    return [(n, _merge(s), sorted(i)) for n, s, i in zip(counts, spans, items)]


def _merge(spans: list[tuple[int, int]]) -> list[int]:
    """Disjoint spans in order, flat."""
    out: list[int] = []
    for a, b in sorted(spans):
        if out and a <= out[-1]:
            out[-1] = max(out[-1], b)
        else:
            out += [a, b]
    return out


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """The benchmark in blocks of bounded size; repeated rows count once."""
    items = cut(benchmark.filter("text is not null").select(F.col("item_id").cast("long"), "text").distinct())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    for k in range(n):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(n)) == k)
        yield [(r["item_id"], r["text"].encode()) for r in part.collect()]


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` and ``hit_items``.

    Words are runs of ASCII letters and digits and of characters beyond
    ASCII, with A-Z in lower case.  A window is ``window`` consecutive words
    of an item, or the whole item if it is shorter.  ``hit_spans`` holds the word
    spans of the document that windows cover, merged, as start, end, start,
    end; ``hit_items`` the sorted ids of the items whose windows occur.  Null
    and empty texts have no words and match nothing; an item without an id
    still covers words but is not listed.  The new columns replace columns of
    the same name.
    """
    new = {"n_words": F.lit(0).cast("long"), "hit_spans": F.array().cast("array<long>"),
           "hit_items": F.array().cast("array<long>")}
    out = docs.withColumns(new)
    spark = docs.sparkSession
    for k, block in enumerate(_blocks(benchmark)):
        shared = spark.sparkContext.broadcast(Windows.of(block, window))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in (part for whole in batches for part in slices(whole, "text")):
                found = _search(raw_texts(batch.column("text")), shared.value)
                old = zip(batch.column("hit_spans").to_pylist(), batch.column("hit_items").to_pylist())
                both = [(n, _merge([*zip(s[::2], s[1::2]), *zip(t[::2], t[1::2])]) if s else t, sorted({*i, *j}))
                        for (n, t, j), (s, i) in zip(found, old)]
                added = {"n_words": pa.array([x[0] for x in both], pa.int64()),
                         "hit_spans": pa.array([x[1] for x in both], pa.list_(pa.int64())),
                         "hit_items": pa.array([x[2] for x in both], pa.list_(pa.int64()))}
                names = batch.schema.names
                yield pa.RecordBatch.from_arrays([added.get(c, batch.column(c)) for c in names], names)

        # One block of the benchmark is in memory at a time.
        out = (cut(out) if k else out).mapInArrow(run, out.schema)
    return out


def _without_spans(text: bytes, spans: list[int]) -> bytes:
    """The text without the words of the spans and what stands between them."""
    ends = [m.span() for m in TERMS.finditer(text.lower())]
    keep, last = [], 0
    for a, b in zip(spans[::2], spans[1::2]):
        keep.append(text[last:ends[a][0]])
        last = ends[b - 1][1]
    return b"".join([*keep, text[last:]])


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the passages that benchmark windows cover.

    ``n_chars`` follows the new text.  A document of which no word is left is
    dropped; documents without a hit stay as they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            spans = batch.column("hit_spans").to_pylist()
            texts = batch.column("text").to_pylist()
            for i, s in enumerate(spans):
                if s:
                    texts[i] = _without_spans(texts[i].encode(), s).decode()
            keep = [not s or TERMS.search(t.lower().encode()) is not None for t, s in zip(texts, spans)]
            names = batch.schema.names
            new = pa.array(texts, batch.column("text").type)
            yield pa.RecordBatch.from_arrays([new if c == "text" else batch.column(c) for c in names], names).filter(
                pa.array(keep, pa.bool_()))

    aside = set_aside(docs.columns, ("n_words", "hit_spans", "hit_items"))
    found = benchmark_overlap(docs.withColumnsRenamed(aside), benchmark, window)
    clean = found.mapInArrow(run, found.schema)
    return clean.withColumn("n_chars", F.when(F.size("hit_spans") > 0, F.length("text").cast("long"))
                            .otherwise(F.col("n_chars"))).select(*restored(docs.columns, aside))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = benchmark_overlap(docs, read_table(spark, root, "benchmark"))
    spans = F.col("hit_spans")
    n_hit = F.aggregate(F.transform(spans, lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)),
                        F.lit(0).cast("long"), lambda a, x: a + x)
    names = F.array_join(F.array_sort(F.transform("hit_items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.size(spans) > 0).alias("contaminated"))
