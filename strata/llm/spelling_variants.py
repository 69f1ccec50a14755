"""Group spelling variants of words with bidirectional FM-indexes.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  One error leaves at least one half of a word untouched, so a
word is searched twice: one half is matched exactly, then the match grows
across the other half and may take one error on the way.

A shard of the vocabulary is one text in which every word stands between delimiters.
The index keeps the suffix-rank interval of a match in the text and in the
reversed text, so a match can grow on either side.  As the words are
sorted, the interval of a whole delimited word is the rank of that word.

Words meet in a shard by the half they share.  The work therefore grows with the
vocabulary, not with its square, and halves that very many words share are
spread over a grid of shards.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import raw_texts, slices
from strata.session import cut

#: Runs of Latin letters, in texts whose A-Z are lower-cased.
RUNS = re.compile("[a-zÀ-ÿ]+")
#: Vocabulary entries of a shard, about.
SHARD_WORDS = 20_000
#: Distinct words that a task counts before it hands them on.
COUNTED = 300_000
LEFT, RIGHT = 0, 1


def word_counts(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``(word, n)``: how often each run of Latin letters occurs in all texts.

    Only A-Z are lower-cased.  Shorter and rarer words are left out; null and
    empty texts have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in (part for whole in batches for part in slices(whole, "text")):
            for text in raw_texts(batch.column("text")):
                seen.update(RUNS.findall(text.lower().decode()))
            if len(seen) > COUNTED:
                yield table(seen)
                seen.clear()
        yield table(seen)

    def table(seen: Counter[str]) -> pa.RecordBatch:
        kept = [w for w in seen if len(w) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array([seen[w] for w in kept], pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


class Ranks:
    """Counts of symbols before a row of a sequence, by a wavelet matrix."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.ones, self.zeros = bits, [], []
        before = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=1 << bits))))
        for level in range(bits - 1, -1, -1):
            bit = (symbols >> level) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bit, dtype=np.int64))))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.concatenate((symbols[bit == 0], symbols[bit == 1]))
        # From a place in the last level to a row among the sorted suffixes.
        edges = np.flatnonzero(np.diff(np.concatenate(([-1], symbols))))
        self.shift = np.zeros(1 << bits, np.int64)
        self.shift[symbols[edges]] = before[symbols[edges]] - edges

    def follow(self, symbol: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rows that ``symbol`` precedes, and how many smaller symbols stand in ``lo`` to ``hi``."""
        smaller = np.zeros_like(lo)
        for i, level in enumerate(range(self.bits - 1, -1, -1)):
            one, a, b = (symbol >> level) & 1 == 1, self.ones[i][lo], self.ones[i][hi]
            smaller += np.where(one, (hi - b) - (lo - a), 0)
            lo, hi = np.where(one, self.zeros[i] + a, lo - a), np.where(one, self.zeros[i] + b, hi - b)
        return lo + self.shift[symbol], hi - lo, smaller

    def follow_all(self, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, ...]:
        """As ``follow`` for every symbol in each interval: ``(interval, symbol, rows, size, smaller)``."""
        which, symbol, smaller = np.arange(len(lo)), np.zeros_like(lo), np.zeros_like(lo)
        for i in range(self.bits):
            a, b = self.ones[i][lo], self.ones[i][hi]
            none = (hi - b) - (lo - a)
            lo, hi = np.concatenate((lo - a, self.zeros[i] + a)), np.concatenate((hi - b, self.zeros[i] + b))
            which, symbol = np.tile(which, 2), np.concatenate((2 * symbol, 2 * symbol + 1))
            smaller = np.concatenate((smaller, smaller + none))
            some = lo < hi
            lo, hi, which, symbol, smaller = lo[some], hi[some], which[some], symbol[some], smaller[some]
        return which, symbol, lo + self.shift[symbol], hi - lo, smaller


def _suffix_order(text: np.ndarray, bits: int) -> np.ndarray:
    """Start positions of the sorted suffixes of a text read as a ring."""
    key, width = text.astype(np.int64), 1
    while 2 * width * bits < 63:
        key, width = (key << (width * bits)) | np.roll(key, -width), 2 * width
    while True:
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.cumsum(np.concatenate(([0], np.diff(key[order]) != 0)))
        if rank[order[-1]] == len(text) - 1:
            return order
        key, width = rank * len(text) + np.roll(rank, -width), 2 * width


class Matches:
    """Partial matches: a query, the next place to read in it, and the rank
    intervals of what was read in the text and in the reversed text."""

    def __init__(self, query, place, rows, size):
        self.query, self.place, self.rows, self.size = query, place, rows, size

    def __len__(self) -> int:
        return len(self.query)

    def __getitem__(self, keep) -> Matches:
        return Matches(self.query[keep], self.place[keep], [r[keep] for r in self.rows], self.size[keep])

    def __add__(self, other: Matches) -> Matches:
        return Matches(*(np.concatenate(x) for x in ((self.query, other.query), (self.place, other.place))),
                       [np.concatenate(r) for r in zip(self.rows, other.rows)], np.concatenate((self.size, other.size)))


class VocabularyIndex:
    """A bidirectional FM-index over distinct words in sorted order."""

    def __init__(self, words: list[str]):
        self.letters = {c: i for i, c in enumerate(sorted(set().union(*words)), 1)}
        self.bits = (len(self.letters) + 1).bit_length()
        text = self._codes(words)[:-1]
        self.n = len(text)
        self.ranks = []
        for ring in (text, text[::-1]):
            self.ranks.append(Ranks(ring[_suffix_order(ring, self.bits) - 1], self.bits))

    def _codes(self, words: list[str]) -> np.ndarray:
        """Every word between delimiters (0); letters that the index lacks get a number of their own."""
        new = len(self.letters) + 1
        return np.fromiter((self.letters.get(c, 0 if c == "\n" else new) for c in "\n" + "\n".join(words) + "\n"), np.int64)

    def _grow(self, m: Matches, symbol: np.ndarray, side: int) -> Matches:
        """Extend matches by one symbol on one side; those that end are dropped."""
        rows, size, smaller = self.ranks[side].follow(symbol, m.rows[side], m.rows[side] + m.size)
        both = [rows, m.rows[1] + smaller] if side == LEFT else [m.rows[0] + smaller, rows]
        return Matches(m.query, m.place, both, size)

    def _grow_all(self, m: Matches, side: int) -> tuple[Matches, np.ndarray]:
        """Extend matches by every letter that follows them on one side."""
        which, symbol, rows, size, smaller = self.ranks[side].follow_all(m.rows[side], m.rows[side] + m.size)
        old = m[which]
        both = [rows, old.rows[1] + smaller] if side == LEFT else [old.rows[0] + smaller, rows]
        letters = symbol > 0
        return Matches(old.query, old.place, both, size)[letters], symbol[letters]

    def near(self, queries: list[str], side: int) -> tuple[np.ndarray, np.ndarray]:
        """``(query, word)`` numbers of the words with exactly one error on
        ``side`` of the query's middle and none on the other."""
        text = self._codes(queries)
        sizes = np.fromiter(map(len, queries), np.int64, len(queries))
        middle = np.cumsum(sizes + 1) - sizes + sizes // 2
        step = 1 if side == RIGHT else -1
        # The exact half, from the middle outwards to its delimiter.
        m = Matches(np.arange(len(queries)), middle - (side == RIGHT), [np.zeros(len(queries), np.int64)] * 2,
                    np.full(len(queries), self.n))
        clean = m[:0]
        while len(m):
            symbol = text[m.place]
            m = self._grow(m, symbol, 1 - side)
            m.place = m.place - step
            clean, m = clean + m[(m.size > 0) & (symbol == 0)], m[(m.size > 0) & (symbol > 0)]
        # The other half, from the middle outwards; a match takes one error and goes on exactly.
        clean.place = middle[clean.query] - (side == LEFT)
        erred, found = clean[:0], []
        while len(clean) or len(erred):
            symbol = text[erred.place]
            erred = self._grow(erred, symbol, side)
            erred.place = erred.place + step
            whole = (erred.size > 0) & (symbol == 0)
            found.append((erred.query[whole], erred.rows[0][whole]))
            erred = erred[(erred.size > 0) & (symbol > 0)]
            symbol = text[clean.place]
            # Of equal letters in a row, the outermost one counts as inserted or deleted.
            dropped = clean[(symbol > 0) & (text[np.clip(clean.place + step, 0, len(text) - 1)] != symbol)]
            dropped.place = dropped.place + step
            grown, letter = self._grow_all(clean, side)
            due = text[grown.place]
            inserted, replaced, clean = grown[letter != due], grown[(letter != due) & (due > 0)], grown[letter == due]
            replaced.place, clean.place = replaced.place + step, clean.place + step
            erred = erred + dropped + inserted + replaced
        return np.concatenate([q for q, _ in found] or [sizes[:0]]), np.concatenate([w for _, w in found] or [sizes[:0]])


def _halves(word: Column) -> Column:
    """Where a word is searched, and where it is found: by the exact half of a
    query that may be one letter shorter or longer."""
    size = F.length(word)
    half = F.floor(size / 2).cast("int")
    less = F.floor((size - 1) / 2).cast("int")

    def place(side: int, query: bool, part: Column) -> Column:
        return F.struct(F.lit(side).alias("side"), F.lit(query).alias("query"), F.xxhash64(F.lit(side), part).alias("half"))

    first, last = (lambda k: F.substring(word, F.lit(1), k)), (lambda k: F.substring(word, size - k + 1, k))
    return F.array(place(RIGHT, True, first(half)), place(RIGHT, False, first(less)), place(RIGHT, False, first(less + 1)),
                   place(LEFT, True, last(size - half)), place(LEFT, False, last(half)), place(LEFT, False, last(half + 1)))


def near_words(words: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``(word, near, near_n)``: every pair of words that differ by exactly one
    inserted, deleted or replaced character, in both directions.

    ``words`` holds distinct non-empty words and their counts ``n``.
    """
    placed = words.select("word", "n", F.explode(_halves(F.col("word"))).alias("p")).select("word", "n", "p.*")
    shards = max(1, math.ceil(2 * words.count() / shard_words))
    # Few halves have more words than a shard: at most one for each shard.
    crowded = (placed.filter("not query").groupBy("half").count().filter(F.col("count") > shard_words)
                     .select("half", F.ceil(F.col("count") / shard_words).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("word"), parts).cast("int")
    cell = F.when(F.col("query"), F.array(own, F.col("other"))).otherwise(F.array(F.col("other"), own))
    dealt = (placed.join(crowded, "half", "left")
                   .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
                   .withColumn("shard", F.pmod(F.xxhash64("half", cell), F.lit(shards))))

    def search(shard: pa.Table) -> pa.Table:
        side = shard.column("side")[0].as_py()
        rows = zip(shard.column("word").to_pylist(), shard.column("n").to_pylist(), shard.column("query").to_pylist())
        queries, entries = set(), {}
        for word, n, query in rows:
            if query:
                queries.add(word)
            else:
                entries[word] = n
        asked, held = sorted(queries), sorted(entries)
        pairs = np.empty((0, 2), np.int64)
        if asked and held:
            pairs = np.unique(np.stack(VocabularyIndex(held).near(asked, side), 1), axis=0)
        return pa.table({"word": pa.array([asked[q] for q in pairs[:, 0]], pa.string()),
                         "near": pa.array([held[w] for w in pairs[:, 1]], pa.string()),
                         "near_n": pa.array([entries[held[w]] for w in pairs[:, 1]], pa.int64())})

    found = dealt.select("side", "shard", "word", "n", "query").groupBy("side", "shard").applyInArrow(
        search, "word string, near string, near_n long")
    # Both halves can lead to the same pair.
    return found.repartition("word").dropDuplicates(["word", "near"])


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The vocabulary of ``docs.text`` with the usual form of each word.

    A word's ``form`` is its most frequent near word (ties: the smallest in
    code-point order), if that occurs at least ``ratio`` times as often;
    otherwise null.  ``root`` follows forms to the last one and is the word
    itself if it has no form.  ``n_near`` counts near words, ``n`` and ``form_n``
    are occurrences.  Other columns of ``docs`` don't matter; null and
    empty texts add no words, and a table without words gives no rows.
    """
    words = cut(word_counts(docs, min_length, min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    usual = -F.col("best.less") >= ratio * F.col("n")
    forms = cut(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")))
    # Counts grow by the ratio with every step, so chains are short; every round doubles the steps taken.
    most = forms.agg(F.max("n")).first()[0] or 1
    links = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(2, math.log(most, max(ratio, 2)) + 1)))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = cut(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return forms.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
