"""Predict the language of texts with Kneser-Ney character models.

Every language has an interpolated Kneser-Ney model of the letters of its words, up to
five in a row.  The model is a set of sorted arrays of hashes with the
probability of each letter sequence and the weight of each context.  A text gets the language
with the lowest cross-entropy per letter.

Two calibrations on further texts follow.  One turns the lead over the second best language
into the probability of being right.  The other finds how far a language's own texts of a given length
stray from its usual cross-entropy; texts beyond that are rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import mix, slices
from strata.operators.frames import hash_unit
from strata.session import cut
from strata.sources.tables import read_table

ORDER = 5
#: Bytes of text that are drawn from each language, about, and the share of them for the calibration.
SAMPLE_BYTES, CHECKED = 6_000_000, 0.2
#: Share of a language's own texts that the rejection may hit.
REJECTED = 0.001
#: Words whose probabilities a task remembers.
REMEMBERED = 400_000
UNKNOWN = "und"
_LETTERS = re.compile(r"[^\W\d_]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def letter_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    found = _LETTERS.findall((text or "").lower())
    # Fractions and raised digits also match, but aren't letters.
    return found if "".join(found).isalpha() else ["".join(filter(str.isalpha, w)) for w in found if any(map(str.isalpha, w))]


class _Places:
    """All letters of some words, with hashes of the sequences that end at each.

    Words stand between spaces, and the space after a word counts as its last letter.
    """

    def __init__(self, words: list[str]):
        text = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.word = np.repeat(np.arange(len(words)), sizes)
        start = np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.depth = np.arange(1, len(text)) - start
        letter, power = mix(text + np.uint64(1)), np.ones(1, np.uint64)
        self.hashes = [np.zeros(len(text), np.uint64)]
        for n in range(ORDER):
            longer = self.hashes[-1].copy()
            longer[n:] += letter[:max(len(text) - n, 0)] * power
            self.hashes.append(longer)
            power = power * _BASE
        # A letter's probability follows from the last letters alone, so each such end is judged once.
        tail = self.ends(ORDER).copy()
        for n in range(1, ORDER):
            tail[self.depth == n - 1] = self.ends(n)[self.depth == n - 1]
        self.first, self.group = np.unique(tail, return_index=True, return_inverse=True)[1:]

    def ends(self, n: int) -> np.ndarray:
        """The hash of the ``n`` letters up to each place."""
        return self.hashes[n][1:]

    def contexts(self, n: int) -> np.ndarray:
        """The hash of the ``n - 1`` letters before each place."""
        return self.hashes[n - 1][:-1]


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], otherwise)


class LetterModel:
    """Interpolated Kneser-Ney probabilities of letters, after those before them in a word."""

    def __init__(self, words: list[str], counts: np.ndarray, letters: int):
        """``letters`` is the size of the alphabet, over which unseen letters share their part."""
        self.unseen, self.tables = 1 / letters, []
        places = _Places(words)
        weight = counts[places.word].astype(float)
        for n in range(1, ORDER + 1):
            ends, reach = places.ends(n), places.depth >= n - 1
            # Sequences that nothing can precede, and the longest, count as often as they occur;
            # others count once for every letter that precedes them.
            whole = np.flatnonzero(reach if n == ORDER else places.depth == n - 1)
            keys, first, group = np.unique(ends[whole], return_index=True, return_inverse=True)
            count, at = np.bincount(group, weight[whole], len(keys)), whole[first]
            if n < ORDER:
                inner = np.flatnonzero(places.depth >= n)
                inner = inner[np.unique(places.ends(n + 1)[inner], return_index=True)[1]]
                more, first, times = np.unique(ends[inner], return_index=True, return_counts=True)
                keys, count, at = np.concatenate((keys, more)), np.concatenate((count, times)), np.concatenate((at, inner[first]))
                order = np.argsort(keys)
                keys, count, at = keys[order], count[order], at[order]
            once, twice = np.sum(count == 1), np.sum(count == 2)
            discount = once / (once + 2 * twice) if once and twice else 0.5
            before, group = np.unique(places.contexts(n)[at], return_inverse=True)
            total = np.bincount(group, count)
            left = discount * np.bincount(group) / total
            lower = self.unseen if n == 1 else self._chances(places, n - 1, at)
            self.tables.append((keys, (count - discount) / total[group] + left[group] * lower, before, left))

    def _chances(self, places: _Places, longest: int, at: np.ndarray) -> np.ndarray:
        """Probability of the letters ``at`` some places after up to ``longest - 1`` letters."""
        chance, depth = np.full(len(at), self.unseen), places.depth[at]
        for n, (keys, values, before, left) in enumerate(self.tables[:longest], 1):
            deep = np.flatnonzero(depth >= n - 1)
            shorter = chance[deep] * _find(before, left, places.contexts(n)[at[deep]], 1.0)
            chance[deep] = _find(keys, values, places.ends(n)[at[deep]], shorter)
        return chance

    def cost(self, places: _Places, words: int) -> np.ndarray:
        """Bits that each word takes."""
        bits = -np.log2(self._chances(places, ORDER, places.first))
        return np.bincount(places.word, bits[places.group], words)


@dataclass
class LanguageModel:
    names: list[str]
    models: list[LetterModel]
    #: Intercept and slope from the logarithm of the lead to the log odds of being right.
    odds: tuple[float, float] = (0.0, 1.0)
    #: Usual bits a letter of each language, and the furthest that a text of one letter strays.
    usual: list[float] = field(default_factory=list)
    strays: list[float] = field(default_factory=list)

    def bits(self, words: list[str]) -> np.ndarray:
        """Bits of each word in each language, and its letters in the last column."""
        places = _Places(words)
        return np.stack([*(m.cost(places, len(words)) for m in self.models), np.bincount(places.word, minlength=len(words))], 1)

    def judge(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language, its probability and whether it is accepted, from the sums of ``bits``."""
        size = np.maximum(sums[:, -1], 1)
        entropy = sums[:, :-1] / size[:, None]
        best = entropy.argmin(1)
        chance = 1 / (1 + np.exp(-np.clip(self.odds[0] + self.odds[1] * np.log1p(lead(sums)), -30, 30)))
        far = (entropy[np.arange(len(best)), best] - np.array(self.usual)[best]) * np.sqrt(size)
        return best, chance, far <= np.array(self.strays)[best]


def lead(sums: np.ndarray) -> np.ndarray:
    """Bits that the second best language takes more than the best."""
    two = np.sort(sums[:, :-1], 1)[:, :2]
    return two[:, -1] - two[:, 0]


def _sums(model: LanguageModel, known: dict[str, int], table: list[np.ndarray], texts: list[list[str]]) -> np.ndarray:
    """Sums of ``bits`` over the words of each text; words are scored once and remembered."""
    if len(known) > REMEMBERED:
        known.clear(), table.clear()
    before = len(known)
    ids = [[known.setdefault(w, len(known)) for w in words] for words in texts]
    if len(known) > before:
        table[:] = [np.concatenate([*table, model.bits(list(known)[before:])])]
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter((i for x in ids for i in x), np.int64, int(sizes.sum()))
    text = np.repeat(np.arange(len(ids)), sizes)
    return np.stack([np.bincount(text, table[0][flat, k] if len(flat) else None, len(ids)) for k in range(len(model.names) + 1)], 1)


def _pieces(words: list[str]) -> list[list[str]]:
    """A text cut into pieces of 1, 2, 4, 8, ... words."""
    return [words[2**k - 1:2**(k + 1) - 1] for k in range(len(words).bit_length()) if words[2**k - 1:]]


def _fit_odds(x: np.ndarray, right: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one number, by Newton steps with a slight pull to zero."""
    design, w = np.stack((np.ones(len(x)), x), 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (p - right) + 0.01 * w
        w = w - np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), slope)
    return float(w[0]), float(w[1])


def _sample(docs: DataFrame) -> DataFrame:
    """``(text, lang, check)``: about ``SAMPLE_BYTES`` of text in each language,
    drawn by a hash of the rows; ``check`` marks the part for the calibration."""
    docs = docs.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    # Written first, so that Spark knows the size of this table and need not shuffle texts by language.
    shares = cut(docs.groupBy("lang").agg((F.lit(SAMPLE_BYTES) / F.sum(F.octet_length("text") + 1)).alias("share")))
    row = [F.col("doc_id"), F.xxhash64("text")]
    return (docs.join(shares, "lang").filter(hash_unit(13, *row) < F.col("share"))
                .select("text", "lang", (hash_unit(14, *row) < CHECKED).alias("check")))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[tuple[str, str]] = Counter()
    for batch in batches:
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            seen.update((lang, w) for w in letter_words(text))
    langs, words = zip(*seen) if seen else ((), ())
    yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(seen.values(), pa.int64())],
                                     ["lang", "word", "n"])


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from a bounded sample of ``docs``: ``(doc_id, text, lang)``.

    Rows without a text or language are left out, and so are languages without letters.
    """
    sample = cut(_sample(docs))
    counts = (sample.filter("not check").mapInArrow(_count_words, "lang string, word string, n long")
                    .groupBy("lang", "word").agg(F.sum("n").alias("n")).orderBy("lang", "word").toPandas())
    letters = len(set().union(*counts["word"])) + 2
    model = LanguageModel([], [])
    for name, part in counts.groupby("lang"):
        model.names.append(name)
        model.models.append(LetterModel(part["word"].tolist(), part["n"].to_numpy(), letters))
    if not model.names:
        return model

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table = {}, []
        for batch in batches:
            pieces = [(k, p) for k, t in enumerate(batch.column("text").to_pylist()) for p in _pieces(letter_words(t))]
            sums = _sums(model, known, table, [p for _, p in pieces])
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array([k for k, _ in pieces], pa.int64())), pa.array(list(sums), pa.list_(pa.float64()))],
                ["lang", "sums"])

    # A bounded sample again: a dozen pieces for each of its texts.
    rows = sample.filter("check").mapInArrow(measure, "lang string, sums array<double>").collect()
    rows = [r for r in rows if r["lang"] in model.names]
    sums = np.array([r["sums"] for r in rows], float).reshape(len(rows), len(model.names) + 1)
    own = np.array([model.names.index(r["lang"]) for r in rows], np.int64)
    size = np.maximum(sums[:, -1], 1)
    model.odds = _fit_odds(np.log1p(lead(sums)), (sums[:, :-1] / size[:, None]).argmin(1) == own)
    entropy = sums[np.arange(len(rows)), own] / size
    for k in range(len(model.names)):
        mine, letters_of = entropy[own == k], size[own == k]
        model.usual.append(float(np.average(mine, weights=letters_of)) if len(mine) else 0.0)
        model.strays.append(float(np.quantile((mine - model.usual[k]) * np.sqrt(letters_of), 1 - REJECTED)) if len(mine) else np.inf)
    return model


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, lang_pred, score, accepted)`` for every row, from its whole text.

    ``score`` is the probability that the language is right; ``accepted`` is false for texts that
    are unlike any learned language.  Texts that are null or have no letter get ``und`` and 0, and so
    does every text if no language was learned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table = {}, []
        for batch in (part for whole in batches for part in slices(whole, "text")):
            texts = [letter_words(t) for t in batch.column("text").to_pylist()]
            names, chance, fits = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
            some = [i for i, words in enumerate(texts) if words and model.names]
            if some:
                best, chance[some], fits[some] = model.judge(_sums(model, known, table, [texts[i] for i in some]))
                for i, k in zip(some, best):
                    names[i] = model.names[k]
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(names, pa.string()), pa.array(chance), pa.array(fits)],
                                             [id_col, "lang_pred", "score", "accepted"])

    return docs.select(id_col, "text").mapInArrow(
        run, f"`{id_col}` {dict(docs.dtypes)[id_col]}, lang_pred string, score double, accepted boolean")


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the two thirds that are not held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = identify(docs, fit_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
