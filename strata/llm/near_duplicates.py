"""Near-duplicate groups by MinHash bands and odd sketches.

A document is the set of its distinct word shingles.  Documents with equal
sets form one class, so that thousands of copies cost as much as one.  Every
class gets 128 MinHash samples.  Their values are cut into 32 bands, and
classes that agree on a band are candidates.  The samples are also folded
into an odd sketch (Mitzenmacher, Pagh, Pham 2014): each sample flips one of
512 bits, and the population count of the XOR of two sketches estimates how
many samples differ.  A second odd sketch takes the shingles themselves.  The
count of its XOR is never above the number of shingles that only one set has,
so it rules out pairs of short texts for certain.  Candidates that pass both are compared on
their full shingle sets.

Links are looked for in two steps, so that a bucket of n similar classes
costs n comparisons and not n * n:

1. each class of a bucket against the bucket's most central one, which shares
   the most buckets with others.  Where a group consists of variants of one
   text, that is the text itself;
2. in buckets whose classes are still in different components, the classes
   outside the bucket's largest component against all others of the bucket.

Two classes already in one component need no comparison, so no link that
would join two components is lost.  A pair at the threshold of 0.8 shares no
band with probability (1 - 0.8^4)^32, about 5e-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import mix, raw_texts, slices, word_hashes, words
from strata.operators.graph import weak_components
from strata.session import cut
from strata.sources.tables import read_table

BANDS, BAND_ROWS, SKETCH_BITS = 32, 4, 512
SAMPLES = BANDS * BAND_ROWS
#: A pair passes the sketches down to this many standard errors below the threshold.
SKETCH_ERRORS = 5.5
#: Bits of the odd sketch of the shingle set itself.
SET_BITS = 1024

_rng = np.random.default_rng(20)
_SCALE = _rng.integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _rng.integers(0, 2**63, SAMPLES, dtype=np.uint64)
_PLACE = _rng.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of a text.

    A text of fewer words is one shingle; a text without words has none.
    """
    h = word_hashes(words(text))
    if not len(h):
        return h
    width = min(size, len(h))
    n = len(h) - width + 1
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total += h[i:i + n] * _PLACE[i]
    return np.unique(mix(total))


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the random hash functions over a set."""
    low = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 512):
        block = _SCALE[:, None] * shingles[None, i:i + 512]
        block += _SHIFT[:, None]
        np.minimum(low, block.min(axis=1), out=low)
    return low


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap of the samples, as 64-bit words."""
    bits = mix(samples + np.arange(SAMPLES, dtype=np.uint64) * _PLACE[63]) % np.uint64(SKETCH_BITS)
    parity = np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64)


def set_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity bitmap of a whole set, as 64-bit words."""
    parity = np.bincount((shingles % np.uint64(SET_BITS)).astype(np.int64), minlength=SET_BITS) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64)


def band_keys(samples: np.ndarray) -> np.ndarray:
    rows = samples.reshape(BANDS, BAND_ROWS)
    key = np.arange(BANDS, dtype=np.uint64) * _PLACE[62]
    for i in range(BAND_ROWS):
        key = mix(key + rows[:, i] * _PLACE[i])
    return key.view(np.int64)


def _most_different_bits(threshold: float) -> int:
    """XOR population count above which a pair is surely below the threshold."""
    low = threshold - SKETCH_ERRORS * (threshold * (1 - threshold) / SAMPLES) ** 0.5
    flips = 2 * SAMPLES * (1 - low)
    mean = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** flips)
    return int(mean + SKETCH_ERRORS * (mean * (1 - mean / SKETCH_BITS)) ** 0.5)


def _signatures(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            n, keys, bands, sketches = [], [], [], []
            for text in raw_texts(batch.column("text")):
                s = shingle_set(text, size)
                n.append(len(s))
                if len(s):
                    m = minhash(s)
                    keys.append(xxhash.xxh3_128_hexdigest(s.tobytes()))
                    bands.append(band_keys(m))
                    sketches.append(np.concatenate((odd_sketch(m), set_sketch(s))))
                else:
                    keys.append(None), bands.append(None), sketches.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(keys, pa.string()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                ["id", "n", "set_key", "bands", "sketch"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, n long, set_key string, bands array<long>, sketch array<long>")


def _may_link(a: str, b: str, threshold: int) -> Column:
    """Sizes and sketches of two classes allow the threshold."""
    def differ(first: int, last: int) -> Column:
        return reduce(lambda x, y: x + y, (F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i]))
                                           for i in range(first, last)))

    words_ = SKETCH_BITS // 64
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return ((F.least(n, m) * 100 >= F.greatest(n, m) * threshold)
            & (differ(0, words_) <= _most_different_bits(threshold / 100))
            & (differ(words_, words_ + SET_BITS // 64) * (100 + threshold) <= (n + m) * (100 - threshold)))


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, threshold: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, kept = None, None
        for batch in (part for whole in batches for part in slices(whole, "ta")):
            keep = []
            for ta, tb in zip(raw_texts(batch.column("ta")), raw_texts(batch.column("tb"))):
                if ta != last:
                    last, kept = ta, shingle_set(ta, size)
                other = shingle_set(tb, size)
                both = len(np.intersect1d(kept, other, assume_unique=True))
                keep.append(100 * both >= threshold * (len(kept) + len(other) - both))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    text_a = docs.select(F.col("id").alias("a"), F.col("text").alias("ta"))
    text_b = docs.select(F.col("id").alias("b"), F.col("text").alias("tb"))
    return pairs.join(text_a, "a").join(text_b, "b").select("a", "b", "ta", "tb").mapInArrow(
        run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 5, threshold: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_shingles, component_id)`` for every row of ``docs``.

    Documents are linked if their shingle sets overlap by at least
    ``threshold`` percent of their union; ``component_id`` is the smallest id
    that links reach.  A null text, or one without words, has no shingles and
    is its own component.  A row without an id takes part in no group and gets a
    null component.  Rows that repeat an id are returned as often as they
    came, with one component.  Other columns are ignored.
    """
    signed = cut(_signatures(docs, id_col, text_col, shingle))
    classes = signed.filter("set_key is not null and id is not null").groupBy("set_key").agg(F.min("id").alias("rep"))
    classes = cut(classes)
    reps = cut(signed.join(classes.select(F.col("rep").alias("id"), "set_key"), ["id", "set_key"], "left_semi")
                     .dropDuplicates(["id"]))
    members = reps.select("id", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.count(F.lit(1)).alias("k")).filter("k > 1")
    shared = cut(members.join(buckets, "band"))
    central = shared.groupBy("id").agg(F.sum("k").alias("met"))
    first = (shared.join(central, "id").groupBy("band")
                   .agg(F.max_by("id", F.struct("met", -F.col("id"))).alias("first")))
    facts = reps.select("id", "n", "sketch")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = texts.join(shared.select("id").distinct(), "id", "left_semi")

    def linked(pairs: DataFrame) -> DataFrame:
        near = (pairs.join(facts.alias("x"), F.col("a") == F.col("x.id"))
                     .join(facts.alias("y"), (F.col("b") == F.col("y.id")) & _may_link("x", "y", threshold))
                     .select("a", "b"))
        return _confirmed(cut(near), texts, shingle, threshold)

    spokes = shared.join(first, "band").filter("first != id")
    links = cut(linked(spokes.select(F.least("first", "id").alias("a"), F.greatest("first", "id").alias("b")).distinct()))
    group = cut(weak_components(links, "a", "b"))

    placed = shared.join(group, shared["id"] == group["node"], "left").select(
        "band", "id", F.coalesce("component", "id").alias("c"))
    mixed = placed.groupBy("band").agg(F.min("c").alias("lo"), F.max("c").alias("hi")).filter("lo < hi")
    open_ = cut(placed.join(mixed.select("band"), "band", "left_semi").join(facts, "id"))
    main = (open_.groupBy("band", "c").agg(F.count(F.lit(1)).alias("k"))
                 .groupBy("band").agg(F.max_by("c", F.struct("k", "c")).alias("main")))
    outside = open_.join(main, "band").filter("c != main")
    rest = (outside.alias("x").join(open_.alias("y"), (F.col("x.band") == F.col("y.band")) & (F.col("x.c") != F.col("y.c"))
                                    & _may_link("x", "y", threshold))
                   .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
    more = cut(_confirmed(cut(rest), texts, shingle, threshold))
    if not more.isEmpty():
        group = cut(weak_components(links.unionByName(more), "a", "b"))

    final = classes.join(group, classes["rep"] == group["node"], "left").select(
        "set_key", F.coalesce("component", "rep").alias("component"))
    return (signed.select("id", "n", "set_key").join(final, "set_key", "left")
                  .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                          F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, threshold: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: its smallest
    ``doc_id``.  Rows without an id stay."""
    found = near_duplicates(docs.select("doc_id", "text"), shingle, threshold)
    gone = cut(found.filter("doc_id != component_id").select("doc_id").distinct())
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents over four-word shingles."""
    found = near_duplicates(read_table(spark, root, "documents"), shingle=4)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
