"""Spelling variants against a plain comparison of all words."""

import random
from collections import Counter

from strata.llm.spelling_variants import RUNS, near_words, spelling_variants


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts, length, least, ratio):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    n = Counter(w for t in texts for w in RUNS.findall((t or "").translate(lower)))
    n = {w: k for w, k in n.items() if len(w) >= length and k >= least}
    friends = {w: [v for v in n if near(w, v)] for w in n}
    best = {w: min(f, key=lambda v: (-n[v], v), default=None) for w, f in friends.items()}
    form = {w: b if b and n[b] >= ratio * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(friends[w]), n[form[w]] if form[w] else None) for w in n}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 6))) for _ in range(120)]
    texts = [" ".join(rng.choices(words, [3.0**-(i % 9) for i in range(120)], k=300)) for _ in range(12)]
    texts += [None, "", "...", "É" * 3000, "É" * 3001, "Straße-STRASSE straße"] + ["aaaaaa"] * 9
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    for length, least in ((1, 1), (4, 2)):
        got = {tuple(r) for r in spelling_variants(docs, length, least, 3).collect()}
        assert got == plain_variants(texts, length, least, 3)


def test_crowded_halves_are_spread(spark):
    rng = random.Random(6)
    words = sorted({"pre" + "".join(rng.choices("abc", k=rng.randint(2, 4))) for _ in range(150)})
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    # A shard of ten words: the common beginning fills a grid of shards.
    got = sorted((r["word"], r["near"]) for r in near_words(table, shard_words=10).collect())
    assert got == sorted((a, b) for a in words for b in words if a != b and near(a, b))


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("1 2",)], "text string")).collect() == []
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
