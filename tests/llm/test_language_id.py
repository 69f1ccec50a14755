"""Language prediction on invented languages, and the laws of its letter models."""

import random

import numpy as np

from strata.llm.language_id import LetterModel, _Places, fit_languages, identify, letter_words

SCHEMA = "doc_id long, text string, lang string"
#: Invented languages by their syllables; the first two share most of them.
LANGUAGES = {"aa": "ba ke li mo nu ra".split(), "bb": "ba ke li mo ñu rö".split(), "cc": "жа зу ки ло".split()}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choices(LANGUAGES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_probabilities_sum_to_one():
    model = LetterModel(["abc", "abd", "ab", "bcd", "cab"], np.array([5, 3, 2, 4, 1]), 6)
    for start in ("a", "ab", "abc", "x", "abcd", "bc"):
        total = 0.0
        for word in [start, *(start + c for c in "abcdé")]:
            places = _Places([word])
            total += model._chances(places, 5, np.array([len(start)]))[0]
        assert abs(total - 1) < 1e-9


def test_languages_of_unseen_texts(spark):
    rng = random.Random(7)
    train = [(i, sentence(rng, lang, 40), lang) for i, lang in enumerate(list(LANGUAGES) * 60)]
    train += [(900, None, "aa"), (901, "text", None), (902, "123", "dd"), (903, "", "aa")]
    model = fit_languages(spark.createDataFrame(train, SCHEMA))
    assert model.names == ["aa", "bb", "cc"]
    tests = [(i, sentence(rng, lang, 12), lang) for i, lang in enumerate(list(LANGUAGES) * 40)]
    odd = [(500, None, "aa"), (501, "", "aa"), (502, "½ 12 ²!", "aa"), (503, "жа" * 40_000, "cc"), (503, "жа", "cc"), (504, "qxzw vvvqq " * 9, None)]
    docs = spark.createDataFrame(tests + odd, SCHEMA).withColumnRenamed("lang", "score")
    rows = identify(docs, model).collect()
    got = {r["doc_id"]: r for r in rows}
    right = [got[i]["lang_pred"] == lang for i, _, lang in tests]
    assert sum(right) >= 0.97 * len(tests) and len(rows) == len(tests) + len(odd)
    assert all((got[i]["lang_pred"], got[i]["score"], got[i]["accepted"]) == ("und", 0.0, False) for i in (500, 501, 502))
    assert got[503]["lang_pred"] == "cc" and not got[504]["accepted"]
    assert sum(got[i]["accepted"] for i, _, _ in tests) >= 0.95 * len(tests)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_nothing_to_learn_from(spark):
    model = fit_languages(spark.createDataFrame([], SCHEMA))
    docs = spark.createDataFrame([(1, "some text", None)], SCHEMA)
    assert [tuple(r) for r in identify(docs, model).collect()] == [(1, "und", 0.0, False)]


def test_letter_words():
    assert letter_words("Été_2 x²y ½") == ["été", "xy"]
