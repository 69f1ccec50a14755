"""Topics of made-up groups of dirty strings."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from strata.operators.topics import SLOTS, TopicModel, fit_topics
from strata.plans.logons import log_topic_encoding

GROUPS = ["senior police officer", "primary school teacher", "bus and tram driver"]


def typo(rng, text):
    i = rng.randrange(len(text))
    return text[:i] + rng.choice(["", text[i] * 2, rng.choice("xyz")]) + text[i + 1:]


def test_groups_get_their_own_topics(spark, tmp_path):
    rng = random.Random(12)
    rows = [(g, typo(rng, typo(rng, rng.choice([text, text.upper(), text.split(" ", 1)[1]])))) for g, text in enumerate(GROUPS) for _ in range(60)]
    strings = spark.createDataFrame(rows, "kind int, value string")
    model = fit_topics(strings, 3)
    got = model.transform(strings.withColumn("topics", F.lit("clash"))).collect()
    main = {}
    for r in got:
        assert min(r["topics"]) >= 0 and abs(sum(r["topics"]) - 1) < 1e-9
        main.setdefault(r["kind"], []).append(int(np.argmax(r["topics"])))
    usual = [max(set(m), key=m.count) for _, m in sorted(main.items())]
    assert sorted(usual) == [0, 1, 2]
    assert all(m.count(u) >= 0.95 * len(m) for u, (_, m) in zip(usual, sorted(main.items())))
    names = model.labels(strings)
    assert all(set(names[u].split(", ")) & set(GROUPS[g].split()) for g, u in enumerate(usual))
    model.save(spark, str(tmp_path))
    assert (TopicModel.load(spark, str(tmp_path)).topics == model.topics).all()


def test_odd_strings(spark):
    strings = spark.createDataFrame([(None,), ("",), ("a",), ("a",), ("b" * 20_000,)], "value string")
    got = {r["value"]: r["topics"] for r in fit_topics(strings, 4).transform(strings).collect()}
    assert got[None] == [] and len(got) == 4 and all(len(t) == 4 for v, t in got.items() if v is not None)
    assert fit_topics(strings.filter("value = 'none'"), 2).transform(strings).count() == 5


def test_event_log(spark, root):
    got = log_topic_encoding(spark, root).collect()
    assert {r["field"] for r in got} == {"process_name", "service_name"}
    assert len({(r["field"], r["value"]) for r in got}) == len(got)
    # Programs of one product share their main topic.
    products = [int(np.argmax(r["topics"])) for r in got if (r["value"] or "").startswith("C:\\Program Files\\Acme Backup")]
    assert not products or max(map(products.count, products)) == len(products)


def test_strings_are_explained_alone(spark):
    """The weights of a string do not depend on the strings beside it, short or long."""
    rng = np.random.default_rng(1)
    model = TopicModel(rng.dirichlet(np.ones(SLOTS), 3))
    strings = [rng.integers(0, SLOTS, n).astype("int32") for n in (5, 0, 40_000, 1, 30, 5)]
    weights, part, _ = model.explain(pa.array(strings))
    assert np.allclose(part.sum(0), 1) and np.allclose(weights.sum(1), [len(s) for s in strings])
    for s, w in zip(strings, weights):
        assert np.allclose(model.explain(pa.array([s]))[0][0], w)
