"""Operators against plain versions over small rows made up for these tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import (code_search, decontamination, language_model, main_text, near_duplicates, personal_data,
                        source_mixing, warc)

SYLLABLES = "ba ke li mo nu ra se ti vo wy".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def documents(spark, texts, source="a"):
    rows = [(i, t, "en", source if isinstance(source, str) else source(i), len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \n\t ", "one", "one", "x" * 50_000, "a b c"]


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    texts = list(ODD)
    for _ in range(12):
        base = prose(rng, 120).split()
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 9)):
                copy[rng.randrange(len(copy))] = prose(rng, 1)
            texts.append(" ".join(copy))

    def shingles(t):
        w = (t or "").lower().split()
        return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = documents(spark, texts).withColumn("component_id", F.lit("clash"))
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, shingle=4).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_decontamination_finds_and_cuts_windows(spark):
    rng = random.Random(2)
    item, short = prose(rng, 25), "Only four words here"
    w = item.split()
    texts = [*ODD, f"Start {' '.join(w[3:17])} end.", prose(rng, 40), f"{short.upper()}! rest", item, f"{item} {item}"]
    docs = documents(spark, texts)
    bench = spark.createDataFrame([(7, item), (8, short), (8, short), (9, None), (10, "")], "item_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.benchmark_overlap(docs, bench).collect()}
    k = len(ODD)
    assert [(got[i]["hit_spans"], got[i]["hit_items"]) for i in (k, k + 1, k + 2, k + 4)] == [
        ([1, 15], [7]), ([], []), ([0, 4], [8]), ([0, 50], [7])]
    assert all(not got[i]["hit_spans"] for i in range(k))
    left = {r["doc_id"]: r["text"] for r in decontamination.remove_benchmark(docs, bench).collect()}
    assert left[k] == "Start  end." and left[k + 1] == texts[k + 1] and left[k + 2] == "! rest"
    assert k + 3 not in left and set(range(k)) <= set(left)


def test_fm_index_locates_every_occurrence():
    rng = np.random.default_rng(3)
    text = rng.integers(0, 4, 400)
    index = decontamination.FMIndex(text, 3)
    patterns = rng.integers(1, 4, (40, 3))
    which, at = index.find(patterns, np.full(40, 3))
    want = {(p, i) for p in range(40) for i in range(398) if (text[i:i + 3] == patterns[p]).all()}
    assert set(zip(which.tolist(), at.tolist())) == want


def test_personal_data_matches_plain_patterns(spark):
    texts = ["a@b.com_x@y.org a@b@c.de", "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.4", "9" * 40 + " 4111 1111 1111 1111",
             "éé+1 (212) 555-0100+44 20 7946 0958", None, "", "a" * 100_000, "1 " * 3_000, "𝒳 u@v.w z"]
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    spans = lambda i, k: [tuple(x) for x in found[i][k]]
    assert spans(0, "email") == [(0, 7), (7, 15), (18, 24)]
    assert spans(1, "ip") == [(0, 7), (8, 15), (26, 36)]
    assert spans(2, "card") == [] and spans(3, "phone") == [(2, 19), (19, 35)] and spans(8, "email") == [(2, 7)]
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(documents(spark, texts)).collect()}
    assert masked[8] == "𝒳 [email] z" and masked[4] is None and masked[3] == "éé[phone][phone]"


def test_context_finds_unseen_identifiers(spark):
    # Invented addresses and account names.
    known = [f"contact user{i}@mail.example today" for i in range(12)]
    docs = documents(spark, [*known, "contact acct-99812 today", "version acct-99813 today"])
    found = {r["doc_id"]: len(r["context"]) for r in personal_data.find_personal_data(docs).collect()}
    assert found[12] == 1 and found[13] == 0


def test_context_needs_mostly_identifiers(spark):
    # Invented addresses and numbers: both words lead to an address in a fifth of the cases.
    ends = [f"user{i}@mail.example" if i % 5 == 0 else f"part-{i:05}" for i in range(40)]
    few = [f"{word} {end} today" for word in ("the", "of") for end in ends]
    # After "id" stand numbers that "account" leads to as well, and a new one.
    chain = [f"account {'me%d@mail.example' % i if i < 8 else 'acct-%05d' % i} today" for i in range(14)]
    chain += [f"id acct-{i:05} today" for i in range(8, 15)]
    docs = documents(spark, few + chain)
    found = {r["doc_id"]: len(r["context"]) for r in personal_data.find_personal_data(docs).collect()}
    assert not any(found[i] for i in range(len(few)))
    assert all(found[i] for i in range(len(few) + 8, len(few + chain)))


def test_mix_reaches_targets(spark):
    rng = random.Random(4)
    texts = [*ODD, *(prose(rng, rng.choice((5, 40, 300))) for _ in range(600))]
    docs = documents(spark, texts, lambda i: None if i % 50 == 0 else "abc"[i % 3])
    rows = source_mixing.mix_sources(docs).collect()
    size = Counter()
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").split()) and 0 <= r["taken"] <= 3 * r["size"]
        size[r["source"]] += r["taken"]
    for source, target in {(r["source"], r["target"]) for r in rows}:
        assert size[source] == pytest.approx(target, rel=0.02)
    assert sorted(map(str, rows)) == sorted(map(str, source_mixing.mix_sources(docs.repartition(3)).collect()))


def test_mixed_documents_keep_texts_of_repeated_ids(spark):
    rng = random.Random(8)
    texts = [None, "", *(prose(rng, rng.choice((5, 40))) for _ in range(300))]
    docs = documents(spark, texts, lambda i: "abc"[min(i % 9, 2)]).withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, 1))
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == [*docs.columns, "size", "source_size", "target", "taken"]
    rows, left = mixed.collect(), Counter(map(tuple, docs.collect()))
    assert not Counter(tuple(r)[:5] for r in rows) - left and len(rows) < len(texts)
    assert all(r["taken"] > 0 or r["size"] == 0 for r in rows) and sum(r["size"] == 0 for r in rows) == 2
    for source, target in {(r["source"], r["target"]) for r in rows}:
        assert sum(r["taken"] for r in rows if r["source"] == source) == pytest.approx(target, rel=0.02)
    assert sorted(map(str, rows)) == sorted(map(str, corpus_pipeline.mix(spark, docs.repartition(3), "").collect()))


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é WARC/1.1\r\n\r\n</p>" * 100
    pages = spark.createDataFrame([(1, "http://a/1", long), (2, "http://a/2", long), (3, None, None), (4, "http://b/ x", "short"),
                                   (5, "http://b/y", "short")], "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/w", "b1")
    seen = {int(r["h"]["X-Page-Id"]): r for r in warc.read_captures(spark, f"{tmp_path}/w", "b1").select(
        F.col("response.headers").alias("h"), warc.payload().alias("p"), "request", "metadata").collect()}
    assert {i: r["h"]["WARC-Type"] for i, r in seen.items()} == {1: "revisit", 2: "response", 3: "response", 4: "response", 5: "response"}
    assert bytes(seen[2]["p"]) == long.encode() and bytes(seen[3]["p"]) == b"" and bytes(seen[1]["p"]) == b""
    assert seen[1]["h"]["WARC-Refers-To"] == seen[2]["h"]["WARC-Record-ID"]
    assert seen[1]["h"]["WARC-Payload-Digest"] == "sha1:" + hashlib.sha1(long.encode()).hexdigest()
    assert all(r["request"] and r["metadata"] for r in seen.values())


def test_main_text_leaves_boilerplate(spark):
    page = ('<html><body><header>H</header><div id="cookie-notice">C</div><div class="post12"><h1>T &amp; t</h1>'
            '<p>one <b>bold</b>\n two<p>three <a href="x>y">link</a></p><aside>S</aside></div><div class="comments">c</div><footer>F')
    pages = spark.createDataFrame([(1, "http://a/1", page), (2, "http://a/2", None), (3, None, ""), (4, "bad", "plain")],
                                  "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text.main_texts(pages).collect()}
    assert got == {1: "T & t\none bold two\nthree link", 2: "", 3: "", 4: "plain"}


def test_main_text_inside_wrappers(spark):
    # Pages made up for this test, one host each.
    text = "<h1>Title</h1><p>Some running text of the page.</p>"
    more = '<section id="related-work"><p>Earlier work.</p></section><div class="related-posts">R</div><form>Mail</form>'
    side = '<div class="sidebar"><p>Side</p></div><div id="comments"><article class="comment-body">No!</article></div>'
    bodies = [f"<form><article>{text}{more}</article></form>", f"<form><div class=a>{text}{more}</div>{side}</form>",
              *(f'<div class="{c}"><article>{text}{more}</article>{side}</div>'
                for c in ("content-sidebar-wrap", "with-sidebar", "has-sidebar", "sidebar")),
              f'<div class="has-sidebar"><div class="w-1/2">{text}{more}</div>{side}</div>', '<div class="ad">A</div><nav>N</nav>']
    pages = spark.createDataFrame([(i, f"http://h{i}/", f"<body>{b}<footer>F</footer>") for i, b in enumerate(bodies)],
                                  "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text.main_texts(pages).collect()}
    assert got == {i: "Title\nSome running text of the page.\nEarlier work." for i in range(7)} | {7: ""}


def test_main_text_keeps_heading_and_lead_beside_the_body(spark):
    # Pages made up for this test: only some have a lead, and one has no body.
    body, links = "Some running text. " * 60, '<div class="top"><a href="/a">Home</a> <a href="/b">News of today</a></div>'
    parts = [("Heading of the page", "A short lead." if i % 3 == 0 else "", body.strip() if i else "") for i in range(7)]
    pages = spark.createDataFrame([(i, "http://a/", f'<body>{links}<div class="post"><div class="head"><h1>{h}</h1></div>'
                                    f'<div class="lead">{lead}</div><div class="entry-content"><p>{b}</p></div></div>')
                                   for i, (h, lead, b) in enumerate(parts)], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text.main_texts(pages).collect()}
    assert got == {i: "\n".join(filter(None, p)) for i, p in enumerate(parts)}


def test_code_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    codes = rng.integers(-2**63, 2**63, 300)
    codes[:120] = codes[0]
    rows = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes)] + [(None, 1), (999, None)], "id long, code long")
    got = {}
    for r in code_search.nearest_neighbors(rows, rows.filter("id % 60 = 0"), 5).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["distance"], r["neighbor_id"]))
    for q in range(0, 300, 60):
        near = sorted((int(np.bitwise_count(np.uint64(int(c) & (2**64 - 1)) ^ np.uint64(int(codes[q]) & (2**64 - 1)))), i)
                      for i, c in enumerate(codes) if i != q)[:5]
        assert sorted(got[q]) == [(k + 1, d, i) for k, (d, i) in enumerate(near)]


def test_language_model_counts_and_gain(spark):
    rng = random.Random(7)
    texts = [*ODD, *(" ".join(["red car", "blue sky", prose(rng, 1)][rng.randrange(3)] for _ in range(50)) for _ in range(300))]
    got = {r["doc_id"]: r for r in language_model.score_texts(documents(spark, texts), F.col("doc_id") % 3 != 0).collect()}
    tokens = [(t or "").lower().split() + ["\n"] for t in texts]
    c = Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    n = sum(c.values())
    for i, t in enumerate(tokens):
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(t), sum(w in c for w in t), n)
        assert got[i]["base_score"] == pytest.approx(sum(np.log10((c[w] + 1) / (n + len(c) + 1)) for w in t))
    held = [got[i] for i in range(9, 300, 3)]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
