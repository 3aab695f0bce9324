"""Classifiers by held-out accuracy, and exact properties of the other text operators. All texts are made up."""

from __future__ import annotations

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plover.llm import language, main_text, personal_data, quality, segmentation, toxicity, url_filter

rng = random.Random(5)


def prose(letters, n):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(n))


def scores(spark, column, texts):
    return [r.s for r in spark.createDataFrame([(t,) for t in texts], "text string").select(column.alias("s")).collect()]


def test_quality_of_held_out_texts(spark):
    def one(good):
        text = prose("abcdefghij", rng.randint(20, 300))
        return text if good else text.replace(" ", "$$$ ")

    network = quality.fit([(one(i % 2), i % 2) for i in range(120)], epochs=6)
    held = [(one(i % 2), i % 2) for i in range(60)]
    found = scores(spark, quality.quality_score(F.col("text"), network), [t for t, _ in held] + [None, "", "x" * 300_000])
    assert np.mean([(s >= 0.5) == y for s, (_, y) in zip(found, held)]) > 0.95
    assert all(0 <= s <= 1 for s in found)
    assert quality.fit([("only one class", 1)]).score("any") > 0.5


def test_toxicity_of_held_out_texts(spark):
    def one(bad):
        w = prose("abcdefghij", rng.randint(20, 300)).split()
        if bad:
            w[rng.randrange(len(w))] = rng.choice(["zonkel", "zonkish", "prumpf"])  # stands for an insult
        return " ".join(w)

    classifier = toxicity.fit([(one(i % 2), i % 2) for i in range(200)])
    held = [(one(i % 2), i % 2) for i in range(80)]
    found = scores(spark, toxicity.toxicity_score(F.col("text"), classifier), [t for t, _ in held] + [None, ""])
    assert np.mean([(s >= 0.5) == y for s, (_, y) in zip(found, held)]) > 0.95
    assert all(0 <= s <= 1 for s in found)
    assert 0 <= toxicity.fit([]).score("x") <= 1
    clean = next(t for t, bad in held if not bad)
    long = " ".join([clean] * (1_000_000 // len(clean)))
    toxic = next(t for (t, bad), s in zip(held, found) if bad and s >= 0.5)
    assert classifier.score(long) < 0.5 <= min(classifier.score(t) for t in (long + toxic, toxic + long, long[:500_000] + toxic + long))


def test_language_of_held_out_texts(spark):
    alphabets = {"aa": "abcdeéf", "bb": "abcxyz", "cc": "mnopßd"}
    filters = language.fit([(prose(a, 300), k) for k, a in alphabets.items() for _ in range(20)])
    held = [(prose(a, 30), k) for k, a in alphabets.items() for _ in range(20)]
    found = scores(spark, language.language_of(F.col("text"), filters), [t for t, _ in held] + [None, "", "½ 10² ,."])
    assert np.mean([s.language == k for s, (_, k) in zip(found, held)]) > 0.95
    assert [tuple(s) for s in found[-3:]] == [("und", 0.0)] * 3
    assert language.fit([]).predict("text") == ("und", 0.0)


STRICT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def strict(text):
    def good(kind, value):
        digits = re.sub("[^0-9]", "", value)
        total = sum(int(d) if i % 2 == 0 else 2 * int(d) % 10 + int(d) // 5 for i, d in enumerate(reversed(digits)))
        return {"email": True, "ip": kind != "ip" or max(map(int, value.split("."))) < 256, "card": 16 <= len(digits) <= 19 and total % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]

    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, p in STRICT.items() for m in re.finditer(p, text or "") if good(k, m[0]))


def test_personal_data_matches_the_formats_and_adds_to_them(spark):
    texts = [None, "", "a@b.c_d@e.f x@y z@@q.r a@b@c.d", "1.2.3 4.5.6.7.8.9 256.1.1.1 0255.1.1.1", "4195224655625070 é 4195 2246-5562 5070", "😀 +1 (784) 555-8120 +1 2"]
    texts += ["".join(rng.choice("a1@.+- ()2") for _ in range(80)) for _ in range(60)]
    texts += ["write to ann [at] mail dot com now", "order 784-555-8120 x", "9" * 100_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id int, text string, spans int")
    found = personal_data.find_personal_data(docs).select("id", personal_data.spans_text(F.col("strict_spans")).alias("b"), F.size("spans").alias("n")).orderBy("id").collect()
    assert [r.b for r in found[:-1]] == [strict(t) for t in texts[:-1]]
    assert (found[-3].n, found[-2].n, found[-1].n) == (1, 0, 0)
    cleaned = [r.text for r in personal_data.redacted(docs).orderBy("id").collect()]
    assert cleaned[0] is None and cleaned[1] == "" and cleaned[5] == "😀 [PHONE] +1 2" and cleaned[-3] == "write to [EMAIL] now"


def test_personal_data_of_a_long_text(spark):
    """Made-up numbers; every third one has a country code, the others are proposals in all parts of a long text."""
    said = [f"call +49 {i % 900 + 100} {i + 1000000}," if i % 3 == 0 else f"phone ({i % 900 + 100}) 555-{i % 9000 + 1000}, é" for i in range(3000)]
    found = personal_data.find_personal_data(spark.createDataFrame([(" ".join(said),)], "text string")).first()
    assert len(found.strict_spans) == 1000 and len(found.spans) == 3000
    assert all(found.text[s.start : s.end] == s.value for s in found.spans)
    want = " ".join("call [PHONE]," if i % 3 == 0 else "phone [PHONE], é" for i in range(3000))
    assert personal_data.redacted(spark.createDataFrame([(found.text,)], "text string")).first().text == want


def test_main_text_by_consensus(spark):
    page = "<nav><a href=/x>menu</a></nav><!-- note --><div class='post 7'><h1>T&amp;t</h1><p>one\n two<p><b>three<br>four</b></div><div class=ad>buy</div><footer>f</footer>"
    rows = [(1, "http://h/a", page), (2, "http://h/b", "<div class='post 8'><p>five</p></div><div>a text that is none</div>"), (3, None, None), (4, "x", ""), (5, "http://h/c", "<script>a</script>")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string").withColumn("path", F.lit(1))).orderBy("page_id").collect()
    assert [r.text for r in found] == ["T&t\none two\nthree four", "five", "", "", ""]


def test_each_template_of_a_host_is_read_from_its_own_container(spark):
    starts = ["<article class='post t{}'>", *[f"<div class='{name}'>" for name in ("post", "story", "recipe", "review", "event", "w-1/2", "profile")]]
    rows, want = [], []
    for k, start in enumerate(starts):
        for i in range(4):
            text = prose("abcdef", 300 if i else 12)  # on the short page the other text is longer
            end = "</article>" if k == 0 else "</div>"
            for url in (f"http://h/{k}/{i}", None):
                rows.append((len(rows), url, f"<html><body class='c{k}'><div class=top>{prose('xyz', 12)}</div>{start.format('abcd'[i])}<p>{text}</p>{end}</body></html>"))
                want.append(text)
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found] == want
    parts = "<div class=post><div class=a><p>one part</p></div><div class=b><p>and another</p></div></div>"
    pages = spark.createDataFrame([(f"http://h/{i}", parts) for i in range(3)], "url string, html string")
    assert {r.text for r in main_text.extract_main_text(pages).collect()} == {"one part\nand another"}


def test_names_of_page_parts_count_as_a_whole(spark):
    kept = ["<body class='has-sidebar'>", "<html class=menu><body id=header>", "<body class=navy>", "<main class='content no-sidebar'>", "<article class=widget role=banner>", "<div class='navy with-comments'>"]
    dropped = ["sidebar", "x Site-Footer", "navigation", "comment-list", "cookie-consent-banner", "ad-12", "share_buttons"]
    pages = [f"{start}<p>the article</p>" for start in kept] + [f"<p>the article</p><div class='{name}'>other</div>" for name in dropped]
    rows = [(i, f"http://h{i}/", page) for i, page in enumerate(pages)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in found] == ["the article"] * len(pages)


def test_links_without_scheme_and_long_chains(spark):
    chain = [f"h{i}.net" for i in range(20)]  # each host is linked from the next one, in every way of writing it
    link = ['<a href="//{}/x">', "<a HREF          =   'https://{}/'>", "<a href=ftp://{}>"]
    pages = [(i, f"http://{h}/", link[i % 3].format(chain[i - 1]) if i else "") for i, h in enumerate(chain)]
    table = spark.createDataFrame(pages, "page_id int, url string, html string")
    links = url_filter.host_links(table.withColumn("host", url_filter.host_of(F.col("url")))).checkpoint()
    assert {(r.src, r.dst) for r in links.collect()} == set(zip(chain[1:], chain[:-1]))
    ranks = {r.host: r.rank for r in url_filter.spread(links, spark.createDataFrame([("h19.net", 1.0)], "host string, weight double")).collect()}
    assert [ranks[f"h{19 - k}.net"] for k in range(20)] == pytest.approx([0.85**k for k in range(20)])


def test_url_rules_and_link_standing(spark):
    rows = [("http://A.Bad.org/x?y", ""), ("http://bad.org", None), ("ftp://ok.net/a#b", "<a href='http://a.bad.org/'>"), (None, None), ("no url", "x"), ("http://next.net/", "<a href=http://ok.net>")]
    pages = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(rows)], "page_id int, url string, html string").withColumn("rank", F.lit(1))
    found = url_filter.judge_urls(pages, (("bad.org/", "block"), ("bad.org/good", "allow"))).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [
        ("a.bad.org", "/x", "bad.org/", "block"), ("bad.org", "", None, "allow"), ("ok.net", "/a", None, "block"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("next.net", "/", None, "block"),
    ]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_sampled_encodings_are_distinct_and_decode_exactly(spark, model):
    texts = [None, "", "a", " x  y ", "a\r\n\nb\t", "▁ü漢 ①😀\x00", "some ordinary words", "x" * 3000, prose("abcdefgh", 3000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, sample int")
    encoded = segmentation.sampled_encodings(docs, model, k=4)
    rows = encoded.select("*", segmentation.decoded(F.col("pieces"), model).alias("back")).collect()
    assert all(r.back == (texts[r.doc_id] or "") and r.n_pieces == len(r.pieces) for r in rows)
    assert len({(r.doc_id, tuple(r.pieces)) for r in rows}) == len(rows)
    assert sum(r.doc_id == 6 for r in rows) == 4 and sum(r.doc_id == 0 for r in rows) == 1
    again = segmentation.sampled_encodings(docs.repartition(5), model, k=4).collect()
    assert sorted((r.doc_id, r.sample, tuple(r.pieces)) for r in again) == sorted((r.doc_id, r.sample, tuple(r.pieces)) for r in rows)


def test_samples_follow_the_probabilities(model):
    n = 8000
    found = segmentation.sample(["then"] * n, np.arange(n, dtype=np.uint64) * np.uint64(7919), 2, segmentation.Vocabulary.load(model))
    chance = {tuple(s[3]): np.exp(s[0]) for f in found for s in f}
    for pieces, p in chance.items():
        assert abs(np.mean([tuple(f[0][3]) == pieces for f in found]) - p) < 0.02
    # Weighted by the inverse of their inclusion probability, samples add up to all of the probability.
    assert abs(np.mean([sum(np.exp(s[0] - s[2]) for s in f) for f in found]) - 1) < 0.01


def test_encoding_holds_few_texts_of_a_batch_at_once(spark, model, monkeypatch):
    texts = [prose(letters, 2000) for letters in ("abcdefgh", "ijklmnop", "qrstuvwx") for _ in range(100)]
    docs = spark.createDataFrame([(0, "")], "doc_id int, text string")
    kept = {}
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, encode, schema: kept.update(encode=encode))
    segmentation.sampled_encodings(docs, model)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts, "seed": list(range(len(texts)))})
    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part in kept["encode"](iter([batch])))
        peak = tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()
    assert rows == 2 * len(texts) and peak < 100, peak
