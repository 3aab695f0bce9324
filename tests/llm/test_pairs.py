"""Decontamination, similarity join and top-k search against brute force. All rows are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from plover.llm import decontamination, similarity_join, top_k

DOCS = "doc_id bigint, text string, item_id string, shingle int, key int"
rng = random.Random(3)
WORDS = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7))) for _ in range(400)]
ODD = [None, "", "  ,.", "one", "a b c d", "a b c d"]


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(text, least=5):
    w = words(text)
    n = min(5, len(w)) if least == 1 else 5
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()


def prose(n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def changed(text, times):
    w = text.split()
    for _ in range(times):
        w[rng.randrange(len(w))] = rng.choice(WORDS)
    return " ".join(w)


def documents(spark, texts):
    return spark.createDataFrame([(i if i != 1 else None, t, "x", 1, 2) for i, t in enumerate(texts)], DOCS)


def test_contained_items_are_those_of_brute_force(spark):
    items = [prose(n) for n in (5, 8, 20, 40, 90)] + ["two words", "Single", f"{WORDS[0]} {WORDS[1]}, {WORDS[2]}", "", None]
    texts = ODD + [f"{prose(3000)} {changed(items[i % 5], i % 4)}! {prose(300)}" for i in range(30)] + [prose(40)] * 3
    texts += ["has two, WORDS in it", "two other words", "single", f"{prose(9)} {WORDS[0]}-{WORDS[1]} {WORDS[2]}"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.contained_items(documents(spark, texts), table).collect()}
    want = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            w, own = words(text), words(item)
            whole = own and len(own) < 5 and any(w[k : k + len(own)] == own for k in range(len(w)))
            s = shingles(item)
            if whole or s and len(s & shingles(text)) >= 0.8 * len(s):
                want.add((d, i))
    assert got == want and len(want) > 10
    kept = decontamination.without_contaminated(documents(spark, texts), table)
    assert kept.columns == ["doc_id", "text", "item_id", "shingle", "key"]
    assert kept.count() == len(texts) - len({d for d, _ in want})
    assert decontamination.contained_items(documents(spark, texts).limit(0), table.limit(0)).count() == 0


def test_near_duplicates_are_those_of_brute_force(spark):
    base = prose(150)
    texts = ODD + [base] * 4 + [changed(base, 1 + i % 4) for i in range(330)] + [prose(60) for _ in range(20)]
    texts += [changed(t, 1) for t in texts[-20:]] + [prose(30_000)]
    quoted = prose(100).split()
    texts += [" ".join(f'"{w}" -' for w in quoted), "\u00a0".join(f"“{w}” —" for w in quoted), "".join(f"「{w}」、" for w in quoted), "…".join(f"‘{w}’" for w in quoted)]
    sets = [shingles(t, 1) for t in texts]
    links, root = Counter(), list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = {r.doc_id: r for r in similarity_join.similar_documents(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    assert [found[i if i != 1 else None].n_links for i in range(len(texts))] == [links[i] for i in range(len(texts))]
    assert [found[i].class_id for i in range(2, len(texts))] == root[2:]
    kept = similarity_join.without_near_duplicates(documents(spark, texts))
    assert kept.count() == len(set(root))
    assert similarity_join.similar_documents(documents(spark, []).limit(0)).count() == 0


def test_texts_under_null_and_repeated_ids_are_judged_by_themselves(spark):
    a, b, c, d, e, item = (prose(80) for _ in range(6))
    leak = f"{prose(50)} {item}"
    rows = [(1, a), (None, f"{a} {WORDS[0]}"), (None, b), (None, b), (None, c), (7, a), (7, d), (7, e), (7, e), (None, ""), (None, None), (None, leak), (7, leak + " end")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    pairs = lambda table: sorted(((r.doc_id, r.text) for r in table.collect()), key=str)
    once = similarity_join.without_near_duplicates(docs)
    assert pairs(once) == sorted([(1, a), (None, b), (None, c), (7, d), (7, e), (None, ""), (None, None), (7, leak + " end")], key=str)
    clean = decontamination.without_contaminated(docs, spark.createDataFrame([(1, item)], "item_id int, text string"))
    assert pairs(clean) == sorted(rows[:-2], key=str)


def test_top_scores_are_those_of_brute_force(spark):
    gen = np.random.default_rng(1)
    vectors = gen.normal(0, 0.2, (700, 16)).round(3)
    vectors[100:400] = vectors[7]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1100, [float("nan")] * 16), (1200, [None] * 16), (None, [0.5] * 16)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("score", F.lit("x"))
    found = top_k.top_scores(table, F.col("vec_id") % 100 == 0, shard_rows=150, block_rows=3).collect()
    whole = np.floor(vectors * 1024).astype(int)
    want = set()
    for q in range(0, 700, 100):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)).tolist() if i != q][:10]
        want |= {(q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found} == want
    assert top_k.top_scores(table.limit(0), F.lit(True)).count() == 0
    assert top_k.top_scores(table.where("vec_id in (0, 1)"), F.lit(True)).count() == 2


def test_searches_stop_with_proof_only():
    """Thousands of small searches full of ties, where a visited segment can lie between open ones."""
    draw = np.random.default_rng(1)
    few = [-5, -4, 3, 8]
    for _ in range(4000):
        n, dims = int(draw.integers(60, 200)), int(draw.integers(3, 8))
        values, ids = draw.choice(few, (n, dims)).astype(np.int64), np.arange(n)
        index = top_k.ImpactIndex.build(ids, values, segments=16)
        own, query = int(draw.integers(n)), draw.choice(few, dims).astype(np.int64)
        found, scores = index.search(own, query, 1)
        every = values @ query
        best = [i for i in np.lexsort((ids, -every)) if i != own][:1]
        assert found.tolist() == best and scores.tolist() == every[best].tolist()


def test_queries_visit_the_index_together(monkeypatch):
    """300 queries take a few passes over the postings, not one or more each; values are large enough for floats to round."""
    passes, bounds = [], top_k.ImpactIndex._bounds
    monkeypatch.setattr(top_k.ImpactIndex, "_bounds", lambda *args: passes.append(1) or bounds(*args))
    values = np.random.default_rng(2).integers(-(2**28), 2**28, (600, 40))
    values[300:400] = values[5]
    values[300:400, 0] += np.arange(100)
    ids = np.arange(600)
    found = list(top_k.ImpactIndex.build(ids, values).search_all(ids[:300], values[:300], 10))
    for own, (near, scores) in enumerate(found):
        every = values @ values[own]
        best = [i for i in np.lexsort((ids, -every)).tolist() if i != own][:10]
        assert near.tolist() == best and scores.tolist() == every[best].tolist()
    assert len(found) == 300 and len(passes) <= 6
