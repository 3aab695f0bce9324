"""Quality rules, vector codes and source divergence against brute force. All rows are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from plover.llm import code_compression, quality_rules, source_divergence

rng = random.Random(9)
WORDS = ["".join(rng.choice("abcdeéßAB") for _ in range(rng.randint(1, 6))) for _ in range(60)]
ODD_TEXTS = [None, "", " \t\n", "one", "a b c", "a b c a b c", "x x x x", "# $\n#\n# $\n\n\n", "a b c d\r\na b c d\r\nE", "a b\x0bc\x0ca b c"]


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = list(zip(words, words[1:], words[2:]))
    times, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if times[run] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measures_of_texts(spark):
    texts = ODD_TEXTS + [rng.choice(" \n").join(rng.choices(WORDS[: rng.choice([3, 60])], k=rng.randint(1, 400))) for _ in range(60)] + [" ".join(rng.choices(WORDS, k=100_000))]
    docs = spark.createDataFrame([(i if i else None, t, "x", -1) for i, t in enumerate(texts)], "doc_id long, text string, words string, n_words int")
    got = quality_rules.measured(docs)
    assert got.columns == ["doc_id", "text", "words", *quality_rules.MEASURES]
    assert sorted((r.doc_id or 0, *r[3:]) for r in got.collect()) == [(i, *measures(t)) for i, t in enumerate(texts)]
    assert quality_rules.measured(docs.limit(0)).count() == 0


def test_binomial_bound_and_choice_of_cutoffs():
    assert quality_rules.at_most(1, 3, 0.5) == pytest.approx(0.5)
    assert quality_rules.at_most(0, 300, 0.01) == pytest.approx(0.99**300)
    assert quality_rules.at_most(5, 5, 0.1) == 1
    # The third cutoff would tell most apart, but the second has no proof and ends the tests.
    assert quality_rules.proven_cutoffs([0, 90, 0], [5, 50, 100], 1000, 100, risk=0.01, error=0.01) == 0
    assert quality_rules.proven_cutoffs([0, 0, 1], [5, 50, 50], 1000, 100, risk=0.01, error=0.01) == 1
    assert quality_rules.proven_cutoffs([0], [5], 100, 100, risk=0.01, error=0.01) is None


def test_calibrated_rules_keep_good_documents(spark):
    def doc(i, good):
        words = rng.choices(["".join(p) for p in zip("abcdefgh" * 9, "ijklmno" * 9)], k=60)
        return i, 60, 300, 0 if good else rng.randint(20, 90), 0, 0, " ".join(words)

    rows = [doc(i, i % 4 > 0) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(8000)] + [(None, 0), (1, 0), (2, None), (3, 7)], "doc_id long, quality int")
    cutoffs = quality_rules.calibrated(docs, labels)
    assert set(cutoffs) == {(0, "symbols")}
    kept = {r.doc_id for r in docs.where(quality_rules.passes(cutoffs)).collect()}
    assert all((i in kept) == (i % 4 > 0) for i in range(8000))
    assert quality_rules.calibrated(docs, labels.limit(0)) == {}
    assert docs.where(quality_rules.passes({})).count() == 8000


def test_rules_of_a_folder(spark, small_dir):
    got = quality_rules.document_rules(spark, small_dir)
    assert got.columns == ["doc_id", *quality_rules.MEASURES, "base_failed", "kept"]
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in got.collect():
        n, repeated = measures(docs.pop(r.doc_id))[::4]
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n) and not (r.base_failed and r.kept)
    assert not docs


def full_search(points, entries):
    away = ((points[:, None] - entries[None]) ** 2).sum(2)
    return away.argmin(1), away.min(1)


def test_nearest_entries_from_any_ball():
    draw = np.random.default_rng(4)
    for spread in (1, 3, 50):  # small spreads give ties and repeated entries
        for _ in range(60):
            points, entries = draw.integers(-spread, spread + 1, (40, 3)), draw.integers(-spread, spread + 1, (7, 3))
            got = code_compression.nearest_entries(points, draw.integers(0, 7, 40), entries)
            assert all(np.array_equal(a, b) for a, b in zip(got, full_search(points, entries)))


def test_codes_and_codebooks(spark):
    draw = np.random.default_rng(5)
    vectors = [draw.normal(size=10).round(1).tolist() for _ in range(300)] + [[1.0] * 10] * 40
    odd = [None, [1.0, None], [float("nan")] * 10, [float("inf")] * 10, [0.5, 1e30], []]
    rows = [(i if i != 7 else None, v, i % 3 or None, "x") for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, codes string").repartition(5)
    codes, books = code_compression.compressed(table, parts=4, entries=5, rounds=3, scale=16)

    kept = [(i, np.pad(np.clip(np.floor(np.array(v) * 16), -code_compression.LARGEST, code_compression.LARGEST), (0, 12 - len(v))), label)
            for i, v, label, _ in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0))
    points = np.array([v for _, v, _ in kept]).astype(np.int64).reshape(len(kept), 4, 3)
    want = points[:5].transpose(1, 0, 2).copy()
    for _ in range(3):
        for j in range(4):
            at, _ = full_search(points[:, j], want[j])
            for k in set(at.tolist()):
                want[j, k] = points[at == k, j].sum(0) // (at == k).sum()
    assert np.array_equal(books, want)
    found = [full_search(points[:, j], want[j]) for j in range(4)]
    expected = [(i, label, bytes(int(at[n]) for at, _ in found), sum(int(d[n]) for _, d in found)) for n, (i, _, label) in enumerate(kept)]
    order = lambda r: (r[0] is None, r[0] or 0)
    assert sorted([(r.vec_id, r.label, bytes(r.codes), r.error) for r in codes.collect()], key=order) == sorted(expected, key=order)
    assert code_compression.compressed(table.limit(0))[0].count() == 0
    assert code_compression.compressed(table.where("vec_id < 3"))[1].shape == (8, 3, 2)


def test_codes_of_a_folder(spark, small_dir):
    got = code_compression.embedding_codes(spark, small_dir).toPandas()
    assert list(got.columns) == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert len(got) == spark.read.parquet(f"{small_dir}/embeddings.parquet").count()
    assert got["code"].str.fullmatch("(0[0-9a-f]){8}").all() and got["codebooks_sha256"].nunique() == 1
    assert got.drop_duplicates("label_error")["label_error"].sum() == got["error"].sum()


def divergence_rows(docs, top=200):
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(small))
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    out = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in in_docs[lang].items() if n >= 3]
        sources = [s for la, s in counts if la == lang]

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (total + len(kept)) for t in kept}

        p, q = {s: shares(counts[lang, s]) for s in sources}, shares(sum((counts[lang, s] for s in sources), Counter()))
        f = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pairs = [(sum(f(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(f(p[s][t], q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(out)


@pytest.mark.parametrize("tile", [64, 3])
def test_divergence_of_sources(spark, monkeypatch, tile):
    monkeypatch.setattr(source_divergence, "TILE", tile)
    docs = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "cé", "d", "e", "f", "g", None]), " ".join(rng.choices(WORDS, k=rng.randint(0, 60)))) for _ in range(150)]
    docs += [("xx", s, t) for s, t in (("a", "one two"), ("b", None), ("c", "12 $"))] + [("en", f"s{i}", t) for i, t in enumerate(ODD_TEXTS)] + docs[:20]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "lang string, source string, text string, term string, n int")
    got = source_divergence.divergences(table, top_terms=5)
    assert sorted(map(tuple, got.collect())) == divergence_rows(docs, 5)
    assert source_divergence.divergences(table.limit(0)).count() == 0


def test_long_texts_are_counted_in_pieces():
    text = b"ab cd " * 50_000 + b"e" * 3000
    pieces = list(source_divergence._pieces(text, 1000))
    assert b"".join(pieces) == text and [t for p in pieces for t in p.split()] == text.split()
