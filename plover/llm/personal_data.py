"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict formats are always reported. Beyond them, generators with high recall
propose further spans, such as phone numbers without a country code or
addresses spelled with "at" and "dot". Boosted trees judge each proposal by its
format and the words before it, and a threshold calibrated for each kind
selects those to report. Scoring uses DataFrame functions alone.

The trees are fitted on made-up sentences that this module builds from a list of
formats and contexts, passed through the same generators.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm import boosting

KINDS = ("email", "ip", "card", "phone")
#: So many matches of a text are gathered at a time.
PORTION = 256
SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"

# Possessive quantifiers and the conditions on a match's start change no match; they keep the search linear on long runs.
_NAME = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
STRICT = {
    "email": _NAME + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",  # shorter runs of digits could never be valid
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSED = {
    "email": _NAME + r" ?(?:@|[\[({]at[\])}]|(?<= )at(?= )) ?[A-Za-z0-9-]++(?:(?: ?[\[({]dot[\])}] ?| dot |\.)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ ._/-]{1,3}[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9+/.-])(?:\([0-9]{2,5}\)|[0-9]{2,5})[ ./-]{0,2}[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9/-])",
}
#: A cheap test that every text with a match passes.
NEEDS = {"email": "@| at |[\\[({]at[\\])}]", "ip": "[0-9][.:]|[A-Fa-f]:", "card": "[0-9]", "phone": "[0-9]"}


def located(text: Column, pattern: str, kind: str) -> Column:
    """Matches of a pattern with their positions in code points, end exclusive.

    The text between matches has as many pieces as there are matches, plus one,
    so running sums of both give the positions.
    """
    pieces = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )
    none, zero = F.array().cast(SPANS), F.lit(0).cast("bigint")

    def add(so_far: Column, piece: Column) -> Column:
        begin = so_far["at"] + F.coalesce(piece["gap"], F.lit(0))
        end = begin + F.coalesce(F.length(piece["value"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(piece["value"].isNotNull(), F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"]).alias("spans"))

    def add_portion(so_far: Column, portion: Column) -> Column:
        inner = F.aggregate(portion, F.struct(so_far["at"].alias("at"), none.alias("spans")), add)
        return F.transform(F.array(inner), lambda x: F.struct(x["at"].alias("at"), F.concat(so_far["portions"], F.array(x["spans"])).alias("portions")))[0]

    # Adding to an array copies it, so spans are gathered in portions. Outer lambdas name arrays, so that they are computed once.
    starts = lambda ps: F.sequence(F.lit(1), F.size(ps), F.lit(PORTION))
    portions = F.transform(F.array(pieces), lambda ps: F.transform(starts(ps), lambda i: F.slice(ps, i, F.lit(PORTION))))[0]
    start = F.struct(zero.alias("at"), F.array().cast(f"array<{SPANS}>").alias("portions"))
    found = F.aggregate(portions, start, add_portion, lambda x: F.flatten(x["portions"]))
    return F.when(text.rlike(NEEDS[kind]) & text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = F.transform(
        F.split(F.reverse(number), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5).cast("int")),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def valid(span: Column) -> Column:
    """Whether a strict match keeps to the limits of its kind."""
    number = digits(span["value"])
    parts = F.transform(F.split(span["value"], r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
    return (
        F.when(span["kind"] == "ip", F.forall(parts, lambda p: (F.length(p) < 3) | (F.length(p) == 3) & (p <= "255")))
        .when(span["kind"] == "card", F.when(F.length(number).between(16, 19), luhn(number)).otherwise(False))
        .when(span["kind"] == "phone", F.length(number).between(8, 15))
        .otherwise(True)
    )


def strict_spans(text: Column) -> Column:
    """All valid strict matches, by kind as listed in ``KINDS``, then position."""
    return F.concat(*[F.filter(located(text, STRICT[k], k), valid) for k in KINDS])


def in_chunks(text: Column, use) -> Column:
    """What ``use`` makes of the text cut into up to 256 chunks: a struct of their ``width`` and ``texts``.

    Finding a place in a text takes a walk from its start, so work on many spans goes by chunks.
    """
    width = F.greatest(F.ceil((F.length(text) + 1) / 256), F.lit(512)).cast("int")
    cut_at = lambda w: F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / w).cast("int")), lambda i: F.substring(text, i * w + 1, w))
    chunks = F.transform(F.array(width), lambda w: F.struct(w.alias("width"), cut_at(w).alias("texts")))
    return F.transform(chunks, use)[0]


def overlapped(parts: Column, width: Column, start: Column, end: Column) -> Column:
    """Those of the ``parts``, one for each chunk, that the characters from ``start`` to before ``end`` touch."""
    first = F.floor(start / width).cast("int")
    return F.slice(parts, first + 1, F.floor(end / width).cast("int") - first + 1)


def cut(chunks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to before ``end`` of a text in chunks."""
    width = chunks["width"]
    return F.substring(F.array_join(overlapped(chunks["texts"], width, start, end), ""), (start % width).cast("int") + 1, (end - start).cast("int"))


def proposals(text: Column, strict: Column) -> Column:
    """Proposed spans that overlap no strict one, with their features."""
    found = F.concat(*[located(text, PROPOSED[k], k) for k in KINDS])
    meets = lambda s, start, end: (s["start"] < end) & (start < s["end"])

    def judged(chunks: Column) -> Column:
        width = chunks["width"]
        taken = F.transform(chunks["texts"], lambda _, i: F.filter(strict, lambda t: meets(t, i * width, (i + 1) * width)))
        free = lambda near: lambda s: ~F.exists(overlapped(near, width, s["start"], s["end"]), lambda spans: F.exists(spans, lambda t: meets(t, s["start"], s["end"])))
        kept = F.transform(F.array(taken), lambda near: F.filter(found, free(near)))[0]
        before = lambda s: F.lower(cut(chunks, F.greatest(s["start"] - 24, F.lit(0)), s["start"]))
        return F.transform(kept, lambda s: F.struct(s.alias("span"), F.transform(F.array(before(s)), lambda words: features(words, s))[0].alias("features")))

    return in_chunks(text, judged)


#: Words before a span that speak for or against its kind.
SPEAKS_FOR = {
    "email": "mail|contact|write|reach|address|send", "ip": "ip|host|server|address|login|from",
    "card": "card|visa|master|credit|payment|pay|paid|account", "phone": "phone|call|tel|mobile|cell|fax|ring|dial|contact|text|whatsapp",
}
SPEAKS_AGAINST = "order|invoice|isbn|version|date|serial|ticket|page|total|id|no\\.|nr|price|part|look|meet|code|ref"


def features(before: Column, span: Column) -> Column:
    """Integer features of a span's format and of the lower-case text ``before`` it."""
    value = span["value"]
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("int")
    number, supports = digits(value), F.lit(False)
    for kind, words in SPEAKS_FOR.items():
        supports = supports | (span["kind"] == kind) & before.rlike(rf"\b(?:{words})")
    return F.struct(
        F.length(number).alias("digits"),
        F.length(F.regexp_replace(value, r"[^ ./()_-]", "")).alias("separators"),
        flag(value.contains("(")).alias("bracket"),
        flag(value.rlike(r"[\[({]at[\])}]|@")).alias("marked_at"),
        flag(value.rlike(r"dot")).alias("spelled_dot"),
        flag(value.rlike(r"\.(?:com|org|net|edu|gov|io|info|de|fr|es|uk|eu)$|dot[\])}]? ?[a-z]{2,4}$")).alias("known_ending"),
        flag(value.rlike(r"^(?:19|20)[0-9]{2}[ ./-]")).alias("like_date"),
        flag(F.when(span["kind"] == "card", luhn(number))).alias("luhn"),
        flag(supports).alias("supports"),
        flag(before.rlike(rf"\b(?:{SPEAKS_AGAINST})")).alias("opposes"),
    )


def made_up_examples(count: int, seed: int) -> list[tuple[str, str, int]]:
    """Sentences, each with the kind it is about and whether it holds such data. All of it is invented."""
    rng = random.Random(seed)
    n = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    word = lambda: "".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(3, 8)))
    ending = lambda: rng.choice(["com", "org", "net", "de", "fr", "es"])

    def card(good: bool) -> str:
        body = n(15)
        total = sum((2 * int(d)) % 10 + int(d) // 5 if i % 2 == 0 else int(d) for i, d in enumerate(reversed(body)))
        last = (-total) % 10 if good else (-total + rng.randint(1, 9)) % 10
        whole, gap = body + str(last), rng.choice([".", "/", " - ", "_", "  "])
        return gap.join(whole[i : i + 4] for i in range(0, 16, 4))

    yes = {
        "email": [lambda: f"{word()} [at] {word()} [dot] {ending()}", lambda: f"{word()}(at){word()}.{ending()}", lambda: f"{word()} at {word()} dot {ending()}",
                  lambda: f"{word()} @ {word()}.{ending()}"],
        "ip": [lambda: ":".join(f"{rng.randrange(65536):x}" for _ in range(8))],
        "card": [lambda: card(True)],
        "phone": [lambda: f"({n(3)}) {n(3)}-{n(4)}", lambda: f"({n(3)}) {n(3)} {n(4)}"],
    }
    no = {
        "email": [lambda: f"{word()} at {word()}.{word()}", lambda: f"{word()} at {word()}.{word()} {word()}"],
        "ip": [lambda: ":".join(n(1) for _ in range(8))],
        "card": [lambda: card(False)],
        "phone": [lambda: f"{rng.choice(['19', '20'])}{n(2)}-{n(4)}-{n(3)}", lambda: n(10), lambda: n(8), lambda: f"{n(3)} {n(3)} {n(4)}", lambda: f"{n(3)}.{n(3)}.{n(3)}", lambda: f"{n(3)}-{n(3)}-{n(4)}"],
    }
    good = {"email": ["mail me:", "contact", "write to"], "ip": ["server", "host"], "card": ["card", "paid with visa"], "phone": ["phone", "call", "tel.", "mobile"]}
    bad = ["order", "invoice", "serial", "isbn", "ticket"]
    out = []
    for _ in range(count):
        for kind in KINDS:
            plain = f"{word()} {word()}"
            out.append((f"{rng.choice([*good[kind], plain, plain])} {rng.choice(yes[kind])()} {word()}", kind, 1))
            out.append((f"{rng.choice([*bad, plain, plain])} {rng.choice(no[kind])()} {word()}", kind, 0))
            if kind == "phone":  # digit groups without a bracket count only where the words before them say so
                out.append((f"{rng.choice(good[kind])} {n(3)}{rng.choice(' -.')}{n(3)}{rng.choice(' -.')}{n(4)} {word()}", kind, 1))
    return out


def train(spark: SparkSession, count: int = 150, precision: float = 0.99, seed: int = 11) -> dict[str, tuple[boosting.BoostedTrees, float]]:
    """For each kind the trees and the lowest log odds at which proposals reach ``precision`` on examples kept aside."""
    rows = spark.createDataFrame(made_up_examples(count, seed), "text string, about string, label int")
    seen = (
        rows.select("about", "label", F.explode(proposals(F.col("text"), strict_spans(F.col("text")))).alias("p"))
        .where(F.col("p.span.kind") == F.col("about")).select("about", "label", "p.features").collect()
    )
    models = {}
    for kind in KINDS:
        own = [(r["features"].asDict(), r["label"]) for r in seen if r["about"] == kind]
        aside = len(own) // 3
        learned, _ = boosting.fit(*map(list, zip(*own[aside:])))
        check = spark.createDataFrame([(*f.values(), y) for f, y in own[:aside]], ", ".join(f"{k} int" for k in [*own[0][0], "label"]))
        scored = check.select(learned.margin(F.struct("*")).alias("m"), "label").collect()
        margins, labels = np.array([r["m"] for r in scored]), np.array([r["label"] for r in scored])
        enough = [m for m in np.unique(margins) if labels[margins >= m].mean() >= precision]
        models[kind] = (learned, float(enough[0]) if enough else float("inf"))
    return models


def all_spans(text: Column, strict: Column, models: dict[str, tuple[boosting.BoostedTrees, float]]) -> Column:
    """Strict spans and selected proposals, by kind, then position."""
    def selected(p: Column) -> Column:
        keep = F.lit(False)
        for kind, (trees, threshold) in models.items():
            keep = F.when(p["span"]["kind"] == kind, trees.margin(p["features"]) >= threshold).otherwise(keep)
        return keep

    added = F.transform(F.filter(proposals(text, strict), selected), lambda p: p["span"])
    both = F.concat(strict, added)
    return F.concat(*[F.array_sort(of_kind(both, k)) for k in KINDS])


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def find_personal_data(docs: DataFrame, text_col: str = "text", strict_col: str = "strict_spans", spans_col: str = "spans") -> DataFrame:
    """The documents with two more columns: the strict spans, and all spans.

    A span is a struct of ``kind``, ``start``, ``end`` (code points, end
    exclusive) and ``value``. A null text has no spans. Columns of the same
    names are replaced.
    """
    models = train(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    with_strict = docs.withColumn(strict_col, strict_spans(text))
    return with_strict.withColumn(spans_col, all_spans(text, F.col(strict_col), models))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in square brackets; of overlapping spans the first one counts."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    none = F.array().cast("array<string>")

    def joined(chunks: Column) -> Column:
        def step(so_far: Column, s: Column) -> Column:
            piece = F.concat(so_far["done"], cut(chunks, so_far["at"], s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
            inside = s["start"] < so_far["at"]
            return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), F.when(inside, so_far["done"]).otherwise(piece).alias("done"))

        def add_portion(so_far: Column, portion: Column) -> Column:
            inner = F.aggregate(portion, F.struct(so_far["at"].alias("at"), F.lit("").alias("done")), step)
            return F.transform(F.array(inner), lambda x: F.struct(x["at"].alias("at"), F.concat(so_far["parts"], F.array(x["done"])).alias("parts")))[0]

        portions = F.transform(F.array(ordered), lambda o: F.transform(F.sequence(F.lit(1), F.size(o), F.lit(PORTION)), lambda i: F.slice(o, i, F.lit(PORTION))))[0]
        start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("parts"))
        return F.aggregate(portions, start, add_portion, lambda x: F.concat(F.array_join(x["parts"], ""), cut(chunks, x["at"], F.length(text).cast("bigint"))))

    return F.when(F.size(spans) > 0, in_chunks(text, joined)).otherwise(text)


def redacted(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with all personal data in their texts replaced; null texts stay null."""
    found = find_personal_data(docs, text_col, "_strict_spans", "_spans")
    return found.withColumn(text_col, redact(F.col(text_col), F.col("_spans"))).drop("_strict_spans", "_spans")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document.

    Returns one row per document row: ``doc_id``, the number of strict spans of
    each kind (``n_email``, ``n_ip``, ``n_card``, ``n_phone``), the SHA-256 of
    their list, and ``spans``, the list with the selected proposals.
    """
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    counts = [F.size(of_kind(F.col("strict_spans"), k)).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("strict_spans")), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
