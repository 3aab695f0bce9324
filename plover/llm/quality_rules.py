"""Quality rules whose cutoffs carry a guarantee.

Rules reject documents by simple measures, such as the share of repeated words.
How strict a rule may be is learned from labelled documents. For every stratum
of text length, each rule tries cutoffs from lax to strict. An exact binomial test on the
good documents must show that the cutoff rejects at most a stated share of them;
the first cutoff without proof ends the rule's row of tests. Of the proven ones,
the rule takes the cutoff that tells bad documents best from good ones.

As each row of tests stops at its first failure, only the number of rows needs
correction: each is held to the error rate divided by rules times strata.
Measures and verdicts use DataFrame functions alone.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.session import ensure_checkpoint_dir

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """Rejects a document if ``over`` exceeds the cutoff times ``under``; cutoffs go from lax to strict."""

    name: str
    over: str
    under: str
    cutoffs: tuple[float, ...]

    def exceeds(self, cutoff: float) -> Column:
        return F.col(self.over) > F.lit(cutoff) * F.col(self.under)


_SHARES = (0.8, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01)
RULES = (
    Rule("symbols", "n_symbols", "n_words", (2.0, 1.5, 1.0, *_SHARES)),
    Rule("repeated_words", "n_repeat_words", "n_words", _SHARES),
    Rule("duplicate_lines", "n_dup_lines", "n_words", tuple(x / 10 for x in _SHARES)),
    Rule("long_words", "word_chars", "n_words", (15.0, 12.0, 10.0, 9.0, 8.5, 8.0, 7.5, 7.0, 6.75, 6.5, 6.25, 6.0)),
    Rule("short_words", "n_words", "word_chars", tuple(1 / x for x in (1.5, 2.0, 2.5, 3.0, 3.25, 3.5, 3.75, 4.0, 4.25, 4.5))),
)
#: Word counts at which the strata of longer texts begin.
STRATA = (200, 1000)


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with the columns of ``MEASURES``; columns of the same names are replaced.

    Words are runs of characters other than ASCII white space. ``word_chars``
    counts their code points, ``n_symbols`` the characters ``#*$%&|<>`` and
    ``n_dup_lines`` the lines with a word that equal an earlier one.
    ``n_repeat_words`` counts the words in runs of three that occur more than once
    in the text. A null text has none of them.
    """
    get, text = F.get, F.col("text")
    split = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "doc",
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    n = F.size("words")
    hashed = split.select(
        "doc", "n_symbols", n.cast("bigint").alias("n_words"), F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.pow(F.lit(2), F.length(F.bin(n))).cast("bigint").alias("room"),
    )
    # One sorted number for each run of three words: its hash, with the last bits replaced by its position.
    run = lambda i: F.xxhash64(get("hashes", i), get("hashes", i + 1), get("hashes", i + 2))
    sorted_runs = hashed.withColumn(
        "runs", F.sort_array(F.transform(F.slice("hashes", 1, F.greatest(F.size("hashes") - 2, F.lit(0))), lambda _, i: run(i) - F.pmod(run(i), F.col("room")) + i))
    )
    place = lambda x: F.pmod(x, F.col("room"))

    def same(x: Column, y: Column) -> Column:
        i, j = place(x).cast("int"), place(y).cast("int")
        alike = x - i == y - j
        for k in range(3):
            alike = alike & (get("hashes", i + k) == get("hashes", j + k))
        return F.coalesce(alike, F.lit(False))

    repeated = sorted_runs.withColumn(
        "at", F.sort_array(F.transform(F.filter("runs", lambda x, i: same(x, get("runs", i + 1)) | (i > 0) & same(x, get("runs", F.greatest(i - 1, F.lit(0))))), place))
    )
    # A run adds three words, or fewer if the next one begins within it.
    added = F.transform("at", lambda p, i: F.least(F.coalesce(get("at", i + 1) - p, F.lit(3)), F.lit(3)))
    counted = repeated.withColumn("n_repeat_words", F.aggregate(added, F.lit(0).cast("bigint"), lambda a, b: a + b))
    return counted.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in MEASURES], *MEASURES)


def fails_base() -> Column:
    """Whether a measured document is too short or mostly repetition."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def stratum() -> Column:
    """The stratum of a measured document, from 0."""
    return sum((F.col("n_words") >= n).cast("int") for n in STRATA)


def at_most(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials with chance ``p``."""
    if k >= n:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    for i in range(k, -1, -1):
        total += term
        term *= i * (1 - p) / ((n - i + 1) * p)
        if term < total * 1e-17:
            break
    return min(total, 1.0)


def proven_cutoffs(good: list[int], bad: list[int], n_good: int, n_bad: int, risk: float, error: float) -> int | None:
    """The place of the best proven cutoff, from the good and bad documents that each cutoff rejects; None if none helps."""
    best, gain = None, 0.0
    for i, (g, b) in enumerate(zip(good, bad)):
        if at_most(g, n_good, risk) > error:
            break
        if n_bad and b / n_bad - g / n_good > gain:
            best, gain = i, b / n_bad - g / n_good
    return best


def calibrated(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", risk: float = 0.02, error: float = 0.05) -> dict[tuple[int, str], float]:
    """Cutoffs by stratum and rule that together reject at most ``risk`` of the good documents of each stratum.

    All of them hold with probability 1 - ``error``. ``docs`` are measured
    documents; those that fail the base rules don't count. ``labels`` has a
    ``quality`` of 0 or 1; other values, null ids and documents with
    contradicting labels are left out. Rules without a proven cutoff that helps
    are missing in the result, so few labels reject nothing. Only counts for each
    stratum, rule and cutoff come to the Spark driver.
    """
    agreed = (
        labels.where(F.col("quality").isin(0, 1)).groupBy(F.col(id_col).alias("_id")).agg(F.min("quality").alias("_good"), F.max("quality").alias("_z")).where("_good = _z")
    )
    known = docs.where(~fails_base()).join(agreed, F.col(id_col) == F.col("_id")).withColumn("_stratum", stratum())
    rejected = [F.count_if(r.exceeds(c)).alias(f"{r.name}_{i}") for r in RULES for i, c in enumerate(r.cutoffs)]
    rows: dict[int, dict[int, dict]] = defaultdict(dict)
    for row in known.groupBy("_stratum", "_good").agg(F.count("*").alias("n"), *rejected).collect():
        rows[row["_stratum"]][row["_good"]] = row.asDict()
    found = {}
    for place, by_label in rows.items():
        good, bad = by_label.get(1), by_label.get(0)
        if good is None or bad is None:
            continue
        for rule in RULES:
            counts = [[side[f"{rule.name}_{i}"] for i in range(len(rule.cutoffs))] for side in (good, bad)]
            best = proven_cutoffs(*counts, good["n"], bad["n"], risk / len(RULES), error / len(RULES) / (len(STRATA) + 1))
            if best is not None:
                found[place, rule.name] = rule.cutoffs[best]
    return found


def passes(cutoffs: dict[tuple[int, str], float]) -> Column:
    """Whether a measured document passes the base rules and all cutoffs of its stratum."""
    rejected = fails_base()
    for rule in RULES:
        for (place, name), cutoff in sorted(cutoffs.items()):
            if name == rule.name:
                rejected = rejected | (stratum() == place) & rule.exceeds(cutoff)
    return ~rejected


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, whether it fails the base rules, and whether it is kept.

    The measures are written once to the checkpoint folder and serve both the
    calibration and the verdicts.
    """
    ensure_checkpoint_dir(spark)
    docs = measured(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")).drop("text").checkpoint()
    cutoffs = calibrated(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.select("doc_id", *MEASURES, fails_base().alias("base_failed"), passes(cutoffs).alias("kept"))
