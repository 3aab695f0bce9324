"""How far the word use of a source departs from the other sources of its language.

Every source has a probability for each term of its language, which depends only
on how often the term occurs there: on its count level. A column for each source
and level marks the terms at that level. The product of these columns' matrix
with its own transpose is the table of how many terms are at level a in one source
and at level b in another, for all pairs of sources at once. The divergence of a
pair is then the price of each pair of levels times its number of terms.

The product is taken in blocks of terms and tiles of sources, each in a task of
its own. Terms of similar frequency share blocks, as they have few levels.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.llm.joins import if_small
from plover.session import ensure_checkpoint_dir

#: Byte by byte: A-Z become small, other ASCII characters than letters become spaces, the rest stays.
TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A else 32 for b in range(256))
#: Probabilities are whole numbers of parts in so many.
PARTS = 1_000_000_000
#: Sources in a tile.
TILE = 64


def _pieces(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """A text of spaces and terms in pieces of about ``size`` bytes, cut at spaces."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + size)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def _count_terms(batches: Iterator[pd.DataFrame], limit: int = 300_000) -> Iterator[pd.DataFrame]:
    """Counts of terms, and of documents with them, per language and source; a null term counts documents.

    Partial counts leave whenever more than ``limit`` are held.
    """
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def flush() -> Iterator[pd.DataFrame]:
        rows = ((*group, term, n[term], docs) for group, (n, in_docs) in counts.items() for term, docs in in_docs.items())
        while some := list(islice(rows, 50_000)):
            yield pd.DataFrame(some, columns=["lang", "source", "term", "n", "docs"])
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            n, in_docs = counts.setdefault((lang, source), (Counter(), Counter()))
            seen = {None}
            for piece in _pieces(text.translate(TERM_BYTES)):
                terms = piece.split()
                n.update(terms)
                seen.update(terms)
            in_docs.update(seen)
        if sum(len(in_docs) for _, in_docs in counts.values()) > limit:
            yield from flush()
    yield from flush()


def probability(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in whole parts of ``PARTS``; exact for counts of any size."""
    share = F.call_function("div", F.lit(PARTS).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)"), (total + terms).cast("decimal(20,0)"))
    return F.when(terms > 0, 1 + share)


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squared difference of two probabilities over the second, rounded down."""
    return (p - q) ** 2 // q


def _price_block(terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Summed prices of a block's terms for all ordered pairs of sources between two tiles, or within one.

    ``groups`` has the sources with the level of absent terms and the number of
    terms in the block; ``terms`` has the levels of those that occur.
    """
    row, names = pd.factorize(terms["term"])
    level = np.tile(groups["absent"].to_numpy(np.int64), (len(names) + 1, 1))
    level[row, pd.Index(groups["source"]).get_indexer(terms["source"])] = terms["p"]
    times = np.ones(len(level), np.float32)
    times[-1] = groups["block_terms"].iat[0] - len(names)  # terms that occur in neither tile
    found = [np.unique(column, return_inverse=True) for column in level.T]
    levels, starts = np.concatenate([u for u, _ in found]), np.cumsum([0, *(len(u) for u, _ in found)])
    marks = np.zeros((len(level), len(levels)), np.float32)  # sums of marks stay below 2 to the 24, so they are exact
    for (_, at), start in zip(found, starts):
        marks[np.arange(len(level)), start + at] = 1
    weighted = marks * times[:, None]
    within = groups["a"].iat[0] == groups["b"].iat[0]
    sources, tile, out = groups["source"].to_numpy(), groups["tile"].to_numpy(), []
    for g in range(len(groups)):
        own = slice(starts[g], starts[g + 1])
        joint = (marks[:, own].T @ weighted).astype(np.int64)
        values = np.add.reduceat((joint * price(levels[own, None], levels[None])).sum(0), starts[:-1])
        others = (np.arange(len(groups)) != g) & ((tile != tile[g]) | within)
        out.append(pd.DataFrame({"source": sources[g], "item": sources[others], "value": values[others]}))
    return pd.concat(out).assign(lang=groups["lang"].iat[0])


def divergences(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Divergence of each source from the others of its language, and the terms that set it apart.

    A language keeps the terms that occur in at least ``min_docs`` of its
    documents. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank``. Rows of part ``pair`` compare a source with every other one,
    those of part ``term`` list up to ``top_terms`` terms that are more common
    in the source than in its language. Ranks go by value, ties to the item that
    is first in byte order. Null texts, languages and sources count as
    empty strings. A source without kept terms still takes part; in a language
    without kept terms all divergences are 0. Rows that repeat a document count each time.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = (
        filled.withColumn("text", F.col("text").cast("binary"))
        .mapInPandas(_count_terms, "lang string, source string, term binary, n bigint, docs bigint")
        .groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).checkpoint()
    )
    terms = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs"), F.min("source").alias("first")).where(F.col("docs") >= min_docs)
    # One row of each term is marked as its first, so that later sums count terms without gathering them.
    kept = counts.drop("docs").join(terms.drop("docs"), ["lang", "term"]).withColumn("first", (F.col("source") == F.col("first")).cast("int")).checkpoint()

    langs = kept.groupBy("lang").agg(F.sum("first").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (
        counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"]).checkpoint()
    )
    priced = kept.join(groups, ["lang", "source"]).withColumn("p", probability(F.col("n"), F.col("total"), F.col("terms")))
    apart = priced.withColumn("q", probability(F.col("in_lang"), F.col("lang_total"), F.col("terms"))).where("p > q")
    by_term = apart.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    by_pair = _pair_values(priced, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return by_term.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms).unionByName(by_pair.withColumn("rank", F.row_number().over(best)))


def _pair_values(priced: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value`` for all ordered pairs of sources of a language."""
    # Twice as frequent terms have up to twice as many levels, so fewer of them share a block.
    banded = priced.withColumn("band", F.length(F.bin("in_lang")))
    in_block = F.greatest(F.lit(32), F.lit(1 << 14) / F.pow(F.lit(2), F.col("band")))
    bands = banded.groupBy("lang", "band").agg(F.sum("first").alias("n")).select("lang", "band", F.ceil(F.col("n") / in_block).alias("blocks"))
    blocked = banded.join(if_small(bands), ["lang", "band"]).withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks")))
    blocks = blocked.groupBy("lang", "band", "block").agg(F.sum("first").alias("block_terms"))

    tiles = groups.groupBy("lang").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("source"), F.col("tiles")).cast("int")
    # A source meets every tile once, its own included; the smaller tile is named first.
    meets = F.explode(F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(F.least(t, "tile").alias("a"), F.greatest(t, "tile").alias("b")))).alias("tiles")
    key = ["lang", "band", "block", "a", "b"]
    left = blocked.join(tiles, "lang").withColumn("tile", tile).select("lang", "band", "block", "source", "term", "p", meets).select("*", "tiles.*").drop("tiles")
    right = (
        groups.join(tiles, "lang").withColumn("tile", tile).withColumn("absent", probability(F.lit(0), F.col("total"), F.col("terms")))
        .join(blocks, "lang").select("lang", "band", "block", "source", "tile", "absent", "block_terms", meets).select("*", "tiles.*").drop("tiles")
    )
    right = right.toDF(*right.columns)  # columns of its own, as both sides come from the same tables
    parts = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(_price_block, "lang string, source string, item string, value bigint")
    wordless = groups.where("terms = 0").select("lang", "source")
    zero = wordless.join(wordless.withColumnRenamed("source", "item"), "lang").where("source <> item").withColumn("value", F.lit(0).cast("bigint"))
    return parts.unionByName(zero).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence between all sources of each language of the documents."""
    return divergences(spark.read.parquet(f"{data_dir}/documents.parquet"))
