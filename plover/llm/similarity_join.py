"""Join of documents whose sets of word shingles are similar, by chosen paths.

A run splits the sets by one sampled shingle each: the smallest of the set under
a hash function of the run, which two sets share with a probability equal to
their Jaccard similarity. Large buckets are split once more in the same way;
the members of a bucket are compared with each other. The number of runs follows
from the share of links that must be found. Buckets that stay large are
compared in tiles of bounded size, so none is ever cut.

A pair that meets in several runs counts in the first one only. Every tile
reports one row per set, with its number of links and a representative of the
sets it is linked to, never the pairs themselves.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.components import components
from plover.llm.joins import if_small, text_key
from plover.llm.shingles import mix, shingle_set

SMALL = 64
TILE = 256
LEVELS = 2


def runs_needed(similarity: float, recall: float) -> int:
    """Runs after which a pair of just the wanted similarity has met with probability ``recall``, even if every bucket is split."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**LEVELS))


def sampled(shingles: np.ndarray, runs: int) -> np.ndarray:
    """For every run and level the smallest hash of the set."""
    seeds = mix(np.arange(1, runs * LEVELS + 1, dtype=np.uint64))
    return np.array([((shingles ^ s) * (s | np.uint64(1))).min() for s in seeds], np.uint64).view(np.int64)


def sketches(docs: DataFrame, words: int, runs: int) -> DataFrame:
    """``doc_id``, ``text_key``, the fingerprint ``key`` of its set, and the sampled shingles; the last two null if it has no words."""

    @F.pandas_udf("key binary, tokens array<bigint>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            s = shingle_set(text, words)
            rows.append((hashlib.blake2b(s.tobytes(), digest_size=16).digest(), sampled(s, runs)) if len(s) else (None, None))
        return pd.DataFrame(rows, columns=["key", "tokens"])

    return docs.select("doc_id", text_key(F.col("text")).alias("text_key"), sketch("text").alias("s")).select("doc_id", "text_key", "s.key", "s.tokens")


def place() -> Column:
    """Order of the rows of a class: by id, rows without one last, then by text."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")


def buckets(sets: DataFrame, runs: int) -> DataFrame:
    """``key``, ``run``, ``leaf`` and the leaf's ``size``: the bucket in which a set ends in a run, unless it is alone there."""
    token = lambda level: F.element_at("tokens", (F.col("run") * LEVELS + level + 1).cast("int"))
    paths = (
        sets.select("key", "tokens", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
        .select("key", "run", F.xxhash64("run", token(0)).alias("leaf"), token(1).alias("next"))
    )
    shared = lambda rows: rows.join(rows.groupBy("leaf").agg(F.count("*").alias("size")).where("size > 1"), "leaf")
    first = shared(paths).checkpoint()
    second = shared(first.where(F.col("size") > SMALL).select("key", "run", F.xxhash64("leaf", "next").alias("leaf")))
    return first.where(F.col("size") <= SMALL).select("key", "run", "leaf", "size").unionByName(second.select("key", "run", "leaf", "size"))


def tiles(leaves: DataFrame) -> DataFrame:
    """Adds ``tile`` and ``side``: members of a large leaf are dealt into blocks, and each pair of blocks is one tile."""
    blocks = F.ceil(F.col("size") / TILE).cast("int")
    return (
        leaves.withColumn("block", F.pmod(F.xxhash64("key"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("tile", F.xxhash64("leaf", F.least("block", "other"), F.greatest("block", "other")))
        .withColumn("side", F.signum(F.col("other") - F.col("block")).cast("int"))
        .drop("block", "other", "size")
    )


def whole_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches sorted by tile, cut anew so that no tile is divided."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = int(np.searchsorted(rows["tile"].to_numpy(), rows["tile"].iloc[-1])) if len(rows) else 0
        if last:
            yield rows.iloc[:last]
        rest = rows.iloc[last:]
    if rest is not None and len(rest):
        yield rest


def met_here(rows: pd.DataFrame, least_equal: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs to compare: in one tile, on its two sides or in one block, in no common leaf of an earlier run, and with enough equal samples."""
    tile, side, run = (rows[c].to_numpy() for c in ("tile", "side", "run"))
    tokens, leaves = np.stack(rows["tokens"].to_numpy()), np.stack(rows["leaves"].to_numpy())
    earlier = np.arange(leaves.shape[1])[None, :] < run[:, None]
    for shift in range(1, len(rows)):
        a = np.flatnonzero(tile[:-shift] == tile[shift:])
        if not len(a):
            return
        a = a[side[a] + side[a + shift] == 0]
        b = a + shift
        known = ((leaves[a] == leaves[b]) & (leaves[a] != 0) & earlier[a]).any(1)
        fits = ~known & ((tokens[a] == tokens[b]).sum(1) >= least_equal)
        yield a[fits], b[fits]


def linked(rows: pd.DataFrame, similarity: float, least_equal: int) -> pd.DataFrame:
    """Per row the number of linked documents, and the key of the first row that it is connected with."""
    sets, copies = rows["shingles"].to_numpy(), rows["copies"].to_numpy()
    links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for firsts, seconds in met_here(rows, least_equal):
        for a, b in zip(firsts.tolist(), seconds.tolist()):
            x, y = sets[a], sets[b]
            if min(len(x), len(y)) < similarity * max(len(x), len(y)):
                continue
            merged = np.sort(np.concatenate([x, y]), kind="stable")
            common = np.count_nonzero(merged[1:] == merged[:-1])
            if common >= similarity * (len(merged) - common) - 1e-9:
                links[a] += copies[b]
                links[b] += copies[a]
                i, j = top(a), top(b)
                root[max(i, j)] = min(i, j)
    keys = rows["key"].to_numpy()
    found = pd.DataFrame({"key": keys, "links": links, "root": keys[[top(i) for i in range(len(rows))]]})
    return found[links > 0]


def similar_documents(
    docs: DataFrame, similarity: float = 0.8, words: int = 5, recall: float = 0.9999, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document row: ``doc_id``, ``class_id`` and ``n_links``.

    Documents are linked if the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``similarity``; a shorter text is one
    shingle. Words are runs of letters and digits, lower-cased. ``n_links``
    counts the other rows a document is linked to, exact copies included, and
    ``class_id`` is the smallest id of all documents connected by links. A text
    without words (null or empty) has no link and its own id as class. Other
    columns are ignored.
    """
    return classified(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), similarity, words, recall).select("doc_id", "class_id", "n_links")


def classified(docs: DataFrame, similarity: float, words: int, recall: float = 0.9999) -> DataFrame:
    """The rows of ``similar_documents`` with ``text_key``, and ``first``: whether no row of the class comes before this one."""
    runs = runs_needed(similarity, recall)
    # A pair at the limit has fewer equal samples than this about once in 100,000 times.
    least_equal = math.floor(runs * LEVELS * similarity - 4.5 * math.sqrt(runs * LEVELS * similarity * (1 - similarity)))
    sketched = sketches(docs, words, runs).checkpoint()
    sets = (
        sketched.where("key is not null").groupBy("key")
        .agg(F.count("*").alias("copies"), F.min(place()).alias("first"), F.any_value("tokens").alias("tokens"))
        .withColumn("first_id", F.col("first.doc_id")).checkpoint()
    )
    leaves = buckets(sets, runs).checkpoint()
    paths = leaves.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("run", "leaf"))).alias("leaf_of"))
    known = sets.join(paths, "key").select(
        "key", "copies", "first_id", "tokens",
        F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(F.try_element_at("leaf_of", r), F.lit(0))).alias("leaves"),
    ).checkpoint()

    def promising(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_tiles(batches):
            hit = np.zeros(len(rows), bool)
            for a, b in met_here(rows, least_equal):
                hit[a] = hit[b] = True
            yield rows.loc[hit, ["key", "run", "tile", "side"]]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_tiles(batches):
            yield linked(rows, similarity, least_equal)

    by_tile = lambda rows: rows.repartition("tile").sortWithinPartitions("tile")
    chosen = (
        by_tile(tiles(leaves).join(known.select("key", "tokens", "leaves"), "key"))
        .select("key", "run", "tile", "side", "tokens", "leaves")
        .mapInPandas(promising, "key binary, run int, tile bigint, side int").checkpoint()
    )

    @F.pandas_udf("key binary, shingles array<bigint>")
    def full(texts: pd.Series) -> pd.DataFrame:
        found = [shingle_set(t, words) for t in texts]
        return pd.DataFrame({"key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in found], "shingles": [s.view(np.int64) for s in found]})

    wanted = known.join(chosen.select("key").distinct(), "key", "left_semi")
    firsts = wanted.select("first_id").distinct()
    shingles = (
        docs.join(firsts, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi").select(full("text").alias("f")).select("f.*").dropDuplicates(["key"])
    )
    found = (
        by_tile(chosen.join(wanted.join(shingles, "key"), "key"))
        .select("key", "run", "tile", "side", "copies", "tokens", "leaves", "shingles")
        .mapInPandas(compare, "key binary, links bigint, root binary").checkpoint()
    )
    roots = components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    classes = (
        sets.select("key", "copies", "first").join(found.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
        .join(roots.withColumnRenamed("node", "key"), "key", "left")
        .select("key", "first", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "key").alias("root"))
        .checkpoint()
    )
    smallest = classes.groupBy("root").agg(F.min("first").alias("head"))
    named = classes.join(smallest, "root").select("key", "head", "n_links")
    return sketched.join(named, "key", "left").select(
        "doc_id", "text_key", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), (F.col("key").isNull() | (place() == F.col("head"))).alias("first"),
    )


def without_near_duplicates(docs: DataFrame, similarity: float = 0.8, words: int = 5) -> DataFrame:
    """One document of each class, all columns kept: the one with the smallest id, and one row of that if it is repeated.

    Rows are told apart by id and text, so different texts under a null or
    repeated id are judged each by itself. Texts without words are in no class
    together, so all of them stay.
    """
    classes = classified(docs, similarity, words).where("n_links > 0").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "first").checkpoint()
    others = classes.where("not first").select("_id", "_key").distinct().checkpoint()
    same = lambda rows, listed: rows["doc_id"].eqNullSafe(listed["_id"]) & (text_key(rows["text"]) == listed["_key"])
    kept = docs.join(if_small(others), same(docs, others), "left_anti")
    repeated = classes.where("first").groupBy("_id", "_key").count().where("count > 1").select("_id", "_key").checkpoint()
    if not repeated.take(1):
        return kept
    once = kept.join(if_small(repeated), same(kept, repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(if_small(repeated), same(kept, repeated), "left_anti").unionByName(once)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document, for five-word shingles and a similarity of 0.8 or more."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
