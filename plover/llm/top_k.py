"""Exact search for the highest inner products with an impact-ordered index.

Vectors are dealt into shards. In a shard the values of each dimension are sorted
and cut into posting segments of similar value. A query visits the segments of
all dimensions by descending impact, the most that they can add to a score: first
the upper half, then the rest unless the bounds of the scores prove by then that
all but a few vectors are out of the running. Those still in it are scored exactly.
Many queries visit an index together, as matrix products of their impacts and its
postings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ImpactIndex:
    """``segment[j]`` holds the posting segment of every row in dimension j, by ascending value; its values lie from ``least[j, s]`` to ``most[j, s]``."""

    ids: np.ndarray
    values: np.ndarray
    segment: np.ndarray
    least: np.ndarray
    most: np.ndarray

    @staticmethod
    def build(ids: np.ndarray, values: np.ndarray, segments: int = 8) -> ImpactIndex:
        order = np.argsort(values.T, axis=1, kind="stable")
        cuts = np.unique(np.linspace(0, len(ids), segments + 1).astype(int))
        ordered = np.take_along_axis(values.T, order, axis=1)
        segment = np.empty(order.shape, np.int16)
        np.put_along_axis(segment, order, np.repeat(np.arange(len(cuts) - 1, dtype=np.int16), np.diff(cuts))[None], axis=1)
        return ImpactIndex(ids, values, segment, ordered[:, cuts[:-1]], ordered[:, cuts[1:] - 1])

    def search(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors but the query's own, best first, ties by smaller id."""
        return next(self.search_all(np.array([own_id]), query[None], k))

    def search_all(self, own_ids: np.ndarray, queries: np.ndarray, k: int, together: int = 128) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The result of :meth:`search` for each query; ``together`` queries visit the segments at once."""
        for start in range(0, len(queries), together):
            some = slice(start, start + together)
            rounded = queries[some].astype(float) @ self.values.T.astype(float)
            slack = np.abs(queries[some].astype(float)) @ np.abs(self.values.astype(float)).max(0) * 2.0**-40
            for query, near, off, rivals in zip(queries[some], rounded, slack, self._possible(own_ids[some], queries[some], k)):
                if len(rivals) > 4 * k:  # only those that rounding leaves in the running are scored in integers
                    rivals = rivals[near[rivals] >= np.partition(near[rivals], -k)[-k] - 2 * off]
                scores = self.values[rivals] @ query
                best = np.lexsort((self.ids[rivals], -scores))[:k]
                yield self.ids[rivals][best], scores[best]

    def _possible(self, own_ids: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query the rows whose upper bound reaches the k-th highest lower bound."""
        own = self.ids == own_ids[:, None]
        possible = [np.flatnonzero(~o) for o in own]
        left = np.flatnonzero([len(p) > 4 * k for p in possible])
        enough = max(4 * k, len(self.ids) // 50)
        for share in (0.5, 1.0):
            if not len(left):
                break
            lower, upper = self._bounds(queries[left], share)
            lower[own[left]] = upper[own[left]] = -np.inf
            bars = np.partition(lower, -k, axis=1)[:, -k]
            for i, bar, high in zip(left.tolist(), bars, upper):
                possible[i] = np.flatnonzero(high >= bar)
            left = np.array([i for i in left.tolist() if len(possible[i]) > enough], int)
        return possible

    def _bounds(self, queries: np.ndarray, share: float, dims: int = 32) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of all scores once each query has visited this ``share`` of the segments, those of highest impact.

        A visited segment adds its own bounds to the scores of its rows, the open
        ones of a dimension add those of all of them together.
        """
        sides = queries[:, :, None] * self.least.astype(float), queries[:, :, None] * self.most.astype(float)
        low, high = np.minimum(*sides), np.maximum(*sides)
        if share < 1:
            flat = high.reshape(len(queries), -1)
            open_ = high < np.partition(flat, int(flat.shape[1] * (1 - share)), axis=1)[:, int(flat.shape[1] * (1 - share)), None, None]
            low = np.where(open_, np.where(open_, low, np.inf).min(2, keepdims=True), low)
            high = np.where(open_, np.where(open_, high, -np.inf).max(2, keepdims=True), high)
        slack = np.maximum(np.abs(low), np.abs(high)).max(2).sum(1)[:, None] * 2.0**-40  # for the rounding of very large sums
        lower, upper = np.zeros((len(queries), len(self.ids))) - slack, np.zeros((len(queries), len(self.ids))) + slack
        for at in range(0, len(self.segment), dims):
            some = slice(at, at + dims)
            postings = (self.segment[some, None] == np.arange(low.shape[2])[:, None]).reshape(-1, len(self.ids)).astype(float)
            lower += low[:, some].reshape(len(queries), -1) @ postings
            upper += high[:, some].reshape(len(queries), -1) @ postings
        return lower, upper


def as_integers(vectors: pd.Series, dims: int, scale: int) -> np.ndarray:
    """floor(scale * x) of all components; shorter vectors are filled with zeros."""
    out = np.zeros((len(vectors), dims), np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = np.floor(np.asarray(v, np.float64) * scale)
    return out


def usable(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def top_scores(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, shard_rows: int = 8192, block_rows: int = 8192) -> DataFrame:
    """The k highest inner products of each query with the other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; components x count as
    floor(scale * x). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id. Vectors that are null or hold a null
    or non-finite component take no part, nor do rows without an id. Rows
    that repeat an id are candidates each, but never for a query of that id,
    and make one query, with the smallest of their vectors.

    Shards of about ``shard_rows`` vectors meet blocks of about ``block_rows``
    queries, one pair to a group, so memory is bounded for any number of either.
    """
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    queries = rows.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    sizes = rows.agg(F.count("*").alias("n"), F.coalesce(F.max(F.size("embedding")), F.lit(0)).alias("dims")).first()
    shards, blocks = max(1, -(-sizes["n"] // shard_rows)), max(1, -(-queries.count() // block_rows))
    dims = sizes["dims"]

    def deal(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        )

    def search(index_rows: pd.DataFrame, query_rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(index_rows):
            index = ImpactIndex.build(index_rows["vec_id"].to_numpy(np.int64), as_integers(index_rows["embedding"], dims, scale))
            own_ids = query_rows["vec_id"].to_numpy(np.int64)
            for query_id, (ids, scores) in zip(own_ids, index.search_all(own_ids, as_integers(query_rows["embedding"], dims, scale), k)):
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    pairs = (
        deal(rows, "shard", shards, "block", blocks).groupBy("shard", "block")
        .cogroup(deal(queries, "block", blocks, "shard", shards).groupBy("shard", "block"))
        .applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    return top_scores(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
