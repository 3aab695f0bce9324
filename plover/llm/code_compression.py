"""Vectors as short codes: one codebook entry for each of their parts.

Vectors are cut into equal parts, and k-means finds a small codebook for each
part position. Every entry owns a ball around itself that holds the parts
assigned to it. Only entries within twice the ball's radius can take a part
over. Inside a ball, a part closer to its entry than half the way to the nearest
neighbour stays without a comparison; the others lie in rings around the entry,
and each ring is compared with the neighbours in its reach alone. All distances
are whole numbers, so the codes equal those of a full comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.joins import if_small
from plover.session import ensure_checkpoint_dir

#: Components are held within this many steps of zero, so that squared distances fit in 64 bits.
LARGEST = 2**26 - 1


def usable(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def as_steps(vectors: pd.Series, dims: int, scale: int) -> np.ndarray:
    """floor(scale * x) of all components as 32-bit integers; shorter vectors are filled with zeros."""
    out = np.zeros((len(vectors), dims), np.int32)
    for row, v in zip(out, vectors):
        row[: len(v)] = np.clip(np.floor(np.asarray(v, np.float64) * scale), -LARGEST, LARGEST)
    return out


def nearest_entries(points: np.ndarray, codes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every point and its squared distance, ties to the lower index.

    ``codes`` names the entry whose ball each point is in now; any code gives
    the same result, a good one saves comparisons.
    """
    codes, least = codes.astype(np.int64), ((points - entries[codes]) ** 2).sum(1)
    ways = ((entries[:, None] - entries[None]) ** 2).sum(2)
    nearest = codes.copy()
    for ball in np.unique(codes):
        members = np.flatnonzero(codes == ball)
        reach = 4 * least[members]  # another entry at most twice as far from this one as the point is
        others = np.argsort(ways[ball], kind="stable")
        others = others[(others != ball) & (ways[ball][others] <= reach.max())]
        in_reach = np.searchsorted(ways[ball][others], reach, side="right")
        for k, other in enumerate(others):
            ring = members[in_reach > k]
            away = ((points[ring] - entries[other]) ** 2).sum(1)
            closer = (away < least[ring]) | (away == least[ring]) & (other < nearest[ring])
            nearest[ring[closer]], least[ring[closer]] = other, away[closer]
    return nearest, least


def _unpacked(batch: pd.DataFrame, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points by row, part and position, and codes by row and part."""
    parts, _, width = books.shape
    points = np.frombuffer(b"".join(batch["steps"]), np.int32).reshape(-1, parts, width).astype(np.int64)
    return points, np.frombuffer(b"".join(batch["codes"]), np.uint8).reshape(-1, parts)


def _assigned(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """Rows with the codes of their nearest entries and the summed squared distance, ``error``."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points, codes = _unpacked(batch, books)
            found = [nearest_entries(points[:, j], codes[:, j], books[j]) for j in range(len(books))]
            new = np.stack([c for c, _ in found], axis=1).astype(np.uint8)
            yield batch.assign(codes=[c.tobytes() for c in new], error=sum(d for _, d in found))

    return rows.mapInPandas(assign, rows.schema)


def _means(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the rounded-down mean of its points; unused entries stay."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            points, codes = _unpacked(batch, books)
            for j in range(len(books)):
                np.add.at(total[j], codes[:, j], points[:, j])
                count[j] += np.bincount(codes[:, j], minlength=books.shape[1])
        yield pd.DataFrame({"at": np.arange(books.size), "total": total.ravel(), "n": np.repeat(count.ravel(), books.shape[2])})

    found = rows.mapInPandas(sums, "at int, total bigint, n bigint").groupBy("at").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    out = books.copy().ravel()
    for r in found.where("n > 0").collect():  # as many rows as the codebooks have components
        out[r["at"]] = r["total"] // r["n"]
    return out.reshape(books.shape)


def compressed(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks by part, entry and position.

    The table has ``vec_id``, ``label``, ``codes`` (one byte for each part) and
    ``error``, the squared distance between a vector and its entries. Components
    x count as floor(scale * x), held within ``LARGEST``. Codebooks start as the
    parts of the vectors with the smallest ids; null ids come last, and rows that
    repeat an id are ordered by vector. Vectors that are null or hold a null or
    non-finite component are left out. Shorter vectors, and all vectors whose
    length isn't a multiple of ``parts``, are filled up with zeros. An empty table gives
    an empty one and codebooks without entries.

    Each round is one pass over the vectors, which executors keep between
    rounds; a lost part is computed again from the table. Only the codebooks,
    whose size the parameters fix, come to the Spark driver.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    kept = vectors.where(usable(F.col(vector_col))).select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // parts)
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    start = as_steps(pd.Series([r["vector"] for r in first], dtype=object), parts * width, scale)
    books = start.reshape(-1, parts, width).transpose(1, 0, 2).astype(np.int64)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            steps = [row.tobytes() for row in as_steps(batch["vector"], parts * width, scale)]
            yield batch[["vec_id", "label"]].assign(steps=steps, codes=bytes(parts), error=0)

    named = kept.withColumns({c: F.col(c).cast("string") for c in ("vec_id", "label")})  # pandas would turn whole numbers beside nulls into doubles
    rows = named.mapInPandas(pack, "vec_id string, label string, steps binary, codes binary, error bigint")
    held = []
    for _ in range(rounds if first else 0):
        rows = _assigned(rows, books).persist(StorageLevel.MEMORY_AND_DISK)
        books = _means(rows, books)
        held = [*held, rows]
        if len(held) > 1:
            held.pop(0).unpersist()
    last = _assigned(rows, books) if first else rows
    codes = last.select(*[F.col(c).cast(kept.schema[c].dataType).alias(c) for c in ("vec_id", "label")], "codes", "error").checkpoint()
    for table in held:
        table.unpersist()
    return codes, books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-part codes of all embeddings, with their error and that of all vectors of the same label."""
    codes, books = compressed(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(if_small(by_label), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
