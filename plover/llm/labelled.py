"""Held-out folds and bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(key: str | Column, folds: int) -> Column:
    """The fold, 0 to ``folds`` - 1, that a row's key falls in: crc32 of its text, modulo ``folds``. A null key has fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string") if isinstance(key, str) else key), F.lit(0)) % folds


def training_rows(
    docs: DataFrame, labels: DataFrame, label: str, rows: int, max_chars: int, id_col: str = "doc_id", text_col: str = "text"
) -> list[tuple[str, int]]:
    """Up to ``rows`` labelled texts of each class, chosen by a hash of their key.

    This is the bounded sample that a classifier is fitted on: texts over
    ``max_chars`` characters, empty and null texts, null labels and documents
    with contradicting labels are left out, so the result holds at most
    ``2 * rows * max_chars`` characters whatever the size of the tables.
    """
    agreed = (
        labels.where(F.col(label).isin(0, 1)).groupBy(F.col(id_col).alias("_key"))
        .agg(F.min(label).alias("_y"), F.max(label).alias("_z")).where("_y = _z")
    )
    short = docs.select(F.col(id_col).alias("_key"), F.col(text_col).alias("_text")).where(F.length("_text").between(1, max_chars))
    found = []
    for y in (0, 1):
        # Four times the keys leave enough after the long texts; so few can be broadcast.
        keys = agreed.where(F.col("_y") == y).orderBy(F.xxhash64("_key"), "_key").limit(4 * rows).select("_key")
        chosen = short.join(F.broadcast(keys), "_key").orderBy(F.xxhash64("_key"), "_key", "_text").limit(rows)
        found += [(r["_text"], y) for r in chosen.select("_text").collect()]
    return found
