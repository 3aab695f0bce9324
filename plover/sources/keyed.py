"""A table stored by key, with an index that tells which files can hold a key.

Rows are range-partitioned and sorted on the keys. Beside them lies a small
table with the lowest and highest key of every file. A lookup reads that table
first and opens only the files whose ranges fit; in them, Parquet's statistics skip
row groups. Columns that the order doesn't serve get Bloom filters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.ordering import range_partitions
from plover.sources.notes import publish
from plover.sources.text import file_catalog


def write_store(
    df: DataFrame, run: str, keys: Sequence[str], spread: Sequence[str] = (), filtered: Sequence[str] = (), about: str = "", partitions: int | None = None
) -> None:
    """Store ``df`` in the new folder ``run`` and publish it as the current version of the folder above.

    ``spread`` names columns that order rows of equal keys, so that the rows of a
    busy key are spread over several files. ``filtered`` names columns that get
    Bloom filters. ``about`` is kept with the version.
    """
    order = [*keys, *spread]
    writer = df.repartitionByRange(partitions or range_partitions(df), *order).sortWithinPartitions(*order).write
    for c in filtered:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true").option(f"parquet.bloom.filter.adaptive.enabled#{c}", "true")
    writer.parquet(f"{run}/rows")
    ends = [f(c).alias(f"{end}_{c}") for c in keys for end, f in (("low", F.min), ("high", F.max))]
    stored = df.sparkSession.read.parquet(f"{run}/rows")
    files = stored.select(*keys, F.col("_metadata.file_name").alias("file")).groupBy("file").agg(F.count("*").alias("rows"), *ends)
    files.coalesce(1).write.parquet(f"{run}/files")
    publish(df.sparkSession, run, about)


def files_for(spark: SparkSession, run: str, equal: Mapping[str, object], below: Mapping[str, object]) -> list[str]:
    """Paths of the files that can hold rows with these keys."""
    fits = F.lit(True)
    for c, value in equal.items():
        fits = fits & (F.col(f"low_{c}") <= F.lit(value)) & (F.col(f"high_{c}") >= F.lit(value))
    for c, value in below.items():
        fits = fits & (F.col(f"low_{c}") < F.lit(value))
    return [f"{run}/rows/{r['file']}" for r in spark.read.parquet(f"{run}/files").where(fits).select("file").collect()]


def lookup(spark: SparkSession, run: str, equal: Mapping[str, object], below: Mapping[str, object] | None = None) -> DataFrame:
    """Rows whose keys equal the values in ``equal`` and lie below those in ``below``.

    Null keys match nothing. Both may name keys of the store only.
    """
    below = below or {}
    files = files_for(spark, run, equal, below)
    rows = spark.read.parquet(*files) if files else spark.read.parquet(f"{run}/rows").limit(0)
    for c, value in equal.items():
        rows = rows.where(F.col(c) == F.lit(value))
    for c, value in below.items():
        rows = rows.where(F.col(c) < F.lit(value))
    return rows


def state_of_files(spark: SparkSession, path: str) -> str:
    """A text that changes whenever a file below ``path`` is added, removed or rewritten; contents aren't read."""
    files = file_catalog(spark, path)
    total = files.agg(F.count("*").alias("n"), F.sum(F.xxhash64("file_path", "modified_at", "bytes").cast("decimal(38,0)")).alias("s")).first()
    return f"{path}: {total['n']} files, {total['s']}"
