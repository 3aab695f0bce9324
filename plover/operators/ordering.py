"""Row order: gapless numbering, slices, head and tail, exact samples.

DataFrames have no inherent row order, so every operator here takes an
explicit total order.  Numbering never funnels the table through one task:
rows are range-partitioned on the order, numbered locally, and shifted by the
counts of the partitions before them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.session import ensure_checkpoint_dir, input_partitions

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33
_LOCAL_MASK = (1 << _PART_SHIFT) - 1


def _offsets(numbered: DataFrame) -> DataFrame:
    """Per physical partition: the number of rows in all earlier partitions.

    One row per partition, so the result is small and its size is bounded by
    the partition count, not the data; it is broadcast back to the rows.
    """
    part = F.shiftright(F.col("_mid"), _PART_SHIFT)
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))


def _attach_numbers(numbered: DataFrame, name: str, base: int) -> DataFrame:
    offsets = _offsets(numbered)
    part = F.shiftright(F.col("_mid"), _PART_SHIFT)
    local = F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK))
    return (
        numbered.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, F.col("_off") + local + F.lit(base))
        .drop("_mid", "_part", "_off")
    )


def index_rows(df: DataFrame, name: str = "row_index", base: int = 0) -> DataFrame:
    """Gapless numbers in the physical order of ``df`` (like ``zipWithIndex``).

    Useful when any order will do, e.g. to deal rows evenly into files.  The
    input is read twice (once to count the partitions), so it must be a
    deterministic scan or be checkpointed first.
    """
    return _attach_numbers(df.withColumn("_mid", F.monotonically_increasing_id()), name, base)


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "row_no",
    partitions: int | None = None,
) -> DataFrame:
    """Gapless 1-based row number of every row in the total order ``order``.

    Plan: range-partition on the order (Spark samples the keys), sort within
    partitions, take each row's local index, and checkpoint that table to
    the shared checkpoint folder so the counting pass and the numbering pass
    see the very same partitions (range bounds come from a random sample and
    could differ on a recomputation).  Then the per-partition counts, one row
    per partition, are summed into offsets and broadcast back.  No window
    spans the whole table and no task holds more than one range.

    ``order`` must be a total order (end it with a unique key); ties would
    be numbered in an arbitrary but consistent way.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or range_partitions(df)
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    return _attach_numbers(ordered, name, 1)


def range_partitions(df: DataFrame) -> int:
    """Number of ranges for a range-partitioned rewrite: at least the
    shuffle partition setting, and at least as many as the input has splits
    (about one file block each), so a range never grows past the size of an
    input split however large the table is.  Only the plan is inspected."""
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, input_partitions(df) or 0)


def head_rows(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-k: each task keeps only n)."""
    return df.orderBy(*order).limit(n)


def tail_rows(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The last ``n`` rows in the ascending order of the columns ``order``.

    ``desc`` (nulls last) is the exact reverse of ``asc`` (nulls first), so
    this is a top-k on the reversed order.
    """
    return df.orderBy(*[F.desc(c) for c in order]).limit(n)


#: Bits of a seeded hash.
HASH_BITS = 52


def seeded_hash(seed: int | str, key: Column) -> Column:
    """The first 13 hex digits of ``md5('{seed}:{key}')`` as a bigint.

    A reproducible pseudo-random number per row that does not depend on
    partitioning or row order; ``key`` must be unique for independent draws.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def seeded_uniform(seed: int | str, key: Column) -> Column:
    """:func:`seeded_hash` divided by 2^52: uniform on [0, 1)."""
    return seeded_hash(seed, key) / F.lit(float(2**HASH_BITS))


def exact_sample(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """Exactly ``n`` rows without replacement (all rows if fewer).

    The rows with the smallest seeded hash of ``key`` are taken, ties by the
    key; the plan is a top-k, so each task keeps at most ``n`` rows.
    """
    h = seeded_hash(seed, F.col(key))
    return df.withColumn("_h", h).orderBy("_h", key).limit(n)
