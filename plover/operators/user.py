"""Wrappers that run user-supplied Python on Spark, vectorised with Arrow.

These are the slow path: use them only when no native expression exists.
Each wrapper keeps the per-task state bounded:

* :func:`map_records` - a scalar pandas UDF, one value per record.
* :func:`flat_map_records` - zero or more output rows per record.
* :func:`reduce_groups` - a reducer that sees all values of a key.  Values
  are first collapsed to ``(value, weight)`` by a partial aggregate, so a
  group reaches the reducer as its distinct values, not its raw rows.
* :func:`reduce_group_parts` - a reducer that sees the rows of a key part by
  part, for keys larger than a worker's memory.
* :func:`register_mapper` - a mapper as a table function that SQL can call.
* :func:`map_batches` - a function on Arrow batches of rows.
* :func:`reduce_associative` - an associative, commutative combiner: partial
  states per key within each partition, then merged per key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_records(
    fn: Callable[..., pd.Series],
    return_type: T.DataType | str,
    *cols: Column | str,
) -> Column:
    """A column computed by ``fn`` on pandas Series of ``cols`` (one output
    value per input row, so the row count never changes)."""
    udf = F.pandas_udf(fn, returnType=return_type)
    return udf(*cols)


def parts_by_size(pdf: pd.DataFrame, size: int) -> Iterator[pd.DataFrame]:
    """Consecutive parts of ``pdf`` of about ``size`` values, where a text or
    a list counts as its length.  A larger record is a part of its own."""
    sizes = np.full(len(pdf), pdf.shape[1])
    for at in np.flatnonzero([t.kind == "O" for t in pdf.dtypes]):
        sizes += [len(v) if hasattr(v, "__len__") else 0 for v in pdf.iloc[:, at]]
    ends = np.cumsum(sizes)
    start = 0
    while start < len(pdf):
        end = max(start + 1, int(np.searchsorted(ends, ends[start] - sizes[start] + size, "right")))
        yield pdf.iloc[start:end].reset_index(drop=True)
        start = end


def flat_map_records(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
    part_size: int = 500_000,
) -> DataFrame:
    """Apply ``fn`` to batches of records; it may emit any number of rows per
    record.  Runs partition by partition, with no shuffle.

    A batch is passed on in parts of about ``part_size`` characters or list
    items, since the rows emitted can take many times the memory of the
    records."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for part in parts_by_size(pdf, part_size):
                out = fn(part)
                if len(out):
                    yield out

    return df.mapInPandas(run, schema)


def register_mapper(spark: SparkSession, name: str, fn: Callable[..., Iterable[tuple]], schema: str) -> None:
    """Make ``fn`` a table function that SQL can call for each row, as in
    ``SELECT ... FROM docs, LATERAL name(docs.text)``.  ``fn`` gets the values
    of its arguments and returns any number of rows of ``schema``."""

    class Mapper:
        def eval(self, *values):
            yield from fn(*values)

    spark.udtf.register(name, F.udtf(Mapper, returnType=schema))


def reduce_group_parts(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: T.StructType | str,
) -> DataFrame:
    """Apply ``fn`` to the rows of each key, part by part.

    ``fn`` gets an iterator over the key's rows and returns one over the result's.
    Only a part is in memory at a time, so a key may hold more rows than a
    worker could."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return fn(parts)

    run.__annotations__ = {"parts": Iterator[pd.DataFrame], "return": Iterator[pd.DataFrame]}  # tells Spark to pass parts
    return df.groupBy(*keys).applyInPandas(run, schema)


def map_batches(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
) -> DataFrame:
    """Apply ``fn`` to each Arrow batch of rows (for example to build a
    partial result per block of rows)."""
    return df.mapInPandas(lambda it: (fn(pdf) for pdf in it), schema)


def long_values(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``(keys..., measure, value)``: one row per input row and value column;
    null values are kept so that groups without any value still appear."""
    return df.select(*keys, *values).unpivot(list(keys), list(values), "measure", "value")


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
) -> DataFrame:
    """Run a reducer that sees every value of a key.

    ``fn`` receives a pandas frame with the key columns and ``measure``,
    ``value`` and ``weight``: each distinct value of each value column with
    the number of rows holding it (null values included, so a key without
    values still reaches the reducer).  A frame holds one or more *complete*
    keys, sorted by key, measure and value; ``fn`` returns the output rows
    of those keys.

    The collapse to weights is a partial aggregate, so the shuffle and the
    reducer's input grow with the distinct values per key, not with the
    rows.  The collapsed rows are then hash-partitioned and sorted by key and
    streamed through ``mapInPandas`` in Arrow batches; a key cut by a batch
    boundary is carried into the next batch.  Calling ``fn`` once per batch
    instead of once per key keeps the Python cost per key small.
    """
    key_list = list(keys)
    collapsed = (
        long_values(df, keys, values)
        .groupBy(*keys, "measure", "value")
        .agg(F.count(F.lit(1)).alias("weight"))
        .repartition(*keys)
        .sortWithinPartitions(*keys, "measure", "value")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if not len(pdf):
                continue
            last = pdf[key_list].iloc[-1]
            tail = (pdf[key_list] == last).all(axis=1) | (
                pdf[key_list].isna() & last.isna()
            ).all(axis=1)
            # rows of the last key may continue in the next batch
            first_tail = int(np.argmax(tail.to_numpy())) if tail.any() else len(pdf)
            if not tail.iloc[first_tail:].all():
                first_tail = len(pdf)
            done, carry = pdf.iloc[:first_tail], pdf.iloc[first_tail:]
            if len(done):
                yield fn(done.reset_index(drop=True))
        if carry is not None and len(carry):
            yield fn(carry.reset_index(drop=True))

    return collapsed.mapInPandas(run, schema)


def reduce_associative(
    df: DataFrame,
    keys: Sequence[str],
    init: Callable[[pd.DataFrame], pd.DataFrame],
    combine: Callable[[pd.DataFrame], pd.DataFrame],
    finish: Callable[[pd.DataFrame], pd.DataFrame],
    state_schema: T.StructType | str,
    schema: T.StructType | str,
) -> DataFrame:
    """Combine values per key with an associative, commutative function.

    ``init(rows)`` turns a batch of rows into states, one row per key;
    ``combine(states)`` merges any states into one per key (same schema);
    ``finish(states)`` turns one key's merged state into its output row.
    Each partition folds all its batches into one state per key before the
    shuffle, so a key sends at most one state per partition, and the result
    does not depend on row order or partitioning.
    """

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = None
        for pdf in batches:
            part = init(pdf)
            acc = part if acc is None else combine(pd.concat([acc, part], ignore_index=True))
        if acc is not None and len(acc):
            yield acc

    def final(states: pd.DataFrame) -> pd.DataFrame:
        return finish(combine(states))

    partial = df.mapInPandas(partials, state_schema)
    return partial.groupBy(*keys).applyInPandas(final, schema)
