"""Rows at given ranks of a huge order, found without sorting it.

A histogram over the leading bits of each row's code tells which narrow range of
codes holds each rank. Only those ranges are counted again, more finely, until
few rows are left in them. Each step is one partial aggregate over the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _place(sizes: list[tuple], ranks: Sequence[int]) -> list[tuple]:
    """For each rank the entry of ``sizes`` that holds it, its size, and the rank within it; both lists ascend."""
    found, entries, before = [], iter(sizes), 0
    entry, n = next(entries)
    for rank in ranks:
        while rank > before + n:
            before += n
            entry, n = next(entries)
        found.append((entry, n, rank - before))
    return found


def rows_at(df: DataFrame, code: Column, key: Column, ranks: Sequence[int], bits: int, step: int = 13, few: int = 1000) -> list[tuple]:
    """``(code, key)`` of the rows at the ascending 1-based ``ranks`` of the order by code, then key.

    ``code`` is a whole number from 0 to ``2 ** bits - 1``. Nulls in either
    column are not supported, and ranks must be within the number of rows. ``df``
    is read once for each step, so it must give the same rows every time. Up to
    ``2 ** step`` counts for each rank come to the Spark driver, and at last the
    ``few`` rows or less around each rank; rows that are equal in both columns come as one.
    """
    if not ranks:
        return []
    rows = df.select(code.alias("code"), key.alias("key"))
    shift, held = bits, [(0, None, rank) for rank in ranks]  # range of codes, its rows, rank within it
    while shift and (shift == bits or max(n for _, n, _ in held) > few):
        inside = rows if shift == bits else rows.where(F.shiftright("code", shift).isin(sorted({r for r, _, _ in held})))
        finer = max(0, shift - step)
        counts = inside.groupBy(F.shiftright("code", finer).alias("range")).count().collect()
        by_range: dict[int, list] = {}
        for r in sorted(counts):
            by_range.setdefault(r["range"] >> (shift - finer), []).append((r["range"], r["count"]))
        held = [_place(by_range[whole], [rank])[0] for whole, _, rank in held]
        shift = finer
    near = rows.where(F.shiftright("code", shift).isin(sorted({r for r, _, _ in held}))).groupBy("code", "key").count().collect()
    exact: dict[int, list] = {}
    for r in sorted(near):
        exact.setdefault(r["code"] >> shift, []).append(((r["code"], r["key"]), r["count"]))
    return [_place(exact[whole], [rank])[0][0] for whole, _, rank in held]


def values_at(df: DataFrame, ranks: Mapping[str, Sequence[int]], ends: Mapping[str, tuple[float, float, int]], parts: int = 512, few: int = 1000) -> dict[str, list[float]]:
    """The values at ascending 1-based ranks of several numeric columns; nulls have no rank.

    ``ends`` has the lowest and highest value of each column and the number of
    its values. The range that holds a rank is cut into ``parts`` equal ones,
    whose values are counted, until it holds one value alone or ``few`` rows.
    Only these counts, with the ends of each part, are shuffled, never the
    values of a column. NaN isn't supported.
    """
    held = {(c, i): (*ends[c], rank) for c, wanted in ranks.items() for i, rank in enumerate(wanted)}
    while True:
        wide = sorted({(c, low, high, n) for (c, _), (low, high, n, _) in held.items() if low < high})
        if not wide:
            return {c: [held[c, i][0] for i in range(len(wanted))] for c, wanted in ranks.items()}
        inside = []
        for at, (c, low, high, n) in enumerate(wide):
            v = F.col(c).cast("double")
            width = high / 2 - low / 2  # halves, as the whole width can be infinite
            part = v if n <= few or not width else F.least(F.floor((v / 2 - low / 2) / width * parts), F.lit(parts - 1)).cast("double")
            inside.append(F.when(v.between(low, high), F.struct(F.lit(at).alias("at"), part.alias("part"), v.alias("v"))))
        rows = df.select(F.explode(F.array_compact(F.array(*inside))).alias("r")).groupBy("r.at", "r.part")
        counts = rows.agg(F.min("r.v").alias("low"), F.max("r.v").alias("high"), F.count("*").alias("n")).collect()
        finer: dict[tuple, list] = {}
        for r in sorted(counts):
            finer.setdefault(wide[r["at"]], []).append(((r["low"], r["high"]), r["n"]))
        for place, (low, high, n, rank) in held.items():
            if low < high:
                new_ends, size, within = _place(finer[place[0], low, high, n], [rank])[0]
                held[place] = (*new_ends, size, within)
