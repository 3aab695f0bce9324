"""Scalar column functions: cleaning, labels, unit conversion, censoring.

Everything here returns a native ``Column`` expression, so the work runs in
whole-stage generated code with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp(c: Column | str, lo: float, hi: float) -> Column:
    """Censor to ``[lo, hi]``; null stays null (``least``/``greatest`` would
    not: they skip nulls)."""
    x = col(c)
    return F.when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def time_of_day(hhmm: Column | str) -> Column:
    """Clock time written as ``hhmm`` to hours: ``floor(t / 100) + (t % 100) / 60``."""
    t = col(hhmm)
    return F.floor(t / 100) + (t % 100) / F.lit(60.0)


def strip_spaces(c: Column | str) -> Column:
    """Remove every space, not only the outer ones."""
    return F.replace(col(c), F.lit(" "), F.lit(""))


def paste(cols: Sequence[Column | str], sep: str, na: str = "NA") -> Column:
    """Join values as text with ``sep``; a null prints as ``na`` (plain
    ``concat_ws`` would skip it)."""
    return F.concat_ws(sep, *[F.coalesce(col(c).cast("string"), F.lit(na)) for c in cols])


def parse_money(c: Column | str) -> Column:
    """Money text such as ``$1.25`` to a number: the first ``$`` is removed,
    outer white space ignored, and text that is then not a number gives null
    (``$$2`` keeps one ``$`` and so is null, as is ``unknown``)."""
    text = F.regexp_replace(F.trim(col(c)), r"^([^$]*)\$", "$1")
    return F.trim(text).try_cast("double")


def month_number_from_iso(iso: Column | str) -> Column:
    """Month number from ISO time text ``YYYY-MM-DD HH:MM:SS``."""
    return F.substring(col(iso), 6, 2).try_cast("int")


def month_name(month: Column | str) -> Column:
    """English month name of a month number, null outside 1..12."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    m = col(month)
    return F.when(m.between(1, 12), F.element_at(names, m))


def not_in_keep_null(c: Column | str, values: Sequence) -> Column:
    """True unless the value is one of ``values``; a null value passes
    (SQL ``NOT IN`` would give null and drop the row)."""
    return ~F.coalesce(col(c).isin(list(values)), F.lit(False))


def sha256_hex(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(col(c), 256)


def hex_prefix_bucket(fingerprint: Column | str, n: int, digits: int = 15) -> Column:
    """Integer value of the first ``digits`` hex digits, modulo ``n``."""
    head = F.conv(F.substring(col(fingerprint), 1, digits), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(n).cast("bigint"))
