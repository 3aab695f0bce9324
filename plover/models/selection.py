"""Model selection: reproducible folds, hold-out splits, cross-validation
and the Poisson bootstrap."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.models.linear import Normal, gram_from_row, gram_sums
from plover.operators.ordering import HASH_BITS, seeded_hash, seeded_uniform
from plover.operators.ranks import rows_at


def kfold_assign(df: DataFrame, k: int, seed: int | str, key: str = "flight_id") -> DataFrame:
    """Random folds of ``s = ceil(n / k)`` consecutive rows in seeded-hash
    order (ties by ``key``), the remainder in the last fold.

    Adds ``fold`` (1..k).  Raises ``ValueError`` when some fold would be
    empty, e.g. 11 rows and k = 10.  Only the last row of each fold is looked
    for; a comparison with those k - 1 rows then gives every row its fold, so
    the table is neither sorted nor shuffled.  ``key`` must be
    unique and not null.
    """
    n = df.count()
    if n == 0:
        raise ValueError("no rows to split into folds")
    s = math.ceil(n / k)
    if math.ceil(n / s) < k:
        raise ValueError(f"{n} rows make {math.ceil(n / s)} folds of {s}; some of the {k} folds would be empty")
    code = seeded_hash(seed, F.col(key))
    ends = rows_at(df, code, F.col(key), [s * i for i in range(1, k)], bits=HASH_BITS)
    hashed = df.withColumn("_h", code)
    after = [(F.col("_h") > c) | (F.col("_h") == c) & (F.col(key) > F.lit(t)) for c, t in ends]
    return hashed.withColumn("fold", sum((x.cast("int") for x in after), F.lit(1))).drop("_h")


def holdout_split(folded: DataFrame, test_fold: int) -> DataFrame:
    """Tag each row ``test`` (its fold is ``test_fold``) or ``train``."""
    return folded.withColumn("role", F.when(F.col("fold") == test_fold, "test").otherwise("train"))


def fold_normals(folded: DataFrame, features: Sequence[Column], label: Column, k: int) -> dict[int, Normal]:
    """Normal equations of each fold, from one grouped Gram aggregate."""
    rows = gram_sums(folded, features, label, by=["fold"]).collect()
    size = len(features) + 1
    out = {int(r["fold"]): Normal.from_gram(gram_from_row(r, size)) for r in rows}
    missing = [f for f in range(1, k + 1) if f not in out]
    if missing:
        raise ValueError(f"folds {missing} are empty")
    return out


def cross_validate_ols(folded: DataFrame, features: Sequence[Column], label: Column, k: int) -> list[tuple[int, int, float]]:
    """k-fold cross-validated RMSE of least squares: ``(fold, n_test, rmse)``.

    The training equations of fold f are the total minus fold f's own, so
    one pass over the rows serves all k fits, and the held-out error follows
    from fold f's Gram matrix: ``sse = y'y - 2 b'X'y + b'X'X b``.
    """
    per_fold = fold_normals(folded, features, label, k)
    total = None
    for ne in per_fold.values():
        total = ne if total is None else Normal(total.xtx + ne.xtx, total.xty + ne.xty, total.yty + ne.yty, total.n + ne.n)
    out = []
    for f in range(1, k + 1):
        b = (total - per_fold[f]).solve()
        test = per_fold[f]
        out.append((f, int(round(test.n)), math.sqrt(max(test.sse(b), 0.0) / test.n)))
    return out


def poisson_one_cdf(eps: float = 2.0**-53) -> list[float]:
    """Cumulative probabilities P(Poisson(1) <= k), k = 0, 1, ..., until the
    tail is below ``eps``."""
    cdf, term, k, out = 0.0, math.exp(-1.0), 0, []
    while True:
        cdf += term
        out.append(cdf)
        if 1.0 - cdf < eps:
            return out
        k += 1
        term /= k


def poisson_weight(u: Column) -> Column:
    """The Poisson(1) quantile of a uniform ``u``: the smallest k with
    ``u < P(Poisson(1) <= k)``."""
    cdf = poisson_one_cdf()
    expr = F.lit(len(cdf))
    for k in range(len(cdf) - 1, -1, -1):
        expr = F.when(u < F.lit(cdf[k]), F.lit(k)).otherwise(expr)
    return expr


def poisson_weight_sql(u: str) -> str:
    """The same quantile as SQL text, for checking against other engines."""
    cdf = poisson_one_cdf()
    whens = " ".join(f"WHEN {u} < {repr(p)} THEN {k}" for k, p in enumerate(cdf))
    return f"CASE {whens} ELSE {len(cdf)} END"


def bootstrap_mean(df: DataFrame, value: str, key: str, replicates: int, seed: int | str) -> DataFrame:
    """Poisson bootstrap of the mean of ``value``.

    Each row gets an independent Poisson(1) weight per replicate from the
    seeded hash of ``seed:replicate:key``, so replicates are reproducible and
    independent of partitioning.  Rows are expanded to their replicates
    inside the scan stage and summed by a partial aggregate, so only
    ``replicates`` accumulators per task are shuffled.
    """
    rows = df.filter(F.col(value).isNotNull()).select(key, value)
    expanded = rows.select("*", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate"))
    u = seeded_uniform(seed, F.concat(F.col("replicate").cast("string"), F.lit(":"), F.col(key).cast("string")))
    # A column of its own: the quantile compares it many times, and a hash per comparison would be costly.
    weighted = expanded.withColumn("_u", u).withColumn("_w", poisson_weight(F.col("_u")))
    agg = weighted.groupBy("replicate").agg(
        F.sum("_w").cast("bigint").alias("weight"),
        F.sum(F.col("_w") * F.col(value)).alias("_s"),
    )
    return agg.select(
        F.col("replicate").cast("int").alias("replicate"),
        "weight",
        F.when(F.col("weight") > 0, F.col("_s") / F.col("weight")).alias("mean"),
    )


def rmse(y: Column, prediction: Column) -> Column:
    """Aggregate: root mean squared error."""
    return F.sqrt(F.avg(F.pow(y - prediction, 2)))


def r_squared_parts(y: Column, prediction: Column) -> tuple[Column, Column]:
    """Aggregates ``(sse, sst)`` around the group's own mean (``var_pop``
    times the count is computed with stable merging, not as a difference of
    raw sums)."""
    sse = F.sum(F.pow(y - prediction, 2))
    sst = F.var_pop(y) * F.count(y)
    return sse, sst

