"""What storms cost: damage records against filed claims, and deaths against route and wind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions import scalar as fx
from plover.models import linear as lm
from plover.plans.storms import CLEAN_FIXES_SQL, clean_fixes
from plover.session import read_table


def storm_name() -> Column:
    """The name by which records of a storm are matched: lower case, without outer white space."""
    return F.lower(F.regexp_replace("name", r"^\s+|\s+$", ""))


_NAME_SQL = r"lower(regexp_replace(name, '^\s+|\s+$', '', 'g'))"
_MONEY_SQL = r"TRY_CAST(trim(regexp_replace(trim(damage), '\$', '')) AS DOUBLE)"


def storm_claim_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded damage of each storm against the sum of its claims, both in millions of dollars.

    Storms that only one side knows are kept. Each side is summed before the two
    meet, so a storm with very many claims is one row by then.
    """
    storm = [storm_name().alias("name"), F.col("season").try_cast("int").alias("season")]
    damage = fx.parse_money("damage")
    records = read_table(spark, data_dir, "storm_impacts").groupBy(*storm).agg(F.count("*").alias("records"), F.sum(damage * 1000).alias("recorded"))
    claims = read_table(spark, data_dir, "storm_claims").groupBy(*storm).agg(
        F.count("*").alias("claims"), F.sum(damage / 1000).alias("claimed"), F.count_if(damage.isNull()).alias("unreadable")
    )
    number = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return records.unionByName(claims, allowMissingColumns=True).groupBy("name", "season").agg(
        number("records"), number("claims"), F.sum("recorded").alias("recorded"), F.sum("claimed").alias("claimed"), number("unreadable")
    )


STORM_CLAIM_RECONCILIATION_SQL = f"""
SELECT {_NAME_SQL} AS name, TRY_CAST(season AS INTEGER) AS season, count(*) FILTER (WHERE side = 'r') AS records,
  count(*) FILTER (WHERE side = 'c') AS claims, sum({_MONEY_SQL} * 1000) FILTER (WHERE side = 'r') AS recorded,
  sum({_MONEY_SQL} / 1000) FILTER (WHERE side = 'c') AS claimed, count(*) FILTER (WHERE side = 'c' AND {_MONEY_SQL} IS NULL) AS unreadable
FROM (SELECT name, season, damage, 'r' AS side FROM storm_impacts UNION ALL SELECT name, season, damage, 'c' FROM storm_claims)
GROUP BY 1, 2
"""


def deaths_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """``deaths`` of each damage record beside its storm's share of fixes in the Gulf of Mexico and its peak wind."""
    fixes = clean_fixes(read_table(spark, data_dir, "storm_fixes")).where("basin = 'NA' and name is not null")
    storms = fixes.groupBy(storm_name().alias("storm"), F.col("season").alias("of_season")).agg(
        F.avg(F.coalesce(fx.strip_spaces("sub_basin") == "GM", F.lit(False)).cast("int")).alias("gulf"), F.max("wind_kt").alias("peak_wind")
    )
    deaths = read_table(spark, data_dir, "storm_impacts").where("deaths is not null").select(
        storm_name().alias("storm"), F.col("season").try_cast("int").alias("of_season"), "deaths"
    )
    return deaths.join(storms, ["storm", "of_season"]).select("deaths", "gulf", "peak_wind")


DEATHS_BY_ROUTE_SQL = f"""
WITH t AS (
  SELECT {_NAME_SQL} AS storm, season, avg(CASE WHEN replace(sub_basin, ' ', '') = 'GM' THEN 1 ELSE 0 END) AS gulf, max(wind_kt) AS peak_wind
  FROM ({CLEAN_FIXES_SQL}) WHERE basin = 'NA' AND name IS NOT NULL GROUP BY 1, 2
)
SELECT i.deaths, t.gulf, t.peak_wind
FROM (SELECT {_NAME_SQL} AS storm, TRY_CAST(season AS INTEGER) AS season, deaths FROM storm_impacts WHERE deaths IS NOT NULL) i JOIN t USING (storm, season)
"""


def storm_death_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of deaths on route and peak wind: ``term``, ``coefficient``, ``std_error`` and ``n``."""
    rows, features = deaths_by_route(spark, data_dir), [F.lit(1.0), F.col("gulf"), F.col("peak_wind")]
    sums = lm.gram_sums(rows, features, F.col("deaths").cast("double")).first()
    known = sums is not None and None not in sums
    normal = lm.Normal.from_gram(lm.gram_from_row(sums, len(features) + 1)) if known else None
    return lm.term_estimates(spark, normal, ["intercept", "gulf", "peak_wind"])
