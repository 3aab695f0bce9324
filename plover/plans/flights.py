"""Jobs over the typed flight table (``ontime``): summaries, frequencies,
distinct counts, exact and approximate medians, histograms, box plots,
ordering and sampling, and the user-function wrappers' standard jobs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.functions.scalar import clamp
from plover.operators import ordering, relational, stats, user
from plover.session import read_table

ROUTE = ["unique_carrier", "month", "origin", "dest"]


def _ontime(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ontime")


def busiest_origin(spark: SparkSession, data_dir: str) -> str:
    """The most frequent origin of the flight table (ties to the smaller
    code): the default airport of the lookup and screening jobs."""
    top = (
        _ontime(spark, data_dir)
        .groupBy("origin")
        .count()
        .orderBy(F.desc("count"), F.asc("origin"))
        .first()
    )
    return top["origin"] if top else ""


BUSIEST_ORIGIN_SQL = "(SELECT origin FROM ontime GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


# --- simple grouped summaries -------------------------------------------------


def carrier_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay per carrier, ignoring missing delays."""
    return _ontime(spark, data_dir).groupBy("unique_carrier").agg(
        F.avg("dep_delay").alias("mean_dep_delay")
    )


CARRIER_MEAN_DELAY_SQL = """
SELECT unique_carrier, avg(dep_delay) AS mean_dep_delay FROM ontime GROUP BY 1
"""


def carrier_delay_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and sample standard deviation of arrival delay per carrier."""
    return relational.group_moments(_ontime(spark, data_dir), ["unique_carrier"], "arr_delay")


CARRIER_DELAY_MOMENTS_SQL = """
SELECT unique_carrier, count(arr_delay) AS n, avg(arr_delay) AS mean, stddev_samp(arr_delay) AS sd
FROM ontime GROUP BY 1
"""


def delay_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global minimum and maximum departure delay, ignoring missing values."""
    return _ontime(spark, data_dir).agg(
        F.min("dep_delay").alias("min_dep_delay"), F.max("dep_delay").alias("max_dep_delay")
    )


DELAY_RANGE_SQL = "SELECT min(dep_delay) AS min_dep_delay, max(dep_delay) AS max_dep_delay FROM ontime"


def busiest_destinations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest destinations with their flight counts and rank.

    A partial count per destination, then a top-k (each task keeps only k
    rows); the rank is numbered on those k rows.
    """
    top = relational.top_frequencies(_ontime(spark, data_dir), "dest", k, "flights")
    return top.select("rank", "dest", "flights")


BUSIEST_DESTINATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY flights DESC, dest) AS INTEGER) AS rank, dest, flights
FROM (SELECT dest, count(*) AS flights FROM ontime GROUP BY 1) ORDER BY flights DESC, dest LIMIT 10
"""


def tail_number_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct non-null tail numbers (junk values count)."""
    return relational.count_distinct_values(_ontime(spark, data_dir), "tail_num", "tails")


TAIL_NUMBER_COUNT_SQL = "SELECT count(DISTINCT tail_num) AS tails FROM ontime"


def screened_row_count(spark: SparkSession, data_dir: str, code: str | None = None) -> DataFrame:
    """All flights, those left by the model screen, those from airport
    ``code`` (default: the busiest origin) and those of them under 1000 miles.
    One pass with conditional counts."""
    if code is None:
        code = busiest_origin(spark, data_dir)
    from plover.models.linear import screen_condition

    from_code = F.col("origin") == code
    return _ontime(spark, data_dir).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(screen_condition()).alias("screened"),
        F.count_if(from_code).alias("sfo_like"),
        F.count_if(from_code & (F.col("distance") < 1000)).alias("short"),
    )


SCREENED_ROW_COUNT_SQL = f"""
SELECT count(*) AS flights,
  count(*) FILTER (WHERE arr_delay IS NOT NULL AND distance IS NOT NULL AND day_of_week IS NOT NULL
                   AND arr_delay > -30 AND arr_delay < 720) AS screened,
  count(*) FILTER (WHERE origin = {BUSIEST_ORIGIN_SQL}) AS sfo_like,
  count(*) FILTER (WHERE origin = {BUSIEST_ORIGIN_SQL} AND distance < 1000) AS short
FROM ontime
"""


def dest_factor_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination as a factor: sorted distinct levels with codes 1..L.

    The window runs over the level table (one row per distinct airport),
    never over the flights.
    """
    return relational.encode_factor(_ontime(spark, data_dir), "dest")


DEST_FACTOR_CODES_SQL = """
SELECT dest, CAST(row_number() OVER (ORDER BY dest) AS INTEGER) AS code
FROM (SELECT DISTINCT dest FROM ontime WHERE dest IS NOT NULL)
"""


# --- medians ----------------------------------------------------------------


def route_delay_medians_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median delays per carrier, month and route.

    ``percentile_approx`` keeps a bounded sketch per group and returns an
    actual value whose rank is within ``m / accuracy`` of the middle, so even
    a group far too large for exact value counts stays in bounded memory.
    """
    return _ontime(spark, data_dir).groupBy(*ROUTE).agg(
        F.percentile_approx("arr_delay", 0.5, accuracy).alias("approx_arr_delay"),
        F.percentile_approx("dep_delay", 0.5, accuracy).alias("approx_dep_delay"),
    )


def distinct_tails_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tail numbers per carrier and year (HyperLogLog++;
    ``rsd`` is the relative standard deviation)."""
    return _ontime(spark, data_dir).groupBy("unique_carrier", "year").agg(
        F.approx_count_distinct("tail_num", rsd).alias("approx_tails")
    )


def _median_reducer(pdf: pd.DataFrame) -> pd.DataFrame:
    """Standard reducer: per route, the count and median of each delay.

    Vectorised over all routes of the frame: within each (route, measure)
    the values arrive sorted, so the middle ranks are found on the running
    weight.
    """
    keys = ROUTE + ["measure"]
    routes = pdf[ROUTE].drop_duplicates()
    valid = pdf[pdf["value"].notna()].reset_index(drop=True)
    out = routes.set_index(ROUTE)
    if len(valid):
        g = valid.groupby(keys, sort=False)["weight"]
        n = g.transform("sum")
        cum = g.cumsum()
        prev = cum - valid["weight"]
        lo_rank, hi_rank = (n + 1) // 2, n // 2 + 1
        lo = valid[(cum >= lo_rank) & (prev < lo_rank)].set_index(keys)["value"].astype("float64")
        hi = valid[(cum >= hi_rank) & (prev < hi_rank)].set_index(keys)["value"].astype("float64")
        med = ((lo + hi) / 2).unstack("measure")
        cnt = g.sum().unstack("measure")
    else:
        med = cnt = pd.DataFrame(index=out.index)
    for measure, tag in (("arr_delay", "arr"), ("dep_delay", "dep")):
        n_col = cnt[measure] if measure in cnt else None
        m_col = med[measure] if measure in med else None
        out[f"{tag}_n"] = (n_col.reindex(out.index) if n_col is not None else 0)
        out[f"median_{tag}_delay"] = (m_col.reindex(out.index) if m_col is not None else np.nan)
    out = out.reset_index()
    out["arr_n"] = out["arr_n"].fillna(0).astype("int64")
    out["dep_n"] = out["dep_n"].fillna(0).astype("int64")
    return out[ROUTE + ["arr_n", "dep_n", "median_arr_delay", "median_dep_delay"]]


USER_GROUP_REDUCER_SCHEMA = (
    "unique_carrier string, month int, origin string, dest string, arr_n bigint, dep_n bigint, "
    "median_arr_delay double, median_dep_delay double"
)


def user_group_reducer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-route median delays by a user reducer that sees all values of a
    key, with the number of values behind each median."""
    flights = _ontime(spark, data_dir)
    cols = ["unique_carrier", "month", "origin", "dest", "arr_n", "dep_n", "median_arr_delay", "median_dep_delay"]
    reduced = user.reduce_groups(
        flights, ROUTE, ["arr_delay", "dep_delay"], _median_reducer, USER_GROUP_REDUCER_SCHEMA
    )
    return reduced.select(*cols)


USER_GROUP_REDUCER_SQL = """
SELECT unique_carrier, month, origin, dest, count(arr_delay) AS arr_n, count(dep_delay) AS dep_n,
  quantile_cont(CAST(arr_delay AS DOUBLE), 0.5) AS median_arr_delay,
  quantile_cont(CAST(dep_delay AS DOUBLE), 0.5) AS median_dep_delay
FROM ontime GROUP BY ALL
"""


def _delay_state(rows: pd.DataFrame) -> pd.DataFrame:
    v = rows["arr_delay"].astype("Int64")
    g = pd.DataFrame({"origin": rows["origin"], "v": v}).groupby("origin", dropna=False, sort=False)["v"]
    return pd.DataFrame(
        {"n": g.count(), "total": g.sum(min_count=1), "min_delay": g.min(), "max_delay": g.max()}
    ).reset_index()


def _combine_delay_states(states: pd.DataFrame) -> pd.DataFrame:
    g = states.astype({"total": "Int64", "min_delay": "Int64", "max_delay": "Int64"}).groupby(
        "origin", dropna=False, sort=False
    )
    return pd.DataFrame(
        {
            "n": g["n"].sum(),
            "total": g["total"].sum(min_count=1),
            "min_delay": g["min_delay"].min(),
            "max_delay": g["max_delay"].max(),
        }
    ).reset_index()


def _finish_delay_state(state: pd.DataFrame) -> pd.DataFrame:
    return state.astype({"n": "int64", "total": "Int64", "min_delay": "Int32", "max_delay": "Int32"})


def user_associative_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum, minimum and maximum of arrival delay per origin with a
    user combiner that is associative and commutative."""
    schema = "origin string, n bigint, total bigint, min_delay int, max_delay int"
    flights = _ontime(spark, data_dir).select("origin", "arr_delay")
    return user.reduce_associative(
        flights,
        ["origin"],
        _delay_state,
        _combine_delay_states,
        _finish_delay_state,
        "origin string, n bigint, total bigint, min_delay bigint, max_delay bigint",
        schema,
    )


USER_ASSOCIATIVE_COMBINE_SQL = """
SELECT origin, count(arr_delay) AS n, sum(arr_delay) AS total,
       min(arr_delay) AS min_delay, max(arr_delay) AS max_delay
FROM ontime GROUP BY 1
"""


def late_flag(limit: int):
    """Standard per-record function: arrival delay above ``limit`` minutes,
    null when the delay is missing."""

    def flag(arr_delay: pd.Series) -> pd.Series:
        return arr_delay.astype("Int64") > limit

    return flag


def user_record_flags(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    """Flag late arrivals with a user per-record function (one value per row)."""
    flights = _ontime(spark, data_dir)
    late = user.map_records(late_flag(limit), "boolean", F.col("arr_delay"))
    return flights.select("flight_id", late.alias("late"))


USER_RECORD_FLAGS_SQL = "SELECT flight_id, arr_delay > 15 AS late FROM ontime"


# --- histograms and box plots -----------------------------------------------

DEFAULT_DELAY_BREAKS = [float(x) for x in range(0, 61, 5)]


def censored_departure_delay() -> F.Column:
    """Departure delay censored to [0, 60] minutes (null stays null)."""
    return clamp("dep_delay", 0, 60)


def censored_delay_histogram(
    spark: SparkSession, data_dir: str, breaks: list[float] | None = None
) -> DataFrame:
    """Histogram of censored departure delay per carrier in right-closed bins."""
    edges = breaks or DEFAULT_DELAY_BREAKS
    return stats.histogram(_ontime(spark, data_dir), ["unique_carrier"], censored_departure_delay(), edges)


CENSORED_DELAY_HISTOGRAM_SQL = """
WITH y AS (
  SELECT unique_carrier, CASE WHEN dep_delay < 0 THEN 0 WHEN dep_delay > 60 THEN 60 ELSE dep_delay END AS y
  FROM ontime WHERE dep_delay IS NOT NULL
),
b AS (SELECT unique_carrier, CASE WHEN y = 0 THEN 1 ELSE CAST(ceil(y / 5.0) AS INTEGER) END AS bin FROM y),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 13) t(i)),
c AS (SELECT DISTINCT unique_carrier FROM y)
SELECT c.unique_carrier, bins.bin, CAST(5 * (bins.bin - 1) AS DOUBLE) AS lower, CAST(5 * bins.bin AS DOUBLE) AS upper,
  (SELECT count(*) FROM b WHERE b.unique_carrier = c.unique_carrier AND b.bin = bins.bin) AS count
FROM c, bins
"""


def delay_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of censored departure delay per carrier."""
    out = stats.boxplot_stats(_ontime(spark, data_dir), ["unique_carrier"], censored_departure_delay())
    return out.select(
        "unique_carrier", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


DELAY_BOXPLOT_STATS_SQL = """
WITH y AS (
  SELECT unique_carrier, CAST(CASE WHEN dep_delay < 0 THEN 0 WHEN dep_delay > 60 THEN 60 ELSE dep_delay END AS DOUBLE) AS y
  FROM ontime WHERE dep_delay IS NOT NULL
),
q AS (
  SELECT unique_carrier, count(*) AS n, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median,
         quantile_cont(y, 0.75) AS q3
  FROM y GROUP BY 1
),
w AS (
  SELECT q.*, (SELECT min(y) FROM y WHERE y.unique_carrier = q.unique_carrier AND y >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
              (SELECT max(y) FROM y WHERE y.unique_carrier = q.unique_carrier AND y <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
  FROM q
)
SELECT w.*, (SELECT count(*) FROM y WHERE y.unique_carrier = w.unique_carrier
             AND (y < lower_whisker OR y > upper_whisker)) AS outliers
FROM w
"""


def five_number_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey's five numbers of arrival delay per carrier."""
    return stats.five_number(_ontime(spark, data_dir), ["unique_carrier"], "arr_delay")


FIVE_NUMBER_SUMMARY_SQL = """
WITH x AS (
  SELECT unique_carrier, CAST(arr_delay AS DOUBLE) AS v,
         row_number() OVER (PARTITION BY unique_carrier ORDER BY arr_delay) AS r,
         count(*) OVER (PARTITION BY unique_carrier) AS n
  FROM ontime WHERE arr_delay IS NOT NULL
),
d AS (SELECT *, floor((n + 3) / 2) / 2 AS d FROM x)
SELECT unique_carrier, min(v) AS min,
  (max(v) FILTER (WHERE r = floor(d)) + max(v) FILTER (WHERE r = ceil(d))) / 2 AS lower_hinge,
  (max(v) FILTER (WHERE r = (n + 1) // 2) + max(v) FILTER (WHERE r = n // 2 + 1)) / 2 AS median,
  (max(v) FILTER (WHERE r = n + 1 - floor(d)) + max(v) FILTER (WHERE r = n + 1 - ceil(d))) / 2 AS upper_hinge,
  max(v) AS max
FROM d GROUP BY 1
"""


# --- order and sampling -----------------------------------------------------


def exact_sample(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """Exactly ``n`` flights without replacement, reproducible from ``seed``."""
    picked = ordering.exact_sample(_ontime(spark, data_dir).select("flight_id"), n, seed, "flight_id")
    return picked.select("flight_id", (F.col("_h") / F.lit(float(2**52))).alias("u"))


EXACT_SAMPLE_SQL = """
WITH h AS (
  SELECT flight_id, CAST(('0x' || substr(md5('42:' || CAST(flight_id AS VARCHAR)), 1, 13)) AS BIGINT) AS h FROM ontime
)
SELECT flight_id, h / 4503599627370496.0 AS u FROM h ORDER BY h, flight_id LIMIT 100
"""


def head_tail_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First and last ``n`` flights in flight_id order, with their positions
    in the whole order.  Two top-k plans and one count."""
    flights = _ontime(spark, data_dir).select("flight_id")
    total = flights.count()
    w_head = Window.orderBy("flight_id")
    head = ordering.head_rows(flights, n, ["flight_id"]).select(
        F.lit("head").alias("end"), F.row_number().over(w_head).cast("bigint").alias("position"), "flight_id"
    )
    w_tail = Window.orderBy(F.desc("flight_id"))
    tail = ordering.tail_rows(flights, n, ["flight_id"]).select(
        F.lit("tail").alias("end"),
        (F.lit(total + 1) - F.row_number().over(w_tail)).cast("bigint").alias("position"),
        "flight_id",
    )
    return head.unionByName(tail)


HEAD_TAIL_ROWS_SQL = """
WITH o AS (SELECT flight_id, row_number() OVER (ORDER BY flight_id) AS p, count(*) OVER () AS n FROM ontime)
SELECT 'head' AS "end", p AS position, flight_id FROM o WHERE p <= 5
UNION ALL
SELECT 'tail' AS "end", p AS position, flight_id FROM o WHERE p > n - 5
"""


def schedule_order() -> list:
    """Schedule order: year, month, day, scheduled departure (nulls last),
    then flight_id, which makes it a total order."""
    return [
        F.asc_nulls_last("year"),
        F.asc_nulls_last("month"),
        F.asc_nulls_last("day_of_month"),
        F.asc_nulls_last("crs_dep_time"),
        F.asc("flight_id"),
    ]


def global_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gapless row number of every flight in schedule order."""
    flights = _ontime(spark, data_dir).select("flight_id", "year", "month", "day_of_month", "crs_dep_time")
    return ordering.number_rows(flights, schedule_order()).select("flight_id", "row_no")


GLOBAL_ROW_NUMBERS_SQL = """
SELECT flight_id, row_number() OVER (ORDER BY year, month, day_of_month, crs_dep_time NULLS LAST, flight_id) AS row_no
FROM ontime
"""
