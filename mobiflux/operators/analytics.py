"""Province-level analytics over the published roll-ups.

Inputs are the daily province views (``movement_prov_totalday`` and its
per-origin totals), the daily transition matrix and ``covid_prov``. After the
province roll-up every table holds at most one row per day and province (or
province pair), so windows partitioned by province hold one row per day and
joins meet bounded tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiflux.functions import day_of, ratio
from mobiflux.session import cut_lineage, sized_broadcast


def movement_net_flow_daily(daily: DataFrame) -> DataFrame:
    """Daily inflow, outflow and net flow per province, excluding stays.

    Each inter-province row is exploded into two rows, an outflow of its origin
    and an inflow of its destination, then summed per (day, province): one scan
    and a single aggregation instead of a full outer join of two aggregates.
    """
    moves = daily.where(F.col("start_id") != F.col("end_id"))
    none = F.lit(None).cast("int")
    roles = F.explode(
        F.array(
            F.struct(F.col("start_id").alias("province_id"), F.col("n_crisis").alias("_out"), none.alias("_in")),
            F.struct(F.col("end_id").alias("province_id"), none.alias("_out"), F.col("n_crisis").alias("_in")),
        )
    )
    sides = moves.select("date", roles.alias("_r")).select("date", "_r.province_id", "_r._out", "_r._in")
    agg = sides.groupBy("date", "province_id").agg(
        F.coalesce(F.sum(F.col("_in").cast("long")), F.lit(0).cast("long")).alias("inflow"),
        F.coalesce(F.sum(F.col("_out").cast("long")), F.lit(0).cast("long")).alias("outflow"),
    )
    return agg.select("date", "province_id", "inflow", "outflow", (F.col("inflow") - F.col("outflow")).alias("net"))


def self_loop_share_daily(daily: DataFrame) -> DataFrame:
    """Share of each origin's daily flow that stays in the province.

    The day's total is summed as the per-origin daily view does (an INTEGER
    total) and the stay is picked from the same group, so no join is needed.
    """
    return (
        daily.groupBy("date", "start_id")
        .agg(
            F.sum(F.col("n_crisis").cast("long")).cast("int").alias("_total"),
            F.sum(F.when(F.col("end_id") == F.col("start_id"), F.col("n_crisis"))).alias("_stay"),
        )
        .select(
            "date",
            "start_id",
            F.coalesce(F.col("_stay").cast("int"), F.lit(0)).alias("stay"),
            ratio(F.coalesce(F.col("_stay"), F.lit(0)), "_total").alias("share"),
        )
    )


def top_destinations_daily(daily: DataFrame, k: int = 5) -> DataFrame:
    """Each origin's ``k`` largest other destinations per day (ties by destination id)."""
    moves = daily.where((F.col("start_id") != F.col("end_id")) & (F.col("n_crisis") > 0))
    w = Window.partitionBy("date", "start_id").orderBy(F.col("n_crisis").desc(), F.col("end_id").asc())
    ranked = moves.select("date", "start_id", F.row_number().over(w).alias("rank"), "end_id", "n_crisis")
    return ranked.where(F.col("rank") <= k).select(
        "date", "start_id", F.col("rank").cast("int").alias("rank"), "end_id", "n_crisis"
    )


def province_daily_reach(daily: DataFrame) -> DataFrame:
    """Number of other provinces each origin sends positive flow to per day (may be 0)."""
    reaches = (F.col("end_id") != F.col("start_id")) & (F.col("n_crisis") > 0)
    return daily.groupBy("date", "start_id").agg(
        F.count_distinct(F.when(reaches, F.col("end_id"))).alias("n_destinations")
    )


def outflow_change_ratio(daily_from: DataFrame) -> DataFrame:
    """Crisis over baseline daily outflow per origin."""
    return daily_from.select("date", "start_id", ratio("n_crisis", "n_baseline").alias("ratio"))


def covid_mobility_panel(covid: DataFrame, daily_from: DataFrame) -> DataFrame:
    """Daily panel per province: positives beside total outgoing flow.

    Both inputs have one row per (province, day); stacking them and taking the
    one value per side in a single aggregation replaces a full outer join.
    """
    cases = covid.select(
        "province_id",
        day_of("date_time").alias("date"),
        F.col("cases"),
        F.lit(None).cast("int").alias("n_crisis"),
        F.lit(None).cast("int").alias("n_baseline"),
    )
    moves = daily_from.select(
        F.col("start_id").alias("province_id"),
        "date",
        F.lit(None).cast("int").alias("cases"),
        "n_crisis",
        "n_baseline",
    )
    return cases.unionByName(moves).groupBy("province_id", "date").agg(
        F.max("cases").alias("cases"),
        F.max("n_crisis").alias("n_crisis"),
        F.max("n_baseline").alias("n_baseline"),
    )


def imported_case_pressure(daily_prob: DataFrame, covid: DataFrame) -> DataFrame:
    """Positives each province receives per day: other origins' cases times their share.

    ``covid`` is bounded by days x provinces and is broadcast after a size check.
    """
    cases = sized_broadcast(
        covid.select(F.col("province_id").alias("start_id"), day_of("date_time").alias("date"), F.col("cases"))
    )
    moves = daily_prob.where(F.col("start_id") != F.col("end_id"))
    joined = moves.join(cases, ["date", "start_id"], "left")
    return joined.groupBy("date", "end_id").agg(
        F.coalesce(F.sum(F.col("cases").cast("double") * F.col("n_crisis_prob")), F.lit(0.0)).alias("pressure")
    )


def lagged_mobility_case_correlation(daily_from: DataFrame, covid: DataFrame, lag_days: int = 14) -> DataFrame:
    """Per province, Pearson correlation of daily outflow with positives ``lag_days`` later.

    NULL when fewer than 3 pairs or either series is constant.
    """
    x = daily_from.where(F.col("n_crisis").isNotNull()).select(
        F.col("start_id").alias("province_id"), "date", F.col("n_crisis").cast("double").alias("x")
    )
    y = covid.where(F.col("cases").isNotNull()).select(
        "province_id",
        F.date_sub(day_of("date_time"), lag_days).alias("date"),
        F.col("cases").cast("double").alias("y"),
    )
    agg = x.join(y, ["province_id", "date"], "inner").groupBy("province_id").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.corr("x", "y").alias("_r"),
        F.var_samp("x").alias("_vx"),
        F.var_samp("y").alias("_vy"),
    )
    ok = (F.col("n_pairs") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select("province_id", "n_pairs", F.when(ok, F.col("_r")).alias("r"))


def outflow_anomalies(daily_from: DataFrame, history_days: int = 28, min_history: int = 7, threshold: float = 3.0) -> DataFrame:
    """Days whose outflow lies more than ``threshold`` sample deviations from the prior weeks.

    History is a RANGE frame of the ``history_days`` calendar days before each day
    within the origin's partition (one row per day).
    """
    rows = daily_from.where(F.col("n_crisis").isNotNull())
    w = (
        Window.partitionBy("start_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-history_days, -1)
    )
    x = F.col("n_crisis").cast("double")
    stats = rows.select(
        "date",
        "start_id",
        "n_crisis",
        F.count(x).over(w).alias("_n"),
        F.avg(x).over(w).alias("_mean"),
        F.stddev_samp(x).over(w).alias("_sd"),
    )
    scored = stats.where((F.col("_n") >= min_history) & (F.col("_sd") > 0)).select(
        "date", "start_id", "n_crisis", ((F.col("n_crisis") - F.col("_mean")) / F.col("_sd")).alias("z")
    )
    return scored.where(F.abs(F.col("z")) > threshold)


def approx_outflow_quantiles(daily_from: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each origin's daily outflow.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across tasks; its rank error is at most 1/accuracy of the group size.
    """
    vals = daily_from.where(F.col("n_crisis").isNotNull())
    q = F.percentile_approx(F.col("n_crisis"), [0.5, 0.9], accuracy)
    return vals.groupBy("start_id").agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q")).select(
        "start_id",
        "n_values",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
    )


def approx_distinct_tiles_daily(population_tile: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct populated tiles per day (HyperLogLog++, relative sd ``rsd``)."""
    return population_tile.groupBy(day_of("date_time").alias("date")).agg(
        F.approx_count_distinct("quadkey", rsd).cast("double").alias("n_tiles")
    )


def tile_pair_heavy_hitters(movement_tile: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Tile pairs carrying at least ``min_share`` of all crisis-period tile movement.

    Pair sums are an ordinary partial-combine aggregation; the grand total is one
    scalar. At most 1/min_share pairs can qualify, so the result is small.
    The shares are exact, which satisfies any approximation tolerance.
    """
    vals = movement_tile.where(F.col("n_crisis").isNotNull())
    # Pair sums are materialised once, so the raw lines are scanned a single time.
    pairs = cut_lineage(
        vals.groupBy("start_quadkey", "end_quadkey").agg(F.sum(F.col("n_crisis").cast("double")).alias("_s"))
    )
    total = pairs.agg(F.sum("_s").alias("t")).collect()[0]["t"]
    if not total:
        return vals.sparkSession.createDataFrame([], "start_quadkey string, end_quadkey string, share double")
    return pairs.select(
        "start_quadkey", "end_quadkey", (F.col("_s") / F.lit(float(total))).alias("share")
    ).where(F.col("share") >= F.lit(min_share))


def movement_prov_monthly_summary(daily: DataFrame) -> DataFrame:
    """Per province and calendar month: crisis-period outflow to, inflow from, and stays.

    Each daily pair row contributes to its origin's outflow (or stay, for a
    self-loop) and to its destination's inflow: rows are exploded into those
    roles and summed in one aggregation. Sums skip NULLs and an empty sum is 0.
    """
    from mobiflux.functions import month_of

    c = F.col("n_crisis").cast("long")
    none = F.lit(None).cast("long")
    moved = F.col("start_id") != F.col("end_id")
    as_origin = F.struct(
        F.col("start_id").alias("province_id"),
        F.when(moved, c).alias("_out"),
        none.alias("_in"),
        F.when(~moved, c).alias("_stay"),
    )
    as_destination = F.struct(F.col("end_id").alias("province_id"), none.alias("_out"), c.alias("_in"), none.alias("_stay"))
    # a stay is counted once, for its origin; a move once for each end
    roles = F.explode(F.when(moved, F.array(as_origin, as_destination)).otherwise(F.array(as_origin)))
    sides = daily.select(month_of("date").alias("month"), roles.alias("_r")).select(
        "month", "_r.province_id", "_r._out", "_r._in", "_r._stay"
    )
    zero = F.lit(0).cast("long")
    return sides.groupBy("month", "province_id").agg(
        F.coalesce(F.sum("_out"), zero).alias("outflow"),
        F.coalesce(F.sum("_in"), zero).alias("inflow"),
        F.coalesce(F.sum("_stay"), zero).alias("stay"),
    )


def colocation_weekly_probabilities(colocation_prov: DataFrame) -> DataFrame:
    """Share of each province's weekly co-location strength held with each province.

    The window partition is one province and week, holding one row per partner
    province.
    """
    w = Window.partitionBy("date_time", "province1_id")
    return colocation_prov.select(
        "date_time", "province1_id", "province2_id", ratio("link_value", F.sum("link_value").over(w)).alias("share")
    )


# Reference SQL (DuckDB); placeholders are the upstream relations.
MOVEMENT_NET_FLOW_DAILY_SQL = """
WITH m AS (SELECT * FROM ({movement_prov_totalday}) WHERE start_id <> end_id),
s AS (SELECT date, start_id AS province_id, n_crisis AS o, NULL::INTEGER AS i FROM m
      UNION ALL SELECT date, end_id, NULL, n_crisis FROM m)
SELECT date, province_id, CAST(coalesce(SUM(i), 0) AS BIGINT) AS inflow, CAST(coalesce(SUM(o), 0) AS BIGINT) AS outflow,
       CAST(coalesce(SUM(i), 0) - coalesce(SUM(o), 0) AS BIGINT) AS net
FROM s GROUP BY 1, 2
"""

SELF_LOOP_SHARE_DAILY_SQL = """
SELECT f.date, f.start_id, CAST(coalesce(d.n_crisis, 0) AS INTEGER) AS stay,
       CAST(coalesce(d.n_crisis, 0) AS DOUBLE) / NULLIF(f.n_crisis, 0) AS share
FROM ({movement_prov_totalday_totalfrom}) f
LEFT JOIN ({movement_prov_totalday}) d ON d.date = f.date AND d.start_id = f.start_id AND d.end_id = f.start_id
"""

TOP_DESTINATIONS_DAILY_SQL = """
SELECT date, start_id, CAST(rank AS INTEGER) AS rank, end_id, n_crisis FROM (
  SELECT date, start_id, end_id, n_crisis,
         row_number() OVER (PARTITION BY date, start_id ORDER BY n_crisis DESC, end_id ASC) AS rank
  FROM ({movement_prov_totalday}) WHERE start_id <> end_id AND n_crisis > 0)
WHERE rank <= 5
"""

PROVINCE_DAILY_REACH_SQL = """
SELECT date, start_id, COUNT(DISTINCT CASE WHEN end_id <> start_id AND n_crisis > 0 THEN end_id END) AS n_destinations
FROM ({movement_prov_totalday}) GROUP BY 1, 2
"""

OUTFLOW_CHANGE_RATIO_SQL = """
SELECT date, start_id, CAST(n_crisis AS DOUBLE) / NULLIF(n_baseline, 0) AS ratio
FROM ({movement_prov_totalday_totalfrom})
"""

COVID_MOBILITY_PANEL_SQL = """
SELECT coalesce(c.province_id, m.start_id) AS province_id, coalesce(CAST(c.date_time AS DATE), m.date) AS date,
       c.cases, m.n_crisis, m.n_baseline
FROM ({covid_prov}) c FULL OUTER JOIN ({movement_prov_totalday_totalfrom}) m
  ON m.start_id = c.province_id AND m.date = CAST(c.date_time AS DATE)
"""

IMPORTED_CASE_PRESSURE_SQL = """
SELECT p.date, p.end_id, coalesce(SUM(CAST(c.cases AS DOUBLE) * p.n_crisis_prob), 0.0) AS pressure
FROM ({movement_daily_probabilities}) p
LEFT JOIN ({covid_prov}) c ON c.province_id = p.start_id AND CAST(c.date_time AS DATE) = p.date
WHERE p.start_id <> p.end_id
GROUP BY 1, 2
"""

LAGGED_MOBILITY_CASE_CORRELATION_SQL = """
WITH pairs AS (
  SELECT f.start_id AS province_id, CAST(f.n_crisis AS DOUBLE) AS x, CAST(c.cases AS DOUBLE) AS y
  FROM ({movement_prov_totalday_totalfrom}) f
  JOIN ({covid_prov}) c ON c.province_id = f.start_id AND CAST(c.date_time AS DATE) = f.date + INTERVAL 14 DAYS
  WHERE f.n_crisis IS NOT NULL AND c.cases IS NOT NULL)
SELECT province_id, COUNT(*) AS n_pairs,
       CASE WHEN COUNT(*) >= 3 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS r
FROM pairs GROUP BY 1
"""

OUTFLOW_ANOMALIES_SQL = """
WITH r AS (SELECT date, start_id, n_crisis FROM ({movement_prov_totalday_totalfrom}) WHERE n_crisis IS NOT NULL),
s AS (SELECT date, start_id, n_crisis,
        COUNT(n_crisis) OVER w AS n, AVG(CAST(n_crisis AS DOUBLE)) OVER w AS mean,
        STDDEV_SAMP(CAST(n_crisis AS DOUBLE)) OVER w AS sd
      FROM r WINDOW w AS (PARTITION BY start_id ORDER BY date
                          RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING))
SELECT date, start_id, n_crisis, (n_crisis - mean) / sd AS z FROM s
WHERE n >= 7 AND sd > 0 AND abs((n_crisis - mean) / sd) > 3
"""

DISTINCT_TILES_DAILY_SQL = """
SELECT CAST(date_time AS DATE) AS date, CAST(COUNT(DISTINCT quadkey) AS DOUBLE) AS n_tiles
FROM ({population_tile}) GROUP BY 1
"""

TILE_PAIR_HEAVY_HITTERS_SQL = """
WITH v AS (SELECT start_quadkey, end_quadkey, CAST(n_crisis AS DOUBLE) AS c FROM ({movement_tile}) WHERE n_crisis IS NOT NULL),
t AS (SELECT SUM(c) AS total FROM v)
SELECT start_quadkey, end_quadkey, SUM(c) / (SELECT total FROM t) AS share
FROM v GROUP BY 1, 2 HAVING SUM(c) / (SELECT total FROM t) >= 0.001
"""

MOVEMENT_PROV_MONTHLY_SUMMARY_SQL = """
WITH d AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, start_id, end_id, CAST(n_crisis AS BIGINT) AS c
           FROM ({movement_prov_totalday})),
s AS (SELECT month, start_id AS province_id, CASE WHEN start_id <> end_id THEN c END AS o, NULL::BIGINT AS i,
             CASE WHEN start_id = end_id THEN c END AS st FROM d
      UNION ALL SELECT month, end_id, NULL, c, NULL FROM d WHERE start_id <> end_id)
SELECT month, province_id, CAST(coalesce(SUM(o), 0) AS BIGINT) AS outflow, CAST(coalesce(SUM(i), 0) AS BIGINT) AS inflow,
       CAST(coalesce(SUM(st), 0) AS BIGINT) AS stay
FROM s GROUP BY 1, 2
"""

COLOCATION_WEEKLY_PROBABILITIES_SQL = """
SELECT date_time, province1_id, province2_id,
       link_value / NULLIF(SUM(link_value) OVER (PARTITION BY date_time, province1_id), 0) AS share
FROM ({colocation_prov})
"""
