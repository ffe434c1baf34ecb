"""Transition matrices: shares of an origin's (or a pair's) flow.

Ratios are computed with windows over already aggregated rows, so a window
partition holds at most one row per destination (per origin and day) or one row
per day (per pair); neither grows with the raw line count. Ratios are
fractional divisions that give NULL for a NULL operand or a zero divisor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiflux.functions import day_of, ratio


def _share_over(df: DataFrame, keys: list[str], window, suffix: str) -> DataFrame:
    return df.select(
        *keys,
        ratio("n_crisis", F.sum("n_crisis").over(window)).alias(f"n_crisis_{suffix}"),
        ratio("n_baseline", F.sum("n_baseline").over(window)).alias(f"n_baseline_{suffix}"),
    )


def movement_daily_probabilities(daily: DataFrame) -> DataFrame:
    """Share of each origin's daily flow going to each destination."""
    w = Window.partitionBy("date", "start_id")
    return _share_over(daily, ["date", "start_id", "end_id"], w, "prob")


def movement_total_probabilities(pair_totals: DataFrame) -> DataFrame:
    """All-time transition matrix: a ratio of sums, not a mean of daily ratios."""
    w = Window.partitionBy("start_id")
    return _share_over(pair_totals, ["start_id", "end_id"], w, "prob")


def movement_weekra_probabilities(daily: DataFrame, radius_days: int = 3) -> DataFrame:
    """A day's pair flow over the same pair's flow from ``radius`` days before to after.

    The frame is a RANGE over calendar days, so missing days simply shrink it.
    Filter dates only after calling this, since each row looks ``radius`` days out.
    """
    w = (
        Window.partitionBy("start_id", "end_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-radius_days, radius_days)
    )
    return _share_over(daily, ["date", "start_id", "end_id"], w, "7ddprob")


def movement_weekly_transition_matrix(daily: DataFrame, radius_days: int = 3) -> DataFrame:
    """Centred multi-day transition matrix.

    For each (day, origin, destination) row: the pair's flow over the days around
    it divided by the origin's total flow over the same days. The origin total is
    a RANGE window over all of the origin's rows, computed first; the data is then
    already hash-partitioned by origin, which also satisfies the per-pair window,
    so both windows share one exchange and no join is needed.
    """
    days = F.unix_date("date")
    pair_w = Window.partitionBy("start_id", "end_id").orderBy(days).rangeBetween(-radius_days, radius_days)
    origin_w = Window.partitionBy("start_id").orderBy(days).rangeBetween(-radius_days, radius_days)
    with_origin = daily.select(
        "date",
        "start_id",
        "end_id",
        "n_crisis",
        "n_baseline",
        F.sum("n_crisis").over(origin_w).alias("_wc"),
        F.sum("n_baseline").over(origin_w).alias("_wb"),
    )
    return with_origin.select(
        "date",
        "start_id",
        "end_id",
        F.sum("n_crisis").over(pair_w).alias("_pc"),
        F.sum("n_baseline").over(pair_w).alias("_pb"),
        "_wc",
        "_wb",
    ).select(
        "date",
        "start_id",
        "end_id",
        ratio("_pc", "_wc").alias("n_crisis_prob"),
        ratio("_pb", "_wb").alias("n_baseline_prob"),
    )


def tile_daily_probabilities(movement_tile: DataFrame) -> DataFrame:
    """Daily tile transition matrix from typed tile movement.

    Lines are first summed per (day, start tile, end tile) with map-side partial
    aggregation; the per-origin total is then a window over those sums. A
    window partition holds one row per destination tile of one start tile and
    day, however many lines that tile has, and spills to disk if it is large.
    (Joining separately aggregated totals instead would scan the raw lines twice.)
    """
    triples = movement_tile.groupBy(day_of("date_time").alias("date"), "start_quadkey", "end_quadkey").agg(
        F.sum(F.col("n_crisis").cast("double")).alias("n_crisis"),
        F.sum(F.col("n_baseline").cast("double")).alias("n_baseline"),
    )
    w = Window.partitionBy("date", "start_quadkey")
    return _share_over(triples, ["date", "start_quadkey", "end_quadkey"], w, "prob")


# Reference SQL (DuckDB); placeholders are filled with the upstream queries.
MOVEMENT_DAILY_PROBABILITIES_SQL = """
SELECT date, start_id, end_id,
  CAST(n_crisis AS DOUBLE) / NULLIF(SUM(n_crisis) OVER (PARTITION BY date, start_id), 0) AS n_crisis_prob,
  CAST(n_baseline AS DOUBLE) / NULLIF(SUM(n_baseline) OVER (PARTITION BY date, start_id), 0) AS n_baseline_prob
FROM ({movement_prov_totalday})
"""

MOVEMENT_TOTAL_PROBABILITIES_SQL = """
SELECT start_id, end_id,
  CAST(n_crisis AS DOUBLE) / NULLIF(SUM(n_crisis) OVER (PARTITION BY start_id), 0) AS n_crisis_prob,
  CAST(n_baseline AS DOUBLE) / NULLIF(SUM(n_baseline) OVER (PARTITION BY start_id), 0) AS n_baseline_prob
FROM ({movement_pair_totals})
"""

MOVEMENT_WEEKRA_PROBABILITIES_SQL = """
SELECT date, start_id, end_id,
  CAST(n_crisis AS DOUBLE) / NULLIF(SUM(n_crisis) OVER w, 0) AS n_crisis_7ddprob,
  CAST(n_baseline AS DOUBLE) / NULLIF(SUM(n_baseline) OVER w, 0) AS n_baseline_7ddprob
FROM ({movement_prov_totalday})
WINDOW w AS (PARTITION BY start_id, end_id ORDER BY date
             RANGE BETWEEN INTERVAL 3 DAYS PRECEDING AND INTERVAL 3 DAYS FOLLOWING)
"""

MOVEMENT_WEEKLY_TRANSITION_MATRIX_SQL = """
WITH d AS ({movement_prov_totalday}),
o AS (SELECT date, start_id, SUM(n_crisis) AS oc, SUM(n_baseline) AS ob FROM d GROUP BY 1, 2),
ow AS (SELECT date, start_id,
         SUM(oc) OVER w AS wc, SUM(ob) OVER w AS wb FROM o
       WINDOW w AS (PARTITION BY start_id ORDER BY date
                    RANGE BETWEEN INTERVAL 3 DAYS PRECEDING AND INTERVAL 3 DAYS FOLLOWING)),
pw AS (SELECT date, start_id, end_id, SUM(n_crisis) OVER w AS pc, SUM(n_baseline) OVER w AS pb FROM d
       WINDOW w AS (PARTITION BY start_id, end_id ORDER BY date
                    RANGE BETWEEN INTERVAL 3 DAYS PRECEDING AND INTERVAL 3 DAYS FOLLOWING))
SELECT pw.date, pw.start_id, pw.end_id,
       CAST(pc AS DOUBLE) / NULLIF(wc, 0) AS n_crisis_prob,
       CAST(pb AS DOUBLE) / NULLIF(wb, 0) AS n_baseline_prob
FROM pw JOIN ow USING (date, start_id)
"""

TILE_DAILY_PROBABILITIES_SQL = """
WITH t AS (
  SELECT CAST(date_time AS DATE) AS date, start_quadkey, end_quadkey,
         SUM(CAST(n_crisis AS DOUBLE)) AS n_crisis, SUM(CAST(n_baseline AS DOUBLE)) AS n_baseline
  FROM ({movement_tile}) GROUP BY 1, 2, 3)
SELECT date, start_quadkey, end_quadkey,
  n_crisis / NULLIF(SUM(n_crisis) OVER (PARTITION BY date, start_quadkey), 0) AS n_crisis_prob,
  n_baseline / NULLIF(SUM(n_baseline) OVER (PARTITION BY date, start_quadkey), 0) AS n_baseline_prob
FROM t
"""
