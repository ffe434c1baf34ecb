"""Map tiles whose population departs from their own recent level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiflux.functions import day_of
from mobiflux.session import sized_broadcast, stored

HISTORY_DAYS = 28
MIN_HISTORY = 7  # fewer earlier days say too little about a tile's usual variation


def tile_levels(population_tile: DataFrame) -> DataFrame:
    """(date, quadkey, level): a tile's mean population over the slots of each day."""
    slots = population_tile.where("n_crisis IS NOT NULL").groupBy("date_time", "quadkey").agg(F.sum(F.col("n_crisis").cast("double")).alias("n"))
    return slots.groupBy(day_of("date_time").alias("date"), "quadkey").agg(F.avg("n").alias("level"))


def departures(levels: DataFrame, history_days: int = HISTORY_DAYS, min_history: int = MIN_HISTORY) -> DataFrame:
    """Adds recent, the mean of the tile's levels in the days before, and z, the level's distance from it in standard deviations.

    Missing days are skipped. z is NULL with too short a history or one that never changed.
    """
    before = Window.partitionBy("quadkey").orderBy(F.unix_date("date")).rangeBetween(-history_days, -1)
    seen = levels.select(
        "*",
        F.avg("level").over(before).alias("recent"),
        F.stddev_samp("level").over(before).alias("_spread"),
        (F.min("level").over(before) < F.max("level").over(before)).alias("_varies"),
        F.count("level").over(before).alias("_days"),
    )
    known = F.col("_varies") & (F.col("_days") >= min_history)
    return seen.select(*levels.columns, "recent", F.when(known, (F.col("level") - F.col("recent")) / F.col("_spread")).alias("z"))


def rank_within_days(scored: DataFrame) -> DataFrame:
    """Adds hotspot_rank: 1 plus the number of tiles with a larger absolute z on the same date.

    A day may have more tiles than a task can sort. The rows are therefore dealt into
    ranges of (date, absolute z), ranked within each range, and moved up by the number of
    rows in the day's higher ranges. Sizes are compared to ten decimals, so
    that the order of summing cannot break a tie.
    """
    size = F.round(F.abs("z"), 10)
    # rows without z have no rank; their tiles spread them over many ranges
    ranges = ("date", "_size", F.when(F.col("_size").isNull(), F.col("quadkey")))
    dealt = scored.withColumn("_size", size).repartitionByRange(*ranges).withColumn("_range", F.spark_partition_id())
    dealt = stored(dealt, "tile-departures")
    higher = Window.partitionBy("date").orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.where("_size IS NOT NULL").groupBy("date", "_range").agg(F.count("*").alias("_n"))
    above = counts.select("date", "_range", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_above"))
    inside = F.rank().over(Window.partitionBy("date", "_range").orderBy(F.desc_nulls_last("_size")))
    ranked = dealt.withColumn("_rank", inside).join(sized_broadcast(above), ["date", "_range"], "left")
    rank = F.when(F.col("_size").isNotNull(), F.col("_rank") + F.col("_above"))
    return ranked.select(*scored.columns, rank.cast("long").alias("hotspot_rank"))


def tile_hotspot_days(population_tile: DataFrame) -> DataFrame:
    """Every tile and day with its level, its departure from the four weeks before, and the departure's rank on that day."""
    return rank_within_days(departures(tile_levels(population_tile)))


TILE_HOTSPOT_DAYS_SQL = """
WITH slots AS (SELECT date_time, quadkey, SUM(n_crisis::DOUBLE) AS n FROM ({population_tile}) WHERE n_crisis IS NOT NULL GROUP BY ALL),
levels AS (SELECT date_time::DATE AS date, quadkey, AVG(n) AS level FROM slots GROUP BY ALL),
history AS (SELECT a.date, a.quadkey, a.level, AVG(b.level) AS recent, COUNT(b.level) AS days,
                   MIN(b.level) < MAX(b.level) AS varies, stddev_samp(b.level) AS spread
  FROM levels a LEFT JOIN levels b ON a.quadkey = b.quadkey AND b.date BETWEEN a.date - 28 AND a.date - 1 GROUP BY ALL),
scored AS (SELECT date, quadkey, level, recent, CASE WHEN days >= 7 AND varies THEN (level - recent) / spread END AS z FROM history)
SELECT *, CASE WHEN z IS NOT NULL THEN rank() OVER (PARTITION BY date ORDER BY round(abs(z), 10) DESC NULLS LAST) END AS hotspot_rank
FROM scored
"""
