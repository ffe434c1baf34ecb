"""Health series: keyed-file loading, per-series quality and growth measures.

Health values arrive as one CSV per (province key, indicator), named
``iss_data/iss_bydate_<key>_<indicator>.csv``. Keys and indicators may contain
underscores, so a file is never split by name: the expected paths are generated
from the key list and the indicator list, and lines are matched by exact path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiflux.datasets import HEALTH_FOLDER, HEALTH_INDICATORS
from mobiflux.functions import is_present, parse_day, parse_float, ratio
from mobiflux.session import sized_broadcast
from mobiflux.sources.keyed import expected_health_files


def clean_health_series(
    health_lines: DataFrame,
    key_list: DataFrame,
    indicators: tuple[str, ...] = HEALTH_INDICATORS,
    folder: str = HEALTH_FOLDER,
) -> DataFrame:
    """Typed health rows (indicator, province, date_time, cases) of listed keys only.

    ``health_lines`` holds raw lines with ``source_path``, ``data`` and
    ``casi_media7gg``; lines with an empty 7-day mean are dropped.
    """
    expected = sized_broadcast(expected_health_files(key_list, indicators, folder))
    matched = health_lines.join(expected, health_lines["source_path"] == expected["path"], "inner")
    return matched.where(is_present("casi_media7gg")).select(
        F.col("indicator"),
        F.col("key").alias("province"),
        parse_day(F.col("data"), "data").alias("date_time"),
        parse_float(F.col("casi_media7gg"), "casi_media7gg").alias("cases"),
    )


def health_series_gaps(series: DataFrame) -> DataFrame:
    """Per (province, indicator): first and last day with a value, days present and days missing."""
    per_series = series.groupBy("province", "indicator").agg(
        F.min(F.col("date_time").cast("date")).alias("first_day"),
        F.max(F.col("date_time").cast("date")).alias("last_day"),
        F.count_distinct(F.col("date_time").cast("date")).alias("n_days"),
    )
    return per_series.select(
        "province",
        "indicator",
        "first_day",
        "last_day",
        "n_days",
        (F.datediff("last_day", "first_day").cast("long") + F.lit(1) - F.col("n_days")).alias("n_missing"),
    )


def covid_prov_weekly_growth(covid: DataFrame, lag_days: int = 7) -> DataFrame:
    """Each day's positives against the same province exactly ``lag_days`` earlier.

    A RANGE frame of a single day looks the earlier value up inside the
    province's partition, so no self-join is needed.
    """
    w = (
        Window.partitionBy("province_id")
        .orderBy(F.unix_date(F.col("date_time").cast("date")))
        .rangeBetween(-lag_days, -lag_days)
    )
    with_prior = covid.select(
        "province_id",
        "date_time",
        "cases",
        F.count(F.lit(1)).over(w).alias("_n_prior"),
        F.max("cases").over(w).alias("prior"),
    )
    return with_prior.where(F.col("_n_prior") > 0).select(
        "province_id", "date_time", "cases", F.col("prior").cast("int").alias("prior"),
        ratio("cases", "prior").alias("growth"),
    )


# Reference SQL (DuckDB) over the stored raw tables.
HEALTH_SERIES_SQL = """
WITH keys AS (SELECT DISTINCT unnest(string_split(line, ',')) AS key FROM health_key_list),
ind AS (SELECT unnest(['deceduti', 'ricoveri', 'positivi', 'terapia_intensiva']) AS indicator),
files AS (SELECT key, indicator, 'iss_data/iss_bydate_' || key || '_' || indicator || '.csv' AS path
          FROM keys, ind)
SELECT f.indicator, f.key AS province, CAST(strptime(data, '%Y-%m-%d') AS TIMESTAMP) AS date_time,
       CAST(casi_media7gg AS FLOAT) AS cases
FROM health_rows h JOIN files f ON f.path = h.source_path
WHERE casi_media7gg IS NOT NULL AND casi_media7gg <> ''
"""

HEALTH_SERIES_GAPS_SQL = """
SELECT province, indicator, MIN(CAST(date_time AS DATE)) AS first_day, MAX(CAST(date_time AS DATE)) AS last_day,
       COUNT(DISTINCT CAST(date_time AS DATE)) AS n_days,
       CAST(date_diff('day', MIN(CAST(date_time AS DATE)), MAX(CAST(date_time AS DATE))) + 1
            - COUNT(DISTINCT CAST(date_time AS DATE)) AS BIGINT) AS n_missing
FROM ({health_series}) GROUP BY 1, 2
"""

COVID_PROV_WEEKLY_GROWTH_SQL = """
SELECT a.province_id, a.date_time, a.cases, b.cases AS prior,
       CAST(a.cases AS DOUBLE) / NULLIF(b.cases, 0) AS growth
FROM ({covid_prov}) a JOIN ({covid_prov}) b
  ON a.province_id = b.province_id AND b.date_time = a.date_time - INTERVAL 7 DAYS
"""
