"""How the provinces' epidemics run against each other, and what people carry between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflux.functions import day_of
from mobiflux.session import sized_broadcast

MAX_LAG = 28
MIN_DAYS = 3  # fewer common days define no correlation


def _best_lags(max_lag: int, min_days: int):
    """Finds each pair's best lag; a closure over plain values, so that it is shipped by value."""

    def find(batches):
        import numpy as np
        import pyarrow as pa

        lags = np.array(sorted(range(-max_lag, max_lag + 1), key=lambda lag: (abs(lag), lag)))
        names = ["province_a", "province_b", "lag_days", "r", "n_days"]
        types = [pa.string(), pa.string(), pa.int32(), pa.float64(), pa.int64()]

        def dense(series):
            days = np.array([s["day"] for s in series])
            values, there = np.zeros((2, days.max() - days.min() + 1), np.int64)
            values[days - days.min()] = [s["cases"] for s in series]
            there[days - days.min()] = 1
            return days.min(), values, there

        for batch in batches:
            found = []
            for row in batch.to_pylist():
                (start_a, a, in_a), (start_b, b, in_b) = dense(row["series_a"]), dense(row["series_b"])
                at = lags - start_b + start_a + len(a) - 1
                valid = (at >= 0) & (at < len(a) + len(b) - 1)
                at = at[valid]
                # whole numbers, so that all sums are exact
                total = lambda x, y: np.correlate(y, x, "full")[at]
                n, sum_a, sum_b = total(in_a, in_b), total(a, in_b), total(in_a, b)
                var_a, var_b = n * total(a * a, in_b) - sum_a**2, n * total(in_a, b * b) - sum_b**2
                defined = (n >= min_days) & (var_a > 0) & (var_b > 0)
                if not defined.any():
                    continue
                r = (n * total(a, b) - sum_a * sum_b)[defined] / (np.sqrt(var_a[defined]) * np.sqrt(var_b[defined]))
                best = int(r.argmax())  # the first of equal ones: lags are ordered by preference
                found.append((row["province_a"], row["province_b"], lags[valid][defined][best], r[best], n[defined][best]))
            columns = list(zip(*found)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return find


def epidemic_lead_lag(covid_prov: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Per pair of provinces (a before b), by how many days a's curve runs ahead of b's: the lag at which they correlate best.

    Missing days are skipped. Ties go to the smallest lag, then to the negative one. Pairs without
    three common days at any lag, or with a constant side, have no row. Series and pairs are
    bounded by the calendar and the crosswalk, whatever the size of the raw data.
    """
    point = F.struct(F.unix_date(day_of("date_time")).alias("day"), F.col("cases").cast("long").alias("cases"))
    series = covid_prov.where("cases IS NOT NULL").groupBy("province_id").agg(F.collect_list(point).alias("series"))
    side = lambda end: series.select(F.col("province_id").alias(f"province_{end}"), F.col("series").alias(f"series_{end}"))
    pairs = side("a").join(sized_broadcast(side("b")), F.col("province_a") < F.col("province_b"))
    return pairs.repartition("province_a", "province_b").mapInArrow(
        _best_lags(max_lag, MIN_DAYS), "province_a string, province_b string, lag_days int, r double, n_days long"
    )


def province_exposure_index(colocation_prov: DataFrame, covid_prov: DataFrame) -> DataFrame:
    """Per week and province, its co-location strength with provinces, weighted by their mean positives of that week.

    A week is the seven days from the co-location row's date on, whatever weekday that is. Each
    week is spread over its days, which then meet the daily positives by date.
    """
    strength = colocation_prov.withColumn("week_start", day_of("date_time"))
    weeks = strength.select("week_start").distinct()
    days = weeks.select("week_start", F.explode(F.sequence("week_start", F.date_add("week_start", 6))).alias("day"))
    daily = covid_prov.select(day_of("date_time").alias("day"), F.col("province_id").alias("province2_id"), "cases")
    weekly = daily.join(sized_broadcast(days), "day").groupBy("week_start", "province2_id").agg(F.avg("cases").alias("positives"))
    weighted = strength.join(weekly, ["week_start", "province2_id"], "left")
    exposure = F.sum(F.col("link_value") * F.col("positives")).alias("exposure")
    return weighted.groupBy("week_start", F.col("province1_id").alias("province_id")).agg(exposure)


EPIDEMIC_LEAD_LAG_SQL = """
WITH series AS (SELECT province_id, date_time::DATE AS day, cases::DOUBLE AS cases FROM ({covid_prov}) WHERE cases IS NOT NULL),
lags AS (SELECT unnest(range(-28, 29))::INTEGER AS lag_days),
shifted AS (SELECT province_id, lag_days, day + lag_days AS day, cases FROM series, lags),
found AS (SELECT a.province_id AS province_a, b.province_id AS province_b, lag_days, corr(a.cases, b.cases) AS r, COUNT(*) AS n_days
  FROM shifted a JOIN series b ON a.day = b.day AND a.province_id < b.province_id
  GROUP BY ALL HAVING COUNT(*) >= 3 AND MIN(a.cases) < MAX(a.cases) AND MIN(b.cases) < MAX(b.cases))
SELECT province_a, province_b, lag_days, r, n_days FROM found
QUALIFY row_number() OVER (PARTITION BY province_a, province_b ORDER BY round(r, 13) DESC, abs(lag_days), lag_days) = 1
"""

PROVINCE_EXPOSURE_INDEX_SQL = """
WITH links AS (SELECT date_time::DATE AS week_start, province1_id, province2_id, link_value FROM ({colocation_prov})),
weekly AS (SELECT week_start, province_id, AVG(cases) AS positives
  FROM (SELECT DISTINCT week_start FROM links) JOIN ({covid_prov}) ON date_time::DATE BETWEEN week_start AND week_start + 6
  GROUP BY ALL)
SELECT l.week_start, province1_id AS province_id, SUM(link_value * positives) AS exposure
FROM links l LEFT JOIN weekly w ON w.week_start = l.week_start AND w.province_id = province2_id
GROUP BY ALL
"""
