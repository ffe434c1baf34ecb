"""Regression models fitted with distributed sufficient statistics.

Ordinary least squares needs only X'X and X'y. Both are sums over rows, so one
Spark aggregation (partial sums per task, merged in a single shuffle) produces a
p x p matrix however many rows there are; only those few numbers reach the
driver, where the small linear system is solved.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiflux.functions import day_of
from mobiflux.session import cut_lineage, sized_broadcast


def ols_statistics(df: DataFrame, features: list[str], target: str) -> tuple[np.ndarray, np.ndarray, float, float, int]:
    """(X'X, X'y, y'y, sum y, n) with an intercept column prepended, in one aggregation."""
    cols = [F.lit(1.0)] + [F.col(c).cast("double") for c in features]
    y = F.col(target).cast("double")
    aggs = []
    for i, ci in enumerate(cols):
        for j in range(i, len(cols)):
            aggs.append(F.sum(ci * cols[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(ci * y).alias(f"xy_{i}"))
    aggs += [F.sum(y * y).alias("yy"), F.sum(y).alias("sy"), F.count(F.lit(1)).alias("n")]
    row = df.agg(*aggs).collect()[0]
    p = len(cols)
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
        xty[i] = row[f"xy_{i}"] or 0.0
    return xtx, xty, float(row["yy"] or 0.0), float(row["sy"] or 0.0), int(row["n"])


def fit_ols(df: DataFrame, features: list[str], target: str) -> dict:
    """Least-squares coefficients, standard errors and R^2 of ``target`` on ``features``."""
    xtx, xty, yy, sy, n = ols_statistics(df, features, target)
    p = len(features) + 1
    if n <= p:
        return {"terms": ["intercept", *features], "coef": [None] * p, "se": [None] * p, "r2": None, "n": n}
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    sse = max(yy - 2 * beta @ xty + beta @ xtx @ beta, 0.0)
    sst = yy - sy * sy / n
    sigma2 = sse / (n - p)
    cov = sigma2 * np.linalg.pinv(xtx)
    se = [math.sqrt(float(v)) if v >= 0 else None for v in np.diag(cov)]
    r2 = float(1 - sse / sst) if sst > 0 else None
    return {"terms": ["intercept", *features], "coef": [float(b) for b in beta], "se": se, "r2": r2, "n": n}


def province_centroids(ref_adm: DataFrame, id_map: DataFrame) -> DataFrame:
    """Mean location of each province's regions (regions resolved through the id aliases)."""
    return (
        ref_adm.join(sized_broadcast(id_map), ref_adm["polygon_id"] == id_map["fb_province_id"])
        .groupBy("province_id")
        .agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"))
    )


def haversine_km(lat1, lon1, lat2, lon2):
    r = F.lit(6371.0)
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0) * r * F.asin(F.sqrt(a))


def gravity_design(pair_totals: DataFrame, population: DataFrame, centroids: DataFrame) -> DataFrame:
    """One row per province pair with positive flow: log flow, log populations, log distance.

    ``population`` has (province_id, pop); ``centroids`` (province_id, lat, lon).
    Both are bounded by the number of provinces.
    """
    pops = sized_broadcast(population)
    cents = sized_broadcast(centroids)
    pairs = pair_totals.where((F.col("start_id") != F.col("end_id")) & (F.col("n_crisis") > 0))
    o = pops.select(F.col("province_id").alias("start_id"), F.col("pop").alias("pop_o"))
    d = pops.select(F.col("province_id").alias("end_id"), F.col("pop").alias("pop_d"))
    co = cents.select(F.col("province_id").alias("start_id"), F.col("lat").alias("lat_o"), F.col("lon").alias("lon_o"))
    cd = cents.select(F.col("province_id").alias("end_id"), F.col("lat").alias("lat_d"), F.col("lon").alias("lon_d"))
    joined = pairs.join(o, "start_id").join(d, "end_id").join(co, "start_id").join(cd, "end_id")
    dist = haversine_km("lat_o", "lon_o", "lat_d", "lon_d")
    return joined.where((F.col("pop_o") > 0) & (F.col("pop_d") > 0)).select(
        "start_id",
        "end_id",
        F.log(F.col("n_crisis").cast("double")).alias("log_flow"),
        F.log("pop_o").alias("log_pop_origin"),
        F.log("pop_d").alias("log_pop_destination"),
        F.log(F.greatest(dist, F.lit(1.0))).alias("log_distance"),
    )


GRAVITY_TERMS = ["log_pop_origin", "log_pop_destination", "log_distance"]


def gravity_model_fit(pair_totals: DataFrame, population_prov: DataFrame, ref_adm: DataFrame, id_map: DataFrame) -> DataFrame:
    """Fit log(flow) = b0 + b1 log(pop_o) + b2 log(pop_d) + b3 log(distance km).

    Flows are all-time crisis totals between different provinces; populations
    are each province's mean crisis population; distances are between province
    centroids from the region dimension. One row per term.
    """
    spark = pair_totals.sparkSession
    pop = population_prov.groupBy("province_id").agg(F.avg(F.col("n_crisis").cast("double")).alias("pop"))
    design = gravity_design(pair_totals, pop, province_centroids(ref_adm, id_map))
    fit = fit_ols(design, GRAVITY_TERMS, "log_flow")
    rows = [
        (t, c, s, fit["n"], fit["r2"]) for t, c, s in zip(fit["terms"], fit["coef"], fit["se"])
    ]
    return spark.createDataFrame(
        rows, "term string, coefficient double, std_error double, n_pairs bigint, r_squared double"
    )


FORECAST_FEATURES = ["cases_now", "cases_week_before", "inflow", "pressure"]


def forecast_features(covid: DataFrame, daily: DataFrame, daily_prob: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Per (province, day): recent positives, incoming movement and imported pressure,
    plus the positives ``horizon_days`` later as the target (NULL when not yet known).

    Lags are RANGE frames over calendar days within each province's partition
    (one row per day), so no self-joins are needed.
    """
    from mobiflux.operators.analytics import imported_case_pressure

    cases = covid.select("province_id", day_of("date_time").alias("date"), F.col("cases").cast("double").alias("cases"))
    days = F.unix_date("date")
    w_prev = Window.partitionBy("province_id").orderBy(days).rangeBetween(-7, -7)
    w_next = Window.partitionBy("province_id").orderBy(days).rangeBetween(horizon_days, horizon_days)
    lagged = cases.select(
        "province_id",
        "date",
        F.col("cases").alias("cases_now"),
        F.max("cases").over(w_prev).alias("cases_week_before"),
        F.max("cases").over(w_next).alias("target"),
    )
    inflow = (
        daily.where(F.col("start_id") != F.col("end_id"))
        .groupBy("date", F.col("end_id").alias("province_id"))
        .agg(F.sum(F.col("n_crisis").cast("double")).alias("inflow"))
    )
    pressure = imported_case_pressure(daily_prob, covid).select("date", F.col("end_id").alias("province_id"), "pressure")
    return (
        lagged.join(inflow, ["province_id", "date"], "left")
        .join(pressure, ["province_id", "date"], "left")
        .select(
            "province_id",
            "date",
            "cases_now",
            "cases_week_before",
            F.coalesce("inflow", F.lit(0.0)).alias("inflow"),
            F.coalesce("pressure", F.lit(0.0)).alias("pressure"),
            "target",
        )
    )


def cases_forecast_from_mobility(
    covid: DataFrame, daily: DataFrame, daily_prob, horizon_days: int = 7, holdout_fraction: float = 0.2
) -> DataFrame:
    """Forecast each province's positives ``horizon_days`` ahead from recent positives,
    incoming movement and imported case pressure.

    ``daily_prob`` derives the daily transition matrix from ``daily`` (both
    inputs are materialised once, as each feeds several features).
    A linear model is fitted on the earlier days (all provinces pooled) and
    applied to every day with complete features. Days in the last
    ``holdout_fraction`` of the date range are marked ``holdout`` so accuracy
    can be measured on data the fit never saw.
    """
    covid, daily = cut_lineage(covid), cut_lineage(daily)
    feats = forecast_features(covid, daily, daily_prob(daily), horizon_days).where(
        F.col("cases_week_before").isNotNull()
    )
    feats = cut_lineage(feats)
    bounds = feats.agg(F.min(F.unix_date("date")).alias("lo"), F.max(F.unix_date("date")).alias("hi")).collect()[0]
    if bounds["lo"] is None:
        return covid.sparkSession.createDataFrame(
            [],
            "province_id string, date date, target_date date, predicted double, actual double, holdout boolean",
        )
    split = bounds["hi"] - int((bounds["hi"] - bounds["lo"]) * holdout_fraction)
    train = feats.where((F.unix_date("date") < split) & F.col("target").isNotNull())
    fit = fit_ols(train, FORECAST_FEATURES, "target")
    coef = [c if c is not None else 0.0 for c in fit["coef"]]
    pred = F.lit(coef[0])
    for name, b in zip(FORECAST_FEATURES, coef[1:]):
        pred = pred + F.lit(b) * F.col(name)
    out = feats.select(
        "province_id",
        "date",
        F.date_add("date", horizon_days).alias("target_date"),
        pred.alias("predicted"),
        F.col("target").alias("actual"),
        (F.unix_date("date") >= split).alias("holdout"),
    )
    return out
