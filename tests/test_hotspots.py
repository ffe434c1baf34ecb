"""Departures of tiles from their recent level, and ranks that hold across ranges of rows."""

from __future__ import annotations

import datetime as dt
import random

from mobiflux.operators import hotspots


def test_ranks_match_counting_larger_ones(spark):
    dice = random.Random(5)
    day = dt.date(2020, 3, 1)
    rows = [(day + dt.timedelta(k % 3), f"{k:04}", None if k % 7 == 0 else dice.choice((-1, 1)) * dice.randint(0, 60) / 8) for k in range(600)]
    found = hotspots.rank_within_days(spark.createDataFrame(rows, "date date, quadkey string, z double")).collect()
    assert len(found) == len(rows)
    for r in found:
        larger = None if r["z"] is None else 1 + sum(d == r["date"] and z is not None and abs(z) > abs(r["z"]) for d, _, z in rows)
        assert r["hotspot_rank"] == larger


def test_history_needs_seven_days_that_vary(spark):
    day = lambda k: dt.date(2020, 3, 1) + dt.timedelta(k)
    varied = [(day(k), "0", float(k % 2)) for k in range(8)]
    flat = [(day(k), "1", 5.0) for k in range(8)]
    old = [(day(k), "2", float(k)) for k in range(7)] + [(day(40), "2", 1.0)]
    scored = hotspots.departures(spark.createDataFrame(varied + flat + old, "date date, quadkey string, level double"))
    found = {(r["quadkey"], r["date"]): (r["recent"], r["z"]) for r in scored.collect()}
    recent, z = found["0", day(7)]
    assert abs(recent - 3 / 7) < 1e-12 and abs(z - (4 / 7) / (2 / 7) ** 0.5) < 1e-12
    assert found["0", day(6)][1] is None and found["0", day(0)] == (None, None)
    assert found["1", day(7)] == (5.0, None)
    assert found["2", day(40)] == (None, None)
