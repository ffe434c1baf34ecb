"""Hand-worked fixture: crosswalk resolution, rounding, day buckets and the three
transition matrices on a few invented lines covering the tricky cases."""

from __future__ import annotations

import csv
import io

import pytest

from mobiflux.datasets import MOVEMENT_ADM, folder_path
from mobiflux.operators import cleaning, crosswalk
from mobiflux.operators.dimensions import first_per_key
from mobiflux.operators.health import clean_health_series
from tests.conftest import as_bag

# All rows below are made up for this test.
LOOKUP = """fb_province_id,fb_province_name,iss_province_name,province_id
101,Nord Alto,nord_alto,NA
102,Città d'Oro,citta_doro,BB
103|104|105,Costa|Isola-Est|Isola-Ovest,costa|isole,CC
"""

MOVEMENT = """country,date_time,start_polygon_id,end_polygon_id,n_baseline,n_crisis,note
IT,2020-03-01 00:00,101,101,40,12,self-loop is kept
IT,2020-03-01 00:00,101,103,4,1.25,merges with the next row
IT,2020-03-01 00:00,101,104,4,1.25,sum 2.5 rounds to 2
IT,2020-03-01 08:00,101,105,2,2.5,day total is 2+2 and not 5
IT,2020-03-04 00:00,101,103,10,3.75,rounds to 4; on the 3-day frame edge
IT,2020-03-05 16:00,101,103,,8,null baseline; 4 days after the first
IT,2020-03-01 00:00,102,101,5,0,zero denominator
IT,2020-03-01 00:00,103,104,7,7,becomes a self-loop
FR,2020-03-01 00:00,101,101,99,99,dropped by country
IT,2020-03-01 00:00,101,102,99,,dropped by empty n_crisis
IT,2020-03-01 00:00,101,999,99,99,dropped by the join
"""

POPULATION = """country,date_time,polygon_name,n_baseline,n_crisis,density_baseline,density_crisis
IT,2020-03-29 02:30,Città d'Oro,100,90.75,0.25,0.125
IT,2020-03-01 00:00,Costa,10,8,0.75,
IT,2020-03-01 00:00,Isola-Est,5.5,4.5,0.75,
IT,2020-03-01 00:00,costa,99,99,9,9
"""

CASES = """file,data,casi_media7gg
iss_bydate_nord_alto_positivi.csv,2020-03-01,
iss_bydate_nord_alto_positivi.csv,2020-03-02,2.75
iss_bydate_costa_positivi.csv,2020-03-02,0.375
iss_bydate_isole_positivi.csv,2020-03-02,0.375
iss_bydate_citta_doro_positivi.csv,2020-03-02,99
iss_bydate_nord_alto_terapia_intensiva.csv,2020-03-02,1
"""


def _lines(spark, text: str, path: str):
    """Raw lines of one loose CSV file: every field as text, '' kept."""
    rows = list(csv.DictReader(io.StringIO(text)))
    cols = list(rows[0].keys())
    data = [(path, None, i + 1, *[r[c] for c in cols]) for i, r in enumerate(rows)]
    schema = "source_path string, source_member string, row_no bigint, " + ", ".join(f"`{c}` string" for c in cols)
    return spark.createDataFrame(data, schema)


@pytest.fixture(scope="module")
def lookup(spark):
    rows = list(csv.DictReader(io.StringIO(LOOKUP)))
    return spark.createDataFrame([tuple(r.values()) for r in rows], ", ".join(f"{c} string" for c in rows[0]))


def _expect(text: str):
    out = []
    for r in csv.reader(io.StringIO(text.strip())):
        out.append(tuple(None if v == "" else v for v in r))
    return out


def _check(df, expected_text: str, digits: int | None = None):
    got = []
    for r in df.collect():
        vals = []
        for v in r:
            if isinstance(v, float):
                vals.append(f"{v:.6f}".rstrip("0").rstrip(".") if digits else str(v))
            else:
                vals.append(None if v is None else str(v))
        got.append(tuple(vals))
    want = []
    for r in _expect(expected_text)[1:]:
        vals = []
        for v in r:
            if v is not None and digits and "." in v:
                vals.append(f"{float(v):.6f}".rstrip("0").rstrip("."))
            else:
                vals.append(v)
        want.append(tuple(vals))
    assert as_bag(got) == as_bag(want)


def test_alias_maps(lookup):
    assert crosswalk.fbid2id(lookup).count() == 5
    assert crosswalk.fbname2id(lookup).count() == 5
    assert crosswalk.issname2id(lookup).count() == 4
    assert {r["province_id"] for r in crosswalk.fbid2id(lookup).collect()} == {"NA", "BB", "CC"}


def test_malformed_measure_fails(spark, lookup):
    bad = MOVEMENT.replace("IT,2020-03-01 00:00,101,101,40,12,", "IT,2020-03-01 00:00,101,101,40,abc,")
    raw = _lines(spark, bad, f"{folder_path(MOVEMENT_ADM)}/movement.csv")
    with pytest.raises(Exception, match="not a number"):
        cleaning.clean(raw, MOVEMENT_ADM).collect()


def test_repeated_alias_is_rejected(spark):
    # A made-up crosswalk in which one region id belongs to two provinces.
    lk = spark.createDataFrame(
        [("101", "A", "a", "AA"), ("101|102", "B", "b", "BB")],
        "fb_province_id string, fb_province_name string, iss_province_name string, province_id string",
    )
    with pytest.raises(crosswalk.CrosswalkError, match="101"):
        crosswalk.validate_lookup(lk)
    viol = crosswalk.crosswalk_violations(lk).collect()
    assert [(r["list_column"], r["value"], r["n"]) for r in viol] == [("fb_province_id", "101", 2)]


def test_rounding_is_half_to_even(spark):
    df = spark.createDataFrame([("k", 0.5), ("k", 2.0), ("j", 1.5), ("m", -2.5)], "k string, v double")
    from mobiflux.functions import rounded_sum

    got = {r["k"]: r["s"] for r in df.groupBy("k").agg(rounded_sum("v").alias("s")).collect()}
    assert got == {"k": 2, "j": 2, "m": -2}


def test_first_line_of_a_key_is_chosen_in_file_order(spark):
    lines = spark.createDataFrame(
        [
            ("t1", "b.csv", None, 1, "9"),
            ("t1", "a.zip", "x.csv", 1, "8"),
            ("t1", "a.zip", None, 7, "3"),  # a loose file comes before members of the same path
            ("t1", "a.zip", None, 12, "2"),
            ("t1", "a.zip", None, 30, "3"),
            ("t2", "b.zip", "m2.csv", 1, "1"),
            ("t2", "b.zip", "m1.csv", 5, None),
        ],
        "tile string, source_path string, source_member string, row_no long, lat string",
    )
    found = first_per_key(lines, "tile", {"latitude": "lat"}).collect()
    assert {r["tile"]: r["latitude"] for r in found} == {"t1": "3", "t2": None}
