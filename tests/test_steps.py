"""Single resolving steps on a few hand-made lines."""

from __future__ import annotations

import os

import pytest

from mobiflux.datasets import MOVEMENT_ADM, POPULATION_ADM, folder_path
from mobiflux.plans import steps


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder of delivered lines made up for the test; regions 1 and 2 belong to one province."""
    root = os.fspath(tmp_path_factory.mktemp("lines"))

    def write(name, columns, rows):
        spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns.split())).write.parquet(f"{root}/{name}.parquet")

    write(
        "province_crosswalk",
        "fb_province_id fb_province_name iss_province_name province_id",
        [("1|2", "Nord|Alto", "nord", "NA"), ("3", "Costa", "costa", "CC")],
    )
    slot = "2020-03-01 08:00"
    write(
        "movement_rows",
        "source_path source_member country date_time start_polygon_id end_polygon_id n_baseline n_crisis",
        [(f"{folder_path(MOVEMENT_ADM)}/m.csv", None, "IT", slot, *r) for r in [("1", "2", "", "4"), ("1", "3", "2", "1.5"), ("3", "9", "1", "1")]],
    )
    write(
        "population_rows",
        "source_path source_member country date_time polygon_name n_baseline n_crisis density_baseline density_crisis",
        [(f"{folder_path(POPULATION_ADM)}/p.csv", None, "IT", slot, n, "8", c, "1", "") for n, c in [("Alto", "7"), ("alto", "6"), ("Costa", "5")]],
    )
    return root


def test_both_ends_get_their_province(spark, folder):
    rows = steps.join_od_endpoints(spark, folder).drop("date_time").collect()
    assert {tuple(r) for r in rows} == {("NA", "NA", 4.0, None), ("NA", "CC", 1.5, 2.0)}  # region 9 is unknown


def test_names_match_exactly(spark, folder):
    rows = steps.join_region_name(spark, folder).drop("date_time").collect()
    assert {tuple(r) for r in rows} == {("NA", 8.0, 7.0, 1.0, None), ("CC", 8.0, 5.0, 1.0, None)}
