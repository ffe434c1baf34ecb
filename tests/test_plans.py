"""Warehouse plans: versioned full refreshes, reruns, failures, reopening views and
the incremental refresh of movement_prov."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mobiflux.datasets import MOVEMENT_ADM
from mobiflux.operators import quality
from mobiflux.plans import jobs, refresh
from mobiflux.plans.warehouse import Warehouse
from mobiflux.sources.tables import RawTables
from tests.conftest import as_bag


def test_full_refresh_replaces_and_survives_a_failed_write(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.write_table("t", spark.range(5))
    wh.write_table("t", spark.range(3))
    assert wh.table("t").count() == 3
    failing = spark.range(10).select(
        F.when(F.col("id") == 7, F.raise_error(F.lit("stopped part way"))).otherwise(F.col("id")).alias("id")
    )
    with pytest.raises(Exception):
        wh.write_table("t", failing)
    assert sorted(r["id"] for r in wh.table("t").collect()) == [0, 1, 2]


def test_rebuild_twice_gives_the_same_relations(spark, sf_small, scratch):
    root = os.path.join(scratch, "wh")
    raw = RawTables(spark, sf_small)
    first = {r["name"]: r["n_rows"] for r in refresh.rebuild_warehouse(spark, raw, root).collect()}
    mp_first = as_bag(tuple(r) for r in refresh.stored_movement_prov(Warehouse(spark, root)).collect())
    second = {r["name"]: r["n_rows"] for r in refresh.rebuild_warehouse(spark, raw, root).collect()}
    mp_second = as_bag(tuple(r) for r in refresh.stored_movement_prov(Warehouse(spark, root)).collect())
    assert first == second
    assert mp_first == mp_second
    assert len(first) == 19
    stored = [n for n in first if n not in refresh.VIEW_NAMES]
    assert {n: Warehouse(spark, root).table(n).count() for n in stored} == {n: first[n] for n in stored}
    opened = {r["name"]: r["n_rows"] for r in refresh.open_warehouse(spark, root).collect()}
    assert opened == {k: v for k, v in first.items() if k in refresh.VIEW_NAMES}
    assert spark.table("movement_daily_probabilities").count() == first["movement_daily_probabilities"]
    assert spark.table("movement_prov").count() == first["movement_prov"]
    assert spark.table("iss_positivi").count() == first["iss_positivi"]


def test_missing_dataset_folder_keeps_the_old_table(spark, sf_small, scratch):
    root = os.path.join(scratch, "wh")
    raw = RawTables(spark, sf_small)
    refresh.load_raw_extracts(spark, raw, root).collect()
    before = Warehouse(spark, root).table("population_adm").count()

    class WithoutPopulation(RawTables):
        def listing(self):
            return super().listing().where(~F.col("path").contains("Population (Administrative Regions)"))

        def lines(self, spec):
            df = super().lines(spec)
            return df.where(F.lit(spec.table != "population_adm"))

    report = {r["name"]: r["n_rows"] for r in refresh.load_raw_extracts(spark, WithoutPopulation(spark, sf_small), root).collect()}
    assert report["population_adm"] == before


def test_missing_folders_keep_every_stored_table(spark, sf_small, scratch, monkeypatch):
    root = os.path.join(scratch, "wh")
    jobs.ingest_movement_adm(spark, sf_small, root)
    jobs.ingest_health_series(spark, sf_small, root)
    before = {t: Warehouse(spark, root).table(t).count() for t in ("movement_adm", "iss_positivi", "iss_ricoveri")}
    monkeypatch.setattr(RawTables, "listing", lambda self: self.read("raw_files").where("false"))
    assert jobs.ingest_movement_adm(spark, sf_small, root).count() == before["movement_adm"] > 0
    assert jobs.ingest_health_series(spark, sf_small, root).where("indicator = 'positivi'").count() == before["iss_positivi"] > 0
    assert {t: Warehouse(spark, root).table(t).count() for t in before} == before


def test_open_views_survive_an_incremental_refresh(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "n int, part string")
    wh.write_table("t", rows, ["part"])
    view = wh.publish_view("t_view", wh.table("t"))
    wh.replace_partitions("t", spark.createDataFrame([(9, "a")], "n int, part string"), "part", ["a"])
    assert sorted(r["n"] for r in view.collect()) == [1, 2, 3]
    assert sorted(r["n"] for r in wh.table("t").collect()) == [3, 9]
    wh.write_table("t", rows.where("false"), ["part"])
    assert wh.table("t").count() == 0


def test_resent_files_are_loaded_once_and_set_aside(spark, sf_small, scratch):
    root = os.path.join(scratch, "wh")
    wh = Warehouse(spark, root)
    for _ in range(2):  # a rerun gives the same tables
        files = [r.asDict() for r in jobs.load_deduplicated_extracts(spark, sf_small, root).collect()]
        assert any(not f["kept"] for f in files)
        for table in {f["dataset"] for f in files}:
            own = [f for f in files if f["dataset"] == table]
            assert wh.table(table).count() == sum(f["n_loaded"] for f in own)
            assert wh.table(f"quarantine_{table}").count() == sum(f["n_lines"] for f in own if not f["kept"])
            assert wh.table(f"quarantine_{table}").where("copy_of.source_path IS NULL").count() == 0


def test_files_are_copies_only_if_every_line_is_equal(spark):
    columns = "source_path string, source_member string, row_no long, country string, n_crisis string"
    rows = [(p, None, k, "IT", n) for p, ns in {"b.csv": "12", "a.csv": "12", "c.csv": "21"}.items() for k, n in enumerate(ns)]
    # stored twice, the lines of two unlike files must not cancel out
    rows += 2 * [("d.csv", None, 0, "IT", "3"), ("e.csv", None, 0, None, None)]
    files = quality.delivered_files(spark.createDataFrame(rows, columns), MOVEMENT_ADM, root=None)
    found = {r["source_path"]: (r["kept"], r["first"]["source_path"], r["n_lines"], r["n_loadable"]) for r in files.collect()}
    assert found == {
        "a.csv": (True, "a.csv", 2, 2),
        "b.csv": (False, "a.csv", 2, 2),
        "c.csv": (True, "c.csv", 2, 2),
        "d.csv": (True, "d.csv", 2, 2),
        "e.csv": (True, "e.csv", 2, 0),
    }
