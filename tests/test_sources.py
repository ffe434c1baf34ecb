"""Reading a real provider folder: discovery, routing, ZIP members, binding by header,
file-name dates, warnings and dimension order. Every file is generated here and
its content is made up for the test."""

from __future__ import annotations

import logging
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from mobiflux.datasets import COLOCATION, DEFAULT_ROOT, MOVEMENT_ADM, MOVEMENT_TILE, POPULATION_TILE, folder_path
from mobiflux.operators import cleaning, dimensions, quality
from mobiflux.sources import files as file_sources
from mobiflux.sources.archive import read_archived_lines, read_raw_lines
from mobiflux.sources.tables import RawFolder


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def _zip(path: str, members: dict[str, str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)


MOVE_A = "country,date_time,start_polygon_id,end_polygon_id,n_baseline,n_crisis\nIT,2020-03-01 00:00,1,2,10,5\n"
MOVE_B = "n_crisis,end_polygon_id,country,start_polygon_id,date_time,n_baseline,extra\n7,4,IT,3,2020-03-01 08:00,,x\n"
MOVE_Z = "country,date_time,start_polygon_id,end_polygon_id,n_baseline,n_crisis\nIT,2020-03-02 00:00,5,6,1,2\n"


@pytest.fixture()
def raw_root(scratch):
    root = os.path.join(scratch, "raw")
    move = os.path.join(root, DEFAULT_ROOT, MOVEMENT_ADM.folder)
    _write(os.path.join(move, "a.csv"), MOVE_A)
    _write(os.path.join(move, "b.csv"), MOVE_B)
    _write(os.path.join(move, "notes.txt"), "not data\n")
    _zip(
        os.path.join(move, "week1.zip"),
        {"m1.csv": MOVE_Z, "sub/b.csv": MOVE_A, ".c.csv": MOVE_A, "d.txt": "x"},
    )
    _zip(os.path.join(move, "week1_resend.zip"), {"m1.csv": MOVE_Z})
    colo = os.path.join(root, DEFAULT_ROOT, COLOCATION.folder)
    colo_text = (
        "country,polygon1_id,polygon1_name,latitude_1,longitude_1,polygon2_id,link_value\n"
        "IT,1,First,45.5,9.25,2,2.7e-7\n"
        "IT,1,Later,40.0,8.0,3,0.5\n"
        "IT,2,Second,41.0,12.5,1,\n"
    )
    _write(os.path.join(colo, "links_2020-03-03.csv"), colo_text)
    _zip(os.path.join(colo, "x_2021-01-01.zip"), {"links_2020-03-10.csv": colo_text})
    tile = os.path.join(root, DEFAULT_ROOT, POPULATION_TILE.folder)
    _write(
        os.path.join(tile, "t.csv"),
        "country,date_time,quadkey,lat,lon,n_baseline,n_crisis,density_baseline,density_crisis\n"
        "IT,2020-03-01 00:00,0120,45.1,9.1,1,2,0.5,0.5\n"
        "IT,2020-03-01 00:00,0120,45.9,9.9,1,2,0.5,0.5\n",
    )
    return root


def _source(spark, raw_root):
    return RawFolder(spark, raw_root, lookup_path="unused.csv", key_list_path="unused.txt")


def test_bind_by_header_and_zip_members(spark, raw_root):
    src = _source(spark, raw_root)
    typed = cleaning.clean(src.lines(MOVEMENT_ADM), MOVEMENT_ADM)
    rows = sorted((r["start_polygon_id"], r["end_polygon_id"], r["n_baseline"], r["n_crisis"]) for r in typed.collect())
    # b.csv orders its header differently; m1.csv arrives twice (two archives); hidden and nested members are skipped.
    assert rows == [("1", "2", 10.0, 5.0), ("3", "4", None, 7.0), ("5", "6", 1.0, 2.0), ("5", "6", 1.0, 2.0)]


def test_scan_routes_and_warns(spark, raw_root, caplog):
    src = _source(spark, raw_root)
    scan = file_sources.scan_dataset_files(src.listing())
    kinds = {os.path.basename(r["path"]): r["kind"] for r in scan.where(F.col("dataset") == "movement_adm").collect()}
    assert kinds == {"a.csv": "csv", "b.csv": "csv", "notes.txt": "other", "week1.zip": "zip", "week1_resend.zip": "zip"}
    with caplog.at_level(logging.WARNING):
        skipped, missing = file_sources.warn_on_scan(scan)
    assert [os.path.basename(p) for p in skipped] == ["notes.txt"]
    assert set(missing) == {"population_adm", "movement_tile"}
    members = {(os.path.basename(r["path"]), r["member"]): r["read"] for r in file_sources.scan_zip_members(src.listing()).collect()}
    assert members[("week1.zip", "m1.csv")] is True
    assert members[("week1.zip", "sub/b.csv")] is False
    assert members[("week1.zip", ".c.csv")] is False
    assert members[("week1.zip", "d.txt")] is False


def test_one_large_file_is_read_by_many_tasks(spark, scratch):
    root, n = os.path.join(scratch, "raw"), 20_000
    folder = os.path.join(root, DEFAULT_ROOT, MOVEMENT_ADM.folder)
    header = "country,date_time,start_polygon_id,end_polygon_id,n_baseline,n_crisis\n"
    lines = "".join(f'IT,2020-03-01 00:00,"a, ""{k}""",é,{k},{k % 7 or ""}\n' for k in range(1, n + 1))
    _write(os.path.join(folder, "large + 1%.csv"), "\ufeff" + header + lines)
    _write(os.path.join(folder, "small.csv"), header + lines[:200].rsplit("\n", 1)[0])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        found = _source(spark, root).lines(MOVEMENT_ADM)
        rows = found.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    large = [r for r in rows if r["source_path"].endswith("/large + 1%.csv")]
    assert len({r["task"] for r in large}) > 5
    assert sorted(r["row_no"] for r in large) == list(range(1, n + 1))
    assert all(r["start_polygon_id"] == f'a, "{r["row_no"]}"' and r["n_crisis"] == str(r["row_no"] % 7 or "") for r in large)
    assert sorted(r["row_no"] for r in rows if r["source_path"].endswith("/small.csv")) == list(range(1, len(rows) - n + 1))


def test_members_are_streamed_one_per_task(spark, scratch):
    root, n = os.path.join(scratch, "raw"), 5000
    text = MOVE_A.split("\n")[0] + "\n" + "".join(f"IT,2020-03-01 00:00,{k},2,,{k}\n" for k in range(1, n + 1))
    _zip(os.path.join(root, DEFAULT_ROOT, MOVEMENT_ADM.folder, "two.zip"), {"a.csv": text, "b.csv": text, "none.csv": ""})
    columns = MOVEMENT_ADM.raw_fields
    found = read_archived_lines(spark, root, folder_path(MOVEMENT_ADM), columns, block_bytes=10_000)  # far less than a member
    rows = found.withColumn("task", F.spark_partition_id()).collect()
    tasks = {m: {r["task"] for r in rows if r["source_member"] == m} for m in ("a.csv", "b.csv")}
    assert [len(t) for t in tasks.values()] == [1, 1] and tasks["a.csv"] != tasks["b.csv"]
    assert sorted((r["row_no"], r["start_polygon_id"], r["n_baseline"]) for r in rows) == sorted((k, str(k), "") for k in range(1, n + 1) for _ in "ab")


def test_short_lines_fail_the_read(spark, scratch):
    folder = os.path.join(scratch, "raw", DEFAULT_ROOT, MOVEMENT_ADM.folder)
    _write(os.path.join(folder, "short.csv"), MOVE_A + "IT,2020-03-01 00:00,1\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        _source(spark, os.path.join(scratch, "raw")).lines(MOVEMENT_ADM).collect()


def test_missing_required_column_names_the_file(spark, scratch):
    root = os.path.join(scratch, "raw")
    _write(
        os.path.join(root, DEFAULT_ROOT, MOVEMENT_ADM.folder, "broken.csv"),
        "country,date_time,start_polygon_id,end_polygon_id,n_baseline\nIT,2020-03-01 00:00,1,2,3\n",
    )
    with pytest.raises(Exception, match="broken.csv"):
        _source(spark, root).lines(MOVEMENT_ADM).collect()


def test_header_only_file_gives_no_rows(spark, scratch):
    root = os.path.join(scratch, "raw")
    _write(
        os.path.join(root, DEFAULT_ROOT, MOVEMENT_ADM.folder, "empty.csv"),
        "country,date_time,start_polygon_id,end_polygon_id,n_baseline,n_crisis\n",
    )
    typed = cleaning.clean(_source(spark, root).lines(MOVEMENT_ADM), MOVEMENT_ADM)
    assert typed.count() == 0
    assert typed.columns == ["date_time", "start_polygon_id", "end_polygon_id", "n_baseline", "n_crisis"]


def test_colocation_dates_come_from_member_names(spark, raw_root):
    typed = cleaning.clean(_source(spark, raw_root).lines(COLOCATION), COLOCATION)
    dates = sorted({str(r["date_time"]) for r in typed.collect()})
    assert dates == ["2020-03-03 00:00:00", "2020-03-10 00:00:00"]
    assert typed.count() == 4  # empty link values dropped
    values = sorted(r["link_value"] for r in typed.collect())
    assert values[0] == pytest.approx(2.7e-7)


def test_first_line_wins_for_dimensions(spark, raw_root):
    src = _source(spark, raw_root)
    adm = {r["polygon_id"]: r for r in dimensions.ref_adm(src.lines(COLOCATION)).collect()}
    # The loose file's path sorts after the archive's, so the archive's lines come first.
    assert adm["1"]["polygon_name"] == "First"
    assert adm["1"]["latitude"] == pytest.approx(45.5)
    assert adm["2"]["polygon_name"] == "Second"
    tiles = dimensions.ref_tile(src.lines(POPULATION_TILE)).collect()
    assert [(t["quadkey"], round(t["latitude"], 3)) for t in tiles] == [("0120", 45.1)]


def test_duplicate_files_are_reported(spark, raw_root):
    lines = _source(spark, raw_root).lines(MOVEMENT_ADM)
    dups = quality.duplicate_files({"movement_rows": lines}).collect()
    assert sorted((os.path.basename(r["path"]), r["member"], r["copies"]) for r in dups) == [
        ("week1.zip", "m1.csv", 2),
        ("week1_resend.zip", "m1.csv", 2),
    ]
    assert {os.path.basename(r["first_path"]) for r in dups} == {"week1.zip"}


def test_zero_byte_files_are_not_duplicates(spark, scratch):
    root = os.path.join(scratch, "raw")
    folder = os.path.join(root, DEFAULT_ROOT, MOVEMENT_TILE.folder)
    _write(os.path.join(folder, "e1.csv"), "")
    _write(os.path.join(folder, "e2.csv"), "")
    lines = read_raw_lines(spark, root, folder_path(MOVEMENT_TILE), MOVEMENT_TILE.raw_fields)
    assert quality.duplicate_files({"tile_movement_rows": lines}).count() == 0


def test_glob_characters_are_escaped():
    assert file_sources.escape_glob("[Legacy] a{b}*?") == "\\[Legacy\\] a\\{b\\}\\*\\?"


def test_identical_file_contents_are_listed_by_hash(spark, raw_root):
    from mobiflux.sources.archive import file_digests

    digests = file_digests(spark, raw_root, DEFAULT_ROOT)
    dups = [(os.path.basename(r["path"]), r["member"]) for r in quality.duplicate_contents(digests).collect()]
    # m1.csv is in both archives; MOVE_A is also a.csv, sub/b.csv and .c.csv; the co-location text is loose and archived
    assert ("week1.zip", "m1.csv") in dups and ("week1_resend.zip", "m1.csv") in dups
    assert {("a.csv", None), ("week1.zip", "sub/b.csv"), ("week1.zip", ".c.csv")} <= set(dups)
    assert ("links_2020-03-03.csv", None) in dups and ("x_2021-01-01.zip", "links_2020-03-10.csv") in dups
    assert ("notes.txt", None) not in dups
