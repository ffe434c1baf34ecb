"""Streaming jobs on files landed one after another, with a restart from the
checkpoint and a late line for an earlier slot. The lines are made up for the test."""

from __future__ import annotations

import os

from mobiflux.datasets import DEFAULT_ROOT, MOVEMENT_ADM
from mobiflux.operators import cleaning
from mobiflux.streaming import jobs as streaming
from tests.conftest import as_bag

FOLDER = f"{DEFAULT_ROOT}/{MOVEMENT_ADM.folder}"
COLS = ("country", "date_time", "start_polygon_id", "end_polygon_id", "n_baseline", "n_crisis")
SCHEMA = "source_path string, source_member string, row_no bigint, " + ", ".join(f"{c} string" for c in COLS)

FILES = [
    [("IT", "2020-03-01 00:00", "1", "2", "4", "1.25"), ("IT", "2020-03-01 00:00", "1", "3", "4", "1.25")],
    [("IT", "2020-03-01 08:00", "1", "2", "", "2.5"), ("FR", "2020-03-01 08:00", "1", "2", "9", "9")],
    # arrives last, but its first line belongs to the first slot
    [("IT", "2020-03-01 00:00", "1", "2", "1", "0.5"), ("IT", "2020-03-02 00:00", "3", "1", "2", "")],
]
LOOKUP = [("1", "a", "a", "AA"), ("2|3", "b|c", "b|c", "BB")]


def _land(spark, landing, k, rows):
    data = [(f"{FOLDER}/m{k}.csv", None, i + 1, *r) for i, r in enumerate(rows)]
    tmp = os.path.join(landing, f"_tmp{k}")
    spark.createDataFrame(data, SCHEMA).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    target = os.path.join(landing, f"file{k}.parquet")
    os.rename(os.path.join(tmp, part), target)
    os.utime(target, (1_600_000_000 + k, 1_600_000_000 + k))


def test_appended_typed_table_is_exactly_once(spark, scratch):
    landing, ckpt, table = (os.path.join(scratch, x) for x in ("landing", "ckpt", "t"))
    os.makedirs(landing)
    for wave in ([0], [1, 2]):
        for k in wave:
            _land(spark, landing, k, FILES[k])
        src = streaming.landed_line_stream(spark, landing, SCHEMA)
        streaming.run_until_caught_up(streaming.stream_ingest(src, MOVEMENT_ADM, table, ckpt))
    assert spark.read.parquet(table).count() == 4


def test_raw_csv_and_zip_files_stream_like_the_batch_reader(spark, scratch):
    import zipfile

    from mobiflux.sources.archive import read_raw_lines

    raw_root = os.path.join(scratch, "raw")
    folder = os.path.join(raw_root, FOLDER)
    os.makedirs(folder)
    header = ",".join(COLS)

    def text(rows):
        return header + "\n" + "".join(",".join(r) + "\n" for r in rows)

    ckpt, table = os.path.join(scratch, "ckpt"), os.path.join(scratch, "t")
    with open(os.path.join(folder, "m0.csv"), "w") as fh:
        fh.write(text(FILES[0]))
    with zipfile.ZipFile(os.path.join(folder, "week.zip"), "w") as zf:
        zf.writestr("m1.csv", text(FILES[1]))
        zf.writestr(".hidden.csv", text(FILES[1]))
    src = streaming.raw_file_stream(spark, raw_root, FOLDER, MOVEMENT_ADM.raw_fields, (MOVEMENT_ADM.required,))
    streaming.run_until_caught_up(streaming.stream_ingest(src, MOVEMENT_ADM, table, ckpt))
    with open(os.path.join(folder, "m2.csv"), "w") as fh:
        fh.write(text(FILES[2]))
    src = streaming.raw_file_stream(spark, raw_root, FOLDER, MOVEMENT_ADM.raw_fields, (MOVEMENT_ADM.required,))
    streaming.run_until_caught_up(streaming.stream_ingest(src, MOVEMENT_ADM, table, ckpt))
    batch = cleaning.clean(read_raw_lines(spark, raw_root, FOLDER, MOVEMENT_ADM.raw_fields), MOVEMENT_ADM)
    got = as_bag(tuple(r) for r in spark.read.parquet(table).collect())
    assert got == as_bag(tuple(r) for r in batch.collect())
    assert batch.count() == 4
