"""Raw-text parsing: what counts as a number, a slot and a file-name date."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mobiflux.functions import file_date, is_read_member, parse_day, parse_float, parse_slot


@pytest.mark.parametrize("text,value", [("12", 12.0), ("3.5", 3.5), ("0", 0.0), ("2.7e-7", 2.7e-7), ("-1.25", -1.25), ("", None)])
def test_numbers_accepted(spark, text, value):
    got = spark.createDataFrame([(text,)], "v string").select(parse_float("v", "v").alias("f")).collect()[0]["f"]
    assert got == (pytest.approx(value) if value is not None else None)


@pytest.mark.parametrize("text", ["abc", "1d", "NaN", "Infinity", " 12", "1.2.3", "0x10"])
def test_non_numbers_fail(spark, text):
    # deliberately malformed measure text, made up for the test
    with pytest.raises(Exception, match="not a number"):
        spark.createDataFrame([(text,)], "v string").select(parse_float("v", "v")).collect()


def test_slots_and_days(spark):
    row = spark.createDataFrame([("2020-03-29 02:30", "2020-03-02")], "s string, d string").select(
        parse_slot("s").alias("s"), parse_day("d", "d").alias("d")
    ).collect()[0]
    assert str(row["s"]) == "2020-03-29 02:30:00" and str(row["d"]) == "2020-03-02 00:00:00"
    with pytest.raises(Exception, match="bad time"):
        spark.createDataFrame([("2020-03-29T02:30",)], "s string").select(parse_slot("s")).collect()


def test_file_dates_and_readable_members(spark):
    df = spark.createDataFrame(
        [
            ("Colocation/colocation_export_b000_q1_2021-01-15.zip", "colocation_2020-03-02.csv"),
            ("Colocation/colocation_b01_2020-03-09.csv", None),
            ("Colocation/x.zip", "extra/colocation_2020-03-16.csv"),
            ("Colocation/x.zip", ".colocation_2020-03-23.csv"),
            ("Colocation/notes.txt", None),
        ],
        "p string, m string",
    )
    rows = df.select(is_read_member("p", "m").alias("read"), F.when(is_read_member("p", "m"), file_date("p", "m")).alias("d")).collect()
    assert [r["read"] for r in rows] == [True, True, False, False, False]
    assert [str(r["d"]) for r in rows[:2]] == ["2020-03-02 00:00:00", "2020-03-09 00:00:00"]
