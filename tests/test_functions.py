"""Column expressions: date parsing, calendar fields, tolerant casts and exact rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from weatherlab.functions import (
    div_half_up,
    mdy_text_parts,
    month_name,
    parse_mdy,
    percentage_2dp,
    season,
    to_double,
    to_int,
    utc_calendar_date,
    week_of_month,
    year_month,
)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("7/4/2015", dt.date(2015, 7, 4)),
        (" 03/07/2015 ", dt.date(2015, 3, 7)),
        ("\t12/31/2024\r", dt.date(2024, 12, 31)),
        ("2/29/2020", dt.date(2020, 2, 29)),
        ("2/29/2019", None),
        ("2/30/2019", None),
        ("13/5/2018", None),
        ("6/0/2014", None),
        ("1/1/20155", None),
        ("1/1/15", None),
        ("001/1/2015", None),
        ("2015-01-01", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_mdy(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_mdy(F.col("t")).alias("d")).first()
    assert row.d == expected


def test_text_parts_without_calendar_check(spark):
    df = spark.createDataFrame([("2/30/2019",), (" 13/5/2018 ",), ("a/b/c",), ("1/2",)], "t string")
    month, day, year = mdy_text_parts(F.col("t"))
    got = [tuple(r) for r in df.select(month, day, year).collect()]
    assert got == [(2, 30, 2019), (13, 5, 2018), (None, None, None), (None, None, None)]


def test_calendar_fields(spark):
    days = [dt.date(2020, 3, d) for d in (1, 7, 8, 14, 15, 21, 22, 28, 29, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    weeks = [r[0] for r in df.select(week_of_month(F.col("d"))).collect()]
    assert weeks == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert df.select(year_month(F.col("d"))).first()[0] == "2020-03"
    months = spark.createDataFrame([(m,) for m in [*range(1, 13), None]], "m int")
    seasons = [r[0] for r in months.select(season(F.col("m"))).collect()]
    assert seasons == ["September-March"] * 3 + ["April-August"] * 5 + ["September-March"] * 4 + [None]
    names = [r[0] for r in months.where("m IS NOT NULL").select(month_name(F.col("m"))).collect()]
    assert names[0] == "January" and names[8] == "September" and names[11] == "December"


def test_utc_calendar_date_ignores_session_zone(spark):
    ts = dt.datetime(2020, 1, 1, 23, 30)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    assert df.select(utc_calendar_date(F.col("t"))).first()[0] == dt.date(2020, 1, 1)


def test_tolerant_casts(spark):
    # Made-up delivered cell values, good and bad.
    cells = ["1.5", " 2 ", "", "null", "NULL", "NaN", "abc", "3.0", "-4"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    doubles = [r[0] for r in df.select(to_double(F.trim(F.col("c")))).collect()]
    assert doubles == [1.5, 2.0, None, None, None, None, None, 3.0, -4.0]
    ints = [r[0] for r in df.select(to_int(F.trim(F.col("c")))).collect()]
    assert ints == [None, 2, None, None, None, None, None, None, -4]


def test_half_up_rounding_is_exact(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (4, 2), (1, 3), (2, 3), (-2, 3), (10**15 + 1, 2)], "n long, d long")
    got = [r[0] for r in df.select(div_half_up(F.col("n"), F.col("d"))).collect()]
    assert got == [3, -3, 2, 0, 1, -1, 5 * 10**14 + 1]
    shares = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (0, 0)], "a long, b long")
    got = [r[0] for r in shares.select(percentage_2dp(F.col("a"), F.col("b"))).collect()]
    assert got == [33.33, 66.67, 12.5, None]
