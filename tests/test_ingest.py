"""Delivered-file loading, catalog registration, reports and the current-table upsert."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tests import builders
from weatherlab.operators.climate import DISTRICT_MONTHLY_REPORT_SQL
from weatherlab.sources.current_table import read_current_table, upsert_current


def lines_df(spark, files_lines):
    rows = [(name, i + 1, line) for name, ls in files_lines.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


HEADER = (
    "\ufefflocation_id,date,weather_code (wmo code),temperature_2m_max (°C),temperature_2m_min (°C),"
    "temperature_2m_mean (°C),apparent_temperature_max (°C),apparent_temperature_min (°C),"
    "apparent_temperature_mean (°C),daylight_duration (s),sunshine_duration (s),precipitation_sum (mm),"
    "rain_sum (mm),precipitation_hours (h),wind_speed_10m_max (km/h),wind_gusts_10m_max (km/h),"
    "wind_direction_10m_dominant (°),shortwave_radiation_sum (MJ/m²),et0_fao_evapotranspiration (mm),"
    "sunrise,sunset\r"
)


def data_line(loc="7", date="3/1/2020", measure="30.5", end="\r"):
    return f"{loc},{date},1,{measure},20,25,33,22,27,43000,40000,0,0,0,10,20,180,22.5,4.5,2020-03-01T06:00,2020-03-01T18:00{end}"


def test_register_catalog_twice(spark):
    from weatherlab.sources.catalog import register_weather_catalog

    # Made-up delivered files: a location file and a weather file with a header each.
    root = tempfile.mkdtemp(prefix="catalog-")
    os.makedirs(os.path.join(root, "locations", "a"))
    os.makedirs(os.path.join(root, "weather", "a"))
    with open(os.path.join(root, "locations", "a", "locations.csv"), "w", encoding="utf-8") as fh:
        fh.write("location_id,latitude,longitude,elevation,utc_offset_seconds,timezone,timezone_abbreviation,city_name\n")
        fh.write("1,10.5,93.1,100,21600,Etc/GMT-6,600,Alpha\n")
    with open(os.path.join(root, "weather", "a", "export.csv"), "w", encoding="utf-8") as fh:
        fh.write(HEADER.lstrip("\ufeff") + "\n")
        fh.write(data_line() + "\n")
        fh.write(data_line(measure="abc") + "\n")
    args = (os.path.join(root, "locations"), os.path.join(root, "weather"), "weather_test_db")
    first = [tuple(r) for r in register_weather_catalog(spark, *args).collect()]
    second = [tuple(r) for r in register_weather_catalog(spark, *args).collect()]
    assert first == second == [("weather_test_db", "locations", True), ("weather_test_db", "weather_raw", True)]
    assert [tuple(r) for r in spark.table("weather_test_db.locations").select("location_id", "city_name").collect()] == [(1, "Alpha")]
    raw = spark.table("weather_test_db.weather_raw").orderBy("temp_max").collect()
    assert [r.date_str for r in raw] == ["3/1/2020", "3/1/2020"] and raw[0].temp_max is None and raw[1].temp_max == 30.5
    spark.sql("DROP TABLE weather_test_db.locations")
    assert os.listdir(os.path.join(root, "locations", "a"))


@pytest.mark.parametrize("granularity", ["month", "day"])
def test_upsert_current_table(spark, granularity):
    table = os.path.join(tempfile.mkdtemp(prefix="current-"), "current")
    t0 = builders.BASE_TIME
    first = builders.observations(
        spark,
        [
            dict(location_id=1, date="1/1/2020", temp_max=30.0, ingested_at=t0),
            dict(location_id=1, date="2/1/2020", temp_max=31.0, ingested_at=t0),
        ],
    )
    upsert_current(spark, first, table, granularity)
    newer = builders.observations(
        spark, [dict(location_id=1, date="1/1/2020", temp_max=35.0, ingested_at=t0 + dt.timedelta(days=3))]
    )
    older = builders.observations(
        spark, [dict(location_id=1, date="2/1/2020", temp_max=1.0, ingested_at=t0 - dt.timedelta(days=3))]
    )
    assert upsert_current(spark, newer, table, granularity) == [(2020, 1)]
    upsert_current(spark, older, table, granularity)
    upsert_current(spark, newer, table, granularity)
    got = {(r.date, r.temp_max) for r in read_current_table(spark, table).collect()}
    assert got == {(dt.date(2020, 1, 1), 35.0), (dt.date(2020, 2, 1), 31.0)}
