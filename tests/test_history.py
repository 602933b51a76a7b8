"""Long-term views: the same results by SQL, and hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from weatherlab.operators import history, neighbours
from weatherlab.sources.tables import read_observations
from weatherlab.operators.current import current_observations


def test_deficit_equals_carrying_it_from_day_to_day(spark, sf0001):
    rows = current_observations(read_observations(spark, sf0001), ["evapotranspiration", "precipitation_sum"])
    found = {(r.location_id, r.date): r.deficit_mm for r in history.station_water_deficit(rows).collect()}
    station = deficit = None
    checked = 0
    for r in sorted(rows.collect(), key=lambda r: (r.location_id, r.date)):
        if r.location_id != station:
            station, deficit = r.location_id, 0
        if r.evapotranspiration is not None and r.precipitation_sum is not None:
            deficit = max(0, deficit + round(r.evapotranspiration * 100) - round(r.precipitation_sum * 100))
        assert found[r.location_id, r.date] == deficit / 100
        checked += 1
    assert checked == len(found) > 0


def test_days_count_where_the_station_belonged(spark):
    day = dt.date
    rows = [(1, day(2020, 1, d), 20.0, 60.0, 1.0, 60.0) for d in (1, 2, 3, 4, 5)] + [(2, day(2020, 1, 1), 1.0, 0.0, 1.0, 1.0)]
    current = spark.createDataFrame(
        rows, "location_id long, date date, temp_mean double, precipitation_sum double, evapotranspiration double, wind_gusts double"
    )
    periods = [(1, day(2020, 1, 1), day(2020, 1, 3), "A")] * 2 + [(1, day(2020, 1, 3), day(2020, 1, 3), "B"), (1, day(2020, 1, 5), None, None)]
    periods = spark.createDataFrame(periods, "location_id long, valid_from date, valid_to date, city_name string")
    found = {r.district: (r.station_days, r.extreme_weather_days) for r in history.district_history_summary(current, periods).collect()}
    assert found == {"A": (2, 2), "B": (1, 1)}
