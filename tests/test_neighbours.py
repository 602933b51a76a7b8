"""Neighbour search on made-up stations."""

from __future__ import annotations

import datetime as dt

from weatherlab.operators.neighbours import station_neighbour_estimates, stations_within

PLACES = "location_id long, latitude double, longitude double"


def test_finds_neighbours_across_the_date_line_and_the_pole(spark):
    places = [(1, 0.0, 179.9), (2, 0.0, -179.9), (3, 89.9, 0.0), (4, 89.9, 180.0), (5, 0.0, 179.0)]
    found = {(r.location_id, r.neighbour) for r in stations_within(spark.createDataFrame(places, PLACES), 50.0).collect()}
    assert found == {(1, 2), (2, 1), (3, 4), (4, 3)}


def test_estimates_do_not_depend_on_the_search_steps(spark):
    # Stations 1 km apart on a line; station 0 lacks the second day, station 9 has no station nearby.
    places = spark.createDataFrame([(i, 10.0, 93.0 + i * 0.009) for i in range(8)] * 2 + [(9, 50.0, 0.0)], PLACES)
    days = [(i, dt.date(2020, 1, d), 20.0 + i + d * (i + 1)) for i in (*range(8), 9, 77) for d in (1, 2, 3) if d != 2 or i not in (0, 9)]
    current = spark.createDataFrame(days, "location_id long, date date, temp_mean double")
    results = [
        {r.location_id: (r.neighbours, r.estimated_temp_mean) for r in station_neighbour_estimates(current, places, search_km=km).collect()}
        for km in ((50.0,), (2.5, 50.0), (2.5, 6.0, 50.0))
    ]
    # The second day lies exactly on the neighbours' means, so station 0 gets its own mean of 22.
    assert results == [{0: (5, 22.0), 9: (0, None)}] * 3
