"""Small hand-built inputs for edge-case tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from weatherlab.schema import OBSERVATIONS_SCHEMA, STATIONS_SCHEMA

BASE_TIME = dt.datetime(2024, 1, 1, 6, 0, 0)


def observations(spark, records):
    """Observation rows from dicts; unspecified columns are NULL.

    ``ingested_at`` defaults to a fixed time plus the row's position in hours.
    """
    rows = []
    for i, rec in enumerate(records):
        rec = dict(rec)
        rec.setdefault("source_file", "landing/test.csv")
        rec.setdefault("ingested_at", BASE_TIME + dt.timedelta(hours=i))
        rows.append(tuple(rec.get(f.name) for f in OBSERVATIONS_SCHEMA.fields))
    return spark.createDataFrame(rows, OBSERVATIONS_SCHEMA)


def stations(spark, records):
    rows = []
    for rec in records:
        rec = dict(rec)
        rec.setdefault("latitude", 10.0)
        rec.setdefault("longitude", 93.0)
        rows.append(tuple(rec.get(f.name) for f in STATIONS_SCHEMA.fields))
    return spark.createDataFrame(rows, STATIONS_SCHEMA)


def edge_observations(spark):
    """Six rows covering boundaries: thresholds, week 5, seasons, an unknown id."""
    return observations(
        spark,
        [
            dict(location_id=0, date="3/31/2020", temp_max=33.0, temp_mean=29.0, precipitation_sum=50.0,
                 precipitation_hours=10.0, wind_gusts=60.0, shortwave_radiation=15.0, evapotranspiration=4.0),
            dict(location_id=0, date="4/7/2020", temp_max=34.0, temp_mean=30.0, precipitation_sum=51.0,
                 precipitation_hours=4.0, wind_gusts=50.0, shortwave_radiation=15.1, evapotranspiration=5.0),
            dict(location_id=0, date="4/8/2020", temp_max=35.0, temp_mean=31.0, precipitation_sum=51.0,
                 precipitation_hours=6.0, wind_gusts=51.0, shortwave_radiation=None, evapotranspiration=6.0),
            dict(location_id=5, date="4/29/2020", temp_max=20.0, temp_mean=16.0, precipitation_sum=0.0,
                 precipitation_hours=0.0, wind_gusts=20.0, shortwave_radiation=20.0, evapotranspiration=3.0),
            dict(location_id=5, date="9/1/2021", temp_max=19.0, temp_mean=None, precipitation_sum=2.0,
                 precipitation_hours=3.0, wind_gusts=20.0, shortwave_radiation=10.0, evapotranspiration=1.5),
            dict(location_id=99, date="9/2/2021", temp_max=30.0, temp_mean=26.0, precipitation_sum=1.0,
                 precipitation_hours=2.0, wind_gusts=20.0, shortwave_radiation=16.0, evapotranspiration=1.4),
        ],
    )


def edge_stations(spark):
    return stations(spark, [dict(location_id=0, city_name="Alpha"), dict(location_id=5, city_name="Beta Town")])
