"""Canonical column names and types of the weather data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 double-valued daily measures, in landed column order.
DOUBLE_MEASURES = [
    "temp_max",
    "temp_min",
    "temp_mean",
    "apparent_temp_max",
    "apparent_temp_min",
    "apparent_temp_mean",
    "daylight_duration",
    "sunshine_duration",
    "precipitation_sum",
    "rain_sum",
    "precipitation_hours",
    "wind_speed",
    "wind_gusts",
    "shortwave_radiation",
    "evapotranspiration",
]

# The 21 columns of a delivered weather record, in file order, with their types.
WEATHER_FIELDS = [
    ("location_id", T.LongType()),
    ("date", T.StringType()),
    ("weather_code", T.IntegerType()),
    ("temp_max", T.DoubleType()),
    ("temp_min", T.DoubleType()),
    ("temp_mean", T.DoubleType()),
    ("apparent_temp_max", T.DoubleType()),
    ("apparent_temp_min", T.DoubleType()),
    ("apparent_temp_mean", T.DoubleType()),
    ("daylight_duration", T.DoubleType()),
    ("sunshine_duration", T.DoubleType()),
    ("precipitation_sum", T.DoubleType()),
    ("rain_sum", T.DoubleType()),
    ("precipitation_hours", T.DoubleType()),
    ("wind_speed", T.DoubleType()),
    ("wind_gusts", T.DoubleType()),
    ("wind_direction", T.IntegerType()),
    ("shortwave_radiation", T.DoubleType()),
    ("evapotranspiration", T.DoubleType()),
    ("sunrise", T.StringType()),
    ("sunset", T.StringType()),
]
WEATHER_COLUMNS = [name for name, _ in WEATHER_FIELDS]

# Columns after location_id and date: the values of one observation.
VALUE_COLUMNS = WEATHER_COLUMNS[2:]

# Landing metadata carried by every observation row.
LANDING_COLUMNS = ["source_file", "ingested_at"]

OBSERVATION_COLUMNS = WEATHER_COLUMNS + LANDING_COLUMNS

OBSERVATIONS_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in WEATHER_FIELDS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

STATION_FIELDS = [
    ("location_id", T.LongType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("elevation", T.IntegerType()),
    ("utc_offset_seconds", T.IntegerType()),
    ("timezone", T.StringType()),
    ("timezone_abbreviation", T.StringType()),
    ("city_name", T.StringType()),
]
STATION_COLUMNS = [name for name, _ in STATION_FIELDS]
STATIONS_SCHEMA = T.StructType([T.StructField(n, t) for n, t in STATION_FIELDS])

# Columns of the per-district monthly summary read by every dashboard view.
MONTHLY_SUMMARY_FIELDS = [
    ("district", T.StringType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("min_temperature_c", T.DoubleType()),
    ("max_temperature_c", T.DoubleType()),
    ("mean_temperature_c", T.DoubleType()),
    ("avg_wind_speed_kmh", T.DoubleType()),
    ("avg_shortwave_radiation_mj_m2", T.DoubleType()),
    ("avg_evapotranspiration_mm", T.DoubleType()),
    ("precipitation_sum_mm", T.DoubleType()),
    ("precipitation_hours_h", T.DoubleType()),
    ("extreme_weather_days", T.LongType()),
]
MONTHLY_SUMMARY_COLUMNS = [name for name, _ in MONTHLY_SUMMARY_FIELDS]
MONTHLY_SUMMARY_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in MONTHLY_SUMMARY_FIELDS]
)

# Model features, in order, and the label of the evapotranspiration models.
ET_FEATURES = [
    "precipitation_hours",
    "sunshine_hours",
    "wind_speed",
    "temp_mean",
    "shortwave_radiation",
]
ET_LABEL = "evapotranspiration"
# Features the scenarios leave free; the others are pinned to fixed values.
ET_FREE_FEATURES = ["precipitation_hours", "sunshine_hours", "wind_speed"]
ET_PINNED_FEATURES = ["temp_mean", "shortwave_radiation"]
