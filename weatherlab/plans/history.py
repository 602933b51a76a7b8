"""End-to-end queries over the long-term record: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weatherlab.operators import history as ops
from weatherlab.operators import levels, neighbours
from weatherlab.plans.base import current, stations
from weatherlab.sources.tables import read_observations, read_station_districts


def district_climate_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.district_climate_trends(current(spark, data_dir, ["temp_mean", "evapotranspiration"]), stations(spark, data_dir))


def district_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = current(spark, data_dir, ["temp_mean", "precipitation_sum", "evapotranspiration", "wind_gusts"])
    return ops.district_history_summary(rows, read_station_districts(spark, data_dir))


def district_rainfall_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.district_rainfall_streaks(current(spark, data_dir, ["precipitation_sum"]), stations(spark, data_dir))


def station_water_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.station_water_deficit(current(spark, data_dir, ["precipitation_sum", "evapotranspiration"]))


def values_known_on(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.values_known_on(read_observations(spark, data_dir), stations(spark, data_dir))


def day_of_year_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.day_of_year_norms(current(spark, data_dir, ["temp_mean", "precipitation_sum"]), stations(spark, data_dir))


def station_neighbour_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbours.station_neighbour_estimates(current(spark, data_dir, ["temp_mean"]), stations(spark, data_dir))


def station_break_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.station_break_points(current(spark, data_dir, ["temp_mean"]))


def robust_station_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.robust_station_trends(current(spark, data_dir, ["temp_mean"]))
