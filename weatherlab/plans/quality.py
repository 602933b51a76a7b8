"""End-to-end quality, registry and distribution queries: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weatherlab.operators import districts as dist
from weatherlab.operators import quality as ops
from weatherlab.operators import stations as reg
from weatherlab.plans.base import current, stations
from weatherlab.schema import DOUBLE_MEASURES
from weatherlab.sources.tables import read_observations


def clean_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.clean_stations(stations(spark, data_dir))


def station_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.station_preview(stations(spark, data_dir))


def weather_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.weather_null_counts(read_observations(spark, data_dir))


def describe_weather_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.describe_weather_columns(current(spark, data_dir, DOUBLE_MEASURES))


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.date_parse_audit(read_observations(spark, data_dir))


def observation_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.observation_revision_audit(read_observations(spark, data_dir))


def unknown_location_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unknown_location_observations(current(spark, data_dir, []), stations(spark, data_dir))


def station_data_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.station_data_coverage(current(spark, data_dir, DOUBLE_MEASURES), stations(spark, data_dir))


def arrival_lateness_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.arrival_lateness_histogram(read_observations(spark, data_dir))


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.validate_observations(read_observations(spark, data_dir), stations(spark, data_dir))


def district_yearly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["temp_mean", "temp_max", "temp_min", "precipitation_sum", "wind_gusts"]
    return dist.district_yearly_climate(current(spark, data_dir, cols), stations(spark, data_dir))


def district_month_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["temp_mean", "precipitation_sum", "evapotranspiration"]
    return dist.district_month_climatology(current(spark, data_dir, cols), stations(spark, data_dir))


def radiation_share_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.radiation_share_by_district(
        current(spark, data_dir, ["shortwave_radiation"]), stations(spark, data_dir)
    )


def seasonal_evapotranspiration_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.seasonal_evapotranspiration_by_year(
        current(spark, data_dir, ["evapotranspiration"]), stations(spark, data_dir)
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.approx_temperature_quantiles(current(spark, data_dir, ["temp_max"]), stations(spark, data_dir))


def approx_rainfall_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.approx_rainfall_percentiles(current(spark, data_dir, ["precipitation_sum"]))


def approx_station_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.approx_station_day_counts(read_observations(spark, data_dir))


def station_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.station_gap_report(current(spark, data_dir, []))


def correction_impact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.correction_impact_by_month(read_observations(spark, data_dir))
