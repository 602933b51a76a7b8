"""Readers for the landed tables: observations, stations and delivered lines.

Each reader takes the folder holding the tables (Parquet, one file or folder
per table) and returns a lazy DataFrame; filters and projections applied later
reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed daily observations: 21 weather columns, source_file, ingested_at."""
    return read_table(spark, data_dir, "observations")


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station registry as stored (repeated copies included)."""
    return read_table(spark, data_dir, "stations")


def read_station_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each station belonged to a district."""
    return read_table(spark, data_dir, "station_districts")


def read_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivered CSV files, one row per physical line."""
    return read_table(spark, data_dir, "delivered_lines")
