"""Registering folders of delivered CSV files as external catalog tables.

The database and tables are created only when absent, so a repeated run
succeeds unchanged; the tables are external, so dropping one leaves its files.
Files are read by position with one header line skipped per file; cells that
do not parse become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from weatherlab.schema import STATION_FIELDS, WEATHER_FIELDS

DATABASE = "weather_analysis"


def _ddl(fields) -> str:
    return ", ".join(f"`{n}` {t.simpleString().upper()}" for n, t in fields)


def register_weather_catalog(
    spark: SparkSession, locations_dir: str, weather_dir: str, database: str = DATABASE
) -> DataFrame:
    """Create, if absent, ``database`` with external tables ``locations`` and
    ``weather_raw`` over the delivered CSV folders (comma-delimited, one header
    line skipped, subfolders included). Returns the database's tables."""
    weather_fields = [("date_str", f[1]) if f[0] == "date" else f for f in WEATHER_FIELDS]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table, fields, folder in (
        ("locations", STATION_FIELDS, locations_dir),
        ("weather_raw", weather_fields, weather_dir),
    ):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{table} ({_ddl(fields)}) USING csv "
            f"OPTIONS (header 'true', sep ',', recursiveFileLookup 'true', mode 'PERMISSIVE') "
            f"LOCATION '{folder}'"
        )
    return list_tables(spark, database)


def list_tables(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """One row per table of ``database``: database, table_name, is_external."""
    rows = [
        (database, t.name, (t.tableType or "").upper() == "EXTERNAL")
        for t in spark.catalog.listTables(database)
        if not t.isTemporary
    ]
    schema = T.StructType(
        [
            T.StructField("database", T.StringType()),
            T.StructField("table_name", T.StringType()),
            T.StructField("is_external", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(sorted(rows), schema)
