"""Station registry operators: deduplication and district lookups.

The registry is a dimension that grows with the network. Joins against it are
left to the planner: Spark broadcasts it only while its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution re-checks the
measured size at run time); past that bound the join shuffles on
``location_id``. District analyses aggregate observations per station first,
so the join only ever sees one row per station and period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlab.schema import STATION_COLUMNS


def clean_stations(stations: DataFrame) -> DataFrame:
    """One registry row per ``location_id``; values, names and empty names untouched.

    Rows repeated under one id are copies, so keeping any one is exact.
    """
    return stations.dropDuplicates(["location_id"]).select(*STATION_COLUMNS)


def station_districts(stations: DataFrame) -> DataFrame:
    """``location_id -> district`` for stations with a non-empty ``city_name``.

    The district is the name exactly as stored: case, spaces and marks kept.
    """
    return (
        stations.select("location_id", F.col("city_name").alias("district"))
        .where(F.col("district").isNotNull() & (F.col("district") != ""))
        .dropDuplicates(["location_id"])
    )


def with_district(per_station: DataFrame, stations: DataFrame) -> DataFrame:
    """Inner-join per-station rows to their district; unknown ids and unnamed stations drop."""
    return per_station.join(station_districts(stations), "location_id", "inner")


def station_ids(stations: DataFrame) -> DataFrame:
    """Distinct registry ids."""
    return stations.select("location_id").distinct()


# --- The same results in DuckDB SQL, for tests ---------------------------

# Registry deduplicated to one row per id (copies are identical).
CLEAN_STATIONS_SQL = f"""
SELECT DISTINCT ON (location_id) {", ".join(STATION_COLUMNS)}
FROM stations
"""


# The first five registry rows by id, copies included.
STATION_PREVIEW_SQL = f"""
SELECT {", ".join(STATION_COLUMNS)} FROM stations ORDER BY location_id LIMIT 5
"""


def station_preview(stations: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` registry rows by station id, as stored (a copy may repeat)."""
    return stations.orderBy("location_id", *[c for c in STATION_COLUMNS if c != "location_id"]).limit(n)
