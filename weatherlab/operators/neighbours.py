"""Estimates for days on which a station has no value, from stations nearby."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherlab.operators import duck
from weatherlab.operators.current import CURRENT_OBSERVATIONS_SQL
from weatherlab.session import work_dir

EARTH_RADIUS_KM = 6371.0
#: Neighbours are first sought close by, and farther away only for days that lack some.
SEARCH_KM = (10.0, 50.0)
NEIGHBOURS = 5


def great_circle_km(other: str = "other_") -> Column:
    """Distance from ``latitude``, ``longitude`` to the same columns with the prefix ``other``."""
    lat, other_lat = F.radians("latitude"), F.radians(f"{other}latitude")
    across = F.radians(F.col("longitude") - F.col(f"{other}longitude"))
    h = F.pow(F.sin((lat - other_lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin(across / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def stations_within(places: DataFrame, km: float) -> DataFrame:
    """Pairs ``location_id``, ``neighbour`` of stations at most ``km`` apart, with their distance.

    The globe is cut into cubes of that width, so that a station's neighbours lie in
    its own cube or the 26 around it, near the poles and the date line as well.
    """
    lat, lon, width = F.radians("latitude"), F.radians("longitude"), km * 1.001
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cells = places.withColumns({name: F.floor(axis * EARTH_RADIUS_KM / width) for name, axis in axes.items()})
    around = cells
    for name in axes:
        around = around.withColumn(name, F.explode(F.array(*[F.col(name) + step for step in (-1, 0, 1)])))
    others = cells.select(
        *axes, F.col("location_id").alias("neighbour"), F.col("latitude").alias("other_latitude"), F.col("longitude").alias("other_longitude")
    )
    pairs = around.join(others, list(axes)).where("location_id <> neighbour").withColumn("km", great_circle_km())
    return pairs.where(F.col("km") <= km).select("location_id", "neighbour", "km")


def missing_days(days: DataFrame) -> DataFrame:
    """Days from a station's first to its last row that have no row or no ``temp_mean``."""
    following = F.lead("date").over(Window.partitionBy("location_id").orderBy("date"))
    gaps = days.select(
        "location_id",
        F.date_add("date", F.when(F.col("temp_mean").isNull(), 0).otherwise(1)).alias("start"),
        F.coalesce(F.date_sub(following, 1), F.col("date")).alias("end"),
    )
    return gaps.where("start <= end").select("location_id", F.explode(F.sequence("start", "end")).alias("date"))


def station_neighbour_estimates(
    current: DataFrame, stations: DataFrame, search_km: Sequence[float] = SEARCH_KM, most: int = NEIGHBOURS
) -> DataFrame:
    """Mean temperature of each missing day, estimated from the nearest stations that have one.

    The station's normal for the calendar month plus the mean difference of up to
    ``most`` neighbours from their own normals; NULL without a neighbour within the
    last distance of ``search_km``, or without a normal. Estimates never serve as
    neighbours' values. Stations that the registry lacks are left out.

    The temperatures are written to the shared work folder first, since several
    steps read them. A day with enough neighbours close by is done with; only
    the others pair their stations with all those within the next distance.
    """
    spark = current.sparkSession
    places = stations.dropDuplicates(["location_id"]).select("location_id", "latitude", "longitude")
    path = work_dir(spark, "station-temperatures")
    current.join(places, "location_id", "left_semi").select("location_id", "date", "temp_mean").write.parquet(path)
    days = spark.read.schema("location_id long, date date, temp_mean double").parquet(path)

    measured = days.where(F.col("temp_mean").isNotNull()).withColumn("month", F.month("date"))
    normals = measured.groupBy("location_id", "month").agg(F.avg("temp_mean").alias("normal"))
    differences = measured.join(normals, ["location_id", "month"]).select(
        F.col("location_id").alias("neighbour"), "date", (F.col("temp_mean") - F.col("normal")).alias("difference")
    )
    nearest = F.row_number().over(Window.partitionBy("location_id", "date").orderBy("km", "neighbour"))
    waiting, estimated = missing_days(days), []
    for km in search_km:
        found = (
            waiting.join(stations_within(places, km), "location_id")
            .join(differences, ["neighbour", "date"])
            .withColumn("nth", nearest)
            .where(F.col("nth") <= most)
            .groupBy("location_id", "date")
            .agg(F.count(F.lit(1)).alias("neighbours"), F.avg("difference").alias("difference"))
        )
        tried = waiting.join(found, ["location_id", "date"], "left")
        enough = F.coalesce(F.col("neighbours"), F.lit(0)) >= most
        estimated.append(tried if km == search_km[-1] else tried.where(enough))
        waiting = tried.where(~enough).select("location_id", "date")
    result = estimated[0]
    for more in estimated[1:]:
        result = result.union(more)
    return result.withColumn("month", F.month("date")).join(normals, ["location_id", "month"], "left").select(
        "location_id",
        "date",
        F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
        (F.col("normal") + F.col("difference")).alias("estimated_temp_mean"),
    )


# --- The same result in DuckDB SQL, for tests ----------------------------

# Every missing day against all stations with a value on that day.
STATION_NEIGHBOUR_ESTIMATES_SQL = duck.with_current(
    CURRENT_OBSERVATIONS_SQL,
    f""", places AS (SELECT DISTINCT location_id, radians(latitude) AS lat, radians(longitude) AS lon FROM stations),
measured AS (
  SELECT location_id, date, temp_mean - avg(temp_mean) OVER (PARTITION BY location_id, month(date)) AS difference
  FROM current JOIN places USING (location_id) WHERE temp_mean IS NOT NULL),
normals AS (SELECT location_id, month(date) AS month, avg(temp_mean) AS normal FROM current GROUP BY 1, 2),
span AS (
  SELECT location_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM current JOIN places USING (location_id) GROUP BY 1),
missing AS (SELECT * FROM span ANTI JOIN measured USING (location_id, date)),
pairs AS (
  SELECT a.location_id, b.location_id AS neighbour, 2 * {EARTH_RADIUS_KM} * asin(least(1, sqrt(
         sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) AS km
  FROM places a JOIN places b ON a.location_id <> b.location_id),
near AS (
  SELECT m.location_id, m.date, v.difference
  FROM missing m JOIN pairs p USING (location_id) JOIN measured v ON v.location_id = p.neighbour AND v.date = m.date
  WHERE km <= 50 QUALIFY row_number() OVER (PARTITION BY m.location_id, m.date ORDER BY km, neighbour) <= {NEIGHBOURS})
SELECT m.location_id, m.date, count(difference) AS neighbours, any_value(normal) + avg(difference) AS estimated_temp_mean
FROM missing m LEFT JOIN near USING (location_id, date)
LEFT JOIN normals n ON n.location_id = m.location_id AND n.month = month(m.date) GROUP BY 1, 2""",
)
