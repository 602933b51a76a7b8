"""Batch climate analyses over the current observation table.

Each operator takes the current observations (see
``weatherlab.operators.current``) and, where names are needed, the station
registry. Reported means and totals are rounded half up to two decimals from
exact hundredths (measures carry at most two decimals), so sorting and ties
use the exact values.

Station-level rows are aggregated before any join with the registry, so the
join sees one row per station and period whatever the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherlab.functions.dates import season, week_of_month, year_month
from weatherlab.functions.numbers import (
    hundredths,
    mean_2dp,
    percentage_2dp,
    total_2dp,
)
from weatherlab.operators import duck
from weatherlab.operators.current import CURRENT_OBSERVATIONS_SQL
from weatherlab.operators.stations import clean_stations, station_districts, with_district

EXTREME_PRECIPITATION_MM = 50.0
EXTREME_GUST_KMH = 50.0
HIGH_RADIATION_MJ_M2 = 15.0


def is_extreme_day(
    precip_mm: float = EXTREME_PRECIPITATION_MM, gust_kmh: float = EXTREME_GUST_KMH
):
    """Precipitation and gusts both strictly above their thresholds (NULL is not extreme)."""
    return F.coalesce(
        (F.col("precipitation_sum") > precip_mm) & (F.col("wind_gusts") > gust_kmh),
        F.lit(False),
    )


def _calendar(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": F.year("date"), "month": F.month("date")})


PRECIPITATION_HOURS = "precipitation_hours"
PRECIPITATION_MM = "precipitation_sum"


def lookup_district(per_station: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``district``: the station's name, or ``Location_<id>`` for unknown ids and
    unnamed stations (rows are kept)."""
    named = per_station.join(station_districts(stations), "location_id", "left")
    return named.withColumn(
        "district",
        F.coalesce(F.col("district"), F.concat(F.lit("Location_"), F.col("location_id").cast("string"))),
    )


def district_monthly_report(
    current: DataFrame, stations: DataFrame, measure: str = PRECIPITATION_HOURS
) -> DataFrame:
    """Per station and month: total precipitation (hours by default, millimetres with
    ``measure="precipitation_sum"``) and mean temperature, 2 dp.

    Uses rows where both measures are present. The district is the station's
    name, or ``Location_<id>`` for unknown ids and unnamed stations; stations of
    one district stay separate rows.
    """
    per_station = (
        current.where(F.col(measure).isNotNull() & F.col("temp_mean").isNotNull())
        .groupBy("location_id", year_month(F.col("date")).alias("year_month"))
        .agg(
            F.sum(hundredths(F.col(measure))).alias("_hours"),
            F.sum(hundredths(F.col("temp_mean"))).alias("_temp"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    return lookup_district(per_station, stations).select(
        "location_id",
        "district",
        "year_month",
        total_2dp(F.col("_hours")).alias("total_precipitation"),
        mean_2dp(F.col("_temp"), F.col("_n")).alias("mean_temperature"),
    )


def _monthly_precipitation_hundredths(current: DataFrame, measure: str) -> DataFrame:
    return (
        _calendar(current.where(F.col(measure).isNotNull()))
        .groupBy("year", "month")
        .agg(F.sum(hundredths(F.col(measure))).alias("_total"))
    )


def monthly_precipitation_totals(current: DataFrame, measure: str = PRECIPITATION_HOURS) -> DataFrame:
    """Total precipitation over all stations per year and month, 2 dp (hours by
    default; millimetres with ``measure="precipitation_sum"``)."""
    return (
        _monthly_precipitation_hundredths(current, measure)
        .select("year", "month", total_2dp(F.col("_total")).alias("total_precipitation"))
        .orderBy("year", "month")
    )


def highest_precipitation_month(current: DataFrame, measure: str = PRECIPITATION_HOURS) -> DataFrame:
    """The year and month with the largest exact total; the earliest wins ties.

    No row unless some total exceeds 0.
    """
    return (
        _monthly_precipitation_hundredths(current, measure)
        .where(F.col("_total") > 0)
        .orderBy(F.desc("_total"), "year", "month")
        .limit(1)
        .select("year", "month", total_2dp(F.col("_total")).alias("total_precipitation"))
    )


def top_temperate_cities(current: DataFrame, stations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` districts with the lowest mean daily maximum temperature.

    The mean is rounded half up to 2 dp and ranked on that value, ties by
    district name in binary order, NULL means last.
    """
    per_station = current.groupBy("location_id").agg(
        F.sum(hundredths(F.col("temp_max"))).alias("_sum"),
        F.count("temp_max").alias("_n"),
    )
    per_district = (
        with_district(per_station, stations)
        .groupBy("district")
        .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
        .select("district", mean_2dp(F.col("_sum"), F.col("_n")).alias("avg_max_temperature"))
    )
    return per_district.orderBy(F.asc_nulls_last("avg_max_temperature"), "district").limit(k)


def seasonal_evapotranspiration(current: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean evapotranspiration per district and season, all years pooled, 2 dp."""
    per_station = current.groupBy(
        "location_id", season(F.month("date")).alias("season")
    ).agg(
        F.sum(hundredths(F.col("evapotranspiration"))).alias("_sum"),
        F.count("evapotranspiration").alias("_n"),
    )
    return (
        with_district(per_station, stations)
        .groupBy("district", "season")
        .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
        .select(
            "district",
            "season",
            mean_2dp(F.col("_sum"), F.col("_n")).alias("avg_evapotranspiration"),
        )
        .orderBy("district", "season")
    )


def high_radiation_share(current: DataFrame, threshold: float = HIGH_RADIATION_MJ_M2) -> DataFrame:
    """Percentage of station-days per year and month with radiation above ``threshold``.

    Days with missing radiation stay in the denominator. Rounded half up to 2 dp.
    """
    return (
        _calendar(current)
        .groupBy("year", "month")
        .agg(
            F.count_if(F.col("shortwave_radiation") > threshold).alias("_high"),
            F.count(F.lit(1)).alias("_all"),
        )
        .select("year", "month", percentage_2dp(F.col("_high"), F.col("_all")).alias("percentage"))
        .orderBy("year", "month")
    )


def _weekly_temperature(current: DataFrame) -> DataFrame:
    """Per (year, month, week): max temp_max, and the sum and count for monthly means."""
    return (
        _calendar(current)
        .withColumn("week_of_month", week_of_month(F.col("date")))
        .groupBy("year", "month", "week_of_month")
        .agg(
            F.max("temp_max").alias("weekly_max_temperature"),
            F.sum(hundredths(F.col("temp_max"))).alias("_sum"),
            F.count("temp_max").alias("_n"),
        )
    )


def _hottest_months(weekly: DataFrame) -> DataFrame:
    monthly = (
        weekly.groupBy("year", "month")
        .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
        .where(F.col("_n") > 0)
        .withColumn("avg_max_temp", F.col("_sum") / (F.col("_n") * 100))
    )
    best = monthly.groupBy("year").agg(
        F.max(F.struct("avg_max_temp", (-F.col("month")).alias("neg_month"))).alias("_best")
    )
    return best.select(
        "year",
        (-F.col("_best.neg_month")).alias("month"),
        F.col("_best.avg_max_temp").alias("avg_max_temp"),
    )


def hottest_month_per_year(current: DataFrame) -> DataFrame:
    """Per year, the month with the highest mean daily maximum over all stations.

    Months whose maxima are all missing are not candidates; the earliest month
    wins ties.
    """
    return _hottest_months(_weekly_temperature(current)).orderBy("year")


def hottest_month_weekly_max(current: DataFrame) -> DataFrame:
    """Highest daily maximum per week (days 1-7, 8-14, ..., 29-31) of each year's hottest month.

    Months are ranked by windows over the weekly rows, of which there are at
    most five a month, so the observations are read once.
    """
    month = Window.partitionBy("year", "month")
    weekly = _weekly_temperature(current).withColumns({"_sum": F.sum("_sum").over(month), "_n": F.sum("_n").over(month)})
    rank = F.when(F.col("_n") > 0, F.struct(F.col("_sum") / F.col("_n"), -F.col("month")))
    return (
        weekly.withColumn("_rank", rank)
        .withColumn("_best", F.max("_rank").over(Window.partitionBy("year")))
        .where("_rank = _best")
        .select("year", "month", "week_of_month", "weekly_max_temperature")
        .orderBy("year", "month", "week_of_month")
    )


def enrich_observations(current: DataFrame, stations: DataFrame) -> DataFrame:
    """Current rows plus station attributes and calendar fields; unknown stations kept."""
    attrs = clean_stations(stations).select(
        "location_id", "city_name", "latitude", "longitude", "elevation"
    )
    return current.join(attrs, "location_id", "left").select(
        *current.columns,
        "city_name",
        "latitude",
        "longitude",
        "elevation",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        week_of_month(F.col("date")).alias("week_of_month"),
        season(F.month("date")).alias("season"),
        (F.col("sunshine_duration") / 3600).alias("sunshine_hours"),
    )


def extreme_weather_days(
    current: DataFrame,
    precip_mm: float = EXTREME_PRECIPITATION_MM,
    gust_kmh: float = EXTREME_GUST_KMH,
) -> DataFrame:
    """Station-days with precipitation and gusts both strictly above their thresholds."""
    return current.where(is_extreme_day(precip_mm, gust_kmh)).select(
        "location_id", "date", "precipitation_sum", "wind_gusts"
    )


# --- The same results in DuckDB SQL, for tests ---------------------------

_DISTRICTS = """districts AS (
  SELECT DISTINCT location_id, city_name AS district FROM stations
  WHERE city_name IS NOT NULL AND city_name <> '')"""

# Per station and month: precipitation-hour total and mean temperature.
DISTRICT_MONTHLY_REPORT_SQL = duck.with_current(
    CURRENT_OBSERVATIONS_SQL,
    f""", {_DISTRICTS},
per AS (
  SELECT location_id, strftime(date, '%Y-%m') AS year_month,
         sum({duck.hundredths('precipitation_hours')}) AS h,
         sum({duck.hundredths('temp_mean')}) AS t, count(*) AS n
  FROM current
  WHERE precipitation_hours IS NOT NULL AND temp_mean IS NOT NULL
  GROUP BY ALL)
SELECT per.location_id,
       coalesce(d.district, 'Location_' || CAST(per.location_id AS VARCHAR)) AS district,
       year_month, {duck.total_2dp('h')} AS total_precipitation,
       {duck.mean_2dp('t', 'n')} AS mean_temperature
FROM per LEFT JOIN districts d USING (location_id)""",
)

# Total precipitation hours per year and month.
MONTHLY_PRECIPITATION_TOTALS_SQL = duck.with_current(
    CURRENT_OBSERVATIONS_SQL,
    f"""SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       {duck.total_2dp(f"sum({duck.hundredths('precipitation_hours')})")} AS total_precipitation
FROM current WHERE precipitation_hours IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2""",
)

# The month with the largest precipitation-hour total.
HIGHEST_PRECIPITATION_MONTH_SQL = duck.with_current(
    CURRENT_OBSERVATIONS_SQL,
    f"""SELECT year, month, {duck.total_2dp('s')} AS total_precipitation FROM (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         sum({duck.hundredths('precipitation_hours')}) AS s
  FROM current WHERE precipitation_hours IS NOT NULL GROUP BY 1, 2)
WHERE s > 0 ORDER BY s DESC, year, month LIMIT 1""",
)

# The ten districts with the lowest mean daily maximum.
TOP_TEMPERATE_CITIES_SQL = duck.with_current(
    CURRENT_OBSERVATIONS_SQL,
    f""", {_DISTRICTS}
SELECT district, {duck.mean_2dp(f"sum({duck.hundredths('temp_max')})", 'count(temp_max)')} AS avg_max_temperature
FROM current JOIN districts USING (location_id)
GROUP BY district
ORDER BY avg_max_temperature ASC NULLS LAST, district LIMIT 10""",
)

# Mean evapotranspiration per district and season.
SEASONAL_EVAPOTRANSPIRATION_SQL = duck.with_current(
    CURRENT_OBSERVATIONS_SQL,
    f""", {_DISTRICTS}
SELECT district, {duck.season('month(date)')} AS season,
       {duck.mean_2dp(f"sum({duck.hundredths('evapotranspiration')})", 'count(evapotranspiration)')} AS avg_evapotranspiration
FROM current JOIN districts USING (location_id)
GROUP BY 1, 2 ORDER BY 1, 2""",
)

# Share of high-radiation station-days per year and month.
HIGH_RADIATION_SHARE_SQL = duck.with_current(
    CURRENT_OBSERVATIONS_SQL,
    f"""SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       {duck.percentage_2dp('count(*) FILTER (WHERE shortwave_radiation > 15)', 'count(*)')} AS percentage
FROM current GROUP BY 1, 2 ORDER BY 1, 2""",
)

_MONTHLY_MAX_MEANS = """monthly AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         avg(temp_max) AS avg_max_temp
  FROM current GROUP BY 1, 2 HAVING count(temp_max) > 0),
hottest AS (
  SELECT year, month, avg_max_temp FROM monthly
  QUALIFY row_number() OVER (PARTITION BY year ORDER BY avg_max_temp DESC, month) = 1)"""

# Hottest month of each year by mean daily maximum.
HOTTEST_MONTH_PER_YEAR_SQL = duck.with_current(
    CURRENT_OBSERVATIONS_SQL,
    f""", {_MONTHLY_MAX_MEANS}
SELECT year, month, avg_max_temp FROM hottest ORDER BY year""",
)

# Weekly maxima within each year's hottest month.
HOTTEST_MONTH_WEEKLY_MAX_SQL = duck.with_current(
    CURRENT_OBSERVATIONS_SQL,
    f""", {_MONTHLY_MAX_MEANS}
SELECT c.year, c.month, {duck.week_of_month('c.date')} AS week_of_month,
       max(c.temp_max) AS weekly_max_temperature
FROM (SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month FROM current) c
JOIN hottest h ON c.year = h.year AND c.month = h.month
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3""",
)

# Current rows with station attributes and calendar fields.
ENRICH_OBSERVATIONS_SQL = duck.with_current(
    CURRENT_OBSERVATIONS_SQL,
    f"""SELECT c.*, s.city_name, s.latitude, s.longitude, s.elevation,
       CAST(year(c.date) AS INTEGER) AS year, CAST(month(c.date) AS INTEGER) AS month,
       CAST(day(c.date) AS INTEGER) AS day, {duck.week_of_month('c.date')} AS week_of_month,
       {duck.season('month(c.date)')} AS season, c.sunshine_duration / 3600 AS sunshine_hours
FROM current c
LEFT JOIN (SELECT DISTINCT ON (location_id) * FROM stations) s USING (location_id)""",
)

# Station-days with both precipitation and gusts above 50.
EXTREME_WEATHER_DAYS_SQL = duck.with_current(
    CURRENT_OBSERVATIONS_SQL,
    """SELECT location_id, date, precipitation_sum, wind_gusts FROM current
WHERE precipitation_sum > 50 AND wind_gusts > 50""",
)


def longest_runs(days: DataFrame, key: str) -> DataFrame:
    """Per ``key`` and year, the longest run of consecutive days in ``state`` dry and wet.

    ``days`` has one row per key and date with a known state. Runs are found as
    islands: within a key, year and state, ``day of year - row_number`` is
    constant along consecutive days. No window holds more than 366 rows.
    """
    days = days.withColumn("year", F.year("date"))
    order = Window.partitionBy(key, "year", "state").orderBy("date")
    islands = days.withColumn("_island", F.dayofyear("date") - F.row_number().over(order))
    runs = islands.groupBy(key, "year", "state", "_island").agg(F.count(F.lit(1)).alias("days"), F.min("date").alias("start"))
    # Of equally long runs, the one with the most days after it in the year is the earliest.
    place = F.struct("days", (-F.dayofyear("start")).alias("_earlier"), "start")
    longest = runs.groupBy(key, "year").agg(*[F.max(F.when(F.col("state") == s, place)).alias(s) for s in ("dry", "wet")])
    parts = [(F.coalesce(f"{s}.days", F.lit(0)).alias(f"longest_{s}_days"), F.col(f"{s}.start").alias(f"{s}_start")) for s in ("dry", "wet")]
    return longest.select(key, "year", *[c for part in parts for c in part])


def station_dry_wet_spells(current: DataFrame) -> DataFrame:
    """Per station and year, the longest run of consecutive dry days (no
    precipitation) and of rainy days, with the day each run starts.

    A missing day or a day without a precipitation value ends a run; runs stop
    at the year's end.
    """
    days = current.select(
        "location_id",
        "date",
        F.when(F.col("precipitation_sum") > 0, F.lit("wet"))
        .when(F.col("precipitation_sum") == 0, F.lit("dry"))
        .alias("state"),
    ).where(F.col("state").isNotNull())
    runs = longest_runs(days, "location_id")
    return runs.withColumnsRenamed({"dry_start": "dry_spell_start", "wet_start": "wet_spell_start"})


# Longest dry and rainy runs per station and year (earliest run wins ties).
STATION_DRY_WET_SPELLS_SQL = duck.with_current(
    CURRENT_OBSERVATIONS_SQL,
    """, d AS (
  SELECT location_id, date, CAST(year(date) AS INTEGER) AS year,
         CASE WHEN precipitation_sum > 0 THEN 'wet' WHEN precipitation_sum = 0 THEN 'dry' END AS state
  FROM current),
i AS (
  SELECT *, dayofyear(date) - row_number() OVER (PARTITION BY location_id, year, state ORDER BY date) AS island
  FROM d WHERE state IS NOT NULL),
r AS (SELECT location_id, year, state, island, count(*) AS days, min(date) AS start FROM i GROUP BY ALL),
best AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY location_id, year, state ORDER BY days DESC, start) = 1),
keys AS (SELECT DISTINCT location_id, year FROM r)
SELECT k.location_id, k.year, coalesce(bd.days, 0) AS longest_dry_days, bd.start AS dry_spell_start,
       coalesce(bw.days, 0) AS longest_wet_days, bw.start AS wet_spell_start
FROM keys k
LEFT JOIN best bd ON bd.location_id = k.location_id AND bd.year = k.year AND bd.state = 'dry'
LEFT JOIN best bw ON bw.location_id = k.location_id AND bw.year = k.year AND bw.state = 'wet'""",
)
