"""Long-term views of the record: trends, moved stations, dry and rainy runs, water deficits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherlab.functions.numbers import hundredths, nan_to_null, percentage, total_2dp
from weatherlab.operators import duck
from weatherlab.operators.climate import is_extreme_day, longest_runs
from weatherlab.operators.current import CURRENT_OBSERVATIONS_SQL, DUCK_VALID_DATE, valid_observations
from weatherlab.operators.stations import with_district


def district_climate_trends(current: DataFrame, stations: DataFrame) -> DataFrame:
    """Warming (°C) and evapotranspiration (mm per day) per decade and district.

    Each station's months are compared only with the same calendar month of the
    same station in other years, so that neither seasons nor stations that
    join or leave count as a trend. NULL if no such comparison is possible.
    """
    measures = {"temperature": "temp_mean", "evapotranspiration": "evapotranspiration"}
    monthly = current.groupBy("location_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        *[F.avg(c).alias(name) for name, c in measures.items()]
    )
    # Least squares with an own level per station and calendar month: deviations from each level, summed up.
    year = F.col("year").cast("double")
    spreads = monthly.groupBy("location_id", "month").agg(
        *[f(name, year).alias(f"{name}_{part}") for name in measures for part, f in (("sxy", F.regr_sxy), ("sxx", F.regr_sxx))]
    )
    slopes = [F.try_divide(F.sum(f"{name}_sxy") * 10, F.sum(f"{name}_sxx")).alias(f"{name}_trend") for name in measures]
    return with_district(spreads, stations).groupBy("district").agg(*slopes)


def district_history_summary(current: DataFrame, periods: DataFrame) -> DataFrame:
    """Monthly climate per district, each day counted where its station belonged on that day.

    ``periods`` has ``location_id``, ``valid_from``, ``valid_to`` (both days
    included; NULL: no end) and ``city_name``. Where periods overlap, the one
    that starts last counts. Days without a period or name are left out. A
    station's few periods travel as one array, so no day is ever doubled.
    """
    period = F.struct("valid_from", "city_name", "valid_to")
    by_station = periods.where("location_id IS NOT NULL AND valid_from IS NOT NULL").groupBy("location_id").agg(
        F.sort_array(F.collect_set(period), asc=False).alias("periods")
    )
    covers = F.filter(
        "periods", lambda p: (p["valid_from"] <= F.col("date")) & (p["valid_to"].isNull() | (p["valid_to"] >= F.col("date")))
    )
    placed = current.join(by_station, "location_id").withColumn("district", F.get(covers, 0)["city_name"])
    return (
        placed.where("district <> ''")
        .groupBy("district", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("station_days"),
            F.avg("temp_mean").alias("mean_temperature_c"),
            F.sum("precipitation_sum").alias("precipitation_sum_mm"),
            F.avg("evapotranspiration").alias("avg_evapotranspiration_mm"),
            F.count_if(is_extreme_day()).alias("extreme_weather_days"),
        )
    )


def district_rainfall_streaks(current: DataFrame, stations: DataFrame) -> DataFrame:
    """Per district and year, the longest runs of dry and of rainy days with their first days.

    A day is rainy where at least half of the district's stations with a value
    had rain. A day without any value ends a run, and so does the year's end;
    of equally long runs the earliest counts.
    """
    measured = current.where(F.col("precipitation_sum").isNotNull()).select("location_id", "date", "precipitation_sum")
    days = with_district(measured, stations).groupBy("district", "date").agg(
        F.when(2 * F.count_if(F.col("precipitation_sum") > 0) >= F.count(F.lit(1)), "wet").otherwise("dry").alias("state")
    )
    return longest_runs(days, "district").select(
        "district", "year", "longest_dry_days", "dry_start", F.col("longest_wet_days").alias("longest_rainy_days"), F.col("wet_start").alias("rainy_start")
    )


def station_water_deficit(current: DataFrame) -> DataFrame:
    """Evapotranspiration not yet made good by rain, per station and day, in mm.

    The deficit never falls below 0: surplus rain is not kept. Days with a
    missing value leave it as it is. Carrying it from day to day equals the
    running balance less its lowest point so far, if that is below 0; both are
    running aggregates over one station's days.
    """
    change = F.coalesce(hundredths(F.col("evapotranspiration")) - hundredths(F.col("precipitation_sum")), F.lit(0))
    so_far = Window.partitionBy("location_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = current.select("location_id", "date", F.sum(change).over(so_far).alias("balance"))
    lowest = F.least(F.min("balance").over(so_far), F.lit(0))
    return balance.select("location_id", "date", total_2dp(F.col("balance") - lowest).alias("deficit_mm"))


def yearly_report_dates(first: int = 2011, last: int = 2027) -> list[dt.date]:
    """1 January of each year."""
    return [dt.date(year, 1, 1) for year in range(first, last + 1)]


def values_known_on(observations: DataFrame, stations: DataFrame, report_dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Monthly climate per district as it was known at the start (UTC) of each report date.

    ``observations`` are the landed rows. Each delivery of a station-day counts
    from the first report date after its arrival until a later delivery replaces
    it. Months are summed up per such interval, and only these sums are repeated
    for the report dates they cover, never the daily rows.
    """
    dates = sorted(set(yearly_report_dates() if report_dates is None else report_dates))
    starts = [int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp()) for d in dates]
    arrived = F.unix_seconds("ingested_at")
    reports_before = sum((F.when(arrived >= start, 1).otherwise(0) for start in starts), F.lit(0))
    measures = {c: nan_to_null(F.col(c)) for c in ("temp_mean", "precipitation_sum")}
    rows = valid_observations(observations).withColumns(measures | {"known_from": reports_before})
    versions = (
        rows.where((F.col("known_from") < len(dates)) & F.col("ingested_at").isNotNull())
        .groupBy("location_id", "date", "known_from")
        .agg(F.max(F.struct("ingested_at", *measures)).alias("row"))
    )
    replaced = F.lead("known_from", 1, len(dates)).over(Window.partitionBy("location_id", "date").orderBy("known_from"))
    sums = ["station_days", "temperatures", "temperature", "precipitation_sum_mm"]
    month = [F.year("date").alias("year"), F.month("date").alias("month")]
    per_station = (
        versions.withColumn("known_to", replaced - 1)
        .groupBy("location_id", *month, "known_from", "known_to")
        .agg(
            F.count(F.lit(1)).alias("station_days"),
            F.count("row.temp_mean").alias("temperatures"),
            F.sum("row.temp_mean").alias("temperature"),
            F.sum("row.precipitation_sum").alias("precipitation_sum_mm"),
        )
    )
    per_district = with_district(per_station, stations).groupBy("district", "year", "month", "known_from", "known_to").agg(*[F.sum(c).alias(c) for c in sums])
    known_on = F.get(F.array(*map(F.lit, dates)), F.col("report")).alias("known_on")
    return (
        per_district.withColumn("report", F.explode(F.sequence("known_from", "known_to")))
        .groupBy(known_on, "district", "year", "month")
        .agg(
            F.sum("station_days").alias("station_days"),
            F.try_divide(F.sum("temperature"), F.sum("temperatures")).alias("mean_temperature_c"),
            F.sum("precipitation_sum_mm").alias("precipitation_sum_mm"),
        )
    )


def day_of_year_norms(current: DataFrame, stations: DataFrame, days_around: int = 7) -> DataFrame:
    """Normal temperatures and chance of rain per district and day of the year.

    A day draws on the observations up to ``days_around`` days before and after
    it in every year, across the year's end too; 29 February on leap years only.
    Observations are first counted per day of the year and temperature, so that
    only these counts are spread over the days around, however many years and
    stations there are.
    """
    leap = F.dayofyear(F.make_date(F.year("date"), F.lit(12), F.lit(31))) == 366
    # 2000 stands for all leap years and 2001 for the others: the days around follow their calendar.
    same_day = F.make_date(F.when(leap, 2000).otherwise(2001), F.month("date"), F.day("date"))
    counts = [
        F.count("temp_mean").alias("n"),
        F.count_if(F.col("precipitation_sum") > 0).alias("rainy"),
        F.count("precipitation_sum").alias("rain_values"),
    ]
    seen = with_district(current, stations).groupBy("district", same_day.alias("date"), "temp_mean").agg(*counts)
    around = F.explode(F.sequence(F.date_sub("date", days_around), F.date_add("date", days_around)))
    spread = seen.withColumn("date", around).groupBy("district", F.month("date").alias("month"), F.day("date").alias("day"), "temp_mean")
    totals = spread.agg(*[F.sum(c).alias(c) for c in ("n", "rainy", "rain_values")])
    day = Window.partitionBy("district", "month", "day")
    ranked = totals.withColumns({"up_to": F.sum("n").over(day.orderBy("temp_mean")), "all": F.sum("n").over(day)})

    def percentile(tenths: int) -> Column:
        return F.min(F.when(10 * F.col("up_to") >= tenths * F.col("all"), F.col("temp_mean")))

    return ranked.groupBy("district", "month", "day").agg(
        F.sum("n").alias("temperatures"),
        F.try_divide(F.sum(F.col("temp_mean") * F.col("n")), F.sum("n")).alias("avg_temp_mean"),
        percentile(1).alias("p10_temp_mean"),
        percentile(9).alias("p90_temp_mean"),
        percentage(F.sum("rainy"), F.sum("rain_values")).alias("rain_chance_pct"),
    )


# --- The same results in DuckDB SQL, for tests ---------------------------

_NAMED = """named AS (
  SELECT DISTINCT location_id, city_name AS district FROM stations WHERE city_name <> '')"""

# Trends per decade from deviations within each station and calendar month.
DISTRICT_CLIMATE_TRENDS_SQL = duck.with_current(
    CURRENT_OBSERVATIONS_SQL,
    f""", {_NAMED},
m AS (
  SELECT location_id, year(date) AS y, month(date) AS month, avg(temp_mean) AS t, avg(evapotranspiration) AS e
  FROM current GROUP BY ALL),
d AS (
  SELECT location_id, t - avg(t) OVER w AS t, y - avg(y) FILTER (WHERE t IS NOT NULL) OVER w AS ty,
         e - avg(e) OVER w AS e, y - avg(y) FILTER (WHERE e IS NOT NULL) OVER w AS ey
  FROM m WINDOW w AS (PARTITION BY location_id, month))
SELECT district,
       10 * sum(t * ty) / nullif(sum(ty * ty) FILTER (WHERE t IS NOT NULL), 0) AS temperature_trend,
       10 * sum(e * ey) / nullif(sum(ey * ey) FILTER (WHERE e IS NOT NULL), 0) AS evapotranspiration_trend
FROM d JOIN named USING (location_id) GROUP BY 1""",
)

# Monthly climate by the district that each station belonged to on the day.
DISTRICT_HISTORY_SUMMARY_SQL = duck.with_current(
    CURRENT_OBSERVATIONS_SQL,
    """, placed AS (
  SELECT c.*, p.city_name AS district FROM current c JOIN station_districts p
    ON p.location_id = c.location_id AND c.date >= p.valid_from AND (p.valid_to IS NULL OR c.date <= p.valid_to)
  QUALIFY row_number() OVER (PARTITION BY c.location_id, c.date ORDER BY p.valid_from DESC, p.city_name DESC NULLS LAST) = 1)
SELECT district, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS station_days,
       avg(temp_mean) AS mean_temperature_c, sum(precipitation_sum) AS precipitation_sum_mm,
       avg(evapotranspiration) AS avg_evapotranspiration_mm,
       count(*) FILTER (WHERE precipitation_sum > 50 AND wind_gusts > 50) AS extreme_weather_days
FROM placed WHERE district <> '' GROUP BY 1, 2, 3""",
)

# Longest dry and rainy runs per district and year.
DISTRICT_RAINFALL_STREAKS_SQL = duck.with_current(
    CURRENT_OBSERVATIONS_SQL,
    f""", {_NAMED},
d AS (
  SELECT district, date, CAST(year(date) AS INTEGER) AS year,
         count(*) FILTER (WHERE precipitation_sum > 0) >= count(*) / 2 AS rainy
  FROM current JOIN named USING (location_id) WHERE precipitation_sum IS NOT NULL GROUP BY 1, 2),
i AS (SELECT *, dayofyear(date) - row_number() OVER (PARTITION BY district, year, rainy ORDER BY date) AS run FROM d),
r AS (SELECT district, year, rainy, count(*) AS days, min(date) AS start FROM i GROUP BY district, year, rainy, run),
b AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY district, year, rainy ORDER BY days DESC, start) = 1)
SELECT district, year, coalesce(max(days) FILTER (WHERE NOT rainy), 0) AS longest_dry_days,
       max(start) FILTER (WHERE NOT rainy) AS dry_start,
       coalesce(max(days) FILTER (WHERE rainy), 0) AS longest_rainy_days, max(start) FILTER (WHERE rainy) AS rainy_start
FROM b GROUP BY 1, 2""",
)

# Monthly climate from the rows that had landed before each report date.
VALUES_KNOWN_ON_SQL = f"""
WITH {_NAMED},
reports AS (SELECT make_date(y, 1, 1) AS known_on FROM range(2011, 2028) t(y)),
landed AS (
  SELECT location_id, {DUCK_VALID_DATE} AS date, ingested_at, CASE WHEN NOT isnan(temp_mean) THEN temp_mean END AS t,
         CASE WHEN NOT isnan(precipitation_sum) THEN precipitation_sum END AS p
  FROM observations WHERE location_id IS NOT NULL),
known AS (
  SELECT * FROM landed JOIN reports ON ingested_at < CAST(known_on AS TIMESTAMPTZ) WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY known_on, location_id, date ORDER BY ingested_at DESC, t DESC NULLS LAST, p DESC NULLS LAST) = 1)
SELECT known_on, district, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS station_days, avg(t) AS mean_temperature_c, sum(p) AS precipitation_sum_mm
FROM known JOIN named USING (location_id) GROUP BY 1, 2, 3, 4"""

# Every observation counted for each of the 15 days around its own.
DAY_OF_YEAR_NORMS_SQL = duck.with_current(
    CURRENT_OBSERVATIONS_SQL,
    f""", {_NAMED},
near AS (
  SELECT district, CAST(date + CAST(step AS INTEGER) AS DATE) AS day, temp_mean, precipitation_sum
  FROM current JOIN named USING (location_id), range(-7, 8) t(step)),
ranked AS (
  SELECT *, month(day) AS m, day(day) AS d, cume_dist() OVER (PARTITION BY month(day), day(day), district, temp_mean IS NULL ORDER BY temp_mean) AS share
  FROM near)
SELECT district, CAST(m AS INTEGER) AS month, CAST(d AS INTEGER) AS day, count(temp_mean) AS temperatures, avg(temp_mean) AS avg_temp_mean,
       min(temp_mean) FILTER (WHERE share >= 0.1) AS p10_temp_mean, min(temp_mean) FILTER (WHERE share >= 0.9) AS p90_temp_mean,
       100.0 * count(*) FILTER (WHERE precipitation_sum > 0) / nullif(count(precipitation_sum), 0) AS rain_chance_pct
FROM ranked GROUP BY 1, 2, 3""",
)
