"""District-level climate statistics and approximate distribution summaries.

Exact statistics reduce observations per station and period first, join the
reduced rows to the registry, and combine per district. Quantiles cannot be
combined from per-station summaries in the DataFrame API, so those join raw
rows to districts and use ``percentile_approx``, whose sketches merge across
map tasks (a hot district is summarised piecewise, never gathered in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlab.functions.dates import season
from weatherlab.functions.numbers import hundredths, mean_2dp, percentage, percentage_2dp
from weatherlab.operators import duck
from weatherlab.operators.climate import HIGH_RADIATION_MJ_M2, is_extreme_day
from weatherlab.operators.current import CURRENT_OBSERVATIONS_SQL, valid_observations
from weatherlab.operators.stations import with_district

# Relative accuracy of approximate quantiles: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of approximate distinct counts.
DISTINCT_RSD = 0.01


def district_yearly_climate(current: DataFrame, stations: DataFrame) -> DataFrame:
    """Per district and year: mean, max and min temperature, rainfall total,
    extreme days and observed station-days."""
    per_station = current.groupBy("location_id", F.year("date").alias("year")).agg(
        F.sum("temp_mean").alias("_ts"),
        F.count("temp_mean").alias("_tn"),
        F.max("temp_max").alias("_tmax"),
        F.min("temp_min").alias("_tmin"),
        F.sum("precipitation_sum").alias("_p"),
        F.count_if(is_extreme_day()).alias("_x"),
        F.count(F.lit(1)).alias("_days"),
    )
    return (
        with_district(per_station, stations)
        .groupBy("district", "year")
        .agg(
            F.try_divide(F.sum("_ts"), F.sum("_tn")).alias("mean_temperature"),
            F.max("_tmax").alias("max_temperature"),
            F.min("_tmin").alias("min_temperature"),
            F.sum("_p").alias("total_precipitation_mm"),
            F.sum("_x").alias("extreme_days"),
            F.sum("_days").alias("station_days"),
        )
    )


def district_month_climatology(current: DataFrame, stations: DataFrame) -> DataFrame:
    """Long-term normals per district and calendar month over all years."""
    per_station = current.groupBy(
        "location_id", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(
        F.sum("temp_mean").alias("_ts"),
        F.count("temp_mean").alias("_tn"),
        F.sum("precipitation_sum").alias("_ps"),
        F.count("precipitation_sum").alias("_pn"),
        F.sum("evapotranspiration").alias("_es"),
        F.count("evapotranspiration").alias("_en"),
    )
    return (
        with_district(per_station, stations)
        .groupBy("district", "month")
        .agg(
            F.try_divide(F.sum("_ts"), F.sum("_tn")).alias("avg_temp_mean"),
            F.try_divide(F.sum("_ps"), F.sum("_pn")).alias("avg_daily_precipitation_mm"),
            F.try_divide(F.sum("_es"), F.sum("_en")).alias("avg_evapotranspiration"),
            F.count_distinct("year").alias("years"),
        )
    )


def radiation_share_by_district(
    current: DataFrame, stations: DataFrame, threshold: float = HIGH_RADIATION_MJ_M2
) -> DataFrame:
    """Percentage of high-radiation station-days per district and month, 2 dp."""
    per_station = current.groupBy(
        "location_id", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(
        F.count_if(F.col("shortwave_radiation") > threshold).alias("_high"),
        F.count(F.lit(1)).alias("_all"),
    )
    return (
        with_district(per_station, stations)
        .groupBy("district", "year", "month")
        .agg(F.sum("_high").alias("_high"), F.sum("_all").alias("_all"))
        .select("district", "year", "month", percentage_2dp(F.col("_high"), F.col("_all")).alias("percentage"))
    )


def seasonal_evapotranspiration_by_year(current: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean evapotranspiration per district, calendar year and season, 2 dp."""
    per_station = current.groupBy(
        "location_id", F.year("date").alias("year"), season(F.month("date")).alias("season")
    ).agg(
        F.sum(hundredths(F.col("evapotranspiration"))).alias("_s"),
        F.count("evapotranspiration").alias("_n"),
    )
    return (
        with_district(per_station, stations)
        .groupBy("district", "year", "season")
        .agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
        .select("district", "year", "season", mean_2dp(F.col("_s"), F.col("_n")).alias("avg_evapotranspiration"))
    )


def low_et_days_by_district(features: DataFrame, stations: DataFrame, threshold: float = 1.5) -> DataFrame:
    """Per district and year: May feature rows, those below ``threshold`` and their share."""
    per_station = features.groupBy("location_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("evapotranspiration") < threshold).alias("_low"),
    )
    return (
        with_district(per_station, stations)
        .groupBy("district", "year")
        .agg(F.sum("_n").alias("may_days"), F.sum("_low").alias("low_days"))
        .select("district", "year", "may_days", "low_days", percentage(F.col("low_days"), F.col("may_days")).alias("percentage"))
    )


def approx_temperature_quantiles(current: DataFrame, stations: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of daily maximum per district."""
    rows = with_district(current.select("location_id", "temp_max"), stations)
    return rows.groupBy("district").agg(
        F.count("temp_max").alias("values"),
        F.percentile_approx("temp_max", 0.5, QUANTILE_ACCURACY).alias("median_temp_max"),
        F.percentile_approx("temp_max", 0.9, QUANTILE_ACCURACY).alias("p90_temp_max"),
    )


def approx_rainfall_percentiles(current: DataFrame) -> DataFrame:
    """Approximate median, 95th and 99th percentile of rainy-day rainfall per month."""
    rainy = current.where(F.col("precipitation_sum") > 0)
    q = F.percentile_approx("precipitation_sum", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        rainy.groupBy(F.month("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("rainy_days"), q.alias("_q"))
        .select(
            "month",
            "rainy_days",
            F.col("_q")[0].alias("p50_mm"),
            F.col("_q")[1].alias("p95_mm"),
            F.col("_q")[2].alias("p99_mm"),
        )
        .orderBy("month")
    )


def approx_station_day_counts(observations: DataFrame) -> DataFrame:
    """Per year: landed rows and the approximate number of distinct station-days.

    HyperLogLog sketches merge across tasks; the estimate is capped by the
    exact row count.
    """
    rows = valid_observations(observations.select("location_id", "date"))
    return (
        rows.groupBy(F.year("date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("landed_rows"),
            F.approx_count_distinct(F.struct("location_id", "date"), DISTINCT_RSD).alias("_approx"),
        )
        .select("year", "landed_rows", F.least("_approx", "landed_rows").alias("distinct_station_days"))
        .orderBy("year")
    )


# --- The same results in DuckDB SQL, for tests ---------------------------

_JOINED = """joined AS (
  SELECT c.*, s.district FROM current c
  JOIN (SELECT DISTINCT location_id, city_name AS district FROM stations
        WHERE city_name IS NOT NULL AND city_name <> '') s USING (location_id))"""

# Yearly climate per district.
DISTRICT_YEARLY_CLIMATE_SQL = duck.with_current(
    CURRENT_OBSERVATIONS_SQL,
    f""", {_JOINED}
SELECT district, CAST(year(date) AS INTEGER) AS year, avg(temp_mean) AS mean_temperature,
       max(temp_max) AS max_temperature, min(temp_min) AS min_temperature,
       sum(precipitation_sum) AS total_precipitation_mm,
       count(*) FILTER (WHERE precipitation_sum > 50 AND wind_gusts > 50) AS extreme_days,
       count(*) AS station_days
FROM joined GROUP BY 1, 2""",
)

# Monthly normals per district.
DISTRICT_MONTH_CLIMATOLOGY_SQL = duck.with_current(
    CURRENT_OBSERVATIONS_SQL,
    f""", {_JOINED}
SELECT district, CAST(month(date) AS INTEGER) AS month, avg(temp_mean) AS avg_temp_mean,
       avg(precipitation_sum) AS avg_daily_precipitation_mm, avg(evapotranspiration) AS avg_evapotranspiration,
       count(DISTINCT year(date)) AS years
FROM joined GROUP BY 1, 2""",
)

# High-radiation share per district and month.
RADIATION_SHARE_BY_DISTRICT_SQL = duck.with_current(
    CURRENT_OBSERVATIONS_SQL,
    f""", {_JOINED}
SELECT district, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       {duck.percentage_2dp('count(*) FILTER (WHERE shortwave_radiation > 15)', 'count(*)')} AS percentage
FROM joined GROUP BY 1, 2, 3""",
)

# Evapotranspiration per district, year and season.
SEASONAL_EVAPOTRANSPIRATION_BY_YEAR_SQL = duck.with_current(
    CURRENT_OBSERVATIONS_SQL,
    f""", {_JOINED}
SELECT district, CAST(year(date) AS INTEGER) AS year, {duck.season('month(date)')} AS season,
       {duck.mean_2dp(f"sum({duck.hundredths('evapotranspiration')})", 'count(evapotranspiration)')} AS avg_evapotranspiration
FROM joined GROUP BY 1, 2, 3""",
)
