"""The per-district monthly summary and the dashboard views computed from it.

``monthly_summary`` builds one row per (district, year, month) from the
current observations. Every view takes a monthly summary DataFrame ``m``
(built here, or read back from its CSV export) plus optional selectors
``district``, ``year`` and ``month``; ``None`` selects everything.

The views run as Spark aggregations over the summary, which is small (one
row per district and month) but is never pulled to the driver. Views that
must list every year of the unfiltered summary compute the selection as a
conditional aggregate in the same pass, instead of joining a year list back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherlab.functions.dates import month_name
from weatherlab.functions.numbers import hundredths, total_2dp
from weatherlab.operators import duck
from weatherlab.operators.climate import is_extreme_day
from weatherlab.operators.current import CURRENT_OBSERVATIONS_SQL
from weatherlab.operators.stations import with_district
from weatherlab.schema import MONTHLY_SUMMARY_COLUMNS

HOT_MONTH_CELSIUS = 30.0


def monthly_summary(current: DataFrame, stations: DataFrame) -> DataFrame:
    """Per district and month: temperature extremes and means, wind, radiation,
    evapotranspiration, precipitation totals and extreme-weather days.

    Observations are first reduced per station and month (partial sums and
    counts), then joined to the registry, then combined per district, so the
    hot district's many stations never meet in one task as raw rows.
    Aggregates skip NULLs and are NULL when every input is NULL.
    """
    per_station = (
        current.withColumns({"year": F.year("date"), "month": F.month("date")})
        .groupBy("location_id", "year", "month")
        .agg(
            F.min("temp_min").alias("_tmin"),
            F.max("temp_max").alias("_tmax"),
            F.sum(hundredths(F.col("temp_mean"))).alias("_tmean_s"),
            F.count("temp_mean").alias("_tmean_n"),
            F.sum("wind_speed").alias("_wind_s"),
            F.count("wind_speed").alias("_wind_n"),
            F.sum("shortwave_radiation").alias("_rad_s"),
            F.count("shortwave_radiation").alias("_rad_n"),
            F.sum("evapotranspiration").alias("_et_s"),
            F.count("evapotranspiration").alias("_et_n"),
            F.sum("precipitation_sum").alias("_psum"),
            F.sum("precipitation_hours").alias("_phours"),
            F.count_if(is_extreme_day()).alias("_extreme"),
        )
    )

    def mean(s: str, n: str) -> Column:
        return F.try_divide(F.sum(s), F.sum(n))

    return (
        with_district(per_station, stations)
        .groupBy("district", "year", "month")
        .agg(
            F.min("_tmin").alias("min_temperature_c"),
            F.max("_tmax").alias("max_temperature_c"),
            # From whole hundredths, so that a mean of exactly 30 is never above 30.
            F.try_divide(F.sum("_tmean_s"), 100 * F.sum("_tmean_n")).alias("mean_temperature_c"),
            mean("_wind_s", "_wind_n").alias("avg_wind_speed_kmh"),
            mean("_rad_s", "_rad_n").alias("avg_shortwave_radiation_mj_m2"),
            mean("_et_s", "_et_n").alias("avg_evapotranspiration_mm"),
            F.sum("_psum").alias("precipitation_sum_mm"),
            F.sum("_phours").alias("precipitation_hours_h"),
            F.sum("_extreme").alias("extreme_weather_days"),
        )
        .select(*MONTHLY_SUMMARY_COLUMNS)
    )


def _selected(district=None, year=None, month=None) -> Column:
    cond = F.lit(True)
    if district is not None:
        cond = cond & (F.col("district") == F.lit(district))
    if year is not None:
        cond = cond & (F.col("year") == F.lit(year))
    if month is not None:
        cond = cond & (F.col("month") == F.lit(month))
    return cond


def select_slice(m: DataFrame, district=None, year=None, month=None) -> DataFrame:
    """Summary rows matching every given selector; ``None`` selects all."""
    return m.where(_selected(district, year, month))


def zero_fill_measures(m: DataFrame) -> DataFrame:
    """Missing precipitation totals and extreme-day counts become 0."""
    return m.fillna(0, subset=["precipitation_sum_mm", "precipitation_hours_h"]).fillna(
        0, subset=["extreme_weather_days"]
    )


def dashboard_slice(m: DataFrame, district=None, year=None, month=None) -> DataFrame:
    """Summary rows of a selection, precipitation and extreme days zero-filled."""
    return zero_fill_measures(m.where(_selected(district, year, month))).select(
        *MONTHLY_SUMMARY_COLUMNS
    )


# Headline figures and the summary columns that they are means of.
KPIS = {
    "avg_min_temperature": "min_temperature_c",
    "avg_max_temperature": "max_temperature_c",
    "avg_mean_temperature": "mean_temperature_c",
    "avg_wind_speed": "avg_wind_speed_kmh",
    "avg_radiation": "avg_shortwave_radiation_mj_m2",
    "avg_evapotranspiration": "avg_evapotranspiration_mm",
}


def overview_kpis_all_selections(m: DataFrame, district=None, year=None, month=None) -> DataFrame:
    """``overview_kpis`` of every selection with at least one summary row.

    A NULL district, year or month stands for all of them. The selectors keep
    only the selections that name them.
    """
    figures = [F.avg(c).alias(name) for name, c in KPIS.items()]
    return m.cube("district", "year", "month").agg(F.count(F.lit(1)).alias("summary_rows"), *figures).where(_selected(district, year, month))


def overview_kpis(m: DataFrame, district=None, year=None, month=None) -> DataFrame:
    """Unweighted means of the monthly figures over a selection; no row if it is empty."""
    return (
        m.where(_selected(district, year, month))
        .agg(*[F.avg(c).alias(name) for name, c in KPIS.items()], F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 0)
        .drop("_rows")
    )


def yearly_precipitation_trend(m: DataFrame, district=None, month=None) -> DataFrame:
    """Per year of the whole summary: mean monthly precipitation hours and millimetres
    over the selected rows, 0 for years without selected rows."""
    sel = _selected(district, None, month)
    return (
        m.groupBy("year")
        .agg(
            F.avg(F.when(sel, F.coalesce("precipitation_hours_h", F.lit(0.0)))).alias("_h"),
            F.avg(F.when(sel, F.coalesce("precipitation_sum_mm", F.lit(0.0)))).alias("_mm"),
        )
        .select(
            "year",
            F.coalesce("_h", F.lit(0.0)).alias("precipitation_hours"),
            F.coalesce("_mm", F.lit(0.0)).alias("precipitation_sum_mm"),
        )
        .orderBy("year")
    )


def precipitation_summary(m: DataFrame, district=None, month=None) -> DataFrame:
    """Means of the yearly trend values, the district count of the whole summary and
    the number of yearly rows. Each summary row counts once for its year and once for
    its district, so the summary is read once."""
    sel = _selected(district, None, month)
    hours, mm = (F.when(sel, F.coalesce(c, F.lit(0.0))) for c in ("precipitation_hours_h", "precipitation_sum_mm"))
    by_year = F.struct(F.col("year").alias("year"), F.lit(None).cast("string").alias("district"), hours.alias("h"), mm.alias("mm"))
    nothing = F.lit(None).cast("double")
    by_district = F.struct(F.lit(None).cast("int").alias("year"), F.col("district").alias("district"), nothing.alias("h"), nothing.alias("mm"))
    groups = m.select(F.inline(F.array(by_year, by_district))).groupBy("year", "district").agg(F.avg("h").alias("h"), F.avg("mm").alias("mm"))
    of_year = {c: F.when(F.col("year").isNotNull(), F.coalesce(c, F.lit(0.0))) for c in ("h", "mm")}
    return groups.agg(
        F.coalesce(F.avg(of_year["h"]), F.lit(0.0)).alias("avg_hours"),
        F.coalesce(F.avg(of_year["mm"]), F.lit(0.0)).alias("avg_mm"),
        F.count("district").alias("districts"),
        F.count("year").alias("years"),
    )


def hot_month_share_by_year(m: DataFrame, district=None, threshold: float = HOT_MONTH_CELSIUS) -> DataFrame:
    """Per year of the whole summary: percentage of selected district-months hotter
    than ``threshold`` (missing temperatures count in the denominator), 0 without rows."""
    sel = _selected(district)
    return (
        m.groupBy("year")
        .agg(
            F.count_if(sel & (F.col("mean_temperature_c") > threshold)).alias("_hot"),
            F.count_if(sel).alias("_all"),
        )
        .select(
            "year",
            F.when(F.col("_all") > 0, F.col("_hot") * 100.0 / F.col("_all"))
            .otherwise(F.lit(0.0))
            .alias("percentage"),
        )
        .orderBy("year")
    )


def hot_month_insights(yearly: DataFrame) -> DataFrame:
    """Highest and lowest yearly percentages with their (earliest) years, and the mean."""
    return (
        yearly.agg(
            F.max("percentage").alias("highest"),
            F.min_by("year", F.struct(-F.col("percentage"), F.col("year"))).alias("highest_year"),
            F.min("percentage").alias("lowest"),
            F.min_by("year", F.struct(F.col("percentage"), F.col("year"))).alias("lowest_year"),
            F.avg("percentage").alias("average"),
            F.count(F.lit(1)).alias("_rows"),
        )
        .where(F.col("_rows") > 0)
        .drop("_rows")
    )


def extreme_days_by_year(m: DataFrame, district=None, month=None) -> DataFrame:
    """Extreme-weather days per year over the selected rows; years without rows are absent."""
    return (
        m.where(_selected(district, None, month))
        .groupBy("year")
        .agg(F.sum(F.coalesce("extreme_weather_days", F.lit(0))).cast("long").alias("extreme_days"))
        .orderBy("year")
    )


def extreme_weather_insights(yearly: DataFrame) -> DataFrame:
    """Total, average per year, most and least affected years (earliest wins ties)."""
    return yearly.agg(
        F.coalesce(F.sum("extreme_days"), F.lit(0)).cast("long").alias("total"),
        F.when(F.count(F.lit(1)) > 0, F.sum("extreme_days") / F.count(F.lit(1)))
        .otherwise(F.lit(0.0))
        .alias("avg_per_year"),
        F.min_by("year", F.struct(-F.col("extreme_days"), F.col("year"))).alias("most_year"),
        F.max("extreme_days").alias("most_days"),
        F.min_by("year", F.struct(F.col("extreme_days"), F.col("year"))).alias("least_year"),
        F.min("extreme_days").alias("least_days"),
        F.count(F.lit(1)).alias("years"),
    )


def wettest_month_per_district(m: DataFrame) -> DataFrame:
    """Per district, the calendar month with the most millimetres over all years;
    the later month wins ties. One aggregation keeps ``max(struct(total, month))``."""
    totals = m.groupBy("district", "month").agg(
        total_2dp(F.sum(hundredths(F.coalesce("precipitation_sum_mm", F.lit(0.0))))).alias("total")
    )
    best = totals.groupBy("district").agg(F.max(F.struct("total", "month")).alias("_best"))
    return best.select(
        "district",
        F.col("_best.month").alias("month"),
        month_name(F.col("_best.month")).alias("month_name"),
        F.col("_best.total").alias("total_precipitation_mm"),
    )


def top_precipitation_districts(m: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` districts with the most millimetres overall, ties by name."""
    return (
        m.groupBy("district")
        .agg(total_2dp(F.sum(hundredths(F.coalesce("precipitation_sum_mm", F.lit(0.0))))).alias("total_precipitation_mm"))
        .orderBy(F.desc("total_precipitation_mm"), "district")
        .limit(k)
    )


def filter_options(m: DataFrame) -> DataFrame:
    """Distinct districts and years offered as selections, each kind sorted."""
    districts = m.select(
        F.lit("district").alias("kind"),
        F.col("district").alias("value"),
        F.lit(None).cast("int").alias("_year"),
    ).distinct()
    years = m.select(
        F.lit("year").alias("kind"),
        F.col("year").cast("string").alias("value"),
        F.col("year").alias("_year"),
    ).distinct()
    return districts.unionByName(years).orderBy("kind", "_year", "value").drop("_year")


# --- The same results in DuckDB SQL, for tests ---------------------------

_EXTREME = "precipitation_sum > 50 AND wind_gusts > 50"

# The per-district monthly summary.
MONTHLY_SUMMARY_SQL = duck.with_current(
    CURRENT_OBSERVATIONS_SQL,
    f"""SELECT s.city_name AS district, CAST(year(c.date) AS INTEGER) AS year,
       CAST(month(c.date) AS INTEGER) AS month,
       min(temp_min) AS min_temperature_c, max(temp_max) AS max_temperature_c,
       sum(CAST(round(temp_mean * 100) AS BIGINT)) / (100.0 * count(temp_mean)) AS mean_temperature_c,
       avg(wind_speed) AS avg_wind_speed_kmh,
       avg(shortwave_radiation) AS avg_shortwave_radiation_mj_m2,
       avg(evapotranspiration) AS avg_evapotranspiration_mm,
       sum(precipitation_sum) AS precipitation_sum_mm, sum(precipitation_hours) AS precipitation_hours_h,
       count(*) FILTER (WHERE {_EXTREME}) AS extreme_weather_days
FROM current c
JOIN (SELECT DISTINCT location_id, city_name FROM stations
      WHERE city_name IS NOT NULL AND city_name <> '') s USING (location_id)
GROUP BY 1, 2, 3""",
)


def _on_summary(body: str) -> str:
    return f"WITH m AS ({MONTHLY_SUMMARY_SQL})\n{body}"


# Summary rows, precipitation and extreme days zero-filled (no selection).
DASHBOARD_SLICE_SQL = _on_summary(
    """SELECT * REPLACE (coalesce(precipitation_sum_mm, 0) AS precipitation_sum_mm,
       coalesce(precipitation_hours_h, 0) AS precipitation_hours_h,
       coalesce(extreme_weather_days, 0) AS extreme_weather_days) FROM m"""
)

# Headline means over the whole summary.
OVERVIEW_KPIS_SQL = _on_summary(
    """SELECT avg(min_temperature_c) AS avg_min_temperature, avg(max_temperature_c) AS avg_max_temperature,
       avg(mean_temperature_c) AS avg_mean_temperature, avg(avg_wind_speed_kmh) AS avg_wind_speed,
       avg(avg_shortwave_radiation_mj_m2) AS avg_radiation,
       avg(avg_evapotranspiration_mm) AS avg_evapotranspiration
FROM m HAVING count(*) > 0"""
)

_TREND = """trend AS (
  SELECT year, avg(coalesce(precipitation_hours_h, 0)) AS precipitation_hours,
         avg(coalesce(precipitation_sum_mm, 0)) AS precipitation_sum_mm
  FROM m GROUP BY year)"""

# Yearly precipitation trend with no selection.
YEARLY_PRECIPITATION_TREND_SQL = _on_summary(
    f""", {_TREND}
SELECT * FROM trend ORDER BY year"""
)

# Precipitation summary figures with no selection.
PRECIPITATION_SUMMARY_SQL = _on_summary(
    f""", {_TREND}
SELECT coalesce(avg(precipitation_hours), 0) AS avg_hours, coalesce(avg(precipitation_sum_mm), 0) AS avg_mm,
       (SELECT count(DISTINCT district) FROM m) AS districts, count(*) AS years FROM trend"""
)

_HOT = """hot AS (
  SELECT year, 100.0 * count(*) FILTER (WHERE mean_temperature_c > 30) / count(*) AS percentage
  FROM m GROUP BY year)"""

# Hot-month share per year over all districts.
HOT_MONTH_SHARE_BY_YEAR_SQL = _on_summary(
    f""", {_HOT}
SELECT year, CAST(percentage AS DOUBLE) AS percentage FROM hot ORDER BY year"""
)

# Extremes and mean of the yearly hot-month shares.
HOT_MONTH_INSIGHTS_SQL = _on_summary(
    f""", {_HOT}
SELECT max(percentage) AS highest, arg_max(year, (percentage, -year)) AS highest_year,
       min(percentage) AS lowest, arg_min(year, (percentage, year)) AS lowest_year,
       avg(percentage) AS average
FROM hot HAVING count(*) > 0"""
)

_EXTREME_YEARS = """ey AS (
  SELECT year, CAST(sum(coalesce(extreme_weather_days, 0)) AS BIGINT) AS extreme_days
  FROM m GROUP BY year)"""

# Extreme days per year over all districts and months.
EXTREME_DAYS_BY_YEAR_SQL = _on_summary(
    f""", {_EXTREME_YEARS}
SELECT * FROM ey ORDER BY year"""
)

# Summary of the yearly extreme-day series.
EXTREME_WEATHER_INSIGHTS_SQL = _on_summary(
    f""", {_EXTREME_YEARS}
SELECT CAST(coalesce(sum(extreme_days), 0) AS BIGINT) AS total,
       CASE WHEN count(*) > 0 THEN sum(extreme_days) / count(*) ELSE 0 END AS avg_per_year,
       arg_max(year, (extreme_days, -year)) AS most_year, max(extreme_days) AS most_days,
       arg_min(year, (extreme_days, year)) AS least_year, min(extreme_days) AS least_days,
       count(*) AS years
FROM ey"""
)

# Wettest calendar month per district (later month wins ties).
WETTEST_MONTH_PER_DISTRICT_SQL = _on_summary(
    """SELECT district, month, strftime(make_date(2000, month, 1), '%B') AS month_name,
       total AS total_precipitation_mm
FROM (SELECT district, month, sum(coalesce(precipitation_sum_mm, 0)) AS total FROM m GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY district ORDER BY total DESC, month DESC) = 1"""
)

# Five wettest districts.
TOP_PRECIPITATION_DISTRICTS_SQL = _on_summary(
    """SELECT district, sum(coalesce(precipitation_sum_mm, 0)) AS total_precipitation_mm
FROM m GROUP BY district ORDER BY total_precipitation_mm DESC, district LIMIT 5"""
)

# Selectable districts and years.
FILTER_OPTIONS_SQL = _on_summary(
    """SELECT kind, value FROM (
  SELECT DISTINCT 'district' AS kind, district AS value, NULL::INTEGER AS y FROM m
  UNION ALL
  SELECT DISTINCT 'year' AS kind, CAST(year AS VARCHAR) AS value, year AS y FROM m)
ORDER BY kind, y, value"""
)


def district_monthly_anomalies(m: DataFrame) -> DataFrame:
    """Each district-month against its long-term normal for that calendar month:
    mean temperature and rainfall, their normals (means over all years) and the
    departures. Normals come from a small aggregate joined back on (district, month)."""
    normals = m.groupBy("district", "month").agg(
        F.avg("mean_temperature_c").alias("normal_temperature_c"),
        F.avg("precipitation_sum_mm").alias("normal_precipitation_mm"),
    )
    return m.join(normals, ["district", "month"]).select(
        "district",
        "year",
        "month",
        "mean_temperature_c",
        "normal_temperature_c",
        (F.col("mean_temperature_c") - F.col("normal_temperature_c")).alias("temperature_anomaly_c"),
        "precipitation_sum_mm",
        "normal_precipitation_mm",
        (F.col("precipitation_sum_mm") - F.col("normal_precipitation_mm")).alias("precipitation_anomaly_mm"),
    )


# District-month departures from the long-term normals.
DISTRICT_MONTHLY_ANOMALIES_SQL = _on_summary(
    """SELECT district, year, month, mean_temperature_c,
       avg(mean_temperature_c) OVER w AS normal_temperature_c,
       mean_temperature_c - avg(mean_temperature_c) OVER w AS temperature_anomaly_c,
       precipitation_sum_mm,
       avg(precipitation_sum_mm) OVER w AS normal_precipitation_mm,
       precipitation_sum_mm - avg(precipitation_sum_mm) OVER w AS precipitation_anomaly_mm
FROM m WINDOW w AS (PARTITION BY district, month)"""
)

# Headline means of every selection of district, year and month.
OVERVIEW_KPIS_ALL_SELECTIONS_SQL = _on_summary(
    f"""SELECT district, year, month, count(*) AS summary_rows, {", ".join(f"avg({c}) AS {name}" for name, c in KPIS.items())}
FROM m GROUP BY CUBE (district, year, month)"""
)
