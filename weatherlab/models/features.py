"""Evapotranspiration model inputs and their descriptive statistics.

The model rows are May observations with five complete features and the
label. Statistics that later steps use as constants (means, standard
deviations, pinned values) come from one aggregation each and reach the
driver as a single row; the rows themselves stay distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherlab.functions.numbers import percentage
from weatherlab.operators import duck
from weatherlab.operators.current import CURRENT_OBSERVATIONS_SQL
from weatherlab.schema import ET_FEATURES, ET_FREE_FEATURES, ET_LABEL, ET_PINNED_FEATURES

TARGET_ET_MM = 1.5
MAY = 5

# Columns of the current table the feature rows need.
SOURCE_COLUMNS = [
    "precipitation_hours",
    "sunshine_duration",
    "wind_speed",
    "temp_mean",
    "shortwave_radiation",
    "evapotranspiration",
]


def filter_month(df: DataFrame, month: int = MAY) -> DataFrame:
    """Rows of one calendar month across all years."""
    return df.where(F.month("date") == month)


def prepare_features(df: DataFrame, features=ET_FEATURES, label: str = ET_LABEL) -> DataFrame:
    """Features and label as doubles (unparsable values NULL); rows missing any dropped."""
    typed = df.withColumns({c: F.col(c).try_cast("double") for c in [*features, label]})
    return typed.dropna(subset=[*features, label])


def rows_to_predict(current: DataFrame, month: int = MAY) -> DataFrame:
    """May rows (every year, every station id) with the five features; the label may be missing."""
    rows = filter_month(current, month).withColumn("sunshine_hours", F.col("sunshine_duration") / 3600)
    return rows.dropna(subset=ET_FEATURES).select("location_id", "date", *ET_FEATURES, ET_LABEL)


def et_feature_rows(current: DataFrame, month: int = MAY) -> DataFrame:
    """May rows (every year, every station id) with the five features and the label."""
    return prepare_features(rows_to_predict(current, month))


def below_target(threshold: float = TARGET_ET_MM, column: str = ET_LABEL) -> Column:
    """Strictly below the target (the target itself does not count)."""
    return F.col(column) < threshold


def low_et_days(features: DataFrame, threshold: float = TARGET_ET_MM) -> DataFrame:
    """Observed feature rows with evapotranspiration below ``threshold``."""
    return features.where(below_target(threshold)).select("location_id", "date", ET_LABEL)


def low_et_share(features: DataFrame, threshold: float = TARGET_ET_MM) -> DataFrame:
    """Rows below ``threshold``, all rows, and the share in percent."""
    agg = features.agg(
        F.count_if(below_target(threshold)).alias("matching"),
        F.count(F.lit(1)).alias("total"),
    )
    return agg.select("matching", "total", percentage(F.col("matching"), F.col("total")).alias("percentage"))


def _profile(df: DataFrame, variables: list[str], label: str = "variable", no_spread=()) -> DataFrame:
    stats = []
    for v in variables:
        stats += [
            F.avg(v).alias(f"{v}__mean"),
            (F.lit(None).cast("double") if v in no_spread else F.stddev_samp(v)).alias(f"{v}__stddev"),
            F.min(v).alias(f"{v}__min"),
            F.max(v).alias(f"{v}__max"),
        ]
    agg = df.agg(*stats, F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0)
    rows = F.array(
        *[
            F.struct(
                F.lit(v).alias(label),
                *[F.col(f"{v}__{p}").alias(p) for p in ("mean", "stddev", "min", "max")],
            )
            for v in variables
        ]
    )
    return agg.select(F.inline(rows))


def low_et_profile(features: DataFrame, threshold: float = TARGET_ET_MM) -> DataFrame:
    """Mean, spread and range of the free features and the label on low-ET rows."""
    low = features.where(below_target(threshold))
    return _profile(low, [*ET_FREE_FEATURES, ET_LABEL], no_spread=(ET_LABEL,))


def typical_and_pinned_conditions(features: DataFrame, threshold: float = TARGET_ET_MM) -> DataFrame:
    """Feature means over all rows ('typical') and the pinned features' means over
    low-ET rows ('pinned'); pinned rows are absent without low-ET rows."""
    low = below_target(threshold)
    agg = features.agg(
        *[F.avg(c).alias(f"typical__{c}") for c in ET_FEATURES],
        *[F.avg(F.when(low, F.col(c))).alias(f"pinned__{c}") for c in ET_PINNED_FEATURES],
        F.count_if(low).alias("_low"),
    )
    typical = [F.struct(F.lit("typical").alias("scope"), F.lit(c).alias("feature"), F.col(f"typical__{c}").alias("value")) for c in ET_FEATURES]
    pinned = [F.struct(F.lit("pinned").alias("scope"), F.lit(c).alias("feature"), F.col(f"pinned__{c}").alias("value")) for c in ET_PINNED_FEATURES]
    rows = F.when(F.col("_low") > 0, F.array(*typical, *pinned)).otherwise(F.array(*typical))
    return agg.select(F.inline(rows))


def strength_label(r: Column) -> Column:
    return F.when(F.abs(r) > 0.5, "Strong").when(F.abs(r) > 0.3, "Moderate").when(r.isNotNull(), "Weak")


def direction_label(r: Column) -> Column:
    return F.when(r > 0, "Positive").when(r.isNotNull(), "Negative")


def et_feature_correlations(features: DataFrame) -> DataFrame:
    """Pearson r of each feature with the label, with strength and direction labels.

    NULL with fewer than two rows or a constant side (no division by zero).
    """
    agg = features.agg(
        *[
            F.try_divide(
                F.covar_samp(c, ET_LABEL), F.stddev_samp(c) * F.stddev_samp(ET_LABEL)
            ).alias(c)
            for c in ET_FEATURES
        ]
    )
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("correlation")) for c in ET_FEATURES])
    out = agg.select(F.inline(rows))
    r = F.col("correlation")
    return out.select(
        "feature",
        F.col("correlation"),
        strength_label(r).alias("strength"),
        direction_label(r).alias("direction"),
    )


def feature_statistics(features: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Mean and sample standard deviation of each feature: one single-row aggregate."""
    row = features.agg(
        *[F.avg(c).alias(f"{c}__mean") for c in ET_FEATURES],
        *[F.stddev_samp(c).alias(f"{c}__sd") for c in ET_FEATURES],
    ).first()
    return {c: (row[f"{c}__mean"], row[f"{c}__sd"]) for c in ET_FEATURES}


def et_feature_scaling(features: DataFrame) -> DataFrame:
    """Features standardized to zero mean and unit sample standard deviation over all
    rows; a feature with zero (or undefined) spread becomes 0."""
    stats = feature_statistics(features)
    z = []
    for c in ET_FEATURES:
        mean, sd = stats[c]
        if sd is None or sd == 0 or mean is None:
            z.append(F.lit(0.0).alias(f"z_{c}"))
        else:
            z.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(f"z_{c}"))
    return features.select("location_id", "date", *z)


# --- The same results in DuckDB SQL, for tests ---------------------------

_FEATURE_ROWS = f"""features AS (
  SELECT location_id, date, precipitation_hours, sunshine_duration / 3600 AS sunshine_hours,
         wind_speed, temp_mean, shortwave_radiation, evapotranspiration
  FROM current
  WHERE month(date) = {MAY} AND precipitation_hours IS NOT NULL AND sunshine_duration IS NOT NULL
    AND wind_speed IS NOT NULL AND temp_mean IS NOT NULL AND shortwave_radiation IS NOT NULL
    AND evapotranspiration IS NOT NULL)"""


def on_features(body: str) -> str:
    return duck.with_current(CURRENT_OBSERVATIONS_SQL, f", {_FEATURE_ROWS}\n{body}")


# May feature rows.
ET_FEATURE_ROWS_SQL = on_features("SELECT * FROM features")

# Observed low-ET days.
LOW_ET_DAYS_SQL = on_features(
    f"SELECT location_id, date, evapotranspiration FROM features WHERE evapotranspiration < {TARGET_ET_MM}"
)

# Count and share of low-ET rows.
LOW_ET_SHARE_SQL = on_features(
    f"""SELECT count(*) FILTER (WHERE evapotranspiration < {TARGET_ET_MM}) AS matching, count(*) AS total,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE evapotranspiration < {TARGET_ET_MM}) / count(*) END AS percentage
FROM features"""
)

# Profile of the free features and the label on low-ET rows.
LOW_ET_PROFILE_SQL = on_features(
    "\nUNION ALL\n".join(
        f"""SELECT '{v}' AS variable, avg({v}) AS mean, {'CAST(NULL AS DOUBLE)' if v == ET_LABEL else f'stddev_samp({v})'} AS stddev,
       min({v}) AS min, max({v}) AS max
FROM features WHERE evapotranspiration < {TARGET_ET_MM} HAVING count(*) > 0"""
        for v in [*ET_FREE_FEATURES, ET_LABEL]
    )
)

# Typical and pinned conditions.
TYPICAL_AND_PINNED_CONDITIONS_SQL = on_features(
    "\nUNION ALL\n".join(
        [f"SELECT 'typical' AS scope, '{c}' AS feature, avg({c}) AS value FROM features" for c in ET_FEATURES]
        + [
            f"SELECT 'pinned', '{c}', avg({c}) FROM features WHERE evapotranspiration < {TARGET_ET_MM} HAVING count(*) > 0"
            for c in ET_PINNED_FEATURES
        ]
    )
)

# Pearson correlation of each feature with the label.
ET_FEATURE_CORRELATIONS_SQL = on_features(
    "SELECT feature, r AS correlation, "
    "CASE WHEN abs(r) > 0.5 THEN 'Strong' WHEN abs(r) > 0.3 THEN 'Moderate' WHEN r IS NOT NULL THEN 'Weak' END AS strength, "
    "CASE WHEN r > 0 THEN 'Positive' WHEN r IS NOT NULL THEN 'Negative' END AS direction FROM ("
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, CASE WHEN stddev_samp({c}) > 0 AND stddev_samp(evapotranspiration) > 0 "
        f"THEN covar_samp({c}, evapotranspiration) / (stddev_samp({c}) * stddev_samp(evapotranspiration)) END AS r FROM features"
        for c in ET_FEATURES
    )
    + ")"
)

# Standardized features.
ET_FEATURE_SCALING_SQL = on_features(
    "SELECT location_id, date, "
    + ", ".join(
        f"CASE WHEN coalesce(stddev_samp({c}) OVER (), 0) = 0 THEN 0.0 "
        f"ELSE ({c} - avg({c}) OVER ()) / stddev_samp({c}) OVER () END AS z_{c}"
        for c in ET_FEATURES
    )
    + " FROM features"
)

# Low-ET May days per district and year.
LOW_ET_DAYS_BY_DISTRICT_SQL = on_features(
    """SELECT district, CAST(year(date) AS INTEGER) AS year, count(*) AS may_days,
       count(*) FILTER (WHERE evapotranspiration < 1.5) AS low_days,
       CAST(100.0 * count(*) FILTER (WHERE evapotranspiration < 1.5) / count(*) AS DOUBLE) AS percentage
FROM features JOIN (SELECT DISTINCT location_id, city_name AS district FROM stations
                    WHERE city_name IS NOT NULL AND city_name <> '') s USING (location_id)
GROUP BY 1, 2"""
)
