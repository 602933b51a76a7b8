"""Changes in a station's temperature level: sudden shifts and lasting trends."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherlab.functions.numbers import div_half_up, hundredths

#: A shift counts if its statistic exceeds this.
SHIFT_LIMIT = 25.0
#: Anomalies that spread less than this differ by rounding only.
NO_SPREAD = 1e-9


def strongest_shift(values: np.ndarray) -> tuple[float, int]:
    """The largest statistic of a shift in the mean, and how many values come before it (ties: fewest)."""
    spread = values.std()
    if spread < NO_SPREAD:
        return 0.0, 0
    before = np.arange(1, len(values))
    sums = np.cumsum((values - values.mean()) / spread)[:-1]
    statistics = sums**2 / before + sums**2 / (len(values) - before)
    largest = statistics.max()
    return float(largest), int(before[np.argmax(statistics >= largest * (1 - 1e-12))])


def even_stretches(days: pd.DataFrame) -> pd.DataFrame:
    """One station's days, split wherever their level shifts."""
    days = days.sort_values("date", ignore_index=True)
    month, values = days["month"].to_numpy(), days["temp_mean"].to_numpy()
    anomalies = values - (np.bincount(month, values) / np.maximum(np.bincount(month), 1))[month]
    stretches, waiting = [], [(0, len(days))]
    while waiting:
        start, end = waiting.pop()
        statistic, before = strongest_shift(anomalies[start:end])
        if statistic > SHIFT_LIMIT:
            waiting += [(start, start + before), (start + before, end)]
        else:
            mean = round(float(anomalies[start:end].mean()), 4) + 0.0
            stretches.append((days["location_id"][0], days["date"][start], days["date"][end - 1], end - start, mean, statistic))
    return pd.DataFrame(stretches, columns=["location_id", "first_date", "last_date", "days", "mean_anomaly", "statistic"])


def station_break_points(current: DataFrame) -> DataFrame:
    """Stretches of even temperature level per station; a new one starts where the level shifts.

    A day's anomaly is its difference from the station's mean for the calendar
    month. The series is split at its strongest shift, and its parts likewise,
    until no shift stands out. A task holds the days of one station at a time,
    one row a day.
    """
    days = current.where(F.col("temp_mean").isNotNull()).select("location_id", "date", F.month("date").alias("month"), "temp_mean")
    schema = "location_id long, first_date date, last_date date, days long, mean_anomaly double, statistic double"
    return days.groupBy("location_id").applyInPandas(even_stretches, schema)


def two_sided_p(z: Column) -> Column:
    """Chance that a standard normal value is at least as far from 0 as ``z``.

    The area between 0 and z is the density at z times z + z^3/3 + z^5/(3*5) + ...
    """
    far = F.least(F.abs(z), F.lit(8.0))
    start = F.struct(far.alias("term"), far.alias("total"))

    def add(so_far: Column, i: Column) -> Column:
        term = so_far["term"] * far * far / (2 * i + 1)
        return F.struct(term.alias("term"), (so_far["total"] + term).alias("total"))

    series = F.aggregate(F.sequence(F.lit(1), F.lit(150)), start, add)["total"]
    return F.greatest(1 - 2 * series * F.exp(-far * far / 2) / np.sqrt(2 * np.pi), F.lit(0.0))


def robust_station_trends(current: DataFrame) -> DataFrame:
    """Warming per decade and station that outliers hardly move, and how likely chance alone explains it.

    The trend is the median slope over all pairs of years of the same calendar
    month (Theil-Sen); the p-value is that of the seasonal Mann-Kendall test.
    Days are reduced to monthly means first, so a station's pairs grow with the
    years on record only. Both are NULL for stations without a pair.
    """
    value = hundredths(F.col("temp_mean"))
    monthly = (
        current.where(F.col("temp_mean").isNotNull())
        .groupBy("location_id", F.month("date").alias("month"), F.year("date").alias("year"))
        .agg(div_half_up(F.sum(value), F.count(F.lit(1))).alias("mean"))
    )
    series = monthly.groupBy("location_id", "month").agg(F.sort_array(F.collect_list(F.struct("year", "mean"))).alias("means"))
    n = F.size("means").cast("long")

    def ties(m: Column) -> Column:
        # Summed over the members of a group of t equal means, this gives t(t-1)(2t+5).
        t = F.size(F.filter("means", lambda other: other["mean"] == m["mean"])).cast("long")
        return (t - 1) * (2 * t + 5)

    tied = F.aggregate(F.transform("means", ties), F.lit(0).cast("long"), lambda a, b: a + b)
    slopes = F.flatten(
        F.transform(
            "means",
            lambda a: F.transform(
                F.filter("means", lambda b: b["year"] > a["year"]), lambda b: (b["mean"] - a["mean"]) / (b["year"] - a["year"])
            ),
        )
    )
    variance = n * (n - 1) * (2 * n + 5) - tied
    months = series.select("location_id", slopes.alias("slopes"), variance.alias("variance"))
    # The variance belongs to the month, not to each of its slopes: it goes with the first.
    pairs = months.select("location_id", "variance", F.posexplode_outer("slopes").alias("at", "slope"))
    rising = F.sum(F.signum("slope"))
    stations = pairs.groupBy("location_id").agg(
        F.count("slope").alias("pairs"),
        F.percentile("slope", 0.5).alias("slope"),
        rising.alias("s"),
        (F.sum(F.when(F.coalesce("at", F.lit(0)) == 0, F.col("variance"))) / 18).alias("v"),
    )
    z = F.when(F.col("s") == 0, 0.0).otherwise((F.col("s") - F.signum("s")) / F.sqrt("v"))
    return stations.select(
        "location_id",
        "pairs",
        F.round(F.col("slope") / 10, 6).alias("trend_per_decade"),
        F.when(F.col("pairs") > 0, F.round(two_sided_p(z), 4)).alias("p_value"),
    )
