"""Level shifts and robust trends of stations, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

from weatherlab.operators import levels
from weatherlab.operators.current import current_observations
from weatherlab.sources.tables import read_observations

START = dt.date(2019, 1, 1)


def daily(spark, series):
    """Made-up temperatures by station, one a day from 2019 on."""
    rows = [(station, START + dt.timedelta(i), t) for station, values in series.items() for i, t in enumerate(values)]
    return spark.createDataFrame(rows, "location_id long, date date, temp_mean double")


def plain_stretches(days):
    """Splits [(date, anomaly)] by trying every place."""
    values = [a for _, a in days]
    n, mean, spread = len(values), statistics.fmean(values), statistics.pstdev(values)
    best, at = 0.0, 0
    if spread > 1e-9:
        z = [(v - mean) / spread for v in values]
        for k in range(1, n):
            t = k * statistics.fmean(z[:k]) ** 2 + (n - k) * statistics.fmean(z[k:]) ** 2
            if t > best + 1e-9:
                best, at = t, k
    if best > 25:
        return plain_stretches(days[:at]) + plain_stretches(days[at:])
    return [(days[0][0], days[-1][0], n, round(mean, 4), round(best, 6))]


def test_stretches_equal_trying_every_split(spark):
    draw = random.Random(3)
    noise = [round(draw.gauss(20, 1), 2) for _ in range(1461)]
    shifted = [round(t + (3 if i >= 800 else 0), 2) for i, t in enumerate(noise)]
    series = {1: noise, 2: shifted, 3: [t + 5 for t in shifted], 4: [21.5] * 40, 5: [20.0], 6: [None, None]}
    found = defaultdict(list)
    for r in levels.station_break_points(daily(spark, series)).orderBy("location_id", "first_date").collect():
        found[r.location_id].append((r.first_date, r.last_date, r.days, r.mean_anomaly, round(r.statistic, 6)))
    for station in (1, 2, 4, 5):
        days = [(START + dt.timedelta(i), t) for i, t in enumerate(series[station])]
        months = defaultdict(list)
        for day, t in days:
            months[day.month].append(t)
        expected = plain_stretches([(day, t - statistics.fmean(months[day.month])) for day, t in days])
        assert [f[:3] for f in found[station]] == [e[:3] for e in expected]
        assert all(math.isclose(x, y, abs_tol=1e-4) for f, e in zip(found[station], expected) for x, y in zip(f[3:], e[3:]))
    assert len(found[1]) == len(found[4]) == 1 and START + dt.timedelta(800) in [f[0] for f in found[2]]
    assert [f[:3] for f in found[3]] == [f[:3] for f in found[2]]
    assert 6 not in found


def plain_trend(means):
    """``means``: {month: {year: whole hundredths}}."""
    slopes, s, v = [], 0, 0
    for by_year in means.values():
        for (y1, a), (y2, b) in itertools.combinations(sorted(by_year.items()), 2):
            slopes.append((b - a) / (y2 - y1))
            s += (b > a) - (b < a)
        n = len(by_year)
        v += (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in Counter(by_year.values()).values())) / 18
    if not slopes:
        return 0, None, None
    z = (s - math.copysign(1, s)) / math.sqrt(v) if s else 0
    return len(slopes), statistics.median(slopes) / 10, math.erfc(abs(z) / math.sqrt(2))


def test_trends_equal_comparing_every_pair(spark, sf0001):
    current = current_observations(read_observations(spark, sf0001), ["temp_mean"])
    days = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for r in current.where("temp_mean IS NOT NULL").collect():
        days[r.location_id][r.date.month][r.date.year].append(round(r.temp_mean * 100))
    found = {r.location_id: r for r in levels.robust_station_trends(current).collect()}
    assert found.keys() == days.keys()
    for station, months in days.items():
        means = {m: {y: (2 * sum(v) + len(v)) // (2 * len(v)) for y, v in years.items()} for m, years in months.items()}
        pairs, trend, p = plain_trend(means)
        r = found[station]
        assert r.pairs == pairs
        assert (r.trend_per_decade is None) == (trend is None) == (r.p_value is None)
        assert trend is None or (abs(r.trend_per_decade - trend) < 1e-6 and abs(r.p_value - p) < 1e-4)


def test_an_outlier_hardly_moves_the_trend(spark):
    # Twelve made-up years that warm by 0.1 degrees each; one January is wrong by 50 degrees.
    rows = [(1, dt.date(2000 + y, m, 1), 20 + y / 10 + (50 if (y, m) == (11, 1) else 0)) for y in range(12) for m in range(1, 13)]
    rows.append((2, dt.date(2000, 1, 1), 20.0))
    rows = spark.createDataFrame(rows, "location_id long, date date, temp_mean double")
    one, two = levels.robust_station_trends(rows).orderBy("location_id").collect()
    assert (one.trend_per_decade, one.p_value) == (1.0, 0.0)
    assert (two.pairs, two.trend_per_decade, two.p_value) == (0, None, None)
