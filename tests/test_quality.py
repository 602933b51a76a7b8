"""Quality audits, registry queries and district statistics."""

from __future__ import annotations

import bisect
import math

import pytest

from tests import builders
from tests.compare import assert_same_rows
from weatherlab.operators import districts as dist
from weatherlab.operators import stations as reg
from weatherlab.plans import quality as plans

ORACLE_CASES = [
    (plans.clean_stations, reg.CLEAN_STATIONS_SQL, None),
    (plans.station_preview, reg.STATION_PREVIEW_SQL, ["location_id"]),
    (plans.district_yearly_climate, dist.DISTRICT_YEARLY_CLIMATE_SQL, None),
    (plans.district_month_climatology, dist.DISTRICT_MONTH_CLIMATOLOGY_SQL, None),
    (plans.radiation_share_by_district, dist.RADIATION_SHARE_BY_DISTRICT_SQL, None),
    (plans.seasonal_evapotranspiration_by_year, dist.SEASONAL_EVAPOTRANSPIRATION_BY_YEAR_SQL, None),
]

# Audits of landed rows do not depend on which copy wins a tie, so they must
# also match on the table with nulls, repeats and ties.
ODD_CASES = [c for c in ORACLE_CASES if c[0] in (
    plans.clean_stations, plans.weather_null_counts, plans.date_parse_audit,
    plans.observation_revision_audit, plans.arrival_lateness_histogram, plans.validate_observations,
    plans.unknown_location_observations,
)]


@pytest.mark.parametrize("query,sql,order", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_duckdb_sql(spark, sf001, duck001, query, sql, order):
    assert_same_rows(query(spark, sf001), duck001.sql(sql).df(), ordered_by=order)


@pytest.mark.parametrize("query,sql,order", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_duckdb_sql_on_odd_rows(spark, odd_dir, duck_odd, query, sql, order):
    assert_same_rows(query(spark, odd_dir), duck_odd.sql(sql).df(), ordered_by=order)


def _exact_quantile(values, q):
    values = sorted(values)
    k = max(1, math.ceil(q * len(values) - 1e-9))
    return values[k - 1]


def _rank_error_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    exact = _exact_quantile(values, q)
    lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
    target = bisect.bisect_left(values, exact)
    return got in values and min(abs(r - target) for r in range(lo, max(lo + 1, hi))) <= 0.01 * n + 1


def test_approx_temperature_quantiles_rank_error(spark, sf001):
    from weatherlab.operators.stations import with_district
    from weatherlab.plans.base import current, stations

    got = plans.approx_temperature_quantiles(spark, sf001).collect()
    raw = with_district(current(spark, sf001, ["temp_max"]), stations(spark, sf001)).collect()
    by_district = {}
    for r in raw:
        if r.temp_max is not None:
            by_district.setdefault(r.district, []).append(r.temp_max)
    assert {r.district for r in got} == {r.district for r in raw}
    for r in got:
        vals = by_district.get(r.district, [])
        assert r.values == len(vals)
        if vals:
            assert _rank_error_ok(vals, r.median_temp_max, 0.5)
            assert _rank_error_ok(vals, r.p90_temp_max, 0.9)


def test_approx_rainfall_percentiles_rank_error(spark, sf001):
    from weatherlab.plans.base import current

    rows = current(spark, sf001, ["precipitation_sum"]).where("precipitation_sum > 0").collect()
    by_month = {}
    for r in rows:
        by_month.setdefault(r.date.month, []).append(r.precipitation_sum)
    got = plans.approx_rainfall_percentiles(spark, sf001).collect()
    assert [r.month for r in got] == sorted(by_month)
    for r in got:
        vals = by_month[r.month]
        assert r.rainy_days == len(vals)
        for q, v in ((0.5, r.p50_mm), (0.95, r.p95_mm), (0.99, r.p99_mm)):
            assert _rank_error_ok(vals, v, q)


def test_approx_station_day_counts_close_to_exact(spark, odd_dir, duck_odd):
    from weatherlab.operators.current import DUCK_VALID_DATE

    exact = {
        y: (n, d)
        for y, n, d in duck_odd.sql(
            f"""SELECT year(d), count(*), count(DISTINCT (location_id, d)) FROM
            (SELECT location_id, {DUCK_VALID_DATE} AS d FROM observations) WHERE location_id IS NOT NULL AND d IS NOT NULL
            GROUP BY 1"""
        ).fetchall()
    }
    got = plans.approx_station_day_counts(spark, odd_dir).collect()
    assert {r.year for r in got} == set(exact)
    for r in got:
        n, d = exact[r.year]
        assert r.landed_rows == n
        assert r.distinct_station_days <= n
        assert abs(r.distinct_station_days - d) <= 0.05 * d


def test_district_figures_with_all_null_measures(spark):
    from weatherlab.operators.current import current_observations

    obs = builders.observations(
        spark,
        [
            dict(location_id=1, date="1/1/2020", temp_mean=20.0, precipitation_sum=60.0, wind_gusts=70.0),
            dict(location_id=1, date="1/1/2021", temp_mean=22.0, precipitation_sum=1.0, wind_gusts=70.0),
            dict(location_id=2, date="1/5/2020"),
        ],
    )
    st = builders.stations(spark, [dict(location_id=1, city_name="A"), dict(location_id=2, city_name="B")])
    cur = current_observations(obs)
    yearly = {(r.district, r.year): r for r in dist.district_yearly_climate(cur, st).collect()}
    b = yearly[("B", 2020)]
    assert (b.mean_temperature, b.total_precipitation_mm, b.extreme_days, b.station_days) == (None, None, 0, 1)
    assert yearly[("A", 2020)].extreme_days == 1 and yearly[("A", 2021)].extreme_days == 0
    normals = {(r.district, r.month): r for r in dist.district_month_climatology(cur, st).collect()}
    assert normals[("A", 1)].years == 2 and normals[("A", 1)].avg_temp_mean == 21.0
    assert normals[("B", 1)].avg_temp_mean is None and normals[("B", 1)].years == 1
