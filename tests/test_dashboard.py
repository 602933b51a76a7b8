"""Monthly summary and dashboard views: DuckDB SQL at sf0.01, selections and edges."""

from __future__ import annotations

import pytest

from tests import builders
from weatherlab.operators import dashboard as ops
from weatherlab.operators.current import current_observations
from weatherlab.schema import MONTHLY_SUMMARY_SCHEMA


def summary_rows(spark, rows):
    return spark.createDataFrame(rows, MONTHLY_SUMMARY_SCHEMA)


def row(district, year, month, mean=25.0, mm=None, hours=None, extreme=None):
    return (district, year, month, 20.0, 30.0, mean, 10.0, 18.0, 4.0, mm, hours, extreme)


@pytest.fixture(scope="module")
def m(spark):
    return summary_rows(
        spark,
        [
            row("Alpha", 2020, 3, mean=31.0, mm=10.0, hours=5.0, extreme=1),
            row("Alpha", 2020, 4, mean=29.0, mm=None, hours=None, extreme=None),
            row("Beta", 2021, 3, mean=None, mm=20.0, hours=2.0, extreme=2),
            row("Beta", 2022, 9, mean=31.0, mm=20.0, hours=1.0, extreme=0),
            row("Beta", 2022, 3, mean=29.0, mm=5.0, hours=1.0, extreme=0),
        ],
    )


def test_slice_zero_fills(m):
    got = ops.dashboard_slice(m, district="Alpha", month=4).collect()
    assert len(got) == 1 and got[0].precipitation_sum_mm == 0 and got[0].extreme_weather_days == 0


def test_overview_empty_selection_has_no_row(m):
    assert ops.overview_kpis(m, district="Nowhere").count() == 0
    assert ops.overview_kpis(m, district="Alpha").first().avg_mean_temperature == 30.0


def test_trend_lists_every_year_zero_filled(m):
    got = [tuple(r) for r in ops.yearly_precipitation_trend(m, district="Alpha").collect()]
    assert got == [(2020, 2.5, 5.0), (2021, 0.0, 0.0), (2022, 0.0, 0.0)]
    summary = ops.precipitation_summary(m, district="Alpha").first()
    assert summary.avg_hours == pytest.approx(2.5 / 3) and summary.districts == 2 and summary.years == 3


def test_hot_share_counts_missing_in_denominator(m):
    got = [tuple(r) for r in ops.hot_month_share_by_year(m).collect()]
    assert got == [(2020, 50.0), (2021, 0.0), (2022, 50.0)]
    ins = ops.hot_month_insights(ops.hot_month_share_by_year(m)).first()
    assert (ins.highest, ins.highest_year, ins.lowest, ins.lowest_year) == (50.0, 2020, 0.0, 2021)


def test_month_of_exactly_thirty_degrees_is_not_hot(spark):
    # Each year's May has a mean of exactly 30, in values that floating sums miss.
    days = [(29.9, 30.1), (29.7, 30.3), (28.6, 31.4), (29.3, 30.7), (27.9, 32.1)]
    records = [
        dict(location_id=0, date=f"5/{2 * i + j + 1}/{year}", temp_mean=value)
        for year in range(1990, 2020)
        for i in range(1 + year % 5)
        for j, value in enumerate(days[(i + year) % 5])
    ]
    records.append(dict(location_id=0, date="6/1/1990", temp_mean=30.01))
    current = current_observations(builders.observations(spark, records))
    m = ops.monthly_summary(current, builders.stations(spark, [dict(location_id=0, city_name="Alpha")]))
    hot = {r.year: r.percentage for r in ops.hot_month_share_by_year(m).collect()}
    assert hot == {1990: 50.0} | {year: 0.0 for year in range(1991, 2020)}


def test_extreme_series_lists_filtered_years_only(m):
    got = [tuple(r) for r in ops.extreme_days_by_year(m, district="Alpha").collect()]
    assert got == [(2020, 1)]
    ins = ops.extreme_weather_insights(ops.extreme_days_by_year(m, month=12)).first()
    assert (ins.total, ins.avg_per_year, ins.most_year, ins.years) == (0, 0.0, None, 0)
    ins = ops.extreme_weather_insights(ops.extreme_days_by_year(m)).first()
    assert (ins.total, ins.most_year, ins.most_days, ins.least_year, ins.least_days) == (3, 2021, 2, 2022, 0)


def test_wettest_month_later_month_wins_tie(spark):
    m = summary_rows(spark, [row("A", 2020, 3, mm=5.0), row("A", 2020, 7, mm=5.0), row("A", 2021, 1, mm=1.0)])
    assert [tuple(r) for r in ops.wettest_month_per_district(m).collect()] == [("A", 7, "July", 5.0)]


def test_top_districts_ties_by_name(spark):
    m = summary_rows(spark, [row("B", 2020, 1, mm=5.0), row("A", 2020, 1, mm=5.0), row("C", 2020, 1, mm=None)])
    assert [tuple(r) for r in ops.top_precipitation_districts(m, k=2).collect()] == [("A", 5.0), ("B", 5.0)]


def test_summary_edges(spark):
    cur = current_observations(builders.edge_observations(spark))
    m = ops.monthly_summary(cur, builders.edge_stations(spark))
    got = {(r.district, r.year, r.month): r for r in m.collect()}
    assert set(got) == {("Alpha", 2020, 3), ("Alpha", 2020, 4), ("Beta Town", 2020, 4), ("Beta Town", 2021, 9)}
    assert got[("Alpha", 2020, 4)].extreme_weather_days == 1
    assert got[("Beta Town", 2021, 9)].mean_temperature_c is None


def test_anomalies_sum_to_zero_per_calendar_month(m):
    rows = ops.district_monthly_anomalies(m).where("district = 'Beta' AND month = 3").collect()
    assert [r.year for r in sorted(rows, key=lambda r: r.year)] == [2021, 2022]
    assert sum(r.precipitation_anomaly_mm for r in rows) == pytest.approx(0.0)
    assert {r.normal_precipitation_mm for r in rows} == {12.5}


def test_empty_summary_views(spark):
    empty = summary_rows(spark, [])
    assert ops.hot_month_insights(ops.hot_month_share_by_year(empty)).count() == 0
    summary = ops.precipitation_summary(empty).first()
    assert (summary.avg_hours, summary.avg_mm, summary.districts, summary.years) == (0.0, 0.0, 0, 0)
    assert ops.filter_options(empty).count() == 0
    assert ops.wettest_month_per_district(empty).count() == 0
