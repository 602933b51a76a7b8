"""Climate analyses: DuckDB SQL at sf0.01 and edge cases from hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import builders
from weatherlab.operators import climate as ops
from weatherlab.operators.current import current_observations
from weatherlab.sources.tables import read_observations


def test_current_observations_laws(spark, odd_dir):
    landed = read_observations(spark, odd_dir)
    once = current_observations(landed)
    twice = current_observations(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    shuffled = current_observations(landed.repartition(7, "source_file").orderBy(F.rand(3)))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, shuffled.collect()))
    assert once.groupBy("location_id", "date").count().where("count > 1").count() == 0


@pytest.fixture(scope="module")
def edge(spark):
    return current_observations(builders.edge_observations(spark)), builders.edge_stations(spark)


def test_district_monthly_report_edges(edge):
    cur, st = edge
    got = {tuple(r) for r in ops.district_monthly_report(cur, st).drop("location_id").collect()}
    assert got == {
        ("Alpha", "2020-03", 10.0, 29.0),
        ("Alpha", "2020-04", 10.0, 30.5),
        ("Beta Town", "2020-04", 0.0, 16.0),
        ("Location_99", "2021-09", 2.0, 26.0),
    }


def test_highest_month_tie_goes_to_earliest(edge):
    cur, _ = edge
    assert [tuple(r) for r in ops.highest_precipitation_month(cur).collect()] == [(2020, 3, 10.0)]


def test_highest_month_needs_positive_total(spark):
    cur = current_observations(
        builders.observations(spark, [dict(location_id=1, date="1/1/2020", precipitation_hours=0.0)])
    )
    assert ops.highest_precipitation_month(cur).count() == 0


def test_top_temperate_order(edge):
    cur, st = edge
    assert [tuple(r) for r in ops.top_temperate_cities(cur, st).collect()] == [
        ("Beta Town", 19.5),
        ("Alpha", 34.0),
    ]


def test_seasons(edge):
    cur, st = edge
    assert [tuple(r) for r in ops.seasonal_evapotranspiration(cur, st).collect()] == [
        ("Alpha", "April-August", 5.5),
        ("Alpha", "September-March", 4.0),
        ("Beta Town", "April-August", 3.0),
        ("Beta Town", "September-March", 1.5),
    ]


def test_radiation_share_counts_missing_in_denominator(edge):
    cur, _ = edge
    assert [tuple(r) for r in ops.high_radiation_share(cur).collect()] == [
        (2020, 3, 0.0),
        (2020, 4, 66.67),
        (2021, 9, 50.0),
    ]


def test_hottest_month_and_week_five(edge):
    cur, _ = edge
    assert [tuple(r) for r in ops.hottest_month_per_year(cur).collect()] == [
        (2020, 3, 33.0),
        (2021, 9, 24.5),
    ]
    assert [tuple(r) for r in ops.hottest_month_weekly_max(cur).collect()] == [
        (2020, 3, 5, 33.0),
        (2021, 9, 1, 30.0),
    ]


def test_hottest_month_tie_goes_to_earliest(spark):
    cur = current_observations(
        builders.observations(
            spark,
            [
                dict(location_id=1, date="2/1/2020", temp_max=30.0),
                dict(location_id=1, date="1/1/2020", temp_max=30.0),
                dict(location_id=1, date="3/1/2020", temp_max=None),
            ],
        )
    )
    assert [tuple(r) for r in ops.hottest_month_per_year(cur).collect()] == [(2020, 1, 30.0)]


def test_extreme_days_are_strict(edge):
    cur, _ = edge
    got = [r.date for r in ops.extreme_weather_days(cur).collect()]
    assert got == [dt.date(2020, 4, 8)]


def test_rounding_is_half_up_on_exact_values(spark):
    # The exact mean of 1.00, 1.01 and 1.01 is 1.00666..., and of 1.00 and 1.01 is 1.005,
    # a half-way case that a floating mean (1.00499999...) would round down.
    cur = current_observations(
        builders.observations(
            spark,
            [
                dict(location_id=1, date="1/1/2020", temp_max=1.0),
                dict(location_id=1, date="1/2/2020", temp_max=1.01),
                dict(location_id=2, date="1/1/2020", temp_max=-1.0),
                dict(location_id=2, date="1/2/2020", temp_max=-1.01),
            ],
        )
    )
    st = builders.stations(spark, [dict(location_id=1, city_name="X"), dict(location_id=2, city_name="Y")])
    assert [tuple(r) for r in ops.top_temperate_cities(cur, st).collect()] == [("Y", -1.01), ("X", 1.01)]


def test_enrich_keeps_unknown_stations(edge):
    cur, st = edge
    out = ops.enrich_observations(cur, st)
    assert out.count() == 6
    row = out.where("location_id = 99").first()
    assert row.city_name is None and row.week_of_month == 1 and row.season == "September-March"


def test_dry_wet_spells(spark):
    def day(d, p):
        return dict(location_id=1, date=d, precipitation_sum=p)

    cur = current_observations(
        builders.observations(
            spark,
            [
                day("1/1/2020", 0.0), day("1/2/2020", 0.0),            # dry run of 2
                day("1/3/2020", 5.0),                                   # wet run of 1
                day("1/4/2020", 0.0), day("1/5/2020", 0.0),            # dry run of 2, later: loses the tie
                day("1/7/2020", 0.0),                                   # a missing day breaks the run
                day("1/8/2020", None), day("1/9/2020", 1.0), day("1/10/2020", 2.0),  # NULL breaks; wet run of 2
                day("12/31/2020", 0.0), day("1/1/2021", 0.0),          # runs stop at the year's end
            ],
        )
    )
    got = {r.year: tuple(r)[2:] for r in ops.station_dry_wet_spells(cur).collect()}
    assert got[2020] == (2, dt.date(2020, 1, 1), 2, dt.date(2020, 1, 9))
    assert got[2021] == (1, dt.date(2021, 1, 1), 0, None)
