"""Text through CSV files, exact ties, interrupted upserts and CSV folders, on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import observations, stations
from weatherlab.models import elastic_net
from weatherlab.models.run import fixed_layout
from weatherlab.operators import climate, dashboard
from weatherlab.operators.current import current_observations
from weatherlab.sources import current_table

NAMES = ["Ostrawen ", "Ostrawen", "Port Bell, North", 'The "Old" Mill', " Pad"]


def day(day_no, **values):
    return dict(location_id=values.pop("location_id", 0), date=f"1/{day_no}/2020", **values)


def test_ties_are_decided_on_exact_sums(spark):
    rows = observations(
        spark,
        [
            dict(location_id=0, date="1/1/2020", temp_max=20.0, precipitation_sum=0.1),
            dict(location_id=1, date="1/1/2020", temp_max=20.4, precipitation_sum=0.3),
            dict(location_id=0, date="2/1/2020", temp_max=20.1),
            dict(location_id=1, date="2/1/2020", temp_max=20.3),
            dict(location_id=0, date="1/2/2020", temp_max=20.2, precipitation_sum=0.2),
        ],
    )
    current = current_observations(rows)
    assert [(r.year, r.month) for r in climate.hottest_month_per_year(current).collect()] == [(2020, 1)]
    assert {r.month for r in climate.hottest_month_weekly_max(current).collect()} == {1}
    summary = dashboard.monthly_summary(current, stations(spark, [dict(location_id=0, city_name="B"), dict(location_id=1, city_name="C")]))
    totals = dashboard.top_precipitation_districts(summary).collect()
    assert [(r.district, r.total_precipitation_mm) for r in totals] == [("B", 0.3), ("C", 0.3)]


def test_upsert_starts_over_after_a_first_write_that_broke_off(spark, tmp_path):
    table = tmp_path / "current"
    (table / "_temporary" / "0").mkdir(parents=True)
    current_table.upsert_current(spark, observations(spark, [day(1, temp_mean=20.0)]), str(table))
    assert current_table.read_current_table(spark, str(table)).count() == 1


def test_upsert_finishes_an_interrupted_copy_first(spark, tmp_path):
    table = str(tmp_path / "current")
    current_table.upsert_current(spark, observations(spark, [day(1, temp_mean=20.0), day(2, temp_mean=21.0)]), table)
    staging = os.path.join(table, "_staging-leftover")
    spark.read.parquet(table).repartition(1).write.partitionBy("year", "month").parquet(staging)
    shutil.rmtree(os.path.join(table, "year=2020"))
    late = observations(spark, [dict(location_id=0, date="1/3/2020", temp_mean=22.0)])
    for _ in range(2):
        current_table.upsert_current(spark, late, table)
        assert sorted(r.temp_mean for r in current_table.read_current_table(spark, table).collect()) == [20.0, 21.0, 22.0]


def test_layout_for_fits_depends_on_the_rows_alone(spark):
    rows = spark.range(200).select(F.col("id").alias("location_id"), F.lit(dt.date(2020, 5, 1)).alias("date"))
    layouts = [fixed_layout(rows.repartition(n)).withColumn("part", F.spark_partition_id()).collect() for n in (2, 8)]
    assert layouts[0] == layouts[1]


def test_a_fit_that_does_not_converge_raises():
    cov = np.array([[1.0, 0.9], [0.9, 1.0]])
    with pytest.raises(ArithmeticError):
        elastic_net.coordinate_descent(cov, np.array([1.0, 0.5]), 0.0, 0.5, max_sweeps=2)
