"""Evapotranspiration modelling: DuckDB SQL for the inputs, laws for the fitted parts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from weatherlab.models import elastic_net, scenarios, training
from weatherlab.models import features as feat
from weatherlab.models.run import export_reports, start_run
from weatherlab.plans import models as plans
from weatherlab.schema import ET_FEATURES, ET_LABEL

ORACLE_CASES = [
    (plans.et_feature_rows, feat.ET_FEATURE_ROWS_SQL),
    (plans.low_et_days, feat.LOW_ET_DAYS_SQL),
    (plans.low_et_share, feat.LOW_ET_SHARE_SQL),
    (plans.low_et_profile, feat.LOW_ET_PROFILE_SQL),
    (plans.typical_and_pinned_conditions, feat.TYPICAL_AND_PINNED_CONDITIONS_SQL),
    (plans.et_feature_correlations, feat.ET_FEATURE_CORRELATIONS_SQL),
    (plans.et_feature_scaling, feat.ET_FEATURE_SCALING_SQL),
    (plans.low_et_days_by_district, feat.LOW_ET_DAYS_BY_DISTRICT_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_duckdb_sql(spark, sf001, duck001, query, sql):
    assert_same_rows(query(spark, sf001), duck001.sql(sql).df())


def test_split_is_complete_disjoint_and_partition_free(spark, sf001):
    rows = plans.feature_rows(spark, sf001)
    a = training.with_split(rows)
    b = training.with_split(rows.repartition(7).orderBy(F.rand(1)))
    key = ["location_id", "date"]
    assert a.select(*key, "is_training").exceptAll(b.select(*key, "is_training")).count() == 0
    summary = {r.dataset: r for r in training.split_summary(a).collect()}
    total = rows.count()
    assert summary["Total"].records == total and summary["Total"].percentage == 100.0
    assert summary["Training Set"].records + summary["Validation Set"].records == total
    assert abs(summary["Training Set"].percentage - 80) <= 2


def test_metrics_equal_regression_evaluator(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 1.0), (3.0, 3.5), (4.0, 4.0), (5.0, 2.0)], "evapotranspiration double, prediction double")
    m = training.regression_metrics(df).first()
    for name in ("rmse", "r2", "mae"):
        expected = RegressionEvaluator(labelCol=ET_LABEL, metricName=name).evaluate(df)
        assert m[name] == pytest.approx(expected, rel=1e-12)


def test_best_model_ties_go_to_the_earlier_model():
    scores = {training.LINEAR: (1.0, 0.9, 0.5), training.FOREST: (1.0, 0.9, 0.5), training.BOOSTED: (1.0, 0.8, 0.5)}
    assert training.best_model_name(scores) == training.LINEAR


@pytest.fixture(scope="module")
def run(spark, sf001):
    folder = tempfile.mkdtemp(prefix="et-run-")
    return start_run(spark, plans.feature_rows(spark, sf001), folder)


def test_model_comparison_laws(run):
    rows = run.comparison().collect()
    assert [r.model for r in rows] == training.MODEL_ORDER
    assert sum(r.is_best for r in rows) == 1
    for r in rows:
        assert 0 <= r.mae <= r.rmse and r.r2 <= 1
        assert r.r2 >= 0.8


def test_importances_and_coefficients(spark, run):
    for name in (training.FOREST, training.BOOSTED):
        imp = training.feature_importance(spark, run.models[name]).collect()
        assert len(imp) == 5 and all(r.importance >= 0 for r in imp)
        assert sum(r.importance for r in imp) == pytest.approx(1.0, abs=1e-9)
        assert [r.importance for r in imp] == sorted((r.importance for r in imp), reverse=True)
    coef = training.linear_coefficients(spark, run.models[training.LINEAR]).collect()
    assert [r.feature for r in coef] == [*ET_FEATURES, "Intercept"]
    for r in coef[:-1]:
        assert r.impact == ("Increases ET" if r.coefficient > 0 else "Decreases ET")


def test_scenarios_agree(run):
    what_if = run.what_if()
    pinned = run.pinned
    assert pinned is not None
    assert what_if.where(
        (F.col("temp_mean") != pinned["temp_mean"]) | (F.col("shortwave_radiation") != pinned["shortwave_radiation"])
    ).count() == 0
    valid = run.valid_combinations().collect()
    assert all(r.predicted_et <= 1.5 for r in valid)
    profile = {r.metric: r for r in run.valid_combination_profile().collect()}
    rec = run.recommended().first()
    if valid:
        assert profile["Std Dev"].predicted_et is None
        assert rec.valid == len(valid) and rec.total == what_if.count()
        assert rec.precipitation_hours == pytest.approx(profile["Mean"].precipitation_hours)
    assert run.summary().count() == 7


def test_report_export_writes_ten_tables(run):
    out = export_reports(run, os.path.join(run.folder, "reports-test")).collect()
    assert len(out) == 10
    assert all(os.listdir(r.path) for r in out)


def fixed_scorer():
    """A fixed formula in place of a fitted model, so scenario results are checkable."""
    return SQLTransformer(
        statement="SELECT *, 0.1 * shortwave_radiation + 0.02 * temp_mean - 0.03 * precipitation_hours "
        "+ 0.05 * sunshine_hours + 0.01 * wind_speed AS prediction FROM __THIS__"
    )


def test_scenarios_with_fixed_scorer(spark, sf001, duck001):
    rows = plans.feature_rows(spark, sf001)
    pinned = scenarios.pinned_values(rows)
    what_if = scenarios.what_if_predictions(rows, fixed_scorer(), pinned)
    formula = (
        "0.1 * p_rad + 0.02 * p_temp - 0.03 * precipitation_hours + 0.05 * sunshine_hours + 0.01 * wind_speed"
    )
    sql = feat.on_features(
        f"""SELECT location_id, date, round(precipitation_hours, 4) AS precipitation_hours,
        round(sunshine_hours, 4) AS sunshine_hours, round(wind_speed, 4) AS wind_speed,
        round({formula}, 4) AS predicted_et
        FROM features, (SELECT avg(temp_mean) AS p_temp, avg(shortwave_radiation) AS p_rad
                        FROM features WHERE evapotranspiration < 1.5)
        WHERE {formula} < 1.5"""
    )
    got = scenarios.valid_combinations(what_if, threshold=1.5)
    assert_same_rows(got, duck001.sql(sql).df(), digits=6)
    base = scenarios.baseline_scenario(rows, fixed_scorer()).first()
    assert base.prediction == pytest.approx(
        0.1 * base.shortwave_radiation + 0.02 * base.temp_mean - 0.03 * base.precipitation_hours
        + 0.05 * base.sunshine_hours + 0.01 * base.wind_speed
    )


def test_no_low_rows_gives_empty_scenarios(spark):
    rows = spark.createDataFrame(
        [(1, dt.date(2020, 5, 1), 1.0, 2.0, 3.0, 30.0, 20.0, 4.0), (1, dt.date(2020, 5, 2), 2.0, 2.0, 3.0, 30.0, 21.0, 5.0)],
        "location_id bigint, date date, precipitation_hours double, sunshine_hours double, wind_speed double, "
        "temp_mean double, shortwave_radiation double, evapotranspiration double",
    )
    pinned = scenarios.pinned_values(rows)
    assert pinned is None
    what_if = scenarios.what_if_predictions(rows, fixed_scorer(), pinned)
    assert what_if.count() == 0
    assert scenarios.baseline_scenario(rows, fixed_scorer()).count() == 0
    assert scenarios.valid_combination_profile(what_if).count() == 0
    assert scenarios.recommended_conditions(what_if, fixed_scorer(), pinned, "x", 0.9).count() == 0
    assert feat.low_et_profile(rows).count() == 0
    corr = {r.feature: r for r in feat.et_feature_correlations(rows).collect()}
    assert corr["sunshine_hours"].correlation is None and corr["sunshine_hours"].strength is None


def test_elastic_net_full_fit_is_optimal(spark, sf001):
    out = {r.feature: r.coefficient for r in plans.et_elastic_net_full_fit(spark, sf001).collect()}
    rows = plans.feature_rows(spark, sf001)
    scaled = feat.et_feature_scaling(rows).join(rows.select("location_id", "date", ET_LABEL), ["location_id", "date"])
    data = np.array(scaled.select(*[f"z_{c}" for c in ET_FEATURES], ET_LABEL).collect(), dtype=float)
    z, y = data[:, :-1], data[:, -1]
    w = np.array([out[c] for c in ET_FEATURES])
    b = out["Intercept"]
    best = elastic_net.objective(z, y, w, b)
    rng = np.random.default_rng(0)
    for _ in range(200):
        step = rng.normal(scale=1e-3, size=6)
        assert elastic_net.objective(z, y, w + step[:5], b + step[5]) >= best - 1e-12
    # Optimality conditions of the penalized least squares.
    grad = -(z.T @ (y - b - z @ w)) / len(y) + 0.01 * 0.5 * w
    for j in range(5):
        if abs(w[j]) > 1e-12:
            assert abs(grad[j] + 0.01 * 0.5 * np.sign(w[j])) < 1e-9
        else:
            assert abs(grad[j]) <= 0.005 + 1e-9


def test_feature_scaling_laws(spark, sf001):
    scaled = plans.et_feature_scaling(spark, sf001)
    stats = scaled.agg(
        *[F.avg(f"z_{c}").alias(f"m_{c}") for c in ET_FEATURES],
        *[F.stddev_samp(f"z_{c}").alias(f"s_{c}") for c in ET_FEATURES],
    ).first()
    for c in ET_FEATURES:
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert stats[f"s_{c}"] == pytest.approx(1.0, abs=1e-9)


def test_constant_feature_scales_to_zero_and_empty_share_is_null(spark):
    rows = spark.createDataFrame(
        [(1, dt.date(2020, 5, d), 3.0, 2.0, 3.0, 30.0, 20.0 + d, 4.0) for d in (1, 2, 3)],
        "location_id bigint, date date, precipitation_hours double, sunshine_hours double, wind_speed double, "
        "temp_mean double, shortwave_radiation double, evapotranspiration double",
    )
    z = feat.et_feature_scaling(rows).collect()
    assert {r.z_precipitation_hours for r in z} == {0.0}
    assert [round(r.z_shortwave_radiation, 9) for r in sorted(z, key=lambda r: r.date)] == [-1.0, 0.0, 1.0]
    share = feat.low_et_share(rows.where(F.lit(False))).first()
    assert (share.matching, share.total, share.percentage) == (0, 0, None)
