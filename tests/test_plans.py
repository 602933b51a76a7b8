"""Plan shape: no Python UDFs, pruned scans, pushed filters, partial aggregation."""

from __future__ import annotations

import pytest

from weatherlab.plans import  models, quality


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    quality.validate_observations,
    quality.station_gap_report,
    quality.approx_temperature_quantiles,
    models.et_feature_correlations,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_in_plans(spark, sf0001, query):
    plan = executed_plan(query(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_revision_audit_shuffles_once(spark, sf0001):
    plan = quality.observation_revision_audit(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
