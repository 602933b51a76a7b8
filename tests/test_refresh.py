"""Refreshing the monthly summary batch by batch, and completing the May record by saved models."""

from __future__ import annotations

from tests.compare import assert_same_rows
from weatherlab.models import features
from weatherlab.operators.dashboard import MONTHLY_SUMMARY_SQL
from weatherlab.plans import models, refresh
from weatherlab.plans.base import current
from weatherlab.sources.tables import read_observations, read_stations


def test_refresh_returns_the_touched_months_and_keeps_the_summary_whole(spark, sf001, duck001, tmp_path):
    out = str(tmp_path)
    changed = refresh.incremental_monthly_refresh(spark, sf001, out_dir=out)
    assert_same_rows(changed, duck001.sql(refresh.INCREMENTAL_MONTHLY_REFRESH_SQL).df(), digits=7)
    whole = duck001.sql(MONTHLY_SUMMARY_SQL).df()
    assert_same_rows(refresh.read_monthly_summary(spark, out), whole, digits=7)
    again = read_observations(spark, sf001).where("ingested_at >= '2024-06-01'")
    refresh.refresh_monthly_summary(spark, again, read_stations(spark, sf001), out)
    assert_same_rows(refresh.read_monthly_summary(spark, out), whole, digits=7)
    assert refresh.refresh_monthly_summary(spark, again.limit(0), read_stations(spark, sf001), out).count() == 0


def test_missing_evapotranspiration_is_filled_by_the_saved_model(spark, sf0001):
    rows = models.fill_missing_evapotranspiration(spark, sf0001).collect()
    observed = {(r.location_id, r.date) for r in rows if r.evapotranspiration is not None}
    assert observed == {(r.location_id, r.date) for r in models.feature_rows(spark, sf0001).collect()}
    assert len(rows) == features.rows_to_predict(current(spark, sf0001, features.SOURCE_COLUMNS)).count()
    for r in rows:
        assert r.predicted_evapotranspiration is not None
        assert r.filled_evapotranspiration == (r.predicted_evapotranspiration if r.evapotranspiration is None else r.evapotranspiration)
