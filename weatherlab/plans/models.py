"""End-to-end evapotranspiration modelling queries: ``(spark, data_dir) -> DataFrame``.

Queries that need fitted models share one run per Spark application and data
folder: the first such query stores the split rows and fits the three models
under the shared folder; later queries reuse them.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlab.models import elastic_net, training
from weatherlab.models import features as feat
from weatherlab.models.run import EtRun, export_reports, load_run, start_run
from weatherlab.models.scenarios import fill_missing_evapotranspiration as fill
from weatherlab.operators.districts import low_et_days_by_district as by_district
from weatherlab.plans.base import current, stations
from weatherlab.schema import ET_FEATURES, ET_LABEL
from weatherlab.session import work_dir
from weatherlab.sources.tables import read_observations

_RUNS: dict[tuple, EtRun] = {}
_LOCK = threading.Lock()


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.et_feature_rows(current(spark, data_dir, feat.SOURCE_COLUMNS))


def et_run(spark: SparkSession, data_dir: str) -> EtRun:
    """The modelling run for the observations in ``data_dir`` as they are now, fitted on first use."""
    files = read_observations(spark, data_dir).agg(F.max("_metadata.file_modification_time"), F.count("*")).first()
    key = (spark.sparkContext.applicationId, data_dir, *files)
    with _LOCK:
        if key not in _RUNS:
            _RUNS[key] = start_run(spark, feature_rows(spark, data_dir), work_dir(spark, "et-run"))
        return _RUNS[key]


def et_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_rows(spark, data_dir)


def et_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.et_feature_scaling(feature_rows(spark, data_dir))


def low_et_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.low_et_days(feature_rows(spark, data_dir))


def low_et_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.low_et_share(feature_rows(spark, data_dir))


def low_et_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.low_et_profile(feature_rows(spark, data_dir))


def typical_and_pinned_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.typical_and_pinned_conditions(feature_rows(spark, data_dir))


def et_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.et_feature_correlations(feature_rows(spark, data_dir))


def low_et_days_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_district(feature_rows(spark, data_dir), stations(spark, data_dir))


def et_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.split_summary(training.with_split(feature_rows(spark, data_dir)))


def et_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return et_run(spark, data_dir).comparison()


def et_linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.linear_coefficients(spark, et_run(spark, data_dir).models[training.LINEAR])


def et_forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.feature_importance(spark, et_run(spark, data_dir).models[training.FOREST])


def et_boosted_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.feature_importance(spark, et_run(spark, data_dir).models[training.BOOSTED])


def et_baseline_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    return et_run(spark, data_dir).baseline()


def et_what_if_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return et_run(spark, data_dir).what_if()


def et_valid_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return et_run(spark, data_dir).valid_combinations()


def et_valid_combination_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return et_run(spark, data_dir).valid_combination_profile()


def et_recommended_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return et_run(spark, data_dir).recommended()


def et_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return et_run(spark, data_dir).summary()


def et_scenario_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    run = et_run(spark, data_dir)
    return export_reports(run, os.path.join(run.folder, "reports"))


def fill_missing_evapotranspiration(spark: SparkSession, data_dir: str, run_folder: str | None = None) -> DataFrame:
    """The May record completed by the best saved model of ``run_folder``, by default that of :func:`et_run`."""
    saved = load_run(spark, run_folder or et_run(spark, data_dir).folder)
    return fill(feat.rows_to_predict(current(spark, data_dir, feat.SOURCE_COLUMNS)), saved.best)


def et_elastic_net_full_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact elastic-net fit on all standardized May rows (see ``models.elastic_net``)."""
    w, b = elastic_net.fit_standardized(feature_rows(spark, data_dir), ET_FEATURES, ET_LABEL)
    out = [(c, float(v)) for c, v in zip(ET_FEATURES, w)] + [("Intercept", b)]
    return spark.createDataFrame(out, "feature string, coefficient double")
