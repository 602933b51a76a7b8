"""One modelling run: split, fit the three regressors, score, and derive the scenarios.

The feature rows and their training/validation flag are written once to the
run's folder in the shared storage and read back, which cuts the lineage:
every model fit and report starts from stored rows, so a lost executor costs
a re-read, not a recomputation of the deduplication. The fitted pipelines are
saved beside them, so scenario jobs can load them without refitting.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherlab.models import features as feat
from weatherlab.models import scenarios as scen
from weatherlab.models import training
from weatherlab.schema import ET_PINNED_FEATURES
from weatherlab.sources.files import write_csv


@dataclass
class EtRun:
    """Stored inputs, fitted models and validation scores of one run."""

    spark: SparkSession
    folder: str
    rows: DataFrame
    models: dict[str, PipelineModel]
    scores: dict[str, tuple[float, float, float]]
    threshold: float = feat.TARGET_ET_MM
    _pinned: dict | None = field(default=None, repr=False)
    _pinned_known: bool = field(default=False, repr=False)

    @property
    def features(self) -> DataFrame:
        return self.rows.drop("is_training")

    @property
    def training(self) -> DataFrame:
        return self.rows.where(F.col("is_training"))

    @property
    def validation(self) -> DataFrame:
        return self.rows.where(~F.col("is_training"))

    @property
    def best_name(self) -> str:
        return training.best_model_name(self.scores)

    @property
    def best(self) -> PipelineModel:
        return self.models[self.best_name]

    @property
    def pinned(self) -> dict | None:
        if not self._pinned_known:
            self._pinned = scen.pinned_values(self.features, self.threshold)
            self._pinned_known = True
        return self._pinned

    def comparison(self) -> DataFrame:
        return training.comparison_frame(self.spark, self.scores)

    def split_summary(self) -> DataFrame:
        return training.split_summary(self.rows)

    def what_if(self) -> DataFrame:
        return scen.what_if_predictions(self.features, self.best, self.pinned)

    def baseline(self) -> DataFrame:
        return scen.baseline_scenario(self.features, self.best, self.threshold)

    def valid_combinations(self) -> DataFrame:
        return scen.valid_combinations(self.what_if(), self.threshold)

    def valid_combination_profile(self) -> DataFrame:
        return scen.valid_combination_profile(self.what_if(), self.threshold)

    def recommended(self) -> DataFrame:
        best = self.best_name
        return scen.recommended_conditions(
            self.what_if(), self.best, self.pinned, best, self.scores[best][1], self.threshold
        )

    def summary(self) -> DataFrame:
        return run_summary(self)


#: Training rows are dealt into so many partitions on any cluster; raise it with the number of rows.
FIT_PARTITIONS = 16


def fixed_layout(df: DataFrame, partitions: int = FIT_PARTITIONS) -> DataFrame:
    """The same rows in the same partitions and order, however they were stored.

    Trees draw their samples by partition, so the layout decides which model
    comes out; a hash of station and day makes it depend on the rows alone.
    """
    return df.repartition(partitions, "location_id", "date").sortWithinPartitions("location_id", "date")


def start_run(spark: SparkSession, feature_rows: DataFrame, folder: str) -> EtRun:
    """Store the split feature rows under ``folder``, fit and save the three models,
    and score them on the validation rows."""
    rows_path = os.path.join(folder, "feature_rows")
    training.with_split(feature_rows).write.mode("overwrite").parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    train = fixed_layout(rows.where(F.col("is_training")).drop("is_training"))
    valid = rows.where(~F.col("is_training")).drop("is_training")
    train.persist()
    try:
        models = {name: fit(train) for name, fit in training.FITTERS.items()}
    finally:
        train.unpersist()
    scores = {}
    for name, model in models.items():
        model.write().overwrite().save(os.path.join(folder, "models", name.replace(" ", "_")))
        m = training.regression_metrics(model.transform(valid)).first()
        scores[name] = (m["rmse"], m["r2"], m["mae"])
    training.comparison_frame(spark, scores).write.mode("overwrite").parquet(os.path.join(folder, "scores"))
    return EtRun(spark, folder, rows, models, scores)


def load_run(spark: SparkSession, folder: str) -> EtRun:
    """Reopen a stored run: its rows, saved models and validation scores. Nothing is fitted or scored again."""
    rows = spark.read.parquet(os.path.join(folder, "feature_rows"))
    scores = {r.model: (r.rmse, r.r2, r.mae) for r in spark.read.parquet(os.path.join(folder, "scores")).collect()}
    models = {name: PipelineModel.load(os.path.join(folder, "models", name.replace(" ", "_"))) for name in scores}
    return EtRun(spark, folder, rows, models, scores)


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("result", T.StringType()),
    ]
)


def run_summary(run: EtRun) -> DataFrame:
    """Seven-row audit: feature and low-ET counts, pinned values, the best model,
    valid combinations, and the baseline and recommendation verdicts as sentences."""
    t = run.threshold
    counts = run.features.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(feat.below_target(t)).alias("low")
    ).first()
    pinned = run.pinned
    best = run.best_name
    base = run.baseline().first()
    rec = run.recommended().first()
    what_if_total = run.what_if().count() if pinned is not None else 0
    valid = rec["valid"] if rec is not None else 0
    share = (100.0 * valid / what_if_total) if what_if_total else 0.0
    if pinned is None:
        pins = "no observed day below the target, nothing to pin"
    else:
        pins = ", ".join(f"{c} = {pinned[c]:.2f}" for c in ET_PINNED_FEATURES)
    if base is None:
        baseline = "No baseline: no observed day is below the target."
    else:
        verb = "meets" if base["achieved"] else "does not meet"
        baseline = f"The baseline point predicts {base['prediction']:.4f} mm and {verb} the {t} mm target."
    if rec is None:
        recommendation = "No recommendation: no what-if combination is below the target."
    else:
        verb = "keep" if rec["status"] == scen.ACHIEVED else "do not keep"
        recommendation = (
            f"The recommended conditions predict {rec['prediction']:.4f} mm and {verb} "
            f"evapotranspiration below {t} mm ({rec['status']})."
        )
    rows = [
        (1, "May feature rows with all five features and the label", f"{counts['rows']} rows"),
        (2, f"Observed days with evapotranspiration below {t} mm", f"{counts['low']} rows"),
        (3, "Pinned temperature and radiation: means over the low days", pins),
        (4, "Best model by validation R²", f"{best} (R² {run.scores[best][1]:.4f})"),
        (5, "What-if rows predicted below the target", f"{valid} of {what_if_total} ({share:.2f}%)"),
        (6, "Baseline verdict", baseline),
        (7, "Recommendation verdict", recommendation),
    ]
    return run.spark.createDataFrame(rows, SUMMARY_SCHEMA)


def report_tables(run: EtRun) -> dict[str, DataFrame]:
    """The ten result tables of a run, by file name."""
    spark = run.spark
    return {
        "model_performance_comparison": run.comparison(),
        "feature_correlations": feat.et_feature_correlations(run.features),
        "linear_regression_coefficients": training.linear_coefficients(spark, run.models[training.LINEAR]),
        "random_forest_feature_importance": training.feature_importance(spark, run.models[training.FOREST]),
        "fixed_values_for_prediction": feat.typical_and_pinned_conditions(run.features, run.threshold),
        "low_et_statistics": run.valid_combination_profile(),
        "valid_combinations": run.valid_combinations(),
        "final_prediction": run.recommended(),
        "train_test_split_info": run.split_summary(),
        "methodology_summary": run.summary(),
    }


# Report tables whose size grows with the data; written by all tasks, not as one file.
UNBOUNDED_REPORTS = {"valid_combinations"}


def export_reports(run: EtRun, folder: str) -> DataFrame:
    """Write the ten tables as CSV files with headers, one folder per table. The
    small summary tables are one file each; the valid combinations, which grow
    with the data, are written in parallel. Returns report, path and row count."""
    out = []
    for name, df in report_tables(run).items():
        path = os.path.join(folder, name)
        write_csv(df, path, single_file=name not in UNBOUNDED_REPORTS)
        out.append((name, path, run.spark.read.option("header", True).csv(path).count()))
    return run.spark.createDataFrame(out, "report string, path string, rows bigint")
