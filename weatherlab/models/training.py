"""Fitting and scoring the evapotranspiration regressors with Spark MLlib.

Each model is a ``Pipeline`` of ``VectorAssembler`` -> ``StandardScaler``
(centred, unit sample standard deviation, fitted on training rows only) ->
regressor, so scoring raw feature rows applies the same scaling. Training is
distributed by MLlib; only fitted parameters and single-row metric aggregates
reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherlab.schema import ET_FEATURES, ET_LABEL

TRAINING_SHARE = 0.8
SPLIT_SEED = 42
_BUCKETS = 1_000_000

LINEAR = "Linear Regression"
FOREST = "Random Forest"
BOOSTED = "Gradient Boosted Trees"
MODEL_ORDER = [LINEAR, FOREST, BOOSTED]


def split_flag(share: float = TRAINING_SHARE, seed: int = SPLIT_SEED) -> F.Column:
    """True for training rows: a hash of (location_id, date) decides, so the same input
    gives the same split whatever its partitioning or row order."""
    bucket = F.pmod(F.xxhash64("location_id", "date", F.lit(seed)), F.lit(_BUCKETS))
    return bucket < F.lit(int(share * _BUCKETS))


def with_split(features: DataFrame, share: float = TRAINING_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    return features.withColumn("is_training", split_flag(share, seed))


def split_summary(split: DataFrame) -> DataFrame:
    """Training, validation and total record counts with shares at one decimal."""
    agg = split.agg(
        F.count_if(F.col("is_training")).alias("train"),
        F.count_if(~F.col("is_training")).alias("valid"),
        F.count(F.lit(1)).alias("total"),
    )

    def share(c: str) -> F.Column:
        return F.round(F.try_divide(F.col(c) * 100.0, F.col("total")), 1)

    rows = F.array(
        F.struct(F.lit("Training Set").alias("dataset"), F.col("train").alias("records"), share("train").alias("percentage")),
        F.struct(F.lit("Validation Set").alias("dataset"), F.col("valid").alias("records"), share("valid").alias("percentage")),
        F.struct(F.lit("Total").alias("dataset"), F.col("total").alias("records"), share("total").alias("percentage")),
    )
    return agg.select(F.inline(rows))


def _pipeline(regressor) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=ET_FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            regressor,
        ]
    )


def fit_linear(train: DataFrame) -> PipelineModel:
    """Elastic net: 100 iterations, regularization 0.01, L1 ratio 0.5."""
    lr = LinearRegression(
        featuresCol="features", labelCol=ET_LABEL, maxIter=100, regParam=0.01, elasticNetParam=0.5
    )
    return _pipeline(lr).fit(train)


def fit_random_forest(train: DataFrame) -> PipelineModel:
    """100 trees of depth 10, seed 42.

    Deep trees split many nodes per level: caching node ids and a larger node
    group per pass cut the passes over the data without changing the model's
    parameters.
    """
    rf = RandomForestRegressor(
        featuresCol="features",
        labelCol=ET_LABEL,
        numTrees=100,
        maxDepth=10,
        seed=42,
        cacheNodeIds=True,
        maxMemoryInMB=1024,
    )
    return _pipeline(rf).fit(train)


def fit_gbt(train: DataFrame) -> PipelineModel:
    """Gradient-boosted trees: 100 iterations of depth 5, seed 42."""
    gbt = GBTRegressor(featuresCol="features", labelCol=ET_LABEL, maxIter=100, maxDepth=5, seed=42)
    return _pipeline(gbt).fit(train)


FITTERS = {LINEAR: fit_linear, FOREST: fit_random_forest, BOOSTED: fit_gbt}


def regression_metrics(scored: DataFrame, label: str = ET_LABEL, prediction: str = "prediction") -> DataFrame:
    """RMSE, R² (1 - SSE / total sum of squares about the mean) and MAE in one aggregation."""
    err = F.col(label) - F.col(prediction)
    agg = scored.agg(
        F.sum(err * err).alias("_sse"),
        F.sum(F.abs(err)).alias("_sae"),
        F.count(F.lit(1)).alias("_n"),
        F.var_pop(label).alias("_var"),
    )
    return agg.select(
        F.sqrt(F.try_divide(F.col("_sse"), F.col("_n"))).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_var") * F.col("_n"))).alias("r2"),
        F.try_divide(F.col("_sae"), F.col("_n")).alias("mae"),
    )


COMPARISON_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("is_best", T.BooleanType()),
    ]
)


def best_model_name(scores: dict[str, tuple[float, float, float]]) -> str:
    """Highest R²; ties go to the earlier model in MODEL_ORDER."""
    ranked = [m for m in MODEL_ORDER if m in scores]
    return max(ranked, key=lambda m: (scores[m][1] if scores[m][1] is not None else float("-inf"), -ranked.index(m)))


def comparison_frame(spark: SparkSession, scores: dict[str, tuple[float, float, float]]) -> DataFrame:
    """One row per model with its validation scores and the best-model flag."""
    best = best_model_name(scores)
    rows = [(m, *scores[m], m == best) for m in MODEL_ORDER if m in scores]
    return spark.createDataFrame(rows, COMPARISON_SCHEMA)


def linear_coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Standardized coefficients with their effect, then the intercept."""
    lr = model.stages[-1]
    rows = [
        (f, float(c), "Increases ET" if c > 0 else "Decreases ET")
        for f, c in zip(ET_FEATURES, lr.coefficients.toArray())
    ]
    rows.append(("Intercept", float(lr.intercept), "-"))
    return spark.createDataFrame(rows, "feature string, coefficient double, impact string")


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Importances of a tree model's features, largest first."""
    imp = model.stages[-1].featureImportances.toArray()
    rows = [(f, float(v)) for f, v in zip(ET_FEATURES, imp)]
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(F.desc("importance"), "feature")
