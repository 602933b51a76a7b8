"""What-if scenarios: which free conditions keep evapotranspiration below the target.

Temperature and radiation are *pinned* to their means on observed low-ET
days; precipitation hours, sunshine and wind stay *free*. Every feature row
is rescored by the best model with the pinned values, and the rows predicted
below the target are the valid combinations. Scoring is a distributed
``model.transform``; only single-row aggregates (pinned values, means, counts)
reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlab.models.features import TARGET_ET_MM, below_target
from weatherlab.schema import ET_FEATURES, ET_FREE_FEATURES, ET_LABEL, ET_PINNED_FEATURES

ACHIEVED = "TARGET ACHIEVED"
NOT_MET = "TARGET NOT MET"


def pinned_values(features: DataFrame, threshold: float = TARGET_ET_MM) -> dict[str, float] | None:
    """Means of the pinned features over low-ET rows; None when no row is below the target."""
    row = features.agg(
        *[F.avg(F.when(below_target(threshold), F.col(c))).alias(c) for c in ET_PINNED_FEATURES],
        F.count_if(below_target(threshold)).alias("_low"),
    ).first()
    if not row["_low"]:
        return None
    return {c: row[c] for c in ET_PINNED_FEATURES}


def baseline_scenario(features: DataFrame, model: Transformer, threshold: float = TARGET_ET_MM) -> DataFrame:
    """One point: free features at their low-ET means, pinned features at their overall
    means, scored by ``model``. No row when no row is below the target."""
    low = below_target(threshold)
    point = features.agg(
        *[F.avg(F.when(low, F.col(c))).alias(c) for c in ET_FREE_FEATURES],
        *[F.avg(c).alias(c) for c in ET_PINNED_FEATURES],
        F.count_if(low).alias("_low"),
    ).where(F.col("_low") > 0)
    scored = model.transform(point.select(*ET_FEATURES))
    return scored.select(*ET_FEATURES, "prediction", (F.col("prediction") < threshold).alias("achieved"))


def fill_missing_evapotranspiration(rows: DataFrame, model: Transformer) -> DataFrame:
    """Observed evapotranspiration, the model's value, and the observed one completed by the model's.

    ``rows`` has the five features, none of them NULL (see ``features.rows_to_predict``).
    """
    return model.transform(rows).select(
        "location_id",
        "date",
        ET_LABEL,
        F.col("prediction").alias(f"predicted_{ET_LABEL}"),
        F.coalesce(ET_LABEL, "prediction").alias(f"filled_{ET_LABEL}"),
    )


def what_if_predictions(
    features: DataFrame, model: Transformer, pinned: dict[str, float] | None
) -> DataFrame:
    """Every feature row rescored with the pinned features replaced; empty without pins."""
    rows = features.select("location_id", "date", *ET_FEATURES)
    if pinned is None:
        rows = rows.where(F.lit(False))
    else:
        rows = rows.withColumns({c: F.lit(float(v)) for c, v in pinned.items()})
    return model.transform(rows).select("location_id", "date", *ET_FEATURES, "prediction")


def valid_combinations(what_if: DataFrame, threshold: float = TARGET_ET_MM) -> DataFrame:
    """What-if rows predicted below the target, duplicates kept, rounded half up to 4 dp."""
    return what_if.where(below_target(threshold, "prediction")).select(
        "location_id",
        "date",
        *[F.round(c, 4).alias(c) for c in ET_FREE_FEATURES],
        F.round("prediction", 4).alias("predicted_et"),
    )


def valid_combination_profile(what_if: DataFrame, threshold: float = TARGET_ET_MM) -> DataFrame:
    """Mean, Std Dev (sample), Min and Max of the unrounded valid combinations."""
    valid = what_if.where(below_target(threshold, "prediction")).withColumnRenamed("prediction", "predicted_et")
    cols = [*ET_FREE_FEATURES, "predicted_et"]
    stats = {
        "Mean": F.avg,
        "Std Dev": F.stddev_samp,
        "Min": F.min,
        "Max": F.max,
    }
    agg = valid.agg(
        *[fn(c).alias(f"{name}__{c}") for name, fn in stats.items() for c in cols],
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") > 0)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("metric"),
                *[
                    (F.lit(None).cast("double") if (name == "Std Dev" and c == "predicted_et") else F.col(f"{name}__{c}")).alias(c)
                    for c in cols
                ],
            )
            for name in stats
        ]
    )
    return agg.select(F.inline(rows))


def recommended_conditions(
    what_if: DataFrame,
    model: Transformer,
    pinned: dict[str, float] | None,
    model_name: str,
    model_r2: float,
    threshold: float = TARGET_ET_MM,
) -> DataFrame:
    """The mean valid free conditions with the pinned values, checked by ``model``.

    One aggregation gives the means, the valid and total counts; no row when
    there is no valid combination.
    """
    valid = below_target(threshold, "prediction")
    point = what_if.agg(
        *[F.avg(F.when(valid, F.col(c))).alias(c) for c in ET_FREE_FEATURES],
        F.count_if(valid).alias("valid"),
        F.count(F.lit(1)).alias("total"),
    ).where(F.col("valid") > 0)
    pins = pinned or {c: None for c in ET_PINNED_FEATURES}
    point = point.withColumns({c: F.lit(v).cast("double") for c, v in pins.items()})
    scored = model.transform(point)
    return scored.select(
        *ET_FEATURES,
        "prediction",
        F.when(F.col("prediction") < threshold, F.lit(ACHIEVED)).otherwise(F.lit(NOT_MET)).alias("status"),
        F.lit(model_name).alias("model"),
        F.lit(model_r2).cast("double").alias("r2"),
        "valid",
        "total",
        (F.col("valid") * 100.0 / F.col("total")).alias("success_rate"),
    )
