"""Ordered input features for each model."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from wardwatch.functions.grading import GRADED_VITALS

STATUS_FEATURES = (*GRADED_VITALS, "fall_detected")
ANOMALY_FEATURES = (*GRADED_VITALS, "skin_temperature", "battery_level")
RISK_FEATURES = (*ANOMALY_FEATURES, "fall_detected")
LAG_FEATURES = ("hr_lag_1", "hr_lag_2", "hr_lag_3", "hr_lag_4", "hr_lag_5")


def input_array(
    features: Sequence[str], fill_values: Mapping[str, float] | None = None
) -> Column:
    """Assemble the feature columns into an array of doubles.

    True is cast to 1. Nulls are imputed from `fill_values`, defaulting to 0.
    """
    defaults = fill_values or {}
    feature_exprs = (
        f"coalesce(double({name}), {defaults.get(name, 0)}D)" for name in features
    )
    return expr(f"array({', '.join(feature_exprs)})")


def build_serving_inputs(readings_df: DataFrame) -> DataFrame:
    """Build each model's feature array per reading. All five lags use the current heart rate."""
    lags = input_array(["heart_rate"] * len(LAG_FEATURES))
    return readings_df.select(
        "patient_id",
        "reading_time",
        input_array(STATUS_FEATURES).alias("status_features"),
        input_array(ANOMALY_FEATURES).alias("anomaly_features"),
        input_array(RISK_FEATURES).alias("risk_features"),
        when(col("heart_rate").isNotNull(), lags).alias("forecast_features"),
    )
