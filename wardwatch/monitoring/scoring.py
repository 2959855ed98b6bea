"""Score readings for status, risk, anomaly and forecast using models or rules, then add alerts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from wardwatch.functions import grading
from wardwatch.functions.alerts import alert_message, with_alert
from wardwatch.functions.values import clip
from wardwatch.ml import features
from wardwatch.ml.registry import NO_MODELS, Models

SCORE_COLUMNS = (
    "rule_status",
    "predicted_status",
    "risk_score",
    "risk_level",
    "is_anomaly",
    "anomaly_score",
    "anomaly_type",
    "predicted_next_heart_rate",
    "alert_type",
    "alert_severity",
    "alert_message",
    "model_version",
    "forecast_method",
)


def with_rule_status(readings: DataFrame) -> DataFrame:
    """Add `rule_status` and its corresponding `risk_score`, based on the serving thresholds."""
    grade = col("_grade")
    rule_cols = {
        "rule_status": grading.grade_to_status(grade),
        "risk_score": grading.grade_to_risk_score(grade),
    }
    return (
        readings.withColumn("_grade", grading.serving_grade())
        .withColumns(rule_cols)
        .drop("_grade")
    )


def score(readings: DataFrame, models: Models = NO_MODELS) -> DataFrame:
    """Add `SCORE_COLUMNS`, falling back to a rule for each missing model.

    A reading's scores depend only on its own values and the models.
    """
    rule_scored = with_rule_status(readings).withColumns(
        {
            "predicted_status": col("rule_status"),
            "anomaly_score": lit(0.0),
            "predicted_next_heart_rate": grading.rule_forecast(),
            "forecast_method": lit("fallback"),
            "model_version": lit(models.version),
        }
    )
    scored = _with_predictions(rule_scored, models).withColumns(
        {
            "risk_level": grading.risk_level(),
            "is_anomaly": expr("anomaly_score < 0"),
            "anomaly_type": expr("IF(anomaly_score < 0, 'SENSOR_ANOMALY', 'NONE')"),
        }
    )
    return with_alert(scored).withColumn("alert_message", alert_message())


def _with_predictions(df: DataFrame, models: Models) -> DataFrame:
    assemble_features = partial(features.input_array, fill_values=models.fill_values)
    if model := models.status_classifier:
        df = model.predict(df, assemble_features(model.features), "predicted_status")
    if model := models.risk_regressor:
        df = model.predict(df, assemble_features(model.features), "risk_score")
        df = df.withColumn("risk_score", clip(col("risk_score"), 0.0, 100.0))
    if model := models.anomaly_detector:
        df = model.predict(df, assemble_features(model.features), "anomaly_score")
    if model := models.heart_rate_forecaster:
        current_rate_as_lags = assemble_features(["heart_rate"] * len(model.features))
        has_rate = col("heart_rate").isNotNull()
        df = model.predict(df, current_rate_as_lags, "_rate").withColumns(
            {
                "predicted_next_heart_rate": when(has_rate, F.round("_rate", 1)),
                "forecast_method": when(has_rate, "model").otherwise("fallback"),
            }
        )
    return df.drop("_rate")
