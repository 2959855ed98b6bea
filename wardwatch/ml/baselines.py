"""Rule-based baseline metrics and feature drift between training and serving data."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, get, lit, posexplode

from wardwatch.datasets.study import with_status
from wardwatch.datasets.training_sets import with_anomaly_label
from wardwatch.functions import grading
from wardwatch.functions.times import HOUR, SECOND, block_start
from wardwatch.ml import metrics
from wardwatch.ml.features import RISK_FEATURES, input_array
from wardwatch.operators.sequences import with_lags
from wardwatch.runtime import create_literal_df

# Maximum gap between two heart rate readings for them to count as consecutive.
MAX_NEXT_RATE_GAP = 30 * SECOND


def rule_set_confusion_counts(readings: DataFrame) -> DataFrame:
    """Return `confusion_counts` for the serving thresholds, with training bands as ground truth."""
    graded_df = readings.select(
        grading.grade_to_status(grading.training_grade()).alias("training"),
        grading.grade_to_status(grading.serving_grade()).alias("serving"),
    )
    return metrics.confusion_counts(graded_df, "training", "serving")


def rule_set_confusion_matrix(readings: DataFrame) -> DataFrame:
    """Count readings per (training, serving) status pair, filling missing pairs with 0."""
    counts_df = rule_set_confusion_counts(readings)
    zero_counts = ((*pair, 0) for pair in product(grading.STATUSES, repeat=2))
    return (
        counts_df.union(
            create_literal_df(readings.sparkSession, zero_counts, counts_df.schema)
        )
        .groupBy(expr("truth AS training_status"), expr("prediction AS serving_status"))
        .agg(expr("sum(count) AS reading_count"))
    )


def forecast_errors(vitals: DataFrame) -> DataFrame:
    """Compute the errors of the rule-based and last-value forecasts of the next heart rate."""
    heart_rates_df = vitals.filter("heart_rate IS NOT NULL").select(
        "patient_id",
        "reading_time",
        "heart_rate",
        grading.rule_forecast().alias("forecast"),
    )
    lag_specs = {
        f"last_{name}": (name, 1) for name in ("reading_time", "heart_rate", "forecast")
    }
    lagged_df = with_lags(
        heart_rates_df,
        ["patient_id"],
        "reading_time",
        block_start("reading_time", HOUR),
        lag_specs,
    ).filter(
        f"unix_micros(reading_time) - unix_micros(last_reading_time) <= {MAX_NEXT_RATE_GAP}"
    )
    methods = {"rule": "last_forecast", "last_value": "last_heart_rate"}
    return metrics.regression_errors(lagged_df, "heart_rate", methods)


def evaluate_status_as_detector(unified_df: DataFrame) -> DataFrame:
    """Score each minimum status threshold as a detector of the labelled anomalies."""
    conditions = {
        status: f"grade >= {grade}"
        for grade, status in enumerate(grading.STATUSES)
        if grade
    }
    labelled_df = with_anomaly_label(with_status(unified_df))
    scores_df = metrics.detection_scores(labelled_df, "anomaly_label = 1", conditions)
    return scores_df.withColumnRenamed("method", "min_status")


def risk_feature_drift(training_df: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare each risk feature's serving values with its training mean and range."""
    feature_values = posexplode(input_array(RISK_FEATURES)).alias("feature_no", "value")
    training_stats_df = (
        training_df.select(feature_values)
        .groupBy("feature_no")
        .agg(
            expr("avg(value) AS training_mean"),
            expr("min(value) AS training_min"),
            expr("max(value) AS training_max"),
        )
    )
    drift_df = (
        readings.select(feature_values)
        .join(broadcast(training_stats_df), "feature_no")
        .groupBy(training_stats_df.columns)
        .agg(
            expr("avg(value) AS serving_mean"),
            expr("avg(double(value < training_min)) AS below_share"),
            expr("avg(double(value > training_max)) AS above_share"),
        )
    )
    feature_name = get(lit(list(RISK_FEATURES)), "feature_no").alias("feature")
    return drift_df.select(feature_name, "*").drop("feature_no")
