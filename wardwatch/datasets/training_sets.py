"""Build and write the four training sets, and report their label distributions."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from wardwatch.datasets.study import ROW_KEY, Study, with_status
from wardwatch.functions import grading
from wardwatch.functions.values import clip, finite_or_null
from wardwatch.ml.features import (
    ANOMALY_FEATURES,
    LAG_FEATURES,
    RISK_FEATURES,
    STATUS_FEATURES,
)
from wardwatch.operators.quantiles import column_quantiles
from wardwatch.operators.sequences import with_id_range, with_lags
from wardwatch.runtime import run_concurrently
from wardwatch.sources.table import Table

STATUS_SOURCES = ("ward_monitoring", "vital_surveys", "device_targets", "spot_checks")
RISK_SOURCES = ("vital_surveys", "wearable_health", "device_targets")
ANOMALY_SOURCES = ("wearable_health", "device_targets", "oxygen_therapy")
TRACKS = ("t1", "t2", "t3", "t4")


def _impute_medians(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Select the key, features and target, imputing features with their median (0 if all null)."""
    impute_columns = [name for name in features if name != "fall_detected"]
    fill_values = dict.fromkeys(impute_columns, 0.0) | column_quantiles(
        df, impute_columns
    )
    return df.fillna(fill_values).selectExpr(*ROW_KEY, *features, target)


def status_set(study: Study) -> DataFrame:
    """Return eight features and a status label from the training bands, set before imputation."""
    labelled_df = with_status(study.unified(STATUS_SOURCES))
    return _impute_medians(labelled_df, STATUS_FEATURES, "status")


def risk_set(study: Study) -> DataFrame:
    """Return ten features and the source's risk score (0-100), derived from the status if null."""
    source_score = clip(col("risk_score"), 0.0, 100.0)
    score = coalesce(
        source_score, grading.grade_to_risk_score(grading.training_grade())
    )
    labelled_df = study.unified(RISK_SOURCES).withColumn("risk_score", score)
    return _impute_medians(labelled_df, RISK_FEATURES, "risk_score")


def with_anomaly_label(unified_df: DataFrame) -> DataFrame:
    """Add anomaly_label: 1 if the source flagged the row, otherwise 0 (including null flags)."""
    return unified_df.withColumn("anomaly_label", expr("int(anomaly_flag <=> 1)"))


def anomaly_set(study: Study) -> DataFrame:
    """Return nine features and a label marking known anomalies."""
    labelled_df = with_anomaly_label(study.unified(ANOMALY_SOURCES))
    return _impute_medians(labelled_df, ANOMALY_FEATURES, "anomaly_label")


def forecast_set(study: Study) -> DataFrame:
    """Return each heart rate in a track with five lag features, skipping missing values."""
    heart_rates_df = (
        with_id_range(study.table("heart_rate_series"), "row_id", "id_range")
        .unpivot(
            ["row_id", "recording_id", "id_range"],
            list(TRACKS),
            "track",
            "next_heart_rate",
        )
        .filter(finite_or_null("next_heart_rate").isNotNull())
    )
    lags = {
        name: ("next_heart_rate", offset)
        for offset, name in enumerate(LAG_FEATURES, start=1)
    }
    return (
        with_lags(
            heart_rates_df,
            ["recording_id", "track"],
            "row_id",
            col("id_range").cast("int"),
            lags,
        )
        .filter(f"{LAG_FEATURES[-1]} IS NOT NULL")
        .selectExpr("row_id", "track", "recording_id", *LAG_FEATURES, "next_heart_rate")
    )


# Per training set: its builder, and the SQL for the label and numeric target used in the report.
_TRAINING_SETS = {
    "status": (status_set, "status", "NULL"),
    "risk": (risk_set, "'all'", "risk_score"),
    "anomaly": (anomaly_set, "anomaly_label", "NULL"),
    "forecast": (forecast_set, "'all'", "next_heart_rate"),
}


def prepare(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the four training sets and return their label counts and target statistics.

    For CSV sources, the `origins` lineage table maps each row to its source file and record.
    """
    study = Study(spark, source_dir)

    def write_training_set(name: str) -> DataFrame:
        build, label_sql, target_sql = _TRAINING_SETS[name]
        stored_df = Table(spark, f"{output_dir}/{name}").replace(build(study)).read()
        return stored_df.selectExpr(
            f"'{name}' AS training_set",
            f"string({label_sql}) AS label",
            f"double({target_sql}) AS target",
        )

    label_dfs = run_concurrently(
        spark, (partial(write_training_set, name) for name in _TRAINING_SETS)
    )
    if lineage_df := study.origins():
        Table(spark, f"{output_dir}/origins").replace(lineage_df)
    return (
        reduce(DataFrame.union, label_dfs)
        .groupBy("training_set", "label")
        .agg(
            expr("count(*) AS row_count"),
            expr("avg(target) AS target_mean"),
            expr("stddev_samp(target) AS target_std"),
        )
    )
