"""Queries that audit, import, clean and profile the study data."""

from pyspark.sql import DataFrame, SparkSession

from wardwatch.datasets import audit, imports, statistics, training_sets
from wardwatch.datasets.study import ROW_KEY, Study, with_status
from wardwatch.ml.holdout import with_holdout
from wardwatch.runtime import materialize, work_folder
from wardwatch.sources.inputs import read_table


def _read_dataset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dataset_files")


def audit_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source CSV file's shape, columns and missing values, and whether it is used."""
    return audit.audit(
        _read_dataset_files(spark, data_dir), work_folder(spark, "audit")
    )


def dataset_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values and inferred type of each column in every readable file."""
    return audit.profile_columns(
        audit.parse_files(_read_dataset_files(spark, data_dir))
    )


def dataset_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source files and records that are used, excluded or uncategorised."""
    return audit.status_totals(
        audit.file_report(audit.parse_files(_read_dataset_files(spark, data_dir)))
    )


def import_dataset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map four source file layouts to the training schema and write the records with status."""
    return imports.import_files(
        _read_dataset_files(spark, data_dir), work_folder(spark, "import")
    )


def import_spot_check_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse spot-check files, whose header spellings vary, into records with status."""
    return imports.spot_check_records(_read_dataset_files(spark, data_dir))


def unify_training_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and union six study datasets with different columns and labels in one numeric schema."""
    return Study(spark, data_dir).unified().drop("target_status")


def source_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demographics from two study datasets in a common schema, with heights in metres."""
    return Study(spark, data_dir).demographics()


def normalize_alert_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase the alert labels assigned by ward staff."""
    return Study(spark, data_dir).ward_labels()


def impute_oxygen_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the oxygen dataset with each column's exact median."""
    oxygen = Study(spark, data_dir).oxygen
    return oxygen.selectExpr(
        "row_id", "spo2", "pr AS heart_rate", "oxy_flow", "filled_count"
    )


def training_status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each study row's status using the training bands, with and without its fall flag."""
    labelled = with_status(Study(spark, data_dir).unified())
    return labelled.select(*ROW_KEY, "vitals_status", "status", "target_status")


def status_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status classifier's training set: eight imputed features and a rule-based label."""
    return training_sets.status_set(Study(spark, data_dir))


def risk_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the risk regressor's training set: ten imputed features and a score from 0 to 100."""
    return training_sets.risk_set(Study(spark, data_dir))


def anomaly_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the anomaly detector's training set: nine imputed features and any known labels."""
    return training_sets.anomaly_set(Study(spark, data_dir))


def heart_rate_lag_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecaster's training set: five lags and the next value per heart rate series."""
    return training_sets.forecast_set(Study(spark, data_dir))


def prepare_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four training sets and return their label distributions."""
    return training_sets.prepare(spark, data_dir, work_folder(spark, "training-sets"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 split of the status training set, stratified by status."""
    labelled = with_status(Study(spark, data_dir).unified(training_sets.STATUS_SOURCES))
    return with_holdout(
        materialize(labelled.select(*ROW_KEY, "status")), ROW_KEY, stratum="status"
    )


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, null counts, exact median, mean and spread per measurement and source."""
    return statistics.exact_statistics(Study(spark, data_dir).unified())


def approximate_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of each study measurement."""
    return statistics.approximate_quantiles(Study(spark, data_dir).unified())
