"""Load the study datasets and map their columns and labels to a unified numeric schema."""

import logging
from collections.abc import Iterator, Sequence
from functools import cached_property, reduce
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from wardwatch.datasets.csv_tables import read_csv_table
from wardwatch.functions import grading
from wardwatch.functions.values import (
    finite_or_null,
    normalize_label,
    parse_number,
    translate,
)
from wardwatch.operators.quantiles import column_quantiles
from wardwatch.runtime import create_literal_df
from wardwatch.schemas import INPUT_TABLES, to_ddl
from wardwatch.sources import files
from wardwatch.sources.inputs import read_table, get_table_location

logger = logging.getLogger(__name__)

ROW_KEY = ("source", "row_id")
MEASUREMENTS = (*grading.GRADED_VITALS, "skin_temperature", "battery_level")
UNIFIED_COLUMNS = (*MEASUREMENTS, "fall_detected", "risk_score", "anomaly_flag")

# Per source, the mapping from each available measurement to its source column.
MEASUREMENT_COLUMNS = {
    "ward_monitoring": {
        "heart_rate": "heart_rate_bpm",
        "spo2": "spo2_level",
        "temperature": "body_temperature_c",
        "systolic_bp": "systolic_blood_pressure_mmhg",
        "diastolic_bp": "diastolic_blood_pressure_mmhg",
    },
    "vital_surveys": {
        "heart_rate": "heart_rate",
        "spo2": "oxygen_saturation",
        "temperature": "body_temperature",
        "systolic_bp": "systolic_blood_pressure",
        "diastolic_bp": "diastolic_blood_pressure",
        "respiratory_rate": "respiratory_rate",
    },
    "wearable_health": {
        "heart_rate": "heart_rate",
        "spo2": "blood_oxygen_level",
        "temperature": "skin_temperature",
        "skin_temperature": "skin_temperature",
    },
    "device_targets": {
        "heart_rate": "heart_rate_bpm",
        "temperature": "temperature_c",
        "systolic_bp": "systolic_bp_mmhg",
        "diastolic_bp": "diastolic_bp_mmhg",
        "battery_level": "device_battery_level",
    },
    "oxygen_therapy": {"heart_rate": "pr", "spo2": "spo2"},
    "spot_checks": {
        "heart_rate": "pulse",
        "spo2": "spo2",
        "temperature": "body_temperature",
    },
}
SOURCES = tuple(MEASUREMENT_COLUMNS)

# Mappings from source labels to risk scores.
RISK_CATEGORIES = {
    "Low Risk": 25.0,
    "Medium Risk": 55.0,
    "High Risk": 80.0,
    "Critical Risk": 95.0,
}
HEALTH_TARGETS = {"Healthy": 25.0, "Unhealthy": 75.0}

OXYGEN_COLUMNS = ("spo2", "pr", "oxy_flow")
WARD_LABELS = (
    "heart_rate_alert",
    "spo2_level_alert",
    "blood_pressure_alert",
    "temperature_alert",
)
# Maximum plausible height in metres; a column with any larger value is treated as centimetres.
MAX_HEIGHT_METRES = 3


def _label_columns(source: str) -> dict[str, Column]:
    match source:
        case "ward_monitoring":
            return {"fall_detected": expr("int(fall_detection <=> 'Yes')")}
        case "vital_surveys":
            return {"risk_score": translate("risk_category", RISK_CATEGORIES)}
        case "wearable_health":
            return {
                "risk_score": 100 - parse_number("health_score"),
                "anomaly_flag": parse_number("anomaly_flag"),
            }
        case "device_targets":
            is_unhealthy = "target_health_status = 'Unhealthy'"
            return {
                "risk_score": translate("target_health_status", HEALTH_TARGETS),
                "target_status": expr(f"IF({is_unhealthy}, 'WARNING', 'NORMAL')"),
            }
    return {}


def unify_schema(
    df: DataFrame, source: str, keep_columns: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Map rows from the `source` schema to source, `keep_columns`, `UNIFIED_COLUMNS` and target_status."""
    schema = INPUT_TABLES[source]
    columns = {
        **dict.fromkeys(UNIFIED_COLUMNS, expr("double(NULL)")),
        "source": lit(source),
        "fall_detected": lit(0),
        "target_status": expr("string(NULL)"),
        **{
            name: (
                parse_number(column)
                if schema[column] == "string"
                else finite_or_null(column)
            )
            for name, column in MEASUREMENT_COLUMNS[source].items()
        },
        **_label_columns(source),
    }
    return df.withColumns(columns).selectExpr(
        "source", *keep_columns, *UNIFIED_COLUMNS, "target_status"
    )


def with_status(unified_df: DataFrame) -> DataFrame:
    """Add vitals_status from the training bands, plus grade and status escalated for falls."""
    vitals_grade = col("_worst")
    grade = col("grade")
    status_columns = {
        "vitals_status": grading.grade_to_status(vitals_grade),
        "status": grading.grade_to_status(grade),
    }
    return (
        unified_df.withColumn("_worst", grading.worst_band())
        .withColumn("grade", grading.escalate_for_fall(vitals_grade))
        .withColumns(status_columns)
        .drop("_worst")
    )


class Study:
    """Study tables in a directory: `<name>.parquet`, `<name>.csv`, or CSV files in `<name>/`.

    A missing or empty table logs a warning.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir
        self._tables: dict[str, DataFrame] = {}
        self._skipped: set[str] = set()
        self._locks = {name: Lock() for name in INPUT_TABLES}

    def table(self, name: str) -> DataFrame:
        """Return a raw source table. It is read once, so all jobs see the same row ids."""
        with self._locks[name]:
            if name not in self._tables:
                self._tables[name] = self._read(name)
        return self._tables[name]

    def origins(self) -> DataFrame | None:
        """Return lineage (file_name, record_no) per `ROW_KEY` for tables read from CSV, if any."""
        lineage_dfs = [
            df.selectExpr(f"'{name}' AS source", "row_id", "file_name", "record_no")
            for name, df in self._tables.items()
            if "file_name" in df.columns
        ]
        return reduce(DataFrame.union, lineage_dfs) if lineage_dfs else None

    def sources_used(self) -> list[str]:
        """Return the names of the non-empty tables read so far."""
        return sorted(self._tables.keys() - self._skipped)

    def unified(self, sources: Sequence[str] = SOURCES) -> DataFrame:
        """Union `sources` in the unified schema. Only the oxygen data is imputed."""
        source_dfs = (
            unify_schema(
                self.oxygen if source == "oxygen_therapy" else self.table(source),
                source,
            )
            for source in sources
        )
        return reduce(DataFrame.union, source_dfs)

    @cached_property
    def oxygen(self) -> DataFrame:
        """The median-imputed oxygen data; filled_count is the number of imputed values per row."""
        df = self.table("oxygen_therapy").withColumns(
            {c: finite_or_null(c) for c in OXYGEN_COLUMNS}
        )
        medians = column_quantiles(df, OXYGEN_COLUMNS)
        null_count_sql = " + ".join(
            ["0", *(f"int({name} IS NULL)" for name in medians)]
        )
        counted_df = df.withColumn("filled_count", expr(null_count_sql))
        return counted_df.fillna(medians) if medians else counted_df

    def demographics(self) -> DataFrame:
        """Return demographics from the survey and wearable sources, with heights in metres."""
        survey_demographics_df = self.table("vital_surveys").select(
            expr("'vital_surveys' AS source"),
            "row_id",
            parse_number("age").alias("age"),
            "gender",
            parse_number("weight_kg").alias("weight"),
            parse_number("height_m").alias("height"),
            parse_number("derived_bmi").alias("bmi"),
        )
        wearables_df = self.table("wearable_health")
        height = parse_number("height")
        in_metres = wearables_df.filter(height > MAX_HEIGHT_METRES).isEmpty()
        wearable_demographics_df = wearables_df.select(
            expr("'wearable_health' AS source"),
            "row_id",
            *(
                parse_number(name).alias(name)
                for name in ("age", "weight", "sleep_duration")
            ),
            (height if in_metres else height / 100).alias("height"),
            "gender",
            "stress_level",
            expr("medical_conditions AS chronic_condition"),
        )
        return survey_demographics_df.unionByName(
            wearable_demographics_df, allowMissingColumns=True
        )

    def ward_labels(self) -> DataFrame:
        """Return the ward staff's alert labels, trimmed and uppercased for comparison."""
        labels = (normalize_label(name).alias(name) for name in WARD_LABELS)
        return self.table("ward_monitoring").select("row_id", *labels)

    def _read(self, name: str) -> DataFrame:
        for df in self._deliveries(name):
            if not df.isEmpty():
                return df
        logger.warning("Study table %s is absent or empty; going on without it.", name)
        self._skipped.add(name)
        return create_literal_df(self.spark, [], to_ddl(INPUT_TABLES[name]))

    def _deliveries(self, name: str) -> Iterator[DataFrame]:
        if files.exists(self.spark, get_table_location(self._data_dir, name)):
            yield read_table(self.spark, self._data_dir, name)
        for location in (
            get_table_location(self._data_dir, name, "csv"),
            f"{self._data_dir}/{name}",
        ):
            if files.exists(self.spark, location):
                yield read_csv_table(self.spark, location, name)
