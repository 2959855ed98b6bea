"""Numeric scaling and categorical encoding, with separate fit and transform steps."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit

from wardwatch.ml.features import ANOMALY_FEATURES
from wardwatch.operators.joins import look_up, total_bytes
from wardwatch.operators.quantiles import column_quantiles
from wardwatch.operators.ranking import number_rows

# The full feature schema, in order.
NUMERIC_FEATURES = (
    *ANOMALY_FEATURES,
    "age",
    "weight",
    "height",
    "bmi",
    "steps",
    "sleep_duration",
)
CATEGORICAL_FEATURES = (
    "gender",
    "activity_level",
    "exercise_type",
    "exercise_intensity",
    "stress_level",
    "sleep_quality",
    "chronic_condition",
    "smoker",
    "medication",
)
BOOLEAN_FEATURES = ("fall_detected",)
FEATURE_SCHEMA = {
    "numeric": NUMERIC_FEATURES,
    "categorical": CATEGORICAL_FEATURES,
    "boolean": BOOLEAN_FEATURES,
    "order": NUMERIC_FEATURES + CATEGORICAL_FEATURES + BOOLEAN_FEATURES,
}

UNKNOWN_CATEGORY = "Unknown"


class FeatureScale(NamedTuple):
    """A feature's median, and its mean and standard deviation after median imputation."""

    feature: str
    median: float = 0.0
    mean: float = 0.0
    deviation: float = 0.0


def fit_scales(
    df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> list[FeatureScale]:
    """Compute each feature's exact median, mean and population standard deviation, in order."""
    medians = column_quantiles(df, features)
    stats = df.selectExpr(
        *(
            f"struct(avg(double({name} IS NULL)), avg({name}), var_pop({name}),"
            f" min({name}) < max({name})) AS {name}"
            for name in features
        )
    ).first()

    def compute_scale(name: str) -> FeatureScale:
        (null_fraction, mean, variance, has_variance), median = stats[
            name
        ], medians.get(name, 0.0)
        if not has_variance:
            return FeatureScale(name, median, median)
        # The imputed column is a mixture of non-null values and the median (weight `null_fraction`).
        shift = median - mean
        imputed_variance = (1 - null_fraction) * (
            variance + null_fraction * shift * shift
        )
        return FeatureScale(
            name, median, mean + null_fraction * shift, math.sqrt(imputed_variance)
        )

    return [compute_scale(name) for name in features]


def standardize_features(df: DataFrame, scales: Sequence[FeatureScale]) -> DataFrame:
    """Replace each feature with its imputed, standardized value. Zero-variance features become 0."""
    return df.withColumns(
        {
            name: (coalesce(name, lit(median)) - mean) / stddev if stddev else lit(0.0)
            for name, median, mean, stddev in scales
        }
    )


def _fill_category_sql(feature: str) -> str:
    return f"coalesce({feature}, '{UNKNOWN_CATEGORY}')"


def fit_vocabulary(
    df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Assign each (feature, value) pair a zero-based `slot` index, by feature order then value."""
    explode_sql = f"posexplode(array({', '.join(map(_fill_category_sql, features))})) AS (feature_no, value)"
    categories_df = df.selectExpr(explode_sql).distinct()
    indexed_df, _ = number_rows(categories_df, ["feature_no", "value"], "slot")
    feature = get(lit(list(features)), "feature_no").alias("feature")
    return indexed_df.select(feature, "value", col("slot").cast("int"))


def one_hot_encode(
    df: DataFrame,
    key_cols: Sequence[str],
    vocabulary_df: DataFrame,
    features: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Return each row's key, known category indexes (`hot_slots`) and vocabulary size (`slot_count`).

    Free-text features have unbounded cardinality, so the size of each feature's lookup table is
    checked before it is broadcast.
    """
    vocabulary_stats = (
        vocabulary_df.groupBy("feature").agg(F.count("*"), total_bytes()).collect()
    )
    bytes_by_feature = {
        feature: size_bytes for feature, _, size_bytes in vocabulary_stats
    }
    df = df.selectExpr(
        *key_cols, *(f"{_fill_category_sql(name)} AS {name}" for name in features)
    )
    for name in features:
        categories_df = vocabulary_df.filter(f"feature = '{name}'")
        lookup_df = categories_df.selectExpr(f"value AS {name}", f"slot AS {name}_slot")
        df = look_up(
            df, lookup_df, bytes_by_feature.get(name, 0), [name], spread_by=key_cols
        )
    return df.selectExpr(
        *key_cols,
        f"array_compact(array({', '.join(f'{name}_slot' for name in features)})) AS hot_slots",
        f"int({sum(count for _, count, _ in vocabulary_stats)}) AS slot_count",
    )
