"""Summary statistics for the study measurements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardwatch.datasets.study import MEASUREMENTS
from wardwatch.operators.quantiles import grouped_quantiles

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def exact_statistics(unified_df: DataFrame) -> DataFrame:
    """Compute counts, min, max, mean, exact median and sample stddev per source and feature."""
    values_df = unified_df.unpivot(
        "source", [*MEASUREMENTS, "risk_score"], "feature", "value"
    )
    stats_df = values_df.groupBy("source", "feature").agg(
        expr("count(value) AS value_count"),
        expr("count_if(value IS NULL) AS null_count"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
        expr("avg(value) AS mean_value"),
        expr("stddev_samp(value) AS std_value"),
    )
    medians_df = grouped_quantiles(values_df, ["source", "feature"])
    return stats_df.join(medians_df, ["source", "feature"], "left").selectExpr(
        *stats_df.columns[:-1], "quantile AS median_value", "std_value"
    )


def approximate_quantiles(unified_df: DataFrame) -> DataFrame:
    """Estimate each measurement's 5th, 50th and 95th percentiles in one pass using sketches."""
    percentiles_sql = (
        f"approx_percentile(value, array(0.05, 0.5, 0.95), {QUANTILE_ACCURACY}) AS q"
    )
    return (
        unified_df.unpivot([], list(MEASUREMENTS), "feature", "value")
        .filter("value IS NOT NULL")
        .groupBy("feature")
        .agg(expr("count(*) AS value_count"), expr(percentiles_sql))
        .selectExpr(
            "feature", "value_count", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95"
        )
    )
