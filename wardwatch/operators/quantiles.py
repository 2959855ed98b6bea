"""Exact quantiles of multiple columns in one pass, with bounded memory per task.

Spark's `percentile` holds all distinct values of a group in one task, so this module computes
distributed value counts first. If too many distinct values remain, range partitioning locates the
narrow range containing the quantile. Values outside that range are clipped to its bounds, which
does not change the quantile.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile, spark_partition_id

from wardwatch.runtime import materialize_with_metrics

VALUES_PER_TASK = 1_000_000


def grouped_quantiles(
    df: DataFrame, group_cols: Sequence[str], fraction: float = 0.5
) -> DataFrame:
    """Compute the interpolated `quantile` of `value` for each group with a non-null value.

    The grouping columns must not contain nulls.
    """
    value_counts_df = (
        df.filter("value IS NOT NULL").groupBy(*group_cols, "value").count()
    )
    counts, num_distinct = materialize_with_metrics(value_counts_df, count("*"))
    if num_distinct > VALUES_PER_TASK:
        counts = _clip_to_quantile_bounds(
            counts, group_cols, fraction, math.ceil(num_distinct / VALUES_PER_TASK)
        )
    return counts.groupBy(*group_cols).agg(
        percentile("value", fraction, col("count")).alias("quantile")
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], fraction: float = 0.5
) -> dict[str, float]:
    """Return each numeric column's exact quantile (default: median), omitting all-null columns."""
    values_sql = ", ".join(f"double({name})" for name in columns)
    unpivoted_df = df.selectExpr(f"posexplode(array({values_sql})) AS (place, value)")
    quantile_rows = grouped_quantiles(unpivoted_df, ["place"], fraction).collect()
    return {columns[index]: quantile for index, quantile in quantile_rows}


def _clip_to_quantile_bounds(
    counts: DataFrame, group_cols: Sequence[str], fraction: float, num_partitions: int
) -> DataFrame:
    window = Window.partitionBy(*group_cols)
    bounds_df = (
        counts.repartitionByRange(num_partitions, *group_cols, "value")
        .groupBy(*group_cols, spark_partition_id())
        .agg(
            *map(
                expr, ("min(value) AS low", "max(value) AS high", "sum(count) AS size")
            )
        )
        .withColumn("through", F.sum("size").over(window.orderBy("low")))
        .withColumn("rank", (F.sum("size").over(window) - 1) * fraction)
        .filter("through > floor(rank) AND through - size <= ceil(rank)")
        .groupBy(*group_cols)
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    return counts.join(bounds_df, list(group_cols)).withColumn(
        "value", expr("least(greatest(value, low), high)")
    )
