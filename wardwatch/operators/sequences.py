"""Order-dependent operators that avoid sorting all rows of a key in a single task.

The caller supplies a `block` expression that is non-decreasing in the sort order, such as the hour
of a timestamp. Each (key, block) is processed independently, then only boundary rows are merged.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lag,
    lead,
    max_by,
    unix_micros,
)

from wardwatch.functions.times import DAY, block_start

ID_RANGES_PER_CORE = 4


def with_id_range(df: DataFrame, id_col: str, output_col: str) -> DataFrame:
    """Add a block number by quantile of the unique `id_col`, so skewed ids give balanced blocks."""
    num_ranges = ID_RANGES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    quantiles = df.approxQuantile(
        id_col, [i / num_ranges for i in range(num_ranges)], 0.25 / num_ranges
    )
    splits = [float("-inf"), *sorted(set(quantiles or [0.0])), float("inf")]
    return Bucketizer(splits=splits, inputCol=id_col, outputCol=output_col).transform(
        df
    )


def with_lags(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column,
    lags: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Add lag columns per key; `lags` maps each output column to (source column, offset).

    `order_col` must be unique within a key. The first rows of a block depend on the last rows of
    earlier blocks, so a second window recomputes their lags over the boundary rows only.
    """
    max_offset = max(offset for _, offset in lags.values())

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {name: lag(*lag_spec).over(window) for name, lag_spec in lags.items()}

    block_window = Window.partitionBy(*keys, "_block").orderBy(order_col)
    block_lags = df.withColumn("_block", block).withColumns(
        {
            "_is_head": lag(order_col, max_offset).over(block_window).isNull(),
            "_is_tail": lead(order_col, max_offset).over(block_window).isNull(),
            **build_lag_columns(block_window),
        }
    )
    head_rows = (
        block_lags.filter("_is_head OR _is_tail")
        .withColumns(build_lag_columns(Window.partitionBy(*keys).orderBy(order_col)))
        .filter("_is_head")
    )
    return (
        block_lags.filter("NOT _is_head")
        .unionByName(head_rows)
        .drop("_block", "_is_head", "_is_tail")
    )


def runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    block: Column,
    aggregations: Mapping[str, Callable[[str], Column]],
    same: Sequence[str] = (),
    max_gap: int | None = None,
) -> DataFrame:
    """Merge each key's consecutive rows into runs (gaps and islands).

    A run ends when a column in `same` changes or the gap to the next row exceeds `max_gap`
    microseconds. `time_col` must be unique within a key, and `aggregations` maps a column to
    `F.sum`, `F.min` or `F.max`. Each run has its keys, `same` columns, aggregates, `started_at`,
    `ended_at` and `next_at` (the timestamp of the key's next row, if any).
    """

    def merge_runs(partial_runs: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("started_at")
        # A partial run with a non-null next_at has already been compared with its successor.
        continues_run = lag("next_at").over(window).isNull()
        for column in same:
            continues_run &= lag(column).over(window).eqNullSafe(col(column))
        if max_gap is not None:
            previous_end = unix_micros(lag("ended_at").over(window))
            continues_run &= unix_micros("started_at") - previous_end <= max_gap
        starts_new_run = lag("ended_at").over(window).isNotNull() & ~continues_run
        next_at = coalesce("next_at", lead("started_at").over(window))
        return (
            partial_runs.withColumns({"_breaks": starts_new_run, "next_at": next_at})
            .withColumn("_run", count_if("_breaks").over(window))
            .groupBy(*partition_cols, "_run", *same)
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                max_by("next_at", "ended_at").alias("next_at"),
                *(
                    agg_func(column).alias(column)
                    for column, agg_func in aggregations.items()
                ),
            )
        )

    single_row_runs = df.withColumns(
        {
            "_block": block,
            "started_at": col(time_col),
            "ended_at": col(time_col),
            "next_at": expr("CAST(NULL AS TIMESTAMP)"),
        }
    )
    block_runs = merge_runs(single_row_runs, [*keys, "_block"]).drop("_block")
    is_boundary = expr("_run = 0 OR next_at IS NULL")
    return (
        block_runs.filter(~is_boundary)
        .unionByName(merge_runs(block_runs.filter(is_boundary), keys))
        .drop("_run")
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    block: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running maximum of `value_col` over the key's rows with a strictly earlier time.

    `block` is the block's start time in microseconds. Maxima are carried forward across blocks
    within a day, then across days, so no task sees more of a key than one day's blocks or one row
    per day.
    """

    def preceding_max(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*keys, *partition_cols).orderBy(order_col)
        return F.max(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))

    bucketed_df = df.withColumn("_block", block)
    block_max = bucketed_df.groupBy(*keys, "_block").agg(
        F.max(value_col).alias(value_col)
    )
    block_max = block_max.withColumn(
        "_day", block_start("timestamp_micros(_block)", DAY)
    )
    daily_max = block_max.groupBy(*keys, "_day").agg(F.max(value_col).alias(value_col))
    daily_max = daily_max.select(*keys, "_day", preceding_max("_day").alias("_carried"))
    carried_max = block_max.join(
        daily_max.hint("shuffle_hash"), [*keys, "_day"]
    ).select(
        *keys,
        "_block",
        greatest("_carried", preceding_max("_block", "_day")).alias("_carried"),
    )
    preceding_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(unix_micros(time_col))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_df.join(carried_max.hint("shuffle_hash"), [*keys, "_block"])
        .withColumn(
            output_col, greatest("_carried", F.max(value_col).over(preceding_window))
        )
        .drop("_block", "_carried")
    )
