"""Interval joins and window operations on rows with the same key within a time tolerance.

Each key's timeline is split into blocks, and work is partitioned by key and block to distribute
skewed keys across the cluster. An anchor row belongs to one block; other rows are also replicated
to an adjacent block if it is within the tolerance. Tolerances are in microseconds and inclusive at
both ends.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count_if,
    desc,
    expr,
    lag,
    least,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from wardwatch.functions.times import block_start
from wardwatch.operators.joins import broadcast_if_small
from wardwatch.operators.ranking import top_row_per_key
from wardwatch.runtime import materialize

# With a block width of 30 times the tolerance, one row in 15 is replicated.
BLOCK_WIDTH_FACTOR = 30
# Blocks with more rows or join pairs than this are deduplicated or split before the shuffle.
SKEWED_BLOCK_THRESHOLD = 100_000


def _assign_time_blocks(
    df: DataFrame, time_col: str, width: int, tolerance: int, stays: str = "false"
) -> DataFrame:
    """Add `_block` and replicate boundary rows to the adjacent block, unless they match `stays`."""
    steps_sql = f"""CASE WHEN {stays} THEN array(0) WHEN _offset < {tolerance} THEN array(0, -1)
                     WHEN _offset >= {width - tolerance} THEN array(0, 1) ELSE array(0) END"""
    return (
        df.selectExpr("*", f"pmod(unix_micros({time_col}), {width}) AS _offset")
        .selectExpr("*", f"explode({steps_sql}) AS _step")
        .withColumn(
            "_block", expr(f"unix_micros({time_col}) - _offset + _step * {width}L")
        )
        .drop("_offset", "_step")
    )


def _within_tolerance_sql(time_col: str, right_time_col: str, tolerance: int) -> str:
    """Build a time range condition in the form Spark needs to evict stream-stream join state."""
    interval = f"INTERVAL {tolerance} MICROSECONDS"
    return f"{right_time_col} >= {time_col} - {interval} AND {right_time_col} <= {time_col} + {interval}"


@dataclass(frozen=True)
class Timeline:
    """Time-ordered window operations around the rows matching the `anchor` SQL predicate.

    `reach` is the time tolerance. Neighbours are found in one sorted pass without a self-join, so
    the cost stays linear regardless of row density.
    """

    keys: Sequence[str]
    time: str
    anchor: str
    reach: int

    def is_crowded(self, df: DataFrame) -> bool:
        """Check whether any block has too many rows for one task. Reads only keys and times."""
        counts_df = df.groupBy(
            xxhash64(*self.keys, block_start(self.time, self._width))
        ).count()
        return not counts_df.filter(f"count > {SKEWED_BLOCK_THRESHOLD}").isEmpty()

    def place(self, df: DataFrame) -> DataFrame:
        """Assign rows to time blocks for `anchors` and add `_at`, the time in microseconds."""
        binned_df = _assign_time_blocks(
            df, self.time, self._width, self.reach, stays=self.anchor
        )
        return binned_df.selectExpr("*", f"unix_micros({self.time}) AS _at")

    def place_greatest(
        self,
        df: DataFrame,
        type_col: str,
        order_by: Sequence[str],
        deduplicate_first: bool = False,
    ) -> DataFrame:
        """Like `place`, but keep only the top row by `order_by` per key, timestamp and `type_col`.

        Deduplication normally reuses the sort that finds neighbours. If duplicates skew a block,
        they are first dropped within each input partition, at the cost of a second shuffle.
        `deduplicate_first` forces this without a skew check, for input that is costly to recompute.
        """
        if deduplicate_first or self.is_crowded(df):
            return self.place(
                top_row_per_key(df, [self.time, *self.keys, type_col], order_by)
            )
        window = self._in_time_order(type_col, *map(desc, order_by))
        same_time, same_type = (
            lag(name).over(window).eqNullSafe(col(name)) for name in ("_at", type_col)
        )
        flagged_df = self.place(df).withColumn("_is_outranked", same_time & same_type)
        return flagged_df.filter("NOT _is_outranked").drop("_is_outranked")

    def anchors(self, binned_df: DataFrame, columns: dict[str, Column]) -> DataFrame:
        """Return the anchor rows with added `columns` built by `nearest` and `total_in_reach`."""
        return binned_df.withColumns(columns).filter(self.anchor).drop("_at", "_block")

    def nearest(self, struct_col: str) -> Column:
        """Return the nearest non-null `struct_col` within tolerance, preferring the later on ties.

        The struct must contain its row's `_at` and occur at most once per key and timestamp.
        """
        window = f"PARTITION BY _block, {', '.join(self.keys)} ORDER BY _at"
        prev_value, next_value = (
            f"({func}({struct_col}) IGNORE NULLS OVER ({window}))"
            for func in ("lag", "lead")
        )
        prev_gap = f"_at - {prev_value}._at"
        next_gap = f"{next_value}._at - _at"
        return expr(
            f"""CASE WHEN {next_gap} <= least({prev_gap}, {self.reach}) THEN {next_value}
                     WHEN {prev_gap} <= {self.reach} THEN {prev_value} END"""
        )

    def total_in_reach(self, amount: Column) -> Column:
        """Sum an integer `amount` over rows within tolerance by subtracting two cumulative sums."""
        window = self._in_time_order()
        upper_sum, lower_sum = (
            zeroifnull(
                F.sum(amount).over(window.rangeBetween(Window.unboundedPreceding, end))
            )
            for end in (self.reach, -self.reach - 1)
        )
        return upper_sum - lower_sum

    @property
    def _width(self) -> int:
        return self.reach * BLOCK_WIDTH_FACTOR

    def _in_time_order(self, *tiebreakers: str | Column) -> WindowSpec:
        # `_block` comes first because Spark sorts fastest on a high-cardinality numeric prefix.
        return Window.partitionBy("_block", *self.keys).orderBy("_at", *tiebreakers)


def interval_join(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
    right_dfs: Mapping[str, DataFrame],
    how: str = "left",
) -> DataFrame:
    """Join `df` to each of `right_dfs` on `keys` and timestamps at most `tolerance` apart.

    `right_dfs` is keyed by each DataFrame's time column name; that column is dropped.
    Blocks are twice the tolerance wide, so about half of the compared pairs match, and all joins
    share one partitioning of `df`. Streaming inputs need a watermark on their time columns.
    """
    joined_df = df.withColumn(
        "_block", block_start(time_col, _join_block_width(tolerance))
    )
    for right_time_col, right_df in right_dfs.items():
        right_df = _replicate_to_blocks(right_df, right_time_col, tolerance)
        joined_df = _join_within_tolerance(
            joined_df, right_df, ["_block", *keys], time_col, tolerance, how
        )
    return joined_df.drop("_block")


def has_join_skew(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
    side_filters: Sequence[str],
) -> bool:
    """Check whether joining the first side to the rest makes any block too large for one task.

    Each of `side_filters` is a SQL predicate that selects one join side from `df`. A block's cost
    is the product of the sides' row counts.
    """
    binned_df = _assign_time_blocks(
        df, time_col, _join_block_width(tolerance), tolerance, stays=side_filters[0]
    )
    costs_df = binned_df.groupBy(xxhash64("_block", *keys)).agg(
        _estimate_join_cost(side_filters).alias("pairs")
    )
    return not costs_df.filter(f"pairs > {SKEWED_BLOCK_THRESHOLD}").isEmpty()


def plan_skew_salts(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
    side_filters: Sequence[str],
    max_salts: int,
) -> DataFrame:
    """Return the salt count, up to `max_salts`, for each skewed block (see `has_join_skew`)."""
    binned_df = _assign_time_blocks(
        df, time_col, _join_block_width(tolerance), tolerance, stays=side_filters[0]
    )
    num_salts = least(
        _estimate_join_cost(side_filters) / SKEWED_BLOCK_THRESHOLD,
        count_if(expr(side_filters[0])),
        lit(max_salts),
    )
    return (
        binned_df.groupBy("_block", *keys)
        .agg(ceil(num_salts).alias("_lanes"))
        .filter("_lanes > 1")
    )


def estimate_join_state_rows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
    side_filters: Sequence[str],
) -> DataFrame:
    """Estimate peak state rows (`held`) per block, counting both inputs of each chained stream join."""
    binned_df = _assign_time_blocks(
        df, time_col, _join_block_width(tolerance), tolerance, stays=side_filters[0]
    )
    intermediate_rows = sum(
        _estimate_join_cost(side_filters[:count])
        for count in range(2, len(side_filters))
    )
    state_rows = F.count("*") + when(
        bool_or(expr(side_filters[0])), intermediate_rows
    ).otherwise(0)
    return binned_df.groupBy("_block", *keys).agg(state_rows.alias("held"))


def salted_interval_join(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
    right_dfs: Mapping[str, DataFrame],
    salt_counts_df: DataFrame,
) -> DataFrame:
    """Run a streaming left `interval_join`, salting the skewed blocks from `plan_skew_salts`.

    In a skewed block, each left row gets one salt and right rows are replicated across all salts.
    """

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        with_counts_df = side_df.join(salt_counts_df, ["_block", *keys], "left").fillna(
            1, "_lanes"
        )
        return with_counts_df.withColumn("_lane", salt).drop("_lanes")

    joined_df = df.withColumn(
        "_block", block_start(time_col, _join_block_width(tolerance))
    )
    joined_df = add_salt(joined_df, _hash_salt("_lanes"))
    for right_time_col, right_df in right_dfs.items():
        right_df = add_salt(
            _replicate_to_blocks(right_df, right_time_col, tolerance),
            _explode_salts("_lanes"),
        )
        joined_df = _join_within_tolerance(
            joined_df, right_df, ["_block", "_lane", *keys], time_col, tolerance, "left"
        )
    return joined_df.drop("_block", "_lane")


def tiled_interval_join(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
    right_dfs: Mapping[str, DataFrame],
) -> DataFrame:
    """Run a batch left `interval_join`, splitting skewed blocks into tiles by salting both sides.

    Block sizes are measured before each join, so skew from earlier join fan-out is also handled.
    """
    block_keys = ["_block", *keys]
    joined_df = df.withColumn(
        "_block", block_start(time_col, _join_block_width(tolerance))
    )
    for right_time_col, right_df in right_dfs.items():
        joined_df = materialize(joined_df)
        right_df = materialize(
            _replicate_to_blocks(right_df, right_time_col, tolerance)
        )
        grid_df = broadcast_if_small(
            _compute_tile_grid(joined_df, right_df, block_keys)
        )
        tiled_left_df = _assign_tiles(joined_df, grid_df, _row=_hash_salt("_rows"))
        times_df = _assign_tiles(
            right_df.select(*block_keys, "_other_time").distinct(),
            grid_df,
            _row=_explode_salts("_rows"),
        )
        times_df = times_df.drop("_rows", "_columns")
        unmatched_df = _join_within_tolerance(
            tiled_left_df,
            times_df,
            [*block_keys, "_row"],
            time_col,
            tolerance,
            "left_anti",
        )
        tiled_right_df = _assign_tiles(
            right_df,
            grid_df,
            _row=_explode_salts("_rows"),
            _column=_hash_salt("_columns"),
        )
        tiled_right_df = tiled_right_df.drop("_rows", "_columns").hint("merge")
        sides = (
            tiled_left_df.withColumn("_column", _explode_salts("_columns")),
            tiled_right_df,
        )
        matched_df = _join_within_tolerance(
            *sides, [*block_keys, "_row", "_column"], time_col, tolerance, "inner"
        )
        joined_df = matched_df.unionByName(unmatched_df, allowMissingColumns=True)
        joined_df = joined_df.drop("_rows", "_columns", "_row", "_column")
    return joined_df.drop("_block")


def _join_block_width(tolerance: int) -> int:
    return max(2 * tolerance, 1)


def _estimate_join_cost(side_filters: Sequence[str]) -> Column:
    return expr(
        " * ".join(
            f"double(greatest(count_if({predicate}), 1))" for predicate in side_filters
        )
    )


def _replicate_to_blocks(df: DataFrame, time_col: str, tolerance: int) -> DataFrame:
    return _assign_time_blocks(
        df, time_col, _join_block_width(tolerance), tolerance
    ).withColumnRenamed(time_col, "_other_time")


def _join_within_tolerance(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
    how: str,
) -> DataFrame:
    key_aliases = {name: f"_other_{name}" for name in keys}
    keys_match_sql = " AND ".join(
        f"{name} = {alias}" for name, alias in key_aliases.items()
    )
    condition = expr(
        f"{keys_match_sql} AND {_within_tolerance_sql(time_col, '_other_time', tolerance)}"
    )
    joined_df = left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how)
    return joined_df.drop("_other_time", *key_aliases.values())


def _compute_tile_grid(
    left_df: DataFrame, right_df: DataFrame, block_keys: list[str]
) -> DataFrame:
    """Compute the tile grid dimensions (`_rows` and `_columns`) for each skewed block."""

    def num_splits_sql(count_col: str, other_count_col: str) -> str:
        return f"ceil({count_col} / greatest({math.isqrt(SKEWED_BLOCK_THRESHOLD)}, {SKEWED_BLOCK_THRESHOLD} / {other_count_col}))"

    combined_df = left_df.selectExpr(*block_keys, "true AS is_left").union(
        right_df.selectExpr(*block_keys, "false")
    )
    counts_df = combined_df.groupBy(block_keys).agg(
        expr("double(greatest(count_if(is_left), 1)) AS lefts"),
        expr("double(greatest(count_if(NOT is_left), 1)) AS rights"),
    )
    return counts_df.filter(f"lefts * rights > {SKEWED_BLOCK_THRESHOLD}").selectExpr(
        *block_keys,
        f"{num_splits_sql('lefts', 'rights')} AS _rows",
        f"{num_splits_sql('rights', 'lefts')} AS _columns",
    )


def _assign_tiles(df: DataFrame, grid_df: DataFrame, **tile_cols: Column) -> DataFrame:
    with_grid_df = df.join(grid_df, grid_df.drop("_rows", "_columns").columns, "left")
    return with_grid_df.fillna(1, ["_rows", "_columns"]).withColumns(tile_cols)


def _hash_salt(num_salts_col: str) -> Column:
    return expr(f"pmod(xxhash64(*), {num_salts_col})")


def _explode_salts(num_salts_col: str) -> Column:
    return expr(f"explode(sequence(0, {num_salts_col} - 1))")
