"""Per-key cooldown: an event passes if enough time has elapsed since the last passed event.

Each decision depends on earlier ones, but no single task processes all events for a key:

1. Split each key's timeline into blocks spanning a fixed number of cooldown periods.
2. Summarize each block. Earlier blocks only affect which event passes first, so compute the last
   passed event for every possible first event in one vectorized step.
3. Scan these small summaries in time order to find each block's actual initial state.
4. Apply the cooldown within each block independently.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    pandas_udf,
    pmod,
    sort_array,
    unix_micros,
)

from wardwatch.functions.times import DISTANT_PAST
from wardwatch.operators.proximity import interval_join
from wardwatch.runtime import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COOLDOWNS_PER_BLOCK = 24


def compute_cooldown_blocks(
    events_df: DataFrame, keys: Sequence[str], time_col: str, wait: Column
) -> DataFrame:
    """Apply the cooldown and return one row per key and block.

    `times` holds all event times, `passed` those that passed, and `carried` the last passed time
    before the block. All three are in microseconds, as is `wait`, which must be positive and
    constant within a key. Keys must be non-null, and times must be unique within a key.
    """
    block_width = col("wait") * COOLDOWNS_PER_BLOCK
    blocks_df = materialize(
        events_df.select(
            *keys, unix_micros(time_col).alias("at"), wait.cast("bigint").alias("wait")
        )
        .groupBy(*keys, "wait", (col("at") - pmod("at", block_width)).alias("block"))
        .agg(sort_array(collect_list("at")).alias("times"))
    )
    summarize_udf = pandas_udf(
        _summarize_blocks, "entries array<bigint>, exits array<bigint>"
    )
    initial_state_df = (
        blocks_df.select(
            *keys,
            "block",
            "wait",
            summarize_udf("times", "block", "wait").alias("summary"),
        )
        .select(*keys, "block", "wait", "summary.*")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "block")
        .mapInPandas(
            lambda batches: _chained(batches, list(keys)),
            blocks_df.select(*keys, "block", col("block").alias("carried")).schema,
        )
    )
    passed_sql = """
        aggregate(
            times,
            array(carried),
            (kept, at) -> IF(at - element_at(kept, -1) >= wait, array_append(kept, at), kept),
            kept -> slice(kept, 2, size(kept)))
    """
    initialized_df = blocks_df.join(initial_state_df.hint("merge"), [*keys, "block"])
    return initialized_df.withColumn("passed", expr(passed_sql))


def decisions(
    events_df: DataFrame, keys: Sequence[str], time_col: str, wait: int
) -> DataFrame:
    """Return each event's keys, time and `last_passed_at`, the last passed time at or before it."""
    return (
        compute_cooldown_blocks(events_df, keys, time_col, lit(max(wait, 1)))
        .selectExpr(
            *keys, "array_prepend(passed, carried) AS passed", "explode(times) AS at"
        )
        .selectExpr(
            *keys,
            f"timestamp_micros(at) AS {time_col}",
            "timestamp_micros(array_max(filter(passed, pass -> pass <= at))) AS last_passed_at",
        )
    )


def passing(
    events_df: DataFrame, keys: Sequence[str], time_col: str, wait: int
) -> DataFrame:
    """Return the keys and times of events that pass the cooldown."""
    return (
        compute_cooldown_blocks(events_df, keys, time_col, lit(max(wait, 1)))
        .selectExpr(*keys, "explode(passed) AS at")
        .selectExpr(*keys, f"timestamp_micros(at) AS {time_col}")
    )


def filter_outside_cooldown(
    events_df: DataFrame,
    passed_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    wait: int,
) -> DataFrame:
    """Keep events at least `wait` before or after every event in `passed_df` with the same key."""
    right_dfs = {time_col: passed_df.select(*keys, time_col)}
    return interval_join(
        events_df, keys, time_col, max(wait - 1, 0), right_dfs, "left_anti"
    )


def block_summary(
    times: np.ndarray, start: int, wait: int
) -> tuple[np.ndarray, np.ndarray]:
    """Summarize a block as `(entries, exits)`.

    `exits` holds each possible last passed time, and `entries` the latest first passed time that
    leads to it. A cooldown from an earlier block expires within `wait` of the block start, so only
    events up to the first one after that point can pass first. All candidates are evaluated at once.
    """
    num_candidates = min(np.searchsorted(times, start + wait) + 1, len(times))
    last_passed = times[:num_candidates].copy()
    while (can_advance := last_passed + wait <= times[-1]).any():
        last_passed[can_advance] = times[
            np.searchsorted(times, last_passed[can_advance] + wait)
        ]
    distinct_mask = np.append(last_passed[1:] != last_passed[:-1], True)
    return times[:num_candidates][distinct_mask], last_passed[distinct_mask]


def _summarize_blocks(
    times: pd.Series, starts: pd.Series, waits: pd.Series
) -> pd.DataFrame:
    return pd.DataFrame(
        map(block_summary, times, starts, waits), columns=["entries", "exits"]
    )


def _chained(
    batches: Iterator[pd.DataFrame], keys: list[str]
) -> Iterator[pd.DataFrame]:
    """Scan summaries sorted by key and time, yielding the last passed time before each block."""
    current_key, last_passed = None, DISTANT_PAST
    for batch in batches:
        initial_states = []
        batch_keys = batch[keys].itertuples(index=False, name=None)
        for key, wait, entries, exits in zip(
            batch_keys, batch.wait, batch.entries, batch.exits
        ):
            if key != current_key:
                current_key, last_passed = key, DISTANT_PAST
            initial_states.append(last_passed)
            entry_index = np.searchsorted(entries, last_passed + wait)
            if entry_index < len(exits):
                last_passed = int(exits[entry_index])
        yield batch[[*keys, "block"]].assign(carried=initial_states)
