"""Rate limiting with a per-key cooldown and a global hourly cap.

The shared counter makes decisions sequential across all keys: a capped event starts no cooldown,
and an event in cooldown does not affect the counter. Two properties allow exact results without
processing every event in a single task:

* All state expires after an inactivity gap longer than both the hourly window and the cooldown.
  The sessions between such gaps (the `stretch` column) are processed independently, in parallel.
* In a busy hour, so many keys have events that the cap is guaranteed to be reached early, and all
  cooldowns expire before the next window starts. That start depends only on event times, so each
  busy day is summarized, in parallel, as a mapping from its first window start to its last.
  Chaining these summaries gives a split point in every day across which no state carries over.
"""

import math
import sys
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    sort_array,
    unix_micros,
    when,
)

from wardwatch.functions.times import (
    DAY,
    DISTANT_FUTURE,
    DISTANT_PAST,
    HOUR,
    block_start,
)
from wardwatch.operators.cooldown import block_summary, filter_outside_cooldown
from wardwatch.operators.joins import look_up, total_bytes
from wardwatch.operators.sequences import runs
from wardwatch.runtime import materialize, materialize_with_metrics

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sessions with more events than this are split further.
EVENTS_PER_TASK = 250_000
SUMMARIZED_TOGETHER = DAY

_UNKNOWN_STATE_DEFAULTS = {
    "known_start": DISTANT_PAST,
    "known_used": 0,
    "leap": DISTANT_PAST,
}


@dataclass
class _ThrottleState:
    """State of the hourly counter and the per-key cooldowns. Times are in microseconds."""

    wait: int
    cap: int
    started: int = DISTANT_PAST
    used: int = 0
    last_pass: dict[tuple, int] = field(default_factory=dict)

    def admits(
        self, at: int, known_start: int, known_used: int, leap: int, *key
    ) -> bool:
        """Update the state with the next event and return whether it is accepted.

        The event may fall in a window known from a previous result. If it opens a new window and
        has a `leap`, the state jumps to a window that starts at `leap` with its cap reached.
        """
        if at - self.last_pass.get(key, DISTANT_PAST) < self.wait:
            return False
        if known_start > self.started:
            self._start(known_start, known_used)
        elif at - self.started > HOUR:
            if leap > DISTANT_PAST:
                self._start(leap, self.cap)
                return True
            self._start(at, 0)
        if self.used >= self.cap:
            return False
        self.used += 1
        self.last_pass[key] = at
        return True

    def next_chance(self, known_start: int, key: tuple) -> int:
        """Return the earliest time an event with this key and known window can change the state."""
        cooldown_end = self.last_pass.get(key, DISTANT_PAST) + self.wait
        is_capped = self.used >= self.cap and known_start <= self.started
        return max(cooldown_end, self.started + HOUR + 1) if is_capped else cooldown_end

    def _start(self, at: int, used: int) -> None:
        self.started, self.used = at, used
        self.last_pass = {
            key: t for key, t in self.last_pass.items() if at - t < self.wait
        }


def _throttle_events(
    batches: Iterator[pd.DataFrame], state: _ThrottleState
) -> Iterator[pd.DataFrame]:
    """Process sorted events and yield the accepted ones with their window start times."""
    for batch in batches:
        events = enumerate(zip(*(batch[column].tolist() for column in batch)))
        window_starts = {
            index: state.started for index, event in events if state.admits(*event)
        }
        yield batch.iloc[list(window_starts)].assign(
            started=np.fromiter(window_starts.values(), np.int64)
        )


def _merge_summaries(
    batches: Iterator[pd.DataFrame], state: _ThrottleState
) -> Iterator[pd.DataFrame]:
    """K-way merge summaries sorted by first event time, yielding the target of each state jump.

    A heap orders the summaries by their next eligible event; binary search skips ineligible ones.
    """
    heap, tiebreakers = [], count()

    def advance_until(end: float) -> Iterator[int]:
        while heap and heap[0][0] < end:
            at, key, tiebreaker, summary = heappop(heap)
            times, known_start, known_used, leap, reaches_cap = summary
            leap = at if reaches_cap else leap
            if (
                state.admits(at, known_start, known_used, leap, *key)
                and state.started == leap
            ):
                yield leap
            next_index = bisect_left(
                times, max(at + 1, state.next_chance(known_start, key))
            )
            if next_index < len(times):
                heappush(heap, (int(times[next_index]), key, tiebreaker, summary))

    for batch in batches:
        jumps = []
        for row in zip(*(batch[column].tolist() for column in batch)):
            at, summary, key = row[0], row[1:6], row[6:]
            jumps += advance_until(at)
            heappush(heap, (at, key, next(tiebreakers), summary))
        yield pd.DataFrame({"leap": jumps}, dtype=np.int64)
    yield pd.DataFrame({"leap": list(advance_until(math.inf))}, dtype=np.int64)


def _compute_jumps(busy: pd.DataFrame) -> pd.DataFrame:
    times = np.unique(busy["at"])
    entry_times, exit_times = block_summary(times, times[0], HOUR + 1)
    return pd.DataFrame(
        {"stretch": busy["stretch"].iloc[0], "at": entry_times, "leap": exit_times}
    )


@dataclass(frozen=True)
class Throttle:
    """Rate limiter for events ordered by `time` and then `keys`, which together must be unique.

    An event is accepted unless another with the same key was accepted less than `wait` microseconds
    earlier, or `cap` events have been accepted in the current window. A new window opens with the
    first event that is not in cooldown and is more than an hour after the previous window's start.
    """

    keys: Sequence[str]
    time: str
    wait: int
    cap: int

    def __post_init__(self) -> None:
        if self.cap < 1 or self.wait < 0:
            raise ValueError(
                "The cap must be at least 1, and the cooldown cannot be negative."
            )

    @property
    def memory(self) -> int:
        """The state TTL: how long an accepted event can affect later decisions."""
        return max(HOUR, self.wait)

    def passing(
        self, events: DataFrame, previous_results: DataFrame | None = None
    ) -> DataFrame:
        """Return the keys, time and `counter_started_at` of the accepted events.

        `events` is scanned several times. `previous_results` may lie before or after these events
        and are never revised. An event within the cooldown of a previous result is suppressed, and
        an event within any of their windows counts towards the latest such window.
        """
        candidates = self._sequence(events, previous_results)
        sessions, size_bytes, max_session_events = materialize_with_metrics(
            self._stretches(candidates), total_bytes(), F.max("size")
        )
        partition_cols = [col("stretch")]
        distribution_cols = ["at", *self.keys]
        if max_session_events > EVENTS_PER_TASK and self._slot > 0:
            sessionized = look_up(
                candidates, sessions, size_bytes, ["hour"], distribution_cols
            )
            split_points = self._cuts(sessionized.where(col("size") > EVENTS_PER_TASK))
            window = Window.partitionBy("stretch").orderBy("hour")
            previous_split = F.max("cut").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
            sessions, size_bytes = materialize_with_metrics(
                sessions.join(split_points, "hour", "left").withColumn(
                    "last_cut", previous_split
                ),
                total_bytes(),
            )
            partition_cols.append(expr("IF(at > cut, cut, last_cut)"))
        sessionized = look_up(
            candidates, sessions, size_bytes, ["hour"], distribution_cols
        ).repartition(*partition_cols)
        return self._walked(
            sessionized.withColumn("leap", lit(DISTANT_PAST))
        ).selectExpr(
            *self.keys,
            f"timestamp_micros(at) AS {self.time}",
            "timestamp_micros(started) AS counter_started_at",
        )

    def decisions(self, events: DataFrame) -> DataFrame:
        """Add `counter_started_at` and an `outcome` of 'sent', 'cooldown' or 'capped' to each event.

        Both are derived from the events accepted shortly before it. The cap bounds their number,
        so they are looked up as small arrays per clock hour.
        """
        accepted, size_bytes = materialize_with_metrics(
            self.passing(events), total_bytes()
        )
        num_hours = math.ceil(self.wait / HOUR) + 2
        hour = block_start(self.time, HOUR)
        at = f"unix_micros({self.time})"
        sort_key = f"struct({self.time}, {', '.join(self.keys)})"
        affected_hours = explode(
            sequence(hour, hour + (num_hours - 1) * HOUR, lit(HOUR))
        )
        accepted_by_hour = accepted.withColumn("hour", affected_hours)
        lookup_specs = {
            "passes": (accepted_by_hour, ["hour", *self.keys], at),
            "starts": (
                accepted_by_hour.where(f"{self.time} = counter_started_at"),
                ["hour"],
                sort_key,
            ),
        }
        enriched = events.withColumn("hour", hour)
        for name, (source_df, join_keys, value_expr) in lookup_specs.items():
            lookup_df = source_df.groupBy(join_keys).agg(
                expr(f"collect_list({value_expr}) AS {name}")
            )
            enriched = look_up(
                enriched,
                lookup_df,
                size_bytes * num_hours,
                join_keys,
                [self.time, *self.keys],
            )
        elapsed_expr = f"{at} - array_max(filter(passes, pass -> pass <= {at}))"
        return enriched.withColumn("waited", expr(elapsed_expr)).selectExpr(
            *events.columns,
            f"""CASE WHEN waited = 0 THEN 'sent' WHEN waited < {self.wait} THEN 'cooldown'
                     ELSE 'capped' END AS outcome""",
            f"array_max(filter(starts, s -> s <= {sort_key})).{self.time} AS counter_started_at",
        )

    @property
    def _slot(self) -> int:
        """The slot length, such that any hour minus a cooldown at each end contains a full slot."""
        return (HOUR - 2 * self.wait) // 2

    def _sequence(
        self, events: DataFrame, previous_results: DataFrame | None
    ) -> DataFrame:
        """Return still-eligible events with the start and count of any known window they are in."""
        time_cols = unix_micros(self.time).alias("at"), block_start(
            self.time, HOUR
        ).alias("hour")
        events = events.select(*self.keys, self.time, *time_cols)
        if previous_results is None:
            return events.withColumns(
                {"known_start": lit(DISTANT_PAST), "known_used": lit(0)}
            )
        start_hour = block_start("counter_started_at", HOUR)
        window_struct = "struct(unix_micros(counter_started_at) AS known_start, count AS known_used)"
        windows_by_hour, size_bytes = materialize_with_metrics(
            previous_results.groupBy("counter_started_at")
            .count()
            .withColumn("hour", explode(array(start_hour, start_hour + HOUR)))
            .groupBy("hour")
            .agg(expr(f"collect_list({window_struct}) AS known")),
            total_bytes(),
        )
        events = filter_outside_cooldown(
            events, previous_results, self.keys, self.time, self.wait
        )
        latest_window = f"array_max(filter(known, one -> at - one.known_start BETWEEN 0 AND {HOUR}))"
        return materialize(
            look_up(events, windows_by_hour, size_bytes, ["hour"], ["at", *self.keys])
            .withColumn("known", expr(latest_window))
            .where(f"known IS NULL OR known.known_used < {self.cap}")
            .select(*self.keys, "at", "hour", "known.*")
        )

    def _stretches(self, events: DataFrame) -> DataFrame:
        """Sessionize events, mapping each clock hour to its session (`stretch`) and its `size`."""
        hourly_bounds = (
            events.groupBy("hour")
            .agg(
                expr("array_distinct(array(min(at), max(at))) AS ends"),
                expr("count(*) AS n"),
            )
            .selectExpr("n", "posexplode(ends) AS (side, at)")
            .selectExpr("timestamp_micros(at) AS time", "IF(side = 0, n, 0) AS size")
        )
        month = block_start("time", 30 * DAY)
        sessions = runs(
            hourly_bounds, [], "time", month, {"size": F.sum}, max_gap=self.memory
        )
        hours = sequence(
            block_start("started_at", HOUR), unix_micros("ended_at"), lit(HOUR)
        )
        session_id = unix_micros("started_at").alias("stretch")
        return sessions.select(explode(hours).alias("hour"), session_id, "size")

    def _cuts(self, events: DataFrame) -> DataFrame:
        """Find split points (`cut` and its clock `hour`) in large sessions where all state expires.

        One task per session chains the summaries of its busy and low-traffic periods. Under low
        traffic, keys compete for the cap, so each summary keeps the sorted times of a key and slot.
        """
        events = events.withColumn(
            "slot", block_start("timestamp_micros(at)", self._slot)
        )
        slots, size_bytes = materialize_with_metrics(self._slots(events), total_bytes())
        events = look_up(events, slots, size_bytes, ["slot"], ["at", *self.keys])
        low_traffic_summaries = (
            events.where("block IS NULL")
            .groupBy(
                "stretch", "slot", "fills", "known_start", "known_used", *self.keys
            )
            .agg(F.min("at").alias("at"), sort_array(collect_list("at")).alias("times"))
        )
        busy = events.where("block IS NOT NULL").select("stretch", "block", "at")
        schema = "stretch bigint, at bigint, leap bigint"
        jumps = busy.groupBy("stretch", "block").applyInPandas(_compute_jumps, schema)
        jumps = jumps.withColumn("times", array("at"))
        summaries = low_traffic_summaries.unionByName(
            jumps, allowMissingColumns=True
        ).repartition("stretch")
        split_points = self._chained(summaries).selectExpr(f"leap + {HOUR} AS cut")
        return split_points.withColumn(
            "hour", block_start("timestamp_micros(cut)", HOUR)
        )

    def _slots(self, events: DataFrame) -> DataFrame:
        """Return each slot with its `fills` flag and its busy `block`.

        `fills` means a window starting in the slot is guaranteed to reach the cap early; there is
        no such guarantee shortly before an event in a known window. `block` is null while a window
        that may not have reached the cap, or any of its cooldowns, can still be active.
        """
        shifted_slot = block_start(
            f"timestamp_micros(at - {self.wait + self._slot})", self._slot
        )
        lookahead_counts = events.groupBy(shifted_slot.alias("slot")).agg(
            count_distinct(*self.keys).alias("n")
        )
        asc_window = Window.partitionBy("stretch").orderBy("slot")
        period_start = block_start("timestamp_micros(slot)", SUMMARIZED_TOGETHER)
        horizon = self._slot + HOUR + self.wait
        desc_window = Window.partitionBy("stretch").orderBy(desc("slot"))
        next_known_slot = expr(f"min(IF(is_known, slot, {DISTANT_FUTURE}))").over(
            desc_window
        )
        reaches_cap = expr(f"coalesce(n, 0) >= {self.cap}") & (
            next_known_slot - col("slot") > horizon
        )
        is_busy = expr(f"slot - last_calm > {horizon}")
        return (
            events.groupBy("stretch", "slot")
            .agg(expr(f"max(known_start) > {DISTANT_PAST} AS is_known"))
            .join(lookahead_counts, "slot", "left")
            .withColumn("fills", reaches_cap)
            .withColumn(
                "last_calm",
                expr(f"max(IF(fills, {DISTANT_PAST}, slot))").over(asc_window),
            )
            .withColumn("block", when(is_busy, greatest(period_start, "last_calm")))
            .select("slot", "fills", "block")
        )

    def _chained(self, partitioned_df: DataFrame) -> DataFrame:
        wait, cap = self.wait, self.cap
        defaults = {**_UNKNOWN_STATE_DEFAULTS, "fills": False}
        summaries = partitioned_df.select("at", "times", *defaults, *self.keys).fillna(
            defaults
        )
        return summaries.sortWithinPartitions("at").mapInPandas(
            lambda batches: _merge_summaries(batches, _ThrottleState(wait, cap)),
            "leap bigint",
        )

    def _walked(self, partitioned_df: DataFrame) -> DataFrame:
        wait, cap = self.wait, self.cap
        events = partitioned_df.select(
            "at", "known_start", "known_used", "leap", *self.keys
        )
        events = events.fillna(_UNKNOWN_STATE_DEFAULTS)
        return events.sortWithinPartitions("at", *self.keys).mapInPandas(
            lambda batches: _throttle_events(batches, _ThrottleState(wait, cap)),
            events.selectExpr("*", "at AS started").schema,
        )
