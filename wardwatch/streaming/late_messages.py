"""Replay late messages from quarantine into the monitoring tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros

from wardwatch.functions.times import MINUTE, Span, block_start
from wardwatch.ml.registry import NO_MODELS, Models
from wardwatch.monitoring.repair import backfill
from wardwatch.monitoring.store import MonitorStore
from wardwatch.runtime import materialize_with_metrics
from wardwatch.sources import files
from wardwatch.sources.messages import decode, get_valid_events
from wardwatch.streaming.journal import Journal

# Journal batch ID reserved for replayed events. Streaming batch IDs start at 0.
_REPLAY_BATCH_ID = -1


def replay_late_messages(store: MonitorStore, models: Models = NO_MODELS) -> DataFrame:
    """Backfill the one-minute windows affected by late messages in all five tables.

    Sent notifications are left unchanged. Returns the stored minute metrics with counts of readings
    added, alerts added and alerts withdrawn, plus each patient's latest reading time.
    """
    if not files.exists(store.spark, store.journal_folder):
        raise FileNotFoundError(f"The monitoring job has not run on {store.location}.")
    old_readings_df = store.readings.read()
    old_alerts_df = store.alerts.read()
    if store.quarantine.exists():
        _ingest_late_events(store, models)

    changes = [
        _flag_missing_rows(
            old_readings_df, store.readings.read(), "reading_time", "readings_added"
        ),
        _flag_missing_rows(
            old_alerts_df, store.alerts.read(), "alert_time", "alerts_added"
        ),
        _flag_missing_rows(
            store.alerts.read(), old_alerts_df, "alert_time", "alerts_withdrawn"
        ),
    ]
    flag_columns = [change_df.columns[-1] for change_df in changes]
    changes = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), changes)
    counts_df = changes.groupBy(store.minutes.key).agg(
        *(F.count(name).alias(name) for name in flag_columns)
    )
    latest_df = store.latest_status.read()
    return (
        store.minutes.read()
        .drop("processed_at")
        .join(counts_df, store.minutes.key, "left")
        .fillna(0, flag_columns)
        .join(
            latest_df.selectExpr("patient_id", "reading_time AS latest_reading_time"),
            "patient_id",
        )
    )


def _ingest_late_events(store: MonitorStore, models: Models) -> None:
    events_df = get_valid_events(
        decode(store.quarantine.read().filter("reason = 'late'"))
    )
    event_micros = unix_micros("event_time")
    late_df, count, min_micros, max_micros = materialize_with_metrics(
        events_df, F.count("*"), F.min(event_micros), F.max(event_micros)
    )
    if count:
        journal = Journal(store.spark, store.journal_folder)
        journal.add(late_df, Span(min_micros, max_micros + 1), _REPLAY_BATCH_ID)
        backfill(store, late_df, journal.around(), models)


def _flag_missing_rows(
    reference_df: DataFrame, df: DataFrame, time_column: str, flag_column: str
) -> DataFrame:
    window_start = timestamp_micros(block_start(time_column, MINUTE)).alias(
        "window_start"
    )
    missing_df = df.join(reference_df, ["patient_id", time_column], "left_anti")
    return missing_df.select("patient_id", window_start, lit(True).alias(flag_column))
