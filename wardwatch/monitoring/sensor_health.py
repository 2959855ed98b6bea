"""Sensor health reports: late events, match coverage, unreported falls, gaps and low batteries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from wardwatch.functions.alerts import is_low_battery
from wardwatch.functions.times import DAY, HOUR, MINUTE, SECOND, block_start, utc_date
from wardwatch.functions.values import finite_or_null, is_not_blank
from wardwatch.monitoring.readings import (
    VITALS_TIMELINE,
    MATCH_TOLERANCE,
    is_valid_event,
    match_sensors,
    index_events_by_topic,
)
from wardwatch.operators.proximity import Timeline
from wardwatch.operators.sequences import runs, with_preceding_max, with_lags
from wardwatch.schemas import SECONDARY_TOPICS, FALL_SAFETY, TOPICS, VITALS
from wardwatch.sources.messages import MAX_DELAY, is_late

# A sensor is considered silent if it sends no events for longer than this.
SILENCE_THRESHOLD = MINUTE


def summarize_lateness(events: DataFrame) -> DataFrame:
    """Count late events and events behind the watermark, per topic and arrival date.

    An event is behind if it trails the maximum event time already received on its topic by more
    than `MAX_DELAY`, in which case an event-time watermark would drop it.
    """
    timestamped = events.filter("event_time IS NOT NULL")
    deduplicated = timestamped.select(
        "event_id", "topic", "event_time", "received_at"
    ).distinct()
    # Keep time blocks short, since each one holds a topic's events for all patients.
    block = block_start("received_at", 10 * SECOND)
    return (
        with_preceding_max(
            deduplicated, ["topic"], "received_at", block, "event_time", "newest"
        )
        .groupBy("topic", utc_date("received_at").alias("received_date"))
        .agg(
            expr("count(*) AS event_count"),
            count_if(is_late()).alias("late_count"),
            expr(
                f"count_if(unix_micros(newest) - unix_micros(event_time) > {MAX_DELAY})"
                " AS behind_count"
            ),
            expr(
                "max(unix_micros(received_at) - unix_micros(event_time)) AS max_delay_micros"
            ),
        )
    )


def summarize_match_coverage(events: DataFrame) -> DataFrame:
    """Count matched and ambiguous readings per patient and topic, with the mean match time gap."""
    # Cap the count at two events per timestamp, which is enough to detect ambiguous matches.
    event_counts = (
        index_events_by_topic(events)
        .groupBy("patient_id", "event_time", "topic_no")
        .agg(expr("IF(min(event_id) = max(event_id), 1, 2) AS events"))
    )
    timeline_df = VITALS_TIMELINE.place(event_counts)
    match_cols = {}
    stack_args = []
    for topic in SECONDARY_TOPICS:
        prefix = topic.prefix
        topic_idx = TOPICS.index(topic)
        timeline_df = timeline_df.selectExpr(
            "*", f"IF(topic_no = {topic_idx}, struct(_at, events), NULL) {prefix}"
        )
        match_cols[f"{prefix}_count"] = VITALS_TIMELINE.total_in_reach(
            col(f"{prefix}.events")
        )
        match_cols[f"{prefix}_gap"] = F.abs(
            VITALS_TIMELINE.nearest(prefix)["_at"] - col("_at")
        )
        stack_args.append(f"'{topic.name}', {prefix}_count, {prefix}_gap")
    unpivot_sql = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (topic, in_reach, gap)"
    )
    return (
        VITALS_TIMELINE.anchors(timeline_df, match_cols)
        .selectExpr("patient_id", unpivot_sql)
        .groupBy("patient_id", "topic")
        .agg(
            expr("count(*) AS reading_count"),
            expr("count_if(in_reach > 0) AS matched_count"),
            expr("count_if(in_reach > 1) AS ambiguous_count"),
            expr(f"avg(gap) / {SECOND} AS mean_gap_seconds"),
        )
    )


def find_unreported_falls(events: DataFrame) -> DataFrame:
    """Find unmatched falls, where no reading was within tolerance or another event was closer."""
    relevant_events = events.filter(is_valid_event()).filter(
        f"topic IN ('{VITALS.name}', '{FALL_SAFETY.name}')"
    )
    detections = relevant_events.filter(
        f"topic = '{FALL_SAFETY.name}' AND fall_detected"
    ).selectExpr("patient_id", "event_time AS fall_time", "received_at")
    # Emit a marker row at each reading's timestamp and another at that of its matched fall.
    markers = match_sensors(relevant_events).selectExpr(
        "patient_id",
        """stack(2, reading_time, 1, false,
                    IF(fall.fall_detected, timestamp_micros(fall._at), NULL), 0, true)
           AS (fall_time, readings, reported)""",
    )
    per_timestamp = (
        detections.unionByName(
            markers.filter("fall_time IS NOT NULL"), allowMissingColumns=True
        )
        .groupBy("patient_id", "fall_time")
        .agg(
            expr("min(received_at) AS first_received_at"),
            expr("sum(readings) AS readings"),
            expr("any(reported) AS reported"),
        )
    )
    is_unreported = "first_received_at IS NOT NULL AND reported IS NOT TRUE"
    fall_timeline = Timeline(
        ["patient_id"], "fall_time", is_unreported, MATCH_TOLERANCE
    )
    count_cols = {"nearby_readings": fall_timeline.total_in_reach(col("readings"))}
    return fall_timeline.anchors(
        fall_timeline.place(per_timestamp), count_cols
    ).selectExpr(
        "patient_id",
        "fall_time",
        "IF(nearby_readings = 0, 'no_vitals', 'displaced') AS reason",
        "nearby_readings",
        "first_received_at",
    )


def _filter_valid_sensor_events(events: DataFrame) -> DataFrame:
    return events.filter("event_time IS NOT NULL").filter(is_not_blank("sensor_id"))


def find_sensor_gaps(events: DataFrame) -> DataFrame:
    """Find gaps longer than a minute between a sensor's consecutive events."""
    # Such a gap cannot fit inside one bucket, so only each bucket's min and max times are needed.
    buckets = (
        _filter_valid_sensor_events(events)
        .groupBy(
            "sensor_id", block_start("event_time", SILENCE_THRESHOLD).alias("slot")
        )
        .agg(
            expr("min(event_time) AS silent_until"),
            expr("max(event_time) AS last_time"),
        )
    )
    day = block_start("silent_until", DAY)
    gap_sql = "(unix_micros(silent_until) - unix_micros(silent_from))"
    return (
        with_lags(
            buckets, ["sensor_id"], "slot", day, {"silent_from": ("last_time", 1)}
        )
        .filter(f"{gap_sql} > {SILENCE_THRESHOLD}")
        .select("sensor_id", "silent_from", "silent_until")
        .withColumn("silent_seconds", expr(f"{gap_sql} / {SECOND}"))
    )


def find_low_battery_periods(events: DataFrame) -> DataFrame:
    """Find each sensor's contiguous low-battery periods and their recovery times."""
    battery_levels = (
        _filter_valid_sensor_events(events)
        .filter(finite_or_null("battery_level") != 0)
        .groupBy("sensor_id", "event_time")
        .agg(expr("max_by(battery_level, event_id) AS min_battery"))
        .withColumns(
            {"is_low": is_low_battery("min_battery"), "event_count": expr("1L")}
        )
    )
    hour = block_start("event_time", HOUR)
    aggregations = {"event_count": F.sum, "min_battery": F.min}
    return (
        runs(
            battery_levels,
            ["sensor_id"],
            "event_time",
            hour,
            aggregations,
            same=["is_low"],
        )
        .filter("is_low")
        .selectExpr(
            "sensor_id",
            "started_at",
            "ended_at AS last_low_at",
            "event_count",
            "min_battery",
            "next_at AS recovered_at",
        )
    )
