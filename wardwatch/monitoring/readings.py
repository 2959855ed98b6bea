"""Build readings: one row per patient and vitals timestamp, enriched from their other sensors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wardwatch.functions.times import SECOND, Span
from wardwatch.functions.values import finite_or_null
from wardwatch.operators.joins import broadcast_if_small
from wardwatch.operators.proximity import Timeline, interval_join
from wardwatch.operators.ranking import top_row_per_key
from wardwatch.schemas import (
    SECONDARY_TOPICS,
    EVENT_FIELDS,
    MEASUREMENT_FIELDS,
    PROFILE_FIELDS,
    TOPIC_NAMES,
    TOPICS,
    VITALS,
    Topic,
)

# Maximum time difference between a vitals event and a matching event from another sensor.
MATCH_TOLERANCE = 10 * SECOND

# Neutral defaults, as SQL literals, for measurements that no sensor supplied.
DEFAULTS = {
    "systolic_bp": "120",
    "diastolic_bp": "80",
    "glucose_level": "100D",
    "steps": "0",
    "activity_level": "'Unknown'",
    "exercise_type": "'None'",
    "exercise_intensity": "'Low'",
    "fall_detected": "false",
    "skin_temperature": "36D",
    "battery_level": "100D",
}

READING_KEY = ("patient_id", "reading_time")
SOURCE_FIELDS = ("event_id", "sensor_id", "sensor_type", "battery_level")
SOURCE_COLUMNS = (
    *(f"{topic.prefix}_sensor_id" for topic in TOPICS),
    "source_sensor_ids",
    "source_sensor_types",
)
READING_COLUMNS = (
    *READING_KEY,
    *SOURCE_COLUMNS,
    *MEASUREMENT_FIELDS,
    "battery_level",
    *PROFILE_FIELDS,
)

IS_VITALS = f"topic = '{VITALS.name}'"
# Per-patient timeline over the output of `index_events_by_topic`, anchored on vitals events.
VITALS_TIMELINE = Timeline(
    ["patient_id"], "event_time", anchor="topic_no = 0", reach=MATCH_TOLERANCE
)


def is_valid_event() -> Column:
    """Check that an event has a known topic and a non-null patient id and event time."""
    return expr(
        f"topic IN {TOPIC_NAMES} AND patient_id IS NOT NULL AND event_time IS NOT NULL"
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep only valid events and replace non-finite numbers with null."""
    return _nullify_non_finite(events.filter(is_valid_event()))


def _nullify_non_finite(events: DataFrame) -> DataFrame:
    double_cols = [name for name, dtype in EVENT_FIELDS.items() if dtype == "double"]
    return events.withColumns({name: finite_or_null(name) for name in double_cols})


def index_events_by_topic(events: DataFrame) -> DataFrame:
    """Keep valid events and add `topic_no`, the topic's index in `TOPICS`, as a cheap sort key."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {idx}" for idx, name in enumerate(TOPIC_NAMES)
    )
    return events.filter(is_valid_event()).selectExpr(
        "*", f"CASE topic {when_clauses} END AS topic_no"
    )


def reading_keys(events: DataFrame) -> DataFrame:
    """Return the patient id and reading time of every valid vitals event, including duplicates."""
    vitals = events.filter(is_valid_event()).filter(IS_VITALS)
    return vitals.selectExpr("patient_id", "event_time AS reading_time")


def deduplicate_vitals(events: DataFrame) -> DataFrame:
    """Keep the last captured vitals event per reading, treating it as a correction."""
    vitals = (
        filter_valid_events(events)
        .filter(IS_VITALS)
        .withColumnRenamed("event_time", "reading_time")
    )
    return top_row_per_key(vitals, ["reading_time", "patient_id"], ["event_id"])


def match_sensors(events: DataFrame, thin_first: bool = False) -> DataFrame:
    """Attach the nearest event from every other topic to each reading's vitals event as a struct.

    Ties are broken by latest event time, then highest sensor id, then highest event id. Vitals
    events with the same timestamp are deduplicated by highest event id alone.
    """
    ranked = index_events_by_topic(events).selectExpr(
        "*", f"IF({IS_VITALS}, NULL, sensor_id) AS rank"
    )
    deduplicated = VITALS_TIMELINE.place_greatest(
        ranked, "topic_no", ["rank", "event_id"], thin_first
    )
    cleaned = _nullify_non_finite(deduplicated)
    nearest = {
        topic.prefix: VITALS_TIMELINE.nearest(topic.prefix)
        for topic in SECONDARY_TOPICS
    }
    matched = VITALS_TIMELINE.anchors(
        cleaned.selectExpr("*", *map(_topic_struct_sql, SECONDARY_TOPICS)), nearest
    )
    return matched.withColumnRenamed("event_time", "reading_time")


def _topic_struct_sql(topic: Topic) -> str:
    fields = ", ".join(("_at", *SOURCE_FIELDS, *topic.fields))
    return f"IF(topic_no = {TOPICS.index(topic)}, struct({fields}), NULL) AS {topic.prefix}"


def _field_paths_across_topics(name: str) -> list[str]:
    return [name, *(f"{topic.prefix}.{name}" for topic in SECONDARY_TOPICS)]


def measurements_with_defaults() -> list[str]:
    """Build SQL expressions for all measurements and the lowest battery level, with defaults.

    The expressions apply to a vitals row and its matched structs.
    """
    default_battery = DEFAULTS["battery_level"]
    battery_sql = ", ".join(
        f"coalesce({level}, {default_battery})"
        for level in _field_paths_across_topics("battery_level")
    )
    secondary_exprs = (
        f"coalesce({topic.prefix}.{name}, {DEFAULTS[name]}) AS {name}"
        for topic in SECONDARY_TOPICS
        for name in topic.fields
    )
    return [*VITALS.fields, *secondary_exprs, f"least({battery_sql}) AS battery_level"]


def enrich(events: DataFrame, thin_first: bool = False) -> DataFrame:
    """Build enriched readings from `events`, which are counted up front to detect skewed blocks.

    In addition to `READING_COLUMNS`, each reading has the `received_at` of its vitals event and
    the `SOURCE_FIELDS` of the event matched from each topic, such as `bp_event_id`.

    With `thin_first`, events are always pre-deduplicated and `events` is evaluated only once.
    """
    return match_sensors(events, thin_first).selectExpr(
        *READING_KEY,
        *(
            f"{field} AS {topic.prefix}_{name}"
            for name in SOURCE_FIELDS
            for topic, field in zip(
                TOPICS, _field_paths_across_topics(name), strict=True
            )
        ),
        f"concat_ws(',', {', '.join(_field_paths_across_topics('sensor_id'))}) AS source_sensor_ids",
        f"concat_ws(',', {', '.join(_field_paths_across_topics('sensor_type'))}) AS source_sensor_types",
        *measurements_with_defaults(),
        *PROFILE_FIELDS,
        "received_at",
    )


def near(
    df: DataFrame, time_col: str, keys: DataFrame, tolerance: int = MATCH_TOLERANCE
) -> DataFrame:
    """Keep rows whose `time_col` is within `tolerance` of a same-patient reading time in `keys`."""
    return interval_join(
        df, ["patient_id"], time_col, tolerance, {"reading_time": keys}, "left_semi"
    )


def enrich_time_range(events: DataFrame, span: Span) -> DataFrame:
    """Build the readings in a time range, scanning only the events that could match them."""
    scan_span = Span(span.since - MATCH_TOLERANCE, span.until + MATCH_TOLERANCE)
    return enrich(events.filter(scan_span.holds("event_time"))).filter(
        span.holds("reading_time")
    )


def get_latest_readings(events: DataFrame) -> DataFrame:
    """Return each patient's latest reading, sorting and matching only the events near it."""
    by_patient = reading_keys(events).groupBy("patient_id")
    keys = broadcast_if_small(by_patient.agg(expr("max(reading_time) AS reading_time")))
    candidates = enrich(near(events, "event_time", keys), thin_first=True)
    return candidates.join(keys, list(READING_KEY), "left_semi")
