"""Decode the broker's JSON messages into typed sensor events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, when

from wardwatch.functions.times import SECOND, parse_wire_time
from wardwatch.functions.values import finite_or_null, evaluate_once
from wardwatch.schemas import (
    EVENT_FIELDS,
    PROFILE_FIELDS,
    TOPIC_NAMES,
    TOPICS,
    VITALS,
    to_ddl,
)

# An event is late if the delay between its event time and arrival exceeds this threshold.
MAX_DELAY = 30 * SECOND

_ENVELOPE_FIELDS = ("event_id", "topic", "event_time", "received_at")
_PAYLOAD_FIELDS = {
    name: dtype for name, dtype in EVENT_FIELDS.items() if name not in _ENVELOPE_FIELDS
}
_TOPIC_BY_FIELD = {
    **{name: topic.name for topic in TOPICS for name in topic.fields},
    **dict.fromkeys(PROFILE_FIELDS, VITALS.name),
}
_DOUBLE_FIELDS = [name for name, dtype in EVENT_FIELDS.items() if dtype == "double"]
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_late(time_column: str = "event_time") -> Column:
    """Return a predicate for events received more than `MAX_DELAY` after their event time."""
    return expr(f"unix_micros(received_at) - unix_micros({time_column}) > {MAX_DELAY}")


def decode(messages_df: DataFrame) -> DataFrame:
    """Parse each message into event columns and a rejection `reason`, which is null if accepted.

    Rejected messages keep their `payload`. All topics are parsed in one pass; fields that have the
    wrong type or belong to another topic become null. Supports batch and streaming DataFrames.
    """
    # `from_json` ignores anything after the first JSON value, so wrap the payload in an array with
    # a sentinel. The payload is one complete object iff the sentinel parses as the second element.
    wrapped_json = expr(
        """concat('[', payload, ',{"_marker":', xxhash64(payload), '}]')"""
    )
    element_ddl = to_ddl(
        {**_PAYLOAD_FIELDS, "timestamp": "string", "_marker": "bigint"}
    )
    parsed = from_json(
        wrapped_json, f"array<struct<{element_ddl}>>", _STRICT_JSON_OPTIONS
    )
    is_object = expr(
        "size(parsed) = 2 AND fields IS NOT NULL AND get(parsed, 1)._marker = xxhash64(payload)"
    )
    reason = (
        when(~col("topic").isin(*TOPIC_NAMES), "unknown_topic")
        .when(~is_object.eqNullSafe(True), "bad_json")
        .when(expr("fields.patient_id IS NULL"), "no_patient")
        .when(expr("event_time IS NULL"), "bad_time")
        .when(is_late(), "late")
    )
    return (
        messages_df.withColumn("parsed", evaluate_once(parsed))
        .selectExpr("*", "message_id AS event_id", "get(parsed, 0) AS fields")
        .withColumn("event_time", parse_wire_time("fields.timestamp"))
        .withColumn("reason", reason)
        .selectExpr(
            *map(_event_column_expr, EVENT_FIELDS),
            "reason",
            "IF(reason IS NULL, NULL, payload) AS payload",
        )
        .withColumns({name: finite_or_null(name) for name in _DOUBLE_FIELDS})
    )


def _event_column_expr(name: str) -> str:
    if name in _ENVELOPE_FIELDS:
        return name
    if name in _TOPIC_BY_FIELD:
        return f"IF(topic = '{_TOPIC_BY_FIELD[name]}', fields.{name}, NULL) AS {name}"
    return f"fields.{name}"


def get_valid_events(decoded_df: DataFrame) -> DataFrame:
    """Return the events from well-formed messages, including late ones."""
    return decoded_df.filter("reason IS NULL OR reason = 'late'").selectExpr(
        *EVENT_FIELDS
    )


def get_rejected_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the deduplicated messages rejected by monitoring, with their rejection reasons."""
    rejected_df = decoded_df.filter("reason IS NOT NULL")
    columns = ("event_id AS message_id", "topic", "payload", "received_at", "reason")
    return rejected_df.selectExpr(*columns).distinct()
