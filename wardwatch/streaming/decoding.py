"""Streaming job that decodes messages into a typed events table and a quarantine table."""

from functools import partial

from pyspark.sql import DataFrame

from wardwatch.functions.times import Span
from wardwatch.runtime import materialize, run_concurrently
from wardwatch.sources.inputs import ParquetStreamSource
from wardwatch.sources.messages import decode, get_rejected_messages, get_valid_events
from wardwatch.sources.table import Table


def run(
    source: ParquetStreamSource, output_dir: str, checkpoint_root: str
) -> DataFrame:
    """Write each new message once to the events or quarantine table, and return the stored events.

    Duplicate messages have the same arrival time, so each batch is deduplicated only against
    existing rows in its own arrival time range. This avoids keeping state for seen IDs.
    """
    spark, stream_df = source.spark, source.stream()
    events_table = Table(spark, f"{output_dir}/sensor_events", ["event_id"])
    quarantine_table = Table(spark, f"{output_dir}/rejected_messages", ["message_id"])
    schema_df = decode(stream_df)
    events_table.add_columns(get_valid_events(schema_df).schema)
    quarantine_table.add_columns(get_rejected_messages(schema_df).schema)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        bound_exprs = (f"unix_micros({agg}(received_at))" for agg in ("min", "max"))
        min_micros, max_micros = batch_df.selectExpr(*bound_exprs).first()
        if min_micros is None:
            return
        decoded_df = materialize(decode(batch_df.distinct()))
        outputs = {
            events_table: get_valid_events(decoded_df),
            quarantine_table: get_rejected_messages(decoded_df).filter(
                "reason != 'late'"
            ),
        }
        span = Span(min_micros, max_micros + 1)
        run_concurrently(
            spark,
            (partial(_append_new_rows, *output, span) for output in outputs.items()),
        )

    writer = stream_df.writeStream.foreachBatch(write_batch).trigger(availableNow=True)
    writer.option(
        "checkpointLocation", f"{checkpoint_root}/checkpoint"
    ).start().awaitTermination()
    return events_table.read()


def _append_new_rows(table: Table, rows: DataFrame, arrivals: Span) -> None:
    existing_df = table.read(arrivals).filter(arrivals.holds("received_at"))
    table.append(rows.join(existing_df, table.key, "left_anti"), arrivals)
