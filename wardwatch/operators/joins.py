"""Join helpers that decide whether to broadcast based on measured size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, pmod

from wardwatch.runtime import materialize_with_metrics

BROADCAST_BYTES = 64 * 2**20
NUM_SALTS = 32


def total_bytes() -> Column:
    """Return an aggregate that estimates total size in bytes from the rows' JSON encoding."""
    return expr("sum(octet_length(to_json(struct(*))))")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize `df` and hint a broadcast join if it is small, or a sort-merge join otherwise."""
    materialized_df, size = materialize_with_metrics(df, total_bytes())
    return (
        broadcast(materialized_df)
        if size <= BROADCAST_BYTES
        else materialized_df.hint("merge")
    )


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    size: int,
    keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Left join `df`, which has skewed join keys, to a lookup table of `size` bytes.

    A small lookup table is broadcast. Otherwise the join is salted with a hash of `spread_by` to
    distribute each key across several tasks.
    """
    if size <= BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), list(keys), "left")
    salted_df = df.withColumn("_salt", pmod(F.hash(*spread_by), lit(NUM_SALTS)))
    salted_lookup_df = lookup_df.withColumn(
        "_salt", expr(f"explode(sequence(0, {NUM_SALTS - 1}))")
    )
    return salted_df.join(
        salted_lookup_df.hint("merge"), [*keys, "_salt"], "left"
    ).drop("_salt")
