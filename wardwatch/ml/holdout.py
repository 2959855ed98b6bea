"""Deterministic train/test split with exact proportions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, shiftright, xxhash64

from wardwatch.functions.values import translate

SEED = 42
TEST_FRACTION = 0.2
# Hashes are uniform, so their top bits split each stratum into 2**16 evenly sized buckets.
_BUCKET_BITS = 16


def with_holdout(
    df: DataFrame, key_cols: Sequence[str], stratum: str | None = None
) -> DataFrame:
    """Flag 20% of rows as `is_test`, optionally stratified by the low-cardinality `stratum` column.

    The rows with the smallest key hashes are held out, so the split does not depend on row order or
    partitioning. Bucket counts locate the cutoff hash while sorting only one bucket per stratum,
    and the rows can then be flagged without a shuffle.
    """
    stratum_expr = col(stratum) if stratum else lit("all")
    key_hash = xxhash64(lit(SEED), *key_cols)
    hashed_df = df.select(
        stratum_expr.alias("stratum"), key_hash.alias("draw")
    ).withColumn("bucket", shiftright("draw", 64 - _BUCKET_BITS))
    window = Window.partitionBy("stratum")
    cutoff_buckets = (
        hashed_df.groupBy("stratum", "bucket")
        .agg(expr("count(*) AS size"))
        .withColumn(
            "before", F.sum("size").over(window.orderBy("bucket")) - col("size")
        )
        .withColumn(
            "place", F.round(F.sum("size").over(window) * TEST_FRACTION) - col("before")
        )
        .filter("place BETWEEN 1 AND size")
        .collect()
    )
    if not cutoff_buckets:
        return df.withColumn("is_test", lit(False))
    cutoff_hashes = (
        hashed_df.filter(
            col("bucket")
            == translate("stratum", {b.stratum: b.bucket for b in cutoff_buckets})
        )
        .withColumn("place", row_number().over(window.orderBy("draw")))
        .filter(
            col("place")
            == translate("stratum", {b.stratum: b.place for b in cutoff_buckets})
        )
        .select("stratum", "draw")
        .collect()
    )
    return df.withColumn(
        "is_test",
        (key_hash <= translate(stratum_expr, dict(cutoff_hashes))).eqNullSafe(True),
    )
