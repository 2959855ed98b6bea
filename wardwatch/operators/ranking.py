"""Top-N selection, per key or global, and row numbering without a single-partition shuffle."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, expr, monotonically_increasing_id, row_number

from wardwatch.runtime import materialize


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows per key (descending, nulls last) with a 1-based `position`.

    Spark applies the limit within each input partition before the shuffle, so a skewed key
    shuffles only `limit` rows per partition.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    ranked_df = df.withColumn("position", row_number().over(window))
    return ranked_df.filter(f"position <= {limit:d}")


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order_by` values."""
    return top_n_per_key(df, keys, order_by, 1).drop("position")


def first_n_rows(
    df: DataFrame, order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows sorted by `order_by`, with a 1-based `position`."""
    limited_df = df.orderBy(*order_by).limit(limit)
    return limited_df.withColumn(
        "position", row_number().over(Window.orderBy(*order_by))
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a 0-based row index ordered by `order_by`, and return the result and its row count.

    After a distributed sort, each row's index is its position within its partition plus the total
    row count of all preceding partitions.
    """
    # Spark stores the row's position within its partition in the lower 33 bits of this ID.
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(index_col, monotonically_increasing_id())
    )
    partition_id_sql = f"int(shiftright({index_col}, 33))"
    partition_sizes = dict(sorted_df.groupBy(expr(partition_id_sql)).count().collect())
    partition_ids = range(max(partition_sizes, default=0) + 1)
    offsets = list(
        accumulate(
            (partition_sizes.get(index, 0) for index in partition_ids), initial=0
        )
    )
    index_sql = f"array({', '.join(map(str, offsets))})[{partition_id_sql}] + {index_col} % {2**33}"
    return sorted_df.withColumn(index_col, expr(index_sql)), offsets[-1]
