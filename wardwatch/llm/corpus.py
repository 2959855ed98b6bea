"""Corpus table readers and helpers for joining results back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from wardwatch.sources.inputs import repartition_for_parallelism, get_table_location

# Composite key that distinguishes rows even with null or duplicate ids. Both columns are non-null.
ROW_KEY = ["order_id", "text_hash"]
ROW_KEY_SCHEMA = "order_id long, text_hash long"

_MAX_ID = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table: doc_id, text, lang, source and n_chars."""
    return repartition_for_parallelism(
        spark.read.parquet(get_table_location(data_dir, "documents")), "doc_id"
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table: doc_id, quality (0/1) and toxic (0/1) for a subset of documents."""
    return spark.read.parquet(get_table_location(data_dir, "labels"))


def resolve_labels(labels: DataFrame, is_good: Column) -> DataFrame:
    """Return one row of `order_id` and `good` per labelled id, resolving conflicts as good."""
    keyed_labels = labels.select(
        col("doc_id").cast("long").alias("order_id"), is_good.alias("good")
    )
    return keyed_labels.dropna().groupBy("order_id").agg(F.max("good").alias("good"))


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


def row_key() -> list[Column]:
    """Return the column expressions for `ROW_KEY`."""
    order_id = coalesce(doc_id(), lit(_MAX_ID))
    return [order_id.alias("order_id"), xxhash64(text_or_empty()).alias("text_hash")]


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Add `ROW_KEY` and nest the input columns in a `row` struct to avoid name collisions."""
    return docs.select(*row_key(), struct("*").alias("row"))


def filter_by_row_keys(
    docs: DataFrame, keys_df: DataFrame, once: bool = False
) -> DataFrame:
    """Semi-join `docs` with `keys_df` on `ROW_KEY`, deduplicating by key if `once` is set."""
    keyed_df = (
        wrap_with_row_key(docs).dropDuplicates(ROW_KEY)
        if once
        else wrap_with_row_key(docs)
    )
    return keyed_df.join(keys_df.select(ROW_KEY), ROW_KEY, "left_semi").select("row.*")


def unwrap_with_new_text(df: DataFrame) -> DataFrame:
    """Flatten the `row` struct with the new `text`, updating any `n_chars` if the text changed."""
    row_schema = df.schema["row"].dataType
    row = col("row").withField("text", col("text"))
    if "n_chars" in row_schema.names:
        length = F.length("text").try_cast(row_schema["n_chars"].dataType)
        unchanged = col("text").eqNullSafe(col("row.text"))
        row = row.withField(
            "n_chars", when(unchanged, col("row.n_chars")).otherwise(length)
        )
    return df.select(row.alias("row")).select("row.*")
