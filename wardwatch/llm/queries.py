"""Run each corpus operator on a data directory's `documents` and report counts and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from wardwatch.llm import bpe, packing
from wardwatch.llm.corpus import read_documents, read_labels, text_or_empty
from wardwatch.llm.exact_dedup import find_duplicate_groups
from wardwatch.llm.importance import importance_sample
from wardwatch.llm.line_dedup import repeated_lines
from wardwatch.llm.mentions import BASE_KINDS
from wardwatch.llm.near_dedup import cluster_near_duplicates
from wardwatch.llm.personal_data import find_personal_data
from wardwatch.llm.quality_rules import apply_quality_rules
from wardwatch.llm.sharding import assign_shards
from wardwatch.llm.suffix_dedup import remove_duplicate_substrings

MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TRAINING_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

# DuckDB SQL equivalent of `exact_copies`.
EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; report removals and a hash of the rest."""
    return remove_duplicate_substrings(
        read_documents(spark, data_dir), length=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document kept from that group."""
    return find_duplicate_groups(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a similarity of at least 0.8."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and filter result under its language's certified cutoffs."""
    results = apply_quality_rules(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules", "risk_bound"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    vocabulary_path = bpe.tokenizer_file(MULTILINGUAL_VOCABULARY)
    encoded = bpe.encode(read_documents(spark, data_dir), vocabulary_path).drop(
        "token_starts"
    )
    decoded = bpe.decode(
        encoded.withColumn("ids_sha256", sha2("token_ids", 256)), vocabulary_path
    )
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of roughly equal byte size."""
    checksum = crc32(text_or_empty().cast("binary"))
    docs = read_documents(spark, data_dir).withColumn("text_crc32", checksum)
    return assign_shards(docs, shards=16).select(
        "row.doc_id",
        "size",
        "row.text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by similarity to those labelled good and flag the importance sample."""
    return importance_sample(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within 5% edit distance of an earlier line from each document."""
    return repeated_lines(read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each piece of each document."""
    docs = read_documents(spark, data_dir)
    vocabulary_path = bpe.tokenizer_file(TRAINING_VOCABULARY)
    pieces = packing.tokenize_into_pieces(
        docs, vocabulary_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    pieces = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans for each document, with counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        )
        return array_join(formatted, ",")

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
