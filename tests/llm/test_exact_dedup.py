"""Test exact deduplication against its reference SQL, and the hash files that back its index."""

import random
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import make_corpus, edge_case_docs, sample_docs, tally
from wardwatch.llm.exact_dedup import (
    TextIndex,
    find_duplicate_groups,
    remove_exact_duplicates,
)
from wardwatch.llm.hash_file import Entry, HashFileReader, HashFileWriter
from wardwatch.llm.queries import EXACT_COPIES_SQL

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def dedup_with_sql(docs_df):
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.select("doc_id", "text").toArrow())
        return Counter(connection.sql(EXACT_COPIES_SQL).fetchall())


def test_splits_overflowing_buckets_and_chains_colliding_keys():
    keys = sorted(random.Random(1).sample(range(2**16), 500))
    sink = pa.BufferOutputStream()
    writer = HashFileWriter(sink, bits=16, capacity=8)
    for key in keys:
        for text, doc_id in (
            (b"a%d" % key, 1),
            (b"b%d" % key, None),
            (b"a%d" % key, 7),
        ):
            writer.insert(key, Entry(text, doc_id, 1))
    writer.close()
    content = sink.getvalue()

    reader = HashFileReader(pa.BufferReader(content), bits=16)
    metadata = pq.read_metadata(pa.BufferReader(content))
    assert len(reader.directory) >= metadata.num_row_groups > 500 / 8
    assert (
        max(metadata.row_group(n).num_rows for n in range(metadata.num_row_groups))
        <= 2 * 8
    )
    for key in keys:
        actual = [
            reader.find(key, sha256(b"%c%d" % (prefix, key)).digest())
            for prefix in b"abc"
        ]
        assert actual == [(7, 2), (None, 1), (None, 0)]


def test_matches_sql_on_sample_edge_cases_and_large_group(spark, sample_dir):
    docs_df = make_corpus(
        spark, sample_docs(sample_dir) + [(n, "same") for n in range(10_000, 13_000)]
    )
    assert tally(find_duplicate_groups(docs_df)) == dedup_with_sql(docs_df)


def test_index_resolves_hash_collisions_and_can_be_reopened(
    spark, sample_dir, tmp_path
):
    docs_df = make_corpus(spark, sample_docs(sample_dir))
    index_dir = str(tmp_path / "index")
    TextIndex.build(docs_df, index_dir, key_bits=4)
    index = TextIndex.open(spark, index_dir)
    assert tally(index.look_up(docs_df), *COLUMNS) == dedup_with_sql(docs_df)
    result_df = index.look_up(make_corpus(spark, [(1, "x"), (2, "never seen")]))
    assert set(tally(result_df, *COLUMNS[:4])) == {
        (1, 9005, 1, False),
        (2, None, 0, True),
    }
    with pytest.raises(FileExistsError):
        TextIndex.build(docs_df, index_dir)


def test_keeps_one_row_per_distinct_text(spark):
    docs_df = make_corpus(spark, edge_case_docs())
    deduplicated_df = remove_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    texts = sorted(row.text or "" for row in deduplicated_df.collect())
    assert texts == sorted({text or "" for _, text in edge_case_docs()})


def test_empty_corpus(spark):
    assert find_duplicate_groups(make_corpus(spark, [])).count() == 0
