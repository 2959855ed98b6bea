"""Tests that sharding assigns each row once, balances bytes and numbers slots contiguously."""

from collections import Counter, defaultdict

from tests.llm.samples import make_corpus, edge_case_docs, generate_text, tally
from wardwatch.llm.sharding import assign_shards, write_shards


def assert_complete(rows, docs):
    expected = [(doc_id, text, len((text or "").encode()) + 1) for doc_id, text in docs]
    assert Counter((row.row.doc_id, row.row.text, row.size) for row in rows) == Counter(
        expected
    )
    rows_per_shard = Counter(row.shard for row in rows)
    expected_slots = {
        (shard, slot)
        for shard, count in rows_per_shard.items()
        for slot in range(count)
    }
    assert {(row.shard, row.slot) for row in rows} == expected_slots


def test_shard_sizes_are_balanced_despite_hot_key(spark):
    hot_text = generate_text(1, 100)
    frequent_text = generate_text(2, 40)
    texts = (
        [generate_text(n % 3000, 5 + n % 100) for n in range(4000)]
        + [hot_text] * 1000
        + [frequent_text] * 200
    )
    docs = list(enumerate(texts))
    rows = assign_shards(make_corpus(spark, docs), shards=16).collect()
    assert_complete(rows, docs)

    shard_bytes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        shard_bytes[row.shard] += row.size
        shards_by_text[row.row.text].add(row.shard)
    assert set(shard_bytes) == set(range(16))
    assert max(shard_bytes.values()) < 1.01 * min(shard_bytes.values())
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        hot_text
    ]

    reordered_df = assign_shards(
        make_corpus(spark, docs[::-1]).repartition(3), shards=16
    )
    assignments = Counter((row.row.doc_id, row.shard, row.slot) for row in rows)
    assert tally(reordered_df, "row.doc_id", "shard", "slot") == assignments


def test_edge_case_docs_are_written_with_all_columns(spark, tmp_path):
    docs = edge_case_docs() + [(5, "repeated row")] * 3000
    output_dir = str(tmp_path / "shards")
    write_shards(make_corpus(spark, docs), output_dir, shards=4)
    written_df = spark.read.parquet(output_dir)
    assert written_df.select("row.*").columns == make_corpus(spark, []).columns
    assert_complete(written_df.collect(), docs)


def test_empty_corpus(spark):
    assert assign_shards(make_corpus(spark, [])).count() == 0
